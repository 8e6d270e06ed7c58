"""Pages that land after their run was merged: what they bring, and that recovering them twice adds nothing."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from jobsieve.operators.extract import with_extractor_flags
from jobsieve.plans import batch, jobs, recovery
from jobsieve.plans.store import JobStore
from jobsieve.streaming import ingest
from jobsieve.streaming.landing import LANDING_SCHEMA
from test_listings import CONFIG, REGISTRY, anchors, config_row

START = dt.datetime(2025, 1, 1)


def page(fetch_id, run, source, number, hours, body):
    """A made-up page that landed some hours after the start."""
    url = f"https://{source}.org/"
    return fetch_id, run, source, url, number, START, START + dt.timedelta(hours=hours), 200, None, "text/html", body


def postings(*titles):
    rows = ", ".join(f'{{"title": "{t}", "locationsText": "Town", "externalPath": "/vaga/{t[0]}"}}' for t in titles)
    return f'{{"total": 3, "jobPostings": [{rows}]}}'


PAGES = [
    page(1, 1, "h", 0, 0, anchors(("/vaga/a", "Driver wanted"))),
    page(2, 1, "p", 0, 24.001, postings("Nurse wanted", "Cook wanted")),  # late: page 1 cannot be reached without it
    page(3, 1, "p", 1, 24, postings("Welder wanted")),  # just in time
    page(4, 1, "x", 0, 30, ""),  # late, but of no registered source
    page(5, 2, "h", 0, 90, anchors(("/vaga/b", "Teacher wanted"))),
]


@pytest.fixture
def tables(spark):
    registry = spark.createDataFrame([("h", "https://h.org/", 1), ("p", "https://p.org/", 2)], REGISTRY)
    return registry, with_extractor_flags(spark.createDataFrame([config_row("h", "G"), config_row("p", "PAGED", places=["town"])], CONFIG))


def test_late_pages_bring_what_was_missed_once(spark, tables, tmp_path):
    landing = spark.createDataFrame([*PAGES, *PAGES[:2]], LANDING_SCHEMA)
    inputs, store = batch.Inputs(landing, *tables), JobStore(spark, str(tmp_path / "store"))
    (row,) = recovery.recover_late_pages(inputs, store, str(tmp_path / "late")).collect()
    assert tuple(row) == (1, "p", START + dt.timedelta(hours=24), 1, 0, 3, 3)
    assert {r["fetch_id"] for r in spark.read.parquet(str(tmp_path / "late")).collect()} == {2, 4}
    before = sorted(map(tuple, store.read().collect()))
    assert sorted(r[1] for r in before) == ["Cook wanted", "Driver wanted", "Nurse wanted", "Welder wanted"], "run 2 has no late page and is not merged"
    (row,) = recovery.recover_late_pages(inputs, store, str(tmp_path / "late_again")).collect()
    assert row["n_inserted"] == 0 and sorted(map(tuple, store.read().collect())) == before


def test_only_paged_apis_are_extracted_again(spark, tables, tmp_path, monkeypatch):
    late = page(6, 1, "h", 1, 30, anchors(("/vaga/c", "Cook wanted"), ("/vaga/d", "Teacher wanted")))
    landing = spark.createDataFrame([*PAGES, late, late], LANDING_SCHEMA)
    extracted, candidates = [], batch.candidates

    def extract(inputs):
        extracted.append(sorted(r["family"] for r in inputs.config.collect()))
        return candidates(inputs)

    monkeypatch.setattr(batch, "candidates", extract)
    rows = recovery.recover_late_pages(batch.Inputs(landing, *tables), JobStore(spark, str(tmp_path / "store")), str(tmp_path / "late")).collect()
    assert extracted == [["G", "PAGED"], ["PAGED"]]
    assert {r["source"]: (r["n_late"], r["n_before"], r["n_after"], r["n_inserted"]) for r in rows} == {"h": (1, 1, 3, 3), "p": (1, 0, 3, 3)}


def test_counts_without_late_pages_on_the_test_tables(spark, sf0001):
    inputs = batch.Inputs.read(spark, sf0001)
    late = recovery.late_fetches(inputs.landing).select("fetch_id")
    in_time = batch.candidates(batch.Inputs(inputs.landing.join(late, "fetch_id", "left_anti"), inputs.registry, inputs.config))
    expected = Counter((r["run_id"], r["source"]) for r in in_time.select("run_id", "source").collect())
    rows = jobs.late_page_recovery(spark, sf0001).collect()
    assert rows and {(r["run_id"], r["source"]): r["n_before"] for r in rows} == {(r["run_id"], r["source"]): expected[r["run_id"], r["source"]] for r in rows}


def test_ingest_merges_late_pages(spark, tables, tmp_path):
    store = JobStore(spark, str(tmp_path / "store"))
    merger = ingest.RunMerger(spark, store, *tables, str(tmp_path / "landing"))
    merger(spark.createDataFrame([PAGES[0], PAGES[2]], LANDING_SCHEMA), 0)
    assert merger.merge_completed(flush=True) == [1] and merger.merge_late_pages() == []
    merger(spark.createDataFrame(PAGES[:2], LANDING_SCHEMA), 1)
    titles = [r["title"] for r in store.read().collect()]
    assert merger.merge_late_pages() == [1] and merger.merge_late_pages() == []
    assert titles == ["Driver wanted"] and {r["title"] for r in store.read().collect()} == {"Driver wanted", "Nurse wanted", "Cook wanted", "Welder wanted"}
