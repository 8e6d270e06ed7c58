"""Reports of a run on a few hand-built verdicts (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsieve.operators.insert import greedy_insert
from jobsieve.plans import batch

LANDING = (
    "fetch_id long, run_id long, source string, source_url string, page_no int, fetched_at timestamp, landed_at timestamp, "
    "http_status int, fetch_error string, content_type string, body string"
)
VERDICTS = (
    "fetch_id long, run_id long, source string, priority int, page_no int, pos int, title string, company string, "
    "location string, url string, is_valid boolean, reason string, validity_score int, score int"
)


def _verdict(source, priority, pos, title, reason="ok", score=None):
    valid = reason == "ok"
    return (priority, 1, source, priority, 0, pos, title, "C", "L", f"u{pos}", valid, reason, 45 if valid else 0, score)


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        _verdict("f", 6, 0, "Nurse", score=50),
        _verdict("a", 1, 3, "Finance", "category"),
        _verdict("a", 1, 2, "Menu", "navigation"),
        _verdict("a", 1, 1, "Engineer", score=50),
        _verdict("a", 1, 0, "Driver", score=30),
    ]
    return spark.createDataFrame(rows, VERDICTS)


@pytest.fixture(scope="module")
def report(spark, verdicts):
    fetched = [("a", 200, None), ("b", 200, None), ("c", 200, None), ("d", None, "timeout"), ("f", 200, None)]
    landing = [(i, 1, s, "u", 0, None, None, status, error, "html", "") for i, (s, status, error) in enumerate(fetched)]
    inputs = batch.Inputs(
        spark.createDataFrame(landing, LANDING),
        spark.createDataFrame([(s, i) for i, s in enumerate("abcdef", 1)], "source string, priority int"),
        spark.createDataFrame([(s,) for s in "abdef"], "source string"),
    )
    outcomes = [(1, "a", "inserted"), (1, "a", "duplicate"), (1, "f", "inserted")]
    return batch.source_report(inputs, verdicts, spark.createDataFrame(outcomes, "run_id long, source string, outcome string"))


def test_source_report(report):
    rows = report.collect()
    assert [(r.source, r.raw, r.valid, r.inserted, r.duplicated, r.status) for r in rows] == [
        ("a", 4, 2, 1, 1, "ok"),
        ("f", 1, 1, 1, 0, "ok"),
        ("b", 0, 0, 0, 0, "zero_results"),
        ("c", 0, 0, 0, 0, "no_parser"),
        ("d", 0, 0, 0, 0, "network_error"),
        ("e", 0, 0, 0, 0, "not_fetched"),
    ]
    assert (rows[0].rejected_navigation, rows[0].rejected_category, rows[0].rejected_others) == (1, 1, 1)


def test_totals_and_failures(report):
    (total,) = batch.report_totals(report).collect()
    assert (total.raw, total.valid, total.rejected_navigation, total.inserted, total.duplicated) == (5, 3, 1, 2, 1)
    assert tuple(batch.run_summary(report).first()) == (1, 5, 3, 2, 2, 1)
    failures = {r.status: (r.n_sources, r.sources) for r in batch.failure_summary(report).collect()}
    assert failures == {"zero_results": (1, ["b"]), "no_parser": (1, ["c"]), "network_error": (1, ["d"])}


def test_ranks_and_top_jobs(verdicts):
    ranks = {r.title: r.rank_pos for r in batch.rank_jobs(verdicts).collect()}
    assert ranks == {"Engineer": 1, "Nurse": 2, "Driver": 3}
    assert [r.title for r in batch.top_jobs(verdicts, 2).collect()] == ["Engineer", "Nurse"]


def test_rejects(verdicts):
    assert {tuple(r) for r in batch.rejects_by_reason(verdicts).collect()} == {(1, "a", "navigation", 1), (1, "a", "category", 1)}
    assert [r.title for r in batch.reject_samples(verdicts, 1).collect()] == ["Menu"]
    assert [r.title for r in batch.reject_samples(verdicts).collect()] == ["Menu", "Finance"]


def test_many_copies_of_one_advert_insert_once(spark):
    copies = spark.range(100_000).select(
        F.struct("id").alias("rank"), F.lit("k").alias("job_id"), F.lit("h").alias("hash"), F.lit("t").alias("title"), F.lit("u").alias("url")
    )
    got = greedy_insert(copies, spark.createDataFrame([], "job_id string, hash string")).where("outcome = 'inserted'").collect()
    assert [r["rank"].id for r in got] == [0]
