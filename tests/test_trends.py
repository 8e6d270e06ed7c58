"""Reports over time, the gate for empty runs, and feeds with text behind their end."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobsieve.functions import vocab
from jobsieve.plans import batch, jobs
from jobsieve.sources.feeds import json_feed_items, rss_items

RSS = "<rss><channel><item><title>Driver</title><link>https://a.org/1</link></item></channel></rss>"
FEED = '{"data": [{"fields": {"title": "Driver", "url": "https://a.org/1"}}]}'


@pytest.fixture(scope="module")
def folder():
    return os.environ["TEST_DATA_DIR"] + "/sf0.01"


def _pages(spark, body):
    ends = ["", " \n", " more", "<x/>", "]", "] x", "}", body, "," + body, "</rss>"]
    bodies = [*enumerate((body + end for end in ends), 1), (20, body[:-4]), (21, "")]
    return spark.createDataFrame(bodies, "fetch_id long, body string").select(
        "*", F.lit("https://a.org").alias("source_url"), F.lit(None).cast("int").alias("min_title_len"),
        F.lit(False).alias("dedup_full_url"), F.lit("A").alias("company"), F.lit("B").alias("default_location"),
    )


def test_text_behind_the_end_makes_a_feed_malformed(spark):
    assert sorted(r.fetch_id for r in rss_items(_pages(spark, RSS)).collect()) == [1, 2]
    assert sorted(r.fetch_id for r in json_feed_items(_pages(spark, FEED)).collect()) == [1, 2]


def test_status_trend_has_every_run_and_source(spark, folder):
    rows = jobs.source_status_trend(spark, folder).collect()
    candidates = Counter((r.run_id, r.source) for r in jobs.extracted_candidates(spark, folder).select("run_id", "source").collect())
    valid = Counter((r.run_id, r.source) for r in jobs.pass_two(spark, folder).filter("is_valid").select("run_id", "source").collect())
    assert all((r.n_candidates, r.n_valid) == (candidates[r.run_id, r.source], valid[r.run_id, r.source]) for r in rows)
    landing = spark.read.parquet(f"{folder}/landing_pages.parquet")
    sources = spark.read.parquet(f"{folder}/source_registry.parquet").select("source").distinct().count()
    assert len(rows) == len({(r.run_id, r.source) for r in rows}) == landing.select("run_id").distinct().count() * sources
    assert all(r.n_valid <= r.n_candidates for r in rows)
    assert sum(r.n_valid for r in rows) > 0
    assert all(r.n_candidates == 0 for r in rows if r.status != "fetched" and r.status is None)


def test_score_drift_is_the_mean_of_all_changes(spark, folder):
    pairs = jobs.relevance_score_of_store(spark, folder)
    store = spark.read.parquet(f"{folder}/job_store.parquet").select("job_id", "source")
    changes: dict = {}
    for r in pairs.join(store, "job_id").collect():
        changes.setdefault(r.source, []).append(r.score - r.stored_score)
    got = {r.source: (r.n_jobs, r.n_changed, round(r.mean_change, 6)) for r in jobs.score_drift_by_source(spark, folder).collect()}
    assert got == {s: (len(c), sum(x != 0 for x in c), round(sum(c) / len(c), 6)) for s, c in changes.items()}


def test_duplicate_rate(spark):
    rows = [("a", "inserted"), ("a", "duplicate"), ("a", "duplicate"), ("a", "duplicate"), ("b", "inserted")]
    got = batch.duplicate_rate_by_source(spark.createDataFrame(rows, "source string, outcome string")).collect()
    assert sorted(map(tuple, got)) == [("a", 4, 3, 0.75), ("b", 1, 0, 0.0)]


def test_a_run_without_candidates_fails(spark, folder):
    assert not jobs.empty_batch_gate(spark, folder).isEmpty()
    with pytest.raises(batch.EmptyBatch):
        jobs.empty_batch_gate(spark, folder, run_id=-1)


def test_report_lists_productive_sources_first(spark, folder):
    rows = [(-r.inserted, r.priority) for r in jobs.source_report(spark, folder).collect()]
    assert rows == sorted(rows)


def test_times_do_not_follow_the_session_zone(spark, folder):
    zone = spark.conf.get("spark.sql.session.timeZone")

    def found():
        hours = jobs.stream_fetch_counts_hourly(spark, folder).select("source", F.unix_micros("hour"), "n_fetches", "n_failed").collect()
        return sorted(map(str, jobs.store_export(spark, folder).collect())), sorted(hours)

    expected = found()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off whole hours
        assert found() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rejected_rows_are_written_in_arrival_order_with_labels(spark, folder, tmp_path):
    spark.conf.set("jobsieve.work.dir", str(tmp_path))
    try:
        rows = jobs.rejects_sink(spark, folder).orderBy(*batch.ARRIVAL).collect()
    finally:
        spark.conf.unset("jobsieve.work.dir")
    files = sorted(tmp_path.glob("rejected-*/part-*.json"))
    written = [json.loads(line) for file in files for line in file.read_text(encoding="utf-8").splitlines()]
    assert rows and written == [{k: r[k] for k in ("title", "source", "reason", "url") if r[k] is not None} for r in rows]
    samples = jobs.reject_samples(spark, folder, n=10_000).collect()
    assert len(samples) == len(rows) and {r.reason for r in samples} <= set(vocab.REASON_LABELS)
    assert all(r.label == vocab.REASON_LABELS[r.reason] for r in samples)


def test_an_unknown_reason_is_its_own_label(spark):
    row = (1, "s", 1, 0, 0, "t", "odd_reason", "u", False)
    verdicts = spark.createDataFrame([row], "run_id long, source string, priority int, page_no int, pos int, title string, reason string, url string, is_valid boolean")
    assert batch.reject_samples(verdicts).first()["label"] == "odd_reason"


def test_ranks_number_each_run_without_gaps(spark, folder):
    verdicts = batch.classified(batch.candidates(batch.Inputs.read(spark, folder))).cache()
    rows = [(r.run_id, r.rank_pos, -r.score, r.priority, r.page_no, r.pos) for r in batch.rank_jobs(verdicts).collect()]
    expected = sorted((r.run_id, -r.score, r.priority, r.page_no, r.pos) for r in verdicts.filter("is_valid").collect())
    assert [(r[0], *r[2:]) for r in sorted(rows)] == expected
    places = Counter(r[0] for r in rows)
    assert sorted((r[0], r[1]) for r in rows) == [(run, i) for run in sorted(places) for i in range(1, places[run] + 1)]


def test_all_sources_arrive_in_one_table(spark, folder):
    """The union keeps every family's rows, in the registry's order."""
    rows = jobs.extracted_candidates(spark, folder)
    parts = [jobs.card_candidates, jobs.rss_items, jobs.json_feed_items, jobs.json_paged_items]
    html = jobs.payload_dedup(spark, folder).count()
    assert rows.count() == html + sum(part(spark, folder).count() for part in parts)
    priority = {r.source: r.priority for r in spark.read.parquet(f"{folder}/source_registry.parquet").collect()}
    found = rows.select("source", "priority").distinct().collect()
    assert len(found) == len({r.source for r in found}) > 10 and all(priority[r.source] == r.priority for r in found)
