"""Streaming jobs on small test tables: exactly-once ingest across a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobsieve.plans import batch, jobs
from jobsieve.plans.store import JobStore
from jobsieve.streaming import ingest, landing


@pytest.fixture
def in_parts(spark, sf0001, tmp_path):
    """The small tables, with the landing table as a folder of several part files."""
    for name in os.listdir(sf0001):
        if name != "landing_pages.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(f"{sf0001}/landing_pages.parquet").repartition(4).write.parquet(f"{tmp_path}/landing_pages.parquet")
    return str(tmp_path)


def test_resumed_ingest_equals_uninterrupted(spark, sf001, monkeypatch):
    stops = []

    class Recorded(ingest.IngestStopped):
        def __init__(self, *args):
            super().__init__(*args)
            stops.append(args)

    monkeypatch.setattr(ingest, "IngestStopped", Recorded)
    rows = jobs.resume_after_stop(spark, sf001).collect()
    assert len(stops) == 1, "the first start stops after its first store commit"
    assert rows, "the drill compares at least one source"
    assert all(r.same for r in rows)
    assert sum(r.n_resumed for r in rows) == sum(r.n_uninterrupted for r in rows)


def test_stream_dedup_emits_each_fetch_once(spark, sf0001):
    out = jobs.stream_landing_dedup(spark, sf0001)
    landing = spark.read.parquet(f"{sf0001}/landing_pages.parquet")
    assert out.count() == out.select("fetch_id").distinct().count()
    assert out.select("fetch_id").distinct().count() == landing.select("fetch_id").distinct().count()
    assert out.filter(F.col("fetch_id").isNull()).count() == 0


def test_streams_read_a_table_of_part_files(spark, sf0001, in_parts):
    for job in (jobs.stream_landing_dedup, jobs.stream_fetch_counts_hourly, jobs.streaming_landing_ingest):
        rows = sorted(map(str, job(spark, in_parts).collect()))
        assert rows and rows == sorted(map(str, job(spark, sf0001).collect())), job.__name__


def test_late_first_deliveries_are_kept(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/landing_pages.parquet").dropDuplicates(["fetch_id"]).limit(3).drop("landed_at")
    for i, day in enumerate((20, 21, 10, 10)):  # the third file is late, the fourth repeats it
        rows = pages.withColumn("fetch_id", F.col("fetch_id") + day * 1_000_000).withColumn("landed_at", F.lit(f"2025-01-{day}").cast("timestamp"))
        rows.coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
        for name in os.listdir(tmp_path / "in" / str(i)):
            os.utime(tmp_path / "in" / str(i) / name, (1_700_000_000 + i * 60,) * 2)
    stream = landing.landing_stream(spark, f"{tmp_path}/in/*", max_files_per_trigger=1)
    landing.start_landing_dedup(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9


def test_a_merge_reads_its_own_runs_and_late_pages_show(spark, sf001, tmp_path, monkeypatch):
    pages = spark.read.parquet(f"{sf001}/landing_pages.parquet").dropDuplicates(["fetch_id"]).cache()
    first, second = [r.run_id for r in pages.groupBy("run_id").agg(F.min("fetched_at").alias("t")).orderBy("t").limit(2).collect()]
    late = pages.filter(F.col("run_id") == first).orderBy("fetch_id").limit(1)
    late_id = late.first()["fetch_id"]
    inputs = batch.Inputs.read(spark, sf001)
    store = JobStore(spark, f"{tmp_path}/store")
    merger = ingest.RunMerger(spark, store, inputs.registry, inputs.config, f"{tmp_path}/landing")

    read = []
    candidates = batch.candidates
    monkeypatch.setattr(batch, "candidates", lambda run: read.append(run.landing) or candidates(run))
    merger(pages.filter((F.col("run_id") == first) & (F.col("fetch_id") != late_id)), 0)
    assert merger.merge_completed(flush=True) == [first] and merger.late_pages().isEmpty()
    merger(pages.filter(F.col("run_id") == second).unionByName(late), 1)
    merger(pages.filter(F.col("run_id") == second).unionByName(late), 1)  # a batch that is replayed
    merger.merge_completed(flush=True)
    assert store.merged_runs() == {first, second} and len(read) == 2
    plan = read[-1]._jdf.queryExecution().toString()
    assert "run_id" in plan.split("PartitionFilters: [")[1].split("]")[0], "other runs' folders are skipped"
    assert [(r.fetch_id, r.merged_after, r.batch_id) for r in merger.late_pages().collect()] == [(late_id, 0, 1)]


def test_very_many_runs_leave_few_files(spark, sf0001, tmp_path):
    page = spark.read.parquet(f"{sf0001}/landing_pages.parquet").limit(1)
    many = page.drop("run_id", "fetch_id").join(spark.range(600).select(F.col("id").alias("run_id"), F.col("id").alias("fetch_id")))
    inputs = batch.Inputs.read(spark, sf0001)
    merger = ingest.RunMerger(spark, JobStore(spark, f"{tmp_path}/store"), inputs.registry, inputs.config, f"{tmp_path}/landing")
    merger(many.unionByName(many), 0)
    files = [name for _, _, names in os.walk(tmp_path / "landing" / "pages") for name in names if name.endswith(".parquet")]
    assert len(files) <= ingest.RUN_GROUPS
    assert sorted(r.run_id for r in merger._table("pages").select("run_id").collect()) == list(range(600))
    assert sorted(r.run_id for r in merger._pages_of([3, 259, 300]).select("run_id").collect()) == [3, 259, 300]


def test_candidates_are_dealt_evenly_to_all_cores(spark, sf0001, tmp_path, monkeypatch):
    inputs = batch.Inputs.read(spark, sf0001)
    merger = ingest.RunMerger(spark, JobStore(spark, f"{tmp_path}/store"), inputs.registry, inputs.config, f"{tmp_path}/landing")
    dealt = []
    classified = batch.classified
    monkeypatch.setattr(batch, "classified", lambda cands: dealt.append(cands) or classified(cands))
    merger(inputs.landing, 0)
    merger.merge_completed(flush=True)
    for cands in dealt:
        sizes = [r["count"] for r in cands.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) <= max(10, 2 * sum(sizes) / spark.sparkContext.defaultParallelism)
    assert dealt
