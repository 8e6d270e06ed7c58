"""Jobs that rewrite or extend the store: migration, cleanup, inserts with hot keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from jobsieve.operators import migration, store_ops
from jobsieve.operators.insert import greedy_insert
from jobsieve.plans import jobs
from jobsieve.plans.store import STORE_SCHEMA, JobStore

START = dt.datetime(2025, 1, 1)


def stored(spark, rows):
    """Store rows from (job_id, title, url, day)."""
    return spark.createDataFrame([(i, t, "C", None, None, u, "s", 5, f"h{i}", 0, START + dt.timedelta(days=d), START) for i, t, u, d in rows], STORE_SCHEMA)


def test_migration_drops_rows_that_became_equal(spark, tmp_path):
    # Made-up rows: b and c get the key of a, d only its url; e equals b but has another url than a.
    rows = [("b", "Driver\xa0wanted", "u1", 1), ("a", "Driver wanted", "u1", 0), ("c", "Driver  wanted", "u2", 1), ("d", "Nurse | day", "u1", 0), ("e", "Nurse - day", "u3", 0)]
    store = JobStore(spark, str(tmp_path / "store"))
    store.append(stored(spark, rows))
    migrated = migration.migrate_store(store.read())
    found = {r["job_id"]: r for r in migrated.collect()}
    assert {i: r["kept"] for i, r in found.items()} == {"a": True, "b": False, "c": False, "d": True, "e": False}
    assert found["d"]["new_title"] == "Nurse - day" and found["d"]["new_job_id"] == found["e"]["new_job_id"]

    now = dt.datetime(2026, 1, 1)
    store.rewrite(migration.migrated_rows(migrated, now))
    again = migration.migrate_store(store.read())
    assert again.filter("not kept or title != new_title or job_id != new_job_id or hash != new_hash or score != new_score").isEmpty()
    assert store.read().count() == 2 and [r["updated_at"] for r in store.read().collect()] == [now, now]
    before = sorted(map(tuple, store.read().collect()))
    store.rewrite(migration.migrated_rows(again))
    assert sorted(map(tuple, store.read().collect())) == before, "a second migration changes nothing"


def test_migration_walks_only_rows_that_share_a_key(spark, monkeypatch):
    # Made-up rows: a and b get the same id, c and d the same hash ("Cook" + "C" + "Cx" = "CookC" + "C" + "x"), e shares nothing.
    rows = [("a", "Driver", "u1", 0), ("b", "Driver ", "u2", 1), ("c", "Cook", "Cx", 0), ("d", "CookC", "x", 1), ("e", "Nurse", "u3", 0)]
    walked = []

    def insert(candidates, store):
        walked.extend(r["rank"]["old_id"] for r in candidates.collect())
        return greedy_insert(candidates, store)

    monkeypatch.setattr(migration, "greedy_insert", insert)
    found = {r["job_id"]: r["kept"] for r in migration.migrate_store(stored(spark, rows)).collect()}
    assert sorted(walked) == ["a", "b", "c", "d"]
    assert found == {"a": True, "b": False, "c": True, "d": False, "e": True}


def test_migration_of_odd_rows(spark):
    # Made-up rows: an id that comes twice pairs each of its rows with each outcome; a row without an id takes its keys but is not returned.
    rows = [("x", "Driver", "u1", 0), ("x", "Cook", "u2", 1), (None, "Nurse", "u3", 0), ("y", "Nurse ", "u4", 1), ("z", None, None, 0), (None, "Guard", "u5", 0)]
    found = migration.migrate_store(stored(spark, rows)).collect()
    assert sorted((r["job_id"], r["new_title"] or "", r["kept"]) for r in found) == [
        ("x", "Cook", True), ("x", "Cook", True), ("x", "Driver", True), ("x", "Driver", True), ("y", "Nurse", False), ("z", "", True)
    ]
    assert migration.migrate_store(stored(spark, rows).limit(0)).isEmpty()


def test_migration_of_the_test_tables(spark, sf001):
    rows = jobs.store_migration(spark, sf001).cache()
    kept = rows.filter("kept")
    assert rows.count() == spark.read.parquet(f"{sf001}/job_store.parquet").count()
    assert kept.count() == kept.select("new_job_id").distinct().count() == kept.select("new_hash").distinct().count()


def test_cleanup_deletes_what_the_rules_reject(spark, sf001):
    store = spark.read.parquet(f"{sf001}/job_store.parquet")
    rejected = {r["job_id"] for r in jobs.purge_preview(spark, sf001).collect()}
    kept = jobs.retro_cleanup(spark, sf001).collect()
    assert rejected and {r["job_id"] for r in kept} == {r["job_id"] for r in store.select("job_id").collect()} - rejected
    assert sorted(map(str, kept)) == sorted(map(str, store.select(*kept[0].asDict()).filter(~F.col("job_id").isin(list(rejected))).collect()))


def test_cleanup_on_hand_built_rows(spark):
    rows = stored(spark, [("job", "Procurement Officer", "https://x.org/vaga/1", 0), ("menu", "Institucional", "https://x.org/vaga/2", 0)])
    assert [r["job_id"] for r in store_ops.purge_preview(rows).collect()] == ["menu"]


def test_one_key_with_very_many_partners(spark):
    rows = spark.range(100_000).select(
        F.struct("id").alias("rank"), F.lit("one").alias("job_id"), F.col("id").cast("string").alias("hash"), F.lit("t").alias("title"), F.col("id").cast("string").alias("url")
    ).unionByName(spark.range(100_000, 100_003).select(
        F.struct("id").alias("rank"), F.col("id").cast("string").alias("job_id"), F.lit("7").alias("hash"), F.lit("t").alias("title"), F.lit("u").alias("url")
    ))
    found = greedy_insert(rows, rows.select("job_id", "hash").limit(0))
    # The first takes the hot key; of the three that share a url with its rivals, the first is free to enter.
    assert [r["rank"]["id"] for r in found.filter("outcome = 'inserted'").orderBy("rank").collect()] == [0, 100_000]
    assert found.count() == 100_003


def test_insert_reads_the_store_once(spark):
    # Made-up keys: a stored id keeps out its own kind only, and missing keys match nothing.
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    keys_only = "job_id string, hash string"
    store = spark.createDataFrame(spark.sparkContext.parallelize([("i1", "h1"), ("i2", "h2"), (None, None)]).map(counted), keys_only)
    rows = [(1, "i1", "x"), (2, "y", "h2"), (3, "h1", "i1"), (4, None, "z"), (5, "w", None)]
    candidates = spark.createDataFrame([(*r, "t", "u") for r in rows], f"rank long, {keys_only}, title string, url string")
    found = {r["rank"]: r["outcome"] for r in greedy_insert(candidates, store).collect()}
    assert found == {1: "duplicate", 2: "duplicate", 3: "inserted", 4: "inserted", 5: "inserted"}
    assert read.value == 3
