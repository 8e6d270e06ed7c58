"""Laws of the run merge on the test tables: every candidate gets one outcome; a re-run inserts nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsieve.plans import batch


def test_merge_laws_on_latest_run(spark, sf001):
    inputs = batch.Inputs.read(spark, sf001)
    run = inputs.for_run(batch.latest_run_id(inputs.landing))
    verdicts = batch.classified(batch.candidates(run)).cache()
    store = spark.read.parquet(f"{sf001}/job_store.parquet")
    ranked = batch.ranked(verdicts)
    outcomes = batch.insert_outcomes(ranked, store).cache()

    assert outcomes.count() == ranked.count()
    assert outcomes.filter(~F.col("outcome").isin("inserted", "duplicate")).count() == 0
    inserted = outcomes.filter(F.col("outcome") == "inserted")
    assert inserted.count() > 0
    # Inserted rows never share a key with each other or with the store.
    assert inserted.select("job_id").distinct().count() == inserted.count()
    assert inserted.select("hash").distinct().count() == inserted.count()
    assert inserted.join(store, "job_id", "left_semi").count() == 0
    assert inserted.join(store, "hash", "left_semi").count() == 0

    updated = store.unionByName(batch.store_rows(outcomes).select(*store.columns))
    again = batch.insert_outcomes(ranked, updated)
    assert again.filter(F.col("outcome") == "inserted").count() == 0
