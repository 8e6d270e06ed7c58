"""Approximate aggregates against brute-force exact values on the test tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from jobsieve.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_quantiles_within_one_percent_rank(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r.source: r for r in jobs.approx_fetch_lag_quantiles(spark, folder).collect()}
    once = spark.read.parquet(f"{folder}/landing_pages.parquet").dropDuplicates(["fetch_id"])
    lags = once.select(
        "source", ((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1e6).alias("lag")
    ).toPandas()
    assert set(got) == set(lags["source"])
    for source, group in lags.groupby("source"):
        values = sorted(group["lag"])
        n = len(values)
        row = got[source]
        assert row.n_fetches == n
        for q, est in ((0.5, row.p50_s), (0.99, row.p99_s)):
            target, slack = q * n, 0.01 * n
            # Ranks (0-based positions) that the estimate's value occupies in the sorted lags.
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values) - 1
            assert est in values
            assert lo - slack - 1 <= target <= hi + slack + 1, (source, q, est, lo, hi, target)


def test_distinct_links_within_five_percent(spark, sf001):
    got = {r.source: r for r in jobs.approx_distinct_links_per_source(spark, sf001).collect()}
    links = jobs.anchor_links(spark, sf001).join(
        jobs.html_anchors(spark, sf001).select("fetch_id", "pos", "source"), ["fetch_id", "pos"]
    )
    exact = {
        r.source: r
        for r in links.groupBy("source").agg(
            F.countDistinct("dedup_key").alias("d"), F.count(F.lit(1)).alias("n")
        ).collect()
    }
    assert set(got) == set(exact)
    for source, row in exact.items():
        assert got[source].n_anchors == row.n
        assert math.isclose(got[source].est_distinct, row.d, rel_tol=0.05), (source, got[source].est_distinct, row.d)
