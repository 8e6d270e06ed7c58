"""Approximate distinct counts with HyperLogLog++ sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_links(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: estimated distinct dedup keys (relative standard deviation ``rsd``) and exact anchors.

    The sketch is built map-side and merged in the final aggregate, so its
    memory per source is fixed whatever the number of links.
    """
    return links.groupBy("source").agg(
        F.approx_count_distinct("dedup_key", rsd).cast("bigint").alias("est_distinct"),
        F.count(F.lit(1)).cast("bigint").alias("n_anchors"),
    )
