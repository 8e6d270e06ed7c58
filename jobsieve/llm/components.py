"""Connected components of a table of links, as repeated shuffles of the links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each row's ``a`` with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    ``links`` has two columns of numbers, a and b.  In turns every node hands
    its larger neighbours, then its smaller ones, to the smallest it knows,
    until only stars are left; the number of turns grows with the logarithm
    of the longest chain.  Nodes without a link are not returned.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        around = _both_ways(edges)
        larger = around.join(_to_smallest(around), F.col("a") == F.col("node")).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = larger.where("a > b").distinct()
        low = _to_smallest(smaller)
        handed = smaller.join(low, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(handed.unionByName(low.select(F.col("node").alias("a"), F.col("low").alias("b"))).where("a > b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    lowest = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return lowest.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
