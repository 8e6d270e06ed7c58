"""Reports on the fetch log: lateness, completeness of runs, health per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.text import utc_hour
from jobsieve.sources.landing import is_failed_fetch, lag_seconds


def late_landings(landing_once: DataFrame, max_lag_seconds: int = 24 * 3600) -> DataFrame:
    """Fetches that landed strictly more than ``max_lag_seconds`` after they were made."""
    micros = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return landing_once.filter(micros > F.lit(max_lag_seconds * 1_000_000)).select(
        "fetch_id", "run_id", "source", "fetched_at", "landed_at",
        lag_seconds(F.col("landed_at"), F.col("fetched_at")).alias("lag_seconds"),
    )


def run_completeness(landing: DataFrame, registry: DataFrame) -> DataFrame:
    """Per run: registered sources fetched, the missing ones in registry order, first and last fetch.

    The registry (one row per source) is folded into one sorted array by a
    scalar subquery, so each run is compared with it without pairing runs
    and sources in a join.
    """
    reg_sorted = registry.select(
        F.transform(
            F.array_sort(F.collect_list(F.struct("priority", "source"))), lambda x: x["source"]
        ).alias("reg")
    ).scalar()
    registered = F.broadcast(registry.select("source", F.lit(True).alias("_registered")))
    per_run = (
        landing.select("run_id", "source", "fetched_at")
        .join(registered, "source", "left")
        .groupBy("run_id")
        .agg(
            F.collect_set(F.when(F.col("_registered"), F.col("source"))).alias("_fetched"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
    )
    with_reg = per_run.withColumn("_reg", reg_sorted)
    return with_reg.select(
        "run_id",
        F.size("_fetched").cast("bigint").alias("n_sources"),
        F.filter("_reg", lambda s: ~F.array_contains(F.col("_fetched"), s)).alias("missing"),
        "first_fetch",
        "last_fetch",
    )


def fetch_health_by_source(outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered source (zero counts included): fetches by outcome, empty bodies, runs.

    ``outcomes`` has one row per fetch, so fetches are plain counts.
    """
    counts = outcomes.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("outcome") == "network_error", 1)).alias("n_network_error"),
        F.count(F.when(F.col("outcome") == "error", 1)).alias("n_error"),
        F.count(F.when(F.col("outcome") == "no_parser", 1)).alias("n_no_parser"),
        F.count(F.when(F.col("outcome") == "fetched", 1)).alias("n_fetched"),
        F.count(
            F.when((F.col("outcome") == "fetched") & (F.col("body").isNull() | (F.col("body") == "")), 1)
        ).alias("n_empty"),
        F.countDistinct("run_id").alias("n_runs"),
    )
    metrics = [c for c in counts.columns if c != "source"]
    joined = registry.select("source", "priority").join(counts, "source", "left")
    return joined.select(
        "source", "priority",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in metrics],
    )


def fetch_lag_quantiles(landing_once: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th percentile of landing delay per source (rank error about 1/accuracy)."""
    lag = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 1_000_000
    q = landing_once.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_fetches"),
        F.percentile_approx(lag, [0.5, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "source", "n_fetches",
        F.col("_q")[0].cast("double").alias("p50_s"),
        F.col("_q")[1].cast("double").alias("p99_s"),
    )


def hourly_fetch_counts(landing_once: DataFrame) -> DataFrame:
    """Fetches per source and fetch hour (input: one row per fetch), with the failed ones."""
    return landing_once.groupBy("source", utc_hour(F.col("fetched_at")).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_fetches"),
        F.count(F.when(is_failed_fetch(F.col("fetch_error"), F.col("http_status")), 1))
        .cast("bigint").alias("n_failed"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) that
# states what each fetch report returns; the tests compare the queries with it.
LATE_LANDINGS_SQL = """
SELECT DISTINCT fetch_id, run_id, source, fetched_at, landed_at,
       CAST(trunc((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM landing_pages
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(86400000000 AS BIGINT)
"""

RUN_COMPLETENESS_SQL = """
WITH runs AS (
  SELECT run_id, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM landing_pages GROUP BY run_id
), fetched AS (
  SELECT DISTINCT l.run_id, l.source FROM landing_pages l JOIN source_registry r ON l.source = r.source
)
SELECT r.run_id,
       CAST((SELECT count(*) FROM fetched f WHERE f.run_id = r.run_id) AS BIGINT) AS n_sources,
       coalesce((SELECT list(g.source ORDER BY g.priority) FROM source_registry g
                 WHERE NOT EXISTS (SELECT 1 FROM fetched f WHERE f.run_id = r.run_id AND f.source = g.source)),
                []) AS missing,
       r.first_fetch, r.last_fetch
FROM runs r
"""

FETCH_HEALTH_BY_SOURCE_SQL = """
WITH once AS (
  SELECT DISTINCT fetch_id, run_id, source, http_status, fetch_error, body FROM landing_pages
), outcome AS (
  SELECT o.*,
         CASE WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'network_error'
              WHEN http_status >= 400 THEN 'error'
              WHEN o.source NOT IN (SELECT source FROM extractor_config) THEN 'no_parser'
              ELSE 'fetched' END AS outcome
  FROM once o
)
SELECT r.source, r.priority,
       CAST(count(o.fetch_id) AS BIGINT) AS n_fetches,
       CAST(count(*) FILTER (WHERE outcome = 'network_error') AS BIGINT) AS n_network_error,
       CAST(count(*) FILTER (WHERE outcome = 'error') AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE outcome = 'no_parser') AS BIGINT) AS n_no_parser,
       CAST(count(*) FILTER (WHERE outcome = 'fetched') AS BIGINT) AS n_fetched,
       CAST(count(*) FILTER (WHERE outcome = 'fetched' AND coalesce(body, '') = '') AS BIGINT) AS n_empty,
       CAST(count(DISTINCT o.run_id) AS BIGINT) AS n_runs
FROM source_registry r LEFT JOIN outcome o ON o.source = r.source
GROUP BY r.source, r.priority
"""
