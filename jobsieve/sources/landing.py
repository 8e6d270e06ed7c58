"""The landing table: repeated deliveries, fetch outcomes, lateness.

The landing area receives one row per fetched page; the same fetch can be
delivered more than once (equal rows sharing a ``fetch_id``).  Everything
downstream works on one row per fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANDING_COLUMNS = [
    "fetch_id", "run_id", "source", "source_url", "page_no", "fetched_at",
    "landed_at", "http_status", "fetch_error", "content_type", "body",
]


def landing_dedup(landing: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; copies are equal, so any one of them is kept.

    ``dropDuplicates`` on the key plans as a hash aggregate with a map-side
    partial step, so a fetch delivered many times is collapsed before the
    shuffle.  Nothing else is dropped.
    """
    return landing.dropDuplicates(["fetch_id"]).select(*LANDING_COLUMNS)


def is_failed_fetch(fetch_error: Column, http_status: Column) -> Column:
    """Network failure, no status, or an HTTP error status."""
    return fetch_error.isNotNull() | http_status.isNull() | (http_status >= 400)


def fetch_outcome(landing_once: DataFrame, config: DataFrame) -> DataFrame:
    """Classify each fetch: ``network_error``, ``error``, ``no_parser`` or ``fetched``.

    A fetch failure outranks a missing extractor configuration, since the
    page is requested before its extractor is looked up.  The configuration
    is a dimension of one row per source; the planner broadcasts it.
    """
    configured = config.select(F.col("source").alias("_cfg_source"), F.lit(True).alias("_has_cfg"))
    joined = landing_once.join(
        configured, landing_once["source"] == configured["_cfg_source"], "left"
    )
    outcome = (
        F.when(F.col("fetch_error").isNotNull() | F.col("http_status").isNull(), "network_error")
        .when(F.col("http_status") >= 400, "error")
        .when(F.col("_has_cfg").isNull(), "no_parser")
        .otherwise("fetched")
    )
    return joined.select(
        "fetch_id", "run_id", "source", "page_no", outcome.alias("outcome"),
        "body", "fetched_at",
    )


def lag_seconds(landed_at: Column, fetched_at: Column) -> Column:
    """Whole seconds between fetch and landing, truncated toward zero."""
    micros = F.unix_micros(landed_at) - F.unix_micros(fetched_at)
    return (F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000))).cast("bigint")


# Reference SQL (DuckDB dialect, tables as views under their names); the
# tests compare the landing queries with it.
LANDING_DEDUP_SQL = "SELECT DISTINCT * FROM landing_pages"

FETCH_OUTCOME_SQL = """
SELECT DISTINCT fetch_id, run_id, source, page_no,
       CASE WHEN fetch_error IS NOT NULL OR http_status IS NULL THEN 'network_error'
            WHEN http_status >= 400 THEN 'error'
            WHEN source NOT IN (SELECT source FROM extractor_config) THEN 'no_parser'
            ELSE 'fetched' END AS outcome
FROM landing_pages
"""
