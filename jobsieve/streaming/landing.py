"""Streaming over the landing table.

The landing area is read as a file stream.  A repeated delivery is a copy of
the whole row, so it carries the same ``landed_at`` as the first one.  The
keys ``(fetch_id, landed_at)`` of all deliveries stay in the stream's state:
a first delivery is kept however late it comes, and a copy never is.
Progress lives in the checkpoint folder; file sinks and the
store manifest make every output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsieve.operators.fetches import hourly_fetch_counts
from jobsieve.sources import tables

LANDING_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetch_error", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])
DEDUP_COLUMNS = ["fetch_id", "run_id", "source", "page_no", "fetched_at", "landed_at", "http_status", "body"]
# How late (in fetch time) a fetch may land and still be counted in its hour.
FETCH_LATENESS = "4 days"


def landing_stream(
    spark: SparkSession, folder: str, pattern: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_table_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing table of ``folder``, whether it is a single file or a folder of part files.

    A file stream reads folders only, so a single file is picked by its name.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(tables.table_path(folder, tables.LANDING_PAGES))
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return landing_stream(spark, table.toString(), max_files_per_trigger=max_files_per_trigger)
    return landing_stream(spark, folder, table.getName(), max_files_per_trigger)


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Each fetch once, however often it is delivered."""
    return stream.dropDuplicates(["fetch_id", "landed_at"])


def start_landing_dedup(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Append each new fetch once to the deduplicated landing table at ``out_path``."""
    writer = (
        dedup_stream(stream).select(*[c for c in LANDING_SCHEMA.fieldNames()])
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_hourly_counts(dedup_table_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Running fetch counts per source and fetch hour, written as per-batch updates.

    Reads the deduplicated landing table as a stream (one row per fetch).
    Each micro-batch writes the groups it changed, tagged with its batch id,
    into ``out_path/batch_id=N`` (overwritten on replay, so idempotent);
    ``latest_counts`` reads the newest value of every group.
    """
    counts = hourly_fetch_counts(
        dedup_table_stream.withWatermark("fetched_at", FETCH_LATENESS)
    )

    def write_batch(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Final hourly counts: the row of the newest batch for each (source, hour)."""
    updates = spark.read.parquet(out_path)
    latest = updates.groupBy("source", "hour").agg(
        F.max(F.struct("batch_id", "n_fetches", "n_failed")).alias("_l")
    )
    return latest.select("source", "hour", "_l.n_fetches", "_l.n_failed")


# Reference SQL (DuckDB dialect, tables as views under their names): the
# final state the streaming jobs must reach; the tests compare with it.
STREAM_LANDING_DEDUP_SQL = """
SELECT DISTINCT fetch_id, run_id, source, page_no, fetched_at, landed_at, http_status, body
FROM landing_pages
"""

STREAM_FETCH_COUNTS_HOURLY_SQL = """
WITH once AS (
  SELECT DISTINCT fetch_id, source, fetched_at, http_status, fetch_error FROM landing_pages
)
SELECT source, date_trunc('hour', fetched_at) AS hour,
       CAST(count(*) AS BIGINT) AS n_fetches,
       CAST(count(*) FILTER (WHERE fetch_error IS NOT NULL OR http_status IS NULL OR http_status >= 400) AS BIGINT)
           AS n_failed
FROM once
GROUP BY source, date_trunc('hour', fetched_at)
"""
