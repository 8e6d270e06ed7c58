"""Access to the workload's Parquet tables by name.

Every table is one Parquet dataset ``<folder>/<name>.parquet``; the folder is
always an argument.  Scans are lazy, so projections and filters written
later reach the Parquet reader (column pruning, pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_REGISTRY = "source_registry"
EXTRACTOR_CONFIG = "extractor_config"
LANDING_PAGES = "landing_pages"
REVIEW_LABELS = "review_labels"
JOB_STORE = "job_store"
PUBLISH_MARKS = "publish_marks"
PAGES = "pages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
