"""Session-level helpers: the shared checkpoint folder, materialisation, size-checked broadcast."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a key table may have to be broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session (one
    machine, so a local folder is shared by every task) without the setting
    gets a fresh scratch folder of its own; a cluster session without it is
    an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for checkpoints")
        d = tempfile.mkdtemp(prefix="jobsieve-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", d)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir() or d


def work_dir(spark: SparkSession) -> str:
    """Folder for tables written by jobs: ``jobsieve.work.dir``, else beside the checkpoints."""
    d = spark.conf.get("jobsieve.work.dir", None)
    return d.rstrip("/") if d else checkpoint_dir(spark).rstrip("/") + "/jobsieve-work"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a materialised table only when its row count is within ``max_rows``."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
