"""Streaming ingest: merge each completed run into the job store exactly once.

Every micro-batch of the landing stream is first added, deduplicated, to a
landing table of the ingest that is partitioned by groups of runs, with a small
table of each run's latest times beside it.  A run counts as complete once the stream
has moved more than ``lateness`` past its last fetch (so its late pages have
had time to land), or at the end of input when ``flush_at_end`` is set.  Only
the pages of runs that just completed are read and merged, together:
candidate ranks order runs first, so the outcome equals merging them one by
one, and the store manifest records the runs so that a replayed batch merges
nothing twice.  Pages that land after their run was merged stay in the landing
table, where ``late_pages`` finds them; ``merge_late_pages`` merges their runs
again, which adds only the vacancies that were missed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsieve.plans import batch, recovery
from jobsieve.plans.store import CommitConflict, JobStore
from jobsieve.sources.landing import LANDING_COLUMNS
from jobsieve.streaming.landing import LANDING_SCHEMA

DEFAULT_LATENESS = dt.timedelta(days=4)
# Runs are dealt to so many folders of a batch: a few runs have one each, and very many do not leave a file each.
RUN_GROUPS = 256
# Candidates are dealt to so many tasks for each core, so that no core waits long for the others.
TASKS_PER_CORE = 4
# The ingest's own tables: pages by batch and run, each run's latest times, and the last batch before a run was merged.
TABLES = {
    "pages": T.StructType([*LANDING_SCHEMA.fields, T.StructField("batch_id", T.LongType()), T.StructField("run_id_group", T.LongType())]),
    "runs": "run_id LONG, last_fetch TIMESTAMP, last_landed TIMESTAMP, batch_id LONG",
    "merges": "run_id LONG, merged_after LONG",
}


class IngestStopped(RuntimeError):
    """Raised by an ``after_commit`` hook to stop the ingest between a store commit and the stream's."""


class RunMerger:
    """``foreachBatch`` handler that keeps the ingest's landing table and merges completed runs."""

    def __init__(self, spark: SparkSession, store: JobStore, registry: DataFrame, config: DataFrame,
                 landing_path: str, lateness: dt.timedelta = DEFAULT_LATENESS, batch_time=None,
                 after_commit=None):
        self.spark = spark
        # Called with the merged run ids after each store commit (e.g. to stop the ingest there).
        self.after_commit = after_commit
        self.store = store
        self.registry = registry
        self.config = config
        self.landing_path = landing_path
        self.lateness = lateness
        self.batch_time = batch_time

    def _table(self, name: str) -> DataFrame:
        """One of the ingest's own tables; empty before its first rows."""
        path, schema = f"{self.landing_path}/{name}", TABLES[name]
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _pages_of(self, runs: list) -> DataFrame:
        """The pages of these runs; folders without any of them are not read."""
        groups = sorted({r % RUN_GROUPS for r in runs})
        wanted = self.spark.createDataFrame([(r,) for r in runs], "run_id LONG")
        return self._table("pages").filter(F.col("run_id_group").isin(groups)).join(F.broadcast(wanted), "run_id", "left_semi")

    def late_pages(self) -> DataFrame:
        """Pages that first landed after their run was merged, with the run's and their own batch."""
        merges = self._table("merges").groupBy("run_id").agg(F.min("merged_after").alias("merged_after"))
        pages = self._table("pages").join(merges, "run_id")
        in_time = pages.filter(F.col("batch_id") <= F.col("merged_after")).select("fetch_id")
        late = pages.filter(F.col("batch_id") > F.col("merged_after")).join(in_time, "fetch_id", "left_anti")
        return late.dropDuplicates(["fetch_id"]).select(*LANDING_COLUMNS, "merged_after", "batch_id")

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        # Idempotent per batch: the folders of a replayed batch are overwritten.
        grouped = rows.select(*LANDING_COLUMNS, F.pmod("run_id", F.lit(RUN_GROUPS)).alias("run_id_group"))
        # Copies have the same run, so they meet where their group is written, and pages move once.
        once = grouped.repartition("run_id_group").dropDuplicates(["run_id_group", "fetch_id"])
        pages = f"{self.landing_path}/pages/batch_id={batch_id}"
        once.write.mode("overwrite").partitionBy("run_id_group").parquet(pages)
        written = self._table("pages").filter(F.col("batch_id") == batch_id)
        times = written.groupBy("run_id").agg(F.max("fetched_at").alias("last_fetch"), F.max("landed_at").alias("last_landed"))
        times.coalesce(1).write.mode("overwrite").parquet(f"{self.landing_path}/runs/batch_id={batch_id}")
        self.merge_completed(flush=False)

    def merge_completed(self, flush: bool) -> list:
        """Merge the runs that are complete, or with ``flush`` all that are not merged yet; returns their ids."""
        times = self._table("runs")
        horizon, newest = times.agg(F.max("last_landed"), F.max("batch_id")).first()
        per_run = times.groupBy("run_id").agg(F.max("last_fetch").alias("last_fetch"))
        if not flush:
            per_run = per_run.filter(F.col("last_fetch") + F.lit(self.lateness) < F.lit(horizon))
        done = self.spark.createDataFrame([(r,) for r in self.store.merged_runs()], "run_id LONG")
        runs = sorted(r.run_id for r in per_run.join(done, "run_id", "left_anti").select("run_id").collect())
        if not runs:
            return []
        # Noted before the store commit: a batch that is replayed notes the same runs once more.
        self._note_merges(runs, newest)
        inputs = batch.Inputs(self._pages_of(runs), self.registry, self.config)
        # Rules cost far more than moving a candidate, and small rows would be left to few tasks.
        tasks = TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        verdicts = batch.classified(batch.candidates(inputs).repartition(tasks, "fetch_id", "pos"))
        outcomes = batch.insert_outcomes(batch.ranked(verdicts), self.store.read())
        if not self.store.append(batch.store_rows(outcomes, self.batch_time), run_ids=runs):
            raise CommitConflict(f"another ingest has merged some of the runs {runs}")
        if self.after_commit is not None:
            self.after_commit(runs)
        return runs

    def _note_merges(self, runs: list, newest_batch: int) -> None:
        noted = self.spark.createDataFrame([(r, newest_batch) for r in runs], TABLES["merges"])
        noted.coalesce(1).write.mode("append").parquet(f"{self.landing_path}/merges")

    def merge_late_pages(self) -> list:
        """Merge runs again that got pages since they were last merged; returns their ids."""
        merges = self._table("merges").groupBy("run_id").agg(F.max("merged_after").alias("last_merged"))
        waiting = self.late_pages().join(merges, "run_id").filter("batch_id > last_merged")
        runs = sorted(r.run_id for r in waiting.select("run_id").distinct().collect())
        if runs:
            newest = self._table("runs").agg(F.max("batch_id")).first()[0]
            pages = self._pages_of(runs).filter(F.col("batch_id") <= newest)
            recovery.merge_again(batch.Inputs(pages, self.registry, self.config), self.store, self.batch_time)
            # Noted after the store commit: merging once more after a stop in between adds nothing.
            self._note_merges(runs, newest)
        return runs


def start_ingest(stream: DataFrame, merger: RunMerger, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merger)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
