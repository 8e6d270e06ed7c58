"""Recovery of late pages: runs that were merged before all their pages had landed are merged again.

A run closes some hours after its first page has landed, and is merged then.
Pages that land later would be lost.  Their runs are merged again with all
pages; the store's two keys keep what is already there, so only the
vacancies that were missed are added, and a second recovery adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.plans import batch
from jobsieve.plans.session import materialize, maybe_broadcast
from jobsieve.plans.store import JobStore

GRACE_HOURS = 24


def late_fetches(landing: DataFrame, grace_hours: float = GRACE_HOURS) -> DataFrame:
    """Fetches that landed after their run had closed: fetch_id, run_id, source, closed_at.

    A fetch that was delivered several times landed with its first delivery.
    """
    landed = landing.groupBy("run_id", "source", "fetch_id").agg(F.min("landed_at").alias("landed_at"))
    closed_at = F.min("landed_at") + F.lit(dt.timedelta(hours=grace_hours))
    closed = landed.groupBy("run_id").agg(closed_at.alias("closed_at"))
    return landed.join(closed, "run_id").filter("landed_at > closed_at").select("fetch_id", "run_id", "source", "closed_at")


def merge_again(inputs: batch.Inputs, store: JobStore, batch_time=None) -> tuple[DataFrame, DataFrame]:
    """Merge all runs of ``inputs`` into a store that may have them already; returns candidates and insert outcomes.

    The missing vacancies enter in one commit; stored rows stay as they are.
    """
    cands = materialize(batch.candidates(inputs))
    outcomes = materialize(batch.insert_outcomes(batch.ranked(batch.classified(cands)), store.read()))
    if not outcomes.filter("outcome = 'inserted'").isEmpty():
        store.append(batch.store_rows(outcomes, batch_time))
    return cands, outcomes


def recover_late_pages(inputs: batch.Inputs, store: JobStore, late_path: str, grace_hours: float = GRACE_HOURS, batch_time=None) -> DataFrame:
    """Merge runs with late pages again and report what these pages brought, per run and registered source.

    The late pages are written to ``late_path``.  ``n_before`` and ``n_after``
    count the source's candidates without and with its late pages;
    ``n_inserted`` are those that entered the store.
    """
    late = materialize(late_fetches(inputs.landing, grace_hours))
    ids = maybe_broadcast(late.select("fetch_id"))
    inputs.deliveries().join(ids, "fetch_id", "left_semi").dropDuplicates(["fetch_id"]).write.parquet(late_path)

    touched = maybe_broadcast(late.select("run_id").distinct())
    runs = batch.Inputs(inputs.landing.join(touched, "run_id", "left_semi"), inputs.registry, inputs.config)
    cands, outcomes = merge_again(runs, store, batch_time)

    # Sources without late pages are not in the report.
    groups = late.groupBy("run_id", "source").agg(F.first("closed_at").alias("closed_at"), F.count(F.lit(1)).alias("n_late"))
    groups = materialize(groups.join(F.broadcast(inputs.registry.select("source")), "source", "left_semi"))
    in_time = inputs.landing.join(maybe_broadcast(groups.select("run_id", "source")), ["run_id", "source"], "left_semi").join(ids, "fetch_id", "left_anti")
    # A late page of a paged API can release others, so these pages are extracted once more; any other page has the same candidates either way.
    paged = inputs.config.filter("family = 'PAGED'")
    released = batch.candidates(batch.Inputs(in_time, inputs.registry, paged))
    same = cands.join(ids, "fetch_id", "left_anti").join(F.broadcast(paged.select("source")), "source", "left_anti")
    before = same.select("run_id", "source").unionByName(released.select("run_id", "source"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias(name))

    report = groups
    for rows, name in [(before, "n_before"), (cands, "n_after"), (outcomes.filter("outcome = 'inserted'"), "n_inserted")]:
        report = report.join(counted(rows, name), ["run_id", "source"], "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_before", "n_after", "n_inserted")]
    return report.select("run_id", "source", "closed_at", "n_late", *numbers)
