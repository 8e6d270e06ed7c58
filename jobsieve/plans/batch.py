"""The batch run: landed fetches of a run to ranked, inserted, reported vacancies.

Stages (each a DataFrame transformation):

1. one row per fetch (``landing_dedup``) and its outcome;
2. candidates of every source family (``extracted_candidates``);
3. pass one (raw-title check of HTML extractors), normalisation, pass two;
4. relevance score of valid candidates and their rank;
5. insert-or-ignore against the store on ``job_id`` and ``hash``;
6. per-source report, totals, rejections, top jobs; store append, export.

Every function works on any set of runs at once; a run is chosen by
filtering the landing table first, so the run filter reaches the Parquet
scan.  Over several runs, ranks order runs first, which makes the insert
outcome the same as merging the runs one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsieve.functions import keys, vocab
from jobsieve.functions.text import normalize_title, utc_text
from jobsieve.operators.classify import pass_two, score_valid
from jobsieve.operators.extract import extracted_candidates, with_extractor_flags
from jobsieve.operators.insert import greedy_insert
from jobsieve.operators.store_ops import store_export
from jobsieve.plans.session import materialize
from jobsieve.plans.store import STORE_COLUMNS, JobStore
from jobsieve.sources import tables
from jobsieve.sources.landing import LANDING_COLUMNS, fetch_outcome, landing_dedup

ARRIVAL = ["run_id", "priority", "page_no", "pos"]
# Priority given to candidates of sources missing from the registry: last.
UNREGISTERED_PRIORITY = 1 << 30


class EmptyBatch(RuntimeError):
    """No source of the run yielded any raw candidate."""


@dataclass
class Inputs:
    """The tables one batch reads."""

    landing: DataFrame
    registry: DataFrame
    config: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(
            tables.read_table(spark, folder, tables.LANDING_PAGES),
            tables.read_table(spark, folder, tables.SOURCE_REGISTRY),
            with_extractor_flags(tables.read_table(spark, folder, tables.EXTRACTOR_CONFIG)),
        )

    def for_run(self, run_id) -> "Inputs":
        if run_id is None:
            return self
        return Inputs(self.landing.filter(F.col("run_id") == F.lit(run_id)), self.registry, self.config)

    def fetches(self) -> DataFrame:
        return landing_dedup(self.landing)

    def deliveries(self) -> DataFrame:
        """Landing rows as delivered (repeats kept), for extraction that collapses copies itself."""
        return self.landing.select(*LANDING_COLUMNS)


def latest_run_id(landing: DataFrame):
    """The greatest run id (one scalar to the driver, so later filters are literals)."""
    return landing.agg(F.max("run_id")).first()[0]


def candidates(inputs: Inputs) -> DataFrame:
    return extracted_candidates(inputs.deliveries(), inputs.registry, inputs.config)


def classified(cands: DataFrame) -> DataFrame:
    """Pass-two verdicts with relevance scores for the valid rows."""
    return score_valid(pass_two(cands))


def ranked(verdicts: DataFrame) -> DataFrame:
    """Valid candidates with a stable rank: score descending, ties in arrival order."""
    valid = verdicts.filter(F.col("is_valid"))
    rank = F.struct(
        F.col("run_id"),
        (-F.col("score")).alias("neg_score"),
        F.coalesce(F.col("priority"), F.lit(UNREGISTERED_PRIORITY)).alias("priority"),
        F.col("page_no"),
        F.col("pos"),
        # Unique even if a run held two fetches of one page; never reorders the above.
        F.col("fetch_id"),
    )
    return valid.withColumn("rank", rank)


def rank_jobs(verdicts: DataFrame) -> DataFrame:
    """Valid candidates in rank order with their 1-based position in the run.

    Ranks are dealt into ranges, each range numbers its own rows, and the rows
    in the ranges before are added, so no task has to hold a whole run.
    """
    ranges = ranked(verdicts).repartitionByRange("rank").withColumn("range", F.spark_partition_id())
    ranges = materialize(ranges)
    # One row for each range and run in it.
    before = Window.partitionBy("run_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("run_id", "range").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select("run_id", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("run_id", "range").orderBy("rank"))
    return ranges.withColumn("place", place).join(offsets, ["run_id", "range"]).select(
        "run_id", (F.col("offset") + F.col("place")).alias("rank_pos"), "source", "priority", "page_no", "pos",
        "title", "company", "location", "url", "score", "validity_score",
    )


def with_keys(df: DataFrame) -> DataFrame:
    return df.withColumn("job_id", keys.job_id(F.col("source"), F.col("title"), F.col("company"))).withColumn(
        "hash", keys.job_hash(F.col("title"), F.col("company"), F.col("url"))
    )


def insert_outcomes(ranked_rows: DataFrame, store: DataFrame) -> DataFrame:
    """Insert outcome of every ranked candidate against ``store``."""
    return greedy_insert(with_keys(ranked_rows), store)


def store_rows(inserted: DataFrame, batch_time=None) -> DataFrame:
    """Rows to append for inserted candidates (published 0, stamped ``batch_time``)."""
    ts = F.current_timestamp() if batch_time is None else F.lit(batch_time).cast("timestamp")
    return inserted.filter(F.col("outcome") == "inserted").select(
        "job_id", "title", "company", "location", "description", "url", "source",
        F.col("score").cast("int").alias("score"), "hash",
        F.lit(0).cast("int").alias("published"),
        ts.alias("created_at"), ts.alias("updated_at"),
    ).select(*STORE_COLUMNS)


def source_report(inputs: Inputs, verdicts_all: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Per registered source and run: raw, valid, rejections, inserted, duplicated, status.

    Most productive sources come first, ties in registry order.
    """
    counters = {key: reason for reason, key in vocab.REASON_TO_STAT_KEY.items()}
    aggs = [
        F.count(F.lit(1)).alias("raw"),
        F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
    ] + [
        F.count(F.when(F.col("reason") == reason, 1)).alias(key) for key, reason in counters.items()
    ]
    counts = verdicts_all.groupBy("run_id", "source").agg(*aggs)
    if outcomes is not None:
        ins = outcomes.groupBy("run_id", "source").agg(
            F.count(F.when(F.col("outcome") == "inserted", 1)).alias("inserted"),
            F.count(F.when(F.col("outcome") == "duplicate", 1)).alias("duplicated"),
        )
        counts = counts.join(ins, ["run_id", "source"], "left")
    else:
        counts = counts.withColumn("inserted", F.lit(None)).withColumn("duplicated", F.lit(None))
    fetch = fetch_outcome(inputs.fetches(), inputs.config)
    first_page = fetch.groupBy("run_id", "source").agg(
        F.min(F.struct("page_no", "outcome")).alias("_p")
    ).select("run_id", "source", F.col("_p.outcome").alias("fetch_outcome"))
    # Every registered source of every run: runs carry the registry as one array.
    reg_list = inputs.registry.select(
        F.collect_list(F.struct("source", "priority")).alias("reg")
    ).scalar()
    grid = inputs.landing.select("run_id").distinct().select(
        "run_id", F.explode(reg_list).alias("_r")
    ).select("run_id", "_r.source", "_r.priority")
    rep = grid.join(first_page, ["run_id", "source"], "left").join(counts, ["run_id", "source"], "left")
    metric_cols = ["raw", "valid", *counters.keys(), "inserted", "duplicated"]
    rep = rep.select(
        "run_id", "source", "priority", "fetch_outcome",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in metric_cols],
    )
    status = (
        F.when(F.col("fetch_outcome").isNull(), "not_fetched")
        .when(F.col("fetch_outcome") != "fetched", F.col("fetch_outcome"))
        .when(F.col("raw") == 0, "zero_results")
        .otherwise("ok")
    )
    others = (
        F.col("rejected_category") + F.col("rejected_organization")
        + F.col("rejected_location_filter") + F.col("rejected_insufficient_evidence")
    )
    return order_report(rep.select(
        "run_id", "source", "priority", "raw", "valid",
        "rejected_navigation", "rejected_search_filter", "rejected_institutional_page",
        "rejected_procurement", "rejected_location_filter", "rejected_category",
        "rejected_organization", "rejected_insufficient_evidence",
        others.alias("rejected_others"), "inserted", "duplicated", status.alias("status"),
    ))


def order_report(report: DataFrame) -> DataFrame:
    """Most productive sources first, ties in registry order."""
    return report.orderBy("run_id", F.col("inserted").desc(), "priority")


def source_status_trend(inputs: Inputs, cands: DataFrame) -> DataFrame:
    """Per run and registered source: start of the run, outcome of the first page, candidates and valid ones.

    A source that the run did not fetch has a null status and no candidates.
    """
    fetch = fetch_outcome(inputs.fetches(), inputs.config)
    first_page = fetch.groupBy("run_id", "source").agg(
        F.min(F.struct("page_no", "fetch_id", "outcome"))["outcome"].alias("status")
    )
    # Classification drops some candidates silently, so they are counted before it.
    counts = cands.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("n_candidates"))
    valid = pass_two(cands).filter("is_valid").groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("n_valid"))
    counts = counts.join(valid, ["run_id", "source"], "left")
    runs = inputs.landing.groupBy("run_id").agg(F.min("fetched_at").alias("run_started"))
    # The registry has one row per source, so the grid stays at a few rows per run.
    registered = inputs.registry.agg(F.collect_set("source")).scalar()
    grid = runs.select("run_id", "run_started", F.explode(registered).alias("source"))
    return (
        grid.join(first_page, ["run_id", "source"], "left")
        .join(counts, ["run_id", "source"], "left")
        .select(
            "source", "run_id", "run_started", "status",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_candidates", "n_valid")],
        )
    )


def duplicate_rate_by_source(outcomes: DataFrame) -> DataFrame:
    """Per source over all runs: valid candidates, those whose keys were already taken, and their share."""
    return outcomes.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count(F.when(F.col("outcome") == "duplicate", 1)).alias("n_duplicates"),
        F.avg(F.when(F.col("outcome") == "duplicate", 1.0).otherwise(0.0)).alias("duplicate_rate"),
    )


def report_totals(report: DataFrame) -> DataFrame:
    metrics = [c for c in report.columns if c not in ("run_id", "source", "priority", "status")]
    return report.groupBy("run_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in metrics]).withColumn(
        "status", F.lit("")
    )


def failure_summary(report: DataFrame) -> DataFrame:
    """Per run and failure status: how many sources and which, in registry order."""
    failed = report.filter(F.col("status").isin("no_parser", "network_error", "zero_results"))
    return failed.groupBy("run_id", "status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sources"),
        F.transform(F.array_sort(F.collect_list(F.struct("priority", "source"))), lambda x: x["source"]).alias("sources"),
    )


def rejects(verdicts: DataFrame) -> DataFrame:
    """Rejected candidates of pass two: title, source, reason, url (+ arrival columns)."""
    return verdicts.filter(~F.col("is_valid")).select(
        "run_id", "source", "priority", "page_no", "pos", "title", "reason", "url"
    )


def rejects_by_reason(verdicts: DataFrame) -> DataFrame:
    return rejects(verdicts).groupBy("run_id", "source", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rejected")
    )


def reject_samples(verdicts: DataFrame, n: int = 8) -> DataFrame:
    labels = F.create_map(*[x for k, v in vocab.REASON_LABELS.items() for x in (F.lit(k), F.lit(v))])
    first = rejects(verdicts).orderBy(*ARRIVAL).limit(n)
    return first.select(
        "run_id", "source", "priority", "page_no", "pos", "title", "reason",
        F.coalesce(F.element_at(labels, F.col("reason")), F.col("reason")).alias("label"), "url",
    )


def top_jobs(verdicts: DataFrame, n: int = 5) -> DataFrame:
    return ranked(verdicts).orderBy("rank").limit(n).select(
        "run_id", "source", "title", "company", "score", "validity_score", "url"
    )


def run_summary(report: DataFrame) -> DataFrame:
    t = report_totals(report)
    return t.select(
        "run_id", "raw", "valid",
        (F.col("raw") - F.col("valid")).cast("bigint").alias("rejected"),
        "inserted", "duplicated",
    )


def gate(cands_after_pass_one: DataFrame) -> int:
    """Raise ``EmptyBatch`` when the run has no raw candidate; else return 1."""
    if cands_after_pass_one.isEmpty():
        raise EmptyBatch("no source yielded any raw candidate; nothing is written")
    return 1


EXPORT_COLUMNS = ["title", "company", "location", "description", "url", "source", "score", "created_at"]


def export_lines(store: DataFrame) -> DataFrame:
    """The store export as ordered text lines of one JSON array.

    Rows are rendered with ``to_json`` (nulls kept, non-ASCII unescaped) and
    sorted in parallel by a total key: score descending, then created_at
    descending (nulls last), then the rendered row and its job_id.  The last row is found
    with a scalar subquery so that it alone carries no trailing comma.
    """
    rendered = store.select(
        "job_id",
        F.to_json(
            F.struct(
                "title", "company", "location", "description", "url", "source", "score",
                utc_text(F.col("created_at")).alias("created_at"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("json"),
        F.struct(
            F.col("score").isNull().alias("a"),
            (-F.col("score")).alias("b"),
            F.col("created_at").isNull().alias("c"),
            (-F.unix_micros("created_at")).alias("d"),
        ).alias("_k0"),
    ).withColumn("k", F.struct(F.lit(1).alias("part"), F.col("_k0").alias("row"), F.col("json").alias("json"), F.col("job_id").alias("id"))).drop("_k0", "job_id")
    last = rendered.select(F.max("k")).scalar()
    body = rendered.select(
        "k", F.concat(F.lit("  "), F.col("json"), F.when(F.col("k") == last, F.lit("")).otherwise(F.lit(","))).alias("value")
    )
    spark = store.sparkSession
    frame = spark.createDataFrame([(0, "["), (2, "]")], "part int, value string").select(
        F.struct(F.col("part"), F.lit(None).cast(rendered.schema["k"].dataType["row"].dataType).alias("row"),
                 F.lit(None).cast("string").alias("json"), F.lit(None).cast("string").alias("id")).alias("k"),
        "value",
    )
    return body.unionByName(frame).orderBy("k")


def export_store(store: DataFrame, path: str) -> None:
    """Write the whole store, best score first, as one UTF-8 JSON array file under ``path``.

    The sort runs in parallel and is checkpointed; only the final,
    already-ordered concatenation into a single file is one task, since one
    file has one writer.
    """
    lines = materialize(export_lines(store)).select("value")
    lines.coalesce(1).write.mode("overwrite").text(path)


@dataclass
class BatchResult:
    run_id: object
    merged: bool
    report: DataFrame
    outcomes: DataFrame


def batch_run(
    spark: SparkSession,
    inputs: Inputs,
    store: JobStore,
    out_dir: str,
    run_id=None,
    batch_time=None,
) -> BatchResult:
    """Process one landed run end to end and write its results.

    Writes, in order: the inserted rows appended to the store (one commit,
    skipped when the run was merged before), the rejected candidates as JSON
    Lines in arrival order, and the store export.  Fails before writing
    anything when the run has no raw candidate.
    """
    run_id = latest_run_id(inputs.landing) if run_id is None else run_id
    run = inputs.for_run(run_id)
    # Pass two keeps every survivor of pass one, so the gate needs no extraction of its own.
    verdicts = classified(candidates(run)).cache()
    gate(verdicts)
    outcomes = insert_outcomes(ranked(verdicts), store.read()).cache()
    merged = store.append(store_rows(outcomes, batch_time), run_id=run_id)
    rejects(verdicts).orderBy(*ARRIVAL).select("title", "source", "reason", "url").write.mode(
        "overwrite"
    ).json(f"{out_dir}/rejected/run_id={run_id}")
    export_store(store.read(), f"{out_dir}/export")
    report = source_report(run, verdicts, outcomes)
    return BatchResult(run_id, merged, report, outcomes)
