"""Runnable jobs: one function ``(spark, folder) -> DataFrame`` per query.

``folder`` holds the workload's Parquet tables (see ``sources.tables``).
Jobs that must write (the store, exports, quarantines, streams) write under
a fresh folder of the session's work area (``plans.session.work_dir``), so
the input tables are only ever read.  Queries "of a run" take the greatest
``run_id`` unless one is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.functions import vocab
from jobsieve.functions.scores import relevance_score
from jobsieve.functions.text import normalize_title
from jobsieve.operators import extract, fetches, listings, migration, reviews, sketches, store_ops, suggestions
from jobsieve.operators.classify import classify, pass_one
from jobsieve.plans import batch, recovery
from jobsieve.plans.session import materialize, work_dir
from jobsieve.plans.store import STORE_COLUMNS, JobStore
from jobsieve.sources import tables
from jobsieve.sources.html import extract_anchors
from jobsieve.sources.landing import fetch_outcome as outcome_of
from jobsieve.sources.landing import landing_dedup as dedup_landing
from jobsieve.functions.urls import dedup_key, with_resolved_url


def _t(spark, folder, name):
    return tables.read_table(spark, folder, name)


def _inputs(spark, folder) -> batch.Inputs:
    return batch.Inputs.read(spark, folder)


def _scratch(spark, name: str) -> str:
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def _latest(spark, folder, run_id=None) -> batch.Inputs:
    inputs = _inputs(spark, folder)
    rid = batch.latest_run_id(inputs.landing) if run_id is None else run_id
    return inputs.for_run(rid)


# ---------------------------------------------------------------- landing
def landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated landing table and return it."""
    out = _scratch(spark, "landing_dedup")
    dedup_landing(_t(spark, folder, tables.LANDING_PAGES)).write.parquet(out)
    return spark.read.parquet(out)


def fetch_outcome(spark, folder):
    inputs = _inputs(spark, folder)
    return outcome_of(inputs.fetches(), inputs.config).select("fetch_id", "run_id", "source", "page_no", "outcome")


def late_landings(spark, folder, max_lag_seconds: int = 24 * 3600):
    return fetches.late_landings(_inputs(spark, folder).fetches(), max_lag_seconds)


def run_completeness(spark, folder):
    inputs = _inputs(spark, folder)
    return fetches.run_completeness(inputs.landing, inputs.registry)


def fetch_health_by_source(spark, folder):
    inputs = _inputs(spark, folder)
    outcomes = outcome_of(inputs.fetches(), inputs.config)
    return fetches.fetch_health_by_source(outcomes, inputs.registry)


def approx_fetch_lag_quantiles(spark, folder):
    return fetches.fetch_lag_quantiles(_inputs(spark, folder).fetches())


# Reference SQL (DuckDB dialect) of ``source_config_join``; the tests compare with it.
SOURCE_CONFIG_JOIN_SQL = """
SELECT r.priority, r.source, r.base_url, c.family,
       CASE WHEN c.company = '' THEN 'Desconhecida' ELSE c.company END AS company,
       c.source IS NOT NULL AS has_extractor
FROM source_registry r LEFT JOIN extractor_config c ON r.source = c.source
"""


def source_config_join(spark, folder):
    reg = _t(spark, folder, tables.SOURCE_REGISTRY)
    cfg = _t(spark, folder, tables.EXTRACTOR_CONFIG).select(
        "source", "family", "company", F.lit(True).alias("_has")
    )
    j = reg.join(F.broadcast(cfg), "source", "left")
    return j.select(
        "priority", "source", "base_url", "family",
        F.when(F.col("company") == "", F.lit(vocab.UNKNOWN_COMPANY)).otherwise(F.col("company")).alias("company"),
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_extractor"),
    )


# ---------------------------------------------------------------- extraction
def _anchors(inputs):
    """Anchors of every delivered page, one row per (fetch_id, pos): copies of a fetch collapse here."""
    return extract.html_anchors(inputs.deliveries(), inputs.config).dropDuplicates(["fetch_id", "pos"])


def _links(spark, folder):
    inputs = _inputs(spark, folder)
    return extract.anchor_links(_anchors(inputs)), inputs


def html_anchors(spark, folder):
    inputs = _inputs(spark, folder)
    return _anchors(inputs).select("fetch_id", "source", "pos", "title", "href")


def anchor_links(spark, folder):
    links, _ = _links(spark, folder)
    return links.select("fetch_id", "pos", "href", "resolved_url", "dedup_key")


_LINK_COLS = ["fetch_id", "source", "pos", "title", "href", "resolved_url", "dedup_key"]


def anchor_prefilter(spark, folder):
    links, inputs = _links(spark, folder)
    return extract.anchor_prefilter(links, inputs.config).select(*_LINK_COLS)


def payload_dedup(spark, folder):
    links, inputs = _links(spark, folder)
    return extract.payload_dedup(extract.anchor_prefilter(links, inputs.config)).select(*_LINK_COLS)


def html_job_cards(spark, folder):
    inputs = _inputs(spark, folder)
    cards = extract.html_job_cards(inputs.deliveries(), inputs.config).dropDuplicates(["fetch_id", "pos"])
    return cards.select("fetch_id", "pos", "href", "title", "card_text")


def card_candidates(spark, folder):
    inputs = _inputs(spark, folder)
    cards = extract.html_job_cards(inputs.deliveries(), inputs.config)
    return extract.card_candidates(cards, inputs.config).select("fetch_id", "pos", "title", "url", "description")


def rss_items(spark, folder):
    inputs = _inputs(spark, folder)
    return extract.rss_candidates(inputs.deliveries(), inputs.config).select("fetch_id", "pos", "title", "url")


def json_feed_items(spark, folder):
    inputs = _inputs(spark, folder)
    return extract.feed_candidates(inputs.deliveries(), inputs.config).select(
        "fetch_id", "pos", "title", "url", "company", "location"
    )


def json_paged_items(spark, folder):
    inputs = _inputs(spark, folder)
    return extract.paged_candidates(inputs.deliveries(), inputs.config).select(
        "run_id", "page_no", "pos", "title", "location", "url"
    )


def shared_pages_anchors(spark, folder):
    pages = _t(spark, folder, tables.PAGES)
    a = extract_anchors(pages, "html", ["page_id", "url"])
    r = with_resolved_url(a, "url", "href", "resolved_url")
    return r.select("page_id", "pos", "title", "href", "resolved_url", dedup_key(F.col("resolved_url")).alias("dedup_key"))


def approx_distinct_links_per_source(spark, folder):
    links, _ = _links(spark, folder)
    return sketches.approx_distinct_links(links)


_CAND_COLS = ["run_id", "source", "priority", "page_no", "pos", "title", "company", "location", "description", "url"]


def extracted_candidates(spark, folder):
    return batch.candidates(_inputs(spark, folder)).select(*_CAND_COLS)


def job_keys(spark, folder):
    c = batch.candidates(_inputs(spark, folder)).withColumn("title", normalize_title(F.col("title")))
    return batch.with_keys(c).select("run_id", "source", "page_no", "pos", "title", "job_id", "hash")


# ---------------------------------------------------------------- classification
_KEY = ["run_id", "source", "page_no", "pos"]


def classify_candidates(spark, folder):
    """Verdict on every extracted candidate as extracted (raw title)."""
    c = batch.candidates(_inputs(spark, folder))
    return classify(c).select(*_KEY, "title", "is_valid", "reason", "validity_score")


def validity_score(spark, folder):
    c = batch.candidates(_inputs(spark, folder))
    return classify(c).select(*_KEY, "title", "description", "url", "validity_score")


def pass_two(spark, folder):
    v = batch.classified(batch.candidates(_inputs(spark, folder)))
    return v.select(*_CAND_COLS, "is_valid", "reason", "validity_score", "score")


def _run_verdicts(spark, folder, run_id=None):
    return batch.classified(batch.candidates(_latest(spark, folder, run_id)))


def rank_jobs(spark, folder, run_id=None):
    return batch.rank_jobs(_run_verdicts(spark, folder, run_id))


def top_jobs(spark, folder, run_id=None, n: int = 5):
    return batch.top_jobs(_run_verdicts(spark, folder, run_id), n)


def reject_samples(spark, folder, run_id=None, n: int = 8):
    return batch.reject_samples(_run_verdicts(spark, folder, run_id), n)


def rejects_by_reason(spark, folder, run_id=None):
    return batch.rejects_by_reason(_run_verdicts(spark, folder, run_id))


def rejects_sink(spark, folder, run_id=None):
    """Write the run's rejected candidates as JSON Lines in arrival order; return them."""
    out = _scratch(spark, "rejected")
    rows = batch.rejects(_run_verdicts(spark, folder, run_id)).orderBy(*batch.ARRIVAL)
    rows.select("title", "source", "reason", "url").write.json(out)
    return rows


def empty_batch_gate(spark, folder, run_id=None):
    """Raw candidates per source of a run; raises ``EmptyBatch`` if there is none at all."""
    raw = pass_one(batch.candidates(_latest(spark, folder, run_id)))
    batch.gate(raw)
    return raw.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("n_raw"))


# ---------------------------------------------------------------- runs and store merges
def insert_new(spark, folder, run_id=None):
    """Merge one run's key-bearing candidates (scored, unclassified) into a new store; return outcomes.

    The numbers of inserted and duplicate rows per source go to a table beside the store.
    """
    run = _latest(spark, folder, run_id)
    rid = run.landing.select("run_id").first()
    c = batch.candidates(run).withColumn("title", normalize_title(F.col("title")))
    c = c.withColumn("score", relevance_score(F.col("title"), F.col("source"), F.col("url")))
    store = JobStore(spark, _scratch(spark, "store"), seed=tables.table_path(folder, tables.JOB_STORE))
    ranked = c.withColumn("rank", F.struct(
        F.col("run_id"), (-F.col("score")).alias("neg_score"),
        F.coalesce(F.col("priority"), F.lit(batch.UNREGISTERED_PRIORITY)).alias("priority"),
        F.col("page_no"), F.col("pos"), F.col("fetch_id"),
    ))
    outcomes = batch.insert_outcomes(ranked, store.read()).cache()
    store.append(batch.store_rows(outcomes), run_id=rid[0] if rid else None)
    outcomes.groupBy("source", "outcome").count().write.parquet(_scratch(spark, "insert_counts"))
    return outcomes.select("run_id", "source", "page_no", "pos", "job_id", "hash", "score", "outcome")


def _report(spark, folder, run_id=None):
    run = _latest(spark, folder, run_id)
    verdicts = batch.classified(batch.candidates(run)).cache()
    outcomes = batch.insert_outcomes(batch.ranked(verdicts), _t(spark, folder, tables.JOB_STORE))
    return batch.source_report(run, verdicts, outcomes)


def source_report(spark, folder, run_id=None):
    return _report(spark, folder, run_id)


def report_totals(spark, folder, run_id=None):
    return batch.report_totals(_report(spark, folder, run_id))


def failure_summary(spark, folder, run_id=None):
    return batch.failure_summary(_report(spark, folder, run_id))


def run_summary(spark, folder):
    """Every run, merged in run order against the stored jobs."""
    inputs = _inputs(spark, folder)
    verdicts = batch.classified(batch.candidates(inputs)).cache()
    outcomes = batch.insert_outcomes(batch.ranked(verdicts), _t(spark, folder, tables.JOB_STORE))
    return batch.run_summary(batch.source_report(inputs, verdicts, outcomes))


def source_status_trend(spark, folder):
    """When each source broke and recovered: fetch status and candidates per run."""
    inputs = _inputs(spark, folder)
    return batch.source_status_trend(inputs, materialize(batch.candidates(inputs)))


def listing_history(spark, folder):
    """When each link of a source first and last appeared, and since when it is gone."""
    inputs = _inputs(spark, folder)
    return listings.listing_history(inputs.landing, batch.candidates(inputs), inputs.config)


def vacancy_lifetime_by_source(spark, folder):
    """How long the vacancies of each source stay listed; those still open count as unfinished."""
    return listings.vacancy_lifetime_by_source(listing_history(spark, folder))


def reposted_vacancies(spark, folder):
    """Adverts that a source posts again later under a new link."""
    inputs = _inputs(spark, folder)
    return listings.reposted_vacancies(inputs.landing, batch.candidates(inputs), inputs.config)


def missed_vacancies(spark, folder):
    """Reviewed vacancies that extraction never yields, with the step that loses them."""
    inputs = _inputs(spark, folder)
    labels = _t(spark, folder, tables.REVIEW_LABELS)
    return listings.missed_vacancies(labels, inputs.deliveries(), batch.candidates(inputs), inputs.registry, inputs.config)


def duplicate_rate_by_source(spark, folder):
    """How much each source repeats what the store or an earlier run already held."""
    valid = batch.ranked(batch.classified(batch.candidates(_inputs(spark, folder))))
    return batch.duplicate_rate_by_source(batch.insert_outcomes(valid, _t(spark, folder, tables.JOB_STORE)))


def batch_run(spark, folder, run_id=None):
    """Run the latest batch end to end into a new store seeded with the stored jobs."""
    store = JobStore(spark, _scratch(spark, "store"), seed=tables.table_path(folder, tables.JOB_STORE))
    result = batch.batch_run(spark, _inputs(spark, folder), store, _scratch(spark, "batch"), run_id=run_id)
    return result.report


def late_page_recovery(spark, folder, grace_hours: float = recovery.GRACE_HOURS):
    """Merge runs with late pages again into a new store seeded with the stored jobs; return what these pages brought."""
    store = JobStore(spark, _scratch(spark, "store"), seed=tables.table_path(folder, tables.JOB_STORE))
    return recovery.recover_late_pages(_inputs(spark, folder), store, _scratch(spark, "late_pages"), grace_hours)


# ---------------------------------------------------------------- store
def _store(spark, folder):
    return _t(spark, folder, tables.JOB_STORE)


def title_normalize(spark, folder):
    return store_ops.title_normalize(_store(spark, folder))


def store_title_drift(spark, folder):
    return store_ops.store_title_drift(_store(spark, folder))


def store_key_audit(spark, folder):
    return store_ops.store_key_audit(_store(spark, folder))


def cross_source_duplicates(spark, folder):
    return store_ops.cross_source_duplicates(_store(spark, folder))


def store_count(spark, folder):
    return store_ops.store_count(_store(spark, folder))


def store_source_profile(spark, folder):
    return store_ops.store_source_profile(_store(spark, folder))


def publish_backlog_by_source(spark, folder):
    return store_ops.publish_backlog_by_source(_store(spark, folder))


def publish_queue(spark, folder, n: int = 20):
    return store_ops.publish_queue(_store(spark, folder), n)


def publish_latency_by_source(spark, folder):
    return store_ops.publish_latency_by_source(_store(spark, folder), _t(spark, folder, tables.PUBLISH_MARKS))


def apply_publish_marks(spark, folder):
    """Rewrite a store seeded with the stored jobs with the marks applied, in one commit."""
    store = JobStore(spark, _scratch(spark, "store"), seed=tables.table_path(folder, tables.JOB_STORE))
    marked = store_ops.apply_publish_marks(store.read(), _t(spark, folder, tables.PUBLISH_MARKS))
    store.rewrite(marked)
    return store.read()


def unknown_publish_marks(spark, folder):
    """Write the marks that point at no stored job to a quarantine table; return them."""
    out = _scratch(spark, "quarantine")
    q = store_ops.unknown_publish_marks(_t(spark, folder, tables.PUBLISH_MARKS), _store(spark, folder))
    q.write.parquet(out)
    return spark.read.parquet(out)


def store_export(spark, folder):
    """Write the JSON array export of the whole store; return its rows in order."""
    store = _store(spark, folder)
    batch.export_store(store, _scratch(spark, "export"))
    return store_ops.store_export(store)


def purge_preview(spark, folder):
    return store_ops.purge_preview(_store(spark, folder))


def retro_cleanup(spark, folder):
    """Delete stored jobs failing today's rules in one rewrite, re-export; return the kept store."""
    store = JobStore(spark, _scratch(spark, "store"), seed=tables.table_path(folder, tables.JOB_STORE))
    kept = store_ops.classify_store(store.read()).filter(F.col("is_valid")).select(*STORE_COLUMNS)
    store.rewrite(kept)
    batch.export_store(store.read(), _scratch(spark, "export"))
    return store.read()


def store_migration(spark, folder):
    """Rewrite a store seeded with the stored jobs under today's rules, in one commit; return what became of each row."""
    store = JobStore(spark, _scratch(spark, "store"), seed=tables.table_path(folder, tables.JOB_STORE))
    migrated = migration.migrate_store(store.read())
    store.rewrite(migration.migrated_rows(migrated))
    return migrated.select("job_id", "new_job_id", "new_hash", "new_title", "new_score", "kept")


def is_real_job(spark, folder):
    v = store_ops.classify_store(_store(spark, folder))
    return v.select("job_id", F.col("is_valid").alias("is_real_job"))


def _flag(name):
    def job(spark, folder):
        return store_ops.store_flags(_store(spark, folder)).select("job_id", name)

    job.__name__ = name
    job.__doc__ = f"``{name}`` of every stored job."
    return job


is_template = _flag("is_template")
is_filter_chip = _flag("is_filter_chip")
is_category = _flag("is_category")
is_location_filter = _flag("is_location_filter")
is_organization = _flag("is_organization")
is_procurement = _flag("is_procurement")
is_institutional = _flag("is_institutional")
role_evidence = _flag("role_evidence")
url_evidence = _flag("url_evidence")


def relevance_score_of_store(spark, folder):
    return store_ops.rescore_store(_store(spark, folder))


def role_demand_by_month(spark, folder):
    return store_ops.role_demand_by_month(_store(spark, folder))


def score_drift_by_source(spark, folder):
    return store_ops.score_drift_by_source(_store(spark, folder))


# ---------------------------------------------------------------- reviews
def review_agreement(spark, folder):
    return reviews.review_agreement(_t(spark, folder, tables.REVIEW_LABELS))


def latest_review_verdict(spark, folder):
    return reviews.latest_review_verdict(_t(spark, folder, tables.REVIEW_LABELS))


def rule_precision_by_source(spark, folder):
    return reviews.rule_precision_by_source(
        _t(spark, folder, tables.REVIEW_LABELS), _t(spark, folder, tables.EXTRACTOR_CONFIG)
    )


def junk_phrase_suggestions(spark, folder, min_junk: int = 5):
    return suggestions.junk_phrase_suggestions(_t(spark, folder, tables.REVIEW_LABELS), _store(spark, folder), min_junk)


def link_hint_suggestions(spark, folder):
    return suggestions.link_hint_suggestions(
        _t(spark, folder, tables.REVIEW_LABELS), _t(spark, folder, tables.SOURCE_REGISTRY), _t(spark, folder, tables.EXTRACTOR_CONFIG)
    )


def vacancy_link_classifier(spark, folder):
    return reviews.vacancy_link_classifier(_t(spark, folder, tables.REVIEW_LABELS))


# ---------------------------------------------------------------- streams
def stream_landing_dedup(spark, folder):
    """Stream the landing table into a deduplicated table; return that table after the stream drains."""
    from jobsieve.streaming import landing as sl

    out, ckpt = _scratch(spark, "landing_stream"), _scratch(spark, "ckpt")
    stream = sl.landing_table_stream(spark, folder)
    sl.start_landing_dedup(stream, out, ckpt).awaitTermination()
    return spark.read.schema(sl.LANDING_SCHEMA).parquet(out).select(*sl.DEDUP_COLUMNS)


def stream_fetch_counts_hourly(spark, folder):
    """Dedup stream feeding a streaming hourly count; return the final counts."""
    from jobsieve.streaming import landing as sl

    dedup, counts = _scratch(spark, "landing_stream"), _scratch(spark, "hourly")
    stream = sl.landing_table_stream(spark, folder)
    sl.start_landing_dedup(stream, dedup, _scratch(spark, "ckpt")).awaitTermination()
    deduped = spark.readStream.schema(sl.LANDING_SCHEMA).parquet(dedup)
    sl.start_hourly_counts(deduped, counts, _scratch(spark, "ckpt")).awaitTermination()
    return sl.latest_counts(spark, counts)


def streaming_landing_ingest(spark, folder, flush_at_end: bool = True):
    """Ingest the landing stream into a store seeded with the stored jobs; return rows added per run."""
    from jobsieve.streaming import ingest
    from jobsieve.streaming import landing as sl

    store = JobStore(spark, _scratch(spark, "store"), seed=tables.table_path(folder, tables.JOB_STORE))
    inputs = _inputs(spark, folder)
    merger = ingest.RunMerger(spark, store, inputs.registry, inputs.config, _scratch(spark, "ingest_landing"))
    stream = sl.landing_table_stream(spark, folder)
    ingest.start_ingest(stream, merger, _scratch(spark, "ckpt")).awaitTermination()
    if flush_at_end:
        merger.merge_completed(flush=True)
        merger.merge_late_pages()
    seed_ids = _store(spark, folder).select("job_id")
    added = store.read().join(seed_ids, "job_id", "left_anti")
    return added.groupBy("source").agg(F.count(F.lit(1)).cast("bigint").alias("n_inserted"))


def _ingest(spark, folder, store, checkpoint, landing_copy, after_commit=None):
    """One start of the landing ingest into ``store``; returns the finished (or failed) query."""
    from jobsieve.streaming import ingest
    from jobsieve.streaming import landing as sl

    inputs = _inputs(spark, folder)
    merger = ingest.RunMerger(spark, store, inputs.registry, inputs.config, landing_copy, after_commit=after_commit)
    stream = sl.landing_table_stream(spark, folder)
    return merger, ingest.start_ingest(stream, merger, checkpoint)


def resume_after_stop(spark, folder):
    """Restart drill: stop the ingest right after its first store commit, resume it, compare.

    The stop falls between the store commit and the stream's own commit of
    the micro-batch, the point where a restart replays work already written.
    The resumed ingest must leave the store exactly as an uninterrupted one:
    per source, the rows (by ``job_id`` and ``hash``) only one of the two
    stores holds are counted, and ``same`` is true when there are none.
    """
    from pyspark.errors import StreamingQueryException

    from jobsieve.streaming.ingest import IngestStopped

    seed = tables.table_path(folder, tables.JOB_STORE)

    def stop_once(runs):
        raise IngestStopped(f"stopped after merging runs {runs}")

    resumed = JobStore(spark, _scratch(spark, "store"), seed=seed)
    ckpt, landing_copy = _scratch(spark, "ckpt"), _scratch(spark, "ingest_landing")
    _, query = _ingest(spark, folder, resumed, ckpt, landing_copy, after_commit=stop_once)
    try:
        query.awaitTermination()
    except StreamingQueryException:
        pass
    merger, query = _ingest(spark, folder, resumed, ckpt, landing_copy)
    query.awaitTermination()
    merger.merge_completed(flush=True)

    straight = JobStore(spark, _scratch(spark, "store"), seed=seed)
    merger, query = _ingest(spark, folder, straight, _scratch(spark, "ckpt"), _scratch(spark, "ingest_landing"))
    query.awaitTermination()
    merger.merge_completed(flush=True)

    a = resumed.read().select("source", "job_id", "hash", F.lit(True).alias("_in_resumed"))
    b = straight.read().select("source", "job_id", "hash", F.lit(True).alias("_in_straight"))
    both = a.join(b, ["source", "job_id", "hash"], "full_outer")
    per_source = both.groupBy("source").agg(
        F.count("_in_resumed").cast("bigint").alias("n_resumed"),
        F.count("_in_straight").cast("bigint").alias("n_uninterrupted"),
        F.count(F.when(F.col("_in_straight").isNull(), 1)).cast("bigint").alias("n_only_resumed"),
        F.count(F.when(F.col("_in_resumed").isNull(), 1)).cast("bigint").alias("n_only_uninterrupted"),
    )
    return per_source.withColumn(
        "same", (F.col("n_only_resumed") == 0) & (F.col("n_only_uninterrupted") == 0)
    )
