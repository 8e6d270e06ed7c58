"""What became of listed links: when vacancies appeared and went, which came back under new links, and which ones extraction never found."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions import keys
from jobsieve.functions.text import normalize_title
from jobsieve.functions.urls import dedup_key, with_resolved_url
from jobsieve.operators import extract
from jobsieve.operators.classify import pass_two
from jobsieve.operators.reviews import latest_review_verdict
from jobsieve.plans.session import materialize
from jobsieve.sources.feeds import json_feed_entries, json_postings, rss_entries

DAY_MICROS = 86_400_000_000


def _with_link(rows: DataFrame, config: DataFrame) -> DataFrame:
    """Rows with ``link``: their url, without its query unless the source tells links apart by it."""
    full = F.broadcast(config.select(F.col("source").alias("_source"), "dedup_full_url"))
    link = F.when(F.col("dedup_full_url"), F.col("url")).otherwise(dedup_key(F.col("url")))
    return rows.join(full, F.col("source") == F.col("_source"), "left").withColumn("link", link).drop("_source", "dedup_full_url")


def _run_times(landing: DataFrame) -> DataFrame:
    """When each source's part of each run started."""
    return landing.groupBy("source", "run_id").agg(F.min("fetched_at").alias("started"))


def listing_history(landing: DataFrame, candidates: DataFrame, config: DataFrame) -> DataFrame:
    """For every link that a source ever listed: runs that had it, first and last time seen, and since when it is gone.

    ``candidates`` are the extracted candidates of all runs.  A run's time is
    the source's earliest fetch in it.  A link is gone from the first later run
    in which the source has any candidate at all, so a failed or empty fetch
    closes nothing.  ``is_vacancy`` tells whether the rules accept the link in
    any run.
    """
    cands = materialize(candidates)
    keyed = cands.select("source", "run_id", "url", F.lit(False).alias("valid")).unionByName(
        pass_two(cands).filter("is_valid").select("source", "run_id", "url", F.lit(True).alias("valid"))
    )
    listed = _with_link(keyed, config).groupBy("source", "link", "run_id").agg(F.max("valid").alias("valid"))

    in_order = Window.partitionBy("source").orderBy("started", "run_id")  # one row for each run of a source
    runs = cands.select("source", "run_id").distinct().join(_run_times(landing), ["source", "run_id"]).withColumn("next", F.lead("started").over(in_order))
    seen = F.struct("started", "run_id", "next")
    return listed.join(runs, ["source", "run_id"]).groupBy("source", "link").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("started").alias("first_seen"),
        F.max("started").alias("last_seen"),
        F.max(seen)["next"].alias("gone_since"),
        F.max("valid").alias("is_vacancy"),
    )


def reposted_vacancies(landing: DataFrame, candidates: DataFrame, config: DataFrame) -> DataFrame:
    """Adverts that a source posted again in a later run under a new link.

    An advert is a source, normalised title and company; the store's key
    ignores the link, so it drops these as duplicates.  A link is posted in
    the first run that lists it: one that merely stays listed is no repost,
    and links that first appear in one run are one posting.
    """
    advert = ["source", "title", "company"]
    cands = materialize(candidates)
    rows = cands.withColumn("title", normalize_title(F.col("title"))).select(*advert, "url", "run_id")
    posted = _with_link(rows, config).join(_run_times(landing), ["source", "run_id"]).groupBy(*advert, "link").agg(
        F.min(F.struct("started", "run_id")).alias("run")
    )
    postings = posted.groupBy(*advert, "run").agg(F.count(F.lit(1)).alias("n_links")).withColumn("valid", F.lit(False))
    # Of the rules only one flag for each advert is needed, so accepted candidates join the last step, without links and runs.
    accepted = pass_two(cands).filter("is_valid and source is not null and run_id is not null").select(*advert, F.lit(True).alias("valid"))
    return postings.unionByName(accepted, allowMissingColumns=True).groupBy(*advert).agg(
        F.sum("n_links").alias("n_links"),
        F.count("run").alias("n_postings"),
        F.min("run.started").alias("first_posted"),
        F.max("run.started").alias("last_posted"),
        F.max("valid").alias("is_vacancy"),
    ).filter("n_postings > 1").select(
        *advert, keys.job_id(*map(F.col, advert)).alias("job_id"), "n_links", "n_postings", "first_posted", "last_posted", "is_vacancy"
    )


def vacancy_lifetime_by_source(history: DataFrame) -> DataFrame:
    """How long each source keeps a vacancy listed, by the product-limit estimate.

    A vacancy that is still listed says only that it lasts longer than so far,
    so it counts among those at risk up to its age and never as closed.
    """
    end = F.coalesce("gone_since", "last_seen")
    ages = history.filter("is_vacancy").select("source", (F.unix_micros(end) - F.unix_micros("first_seen")).alias("age"), F.col("gone_since").isNotNull().cast("int").alias("closed"))
    by_age = ages.groupBy("source", "age").agg(F.count(F.lit(1)).alias("n"), F.sum("closed").alias("closed"))
    older = Window.partitionBy("source").orderBy(F.desc("age"))
    younger = Window.partitionBy("source").orderBy("age")
    # The last factor can be 0, so factors are multiplied and no logarithms added.
    listed = by_age.withColumn("at_risk", F.sum("n").over(older)).withColumn("listed", F.product(1 - F.col("closed") / F.col("at_risk")).over(younger))
    half = (F.col("closed") > 0) & (F.col("listed") <= 0.5 + 1e-9)
    month = F.when(F.col("age") <= 30 * DAY_MICROS, F.col("listed"))
    return listed.groupBy("source").agg(
        F.sum("n").alias("n_vacancies"),
        F.sum("closed").alias("n_closed"),
        (F.min(F.when(half, F.col("age"))) / DAY_MICROS).alias("median_days"),
        F.coalesce(F.min(month), F.lit(1.0)).alias("listed_30d"),
    )


def _with_url(links: DataFrame, url: str) -> DataFrame:
    """Links with ``url`` ready for a join.

    It leaves through a generator: a join on it would otherwise be pushed below
    the step that resolves links, with that long expression copied into it.
    """
    return links.select(*(c for c in links.columns if c != "url"), F.inline(F.array(F.struct(F.col(url).alias("url")))))


def _listings(landing: DataFrame, wanted: DataFrame, config: DataFrame) -> DataFrame:
    """Where the ``wanted`` (source, url) are listed: source, url, and whether the listing passes the source's filters.

    Anchors are cut down to the wanted ones first, so the filters run on few rows.
    """
    config = extract.with_extractor_flags(config)
    links = _with_url(extract.anchor_links(extract.html_anchors(landing, config)), "resolved_url")
    anchors = materialize(links.join(wanted, ["source", "url"], "left_semi"))
    cards = _with_url(extract.cards_in_place(extract.html_job_cards(landing, config), config), "url").join(wanted, ["source", "url"], "left_semi")

    def pages(family: str) -> DataFrame:
        return extract.configured_fetches(landing, config, [family])

    columns = ["source", "url", "passes"]
    parts = [
        anchors.withColumn("passes", F.lit(False)).select(*columns),
        extract.anchor_prefilter(anchors, config).withColumn("passes", F.lit(True)).select(*columns),
        cards.withColumn("passes", F.lit(True)).select(*columns),
        rss_entries(pages("RSS"), ("source",)).select(*columns),
        json_feed_entries(pages("JSON"), ("source",)).select(*columns),
        json_postings(pages("PAGED").dropDuplicates(["fetch_id"])).select(*columns),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("source", "url").agg(F.max("passes").alias("passes"))


def missed_vacancies(labels: DataFrame, landing: DataFrame, candidates: DataFrame, registry: DataFrame, config: DataFrame) -> DataFrame:
    """Links that reviewers confirmed as vacancies but extraction never yields, and the step that loses them.

    ``lost_at`` is ``no_parser`` (the source has no extractor), ``absent`` (no
    page that is read lists the link), ``filter`` (the source's title, link or
    place filters drop every listing) or ``dedup`` (an earlier link of the page
    took its key).
    """
    confirmed = latest_review_verdict(labels).filter("is_vacancy").select("source", "href")
    reviewed = with_resolved_url(confirmed.join(F.broadcast(registry.select("source", "base_url")), "source"), "base_url", "href", "url")
    found = candidates.select("source", "url").distinct()
    missed = materialize(_with_url(reviewed.select("source", "href", "url"), "url").join(found, ["source", "url"], "left_anti"))
    listed = _listings(landing, missed.select("source", "url").distinct(), config)
    configured = F.broadcast(config.select("source", F.lit(True).alias("configured")))
    lost_at = (
        F.when(F.col("configured").isNull(), "no_parser")
        .when(F.col("passes").isNull(), "absent")
        .when(F.col("passes"), "dedup")
        .otherwise("filter")
    )
    return missed.join(listed, ["source", "url"], "left").join(configured, "source", "left").select("source", "href", "url", lost_at.alias("lost_at"))
