"""From deduplicated fetches to the candidates of every source family.

Families (``extractor_config.family``):

* ``G``: any anchor; a missing href means the page itself.
* ``H``: anchors whose href is present and carries the url hint.
* ``A``: anchors with an href attribute, optionally with a url hint.
* ``CARD``: detail links plus the text of the card around them.
* ``RSS``, ``JSON``, ``PAGED``: feed items and API postings.

The configuration and the registry are dimensions of one row per source,
broadcast into every join, so extraction never shuffles the page bodies.

Extraction reads the landing rows as delivered, repeated deliveries
included: a page body is parsed where it is scanned, and only the small
rows it yields are shuffled.  The copies of a fetch are equal, so they
yield equal rows, and every family ends in a first-per-key step grouped by
``fetch_id`` that collapses them.  Only the paged API, whose stop rule
looks across the pages of a run, deduplicates its own (few) pages first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.functions import vocab
from jobsieve.functions.text import strip_ws
from jobsieve.functions.urls import dedup_key, with_resolved_url
from jobsieve.sources.cards import job_cards
from jobsieve.sources.feeds import first_per_key, json_feed_items, json_paged_items, rss_items
from jobsieve.sources.html import extract_anchors

HTML_FAMILIES = ["G", "H", "A", "CARD"]
CANDIDATE_COLUMNS = [
    "fetch_id", "run_id", "source", "priority", "page_no", "pos", "title", "company",
    "location", "description", "url",
]


def with_extractor_flags(config: DataFrame) -> DataFrame:
    """Add ``classify_in_extractor``: HTML sources check raw titles while extracting.

    Sources that screen titles with their own junk list, and the feed and
    API families, pass every extracted item on unchecked.
    """
    return config.withColumn(
        "classify_in_extractor",
        F.col("family").isin(HTML_FAMILIES) & (F.coalesce(F.size("junk_fragments"), F.lit(0)) == 0),
    )


def configured_fetches(landing_rows: DataFrame, config: DataFrame, families) -> DataFrame:
    """Fetches with a usable body (status below 400) of the given families, with their config.

    The families' source names (the configuration has one row per source)
    become a literal filter, so the scan skips the pages of other families.
    """
    cfg = config.filter(F.col("family").isin(list(families)) & F.col("source").isNotNull())
    sources = sorted(r.source for r in cfg.select("source").collect())
    ok = landing_rows.filter(
        F.col("source").isin(sources) & (F.col("http_status") < 400) & F.col("body").isNotNull()
    )
    return ok.join(F.broadcast(cfg), "source")


def html_anchors(landing_rows: DataFrame, config: DataFrame) -> DataFrame:
    """Every closed anchor of each HTML page: ``fetch_id, source, pos, title, href`` (+ page columns)."""
    pages = configured_fetches(landing_rows, config, HTML_FAMILIES)
    return extract_anchors(
        pages, "body", ["fetch_id", "run_id", "source", "source_url", "page_no", "family"]
    )


def anchor_links(anchors: DataFrame) -> DataFrame:
    """Anchors with the href resolved against the page url and the per-page dedup key."""
    resolved = with_resolved_url(anchors, "source_url", "href", "resolved_url")
    return resolved.withColumn("dedup_key", dedup_key(F.col("resolved_url")))


def anchor_prefilter(links: DataFrame, config: DataFrame) -> DataFrame:
    """Apply each source's link filters (hint, exclusions, title length, junk) to its anchors."""
    cfg = F.broadcast(
        config.select(
            "source", "url_hint", "hint_scope", "min_title_len", "excluded_hrefs",
            "junk_fragments", "dedup_full_url", "classify_in_extractor",
        )
    )
    df = links.filter(F.col("family") != "CARD").join(cfg, "source")
    href = F.col("href")
    hint = F.col("url_hint")
    scoped = (
        F.when(F.col("hint_scope") == "resolved", F.col("resolved_url"))
        .when(F.col("hint_scope") == "raw_lower", F.lower(href))
        .otherwise(href)
    )
    hint_ok = hint.isNull() | F.coalesce(scoped.contains(hint), F.lit(False))
    family_ok = (
        F.when(F.col("family") == "G", F.lit(True))
        .when(F.col("family") == "H", href.isNotNull() & (href != "") & hint_ok)
        .when(F.col("family") == "A", href.isNotNull() & hint_ok)
        .otherwise(F.lit(False))
    )
    lower_href = F.lower(F.coalesce(href, F.lit("")))
    lower_title = F.lower(F.col("title"))
    keep = (
        (F.col("title") != "")
        & family_ok
        & ~F.exists(F.coalesce("excluded_hrefs", F.array().cast("array<string>")), lambda x: lower_href.contains(x))
        & (F.col("min_title_len").isNull() | (F.length("title") >= F.col("min_title_len")))
        & ~F.exists(F.coalesce("junk_fragments", F.array().cast("array<string>")), lambda x: lower_title.contains(x))
    )
    return df.filter(keep).select(*links.columns, "dedup_full_url")


def payload_dedup(prefiltered: DataFrame) -> DataFrame:
    """First anchor (lowest pos) per page and dedup key, whatever later rules say of it.

    Sources with ``dedup_full_url`` key on the whole resolved url.
    """
    keyed = prefiltered.withColumn(
        "_key",
        F.when(F.col("dedup_full_url"), F.col("resolved_url")).otherwise(F.col("dedup_key")),
    )
    return first_per_key(keyed, ["fetch_id", "_key"], ["pos"]).drop("_key")


def html_job_cards(landing_rows: DataFrame, config: DataFrame) -> DataFrame:
    """Detail links of CARD pages with their card text: ``fetch_id, pos, href, title, card_text`` (+ page columns)."""
    pages = configured_fetches(landing_rows, config, ["CARD"])
    return job_cards(pages, ("run_id", "source", "source_url", "page_no"))


def cards_in_place(cards: DataFrame, config: DataFrame) -> DataFrame:
    """Titled card links whose card names an allowed place, with their resolved ``url``."""
    df = cards.join(F.broadcast(config.select("source", "location_hints")), "source")
    df = with_resolved_url(df, "source_url", "href", "url")
    lowered = F.lower(F.col("card_text"))
    return df.filter((F.col("title") != "") & F.exists("location_hints", lambda h: lowered.contains(h)))


def card_candidates(cards: DataFrame, config: DataFrame) -> DataFrame:
    """Card links whose card names an allowed place; description = first 400 characters of the card."""
    kept = cards_in_place(cards, config).withColumn("_key", dedup_key(F.col("url")))
    first = first_per_key(kept, ["fetch_id", "_key"], ["pos"]).drop("_key")
    return first.withColumn(
        "description", F.substring("card_text", 1, vocab.CARD_DESCRIPTION_CHARS)
    )


def rss_candidates(landing_rows: DataFrame, config: DataFrame) -> DataFrame:
    fetches = configured_fetches(landing_rows, config, ["RSS"])
    return rss_items(fetches, ("run_id", "source", "page_no"))


def feed_candidates(landing_rows: DataFrame, config: DataFrame) -> DataFrame:
    fetches = configured_fetches(landing_rows, config, ["JSON"])
    return json_feed_items(fetches, ("run_id", "source", "page_no"))


def paged_candidates(landing_rows: DataFrame, config: DataFrame) -> DataFrame:
    # The stop rule runs over the pages of a run, so each page must appear once.
    fetches = configured_fetches(landing_rows, config, ["PAGED"]).dropDuplicates(["fetch_id"])
    return json_paged_items(fetches)


def extracted_candidates(
    landing_rows: DataFrame, registry: DataFrame, config: DataFrame
) -> DataFrame:
    """All candidates of every family in one table, repeats kept, before classification.

    Columns: run_id, source, priority, page_no, pos, title, company,
    location, description, url, plus ``classify_in_extractor`` of the source.
    Arrival order is (run_id, priority, page_no, pos).
    """
    config = with_extractor_flags(config)
    cfg = config.select(
        "source",
        F.col("company").alias("_cfg_company"),
        F.col("default_location").alias("_cfg_location"),
        F.col("classify_in_extractor").alias("_cfg_check"),
    )
    links = anchor_links(html_anchors(landing_rows, config))
    html = payload_dedup(anchor_prefilter(links, config)).select(
        "fetch_id", "run_id", "source", "page_no", "pos", "title",
        F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("string").alias("location"),
        F.col("title").alias("description"),
        F.col("resolved_url").alias("url"),
    )
    cards = card_candidates(html_job_cards(landing_rows, config), config).select(
        "fetch_id", "run_id", "source", "page_no", "pos", "title",
        F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("string").alias("location"),
        "description", "url",
    )
    rss = rss_candidates(landing_rows, config).select(
        "fetch_id", "run_id", "source", "page_no", "pos", "title",
        F.lit(None).cast("string").alias("company"),
        F.lit(None).cast("string").alias("location"),
        F.col("title").alias("description"), "url",
    )
    feed = feed_candidates(landing_rows, config).select(
        "fetch_id", "run_id", "source", "page_no", "pos", "title", "company", "location",
        F.col("title").alias("description"), "url",
    )
    paged = paged_candidates(landing_rows, config).select(
        "fetch_id", "run_id", "source", "page_no", "pos", "title",
        F.lit(None).cast("string").alias("company"), "location",
        F.col("title").alias("description"), "url",
    )
    union = html.unionByName(cards).unionByName(rss).unionByName(feed).unionByName(paged)
    reg = F.broadcast(registry.select("source", "priority"))
    joined = union.join(F.broadcast(cfg), "source", "left").join(reg, "source", "left")
    company = F.coalesce(F.col("company"), F.col("_cfg_company"))
    return joined.select(
        "fetch_id", "run_id", "source", "priority", "page_no", "pos", "title",
        F.when(company.isNull() | (company == ""), F.lit(vocab.UNKNOWN_COMPANY)).otherwise(company).alias("company"),
        F.coalesce(F.col("location"), F.col("_cfg_location")).alias("location"),
        "description", "url",
        F.coalesce(F.col("_cfg_check"), F.lit(False)).alias("classify_in_extractor"),
    )
