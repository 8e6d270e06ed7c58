"""Candidate items of RSS feeds, JSON feeds and a paged JSON API.

Payloads are parsed with ``from_xml`` / ``from_json`` against explicit
schemas: malformed bodies parse to NULL fields and so yield no rows, and no
Python runs per row.  Inputs are deduplicated fetches joined with their
source's extractor configuration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.functions.text import strip_ws
from jobsieve.functions.urls import dedup_key

RSS_SCHEMA = "channel STRUCT<item: ARRAY<STRUCT<title: STRING, link: STRING>>>"
FEED_SCHEMA = (
    "data ARRAY<STRUCT<fields: STRUCT<title: STRING, url: STRING, url_alias: STRING, "
    "source: ARRAY<STRUCT<name: STRING>>, country: ARRAY<STRUCT<name: STRING>>>>>"
)
PAGED_SCHEMA = (
    "total BIGINT, jobPostings ARRAY<STRUCT<title: STRING, locationsText: STRING, "
    "externalPath: STRING>>"
)


def parsed_json(body: Column, schema: str) -> Column:
    """The one JSON object of a body; null if it is malformed or anything but white space follows it.

    The parser ignores text behind the value it was asked for.  So the body is
    read as the only element of a list, which no second value can join, and as
    a field with another one behind it, which a stray bracket would cut off.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"ARRAY<STRUCT<{schema}>>")
    closed = F.from_json(F.concat(F.lit('{"body": '), body, F.lit(', "end": true}')), "body STRING, end BOOLEAN")["end"]
    return F.when((F.size(values) == 1) & closed, F.element_at(values, 1))


def one_document(body: Column) -> Column:
    """True if an XML body has one root element and nothing but white space and comments behind it.

    The XML parser stops at the end of the first root element, so a second one
    would go unnoticed.  The root's name must be closed once, at the very end.
    """
    text = F.regexp_replace(body, r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>", "")
    root = F.regexp_extract(text, r"<([^\s<>/!?]+)", 1)
    parts = F.split(text, F.concat(F.lit(r"</\Q"), root, F.lit(r"\E\s*>")))
    return (root != "") & (F.size(parts) == 2) & (strip_ws(F.element_at(parts, -1)) == "")


def _nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def first_per_key(df: DataFrame, group_cols, order_cols) -> DataFrame:
    """Keep, per group, the row that is first by ``order_cols``.

    Planned as an aggregate of ``min(struct(order, row))``: duplicates
    from one payload collapse in the map-side partial aggregate, before the
    shuffle, and a hot group never has to be held in one task.
    """
    value_cols = [c for c in df.columns if c not in group_cols]
    ordered = list(order_cols) + [c for c in value_cols if c not in order_cols]
    first = df.groupBy(*group_cols).agg(F.min(F.struct(*ordered)).alias("_first"))
    return first.select(*group_cols, *[F.col("_first")[c].alias(c) for c in value_cols]).select(*df.columns)


def strip_reference_prefix(title: Column) -> Column:
    """Drop a numeric reference before the first ``' - '`` (``2026-01234 - X`` gives ``X``)."""
    prefix = F.substring_index(title, " - ", 1)
    remainder = F.substring(title, F.length(prefix) + 4, 1 << 30)
    numeric = F.regexp_replace(prefix, "-", "").rlike(r"^\p{Nd}+$")
    return F.when(title.contains(" - ") & numeric, strip_ws(remainder)).otherwise(title)


def rss_entries(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All items of RSS feeds as listed, with ``passes``: whether the raw title is long enough."""
    parsed = fetches.filter(one_document(F.col("body"))).select(
        "fetch_id", *keep, "source_url", "min_title_len", "dedup_full_url",
        F.posexplode(F.from_xml("body", RSS_SCHEMA)["channel"]["item"]).alias("pos", "item"),
    )
    title = strip_ws(F.coalesce(F.col("item.title"), F.lit("")))
    return parsed.select(
        "fetch_id", *keep,
        F.col("pos").cast("int").alias("pos"),
        title.alias("raw_title"),
        F.coalesce(_nullif_empty(strip_ws(F.col("item.link"))), F.col("source_url")).alias("url"),
        "dedup_full_url",
        ((title != "") & (F.length(title) >= F.coalesce(F.col("min_title_len"), F.lit(0)))).alias("passes"),
    )


def rss_items(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Items of RSS feeds: ``fetch_id, pos, title, url`` and the columns ``keep`` of their fetch.

    ``fetches`` holds ``fetch_id, source_url, body, min_title_len,
    dedup_full_url``.  Items whose raw title is shorter than the minimum are
    dropped, then the first item per link (full link or the part before
    ``?``) is kept; numeric reference prefixes are removed from titles.
    """
    keyed = rss_entries(fetches, keep).filter("passes").select(
        "fetch_id", *keep, "pos", "raw_title", "url",
        F.when(F.col("dedup_full_url"), F.col("url")).otherwise(dedup_key(F.col("url"))).alias("_key"),
    )
    first = first_per_key(keyed, ["fetch_id", "_key"], ["pos"])
    return first.select(
        "fetch_id", *keep, "pos", strip_reference_prefix(F.col("raw_title")).alias("title"), "url"
    )


def json_feed_entries(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All items of JSON feeds as listed, with ``passes``: whether they have a title."""
    parsed = fetches.select(
        "fetch_id", *keep, "source_url", "company", "default_location",
        F.posexplode(parsed_json(F.col("body"), FEED_SCHEMA)["data"]).alias("pos", "item"),
    )
    f = F.col("item.fields")
    names = F.filter(F.transform(f["country"], lambda c: c["name"]), lambda n: n.isNotNull() & (n != ""))
    title = strip_ws(f["title"])
    return parsed.select(
        "fetch_id", *keep,
        F.col("pos").cast("int").alias("pos"),
        title.alias("title"),
        F.coalesce(_nullif_empty(f["url_alias"]), _nullif_empty(f["url"]), F.col("source_url")).alias("url"),
        F.coalesce(
            _nullif_empty(F.try_element_at(f["source"], F.lit(1))["name"]), F.col("company")
        ).alias("company"),
        F.coalesce(_nullif_empty(F.array_join(names, ", ")), F.col("default_location")).alias("location"),
        F.coalesce(title != "", F.lit(False)).alias("passes"),
    )


def json_feed_items(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Items of JSON feeds: ``fetch_id, pos, title, url, company, location`` and the columns ``keep`` of their fetch.

    ``fetches`` holds ``fetch_id, source_url, body, company,
    default_location``.  The url is the first non-empty of ``url_alias``,
    ``url`` and the feed url; the company the first listed source name; the
    location the non-empty country names joined by ``', '``.
    """
    keyed = json_feed_entries(fetches, keep).filter("passes").drop("passes").withColumn("_key", dedup_key(F.col("url")))
    return first_per_key(keyed, ["fetch_id", "_key"], ["pos"]).drop("_key")


def json_postings(pages: DataFrame) -> DataFrame:
    """All postings on the pages that are read, with ``passes``: whether they have a title and an allowed place.

    ``pages`` holds ``fetch_id, run_id, source, page_no, http_status, body,
    source_url, page_size, max_pages, location_hints`` for the paged
    sources.  Page ``p`` is used only if every earlier page was used, parsed,
    had status below 400 and postings, and ended before ``total`` of page 0.
    The stop flag is a running count over a source's pages in the run.
    """
    parsed = pages.select(
        "fetch_id", "run_id", "source", "page_no", "source_url", "page_size", "max_pages", "location_hints",
        F.when(F.col("http_status") < 400, parsed_json(F.col("body"), PAGED_SCHEMA)).alias("p"),
    )
    by_run = Window.partitionBy("run_id", "source")
    earlier = by_run.orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    total0 = F.coalesce(F.max(F.when(F.col("page_no") == 0, F.col("p.total"))).over(by_run), F.lit(0))
    continues = (
        (F.coalesce(F.size(F.col("p.jobPostings")), F.lit(0)) > 0)
        & (F.col("page_size") * F.col("page_no") + F.col("page_size") < F.col("_total"))
    )
    flagged = parsed.withColumn("_total", total0).withColumn(
        "_ok_before", F.coalesce(F.sum(F.when(continues, 1).otherwise(0)).over(earlier), F.lit(0))
    )
    used = flagged.filter(
        (F.col("page_no") < F.col("max_pages")) & (F.col("_ok_before") == F.col("page_no"))
    )
    postings = used.select(
        "fetch_id", "run_id", "source", "page_no", "source_url", "location_hints",
        F.posexplode(F.col("p.jobPostings")).alias("pos", "j"),
    )
    path = F.coalesce(F.col("j.externalPath"), F.lit(""))
    location = strip_ws(F.coalesce(F.col("j.locationsText"), F.lit("")))
    title = strip_ws(F.coalesce(F.col("j.title"), F.lit("")))
    return postings.select(
        "fetch_id", "run_id", "source", "page_no",
        F.col("pos").cast("int").alias("pos"),
        title.alias("title"),
        location.alias("location"),
        F.when(path != "", F.concat(F.col("source_url"), F.lit("/"), F.regexp_replace(path, "^/+", "")))
        .otherwise(F.col("source_url"))
        .alias("url"),
        ((title != "") & F.exists("location_hints", lambda h: F.lower(location).contains(h))).alias("passes"),
    )


def json_paged_items(pages: DataFrame) -> DataFrame:
    """Postings of a paged JSON API, per run and source: ``run_id, source, page_no, pos, title, location, url``.

    The first posting per link is kept, across the pages of a run; see
    ``json_postings`` for the pages that are read.
    """
    keyed = json_postings(pages).filter("passes").drop("passes").withColumn("_key", dedup_key(F.col("url")))
    return first_per_key(keyed, ["run_id", "source", "_key"], ["page_no", "pos"]).drop("_key")
