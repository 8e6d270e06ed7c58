"""Proposals for the filters, learned from reviews: phrases of junk titles and each source's best link word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.urls import with_resolved_url
from jobsieve.operators.reviews import latest_review_verdict
from jobsieve.plans.session import materialize, maybe_broadcast

LONGEST_PHRASE = 3
TITLE_WORD = r"[\p{L}\p{M}\p{Nd}]+"
URL_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)"


def phrases(title: Column) -> Column:
    """The distinct phrases of one to ``LONGEST_PHRASE`` words in a title, in lower case; null for a null title."""
    words = F.regexp_extract_all(F.lower(title), F.lit(TITLE_WORD), 0)

    def of_length(n: int) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - (n - 1)))
        starts = F.coalesce(starts, F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(n)), " "))

    return F.array_distinct(F.concat(*[of_length(n) for n in range(1, LONGEST_PHRASE + 1)]))


def junk_phrase_suggestions(labels: DataFrame, store: DataFrame, min_junk: int = 5) -> DataFrame:
    """Phrases that at least ``min_junk`` rejected links carry and confirmed vacancies hardly ever do.

    At most a tenth of the reviewed links with the phrase may be vacancies.
    ``n_stored`` is the number of stored jobs whose title has the phrase, so
    the effect of a new filter is known before it is set.
    """
    reviewed = latest_review_verdict(labels, "title").filter("title is not null")
    counts = reviewed.select("is_vacancy", F.explode(phrases(F.col("title"))).alias("phrase")).groupBy("phrase").agg(
        F.count_if(~F.col("is_vacancy")).alias("n_junk"), F.count_if("is_vacancy").alias("n_vacancy")
    )
    rare = 10 * F.col("n_vacancy") <= F.col("n_junk") + F.col("n_vacancy")
    proposed = materialize(counts.filter((F.col("n_junk") >= min_junk) & rare))
    # Only proposed phrases of the stored titles go on, before anything is counted.
    in_store = store.select(F.explode(phrases(F.col("title"))).alias("phrase"))
    hits = in_store.join(maybe_broadcast(proposed.select("phrase")), "phrase", "left_semi").groupBy("phrase").agg(F.count(F.lit(1)).alias("n_stored"))
    return proposed.join(hits, "phrase", "left").select("phrase", "n_junk", "n_vacancy", F.coalesce("n_stored", F.lit(0).cast("bigint")).alias("n_stored"))


def link_hint_suggestions(labels: DataFrame, registry: DataFrame, config: DataFrame) -> DataFrame:
    """The link word that best tells each source's vacancy pages from its other links, beside the configured one.

    A word is right about a vacancy whose link has it and about any other link
    that lacks it.  Equally good words: the longest, then the first in byte order.
    """
    sources = F.broadcast(registry.select("source", "base_url"))
    links = with_resolved_url(latest_review_verdict(labels).join(sources, "source"), "base_url", "href", "url")
    path = F.regexp_extract(F.coalesce("url", F.lit("")), URL_PATH, 1)
    links = materialize(links.select("source", "is_vacancy", F.array_distinct(F.regexp_extract_all(path, F.lit("[A-Za-z]+"), 0)).alias("words")))
    totals = links.groupBy("source").agg(F.count(F.lit(1)).alias("n_links"), F.count_if("is_vacancy").alias("n_vacancies"))
    gain = F.sum(F.when(F.col("is_vacancy"), 1).otherwise(-1))  # against a word that no link has
    words = links.select("source", "is_vacancy", F.explode("words").alias("word")).groupBy("source", "word").agg(gain.alias("gain"))
    best = words.groupBy("source").agg(F.min(F.struct(-F.col("gain"), -F.length("word"), "word")).alias("best"))
    best = best.select("source", F.col("best.word").alias("hint"), (-F.col("best.col1")).alias("gain"))
    current = F.broadcast(config.select("source", F.col("url_hint").alias("current_hint")))
    return totals.join(best, "source", "left").join(current, "source", "left").select(
        "source", "n_links", "n_vacancies", "hint", (F.col("n_links") - F.col("n_vacancies") + F.col("gain")).alias("n_right"), "current_hint"
    )


# Reference SQL (DuckDB dialect, tables as views under their names); the tests compare with it.
JUNK_PHRASE_SUGGESTIONS_SQL = r"""
WITH latest AS (
    SELECT title, is_vacancy FROM review_labels WHERE is_vacancy IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, href ORDER BY reviewed_at DESC, review_id DESC) = 1
), titles AS (
    SELECT 'review' AS kind, row_number() OVER () AS id, is_vacancy, title FROM latest
    UNION ALL SELECT 'store', row_number() OVER (), NULL, title FROM job_store
), words AS (
    SELECT kind, id, is_vacancy, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+') AS w FROM titles WHERE title IS NOT NULL
), starts AS (
    SELECT *, unnest(range(1, len(w) + 1)) AS i FROM words
), phrases AS (
    SELECT DISTINCT kind, id, is_vacancy, array_to_string(w[i:i + n - 1], ' ') AS phrase
    FROM starts, range(1, 4) AS lengths(n) WHERE i + n - 1 <= len(w)
)
SELECT phrase,
       count(*) FILTER (WHERE NOT is_vacancy) AS n_junk,
       count(*) FILTER (WHERE is_vacancy) AS n_vacancy,
       count(*) FILTER (WHERE kind = 'store') AS n_stored
FROM phrases GROUP BY phrase
HAVING n_junk >= 5 AND n_vacancy * 10 <= n_junk + n_vacancy
"""
