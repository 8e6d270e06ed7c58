"""The vacancy rule cascade and the two classification passes.

``classify`` is one CASE WHEN over stripped, lower-cased columns: the
first rule that holds gives the reason; hard rejections report validity 0.
CASE WHEN evaluates lazily, so later (more expensive) rules run only for rows
that passed the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions import rules, vocab
from jobsieve.functions.scores import relevance_score, validity_score
from jobsieve.functions.text import normalize_title, strip_ws


_TMP = ["_t", "_d", "_u", "_tl", "_dl", "_role_t", "_role_d", "_url_ev", "_navigation", "_procurement", "_institutional",
        "_chip", "_location", "_category", "_organization", "_vscore", "_reason"]


VERDICT_COLUMNS = ("is_valid", "reason", "validity_score")


def classify(df: DataFrame, title="title", description="description", url="url", known=None) -> DataFrame:
    """Add ``is_valid``, ``reason`` (null when valid) and ``validity_score``.

    The cascade is built in three projections (clean text, rule flags,
    reason) so that each rule is evaluated once per row and every step stays
    small enough for whole-stage code generation.

    ``known`` optionally names a boolean column and three columns holding a
    verdict already reached for the same title, description and url:
    ``(flag, is_valid, reason, validity_score)``.  Where the flag is true
    that verdict is taken as it is, and CASE WHEN keeps the rules from
    running for those rows at all.
    """
    skip = F.coalesce(F.col(known[0]), F.lit(False)) if known else F.lit(False)

    def fresh(expr):
        return F.when(~skip, expr) if known else expr

    text = df.withColumns({
        "_t": fresh(strip_ws(F.coalesce(F.col(title), F.lit("")))),
        "_d": fresh(strip_ws(F.coalesce(F.col(description), F.lit("")))),
        "_u": fresh(strip_ws(F.coalesce(F.col(url), F.lit("")))),
    }).withColumns({"_tl": F.lower("_t"), "_dl": F.lower("_d")})
    t, d, u, tl, dl = (F.col(c) for c in ("_t", "_d", "_u", "_tl", "_dl"))
    # Most links have no description but their title: the rules then read it once.
    own_text = d != t
    text = text.withColumns({
        "_role_t": fresh(rules.has_role_evidence(t)),
        "_role_d": fresh(own_text & rules.has_role_evidence(d)),
        "_url_ev": fresh(rules.has_url_evidence(u)),
    })
    role_t, role_d, url_ev = F.col("_role_t"), F.col("_role_d"), F.col("_url_ev")

    def in_either(rule):
        return rule(tl) | (own_text & rule(dl))

    flags = text.withColumns({
        "_navigation": fresh(in_either(rules.is_template)),
        "_procurement": fresh(in_either(rules.is_procurement)),
        "_institutional": fresh(in_either(rules.is_institutional)),
        "_chip": fresh(rules.is_filter_chip(tl)),
        "_location": fresh(rules.is_location_filter(t)),
        "_category": fresh(rules.is_category(t)),
        "_organization": fresh(rules.is_organization(t, role_t)),
        "_vscore": fresh(validity_score(t, d, u, role_t, role_d, url_ev)),
    })
    short = F.length("_t") < vocab.MIN_TITLE_LENGTH
    reason = (
        F.when(short, "insufficient_job_evidence")
        .when(F.col("_navigation"), "navigation")
        .when(F.col("_procurement"), "procurement")
        .when(F.col("_institutional"), "institutional_page")
        .when(F.col("_chip"), "search_filter")
        .when(F.col("_location"), "location_filter")
        .when(F.col("_category"), "category")
        .when(F.col("_organization"), "organization")
        .when(F.col("_vscore") < vocab.VALIDITY_THRESHOLD, "insufficient_job_evidence")
    )
    decided = flags.withColumn("_reason", reason)
    soft = F.col("_reason").isNull() | ((F.col("_reason") == "insufficient_job_evidence") & ~short)
    verdict = F.struct(
        F.col("_reason").isNull().alias("is_valid"),
        F.col("_reason").alias("reason"),
        F.when(soft, F.col("_vscore")).otherwise(F.lit(0)).cast("int").alias("validity_score"),
    )
    if known:
        prior = F.struct(
            F.col(known[1]).alias("is_valid"),
            F.col(known[2]).alias("reason"),
            F.col(known[3]).cast("int").alias("validity_score"),
        )
        verdict = F.when(skip, prior).otherwise(verdict)
    # The verdict leaves through a generator: a later filter on it (keep the
    # valid, keep the rejected) then stays above this step instead of being
    # pushed below it with the whole cascade copied into the condition.
    keep = [c for c in df.columns if c not in VERDICT_COLUMNS]
    return decided.select(*keep, F.inline(F.array(verdict)))


_FIRST = ("_first_valid", "_first_reason", "_first_score")


def _pass_one_keeping_verdict(candidates: DataFrame) -> DataFrame:
    """Pass one, with its verdict kept aside for pass two."""
    checked = classify(candidates).filter(~F.col("classify_in_extractor") | F.col("is_valid"))
    return checked.withColumnsRenamed(dict(zip(VERDICT_COLUMNS, _FIRST)))


def pass_one(candidates: DataFrame) -> DataFrame:
    """Drop candidates that fail the raw-title check of their extractor.

    Only sources with ``classify_in_extractor`` check; their failures vanish
    silently and are not counted as rejections.
    """
    return _pass_one_keeping_verdict(candidates).drop(*_FIRST)


def pass_two(candidates: DataFrame) -> DataFrame:
    """Normalise titles and classify every candidate that survived pass one.

    The description is not normalised, so a title changed by normalisation
    now differs from its description.  Where normalisation leaves the title
    as it was, the inputs of the rules are those of pass one, so its verdict
    is reused and only the changed titles run the rules again.
    """
    first = _pass_one_keeping_verdict(candidates).withColumn("_raw_title", F.col("title"))
    normalised = first.withColumn("title", normalize_title(F.col("title")))
    normalised = normalised.withColumn("_unchanged", F.col("title").eqNullSafe(F.col("_raw_title")))
    return classify(normalised, known=("_unchanged", *_FIRST)).drop("_raw_title", "_unchanged", *_FIRST)


def score_valid(classified: DataFrame) -> DataFrame:
    """Relevance score for valid rows (null for rejected ones)."""
    return classified.withColumn(
        "score",
        F.when(F.col("is_valid"), relevance_score(F.col("title"), F.col("source"), F.col("url"))),
    )
