"""Validity and relevance scores as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions import vocab
from jobsieve.functions.rules import has_role_evidence, has_url_evidence
from jobsieve.functions.text import contains_any


def validity_score(
    title: Column, description: Column, url: Column,
    role_title: Column | None = None, role_description: Column | None = None, url_evidence: Column | None = None,
) -> Column:
    """Evidence (0..100) that a candidate is a vacancy.

    Expects stripped, non-null title, description and url.  +40 for a role
    in the title, +15 for a role in a description of its own, +30 for a
    vacancy-shaped url, +10 for a description of its own, +5 for a title of
    8 to 120 characters; capped at 100.
    """
    role_title = has_role_evidence(title) if role_title is None else role_title
    role_description = has_role_evidence(description) if role_description is None else role_description
    url_evidence = has_url_evidence(url) if url_evidence is None else url_evidence
    own_description = (description != F.lit("")) & (description != title)
    score = (
        F.when(role_title, 40).otherwise(0)
        + F.when(own_description & role_description, 15).otherwise(0)
        + F.when(url_evidence, 30).otherwise(0)
        + F.when(own_description, 10).otherwise(0)
        + F.when(
            F.length(title).between(vocab.MIN_TITLE_LENGTH, vocab.MAX_BONUS_TITLE_LENGTH), 5
        ).otherwise(0)
    )
    return F.least(score, F.lit(100)).cast("int")


def relevance_score(
    title: Column,
    source: Column,
    url: Column,
    trusted_sources=None,
) -> Column:
    """How good a valid vacancy is, from -150 to 80.

    +20 for a title over 30 characters (else +10 over 15), +25 for a high
    value keyword, +30 for a trusted source, -100 for a bad keyword, -50 for
    a title under 10 characters, +5 when the url contains ``http``.
    """
    trusted = vocab.TRUSTED_SOURCES if trusted_sources is None else trusted_sources
    t = F.lower(F.coalesce(title, F.lit("")))
    s = F.lower(F.coalesce(source, F.lit("")))
    u = F.lower(F.coalesce(url, F.lit("")))
    n = F.length(t)
    score = (
        F.when(n > 30, 20).when(n > 15, 10).otherwise(0)
        + F.when(contains_any(t, vocab.HIGH_VALUE_KEYWORDS), 25).otherwise(0)
        + F.when(contains_any(s, trusted), 30).otherwise(0)
        - F.when(contains_any(t, vocab.BAD_KEYWORDS), 100).otherwise(0)
        - F.when(n < 10, 50).otherwise(0)
        + F.when(u.contains("http"), 5).otherwise(0)
    )
    return score.cast("int")
