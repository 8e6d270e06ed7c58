"""Classification, validity and relevance on hand-built rows (made up for the tests)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixture_rows import ROWS, TRUSTED_FOR_ROWS
from jobsieve.functions.scores import relevance_score
from jobsieve.functions.text import normalize_title
from jobsieve.operators.classify import classify


@pytest.fixture(scope="module")
def rows_df(spark):
    data = [
        (i, src, title, title if desc == "=" else desc, url)
        for i, (src, title, desc, url, *_rest) in enumerate(ROWS)
    ]
    return spark.createDataFrame(data, "idx int, source string, title string, description string, url string")


def _verdicts(df):
    return {r.idx: r for r in df.collect()}


def test_pass_one_on_raw_titles(rows_df):
    got = _verdicts(classify(rows_df))
    for i, row in enumerate(ROWS):
        reason, score = row[4]
        r = got[i]
        assert (r.reason or "ok", r.validity_score) == (reason, score), (i, row[1])
        assert r.is_valid == (reason == "ok")


def test_pass_two_on_normalised_titles(rows_df):
    normalised = rows_df.withColumn("title", normalize_title(F.col("title")))
    got = _verdicts(classify(normalised))
    for i, row in enumerate(ROWS):
        reason, score = row[5]
        r = got[i]
        assert (r.reason or "ok", r.validity_score) == (reason, score), (i, row[1])


def test_relevance_of_valid_rows(rows_df):
    normalised = rows_df.withColumn("title", normalize_title(F.col("title")))
    scored = classify(normalised).withColumn(
        "score", F.when(F.col("is_valid"), relevance_score(F.col("title"), F.col("source"), F.col("url"), TRUSTED_FOR_ROWS))
    )
    got = _verdicts(scored)
    for i, row in enumerate(ROWS):
        assert got[i].score == row[6], (i, row[1])


def test_normalisation_is_idempotent(spark):
    titles = ["  Gestor –  Maputo ", "A | B • C — D", "\tx\ny　z", None, ""]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    once = df.select(normalize_title(F.col("t")).alias("n"))
    twice = once.select(normalize_title(F.col("n")).alias("n"))
    assert [r.n for r in once.collect()] == [r.n for r in twice.collect()]
    assert once.first().n == "Gestor - Maputo"


def test_pass_two_reuses_pass_one_only_where_titles_are_unchanged(rows_df):
    from jobsieve.operators.classify import pass_two

    candidates = rows_df.withColumn("classify_in_extractor", F.lit(False))
    got = _verdicts(pass_two(candidates))
    for i, row in enumerate(ROWS):
        reason, score = row[5]
        r = got[i]
        assert (r.reason or "ok", r.validity_score) == (reason, score), (i, row[1])
