"""Very long runs in pages and titles must not overflow the pattern matcher."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobsieve.functions.rules import INSTITUTIONAL_RUNS
from jobsieve.sources.html import extract_anchors


def test_stray_tag_before_long_text(spark):
    # Made-up page: an anchor that never ends its tag, behind a normal one.
    page = '<a href="/one">One</a> <a ' + "x" * 100_000
    rows = extract_anchors(spark.createDataFrame([(1, page)], "id int, body string"), "body", ["id"]).collect()
    assert [r["href"] for r in rows] == ["/one"]


def test_long_run_of_dashes(spark):
    text = spark.createDataFrame([("a" + "-" * 100_000 + "b",)], "t string")
    assert text.select(F.regexp_replace("t", INSTITUTIONAL_RUNS, " ")).first()[0] == "a b"
