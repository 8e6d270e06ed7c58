"""Proposed link words and junk phrases, and the roles that a title names."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from urllib.parse import urljoin

from pyspark.sql import functions as F

from jobsieve.functions import rules
from jobsieve.operators import suggestions
from jobsieve.plans import jobs


def test_link_words_against_plain_python(spark, sf001):
    base = {r["source"]: r["base_url"] for r in spark.read.parquet(f"{sf001}/source_registry.parquet").collect()}
    links = defaultdict(list)
    for r in jobs.latest_review_verdict(spark, sf001).filter(F.col("source").isin(list(base))).collect():
        url = urljoin(base[r["source"]], r["href"] or "")
        path = re.sub(r"^([A-Za-z][\w+.-]*:)?(//[^/?#]*)?", "", url)
        links[r["source"]].append((set(re.findall("[A-Za-z]+", re.split("[?#]", path)[0])), r["is_vacancy"]))
    expected = {}
    for source, some in links.items():
        words = set().union(*(w for w, _ in some))
        right = {w: sum((w in has) == vacancy for has, vacancy in some) for w in words}
        best = min(words, key=lambda w: (-right[w], -len(w), w), default=None)
        expected[source] = (len(some), sum(v for _, v in some), best, right.get(best))
    rows = jobs.link_hint_suggestions(spark, sf001).collect()
    assert expected and {r["source"]: tuple(r)[1:5] for r in rows} == expected


def test_links_without_words_give_no_hint(spark):
    # Made-up reviews: the only link of source s is a number.
    labels = spark.createDataFrame([(1, "s", "/12?word", True, "rev", dt.datetime(2025, 1, 1))], "review_id long, source string, href string, is_vacancy boolean, reviewer string, reviewed_at timestamp")
    registry = spark.createDataFrame([("s", "https://s.org/jobs")], "source string, base_url string")
    config = spark.createDataFrame([], "source string, url_hint string")
    assert [tuple(r) for r in suggestions.link_hint_suggestions(labels, registry, config).collect()] == [("s", 1, 1, None, None, None)]


def test_phrases_count_once_and_ignore_punctuation(spark):
    titles = spark.createDataFrame([(" Saiba MAIS, saiba mais! ",), ("--",), (None,)], "title string")
    found = [r[0] for r in titles.select(suggestions.phrases(F.col("title"))).collect()]
    assert sorted(found[0]) == ["mais", "mais saiba", "mais saiba mais", "saiba", "saiba mais", "saiba mais saiba"]
    assert found[1] == [] and not found[2]


def test_a_title_names_roles_exactly_if_it_has_role_evidence(spark, sf001):
    titles = ["Motoristas", "Head of Sales", "Técnico / tecnico", "Chefes", "Premotorista", "", None]
    some = spark.createDataFrame([(t,) for t in titles], "title string")
    named = some.select(rules.named_roles(F.col("title"))).collect()
    assert [sorted(r[0]) for r in named] == [["motorista"], ["head of"], ["tecnico", "técnico"], ["chef", "chefe"], [], [], []]
    stored = spark.read.parquet(f"{sf001}/job_store.parquet").select("title").unionByName(some)
    assert stored.filter((F.size(rules.named_roles(F.col("title"))) > 0) != rules.has_role_evidence(F.col("title"))).isEmpty()
