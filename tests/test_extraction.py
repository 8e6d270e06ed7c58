"""Link filters, the per-page link choice, job cards and the plan of extraction, on pages made up for the tests."""

from __future__ import annotations

import re

import pytest

from jobsieve.functions import vocab
from jobsieve.operators import extract
from jobsieve.plans import jobs
from jobsieve.sources.html import extract_anchors

CONFIG = (
    "source string, family string, url_hint string, hint_scope string, min_title_len int, excluded_hrefs array<string>, "
    "junk_fragments array<string>, dedup_full_url boolean, location_hints array<string>"
)
LINKS = "fetch_id long, source string, family string, pos int, title string, href string, resolved_url string, dedup_key string"
PAGE = "fetch_id long, run_id long, source string, source_url string, page_no int, http_status int, body string"


def _config(spark, family, hint=None, scope="raw", min_len=None, excluded=None, junk=None, full=False, places=None):
    row = ("s", family, hint, scope, min_len, excluded, junk, full, places)
    return extract.with_extractor_flags(spark.createDataFrame([row], CONFIG))


def _links(spark, family, *links):
    rows = [
        (1, "s", family, pos, title, href, f"https://a.org{href or '/'}", f"https://a.org{(href or '/').split('?')[0]}")
        for pos, (title, href) in enumerate(links)
    ]
    return spark.createDataFrame(rows, LINKS)


LINK_SAMPLE = [("Driver", "/job/1"), ("Driver", None), ("Driver", ""), ("Driver", "/JOB/2"), ("", "/job/3"), ("Driver", "/about")]


@pytest.mark.parametrize(
    ("family", "settings", "kept"),
    [
        ("G", {}, [0, 1, 2, 3, 5]),
        ("H", {"hint": "/job/"}, [0]),
        ("H", {"hint": "/job/", "scope": "raw_lower"}, [0, 3]),
        ("H", {"hint": "a.org/job", "scope": "resolved"}, [0]),
        ("A", {}, [0, 2, 3, 5]),
        ("A", {"excluded": ["/job/"]}, [2, 5]),
        ("G", {"min_len": 7}, []),
        ("G", {"min_len": 6, "junk": ["driv"]}, []),
    ],
)
def test_link_filters(spark, family, settings, kept):
    got = extract.anchor_prefilter(_links(spark, family, *LINK_SAMPLE), _config(spark, family, **settings)).collect()
    assert sorted(r.pos for r in got) == kept


@pytest.mark.parametrize(("full", "kept"), [(False, ["Ver mais"]), (True, ["Ver mais", "Driver"])])
def test_first_link_of_a_page_takes_the_key(spark, full, kept):
    links = _links(spark, "G", ("Ver mais", "/job/1"), ("Driver", "/job/1?from=list"))
    got = extract.payload_dedup(extract.anchor_prefilter(links, _config(spark, "G", full=full)))
    assert [r.title for r in got.orderBy("pos").collect()] == kept


def test_job_cards(spark):
    def card(href, title, text):
        return f'<li><a href="{href}">{title}</a><p>{text}</p><b>{vocab.CARD_MARKERS[0]}</b></li>'

    body = "<ul>" + card("/job/1", "Buyer", "Paris") + card("/job/1?b", "Driver", "Maputo " + "x" * 500) + card("/about", "Us", "Maputo") + "</ul>"
    page = (1, 7, "s", "https://a.org/list", 0, 200, body)
    landing = spark.createDataFrame([page, page], PAGE)  # delivered twice
    config = _config(spark, "CARD", hint="/job/", places=["maputo"])
    cards = extract.html_job_cards(landing, config)
    assert {(r.pos, r.title, r.href) for r in cards.collect()} == {(0, "Buyer", "/job/1"), (1, "Driver", "/job/1?b")}
    # The place is tested first, so the card in Paris does not take the link's key.
    (row,) = extract.card_candidates(cards, config).collect()
    assert (row.run_id, row.page_no, row.pos, row.title, row.url) == (7, 0, 1, "Driver", "https://a.org/job/1?b")
    assert row.description.startswith("Driver Maputo xxx") and len(row.description) == 400


def test_bare_attribute_values_may_hold_quotes(spark):
    html = """<a href="/q" title=it's>One</a><a title=5" href=/r>Two</a><a href='/s>'>Three</a>"""
    got = extract_anchors(spark.createDataFrame([(1, html)], "id int, html string"), "html", ["id"]).orderBy("pos").collect()
    assert [(r.title, r.href) for r in got] == [("One", "/q"), ("Two", "/r"), ("Three", "/s>")]


def test_bodies_are_read_once_for_each_family(spark, sf001):
    plan = jobs.extracted_candidates(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert 1 <= len(re.findall(r"FileScan parquet \[[^\]]*\bbody#", plan)) <= 5
    assert "RoundRobinPartitioning" not in plan


def test_card_pages_reach_python_a_few_at_a_time(spark, sf0001):
    plan = jobs.extracted_candidates(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # Arrow batches hold up to 10,000 whole pages at once.
    assert "BatchEvalPython" in plan and "MapInPandas" not in plan and "ArrowEvalPython" not in plan
