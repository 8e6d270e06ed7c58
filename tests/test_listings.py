"""Link histories, vacancy lifetimes and missed vacancies on hand-built pages, and against plain Python on the test tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobsieve.functions.text import normalize_title
from jobsieve.operators import extract, listings
from jobsieve.plans import jobs

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)
LANDING = "fetch_id long, run_id long, source string, source_url string, page_no int, fetched_at timestamp, http_status int, body string"
REGISTRY = "source string, base_url string, priority int"
CONFIG = (
    "source string, family string, company string, default_location string, url_hint string, hint_scope string, min_title_len int, "
    "location_hints array<string>, excluded_hrefs array<string>, junk_fragments array<string>, dedup_full_url boolean, page_size int, max_pages int"
)


def config_row(source, family, hint=None, full=False, places=()):
    return source, family, "C", "L", hint, "raw", 5, list(places), [], [], full, 2, 5


def anchors(*links):
    return "".join(f'<a href="{href}">{title}</a>' for href, title in links)


def test_a_failed_fetch_closes_nothing(spark):
    # Made-up pages: link a is listed in runs 1 and 2, the fetch of run 3 fails, that of run 4 is empty, run 5 lists only b.
    bodies = [
        (1, 200, anchors(("/vaga/a?x=1", "Driver wanted"), ("/vaga/b", "Nurse wanted"))),
        (2, 200, anchors(("/vaga/a?x=2", "Driver wanted"))),
        (3, 500, "error"),
        (4, 200, ""),
        (5, 200, anchors(("/vaga/b", "Nurse wanted"))),
    ]
    rows = [(i, i, "s", "https://s.org/", 0, START + i * DAY, status, body) for i, status, body in bodies]
    rows += rows[:2]  # repeated deliveries
    landing = spark.createDataFrame(rows, LANDING)
    config = spark.createDataFrame([config_row("s", "G")], CONFIG)
    cands = extract.extracted_candidates(landing, spark.createDataFrame([("s", "https://s.org/", 1)], REGISTRY), config)
    found = {r["link"]: tuple(r)[2:6] for r in listings.listing_history(landing, cands, config).collect()}
    assert found == {
        "https://s.org/vaga/a": (2, START + 1 * DAY, START + 2 * DAY, START + 5 * DAY),
        "https://s.org/vaga/b": (2, START + 1 * DAY, START + 5 * DAY, None),
    }


def test_only_new_links_in_later_runs_are_reposts(spark):
    # Made-up pages: the driver's advert moves to a new link, the nurse's stays, the cook's has two links from the start.
    first = anchors(("/v/1?a", "Driver wanted"), ("/v/2", "Nurse wanted"), ("/v/3", "Cook wanted"), ("/v/4", "Cook  wanted"))
    second = anchors(("/v/1?b", "Driver wanted"), ("/v/2", "Nurse wanted"), ("/v/3", "Cook wanted"))
    third = anchors(("/v/5", "Driver wanted"), ("/v/6", "Driver\xa0wanted"), ("/v/2", "nurse wanted"))
    # Run 9 is the oldest: time orders runs, not their numbers.
    rows = [(i, run, "s", "https://s.org/", 0, START + i * DAY, 200, body) for i, (run, body) in enumerate([(9, first), (2, second), (3, third)])]
    landing = spark.createDataFrame(rows[::-1] + rows[:1], LANDING)
    config = spark.createDataFrame([config_row("s", "G")], CONFIG)
    cands = extract.extracted_candidates(landing, spark.createDataFrame([("s", "https://s.org/", 1)], REGISTRY), config)
    found = listings.reposted_vacancies(landing, cands, config).collect()
    assert [(r["title"], r["n_links"], r["n_postings"], r["first_posted"], r["last_posted"], r["is_vacancy"]) for r in found] == [
        ("Driver wanted", 3, 2, START, START + 2 * DAY, True)
    ]


def test_links_of_reposts_are_read_once_for_each_candidate(spark, monkeypatch):
    # Made-up candidates: one advert has no title; the notice is only accepted with its own text, which comes without a run.
    notice, url = "Aviso geral ao público", "https://x.co.mz/vaga/"
    rows = [(run, title, title, f"{url}{run}/") for title in ("Driver wanted", None, notice) for run in (1, 2)] + [(None, notice, "Texto próprio do aviso", f"{url}3/")]
    cands = spark.createDataFrame([("s", "C", False, *r) for r in rows], "source string, company string, classify_in_extractor boolean, run_id long, title string, description string, url string")
    landing = spark.createDataFrame([("s", run, START + run * DAY) for run in (1, 2)], "source string, run_id long, fetched_at timestamp")
    linked, with_link = [], listings._with_link

    def link(found, config):
        linked.append(found.count())
        return with_link(found, config)

    monkeypatch.setattr(listings, "_with_link", link)
    found = listings.reposted_vacancies(landing, cands, spark.createDataFrame([config_row("s", "G")], CONFIG)).collect()
    assert {r["title"]: (r["n_links"], r["n_postings"], r["is_vacancy"]) for r in found} == {"Driver wanted": (2, 2, True), None: (2, 2, False), notice: (2, 2, False)}
    assert linked == [len(rows)]


def test_reposts_against_plain_python(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/landing_pages.parquet").select("source", "run_id", "fetched_at").collect()
    full = {r["source"]: r["dedup_full_url"] for r in spark.read.parquet(f"{sf001}/extractor_config.parquet").collect()}
    started, posted = {}, defaultdict(dict)
    for source, run, at in landing:
        started[source, run] = min(at, started.get((source, run), at))
    cands = jobs.extracted_candidates(spark, sf001).withColumn("title", normalize_title(F.col("title")))
    for source, title, company, run, url in cands.select("source", "title", "company", "run_id", "url").collect():
        link, at = url if full[source] else url.split("?")[0], (started[source, run], run)
        links = posted[source, title, company]
        links[link] = min(at, links.get(link, at))
    expected = {k: (len(v), len(set(v.values())), min(v.values())[0], max(v.values())[0]) for k, v in posted.items() if len(set(v.values())) > 1}
    rows = jobs.reposted_vacancies(spark, sf001).collect()
    assert expected and len(rows) == len(expected) and any(r["is_vacancy"] for r in rows)
    assert {tuple(r)[:3]: tuple(r)[4:8] for r in rows} == expected


@pytest.fixture(scope="module")
def history(spark, sf001):
    return jobs.listing_history(spark, sf001).cache()


def test_history_against_plain_python(spark, sf001, history):
    landing = spark.read.parquet(f"{sf001}/landing_pages.parquet").select("source", "run_id", "fetched_at").collect()
    full = {r["source"]: r["dedup_full_url"] for r in spark.read.parquet(f"{sf001}/extractor_config.parquet").collect()}
    started = {}
    for source, run, at in landing:
        started[source, run] = min(at, started.get((source, run), at))
    runs, links = defaultdict(set), defaultdict(set)
    for source, run, url in jobs.extracted_candidates(spark, sf001).select("source", "run_id", "url").collect():
        runs[source].add((started[source, run], run))
        links[source, url if full[source] else url.split("?")[0]].add((started[source, run], run))
    expected = {}
    for (source, link), seen in links.items():
        later = [r for r in runs[source] if r > max(seen)]
        expected[source, link] = (len(seen), min(seen)[0], max(seen)[0], min(later)[0] if later else None)
    rows = history.collect()
    assert len(rows) == len(expected) and any(r["is_vacancy"] for r in rows) and not all(r["is_vacancy"] for r in rows)
    assert {(r["source"], r["link"]): tuple(r)[2:6] for r in rows} == expected


def test_lifetimes_against_plain_python(history):
    ages = defaultdict(list)
    for r in history.filter("is_vacancy").collect():
        ages[r["source"]].append(((r["gone_since"] or r["last_seen"]) - r["first_seen"], r["gone_since"] is not None))
    rows = listings.vacancy_lifetime_by_source(history).collect()
    assert {r["source"] for r in rows} == set(ages)
    for r in rows:
        some, listed, median, month = ages[r["source"]], 1.0, None, 1.0
        for age in sorted({a for a, closed in some if closed}):
            listed *= 1 - some.count((age, True)) / sum(a >= age for a, _ in some)
            median = age / DAY if median is None and listed <= 0.5 + 1e-9 else median
            month = listed if age <= 30 * DAY else month
        assert (r["n_vacancies"], r["n_closed"]) == (len(some), sum(c for _, c in some))
        assert r["listed_30d"] == pytest.approx(month) and r["median_days"] == (median if median is None else pytest.approx(median))


def test_open_vacancies_do_not_count_as_closed(spark):
    rows = [("s", START, START + i * DAY, None, True) for i in range(4)]
    history = spark.createDataFrame(rows, "source string, first_seen timestamp, last_seen timestamp, gone_since timestamp, is_vacancy boolean")
    assert [tuple(r) for r in listings.vacancy_lifetime_by_source(history).collect()] == [("s", 4, 0, None, 1.0)]


def test_each_step_that_can_lose_a_vacancy(spark):
    # Made-up pages, feeds and postings; "seen" is extracted, the other links are lost on the way.
    rss = "<rss><channel>" + "".join(f"<item><title>{t}</title><link>https://r.org/{k}</link></item>" for k, t in [("seen", "Driver"), ("short", "No")]) + "</channel></rss>"
    feed = '{"data": [{"fields": {"title": "Driver", "url": "https://j.org/seen?a"}}, {"fields": {"title": "Same", "url": "https://j.org/seen?b"}}, {"fields": {"title": " ", "url": "https://j.org/blank"}}]}'
    postings = '{"total": 2, "jobPostings": [{"title": "Driver", "locationsText": "Town", "externalPath": "/seen"}, {"title": "Nurse", "locationsText": "Far", "externalPath": "/far"}]}'
    behind = '{"total": 9, "jobPostings": [{"title": "Late", "locationsText": "Town", "externalPath": "/behind"}]}'
    card = '<div><a href="/d/seen">Driver</a> Town, apply</div><div><a href="/d/far">Nurse wanted</a> Far away, apply</div>'
    pages = [
        ("h", 0, anchors(("/v/seen?a", "Driver wanted"), ("/v/seen?b", "Driver again"), ("/news", "Good news"))),
        ("r", 0, rss), ("j", 0, feed), ("p", 0, postings), ("p", 1, behind), ("c", 0, card), ("none", 0, anchors(("/v/1", "Driver wanted"))),
    ]
    landing = spark.createDataFrame([(i, 1, s, f"https://{s}.org", n, START, 200, b) for i, (s, n, b) in enumerate(pages)], LANDING)
    config = spark.createDataFrame([config_row("h", "H", "/v/"), config_row("r", "RSS", full=True), config_row("j", "JSON"), config_row("p", "PAGED", places=["town"]), config_row("c", "CARD", "/d/", places=["town"])], CONFIG)
    registry = spark.createDataFrame([(s, f"https://{s}.org", i) for i, s in enumerate(["h", "r", "j", "p", "c", "none"])], REGISTRY)
    lost = {
        ("h", "/v/seen?b"): "dedup", ("h", "/news"): "filter", ("h", "/v/other"): "absent",
        ("r", "https://r.org/short"): "filter", ("r", "https://r.org/gone"): "absent",
        ("j", "https://j.org/seen?b"): "dedup", ("j", "https://j.org/blank"): "filter",
        ("p", "https://p.org/far"): "filter", ("p", "https://p.org/behind"): "absent",
        ("c", "/d/far"): "filter", ("none", "/v/1"): "no_parser",
    }
    found = [("h", "/v/seen?a"), ("r", "https://r.org/seen"), ("j", "https://j.org/seen?a"), ("p", "https://p.org/seen"), ("c", "/d/seen")]
    reviews = [(i, s, h, True, "rev", START) for i, (s, h) in enumerate([*lost, *found])]
    # A link of an unknown source, one that is no vacancy after all, and one never decided.
    reviews += [(90, "x", "/v/1", True, "rev", START), (91, "h", "/v/no", True, "rev", START), (92, "h", "/v/no", False, "rev", START + DAY), (93, "h", "/v/open", None, "rev", START)]
    labels = spark.createDataFrame(reviews, "review_id long, source string, href string, is_vacancy boolean, reviewer string, reviewed_at timestamp")
    cands = extract.extracted_candidates(landing, registry, config)
    rows = listings.missed_vacancies(labels, landing, cands, registry, config).collect()
    assert {(r["source"], r["href"]): r["lost_at"] for r in rows} == lost and len(rows) == len(lost)
