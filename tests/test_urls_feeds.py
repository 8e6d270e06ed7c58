"""URL resolution, dedup keys, RSS prefixes and JSON payloads on small hand-built rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from jobsieve.functions.urls import dedup_key, with_resolved_url
from jobsieve.sources.feeds import json_feed_items, json_paged_items, rss_items, strip_reference_prefix

BASE = "https://h.mz/a/b?x=1"

RESOLVE = [
    ("https://o.mz/v?id=1", "https://o.mz/v?id=1", "https://o.mz/v"),
    ("//o.mz/v", "https://o.mz/v", "https://o.mz/v"),
    ("/vaga/z/", "https://h.mz/vaga/z/", "https://h.mz/vaga/z/"),
    ("c", "https://h.mz/a/c", "https://h.mz/a/c"),
    ("../c", "https://h.mz/c", "https://h.mz/c"),
    ("?p=2", "https://h.mz/a/b?p=2", "https://h.mz/a/b"),
    ("#top", "https://h.mz/a/b?x=1#top", "https://h.mz/a/b"),
    ("/v#k", "https://h.mz/v#k", "https://h.mz/v#k"),
    ("mailto:rh@h.mz", "mailto:rh@h.mz", "mailto:rh@h.mz"),
    ("", BASE, "https://h.mz/a/b"),
    (None, BASE, "https://h.mz/a/b"),
]


def test_resolve_and_dedup_key(spark):
    df = spark.createDataFrame([(i, BASE, h) for i, (h, _, _) in enumerate(RESOLVE)], "i int, base string, href string")
    out = with_resolved_url(df, "base", "href", "url").withColumn("key", dedup_key(F.col("url")))
    got = {r.i: (r.url, r.key) for r in out.collect()}
    for i, (href, url, key) in enumerate(RESOLVE):
        assert got[i] == (url, key), href


def test_reference_prefix(spark):
    cases = [
        ("2026-10240 - ASSISTENTE DE HST M/F", "ASSISTENTE DE HST M/F"),
        ("QHSE MANAGER - AFUNGI", "QHSE MANAGER - AFUNGI"),
        ("2026 - A - B", "A - B"),
    ]
    df = spark.createDataFrame(cases, "raw string, want string")
    for r in df.select(strip_reference_prefix(F.col("raw")).alias("got"), "want").collect():
        assert r.got == r.want


def _rss(items):
    body = "".join(f"<item><title>{t}</title><link>{l}</link></item>" for t, l in items)
    return f"<rss><channel>{body}</channel></rss>"


def test_rss_items_min_length_prefix_and_full_link_dedup(spark):
    body = _rss([
        ("2026-10240 - ASSISTENTE DE HST M/F", "https://f.mz/j/1?a"),
        ("2026-1", "https://f.mz/j/2"),
        ("QHSE MANAGER - AFUNGI", "https://f.mz/j/1?b"),
        ("QHSE MANAGER - AFUNGI again", "https://f.mz/j/1?a"),
        ("Empty link item title", ""),
    ])
    fetches = spark.createDataFrame(
        [(1, "https://f.mz/feed", body, 10, True), (2, "https://f.mz/feed", "<rss><channel><item>", 10, True)],
        "fetch_id bigint, source_url string, body string, min_title_len int, dedup_full_url boolean",
    )
    got = sorted((r.fetch_id, r.pos, r.title, r.url) for r in rss_items(fetches).collect())
    assert got == [
        (1, 0, "ASSISTENTE DE HST M/F", "https://f.mz/j/1?a"),
        (1, 2, "QHSE MANAGER - AFUNGI", "https://f.mz/j/1?b"),
        (1, 4, "Empty link item title", "https://f.mz/feed"),
    ]


def test_json_feed_fields_and_malformed_body(spark):
    good = json.dumps({"data": [{"fields": {
        "title": " T ", "url": "u", "source": [{"name": "Org"}],
        "country": [{"name": "A"}, {"name": None}, {"name": "B"}],
    }}]})
    fetches = spark.createDataFrame(
        [(1, "https://r.int/feed", good, "ReliefWeb", "Mozambique"),
         (2, "https://r.int/feed", '{"data": [', "ReliefWeb", "Mozambique")],
        "fetch_id bigint, source_url string, body string, company string, default_location string",
    )
    got = [(r.fetch_id, r.title, r.url, r.company, r.location) for r in json_feed_items(fetches).collect()]
    assert got == [(1, "T", "u", "Org", "A, B")]


def _page(total, n, start):
    posts = [{"title": f"Posting {start + k}", "locationsText": "Maputo, Mozambique",
              "externalPath": f"/job/{start + k}"} for k in range(n)]
    doc = {"jobPostings": posts}
    if total is not None:
        doc["total"] = total
    return json.dumps(doc)


def _paged_rows(bodies):
    return [
        (10 + p, 7, p, 200, body, "https://api.mz/jobs", 20, 10, ["mozambique"])
        for p, body in enumerate(bodies)
    ]


PAGED_SCHEMA = ("fetch_id bigint, run_id bigint, page_no int, http_status int, body string, source_url string, "
                "page_size int, max_pages int, location_hints array<string>")


def _of_source(spark, bodies, source):
    return spark.createDataFrame(_paged_rows(bodies), PAGED_SCHEMA).withColumn("source", F.lit(source))


def test_paged_sources_of_one_run_are_kept_apart(spark):
    page = '{"total": 1, "jobPostings": [{"title": "Driver", "locationsText": "Maputo, Mozambique", "externalPath": "/%s"}]}'
    both = _of_source(spark, [page % 1], "a").unionByName(_of_source(spark, [page % 2], "b"))
    alone = [json_paged_items(both.where(F.col("source") == s)).count() for s in "ab"]
    assert alone == [1, 1]
    assert sorted(r.source for r in json_paged_items(both).collect()) == ["a", "b"]


def test_paged_stop_rules(spark):
    bodies = [_page(45, 20, 0), _page(None, 20, 20), _page(None, 5, 40), _page(None, 20, 60)]
    got = json_paged_items(_of_source(spark, bodies, "a")).collect()
    assert sorted({r.page_no for r in got}) == [0, 1, 2]
    assert len(got) == 45
    assert all(r.url.startswith("https://api.mz/jobs/job/") for r in got)


def test_paged_missing_total_reads_first_page_only(spark):
    bodies = [_page(None, 20, 0), _page(None, 20, 20)]
    got = json_paged_items(_of_source(spark, bodies, "a")).collect()
    assert {r.page_no for r in got} == {0}
    assert len(got) == 20
