"""Two-key insert against a sequential walk, and anchor extraction on odd HTML (made up for the tests)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from jobsieve.operators.insert import greedy_insert
from jobsieve.sources.html import extract_anchors

CAND_SCHEMA = "r int, job_id string, hash string, title string, url string"


def _walk(rows, stored_ids, stored_hashes):
    """The insert rule as a sequential walk in rank order."""
    ids, hashes, out = set(stored_ids), set(stored_hashes), {}
    for r, jid, h, title, url in sorted(rows):
        if title is None or url is None or jid in ids or h in hashes:
            out[r] = "duplicate"
        else:
            out[r] = "inserted"
            ids.add(jid)
            hashes.add(h)
    return out


def _run(spark, rows, store_rows):
    cand = spark.createDataFrame(rows, CAND_SCHEMA).withColumn("rank", F.struct(F.col("r")))
    store = spark.createDataFrame(store_rows, "job_id string, hash string")
    return {x.r: x.outcome for x in greedy_insert(cand, store).collect()}


def test_worked_example(spark):
    # Same title and company; sources s1..s3 and urls u1..u3 in rank order.
    rows = [
        (1, "s1_k", "h_u1", "T", "u1"),
        (2, "s2_k", "h_u1", "T", "u1"),
        (3, "s2_k", "h_u2", "T", "u2"),
        (4, "s1_k", "h_u3", "T", "u3"),
        (5, "s3_k", "h_null", "T", None),
    ]
    got = _run(spark, rows, [])
    assert got == {1: "inserted", 2: "duplicate", 3: "inserted", 4: "duplicate", 5: "duplicate"}


def test_matches_sequential_walk_on_random_conflicts(spark):
    rng = random.Random(7)
    rows = []
    for r in range(400):
        title = None if rng.random() < 0.03 else "t"
        url = None if rng.random() < 0.03 else "u"
        rows.append((r, f"id{rng.randrange(60)}", f"h{rng.randrange(60)}", title, url))
    rng.shuffle(rows)
    store = [(f"id{k}", f"hx{k}") for k in range(0, 60, 9)] + [(f"idx{k}", f"h{k}") for k in range(0, 60, 11)]
    got = _run(spark, rows, store)
    want = _walk(rows, [s[0] for s in store], [s[1] for s in store])
    assert got == want


def test_rerun_inserts_nothing(spark):
    rows = [(1, "a", "x", "t", "u"), (2, "b", "y", "t", "u"), (3, "a", "z", "t", "u")]
    first = _run(spark, rows, [])
    inserted = [(j, h) for (r, j, h, _, _) in rows if first[r] == "inserted"]
    assert set(_run(spark, rows, inserted).values()) == {"duplicate"}


PAGE = """<html><head><style>a{}</style><script>var s = "<a href='/x'>no</a>";</script></head>
<body><!-- <a href="/hidden">hidden</a> -->
<A HREF="/vaga/1?a=1&amp;b=2">  Técnico&nbsp;de <b>Redes</b>  </A>
<a>No href</a>
<a href='/q' title="x > y">Quoted &gt; attr</a>
<a href="">Empty</a><a href="/v/2">
   Gestor
   de   Loja </a>
"""


def test_anchors_document_order_text_and_href(spark):
    pages = spark.createDataFrame([(1, PAGE)], "page_id bigint, html string")
    got = [(r.pos, r.title, r.href) for r in extract_anchors(pages, "html", ["page_id"]).orderBy("pos").collect()]
    assert got == [
        (0, "Técnico\u00a0de Redes", "/vaga/1?a=1&b=2"),
        (1, "No href", None),
        (2, "Quoted > attr", "/q"),
        (3, "Empty", ""),
        (4, "Gestor\n   de   Loja", "/v/2"),
    ]
