"""The source audit against a plain comparison of all sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from jobsieve.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def compared(rows, min_documents, top_terms):
    uses, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= min_documents]
        groups = {s: c for (x, s), c in uses.items() if x == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, whole = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source in groups:
            pairs = [(-sum(abs(own[source][t] - own[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            above = [(whole[t] - own[source][t], t.encode()) for t in kept if groups[source][t] and own[source][t] > whole[t]]
            for part, found in ("pair", sorted(pairs)), ("term", sorted(above)[:top_terms]):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_audit_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", 3)  # several blocks in both directions
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 7)
    monkeypatch.setattr(source_audit, "SLICE_BYTES", 20)
    random = np.random.default_rng(4)
    words = ["Été", "the", "THE", "x1y", "don't", "naïve", "ß", "İ", *(f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz")]
    rows = [("en" if i % 3 else "pt", f"s{i % 11}", " ".join(random.choice(words, i % 40))) for i in range(300)]
    # Nulls, a source without any term, a language without frequent terms, repeated rows, one long text.
    rows += [(None, None, None), ("en", None, "the w"), ("en", "digits", "12 34"), ("xx", "a", "rare"), ("xx", "b", "")] + [("en", "s1", "the ß the")] * 5
    rows += [("pt", "long", "wa wb " * 50_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, part string, share int")
    found = source_audit.audit_sources(docs, 6, 4)
    assert sorted(tuple(r) for r in found.collect()) == compared(rows, 6, 4)
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_a_pair_is_summed_over_all_blocks_of_terms(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 4)
    # Without coalesced partitions the sources of a block come in another order for each block of terms.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    random = np.random.default_rng(6)
    rows = [("en", f"s{i % 9}", " ".join(random.choice([f"w{c}" for c in "abcdefghijklmnopqrstuvwxyz"], 20))) for i in range(90)]
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = source_audit.audit_sources(spark.createDataFrame(rows, "lang string, source string, text string"), 2, 4).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert sorted(tuple(r) for r in found) == compared(rows, 2, 4)
