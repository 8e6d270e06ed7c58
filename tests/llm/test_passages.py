"""Repeated passages against all windows of all texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from jobsieve.llm import passages


def expected(text, seen, words):
    found = (text or "").encode().split()
    gone = np.zeros(len(found), bool)
    for i in range(len(found) - words + 1):
        if seen[tuple(found[i : i + words])] > 1:
            gone[i : i + words] = True
    return len(found), int(gone.sum()), b" ".join(w for w, g in zip(found, gone) if not g).decode()


@pytest.mark.parametrize("words", [1, 7, 35, 90])
def test_passages_against_all_windows(spark, monkeypatch, words):
    monkeypatch.setattr(passages, "BLOCK_WORDS", 600)  # several blocks for each task
    random = np.random.default_rng(words)
    passage = [f"p{i}é" for i in range(130)]
    texts = []
    for i in range(40):
        own = [f"o{i}_{k}" for k in range(int(random.integers(0, 60)))]
        a, b = sorted(random.integers(0, 131, 2))
        texts.append("\n ".join(own[:20] + passage[a:b] + own[20:]))
    # Made-up odd texts: exact copies, one word over and over, a passage twice in one text, one just too short, nulls, white space.
    texts += [texts[3], texts[3], "x " * 500, " ".join(passage * 2), " ".join(f"z{k}" for k in range(words - 1)), None, None, "", " \t\x0b ", "a\xa0b"]
    rows = [(i if i % 9 else None, t, 1, 2) for i, t in enumerate(texts)]
    rows += rows[:3]  # repeated rows
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, block int")
    split = [(t or "").encode().split() for _, t, _, _ in rows]
    seen = Counter(tuple(t[i : i + words]) for t in split for i in range(len(t) - words + 1))
    found = passages.remove_passages(docs, words).collect()
    assert Counter(map(tuple, found)) == Counter((d, *expected(t, seen, words)) for d, t, _, _ in rows)


def test_no_rows_and_no_repeats(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(99)))], "doc_id long, text string")
    assert passages.remove_passages(docs.limit(0)).count() == 0
    assert passages.remove_passages(docs).first()["n_removed"] == 0
