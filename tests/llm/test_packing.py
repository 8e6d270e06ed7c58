"""Packing with a real tokenizer: the ids are those of whole texts, and every token lies in one piece."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from jobsieve.llm import packing, queries

PARTS = [
    "a", "The", "don't", "it's", "'s", "’s", "“", "”", "‘", "…", "—", ".", ",", "!", "?", "'", '"', "(", ")", "<|", "|>", "<|endoftext|>", "™", "👍", "👩‍💻", "́", "é", "̸",
    "é", "É", "ß", "İ", "ı", "ΑΣ", "σ", "ﬁ", "ǅ", "한", "하", "中文", "ไทย", "हिन्दी", "עִ", "\ufb2c", "½", "²", "٣", "7", "42", "_", "\xa0", " ", "\x1f", "\x00", "﻿", "x", "Word", "naïve", "words",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.tokenizer_file()


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_file)


def test_ids_of_words_are_those_of_the_whole_text(tokenizer_file, tokenizer):
    random = np.random.default_rng(8)
    texts = ["“yes”. “Yes”, wait…! 👍! x™. İ\" İ’"]
    for _ in range(6000):
        gaps = random.choice(["", "", "", " ", "\n", "\t "], 12)
        texts.append("".join(a + b for a, b in zip(random.choice(PARTS, 12), gaps)))
    with open(tokenizer_file, encoding="utf-8") as file:
        words = packing.WordTokenizer(file.read())
    for text, ids in zip(texts, words.encode([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packed_table_holds_every_token_once(spark, tokenizer_file, tokenizer):
    # Made-up texts with nulls, an empty and a very long one, repeated rows and clashing columns.
    texts = [None, "", "“Quoted”, she said…", "long words here. " * 4000, "same", "same", *(f"text {i} " * i for i in range(1, 90))]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, ids string, start int")
    pieces = packing.pack(docs.repartition(3), tokenizer_file, 512).collect()
    found, sequences = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        found[p["doc_id"]][p["start"]] = np.frombuffer(p["ids"], "<u4").tolist()
        sequences[p["sequence_id"]][p["offset"]] = p["length"]
    for i, text in enumerate(texts):
        assert sum((found[i][s] for s in sorted(found[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    for lengths in sequences.values():
        at = 0
        for offset in sorted(lengths):
            assert offset == at
            at += lengths[offset]
        assert at <= 512 and at & (at - 1) == 0
    assert packing.pack(docs.limit(0), tokenizer_file).count() == 0
