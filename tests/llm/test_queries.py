"""Corpus jobs on a small folder of tables, each against a plain computation over all rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobsieve.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\r\x0b\x0c"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_words(text) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies and near copies, shared lines, benchmark passages, credentials, odd characters."""
    random = np.random.default_rng(9)
    words = [f"{a}{b}" for a in ("ba", "ké", "Lo", "mi’", "zu") for b in ("ra", "NO", "st.", "x9", "ü")]
    out = [" ".join(random.choice(words, int(n))) for n in random.integers(1, 120, 60)]
    out += [out[0], out[0].upper(), out[1] + " tail", out[2].replace(" ", "\n"), None, "", " \n\t", "\n\n", "İ ß ΑΣ", "x " * 20_000, "\x00a\x1fb"]
    passage = " ".join(f"q{i}" for i in range(30))
    out += [passage, f"{out[3]} {passage[:60]}", f"{passage}! {out[4]}", "short item here", "Short, ITEM-here"]
    out += [f"own {i}\n  Shared line \nshared LINE\n{i}" for i in range(12)]
    out += ["password = 'hunter2hunter2' token:abc api_key=ABCDEFGH12 " + "AKIA" + "Z9" * 8 + " " + "0f" * 20, 'Secret": "a/b+c=d_e.f" é ' + "ab" * 15]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ("en", "pt", None)[i % 3], f"s{i % 4}", len(t or ""), "a", "b", "c", "d") for i, t in texts.items()]
    # The last columns have names that operators might use themselves.
    clashing = "_s string, _doc string, keep_bitmap string, marked_id string"
    spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {clashing}").repartition(3).write.parquet(f"{path}/documents.parquet")
    # The first is part of a passage, with two words that no document has.
    changed = [f"q{i}" for i in range(10, 23)]
    changed[2] = changed[9] = "unseen"
    items = [("i5", " ".join(changed)), ("i1", " ".join(f"Q{i}" for i in range(20))), ("i2", "short ITEM here"), ("i3", None), ("i4", "?!"), ("i0", "q5 q6"), ("i9", "never there")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i % 7 > 0), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_of(df):
    rows = [r.asDict() for r in df.collect()]
    assert len(rows) == len({r["doc_id"] for r in rows})
    return {r.pop("doc_id"): r for r in rows}


def test_fingerprints(spark, folder, texts):
    found = rows_of(queries.fingerprint_check(spark, folder))
    assert found.keys() == texts.keys()
    prints = defaultdict(set)
    for i, r in found.items():
        text, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        assert r["n_chars"] == len(text) and r["edited_sha256"] == sha(text[: len(text) - half] + after[:half])
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
        prints[text].add(r["fingerprint"])
    assert all(len(p) == 1 for p in prints.values())


def test_contamination(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(r["text"])
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(r["item_id"])
    found = rows_of(queries.contamination_report(spark, folder))
    near = {i: r.pop("near_items") for i, r in found.items()}
    assert all(("i5" in near[i]) == ("q22" in (text or "")) for i, text in texts.items())
    for i, text in texts.items():
        w = words(text)
        hit, items = set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if some := windows.get(tuple(w[at : at + size])):
                    hit |= set(range(at, at + size))
                    items |= some
        assert found[i] == {"n_words": len(w), "n_hit": len(hit), "n_items": len(items), "items_sha256": sha(",".join(sorted(items))), "contaminated": bool(hit) and 20 * len(hit) >= len(w)}, text
    assert any(r["contaminated"] for r in found.values())


def test_secrets(spark, folder, texts):
    patterns = {"assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": r"(AKIA[A-Z0-9]+)", "hex": r"([0-9a-f]+)"}
    least = {"assign": 8, "access": 16, "hex": 32}
    found = rows_of(queries.secret_report(spark, folder))
    for i, text in texts.items():
        spans = sorted((m.start(), list(least).index(k), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text or "") if len(m[1]) >= least[k])
        names = [f"{k}:{a}:{b}" for a, _, b, k in spans]
        assert found[i]["base_sha256"] == sha(",".join(names)) and set(names) <= set(found[i]["spans"].split(",") if names else [])
        assert [found[i][f"n_{k}"] for k in least] == [sum(s[3] == k for s in spans) for k in least]


def test_language_model_counts(spark, folder, texts):
    tokens = {i: [*lower_words(t), "\n"] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i in texts if not held_out[i] for t in tokens[i])
    total = sum(counts.values())
    found = rows_of(queries.language_model_scores(spark, folder))
    for i, some in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held_out[i], len(some), sum(t in counts for t in some), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in some))
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_frequent_lines(spark, folder, texts):
    def key(line):
        return line.strip(SPACE).translate(LOWER)

    documents = Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} if k)
    found = rows_of(queries.frequent_line_report(spark, folder))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if documents[key(x)] < 10]
        assert found[i] == {"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "kept_sha256": sha("\n".join(kept))}


def test_near_duplicates(spark, folder, texts):
    sets, component = {}, {i: i for i in texts}
    for i, text in texts.items():
        w = lower_words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    for a in texts:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = rows_of(queries.near_duplicate_report(spark, folder))
    assert found == {i: {"n_shingles": len(sets[i]), "component_id": component[i]} for i in texts}


def test_languages_and_quality_cover_all_documents(spark, folder, texts):
    found = rows_of(queries.language_report(spark, folder))
    for i, text in texts.items():
        assert found[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= found[i]["score"] <= 1
        assert found[i]["lang_pred"] in ({"en", "pt"} if any(c.isalpha() for c in text or "") else {"und"})
    assert rows_of(queries.quality_report(spark, folder)).keys() == texts.keys()


def test_pipeline(spark, folder, texts):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        counts.append(docs.count())
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    # All lines stay but the shared one, one of each group of copies is left, and benchmark passages are gone.
    assert counts[0] == len(texts) > counts[1] > counts[2]
    assert {0, 60} & left.keys() == {0} and not any("q5 q6" in (t or "") for t in left.values())
    assert not any("shared" in (t or "").lower() for t in left.values())
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and {p["doc_id"] for p in pieces} <= texts.keys()
    assert all(p["length"] > 0 for p in pieces)
