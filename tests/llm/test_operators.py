"""Corpus operators on small hand-built documents, against plain Python."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobsieve.llm import components, decontamination, fingerprints, language_id, language_model, line_dedup, ngram_join, packing, quality, repeats, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep string"
WORDS = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="module")
def docs(spark):
    text = " ".join(WORDS)
    # Made-up texts: copies, a near copy, shared lines, nulls, an empty text, only white space, one long text.
    rows = [(1, text), (2, text), (3, text.replace("w30", "other")), (4, None), (5, ""), (6, " \n "), (7, "é Ünï\nshared line"), (8, "x " * 30_000)]
    rows += [(i, f"own{i} words {i}\n Shared LINE ") for i in range(10, 20)]
    return spark.createDataFrame([(i, t, "en", None, None, "extra") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_packing_keeps_every_token_once():
    packer = packing.SumOfSquaresPacker(capacity=64, max_open=8)
    sizes = [int(x) for x in np.random.default_rng(1).integers(1, 200, 500)]
    ids = [np.arange(n, dtype="<u4").tobytes() for n in sizes]
    done = [s for i, x in enumerate(ids) for s in packer.add(i, x)] + list(packer.fill_up(last=True))
    pieces = sorted((doc, start, part) for s in done for doc, start, part, _ in s)
    assert [b"".join(p for d, _, p in pieces if d == i) for i in range(500)] == ids
    filled = [sum(len(p[2]) // 4 for p in s) for s in done]
    assert max(filled) == 64 and all(n & (n - 1) == 0 for n in filled)


def test_fingerprints_of_edited_texts(docs, empty):
    rows = {r["doc_id"]: r for r in fingerprints.edit_check(docs).collect()}
    assert len(rows) == docs.count() and fingerprints.edit_check(empty).count() == 0
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] and rows[1]["near_next"] == 1
    assert rows[5]["n_chars"] == 0 and rows[19]["edited_text"].endswith(" ".join(WORDS)[: rows[19]["n_chars"] // 2])


def test_secrets_with_checksum():
    body = "a1B2" * 7 + "xy"
    # Made-up credentials.
    text = f"é password = hunter2hunter2 ghp_{body}{secret_scan.checksum62(body)} ghp_{body}000000 {'0f' * 16} AKIA{'Z' * 12}"
    found = [(k, text[s:e]) for s, e, k in secret_scan.scan_text(text, secret_scan.keyword_automaton())]
    assert [k for k, _ in found] == ["assign", "github", "hex", "access"]
    assert found[0][1] == "password = hunter2hunter2" and found[2][1] == "0f" * 16


def test_redacted_texts_keep_all_else(spark):
    # Made-up credentials.
    texts = ["é password = hunter2hunter2 and AKIA" + "Z" * 12 + "!", "nothing", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in secret_scan.redact(docs, "#").orderBy("doc_id").collect()] == ["é # and #!", "nothing", None, ""]


def test_fingerprint_columns(spark):
    texts = spark.createDataFrame([(" ".join(WORDS), " ".join(WORDS[1:])), (None, "")], "a string, b string")
    marks = texts.select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    near = [r[0] for r in marks.select(fingerprints.fingerprint_likeness(F.col("a"), F.col("b"))).collect()]
    assert 0.8 < near[0] < 1 and near[1] == 1


def test_frequent_lines_go_everywhere(docs, empty):
    left = {r["doc_id"]: r for r in line_dedup.drop_frequent_lines(docs, 11).collect()}
    assert left[7]["text"] == "é Ünï" and left[10]["text"] == "own10 words 10" and left[6]["text"] == " \n "
    assert left[4]["text"] is None and left[4]["n_lines"] == 1 and left[7]["keep"] == "extra"
    assert all(r["n_dropped"] == 0 for r in line_dedup.drop_frequent_lines(docs, 12).collect())
    assert line_dedup.drop_frequent_lines(empty).count() == 0


def test_near_duplicates(docs, empty):
    rows = {r["doc_id"]: r for r in ngram_join.near_duplicates(docs).collect()}
    assert [rows[i]["component_id"] for i in (1, 2, 3, 4, 5, 6, 7)] == [1, 1, 1, 4, 5, 6, 7]
    assert rows[1]["n_shingles"] == 56 and rows[6]["n_shingles"] == 0 and rows[8]["n_shingles"] == 1
    assert ngram_join.near_duplicates(empty).count() == 0


def test_near_duplicates_close_to_the_threshold(spark):
    """Altered copies with about three quarters in common, against a comparison of all pairs."""
    random = np.random.default_rng(4)
    texts = []
    for _ in range(12):
        base = [f"w{i}" for i in random.integers(0, 900, random.integers(40, 500))]
        for _ in range(6):
            start = random.integers(0, len(base))
            changed = int(len(base) * random.uniform(0.03, 0.1))  # in one piece, so as many n-grams change
            texts.append(" ".join(base[:start] + [f"x{i}" for i in random.integers(0, 900, changed)] + base[start + changed :]))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    lowest = list(range(len(texts)))
    shares = []
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            shares.append(both / len(one | sets[j]))
            if 100 * both >= 75 * len(one | sets[j]):
                low, high = sorted((lowest[i], lowest[j]))
                lowest = [low if x == high else x for x in lowest]
    assert sum(0.7 < x < 0.75 for x in shares) > 10 and sum(0.75 <= x < 0.8 for x in shares) > 10
    rows = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r["component_id"] for r in sorted(rows)] == lowest


def test_ngrams_of_the_same_sets_are_joined_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "stored", lambda table, name: table)
    # Sets 1 to 4 share a passage of 30 n-grams; 1 and 2 are linked, and 5 shares one n-gram with 1 and 2.
    rows = [(g, key, 100, g + key) for g in range(30) for key in (1, 2, 3, 4)] + [(50, 1, 100, 60), (50, 2, 100, 60), (50, 5, 100, 2), (60, 1, 100, 70), (60, 2, 100, 70)]
    shared = spark.createDataFrame(rows, "gram long, key long, size int, at int")
    apart = ngram_join._apart(shared, spark.createDataFrame([(1, 2)], "a long, b long")).collect()
    assert sorted((r.gram, r.key, r.at) for r in apart) == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (0, 4, 4), (50, 1, 60), (50, 2, 60), (50, 5, 2)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_contamination(spark, docs, empty):
    items = spark.createDataFrame([("a", " ".join(WORDS[20:40])), ("b", "Shared, line"), ("c", None), ("d", "never seen")], "item_id string, text string")
    rows = {r["doc_id"]: r for r in decontamination.contamination(docs, items).collect()}
    assert rows[1]["n_hit"] == 20 and rows[1]["items"] == ["a"] and rows[1]["contaminated"]
    assert rows[3]["n_hit"] == 0 and rows[7]["n_hit"] == 2 and rows[7]["items"] == ["b"]
    assert rows[4]["n_words"] == 0 and not rows[4]["contaminated"]
    assert decontamination.contamination(empty, items).count() == 0


def test_repeated_strings_against_all_windows(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_CONTEXTS", 2)  # several shards for one anchor
    random = np.random.default_rng(2)
    passage = "".join(random.choice(list("abcdé "), 450))
    texts = ["".join(random.choice(list("abcdé "), 300)) + passage[i:] + "".join(random.choice(list("xyz "), 300)) for i in range(12)] + ["q" * 900, None, ""]
    rows = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 400] for t in data for i in range(len(t) - 399))
    for r in rows:
        text, cut = data[r["doc_id"]], np.zeros(len(data[r["doc_id"]]), bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                cut[i : i + 400] = True
        assert r["kept"] == bytes(b for b, gone in zip(text, cut) if not gone) and r["n_removed"] == cut.sum()


def test_language_and_model_and_quality(spark, docs, empty):
    # Made-up texts in two toy languages; the word "awful" marks bad ones.
    rows = [(i, ("the cat and the hat " if i % 2 else "der hund und das haus ") * 4 + ("awful" if i % 5 == 0 else ""), "en" if i % 2 else "de", "s", 9) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = language_id.identify(texts, language_id.fit_filter(texts.where("doc_id < 200"))).collect()
    assert all(r["lang_pred"] == ("en" if r["doc_id"] % 2 else "de") for r in found)
    assert {r["lang_pred"] for r in language_id.identify(docs.where("doc_id in (4, 5, 6)"), language_id.fit_filter(empty)).collect()} == {"und"}

    scores = language_model.score_documents(texts, language_model.fit_language_model(texts.where("doc_id < 200"))).collect()
    assert all(r["score"] > r["base_score"] for r in scores)

    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(texts, quality.fit_quality(texts, labels)).collect()
    assert all(r["keep"] == (r["doc_id"] % 5 > 0) for r in scored)
    assert all(r["keep"] for r in quality.score_quality(docs, None).collect())


def test_any_number_of_languages(spark):
    # Made-up languages of six random words each.
    random = np.random.default_rng(5)
    rows = [(i, " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 9)) for _ in range(6)), f"l{i:03d}") for i in range(130)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(texts, language_id.fit_filter(texts)).collect()
    assert len(found) == 130 and all(r["lang_pred"] == f"l{r['doc_id']:03d}" for r in found)


def test_language_model_knows_what_follows_each_word(spark, monkeypatch):
    # Made-up texts of 1,200 words; "x" or "y" follows a word by its hundreds digit, which its ending does not tell.
    random = np.random.default_rng(3)
    texts = [" ".join(f"a{i:04d} {'xy'[i // 100 % 2]}" for i in random.permutation(1200 if t < 20 else 600)) for t in range(24)]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    asked = spark.createDataFrame([(0, "a1150 y"), (1, "a1150 x"), (2, "a0950 new y"), (3, None)], "doc_id long, text string")

    model = language_model.fit_language_model(train)
    scores = [r["score"] for r in language_model.score_documents(asked, model).orderBy("doc_id").collect()]
    assert scores[0] > scores[1] + 0.5

    # After any word, all words and the unseen ones of every class add up to one.
    context, target, log_sums = model.frequent
    vocabulary, classes = model.vocabulary, model.classes
    for word in (b"a1150", b"a0001", b"x"):
        i = vocabulary.rank[word]
        k, change = vocabulary.classes[i], context[i] @ classes.target.T - log_sums[i]
        weight = np.where(vocabulary.classes < vocabulary.own, 0, np.log(np.maximum(vocabulary.counts, 1)))
        seen = np.exp((model.pair_scores[k] + change)[vocabulary.classes] + target @ classes.context[k] + weight).sum()
        assert seen + np.exp(model.unseen_scores[k] + change).sum() == pytest.approx(1, abs=1e-3)

    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 700)  # the others are joined
    joined = language_model.score_documents(asked, language_model.fit_language_model(train)).orderBy("doc_id").collect()
    assert [r["score"] for r in joined] == pytest.approx(scores, abs=1e-2)


def test_language_model_leaves_only_small_broadcasts(spark, monkeypatch):
    # Each executor holds a copy on disk, so only the tables that the last step needs may stay.
    made = []
    broadcast = type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda context, value: made.append(broadcast(context, value)) or made[-1])
    texts = spark.createDataFrame([(i, f"made up text {i}") for i in range(20)], "doc_id long, text string")
    scores = language_model.score_documents(texts, language_model.fit_language_model(texts))
    assert len(made) > 1 and [os.path.exists(b._path) for b in made] == [False] * (len(made) - 1) + [True]
    assert scores.count() == 20


def test_bitmap_round_trip():
    keep = zlib.compress(np.packbits(np.array([1, 0, 1, 1, 1, 1, 1, 1], np.uint8), bitorder="little").tobytes())
    assert line_dedup.kept_lines("\n".join("abcdefghij"), keep) == ("\n".join("acdefghij"), 1)


def test_texts_of_compared_sets_are_picked_where_they_lie(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "stored", lambda table, name: table)
    rows = spark.createDataFrame([(f"text {i % 50}", i % 50) for i in range(100)], "text string, row_key long")
    wanted = spark.createDataFrame([(7, 70), (8, 80)], "row_key long, key long")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")  # as if the wanted rows were too many for Spark's own limit
    try:
        texts = ngram_join._packed_texts(rows, wanted)
        assert "SortMergeJoin" not in texts._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.key, zlib.decompress(r.text)) for r in texts.collect()) == [(70, b"text 7"), (80, b"text 8")]
    finally:
        spark.conf.unset(threshold)


def test_a_place_of_a_rare_word_is_one_number(spark):
    known = [language_model.END, b"a", b"b"]
    vocabulary = language_model.Vocabulary({w: i for i, w in enumerate(known)}, np.ones(3, np.int64), np.arange(3), 3, 3, 3)
    vectors = np.zeros((vocabulary.size, language_model.DIMENSIONS), np.float32)
    shared = spark.sparkContext.broadcast((vocabulary, vectors, vectors))
    docs = spark.createDataFrame([("a rare b",), ("other",)], "text string").coalesce(1)
    places = language_model.gather_places(docs, shared).where("token is not null").select("token", "pair").collect()
    assert {bytes(r["token"]): divmod(r["pair"], vocabulary.size) for r in places} == {b"rare": (2, 1), b"other": (0, 0)}


def test_words_of_many_texts_are_split_by_column():
    texts = [None, "", " \t", "Ab  cD\x0b\x0c\r\n É", "\x1cone\x1c two\u2003three ", "x" * 9] * 2
    found = [(words.to_pylist(), ends.tolist()) for words, ends in language_model.word_groups(pa.array(texts, pa.string()).slice(1))]
    expected = [(t or "").encode().lower().split() for t in texts[1:]]
    assert found == [([w for some in expected for w in some], np.cumsum([len(some) for some in expected]).tolist())]


def test_places_of_rare_words_are_grouped_once(spark, monkeypatch):
    # Lists built before the shuffle hold one place each and only cost time.
    plans, stored = {}, language_model.stored
    monkeypatch.setattr(language_model, "stored", lambda table, name: plans.update({name: table._jdf.queryExecution().toString()}) or stored(table, name))
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 3)
    monkeypatch.setattr(language_model, "GROUP_PLACES", 5)  # several groups
    texts = spark.createDataFrame([(i, f"made up text {i % 9}") for i in range(20)], "doc_id long, text string")
    model = language_model.fit_language_model(texts)
    assert "collect_list" not in plans["word-embeddings"]
    counts = {bytes(r["token"]): r["n"] for r in model.rare.collect()}
    assert {w: n for w, n in counts.items() if w.isdigit()} == {str(k).encode(): 3 if k < 2 else 2 for k in range(9)}
