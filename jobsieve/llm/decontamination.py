"""Benchmark decontamination with a positional index of the training documents.

The benchmark texts are cut into windows of consecutive words.  Of each
window only the rarest term is looked up: the index stores where these terms
stand in the documents, each posting with the words around it, so the other
terms are compared at their offsets without long lists of frequent words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import ascii_lower, join_texts, stored
from jobsieve.plans.session import maybe_broadcast

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A text's end is indexed as this term; its position is the number of words.
TEXT_END = ""
# Terms and windows are broadcast up to this number, beyond it they are joined by shuffling.
BROADCAST_ROWS = 200_000
# Share of a window's words that make a place come near it.
NEAR_SHARE = 0.8


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of all items with the items they come from: phrase, items.

    A text shorter than ``size`` is one window, one without words has none.
    """
    cut = items.select(F.col("item_id").cast("string"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = cut.select("item_id", "w", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - size + 1))).alias("at"))
    return starts.select("item_id", F.slice("w", F.col("at"), size).alias("phrase")).groupBy("phrase").agg(F.collect_set("item_id").alias("items"))


def _terms_of(docs: DataFrame, size: int) -> DataFrame:
    """Every term of every document with its position (from 0) and the words around it."""
    w = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    terms = w.select("doc_id", "text_key", "w", F.posexplode(F.array_append("w", TEXT_END)).alias("position", "term"))
    first = F.greatest(F.col("position") - size + 1, F.lit(0))
    around = F.slice("w", first + 1, F.col("position") - first + size)
    return terms.select("doc_id", "text_key", "position", "term", around.alias("around"), first.alias("around_from"))


def rarest_terms(phrases: DataFrame, docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The windows with the rarest of their terms that the documents have, and that term's offset.

    A window can hold other terms that no document has: then it never occurs
    word by word, but a document may still come near it.
    """
    wanted = phrases.select(F.explode("phrase").alias("term")).distinct()
    counts = _terms_of(docs, size).select("term").join(maybe_broadcast(wanted, BROADCAST_ROWS), "term").groupBy("term").agg(F.count("*").alias("n"))
    counts = stored(counts, "term-counts")
    found = phrases.select("phrase", "items", F.posexplode("phrase").alias("offset", "term")).join(maybe_broadcast(counts, BROADCAST_ROWS), "term", "left")
    rarest = F.min(F.when(F.col("n") > 0, F.struct("n", "term", "offset")))
    return found.groupBy("phrase").agg(F.first("items").alias("items"), rarest.alias("r")).where("r is not null").select("phrase", "items", "r.term", "r.offset")


def build_index(docs: DataFrame, terms: DataFrame, size: int = WINDOW) -> DataFrame:
    """Postings of the given terms in all documents, and one posting of each document's end."""
    wanted = terms.select("term").union(docs.sparkSession.range(1).select(F.lit(TEXT_END))).distinct()
    return stored(_terms_of(docs, size).join(maybe_broadcast(wanted, BROADCAST_ROWS), "term"), "postings")


def matches(index: DataFrame, phrases: DataFrame, least: float = NEAR_SHARE) -> DataFrame:
    """Every place where a window occurs word by word, and every place that comes near it.

    Returns doc_id, text_key, items, exact, and start and stop of an exact
    occurrence.  A near place holds at least the share ``least`` of the
    window's different words around its rarest one, in any order.
    """
    start = F.col("position") - F.col("offset")
    inside = F.slice("around", F.greatest(start - F.col("around_from"), F.lit(0)) + 1, F.size("phrase"))
    exact = (start >= 0) & (inside == F.col("phrase"))
    near = F.size(F.array_intersect("around", "phrase")) >= least * F.size(F.array_distinct("phrase"))
    found = index.join(maybe_broadcast(phrases, BROADCAST_ROWS), "term").where(exact | near)
    return found.select("doc_id", "text_key", "items", exact.alias("exact"), start.alias("start"), (start + F.size("phrase")).alias("stop"))


def _covered(spans: Column) -> Column:
    """Number of words inside any of the (start, stop) spans."""
    begin = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("n"))

    def add(so_far: Column, span: Column) -> Column:
        more = F.greatest(span["stop"] - F.greatest(span["start"], so_far["stop"]), F.lit(0))
        return F.struct(F.greatest(so_far["stop"], span["stop"]).alias("stop"), (so_far["n"] + more).alias("n"))

    return F.aggregate(F.sort_array(spans), begin, add, lambda x: x["n"])


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of each document repeats a benchmark text: doc_id, text_key, n_words, n_hit, items, near_items, contaminated.

    A word is hit if it lies in any occurrence of a window.  A document is
    contaminated if at least one word in twenty is hit.  ``items`` lists the
    items found, sorted, and ``near_items`` those with a window that the
    document only comes near to; these never make it contaminated.  Equal rows give one row; a null text has no words.
    ``text_key`` is the xxhash64 of the text.
    """
    phrases = stored(rarest_terms(windows(items, size), docs, size), "windows")
    index = build_index(docs, phrases, size)
    def listed(kind: Column) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(kind, F.col("items"))))))

    hits = matches(index, phrases).groupBy("doc_id", "text_key").agg(
        _covered(F.collect_set(F.when(F.col("exact"), F.struct("start", "stop")))).alias("n_hit"), listed(F.col("exact")).alias("items"), listed(~F.col("exact")).alias("near_items")
    )
    same = reduce(Column.__and__, [F.col(f"d.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("doc_id", "text_key")])
    ends = index.where(F.col("term") == TEXT_END).select("doc_id", "text_key", F.col("position").cast("long").alias("n_words")).distinct()
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        ends.alias("d")
        .join(hits.alias("h"), same, "left")
        .select("d.doc_id", "d.text_key", "n_words", n_hit.alias("n_hit"), *(F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("items", "near_items")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, with all their columns, whatever their names.

    As few are, they are broadcast up to a number of rows, so that the other
    documents stay where they are.
    """
    bad = stored(contamination(docs, items, size).where("contaminated").select("doc_id", "text_key"), "contaminated")
    return join_texts(docs, maybe_broadcast(bad, BROADCAST_ROWS), "left_anti")
