"""Source audit: how far the words of each source lie from those of the other sources of its language.

All pairs of sources are compared over all frequent terms of their language.
The work is a cube of cells: two blocks of sources and one block of terms.
Each cell gets the counts of its two slices, sums the differences of its
pairs over its terms, and the sums of all term blocks are then added up.  A
cell's size is fixed, so more sources or terms only make more cells.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsieve.llm.common import discard, stored, text_bytes

MIN_DOCUMENTS = 30
TOP_TERMS = 50
# Shares are whole numbers of billionths, so that all sums are exact.
UNIT = 1_000_000_000
PRIOR = 5
# About so many terms and sources make a block of the cube.
BLOCK_TERMS = 2048
BLOCK_SOURCES = 128
# Different terms that a task counts before it hands them on.
HELD_TERMS = 500_000
SLICE_BYTES = 1 << 22
# ASCII letters in lower case; bytes of other characters stay, all else parts terms.
_LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    letters, start = text.translate(_LETTERS), 0
    while start < len(letters):
        stop = letters.find(b" ", start + SLICE_BYTES)
        stop = len(letters) if stop < 0 else stop
        yield letters[start:stop].split()
        start = stop


def _count_terms(docs: DataFrame) -> DataFrame:
    """Uses and documents of each term by lang and source, added up within each task; a null term marks the group itself."""

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in counts.items():
            n = len(uses) + 1
            terms = pa.array([None, *uses], pa.binary()).cast(pa.string())
            columns = [pa.array([lang] * n), pa.array([source] * n), terms, pa.array([0, *uses.values()], pa.int64()), pa.array([0, *(documents[t] for t in uses)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "uses", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), text_bytes(batch["text"])):
                uses, documents = counts.setdefault((lang, source), (Counter(), Counter()))
                seen: set[bytes] = set()
                for terms in terms_of(text):
                    uses.update(terms)
                    seen.update(terms)
                documents.update(seen)
            if sum(len(uses) for uses, _ in counts.values()) > HELD_TERMS:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    columns = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text"))
    found = docs.select(*columns).mapInArrow(count, "lang string, source string, term string, uses long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def share(uses: Column, total: Column, n_terms: Column) -> Column:
    """Smoothed share of a term among ``total`` uses of ``n_terms`` terms, in billionths and at least 1."""
    parts = (uses + PRIOR).cast("decimal(20,0)") * F.lit(UNIT)
    return F.call_function("div", parts, F.greatest(total + PRIOR * n_terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _compare_cell(key: tuple, table: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources of one cell, over its terms."""
    lang, low, high, _, width = (x.as_py() for x in key)
    sources, blocks = table["source"].to_pylist(), table["block"].to_numpy()
    shares = np.repeat(table["base"].to_numpy()[:, None], width or 0, axis=1)
    for row, places, values in zip(shares, table["places"].to_pylist(), table["shares"].to_pylist()):
        if places:
            row[places] = values
    rows = np.flatnonzero(blocks == low)
    others = np.flatnonzero(blocks == high)
    first, second, sums = [], [], []
    for i, a in enumerate(rows):
        against = others[i + 1 :] if low == high else others
        first += [sources[a]] * len(against)
        second += [sources[b] for b in against]
        sums.append(np.abs(shares[against] - shares[a]).sum(axis=1))
    value = np.concatenate(sums) if sums else np.zeros(0, np.int64)
    return pa.table({"lang": pa.array([lang] * len(first), pa.string()), "source": pa.array(first, pa.string()), "item": pa.array(second, pa.string()), "value": pa.array(value, pa.int64())})


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare each (lang, source) group of documents with the other sources of its language and with the whole language.

    Terms are runs of letters, with A-Z in lower case; a language keeps those
    in at least ``min_documents`` of its documents.  Returns lang, source,
    part, item, value and rank (from 1, the highest value first).  Part
    ``pair`` has one row for each other source of the language: the summed
    difference of their shares over all kept terms, in billionths.  Part
    ``term`` has the ``top_terms`` terms that the source uses most above the
    language's share.

    A null text, lang or source counts as empty.  Groups without terms are
    compared all the same; a language without kept terms has distances of 0.
    Repeated rows count each time, other columns are not read, and an empty
    table gives no rows.
    """
    counts = stored(_count_terms(docs), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("uses").alias("all_uses"), F.sum("documents").alias("documents"))
    terms = stored(terms.where(F.col("documents") >= min_documents).select("lang", "term", "all_uses"), "frequent-terms")
    languages = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("all_uses").alias("lang_total"))
    part = F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / BLOCK_TERMS)).alias("part")
    placed = terms.join(languages, "lang").select("lang", "term", part, share(F.col("all_uses"), F.col("lang_total"), F.col("n_terms")).alias("lang_share"))
    # A block of terms has a bounded number of rows, so this numbering never gathers a whole language.
    placed = placed.withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy("term")) - 1)
    used = stored(counts.join(placed, ["lang", "term"]).select("lang", "source", "term", "uses", "part", "place", "lang_share"), "source-terms")
    widths = placed.groupBy("lang", "part").agg(F.count("*").cast("int").alias("width"))

    totals = used.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages.select("lang", "n_terms"), "lang", "left").fillna(0, ["total", "n_terms"])
    groups = stored(groups, "source-totals")
    discard(counts)

    shares = used.join(groups, ["lang", "source"]).withColumn("share", share(F.col("uses"), F.col("total"), F.col("n_terms")))
    slices = shares.groupBy("lang", "source", "part").agg(F.collect_list(F.struct("place", "share")).alias("terms"))
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"))
    block = F.pmod(F.xxhash64("source"), "blocks")
    sides = groups.join(blocks, "lang").join(widths, "lang", "left").select("lang", "source", "part", "width", block.alias("block"), "blocks", share(F.lit(0), F.col("total"), F.col("n_terms")).alias("base"))
    sides = sides.join(slices, ["lang", "source", "part"], "left").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = sides.select(
        "lang", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "part", "width",
        "source", "block", "base", F.col("terms.place").alias("places"), F.col("terms.share").alias("shares"),
    )
    partial = cells.groupBy("lang", "low", "high", "part", "width").applyInArrow(_compare_cell, "lang string, source string, item string, value long")
    # Rows of a cell come in any order, so a pair may be named either way round in another block of terms.
    named = partial.select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"), "value")
    pairs = named.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = pairs.select("lang", "value", F.explode(both).alias("pair")).select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")

    above = shares.where("share > lang_share").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(above.select("*", rank).where(F.col("rank") <= top_terms))
