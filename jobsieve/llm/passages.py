"""Substring dedup: remove passages of words that stand twice anywhere.

A word goes if it lies in a window of ``words`` words that also starts
somewhere else, in the same or another document.  The length of the windows is
doubled level by level: only where windows of one length are repeated can
those of twice that length be, so only these are extended, until the wanted
length is reached or no candidate survives.  The first level looks at a
sample that no repeat escapes: of the short pieces in a window, the one with
the lowest hash.  Text that stands once is therefore never shuffled.

From the second level on, windows are packed arrays of places and hashes.
They go to the range of their hash, where equal ones meet, and back to the
block of documents that they come from, where neighbours are joined to longer
windows.  A window that is repeated within a block is sent on only once, so
even the most frequent passage gives each range one entry per block.  Every
level hashes anew, so a chance match of one level does not outlive the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import bounds_of_runs, discard, stored, text_bytes
from jobsieve.llm.ngram_join import word_hashes
from jobsieve.llm.repeats import sliding_minimum

WORDS = 35
PIECE_WORDS = 9
# Words that make a block of documents, and windows that make a range of hashes.
BLOCK_WORDS = 1_000_000
RANGE_WINDOWS = 250_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 32) - 1)
# Stands for a window that its block knows to be repeated.
NO_PLACE = (1 << 32) - 1
NO_ID = -(1 << 63)
OWNER = np.dtype([("doc_id", "<i8"), ("text_key", "<i8"), ("first", "<u4")])
# Kinds of packed rows: windows to compare, windows found to be repeated, documents of the block.
COMPARE, REPEATED, OWNERS = 0, 1, 2
PACKED = "range int, block long, kind int, places binary, hashes binary"


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of windows made of two windows each."""
    return (first ^ first >> np.uint64(32)) * _MIX + second


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words, from the words' hashes."""
    hashes, size = words, 1
    while size < length:
        step = min(size, length - size)
        hashes = joined(hashes[:-step], hashes[step:])
        size += step
    return hashes


def lengths(words: int) -> list[int]:
    """Window lengths behind the first level: each twice the one before, up to ``words``."""
    out = [min(2 * PIECE_WORDS, words)]
    while out[-1] < words:
        out.append(min(2 * out[-1], words))
    return out


def _pieces(rows: DataFrame, words: int) -> DataFrame:
    """The piece with the lowest hash for each run of windows that share it: piece, doc_id, text_key, start, stop (inclusive)."""
    size = min(PIECE_WORDS, words)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, starts, stops, number = [], [], [], []
            for row, text in enumerate(text_bytes(batch["text"])):
                hashes = word_hashes(text)
                if len(hashes) < words:
                    continue
                hashes = window_hashes(hashes, size)
                # Of equal hashes the first in the window counts.
                ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
                at = (sliding_minimum(ranked, words - size + 1) & _PLACE).astype(np.int64)
                runs = bounds_of_runs(at)
                pieces.append(hashes[at[runs[:-1]]].view(np.int64))
                starts.append(runs[:-1])
                stops.append(runs[1:] - 1)
                number.append(np.full(len(runs) - 1, row))
            if pieces:
                row = pa.array(np.concatenate(number))
                start, stop = (pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, stops))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(pieces)), batch["doc_id"].take(row), batch["text_key"].take(row), start, stop], ["piece", "doc_id", "text_key", "start", "stop"])

    return rows.mapInArrow(find, "piece long, doc_id long, text_key long, start int, stop int")


def _packed(rows: list[tuple]) -> pa.Table:
    kinds = {"range": pa.int32(), "block": pa.int64(), "kind": pa.int32(), "places": pa.binary(), "hashes": pa.binary()}
    return pa.table({name: pa.array(column, kind) for (name, kind), column in zip(kinds.items(), list(zip(*rows)) or [[]] * 5)})


def _deal(block: int, owners: bytes, places: np.ndarray, hashes: np.ndarray, range_bits: int) -> pa.Table:
    """Rows that send the windows of a block to the ranges of their hashes."""
    own_range = ((block >> 32) + block) % (1 << range_bits)  # any range will do for what is already known
    by = np.argsort(hashes)
    places, hashes = places[by], hashes[by]
    runs = bounds_of_runs(hashes)
    size = np.diff(runs)
    repeated = np.repeat(size > 1, size)
    rows = [(own_range, block, OWNERS, owners, b"")]
    if repeated.any():
        rows.append((own_range, block, REPEATED, places[repeated].tobytes(), hashes[repeated].tobytes()))
    heads = runs[:-1]
    places, hashes = np.where(size > 1, NO_PLACE, places[heads]).astype("<u4"), hashes[heads]
    edges = bounds_of_runs(hashes >> np.uint64(64 - range_bits)) if len(hashes) else heads
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows.append((int(hashes[a]) >> 64 - range_bits, block, COMPARE, places[a:b].tobytes(), hashes[a:b].tobytes()))
    return _packed(rows)


def _first_windows(texts: DataFrame, words: int, length: int, range_bits: int) -> DataFrame:
    """Windows of ``length`` words inside all windows of ``words`` words whose piece is repeated."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        owners, places, hashes, first = [], [], [], 0

        def block_rows() -> Iterator[pa.RecordBatch]:
            yield from _deal(block, np.array(owners, OWNER).tobytes(), np.concatenate(places), np.concatenate(hashes), range_bits).to_batches()

        for batch in batches:
            columns = (batch[c].to_pylist() for c in ("doc_id", "text_key", "starts", "stops"))
            for text, doc_id, text_key, starts, stops in zip(text_bytes(batch["text"]), *columns):
                found = window_hashes(word_hashes(text), length)
                change = np.zeros(len(found) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, np.array(stops) + words - length + 1, -1)
                wanted = np.flatnonzero(np.cumsum(change)[:-1])
                if owners and first + len(found) > BLOCK_WORDS:
                    yield from block_rows()
                    block, owners, places, hashes, first = block + 1, [], [], [], 0
                owners.append((NO_ID if doc_id is None else doc_id, text_key, first))
                places.append((wanted + first).astype("<u4"))
                hashes.append(found[wanted])
                first += len(found) + length  # no window reaches into the next text
        if owners:
            yield from block_rows()

    return texts.mapInArrow(find, PACKED)


def _match(key: tuple, table: pa.Table) -> pa.Table:
    """Windows of one range that stand in several blocks; what is already known passes through."""
    out, compare = [], []
    for row in table.to_pylist():
        if row["kind"] == COMPARE:
            compare.append((row["block"], np.frombuffer(row["places"], "<u4"), np.frombuffer(row["hashes"], "<u8")))
        else:
            out.append(tuple(row.values()))
    if compare:
        every = np.sort(np.concatenate([hashes for _, _, hashes in compare]))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        for block, places, hashes in compare:
            found = np.isin(hashes, twice, assume_unique=True) & (places != NO_PLACE)
            if found.any():
                out.append((0, block, REPEATED, places[found].tobytes(), hashes[found].tobytes()))
    return _packed(out)


def _block_windows(table: pa.Table) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Owners of a block, and the places and hashes of its repeated windows in text order."""
    owners, places, hashes = b"", [np.zeros(0, "<u4")], [np.zeros(0, "<u8")]
    for kind, a, b in zip(*(table[c].to_pylist() for c in ("kind", "places", "hashes"))):
        if kind == OWNERS:
            owners = a
        else:
            places.append(np.frombuffer(a, "<u4"))
            hashes.append(np.frombuffer(b, "<u8"))
    place = np.concatenate(places)
    by = np.argsort(place)
    return owners, place[by], np.concatenate(hashes)[by]


def _extend(step: int, range_bits: int):
    """Joins repeated windows that start ``step`` words apart to longer windows."""

    def extend(key: tuple, table: pa.Table) -> pa.Table:
        owners, places, hashes = _block_windows(table)
        if not len(places):
            return _packed([])
        other = np.minimum(np.searchsorted(places, places + np.uint32(step)), len(places) - 1)
        both = places[other] == places + np.uint32(step)
        return _deal(key[0].as_py(), owners, places[both], joined(hashes[both], hashes[other[both]]), range_bits)

    return extend


def _spans(key: tuple, table: pa.Table) -> pa.Table:
    """Runs of repeated windows of each document of a block."""
    owners, places, _ = _block_windows(table)
    owner = np.frombuffer(owners, OWNER)
    document = np.searchsorted(owner["first"], places, side="right") - 1
    edges = bounds_of_runs(document, places.astype(np.int64) - np.arange(len(places)))
    at, last = edges[:-1], edges[1:] - 1
    found = owner[document[at]]
    start, stop = (pa.array((places[x] - found["first"]).astype(np.int32)) for x in (at, last))
    doc_id = pa.array(found["doc_id"].copy(), mask=found["doc_id"] == NO_ID)
    return pa.table({"doc_id": doc_id, "text_key": pa.array(found["text_key"].copy()), "start": start, "stop": stop})


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _with(rows: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Texts with the starts and stops that ``spans`` has for them."""
    some = spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    same = rows["doc_id"].eqNullSafe(some["doc_id"]) & (rows["text_key"] == some["text_key"])
    return rows.join(some, same, how).select(rows["doc_id"], rows["text_key"], "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))


def repeated_windows(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Runs of window starts whose ``words`` words also start elsewhere: doc_id, text_key, start, stop (inclusive).

    ``text_key`` is the xxhash64 of the text; places count words from 0.
    """
    rows = _rows(docs)
    pieces = stored(_pieces(rows, words), "pieces")
    # Stored, so that the join can split the rows of a very frequent piece.
    repeated = stored(pieces.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece"), "repeated-pieces")
    candidates = stored(pieces.join(repeated, "piece", "left_semi").select("doc_id", "text_key", "start", "stop"), "candidates")
    discard(pieces, repeated)

    windows = candidates.agg(F.sum(F.col("stop") - F.col("start") + 1)).first()[0] or 0
    range_bits = max(windows // RANGE_WINDOWS, 16).bit_length()
    first, *longer = lengths(words)
    # In a fixed order, a task that runs again makes the same blocks.
    texts = _with(rows, candidates, "inner").sortWithinPartitions("doc_id", "text_key")
    level = stored(_first_windows(texts, words, first, range_bits).groupBy("range").applyInArrow(_match, PACKED), "windows")
    discard(candidates)
    for length in longer:
        if level.where(F.col("kind") == REPEATED).isEmpty():
            break
        extended = level.groupBy("block").applyInArrow(_extend(length - first, range_bits), PACKED)
        next_level = stored(extended.groupBy("range").applyInArrow(_match, PACKED), "windows")
        discard(level)
        level, first = next_level, length
    spans = stored(level.groupBy("block").applyInArrow(_spans, "doc_id long, text_key long, start int, stop int"), "passages")
    discard(level)
    return spans


def cut_words(text: bytes, starts: list[int] | None, stops: list[int] | None, words: int) -> tuple[int, int, bytes]:
    """Number of words, number of words cut out, and the others joined by spaces."""
    found = text.split()
    if not starts:
        return len(found), 0, b" ".join(found)
    kept, at = [], 0
    for start, stop in sorted(zip(starts, stops)):
        kept += found[at:start]
        at = max(at, stop + words)
    kept += found[at:]
    return len(found), len(found) - len(kept), b" ".join(kept)


def remove_passages(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Every text without its repeated passages: doc_id, n_words, n_removed, kept.

    Words lie between white space and are compared as they are; ``kept`` joins
    those left by single spaces.  Windows are judged on the input, so all
    copies of a passage go, and exact copies of a long text lose all of it.
    One row for each input row; a null text has no words, texts shorter than
    a window lose nothing, other columns are not read, and an empty table
    gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(text_bytes(batch["text"]), batch["starts"].to_pylist(), batch["stops"].to_pylist())
            n_words, n_removed, kept = zip(*(cut_words(*x, words) for x in texts)) if len(batch) else ((), (), ())
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return _with(_rows(docs), repeated_windows(docs, words), "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
