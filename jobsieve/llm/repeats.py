"""Exact removal of long repeated byte strings with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
anywhere else, in the same or another document.

Every window of ``LENGTH`` bytes has an anchor, its piece with the lowest
hash, so equal windows have equal anchors.  The windows around one anchor
form a context.  A context that occurs twice is repeated as a whole, and an
anchor with one context only repeats nothing; neither needs any text.  Only
where contexts of an anchor differ, at the edges of repeated passages, are
they brought together in shards.  Each shard sorts its suffixes and measures
their common prefixes.  An anchor with very many contexts is split over
shards, whose sorted windows are then merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import bounds_of_runs, shuffle_partitions, stored, text_bytes

LENGTH = 400
ANCHOR = 32
# Contexts of one anchor that a shard takes; more are split over several shards.
SHARD_CONTEXTS = 4096
# Bytes whose suffixes are sorted at once.
SORTED_BYTES = 1_500_000
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_BYTE_VALUES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
_POSITION = np.uint64((1 << 28) - 1)
WINDOWS = "anchor long, context long, doc_id long, text_key long, start int, stop int"


def _eight_bytes(data: bytes) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    a = np.frombuffer(data, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        a = a[:-step] << np.uint64(8 * step) | a[step:]
    return a


def piece_hashes(data: bytes) -> np.ndarray:
    """Hash of each run of ``ANCHOR`` bytes."""
    words = _eight_bytes(data)
    n = len(data) - ANCHOR + 1
    total = np.zeros(n, np.uint64)
    for i, mix in enumerate(_MIX):
        total += words[8 * i : 8 * i + n] * mix
        total ^= total >> np.uint64(31)
    return total * _MIX[0]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Lowest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def contexts(data: bytes) -> list[tuple[int, int, int, int]]:
    """(anchor, context, start, stop) for each run of window starts from start to stop with the same anchor."""
    if len(data) < LENGTH:
        return []
    hashes = piece_hashes(data)
    # The lowest hash wins; of equal ones the first in the window.
    ranked = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    at = (sliding_minimum(ranked, LENGTH - ANCHOR + 1) & _POSITION).astype(np.int64)
    runs = bounds_of_runs(at)
    out = []
    for start, stop in zip(runs[:-1].tolist(), runs[1:].tolist()):
        anchor = int(at[start])
        name = xxhash.xxh3_64_intdigest(data[start : stop - 1 + LENGTH], anchor - start)
        out.append((int(hashes[anchor].astype(np.int64)), name - (1 << 63), start, stop - 1))
    return out


def _find_contexts(rows: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [contexts(text) for text in text_bytes(batch["text"])]
            row = pa.array(np.repeat(np.arange(len(found)), [len(x) for x in found]))
            columns = list(zip(*(c for x in found for c in x))) or [[]] * 4
            anchor, context, start, stop = (pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32())))
            yield pa.RecordBatch.from_arrays([anchor, context, batch["doc_id"].take(row), batch["text_key"].take(row), start, stop], ["anchor", "context", "doc_id", "text_key", "start", "stop"])

    return stored(rows.mapInArrow(find, WINDOWS), "contexts")


def suffix_array(data: bytes) -> np.ndarray:
    """Start positions of all suffixes in sorted order (Larsson-Sadakane refinement).

    Suffixes start sorted by their first bytes.  Groups that are still equal are
    sorted by the group of the suffix behind them, which doubles the sorted
    length each time; groups of one are never touched again.
    """
    n = len(data)
    # Eight bytes tell a short suffix from a longer one unless the text has zero bytes of its own.
    depth = 1 if 0 in data else 8
    first = np.frombuffer(data, np.uint8) if depth == 1 else _eight_bytes(data + bytes(7))
    order = np.argsort(first)
    runs = bounds_of_runs(first[order])
    group = np.empty(n + 1, np.int64)
    group[n] = -1
    group[order] = np.repeat(runs[1:], np.diff(runs)) - 1  # a group is named by its last place
    places = np.flatnonzero(np.repeat(np.diff(runs) > 1, np.diff(runs)))
    while len(places):
        suffixes = order[places]
        key = group[suffixes] << 32 | group[np.minimum(suffixes + depth, n)] + 1
        by = np.argsort(key)
        suffixes = suffixes[by]
        order[places] = suffixes
        runs = bounds_of_runs(key[by])
        size = np.diff(runs)
        group[suffixes] = np.repeat(places[runs[1:] - 1], size)
        places = places[np.repeat(size > 1, size)]
        depth *= 2
    return order


def common_prefixes(data: bytes, order: np.ndarray) -> np.ndarray:
    """Length that each suffix in sorted order has in common with the one before (Kasai).

    In text order the length falls by one from a suffix to the next as long as
    the same byte stands before both neighbours, so only the other suffixes
    are compared, eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    a = np.frombuffer(data, np.uint8)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] > 0) & (before[:-1] >= 0) & (a[:-1] == a[before[1:] - 1])
    own = np.flatnonzero(~follows & (before >= 0))
    words = np.append(_eight_bytes(data + bytes(15)), np.uint64(0))
    most = n - np.maximum(own, before[own])
    length, left = np.zeros(len(own), np.int64), np.arange(len(own))
    while len(left):
        i, j = own[left] + length[left], before[own[left]] + length[left]
        unequal = words[np.minimum(i, n)] ^ words[np.minimum(j, n)]
        same = 8 - np.searchsorted(_BYTE_VALUES, unequal, side="right")
        length[left] += same
        left = left[(same == 8) & (length[left] < most[left])]
    full = np.zeros(n, np.int64)
    full[own] = np.minimum(length, most)
    start = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return (full[start] - (np.arange(n) - start))[order]


def repeated_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts in sorted order: text number, start, and which class of equal windows each belongs to."""
    data = b"".join(texts)
    ends = np.cumsum([len(t) for t in texts])
    order = suffix_array(data)
    prefixes = common_prefixes(data, order)
    text = np.searchsorted(ends, order, side="right")
    whole = ends[text] - order >= LENGTH
    # Between two neighbours that are windows, the shortest common prefix counts.
    new = np.cumsum(prefixes < LENGTH)
    start = order - np.append(0, ends)[text]
    return text[whole], start[whole], new[whole]


# A window of a split anchor as the merge gets it.
PRINT = np.dtype([("print", "<i8"), ("doc_id", "<i8"), ("text_key", "<i8"), ("start", "<i4"), ("known", "i1")])
PRINT_RANGE_BITS = 8
NO_ID = -(1 << 63)
SHARED = "doc_id long, text_key long, start int, stop int, range int, prints binary"


def _compare_shards(shards: DataFrame) -> DataFrame:
    """Runs of repeated windows in each shard, and the windows of split anchors with their hashes for the merge."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size, last = 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if size > SORTED_BYTES and (row["anchor"], row["part"]) != last:
                    yield _shard_rows(held)
                    held, size = [], 0
                last = row["anchor"], row["part"]
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield _shard_rows(held)

    return stored(shards.mapInArrow(compare, SHARED), "repeated-windows")


def _shard_rows(rows: list[dict]) -> pa.RecordBatch:
    text, start, equal = repeated_windows([r["bytes"] for r in rows])
    runs = bounds_of_runs(equal)
    repeated = np.repeat(np.diff(runs) > 1, np.diff(runs))
    split = np.array([r["parts"] > 1 for r in rows])
    out = []
    by = np.lexsort((start[repeated], text[repeated]))
    t, s = text[repeated][by], start[repeated][by]
    edges = bounds_of_runs(t, s - np.arange(len(s)))
    for a, b in zip(edges[:-1], edges[1:]):
        r = rows[t[a]]
        out.append((r["doc_id"], r["text_key"], r["start"] + int(s[a]), r["start"] + int(s[b - 1]), None, None))
    firsts = runs[:-1][split[text[runs[:-1]]]] if len(text) else runs[:0]  # one window of each class
    prints = np.zeros(len(firsts), PRINT)
    for k, i in enumerate(firsts):
        r, s = rows[text[i]], int(start[i])
        prints[k] = xxhash.xxh3_64_intdigest(r["bytes"][s : s + LENGTH]) - (1 << 63), NO_ID if r["doc_id"] is None else r["doc_id"], r["text_key"], r["start"] + s, repeated[i]
    prints.sort(order="print")
    ranges = prints["print"] >> 64 - PRINT_RANGE_BITS
    for a, b in zip((edges := bounds_of_runs(ranges))[:-1], edges[1:]):
        out.append((None, None, None, None, int(ranges[a]), prints[a:b].tobytes()))
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 6, kinds)], ["doc_id", "text_key", "start", "stop", "range", "prints"])


def _merge_shards(windows: DataFrame) -> DataFrame:
    """Windows of split anchors that another shard has too, found by binary search in the shards' sorted hashes."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for r, prints in zip(batch["range"].to_pylist(), batch["prints"].to_pylist()):
                shards.setdefault(r, []).append(np.frombuffer(prints, PRINT))
        for some in shards.values():
            every = np.sort(np.concatenate([x["print"] for x in some]))
            for x in some:
                times = np.searchsorted(every, x["print"], side="right") - np.searchsorted(every, x["print"], side="left")
                found = x[(times > 1) & (x["known"] == 0)]
                columns = [pa.array(found["doc_id"].copy(), mask=found["doc_id"] == NO_ID), *(pa.array(found[c].copy()) for c in ("text_key", "start", "start"))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "stop"])

    return windows.select("range", "prints").repartition(1 << PRINT_RANGE_BITS, "range").mapInArrow(merge, "doc_id long, text_key long, start int, stop int")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs of window starts whose ``LENGTH`` bytes also start elsewhere: doc_id, text_key, start, stop (inclusive).

    ``text_key`` is the xxhash64 of the text.  Runs may touch or overlap.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = _find_contexts(rows)
    counted = found.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "start", "stop")).alias("one"))
    counted = stored(counted, "context-counts")
    whole = found.join(counted.where("times > 1").select("anchor", "context"), ["anchor", "context"], "left_semi").select("doc_id", "text_key", "start", "stop")

    parts = F.ceil(F.col("n") / SHARD_CONTEXTS).cast("int")
    several = counted.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", parts.alias("parts"))
    wanted = counted.join(several, "anchor").select("anchor", F.pmod("context", "parts").cast("int").alias("part"), "parts", "one.*")
    spans = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "part", "parts", "start", "stop")).alias("spans"))
    same = rows["doc_id"].eqNullSafe(spans["doc_id"]) & (rows["text_key"] == spans["text_key"])
    texts = rows.join(spans, same).select(rows["doc_id"], rows["text_key"], F.encode("text", "utf-8").alias("bytes"), F.explode("spans").alias("s"))
    cut = F.substring("bytes", F.col("s.start") + 1, F.col("s.stop") - F.col("s.start") + LENGTH)
    shards = texts.select("doc_id", "text_key", "s.anchor", "s.part", "s.parts", "s.start", cut.alias("bytes"))
    n = shuffle_partitions(docs.sparkSession)
    compared = _compare_shards(shards.repartition(n, "anchor", "part").sortWithinPartitions("anchor", "part"))
    inside = compared.where("prints is null").select("doc_id", "text_key", "start", "stop")
    return whole.unionByName(inside).unionByName(_merge_shards(compared.where("prints is not null")))


def cut_spans(data: bytes, starts: list[int], stops: list[int]) -> tuple[bytes, int]:
    """The bytes outside all windows from ``starts`` to ``stops``, and the number of runs cut out."""
    kept, at, runs = [], 0, 0
    for start, stop in sorted(zip(starts, stops)):
        if start > at or not runs:
            kept.append(data[at:start])
            runs += 1
        at = max(at, stop + LENGTH)
    return b"".join([*kept, data[at:]]), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every text without its repeated strings: doc_id, n_bytes, n_removed, n_spans, kept (bytes).

    One row for each input row; a null text counts as empty.  Strings are
    judged on the input, so all copies of a repeated string go.  As a cut can
    fall inside a character, what is kept is given as bytes.
    """
    spans = repeated_spans(docs).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_text"), F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            kept = [(t, 0) if a is None else cut_spans(t, a, b) for t, a, b in zip(texts, batch["starts"].to_pylist(), batch["stops"].to_pylist())]
            sizes = np.array([len(t) for t in texts], np.int64)
            left = np.array([len(k) for k, _ in kept], np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(sizes - left), pa.array([r for _, r in kept], pa.int64()), pa.array([k for k, _ in kept], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_text"))
    return rows.join(spans, same, "left").select("doc_id", "text", "starts", "stops").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
