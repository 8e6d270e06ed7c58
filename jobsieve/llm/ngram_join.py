"""Near-duplicate documents: an exact Jaccard join on sets of word n-grams.

A document's n-grams are ordered from rare to frequent.  Two sets can only be
similar enough if they share an n-gram among their first few, so only these
are joined.  Looking a little further into the sets, similar ones must share
several; most texts share fewer, by chance, and leave before any text is moved.
Length, position and suffix filters drop most pairs; each pair that is left is
verified once on the whole texts.

Texts with equal sets count as one.  In a large group of similar texts not
all pairs are made: every text is first compared with two of those it shares
an n-gram with, and only texts that are still in different components are
compared further.  This gives the same components as comparing all pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import bounds_of_runs, discard, join_texts, stored, text_bytes
from jobsieve.llm.components import connected_components
from jobsieve.plans.session import maybe_broadcast

SHINGLE_WORDS = 5
PERCENT = 75
# Prefixes are longer by this percentage of a set.  Similar sets then have at least PERCENT of that
# percentage in common there; a little less is asked for, since n-grams of equal hashes count once.
FURTHER = 5
SHARED = 3
# N-grams of at most this many sets: all their pairs are among those compared first.
SMALL_RUN = 3
# The order of n-grams follows their number in this many slots, so its size is fixed for any corpus.
ORDER_BITS = 20
ORDER_CHUNKS = 64
SUFFIX_PARTS = 64
# Columns with 64 bits each; a bit says whether an odd number of a set's n-grams lies in its part of the hash range.
BITS = ["bits_0", "bits_1", "bits_2", "bits_3"]
# Bytes of n-gram entries that one task joins.
TASK_BYTES = 24_000_000
# N-grams of at least this many sets are joined in more turns.
LARGE_RUN = 200
# Share of similar pairs among those of one turn that makes another turn worth its cost.
FRUITFUL = 0.02
ENTRY = np.dtype([("gram", "<u4"), ("key", "<i8"), ("size", "<u2"), ("at", "<u2")])
LARGEST = np.iinfo(np.uint16).max


_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\r\x0b\x0c")] = True


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class _Powers:
    """Powers of the base and of its inverse, grown to the longest text so far."""

    up = down = np.zeros(0, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            cls.up, cls.down = _powers(_BASE, 2 * n), _powers(pow(_BASE, -1, 1 << 64), 2 * n)
        return cls.up[:n], cls.down


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word between white space: its bytes' random numbers as digits, summed at once for all words."""
    data = np.frombuffer(text, np.uint8)
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.get(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * down[starts]
    return (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``SHINGLE_WORDS`` words; a shorter text is one run."""
    hashes = word_hashes(text.lower()) if text else np.zeros(0, np.uint64)
    if not len(hashes):
        return hashes
    length = min(len(hashes), SHINGLE_WORDS)
    runs = np.full(len(hashes) - length + 1, length, np.uint64)
    for i in range(length):
        runs = runs * np.uint64(_BASE) + hashes[i : i + len(runs)]
        runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def set_key(shingles: np.ndarray) -> int:
    """Signed 64-bit name of a set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    every = np.concatenate([one, other])
    every.sort()
    both = int((every[1:] == every[:-1]).sum())
    return 100 * both >= PERCENT * (len(one) + len(other) - both)


def needed_overlap(n, m):
    """Common n-grams that sets of these sizes need at least."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def _profiles(docs: DataFrame) -> DataFrame:
    """Each document's set: its name, size, how many n-grams lie in each part of the hash range, and bits for the odd ones of finer parts."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, parts, bits = [], [], [], []
            for text in text_bytes(batch["text"]):
                s = shingle_set(text)
                keys.append(set_key(s) if len(s) else None)
                sizes.append(len(s))
                counts = np.bincount((s >> np.uint64(56)).astype(np.int64), minlength=64 * len(BITS))
                parts.append(counts.reshape(SUFFIX_PARTS, -1).sum(1).astype("<u4").tobytes())
                bits.append(np.packbits(counts % 2 == 1).view(np.int64))
            odd = [pa.array([b[i] for b in bits], pa.int64()) for i in range(len(BITS))]
            columns = [batch["doc_id"], batch["text_key"], pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(parts, pa.binary()), *odd]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "key", "size", "parts", *BITS])

    schema = "doc_id long, text_key long, key long, size long, parts binary, " + ", ".join(f"{b} long" for b in BITS)
    return stored(docs.mapInArrow(profile, schema), "profiles")


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The named sets of each batch, without those that this task has had before."""
    had: set[int] = set()
    for batch in batches:
        sets = {}
        for text in text_bytes(batch["text"]):
            s = shingle_set(text)
            if len(s) and (key := set_key(s)) not in had:
                sets[key] = s
        had.update(sets)
        yield list(sets.items())


def frequency_order(docs: DataFrame) -> np.ndarray:
    """For each slot of the hash range the logarithm of its number of n-grams in all documents, one byte each."""
    chunk = (1 << ORDER_BITS) // ORDER_CHUNKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for sets in _new_sets(batches):
            if sets:
                total += np.bincount((np.concatenate([s for _, s in sets]) >> np.uint64(64 - ORDER_BITS)).astype(np.int64), minlength=len(total))
        parts = [x.astype("<u4").tobytes() for x in total.reshape(ORDER_CHUNKS, chunk)]
        yield pa.RecordBatch.from_arrays([pa.array(range(ORDER_CHUNKS), pa.int32()), pa.array(parts)], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for c, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
                total[c] = total.get(c, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        logs = [np.log2(x + 1).astype(np.uint8).tobytes() for x in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(logs, pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition(ORDER_CHUNKS // 4, "chunk").mapInArrow(add, schema).collect()
    order = np.zeros((ORDER_CHUNKS, chunk), np.uint8)
    for c, logs in rows:
        order[c] = np.frombuffer(bytes(logs), np.uint8)
    return order.ravel()


def rare_first(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The set from rare to frequent; equal n-grams give equal numbers in every set."""
    level = order[(shingles >> np.uint64(64 - ORDER_BITS)).astype(np.int64)].astype(np.uint64)
    return np.sort(level << np.uint64(58) | shingles >> np.uint64(6))


def prefix_length(n: int) -> int:
    """How many of a set's rarest n-grams are looked at."""
    return n * (100 - PERCENT) // 100 + n * FURTHER // 100 + 1


def _shared_prefixes(docs: DataFrame, order: np.ndarray, n_shingles: int) -> DataFrame:
    """Sets that share an n-gram among their first few: gram, key, size, at, two keys to compare with first, and whether that leaves pairs open."""
    spark = docs.sparkSession
    tasks = max(1, -(-prefix_length(n_shingles) * ENTRY.itemsize // TASK_BYTES))
    shared = spark.sparkContext.broadcast(order)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _new_sets(batches):
            if not sets:
                continue
            first = [rare_first(s, shared.value)[: prefix_length(len(s))] for _, s in sets]
            taken = np.array([len(f) for f in first])
            grams = np.concatenate(first) & np.uint64((1 << 58) - 1)
            task = (grams >> np.uint64(26)) % np.uint64(tasks)
            entries = np.empty(len(grams), ENTRY)
            entries["gram"] = grams & np.uint64(0xFFFFFFFF)
            entries["key"] = np.repeat(np.array([k for k, _ in sets]), taken)
            entries["size"] = np.repeat(np.minimum([len(s) for _, s in sets], LARGEST), taken)
            entries["at"] = np.minimum(np.arange(len(grams)) - np.repeat(np.cumsum(taken) - taken, taken), LARGEST)
            by_task = np.argsort(task, kind="stable")
            ends = np.searchsorted(task[by_task], np.arange(tasks + 1))
            entries = entries[by_task]
            for t in np.flatnonzero(np.diff(ends)):
                yield pa.RecordBatch.from_arrays([pa.array([t], pa.int32()), pa.array([entries[ends[t] : ends[t + 1]].tobytes()])], ["task", "entries"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got: dict[int, list[bytes]] = {}
        for batch in batches:
            for t, entries in zip(batch["task"].to_pylist(), batch["entries"].to_pylist()):
                got.setdefault(t, []).append(entries)
        for t in list(got):
            e = np.frombuffer(b"".join(got.pop(t)), ENTRY)
            e = e[np.lexsort((e["key"], e["at"], e["gram"]))]
            e = e[bounds_of_runs(e["gram"], e["key"])[:-1]] if len(e) else e
            length = np.diff(bounds_of_runs(e["gram"]))
            e, length = e[np.repeat(length > 1, length)], length[length > 1]
            if not len(e):
                continue
            # The sets with the fewest rarer n-grams are the least altered of a group of copies.
            start = np.repeat(np.cumsum(length) - length, length)
            one, two = e["key"][start], e["key"][start + 1]
            gram = np.int64(t) << np.int64(32) | e["gram"].astype(np.int64)
            columns = [gram, e["key"], e["size"].astype(np.int32), e["at"].astype(np.int32), one, two, np.repeat(length > SMALL_RUN, length)]
            yield from pa.table(dict(zip(["gram", "key", "size", "at", "one", "two", "open"], map(pa.array, columns)))).to_batches(100_000)

    dealt = docs.select("text").mapInArrow(deal, "task int, entries binary").repartition(tasks, "task")
    return stored(dealt.mapInArrow(share, "gram long, key long, size int, at int, one long, two long, open boolean"), "shared-prefixes")


def _may_be_similar(n: Column, m: Column, at_n: Column, at_m: Column) -> Column:
    """Length and position filters for sets that share the n-grams at these positions."""
    needed = F.ceil((n + m) * PERCENT / (100 + PERCENT))
    left = F.least(n - at_n, m - at_m)
    known = (n < int(LARGEST)) & (m < int(LARGEST))
    return ~known | ((100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (left >= needed))


def _few_odd_bits(x: str, y: str) -> Column:
    """Every bit in which two sets differ stands for at least one n-gram that only one of them has."""
    n, m = F.col(f"{x}.size"), F.col(f"{y}.size")
    differing = sum(F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in BITS)
    known = (n < int(LARGEST)) & (m < int(LARGEST))
    return ~known | (differing <= n + m - 2 * F.ceil((n + m) * PERCENT / (100 + PERCENT)))


def _suffix_filter(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Drop pairs whose parts of the hash range cannot have enough n-grams in common."""

    @F.pandas_udf("boolean")
    def enough(a, b):
        one = np.frombuffer(b"".join(a), "<u4").reshape(-1, SUFFIX_PARTS).astype(np.int64)
        other = np.frombuffer(b"".join(b), "<u4").reshape(-1, SUFFIX_PARTS).astype(np.int64)
        return a.__class__(np.minimum(one, other).sum(1) >= needed_overlap(one.sum(1), other.sum(1)))

    one = sets.select(F.col("key").alias("a"), F.col("parts").alias("parts_a"))
    other = sets.select(F.col("key").alias("b"), F.col("parts").alias("parts_b"))
    return pairs.join(one, "a").join(other, "b").where(enough("parts_a", "parts_b")).select("a", "b")


def _packed_texts(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted rows' texts, compressed, with their sets' keys: they are moved several times."""

    @F.pandas_udf("binary")
    def pack(texts):
        return texts.map(lambda text: zlib.compress(text, 1))

    # Unless the wanted rows are broadcast, the join would move every text of the corpus.
    found = rows.join(maybe_broadcast(wanted), "row_key").select("key", "row_key", pack(F.col("text").cast("binary")).alias("text"))
    # Repeated rows meet in the join already.
    return stored(found.dropDuplicates(["row_key"]).select("key", "text"), "compared-texts")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs that are similar, judged on the whole texts, as a stored table."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shingles = None, np.zeros(0, np.uint64)
        for batch in batches:
            keep = []
            for key, one, other in zip(*(batch[c].to_pylist() for c in ("b", "text_b", "text_a"))):
                if key != last:
                    last, shingles = key, shingle_set(zlib.decompress(one))
                keep.append(similar(shingles, shingle_set(zlib.decompress(other))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "pairs")
    paired = pairs.select(F.col("a").alias("key")).unionByName(pairs.select(F.col("b").alias("key"))).distinct()
    texts = texts.join(maybe_broadcast(paired), "key", "left_semi")
    one = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    # Pairs are broadcast where they can be, so the texts of one side stay where they are.
    found = maybe_broadcast(pairs).join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")
    found = stored(found, "links")
    discard(pairs)
    return found


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _open_entries(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """The entries of n-grams with pairs not compared yet, only of the compared sets: most others share them by chance."""
    return shared.where("open").join(maybe_broadcast(sets.select("key")), "key", "left_semi")


def _apart(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The entries of n-grams whose sets are not all in one component yet, with their components.

    Altered copies share whole passages, so many n-grams have the same sets.  The
    one that comes first in these sets makes all their pairs, so only it is kept.
    """
    component = connected_components(links)
    placed = shared.select("gram", "key", "size", "at").join(component, F.col("key") == F.col("node"), "left")
    placed = placed.select("gram", "key", "size", "at", F.coalesce("component", "key").alias("component"))
    members = [F.bit_xor("key").alias("keys"), F.bit_xor(F.xxhash64("key")).alias("hashes"), F.sum("at").alias("at")]
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), *members).where("low < high")
    mixed = mixed.groupBy("keys", "hashes").agg(F.min_by("gram", "at").alias("gram")).select("gram")
    return stored(placed.join(mixed, "gram", "left_semi"), "apart")


def _partners(apart: DataFrame, turn: int) -> DataFrame:
    """For n-grams of very many sets, a pair of each set with one of another component.

    Each n-gram picks other partners in each turn, so a set gets many, and a large
    group of similar texts grows together before its remaining pairs are made.
    """
    large = apart.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") >= LARGE_RUN).select("gram")
    sets = apart.join(large, "gram", "left_semi").withColumn("pick", F.struct(F.xxhash64("key", "gram", F.lit(turn)).alias("mix"), "key", "component"))
    first = sets.groupBy("gram").agg(F.min("pick").alias("one"))
    rest = sets.join(first, "gram").where(F.col("component") != F.col("one.component"))
    second = rest.groupBy("gram").agg(F.min("one").alias("one"), F.min("pick").alias("two"))
    partner = F.when(F.col("component") == F.col("one.component"), F.col("two.key")).otherwise(F.col("one.key"))
    return sets.join(second, "gram").select(*_pairs(F.col("key"), partner)).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The near-duplicate component of every document: doc_id, text_key, n_shingles, component_id.

    Two documents are linked if 100 times their common n-grams are at least
    ``PERCENT`` times all their n-grams.  ``component_id`` is the smallest
    doc_id that is reachable by links.  A text without words, or null, has no
    n-grams and is linked with nothing.  One row comes back for each input
    row; ``text_key`` is the xxhash64 of the text.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), F.col("text").cast("string"))
    profiles = _profiles(rows)
    named = profiles.where("key is not null")
    sets = named.groupBy("key").agg(F.min(F.struct("doc_id", "text_key")).alias("one"), F.max("size").alias("size"), *[F.first(c).alias(c) for c in ["parts", *BITS]])
    sets = stored(sets, "sets")
    n_shingles = sets.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shared = _shared_prefixes(rows, frequency_order(rows), n_shingles)
    row_key = F.xxhash64("doc_id", "text_key").alias("row_key")
    n_shared = shared.groupBy("key").agg(F.count("*").alias("n_shared"))
    every, sets = sets, stored(sets.join(n_shared, "key").where(100 * F.col("n_shared") >= SHARED * F.col("size")).drop("n_shared"), "compared-sets")
    discard(every)
    wanted = sets.select("key", "one.*").select("key", row_key)
    texts = _packed_texts(rows.select("text", row_key), wanted)

    first = shared.select(*_pairs(F.col("key"), F.col("one"))).unionByName(shared.select(*_pairs(F.col("key"), F.col("two")))).where("a < b").distinct()
    links = _verify(_suffix_filter(first, sets), texts)
    apart = _apart(_open_entries(shared, sets), links)
    discard(shared)
    for turn in count():
        more = stored(_partners(apart, turn), "partners")
        n_more = more.count()
        found = _verify(_suffix_filter(more, sets), texts) if n_more else more
        if not n_more or not (n_found := found.count()):
            break
        links = links.unionByName(found)
        before, apart = apart, _apart(apart, links)
        discard(before, more)
        if n_found < FRUITFUL * n_more:
            break

    entries = apart.join(sets.select("key", *BITS), "key")
    one, other = entries.alias("x"), entries.alias("y")
    open_pair = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component"))
    may_be = _may_be_similar(F.col("x.size"), F.col("y.size"), F.col("x.at"), F.col("y.at"))
    rest = one.join(other, open_pair & may_be & _few_odd_bits("x", "y")).select(*_pairs(F.col("x.key"), F.col("y.key"))).distinct()
    last = _verify(_suffix_filter(rest, sets), texts)
    discard(texts, sets, apart)
    component = stored(connected_components(links.unionByName(last)), "components")
    found = named.join(component, F.col("key") == F.col("node"), "left").select("doc_id", F.coalesce("component", "key").alias("component"))
    lowest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        profiles.join(component, F.col("key") == F.col("node"), "left")
        .select("doc_id", "text_key", F.col("size").alias("n_shingles"), F.coalesce("component", "key").alias("component"))
        .join(lowest, "component", "left")
        .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component of near duplicates, the one with the smallest doc_id, with all its columns.

    Rows that share this doc_id are one document and stay together.
    """
    kept = near_duplicates(docs).where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select("doc_id", "text_key")
    return join_texts(docs, kept, "left_semi")
