"""Document fingerprints: a digest of quartile codes over hashed byte triplets.

Every run of three bytes is hashed to one of ``BUCKETS`` buckets.  A bucket's
two-bit code says in which quartile of the document's bucket counts it lies,
so small edits change few codes.  Two digests are compared by the mean
difference of their codes plus a small charge for different lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import shuffle_partitions

BUCKET_BITS = 10
BUCKETS = 1 << BUCKET_BITS
# Mean code difference of two unrelated digests; from there on the likeness is 0.
UNRELATED = 1.25
LENGTH_CHARGE = 0.02
ROWS_AT_ONCE = 500
LOWEST_ID = -(1 << 63)


def quartile_codes(data: bytes) -> np.ndarray:
    """The quartile (0 to 3) of each bucket's triplet count."""
    a = np.frombuffer(data, np.uint8).astype(np.uint32)
    if len(a) < 3:
        return np.zeros(BUCKETS, np.uint8)
    triplets = a[:-2] | a[1:-1] << np.uint32(8) | a[2:] << np.uint32(16)
    buckets = triplets * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    counts = np.bincount(buckets, minlength=BUCKETS)
    cuts = np.partition(counts, (BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4))
    cuts = cuts[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    return np.searchsorted(cuts, counts, side="left").astype(np.uint8)


def length_code(n_bytes: int) -> int:
    """Length on a logarithmic scale, about 10 % a step; one byte."""
    return min(255, round(math.log1p(n_bytes) / math.log(1.1)))


def digest(data: bytes) -> str:
    """Hexadecimal fingerprint: length code, then four bucket codes a byte."""
    codes = quartile_codes(data).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return f"{length_code(len(data)):02x}" + packed.astype(np.uint8).tobytes().hex()


def _parts(fingerprint: str) -> tuple[int, np.ndarray]:
    packed = np.frombuffer(bytes.fromhex(fingerprint), np.uint8)
    return int(packed[0]), (packed[1:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3).astype(np.int8)


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints, falling to 0 for unrelated ones."""
    (n, a), (m, b) = _parts(one), _parts(other)
    difference = np.abs(a - b).mean() + LENGTH_CHARGE * abs(n - m)
    return float(max(0.0, 1.0 - difference / UNRELATED))


def in_order(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows dealt into ranges of ascending doc_id, each range followed by the first row of the next.

    Returns doc_id, text, copy (1 for such a following row) and the range r,
    sorted.  The last range is followed by the first row of all.  So no range
    needs to see another, and no task sees all rows.  Null texts become
    empty.  Rows with the same doc_id are ordered by text; a null id counts
    as the lowest.
    """
    spark = docs.sparkSession
    n = partitions or shuffle_partitions(spark)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID))
    shares = [i / n for i in range(1, n)]
    cuts = np.zeros(0, np.int64)
    if shares:
        found = rows.agg(F.percentile_approx(order, shares, 10 * n)).first()[0]
        cuts = np.unique(np.array(found or [], np.int64))

    @F.pandas_udf("int")
    def range_of(ids):
        return ids.__class__(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    firsts = rows.select(order.alias("o")).groupBy(range_of("o").alias("r")).agg(F.min("o")).collect()
    firsts = sorted((r, o) for r, o in firsts)
    follows = {o: firsts[i - 1][0] for i, (_, o) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def ranges_of(ids):
        own = np.searchsorted(cuts, ids.to_numpy(), side="right")
        return ids.__class__([[r] if (f := follows.get(o)) is None else [r, f] for r, o in zip(own.tolist(), ids.tolist())])

    return (
        rows.withColumn("o", order)
        .select("doc_id", "text", "o", F.posexplode(ranges_of("o")).alias("copy", "r"))
        .repartitionById(n, "r")
        .sortWithinPartitions("r", "copy", "o", "text")
        .select(F.col("doc_id").cast("long"), "text", "copy", "r")
    )


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; null counts as empty."""

    @F.pandas_udf("string")
    def digests(texts):
        return texts.map(lambda t: digest((t or "").encode("utf-8", "replace")), na_action=None)

    return digests(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """Likeness (0 to 1) of two columns of fingerprints."""

    @F.pandas_udf("double")
    def scores(a, b):
        return a.__class__([likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    return scores(one, other)


def edit_check(docs: DataFrame) -> DataFrame:
    """How the fingerprints stand an edit: each text against itself with its last half replaced.

    The last floor(n/2) code points give way to as many from the start of the
    next document by ascending doc_id (all of it if it is shorter); the last
    document is followed by the first.  Returns doc_id, n_chars, edited_text,
    fingerprint, edited_fingerprint, near_edited, near_next, one row for each
    input row.  Null texts count as empty, an empty table gives no rows,
    other columns are ignored.
    """
    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_text": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = None
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                for doc_id, text, copy, r in zip(*(c.to_pylist() for c in batch.slice(i, ROWS_AT_ONCE).columns)):
                    mark = digest(text.encode("utf-8", "replace"))
                    if held is not None and held[3] == r:
                        yield *held[:3], text, mark
                        held = None
                    if not copy:
                        held = (doc_id, text, mark, r)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(pairs(batches), ROWS_AT_ONCE):
            out = []
            for doc_id, text, own, next_text, following in some:
                half = len(text) // 2
                edited = text[: len(text) - half] + next_text[:half]
                changed = digest(edited.encode("utf-8", "replace"))
                out.append((doc_id, len(text), edited, own, changed, likeness(own, changed), likeness(own, following)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds.values())], list(kinds))

    return in_order(docs).mapInArrow(check, "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
