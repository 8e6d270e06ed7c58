"""Line dedup: find lines that stand in many documents, and say which lines each document keeps.

Only hashes, ids and positions of lines are sorted, never text.  They are
dealt into ranges of (line, document), so the copies of one very frequent
line are spread over as many tasks as they need; each task streams its sorted
rows and counts the documents of every line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import bounds_of_runs, free_names, join_texts, shuffle_partitions, stored, text_bytes

MIN_DOCUMENTS = 10
SPACE = b" \t\n\r\x0b\x0c"
DROPPED = "key long, doc_id long, text_key long, position int, documents long, part int, known boolean"


def line_keys(text: bytes) -> list[int]:
    """Signed 64-bit hash of each line, without outer white space and with A-Z in lower case; 0 for a blank line."""
    return [xxhash.xxh3_64_intdigest(key) - (1 << 63) if (key := line.strip(SPACE)) else 0 for line in text.lower().split(b"\n")]


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that is not blank: key, doc_id, text_key, position."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [line_keys(text) for text in text_bytes(batch.column(2))]
            sizes = np.array([len(x) for x in lines])
            keys = np.array([k for x in lines for k in x], np.int64)
            position = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            row = np.repeat(np.arange(len(lines)), sizes)
            full = np.flatnonzero(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[full]), batch.column(0).take(pa.array(row[full])), batch.column(1).take(pa.array(row[full])), pa.array(position[full].astype(np.int32))],
                ["key", "doc_id", "text_key", "position"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(split, "key long, doc_id long, text_key long, position int")


def _count_sorted(min_documents: int):
    """Streams one range of sorted lines and returns those that are frequent, or may be with the neighbours' counts.

    Only the first and the last line of a range can go on in another range.
    Their rows are marked as not known; the first row of each says in how many
    documents of this range the line stands.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held = TaskContext.get().partitionId(), True, None
        schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("position", pa.int32()), ("documents", pa.int64()), ("part", pa.int32()), ("known", pa.bool_())])

        def decide(rows: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal first
            key, doc = rows["key"].to_numpy(), rows["doc_id"].fill_null(-(1 << 63)).to_numpy()
            run = bounds_of_runs(key)
            new_doc = np.zeros(len(key), np.int64)
            new_doc[bounds_of_runs(key, doc)[:-1]] = 1
            documents = np.add.reduceat(new_doc, run[:-1])
            known = np.ones(len(documents), bool)
            known[0] &= not first
            known[-1] &= not last
            first = False
            size = np.diff(run)
            heads = np.zeros(len(key), np.int64)
            heads[run[:-1]] = documents
            keep = np.repeat(~known | (documents >= min_documents), size)
            out = rows.append_column("documents", pa.array(heads)).append_column("part", pa.array(np.full(len(key), part, np.int32))).append_column("known", pa.array(np.repeat(known, size)))
            yield from out.filter(pa.array(keep)).cast(schema).combine_chunks().to_batches()

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            if not len(rows):
                continue
            key = rows["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last line may go on in the next batch
            if cut:
                yield from decide(rows.slice(0, cut), False)
            held = rows.slice(cut)
        if held is not None and len(held):
            yield from decide(held, True)

    return count


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each text that loses lines: doc_id, text_key (xxhash64 of the text) and its compressed keep bitmap.

    A line is dropped in every document if its key (outer white space off, A-Z
    in lower case) stands in at least ``min_documents`` documents; blank lines
    stay.  Bit i of the bitmap is 1 if line i stays; lines behind its end stay.
    Rows with the same doc_id count as one document.  Texts that keep all
    their lines, nulls and empty tables give no row.
    """
    lines = stored(_lines(docs), "lines")
    n = shuffle_partitions(docs.sparkSession)
    ranges = lines.repartitionByRange(n, "key", "doc_id").sortWithinPartitions("key", "doc_id", "position")
    found = stored(ranges.mapInArrow(_count_sorted(min_documents), DROPPED), "frequent-lines")
    # At most two lines of each range are open, so this table is bounded by the number of ranges.
    open_lines = found.where("not known and documents > 0").groupBy("key").agg(F.sum("documents").alias("n")).where(F.col("n") >= min_documents).select("key")
    dropped = found.where("known").unionByName(found.where("not known").join(F.broadcast(open_lines), "key", "left_semi"))

    @F.pandas_udf("binary")
    def bitmap(positions):
        def pack(dropped):
            keep = np.ones(max(dropped) // 8 * 8 + 8, np.uint8)  # whole bytes
            keep[dropped] = 0
            return zlib.compress(np.packbits(keep, bitorder="little").tobytes())

        return positions.map(pack)

    return dropped.groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("positions")).select("doc_id", "text_key", bitmap("positions").alias("keep"))


def kept_lines(text: str, keep: bytes | None) -> tuple[str, int]:
    """The text without its dropped lines, and their number."""
    if keep is None:
        return text, 0
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[: len(lines)]
    dropped = set(np.flatnonzero(bits == 0).tolist())
    return "\n".join(line for i, line in enumerate(lines) if i not in dropped), len(dropped)


def drop_frequent_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents without their frequent lines, with n_lines (before) and n_dropped.

    Every row and every column stays; only texts change.  A null text counts
    as one empty line and stays null.
    """
    keep, new = free_names(docs, "keep_bitmap", "new_text")
    marks = keep_bitmaps(docs, min_documents).withColumnRenamed("keep", keep)

    @F.pandas_udf("text string, n_dropped long")
    def apply(texts, keeps):
        import pandas as pd

        return pd.DataFrame([(t, 0) if t is None else kept_lines(t, k) for t, k in zip(texts, keeps)], columns=["text", "n_dropped"])

    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = join_texts(docs, marks, "left").withColumn(new, apply("text", keep))
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    return joined.select(*columns, F.col(new)["text"].alias("text"), F.coalesce(lines, F.lit(1)).cast("long").alias("n_lines"), F.col(new)["n_dropped"].alias("n_dropped"))
