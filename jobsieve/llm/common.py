"""Helpers shared by the corpus operators: table access, stored intermediates, Arrow text."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.plans.session import work_dir
from jobsieve.sources.tables import read_table

# Spark's setting to delete a query's shuffle files when it ends.
DELETE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables that this process has written and not yet deleted.
_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh table in the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that ran on
    it, and later steps read the table instead of computing it again.  The
    shuffle files behind it are of no more use and are deleted at once.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(DELETE_SHUFFLE_FILES, "false")
    spark.conf.set(DELETE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLE_FILES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _WRITTEN[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` has written, once nothing reads them any more; other tables are left alone."""
    for table in tables:
        if path := _WRITTEN.pop(table, None):
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """The names, made longer where ``docs`` has such a column already."""
    taken, free = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def join_texts(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """Join documents with ``marks`` on their doc_id and text_key, the xxhash64 of the text.

    Other columns of ``marks`` must have names that ``docs`` lacks.
    """
    doc_id, text_key = free_names(docs, "marked_id", "marked_text")
    marks = marks.withColumnsRenamed({"doc_id": doc_id, "text_key": text_key})
    same = docs["doc_id"].cast("long").eqNullSafe(marks[doc_id]) & (F.xxhash64(docs["text"]) == marks[text_key])
    joined = docs.join(marks, same, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(marks[doc_id], marks[text_key])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text of an Arrow column; null gives empty bytes."""
    return column.fill_null("").cast(pa.binary()).to_pylist()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def crc_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus


def bounds_of_runs(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys in sorted arrays, with the total length at the end."""
    n = len(keys[0])
    if not n:
        return np.zeros(1, np.int64)
    change = np.zeros(n, bool)
    change[0] = True
    for key in keys:
        change[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(change), n)
