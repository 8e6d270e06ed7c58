"""From raw documents to packed training sequences.

``run(spark, folder)`` takes the tables documents, labels and benchmark of a
folder through all stages.  Each stage works on the whole table that the one
before has written, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm import decontamination, line_dedup, ngram_join, packing, quality
from jobsieve.llm.common import documents, stored
from jobsieve.llm.queries import tokenizer_file
from jobsieve.sources.tables import read_table


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier takes for low quality or toxic."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).where("keep").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that stand in many documents; n_chars follows the text."""
    left = line_dedup.drop_frequent_lines(docs)
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark texts."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents of ``folder``; returns the packed sequences."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
