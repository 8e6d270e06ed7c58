"""Corpus jobs over a folder of tables: each applies one operator to whole tables and reports by document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm import decontamination, fingerprints, language_id, language_model, line_dedup, ngram_join, packing, passages, quality, repeats, secret_scan, source_audit
from jobsieve.llm.common import crc_remainder, documents
from jobsieve.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The word tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences: where each piece lies, with a checksum of its tokens."""
    pieces = packing.pack(documents(spark, folder), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fingerprint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and show how likeness holds when half of a text is replaced."""
    checked = fingerprints.edit_check(documents(spark, folder))
    return checked.select("doc_id", "n_chars", _sha256(F.col("edited_text")).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in all documents: counts by kind and the spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return secret_scan.find_secrets(documents(spark, folder)).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        _sha256(joined(base)).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def frequent_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that stand in ten documents or more: line counts and a checksum of each text that is left."""
    left = line_dedup.drop_frequent_lines(documents(spark, folder))
    return left.select("doc_id", "n_lines", "n_dropped", _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Learn languages from three quarters of the documents and predict them for all; the rest is held out."""
    docs = documents(spark, folder)
    held_out = crc_remainder(F.col("doc_id"), 4) == 2
    model = language_id.fit_filter(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labelled documents which ones to train on, and score all documents."""
    docs = documents(spark, folder)
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, model).select("doc_id", "text_score", "page_score", "quality_score", "keep")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark texts in all documents: words hit, items found, and whether the document is contaminated."""
    found = decontamination.contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated", "near_items")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a language model on four fifths of the documents and score all; the rest is held out."""
    docs = documents(spark, folder)
    held_out = crc_remainder(F.col("doc_id"), 5) == 1
    model = language_model.fit_language_model(docs.where(~held_out))
    scores = language_model.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are near duplicates by five-word n-grams."""
    return ngram_join.near_duplicates(documents(spark, folder)).select("doc_id", "n_shingles", "component_id")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 400 bytes that start twice anywhere: bytes and runs removed, and a checksum of what is left."""
    return repeats.remove_repeats(documents(spark, folder)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the word use of all sources with one another and with their language: distances, and the terms that stand out."""
    return source_audit.audit_sources(documents(spark, folder))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 35 words that start twice anywhere: words removed, and a checksum of what is left."""
    return passages.remove_passages(documents(spark, folder)).select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))
