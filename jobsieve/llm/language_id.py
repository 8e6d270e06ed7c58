"""Language identification with n-gram filters that answer for all languages at once.

The model is a bit-sliced Bloom filter: every slot holds one bit for each
language, in as many 64-bit masks as the languages need.  A character n-gram is looked up in ``HASHES`` slots whose masks are
combined with AND, which gives the set of all languages that know the n-gram.
A text's language is the one that knows most of its n-grams, after the share
that the filter reports by accident is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
NGRAM = 4
SLOT_BITS = 18
HASHES = 2
# An n-gram belongs to a language if it makes up at least this share of the language's n-grams.
LEAST_SHARE = 2e-5
MASK_BITS = 64
_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def ngrams(text: str) -> np.ndarray:
    """The text's n-grams of ``NGRAM`` lower-case letters, with one gap between words, as 64-bit numbers."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes[(codes < 128) & ((codes < 97) | (codes > 122))] = 32
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    grams = np.zeros(max(0, len(codes) - NGRAM + 1), np.uint64)
    for i in range(NGRAM):
        grams = grams * np.uint64(0x100000001B3) ^ codes[i : len(grams) + i]
    return grams


def slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * seed) >> np.uint64(64 - SLOT_BITS) for seed in _SEEDS[:HASHES]]


@dataclass
class LanguageFilter:
    """Languages in bit order, the slots' masks for each 64 languages and hash, and how often each language's bit comes up by accident."""

    languages: list[str]
    masks: np.ndarray
    accident: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: the winner's part of all languages' evidence."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        grams = ngrams(text)
        if not len(grams):
            return self.languages[0], 0.0
        at, share = slots(grams), np.zeros(len(self.languages))
        for i, hashed in enumerate(self.masks):
            part = share[i * MASK_BITS : (i + 1) * MASK_BITS]
            masks, times = np.unique(np.bitwise_and.reduce([mask[slot] for mask, slot in zip(hashed, at)]), return_counts=True)
            bits = masks[:, None] >> np.arange(len(part), dtype=np.uint64) & np.uint64(1)
            part[:] = (bits * times[:, None].astype(np.uint64)).sum(0) / len(grams)
        evidence = np.clip((share - self.accident) / (1 - self.accident), 0, 1)
        best = int(evidence.argmax())
        total = float(evidence.sum())
        return self.languages[best], float(evidence[best] / total) if total else 0.0


def fit_filter(labelled: DataFrame) -> LanguageFilter:
    """Learn the filter from all rows of (text, lang); rows without text or lang are left out.

    Each partition counts its n-grams by slot, so what is shuffled and what
    reaches this process is bounded by slots and languages, not by rows.
    """
    rows = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")
    size = 1 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(ngrams(text))
            for lang, grams in texts.items():
                table = [np.bincount(slot.astype(np.int64), minlength=size) for slot in slots(np.concatenate(grams))]
                totals[lang] = totals.get(lang, 0) + np.array(table)
        for lang, table in totals.items():
            for h, row in enumerate(table):
                slot = np.flatnonzero(row)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(np.full(len(slot), h, np.int32)), pa.array(slot.astype(np.int32)), pa.array(row[slot])], ["lang", "h", "slot", "n"])

    counted = rows.mapInArrow(count, "lang string, h int, slot int, n long").groupBy("lang", "h", "slot").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("lang", "h"))
    # Only common n-grams set a slot's bit: rare ones say little and would fill the filter.
    common = counted.withColumn("total", total).where(F.col("n") >= LEAST_SHARE * F.col("total")).select("lang", "h", "slot").toPandas()
    languages = sorted(common["lang"].unique())
    masks = np.zeros((-(-len(languages) // MASK_BITS), HASHES, size), np.uint64)
    accident = np.ones(len(languages))
    for (lang, h), found in common.groupby(["lang", "h"]):
        bit = languages.index(lang)
        masks[bit // MASK_BITS, h, found["slot"]] |= np.uint64(1 << bit % MASK_BITS)
        accident[bit] *= len(found) / size
    return LanguageFilter(languages, masks, accident)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score, one row for each input row.

    A null text and a text without any letter give ``und`` and 0.  No other
    column than the text takes part in the prediction.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
