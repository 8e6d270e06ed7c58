"""Quality classifier by co-training of a text view and a page view.

One logistic model sees only the words and symbols of a text, the other only
what is known about the page: language, source, length and line structure.
Each round, each model hands the documents it is surest about to the other as
additional training rows.  At the end the two scores are calibrated together
on labelled rows that neither model has seen, and all documents are scored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import free_names, text_bytes

FEATURE_BITS = 20
# Bounds of the samples that the models are fitted on; scoring covers all documents.
LABELLED_ROWS = 16_000
UNLABELLED_ROWS = 8_000
ROUNDS = 3
# Share of the unlabelled sample that each model may label in a round, and how sure it must be.
HANDED_OVER = 0.1
CONFIDENT = 0.95
CALIBRATION_SHARE = 0.25
# A feature counts only if its documents differ from the rest in their labels by so many standard deviations.
LEAST_DEVIATION = 4.5
STEPS, STEP_SIZE, PENALTY = 200, 0.1, 1e-5
_PIECES = re.compile(rb"[a-z0-9\x80-\xff]+|[^a-z0-9\x80-\xff\s]+")


def text_features(text: bytes) -> np.ndarray:
    """Hashes of the distinct words and runs of symbols, and of how often a word follows itself."""
    pieces = _PIECES.findall(text.lower())
    repeats = sum(map(eq, pieces, pieces[1:]))
    pieces = {*pieces, b"repeats=%d" % (20 * repeats // len(pieces)) if repeats else b""}
    return np.fromiter(map(zlib.crc32, pieces), np.uint32, len(pieces)) >> np.uint32(32 - FEATURE_BITS)


def page_features(lang: str | None, source: str | None, text: bytes) -> np.ndarray:
    """Hashes of language, source, and the sizes of the text and its lines on a logarithmic scale."""
    lines = text.count(b"\n") + 1
    known = [f"lang={lang}", f"source={source}", f"size={len(text).bit_length()}", f"lines={lines.bit_length()}", f"line={(len(text) // lines).bit_length()}"]
    return np.array([zlib.crc32(x.encode()) for x in known], np.uint32) >> np.uint32(32 - FEATURE_BITS)


@dataclass
class Rows:
    """Documents as lists of features, one after another."""

    features: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, lists: list[np.ndarray]) -> Rows:
        sizes = np.array([len(x) for x in lists], np.int64)
        return cls(np.concatenate([*lists, np.zeros(0, np.uint32)]).astype(np.int64), np.append(0, np.cumsum(sizes)))

    def take(self, rows: np.ndarray) -> Rows:
        return Rows.of([self.features[self.starts[i] : self.starts[i + 1]] for i in rows])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        total = np.append(0.0, np.cumsum(weights[self.features], dtype=np.float64))
        return total[self.starts[1:]] - total[self.starts[:-1]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(rows: Rows, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model over present features (full-batch Adam)."""
    owner = np.repeat(np.arange(len(good)), np.diff(rows.starts))
    size, rate = 1 << FEATURE_BITS, min(max(good.mean(), 1e-3), 1 - 1e-3)
    times = np.bincount(rows.features, minlength=size)
    surplus = np.bincount(rows.features, good[owner], size) - rate * times
    used = np.flatnonzero(np.abs(surplus) >= LEAST_DEVIATION * np.sqrt(np.maximum(times, 1) * rate * (1 - rate)))
    place = np.full(size, len(used))
    place[used] = np.arange(len(used))
    known = place[rows.features] < len(used)
    features, owner = place[rows.features[known]], owner[known]
    w, m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, STEPS + 1):
        error = (_sigmoid(np.bincount(owner, w[features], len(good)) + w[-1]) - good) / len(good)
        gradient = np.append(np.bincount(features, error[owner], len(used)), error.sum()) + PENALTY * w
        m = 0.9 * m + 0.1 * gradient
        v = 0.99 * v + 0.01 * gradient**2
        w -= STEP_SIZE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(size, np.float32)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def fit_combination(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the views' scores (Newton steps): calibrates and combines them."""
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = _sigmoid(x @ w)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - good) + 1e-2 * w)
    return w


@dataclass
class QualityModel:
    """Two views (weights, intercept) and how their scores combine."""

    views: list[tuple[np.ndarray, float]]
    combination: np.ndarray

    def score(self, views: list[Rows]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each view, and the combined probability that a document is good."""
        each = np.column_stack([np.clip(rows.sums(w) + b, -15, 15) for rows, (w, b) in zip(views, self.views)])
        return each, _sigmoid(np.column_stack([each, np.ones(len(each))]) @ self.combination)


def co_train(labelled: list[Rows], good: np.ndarray, unlabelled: list[Rows]) -> QualityModel | None:
    """Fit both views in rounds of exchanged pseudo-labels; None unless both kinds of label occur."""
    if len(set(good.tolist())) < 2:
        return None
    held = np.arange(len(good)) % round(1 / CALIBRATION_SHARE) == 0
    if len(set(good[held].tolist())) < 2 or len(set(good[~held].tolist())) < 2:
        held[:] = True
    train = np.flatnonzero(~held) if not held.all() else np.arange(len(good))
    n = len(unlabelled[0].starts) - 1
    given = [np.full(n, -1.0), np.full(n, -1.0)]  # pseudo-labels that each view has got from the other
    models: list[tuple[np.ndarray, float]] = []
    for turn in range(ROUNDS):
        models = []
        for view in range(2):
            more = np.flatnonzero(given[view] >= 0)
            own, got = labelled[view].take(train), unlabelled[view].take(more)
            rows = Rows(np.concatenate([own.features, got.features]), np.concatenate([own.starts, own.starts[-1] + got.starts[1:]]))
            models.append(fit_logistic(rows, np.concatenate([good[train], given[view][more]])))
        if turn == ROUNDS - 1 or not n:
            break
        for view, (w, b) in enumerate(models):
            calibrate = fit_combination((labelled[view].take(np.flatnonzero(held)).sums(w) + b)[:, None], good[held])
            p = _sigmoid((unlabelled[view].sums(w) + b) * calibrate[0] + calibrate[1])
            sure = np.abs(p - 0.5)
            sure[(given[1 - view] >= 0) | (sure < CONFIDENT - 0.5)] = -1
            best = np.argsort(-sure, kind="stable")[: int(HANDED_OVER * n)]
            best = best[sure[best] >= 0]
            given[1 - view][best] = p[best] > 0.5
    model = QualityModel(models, np.array([1.0, 1.0, 0.0]))
    each, _ = model.score([rows.take(np.flatnonzero(held)) for rows in labelled])
    model.combination = fit_combination(each, good[held])
    return model


def _label() -> F.Column:
    """1 for good documents, 0 for low quality or toxic ones, null if the label leaves it open."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    return F.when(bad, 0).when(F.col("quality").isNotNull() & F.col("toxic").isNotNull(), 1)


def _share(rows: int, of: int) -> F.Column:
    """True for about ``rows`` of ``of`` rows, chosen by a hash of their doc_id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(rows)), F.lit(1_000_000)) < min(1_000_000, 1_000_000 * rows // max(of, 1) + 1)


def fit_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel | None:
    """Fit the classifier on at most about ``labelled_rows`` labelled and ``unlabelled_rows`` other documents."""
    decided = labels.select("doc_id", _label().alias("good")).where("good is not null")
    decided = decided.where(_share(labelled_rows, decided.count())).groupBy("doc_id").agg(F.min("good").alias("good"))
    pool = F.coalesce(_share(unlabelled_rows, docs.count()), F.lit(False))
    rows = docs.select("doc_id", "text", "lang", "source").join(F.broadcast(decided), "doc_id", "left").where(F.col("good").isNotNull() | pool)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch["text"])
            views = [text_features(t) for t in texts], [page_features(*x) for x in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["good"], *(pa.array(v, pa.list_(pa.uint32())).cast(pa.list_(pa.int32())) for v in views)], ["doc_id", "good", "words", "page"])

    found = rows.mapInArrow(features, "doc_id long, good int, words array<int>, page array<int>").toArrow().sort_by("doc_id")
    good = found["good"].to_numpy()
    known = ~np.isnan(good.astype(float))

    def view(name: str) -> Rows:
        lists = found[name].combine_chunks()
        return Rows(lists.values.to_numpy().astype(np.int64), lists.offsets.to_numpy().astype(np.int64))

    views = [view("words"), view("page")]
    yes, no = np.flatnonzero(known), np.flatnonzero(~known)
    return co_train([v.take(yes) for v in views], good[yes].astype(float), [v.take(no) for v in views])


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All rows and columns of ``docs`` with text_score, page_score (log-odds), quality_score (0 to 1) and keep.

    A document is kept if its score is at least 0.5.  Null texts count as
    empty.  Without a model (no labels of both kinds) all score 0.5 and stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text_score double, page_score double, quality_score double")
    def scores(texts, langs, sources):
        import pandas as pd

        if shared.value is None:
            return pd.DataFrame({"text_score": 0.0, "page_score": 0.0, "quality_score": 0.5}, index=texts.index)
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        views = [Rows.of([text_features(t) for t in data]), Rows.of([page_features(*x) for x in zip(langs, sources, data)])]
        each, p = shared.value.score(views)
        return pd.DataFrame({"text_score": each[:, 0], "page_score": each[:, 1], "quality_score": p})

    names = ["text_score", "page_score", "quality_score", "keep"]
    [all_scores] = free_names(docs, "all_scores")
    scored = docs.select(*(c for c in docs.columns if c not in names), scores("text", "lang", "source").alias(all_scores))
    return scored.withColumns({n: F.col(all_scores)[n] for n in names[:3]}).withColumn("keep", F.col("quality_score") >= 0.5).drop(all_scores)
