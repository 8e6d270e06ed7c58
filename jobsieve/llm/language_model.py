"""A log-bilinear language model of all words that scores whole documents.

The most frequent words are classes of their own, all others share classes by
their ending, so that the class of any word is known without a table.  A word
is predicted in two steps: its class after the word before, then the word
among those of its class after the class before.  The score of each step is a
product of two embeddings plus a bias.  Noise-contrastive estimation on the
class pairs of all training documents gives the classes' embeddings.  Every
word then gets an embedding as context and one as target, fitted on all places
where it stands, so the model grows with the words of the corpus.  Both steps
are normalised exactly.  Unseen words get the mass of their class's words seen once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import bounds_of_runs, discard, stored

END = b"\n"
OWN_CLASSES, ENDING_CLASSES, ENDING_BYTES = 512, 128, 2
DIMENSIONS = 32
NOISE_SAMPLES = 10
STEPS, STEP_SIZE = 250, 0.05
# A word's embeddings start from its class's, which count as much as this many places.
PRIOR_PLACES = 10
# Parts of a Newton step that are tried; from the second on, each is twice the one before.
SCALES = np.array([0, 0.25, 0.5, 1], np.float32)
# Words held by every task; the embeddings of all others are joined.
FREQUENT_WORDS = 150_000
MAX_COUNTED_WORDS = 500_000
# The most frequent words have tables with an entry for each class beside them, which are quicker than vectors for each place.
TABLE_WORDS = 2048
# Rows handled at once where each takes a vector, or a number for each class.
CHUNK = 1 << 16
CLASS_ROWS = 256
BLOCK = 256
# Bytes of short texts whose words are looked up together.
GROUP_BYTES = 1 << 21
# Places of other words that are fitted at once, on average.
GROUP_PLACES = 20_000


def word_groups(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Lower-case words between white space, those of many short texts together, and how many there are up to the end of each text."""
    texts = texts.fill_null("")
    group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // GROUP_BYTES
    bounds = bounds_of_runs(group)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(start, stop - start)))
        words = split.flatten()
        # White space at either end of a text leaves an empty word.
        full = pc.greater(pc.binary_length(words), 0)
        before = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
        yield words.filter(full).cast(pa.binary()), before[np.cumsum(pc.list_value_length(split).to_numpy())]
    pa.default_memory_pool().release_unused()


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count every token of all documents, their words and one end token each: token, n."""

    def added(counts: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(counts).group_by("token", use_threads=False).aggregate([("n", "sum")]).select(["token", "n_sum"]).rename_columns(["token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for words, ends in word_groups(batch.column(0)):
                token, n = words.value_counts().flatten()
                held += [pa.table({"token": token, "n": n}), pa.table({"token": pa.array([END], pa.binary()), "n": pa.array([len(ends)], pa.int64())})]
                if sum(map(len, held)) > MAX_COUNTED_WORDS:
                    held = [added(held)]
                    if len(held[0]) > MAX_COUNTED_WORDS // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from added(held).to_batches()

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent tokens by rank (the first ``own`` are classes of their own), their counts and classes, and sums over all tokens."""

    rank: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    own: int
    total: int
    distinct: int

    @property
    def size(self) -> int:
        return self.own + ENDING_CLASSES

    @cached_property
    def words(self) -> pa.Array:
        return pa.array(list(self.rank), pa.binary())

    def __getstate__(self) -> dict:
        """Tasks look words up in a column, which takes less memory than the ranks by word."""
        return self.__dict__ | {"rank": {}, "words": self.words}

    def classes_of(self, words: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Rank (-1: not frequent) and class of each token, with an end token behind each text, and the words that are not frequent."""
        found = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        other = words.filter(pa.array(found < 0))
        rank = np.insert(found, ends, 0).astype(np.int64)
        classes = self.classes[rank]
        classes[rank < 0] = self.own + ending_classes(other)
        return rank, classes, other


def ending_class(word: bytes) -> int:
    return zlib.crc32(word[-ENDING_BYTES:]) % ENDING_CLASSES


def ending_classes(words: pa.Array) -> np.ndarray:
    """``ending_class`` of every word of a column; each different ending is looked at once."""
    endings = pc.binary_slice(words, -ENDING_BYTES).dictionary_encode()
    return np.array([ending_class(e) for e in endings.dictionary.to_pylist()], np.int64)[endings.indices.to_numpy()]


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    by_count = sorted(((r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    held = np.cumsum([words for _, words in by_count])
    cut = int(np.searchsorted(held, FREQUENT_WORDS, side="right"))
    least = by_count[cut - 1][0] if cut else float("inf")
    found = {bytes(r["token"]): r["n"] for r in counts.where((F.col("n") >= least) | (F.col("token") == END)).collect()}
    ends = found.pop(END, 0)
    order = [END, *sorted(found, key=lambda w: (-found[w], w))]
    own = min(len(order), OWN_CLASSES)
    classes = np.array([*range(own), *(own + ending_class(w) for w in order[own:])], np.int64)
    return Vocabulary({w: i for i, w in enumerate(order)}, np.array([ends, *(found[w] for w in order[1:])], np.int64), classes, own, total, distinct)


def count_pairs(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each class follows each other class in all documents."""
    size = vocabulary.size
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for words, ends in word_groups(batch.column(0)):
                _, classes, _ = shared.value.classes_of(words, ends)
                # Each document starts behind the end of one before.
                pairs += np.bincount(np.append(0, classes[:-1]) * size + classes, minlength=size * size)
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(pairs[found])], ["pair", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    pairs = np.zeros(size * size)
    pairs[counted["pair"].to_numpy(np.int64)] = counted["n"]
    return pairs.reshape(size, size)


def fit_log_bilinear(pairs: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Embeddings of context classes and of target classes, and the targets' bias, by noise-contrastive estimation.

    The noise is the frequency of the classes.  As the pairs are counted, the
    expected loss over all noise samples is taken instead of drawn samples.
    """
    size = len(pairs)
    noise = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * size)
    seen = pairs / max(pairs.sum(), 1)
    drawn = NOISE_SAMPLES * seen.sum(1)[:, None] * noise[None, :]
    offset = np.log(NOISE_SAMPLES * noise)
    random = np.random.default_rng(seed)
    p = [random.normal(0, 0.05, (size, DIMENSIONS)), random.normal(0, 0.05, (size, DIMENSIONS)), np.log(noise)]
    m, v = [np.zeros_like(x) for x in p], [np.zeros_like(x) for x in p]
    for step in range(1, STEPS + 1):
        context, target, bias = p
        true = 1 / (1 + np.exp(np.clip(offset - (context @ target.T + bias), -30, 30)))
        error = (seen + drawn) * true - seen
        for i, gradient in enumerate((error @ target, error.T @ context, error.sum(0))):
            m[i] = 0.9 * m[i] + 0.1 * gradient
            v[i] = 0.99 * v[i] + 0.01 * gradient**2
            p[i] = p[i] - STEP_SIZE * min(1, 2 - 2 * step / STEPS) * (m[i] / (1 - 0.9**step)) / (np.sqrt(v[i] / (1 - 0.99**step)) + 1e-12)
    return p


def _white(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A matrix that gives the weighted vectors unit variance in every direction."""
    centred = vectors - weights @ vectors
    values, basis = np.linalg.eigh((centred * weights[:, None]).T @ centred)
    return basis / np.sqrt(np.maximum(values, 1e-6))


class ClassModel:
    """The classes' embeddings, and how a word's own embeddings follow from the classes around it."""

    def __init__(self, pairs: np.ndarray, own: int):
        context, target, bias = fit_log_bilinear(pairs)
        follows = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
        white = _white(target, follows)
        self.own, self.counts = own, pairs.sum(0)
        self.target = (target @ white).astype(np.float32)
        self.scores = (context @ target.T + bias).astype(np.float32)  # of each class after each class
        self.log_sums = np.log(np.exp(self.scores.astype(np.float64)).sum(1))
        self.chance = np.exp(self.scores - self.log_sums[:, None]).astype(np.float32)
        self.expected_target = self.chance @ self.target
        before = (pairs.sum(1) + 0.5) / (pairs.sum() + 0.5 * len(pairs))
        self.context = ((context - before @ context) @ _white(context, before)).astype(np.float32)
        self.before = ((pairs + 0.5 * before[:, None]) / (self.counts + 0.5)).T.astype(np.float32)  # classes before each class
        self.expected_context = self.before @ self.context

    def fit_words(self, n: np.ndarray, classes: np.ndarray, after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embeddings of words as context and as target, less their class's, and the log of the sum over all classes after them.

        ``after`` and ``before`` are sums of the embeddings of the classes
        around all ``n`` places of each word.  A Newton step from the class's
        embedding is halved until it is the likeliest one.  Halves are exact
        in 16 bits, so sums and stored embeddings agree.
        """
        parts = [self._fit(*(x[i : i + CLASS_ROWS] for x in (n, classes, after, before))) for i in range(0, max(len(n), 1), CLASS_ROWS)]
        return tuple(np.concatenate(x) for x in zip(*parts))

    def _fit(self, n, classes, after, before):
        n = n.astype(np.float32)[:, None]

        def step(sums: np.ndarray, expected: np.ndarray) -> np.ndarray:
            return ((sums - n * expected[classes]) / (n + PRIOR_PLACES)).astype(np.float16).astype(np.float32)

        def best(move: np.ndarray, sums: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            gain = SCALES[:, None] * (move * sums).sum(1) - n[:, 0] * costs - PRIOR_PLACES / 2 * SCALES[:, None] ** 2 * (move**2).sum(1)
            choice = gain.argmax(0)
            return move * SCALES[choice, None], costs[choice, np.arange(len(move))]

        context = step(after, self.expected_target)
        change = context @ self.target.T
        most = change.max(1)
        costs = np.log(_scaled_sums(self.chance[classes], change - most[:, None])) + SCALES[:, None] * most
        context, log_sums = best(context, after, costs + self.log_sums[classes])
        target = step(before, self.expected_context)
        target[classes < self.own] = 0
        target, _ = best(target, before, _scaled_sums(self.before[classes], np.minimum(target @ self.context.T, 60)))
        return context, target, log_sums

    def word_sums(self, n: np.ndarray, classes: np.ndarray, target: np.ndarray) -> np.ndarray:
        """For each class (row): the sum of its words' weights after each class, and last how many words were seen once."""
        out = np.zeros((len(self.counts), len(self.counts) + 1))
        out[:, -1] = np.bincount(classes[n == 1], minlength=len(out))
        order = np.argsort(classes, kind="stable")
        for i in range(0, len(n), CLASS_ROWS):
            at = order[i : i + CLASS_ROWS]
            weights = np.exp(target[at].astype(np.float32) @ self.context.T) * n[at, None].astype(np.float32)
            starts = bounds_of_runs(classes[at])[:-1]
            out[classes[at][starts], :-1] += np.add.reduceat(weights, starts)
        return out


def _scaled_sums(weights: np.ndarray, change: np.ndarray) -> np.ndarray:
    """For each of ``SCALES`` (row): the weighted sums of exp(scale * change).  Each power is the square of the one before."""
    power = np.exp(change * SCALES[1])
    sums = [weights.sum(1)]
    for _ in SCALES[1:]:
        sums.append(np.einsum("ij,ij->i", weights, power))
        power *= power
    return np.array(sums)


def _floats(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The numbers of a binary column without nulls, ``width`` of them in each row."""
    fixed = column.cast(pa.binary(width * np.dtype(kind).itemsize))
    return np.frombuffer(fixed.buffers()[1], kind)[fixed.offset * width :][: len(fixed) * width].reshape(-1, width)


def _rows_as_binary(values: np.ndarray) -> pa.Array:
    width = values.itemsize * int(np.prod(values.shape[1:]))
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def gather_places(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """What stands around every word in all documents, with the vocabulary and both embeddings of the classes ``shared``.

    Frequent words give sums in blocks (block, sums), all others one row for
    each place (token, pair) with the number of the class pair around it: after * classes + before.
    """
    schema = pa.schema([("block", pa.int32()), ("sums", pa.binary()), ("token", pa.binary()), ("pair", pa.int32())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, target, context = shared.value
        sums = np.zeros((len(held.counts), 2 * DIMENSIONS), np.float32)
        tabled = min(TABLE_WORDS, len(sums))
        classes_after, classes_before = np.zeros((2, tabled * held.size), np.int64)

        def add(rank: np.ndarray, after: np.ndarray, before: np.ndarray) -> None:
            for i in range(0, len(rank), CHUNK):
                order = np.argsort(rank[i : i + CHUNK]) + i
                starts = bounds_of_runs(rank[order])[:-1]
                found = rank[order[starts]]
                sums[found, :DIMENSIONS] += np.add.reduceat(target[after[order]], starts)
                sums[found, DIMENSIONS:] += np.add.reduceat(context[before[order]], starts)

        for batch in batches:
            for words, ends in word_groups(batch.column(0)):
                rank, classes, other = held.classes_of(words, ends)
                after, before = np.append(classes[1:], classes[0]), np.append(0, classes[:-1])
                at = np.flatnonzero((rank >= 0) & (rank < tabled))
                np.add.at(classes_after, rank[at] * held.size + after[at], 1)
                np.add.at(classes_before, rank[at] * held.size + before[at], 1)
                at = np.flatnonzero(rank >= tabled)
                add(rank[at], after[at], before[at])
                rare = np.flatnonzero(rank < 0)
                none = pa.nulls(len(rare))
                yield pa.RecordBatch.from_arrays([none.cast(pa.int32()), none.cast(pa.binary()), other, pa.array((after[rare] * held.size + before[rare]).astype(np.int32))], schema=schema)
        for i, (counts, vectors) in enumerate(((classes_after, target), (classes_before, context))):
            sums[:tabled, i * DIMENSIONS : (i + 1) * DIMENSIONS] = counts.reshape(tabled, -1).astype(np.float32) @ vectors
        for i in range(0, len(sums), BLOCK):
            if sums[i : i + BLOCK].any():
                yield pa.RecordBatch.from_pylist([{"block": i // BLOCK, "sums": sums[i : i + BLOCK].tobytes()}], schema)

    # Each task sends sums of all frequent words, so there are only as many as keep the cluster busy.
    texts = docs.select(F.col("text").cast("string")).coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    return texts.mapInArrow(gather, "block int, sums binary, token binary, pair int")


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    classes: ClassModel
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray]  # as fit_words gives them
    rare: DataFrame  # token, n, context, target, log_sum
    pair_scores: np.ndarray  # of a seen word's class after each class, with the sum over the class's words taken off
    unseen_scores: np.ndarray  # the same for an unseen word


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the model on all texts of ``docs``; the words it knows grow with them."""
    spark = docs.sparkSession
    counts = stored(count_tokens(docs), "token-counts")
    vocabulary = learn_vocabulary(counts)
    discard(counts)
    model = ClassModel(count_pairs(docs, vocabulary), vocabulary.own)
    shared, own, size = spark.sparkContext.broadcast(model), vocabulary.own, vocabulary.size
    held = spark.sparkContext.broadcast((vocabulary.counts, vocabulary.classes))
    around_words = spark.sparkContext.broadcast((vocabulary, model.target, model.context))

    def around(bounds: np.ndarray, classes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        parts = [bounds[i : i + 2049] for i in range(0, len(bounds) - 1, 2048)]
        return np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *(np.add.reduceat(vectors[classes[b[0] : b[-1]]], b[:-1] - b[0]) for b in parts)])

    schema = pa.schema([("block", pa.int32()), ("token", pa.binary()), ("n", pa.int64()), ("context", pa.binary()), ("target", pa.binary()), ("log_sum", pa.binary())])
    kinds = (np.float16, np.float16, np.float32)

    def fit(places: pa.Table) -> pa.Table:
        block = places["block"][0].as_py()
        if block is not None:
            sums = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in places["sums"].to_pylist()).astype(np.float32).reshape(-1, 2 * DIMENSIONS)
            counts, classes = (x[block * BLOCK : (block + 1) * BLOCK] for x in held.value)
            found = shared.value.fit_words(counts, classes, sums[:, :DIMENSIONS], sums[:, DIMENSIONS:])
            return pa.table([[block], [None], [None], *([x.astype(kind).tobytes()] for x, kind in zip(found, kinds))], schema=schema)
        words = places["token"].combine_chunks().dictionary_encode()
        word = words.indices.to_numpy()
        after, before = np.divmod(places["pair"].to_numpy()[np.argsort(word, kind="stable")], size)
        n = np.bincount(word)
        bounds = np.append(0, np.cumsum(n))
        found = shared.value.fit_words(n, own + ending_classes(words.dictionary), around(bounds, after, shared.value.target), around(bounds, before, shared.value.context))
        return pa.table([pa.nulls(len(n), pa.int32()), words.dictionary, pa.array(n), *(_rows_as_binary(x.astype(kind)) for x, kind in zip(found, kinds))], schema=schema)

    # Each block is a group, and so are some of the other words, in as many groups as their places need.
    groups = int(vocabulary.total - vocabulary.counts.sum()) // GROUP_PLACES + 1
    places = gather_places(docs, around_words).groupBy(F.coalesce(-1 - F.col("block"), F.pmod(F.xxhash64("token"), F.lit(groups))).alias("group"))
    words = stored(places.applyInArrow(fit, "block int, token binary, n long, context binary, target binary, log_sum binary"), "word-embeddings")
    # Every executor keeps a copy on disk until it is told that no task needs it.
    held.destroy()
    around_words.destroy()
    rare = words.where("token is not null").drop("block")
    frequent = tuple(np.zeros(shape, np.float32) for shape in ((len(vocabulary.counts), DIMENSIONS), (len(vocabulary.counts), DIMENSIONS), len(vocabulary.counts)))
    for r in words.where("block is not null").toLocalIterator():
        for table, name, kind in zip(frequent, ("context", "target", "log_sum"), (np.float16, np.float16, np.float32)):
            part = table[r["block"] * BLOCK : (r["block"] + 1) * BLOCK]
            part[:] = np.frombuffer(r[name], kind).reshape(part.shape)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            classes = own + ending_classes(batch.column(0))
            sums = sums + shared.value.word_sums(batch.column(1).to_numpy(), classes, _floats(batch.column(2), np.float16, DIMENSIONS))
        if not np.isscalar(sums):
            k, before = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(k.astype(np.int32)), pa.array(before.astype(np.int32)), pa.array(sums[k, before])], ["class", "before", "weight"])

    weights = model.word_sums(vocabulary.counts, vocabulary.classes, frequent[1])
    added = rare.select("token", "n", "target").mapInArrow(add_up, "class int, before int, weight double").groupBy("class", "before").agg(F.sum("weight").alias("weight")).toPandas()
    shared.destroy()
    weights[added["class"], added["before"]] += added["weight"]
    unseen = (weights[:, -1] + 0.5) / (model.counts + 1)
    unseen[:own] = 0
    seen = np.log(np.maximum(1 - unseen, 1e-9)) - np.log(np.maximum(weights[:, :-1].T, 1e-9))
    seen[:, :own] = 0
    with np.errstate(divide="ignore"):
        return LanguageModel(vocabulary, model, frequent, rare, model.scores + seen, model.scores + np.log(unseen))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every whole text: all rows of ``docs`` as doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of smoothed word counts.  A null or empty text is one end token.
    """
    spark, vocabulary, own = docs.sparkSession, model.vocabulary, model.vocabulary.own
    mass = vocabulary.total + 0.5 * (vocabulary.distinct + 1)
    context, target, log_sums = model.frequent
    weight = np.log(np.maximum(vocabulary.counts, 1))
    weight[:own] = 0
    base = np.log10((vocabulary.counts + 0.5) / mass)
    shared = spark.sparkContext.broadcast((vocabulary, base, context, target, weight - log_sums, model.pair_scores, model.classes.target, model.classes.context))
    rare_word = pa.struct([("token", pa.binary()), ("after", pa.int32()), ("before", pa.int32()), ("times", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, base, context, target, single, pair_scores, class_target, class_context = shared.value
        row = TaskContext.get().partitionId() << 40

        tabled = min(TABLE_WORDS, len(context))
        with_after, with_before = context[:tabled] @ class_target.T, target[:tabled] @ class_context.T

        for batch in batches:
            done = 0
            for words, ends in word_groups(batch.column(1)):
                rank, classes, other = held.classes_of(words, ends)
                # The end token comes before the first word, and the first word counts as the one behind it.
                ends = np.flatnonzero(rank == 0)
                starts = np.append(0, ends[:-1] + 1)
                before, after = np.append(0, classes[:-1]), np.append(classes[1:], 0)
                after[ends] = classes[starts]
                likely = pair_scores[before, classes].astype(np.float64)
                at = np.flatnonzero(rank >= 0)
                likely[at] += single[rank[at]]
                at = np.flatnonzero((rank >= 0) & (rank < tabled))
                likely[at] += with_after[rank[at], after[at]] + with_before[rank[at], before[at]]
                others = np.flatnonzero(rank >= tabled)
                for i in range(0, len(others), CHUNK):
                    at = others[i : i + CHUNK]
                    likely[at] += np.einsum("ij,ij->i", context[rank[at]], class_target[after[at]]) + np.einsum("ij,ij->i", target[rank[at]], class_context[before[at]])
                known = (rank >= 0) & (held.counts[rank] > 0)
                sums = (np.add.reduceat(x, starts) for x in (known.astype(np.int64), np.where(rank >= 0, base[rank], 0), likely / np.log(10)))

                # Equal places of a word in a text are sent once.
                at = np.flatnonzero(rank < 0)
                text, word = np.searchsorted(ends, at), other.dictionary_encode().indices.to_numpy().astype(np.int64)
                place = ((text * len(at) + word) * held.size + after[at]) * held.size + before[at]
                _, first, times = np.unique(place, return_index=True, return_counts=True)
                bounds = np.searchsorted(text[first], np.arange(len(ends) + 1)).astype(np.int32)
                fields = other.take(pa.array(first)), *(pa.array(x.astype(np.int32)) for x in (after[at][first], before[at][first], times))
                rare = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, fields=list(rare_word)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(ends))), batch.column(0).slice(done, len(ends)), pa.array(ends + 1 - starts), *map(pa.array, sums), rare],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
                )
                done += len(ends)
                row += len(ends)

    schema = "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<struct<token: binary, after: int, before: int, times: int>>"
    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, schema), "frequent-scores")
    shared.destroy()
    tables = spark.sparkContext.broadcast((model.classes, model.unseen_scores - model.pair_scores))

    def score_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, unseen = tables.value
        nothing = bytes(2 * DIMENSIONS)
        for batch in batches:
            row, words, after, before, times, n, context, target, log_sum = batch.columns
            own_class = own + ending_classes(words)
            after, before, times, n = (x.fill_null(0).to_numpy() for x in (after, before, times, n))
            more = np.einsum("ij,ij->i", _floats(context.fill_null(nothing), np.float16, DIMENSIONS).astype(np.float32), classes.target[after])
            more += np.einsum("ij,ij->i", _floats(target.fill_null(nothing), np.float16, DIMENSIONS).astype(np.float32), classes.context[before])
            sums = np.where(n > 0, _floats(log_sum.fill_null(bytes(4)), np.float32, 1)[:, 0], classes.log_sums[own_class])
            more = more - sums + np.where(n > 0, np.log(np.maximum(n, 1)), unseen[before, own_class])
            yield pa.RecordBatch.from_arrays([row, pa.array(np.where(n > 0, times, 0).astype(np.int64)), pa.array(times * np.log10((n + 0.5) / mass)), pa.array(times * more / np.log(10))], ["row", "known", "base", "more"])

    rare = (
        scored.select("row", F.inline("rare"))
        .join(model.rare, "token", "left")
        .select("row", "token", "after", "before", "times", "n", "context", "target", "log_sum")
        .mapInArrow(score_rare, "row long, known long, base double, more double")
        .groupBy("row")
        .agg(*(F.sum(c).alias(c) for c in ("known", "base", "more")))
    )
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", zero)).cast("long").alias("n_known"),
        (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("more", zero)).alias("score"),
    )
