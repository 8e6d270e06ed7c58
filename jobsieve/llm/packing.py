"""Packing: place tokenised documents into fixed-size training sequences as they arrive.

Documents longer than a sequence fill whole sequences first.  What is left
goes where the sum of the squared numbers of open sequences by fill level
stays smallest (sum-of-squares rule); an array holds those numbers.  This
keeps the open sequences spread over many levels, so that later documents
find a gap of their size.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import text_bytes

CAPACITY = 4096
END_ID = 2
# Open sequences that a task holds at most; beyond it they are filled up from one another.
MAX_OPEN = 2048
# Words in a task's cache; when it is full, the first ones stay, as frequent words come early.
MAX_CACHED_WORDS = 1_600_000
KEPT_WORDS = 300_000
JOINED_WORDS = 64
TEXTS_AT_ONCE = 64
# Symbols are ASCII ones but the apostrophe, which can begin a token with letters.
_LETTERS_AND_SYMBOLS = re.compile(rb"([A-Za-z\x80-\xff]+)([!-&(-/:-@\[-`{-~]*)")


def letters_and_symbols(word: bytes) -> tuple[bytes, bytes] | None:
    """A word's letters and the ASCII symbols behind them; None if it holds anything else, such as other symbols or marks."""
    if not (found := _LETTERS_AND_SYMBOLS.fullmatch(word)):
        return None
    letters, symbols = found.groups()
    if letters.isascii():
        return letters.lower(), symbols
    # A few letters turn into a letter and a mark, which goes with the symbols.
    normal = unicodedata.normalize("NFC", letters.decode("utf-8", "replace")).lower()
    return (letters, symbols) if normal.isalpha() else None


class WordTokenizer:
    """Token ids of whole texts through a cache by word.

    Fits tokenizers that drop white space and never join text across it:
    then a text's ids are those of its words in a row.  If the vocabulary
    marks word ends, new words are tokenised many at a time and told apart by
    these marks.  Ids are kept as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cache: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def shrink(self) -> None:
        self.cache = dict(islice(self.cache.items(), KEPT_WORDS))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[bytes]) -> None:
        """Add new words to the cache.  Letters never share a token with the symbols behind them."""
        parts = {word: found for word in words if (found := letters_and_symbols(word))}
        letters = list({x for x, _ in parts.values()}.difference(self.cache)) if self.ends_word.any() else []
        for i in range(0, len(letters), JOINED_WORDS):
            some = letters[i : i + JOINED_WORDS]
            ids = self._ids(b" ".join(some).decode())
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):  # else a word was cut in two, and all are tokenised on their own
                self.cache.update((x, piece.tobytes()) for x, piece in zip(some, np.split(ids, ends)))
        for word in words:
            if word in parts:
                first, symbols = parts[word]
                self.cache[word] = self._one(first) + (self._one(symbols) if symbols else b"")
            else:
                self.cache[word] = self._one(word)

    def _one(self, word: bytes) -> bytes:
        if (ids := self.cache.get(word)) is None:
            ids = self.cache[word] = self._ids(word.decode("utf-8", "replace")).tobytes()
        return ids

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        for i in range(0, len(texts), TEXTS_AT_ONCE):
            if len(self.cache) > MAX_CACHED_WORDS:
                self.shrink()
            words = [text.split() for text in texts[i : i + TEXTS_AT_ONCE]]
            found = [list(map(self.cache.get, some)) for some in words]
            new = [(some, ids, at) for some, ids in zip(words, found) for at in _places_of_none(ids)]
            self._learn({some[at] for some, _, at in new})
            for some, ids, at in new:
                ids[at] = self.cache[some[at]]
            yield from map(b"".join, found)


def _places_of_none(values: list) -> Iterator[int]:
    at = -1
    for _ in range(values.count(None)):
        at = values.index(None, at + 1)
        yield at


class SumOfSquaresPacker:
    """Online packing of pieces (doc_id, start, ids, doc_tokens) into sequences; yields finished sequences."""

    def __init__(self, capacity: int = CAPACITY, max_open: int = MAX_OPEN):
        self.capacity, self.max_open = capacity, max_open
        self.levels = np.zeros(capacity + 1, np.int64)  # open sequences by fill level
        self.open: dict[int, list[list]] = {}
        self.n_open = 0

    def best_level(self, size: int) -> int:
        """Fill level of the open sequence to add ``size`` tokens to; 0 starts a new one."""
        n, top = self.levels, self.capacity - size
        # Change of the sum of squares if one sequence moves from level h to h + size.
        change = 2 * (n[size : self.capacity + 1] - n[: top + 1]) + 2
        change[top] = 1 - 2 * n[top]  # a full sequence is no longer open
        change[0] = 2 * n[size] + 1
        change[1:][n[1 : top + 1] == 0] = np.iinfo(np.int64).max
        return top - int(change[::-1].argmin())  # the fullest of equals

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list]:
        tokens = len(ids) // 4
        whole = tokens - tokens % self.capacity
        for start in range(0, whole, self.capacity):
            yield [(doc_id, start, ids[4 * start : 4 * (start + self.capacity)], tokens)]
        if size := tokens - whole:
            level = self.best_level(size)
            sequence = self._take(level) if level else []
            sequence.append((doc_id, whole, ids[4 * whole :], tokens))
            if level + size == self.capacity:
                yield sequence
            else:
                self._put(level + size, sequence)
                if self.n_open > self.max_open:
                    yield from self.fill_up()

    def _take(self, level: int) -> list:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, level: int, sequence: list) -> None:
        self.levels[level] += 1
        self.n_open += 1
        self.open.setdefault(level, []).append(sequence)

    def fill_up(self, last: bool = False) -> Iterator[list]:
        """Close open sequences, filling each from the next; the rest stays open, or at last ends in powers of two."""
        room, sequence = self.capacity, []
        waiting = [self._take(h) for h in sorted(self.open, reverse=True) for _ in self.open[h][:]]
        left = sum(len(piece[2]) // 4 for s in waiting for piece in s)
        if last and left < self.capacity:
            room = 1 << max(left, 1).bit_length() - 1
        size = room
        for doc_id, start, ids, tokens in (piece for s in waiting for piece in s):
            while ids:
                part, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((doc_id, start, part, tokens))
                start += len(part) // 4
                room -= len(part) // 4
                left -= len(part) // 4
                if not room:
                    yield sequence
                    sequence = []
                    size = room = self.capacity if not last or left >= self.capacity else 1 << max(left, 1).bit_length() - 1
        if sequence:
            self._put(size - room, sequence)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row for each piece of a document: doc_id, start (tokens of its
    document before it), length, ids (little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset in the sequence.  Each document ends
    with ``end_id``, so a null or empty text is that one token.  Every token
    lies in exactly one piece, repeated rows are packed each on their own, and
    sequences end full or at a power of two, so nothing needs padding.  Each
    task packs its own rows; its memory is bounded by the open sequences.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(sequences: list[list], first: int) -> pa.RecordBatch:
        out = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for doc_id, start, ids, tokens in sequence:
                out.append((doc_id, start, len(ids) // 4, ids, tokens, number, offset))
                offset += len(ids) // 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, tokenizer = SumOfSquaresPacker(capacity), _tokenizer(definition)
        number, done = TaskContext.get().partitionId() << 40, []

        def finished() -> Iterator[list]:
            for batch in batches:
                for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(text_bytes(batch.column(1)))):
                    yield from packer.add(doc_id, ids + end)
            tokenizer.shrink()  # the worker may wait or do other work from here on
            yield from packer.fill_up(last=True)

        for sequence in finished():
            done.append(sequence)
            if len(done) == 256:
                yield rows(done, number)
                number, done = number + len(done), []
        if done:
            yield rows(done, number)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


_CACHED: dict[int, WordTokenizer] = {}


def _tokenizer(definition) -> WordTokenizer:
    """The tokenizer of this Python worker, kept from task to task with its cache."""
    key = hash(definition.value)
    if key not in _CACHED:
        _CACHED.clear()
        _CACHED[key] = WordTokenizer(definition.value)
    return _CACHED[key]
