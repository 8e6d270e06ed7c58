"""Secret scan: a keyword automaton finds where to look, anchored patterns and checksums decide.

One pass of an Aho-Corasick automaton over the lower-cased text finds every
place where a secret could begin; only there the pattern of that kind is
tried.  Service tokens that carry a checksum must also pass it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in report order. The last two are service tokens whose last six characters are a checksum.
KINDS = ["assign", "access", "hex", "github", "npm"]
BASE_KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
# Hexadecimal runs are found by groups of this many digits, the first at the start of the run.
HEX_GROUP = 4


def checksum62(body: str) -> str:
    """crc32 of the token's body as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _checked(match: re.Match) -> bool:
    return checksum62(match[1]) == match[2]


# For each kind: its pattern and the test that a match must pass.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "hex": (HEX, lambda m: len(m[0]) >= 32),
    "github": (GITHUB, _checked),
    "npm": (NPM, _checked),
}


@cache
def keyword_automaton() -> ahocorasick.Automaton:
    """Keywords in lower case, each with its length and kind."""
    words = {w: "assign" for w in ("password", "passwd", "secret", "token", "api_key", "apikey")}
    words |= {"akia": "access", "npm_": "npm"} | {f"gh{c}_": "github" for c in "pousr"}
    automaton = ahocorasick.Automaton()
    for group in product("0123456789abcdef", repeat=HEX_GROUP):
        automaton.add_word("".join(group), (HEX_GROUP, "hex"))
    for word, kind in words.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind; matches of one kind never overlap."""
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    found, tried = [], dict.fromkeys(KINDS, 0)
    for last, (length, kind) in automaton.iter(lower):
        start = last + 1 - length
        if start < tried[kind]:
            continue
        pattern, passes = RULES[kind]
        match = pattern.match(text, start)
        if match is None:
            continue
        tried[kind] = match.end()
        if passes(match):
            found.append((match.start(), match.end(), kind))
    found.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every text: doc_id and spans, an array of (start, end, kind), one row for each input row.

    Positions count code points, the end is exclusive.  A null or empty text
    has no spans; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = keyword_automaton()
        for batch in batches:
            spans = [[{"start": s, "end": e, "kind": k} for s, e, k in scan_text(t or "", automaton)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every found secret replaced by ``mask``; all columns stay as they are otherwise."""

    @F.pandas_udf("string")
    def masked(texts):
        automaton = keyword_automaton()

        def clean(text):
            if text is None:
                return None
            out, at = [], 0
            for start, end, _ in scan_text(text, automaton):
                if end > at:
                    out += [text[at:start], mask] if start >= at else []
                    at = end
            return "".join([*out, text[at:]])

        return texts.map(clean)

    return docs.withColumn("text", masked("text"))
