"""HTML character reference decoding as a Spark Column expression.

Text is split into reference tokens and plain runs with
``regexp_extract_all``; each token is decoded JVM-side and the pieces are
joined again.  Named references come from the HTML5 table shipped with the
Python standard library (``html.entities.html5``); numeric references follow
the HTML5 rules (C1 controls read as Windows-1252, surrogates and values past
U+10FFFF become U+FFFD, non-characters are dropped).  Only text that contains
``&`` takes the slow path.
"""

from __future__ import annotations

import html.entities
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;?)|[^&]+|&"

# The references that occur most; tested before the full table.
_COMMON = ["amp;", "lt;", "gt;", "quot;", "apos;", "nbsp;"]

# Joins the names and values of a lookup table into two string literals; no
# reference name or replacement text contains this control character.
_SEP = "\x1f"


def _literal_map(pairs) -> Column:
    """A constant string-to-string map built from two delimited literals.

    Two literals split at run time keep the expression tree small (the
    named-reference table has over two thousand entries); the optimizer
    folds the whole map into one constant before execution.
    """
    pairs = list(pairs)
    keys = _SEP.join(k for k, _ in pairs)
    values = _SEP.join(v for _, v in pairs)
    return F.map_from_arrays(F.split(F.lit(keys), _SEP, -1), F.split(F.lit(values), _SEP, -1))


@lru_cache(maxsize=1)
def _tables():
    with_semicolon = {k: v for k, v in html.entities.html5.items() if k.endswith(";")}
    legacy = sorted(
        (k for k in html.entities.html5 if not k.endswith(";")), key=len, reverse=True
    )
    return with_semicolon, legacy


def _windows_1252():
    """HTML5 reading of numeric references 0x80..0x9F as Windows-1252."""
    table = {}
    for cp in range(0x80, 0xA0):
        try:
            table[cp] = bytes([cp]).decode("cp1252")
        except UnicodeDecodeError:
            table[cp] = chr(cp)
    return table


def _codepoint_text(cp: Column) -> Column:
    cp1252_map = _literal_map((str(k), v) for k, v in _windows_1252().items())
    as_text = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    noncharacter = (
        cp.between(0x1, 0x8)
        | cp.between(0xE, 0x1F)
        | cp.between(0x7F, 0x9F)
        | cp.between(0xFDD0, 0xFDEF)
        | (cp == 0xB)
        | ((cp % 0x10000) >= 0xFFFE)
    )
    return (
        F.when(cp.isNull(), F.lit("�"))
        .when(cp == 0, F.lit("�"))
        .when(cp == 0xD, F.lit("\r"))
        .when(cp.between(0x80, 0x9F), F.element_at(cp1252_map, cp.cast("string")))
        .when(cp.between(0xD800, 0xDFFF) | (cp > 0x10FFFF), F.lit("�"))
        .when(noncharacter, F.lit(""))
        .otherwise(as_text)
    )


def _decode_token(tok: Column) -> Column:
    with_semicolon, legacy = _tables()
    named = _literal_map((k[:-1], v) for k, v in with_semicolon.items())
    legacy_map = _literal_map((k, html.entities.html5[k]) for k in legacy)
    legacy_re = "^&(" + "|".join(legacy) + ")(.*)$"
    digits_dec = F.regexp_extract(tok, r"^&#0*([0-9]+)", 1)
    digits_hex = F.regexp_extract(tok, r"^&#[xX]0*([0-9a-fA-F]+)", 1)
    # Overlong numbers are out of range whatever their value.
    dec_cp = F.when(F.length(digits_dec) > 8, F.lit(0x110000)).otherwise(digits_dec.cast("bigint"))
    hex_cp = F.when(F.length(digits_hex) > 7, F.lit(0x110000)).otherwise(
        F.conv(digits_hex, 16, 10).cast("bigint")
    )
    name = F.regexp_extract(tok, r"^&([A-Za-z][A-Za-z0-9]*);$", 1)
    common = None
    for key in _COMMON:
        cond = F.when(tok == "&" + key, F.lit(with_semicolon[key]))
        common = cond if common is None else common.when(tok == "&" + key, F.lit(with_semicolon[key]))
    legacy_name = F.regexp_extract(tok, legacy_re, 1)
    legacy_rest = F.regexp_extract(tok, legacy_re, 2)
    return (
        common.when(F.length(digits_hex) > 0, _codepoint_text(hex_cp))
        .when(F.length(digits_dec) > 0, _codepoint_text(dec_cp))
        .when((F.length(name) > 0) & F.element_at(named, name).isNotNull(), F.element_at(named, name))
        .when(F.length(legacy_name) > 0, F.concat(F.element_at(legacy_map, legacy_name), legacy_rest))
        .otherwise(tok)
    )


def unescape_html(text: Column) -> Column:
    """Decode HTML5 named and numeric character references in ``text``."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    decoded = F.array_join(F.transform(tokens, lambda t: F.when(t.startswith("&"), _decode_token(t)).otherwise(t)), "")
    return F.when(text.contains("&"), decoded).otherwise(text)
