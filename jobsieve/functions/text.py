"""Unicode-aware text helpers expressed as Spark Column expressions.

Spark's ``trim`` and Java's ``\\s`` only know ASCII white space, while the
vacancy rules treat every Unicode space (NBSP, ideographic space, line
separators ...) as white space.  The class below is the set of characters for
which Python's ``str.isspace`` is true, written so that both Java regex and
RE2 accept it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab..carriage return, the four information separators,
# space, NEXT LINE and every space/line/paragraph separator (category Z).
WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]"
# The complement, usable as Python's \S.
NON_WS = r"[^\t\n\x0b\x0c\r\x1c-\x20\x{85}\p{Z}]"
# Python's \w over str: letters, numbers, underscore.
WORD = r"[\p{L}\p{N}_]"
# Separators that title normalisation turns into a hyphen:
# pipe, bullet, en dash, em dash.
TITLE_SEPARATORS = "|•–—"


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends (Python's ``str.strip()``)."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+$", "")


def collapse_ws(col: Column) -> Column:
    """Turn every run of Unicode white space into one ASCII space."""
    return F.regexp_replace(col, rf"{WS}+", " ")


def normalize_title(col: Column) -> Column:
    """Collapse white space, strip, then map each separator to ``-``.

    Separators are replaced after stripping, so the spaces around them stay:
    ``'Gestor – Maputo'`` becomes ``'Gestor - Maputo'``.  Idempotent.
    """
    collapsed = F.regexp_replace(collapse_ws(col), r"^ +| +$", "")
    return F.translate(collapsed, TITLE_SEPARATORS, "-" * len(TITLE_SEPARATORS))


def lower_stripped(col: Column) -> Column:
    """Lower-case, Unicode-stripped text with null read as ``''``."""
    return F.lower(strip_ws(F.coalesce(col, F.lit(""))))


def contains_any(col: Column, fragments) -> Column:
    """True when ``col`` contains any literal fragment; a null column gives false.

    Written as one regular expression, an alternation of the escaped
    fragments, compiled once per task: a long OR of ``contains`` would
    produce one code block per fragment, and a few such lists in one
    projection push the generated method past the JVM's 64 KB limit, which
    makes Spark fall back to slow interpreted evaluation.
    """
    fragments = list(fragments)
    if not fragments:
        return F.lit(False)
    if len(fragments) == 1:
        return F.coalesce(col.contains(fragments[0]), F.lit(False))
    pattern = "|".join(regex_escape(f) for f in fragments)
    return F.coalesce(col.rlike(pattern), F.lit(False))


# Joins the items of a constant string list into one literal; no vocabulary
# entry contains this control character.
LIST_SEPARATOR = "\x1f"


def literal_array(values) -> Column:
    """A constant ``ARRAY<STRING>`` written as one delimited literal.

    One literal split at run time keeps the expression tree (and the number
    of calls into the JVM while building it) small for long word lists; the
    optimizer folds it into a constant before execution.
    """
    values = list(values)
    if any(LIST_SEPARATOR in v for v in values):
        raise ValueError("list entries must not contain the list separator")
    return F.split(F.lit(LIST_SEPARATOR.join(values)), LIST_SEPARATOR, -1)


def regex_escape(text: str) -> str:
    """Escape regex metacharacters of a literal (same result in Java and RE2)."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def utc(time: Column) -> Column:
    """A timestamp's date and time in UTC, whatever the session's time zone is."""
    return F.convert_timezone(None, F.lit("UTC"), time.cast("timestamp_ntz"))


def utc_text(time: Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, without fractions of a second."""
    return F.date_format(utc(time), "yyyy-MM-dd HH:mm:ss")


def utc_hour(time: Column) -> Column:
    """The start of a timestamp's hour in UTC, also in zones that are not whole hours away."""
    return F.timestamp_seconds(F.floor(F.unix_micros(time) / 3_600_000_000) * 3600)
