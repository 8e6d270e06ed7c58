"""Vacancy rules as Spark Column predicates.

Each rule takes text columns and returns a boolean Column that is never
null.  Patterns follow Python ``re`` semantics on Unicode text; since Java's
``\\b``, ``\\s``, ``\\w``, ``\\d`` and ``(?i)`` are ASCII-only or differ, the
rules lower-case the input and spell the classes out explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsieve.functions import vocab
from jobsieve.functions.text import NON_WS, WORD, WS, contains_any, literal_array, regex_escape, strip_ws

# Word boundaries with Python's Unicode notion of a word character.
WORD_START = rf"(?<!{WORD})"
WORD_END = rf"(?!{WORD})"
# A run of characters that are not word characters (splits text into words).
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
DIGIT = r"\p{Nd}"


def _python_to_java(pattern: str) -> str:
    """Translate the Python classes used by the vocabularies to the JVM."""
    return (
        pattern.replace(r"\b", "\x00")
        .replace(r"\s", WS)
        .replace(r"\d", DIGIT)
        .replace("\x00", r"\b")
    )


def _boundaries(pattern: str) -> str:
    """Replace ``\\b`` in a Python pattern by Unicode-aware lookarounds."""
    out, opened = [], False
    parts = pattern.split(r"\b")
    for i, part in enumerate(parts):
        out.append(part)
        if i < len(parts) - 1:
            out.append(WORD_END if opened else WORD_START)
            opened = not opened
    return "".join(out)


# Role words made of one word are tested by set lookup of the text's words;
# the few made of several words by a small regular expression.
SINGLE_WORD_ROLES = sorted({k for k in vocab.JOB_ROLE_KEYWORDS if " " not in k})
MULTI_WORD_ROLES = [k for k in vocab.JOB_ROLE_KEYWORDS if " " in k]
ROLE_PATTERN = (
    WORD_START
    + "(?:"
    + "|".join(regex_escape(k) for k in sorted(vocab.JOB_ROLE_KEYWORDS, key=len, reverse=True))
    + ")(?:es|s)?"
    + WORD_END
)
MULTI_WORD_ROLE_PATTERN = (
    WORD_START + "(?:" + "|".join(regex_escape(k) for k in MULTI_WORD_ROLES) + ")(?:es|s)?" + WORD_END
)
URL_PATTERN = "|".join(_python_to_java(p) for p in vocab.JOB_URL_PATTERNS)
PROCUREMENT_PATTERN = "|".join(
    _python_to_java(_boundaries(p)) for p in vocab.PROCUREMENT_REGEXES
)
LETTER_UP = "[A-ZÀ-Ú]"
WORD_ACCENT = r"[\p{L}\p{N}_à-úÀ-Ú]"
CATEGORY_PATTERN = (
    rf"^{LETTER_UP}{WORD_ACCENT}*(?:{WS}+[a-zà-ú]+)*{WS}+(?:e|and){WS}+"
    rf"{LETTER_UP}{WORD_ACCENT}*(?:{WS}+[a-zà-úÀ-Ú]+)*$"
)
LOCATION_FILTER_PATTERN = (
    rf"^{LETTER_UP}{WORD_ACCENT}*(?:,{WS}*{LETTER_UP}{WORD_ACCENT}*)*{WS}+{DIGIT}{{1,4}}$"
)
ORGANIZATION_PATTERN = rf"^[A-Z]{{2,10}}{WS}*[:\-]{WS}+{NON_WS}"
INSTITUTIONAL_RUNS = rf"(?:{WS}|[\-–—,])++"


def _nz(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _word_forms(lower_text: Column) -> list[Column]:
    """The words of a text: as they are, without a final ``s``, and without a final ``es``."""
    without = [F.regexp_replace(lower_text, ending + WORD_END, "") for ending in ("s", "es")]
    return [F.split(t, NON_WORD_RUN, -1) for t in (lower_text, *without)]


def named_roles(text: Column) -> Column:
    """The job roles that a text names, each once; empty exactly where ``has_role_evidence`` is false."""
    t = F.lower(F.coalesce(text, F.lit("")))
    single = F.array_intersect(F.concat(*_word_forms(t)), literal_array(SINGLE_WORD_ROLES))
    several = [F.when(t.rlike(WORD_START + regex_escape(r) + "(?:es|s)?" + WORD_END), r) for r in MULTI_WORD_ROLES]
    return F.concat(single, F.array_compact(F.array(*several)))


def has_role_evidence(text: Column) -> Column:
    """A job role word, whole word, optional plural ``es``/``s``, any case.

    A whole-word match with an optional plural means some maximal run of
    word characters equals a role, or a role plus ``s`` or ``es``.  So the
    words of the text are looked up in the role set three times: as they
    are, with a final ``s`` removed and with a final ``es`` removed (a hash
    probe per word instead of trying every role at every position).  Every
    step is a built-in expression, so the rule stays in generated code.
    """
    t = F.lower(text)
    roles = literal_array(SINGLE_WORD_ROLES)
    words, without_s, without_es = _word_forms(t)
    return (
        _nz(F.arrays_overlap(words, roles))
        | _nz(F.arrays_overlap(without_s, roles))
        | _nz(F.arrays_overlap(without_es, roles))
        | _nz(t.rlike(MULTI_WORD_ROLE_PATTERN))
    )


def has_url_evidence(url: Column) -> Column:
    """The url has the shape of a vacancy detail page."""
    return _nz(F.lower(url).rlike(URL_PATTERN))


def is_template(lower_text: Column) -> Column:
    """Template placeholders or script artefacts; expects lower-cased, stripped text."""
    t = F.coalesce(lower_text, F.lit(""))
    return (
        t.contains("{{")
        | t.contains("}}")
        | t.startswith("v-")
        | t.contains(" v-")
        | t.contains("ng-")
        | t.contains("javascript")
    )


def is_procurement(lower_text: Column) -> Column:
    """Tender, quotation or procurement notice; expects lower-cased text."""
    t = F.coalesce(lower_text, F.lit(""))
    return contains_any(t, vocab.PROCUREMENT_PHRASES) | t.rlike(PROCUREMENT_PATTERN)


def is_institutional(lower_text: Column) -> Column:
    """Institutional or product page; expects lower-cased text."""
    t = F.coalesce(lower_text, F.lit(""))
    collapsed = strip_ws(F.regexp_replace(t, INSTITUTIONAL_RUNS, " "))
    return contains_any(t, vocab.INSTITUTIONAL_PHRASES) | collapsed.isin(
        vocab.INSTITUTIONAL_EXACT_PHRASES
    )


def is_filter_chip(text: Column) -> Column:
    """The whole stripped, lower-cased text is a search filter chip."""
    return _nz(F.lower(strip_ws(text)).isin(vocab.FILTER_CHIP_PHRASES))


def is_location_filter(text: Column) -> Column:
    """A place filter with a counter such as ``Maputo, Mozambique 36``."""
    return _nz(strip_ws(text).rlike(LOCATION_FILTER_PATTERN))


def is_category(text: Column) -> Column:
    """Two title-case nouns joined by ``e``/``and``, at most 45 characters, no digit."""
    return _nz(
        (F.length(text) <= 45)
        & ~text.rlike(DIGIT)
        & strip_ws(text).rlike(CATEGORY_PATTERN)
    )


def is_organization(text: Column, role: Column | None = None) -> Column:
    """An acronym head (``ABC: ...``) and no job role (``role``: precomputed role evidence)."""
    role = has_role_evidence(text) if role is None else role
    return _nz(strip_ws(text).rlike(ORGANIZATION_PATTERN) & ~role)
