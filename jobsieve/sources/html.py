"""Anchor extraction from raw HTML, JVM-side.

A page is one string column.  Comments and the contents of ``script`` and
``style`` elements are blanked, every closed ``<a ...>...</a>`` element is
cut out with ``regexp_extract_all`` and exploded with its position, and the
anchor's text pieces and ``href`` attribute are decoded with built-in
expressions.  Nothing leaves the JVM, so the scan, the extraction and the
later filters share whole-stage code generation.

Documented limits of working without a DOM: an anchor that contains another
anchor start tag, or is never closed, gives no row (the inner, closed one
does).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsieve.functions.entities import unescape_html
from jobsieve.functions.text import strip_ws

# Quoted attribute values may hold '>' and must not end the tag; bare ones may hold quotes.
# Possessive loops keep the matcher from recursing once for each character.
_ATTRS = r"""[^'">=]*+(?:(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!['"])[^\s>]*+)|"[^"]*+"|'[^']*+')[^'">=]*+)*+"""
_IGNORED = (
    r"(?is)<!--.*?(?:-->|\z)"
    rf"|<script(?=[\s/>]){_ATTRS}>.*?(?:</script\s*>|\z)"
    rf"|<style(?=[\s/>]){_ATTRS}>.*?(?:</style\s*>|\z)"
)
# A closed anchor whose content holds no other anchor start tag.
_ANCHOR = rf"(?is)<a(?=[\s/>]){_ATTRS}>(?:(?!<a[\s/>])(?!</a\s*>).)*+</a\s*>"
_OPEN_TAG = rf"(?is)^<a({_ATTRS})>"
_INNER = rf"(?is)^<a{_ATTRS}>(.*)</a\s*>$"
# Any tag, declaration or processing instruction inside an anchor.
_TAG = rf"(?s)</?[A-Za-z]{_ATTRS}>|<![^>]*>|<\?[^>]*>"
# One attribute: name, then an optional single-quoted, double-quoted or bare value.
_ATTR = r"""([^\s/>][^\s/=>]*)(?:\s*=+\s*(?:'([^']*)'|"([^"]*)"|(?!['"])([^>\s]*)))?"""


def visible_html(body: Column) -> Column:
    """The page with comments, scripts and styles blanked out."""
    return F.regexp_replace(body, _IGNORED, "<!>")


def text_pieces_joined(fragment: Column) -> Column:
    """Text between tags, references decoded, each piece stripped, empty ones dropped, joined by a space."""
    pieces = F.split(fragment, _TAG, -1)
    cleaned = F.transform(pieces, lambda p: strip_ws(unescape_html(p)))
    return F.array_join(F.filter(cleaned, lambda p: p != ""), " ")


def extract_anchors(pages: DataFrame, body_col: str, keep_cols) -> DataFrame:
    """Explode each page into its anchors: ``keep_cols`` + pos, title, href.

    ``pos`` numbers the closed anchors of a page from 0 in document order.
    A null body gives no rows.  Each step is its own projection so that the
    anchor text and attribute list are cut out once and then reused.
    """
    anchors = F.regexp_extract_all(visible_html(F.col(body_col)), F.lit(_ANCHOR), 0)
    exploded = pages.select(*keep_cols, F.posexplode(anchors).alias("pos", "_a"))
    parts = exploded.select(
        *keep_cols,
        F.col("pos").cast("int").alias("pos"),
        F.regexp_extract("_a", _INNER, 1).alias("_inner"),
        F.regexp_extract_all(F.regexp_extract("_a", _OPEN_TAG, 1), F.lit(_ATTR), 0).alias("_attrs"),
    )
    hrefs = parts.select(
        *keep_cols, "pos", "_inner",
        F.filter("_attrs", lambda t: F.lower(F.regexp_extract(t, _ATTR, 1)) == "href").alias("_hrefs"),
    ).select(
        *keep_cols, "pos", "_inner",
        F.size("_hrefs").alias("_n_href"),
        F.try_element_at("_hrefs", F.lit(-1)).alias("_last"),
    )
    value = F.concat(
        F.regexp_extract("_last", _ATTR, 2),
        F.regexp_extract("_last", _ATTR, 3),
        F.regexp_extract("_last", _ATTR, 4),
    )
    raw = hrefs.select(
        *keep_cols, "pos", "_inner", F.when(F.col("_n_href") > 0, value).alias("_href_raw")
    )
    return raw.select(
        *keep_cols,
        "pos",
        text_pieces_joined(F.col("_inner")).alias("title"),
        unescape_html(F.col("_href_raw")).alias("href"),
    )
