"""RFC 3986 reference resolution and the per-page dedup key, as Columns.

``parse_url`` raises or returns null on odd input, so the base and the
reference are split with ``regexp_extract`` and reassembled by the rules of
RFC 3986 section 5.2; dot segments are removed with ``aggregate`` over the
path segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_URI = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?(#.*)?$"
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _part(col: Column, idx: int) -> Column:
    return F.regexp_extract(col, _URI, idx)


def remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments of a path (RFC 3986 section 5.2.4)."""
    segs = F.split(F.coalesce(path, F.lit("")), "/", -1)
    absolute = path.startswith("/")
    body = F.when(absolute, F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))).otherwise(segs)
    empty = F.array().cast("array<string>")
    kept = F.aggregate(
        body,
        empty,
        lambda acc, s: F.when(s == ".", acc)
        .when(
            s == "..",
            F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc),
        )
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    kept = F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    joined = F.array_join(kept, "/")
    return F.when(path == "", path).when(absolute, F.concat(F.lit("/"), joined)).otherwise(joined)


def with_resolved_url(df: DataFrame, base: str, href: str, out: str) -> DataFrame:
    """Add ``out``: ``href`` resolved against ``base``; a null or empty href gives the base.

    The parts of the base and of the reference are computed in their own
    projections, so every branch of the resolution reads them as plain
    columns instead of re-parsing the urls.
    """
    b, h = F.col(base), F.col(href)
    parts = df.withColumns({
        "_b_scheme": _part(b, 1),
        "_b_path": _part(b, 3),
        "_b_auth": b.rlike(r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//"),
        "_b_authority": _part(b, 2),
        "_r_path": F.regexp_extract(h, r"^([^?#]*)", 1),
        "_r_rest": F.regexp_extract(h, r"(?s)^[^?#]*(.*)$", 1),
    })
    scheme = F.when(F.col("_b_scheme") != "", F.concat(F.col("_b_scheme"), F.lit(":"))).otherwise(F.lit(""))
    parts = parts.withColumns({
        "_origin": F.concat(
            scheme,
            F.when(F.col("_b_auth"), F.concat(F.lit("//"), F.col("_b_authority"))).otherwise(F.lit("")),
        ),
        "_scheme": scheme,
        "_kind": F.when(h.isNull() | (h == ""), "base")
        .when(h.rlike(_SCHEME), "absolute")
        .when(h.startswith("//"), "network")
        .when(h.startswith("/"), "rooted")
        .when(h.startswith("?"), "query")
        .when(h.startswith("#"), "fragment")
        .otherwise("relative"),
    })
    base_dir = F.when(F.col("_b_auth") & (F.col("_b_path") == ""), F.lit("/")).otherwise(
        F.regexp_extract(F.col("_b_path"), r"^(.*/)?", 0)
    )
    parts = parts.withColumn(
        "_path_in",
        F.when(F.col("_kind") == "rooted", F.col("_r_path"))
        .when(F.col("_kind") == "relative", F.concat(base_dir, F.col("_r_path"))),
    )
    parts = parts.withColumn("_path_out", remove_dot_segments(F.col("_path_in")))
    kind = F.col("_kind")
    resolved = (
        F.when(kind == "base", b)
        .when(kind == "absolute", h)
        .when(kind == "network", F.concat(F.col("_scheme"), h))
        .when(kind == "query", F.concat(F.col("_origin"), F.col("_b_path"), h))
        .when(kind == "fragment", F.concat(F.regexp_replace(b, "#.*$", ""), h))
        .otherwise(F.concat(F.col("_origin"), F.col("_path_out"), F.col("_r_rest")))
    )
    tmp = ["_b_scheme", "_b_path", "_b_auth", "_b_authority", "_r_path", "_r_rest", "_origin",
           "_scheme", "_kind", "_path_in", "_path_out"]
    return parts.withColumn(out, resolved).drop(*tmp)


def dedup_key(url: Column) -> Column:
    """The url up to, not including, its first ``?``; a fragment without ``?`` stays."""
    return F.substring_index(url, "?", 1)
