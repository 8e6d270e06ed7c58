"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after a uniform rendering: timestamps as
naive UTC, arrays as tuples, doubles rounded.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "source_registry", "extractor_config", "landing_pages", "review_labels",
    "job_store", "publish_marks", "pages",
]


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
