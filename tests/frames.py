"""Comparison of a Spark result with the same query in DuckDB.

Rows are compared as multisets after normalising values: doubles rounded to a
fixed number of places, timestamps as UTC text, arrays and structs as nested
tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("hotel_reviews", "traveler_profiles", "aspect_monthly_feed", "labelled_sentences")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, places: int = 9):
    return [tuple(norm(x, places) for x in r) for r in df.collect()]


def duck_rows(con, sql: str, places: int = 9):
    return [tuple(norm(x, places) for x in r) for r in con.execute(sql).fetchall()]


def duck_columns(con, sql: str):
    return [d[0] for d in con.execute(sql).description]


def diff(a, b, limit: int = 5):
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return only_a, only_b
