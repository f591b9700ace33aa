"""Helpers that compare Spark results with DuckDB reference SQL as multisets."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb

TABLES = [
    "page_views", "page_views_sorted", "page_view_lines", "users", "users_sorted",
    "power_users", "power_users_samples", "widerow", "widegroupbydata", "tracks", "ratings",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else ((1, round(x, 3)) if isinstance(x, float) else (2, repr(x)))
                 for x in row)


def close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual: Iterable, expected: Iterable) -> tuple[bool, str]:
    a = sorted((tuple(norm(x) for x in r) for r in actual), key=_key)
    e = sorted((tuple(norm(x) for x in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        if not close(x, y):
            return False, f"first difference: {x!r} != {y!r}"
    return True, ""


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()
