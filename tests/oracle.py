"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["retail_transactions", "transaction_csv_lines", "returns_data"]


def duck_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, 3)))
        elif v is None:
            out.append((0, 0))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, sql: str, source_dir: str, rel: float = 1e-9):
    """Same columns and the same rows as a multiset, floats within ``rel``."""
    cols, expected = duck_rows(sql, source_dir)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    a = sorted((tuple(_norm(v, 12) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(v, 12) for v in r) for r in expected), key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    if bad:
        raise AssertionError(f"{len(bad)} rows differ, e.g. {bad[:3]}")
    return got
