"""Trailing-window features and the return indicator on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fraudlens.functions.columns import is_return
from fraudlens.operators.features import add_trailing_features, build_features
from fraudlens.schema import TRANSACTION_SCHEMA


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


ROWS = [
    # id, time (UTC), product, store, amount, reason -> txn_30d, returns_30d, avg_price_30d, is_return
    ("t1", "2024-01-01 00:00:00", 1, "A", 10.0, "No Return", 2, 1, 15.0, 0),
    ("t2", "2024-01-01 00:00:00.900000", 1, "A", 20.0, "Damaged", 2, 1, 15.0, 1),
    ("t3", "2024-01-15 12:00:00", 1, "B", 60.0, "Damaged", 1, 1, 30.0, 1),
    ("t4", "2024-01-31 00:00:00", 1, "A", 30.0, None, 3, 1, 30.0, 1),
    ("t5", "2024-01-31 00:00:01", 1, "A", None, "Wrong Item", 2, 1, 45.0, 1),
    ("t6", None, 1, "A", 50.0, "No Return", 1, 0, 50.0, 0),
    ("t7", "2024-01-31 00:00:00", 2, "A", 70.0, "No Return", 1, 0, 70.0, 0),
    # Text is exact: 'no return' is a return for both counts.
    ("t8", "2024-03-01 00:00:00", 3, None, 5.0, "no return", 1, 1, 5.0, 1),
    ("t9", "2024-03-01 00:00:00", None, "A", 7.0, "No Return", 1, 0, 7.0, 0),
]


def _frame(spark):
    data = [(r[0], _ts(r[1]), r[2], "p", "c", r[3], r[4], r[5], 0) for r in ROWS]
    return spark.createDataFrame(data, TRANSACTION_SCHEMA)


def test_window_edges(spark):
    out = {r["transaction_id"]: r for r in build_features(_frame(spark)).collect()}
    assert len(out) == len(ROWS)
    for r in ROWS:
        got = out[r[0]]
        assert (got["txn_30d"], got["returns_30d"]) == (r[6], r[7]), r[0]
        assert abs(got["avg_price_30d"] - r[8]) < 1e-9, r[0]
        assert got["anomaly_type"] is None


def test_repeated_rows_each_counted(spark):
    row = ("x", dt.datetime(2024, 5, 1), 9, "p", "c", "S", 4.0, "Damaged", 1)
    df = spark.createDataFrame([row, row, row], TRANSACTION_SCHEMA)
    out = build_features(df).collect()
    assert len(out) == 3
    assert all(r["txn_30d"] == 3 and r["returns_30d"] == 3 for r in out)


def test_window_spans_block_edges(spark):
    # Rows 29 and 31 days apart across several 30-day blocks of epoch time.
    base = dt.datetime(2024, 1, 1)
    days = [0, 29, 58, 60, 89, 90, 120]
    data = [(f"r{i}", base + dt.timedelta(days=d), 1, "p", "c", "A", 1.0, "No Return", 0) for i, d in enumerate(days)]
    out = {r["transaction_id"]: r["txn_30d"] for r in build_features(spark.createDataFrame(data, TRANSACTION_SCHEMA)).collect()}
    secs = [d * 86400 for d in days]
    for i, s in enumerate(secs):
        expected = sum(1 for t in secs if s - 2592000 <= t <= s)
        assert out[f"r{i}"] == expected


def test_return_indicator(spark):
    df = spark.createDataFrame([("No Return",), ("no return",), ("No Return ",), (None,), ("Damaged",)], "return_reason string")
    assert [r[0] for r in df.select(is_return()).collect()] == [0, 1, 1, 1, 1]


def test_hot_key_matches_reference_sql(spark, scratch):
    import os
    import uuid

    from fraudlens.operators.features import FEATURE_TABLE_SQL

    from .oracle import assert_same

    # Made-up feed: one product, store and second hold a third of all rows.
    base = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(3000):
        rows.append((f"h{i}", base, 7, "p", "c", "S", float(i % 13), "Damaged" if i % 5 == 0 else "No Return", 0, None))
    for i in range(6000):
        t = base + dt.timedelta(days=(i % 90) - 45, seconds=i * 37 % 86400)
        rows.append((f"o{i}", t, 7 if i % 3 else 8, "p", "c", ["S", "T", None][i % 3], float(i % 17) if i % 11 else None,
                     [None, "No Return", "Wrong Item", "no return"][i % 4], 0, None))
    schema = TRANSACTION_SCHEMA.fieldNames()
    df = spark.createDataFrame(rows, ", ".join(
        f"{n} {t}" for n, t in zip(schema + ["anomaly_type"],
                                   ["string", "timestamp", "bigint", "string", "string", "string", "double", "string", "int", "string"])))
    folder = os.path.join(scratch, f"hot-{uuid.uuid4().hex[:6]}")
    df.write.parquet(os.path.join(folder, "retail_transactions.parquet"))
    tx = spark.read.parquet(os.path.join(folder, "retail_transactions.parquet"))
    assert_same(build_features(tx), FEATURE_TABLE_SQL, folder)


def test_rows_move_once(spark):
    plan = build_features(_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_unwanted_blocks_only_count(spark):
    out = add_trailing_features(_frame(spark), wanted=F.col("_block") == 658).collect()
    # Block 658 begins on 2024-01-18.
    assert {r["transaction_id"]: r["txn_30d"] for r in out} == {"t4": 3, "t5": 2, "t7": 1}
    assert abs({r["transaction_id"]: r["avg_price_30d"] for r in out}["t4"] - 30.0) < 1e-9
