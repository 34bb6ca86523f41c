"""Trends, events, lateness, cleaning and file loads on small rows with results worked out by hand."""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.arrivals import late_arrival_report
from fraudlens.operators.cleaning import clean_transactions, preferred_spellings
from fraudlens.operators.trends import alert_threshold_table, monthly_return_trend, store_fraud_trend
from fraudlens.plans.pipeline import load_export_files
from fraudlens.schema import CSV_HEADER, LABELED_SCHEMA
from fraudlens.sources.store import TableStore


def sale(day=None, product=1, category="Toys", reason="No Return", amount=10.0, **other):
    when = day and datetime.fromisoformat(day)
    row = dict.fromkeys(LABELED_SCHEMA.names) | {
        "timestamp": when,
        "product_id": product,
        "product_category": category,
        "return_reason": reason,
        "transaction_amount": amount,
    }
    return tuple((row | other).values())


def found(frame):
    return {tuple(row) for row in frame.collect()}


def test_monthly_return_trend(spark):
    rows = [
        sale("2024-01-31 23:59:59"),
        sale("2024-01-01", reason="Damaged"),
        sale("2024-01-01", reason="no return"),
        sale("2024-01-01", reason=None),
        sale("2024-02-01"),
        sale(None, category=None),
    ]
    assert found(monthly_return_trend(spark.createDataFrame(rows, LABELED_SCHEMA))) == {
        ("Toys", date(2024, 1, 1), 4, 2, 0.5, 1, 0.5),
        ("Toys", date(2024, 2, 1), 1, 0, 0.0, 0, None),
        (None, None, 1, 0, 0.0, 0, None),
    }


def test_store_fraud_trend_weeks_start_on_monday(spark):
    rows = [("a", "2024-01-07", 1, 0.5), ("a", "2024-01-08", None, 0.25), ("a", "2024-01-14", 0, 0.75), ("b", None, None, 1.0)]
    rows = spark.createDataFrame(rows, "store_location string, t string, fraud_flag int, p double")
    result = store_fraud_trend(rows.withColumn("timestamp", F.to_timestamp("t")), F.col("p"))
    assert found(result) == {
        ("a", date(2024, 1, 1), 1, 1, 1, 1.0, 0.5),
        ("a", date(2024, 1, 8), 2, 1, 0, 0.0, 0.5),
        ("b", None, 1, 0, 0, None, 1.0),
    }


def test_alert_thresholds_equal_direct_counts(spark):
    # Every threshold itself occurs, and a row on a threshold isn't above it.
    rows = [(n % 3 if n % 3 < 2 else None, n / 200) for n in range(201)]
    result = alert_threshold_table(spark.createDataFrame(rows, "fraud_flag int, p double"), F.col("p")).collect()
    assert sorted(row.threshold_pct for row in result) == list(range(1, 100))
    fraud = sum(flag == 1 for flag, _ in rows)
    for pct, *values in result:
        above = [flag for flag, p in rows if p > pct / 100]
        caught, known = above.count(1), len(above) - above.count(None)
        assert values == [len(above), known, caught, caught / known if known else None, caught / fraud]


def test_alert_thresholds_without_rows(spark):
    result = alert_threshold_table(spark.createDataFrame([], "fraud_flag int, p double"), F.col("p"))
    assert found(result) == {(pct, 0, 0, 0, None, None) for pct in range(1, 100)}


def test_late_arrivals(spark):
    rows = [("10:00", "13:00"), ("12:00", "13:00"), ("11:00", "14:00"), ("12:00", "14:00"), (None, "15:00"), ("09:00", None)]
    rows += [("11:59", "15:00")]
    times = [tuple(x and datetime.fromisoformat(f"2024-01-01 {x}") for x in row) for row in rows]
    result = late_arrival_report(spark.createDataFrame(times, "timestamp timestamp, arrived_at timestamp"))
    half = (3600 + 60) / 2
    assert {(*row[:5], row[6]) for row in result.collect()} == {
        (date(2024, 1, 1), 6, 2, 2 / 6, half, 3600.0),
        (None, 1, 0, 0.0, None, None),
    }


def test_clean_transactions_takes_the_most_frequent_spelling(spark):
    stores = ["Harbor Point", "Harbor Point ", "HARBOR POINT", "\tharbor point", " ", None, "Café", "Cafe", "b", "B"]
    rows = [sale("2024-01-01", store_location=store) for store in stores]
    tx = spark.createDataFrame(rows, LABELED_SCHEMA)
    cleaned = clean_transactions(tx, preferred_spellings(tx))
    assert cleaned.columns == LABELED_SCHEMA.names
    kept = sorted(str(row.store_location) for row in cleaned.collect())
    assert kept == ["", "B", "Cafe", "Café", "Harbor Point", "None"]
    assert found(clean_transactions(cleaned, preferred_spellings(cleaned))) == found(cleaned)


@pytest.fixture
def export_folder(tmp_path):
    folder = tmp_path / "made up exports"
    (folder / "2024 01").mkdir(parents=True)
    first = ["﻿" + CSV_HEADER, '1,2024-01-01,7,"Mug, ""Large""",,  x,12.5,No Return,0\r', "too,few", "", f"2,,8,{'n' * 50_000},c,s,3,,"]
    (folder / "2024 01" / "a+b.csv").write_bytes("\n".join(first).encode() + b"\n")
    (folder / "c.csv").write_text(f"{CSV_HEADER}\n,2024-01-02T00:00:00Z,9,n,c,s,4,r,1\n")
    return folder


def test_load_export_files(spark, scratch, export_folder):
    store = TableStore(spark, uuid.uuid4().hex, root=os.path.join(scratch, "loads"))
    rows = load_export_files(store, str(export_folder))
    assert {(x.file_name, x.transaction_id, x.product_name[:20], x.store_location, x.fraud_flag) for x in rows.collect()} == {
        ("2024 01/a+b.csv", "1", 'Mug, "Large"', "  x", 0),
        ("2024 01/a+b.csv", "2", "n" * 20, "s", None),
        ("c.csv", None, "n", "s", 1),
    }
    rejected = store.read("export_transactions_rejected").collect()
    assert [(x.file_name, x.line_no, x.line) for x in rejected] == [("2024 01/a+b.csv", 3, "too,few")]
