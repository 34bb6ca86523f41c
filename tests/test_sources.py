"""CSV files and the table store: round trips and atomic replacement."""

from __future__ import annotations

import os
import uuid

import pytest

from fraudlens.plans.pipeline import load_transactions
from fraudlens.sources.store import TableStore

# Made-up export lines for the test: a BOM header, quoting, bad values, a cut line, a CR and a blank.
LINES = [
    "﻿transaction_id,timestamp,product_id,product_name,product_category,store_location,transaction_amount,return_reason,fraud_flag",
    'T1,2024-03-15 13:45:12,7,"Mug, ""Large""",Home,Harbor Point,12.50,No Return,0',
    "T2,2024-03-15T13:45:12Z,7,Mug,Home,Harbor Point,N/A,Damaged,true",
    'T3,2024-03-15,x7,Mug,Home,Harbor Point,"12,5",Damaged,1\r',
    "T4,not a date,7,Mug,Home,Harbor Point",
    "",
    "transaction_id,timestamp,product_id,product_name,product_category,store_location,transaction_amount,return_reason,fraud_flag",
    "T5,2024-03-16 00:00:00,8,Pen,Office,,1.0,,,extra",
]


def _lines(spark):
    rows = [(i + 1, "f.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_store_versions_and_load_once(spark, scratch):
    store = TableStore(spark, f"ns_{uuid.uuid4().hex[:6]}", root=os.path.join(scratch, "store"))
    lines = _lines(spark)
    first = load_transactions(store, lines)
    assert first["loaded"] and first["rows"] == 3 and first["columns"] == 9
    again = load_transactions(store, lines.limit(2))
    assert not again["loaded"] and again["rows"] == 3
    store.replace("t", spark.range(5))
    store.replace("t", spark.range(2))
    assert store.read("t").count() == 2
    # An uncommitted version (no _SUCCESS) is invisible.
    os.makedirs(os.path.join(store.table_dir("t").replace("file:", ""), "v999999999999-dead"), exist_ok=True)
    assert store.read("t").count() == 2


def test_replaced_versions_expire_but_not_while_they_are_read(spark, scratch):
    store = TableStore(spark, f"expiry_{uuid.uuid4().hex[:6]}", root=scratch)
    store.replace("t", spark.range(1))
    reader = store.read("t")
    store.replace("t", spark.range(2))
    assert store.expire("t", unused_for=3600) == 0 and reader.count() == 1
    store.replace("t", spark.range(3))
    other = TableStore(spark, store.namespace, root=scratch)  # removes nothing that it didn't write
    assert other.expire("t", unused_for=0) == 0 and reader.count() == 1
    assert store.expire("t", unused_for=0) == 2 and store.read("t").count() == 3
    assert len(store._versions("t")) == 1 and store.expire("t", unused_for=0) == 0
