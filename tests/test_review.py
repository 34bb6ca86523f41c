"""Penalised fits, the backtest, score explanations and input drift against plain NumPy versions."""

from __future__ import annotations

from datetime import date, datetime, timezone

import numpy as np
import pandas as pd
import pytest

from fraudlens.models.classifier import CATEGORICAL_INPUTS, NUMERIC_INPUTS, fit_fraud_classifier
from fraudlens.models.penalised import fit_growing, fit_penalised

SCHEMA = (
    "transaction_id string, timestamp timestamp, txn_30d long, returns_30d long, avg_price_30d double,"
    " transaction_amount double, product_category string, store_location string, return_reason string, fraud_flag int"
)


@pytest.fixture(scope="module")
def sales():
    """Sales of eight months; the first has one label only, and one store none but honest customers."""
    draw = np.random.default_rng(21)
    rows = []
    for n in range(2400):
        month = 1 + n // 300
        when = datetime(2024, month, int(draw.integers(1, 28)), tzinfo=timezone.utc) if n % 97 else None
        store = str(draw.choice(["a", "b", "rare", "c"], p=[0.5, 0.3, 0.01, 0.19])) if n % 50 else None
        amount = float(draw.normal(100 + 10 * month, 20)) if n % 31 else None
        reason = str(draw.choice(["No Return", "Damaged", "damaged"], p=[0.7, 0.28, 0.02]))
        odds = -3 + 2 * (reason != "No Return") + 0.02 * ((amount or 100) - 130) + (store == "b")
        flag = int(draw.random() < 1 / (1 + np.exp(-odds))) * (month > 1) * (store != "rare")
        count = int(draw.integers(1, 30))
        sale = (f"t{n}", when, count, int(draw.integers(0, count)), 5.0, amount, f"k{month % 3}", store, reason)
        rows.append((*sale, flag if n % 23 else None))
    return rows


@pytest.fixture(scope="module")
def features(spark, sales):
    return spark.createDataFrame(sales, SCHEMA).repartition(5)


def table(sales):
    return pd.DataFrame(sales, columns=[x.split()[0] for x in SCHEMA.split(", ")])


def design(train, rows):
    """Standardised numbers and an indicator for each level of the training rows."""
    columns = []
    for x in NUMERIC_INPUTS:
        filled = train[x].astype(float).fillna(train[x].astype(float).mean())
        own = rows[x].astype(float).fillna(filled.mean())
        columns.append((own - filled.mean()) / filled.std() if filled.std() else own * 0)
    for x in CATEGORICAL_INPUTS:
        for level in train[x].fillna("NULL").unique():
            columns.append((rows[x].fillna("NULL") == level).astype(float))
    return np.column_stack([np.ones(len(rows)), *columns])


def plain_fit(train):
    x, y = design(train, train), train["fraud_flag"].to_numpy(float)
    held, w = np.full(x.shape[1], 0.002), np.zeros(x.shape[1])
    held[0] = 0
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(y) + np.diag(held)
        w -= np.linalg.solve(curve, x.T @ (p - y) / len(y) + held * w)
    return w


def test_penalised_fit_equals_a_plain_one(spark, features, sales):
    model = fit_penalised(features)
    rows = table(sales)
    train = rows[rows.fraud_flag.notna()]
    expected = 1 / (1 + np.exp(-design(train, rows) @ plain_fit(train)))
    found = dict(features.select("transaction_id", model.probability()).collect())
    assert np.abs(np.array([found[x] for x in rows.transaction_id]) - expected).max() < 1e-7
    with pytest.raises(ValueError, match="single class"):
        fit_penalised(features.where("fraud_flag = 0"))


def test_thousands_of_stores(spark):
    draw = np.random.default_rng(4)
    stores = draw.integers(0, 6000, 30_000)
    rows = [
        (f"t{n}", None, 1, 0, 1.0, float(n % 7), "k", f"store {x}", "r", int(draw.random() < 0.2 + 0.3 * (x % 2)))
        for n, x in enumerate(stores)
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    for fit in (fit_fraud_classifier, fit_penalised):
        model = fit(frame)
        assert len(model.categorical["store_location"]) > 5000
        weights = np.clip(model.level_weights["store_location"], -9, 9)
        odd = np.array([int(x.split()[1]) % 2 for x in model.categorical["store_location"]])
        # The few sales of each store leave its weight uncertain, but not the mean of thousands.
        apart = weights[odd == 1].mean() - weights[odd == 0].mean()
        assert apart > 5 * weights.std() / len(weights) ** 0.5


def test_levels_with_one_label_get_certain_probabilities(spark):
    # Store s has no fraud.  Without its rows, reason q has nothing but fraud.
    cells = [("s", "q", 0, 5), ("t", "q", 1, 4), ("t", "r", 0, 6), ("t", "r", 1, 2), ("u", "r", 0, 3), ("u", "r", 1, 3)]
    rows = [("x", None, 1, 0, 1.0, 2.0, "k", store, reason, flag) for store, reason, flag, n in cells for _ in range(n)]
    frame = spark.createDataFrame(rows, SCHEMA)
    model = fit_fraud_classifier(frame)
    found = frame.select("store_location", "return_reason", model.probability().alias("p")).distinct().collect()
    expected = {("s", "q"): 0.0, ("t", "q"): 1.0, ("t", "r"): 0.25, ("u", "r"): 0.5}
    assert {x[:2] for x in found} == set(expected)
    assert all(abs(x.p - expected[x[:2]]) < 1e-5 for x in found)


def test_growing_fits_equal_single_ones(spark, features):
    cuts = [datetime(2024, 4, 1, tzinfo=timezone.utc), datetime(2024, 6, 1, tzinfo=timezone.utc), None]
    models = fit_growing(features, cuts)
    assert list(models) == cuts
    for cut, limit in zip(cuts, ("timestamp < '2024-04-01'", "timestamp < '2024-06-01'", "true")):
        single = fit_penalised(features.where(limit))
        p = features.select(models[cut].probability().alias("a"), single.probability().alias("b")).toPandas()
        assert np.abs(p.a - p.b).max() < 1e-7 and models[cut].training_rows == single.training_rows
