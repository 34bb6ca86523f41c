"""A run stopped part-way and started again ends with the tables of one clean run."""

from __future__ import annotations

import uuid

import pytest

from fraudlens.plans.pipeline import run_risk_analytics

from .conftest import data_dir


class Stop(Exception):
    pass


def _stop_after(step):
    def check(name):
        if name == step:
            raise Stop(name)

    return check


def test_restart_matches_clean_run(spark):
    src = data_dir("sf0.001")
    clean = run_risk_analytics(spark, src, namespace=f"clean_{uuid.uuid4().hex[:6]}")
    ns = f"restart_{uuid.uuid4().hex[:6]}"
    for step in ["build_features", "score_anomaly_distances"]:
        with pytest.raises(Stop):
            run_risk_analytics(spark, src, namespace=ns, after_step=_stop_after(step))
    again = run_risk_analytics(spark, src, namespace=ns)
    assert not again.load["loaded"]
    assert again.tables == clean.tables
    feed = spark.read.parquet(f"{src}/retail_transactions.parquet").count()
    assert clean.tables["features"] == clean.tables["transactions"] + feed
    assert again.store_category_risk.count() == clean.store_category_risk.count()
