"""Report jobs on the real hybrid table checked against pandas computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from fraudlens.plans import jobs
from fraudlens.plans.context import RiskContext

from .conftest import data_dir

SRC = "sf0.001"


@pytest.fixture(scope="module")
def hybrid_pd(spark):
    ctx = RiskContext(spark, data_dir(SRC))
    h = ctx.hybrid().toPandas()
    h["fraud_prob"] = [
        next((e["prob"] for e in arr if e["label"] == 1), None) if arr is not None else None
        for arr in h["predicted_fraud_flag_probs"]
    ]
    h["fraud_prob"] = h["fraud_prob"].astype(float)
    return h


def _key(v):
    return "<null>" if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_store_category_risk(spark, hybrid_pd):
    got = {(_key(r[0]), _key(r[1])): r for r in jobs.store_category_risk(spark, data_dir(SRC)).collect()}
    h = hybrid_pd.copy()
    h["_s"], h["_c"] = h["store_location"].map(_key), h["product_category"].map(_key)
    for (s, c), g in h.groupby(["_s", "_c"], dropna=False):
        r = got[(s, c)]
        returns = int((g["return_reason"].notna() & (g["return_reason"] != "No Return")).sum())
        assert r["transactions"] == len(g) and r["returns"] == returns
        assert r["flagged_txns"] == int((g["hybrid_risk_label"] != "Normal").sum())
        if g["fraud_prob"].notna().any():
            assert abs(r["avg_fraud_prob"] - g["fraud_prob"].mean()) < 1e-9
    assert len(got) == h.groupby(["_s", "_c"]).ngroups


def test_bucket_summary_and_agreement(spark, hybrid_pd):
    h = hybrid_pd
    got = {(r[0], r[1]): r for r in jobs.risk_bucket_summary(spark, data_dir(SRC)).collect()}
    for (label, bucket), g in h.groupby(["hybrid_risk_label", "risk_bucket"]):
        r = got[(label, bucket)]
        assert r["row_count"] == len(g) and r["fraud_rows"] == int((g["fraud_flag"] == 1).sum())
        assert abs(r["share"] - len(g) / len(h)) < 1e-12
    agree = {(_key(r[0]), _key(r[1]), _key(r[2])): r[3] for r in jobs.model_agreement(spark, data_dir(SRC)).collect()}
    anomaly = h["anomaly_score"].map(lambda v: None if v is None or math.isnan(v) else bool(v > 3))
    keys = list(zip(h["predicted_fraud_flag"].map(lambda v: None if pd.isna(v) else int(v)), anomaly,
                    h["fraud_flag"].map(lambda v: None if pd.isna(v) else int(v))))
    want = pd.Series([tuple(_key(x) for x in k) for k in keys]).value_counts().to_dict()
    assert agree == want


def test_flagged_counts(spark, hybrid_pd):
    h = hybrid_pd[hybrid_pd["hybrid_risk_label"] != "Normal"]
    got = {(_key(r[0]), _key(r[1])): (r[2], r[3], r[4]) for r in jobs.flagged_product_store_counts(spark, data_dir(SRC)).collect()}
    h = h.assign(_p=h["product_id"].map(lambda v: None if pd.isna(v) else int(v)), _s=h["store_location"].map(_key))
    want = {}
    for (p, s), g in h.groupby(["_p", "_s"], dropna=False):
        want[(_key(None if pd.isna(p) else int(p)), s)] = (
            len(g), int((g["hybrid_risk_label"] == "Likely Fraud (Supervised)").sum()), int((g["fraud_flag"] == 1).sum()))
    assert got == want


def test_threshold_histogram_quadrants(spark, hybrid_pd):
    s = hybrid_pd["anomaly_score"].dropna().to_numpy()
    thr = s.mean() + 3 * s.std(ddof=1)
    hist = jobs.anomaly_score_histogram(spark, data_dir(SRC)).orderBy("bin").collect()
    assert all(abs(r["threshold"] - thr) < 1e-9 for r in hist)
    counts, _ = np.histogram(s, bins=50, range=(s.min(), s.max()))
    assert [r["row_count"] for r in hist] == counts.tolist()
    q = {r[0]: (r[1], r[2]) for r in jobs.quadrant_counts(spark, data_dir(SRC)).collect()}
    h = hybrid_pd
    hp, hs = h["fraud_prob"] > 0.5, h["anomaly_score"] > thr
    unknown = h["fraud_prob"].isna() | h["anomaly_score"].isna()
    want = {
        "high_prob_high_score": (hp & hs & ~unknown), "high_prob_low_score": (hp & ~hs & ~unknown),
        "low_prob_high_score": (~hp & hs & ~unknown), "low_prob_low_score": (~hp & ~hs & ~unknown), "unknown": unknown,
    }
    for name, mask in want.items():
        if mask.sum():
            assert q[name] == (int(mask.sum()), int((h.loc[mask, "fraud_flag"] == 1).sum()))
    sample = jobs.risk_quadrant_sample(spark, data_dir(SRC)).collect()
    assert len(sample) == min(len(h), 15000)


def test_quantiles_within_rank_error(spark, hybrid_pd):
    rows = jobs.approx_score_quantiles(spark, data_dir(SRC)).collect()
    for r in rows:
        vals = np.sort(hybrid_pd[r["score"]].dropna().to_numpy())
        n = len(vals)
        lo = np.searchsorted(vals, r["value"], side="left")
        hi = np.searchsorted(vals, r["value"], side="right")
        assert lo - 0.001 * n - 1 <= r["q"] * n <= hi + 0.001 * n + 1
