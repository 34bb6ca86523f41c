"""The classifier against a NumPy Newton fit; k-means laws; saved-model scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from fraudlens.models.classifier import FraudClassifier, fit_fraud_classifier, predict_fraud
from fraudlens.models.clusters import ClusterModel, assembled_vectors, fit_cluster_model, in_small_parts, without_centers
from fraudlens.operators.hybrid import score_anomaly_distances


def _design(rows, levels):
    x = []
    for r in rows:
        num = [r[0], r[1]]
        cat = [1.0 if r[2] == lvl else 0.0 for lvl in levels]
        x.append([1.0] + num + cat[1:])  # drop one level: same probabilities
    return np.array(x)


def _newton(x, y, iters=100):
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (y - p)
        h = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(h, g)
        w += step
        if np.abs(step).max() < 1e-12:
            break
    return 1 / (1 + np.exp(-x @ w))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(11)
    n = 3000
    a = rng.normal(size=n)
    b = rng.normal(size=n) * 3 + 10
    c = rng.choice(["x", "y", "z"], size=n)
    logit = -1.0 + 1.2 * a - 0.3 * (b - 10) + np.where(c == "y", 0.8, 0.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(f"t{i}", float(a[i]), float(b[i]), str(c[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "transaction_id string, a double, b double, c string, fraud_flag int")
    return df, rows


def test_classifier_matches_newton(spark, labelled):
    df, rows = labelled
    model = fit_fraud_classifier(df, numeric=["a", "b"], categorical=["c"])
    got = np.array([r["p"] for r in df.select(model.probability().alias("p")).collect()])
    ref = _newton(_design([(r[1], r[2], r[3]) for r in rows], ["x", "y", "z"]), np.array([r[4] for r in rows], float))
    assert np.max(np.abs(got - ref)) < 1e-5


def test_classifier_save_load_and_predict(spark, labelled, scratch):
    df, _ = labelled
    model = fit_fraud_classifier(df, numeric=["a", "b"], categorical=["c"])
    again = FraudClassifier.from_dict(model.to_dict())
    # Unseen level and NULL number still score.
    extra = spark.createDataFrame([("u", None, 10.0, "new", None)], df.schema)
    both = df.unionByName(extra)
    p1 = [r[0] for r in both.select(model.probability()).collect()]
    p2 = [r[0] for r in both.select(again.probability()).collect()]
    assert p1 == p2 and all(v is not None for v in p1)
    pred = predict_fraud(both, again).collect()
    for r in pred:
        probs = {e["label"]: e["prob"] for e in r["predicted_fraud_flag_probs"]}
        assert abs(probs[1] + probs[0] - 1) < 1e-12
        assert r["predicted_fraud_flag"] == int(probs[1] > 0.5)


def test_single_class_rejected(spark):
    df = spark.createDataFrame([("a", 1.0, 0), ("b", 2.0, 0)], "transaction_id string, x double, fraud_flag int")
    with pytest.raises(ValueError):
        fit_fraud_classifier(df, numeric=["x"], categorical=[])


def test_kmeans_laws(spark):
    rng = np.random.default_rng(2)
    centers = np.array([[0, 0], [8, 0], [0, 8], [8, 8], [20, 20]], float)
    pts = np.vstack([c + rng.normal(size=(200, 2)) for c in centers])
    stores = rng.choice(["A", "B"], size=len(pts))
    rows = [(float(x), float(y) if i % 97 else None, str(s)) for i, ((x, y), s) in enumerate(zip(pts, stores))]
    df = spark.createDataFrame(rows, "x double, y double, store_location string")
    model = fit_cluster_model(df, ["x", "y"], "store_location", k=5, seed=42)
    assert sum(model.sizes) == len(rows) and min(model.sizes) > 0
    vec = np.array([[r[i] for i in range(len(model.numeric) + len(model.levels))]
                    for r in df.select(*[c.alias(f"v{i}") for i, c in enumerate(model.vector())]).collect()])
    cent = np.array(model.centers)
    d = np.sqrt(((vec[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2))
    assign = d.argmin(axis=1)
    for j in range(model.k):
        members = vec[assign == j]
        assert len(members) == model.sizes[j]
        assert np.allclose(members.mean(axis=0), cent[j], atol=1e-9)
        assert abs(np.sqrt((d[assign == j, j] ** 2).mean()) - model.radii[j]) < 1e-9
    again = ClusterModel.from_dict(model.to_dict())
    dist = [r[0] for r in again.prepare(df).select(again.nearest_distances()).collect()]
    for i, arr in enumerate(dist):
        ds = [e["distance"] for e in arr]
        assert ds == sorted(ds)
        assert arr[0]["centroid_id"] == assign[i] + 1
        assert abs(arr[0]["distance"] - d[i].min()) < 1e-9


def test_scored_table_shape(spark):
    schema = (
        "transaction_id string, timestamp timestamp, product_id bigint, product_name string, product_category string,"
        " store_location string, transaction_amount double, return_reason string, fraud_flag int, txn_30d bigint,"
        " returns_30d bigint, avg_price_30d double, anomaly_type string"
    )
    rows = [(f"t{i}", None, i % 3, "n", "c", "S" if i % 2 else None, float(i), "No Return" if i % 3 else None, 0, i, i % 2, 1.0 * i, None)
            for i in range(30)]
    df = spark.createDataFrame(rows, schema)
    from fraudlens.models.clusters import fit_transaction_clusters

    model = fit_transaction_clusters(df, k=3)
    out = score_anomaly_distances(df, model)
    assert out.columns[-4:] == ["is_return", "centroid_id", "nearest_centroids_distance", "anomaly_score"]
    assert out.filter("anomaly_score is null").count() == 0


def test_detect_anomalies_brute_force(spark):
    from fraudlens.operators.anomalies import detect_anomalies

    rng = np.random.default_rng(4)
    pts = np.vstack([rng.normal(size=(300, 2)), rng.normal(size=(300, 2)) + 6, rng.normal(size=(8, 2)) * 8])
    rows = [(f"r{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)]
    df = spark.createDataFrame(rows, "transaction_id string, x double, y double")
    model = fit_cluster_model(df, ["x", "y"], None, k=3, seed=42)
    for exact in (True, False):
        got = {r["transaction_id"]: r["normalized_distance"] for r in detect_anomalies(df, model, 0.05, exact=exact).collect()}
        z = np.column_stack([(pts[:, i] - model.means[c]) / model.sds[c] for i, c in enumerate(["x", "y"])])
        cent = np.array(model.centers)
        d = np.sqrt(((z[:, None, :] - cent[None, :, :]) ** 2).sum(axis=2))
        nd = (d / np.array(model.radii)[None, :]).min(axis=1)
        cut = np.quantile(nd, 0.95)
        want = {f"r{i}" for i in range(len(pts)) if nd[i] > cut}
        if exact:
            assert set(got) == want
            assert all(abs(got[k] - nd[int(k[1:])]) < 1e-9 for k in got)
        else:
            assert abs(len(got) - len(want)) <= 0.001 * len(pts) + 1


def test_rows_of_a_fit_are_dealt_into_small_parts(spark, monkeypatch):
    monkeypatch.setattr("fraudlens.models.clusters.TASK_ROWS", 100)
    parts = in_small_parts(spark.range(950).coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    assert len(parts) == 10 and max(row["count"] for row in parts) <= 110


def test_classifier_fit_gets_small_parts(spark, labelled, monkeypatch):
    parts, fit = [], LogisticRegression.fit

    def noted(self, rows):
        parts.append(rows.rdd.getNumPartitions())
        return fit(self, rows)

    monkeypatch.setattr("fraudlens.models.clusters.TASK_ROWS", 150)
    monkeypatch.setattr(LogisticRegression, "fit", noted)
    fit_fraud_classifier(labelled[0], numeric=["a", "b"], categorical=["c"])
    assert parts == [20]


def test_classifier_fit_reads_its_rows_once(spark, labelled, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(x):
        read.add(1)
        return x

    monkeypatch.setattr("fraudlens.models.clusters.TASK_ROWS", 150)
    rows = labelled[0].withColumn("a", F.udf(counted, "double")("a"))
    fit_fraud_classifier(rows, numeric=["a", "b"], categorical=["c"])
    # Once for the statistics, once for all passes of the fit.
    assert read.value == 2 * labelled[0].count()


def test_assembled_vectors_are_those_of_the_model(spark):
    stores = [None, *(f"S{i:03}" for i in range(300))]
    rows = [(float(i % 7), stores[i % len(stores)]) for i in range(700)]
    df = spark.createDataFrame(rows, "x double, store string").coalesce(1)
    model = without_centers(df, ["x"], "store")
    vectors = assembled_vectors(df, model)
    want = df.select(F.array(*model.vector())).collect()
    assert [row[0].toArray().tolist() for row in vectors.collect()] == [row[0] for row in want]
    # A row costs the same for any number of stores.
    assert len(vectors._jdf.queryExecution().optimizedPlan().toString()) < 30_000
