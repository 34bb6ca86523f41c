"""Shared state of the jobs that read one source folder.

A :class:`RiskContext` reads the source tables of a folder and keeps its
stored tables and saved models in a namespace of the table store.  Stored
results are reused only when they were built from the same inputs: the
features table records a digest of the source files, each fitted model
records the features it was trained on, and the hybrid table records the
features and both models.  Anything stale is rebuilt and replaced.  Reading
a stored table back also cuts the lineage, so a lost executor recomputes from
the stored files, not from the source.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fraudlens.models.classifier import FraudClassifier, fit_fraud_classifier
from fraudlens.models.clusters import ClusterModel, fit_transaction_clusters
from fraudlens.models.penalised import fit_penalised
from fraudlens.operators.features import build_features
from fraudlens.operators.hybrid import hybrid_from_models, hybrid_report, score_anomaly_distances
from fraudlens.session import ensure_checkpoint_dir, use_utc
from fraudlens.sources.store import TableStore, namespace_for_source

CLASSIFIER_MODEL = "model_fraud_classifier"
PENALISED_MODEL = "model_penalised_classifier"
CLUSTER_MODEL = "model_anomaly_clusters"

# Bumped whenever the code that builds a stored result changes its meaning.
FORMAT = 4


class RiskContext:
    """Tables and models of one source folder, built from its feed table.

    With ``with_loaded``, the stored ``transactions`` that were loaded from export
    files count as part of the feed.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, namespace: str | None = None, with_loaded: bool = False
    ):
        use_utc(spark)
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.store = TableStore(spark, namespace or namespace_for_source(self.source_dir))
        self.with_loaded = with_loaded
        self._memo: dict = {}

    # -- sources ---------------------------------------------------------
    def source_path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def source(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.source_path(name))

    def feed(self) -> DataFrame:
        feed = self.source("retail_transactions")
        if self.with_loaded:
            feed = feed.unionByName(self.store.read("transactions"), allowMissingColumns=True)
        return feed

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    # -- features ----------------------------------------------------------
    def features_key(self) -> dict:
        def key():
            found = {"format": FORMAT, "source": self.store.fingerprint(self.source_path("retail_transactions"))}
            return found | ({"loaded": self.store.current_path("transactions")} if self.with_loaded else {})

        return self._once("features_key", key)

    def build_features(self) -> DataFrame:
        """Rebuild and store ``features``, replacing any earlier version."""
        self.store.replace("features", build_features(self.feed()))
        self.store.mark("features", self.features_key())
        self._memo["features"] = self.store.read("features")
        return self._memo["features"]

    def features(self) -> DataFrame:
        """The stored features table, rebuilt first if it is missing or stale."""
        def get():
            if self.store.built_from("features", self.features_key()):
                return self.store.read("features")
            return self.build_features()

        return self._once("features", get)

    # -- models ------------------------------------------------------------
    def _model(self, name: str, cls, fit, refit: bool):
        key = {**self.features_key(), "model_format": FORMAT}
        if not refit and self.store.exists(name):
            saved = self.store.load_json(name)
            if saved.get("trained_on") == key:
                return cls.from_dict(saved["model"]), saved["fit_id"]
        model = fit(self.features())
        fit_id = uuid.uuid4().hex
        self.store.save_json(name, {"trained_on": key, "fit_id": fit_id, "model": model.to_dict()})
        return model, fit_id

    def classifier(self, refit: bool = False) -> FraudClassifier:
        return self._once("classifier", lambda: self._model(CLASSIFIER_MODEL, FraudClassifier, fit_fraud_classifier, refit))[0]

    def penalised_classifier(self) -> FraudClassifier:
        """The classifier whose fit holds weights back, so that it always has one optimum."""
        return self._once("penalised", lambda: self._model(PENALISED_MODEL, FraudClassifier, fit_penalised, False))[0]

    def clusters(self, refit: bool = False) -> ClusterModel:
        return self._once("clusters", lambda: self._model(CLUSTER_MODEL, ClusterModel, fit_transaction_clusters, refit))[0]

    def _fit_id(self, name: str) -> str:
        return self.store.load_json(name)["fit_id"]

    # -- k-means scores ------------------------------------------------------
    def scored_key(self) -> dict:
        self.clusters()
        return {"features": self.features_key(), "clusters": self._fit_id(CLUSTER_MODEL)}

    def build_scored(self) -> DataFrame:
        """Rebuild and store ``kmeans_scored``, replacing any earlier version."""
        key = self.scored_key()
        self.store.replace("kmeans_scored", score_anomaly_distances(self.features(), self.clusters()))
        self.store.mark("kmeans_scored", key)
        self._memo["scored"] = self.store.read("kmeans_scored")
        return self._memo["scored"]

    def scored(self) -> DataFrame:
        """The stored ``kmeans_scored`` table, rebuilt first if missing or stale."""
        def get():
            if self.store.built_from("kmeans_scored", self.scored_key()):
                return self.store.read("kmeans_scored")
            return self.build_scored()

        return self._once("scored", get)

    # -- hybrid ------------------------------------------------------------
    def hybrid_key(self) -> dict:
        self.classifier()
        self.clusters()
        return {
            "features": self.features_key(),
            "classifier": self._fit_id(CLASSIFIER_MODEL),
            "clusters": self._fit_id(CLUSTER_MODEL),
        }

    def build_hybrid(self) -> DataFrame:
        """Rebuild and store ``hybrid_detection``, replacing any earlier version."""
        key = self.hybrid_key()
        self.store.replace("hybrid_detection", hybrid_from_models(self.features(), self.classifier(), self.clusters()))
        self.store.mark("hybrid_detection", key)
        self._memo["hybrid"] = self.store.read("hybrid_detection")
        return self._memo["hybrid"]

    def hybrid(self) -> DataFrame:
        """The stored hybrid table, rebuilt first if it is missing or stale."""
        def get():
            if self.store.built_from("hybrid_detection", self.hybrid_key()):
                return self.store.read("hybrid_detection")
            return self.build_hybrid()

        return self._once("hybrid", get)

    def report(self) -> DataFrame:
        return hybrid_report(self.hybrid())
