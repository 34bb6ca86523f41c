"""Jobs: one function per result, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding the source tables as Parquet
(``retail_transactions``, ``transaction_csv_lines``, ``returns_data``).  Each
job reads what it needs from there, keeps stored tables and saved models in
the namespace of that folder (see :class:`~fraudlens.plans.context.RiskContext`)
and returns a DataFrame; nothing is collected except model parameters and
single-row statistics.

Jobs that score with a model use the model saved in the namespace when there
is one, and fit and save it otherwise; the ``train_*`` jobs always refit.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.columns import is_return
from fraudlens.models import clusters as cl
from fraudlens.models import cluster_counts, review
from fraudlens.models.classifier import fraud_probabilities, predict_fraud
from fraudlens.models.evaluation import classifier_metrics, metrics_frame
from fraudlens.operators import anomalies, arrivals, cleaning, defects, distributions, hybrid, reports, trends
from fraudlens.operators.ranking import roc_auc_binned
from fraudlens.plans import pipeline
from fraudlens.plans.context import RiskContext
from fraudlens.sources import csv_lines
from fraudlens.sources.files import read_csv, write_csv
from fraudlens.schema import RETURNS_DATA_SCHEMA

QUANTILE_LEVELS = [0.5, 0.9, 0.95, 0.99, 0.977, 0.999]


def _ctx(spark: SparkSession, source_dir: str) -> RiskContext:
    return RiskContext(spark, source_dir)


# -- loading and raw lines ------------------------------------------------
def load_transactions_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the CSV export lines into ``transactions`` if absent; return the table."""
    ctx = _ctx(spark, source_dir)
    pipeline.load_transactions(ctx.store, ctx.source("transaction_csv_lines"))
    return ctx.store.read("transactions")


def coerce_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timestamp text of each accepted CSV line and its parsed value."""
    return csv_lines.coerce_timestamps(_ctx(spark, source_dir).source("transaction_csv_lines"))


def csv_reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file: lines loaded, skipped, rejected, and values set to NULL."""
    return csv_lines.csv_reject_report(_ctx(spark, source_dir).source("transaction_csv_lines"))


def infer_csv_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per CSV column: values that fit each type, and the type that fits all."""
    return csv_lines.infer_csv_schema(_ctx(spark, source_dir).source("transaction_csv_lines"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival date: how many rows were late, and by how much."""
    return arrivals.late_arrival_report(_ctx(spark, source_dir).source("transaction_arrivals"))


# -- features and data quality ---------------------------------------------
def build_feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 30-day features of every sale, stored as ``features``."""
    return _ctx(spark, source_dir).build_features()


def return_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale's return indicator as the anomaly model uses it."""
    tx = _ctx(spark, source_dir).feed()
    return tx.select("transaction_id", "return_reason", is_return("return_reason").alias("is_return"))


def deduplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed without exact repeated deliveries."""
    return reports.deduplicate_transactions(_ctx(spark, source_dir).feed())


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed with one spelling per name and no repeats, stored as ``transactions_clean``."""
    ctx = _ctx(spark, source_dir)
    ctx.store.replace("spellings", cleaning.preferred_spellings(ctx.feed()))
    cleaned = cleaning.clean_transactions(ctx.feed(), ctx.store.read("spellings"))
    ctx.store.replace("transactions_clean", cleaned)
    return ctx.store.read("transactions_clean")


def store_excess_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store: returns and confirmed fraud beside what the products it sells explain."""
    return reports.store_excess_risk(clean_transactions(spark, source_dir))


def monthly_return_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rate and damaged share per product category and month."""
    return trends.monthly_return_trend(_ctx(spark, source_dir).feed())


def transaction_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids delivered again with changed values, every version side by side."""
    return reports.transaction_corrections(_ctx(spark, source_dir).feed())


def transaction_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, distinct values and repeats per column of the feed."""
    return reports.transaction_quality_report(_ctx(spark, source_dir).feed())


def suspicious_return_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confirmed return-fraud cases per product and store, largest first."""
    return reports.suspicious_return_clusters(_ctx(spark, source_dir).feed())


# -- defects -------------------------------------------------------------------
def defect_timeseries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily damaged returns, mean price and volume per product."""
    return defects.defect_timeseries(_ctx(spark, source_dir).feed())


def top_defect_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product with the largest single-day damaged-return count."""
    series = defects.defect_timeseries(_ctx(spark, source_dir).feed(), sort=False)
    return defects.top_defect_product(series)


def top_defect_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily series of the top defect product."""
    series = defects.defect_timeseries(_ctx(spark, source_dir).feed(), sort=False)
    return defects.top_defect_series(series)


def product_defect_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product-days above the product's mean + 3 sd of daily damaged returns."""
    series = defects.defect_timeseries(_ctx(spark, source_dir).feed(), sort=False)
    return defects.product_defect_spikes(series)


def mass_defect_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which a product's damaged returns spike, with their prices."""
    return defects.mass_defect_events(_ctx(spark, source_dir).feed())


def defect_price_suppression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily vs trailing 30-day price of the top defect product."""
    tx = _ctx(spark, source_dir).feed()
    return defects.defect_price_suppression(tx, defects.defect_timeseries(tx, sort=False))


# -- models --------------------------------------------------------------------
def train_fraud_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and save the fraud classifier; fitted probability per feature row."""
    ctx = _ctx(spark, source_dir)
    return fraud_probabilities(ctx.features(), ctx.classifier(refit=True))


def evaluate_fraud_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precision, recall, accuracy, F1, log loss and exact AUC of the saved classifier."""
    ctx = _ctx(spark, source_dir)
    return metrics_frame(spark, classifier_metrics(ctx.features(), ctx.classifier()))


def fraud_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted flag and label probabilities from the saved classifier."""
    ctx = _ctx(spark, source_dir)
    return predict_fraud(ctx.features(), ctx.classifier()).select(
        "transaction_id", "fraud_flag", "predicted_fraud_flag", "predicted_fraud_flag_probs"
    )


def store_fraud_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly confirmed-fraud rate and mean fraud probability per store."""
    ctx = _ctx(spark, source_dir)
    return trends.store_fraud_trend(ctx.features(), ctx.classifier().probability())


def alert_threshold_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alerts, precision and recall at each fraud-probability threshold in percent."""
    ctx = _ctx(spark, source_dir)
    return trends.alert_threshold_table(ctx.features(), ctx.classifier().probability())


def approx_fraud_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier AUC from score bins, within 0.001 of the exact value."""
    ctx = _ctx(spark, source_dir)
    scored = ctx.features().select("fraud_flag", ctx.classifier().probability().alias("p"))
    auc, pos, neg, _ = roc_auc_binned(scored, "p", "fraud_flag", max_error=0.001)
    return spark.createDataFrame([(auc, pos, neg)], "roc_auc double, positives bigint, negatives bigint")


def backtest_fraud_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: how well a classifier fitted on all earlier months would have done."""
    return review.backtest(_ctx(spark, source_dir).features())


def explain_fraud_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale: its fraud probability and by how much each input raises or lowers it."""
    ctx = _ctx(spark, source_dir)
    return review.explain_scores(ctx.features(), ctx.penalised_classifier())


def input_drift_report(spark: SparkSession, source_dir: str, since: date = date(2025, 1, 1)) -> DataFrame:
    """Per month from ``since`` on and classifier input: its distance from the rows before."""
    return review.input_drift(_ctx(spark, source_dir).features(), since)


def score_new_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load new exports, score them with models of the feed alone, and write the alerts as CSV.

    The scores are stored as ``export_scores``, the alerts lie in the namespace's
    folder ``exports/alerts_csv``, and rejected lines in ``transactions_rejected``.
    """
    ctx = _ctx(spark, source_dir)
    pipeline.load_transactions(ctx.store, ctx.source("transaction_csv_lines"))
    new = ctx.store.read("transactions")
    scored = hybrid.score_new(ctx.feed(), new, ctx.penalised_classifier(), ctx.clusters())
    ctx.store.replace("export_scores", scored)
    scored = ctx.store.read("export_scores")
    write_csv(hybrid.alerts(scored), f"{ctx.store.location}/exports/alerts_csv", replace=True)
    return scored


def train_anomaly_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit and save the k-means anomaly model; one row per centroid."""
    ctx = _ctx(spark, source_dir)
    return cl.cluster_summary(ctx.clusters(refit=True), spark)


def compare_cluster_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cluster count from 2 to 10: centres, sizes and how well they fit."""
    return cluster_counts.compare_cluster_counts(_ctx(spark, source_dir).features())


def score_anomaly_distances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances to every centre and the anomaly score, stored as ``kmeans_scored``."""
    return _ctx(spark, source_dir).build_scored()


def assign_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest centre and all distances per feature row."""
    ctx = _ctx(spark, source_dir)
    return hybrid.assign_clusters(ctx.features(), ctx.clusters()).select(
        "transaction_id", "is_return", "centroid_id", "nearest_centroids_distance"
    )


def detect_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2.3% of rows farthest from their clusters (exact quantile cut-off)."""
    ctx = _ctx(spark, source_dir)
    return anomalies.detect_anomalies(ctx.features(), ctx.clusters(), 0.023, exact=True)


def detect_anomalies_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """As :func:`detect_anomalies` with an approximate quantile cut-off."""
    ctx = _ctx(spark, source_dir)
    return anomalies.detect_anomalies(ctx.features(), ctx.clusters(), 0.023, exact=False)


def sigma_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean + 3 sample sd of the anomaly score."""
    return distributions.sigma_threshold(_ctx(spark, source_dir).scored())


def sigma_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scored rows strictly above the mean + 3 sigma threshold, with all their columns."""
    return distributions.above_sigma(_ctx(spark, source_dir).scored(), "anomaly_score")


# -- hybrid table and its views ------------------------------------------------
def build_hybrid_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features with both scores, risk label and bucket, stored as ``hybrid_detection``."""
    return _ctx(spark, source_dir).build_hybrid()


def scan_hybrid_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row and column of the stored hybrid table (built if absent)."""
    return _ctx(spark, source_dir).hybrid()


def risk_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk label and bucket from each row's predicted flag and anomaly score."""
    h = _ctx(spark, source_dir).hybrid().select("transaction_id", "predicted_fraud_flag", "anomaly_score")
    return hybrid.with_risk_labels(h)


def hybrid_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thirteen-column analyst view of the hybrid table, fraud probability by label."""
    return _ctx(spark, source_dir).report()


def suspicious_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hybrid rows flagged by the classifier or scoring above 4."""
    return hybrid.suspicious_transactions(_ctx(spark, source_dir).hybrid())


def anomaly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomaly columns of the hybrid table with ``is_anomaly`` (score above 3)."""
    return hybrid.anomaly_flags(_ctx(spark, source_dir).hybrid())


def store_category_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and category: volume, returns, mean scores and flagged rows."""
    return reports.store_category_risk(_ctx(spark, source_dir).hybrid())


def risk_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-by-category matrix of the mean fraud probability, in long form."""
    return reports.risk_heatmap(reports.store_category_risk(_ctx(spark, source_dir).hybrid()))


def risk_bucket_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and confirmed fraud per risk label and bucket, with their share."""
    return hybrid.risk_bucket_summary(_ctx(spark, source_dir).hybrid())


def model_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tab of predicted flag, anomaly flag and true label."""
    return hybrid.model_agreement(_ctx(spark, source_dir).hybrid())


def flagged_product_store_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagged rows per product and store, largest first."""
    return hybrid.flagged_product_store_counts(_ctx(spark, source_dir).hybrid())


def fraud_prob_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty-bin density histogram of the fraud probability per true class."""
    return distributions.fraud_prob_histogram(_ctx(spark, source_dir).report())


def anomaly_score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fifty-bin histogram of the anomaly score with the mean + 3 sigma threshold."""
    return distributions.anomaly_score_histogram(_ctx(spark, source_dir).report())


def score_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density curves of both scores, evaluated at every value."""
    return distributions.score_density(_ctx(spark, source_dir).report())


def score_density_binned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kernel density curves of both scores from pre-binned counts."""
    return distributions.score_density_binned(_ctx(spark, source_dir).report())


def risk_quadrant_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded sample of up to 15,000 rows with their whole-table risk quadrant."""
    return distributions.risk_quadrant_sample(_ctx(spark, source_dir).report())


def quadrant_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and confirmed fraud per risk quadrant over the whole table."""
    return distributions.quadrant_counts(_ctx(spark, source_dir).report())


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles (rank error below 0.001 n) of both scores, in one pass."""
    report = _ctx(spark, source_dir).report()
    scores = ["anomaly_score", "fraud_prob"]
    levels = F.array(*[F.lit(q) for q in QUANTILE_LEVELS])
    empty = F.array_repeat(F.lit(None).cast("double"), len(QUANTILE_LEVELS))
    row = report.agg(*[F.percentile_approx(c, levels, 10_000).alias(c) for c in scores])
    per_score = row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("score"), F.coalesce(F.col(c), empty).alias("v")) for c in scores])
        ).alias("s")
    )
    return per_score.select(
        "s.score", F.explode(F.arrays_zip(levels.alias("q"), F.col("s.v").alias("value"))).alias("z")
    ).select("score", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"))


# -- return statistics ---------------------------------------------------------
def export_returns_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the return statistics as CSV (header, no index) and read them back."""
    ctx = _ctx(spark, source_dir)
    path = f"{ctx.store.location}/exports/returns_data_csv"
    write_csv(ctx.source("returns_data"), path, replace=True)
    return read_csv(spark, path, RETURNS_DATA_SCHEMA)


def inject_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The return statistics with 50 planted outliers, in seeded random order."""
    return anomalies.inject_anomalies(_ctx(spark, source_dir).source("returns_data"))


def return_rate_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return-statistics rows above the mean + 3 sd return rate."""
    return anomalies.return_rate_outliers(_ctx(spark, source_dir).source("returns_data"))


def planted_anomaly_recall(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many planted outliers the contamination detector flags."""
    return anomalies.planted_anomaly_recall(_ctx(spark, source_dir).source("returns_data"))


# -- whole runs ----------------------------------------------------------------
def run_risk_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole run; returns the stored store/category risk report."""
    return pipeline.run_risk_analytics(spark, source_dir).store_category_risk


def restart_risk_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run again after a stop: keep the loaded table, rebuild the rest; table row counts."""
    result = pipeline.run_risk_analytics(spark, source_dir)
    return pipeline.table_counts(spark, result.store, list(result.tables))
