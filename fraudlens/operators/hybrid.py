"""The hybrid risk table and the views analysts read from it.

The hybrid table left-joins the features to the classifier's predictions and
to the k-means scores on ``transaction_id``.  Nothing makes the id unique, so
an id present ``n`` times yields ``n**3`` rows, and a NULL id matches nothing
(NULL prediction and score, label 'Normal', bucket 'LOW').

When predictions and scores are computed from the features themselves (the
usual case), :func:`hybrid_from_models` scores every row in place and joins
only the rows of repeated ids, found by an ids-only aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.columns import (
    fraud_prob_from_probs,
    hybrid_risk_label,
    is_return,
    probs_array,
    risk_bucket,
)
from fraudlens.models.classifier import FraudClassifier
from fraudlens.models.clusters import ClusterModel
from fraudlens.operators.features import add_trailing_features
from fraudlens.schema import FEATURE_TABLE_COLUMNS, LIKELY_FRAUD, NORMAL, TRANSACTION_COLUMNS
from fraudlens.session import storage_root

HYBRID_COLUMNS = FEATURE_TABLE_COLUMNS + [
    "predicted_fraud_flag",
    "predicted_fraud_flag_probs",
    "anomaly_score",
    "hybrid_risk_label",
    "risk_bucket",
]

#: Groups of 64 marks for repeated ids. They take about 80 MB if all are used.
MARK_WORDS = 1 << 21

NEW_SCORE_COLUMNS = ["transaction_id", "timestamp", "product_id", "store_location"]
NEW_SCORE_COLUMNS += ["txn_30d", "returns_30d", "avg_price_30d"]
NEW_SCORE_COLUMNS += ["fraud_prob", "anomaly_score", "hybrid_risk_label", "risk_bucket"]


def score_anomaly_distances(features: DataFrame, model: ClusterModel) -> DataFrame:
    """The kmeans_scored table: features (without ``anomaly_type``) plus distances.

    ``nearest_centroids_distance`` lists every centre ascending by distance
    (ties by id); ``centroid_id`` and ``anomaly_score`` are its first entry.
    """
    base = [c for c in FEATURE_TABLE_COLUMNS if c != "anomaly_type"]
    scored = model.prepare(features.select(*base, is_return("return_reason").alias("is_return"))).withColumn(
        "nearest_centroids_distance", model.nearest_distances()
    )
    first = F.get(F.col("nearest_centroids_distance"), 0)
    return scored.select(
        *base,
        "is_return",
        first["centroid_id"].alias("centroid_id"),
        "nearest_centroids_distance",
        first["distance"].alias("anomaly_score"),
    )


def assign_clusters(features: DataFrame, model: ClusterModel) -> DataFrame:
    """Nearest centre and all centre distances per row, input columns once."""
    keep = [c for c in features.columns if c not in ("is_return", "centroid_id", "nearest_centroids_distance")]
    out = model.prepare(features.select(*keep, is_return("return_reason").alias("is_return"))).withColumn(
        "nearest_centroids_distance", model.nearest_distances()
    )
    return out.select(
        *keep,
        "is_return",
        F.get(F.col("nearest_centroids_distance"), 0)["centroid_id"].alias("centroid_id"),
        "nearest_centroids_distance",
    )


def with_risk_labels(df: DataFrame, anomaly_cutoff: float = 3.0, high_cutoff: float = 4.0) -> DataFrame:
    """Add ``hybrid_risk_label`` and ``risk_bucket`` from the flag and the score."""
    return df.withColumn(
        "hybrid_risk_label", hybrid_risk_label("predicted_fraud_flag", "anomaly_score", anomaly_cutoff)
    ).withColumn("risk_bucket", risk_bucket("predicted_fraud_flag", "anomaly_score", high_cutoff))


def score_new(
    history: DataFrame, new: DataFrame, classifier: FraudClassifier, clusters: ClusterModel
) -> DataFrame:
    """Features, both scores and the risk rules for the rows of ``new`` alone.

    Their trailing features also count the rows of ``history``.
    """
    marked = history.select(*TRANSACTION_COLUMNS, F.lit(False).alias("_new")).unionAll(
        new.select(*TRANSACTION_COLUMNS, F.lit(True))
    )
    features = add_trailing_features(marked).where("_new")
    scored = clusters.prepare(features.withColumn("fraud_prob", classifier.probability())).select(
        "*",
        classifier.predicted_flag(F.col("fraud_prob")).alias("predicted_fraud_flag"),
        clusters.nearest_distance().alias("anomaly_score"),
    )
    return with_risk_labels(scored).select(*NEW_SCORE_COLUMNS)


def alerts(scored: DataFrame, high_cutoff: float = 4.0) -> DataFrame:
    """Rows of :func:`score_new` for the review team: likely fraud, or a score above the cut-off."""
    return scored.where((F.col("hybrid_risk_label") == LIKELY_FRAUD) | (F.col("anomaly_score") > high_cutoff))


def hybrid_detection(
    features: DataFrame,
    predictions: DataFrame,
    scored: DataFrame,
    anomaly_cutoff: float = 3.0,
    high_cutoff: float = 4.0,
) -> DataFrame:
    """Join features to predictions and to k-means scores (both left, on id)."""
    lr = predictions.select(
        F.col("transaction_id").alias("_lr_id"), "predicted_fraud_flag", "predicted_fraud_flag_probs"
    )
    km = scored.select(F.col("transaction_id").alias("_km_id"), "anomaly_score")
    f = features.select(*FEATURE_TABLE_COLUMNS)
    joined = f.join(lr, f["transaction_id"] == lr["_lr_id"], "left").join(
        km, f["transaction_id"] == km["_km_id"], "left"
    )
    return with_risk_labels(joined.drop("_lr_id", "_km_id"), anomaly_cutoff, high_cutoff).select(*HYBRID_COLUMNS)


def hybrid_from_models(
    features: DataFrame,
    classifier: FraudClassifier,
    clusters: ClusterModel,
    anomaly_cutoff: float = 3.0,
    high_cutoff: float = 4.0,
) -> DataFrame:
    """The hybrid table with both sides scored from ``features``.

    Same rows as :func:`hybrid_detection` over predictions and scores of the
    same features.  Both scores are computed in place (a projection).  The
    ids present more than once come from an ids-only aggregation, whose marks
    (see :func:`_id_marks`) are written to the shared storage folder.  Rows
    without a mark have a unique (or NULL) id and pass straight through,
    however many ids repeat; only the marked rows go through the self-joins,
    which give a unique id that shares a mark its one row too.
    """
    p = classifier.probability()
    scored = clusters.prepare(features.select(*FEATURE_TABLE_COLUMNS)).select(
        *FEATURE_TABLE_COLUMNS,
        classifier.predicted_flag(p).alias("predicted_fraud_flag"),
        probs_array(p).alias("predicted_fraud_flag_probs"),
        clusters.nearest_distance().alias("anomaly_score"),
    )
    spark = features.sparkSession
    path = f"{storage_root(spark)}/repeated_ids/{uuid.uuid4().hex}"
    repeated_ids = features.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    _id_marks(repeated_ids.where("transaction_id IS NOT NULL")).write.parquet(path)
    word, bit = _mark_place()
    marks = F.broadcast(spark.read.parquet(path))
    marked = F.col("transaction_id").isNotNull() & F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    placed = scored.join(marks, word == F.col("_word"), "left")
    tid = F.col("transaction_id")
    single = placed.where(~marked).select(
        *FEATURE_TABLE_COLUMNS,
        F.when(tid.isNotNull(), F.col("predicted_fraud_flag")).alias("predicted_fraud_flag"),
        F.when(tid.isNotNull(), F.col("predicted_fraud_flag_probs")).alias("predicted_fraud_flag_probs"),
        F.when(tid.isNotNull(), F.col("anomaly_score")).alias("anomaly_score"),
    )
    multi = placed.where(marked)
    lr = multi.select(F.col("transaction_id").alias("_lr_id"), "predicted_fraud_flag", "predicted_fraud_flag_probs")
    km = multi.select(F.col("transaction_id").alias("_km_id"), "anomaly_score")
    base = multi.select(*FEATURE_TABLE_COLUMNS)
    repeated = (
        base.join(lr, base["transaction_id"] == lr["_lr_id"])
        .join(km, base["transaction_id"] == km["_km_id"])
        .select(*FEATURE_TABLE_COLUMNS, "predicted_fraud_flag", "predicted_fraud_flag_probs", "anomaly_score")
    )
    return with_risk_labels(single.unionByName(repeated), anomaly_cutoff, high_cutoff).select(*HYBRID_COLUMNS)


def _mark_place() -> tuple[Column, Column]:
    """The word and the bit in it that stand for a row's ``transaction_id``."""
    h = F.xxhash64("transaction_id")
    return F.pmod(F.shiftright(h, 6), F.lit(MARK_WORDS)), F.pmod(h, F.lit(64)).cast("int")


def _id_marks(ids: DataFrame) -> DataFrame:
    """One bit for each id, as rows of 64 bits: at most ``MARK_WORDS`` rows for any number of ids.

    Ids can share a bit, so a mark only says that an id may be among them.
    """
    word, bit = _mark_place()
    return (
        ids.select(word.alias("_word"), bit.alias("_bit"))
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )


def score_in_place(
    features: DataFrame,
    classifier: FraudClassifier,
    clusters: ClusterModel,
    anomaly_cutoff: float = 3.0,
    high_cutoff: float = 4.0,
) -> DataFrame:
    """Both scores and the labels as columns of each row, no join.

    One output row per input row; equal to :func:`hybrid_detection` when ids
    are unique and non-NULL.  Used where each arriving row must be scored on
    its own (streaming).
    """
    p = classifier.probability()
    out = clusters.prepare(features.withColumn("fraud_prob", p)).withColumn(
        "predicted_fraud_flag", classifier.predicted_flag(F.col("fraud_prob"))
    ).withColumn("anomaly_score", clusters.nearest_distance())
    return with_risk_labels(out.drop(*clusters.prepared_columns()), anomaly_cutoff, high_cutoff)


def hybrid_report(hybrid: DataFrame) -> DataFrame:
    """Thirteen-column analyst view with ``fraud_prob`` looked up by label."""
    return hybrid.select(
        *TRANSACTION_COLUMNS,
        "predicted_fraud_flag",
        fraud_prob_from_probs("predicted_fraud_flag_probs").alias("fraud_prob"),
        "anomaly_score",
        "hybrid_risk_label",
    )


def suspicious_transactions(hybrid: DataFrame, high_cutoff: float = 4.0) -> DataFrame:
    """Rows the classifier flags or whose score exceeds the cut-off (NULLs fail)."""
    return hybrid.filter((F.col("predicted_fraud_flag") == 1) | (F.col("anomaly_score") > high_cutoff))


def anomaly_flags(hybrid: DataFrame, anomaly_cutoff: float = 3.0) -> DataFrame:
    """Anomaly-focused columns and ``is_anomaly = score > cut-off`` (NULL stays NULL)."""
    return hybrid.select(
        "product_id",
        "transaction_amount",
        "return_reason",
        "fraud_flag",
        "anomaly_score",
        "hybrid_risk_label",
        (F.col("anomaly_score") > anomaly_cutoff).alias("is_anomaly"),
    )


def risk_bucket_summary(hybrid: DataFrame) -> DataFrame:
    """Rows per (label, bucket), the confirmed fraud among them and their share."""
    counts = hybrid.groupBy("hybrid_risk_label", "risk_bucket").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("fraud_flag") == 1).cast("long").alias("fraud_rows"),
    )
    total = hybrid.agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        "hybrid_risk_label", "risk_bucket", "row_count", "fraud_rows",
        (F.col("row_count") / total.scalar()).alias("share"),
    )


def model_agreement(hybrid: DataFrame, anomaly_cutoff: float = 3.0) -> DataFrame:
    """Cross-tab of predicted flag, anomaly flag (score > cut-off) and true label."""
    return hybrid.groupBy(
        "predicted_fraud_flag",
        (F.col("anomaly_score") > anomaly_cutoff).alias("is_anomaly"),
        "fraud_flag",
    ).agg(F.count(F.lit(1)).alias("row_count"))


def flagged_product_store_counts(hybrid: DataFrame) -> DataFrame:
    """Flagged rows (label not 'Normal') per product and store, largest first."""
    flagged = hybrid.filter(F.col("hybrid_risk_label") != NORMAL)
    return (
        flagged.groupBy("product_id", "store_location")
        .agg(
            F.count(F.lit(1)).alias("flagged_txns"),
            F.count_if(F.col("hybrid_risk_label") == LIKELY_FRAUD).cast("long").alias("likely_fraud"),
            F.count_if(F.col("fraud_flag") == 1).cast("long").alias("confirmed"),
        )
        .orderBy(F.desc("flagged_txns"))
    )
