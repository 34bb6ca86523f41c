"""Contamination-based anomaly detection and planted-outlier checks.

A detector flags the expected share ``c`` of rows that lie farthest from
their clusters.  Distance is normalised per cluster by its RMS training
radius, and the cut-off is the ``1 - c`` quantile of that normalised
distance over the input (exact, or approximate within a rank error for very
large inputs), unless a stored cut-off is passed.

To test a detector on known answers, :func:`inject_anomalies` appends planted
outliers to the product return statistics, drawn from seeded hashes so the
same seed gives the same rows on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.models.clusters import ClusterModel, fit_cluster_model
from fraudlens.operators.distributions import above_sigma
from fraudlens.operators.ranking import exact_quantile

RETURNS_NUMERIC = ["return_rate", "avg_transaction_amount", "days_since_purchase"]

# The planted outliers: product 9999, return rate 0.30-0.50, amount 800-1200,
# 1-4 days since purchase.
PLANTED_PRODUCT = 9999
PLANTED_RETURN_RATE = (0.30, 0.50)
PLANTED_AMOUNT = (800.0, 1200.0)
PLANTED_DAYS = (1, 4)


def _uniform(seed: int, salt: int, key) -> F.Column:
    """A uniform draw in [0, 1) from a seeded hash of ``key``."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), key)
    return (F.abs(h % F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))


def inject_anomalies(returns: DataFrame, count: int = 50, seed: int = 42) -> DataFrame:
    """All input rows plus ``count`` planted outliers, in a seeded random order.

    ``is_planted`` marks the planted rows; input rows are kept unchanged,
    repeats included.  The order is a global sort on a seeded hash of each
    row's values (ties are identical rows, spread over tasks by a row id).
    """
    spark = returns.sparkSession
    ids = spark.range(0, count, 1, 1)
    lo_r, hi_r = PLANTED_RETURN_RATE
    lo_a, hi_a = PLANTED_AMOUNT
    lo_d, hi_d = PLANTED_DAYS
    planted = ids.select(
        F.lit(PLANTED_PRODUCT).cast("long").alias("product_id"),
        (F.lit(lo_r) + F.lit(hi_r - lo_r) * _uniform(seed, 1, F.col("id"))).alias("return_rate"),
        (F.lit(lo_a) + F.lit(hi_a - lo_a) * _uniform(seed, 2, F.col("id"))).alias("avg_transaction_amount"),
        (F.lit(lo_d) + F.floor(F.lit(hi_d - lo_d + 1) * _uniform(seed, 3, F.col("id")))).cast("long").alias("days_since_purchase"),
        F.lit(True).alias("is_planted"),
        F.col("id").alias("_k"),
    )
    base = returns.select(
        F.col("product_id").cast("long"),
        F.col("return_rate").cast("double"),
        F.col("avg_transaction_amount").cast("double"),
        F.col("days_since_purchase").cast("long"),
        F.lit(False).alias("is_planted"),
        F.lit(None).cast("long").alias("_k"),
    )
    both = base.unionByName(planted)
    cols = ["product_id", "return_rate", "avg_transaction_amount", "days_since_purchase", "is_planted", "_k"]
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    # Identical rows share a sort key; the row id after it only reorders them
    # among themselves (no visible change) but lets the range partitioner
    # split a large group of copies across tasks.
    return both.withColumn("_r", F.monotonically_increasing_id()).orderBy(order, *cols, "_r").drop("_k", "_r")


def return_rate_outliers(returns: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rows whose return rate is strictly above mean + k sample sd, with the threshold."""
    return above_sigma(returns, "return_rate", sigmas, keep_threshold=True)


def contamination_cutoff(scored: DataFrame, contamination: float = 0.023, exact: bool = True) -> float | None:
    """The ``1 - c`` quantile of ``normalized_distance`` (exact or within 0.001 rank)."""
    if not 0.0 < contamination < 1.0:
        raise ValueError("contamination must lie strictly between 0 and 1")
    q = 1.0 - contamination
    if exact:
        return exact_quantile(scored, "normalized_distance", q)
    return scored.agg(F.percentile_approx("normalized_distance", q, 10_000)).first()[0]


def detect_anomalies(
    features: DataFrame,
    model: ClusterModel,
    contamination: float = 0.023,
    cutoff: float | None = None,
    exact: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows with normalised distance strictly above the cut-off, ``is_anomaly`` true.

    With ``exact=False`` the cut-off is an approximate quantile (rank error
    at most 0.001 n) and is returned as column ``cutoff``.
    """
    keep = keep if keep is not None else ["transaction_id"]
    scored = model.prepare(features).select(*keep, model.normalized_distance().alias("normalized_distance"))
    # Scored once into the checkpoint folder: the cut-off passes and the final
    # filter read the stored column instead of re-evaluating the distances.
    scored = scored.checkpoint(eager=True)
    if cutoff is None:
        cutoff = contamination_cutoff(scored, contamination, exact)
    if cutoff is None:
        return scored.limit(0).withColumn("is_anomaly", F.lit(True))
    out = scored.filter(F.col("normalized_distance") > F.lit(float(cutoff))).withColumn("is_anomaly", F.lit(True))
    if not exact:
        out = out.select(*keep, "normalized_distance", F.lit(float(cutoff)).alias("cutoff"), "is_anomaly")
    return out


def planted_anomaly_recall(
    returns: DataFrame, count: int = 50, seed: int = 42, k: int = 5, contamination: float = 0.023
) -> DataFrame:
    """Plant outliers, fit k-means on the return statistics, flag, and measure recall."""
    data = inject_anomalies(returns, count, seed)
    model = fit_cluster_model(data, RETURNS_NUMERIC, None, k=k, seed=seed)
    flagged = detect_anomalies(data, model, contamination, keep=["is_planted"])
    return flagged.agg(
        F.lit(count).cast("long").alias("planted"),
        F.count(F.lit(1)).alias("flagged"),
        F.count_if(F.col("is_planted")).cast("long").alias("planted_flagged"),
    ).select(
        "planted", "flagged", "planted_flagged",
        (F.col("planted_flagged") / F.col("planted")).cast("double").alias("recall"),
    )


# Reference SQL (DuckDB dialect) over a view named ``returns_data``.
RETURN_RATE_OUTLIERS_SQL = """
WITH t AS (SELECT AVG(return_rate) + 3 * STDDEV_SAMP(return_rate) AS threshold FROM returns_data)
SELECT r.*, t.threshold FROM returns_data r, t WHERE r.return_rate > t.threshold
"""
