"""Column names and declared schemas of the sales feed and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a sale as the store feed and its CSV exports deliver them.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "timestamp",
    "product_id",
    "product_name",
    "product_category",
    "store_location",
    "transaction_amount",
    "return_reason",
    "fraud_flag",
]

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("store_location", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("return_reason", T.StringType()),
        T.StructField("fraud_flag", T.IntegerType()),
    ]
)

# The labelled feed: the sale columns plus the investigators' case type.
LABELED_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("anomaly_type", T.StringType())])

# The header line every CSV export file starts with.
CSV_HEADER = ",".join(TRANSACTION_COLUMNS)

# Investigators' labelled feed: the sale columns plus the case type.
LABELED_COLUMNS = TRANSACTION_COLUMNS + ["anomaly_type"]

FEATURE_COLUMNS = ["txn_30d", "returns_30d", "avg_price_30d"]

# Columns of the features table, in stored order.
FEATURE_TABLE_COLUMNS = TRANSACTION_COLUMNS + FEATURE_COLUMNS + ["anomaly_type"]

PROBS_TYPE = T.ArrayType(
    T.StructType([T.StructField("label", T.IntegerType()), T.StructField("prob", T.DoubleType())])
)

DISTANCES_TYPE = T.ArrayType(
    T.StructType(
        [T.StructField("centroid_id", T.IntegerType()), T.StructField("distance", T.DoubleType())]
    )
)

RETURNS_DATA_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("return_rate", T.DoubleType()),
        T.StructField("avg_transaction_amount", T.DoubleType()),
        T.StructField("days_since_purchase", T.LongType()),
    ]
)

# Text values the feed uses.
NO_RETURN = "No Return"
DAMAGED = "Damaged"
RETURN_FRAUD = "Return Fraud"

# Hybrid risk labels and buckets.
LIKELY_FRAUD = "Likely Fraud (Supervised)"
ANOMALOUS = "Anomalous (Unsupervised)"
NORMAL = "Normal"
HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"


def require_columns(df, columns, what="input"):
    """Raise a clear error when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing columns {missing}; has {df.columns}")
