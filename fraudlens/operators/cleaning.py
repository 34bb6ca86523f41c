"""One spelling for each name in the delivered transactions, and no repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.operators.reports import deduplicate_transactions

CLEANED_COLUMNS = ["product_name", "product_category", "store_location", "return_reason", "anomaly_type"]


def trimmed(column: str) -> Column:
    """Text without white space at its ends."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def preferred_spellings(tx: DataFrame) -> DataFrame:
    """``column``, ``spelling`` and ``preferred`` for each trimmed spelling to replace.

    Spellings that differ only in case are one value, which takes the most
    frequent of them, the first in code-point order among equals.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column"), trimmed(c).alias("spelling")) for c in CLEANED_COLUMNS))
    counts = tx.select(F.inline(values)).where("spelling is not null").groupBy("column", "spelling").count()
    best = F.min(F.struct(-F.col("count"), "spelling"))["spelling"]
    values = counts.groupBy("column", F.lower("spelling").alias("value")).agg(
        best.alias("preferred"), F.collect_set("spelling").alias("spellings")
    )
    return values.select("column", F.explode("spellings").alias("spelling"), "preferred").where(
        "spelling != preferred"
    )


def clean_transactions(tx: DataFrame, spellings: DataFrame) -> DataFrame:
    """The distinct rows of ``tx`` after trimming text and replacing ``spellings``.

    ``spellings`` comes from :func:`preferred_spellings`.  Stored first, it has
    a known size, by which Spark decides whether to broadcast it.
    """
    for column in CLEANED_COLUMNS:
        own = spellings.where(F.col("column") == column).select(
            F.col("spelling").alias("_spelling"), F.col("preferred").alias("_preferred")
        )
        tx = tx.withColumn(column, trimmed(column))
        tx = tx.join(own, tx[column] == own["_spelling"], "left")
        tx = tx.withColumn(column, F.coalesce("_preferred", column)).drop("_spelling", "_preferred")
    return deduplicate_transactions(tx)
