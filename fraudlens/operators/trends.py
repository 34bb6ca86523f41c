"""Trends over time and alert thresholds, for watching categories, stores and the alert load.

All are grouped aggregations with few groups, so a store or month that holds a
large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import counted_return
from fraudlens.schema import DAMAGED


def monthly_return_trend(tx: DataFrame) -> DataFrame:
    """Return rate and damaged share per product category and calendar month.

    NULL categories and NULL timestamps form groups of their own; the damaged
    share of a month without returns is NULL.
    """
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    counts = tx.groupBy("product_category", month).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(counted_return("return_reason")).alias("returns"),
        F.count_if(F.col("return_reason") == DAMAGED).alias("damaged_returns"),
    )
    return counts.select(
        "product_category",
        "month",
        "transactions",
        "returns",
        (F.col("returns") / F.col("transactions")).alias("return_rate"),
        "damaged_returns",
        F.try_divide("damaged_returns", "returns").alias("damaged_share"),
    )


def store_fraud_trend(features: DataFrame, probability: Column) -> DataFrame:
    """Confirmed-fraud rate and mean fraud probability per store and week.

    Weeks start on Monday.  The rate counts rows with a known flag only and is
    NULL without any; the mean probability takes in all rows.
    """
    week = F.to_date(F.date_trunc("week", "timestamp")).alias("week_start")
    counts = features.groupBy("store_location", week).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count("fraud_flag").alias("labelled"),
        F.count_if(F.col("fraud_flag") == 1).alias("confirmed_fraud"),
        F.avg(probability).alias("avg_fraud_prob"),
    )
    rate = F.try_divide("confirmed_fraud", "labelled").alias("confirmed_fraud_rate")
    return counts.select(
        "store_location", "week_start", "transactions", "labelled", "confirmed_fraud", rate, "avg_fraud_prob"
    )


def alert_threshold_table(features: DataFrame, probability: Column) -> DataFrame:
    """What an alert at each probability above 1 to 99 percent would raise and catch.

    Each row is counted once, under the highest threshold that it exceeds; the
    alerts of a threshold are the running total from the top of at most 100 rows.
    """
    rows = features.select("fraud_flag", probability.alias("p"))
    near = F.least(F.greatest(F.ceil(F.col("p") * 100) - 1, F.lit(0)), F.lit(99))
    # Multiplying rounds, so the neighbouring thresholds are compared as they are.
    highest = (
        F.when(F.col("p") > (near + 1) / 100, near + 1)
        .when((near > 0) & (F.col("p") <= near / 100), near - 1)
        .otherwise(near)
    )
    counts = rows.groupBy(F.least(highest, F.lit(99)).alias("id")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count("fraud_flag").alias("labelled"),
        F.count_if(F.col("fraud_flag") == 1).alias("fraud"),
    )
    above = Window.orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
    totals = features.sparkSession.range(100).join(counts, "id", "left").select(
        F.col("id").cast("int").alias("threshold_pct"),
        *(
            F.coalesce(F.sum(name).over(above), F.lit(0)).alias(alias)
            for name, alias in (("alerts", "alerts"), ("labelled", "labelled_alerts"), ("fraud", "caught_fraud"))
        ),
        F.sum("fraud").over(Window.partitionBy()).alias("all_fraud"),
    )
    return totals.where("threshold_pct > 0").select(
        "threshold_pct",
        "alerts",
        "labelled_alerts",
        "caught_fraud",
        F.try_divide("caught_fraud", "labelled_alerts").alias("precision"),
        F.try_divide("caught_fraud", "all_fraud").alias("recall"),
    )
