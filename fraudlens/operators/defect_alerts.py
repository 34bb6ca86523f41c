"""Early warnings of mass defects: more damaged returns than chance explains.

A product's sales of the last days are compared with the share of damaged returns
that all products had in the weeks before.  Only dates up to the alert's own count,
so an alert can be raised on that date and later sales never change it.
"""

from __future__ import annotations

from math import exp, lgamma, log, log1p

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Calendar dates of a product that are judged together, and those before that tell what is usual.
RECENT_DAYS = 7
USUAL_DAYS = 30
#: An alert is raised when so many damaged returns have a lower probability than this.
UNLIKELY = 0.001


def chance_of_at_least(damaged: int, sales: int, share: float) -> float:
    """The probability of ``damaged`` or more among independent ``sales``, each with ``share``.

    Sums the binomial terms from ``damaged`` upwards until they no longer count.
    Meant for counts above the mean, from where the terms fall steadily.
    """
    if damaged <= 0 or share >= 1:
        return 1.0
    if share <= 0:
        return 0.0
    first = lgamma(sales + 1) - lgamma(damaged + 1) - lgamma(sales - damaged + 1)
    first += damaged * log(share) + (sales - damaged) * log1p(-share)
    odds = share / (1 - share)
    term = total = 1.0
    for n in range(damaged, sales):
        term *= (sales - n) / (n + 1) * odds
        total += term
        if term < 1e-17 * total:
            break
    return min(1.0, exp(first) * total)


@F.pandas_udf(DoubleType())
def _chance(damaged: pd.Series, sales: pd.Series, share: pd.Series) -> pd.Series:
    return pd.Series([chance_of_at_least(*row) for row in zip(damaged, sales, share)], dtype="float64")


def defect_alerts(daily: DataFrame) -> DataFrame:
    """Products and dates whose damaged returns of the last seven dates are no accident.

    ``daily`` has ``product_id``, ``date``, ``damaged_returns`` and ``total_txns``; rows
    of the same product and date are added up.  Rows without a date are ignored, and
    those without a product count only towards what is usual.  There is no alert on
    dates without any sale in the 30 dates before the last seven.
    """
    counts = (
        daily.where("date is not null")
        .groupBy("product_id", F.unix_date("date").alias("day"))
        .agg(F.sum("damaged_returns").alias("damaged"), F.sum("total_txns").alias("sales"))
    )
    # Each date's totals count for the dates that look back on it: at most 30 rows a date.
    ahead = F.explode(F.sequence(F.lit(RECENT_DAYS), F.lit(RECENT_DAYS + USUAL_DAYS - 1)))
    usual = (
        counts.groupBy("day")
        .agg(F.sum("damaged").alias("damaged"), F.sum("sales").alias("sales"))
        .select("damaged", "sales", "day", ahead.alias("ahead"))
        .groupBy((F.col("day") + F.col("ahead")).alias("day"))
        .agg((F.sum("damaged") / F.sum("sales")).alias("usual_share"))
    )
    # The window holds one row for each date on which the product was sold.
    recent = Window.partitionBy("product_id").orderBy("day").rangeBetween(1 - RECENT_DAYS, 0)
    judged = counts.where("product_id is not null").select(
        "product_id",
        "day",
        F.sum("sales").over(recent).alias("transactions_7d"),
        F.sum("damaged").over(recent).alias("damaged_7d"),
    )
    # At or below the expected number, the probability is above one quarter.
    more = judged.join(usual, "day").where("damaged_7d > transactions_7d * usual_share")
    return more.select(
        "product_id",
        F.date_from_unix_date("day").alias("date"),
        "transactions_7d",
        "damaged_7d",
        "usual_share",
        _chance("damaged_7d", "transactions_7d", "usual_share").alias("chance"),
    ).where(F.col("chance") < UNLIKELY)
