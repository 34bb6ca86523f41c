"""How late rows of the feed arrive, the input to a stream's lateness bound."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def late_arrival_report(arrivals: DataFrame) -> DataFrame:
    """Per arrival date: rows, late rows and quantiles of their lateness in seconds.

    A row is late if its ``timestamp`` lies before the highest one that had
    arrived strictly earlier.  That running maximum is taken over hours first
    and then over the instants of each hour, so no task orders all arrivals.
    """
    hour = F.date_trunc("hour", "arrived_at").alias("hour")
    rows = arrivals.groupBy("arrived_at", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    instants = (
        arrivals.where("arrived_at is not null")
        .groupBy("arrived_at", hour)
        .agg(F.max("timestamp").alias("highest"))
    )
    earlier = (Window.unboundedPreceding, -1)
    # One row for each hour of the calendar.
    hours = instants.groupBy("hour").agg(F.max("highest").alias("highest")).select(
        "hour", F.max("highest").over(Window.orderBy("hour").rowsBetween(*earlier)).alias("before")
    )
    within = Window.partitionBy("hour").orderBy("arrived_at").rowsBetween(*earlier)
    clocks = instants.join(hours, "hour").select(
        "arrived_at", F.greatest("before", F.max("highest").over(within)).alias("clock")
    )
    late = (F.unix_micros("clock") - F.unix_micros("timestamp")) / 1_000_000
    rows = rows.join(clocks, "arrived_at", "left").select(
        F.to_date("arrived_at").alias("arrival_date"), "n", F.when(late > 0, late).alias("late")
    )
    # Equal latenesses count once, which bounds what the exact quantiles hold.
    counts = rows.groupBy("arrival_date", "late").agg(F.sum("n").alias("n"))
    late_rows = F.coalesce(F.sum(F.when(F.col("late").isNotNull(), F.col("n"))), F.lit(0))
    return counts.groupBy("arrival_date").agg(
        F.sum("n").alias("arrivals"),
        late_rows.alias("late_arrivals"),
        (late_rows / F.sum("n")).alias("late_share"),
        F.percentile("late", 0.5, F.col("n")).alias("median_late_seconds"),
        F.percentile("late", 0.99, F.col("n")).alias("p99_late_seconds"),
        F.max("late").alias("max_late_seconds"),
    )
