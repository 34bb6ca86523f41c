"""Mass-defect alerts raised, corrected and withdrawn as transactions stream in.

The state lies in two stored folders:

* ``counts/`` -- daily counts per product of each micro-batch, by period of 36 days,
  as far as an alert looks back;
* ``changes/`` -- what each micro-batch changed about the alerts.

A row can change alerts of its own period and the next one, so only those are judged
again, from their counts and those of the period before.  A repeated micro-batch
replaces what its first attempt wrote, so alerts are neither lost nor sent twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.operators.defect_alerts import RECENT_DAYS, USUAL_DAYS, defect_alerts
from fraudlens.operators.defects import defect_timeseries

PERIOD_DAYS = RECENT_DAYS + USUAL_DAYS - 1
KEY = ["product_id", "date"]
ALERT = [*KEY, "transactions_7d", "damaged_7d", "usual_share", "chance"]
COUNTS_SCHEMA = "product_id long, date date, damaged_returns long, total_txns long, batch long, period int"
CHANGES_SCHEMA = (
    "product_id long, date date, transactions_7d long, damaged_7d long, usual_share double, chance double,"
    " change string, batch long"
)


def _period() -> Column:
    return F.floor(F.unix_date("date") / PERIOD_DAYS).cast("int")


class DefectAlertStream:
    """Keeps the alerts of :func:`defect_alerts` equal to those of all rows so far."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.counts_dir, self.changes_dir = f"{state_dir}/counts", f"{state_dir}/changes"
        # An empty start, so that there is always something to read.
        empty = spark.createDataFrame([], CHANGES_SCHEMA).drop("batch")
        empty.write.mode("ignore").parquet(f"{self.changes_dir}/batch=-1")

    def changes(self) -> DataFrame:
        """Every alert ``raised``, ``corrected`` or ``withdrawn``, with its micro-batch, to send on."""
        return self.spark.read.schema(CHANGES_SCHEMA).parquet(self.changes_dir)

    def _standing(self, changes: DataFrame) -> DataFrame:
        latest = changes.groupBy(*KEY).agg(F.max_by(F.struct(*ALERT[2:], "change"), "batch").alias("last"))
        return latest.select(*KEY, "last.*").where("change != 'withdrawn'").select(*ALERT)

    def alerts(self) -> DataFrame:
        """The alerts that stand."""
        return self._standing(self.changes())

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Count the batch's rows (those without a time are left out) and bring the alerts up to date."""
        own = f"{self.counts_dir}/batch={batch_id}"
        daily = defect_timeseries(batch.where("timestamp is not null"), sort=False)
        daily = daily.select(*KEY, "damaged_returns", "total_txns", _period().alias("period"))
        daily.write.mode("overwrite").partitionBy("period").parquet(own)

        counts = self.spark.read.schema(COUNTS_SCHEMA).parquet(self.counts_dir).where(F.col("batch") <= batch_id)
        touched = counts.where(F.col("batch") == batch_id).select("period").distinct().collect()
        judged = {row.period + ahead for row in touched for ahead in (0, 1)}
        needed = judged | {period - 1 for period in judged}

        now = defect_alerts(counts.where(F.col("period").isin(sorted(needed))))
        before = self._standing(self.changes().where(F.col("batch") < batch_id))
        now, before = (
            alerts.where(_period().isin(sorted(judged))).select(*KEY, F.struct(*ALERT[2:]).alias(name))
            for alerts, name in ((now, "now"), (before, "before"))
        )
        change = F.when(F.col("before").isNull(), "raised").when(F.col("now").isNull(), "withdrawn")
        changed = now.join(before, KEY, "full_outer").where(~F.col("now").eqNullSafe(F.col("before")))
        changed.select(*KEY, "now.*", change.otherwise("corrected").alias("change")).write.mode(
            "overwrite"
        ).parquet(f"{self.changes_dir}/batch={batch_id}")

    def start(self, transactions: DataFrame, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
        writer = transactions.writeStream.foreachBatch(self.process_batch)
        writer = writer.option("checkpointLocation", checkpoint_dir)
        return (writer.trigger(**trigger) if trigger else writer).start()
