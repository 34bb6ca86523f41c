"""Daily damaged-return counts kept current as transactions stream in.

A streaming aggregation per product and UTC date holds the damaged count,
the amount sum and count, and the row count in Spark's state store.  Late
rows simply update their day's group (no watermark drops them).  The result
has one row per product-day, so each trigger writes the whole table as a new
committed version in the table store; readers always see one complete
version, and a restart resumes from the checkpointed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens.schema import DAMAGED
from fraudlens.sources.store import TableStore

#: Seconds for which a reader can go on with a version after its replacement.
VERSIONS_KEPT = 3600


def defect_counts_stream(transactions: DataFrame) -> DataFrame:
    """The streaming aggregation behind the daily defect series."""
    return transactions.groupBy("product_id", F.to_date("timestamp").alias("date")).agg(
        F.count_if(F.col("return_reason") == DAMAGED).cast("long").alias("damaged_returns"),
        F.sum("transaction_amount").alias("_amount"),
        F.count("transaction_amount").alias("_priced"),
        F.count(F.lit(1)).alias("total_txns"),
    )


def start_defect_counts(
    transactions: DataFrame, store: TableStore, checkpoint_dir: str, table: str = "defect_counts", trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``table`` in ``store`` equal to the daily series of all rows so far."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "product_id",
            "date",
            "damaged_returns",
            F.when(F.col("_priced") > 0, F.col("_amount") / F.col("_priced")).alias("avg_price"),
            "total_txns",
        )
        store.replace(table, out)
        store.expire(table, unused_for=VERSIONS_KEPT)

    writer = (
        defect_counts_stream(transactions)
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
