"""Trailing 30-day behaviour features of each sale.

For a sale at whole epoch second ``s`` the window holds every row of the same
partition whose second lies in ``[s - 2592000, s]``: the row itself, every row
sharing its second (later ones too), and rows exactly 30 days earlier.

* ``txn_30d``      -- rows of the same (product, store).
* ``returns_30d``  -- of those, rows whose reason is present and not exactly
  'No Return'.
* ``avg_price_30d``-- mean non-NULL amount of the same product across all
  stores.

Rows with a NULL time frame only each other; NULL keys form their own
partition.

How it scales.  Time is cut into blocks as long as the window, so a product is
spread over ``span / 30 days`` independent groups.  A row's window is its own
block up to the row plus the end of the block before, from 30 days earlier.  So
each row is placed in its own block and, with no more than what the sums need,
in the next one.  All of this moves between tasks once, by product and block;
every sum is a running sum over such a group, in time order or against it, so the
work is linear in the rows.  Prices are never subtracted, so no rounding error
builds up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.columns import counted_return, epoch_seconds
from fraudlens.schema import TRANSACTION_COLUMNS, require_columns

WINDOW_SECONDS = 2_592_000

#: Rows that one task gets on average, if there are many.
TASK_ROWS = 500_000


def _placed(tx: DataFrame, window_seconds: int, wanted: Column | None) -> DataFrame:
    """Each row in its own block (``_own``) and again, a window later, in the next one.

    ``_at`` is the time in that block.  The second copy keeps only what the sums need.
    """
    span, sec = F.lit(window_seconds), epoch_seconds("timestamp")
    names, block = ("_own", "_block", "_at"), F.floor(sec / span)
    own, later = (
        F.struct(*(x.alias(y) for x, y in zip(place, names)))
        for place in ((F.lit(True), block, sec), (F.lit(False), block + 1, sec + span))
    )
    places = F.when(sec.isNull(), F.array(own)).otherwise(F.array(own, later))
    rows = tx.select("*", F.inline(places))
    if wanted is not None:
        rows = rows.where(wanted)
    summed = ("product_id", "store_location", "transaction_amount")
    rows = rows.select(
        *(F.col(c) if c in summed else F.when(F.col("_own"), F.col(c)).alias(c) for c in tx.columns),
        *names,
        counted_return("return_reason").alias("_returned"),
    )
    # Sorting takes several times the stored size, so the number of parts follows that of the rows.
    parts = -(-tx.count() // TASK_ROWS)
    usual = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "product_id", "_block") if parts > usual else rows


def add_trailing_features(
    tx: DataFrame, window_seconds: int = WINDOW_SECONDS, wanted: Column | None = None
) -> DataFrame:
    """``tx`` with ``txn_30d``, ``returns_30d`` and ``avg_price_30d`` appended.

    One output row per input row, repeats kept; every input column is kept.  With
    ``wanted``, a condition on ``_block`` (the number of a window-long block of time)
    and the input columns that a product's rows share, only the rows of such blocks
    come out; those of the block before still count.
    """
    require_columns(tx, ["timestamp", "product_id", "store_location", "transaction_amount", "return_reason"])
    own, before = F.col("_own"), ~F.col("_own")
    first, this = Window.unboundedPreceding, Window.currentRow
    product = Window.partitionBy("product_id", "_block")
    up_to = product.orderBy("_at").rangeBetween(first, this)
    since = product.orderBy(F.desc("_at")).rangeBetween(first, this)
    store = Window.partitionBy("product_id", "store_location", "_block").orderBy("_at")

    def prices(rows: Column, window) -> Column:
        amount = F.when(rows, F.col("transaction_amount"))
        total = F.coalesce(F.sum(amount).over(window), F.lit(0))
        return F.struct(total.alias("total"), F.count(amount).over(window).alias("n"))

    def rows_30d(counted: Column) -> Column:
        # Of the block before, all but those that are too old.
        old = F.count_if(before & counted).over(store.rangeBetween(first, -1))
        whole = F.count_if(before & counted).over(store.rowsBetween(first, Window.unboundedFollowing))
        return F.count_if(own & counted).over(store.rangeBetween(first, this)) + whole - old

    # A window by product comes first: rows dealt out for it also suit the others.
    rows = _placed(tx, window_seconds, wanted).withColumn("_since", prices(before, since))
    rows = rows.withColumns({"txn_30d": rows_30d(F.lit(True)), "returns_30d": rows_30d(F.col("_returned"))})
    rows = rows.where("_own").withColumn("_up_to", prices(F.lit(True), up_to))
    total, n = (F.col(f"_up_to.{x}") + F.col(f"_since.{x}") for x in ("total", "n"))
    return rows.select(*tx.columns, "txn_30d", "returns_30d", F.when(n > 0, total / n).alias("avg_price_30d"))


def build_features(tx: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The features table: nine sale columns, three trailing features, NULL ``anomaly_type``.

    Any input ``anomaly_type`` is dropped; the column is kept as an all-NULL
    string so the table has the shape later steps expect.
    """
    require_columns(tx, TRANSACTION_COLUMNS)
    out = add_trailing_features(tx.select(*TRANSACTION_COLUMNS), window_seconds)
    return out.select(
        *TRANSACTION_COLUMNS,
        "txn_30d",
        "returns_30d",
        "avg_price_30d",
        F.lit(None).cast("string").alias("anomaly_type"),
    )


# Reference SQL (DuckDB dialect) of the features table, over a view named
# ``retail_transactions``: the three trailing windows written directly as
# RANGE frames over whole epoch seconds.
FEATURE_TABLE_SQL = """
WITH t AS (
  SELECT *, CAST(floor(epoch("timestamp")) AS BIGINT) AS sec FROM retail_transactions
)
SELECT
  transaction_id, "timestamp", product_id, product_name, product_category, store_location,
  transaction_amount, return_reason, fraud_flag,
  COUNT(*) OVER (PARTITION BY product_id, store_location ORDER BY sec
                 RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW) AS txn_30d,
  CAST(SUM(CASE WHEN return_reason IS NOT NULL AND return_reason <> 'No Return' THEN 1 ELSE 0 END)
       OVER (PARTITION BY product_id, store_location ORDER BY sec
             RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW) AS BIGINT) AS returns_30d,
  AVG(transaction_amount) OVER (PARTITION BY product_id ORDER BY sec
                                RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW) AS avg_price_30d,
  CAST(NULL AS VARCHAR) AS anomaly_type
FROM t
"""
