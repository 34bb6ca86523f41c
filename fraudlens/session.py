"""Session settings every job relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar dates, epoch seconds and the parsing of zone-less timestamp text
    all follow the session zone; the feed is defined in UTC, and a daylight
    saving shift would move rows across the 30-day window edge.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep their tables and models.

    This is the cluster's ``spark.checkpoint.dir``; when that is unset, the
    session's warehouse folder.  Both are settings of the session, so every
    executor sees the same location.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, using the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(storage_root(spark) + "/_lineage")
    return sc.getCheckpointDir()
