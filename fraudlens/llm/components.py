"""Connected components of a link table that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.session import ensure_checkpoint_dir


def saved(frame: DataFrame) -> DataFrame:
    """The frame, written to the cluster's shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for ``a``-``b`` links.

    Nodes that are the smallest of their component, or have no links to others,
    have no row.  Each round ties every node's larger neighbours, then its
    smaller ones, to the smallest node next to it, until only stars are left.
    That takes about as many rounds as the logarithm of the longest path.
    Smallest neighbours are stored before they are joined back, so that Spark
    can split the rows of a node with very many links.
    """
    links = saved(
        links.where("a != b").select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        )
    ).distinct()
    before = None
    while True:
        links = saved(links)
        state = links.agg(F.count("*"), F.sum(F.hash("high", "low"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        ends = links.select(F.col("low").alias("node"), F.col("low").alias("near"))
        ends = ends.union(links.select(F.col("high"), F.col("low")))
        nearest = saved(ends.groupBy("node").agg(F.min("near").alias("nearest")))
        links = saved(
            links.join(nearest, links["low"] == nearest["node"])
            .select("high", F.col("nearest").alias("low"))
            .distinct()
        )
        nearest = saved(links.groupBy("high").agg(F.min("low").alias("nearest")))
        tied = links.join(nearest, "high").select(
            F.explode(F.array("high", "low")).alias("high"), F.col("nearest").alias("low")
        )
        links = tied.where("high != low").distinct()
