"""The whole risk run, from CSV exports to report tables.

Steps, in order (a failing step raises and stops the run):

1. create the namespace; load the CSV exports into ``transactions`` only if
   that table is absent (rejected lines go to ``transactions_rejected``);
2. build ``features`` over the loaded transactions and the store feed together
   and store it (the run keeps its tables in its own namespace, apart from
   single jobs);
3. fit and save the fraud classifier; evaluate it;
4. fit and save the k-means anomaly model; store ``kmeans_scored``;
5. store ``hybrid_detection``;
6. store the reports.

Every derived table is written as a new version that becomes visible only
when its write commits (see :mod:`fraudlens.sources.store`), so a restart
after any failure rebuilds it whole and nothing is appended twice.  Each
step reads its inputs back from the store, which also cuts the lineage
between steps.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.models.evaluation import classifier_metrics, metrics_frame
from fraudlens.operators import defects, distributions, hybrid, reports
from fraudlens.plans.context import RiskContext
from fraudlens.schema import TRANSACTION_COLUMNS
from fraudlens.sources.csv_lines import classify_lines, parse_transaction_lines, rejected_lines
from fraudlens.sources.files import read_export_lines
from fraudlens.sources.store import TableStore, namespace_for_source

log = logging.getLogger(__name__)

DERIVED_TABLES = ["features", "kmeans_scored", "hybrid_detection"]
REPORT_TABLES = [
    "store_category_risk",
    "defect_timeseries",
    "hybrid_report",
    "fraud_prob_histogram",
    "anomaly_score_histogram",
    "risk_quadrant_sample",
    "risk_heatmap",
    "top_defect_series",
]


def _load(store: TableStore, lines: DataFrame, table: str, keep: list[str] | None = None) -> None:
    """Write the rejected lines and then the rows of all others, with the columns to keep before them."""
    split = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.replace(f"{table}_rejected", rejected_lines(split))
        rows = parse_transaction_lines(split, keep_position=True)
        store.replace(table, rows.select(*(keep or []), *TRANSACTION_COLUMNS))
    finally:
        split.unpersist()


def load_transactions(store: TableStore, lines: DataFrame, table: str = "transactions") -> dict:
    """Load CSV export lines into ``table`` unless it already exists.

    The quarantine of rejected lines is written before the table, so a
    failure between the two leaves the table absent and the next run loads
    again.  Returns whether a load happened and the table's row and column
    counts.
    """
    store.create_namespace()
    loaded = False
    if not store.exists(table):
        _load(store, lines, table)
        loaded = True
    t = store.read(table)
    info = {"table": table, "loaded": loaded, "rows": t.count(), "columns": len(t.columns)}
    log.info("%s %s: %d rows, %d columns", "loaded" if loaded else "kept", table, info["rows"], info["columns"])
    return info


def load_export_files(store: TableStore, folder: str, table: str = "export_transactions") -> DataFrame:
    """Load a folder of CSV export files into ``table`` unless it already exists.

    Rows keep the name of their file.  Rejected lines go to ``<table>_rejected``
    first, so a failure between the two leaves the table absent.
    """
    if not store.exists(table):
        _load(store, read_export_lines(store.spark, folder), table, keep=["file_name"])
    return store.read(table)


@dataclass
class RunResult:
    load: dict
    metrics: dict
    store: TableStore
    tables: dict = field(default_factory=dict)
    store_category_risk: DataFrame | None = None


def run_namespace(source_dir: str) -> str:
    """The namespace of whole runs over ``source_dir`` (apart from single jobs)."""
    return namespace_for_source(source_dir, prefix="retail_run")


def run_risk_analytics(
    spark: SparkSession,
    source_dir: str,
    namespace: str | None = None,
    after_step=None,
) -> RunResult:
    """Run every step in order and return the stored results.

    ``after_step(name)`` is called after each step (progress reporting; a
    raising callback stops the run there, as any failing step does).
    """
    ctx = RiskContext(spark, source_dir, namespace or run_namespace(source_dir), with_loaded=True)
    store = ctx.store
    done = after_step or (lambda name: None)

    load = load_transactions(store, ctx.source("transaction_csv_lines"))
    done("load_transactions")

    features = ctx.build_features()
    done("build_features")

    clf = ctx.classifier(refit=True)
    done("train_fraud_classifier")

    metrics = classifier_metrics(features, clf)
    store.replace("classifier_metrics", metrics_frame(spark, metrics))
    done("evaluate_fraud_classifier")

    ctx.clusters(refit=True)
    done("train_anomaly_clusters")

    ctx.build_scored()
    done("score_anomaly_distances")

    hyb = ctx.build_hybrid()
    done("build_hybrid_detection")

    report = hybrid.hybrid_report(hyb)
    risk = reports.store_category_risk(hyb)
    series = defects.defect_timeseries(ctx.feed(), sort=False)
    outputs = {
        "store_category_risk": risk,
        "defect_timeseries": series,
        "hybrid_report": report,
        "fraud_prob_histogram": distributions.fraud_prob_histogram(report),
        "anomaly_score_histogram": distributions.anomaly_score_histogram(report),
        "risk_quadrant_sample": distributions.risk_quadrant_sample(report),
        "risk_heatmap": reports.risk_heatmap(risk),
        "top_defect_series": defects.top_defect_series(series),
    }
    for name in REPORT_TABLES:
        store.replace(name, outputs[name])
        done(name)

    counts = {name: store.read(name).count() for name in ["transactions"] + DERIVED_TABLES}
    stored_risk = store.read("store_category_risk").orderBy(
        F.desc_nulls_last("avg_fraud_prob"), F.desc_nulls_last("avg_anomaly_score")
    )
    return RunResult(load=load, metrics=metrics, store=store, tables=counts, store_category_risk=stored_risk)


def table_counts(spark: SparkSession, store: TableStore, names: list[str] | None = None) -> DataFrame:
    """One row per stored table: its name and the row count of its current version."""
    names = names or ["transactions"] + DERIVED_TABLES
    rows = [(n, store.read(n).count() if store.exists(n) else None) for n in names]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
