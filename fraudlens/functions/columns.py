"""Scalar column expressions of the risk model, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.schema import ANOMALOUS, HIGH, LIKELY_FRAUD, LOW, MEDIUM, NO_RETURN, NORMAL


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_return(reason="return_reason") -> Column:
    """Return indicator of the anomaly model: 0 only for exactly 'No Return'.

    A NULL reason, 'no return' or 'No Return ' all give 1.  This differs on
    purpose from :func:`counted_return`.
    """
    return F.when(_col(reason) == NO_RETURN, F.lit(0)).otherwise(F.lit(1)).cast("int")


def counted_return(reason="return_reason") -> Column:
    """Boolean return test of the trailing counts and store reports.

    True when the reason is present and not exactly 'No Return'; a NULL reason
    is not a return here.
    """
    r = _col(reason)
    return F.coalesce(r != NO_RETURN, F.lit(False))


def epoch_seconds(ts="timestamp") -> Column:
    """Whole epoch seconds of a timestamp (floor), NULL stays NULL."""
    return F.unix_seconds(_col(ts))


def fraud_prob_from_probs(probs="predicted_fraud_flag_probs") -> Column:
    """The probability of label 1 in a ``array<struct<label, prob>>``.

    Found by label, never by position; NULL when the array is NULL, empty or
    has no element for label 1.
    """
    return F.get(F.filter(_col(probs), lambda p: p["label"] == 1), 0)["prob"]


def probs_array(p) -> Column:
    """``[(1, p), (0, 1 - p)]`` as the classifier's label-probability array."""
    p = _col(p)
    return F.when(
        p.isNotNull(),
        F.array(
            F.struct(F.lit(1).alias("label"), p.alias("prob")),
            F.struct(F.lit(0).alias("label"), (F.lit(1.0) - p).alias("prob")),
        ),
    )


def hybrid_risk_label(
    flag="predicted_fraud_flag", score="anomaly_score", anomaly_cutoff: float = 3.0
) -> Column:
    """First match wins: predicted fraud, then score above the cut-off, else normal.

    NULL flags and scores fail their tests.
    """
    return (
        F.when(_col(flag) == 1, F.lit(LIKELY_FRAUD))
        .when(_col(score) > anomaly_cutoff, F.lit(ANOMALOUS))
        .otherwise(F.lit(NORMAL))
    )


def risk_bucket(flag="predicted_fraud_flag", score="anomaly_score", high_cutoff: float = 4.0) -> Column:
    """HIGH when both the flag and a score above the cut-off hold, MEDIUM for one, else LOW."""
    f = F.coalesce(_col(flag) == 1, F.lit(False))
    s = F.coalesce(_col(score) > high_cutoff, F.lit(False))
    return F.when(f & s, F.lit(HIGH)).when(f | s, F.lit(MEDIUM)).otherwise(F.lit(LOW))


# Reference SQL (DuckDB dialect) of the return indicator over ``retail_transactions``.
RETURN_INDICATOR_SQL = """
SELECT transaction_id, return_reason,
       CAST(CASE WHEN return_reason = 'No Return' THEN 0 ELSE 1 END AS INTEGER) AS is_return
FROM retail_transactions
"""
