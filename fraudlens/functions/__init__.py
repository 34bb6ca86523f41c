"""Column expressions shared across operators."""

from fraudlens.functions.columns import (
    counted_return,
    epoch_seconds,
    fraud_prob_from_probs,
    hybrid_risk_label,
    is_return,
    probs_array,
    risk_bucket,
)

__all__ = [
    "counted_return",
    "epoch_seconds",
    "fraud_prob_from_probs",
    "hybrid_risk_label",
    "is_return",
    "probs_array",
    "risk_bucket",
]
