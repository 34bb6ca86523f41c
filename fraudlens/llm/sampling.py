"""Bounded samples of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sampled_keys(rows: DataFrame, key: str, most: int, draw: int = 0) -> DataFrame:
    """Up to ``most`` different values of ``key``, the same ones in every run with the same ``draw``.

    A filter by hash comes first and lets through few more than needed, so that the
    choice of the smallest hashes moves few rows.  NULL keys are left out.
    """
    keys = rows.select(key).where(F.col(key).isNotNull())
    found = keys.agg(F.approx_count_distinct(key)).first()[0]
    share = min(1.0, (1.2 * most + 100) / max(found, 1))
    order = F.xxhash64(key, *([F.lit(draw)] if draw else []))
    near = keys.where(F.pmod(order, F.lit(_STEPS)) < int(share * _STEPS)).distinct()
    return near.orderBy(order, key).limit(most)
