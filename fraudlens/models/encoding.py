"""Input encoding shared by both models.

Numbers: NULL is replaced by the training mean.  Categories: one indicator
per level seen in training, exact text, NULL a level of its own, levels in
alphabetical order with NULL last; a level not seen in training sets no
indicator.  All statistics come from one aggregation job; only a handful of
numbers and the (small) level lists reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_levels(values, has_null: bool) -> list:
    """Levels in alphabetical order, NULL (None) last."""
    return sorted(v for v in values if v is not None) + ([None] if has_null else [])


def level_match(col: Column, level) -> Column:
    """Null-safe equality with one level, NULL matching the NULL level."""
    return col.isNull() if level is None else col.eqNullSafe(F.lit(level))


def impute(col: Column, mean: float | None) -> Column:
    """``col`` as double with NULL replaced by ``mean`` (0 when no mean exists)."""
    fill = 0.0 if mean is None or (isinstance(mean, float) and math.isnan(mean)) else float(mean)
    return F.coalesce(col.cast("double"), F.lit(fill))


def column_stats(
    df: DataFrame,
    numeric: dict[str, Column],
    categorical: dict[str, Column],
    extra: list[Column] | None = None,
) -> dict:
    """Training statistics in one job.

    Returns ``rows``, per numeric column ``mean`` (of non-NULL values) and
    ``sd`` (sample deviation of the column after mean imputation, so NULLs
    count as zero deviations), and per categorical column its sorted levels.
    ``extra`` aggregate columns are returned under their aliases.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(numeric.values()):
        aggs += [
            F.count(c).alias(f"_n{i}"),
            F.avg(c.cast("double")).alias(f"_m{i}"),
            F.var_samp(c.cast("double")).alias(f"_v{i}"),
        ]
    for i, c in enumerate(categorical.values()):
        # Distinct levels of a categorical column: its vocabulary, small by
        # nature; collected once per fit, as any one-hot encoder must.
        aggs += [F.collect_set(c).alias(f"_l{i}"), F.max(c.isNull().cast("int")).alias(f"_z{i}")]
    row = df.agg(*aggs, *(extra or [])).first().asDict()
    rows = row["_rows"]
    out = {"rows": rows, "mean": {}, "sd": {}, "levels": {}}
    for i, name in enumerate(numeric):
        n, m, v = row[f"_n{i}"], row[f"_m{i}"], row[f"_v{i}"]
        out["mean"][name] = m
        ss = (v or 0.0) * (n - 1) if n and n > 1 else 0.0
        out["sd"][name] = math.sqrt(ss / (rows - 1)) if rows > 1 else 0.0
    for i, name in enumerate(categorical):
        out["levels"][name] = sort_levels(row[f"_l{i}"] or [], bool(row[f"_z{i}"]))
    out["extra"] = {k: v for k, v in row.items() if not k.startswith("_")}
    return out


def level_index(col: Column, levels: list) -> Column:
    """0-based position of ``col`` among ``levels`` (NULL matches the NULL level); -1 if unseen.

    One ``array_position`` over the named levels, so scoring costs one lookup
    per categorical column rather than one comparison per level.
    """
    named = [lvl for lvl in levels if lvl is not None]
    null_at = levels.index(None) if None in levels else -1
    if not named:
        return F.when(col.isNull(), F.lit(null_at)).otherwise(F.lit(-1))
    pos = F.array_position(F.array(*[F.lit(v) for v in named]), col).cast("int") - F.lit(1)
    return F.when(col.isNull(), F.lit(null_at)).otherwise(pos)


def level_value(index: Column, values: list[float], default: float = 0.0) -> Column:
    """``values[index]``, or ``default`` when the index is -1 (an unseen level)."""
    if not values:
        return F.lit(default)
    return F.coalesce(F.get(F.array(*[F.lit(float(v)) for v in values]), index), F.lit(default))
