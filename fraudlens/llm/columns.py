"""Arrow functions over one column, the form every text operator here takes."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


ROWS_AT_ONCE = 256


def per_value(function: Callable, returns: str | DataType) -> Callable[..., Column]:
    """A column function that calls ``function`` once for each row's value.

    Marked non-deterministic so that Spark runs it once per row, also when a
    later filter reads its result.
    """
    kind = DataType.fromDDL(returns) if isinstance(returns, str) else returns
    arrow = to_arrow_type(kind)

    def apply(values: pa.Array) -> pa.Array:
        # Python objects are made for a few rows at a time, as results can be large.
        parts = [pa.array([], arrow)]
        for at in range(0, len(values), ROWS_AT_ONCE):
            rows = values.slice(at, ROWS_AT_ONCE).to_pylist()
            parts.append(pa.array([function(x) for x in rows], arrow))
        return pa.concat_arrays(parts)

    return F.arrow_udf(apply, kind).asNondeterministic()


def utf8(column: str = "text") -> Column:
    """The column's text as UTF-8 bytes, empty for NULL."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def whole(column: str = "text") -> Column:
    """The column's text, empty for NULL."""
    return F.coalesce(F.col(column), F.lit(""))
