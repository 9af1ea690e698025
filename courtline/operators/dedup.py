"""Deduplication that remembers load order.

Every aggregation here has a map-side partial step, so a hot key (one player
in a third of all rows) is reduced on every partition before the shuffle and
never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def distinct_first(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Distinct rows over ``columns`` (nulls equal), each with its smallest ``order_col``.

    When the order is a struct whose last field is a number (a line number),
    the minimum is taken in two aggregations.  The first keeps the smallest
    number per distinct row and order prefix; its buffer is a number, so it is
    a hash aggregation.  The second takes the smallest whole order per distinct
    row over those far fewer rows.  Struct order is lexicographic with nulls
    first, so this equals one minimum over the whole struct.
    """
    dtype = df.schema[order_col].dataType
    if (not isinstance(dtype, T.StructType) or len(dtype.fields) < 2
            or not isinstance(dtype.fields[-1].dataType, T.NumericType)):
        return df.groupBy(*columns).agg(F.min(order_col).alias(order_col))
    *prefix, last = dtype.fields
    order = F.col(order_col)
    prefix_cols = [f"_dedup_p{i}" for i in range(len(prefix))]
    per_prefix = (
        df.select(*columns, *[order[f.name].alias(c) for f, c in zip(prefix, prefix_cols)],
                  order[last.name].alias("_dedup_last"))
        .groupBy(*columns, *prefix_cols)
        .agg(F.min("_dedup_last").alias("_dedup_last"),
             F.max(F.col("_dedup_last").isNull()).alias("_dedup_null"))
    )
    smallest_last = F.when(~F.col("_dedup_null"), F.col("_dedup_last")).cast(last.dataType)
    rebuilt = F.struct(*[F.col(c).alias(f.name) for f, c in zip(prefix, prefix_cols)],
                       smallest_last.alias(last.name))
    return per_prefix.groupBy(*columns).agg(F.min(rebuilt).alias(order_col))


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """One row per ``key``: the whole row whose ``order_col`` is smallest.

    The minimum is taken over a struct that starts with ``order_col``, so the
    remaining columns travel with the winning order value.
    """
    payload = [c for c in df.columns if c not in key and c != order_col]
    winner = F.min(F.struct(F.col(order_col), *[F.col(c) for c in payload])).alias("_first")
    return df.groupBy(*key).agg(winner).select(*key, "_first.*")
