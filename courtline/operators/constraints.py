"""Not-null and unique rules checked on stored data.

Plain Parquet tables enforce neither, so the rules are checked as queries: one
pass counts the nulls of every not-null column, and each unique rule is one
aggregation on its key.  A key with a null part never conflicts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rule", T.StringType(), False),
    T.StructField("key_value", T.StringType(), True),
    T.StructField("rows", T.LongType(), False),
])


def new_violations(
    before: DataFrame,
    after: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Violations in ``after`` that ``before`` does not have to the same extent.

    A rewrite must add none, but rows that broke a rule before are no fault of it.
    """
    old, new = (check_constraints(df, table_name, not_null, unique) for df in (before, after))
    return new.exceptAll(old)


def unique_rule_name(key: Sequence[str]) -> str:
    return "unique:" + ",".join(key)


def check_constraints(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    unique: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Violations of the rules, as ``(table_name, rule, key_value, rows)``.

    A not-null rule with null rows gives one row ``('not_null:<column>', null, n)``;
    a unique rule gives one row per key value held by two or more rows, with the
    key parts joined by ``'|'``.  No violation, no row.
    """
    parts: list[DataFrame] = []
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(f"not_null:{c}").alias("rule"), F.col(c).cast("long").alias("rows"))
            for c in not_null
        ])))
        parts.append(stacked.where(F.col("rows") > 0).select(
            F.lit(table_name).alias("table_name"), "rule",
            F.lit(None).cast("string").alias("key_value"), "rows"))
    for key in unique:
        present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
        dup = (
            df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
        )
        parts.append(dup.select(
            F.lit(table_name).alias("table_name"),
            F.lit(unique_rule_name(key)).alias("rule"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
            F.col("rows").cast("long").alias("rows")))
    if not parts:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b), parts)
