"""What differs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``key``, ``column_name``, ``change``, ``old_value`` and ``new_value`` of everything that differs.

    A key that only one version has gives a row for every column, 'added' or 'removed'.  A
    key of both gives a 'changed' row for each column whose values differ; nulls are
    equal.  Values are text.  Keys must be unique and without nulls in both versions.
    """
    held = lambda rows, name: rows.select(*key, F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias(name))
    rows = held(old, "old").join(held(new, "new"), list(key), "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("old")[c].alias("old_value"), F.col("new")[c].alias("new_value")) for c in columns])
    rows = rows.select(*key, change.alias("change"), F.inline(cells))
    differs = (F.col("change") != "changed") | ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return rows.where(differs).select(*key, "column_name", "change", "old_value", "new_value")
