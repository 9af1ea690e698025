"""Key lookups against stored tables.

A stored dimension grows with the data, so joins leave the choice of a broadcast to
Spark, which knows the sizes; in a shuffle join adaptive execution splits skewed
keys (a hot player name).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_ids(
    rows: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    id_col: str,
    out_col: str,
) -> DataFrame:
    """Left join ``rows`` to every ``lookup`` row whose ``right_key`` equals ``left_key``.

    Each match adds a row (shared names multiply rows); no match leaves
    ``out_col`` null.  A null key matches nothing.  ``lookup`` should already be
    narrowed.
    """
    right = lookup.select(F.col(right_key).alias("_lk_key"), F.col(id_col).alias(out_col)).where(
        F.col("_lk_key").isNotNull()
    )
    return rows.join(right, rows[left_key] == right["_lk_key"], "left").drop("_lk_key")


def attach_available_ids(
    rows: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    id_col: str,
    out_col: str,
    unit_col: str,
    available_col: str,
) -> DataFrame:
    """As :func:`attach_ids`, but a lookup row only matches rows of units at or after its own.

    ``available_col`` null means available to every unit.  The join is an
    equi-join on the key with the unit comparison as an extra condition.
    """
    right = lookup.select(F.col(right_key).alias("_lk_key"), F.col(id_col).alias(out_col),
                          F.col(available_col).alias("_lk_from")).where(F.col("_lk_key").isNotNull())
    cond = (rows[left_key] == right["_lk_key"]) & (
        right["_lk_from"].isNull() | (right["_lk_from"] <= rows[unit_col]))
    return rows.join(right, cond, "left").drop("_lk_key", "_lk_from")


def new_keys_only(batch: DataFrame, table_keys: DataFrame, key: Sequence[str], together: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not among ``table_keys`` (a left anti join).

    ``together`` names a column of ``key`` by which ``batch`` is already dealt out.  Its rows then stay
    where they are, and the table's keys come to them as one list per value, so a value should have
    hundreds of keys, not millions.  Rows without that value are new.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    stored = table_keys.select(*key).where(present)
    if together is None:
        return batch.join(stored, list(key), "left_anti")
    rest = F.struct(*[F.col(k).cast(table_keys.schema[k].dataType).alias(k) for k in key if k != together])
    known = stored.groupBy(together).agg(F.collect_set(rest).alias("_known"))
    is_known = F.coalesce(F.array_contains("_known", rest), F.lit(False))
    return batch.join(known, together, "left").where(~is_known).select(*batch.columns)
