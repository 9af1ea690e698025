"""Schema changes on stored tables, written to a new location.

Overwriting a Parquet path while reading it deletes the source files before the
read finishes, so every change reads ``source`` and writes ``target``; the
source stays intact until the new table is complete.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.removeprefix("file:").rstrip("/").replace("///", "/")
    return norm(a) == norm(b)


def drop_columns(spark: SparkSession, source: str, target: str, columns: Sequence[str]) -> DataFrame:
    """Rewrite the Parquet table at ``source`` to ``target`` without ``columns``."""
    if _same_path(source, target):
        raise ValueError("a schema change must write to a new location, not over its source")
    df = spark.read.parquet(source)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are not in the table: {missing}")
    df.drop(*columns).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def add_columns(
    spark: SparkSession,
    source: str,
    target: str,
    columns: Mapping[str, tuple[T.DataType, bool]],
) -> DataFrame:
    """Rewrite ``source`` to ``target`` with new empty columns ``{name: (type, nullable)}``.

    A not-null column has no default value, so adding one over existing rows is
    refused before anything is written.
    """
    if _same_path(source, target):
        raise ValueError("a schema change must write to a new location, not over its source")
    df = spark.read.parquet(source)
    clash = [c for c in columns if c in df.columns]
    if clash:
        raise ValueError(f"columns already present: {clash}")
    required = [c for c, (_, nullable) in columns.items() if not nullable]
    if required and not df.isEmpty():
        raise ValueError(f"cannot add NOT NULL columns without a default to a non-empty table: {required}")
    out = df.withColumns({c: F.lit(None).cast(t) for c, (t, _) in columns.items()})
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
