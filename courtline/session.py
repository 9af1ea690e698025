"""Session helpers: where intermediate data goes and how lineage is cut."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    Falls back to the SQL warehouse folder when no checkpoint folder is set.
    """
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`shared_root` for one run of a job."""
    return f"{shared_root(spark)}/courtline-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder this is a reliable checkpoint, so a lost executor
    re-reads the written partitions instead of recomputing them.  The frame is
    cached while the checkpoint is written, so its input is read only once.
    Without a checkpoint folder the frame stays persisted to memory and disk.
    """
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.sparkSession.sparkContext.getCheckpointDir():
        try:
            return persisted.checkpoint(eager=True)
        finally:
            persisted.unpersist()
    persisted.count()
    return persisted


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table to a fresh work folder and read it back.

    This cuts the lineage like a reliable checkpoint, and readers get a columnar
    table.  The folder stays, as lazy frames may read it at any later time.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_partitions(spark: SparkSession) -> int:
    """Partition count for range partitioning: the session's shuffle partition setting."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


_BYTE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def conf_bytes(spark: SparkSession, key: str, default: str) -> int:
    """A size setting such as ``128m`` or ``134217728b`` in bytes."""
    text = str(spark.conf.get(key, default)).strip().lower()
    match = re.fullmatch(r"([0-9]+)\s*([a-z]*)", text)
    if not match or match.group(2) not in _BYTE_UNITS:
        raise ValueError(f"{key} is not a size: {text!r}")
    return int(match.group(1)) * _BYTE_UNITS[match.group(2)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made under :func:`new_work_dir`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def staged_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Write ``df`` once as a Parquet table in a fresh work folder and yield it read back.

    Jobs that read the same derived rows several times (each step its own
    columns) then scan a columnar table with pruning instead of recomputing
    the rows.  The folder is made here and removed on exit.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_folder(spark, path)


AQE_EXCLUDED_RULES = "spark.sql.adaptive.optimizer.excludedRules"
AQE_EMPTY_RELATION_RULE = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"


@contextmanager
def keep_empty_branches(spark: SparkSession) -> Iterator[None]:
    """Run the enclosed jobs with adaptive execution's empty-relation pruning off.

    The pruning replaces a plan whose join partner turned out empty by an empty
    relation, which also drops the observed metrics below it.  Loads that count
    their input on the write job keep those counts this way, instead of
    recounting the input when nothing is new.  The setting is restored after.
    """
    before = spark.conf.get(AQE_EXCLUDED_RULES, None)
    rules = [r for r in (before or "").split(",") if r.strip()]
    if AQE_EMPTY_RELATION_RULE not in rules:
        spark.conf.set(AQE_EXCLUDED_RULES, ",".join([*rules, AQE_EMPTY_RELATION_RULE]))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(AQE_EXCLUDED_RULES)
        else:
            spark.conf.set(AQE_EXCLUDED_RULES, before)
