"""Dense surrogate ids in a given order, computed in parallel.

A window with no partition key would send every row to one task.  Instead the
rows are range-partitioned on the order, sorted inside each partition, numbered
locally and written to the shared work folder once.  Each partition's offset is the
running total of the sizes of the partitions before it (one row per partition,
so that table is tiny and is broadcast).  Range bounds are sampled, so they can
differ each time they are computed; sizes and numbers therefore both read the
written rows.  Given a unique order, the ids do not depend on the number of
partitions or workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.session import default_partitions, staged


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "id",
    base: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``base`` + 1, 2, ... following ``order_by`` (which should be unique)."""
    spark = df.sparkSession
    n = num_partitions or default_partitions(spark)
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    named = {c for c in order_by if isinstance(c, str)}
    tiebreak = [F.col(c) for c in df.columns if c not in named]
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys, *tiebreak)
        .withColumns({"_rk_part": F.spark_partition_id(), "_rk_seq": F.monotonically_increasing_id()})
    )
    tagged = staged(tagged, "numbered")
    before = Window.orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        tagged.groupBy("_rk_part")
        .agg(F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_seq").alias("_rk_first"))
        .withColumn("_rk_before", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)))
        .drop("_rk_n")
    )
    rank = F.col("_rk_before") + (F.col("_rk_seq") - F.col("_rk_first")) + F.lit(1)
    return (
        tagged.join(F.broadcast(sizes), "_rk_part")
        .withColumn(id_col, (F.lit(base).cast("long") + rank).cast("long"))
        .drop("_rk_part", "_rk_seq", "_rk_first", "_rk_before")
    )
