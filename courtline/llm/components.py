"""Connected components of a graph given as links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import staged


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the least node around it.

    The large star moves a node's larger neighbours, the small star the smaller
    ones and the node itself.  Links run from ``a`` down to ``b``.  Nothing is broadcast:
    every round would leave one more table of nodes in the driver's memory.
    """
    near = links.union(links.select(F.col("b"), F.col("a"))).toDF("a", "b") if larger else links
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = near.join(least.hint("merge"), "a")
    if larger:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; a component is named by its least node.

    ``links`` has two columns of one sortable type.  Each round writes its links to
    the shared folder, so a lost executor costs one round at most, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now, before = staged(now, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
        before, now = state, staged(_stars(_stars(now, True), False), "links")
