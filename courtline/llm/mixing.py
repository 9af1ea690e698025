"""Mix documents to target weights over a domain, language and source tree.

A token budget runs down the tree by weight.  A node that can't use its share
passes the rest to its siblings first, and only what all of them leave goes to
the level above.  Each leaf then gives the prefix of its documents, in seeded
random order, that fits its budget, starting new epochs where it may repeat.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.common import SPACES, documents, staged, text_of

#: From the root down.
LEVELS = ("domain", "lang", "source")
#: Slices of the random order; sums of a slice are made before rows are looked at.
SLICES = 4096
UNKNOWN = "unknown"

#: The mix used unless another is given: weights of domains, and of languages within each.
DOMAIN_WEIGHTS = {"core": 0.6, "wide": 0.4}
LANG_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def domain_of_source(source: Column) -> Column:
    """Sources whose number is even are the core domain, all others the wide one."""
    number = F.regexp_extract(source, r"([0-9])$", 1)
    return F.when(number.isin("0", "2", "4", "6", "8"), "core").otherwise("wide")


def _fill(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``above`` over its children by ``weight``, none getting more than its ``room``.

    Children are taken by room per weight.  One is full if giving every later child
    as much per weight would not exceed what is left; the others share the rest by
    weight, which is where the shortage of the full ones goes.
    """
    family = Window.partitionBy(*parents)
    sofar = family.orderBy("level", *LEVELS[: len(parents)]).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    rows = nodes.where("weight > 0").withColumn("level", F.col("room") / F.col("weight"))
    need = F.coalesce(F.sum("room").over(sofar), zero) + F.col("level") * (F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(sofar), zero))
    rows = rows.withColumn("full", need <= F.col("above"))
    taken, open_weight = F.sum(F.when(F.col("full"), F.col("room")).otherwise(zero)), F.sum(F.when(F.col("full"), zero).otherwise(F.col("weight")))
    rest = F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * F.try_divide(F.col("above") - taken.over(family), open_weight.over(family)))
    return rows.withColumn("budget", rest)


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    own = F.lit(1.0)
    for name, weight in weights.get(level, {}).items():
        own = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(own)
    return own


def leaf_budgets(leaves: DataFrame, total: float, epochs: int, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Budget of each leaf, from rows (domain, lang, source, tokens).

    ``weights`` maps a level to the weights of its names; a name without one gets
    1, one of weight 0 gets nothing.  A leaf can hold ``epochs`` times its tokens, an
    inner node what its leaves hold, so a shortage leaves a node only when its
    whole subtree is full.
    """
    frame = leaves.withColumn("room", F.col("tokens") * float(epochs))
    for level in LEVELS:  # what may get nothing is no room of the nodes above it either
        frame = frame.where(_weight(level, weights) > 0)
    above = frame.sparkSession.range(1).select(F.lit(0).alias("root"), F.lit(float(total)).alias("above"))
    parents = ["root"]
    for level in LEVELS:
        keys = [*parents[1:], level]
        nodes = frame.withColumn("root", F.lit(0)).groupBy("root", *keys).agg(F.sum("room").alias("room")).withColumn("weight", _weight(level, weights))
        given = _fill(nodes.join(above, parents), parents)
        above, parents = given.select("root", *keys, F.col("budget").alias("above")), ["root", *keys]
    return above.select(*LEVELS, F.col("above").alias("budget"))


def _order(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.col("doc_id"), epoch, F.lit(seed))


def _slice(order: Column) -> Column:
    """Which of the ``SLICES`` equal parts of the hash range ``order`` falls in."""
    return F.shiftright(order, 52) + SLICES // 2


def with_leaf(docs: DataFrame, domain: Column) -> DataFrame:
    """One struct column ``leaf`` beside the documents; a missing name counts as ``unknown``."""
    named = [F.coalesce(x, F.lit(UNKNOWN)).alias(n) for n, x in zip(LEVELS, (domain, F.col("lang"), F.col("source")))]
    return docs.withColumn("leaf", F.struct(*named))


def docs_row(docs: DataFrame) -> Column:
    """All columns but those that the mix adds, as one, so that none clashes with a column used on the way."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("leaf", "epoch", "domain")]).alias("row")


def cut_points(sizes: DataFrame, budgets: DataFrame, epochs: int, seed: int) -> DataFrame:
    """For each leaf and epoch, the last (order, doc_id) that its budget admits.

    ``sizes`` has leaf, doc_id and tokens.  The running total is taken over slices
    of the random order first, one small row each, so a leaf with a third of all
    rows is never summed in one task; only the slice where the budget ends is then
    gone through row by row.
    """
    turns = sizes.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))).withColumn("order", _order(F.col("epoch"), seed))
    turns = turns.withColumn("slice", _slice(F.col("order")))
    sums = turns.groupBy("leaf", "epoch", "slice").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("epoch", "slice").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.withColumn("before", F.coalesce(before, F.lit(0)))
    given = budgets.select(F.struct(*LEVELS).alias("leaf"), "budget")
    edge = sums.join(given, "leaf").where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("tokens") > F.col("budget")))
    rows = turns.join(F.broadcast(edge.select("leaf", "epoch", "slice", "before", "budget")), ["leaf", "epoch", "slice"])
    running = F.sum("tokens").over(Window.partitionBy("leaf", "epoch", "slice").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    last = rows.withColumn("total", F.col("before") + running).where(F.col("total") <= F.col("budget"))
    last = last.groupBy("leaf", "epoch", "slice").agg(F.max(F.struct("order", "doc_id")).alias("last"))
    return edge.select("leaf", "epoch", "slice").join(last, ["leaf", "epoch", "slice"], "left")


def mixed(
    docs: DataFrame,
    domain: Column | None = None,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    share: float = 0.5,
    epochs: int = 2,
    seed: int = 7,
) -> DataFrame:
    """The documents chosen for the mix, with ``epoch`` and ``domain`` added; earlier columns of these names,
    and one named ``leaf``, go.

    The budget is ``share`` of all tokens in ``docs``.  A document may appear once
    per epoch, up to ``epochs`` times.  A document longer than what is left ends
    its leaf's prefix.  Documents without words cost nothing and come along with
    the slice they fall in.  Rows with a null id are left out, as their place in the
    random order would not be defined; repeated rows are taken or left together.
    """
    domain = domain_of_source(F.col("source")) if domain is None else domain
    weights = {"domain": DOMAIN_WEIGHTS, "lang": LANG_WEIGHTS} if weights is None else weights
    rows = with_leaf(docs.where(F.col("doc_id").isNotNull()), domain).select(docs_row(docs), "leaf", "doc_id", "text")
    tokens = F.size(F.array_remove(F.split(text_of(), SPACES), "")).cast("bigint")
    sizes = staged(rows.select("leaf", "doc_id", tokens.alias("tokens")), "mix-sizes")
    leaves = sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).select("leaf.*", "tokens")
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    budgets = staged(leaf_budgets(leaves, share * total, epochs, weights), "mix-budgets")
    cuts = cut_points(sizes, budgets, epochs, seed)
    ends = cuts.groupBy("leaf").agg(F.min(F.struct("epoch", "slice", "last")).alias("end"))
    # One row per source of the tree, so it may be broadcast.
    plan = staged(budgets.select(F.struct(*LEVELS).alias("leaf")).join(ends, "leaf", "left"), "mix-plan")
    taken = rows.join(F.broadcast(plan), "leaf").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    order, end = _order(F.col("epoch"), seed), F.col("end")
    here = F.struct("epoch", _slice(order).alias("slice"))
    edge = F.struct(end["epoch"].alias("epoch"), end["slice"].alias("slice"))
    inside = end.isNull() | (here < edge) | ((here == edge) & (F.struct(order.alias("order"), "doc_id") <= end["last"]))
    return taken.where(inside).select("row.*", "epoch", F.col("leaf")["domain"].alias("domain"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus mixed to the default weights: document, epoch and leaf."""
    return mixed(documents(spark, folder)).select("doc_id", "epoch", "domain", "lang", "source")


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` mixed to the default weights, with ``epoch`` and ``domain`` added."""
    return mixed(docs)
