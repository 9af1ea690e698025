"""Quality rules learned as a decision list and applied as one Spark conditional expression.

Sequential covering: grow one conjunction of thresholds that picks out poor
documents, prune it on rows it has not seen, take the documents it covers away,
and go on with the rest.  The rules come out in order, each readable as it is.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, staged
from courtline.llm.text_stats import COUNTS, rates, with_text_stats
from courtline.sources.tables import read_table

#: A text with fewer words fails outright.
MIN_WORDS = 10
#: So does one with more than this percentage of its words in repeated passages.
MAX_REPEAT_PERCENT = 20


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def on(self, measures: dict[str, Column]) -> Column:
        value = measures[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def labelled_sample(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Up to ``max_labelled`` labelled documents with ``stats`` and ``poor``.

    The sample is the labels first in order of a hash of the id, so it is the
    same on every run; ``max_labelled`` also bounds what is broadcast.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id").agg((F.min("quality") == 0).alias("poor"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return with_text_stats(rows).select("doc_id", "poor", "stats")


def _quantiles(rows: DataFrame, names: list[str], steps: int) -> dict[str, list[float]]:
    """Candidate thresholds of each measure: midway between quantiles of the poor and of the good rows."""
    at = [(k + 0.5) / steps for k in range(steps)]
    found = rows.groupBy("poor").agg(*[F.percentile_approx(n, at, 1000).alias(n) for n in names]).collect()
    values = {n: sorted({v for row in found for v in (row[n] or [])}) for n in names}
    return {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in values.items()}


def _bin(measure: str, cuts: list[float]) -> Column:
    """How many of the ``cuts`` lie below the measure."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(measure)))


def _gain(p: int, n: int, p0: int, n0: int) -> float:
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0.0


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition | None, int]:
    """The threshold with the highest information gain, and how many good rows it leaves."""
    bins = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _bin(m, cuts).alias("bin")) for m, cuts in thresholds.items()])).alias("b")
    counts = rows.select("poor", bins).groupBy("b.measure", "b.bin").agg(
        F.count_if("poor").alias("p"), F.count_if(~F.col("poor")).alias("n")
    ).collect()
    best, left = (0.0, None), 0
    for measure, cuts in thresholds.items():
        own = {r["bin"]: (r["p"], r["n"]) for r in counts if r["measure"] == measure}
        p0, n0 = sum(p for p, _ in own.values()), sum(n for _, n in own.values())
        p = n = 0
        for k, cut in enumerate(cuts):
            p, n = p + own.get(k, (0, 0))[0], n + own.get(k, (0, 0))[1]
            for above, (pp, nn) in ((False, (p, n)), (True, (p0 - p, n0 - n))):
                gain = _gain(pp, nn, p0, n0)
                if gain > best[0] + 1e-9:
                    best, left = (gain, Condition(measure, above, cut)), nn
    return best[1], left


def _prune(rule: Rule, rows: DataFrame, names: dict[str, Column]) -> tuple[Rule, int, int]:
    """The shortest prefix of ``rule`` that does best on ``rows``, with the poor and good rows it covers."""
    parts = [reduce(and_, [c.on(names) for c in rule[: k + 1]]) for k in range(len(rule))]
    seen = rows.agg(*[F.count_if(x & F.col("poor")).alias(f"p{k}") for k, x in enumerate(parts)],
                    *[F.count_if(x & ~F.col("poor")).alias(f"n{k}") for k, x in enumerate(parts)]).first()
    worth = lambda k: (seen[f"p{k}"] - seen[f"n{k}"]) / max(1, seen[f"p{k}"] + seen[f"n{k}"])
    k = max(range(len(rule)), key=lambda k: (worth(k), -k))
    return rule[: k + 1], seen[f"p{k}"], seen[f"n{k}"]


def learn_rules(
    sample: DataFrame, max_rules: int = 8, max_conditions: int = 3, steps: int = 24, min_precision: float = 0.9
) -> list[Rule]:
    """Learn an ordered list of rules from rows with ``doc_id``, ``stats`` and ``poor``.

    A third of the rows, by a hash of the id, only prunes.  Learning stops when a
    pruned rule covers no poor row there or is right less often than
    ``min_precision``.  Without poor or without good rows the list is empty.
    """
    table = staged(sample.select("doc_id", "poor", *[v.alias(k) for k, v in rates().items()]), "rule-sample")
    names = {k: F.col(k) for k in rates()}
    thresholds = {k: v for k, v in _quantiles(table, list(names), steps).items() if v}
    rules: list[Rule] = []
    left = table
    pruning = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("prune")), F.lit(3)) == 0
    while thresholds and len(rules) < max_rules:
        rule: Rule = ()
        growing = left.where(~pruning)
        while len(rule) < max_conditions:
            found, good = _best_condition(growing, thresholds)
            if found is None:
                break
            rule += (found,)
            if not good:
                break
            growing = growing.where(found.on(names))
        if not rule:
            break
        rule, poor, good = _prune(rule, left.where(pruning), names)
        if not poor or poor < min_precision * (poor + good):
            break
        rules.append(rule)
        left = left.where(~reduce(and_, [c.on(names) for c in rule]))
    return rules


def decision(rules: list[Rule], stats: str = "stats") -> Column:
    """The text of the first rule that a document meets, null if none does."""
    measures = rates(stats)
    out = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        out = out.when(reduce(and_, [c.on(measures) for c in rule]), F.lit(" and ".join(map(str, rule))))
    return out


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``stats``, ``base_failed``, ``rule`` and ``kept`` added.

    Null and empty texts have no words and so fail.  Repeated rows are judged alike.
    """
    s = F.col("stats")
    failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    rows = with_text_stats(docs).withColumn("base_failed", failed).withColumn("rule", decision(rules))
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def rules_from(spark: SparkSession, docs: DataFrame, folder: str, max_labelled: int = 20_000) -> list[Rule]:
    """Rules learned from at most ``max_labelled`` of the folder's labelled documents."""
    return learn_rules(labelled_sample(docs, read_table(spark, folder, "labels"), max_labelled))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether it fails the fixed limits, and whether it is kept."""
    docs = documents(spark, folder).select("doc_id", "text")
    rows = judged(docs, rules_from(spark, docs, folder))
    return rows.select("doc_id", *[F.col("stats")[c].alias(c) for c in COUNTS], "base_failed", "kept", "rule")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the fixed limits and every learned rule, columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    verdicts = judged(rows, rules_from(spark, docs, folder)).select("row", "kept")
    # Written first: a filter on the verdict would compute the statistics anew for each of its conditions.
    return staged(verdicts, "judged").where("kept").select("row.*")
