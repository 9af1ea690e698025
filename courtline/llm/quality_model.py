"""Document quality by regularised quadratic discriminant analysis.

Each class is a normal density over transformed statistics of the text.  Class
covariances are shrunk towards their common one and towards a multiple of the
identity, so that they can always be inverted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, held_out, staged
from courtline.llm.text_stats import rates, with_text_stats
from courtline.sources.tables import read_table

NAMES = ("log_words", "word_length", "symbol_rate", "mark_rate", "repeat_rate", "gap_rate")


@dataclass(frozen=True)
class Discriminant:
    """Means and lower Cholesky factors of the classes (poor, good), and the log of their prior shares."""

    means: np.ndarray
    factors: np.ndarray
    priors: np.ndarray

    def good(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        logs = []
        for mean, factor, prior in zip(self.means, self.factors, self.priors):
            z = np.linalg.solve(factor, (x - mean).T)
            logs.append(prior - np.log(np.diag(factor)).sum() - 0.5 * (z * z).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def text_features(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics...) of each whole text, on a log scale where a rate has a long tail."""
    found = rates()
    values = [F.log1p(20 * found[n]) if n.endswith("_rate") else found[n] for n in NAMES]
    return with_text_stats(docs.select("doc_id", "text")).select("doc_id", *[v.alias(n) for n, v in zip(NAMES, values)])


def fit(rows: DataFrame, shrink: float = 0.1, ridge: float = 0.01) -> Discriminant | None:
    """Fit from rows with the features and ``good``; None if one class is missing.

    Spark sums the features and their products, so any number of rows is fitted
    from two small result rows.
    """
    pairs = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
    sums = rows.groupBy("good").agg(
        F.count("*").alias("n"), *[F.sum(n).alias(n) for n in NAMES],
        *[F.sum(F.col(NAMES[i]) * F.col(NAMES[j])).alias(f"p{i}_{j}") for i, j in pairs],
    ).collect()
    if len(sums) < 2:
        return None
    counts, means, scatter = [], [], []
    for row in sorted(sums, key=lambda r: r["good"]):
        mean = np.array([row[n] for n in NAMES]) / row["n"]
        products = np.zeros((len(NAMES), len(NAMES)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p{i}_{j}"] / row["n"]
        counts.append(row["n"])
        means.append(mean)
        scatter.append(products - np.outer(mean, mean))
    share = np.array(counts) / sum(counts)
    common = sum(s * c for s, c in zip(share, scatter))
    size = max(np.trace(common) / len(NAMES), 1e-6)
    shrunk = [(1 - shrink) * c + shrink * common + ridge * size * np.eye(len(NAMES)) for c in scatter]
    return Discriminant(np.array(means), np.array([np.linalg.cholesky(c) for c in shrunk]), np.log(share))


def scored(features: DataFrame, model: Discriminant | None) -> DataFrame:
    """(doc_id, score) per row; 0.5 throughout where there is no model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            score = model.good(x) if model else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return features.select(F.col("doc_id").cast("bigint"), *NAMES).mapInArrow(run, "doc_id bigint, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    The model learns from labelled documents that aren't held out, and sees only
    statistics of the text.  Null and empty texts have zeros for statistics and are
    scored like any other.  Repeated rows count as often as they occur.
    """
    features = staged(text_features(docs), "text-features")
    out = held_out("doc_id", 3, 1)
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    model = fit(features.where(~out).join(known, "doc_id"))
    return scored(features, model).select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the corpus, learned from its labels."""
    return quality_scores(documents(spark, folder), read_table(spark, folder, "labels"))
