"""Tell real secrets from look-alikes with a random forest over labelled findings.

A scan for long mixed strings also finds checksums, ids and the like.  The forest
sees a candidate's length, how often its characters change kind, how much of it
is dictionary words, the path it was found under and the words beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import text_of
from courtline.llm.personal_data import CONTEXT, found_spans

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{16,}+={0,2}+"
NUMBERS = ("length", "changes", "digit_share", "characters", "dictionary_share")


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, start, end, value, path, before, after) of every candidate in the whole texts.

    Candidates have 16 characters at least, with a letter and a digit.  ``before`` and
    ``after`` are the words beside it, empty at the ends of a text.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), text_of().alias("text"))
    found = F.filter(found_spans(F.col("text"), CANDIDATE, "[A-Za-z0-9+/_-]{16}", 0), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    beside = F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.lower(F.regexp_extract(F.substring("text", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))), r"(\p{L}+)[^\p{L}]*$", 1)).alias("before"),
        F.lower(F.regexp_extract(F.substring("text", s["end"] + 1, F.lit(CONTEXT)), r"^[^\p{L}]*(\p{L}+)", 1)).alias("after"),
    ))
    rows = rows.withColumn("found", found).where(F.size("found") > 0)
    return rows.select("doc_id", "path", F.explode(beside).alias("s")).select("doc_id", "s.start", "s.end", "s.value", "path", "s.before", "s.after")


def common_words(docs: DataFrame, size: int = 300) -> list[str]:
    """The ``size`` most frequent words of four to twelve letters a-z: a small dictionary."""
    words = docs.select(F.explode(F.split(F.lower(text_of()), "[^a-z]+")).alias("word")).where(F.length("word").between(4, 12))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(size).collect()]


def with_features(rows: DataFrame, dictionary: list[str]) -> DataFrame:
    """Findings with the numbers and the hints that the forest reads."""
    value = F.coalesce("value", F.lit(""))
    kinds = value
    for pattern, sign in (("[0-9]+", "0"), ("[A-Z]+", "A"), ("[a-z]+", "a")):
        kinds = F.regexp_replace(kinds, pattern, sign)
    size = F.greatest(F.length(value), F.lit(1))
    left = F.regexp_replace(F.lower(value), "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^", "")
    hints = F.concat(
        F.transform(F.split(F.coalesce("path", F.lit("")), "[/.]+"), lambda p: F.concat(F.lit("path:"), p)),
        F.array(F.concat(F.lit("before:"), F.coalesce("before", F.lit(""))), F.concat(F.lit("after:"), F.coalesce("after", F.lit("")))),
    )
    numbers = {
        "length": F.length(value), "changes": F.length(kinds) / size, "digit_share": F.length(F.regexp_replace(value, "[^0-9]", "")) / size,
        "characters": F.size(F.array_distinct(F.split(value, ""))), "dictionary_share": 1 - F.length(left) / size,
    }
    return rows.withColumns({k: v.cast("double") for k, v in numbers.items()} | {"hints": hints})


def train(labelled: DataFrame, dictionary: list[str], trees: int = 30, depth: int = 6, max_rows: int = 50_000, seed: int = 7) -> PipelineModel | None:
    """A forest from findings with ``is_secret`` (0 or 1), at most ``max_rows`` of them by a hash of the value.

    None where no finding is labelled.
    """
    rows = with_features(labelled.where(F.col("is_secret").isNotNull()), dictionary).withColumn("label", F.col("is_secret").cast("double"))
    rows = rows.orderBy(F.xxhash64("value", "before", "after"), "value").limit(max_rows)
    if rows.isEmpty():
        return None
    steps = [
        HashingTF(inputCol="hints", outputCol="hashed", numFeatures=256, binary=True), VectorAssembler(inputCols=[*NUMBERS, "hashed"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
    ]
    return Pipeline(stages=steps).fit(rows)


def judged_findings(found: DataFrame, model: PipelineModel | None, dictionary: list[str]) -> DataFrame:
    """``found`` with ``secret_score`` from 0 to 1 and ``is_secret``; look-alikes stay in, marked false.

    Without a model nothing speaks against a finding: all score 0.5 and count as secrets.
    """
    if model is None:
        return found.select("*", F.lit(0.5).alias("secret_score"), F.lit(True).alias("is_secret"))
    share = lambda: F.get(vector_to_array("probability"), F.lit(1))
    rows = model.transform(with_features(found, dictionary)).withColumn("secret_score", F.coalesce(share(), F.lit(0.0)))
    return rows.select(*found.columns, "secret_score", (F.col("secret_score") >= 0.5).alias("is_secret"))
