"""Statistics of whole texts, computed with Spark SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.common import SPACES, text_of

#: Words in one window when looking for repeated passages inside a text.
WINDOW = 5
#: Every run of that many words in a text with single spaces; runs overlap.
EACH_WINDOW = "(?<![^ ])(?=(" + " ".join(["[^ ]++"] * WINDOW) + "))"
#: Gaps between words that are not a single space.
UNEVEN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _removed(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _pairs(windows: Column) -> Column:
    """(hash, start) of each window, sorted, so that equal windows stand side by side."""
    return F.sort_array(F.transform(windows, lambda w, i: F.struct(F.xxhash64(w).alias("h"), i.alias("i"))))


def _covered(pairs: Column) -> Column:
    """Words that lie in a window whose hash occurs twice or more, from sorted (hash, start) pairs.

    The starts of all repeated windows, sorted, cover ``WINDOW`` words each, minus their overlap.
    """
    blank = F.array(F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(None).cast("int").alias("i")))
    # Each pair beside the one before and the one after, so that no lookup by index is needed.
    beside = F.arrays_zip(
        pairs.alias("at"), F.concat(blank, pairs).alias("before"), F.slice(pairs, 2, F.size(pairs)).alias("after")
    )
    repeated = F.filter(beside, lambda x: (x["at"]["h"] == x["before"]["h"]) | (x["at"]["h"] == x["after"]["h"]))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"]["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def with_text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one struct column ``stats`` added, replacing any column of that name.

    Fields: the five of :data:`COUNTS` plus ``n_chars`` and ``n_marks`` (exclamation
    marks), all long.  A null or empty text has zeros throughout.
    """
    names = [c for c in docs.columns if c != "stats"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), text_of(f"`{text}`").alias("text"))
    rows = rows.withColumn("words", F.trim(F.regexp_replace("text", UNEVEN, " ")))  # one space between words
    rows = rows.withColumn("windows", F.regexp_extract_all("words", F.lit(EACH_WINDOW), F.lit(1)))
    rows = rows.withColumn("pairs", F.when(F.size("windows") > F.size(F.array_distinct("windows")), _pairs(F.col("windows"))))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    few = F.when(F.col("words") == "", 0).otherwise(F.size(F.split("words", " ")))
    rows = rows.withColumn("n_words", F.when(F.size("windows") > 0, F.size("windows") + (WINDOW - 1)).otherwise(few))
    stats = {
        "n_words": F.col("n_words"),
        "word_chars": F.length("words") - F.greatest(F.col("n_words") - 1, F.lit(0)),
        "n_symbols": _removed(F.col("text"), SYMBOLS),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.col("pairs").isNull(), 0).otherwise(_covered(F.col("pairs"))),
        "n_chars": F.length("text"),
        "n_marks": F.length("text") - F.length(F.replace(F.col("text"), F.lit("!"), F.lit(""))),
    }
    return rows.select("row", F.struct(*[v.cast("bigint").alias(k) for k, v in stats.items()]).alias("stats")).select("row.*", "stats")


def rates(stats: str = "stats") -> dict[str, Column]:
    """Length-free measures made from the counts, by name; zero for an empty text."""
    s = F.col(stats)
    per = lambda part, whole: F.when(s[whole] > 0, s[part] / s[whole]).otherwise(F.lit(0.0))
    return {
        "log_words": F.log1p(s["n_words"].cast("double")),
        "word_length": per("word_chars", "n_words"),
        "symbol_rate": per("n_symbols", "n_words"),
        "mark_rate": per("n_marks", "n_words"),
        "repeat_rate": per("n_repeat_words", "n_words"),
        "dup_line_rate": per("n_dup_lines", "n_words"),
        "gap_rate": F.when(s["n_chars"] > 0, 1 - s["word_chars"] / s["n_chars"]).otherwise(F.lit(0.0)),
    }
