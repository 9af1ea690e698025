"""Find personal data: fixed patterns first, then identifiers that stand where such data stands.

What the fixed patterns find are seeds.  The words around them form lexical
patterns; a pattern is trusted as far as the different identifiers seen in it are
known ones, and an unknown identifier as far as it stands in trusted patterns.
Spark scores that graph in a few rounds and adds the identifiers it has
come to trust.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.common import documents, staged, text_of

#: Kinds in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")

#: Possessive forms, and starts only where a run of characters starts, keep long runs linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this has no match of the kind.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]{2}|[0-9][\x20-][0-9]", "phone": r"\+[0-9]"}
#: Anything that might identify somebody: a run of such characters with a digit or an at sign.
CANDIDATE = r"(?<![A-Za-z0-9@._%+-])[A-Za-z._%+-]*+[0-9@][A-Za-z0-9@._%+-]*+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"
#: Characters looked at on each side for the words around an identifier.
CONTEXT = 60


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(F.try_to_number(c, F.lit("9")).cast("int"))).otherwise(F.try_to_number(c, F.lit("9")).cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(_digits(value)).between(12, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def found_spans(text: Column, pattern: str, needs: str, rank: int) -> Column:
    """All matches with their places: the text between matches and the matches, laid end to end."""
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(a: Column, p: Column) -> Column:
        begin = a["at"] + F.length(p["gap"])
        end = begin + F.coalesce(F.length(p["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), p["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    spans = F.filter(F.aggregate(parts, start, step, lambda a: a["spans"]), lambda s: s["value"].isNotNull())
    return F.when(text.rlike(needs), spans).otherwise(F.array().cast(SPAN))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def _contexts(text: Column, span: Column) -> Column:
    """Lexical patterns of a span: the two words before it, and the words on either side.

    White space or marks may stand between; digits don't count as words.
    """
    low = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.lower(F.substring(text, low + 1, span["start"] - low))
    after = F.lower(F.substring(text, span["end"] + 1, F.lit(CONTEXT)))
    left = F.regexp_extract(before, r"(\p{L}+)[^\p{L}\p{N}]*$", 1)
    two = F.regexp_extract(before, r"(\p{L}+[^\p{L}\p{N}]+\p{L}+)[^\p{L}\p{N}]*$", 1)
    right = F.regexp_extract(after, r"^[^\p{L}\p{N}]*(\p{L}+)", 1)
    both = F.when((left != "") & (right != ""), F.concat(left, F.lit(" _ "), right))
    return F.array_compact(F.array(F.when(two != "", F.concat(F.regexp_replace(two, r"[^\p{L}]+", " "), F.lit(" _"))), both))


def base_spans(docs: DataFrame) -> DataFrame:
    """(row, doc_id, base, others): spans of the fixed patterns, and other candidates, both with contexts.

    ``row`` numbers the rows once they are written.  Candidates have four digits or
    an at sign at least and don't touch a base span.
    """
    rows = docs.select("doc_id", text_of().alias("text"))
    for rank, kind in enumerate(KINDS):
        rows = rows.withColumn(kind, _kept(kind, rank))
    rows = rows.withColumn("base", F.concat(*KINDS)).withColumn("others", found_spans(F.col("text"), CANDIDATE, "[0-9]{4}|@", 0))
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    telling = lambda s: (F.length(_digits(s["value"])) >= 4) | F.contains(s["value"], F.lit("@"))
    rows = rows.withColumn("others", F.filter("others", lambda s: telling(s) & free(s)))
    with_context = lambda name: F.transform(name, lambda s: F.struct(s["start"], s["rank"], s["end"], F.lower(s["value"]).alias("value"), _contexts(F.col("text"), s).alias("contexts")))
    return rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", with_context("base").alias("base"), with_context("others").alias("others"))


def _kept(kind: str, rank: int) -> Column:
    """Matches of one kind that hold up; what fails is dropped and not tried again."""
    return F.filter(found_spans(F.col("text"), PATTERNS[kind], NEEDS[kind], rank), lambda s: _valid(kind, s["value"]))


def trusted_identifiers(found: DataFrame, rounds: int = 3, min_known: int = 3, min_trust: float = 0.8) -> DataFrame:
    """(value, rank) of candidates that the bootstrapped patterns vouch for.

    In each round a pattern is scored by the share of its different identifiers that
    are known to be of one kind, with ``min_known`` of them at least, and a
    candidate by the chance that one of its patterns is right.  Those that reach
    ``min_trust`` are known in the next round.
    """
    def links(name: str, rank: Column) -> DataFrame:
        spans = found.select(F.explode(name).alias("s")).select("s.value", rank.alias("rank"), F.explode("s.contexts").alias("pattern"))
        return spans.groupBy("pattern", "value").agg(F.min("rank").alias("rank"))

    graph = links("base", F.col("s.rank")).union(links("others", F.lit(None).cast("int")))
    graph = staged(graph.groupBy("pattern", "value").agg(F.min("rank").alias("rank")), "identifier-graph")
    learned = graph.where(F.lit(False)).select("value", F.col("rank").alias("learned"))
    for _ in range(rounds):
        now = graph.join(learned, "value", "left").withColumn("kind", F.coalesce("rank", "learned"))
        known = [F.struct(F.count_if(F.col("kind") == k).alias("n"), F.lit(k).alias("rank")) for k in range(len(KINDS))]
        patterns = now.groupBy("pattern").agg(F.count("*").alias("all"), F.greatest(*known).alias("best"))
        patterns = patterns.where(F.col("best.n") >= min_known).select("pattern", F.col("best.rank").alias("vote"), (F.col("best.n") / (F.col("all") + 0.5)).alias("share"))
        votes = graph.where("rank IS NULL").join(patterns, "pattern").groupBy("value", "vote").agg((1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("trust"))
        best = votes.groupBy("value").agg(F.max(F.struct("trust", "vote")).alias("b")).where(F.col("b.trust") >= min_trust)
        learned = staged(best.select("value", F.col("b.vote").alias("learned")), "identifiers")
    return learned.select("value", F.col("learned").alias("rank"))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with its counts of each kind and all spans.

    Offsets count code points, the end is exclusive.  Null and empty texts have no
    spans.  Repeated rows are reported once each.
    """
    found = staged(base_spans(docs), "personal-data")
    trusted = trusted_identifiers(found)
    others = found.where(F.size("others") > 0).select("row", F.explode("others").alias("s"))
    others = others.select("row", F.col("s.value").alias("value"), "s.start", "s.end").join(trusted, "value")
    added = others.groupBy("row").agg(F.collect_set(F.struct("start", "rank", "end")).alias("added"))
    plain = F.transform("base", lambda s: F.struct(s["start"], s["rank"], s["end"]))
    rows = found.withColumn("plain", plain).join(added, "row", "left")
    return rows.select(
        "doc_id", *[_count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)], F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"),
        _listed(F.concat("plain", F.coalesce("added", F.array().cast("array<struct<start:int,rank:int,end:int>>")))).alias("spans"),
    )


def _count(rank: int) -> Column:
    return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return personal_data(documents(spark, folder))
