"""Free-text match scores read into sets and games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.sources.tables import read_table

#: Games of the winner and the loser, then the points of a tiebreak's loser.
SET = r"([0-9]{1,3})-([0-9]{1,3})(\([0-9]{1,3}\))?"
ENDINGS = {"RET": "retired", "DEF": "default"}
COUNTS = ("winner_sets", "loser_sets", "winner_games", "loser_games", "tiebreaks")


def _takes_set(own: Column, other: Column) -> Column:
    """Whether a side has won a set: seven games or more and ahead, or six to four at most."""
    return ((own > other) & (own >= 7)) | ((own == 6) & (other <= 4))


def score_columns(score: str = "score") -> dict[str, Column]:
    """``outcome`` of a score text, and the sets, games and tiebreaks it lists.

    A score is a list of sets; it may end in ``RET`` or ``DEF``, or be ``W/O`` alone.  Any
    other text is ``unreadable`` and a missing one ``unknown``; neither has counts.
    A set that nobody has won yet still adds its games.
    """
    parts = F.split(score, " +")
    is_set = lambda part: part.rlike(rf"^{SET}\z")
    sets = F.filter(parts, is_set)
    last = F.element_at(parts, -1)
    only_last_left = F.size(sets) == F.size(parts) - 1
    outcome = (
        F.when(F.col(score).isNull(), "unknown")
        .when(F.size(sets) == F.size(parts), "completed")
        .when(F.col(score) == "W/O", "walkover"))
    for text, name in ENDINGS.items():
        outcome = outcome.when(only_last_left & (last == text), name)
    outcome = outcome.otherwise("unreadable")

    games = lambda part, side: F.regexp_extract(part, SET, side).cast("bigint")
    total = lambda value: F.aggregate(sets, F.lit(0).cast("bigint"), lambda sum_, part: sum_ + value(part))
    won = lambda own, other: total(lambda part: _takes_set(games(part, own), games(part, other)).cast("bigint"))
    values = (won(1, 2), won(2, 1), total(lambda p: games(p, 1)), total(lambda p: games(p, 2)), total(lambda p: p.endswith(")").cast("bigint")))
    readable = ~outcome.isin("unknown", "unreadable")
    return {"outcome": outcome} | {name: F.when(readable, value) for name, value in zip(COUNTS, values)}


def match_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How every stored match ended, with its sets, games and tiebreaks."""
    columns = score_columns()
    return read_table(spark, tables, "match_store").select("id", *[c.alias(name) for name, c in columns.items()])


_PART = "[0-9]{1,3}-[0-9]{1,3}(\\([0-9]{1,3}\\))?"
MATCH_SCORES_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS n, id, score, CASE
    WHEN score IS NULL THEN 'unknown' WHEN score = 'W/O' THEN 'walkover'
    WHEN regexp_full_match(score, '{_PART}( +{_PART})*') THEN 'completed'
    WHEN regexp_full_match(score, '({_PART} +)*RET') THEN 'retired'
    WHEN regexp_full_match(score, '({_PART} +)*DEF') THEN 'default' ELSE 'unreadable' END AS outcome FROM match_store),
s AS (SELECT n, unnest(regexp_extract_all(score, '{_PART}')) AS part FROM o WHERE outcome IN ('completed', 'retired', 'default')),
g AS (SELECT n, CAST(regexp_extract(part, '^[0-9]+') AS BIGINT) AS a, CAST(regexp_extract(part, '-([0-9]+)', 1) AS BIGINT) AS b, contains(part, '(') AS tie FROM s),
c AS (SELECT n, count(*) FILTER (a > b AND (a >= 7 OR (a = 6 AND b <= 4))) AS ws, count(*) FILTER (b > a AND (b >= 7 OR (b = 6 AND a <= 4))) AS ls,
             CAST(sum(a) AS BIGINT) AS wg, CAST(sum(b) AS BIGINT) AS lg, count(*) FILTER (tie) AS t FROM g GROUP BY n)
SELECT id, outcome, {", ".join(f"CASE WHEN outcome NOT IN ('unknown', 'unreadable') THEN coalesce({c}, 0) END AS {name}" for c, name in zip(("ws", "ls", "wg", "lg", "t"), COUNTS))}
FROM o LEFT JOIN c USING (n)"""
