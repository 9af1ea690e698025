"""Playing strength from the point statistics of raw results, which the loads never store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.casts import int_or_null
from courtline.functions.dates import parse_compact_date
from courtline.operators.dedup import first_per_key
from courtline.plans.sqltext import chosen_rows_cte, compact_date, int_text
from courtline.sources.raw import ORDER_COL, chosen_tours, line_order, spread_by_line, with_fields
from courtline.sources.tables import read_table

MATCH_KEY = ("tourney_id", "winner_name", "loser_name")
POINTS = ("svpt", "1stIn", "1stWon", "2ndWon")


def first_results(spark: SparkSession, tables: str, fields: list[str]) -> DataFrame:
    """The first raw row of each match of the chosen tours, with ``fields``; rows without a full key are left out."""
    rows = with_fields(spread_by_line(chosen_tours(read_table(spark, tables, "match_rows"))), [*MATCH_KEY, *fields])
    keyed = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in MATCH_KEY)).withColumn(ORDER_COL, line_order())
    return first_per_key(keyed.select(*MATCH_KEY, *fields, "tour", ORDER_COL), MATCH_KEY, ORDER_COL)


def serve_return_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per player and season, how well the player serves and returns.

    Shares are taken over the summed points of all matches with whole statistics: first serves in,
    points won behind first and second serves, and points won on the opponents' serves.
    """
    points = [f"{side}_{p}" for side in "wl" for p in POINTS]
    rows = first_results(spark, tables, ["tourney_date", "winner_ioc", "loser_ioc", *points])
    rows = rows.withColumns({c: int_or_null(c).cast("bigint") for c in points}).where(" AND ".join(f"`{c}` IS NOT NULL" for c in points))
    side = lambda role, own, other: F.struct(
        F.col(f"{role}_name").alias("name"), F.col(f"{role}_ioc").alias("ioc"),
        *[F.col(f"{own}_{p}").alias(p) for p in POINTS], F.col(f"{other}_svpt").alias("faced"),
        (F.col(f"{other}_1stWon") + F.col(f"{other}_2ndWon")).alias("conceded"))
    sides = rows.select(F.year(parse_compact_date("tourney_date")).alias("season"), F.inline(F.array(side("winner", "w", "l"), side("loser", "l", "w"))))
    sums = sides.where("ioc IS NOT NULL").groupBy("name", "ioc", "season").agg(
        F.count("*").alias("matches"), *[F.sum(c).alias(c) for c in (*POINTS, "faced", "conceded")])
    share = lambda a, b, name: F.try_divide(a.cast("double"), b.cast("double")).alias(name)
    served, first, won, second = (F.col(p) for p in POINTS)
    return sums.select(
        "name", "ioc", "season", "matches", share(first, served, "first_in"), share(won, first, "first_won"),
        share(second, served - first, "second_won"), (1 - share(F.col("conceded"), F.col("faced"), "x")).alias("return_won"))


def favourite_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often the better-ranked player wins, by tour, surface and number of doublings between the ranks."""
    rows = first_results(spark, tables, ["surface", "winner_rank", "loser_rank"]).select(
        "tour", "surface", int_or_null("winner_rank").cast("bigint").alias("w"), int_or_null("loser_rank").cast("bigint").alias("l"))
    rows = rows.where("w > 0 AND l > 0 AND w <> l").withColumn("ratio", F.expr("greatest(w, l) div least(w, l)"))
    # The whole ratio has one binary digit more than there are doublings.
    doublings = (F.length(F.bin("ratio")) - 1).alias("rank_doublings")
    counts = rows.groupBy("tour", "surface", doublings).agg(F.count("*").alias("matches"), F.count_if(F.col("w") < F.col("l")).alias("favourite_won"))
    return counts.withColumn("win_rate", F.col("favourite_won") / F.col("matches"))


def _first_results_cte(fields: list[str]) -> str:
    return f"""{chosen_rows_cte([*MATCH_KEY, *fields])},
f AS (SELECT * FROM r WHERE tourney_id IS NOT NULL AND winner_name IS NOT NULL AND loser_name IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tourney_id, winner_name, loser_name ORDER BY tour_pos, source_file, line_no) = 1)"""


_POINT_FIELDS = [f"{side}_{p}" for side in "wl" for p in POINTS]
SERVE_RETURN_PROFILE_SQL = f"""WITH {_first_results_cte(["tourney_date", "winner_ioc", "loser_ioc", *_POINT_FIELDS])},
n AS (SELECT winner_name, loser_name, winner_ioc, loser_ioc, CAST(year({compact_date('tourney_date')}) AS INT) AS season,
             {', '.join(f'CAST({int_text(c)} AS BIGINT) AS {c}' for c in _POINT_FIELDS)} FROM f),
g AS (SELECT * FROM n WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _POINT_FIELDS)}),
s AS (SELECT winner_name AS name, winner_ioc AS ioc, season, w_svpt AS a, w_1stIn AS b, w_1stWon AS c, w_2ndWon AS d, l_svpt AS e, l_1stWon + l_2ndWon AS h FROM g
      UNION ALL SELECT loser_name, loser_ioc, season, l_svpt, l_1stIn, l_1stWon, l_2ndWon, w_svpt, w_1stWon + w_2ndWon FROM g)
SELECT name, ioc, season, count(*) AS matches, sum(b) / nullif(sum(a), 0)::DOUBLE AS first_in, sum(c) / nullif(sum(b), 0)::DOUBLE AS first_won,
       sum(d) / nullif(sum(a) - sum(b), 0)::DOUBLE AS second_won, 1 - sum(h) / nullif(sum(e), 0)::DOUBLE AS return_won
FROM s WHERE ioc IS NOT NULL GROUP BY name, ioc, season"""

FAVOURITE_WIN_RATES_SQL = f"""WITH {_first_results_cte(["surface", "winner_rank", "loser_rank"])},
n AS (SELECT tour, surface, {int_text('winner_rank')} AS w, {int_text('loser_rank')} AS l FROM f)
SELECT tour, surface, CAST((SELECT max(k) FROM range(32) t(k) WHERE least(w, l)::HUGEINT * (1::HUGEINT << k::INT) <= greatest(w, l)) AS INT) AS rank_doublings,
       count(*) AS matches, count(*) FILTER (w < l) AS favourite_won, count(*) FILTER (w < l) / count(*)::DOUBLE AS win_rate
FROM n WHERE w > 0 AND l > 0 AND w <> l GROUP BY 1, 2, 3"""
