"""Forecasts of matches from player strengths fitted to earlier results."""

from __future__ import annotations

import logging
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans.player_reports import played_matches
from courtline.session import new_work_dir, remove_folder, staged

log = logging.getLogger(__name__)


def _pulls(pairs: DataFrame, now: DataFrame) -> DataFrame:
    """(player_id, pull): the wins that each player has beyond those its strength ``at`` explains.

    Strengths are joined without a broadcast: every round would send them through the driver again.
    """
    winners, losers = (now.select(F.col("player_id").alias(f"{side}_id"), F.col("at").alias(side)).hint("merge") for side in ("winner", "loser"))
    missed = F.col("n") / (1 + F.exp(F.col("winner") - F.col("loser")))
    return pairs.join(winners, "winner_id").join(losers, "loser_id").select(_both(missed)).groupBy("player_id").agg(F.sum("share").alias("pull"))


def _both(share: Column) -> Column:
    return F.inline(F.array(
        F.struct(F.col("winner_id").alias("player_id"), share.alias("share")),
        F.struct(F.col("loser_id").alias("player_id"), (-share).alias("share"))))


def player_strengths(results: DataFrame, tolerance: float = 5e-4) -> DataFrame:
    """(player_id, strength) for everyone in ``results`` (winner_id, loser_id).

    The strengths maximise the sum of ln P(winner beats loser), less half the sum of their
    squares, with P = 1 / (1 + exp(loser's strength - winner's)).  That sum has one peak, and its
    slope at any point is at least as long as the way to the peak, so the search
    ends when the slope is no longer than ``tolerance``.

    Results are first counted per pair of players.  Each round is one job over these pairs.
    It moves every player by the slope over an upper bound of the curvature (half the player's
    matches, plus one), with momentum that is dropped when it leads away.  Strengths stay a table.
    """
    spark = results.sparkSession
    pairs = staged(results.groupBy("winner_id", "loser_id").agg(F.count("*").alias("n")), "result-pairs")
    players = pairs.select(_both(F.col("n"))).groupBy("player_id").agg((F.sum(F.abs("share")) / 2 + 1).alias("bound"))
    path, older = new_work_dir(spark, "strengths"), None
    zero = F.lit(0.0)
    first = players.select("player_id", "bound", zero.alias("at"), zero.alias("slope"), zero.alias("step"), zero.alias("strength"), zero.alias("turn"))
    first.write.parquet(path)
    carried = True
    while True:
        # Numbers that change from round to round are columns, so that Spark's compiled code is used again.
        momentum = F.col("step") * F.col("turn") / (F.col("turn") + 3) if carried else zero
        turn = F.col("turn") + 1 if carried else zero
        now = spark.read.schema(first.schema).parquet(path).select("player_id", "bound", "strength", (F.col("strength") + momentum).alias("at"), turn.alias("turn"))
        slopes = now.join(_pulls(pairs, now).hint("merge"), "player_id").withColumn("slope", F.col("pull") - F.col("at"))
        moved = slopes.withColumn("next", F.col("at") + F.col("slope") / F.col("bound")).withColumn("step", F.col("next") - F.col("strength"))
        if older:
            remove_folder(spark, older)
        older, path = path, new_work_dir(spark, "strengths")
        moved.select("player_id", "bound", "at", "slope", "step", F.col("next").alias("strength"), "turn").write.parquet(path)
        rows = spark.read.schema(first.schema).parquet(path)
        length, gain = rows.agg(F.sum(F.col("slope") ** 2), F.sum(F.col("slope") * F.col("step"))).first()
        if sqrt(length or 0) <= tolerance:
            remove_folder(spark, older)
            return rows.select("player_id", F.col("at").alias("strength"))
        carried = gain >= 0


def match_forecast(spark: SparkSession, tables: str, season: int | None = None) -> DataFrame:
    """The chance that each match of a season gave to its winner, judged by earlier seasons only.

    ``season`` is the latest one by default.  Players without earlier results have strength 0.
    The mean of -ln(winner_probability), by which forecasts are compared, is logged.
    """
    matches = played_matches(spark, tables).where("played_on IS NOT NULL").withColumn("season", F.year("played_on"))
    season = season if season is not None else matches.agg(F.max("season")).first()[0]
    strengths = player_strengths(matches.where(F.col("season") < F.lit(season)).select("winner_id", "loser_id"))
    played = matches.where(F.col("season") == F.lit(season)).select("id", "winner_id", "loser_id")
    for side in ("winner", "loser"):
        played = played.join(strengths.select(F.col("player_id").alias(f"{side}_id"), F.col("strength").alias(side)).hint("merge"), f"{side}_id", "left")
    lead = F.coalesce("winner", F.lit(0.0)) - F.coalesce("loser", F.lit(0.0))
    forecast = staged(played.select("id", "winner_id", "loser_id", (1 / (1 + F.exp(-lead))).alias("winner_probability")), "forecast")
    log.info("season %s: mean of -ln(winner_probability) is %s", season, forecast.agg(F.avg(-F.ln("winner_probability"))).first()[0])
    return forecast
