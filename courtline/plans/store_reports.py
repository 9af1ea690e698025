"""Reads, rule checks and schema revisions of the stored tables.

Each job reads the stored tables from a folder (``player_store``,
``tournament_store``, ``match_store``) and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.operators.constraints import check_constraints
from courtline.operators.evolve import add_columns
from courtline.schemas import MATCHES, PLAYERS, TOURNAMENTS, TableSpec
from courtline.session import new_work_dir
from courtline.sources.store import conform
from courtline.sources.tables import read_table, table_path

STORED = {"players": ("player_store", PLAYERS), "tournaments": ("tournament_store", TOURNAMENTS),
          "matches": ("match_store", MATCHES)}


def read_stored(spark: SparkSession, tables: str, name: str, spec: TableSpec) -> DataFrame:
    """Full scan of a stored table with its declared schema."""
    return conform(read_table(spark, tables, name), spec)


def read_players(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored player, exactly as stored."""
    return read_stored(spark, tables, "player_store", PLAYERS)


def read_tournaments(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored tournament, exactly as stored."""
    return read_stored(spark, tables, "tournament_store", TOURNAMENTS)


READ_PLAYERS_SQL = "SELECT id, name, hand, ht, ioc FROM player_store"
READ_TOURNAMENTS_SQL = ("SELECT id, tourney_id, tourney_name, surface, draw_size, tourney_level, "
                        "tourney_date, tourney_start_date FROM tournament_store")


# The declared rules of the three stored tables: not-null columns and unique keys.
RULES = {
    "player_store": (("id", "name"), (("id",), ("name", "ioc"))),
    "tournament_store": (("id", "tourney_name"), (("id",), ("tourney_id",))),
    "match_store": (("id", "tourney_id", "winner_id", "loser_id"), (("id",), ("tourney_id", "winner_id", "loser_id"))),
}


def constraint_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of the declared not-null and unique rules of the three stored tables."""
    parts = [check_constraints(read_table(spark, tables, name), name, not_null, unique)
             for name, (not_null, unique) in RULES.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _violations_sql() -> str:
    parts = []
    for name, (not_null, unique) in RULES.items():
        for c in not_null:
            parts.append(f"SELECT '{name}' AS table_name, 'not_null:{c}' AS rule, CAST(NULL AS VARCHAR) AS key_value, "
                         f"CAST(count(*) AS BIGINT) AS rows FROM {name} WHERE {c} IS NULL HAVING count(*) > 0")
        for key in unique:
            cols = ", ".join(key)
            present = " AND ".join(f"{k} IS NOT NULL" for k in key)
            joined = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
            parts.append(f"SELECT '{name}', 'unique:{','.join(key)}', {joined}, CAST(count(*) AS BIGINT) "
                         f"FROM {name} WHERE {present} GROUP BY {cols} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_VIOLATIONS_SQL = _violations_sql()


def player_name_key_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Stored names held by several players: they block a unique rule on the name alone."""
    players = read_table(spark, tables, "player_store")
    grouped = players.groupBy("name").agg(
        F.count(F.lit(1)).alias("players"), F.count_distinct("ioc").alias("countries"))
    return grouped.where(F.col("players") >= 2)


PLAYER_NAME_KEY_VIOLATIONS_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS players, CAST(count(DISTINCT ioc) AS BIGINT) AS countries
FROM player_store GROUP BY name HAVING count(*) >= 2"""


def orphan_stored_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Stored matches whose winner, loser or tournament is missing from the stored dimensions."""
    matches = read_table(spark, tables, "match_store").select("id", "winner_id", "loser_id", "tourney_id")
    player_ids = read_table(spark, tables, "player_store").select(F.col("id").alias("_pid"))
    tourney_ids = read_table(spark, tables, "tournament_store").select(
        F.col("tourney_id").alias("_tid")).where(F.col("_tid").isNotNull())

    def missing(col: str, ids: DataFrame, key: str, label: str) -> DataFrame:
        return (matches.join(ids, matches[col] == ids[key], "left_anti")
                .select("id", F.lit(label).alias("missing")))

    return (missing("winner_id", player_ids, "_pid", "winner")
            .unionByName(missing("loser_id", player_ids, "_pid", "loser"))
            .unionByName(missing("tourney_id", tourney_ids, "_tid", "tournament")))


ORPHAN_STORED_MATCHES_SQL = """
SELECT id, 'winner' AS missing FROM match_store m WHERE NOT EXISTS (SELECT 1 FROM player_store p WHERE p.id = m.winner_id)
UNION ALL
SELECT id, 'loser' FROM match_store m WHERE NOT EXISTS (SELECT 1 FROM player_store p WHERE p.id = m.loser_id)
UNION ALL
SELECT id, 'tournament' FROM match_store m
WHERE NOT EXISTS (SELECT 1 FROM tournament_store t WHERE t.tourney_id = m.tourney_id)"""


# Columns that undoing the seed-dropping revision adds back, empty: name -> (type, nullable).
SEED_COLUMNS = {"winner_seed": (T.IntegerType(), True), "loser_seed": (T.IntegerType(), True)}
# Columns the next downgrade step would add: not-null integers without a default.
PLAYER_PAIR_COLUMNS = {"player1_id": (T.IntegerType(), False), "player2_id": (T.IntegerType(), False)}


def migrate_downgrade_seeds(spark: SparkSession, tables: str) -> DataFrame:
    """The stored matches rewritten to a new location with empty ``winner_seed`` and ``loser_seed``."""
    target = new_work_dir(spark, "downgrade-seeds") + "/matches"
    return add_columns(spark, table_path(tables, "match_store"), target, SEED_COLUMNS)


MIGRATE_DOWNGRADE_SEEDS_SQL = """
SELECT id, tourney_id, winner_id, loser_id, winner_entry, loser_entry, winner_name, loser_name, score,
       CAST(NULL AS INTEGER) AS winner_seed, CAST(NULL AS INTEGER) AS loser_seed FROM match_store"""
