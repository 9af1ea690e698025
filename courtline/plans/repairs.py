"""Repairs of stored tables that the loads never make.

The loads only append.  Each job here writes a new version of a table to a fresh
folder and leaves the table it read as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.casts import int_or_null
from courtline.functions.dates import parse_compact_date
from courtline.functions.names import fold_name
from courtline.plans import loads
from courtline.plans.jobs import FRESH_FULL_LOAD_SQL, FRESH_PLAYER_TABLE_SQL, empty_store, raw_rows
from courtline.plans.sqltext import chosen_rows_cte, compact_date, int_text
from courtline.schemas import MATCHES, PLAYERS, TableSpec
from courtline.session import new_work_dir, staged
from courtline.sources.raw import chosen_tours, spread_by_line, with_fields
from courtline.sources.store import conform
from courtline.sources.tables import read_table


def new_version(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Write ``rows`` as a new version of a stored table and read it back."""
    spark = rows.sparkSession
    path = new_work_dir(spark, f"{spec.name}-version")
    conform(rows, spec).write.parquet(path)
    return spark.read.schema(spec.schema).parquet(path)


# --- attributes that have changed since a player was stored -------------------

def latest_attributes(rows: DataFrame) -> DataFrame:
    """Per (name, ioc) the last known ``hand`` and the last readable ``ht`` in raw rows.

    Rows are ordered by tournament date (unreadable dates first), arrival, file and line, and
    a line's loser comes before its winner.  Each value is found on its own, by
    a maximum with a map-side step, so a hot player's rows are never gathered.
    """
    fields = [f"{role}_{f}" for role in ("winner", "loser") for f in ("name", "ioc", "hand", "ht")]
    side = lambda role: F.struct(
        F.lit(int(role == "winner")).alias("place"), *[F.col(f"{role}_{f}").alias(f) for f in ("name", "ioc", "hand", "ht")])
    seen = with_fields(spread_by_line(rows), [*fields, "tourney_date"]).select(
        parse_compact_date("tourney_date").alias("day"), "landed_at", "source_file", "line_no",
        F.inline(F.array(side("loser"), side("winner"))))
    order = ("day", "landed_at", "source_file", "line_no", "place")
    last = lambda value, name: F.max(F.when(value.isNotNull(), F.struct(*order, value.alias("value"))))["value"].alias(name)
    known = seen.where("name IS NOT NULL AND ioc IS NOT NULL")
    return known.groupBy("name", "ioc").agg(last(F.col("hand"), "new_hand"), last(int_or_null("ht"), "new_ht"))


def refreshed_players(players: DataFrame, rows: DataFrame) -> DataFrame:
    """``players`` with the hand and height of :func:`latest_attributes`; known values are never lost."""
    newest = latest_attributes(rows)
    return players.join(newest, ["name", "ioc"], "left").select(
        "id", "name", F.coalesce("new_hand", "hand").alias("hand"), F.coalesce("new_ht", "ht").alias("ht"), "ioc")


def refresh_players(spark: SparkSession, tables: str) -> DataFrame:
    """A new version of the stored players with hand and height from the newest results."""
    return new_version(refreshed_players(read_table(spark, tables, "player_store"), chosen_tours(raw_rows(spark, tables))), PLAYERS)


_RAW_FIELDS = ["tourney_date", *[f"{role}_{f}" for role in ("winner", "loser") for f in ("name", "ioc", "hand", "ht")]]
REFRESH_PLAYERS_SQL = f"""WITH {chosen_rows_cte(_RAW_FIELDS)},
a AS (SELECT winner_name AS name, winner_ioc AS ioc, winner_hand AS hand, {int_text('winner_ht')} AS ht,
             {compact_date('tourney_date')} AS d, landed_at, source_file, line_no, 1 AS place FROM r
      UNION ALL
      SELECT loser_name, loser_ioc, loser_hand, {int_text('loser_ht')}, {compact_date('tourney_date')}, landed_at, source_file, line_no, 0 FROM r),
o AS (SELECT name, ioc, hand, ht, row_number() OVER (ORDER BY d NULLS FIRST, landed_at, source_file, line_no, place) AS n FROM a),
l AS (SELECT name, ioc, arg_max(hand, n) FILTER (hand IS NOT NULL) AS hand, arg_max(ht, n) FILTER (ht IS NOT NULL) AS ht FROM o GROUP BY name, ioc)
SELECT p.id, p.name, coalesce(l.hand, p.hand) AS hand, coalesce(l.ht, p.ht) AS ht, p.ioc
FROM player_store p LEFT JOIN l ON l.name = p.name AND l.ioc = p.ioc"""


# --- scores and entries corrected by later result files -------------------------

REVISED = ("score", "winner_entry", "loser_entry")
NAMED_MATCH = ("tourney_id", "winner_name", "loser_name")


def latest_results(rows: DataFrame) -> DataFrame:
    """Per tournament and pair of names, the last known value of each of :data:`REVISED` in raw rows.

    Names that met more than once in a tournament, by the numbers of their matches, are left
    out: their rows can't be told apart.  Each value is a maximum with a map-side step.
    """
    order = ("landed_at", "source_file", "line_no")
    last = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value"))))["value"].alias(f"new_{c}")
    known = with_fields(rows, [*NAMED_MATCH, *REVISED, "match_num"]).dropna(subset=list(NAMED_MATCH))
    found = known.groupBy(*NAMED_MATCH).agg(
        *[last(c) for c in REVISED], F.min("match_num").alias("least_num"), F.max("match_num").alias("greatest_num"))
    return found.where("least_num IS NULL OR least_num = greatest_num").drop("least_num", "greatest_num")


def revised_matches(matches: DataFrame, rows: DataFrame) -> DataFrame:
    """``matches`` with the scores and entries of :func:`latest_results`; known values are never lost."""
    found = matches.join(latest_results(rows), list(NAMED_MATCH), "left")
    return found.withColumns({c: F.coalesce(f"new_{c}", c) for c in REVISED}).select(*matches.columns)


def apply_match_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """A new version of the stored matches with the scores and entries of the newest result files."""
    return new_version(revised_matches(read_table(spark, tables, "match_store"), chosen_tours(raw_rows(spark, tables))), MATCHES)


APPLY_MATCH_REVISIONS_SQL = f"""WITH {chosen_rows_cte([*NAMED_MATCH, *REVISED, "match_num"])},
o AS (SELECT *, row_number() OVER (ORDER BY landed_at, source_file, line_no) AS n FROM r),
l AS (SELECT tourney_id, winner_name, loser_name, {", ".join(f"arg_max({c}, n) FILTER ({c} IS NOT NULL) AS {c}" for c in REVISED)}
      FROM o GROUP BY tourney_id, winner_name, loser_name HAVING count(DISTINCT match_num) < 2)
SELECT m.id, m.tourney_id, m.winner_id, m.loser_id, coalesce(l.winner_entry, m.winner_entry) AS winner_entry,
       coalesce(l.loser_entry, m.loser_entry) AS loser_entry, m.winner_name, m.loser_name, coalesce(l.score, m.score) AS score
FROM match_store m LEFT JOIN l ON l.tourney_id = m.tourney_id AND l.winner_name = m.winner_name AND l.loser_name = m.loser_name"""


# --- players stored several times under spellings of one name -----------------

def same_players(players: DataFrame) -> DataFrame:
    """(id, kept_id) for every player that another one with the same country and folded name replaces.

    The player with the least id stays.  Players without a country are never merged.
    """
    named = players.where("ioc IS NOT NULL AND name IS NOT NULL").select("id", "ioc", fold_name("name").alias("folded"))
    kept = named.groupBy("ioc", "folded").agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return named.join(kept, ["ioc", "folded"]).where("id <> kept_id").select("id", "kept_id")


def merged_players(players: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New versions of both tables in which each player is stored once.

    Matches point to the player kept.  Where several then have the same tournament, winner and
    loser, the one with the least id stays.  Nothing else changes.
    """
    redirects = staged(same_players(players), "redirects")
    kept = players.join(redirects, "id", "left_anti")
    return new_version(kept, PLAYERS), new_version(redirected_matches(matches, redirects), MATCHES)


def redirected_matches(matches: DataFrame, redirects: DataFrame) -> DataFrame:
    """``matches`` with the ids of ``redirects`` replaced, and only the first match of each key.

    Few matches change.  They are found from ids and keys alone, so the other columns of a large table need not move.
    """
    sides = ("winner_id", "loser_id")
    keys = matches.select("id", *MATCHES.key, F.lit(False).alias("moved"))
    for side in sides:
        moved = redirects.select(F.col("id").alias(side), F.col("kept_id").alias("_kept"))
        keys = keys.join(moved, side, "left").withColumns(
            {side: F.coalesce("_kept", side), "moved": F.col("moved") | F.col("_kept").isNotNull()}).drop("_kept")
    first = F.min("id").over(Window.partitionBy(*MATCHES.key))
    changed = staged(keys.withColumn("repeated", F.col("id") != first).where("moved OR repeated").select(
        "id", "repeated", *[F.col(side).alias(f"new_{side}") for side in sides]), "changed-matches")
    found = matches.join(changed, "id", "left").where("repeated IS NULL OR NOT repeated")
    return found.withColumns({side: F.coalesce(f"new_{side}", side) for side in sides}).select(*matches.columns)


def merge_player_variants(spark: SparkSession, tables: str) -> DataFrame:
    """The matches of a from-scratch build, repaired so that spellings of one name are one player."""
    store = empty_store(spark, "merge-variants")
    loads.full_load_steps(store, raw_rows(spark, tables))
    return merged_players(store.read(PLAYERS), store.read(MATCHES))[1]


MERGE_PLAYER_VARIANTS_SQL = f"""WITH p AS ({FRESH_PLAYER_TABLE_SQL}), m AS ({FRESH_FULL_LOAD_SQL}),
f AS (SELECT id, min(id) OVER (PARTITION BY ioc, lower(regexp_replace(
        regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))) AS kept FROM p)
SELECT m.id, m.tourney_id, w.kept AS winner_id, l.kept AS loser_id, m.winner_entry, m.loser_entry, m.winner_name, m.loser_name, m.score
FROM m JOIN f w ON w.id = m.winner_id JOIN f l ON l.id = m.loser_id
QUALIFY row_number() OVER (PARTITION BY m.tourney_id, w.kept, l.kept ORDER BY m.id) = 1"""
