"""Reports on the dimensions and the lookups: what the loads would build, keep, skip or multiply.

Each job reads ``match_rows`` (tours wta then atp) and, where named, the stored
tables from a folder, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.casts import int_or_null
from courtline.functions.names import fold_name
from courtline.operators.lookup import new_keys_only
from courtline.plans import dimensions as dims
from courtline.plans import matches as facts
from courtline.plans.sqltext import (
    DISTINCT_MATCHES_CTE,
    DISTINCT_PLAYERS_CTE,
    DISTINCT_TOURNAMENTS_CTE,
    PLAYER_CANDIDATES_CTE,
    chosen_rows_cte,
    compact_date,
    int_text,
)
from courtline.schemas import DEFAULT_TOURS, MATCH_FIELDS, PLAYER_FIELDS, TOURNAMENT_FIELDS
from courtline.session import new_work_dir
from courtline.sources.raw import ORDER_COL, chosen_tours
from courtline.sources.tables import read_table


def _rows(spark: SparkSession, tables: str, tours=DEFAULT_TOURS) -> DataFrame:
    return chosen_tours(read_table(spark, tables, "match_rows"), tours)


def _players(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "player_store")


_R = chosen_rows_cte()
_MATCH_COLS = ", ".join(MATCH_FIELDS)

# --- distinct builds ---------------------------------------------------------


def build_players(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct player rows over both roles with the rank of their first occurrence."""
    return dims.build_players(_rows(spark, tables))


BUILD_PLAYERS_SQL = f"""WITH {_R},
{PLAYER_CANDIDATES_CTE},
{DISTINCT_PLAYERS_CTE}
SELECT name, hand, ht, ioc,
       CAST(row_number() OVER (ORDER BY tour_pos, role_pos, source_file, line_no) AS BIGINT) AS first_ord
FROM dp"""


def build_tournaments(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct tournament rows with their start date and the rank of their first occurrence."""
    return dims.build_tournaments(_rows(spark, tables))


BUILD_TOURNAMENTS_SQL = f"""WITH {_R},
{DISTINCT_TOURNAMENTS_CTE}
SELECT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date,
       {compact_date('tourney_date')} AS tourney_start_date,
       CAST(row_number() OVER (ORDER BY tour_pos, source_file, line_no) AS BIGINT) AS first_ord
FROM dt"""


def distinct_match_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct eight-field match rows with the rank of their first occurrence."""
    return facts.distinct_match_rows(_rows(spark, tables)).drop(ORDER_COL)


DISTINCT_MATCH_ROWS_SQL = f"""WITH {_R},
{DISTINCT_MATCHES_CTE}
SELECT {_MATCH_COLS}, CAST(first_ord AS BIGINT) AS first_ord FROM dm"""


# --- lookups -----------------------------------------------------------------


def _resolved(spark: SparkSession, tables: str) -> DataFrame:
    ranked = facts.distinct_match_rows(_rows(spark, tables))
    return facts.resolve_player_ids(ranked, _players(spark, tables))


def resolve_player_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct match rows with stored player ids attached by exact name (unmatched kept)."""
    return _resolved(spark, tables).select(*MATCH_FIELDS, "first_ord", "winner_id", "loser_id")


_RESOLVED = f"""{_R},
{DISTINCT_MATCHES_CTE},
res AS (
  SELECT dm.*, CAST(w.id AS BIGINT) AS winner_id, CAST(l.id AS BIGINT) AS loser_id FROM dm
  LEFT JOIN player_store w ON w.name = dm.winner_name
  LEFT JOIN player_store l ON l.name = dm.loser_name)"""

RESOLVE_PLAYER_IDS_SQL = f"""WITH {_RESOLVED}
SELECT {_MATCH_COLS}, CAST(first_ord AS BIGINT) AS first_ord, winner_id, loser_id FROM res"""


def resolve_tournament_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct match rows with the stored tournament id attached (null when unknown)."""
    ranked = facts.distinct_match_rows(_rows(spark, tables))
    joined = facts.resolve_tournament_ids(ranked, read_table(spark, tables, "tournament_store"))
    return joined.select("tourney_id", "winner_name", "loser_name", "score", "first_ord",
                         F.col("tournament_pk").cast("long"))


RESOLVE_TOURNAMENT_IDS_SQL = f"""WITH {_R},
{DISTINCT_MATCHES_CTE}
SELECT dm.tourney_id, winner_name, loser_name, score, CAST(first_ord AS BIGINT) AS first_ord,
       CAST(t.id AS BIGINT) AS tournament_pk
FROM dm LEFT JOIN tournament_store t ON t.tourney_id = dm.tourney_id"""


# --- conflicts and variants --------------------------------------------------


def conflicting_player_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """Player keys held by several distinct raw tuples, with the hand and height a fresh load keeps."""
    rows = dims.distinct_players(_rows(spark, tables)).where(
        F.col("name").isNotNull() & F.col("ioc").isNotNull())
    grouped = rows.groupBy("name", "ioc").agg(
        F.count(F.lit(1)).alias("variants"),
        F.min(F.struct(ORDER_COL, "hand", "ht")).alias("_first"))
    return grouped.where(F.col("variants") >= 2).select(
        "name", "ioc", "variants", F.col("_first.hand").alias("kept_hand"),
        int_or_null(F.col("_first.ht")).alias("kept_ht"))


CONFLICTING_PLAYER_ATTRIBUTES_SQL = f"""WITH {_R},
{PLAYER_CANDIDATES_CTE},
{DISTINCT_PLAYERS_CTE},
k AS (SELECT *, count(*) OVER (PARTITION BY name, ioc) AS variants,
             row_number() OVER (PARTITION BY name, ioc ORDER BY tour_pos, role_pos, source_file, line_no) AS rn
      FROM dp WHERE name IS NOT NULL AND ioc IS NOT NULL)
SELECT name, ioc, CAST(variants AS BIGINT) AS variants, hand AS kept_hand, {int_text('ht')} AS kept_ht
FROM k WHERE rn = 1 AND variants >= 2"""


def conflicting_tournament_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Tournament ids held by several distinct raw rows, with the name a fresh load keeps."""
    rows = dims.distinct_tournaments(_rows(spark, tables)).where(F.col("tourney_id").isNotNull())
    named_first = F.min(F.when(F.col("tourney_name").isNotNull(), F.struct(ORDER_COL, "tourney_name")))
    grouped = rows.groupBy("tourney_id").agg(
        F.count(F.lit(1)).alias("variants"), named_first.alias("_first"))
    return grouped.where(F.col("variants") >= 2).select(
        "tourney_id", "variants", F.col("_first.tourney_name").alias("kept_name"))


CONFLICTING_TOURNAMENT_ROWS_SQL = f"""WITH {_R},
{DISTINCT_TOURNAMENTS_CTE},
v AS (SELECT tourney_id, count(*) AS variants FROM dt WHERE tourney_id IS NOT NULL GROUP BY tourney_id),
n AS (SELECT tourney_id, tourney_name FROM (
        SELECT *, row_number() OVER (PARTITION BY tourney_id ORDER BY tour_pos, source_file, line_no) AS rn
        FROM dt WHERE tourney_id IS NOT NULL AND tourney_name IS NOT NULL) WHERE rn = 1)
SELECT v.tourney_id, CAST(variants AS BIGINT) AS variants, n.tourney_name AS kept_name
FROM v LEFT JOIN n ON n.tourney_id = v.tourney_id WHERE variants >= 2"""


def name_variant_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Folded names (case, spacing, Unicode form ignored) held by several exact names."""
    names = dims.distinct_players(_rows(spark, tables)).select("name").where(
        F.col("name").isNotNull()).distinct()
    folded = names.select("name", fold_name("name").alias("folded_name"))
    grouped = folded.groupBy("folded_name").agg(F.count(F.lit(1)).alias("variants"))
    return grouped.where(F.col("variants") >= 2)


NAME_VARIANT_GROUPS_SQL = f"""WITH {_R},
{PLAYER_CANDIDATES_CTE},
n AS (SELECT DISTINCT name FROM cand WHERE name IS NOT NULL)
SELECT lower(regexp_replace(regexp_replace(nfc_normalize(name), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
         AS folded_name,
       CAST(count(*) AS BIGINT) AS variants
FROM n GROUP BY 1 HAVING count(*) >= 2"""


# --- store checks against the raw players ------------------------------------


def unstored_player_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Valid raw player keys the store lacks, with the distinct raw tuples of each."""
    rows = dims.distinct_players(_rows(spark, tables)).where(
        F.col("name").isNotNull() & F.col("ioc").isNotNull())
    fresh = new_keys_only(rows, _players(spark, tables), ("name", "ioc"))
    return fresh.groupBy("name", "ioc").agg(F.count(F.lit(1)).alias("candidates"))


UNSTORED_PLAYER_KEYS_SQL = f"""WITH {_R},
{PLAYER_CANDIDATES_CTE},
{DISTINCT_PLAYERS_CTE}
SELECT name, ioc, CAST(count(*) AS BIGINT) AS candidates FROM dp
WHERE name IS NOT NULL AND ioc IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM player_store s WHERE s.name = dp.name AND s.ioc = dp.ioc)
GROUP BY name, ioc"""


def players_missing_country(spark: SparkSession, tables: str) -> DataFrame:
    """Raw players with a name but no country, and how many stored players carry that name."""
    rows = dims.distinct_players(_rows(spark, tables)).where(
        F.col("name").isNotNull() & F.col("ioc").isNull())
    per_name = rows.groupBy("name").agg(F.count(F.lit(1)).alias("candidates"))
    stored = _players(spark, tables).groupBy("name").agg(F.count(F.lit(1)).alias("stored_with_name"))
    joined = per_name.join(stored, "name", "left")
    return joined.select("name", "candidates",
                         F.coalesce("stored_with_name", F.lit(0)).cast("long").alias("stored_with_name"))


PLAYERS_MISSING_COUNTRY_SQL = f"""WITH {_R},
{PLAYER_CANDIDATES_CTE},
{DISTINCT_PLAYERS_CTE},
c AS (SELECT name, count(*) AS candidates FROM dp WHERE name IS NOT NULL AND ioc IS NULL GROUP BY name),
s AS (SELECT name, count(*) AS n FROM player_store GROUP BY name)
SELECT c.name, CAST(candidates AS BIGINT) AS candidates, CAST(coalesce(s.n, 0) AS BIGINT) AS stored_with_name
FROM c LEFT JOIN s ON s.name = c.name"""


def stale_stored_players(spark: SparkSession, tables: str) -> DataFrame:
    """Stored players whose raw tuples carry another hand or height, never written back."""
    rows = dims.distinct_players(_rows(spark, tables)).select(
        "name", "ioc", F.col("hand").alias("raw_hand"), F.col("ht").alias("raw_ht"))
    stored = _players(spark, tables).select(
        "id", "name", "ioc", F.col("hand").alias("stored_hand"), F.col("ht").alias("stored_ht"))
    joined = stored.join(rows, ["name", "ioc"])
    raw_int = int_or_null("raw_ht")
    ht_differs = F.when(F.col("raw_ht").isNotNull() & raw_int.isNull(), F.lit(True)).otherwise(
        ~raw_int.eqNullSafe(F.col("stored_ht")))
    differs = ~F.col("raw_hand").eqNullSafe(F.col("stored_hand")) | ht_differs
    counted = joined.where(differs).groupBy("id", "name", "ioc", "stored_hand", "stored_ht").agg(
        F.count(F.lit(1)).alias("differing_variants"))
    return counted.select("id", "name", "ioc", "stored_hand", "stored_ht", "differing_variants")


STALE_STORED_PLAYERS_SQL = f"""WITH {_R},
{PLAYER_CANDIDATES_CTE},
{DISTINCT_PLAYERS_CTE}
SELECT s.id, s.name, s.ioc, s.hand AS stored_hand, s.ht AS stored_ht,
       CAST(count(*) AS BIGINT) AS differing_variants
FROM player_store s JOIN dp ON dp.name = s.name AND dp.ioc = s.ioc
WHERE dp.hand IS DISTINCT FROM s.hand
   OR (dp.ht IS NOT NULL AND ({int_text('dp.ht')}) IS NULL)
   OR ({int_text('dp.ht')}) IS DISTINCT FROM s.ht
GROUP BY s.id, s.name, s.ioc, s.hand, s.ht"""


# --- name lookups ------------------------------------------------------------


def shared_name_players(spark: SparkSession, tables: str) -> DataFrame:
    """Names held by several stored players, with the distinct match rows naming them."""
    shared = _players(spark, tables).groupBy("name").agg(F.count(F.lit(1)).alias("stored_players")).where(
        F.col("stored_players") >= 2)
    dm = facts.distinct_matches(_rows(spark, tables))
    named = dm.select(F.explode(F.array_distinct(F.array("winner_name", "loser_name"))).alias("name")).where(
        F.col("name").isNotNull())
    per_name = named.join(shared.select("name"), "name", "left_semi").groupBy("name").agg(
        F.count(F.lit(1)).alias("match_rows_named"))
    return shared.join(per_name, "name", "left").select(
        "name", "stored_players", F.coalesce("match_rows_named", F.lit(0)).cast("long").alias("match_rows_named"))


SHARED_NAME_PLAYERS_SQL = f"""WITH {_R},
{DISTINCT_MATCHES_CTE},
s AS (SELECT name, count(*) AS stored_players FROM player_store GROUP BY name HAVING count(*) >= 2)
SELECT s.name, CAST(stored_players AS BIGINT) AS stored_players,
       CAST((SELECT count(*) FROM dm WHERE dm.winner_name = s.name OR dm.loser_name = s.name) AS BIGINT)
         AS match_rows_named
FROM s"""


def unresolved_player_names(spark: SparkSession, tables: str) -> DataFrame:
    """Per role, names of distinct match rows that equal no stored player name."""
    dm = facts.distinct_matches(_rows(spark, tables))
    roles = dm.select(F.inline(F.array(
        F.struct(F.col("winner_name").alias("name"), F.lit("winner").alias("role")),
        F.struct(F.col("loser_name").alias("name"), F.lit("loser").alias("role")))))
    unknown = new_keys_only(roles.where(F.col("name").isNotNull()), _players(spark, tables), ("name",))
    return unknown.groupBy("name", "role").agg(F.count(F.lit(1)).alias("rows"))


UNRESOLVED_PLAYER_NAMES_SQL = f"""WITH {_R},
{DISTINCT_MATCHES_CTE},
n AS (SELECT winner_name AS name, 'winner' AS role FROM dm UNION ALL SELECT loser_name, 'loser' FROM dm)
SELECT name, role, CAST(count(*) AS BIGINT) AS rows FROM n
WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM player_store s WHERE s.name = n.name)
GROUP BY name, role"""


def multiplied_match_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct match rows that the name lookup turns into several rows, with how many.

    The count is max(1, m) x max(1, n) from the number of stored players per
    name, so hot or shared names are never expanded row by row.
    """
    ranked = facts.distinct_match_rows(_rows(spark, tables))
    per_name = _players(spark, tables).where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"))
    w = per_name.select(F.col("name").alias("winner_name"), F.col("n").alias("_wn"))
    lo = per_name.select(F.col("name").alias("loser_name"), F.col("n").alias("_ln"))
    joined = ranked.join(w, "winner_name", "left").join(lo, "loser_name", "left")
    copies = F.greatest(F.coalesce("_wn", F.lit(1)), F.lit(1)) * F.greatest(F.coalesce("_ln", F.lit(1)), F.lit(1))
    return joined.select("first_ord", "tourney_id", "winner_name", "loser_name",
                         copies.cast("long").alias("copies")).where(F.col("copies") >= 2)


MULTIPLIED_MATCH_ROWS_SQL = f"""WITH {_RESOLVED}
SELECT CAST(first_ord AS BIGINT) AS first_ord, tourney_id, winner_name, loser_name,
       CAST(count(*) AS BIGINT) AS copies
FROM res GROUP BY first_ord, tourney_id, winner_name, loser_name HAVING count(*) >= 2"""


def lost_rematches(spark: SparkSession, tables: str) -> DataFrame:
    """New match keys shared by several valid rows: all but the first row are lost."""
    resolved = facts.resolve_player_ids(facts.distinct_matches(_rows(spark, tables)), _players(spark, tables))
    present = F.col("tourney_id").isNotNull() & F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull()
    fresh = new_keys_only(resolved.where(present), read_table(spark, tables, "match_store"), facts.MATCH_KEY)
    grouped = fresh.groupBy(*facts.MATCH_KEY).agg(
        F.count(F.lit(1)).alias("candidate_rows"), F.min(F.struct(ORDER_COL, "score")).alias("_first"))
    return grouped.where(F.col("candidate_rows") >= 2).select(
        "tourney_id", F.col("winner_id").cast("long"), F.col("loser_id").cast("long"),
        "candidate_rows", F.col("_first.score").alias("kept_score"))


LOST_REMATCHES_SQL = f"""WITH {_RESOLVED},
v AS (SELECT * FROM res WHERE tourney_id IS NOT NULL AND winner_id IS NOT NULL AND loser_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM match_store s WHERE s.tourney_id = res.tourney_id
                        AND s.winner_id = res.winner_id AND s.loser_id = res.loser_id)),
k AS (SELECT *, count(*) OVER (PARTITION BY tourney_id, winner_id, loser_id) AS candidate_rows,
             row_number() OVER (PARTITION BY tourney_id, winner_id, loser_id ORDER BY first_ord) AS rn FROM v)
SELECT tourney_id, winner_id, loser_id, CAST(candidate_rows AS BIGINT) AS candidate_rows, score AS kept_score
FROM k WHERE rn = 1 AND candidate_rows >= 2"""


# --- quarantine --------------------------------------------------------------

QUARANTINE_SCHEMA = "table_name string, reason string, row_json string"


def quarantine_rows(spark: SparkSession, rows: DataFrame, players: DataFrame) -> DataFrame:
    """Every candidate a writer skips for a missing required field, with the first missing one."""
    dp = dims.distinct_players(rows)
    dt = dims.distinct_tournaments(rows)
    resolved = facts.resolve_player_ids(facts.distinct_matches(rows), players)

    def tagged(df: DataFrame, table: str, reason: F.Column, payload) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), reason.alias("reason"),
                         F.to_json(F.struct(*payload)).alias("row_json")).where(F.col("reason").isNotNull())

    p_reason = F.when(F.col("name").isNull(), "name").when(F.col("ioc").isNull(), "ioc")
    t_reason = F.when(F.col("tourney_id").isNull(), "tourney_id").when(F.col("tourney_name").isNull(), "tourney_name")
    m_reason = (F.when(F.col("tourney_id").isNull(), "tourney_id").when(F.col("winner_id").isNull(), "winner_id")
                .when(F.col("loser_id").isNull(), "loser_id"))
    return (tagged(dp, "players", p_reason, PLAYER_FIELDS)
            .unionByName(tagged(dt, "tournaments", t_reason, TOURNAMENT_FIELDS))
            .unionByName(tagged(resolved, "matches", m_reason, (*MATCH_FIELDS, "winner_id", "loser_id"))))


def quarantine_invalid_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Write the skipped candidates with their reason to a quarantine table; count per table and reason."""
    path = new_work_dir(spark, "quarantine") + "/quarantine"
    quarantine_rows(spark, _rows(spark, tables), _players(spark, tables)).write.parquet(path)
    return spark.read.parquet(path).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


QUARANTINE_INVALID_ROWS_SQL = f"""WITH {_RESOLVED},
{PLAYER_CANDIDATES_CTE},
{DISTINCT_PLAYERS_CTE},
{DISTINCT_TOURNAMENTS_CTE},
q AS (
  SELECT 'players' AS table_name,
         CASE WHEN name IS NULL THEN 'name' WHEN ioc IS NULL THEN 'ioc' END AS reason FROM dp
  UNION ALL
  SELECT 'tournaments', CASE WHEN tourney_id IS NULL THEN 'tourney_id'
                             WHEN tourney_name IS NULL THEN 'tourney_name' END FROM dt
  UNION ALL
  SELECT 'matches', CASE WHEN tourney_id IS NULL THEN 'tourney_id' WHEN winner_id IS NULL THEN 'winner_id'
                         WHEN loser_id IS NULL THEN 'loser_id' END FROM res)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS rows FROM q WHERE reason IS NOT NULL
GROUP BY table_name, reason"""
