"""Reports over the raw result rows: dates, casts, tokens, load order, files and copies.

Every job reads ``match_rows`` from a folder of tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.casts import is_int_text
from courtline.functions.dates import parse_compact_date as compact_date
from courtline.functions.tokens import normalize_nulls
from courtline.operators.ranking import assign_dense_ids
from courtline.plans.dimensions import distinct_players, distinct_tournaments
from courtline.plans.sqltext import (
    DISTINCT_PLAYERS_CTE,
    DISTINCT_TOURNAMENTS_CTE,
    PLAYER_CANDIDATES_CTE,
    chosen_rows_cte,
    compact_date as sql_compact_date,
    int_text,
    nulled,
    normalized_select,
)
from courtline.schemas import DEFAULT_TOURS, PLAYER_FIELDS, RAW_COLUMNS
from courtline.session import staged
from courtline.sources.raw import all_tours_order, chosen_tours, line_order, normalized_rows, spread_by_line
from courtline.sources.tables import read_table


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "match_rows")


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


# --- parse_compact_date ------------------------------------------------------

def parse_compact_date(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw tournament date text with its parsed date and the rows carrying it."""
    dates = _raw(spark, tables).select(normalize_nulls("tourney_date").alias("raw_date"))
    counted = dates.where(F.col("raw_date").isNotNull()).groupBy("raw_date").agg(
        F.count(F.lit(1)).alias("rows"))
    return counted.select("raw_date", compact_date("raw_date").alias("parsed_date"), "rows")


PARSE_COMPACT_DATE_SQL = f"""
SELECT raw_date, {sql_compact_date('raw_date')} AS parsed_date, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {nulled('tourney_date').replace(' AS tourney_date', ' AS raw_date')} FROM match_rows)
WHERE raw_date IS NOT NULL GROUP BY raw_date"""


# --- uncastable_values -------------------------------------------------------

INT_COLUMNS = ("winner_ht", "loser_ht", "draw_size")


def uncastable_values(spark: SparkSession, tables: str) -> DataFrame:
    """Present heights and draw sizes that are not integers, with the rows holding each."""
    values = _raw(spark, tables).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), normalize_nulls(c).alias("value")) for c in INT_COLUMNS
    ])))
    bad = values.where(F.col("value").isNotNull() & ~is_int_text("value"))
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


UNCASTABLE_VALUES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {nulled(c).replace(f' AS {c}', ' AS value')} FROM match_rows"
    for c in INT_COLUMNS) + f""")
SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM v
WHERE value IS NOT NULL AND ({int_text('value')}) IS NULL GROUP BY column_name, value"""


# --- null_token_normalize ----------------------------------------------------

def null_token_normalize(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw row with the missing-value tokens of its 49 text fields made null."""
    return normalized_rows(_raw(spark, tables))


NULL_TOKEN_NORMALIZE_SQL = f"SELECT {normalized_select()} FROM match_rows"


# --- source_order and assign_line_ids ----------------------------------------

def source_order(spark: SparkSession, tables: str, tours=DEFAULT_TOURS) -> DataFrame:
    """Each distinct line of the chosen tours with its dense 1-based position in load order."""
    lines = chosen_tours(_raw(spark, tables), tours).select(
        "source_file", "line_no", "tour", "load_unit").distinct()
    ranked = assign_dense_ids(lines.withColumn("_o", line_order()), ["_o"], "ord")
    return ranked.select("source_file", "line_no", "tour", "ord")


SOURCE_ORDER_SQL = f"""WITH {chosen_rows_cte(())}
SELECT source_file, line_no, tour,
       CAST(row_number() OVER (ORDER BY tour_pos, source_file, line_no) AS BIGINT) AS ord
FROM (SELECT DISTINCT tour_pos, source_file, line_no, tour FROM r)"""


def assign_line_ids(spark: SparkSession, tables: str) -> DataFrame:
    """A dense id for every distinct scanned line, continuing the stored match ids, in load order."""
    base = read_table(spark, tables, "match_store").agg(F.max("id")).first()[0] or 0
    lines = _raw(spark, tables).select("tour", "source_file", "line_no").distinct()
    ranked = assign_dense_ids(lines.withColumn("_o", all_tours_order()), ["_o"], "id", int(base))
    return ranked.select("source_file", "line_no", "id")


ASSIGN_LINE_IDS_SQL = """
SELECT source_file, line_no,
       CAST((SELECT coalesce(max(id), 0) FROM match_store) + row_number() OVER (
         ORDER BY CASE tour WHEN 'wta' THEN 1 WHEN 'atp' THEN 2 WHEN 'itf' THEN 3 ELSE 4 END,
                  tour, source_file, line_no) AS BIGINT) AS id
FROM (SELECT DISTINCT tour, source_file, line_no FROM match_rows)"""


# --- player_appearances ------------------------------------------------------

def player_appearances(spark: SparkSession, tables: str) -> DataFrame:
    """Winner and loser halves of every distinct line, stacked, with role and age, all tours."""
    fields = (*PLAYER_FIELDS, "age")
    raw = spread_by_line(_raw(spark, tables))
    halves = F.array(*[
        F.struct(F.lit(role).alias("role"), *[normalize_nulls(f"{role}_{f}").alias(f) for f in fields])
        for role in ("winner", "loser")
    ])
    stacked = raw.select("source_file", "line_no", "tour", F.inline(halves))
    # Copies of a line are equal in every field, so a whole-row distinct keeps one per line and role.
    return stacked.select("source_file", "line_no", "role", "tour", *fields).distinct()


PLAYER_APPEARANCES_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT source_file, line_no, '{role}' AS role, tour, "
    + ", ".join(nulled(f"{role}_{f}").replace(f" AS {role}_{f}", f" AS {f}") for f in (*PLAYER_FIELDS, "age"))
    + " FROM match_rows" for role in ("winner", "loser")) + ")"


# --- file_manifest -----------------------------------------------------------

def file_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Per delivered file: tour, arrival, rows, distinct lines, date range and delivery delay."""
    raw = _raw(spark, tables).select(
        "source_file", "tour", "landed_at", "line_no", compact_date(normalize_nulls("tourney_date")).alias("d"))
    per_file = raw.groupBy("source_file").agg(
        F.min("tour").alias("tour"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
    )
    return per_file.withColumn(
        "lag_days", F.datediff(utc_date(F.col("landed_at")), F.col("max_date")).cast("int"))


FILE_MANIFEST_SQL = f"""
WITH x AS (SELECT source_file, tour, landed_at, line_no,
                  {sql_compact_date(nulled('tourney_date').removesuffix(' AS tourney_date'))} AS d
           FROM match_rows)
SELECT source_file, min(tour) AS tour, min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT line_no) AS BIGINT) AS distinct_lines, min(d) AS min_date, max(d) AS max_date,
       CAST(date_diff('day', max(d), CAST(timezone('UTC', min(landed_at)) AS DATE)) AS INTEGER) AS lag_days
FROM x GROUP BY source_file"""


# --- cross_file_copies -------------------------------------------------------

def cross_file_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Per file, the distinct lines whose 49 raw fields also occur as a line of another file.

    A cheap hash of the fields finds the lines that may repeat; those are written once, with a SHA-256
    digest of their content, which decides.  Only hash and digest are shuffled, never the fields.  The files holding each content are reduced to their smallest and
    largest name by an aggregate with a map-side step, so a content repeated in
    a third of all rows is never gathered in one task.  Lines whose content spans
    two files or more are then kept by a semi join, in which adaptive execution
    splits a hot content's partition.
    """
    # Each field follows its length, so a null and the border between two fields can't be mistaken.
    fields = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in RAW_COLUMNS]
    rows = _raw(spark, tables).select(
        "source_file", "line_no", F.xxhash64(*RAW_COLUMNS).alias("_hash"), F.unhex(F.sha2(F.concat(*fields), 256)).alias("content"))
    repeated = rows.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1")
    likely = rows.join(repeated, "_hash", "left_semi")
    lines = staged(likely.select("source_file", "line_no", "content").distinct(), "likely-copies")
    return _in_two_files(lines, "content").groupBy("source_file").agg(F.count_distinct("line_no").alias("shared_lines"))


def _in_two_files(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose value of ``column`` occurs in two files at least."""
    spread = rows.groupBy(F.col(column).alias("_shared")).agg(F.min("source_file").alias("_lo"), F.max("source_file").alias("_hi"))
    return rows.join(spread.where(F.col("_lo") != F.col("_hi")).select("_shared"), F.col(column) == F.col("_shared"), "left_semi")


_ALL_FIELDS = ", ".join(RAW_COLUMNS)
CROSS_FILE_COPIES_SQL = f"""
WITH l AS (SELECT DISTINCT source_file, line_no, {_ALL_FIELDS} FROM match_rows),
g AS (SELECT source_file, line_no,
             min(source_file) OVER (PARTITION BY {_ALL_FIELDS}) AS lo,
             max(source_file) OVER (PARTITION BY {_ALL_FIELDS}) AS hi FROM l)
SELECT source_file, CAST(count(DISTINCT line_no) AS BIGINT) AS shared_lines
FROM g WHERE lo <> hi GROUP BY source_file"""


# --- tour_id_collisions ------------------------------------------------------

def tour_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Tournament ids found in rows of two or more tours, with their distinct names."""
    raw = _raw(spark, tables).select(
        "tour", normalize_nulls("tourney_id").alias("tourney_id"),
        normalize_nulls("tourney_name").alias("tourney_name"))
    per_id = raw.where(F.col("tourney_id").isNotNull()).groupBy("tourney_id").agg(
        F.count_distinct("tour").alias("tours"), F.count_distinct("tourney_name").alias("names"))
    return per_id.where(F.col("tours") >= 2)


TOUR_ID_COLLISIONS_SQL = f"""
SELECT tourney_id, CAST(count(DISTINCT tour) AS BIGINT) AS tours,
       CAST(count(DISTINCT tourney_name) AS BIGINT) AS names
FROM (SELECT tour, {nulled('tourney_id')}, {nulled('tourney_name')} FROM match_rows)
WHERE tourney_id IS NOT NULL GROUP BY tourney_id HAVING count(DISTINCT tour) >= 2"""


# --- entity_counts -----------------------------------------------------------

def entity_counts(spark: SparkSession, tables: str, tours=DEFAULT_TOURS) -> DataFrame:
    """The three counts the loads print: distinct player rows, distinct tournament rows, raw rows."""
    rows = chosen_tours(_raw(spark, tables), tours)
    n_players = distinct_players(rows).count()
    n_tournaments = distinct_tournaments(rows).count()
    n_raw = rows.count()
    return spark.createDataFrame(
        [(n_players, n_tournaments, n_raw)],
        "distinct_player_rows bigint, distinct_tournament_rows bigint, raw_match_rows bigint")


ENTITY_COUNTS_SQL = f"""WITH {chosen_rows_cte()},
{PLAYER_CANDIDATES_CTE},
{DISTINCT_PLAYERS_CTE},
{DISTINCT_TOURNAMENTS_CTE}
SELECT CAST((SELECT count(*) FROM dp) AS BIGINT) AS distinct_player_rows,
       CAST((SELECT count(*) FROM dt) AS BIGINT) AS distinct_tournament_rows,
       CAST((SELECT count(*) FROM r) AS BIGINT) AS raw_match_rows"""
