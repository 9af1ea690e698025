"""Load jobs over a folder of named tables.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding
``match_rows.parquet`` and the stored ``player_store``, ``tournament_store`` and
``match_store`` tables.  Jobs that append never touch the given stores: they
start from a copy made once in a fresh folder under the session's shared
checkpoint folder, append there, and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.plans import loads
from courtline.plans.sqltext import chosen_rows_cte, compact_date, int_text
from courtline.schemas import DEFAULT_TOURS, MATCHES, PLAYERS, TOURNAMENTS
from courtline.session import new_work_dir
from courtline.sources.raw import chosen_tours
from courtline.sources.store import ParquetStore, file_system, store_over_tables
from courtline.sources.tables import read_table, table_path


def raw_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "match_rows")


def given_store(spark: SparkSession, tables: str, label: str) -> ParquetStore:
    """A store over the stored tables of ``tables``, appending into a fresh folder."""
    return store_over_tables(
        spark, new_work_dir(spark, label),
        table_path(tables, "player_store"), table_path(tables, "tournament_store"),
        table_path(tables, "match_store"))


def empty_store(spark: SparkSession, label: str) -> ParquetStore:
    return ParquetStore(spark, new_work_dir(spark, label))


def _appended(store: ParquetStore, spec, base_id: int) -> DataFrame:
    return store.read(spec).where(F.col("id") > F.lit(base_id))


# --- appended rows -----------------------------------------------------------

def insert_new_players(spark: SparkSession, tables: str) -> DataFrame:
    """Players the dimension load appends to the given store, read back from it."""
    store = given_store(spark, tables, "insert-players")
    base = store.max_id(PLAYERS)
    loads.load_players(store, chosen_tours(raw_rows(spark, tables), DEFAULT_TOURS))
    return _appended(store, PLAYERS, base)


def insert_new_tournaments(spark: SparkSession, tables: str) -> DataFrame:
    """Tournaments the dimension load appends to the given store, read back from it."""
    store = given_store(spark, tables, "insert-tournaments")
    base = store.max_id(TOURNAMENTS)
    loads.load_tournaments(store, chosen_tours(raw_rows(spark, tables), DEFAULT_TOURS))
    return _appended(store, TOURNAMENTS, base)


def insert_new_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Matches the match load appends, resolved against the players as stored."""
    store = given_store(spark, tables, "insert-matches")
    base = store.max_id(MATCHES)
    loads.load_match_facts(store, chosen_tours(raw_rows(spark, tables), DEFAULT_TOURS))
    return _appended(store, MATCHES, base)


# --- reports of the entry points ---------------------------------------------

def load_dimensions(spark: SparkSession, tables: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Report of the dimension load on the given stores."""
    store = given_store(spark, tables, "load-dimensions")
    return loads.load_dimensions(store, raw_rows(spark, tables), tours)


def load_matches(spark: SparkSession, tables: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Report of the match load on the given stores."""
    store = given_store(spark, tables, "load-matches")
    return loads.load_matches(store, raw_rows(spark, tables), tours)


def full_load(spark: SparkSession, tables: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Report of both loads, dimensions then matches, on the given stores."""
    store = given_store(spark, tables, "full-load")
    return loads.full_load(store, raw_rows(spark, tables), tours)


def rerun_load_noop(spark: SparkSession, tables: str) -> DataFrame:
    """Report of a second full load on the stores the first one left: it appends nothing."""
    store = given_store(spark, tables, "rerun")
    raw = raw_rows(spark, tables)
    loads.full_load_steps(store, raw)
    return loads.full_load(store, raw)


# --- from-scratch builds -----------------------------------------------------

def fresh_player_table(spark: SparkSession, tables: str) -> DataFrame:
    """Players table of a player load into an empty store."""
    store = empty_store(spark, "fresh-players")
    loads.load_players(store, chosen_tours(raw_rows(spark, tables)))
    return store.read(PLAYERS)


def fresh_tournament_table(spark: SparkSession, tables: str) -> DataFrame:
    """Tournaments table of a tournament load into an empty store."""
    store = empty_store(spark, "fresh-tournaments")
    loads.load_tournaments(store, chosen_tours(raw_rows(spark, tables)))
    return store.read(TOURNAMENTS)


def fresh_full_load(spark: SparkSession, tables: str) -> DataFrame:
    """Matches table of a from-scratch build: both loads into empty stores."""
    store = empty_store(spark, "fresh-full")
    loads.full_load_steps(store, raw_rows(spark, tables))
    return store.read(MATCHES)


def incremental_load_by_landing(spark: SparkSession, tables: str,
                                cutoff: str = "2015-01-01 00:00:00") -> DataFrame:
    """Every match appended by two loads: files landed before ``cutoff`` (UTC), then everything."""
    store = given_store(spark, tables, "incremental")
    base = store.max_id(MATCHES)
    raw = raw_rows(spark, tables)
    instant = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    early = raw.where(F.col("landed_at") < F.lit(instant))
    loads.full_load_steps(store, early)
    loads.full_load_steps(store, raw)
    return _appended(store, MATCHES, base)


def unknown_tournament_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Per tourney_id, matches a full load appends whose tournament is not stored after the load."""
    store = given_store(spark, tables, "unknown-tournaments")
    base = store.max_id(MATCHES)
    loads.full_load_steps(store, raw_rows(spark, tables))
    appended = _appended(store, MATCHES, base)
    known = store.read(TOURNAMENTS).select("tourney_id").where(F.col("tourney_id").isNotNull())
    return (appended.join(known, "tourney_id", "left_anti")
            .groupBy("tourney_id").agg(F.count(F.lit(1)).alias("new_matches")))


# --- reference SQL -----------------------------------------------------------
# Builders over a CTE of chosen, token-nulled rows (with tour_pos) and named store relations.


def new_players_sql(rows: str, store: str) -> str:
    """Players a load of ``rows`` appends to ``store``."""
    return f"""SELECT CAST((SELECT coalesce(max(id), 0) FROM {store})
            + row_number() OVER (ORDER BY tour_pos, role_pos, source_file, line_no) AS BIGINT) AS id,
       name, hand, {int_text('ht')} AS ht, ioc
FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.name, c.ioc
                                 ORDER BY tour_pos, role_pos, source_file, line_no) AS rn
  FROM (SELECT tour_pos, 0 AS role_pos, source_file, line_no, winner_name AS name, winner_hand AS hand,
               winner_ht AS ht, winner_ioc AS ioc FROM {rows}
        UNION ALL
        SELECT tour_pos, 1, source_file, line_no, loser_name, loser_hand, loser_ht, loser_ioc FROM {rows}) c
  WHERE c.name IS NOT NULL AND c.ioc IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM {store} s WHERE s.name = c.name AND s.ioc = c.ioc))
WHERE rn = 1"""


def new_tournaments_sql(rows: str, store: str) -> str:
    """Tournaments a load of ``rows`` appends to ``store``."""
    return f"""SELECT CAST((SELECT coalesce(max(id), 0) FROM {store})
            + row_number() OVER (ORDER BY tour_pos, source_file, line_no) AS BIGINT) AS id,
       tourney_id, tourney_name, surface, {int_text('draw_size')} AS draw_size, tourney_level,
       {compact_date('tourney_date')} AS tourney_date, {compact_date('tourney_date')} AS tourney_start_date
FROM (
  SELECT x.*, row_number() OVER (PARTITION BY x.tourney_id ORDER BY tour_pos, source_file, line_no) AS rn
  FROM {rows} x
  WHERE x.tourney_id IS NOT NULL AND x.tourney_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM {store} s WHERE s.tourney_id = x.tourney_id))
WHERE rn = 1"""


def resolved_matches_sql(rows: str, players: str) -> str:
    """Distinct match rows of ``rows`` paired with every player of ``players`` sharing the name."""
    return f"""SELECT d.tourney_id, d.winner_seed, d.winner_entry, d.winner_name, d.loser_seed, d.loser_entry,
       d.loser_name, d.score, d.tour_pos, d.source_file, d.line_no,
       CAST(w.id AS BIGINT) AS winner_id, CAST(l.id AS BIGINT) AS loser_id
FROM (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY tourney_id, winner_seed, winner_entry, winner_name,
                          loser_seed, loser_entry, loser_name, score
             ORDER BY tour_pos, source_file, line_no) AS rn
    FROM {rows}) WHERE rn = 1) d
LEFT JOIN {players} w ON w.name = d.winner_name
LEFT JOIN {players} l ON l.name = d.loser_name"""


def new_matches_sql(rows: str, players: str, store: str) -> str:
    """Matches a load of ``rows`` appends to ``store``, names resolved against ``players``."""
    return f"""SELECT CAST((SELECT coalesce(max(id), 0) FROM {store})
            + row_number() OVER (ORDER BY tour_pos, source_file, line_no, winner_id, loser_id) AS BIGINT) AS id,
       tourney_id, winner_id, loser_id, winner_entry, loser_entry, winner_name, loser_name, score
FROM (
  SELECT x.*, row_number() OVER (PARTITION BY x.tourney_id, x.winner_id, x.loser_id
                                 ORDER BY tour_pos, source_file, line_no) AS rk
  FROM ({resolved_matches_sql(rows, players)}) x
  WHERE x.tourney_id IS NOT NULL AND x.winner_id IS NOT NULL AND x.loser_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM {store} s WHERE s.tourney_id = x.tourney_id
                    AND s.winner_id = x.winner_id AND s.loser_id = x.loser_id))
WHERE rk = 1"""


def distinct_player_count_sql(rows: str) -> str:
    return f"""(SELECT count(*) FROM (
  SELECT DISTINCT winner_name, winner_hand, winner_ht, winner_ioc FROM {rows}
  UNION SELECT DISTINCT loser_name, loser_hand, loser_ht, loser_ioc FROM {rows}))"""


def distinct_tournament_count_sql(rows: str) -> str:
    return f"""(SELECT count(*) FROM (
  SELECT DISTINCT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date FROM {rows}))"""


def _report_row(table: str, writer_input: str, inserted: str) -> str:
    return (f"SELECT '{table}' AS table_name, CAST({writer_input} AS BIGINT) AS writer_input, "
            f"CAST({inserted} AS BIGINT) AS inserted, CAST({writer_input} - {inserted} AS BIGINT) AS skipped")


_EMPTY_PLAYERS = "(SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS name, CAST(NULL AS VARCHAR) AS ioc WHERE false)"
_EMPTY_TOURNAMENTS = "(SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS tourney_id WHERE false)"
_EMPTY_MATCHES = ("(SELECT CAST(NULL AS BIGINT) AS id, CAST(NULL AS VARCHAR) AS tourney_id, "
                  "CAST(NULL AS BIGINT) AS winner_id, CAST(NULL AS BIGINT) AS loser_id WHERE false)")
_FULL = f"""{chosen_rows_cte()},
np AS ({new_players_sql('r', 'player_store')}),
ap AS (SELECT id, name, ioc FROM player_store UNION ALL SELECT id, name, ioc FROM np),
nt AS ({new_tournaments_sql('r', 'tournament_store')}),
known_t AS (SELECT id, tourney_id FROM tournament_store UNION ALL SELECT id, tourney_id FROM nt),
nm AS ({new_matches_sql('r', 'ap', 'match_store')})"""

FRESH_PLAYER_TABLE_SQL = f"WITH {chosen_rows_cte()} {new_players_sql('r', _EMPTY_PLAYERS)}"
FRESH_TOURNAMENT_TABLE_SQL = f"WITH {chosen_rows_cte()} {new_tournaments_sql('r', _EMPTY_TOURNAMENTS)}"
FRESH_FULL_LOAD_SQL = f"""WITH {chosen_rows_cte()},
fp AS ({new_players_sql('r', _EMPTY_PLAYERS)})
{new_matches_sql('r', 'fp', _EMPTY_MATCHES)}"""

INSERT_NEW_PLAYERS_SQL = f"WITH {chosen_rows_cte()} {new_players_sql('r', 'player_store')}"
INSERT_NEW_TOURNAMENTS_SQL = f"WITH {chosen_rows_cte()} {new_tournaments_sql('r', 'tournament_store')}"
INSERT_NEW_MATCHES_SQL = f"WITH {chosen_rows_cte()} {new_matches_sql('r', 'player_store', 'match_store')}"

LOAD_DIMENSIONS_SQL = f"""WITH {_FULL}
{_report_row('players', distinct_player_count_sql('r'), '(SELECT count(*) FROM np)')}
UNION ALL
{_report_row('tournaments', distinct_tournament_count_sql('r'), '(SELECT count(*) FROM nt)')}"""

LOAD_MATCHES_SQL = f"""WITH {chosen_rows_cte()},
nm AS ({new_matches_sql('r', 'player_store', 'match_store')})
{_report_row('matches', f"(SELECT count(*) FROM ({resolved_matches_sql('r', 'player_store')}))",
             '(SELECT count(*) FROM nm)')}"""

FULL_LOAD_SQL = f"""WITH {_FULL}
{_report_row('players', distinct_player_count_sql('r'), '(SELECT count(*) FROM np)')}
UNION ALL
{_report_row('tournaments', distinct_tournament_count_sql('r'), '(SELECT count(*) FROM nt)')}
UNION ALL
{_report_row('matches', f"(SELECT count(*) FROM ({resolved_matches_sql('r', 'ap')}))", '(SELECT count(*) FROM nm)')}"""

RERUN_LOAD_NOOP_SQL = f"""WITH {_FULL}
{_report_row('players', distinct_player_count_sql('r'), '0')}
UNION ALL
{_report_row('tournaments', distinct_tournament_count_sql('r'), '0')}
UNION ALL
{_report_row('matches', f"(SELECT count(*) FROM ({resolved_matches_sql('r', 'ap')}))", '0')}"""

LOAD_RESTART_AFTER_STOP_SQL = f"""WITH {_FULL}
SELECT 'players' AS table_name, CAST((SELECT count(*) FROM np) AS BIGINT) AS inserted
UNION ALL SELECT 'tournaments', CAST((SELECT count(*) FROM nt) AS BIGINT)
UNION ALL SELECT 'matches', CAST((SELECT count(*) FROM nm) AS BIGINT)"""

UNKNOWN_TOURNAMENT_MATCHES_SQL = f"""WITH {_FULL}
SELECT tourney_id, CAST(count(*) AS BIGINT) AS new_matches FROM nm
WHERE NOT EXISTS (SELECT 1 FROM known_t k WHERE k.tourney_id = nm.tourney_id)
GROUP BY tourney_id"""

_LANDED_EARLY = "landed_at < TIMESTAMPTZ '2015-01-01 00:00:00+00'"
INCREMENTAL_LOAD_BY_LANDING_SQL = f"""WITH {chosen_rows_cte()},
e AS (SELECT * FROM r WHERE {_LANDED_EARLY}),
np1 AS ({new_players_sql('e', 'player_store')}),
ap1 AS (SELECT id, name, ioc FROM player_store UNION ALL SELECT id, name, ioc FROM np1),
nm1 AS ({new_matches_sql('e', 'ap1', 'match_store')}),
am1 AS (SELECT id, tourney_id, winner_id, loser_id FROM match_store
        UNION ALL SELECT id, tourney_id, winner_id, loser_id FROM nm1),
np2 AS ({new_players_sql('r', 'ap1')}),
ap2 AS (SELECT id, name, ioc FROM ap1 UNION ALL SELECT id, name, ioc FROM np2),
nm2 AS ({new_matches_sql('r', 'ap2', 'am1')})
SELECT * FROM nm1 UNION ALL SELECT * FROM nm2"""


# --- continuous load ---------------------------------------------------------

def streaming_file_load(spark: SparkSession, tables: str) -> DataFrame:
    """Every match a continuous load appends when the result files of ``match_rows`` land.

    The table is read as a stream; files are loaded one by one in landing order
    on the given stores, and the rows appended to the matches table are returned.
    """
    from courtline.streaming.file_stream import stream_raw_rows

    work = new_work_dir(spark, "stream-rows")
    store = store_over_tables(
        spark, work, table_path(tables, "player_store"), table_path(tables, "tournament_store"),
        table_path(tables, "match_store"))
    base = store.max_id(MATCHES)
    rows = table_path(tables, "match_rows")
    fs, path = file_system(spark, rows)
    # A stream watches folders; a table kept as one file is picked out of the folder of tables.
    landing, glob = (rows, None) if fs.getFileStatus(path).isDirectory() else (tables, path.getName())
    query = stream_raw_rows(spark, landing, store, f"{work}/_checkpoint", glob=glob)
    query.awaitTermination()
    return _appended(store, MATCHES, base)


def load_restart_after_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Recovery drill: a full load stops after its players commit and is simply run again.

    Returns, per table, the rows appended over both attempts; they equal those
    of one uninterrupted full load, because every step appends only what is
    missing and ids continue from the stored maximum.
    """
    store = given_store(spark, tables, "restart")
    specs = (PLAYERS, TOURNAMENTS, MATCHES)
    bases = {s.name: store.max_id(s) for s in specs}
    raw = raw_rows(spark, tables)
    loads.load_players(store, chosen_tours(raw))
    loads.full_load_steps(store, raw)
    counts = [(s.name, _appended(store, s, bases[s.name]).count()) for s in specs]
    return spark.createDataFrame(counts, "table_name string, inserted bigint")
