"""Building blocks for the reference SQL that tests compare the Spark jobs with.

The SQL runs in DuckDB over the same tables registered as views under their
names.  Each query's SQL lives next to its Spark code; this module only holds
the shared pieces.
"""

from __future__ import annotations

from collections.abc import Iterable

from courtline.schemas import NULL_TOKENS, RAW_COLUMNS


def sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


TOKEN_LIST = ", ".join(sql_literal(t) for t in NULL_TOKENS)


def nulled(column: str) -> str:
    """SQL for a raw field with missing-value tokens made null."""
    return f"CASE WHEN {column} IN ({TOKEN_LIST}) THEN NULL ELSE {column} END AS {column}"


def normalized_select(fields: Iterable[str] = RAW_COLUMNS, keep: Iterable[str] = ("tour", "source_file", "line_no", "landed_at")) -> str:
    """Select list of ``match_rows`` with tokens made null in ``fields``."""
    return ", ".join([*keep, *(nulled(f) for f in fields)])


def chosen_rows_cte(fields: Iterable[str] = RAW_COLUMNS, tours: tuple[str, ...] = ("wta", "atp")) -> str:
    """``r``: rows of the chosen tours with ``tour_pos`` and tokens made null."""
    cases = " ".join(f"WHEN {sql_literal(t)} THEN {i + 1}" for i, t in enumerate(tours))
    tour_list = ", ".join(sql_literal(t) for t in tours)
    return (f"r AS (SELECT CASE tour {cases} END AS tour_pos, {normalized_select(fields)} "
            f"FROM match_rows WHERE tour IN ({tour_list}))")


# Player candidates of r: both roles, with the role position (winners first).
PLAYER_CANDIDATES_CTE = """cand AS (
  SELECT tour_pos, 0 AS role_pos, source_file, line_no,
         winner_name AS name, winner_hand AS hand, winner_ht AS ht, winner_ioc AS ioc FROM r
  UNION ALL
  SELECT tour_pos, 1 AS role_pos, source_file, line_no,
         loser_name, loser_hand, loser_ht, loser_ioc FROM r)"""

# Distinct player tuples with their first occurrence, from cand.
DISTINCT_PLAYERS_CTE = """dp AS (
  SELECT name, hand, ht, ioc, tour_pos, role_pos, source_file, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY name, hand, ht, ioc
                                 ORDER BY tour_pos, role_pos, source_file, line_no) AS rn
    FROM cand) WHERE rn = 1)"""

# Distinct tournament tuples with their first occurrence, from r.
DISTINCT_TOURNAMENTS_CTE = """dt AS (
  SELECT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date,
         tour_pos, source_file, line_no FROM (
    SELECT *, row_number() OVER (
             PARTITION BY tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date
             ORDER BY tour_pos, source_file, line_no) AS rn
    FROM r) WHERE rn = 1)"""

# Distinct eight-field match rows with their first occurrence and first_ord, from r.
DISTINCT_MATCHES_CTE = """dm AS (
  SELECT tourney_id, winner_seed, winner_entry, winner_name, loser_seed, loser_entry, loser_name,
         score, tour_pos, source_file, line_no,
         row_number() OVER (ORDER BY tour_pos, source_file, line_no) AS first_ord FROM (
    SELECT *, row_number() OVER (
             PARTITION BY tourney_id, winner_seed, winner_entry, winner_name,
                          loser_seed, loser_entry, loser_name, score
             ORDER BY tour_pos, source_file, line_no) AS rn
    FROM r) WHERE rn = 1)"""

# Strict integer text and compact date, as the loads read them.
INT_TEXT = "CASE WHEN regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({c}) AS INTEGER) END"
COMPACT_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"


def int_text(c: str) -> str:
    return INT_TEXT.format(c=c)


def compact_date(c: str) -> str:
    return COMPACT_DATE.format(c=c)
