"""Player and tournament dimensions from raw result rows.

Input frames come from :func:`courtline.sources.raw.chosen_tours`: they carry
``load_unit``, ``source_file``, ``line_no`` and raw text fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.casts import int_or_fail
from courtline.functions.dates import parse_compact_date
from courtline.operators.dedup import distinct_first, first_per_key
from courtline.operators.lookup import new_keys_only
from courtline.operators.ranking import assign_dense_ids
from courtline.schemas import PLAYER_FIELDS, ROLES, TOURNAMENT_FIELDS
from courtline.sources.raw import ORDER_COL, line_order, with_fields

PLAYER_KEY = ("name", "ioc")
TOURNAMENT_KEY = ("tourney_id",)


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Fail with ``ValueError`` naming the columns ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} needs columns that are missing: {missing}")


def player_candidates(rows: DataFrame) -> DataFrame:
    """Each line's winner and loser as ``(name, hand, ht, ioc)`` rows, with their load order.

    The order is ``(load unit, role, file, line)``: within a tour (or a file,
    when files are loaded one by one) every winner comes before every loser.  Both roles come from one scan of the line.
    """
    role_fields = [f"{r}_{f}" for r in ROLES for f in PLAYER_FIELDS]
    require_columns(rows, role_fields, "the player build")
    r = with_fields(rows, role_fields)
    halves = F.array(*[
        F.struct(F.lit(pos).alias("role_pos"), *[F.col(f"{role}_{f}").alias(f) for f in PLAYER_FIELDS])
        for pos, role in enumerate(ROLES)
    ])
    stacked = r.select("load_unit", "source_file", F.col("line_no").cast("long").alias("line_no"),
                       F.inline(halves))
    order = F.struct("load_unit", "role_pos", "source_file", "line_no")
    return stacked.select(*PLAYER_FIELDS, order.alias(ORDER_COL))


def distinct_players(rows: DataFrame) -> DataFrame:
    """Distinct ``(name, hand, ht, ioc)`` over both roles, nulls equal, each with its first order."""
    return distinct_first(player_candidates(rows), PLAYER_FIELDS, ORDER_COL)


def build_players(rows: DataFrame) -> DataFrame:
    """Distinct player rows with ``first_ord``, the dense rank of their first occurrence."""
    ranked = assign_dense_ids(distinct_players(rows), [ORDER_COL], "first_ord")
    return ranked.select(*PLAYER_FIELDS, "first_ord")


def new_players(distinct_rows: DataFrame, stored: DataFrame, base_id: int) -> DataFrame:
    """Players a load appends: first valid candidate per new ``(name, ioc)``, ids after ``base_id``.

    A kept height that is not an integer fails the query before anything is written.
    """
    valid = distinct_rows.where(F.col("name").isNotNull() & F.col("ioc").isNotNull())
    first = first_per_key(valid, PLAYER_KEY, ORDER_COL)
    fresh = new_keys_only(first, stored, PLAYER_KEY)
    fresh = fresh.withColumn("ht", int_or_fail("ht", "ht"))
    ided = assign_dense_ids(fresh, [ORDER_COL], "id", base_id)
    return ided.select("id", "name", "hand", "ht", "ioc", ORDER_COL)


def tournament_candidates(rows: DataFrame) -> DataFrame:
    require_columns(rows, TOURNAMENT_FIELDS, "the tournament build")
    r = with_fields(rows, TOURNAMENT_FIELDS)
    return r.select(*TOURNAMENT_FIELDS, line_order().alias(ORDER_COL))


def distinct_tournaments(rows: DataFrame) -> DataFrame:
    """Distinct six-field tournament tuples, nulls equal, each with its first order."""
    return distinct_first(tournament_candidates(rows), TOURNAMENT_FIELDS, ORDER_COL)


def build_tournaments(rows: DataFrame) -> DataFrame:
    """Distinct tournament rows with the start date read from the compact date and ``first_ord``."""
    ranked = assign_dense_ids(distinct_tournaments(rows), [ORDER_COL], "first_ord")
    return ranked.select(*TOURNAMENT_FIELDS,
                         parse_compact_date("tourney_date").alias("tourney_start_date"), "first_ord")


def new_tournaments(distinct_rows: DataFrame, stored: DataFrame, base_id: int) -> DataFrame:
    """Tournaments a load appends: first valid candidate per new ``tourney_id``, ids after ``base_id``."""
    valid = distinct_rows.where(F.col("tourney_id").isNotNull() & F.col("tourney_name").isNotNull())
    first = first_per_key(valid, TOURNAMENT_KEY, ORDER_COL)
    fresh = new_keys_only(first, stored, TOURNAMENT_KEY)
    fresh = fresh.withColumns({
        "draw_size": int_or_fail("draw_size", "draw_size"),
        "tourney_date": parse_compact_date("tourney_date"),
    }).withColumn("tourney_start_date", F.col("tourney_date"))
    ided = assign_dense_ids(fresh, [ORDER_COL], "id", base_id)
    return ided.select("id", *TOURNAMENT_FIELDS, "tourney_start_date", ORDER_COL)
