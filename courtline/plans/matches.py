"""Match facts: distinct match rows, player and tournament lookups, new matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.dedup import first_per_key
from courtline.operators.lookup import attach_ids, new_keys_only
from courtline.operators.ranking import assign_dense_ids
from courtline.plans.dimensions import require_columns
from courtline.schemas import MATCH_FIELDS, MATCHES, ROLES
from courtline.session import staged
from courtline.sources.raw import ORDER_COL, line_order, with_fields

MATCH_KEY = MATCHES.key
TOURNAMENT = "_tournament"


def by_tournament(matches: DataFrame) -> DataFrame:
    """The same rows, dealt out by tournament, which is added as :data:`TOURNAMENT`.

    All later steps on match rows work within a tournament, so the rows need not move again until
    they are numbered.  A tournament has a few hundred rows at most, and they compress well together.
    Rows without a ``tourney_id`` are dealt out by their names.
    """
    names = F.hash("winner_name", "loser_name").cast("string")
    return matches.withColumn(TOURNAMENT, F.coalesce("tourney_id", names)).repartition(TOURNAMENT)


def distinct_matches(rows: DataFrame, per_unit: bool = False) -> DataFrame:
    """Distinct eight-field match rows (nulls equal), each with its first load order.

    With ``per_unit`` the rows are distinct within each load unit (each file,
    when files are loaded one by one) and keep a ``load_unit`` column.  Rows stay dealt out by
    :func:`by_tournament`.
    """
    require_columns(rows, MATCH_FIELDS, "the match build")
    keep = ("load_unit",) if per_unit else ()
    r = with_fields(rows, MATCH_FIELDS).select(*MATCH_FIELDS, *keep, line_order().alias(ORDER_COL))
    return by_tournament(r).groupBy(TOURNAMENT, *MATCH_FIELDS, *keep).agg(F.min(ORDER_COL).alias(ORDER_COL))


def distinct_match_rows(rows: DataFrame) -> DataFrame:
    """Distinct match rows with ``first_ord``, the dense rank of their first occurrence."""
    ranked = assign_dense_ids(distinct_matches(rows), [ORDER_COL], "first_ord")
    return ranked.select(*MATCH_FIELDS, "first_ord", ORDER_COL)


def player_lookup(players: DataFrame) -> DataFrame:
    """Stored ``(name, id)`` pairs, broadcast when the table is small enough."""
    return players.select("name", "id").where(F.col("name").isNotNull())


def resolve_player_ids(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Attach ``winner_id`` and ``loser_id`` by exact name; shared names multiply rows.

    A row with m winner and n loser matches gives max(1, m) x max(1, n) rows; no
    match leaves the id null and keeps the row.  Only the names of each tournament are sent to
    the players and come back with ids; the match rows stay where they are.
    """
    if TOURNAMENT not in matches.columns:
        matches = by_tournament(matches)
    # Every row has an order.  Asking for it lets Spark use one shuffle of the rows for both readers.
    names = (matches.where(F.col(ORDER_COL).isNotNull())
             .select(TOURNAMENT, F.explode(F.array("winner_name", "loser_name")).alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    ids = player_lookup(players).groupBy("name").agg(F.collect_list("id").alias("ids"))
    entrants = names.join(ids, "name").repartition(TOURNAMENT).groupBy(TOURNAMENT).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "ids"))).alias("_entrants"))
    found = matches.join(entrants, TOURNAMENT, "left")
    for role in ROLES:
        found = found.select("*", F.explode_outer(F.col("_entrants")[F.col(f"{role}_name")]).alias(f"{role}_id"))
    return found.drop("_entrants")


def resolve_tournament_ids(matches: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Attach ``tournament_pk``, the stored id of the tournament, or null when unknown."""
    lookup = tournaments.select("tourney_id", "id")
    return attach_ids(matches, lookup, "tourney_id", "tourney_id", "id", "tournament_pk")


def new_matches(resolved: DataFrame, stored: DataFrame, base_id: int) -> DataFrame:
    """Matches a load appends: first row per new ``(tourney_id, winner_id, loser_id)``.

    Rows with a null key part are skipped.  Ids follow the first row's load
    order, ties by winner id then loser id.  Seeds are not stored.
    """
    present = F.col("tourney_id").isNotNull() & F.col("winner_id").isNotNull() & F.col("loser_id").isNotNull()
    # The same value as tourney_id; Spark knows that its rows are together.
    valid = resolved.where(present).select(
        F.col(TOURNAMENT).alias("tourney_id"), "winner_id", "loser_id", "winner_entry", "loser_entry",
        "winner_name", "loser_name", "score", ORDER_COL)
    fresh = new_keys_only(valid, stored, MATCH_KEY, together="tourney_id")
    # Numbering reads its rows twice, so they are written first: then all the steps above run, and are counted, once.
    first = staged(first_per_key(fresh, MATCH_KEY, ORDER_COL), "new-matches")
    ided = assign_dense_ids(first, [ORDER_COL, "winner_id", "loser_id"], "id", base_id)
    return ided.select(*MATCHES.columns, ORDER_COL)
