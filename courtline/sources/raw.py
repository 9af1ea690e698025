"""Raw result rows as the loads see them.

A raw-row frame has ``tour``, ``source_file``, ``line_no`` and any of the 49
raw text fields.  The loads keep only the chosen tours, number them by their
position in the tour list, and turn missing-value tokens into nulls in the
fields they use.  The load order that decides which row wins is
``(load unit, source_file, line_no)`` where the load unit is the tour's
position in the list; a load that takes files one by one in arrival order
uses ``(landed_at, source_file)`` as the unit instead.  The order is carried as
a struct column and only ever compared, never materialized as a global sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.tokens import normalize_nulls
from courtline.schemas import DEFAULT_TOURS, RAW_COLUMNS

ORDER_COL = "_ord"


def chosen_tours(raw: DataFrame, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Rows of ``tours`` only, with ``tour_pos`` = 1-based position of the tour in the list."""
    if not tours:
        raise ValueError("at least one tour is needed")
    positions = F.array(*[F.lit(t) for t in tours])
    pos = F.array_position(positions, F.col("tour")).cast("int")
    return raw.where(F.col("tour").isin(*tours)).withColumns({"tour_pos": pos, "load_unit": pos})


def files_in_arrival_order(raw: DataFrame, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Rows of ``tours`` where each file is its own load unit, ordered by arrival then path."""
    return chosen_tours(raw, tours).withColumn("load_unit", F.struct("landed_at", "source_file"))


def spread_by_line(raw: DataFrame) -> DataFrame:
    """The same rows, dealt out by file and line; copies of a line meet.

    An aggregation that barely reduces its input, or sorts it, then works on one shuffle partition at a
    time.  Straight after a read it would hold a task's whole part of a compressed table.
    """
    return raw.repartition("source_file", "line_no")


def with_fields(raw: DataFrame, fields: Iterable[str]) -> DataFrame:
    """The named raw fields with tokens made null; a field the frame lacks is all null."""
    return raw.withColumns({
        f: normalize_nulls(f) if f in raw.columns else F.lit(None).cast("string") for f in fields
    })


def line_order() -> Column:
    """Load order of a line: load unit (the tour position), then file (by code point), then line."""
    return F.struct(F.col("load_unit"), F.col("source_file"), F.col("line_no").cast("long").alias("line_no"))


def all_tours_order() -> Column:
    """Order over every tour: wta, atp, itf, then any other tour by name; then file and line."""
    klass = (
        F.when(F.col("tour") == "wta", 1).when(F.col("tour") == "atp", 2)
        .when(F.col("tour") == "itf", 3).otherwise(4)
    )
    return F.struct(klass.alias("tour_class"), F.col("tour"), F.col("source_file"),
                    F.col("line_no").cast("long").alias("line_no"))


def normalized_rows(raw: DataFrame) -> DataFrame:
    """Every row with tokens made null in all 49 raw fields; other columns copied."""
    return raw.withColumns({c: normalize_nulls(c) for c in RAW_COLUMNS if c in raw.columns})
