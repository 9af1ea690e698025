"""The two entry points of the project and their combination.

``load_dimensions`` builds players and tournaments from the chosen tours and
appends the new ones; ``load_matches`` resolves match rows against the stored
dimensions and appends the new matches.  Each table is appended in one write
job; every step is insert-if-absent, so rerunning a load (after a failure or
on the same input) appends only what is still missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courtline.plans.dimensions import distinct_players, distinct_tournaments, new_players, new_tournaments
from courtline.plans.matches import distinct_matches, new_matches, resolve_player_ids
from courtline.schemas import DEFAULT_TOURS, LOAD_REPORT_SCHEMA, MATCHES, PLAYERS, TOURNAMENTS
from courtline.session import keep_empty_branches
from courtline.sources.raw import chosen_tours
from courtline.sources.store import ParquetStore


@dataclass(frozen=True)
class StepResult:
    """Counts of one writer: rows handed to it and rows it appended."""

    table_name: str
    writer_input: int
    inserted: int

    @property
    def skipped(self) -> int:
        return self.writer_input - self.inserted


def report(spark: SparkSession, steps: Sequence[StepResult]) -> DataFrame:
    """The load report: ``table_name, writer_input, inserted, skipped``."""
    rows = [(s.table_name, s.writer_input, s.inserted, s.skipped) for s in steps]
    return spark.createDataFrame(rows, LOAD_REPORT_SCHEMA)


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that is filled in by the job that consumes it."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _observed_rows(obs: Observation) -> int | None:
    """The observed row count, or None when the job did not report it."""
    try:
        return int(obs.get["rows"])
    except Exception:
        return None


def _append_new(store: ParquetStore, spec, candidates: DataFrame, build_new) -> tuple[int, int]:
    """Append ``build_new(candidates, stored, base_id)``; return (writer input, inserted).

    The input is observed while the new rows are numbered, the rest while they are
    written.  A count that is not reported is computed by a separate job.
    """
    base_id = store.max_id(spec)
    counted_in, seen = _counted(candidates)
    with keep_empty_branches(store.spark):
        fresh, written = _counted(build_new(counted_in, store.read(spec), base_id))
        store.append(spec, fresh)
    writer_input = _observed_rows(seen)
    if writer_input is None:
        writer_input = candidates.count()
    inserted = _observed_rows(written)
    if inserted is None:
        inserted = store.read(spec).where(F.col("id") > F.lit(base_id)).count()
    return writer_input, inserted


def load_players(store: ParquetStore, rows: DataFrame) -> StepResult:
    """Append the new players of ``rows`` (already limited to the chosen tours)."""
    return StepResult("players", *_append_new(store, PLAYERS, distinct_players(rows), new_players))


def load_tournaments(store: ParquetStore, rows: DataFrame) -> StepResult:
    """Append the new tournaments of ``rows``."""
    return StepResult("tournaments", *_append_new(store, TOURNAMENTS, distinct_tournaments(rows), new_tournaments))


def load_match_facts(store: ParquetStore, rows: DataFrame) -> StepResult:
    """Append the new matches of ``rows``, resolved against the players stored now."""
    resolved = resolve_player_ids(distinct_matches(rows), store.read(PLAYERS))
    return StepResult("matches", *_append_new(store, MATCHES, resolved, new_matches))


def load_dimensions(store: ParquetStore, raw: DataFrame, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """First entry point: append new players, then new tournaments; return the report."""
    rows = chosen_tours(raw, tours)
    steps = [load_players(store, rows), load_tournaments(store, rows)]
    return report(store.spark, steps)


def load_matches(store: ParquetStore, raw: DataFrame, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Second entry point: append new matches; return the report."""
    rows = chosen_tours(raw, tours)
    return report(store.spark, [load_match_facts(store, rows)])


def full_load_steps(store: ParquetStore, raw: DataFrame, tours: Sequence[str] = DEFAULT_TOURS) -> list[StepResult]:
    """Both entry points in order; the match step sees the players just appended."""
    rows = chosen_tours(raw, tours)
    return [load_players(store, rows), load_tournaments(store, rows), load_match_facts(store, rows)]


def full_load(store: ParquetStore, raw: DataFrame, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Dimensions then matches; return the three-row report."""
    return report(store.spark, full_load_steps(store, raw, tours))
