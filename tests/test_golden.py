"""Both loads on the eight-line golden case, into empty tables."""

import datetime as dt

from courtline.plans import loads
from courtline.schemas import MATCHES, PLAYERS, TOURNAMENTS
from courtline.sources.store import ParquetStore

from tests.builders import golden_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_case(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/golden")
    report = {r["table_name"]: tuple(r)[1:] for r in loads.full_load(store, golden_rows(spark)).collect()}
    assert report == {"players": (7, 5, 2), "tournaments": (5, 2, 3), "matches": (11, 7, 4)}
    assert _rows(store.read(PLAYERS)) == [
        (1, "Ana", "R", 170, "FRA"), (2, "Bo", "L", 166, "USA"), (3, "Cy", "R", None, "ESP"),
        (4, "Ana", "L", 190, "ITA"), (5, "Ed", "R", 185, "GER")]
    assert _rows(store.read(TOURNAMENTS).select("id", "tourney_id", "tourney_name", "draw_size",
                                                 "tourney_date", "tourney_start_date")) == [
        (1, "T1", "Alpha", 32, dt.date(2024, 1, 15), dt.date(2024, 1, 15)),
        (2, "T2", "Beta", None, None, None)]
    assert _rows(store.read(MATCHES).select("id", "tourney_id", "winner_id", "loser_id", "score")) == [
        (1, "T1", 1, 2, "6-1 6-2"), (2, "T1", 4, 2, "6-1 6-2"), (3, "T1", 2, 1, "7-5 6-4"),
        (4, "T1", 2, 4, "7-5 6-4"), (5, "T3", 3, 2, "W/O"), (6, "T1", 1, 5, "6-2 6-2"),
        (7, "T1", 4, 5, "6-2 6-2")]


def test_second_load_appends_nothing_and_changes_nothing(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/golden-rerun")
    raw = golden_rows(spark)
    loads.full_load(store, raw).collect()
    before = {s.name: _rows(store.read(s)) for s in (PLAYERS, TOURNAMENTS, MATCHES)}
    again = {r["table_name"]: (r["inserted"], r["skipped"] == r["writer_input"])
             for r in loads.full_load(store, raw).collect()}
    assert again == {"players": (0, True), "tournaments": (0, True), "matches": (0, True)}
    assert {s.name: _rows(store.read(s)) for s in (PLAYERS, TOURNAMENTS, MATCHES)} == before


def test_match_load_before_dimensions_inserts_nothing(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/golden-matches-first")
    report = loads.load_matches(store, golden_rows(spark)).collect()
    assert [(r["table_name"], r["inserted"]) for r in report] == [("matches", 0)]
