"""The builders and the CSV scan on a few invented results, with what they must return written out."""

import datetime as dt

import pytest

from courtline.plans.dimensions import build_players, build_tournaments
from courtline.plans.matches import distinct_matches, resolve_player_ids
from courtline.schemas import PLAYERS
from courtline.sources.raw import ORDER_COL, chosen_tours
from courtline.sources.result_files import scan_tour

from tests.builders import raw_frame
from tests.helpers import physical_plan

# Invented: a repeated line, a token for a missing height, a date that no calendar has, and a tour that is not chosen.
CUP = {"tour": "atp", "source_file": "atp/cup.csv", "tourney_id": "c-7", "tourney_name": "Harbour Cup", "surface": "Carpet", "draw_size": "8", "tourney_level": "D"}
FINAL = CUP | {"tourney_date": "19961104", "winner_name": "Ivo Marsh", "winner_hand": "L", "winner_ht": "191", "winner_ioc": "NZL", "winner_age": "30.2",
               "loser_name": "Teo Brandt", "loser_hand": "U", "loser_ht": "NaN", "loser_ioc": "SUI"}
RESULTS = [FINAL, FINAL, FINAL | {"tourney_id": "c-8", "tourney_date": "19970229", "winner_name": "Teo Brandt", "winner_hand": "U", "winner_ht": None, "winner_ioc": "SUI"},
           FINAL | {"tour": "itf", "source_file": "itf/x.csv", "winner_name": "Nobody"}]


def test_players_are_distinct_over_both_roles(spark):
    players = build_players(chosen_tours(raw_frame(spark, RESULTS)))
    assert "age" not in players.columns
    assert sorted((r["name"], r["hand"], r["ht"], r["ioc"]) for r in players.collect()) == [("Ivo Marsh", "L", "191", "NZL"), ("Teo Brandt", "U", None, "SUI")]


def test_tournaments_have_a_date_only_where_the_calendar_does(spark):
    tournaments = build_tournaments(chosen_tours(raw_frame(spark, RESULTS)))
    assert {r["tourney_id"]: r["tourney_start_date"] for r in tournaments.collect()} == {"c-7": dt.date(1996, 11, 4), "c-8": None}


def test_a_missing_column_is_named(spark):
    with pytest.raises(ValueError, match="draw_size"):
        build_tournaments(chosen_tours(raw_frame(spark, RESULTS).drop("draw_size")))


def test_files_with_other_headers_line_up_by_name(spark, tmp_path):
    (tmp_path / "itf").mkdir()
    (tmp_path / "itf" / "early.csv").write_text('score,winner_name\n"6-4, 6-4",Ivo Marsh\n')
    (tmp_path / "itf" / "late.csv").write_text("winner_name,surface\r\nTeo Brandt,Carpet\r\nIvo Marsh,\r\n")
    rows = scan_tour(spark, str(tmp_path), "itf").select("winner_name", "score", "surface").collect()
    assert sorted(map(tuple, rows), key=str) == [("Ivo Marsh", "6-4, 6-4", None), ("Ivo Marsh", None, None), ("Teo Brandt", None, "Carpet")]


def test_only_line_feeds_end_a_record_and_fields_may_be_long(spark, tmp_path):
    # Invented fields: a carriage return inside plain and quoted text, a quoted line break, and a very long score.
    (tmp_path / "atp").mkdir()
    long = "6-4 " * 50_000
    (tmp_path / "atp" / "a.csv").write_bytes(f'winner_name,score\r\nIvo\rMarsh,6-0\r\n"Teo\rBrandt","6-1\r\n6-2"\nCy,{long}\r'.encode())
    rows = scan_tour(spark, str(tmp_path), "atp").orderBy("line_no").select("winner_name", "score").collect()
    assert list(map(tuple, rows)) == [("Ivo\rMarsh", "6-0"), ("Teo\rBrandt", "6-1\r\n6-2"), ("Cy", long + "\r")]


def test_distinct_matches_are_shuffled_once(spark):
    found = distinct_matches(chosen_tours(raw_frame(spark, RESULTS)))
    assert physical_plan(found).count("Exchange hashpartitioning") == 1
    assert sorted((r["tourney_id"], r["winner_name"], r[ORDER_COL]["line_no"]) for r in found.collect()) == [("c-7", "Ivo Marsh", 1), ("c-8", "Teo Brandt", 3)]


def test_match_rows_are_not_shuffled_by_name_to_find_their_players(spark):
    # Made up: two players share a name, and one match has no tournament.
    players = spark.createDataFrame([(4, "Ivo Marsh", None, None, "NZL"), (6, "Ivo Marsh", None, None, "SUI"), (9, "Cy", None, None, "SUI")], PLAYERS.schema)
    rows = chosen_tours(raw_frame(spark, [*RESULTS, FINAL | {"tourney_id": None, "loser_name": "Cy"}]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = resolve_player_ids(distinct_matches(rows), players)
        plan = physical_plan(found)
        got = sorted(((r["tourney_id"], r["winner_id"], r["loser_id"]) for r in found.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(winner_name" not in plan and "hashpartitioning(loser_name" not in plan
    assert got == [("c-7", 4, None), ("c-7", 6, None), ("c-8", None, None), (None, 4, 9), (None, 6, 9)]
