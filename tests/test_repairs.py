"""Repairs of stored tables on invented rows, and their laws."""

import datetime as dt

from courtline.plans.repairs import merged_players, new_version, refreshed_players
from courtline.schemas import MATCHES, PLAYERS
from courtline.sources.raw import chosen_tours

from tests.builders import raw_frame


def test_refresh_takes_the_last_known_value_of_each_attribute(spark):
    stored = [(1, "Ann", "L", 170, "FRA"), (2, "Bea", None, 180, "ESP"), (3, "Ann", "R", None, None), (4, "Cid", "R", 190, "ITA"), (5, "Ann", "L", None, "FRA")]
    players = spark.createDataFrame(stored, PLAYERS.schema)
    row = lambda day, name, hand, ht, ioc, **more: {"tour": "wta", "source_file": "wta/a.csv", "tourney_date": day, "winner_name": name, "winner_hand": hand, "winner_ht": ht, "winner_ioc": ioc} | more
    rows = [
        row("20200101", "Ann", "R", "171", "FRA"),
        row("20210101", "Ann", "NA", "172", "FRA"),
        row("20220101", "Ann", None, "172.5", "FRA"),  # not an integer: the height before it stays
        row("20239999", "Ann", "A", "99", "FRA"),  # no such day: before all others
        row("20200101", "Bea", "R", None, "ESP", loser_name="Bea", loser_hand="L", loser_ioc="ESP"),  # the loser's side comes first
        row("20250101", "Ann", "L", "150", None), row("20250101", "ann", "L", "150", "FRA"),
        row("20250101", "Cid", "L", "150", "ITA") | {"tour": "itf"},
    ]
    raw = chosen_tours(raw_frame(spark, rows))
    once = new_version(refreshed_players(players, raw), PLAYERS)
    expected = [(1, "Ann", "R", 172, "FRA"), (2, "Bea", "R", 180, "ESP"), (3, "Ann", "R", None, None), (4, "Cid", "R", 190, "ITA"), (5, "Ann", "R", 172, "FRA")]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, refreshed_players(once, raw).select(*PLAYERS.schema.names).collect())) == expected


def test_later_arrivals_win_on_the_same_day(spark):
    players = spark.createDataFrame([(1, "Ann", None, None, "FRA")], PLAYERS.schema)
    row = {"tour": "atp", "tourney_date": "20200101", "winner_name": "Ann", "winner_ioc": "FRA"}
    rows = [row | {"source_file": "atp/b.csv", "winner_hand": "R"}, row | {"source_file": "atp/a.csv", "winner_hand": "L", "landed_at": dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)}]
    assert refreshed_players(players, chosen_tours(raw_frame(spark, rows))).first()["hand"] == "L"


def test_merge_leaves_one_player_and_no_match_without_players(spark):
    # "Zoé" is written with one code point and with two; the Zoé of another country is another player.
    players = [(1, "Zoé Lund", "R", 170, "DEN"), (2, " ZOÉ  lund", "L", None, "DEN"), (3, "Zoé Lund", None, None, "NOR"), (4, "Kai", "R", 1, "DEN")]
    matches = [(10, "T", 2, 4, None, None, "x", "y", "6-0"), (11, "T", 1, 4, "Q", None, "x", "y", "6-1"), (12, "T", 4, 2, None, None, "x", "y", None), (13, "U", 3, 2, None, None, "x", "y", "6-3")]
    kept, moved = merged_players(spark.createDataFrame(players, PLAYERS.schema), spark.createDataFrame(matches, MATCHES.schema))
    assert sorted(map(tuple, kept.collect()), key=str) == [players[0], players[2], players[3]]
    expected = [(10, "T", 1, 4, None, None, "x", "y", "6-0"), (12, "T", 4, 1, None, None, "x", "y", None), (13, "U", 3, 1, None, None, "x", "y", "6-3")]
    assert sorted(map(tuple, moved.collect()), key=str) == expected
    again = merged_players(kept, moved)
    assert sorted(map(tuple, again[1].collect()), key=str) == expected and again[0].count() == 3
