"""Scores read from text, and stored matches corrected by later files, on made-up rows."""

import datetime as dt

from courtline.plans.repairs import revised_matches
from courtline.plans.score_reports import score_columns
from courtline.schemas import MATCHES
from courtline.sources.raw import chosen_tours

from tests.builders import BASE_TIME, raw_frame


def test_scores_by_hand(spark):
    cases = {
        "6-4 6-3": ("completed", 2, 0, 12, 7, 0),
        "6-7(5)  7-6(12) 70-68": ("completed", 2, 1, 83, 81, 2),
        "6-5": ("completed", 0, 0, 6, 5, 0),  # nobody has won this set
        "10-8 4-6 7-0": ("completed", 2, 1, 21, 14, 0),
        "6-4 3-2 RET": ("retired", 1, 0, 9, 6, 0),
        "RET": ("retired", 0, 0, 0, 0, 0),
        "1-0 DEF": ("default", 0, 0, 1, 0, 0),
        "W/O": ("walkover", 0, 0, 0, 0, 0),
        None: ("unknown", *[None] * 5),
    } | {bad: ("unreadable", *[None] * 5) for bad in ("", "ret", "6-4 W/O", "RET 6-4", "6-4 RET RET", "6-4\n", "6-1000", "6-4()", "6 - 4", "RET DEF", "٦-٤")}
    rows = spark.createDataFrame([(text,) for text in cases], "score string")
    got = rows.select("score", *[c.alias(n) for n, c in score_columns().items()]).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == cases


def test_later_files_correct_known_values_only(spark):
    stored = [(1, "T", 5, 6, "Q", None, "Ann", "Bea", "6-0"), (2, "T", 5, 6, None, None, "Ann", "Cat", "6-1"), (3, "T", 5, 6, "WC", "Q", None, "Bea", None), (4, "U", 5, 6, "WC", "Q", "Ann", "Bea", "6-2")]
    matches = spark.createDataFrame(stored, MATCHES.schema)
    row = lambda day, loser, num, score, **more: {"tour": "wta", "source_file": f"wta/{day}.csv", "landed_at": BASE_TIME + dt.timedelta(days=day), "tourney_id": "T",
                                                  "winner_name": "Ann", "loser_name": loser, "match_num": num, "score": score} | more
    rows = [
        row(1, "Bea", "1", "6-3", loser_entry="LL"), row(2, "Bea", None, "6-4"), row(2, "Bea", None, "6-4", line_no=1), row(3, "Bea", "1", "NA", winner_entry="NaN"),
        row(1, "Cat", "1", "7-5"), row(2, "Cat", "2", "7-6(1)"),  # two matches of the same players
        row(9, "Bea", "1", "0-0", tour="itf"),
    ]
    raw = chosen_tours(raw_frame(spark, rows))
    once = revised_matches(matches, raw)
    expected = [stored[0][:5] + ("LL",) + stored[0][6:8] + ("6-4",), *stored[1:]]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, revised_matches(once, raw).collect())) == expected
