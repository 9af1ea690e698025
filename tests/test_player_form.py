"""The stream of players' records: late matches, repeats, restarts and sums of the log."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from courtline.streaming import player_form
from courtline.streaming.player_form import FormLog, stream_player_form

from tests.builders import raw_frame

T0 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def _deliveries():
    # Made-up results: each file brings new matches, repeats some of the file before and one of last year.
    rows = []
    for day in range(6):
        for k in range(4):
            number = 3 * day + k  # the last match of a file is the first of the next
            winner, loser = ("Ann", f"P{number % 3}") if number % 4 else (f"P{number % 3}", "Ann")
            rows.append({"tour": "wta", "source_file": f"wta/{day}.csv", "landed_at": T0 + dt.timedelta(days=day), "tourney_id": f"T{number}",
                         "tourney_date": f"20{19 + number % 2}01{number + 1:02d}", "winner_name": winner, "loser_name": loser,
                         "winner_ioc": "FRA", "loser_ioc": "FRA" if number % 5 else None})
    rows.append(rows[0] | {"tourney_id": "T99", "tourney_date": "20200230"})  # no such day
    rows.append(rows[0] | {"tourney_id": "T98", "winner_name": "NA"})
    rows.append(rows[0] | {"tourney_id": "T97", "winner_name": "Ann", "loser_name": "Ann", "loser_ioc": "FRA"})
    return rows


def _expected(rows):
    seen, players = set(), defaultdict(list)
    for n, r in enumerate(sorted(rows, key=lambda r: r["landed_at"])):
        key = (r["tourney_id"], r["winner_name"], r["loser_name"])
        if key in seen or r["tourney_date"] == "20200230" or r["winner_name"] == "NA":
            continue
        seen.add(key)
        day = dt.datetime.strptime(r["tourney_date"], "%Y%m%d").date()
        for letter, role in (("W", "winner"), ("L", "loser")):
            if r[f"{role}_ioc"]:
                players[r[f"{role}_name"], r[f"{role}_ioc"]].append((day, r["landed_at"], n, letter == "L", letter))
    out = []
    for (name, ioc), results in players.items():
        letters = "".join(x[-1] for x in sorted(results))
        out.append((name, ioc, letters.count("W"), letters.count("L"), letters[-10:], max(results)[0]))
    return sorted(out)


def test_stopped_and_restarted_stream_equals_a_plain_loop(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(player_form, "FOLD_EVERY", 3)
    rows, work = _deliveries(), f"{scratch_dir}/form"
    raw, log = raw_frame(spark, rows), FormLog(spark, f"{work}/log")
    for wave in (range(0, 2), range(2, 6)):
        for day in wave:
            raw.where(F.col("landed_at") == F.lit(T0 + dt.timedelta(days=day))).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        stream_player_form(spark, f"{work}/landing", log, f"{work}/checkpoint", files_at_once=1).awaitTermination()
    expected = _expected(rows)
    assert sorted(map(tuple, log.form().collect())) == expected
    assert max(len(r[4]) for r in expected) == 10 < max(r[2] + r[3] for r in expected)

    stream_player_form(spark, f"{work}/landing", log, f"{work}/checkpoint").awaitTermination()
    assert sorted(map(tuple, log.form().collect())) == expected


def test_batch_that_runs_again_counts_once(spark, scratch_dir):
    log = FormLog(spark, f"{scratch_dir}/form-again")
    rows = raw_frame(spark, _deliveries()).withColumn("now", F.current_timestamp())
    for _ in range(2):
        log.add(player_form.first_results(rows), 0)
    assert sorted(map(tuple, log.form().collect())) == _expected(_deliveries())
    assert FormLog(spark, f"{scratch_dir}/form-empty").form().count() == 0
