"""The Spark loads agree with the row-by-row model on random inputs full of odd rows."""

import random

import pytest

from courtline.plans import loads
from courtline.schemas import MATCHES, PLAYERS, TOURNAMENTS
from courtline.sources.store import ParquetStore

from tests import load_model
from tests.builders import raw_frame

# Made-up names with case, spacing and accent variants, and values that are missing-value tokens.
NAMES = ["Ann", "ann", "Ann ", "Bea", "Renée", "Renée", "Cid", "NA", "", "Dan"]
COUNTRIES = ["FRA", "ESP", "ITA", None, "N/A", "FRA "]
HANDS = ["R", "L", None, "U", "nan"]
HEIGHTS = ["170", " 171", "+172", None, "NULL", "180"]
TOURNEYS = ["T1", "T2", "T3", None, "", "T1 "]
DATES = ["20240115", "20240230", "2024011", "2024-01-15", None, "20240229"]
SCORES = ["6-1 6-1", "W/O", "7-6(12) 6-4", None, "RET"]


def _random_rows(seed):
    rng = random.Random(seed)
    rows = []
    for i in range(40):
        tour = rng.choice(["wta", "atp", "atp", "itf"])
        file = f"{tour}/{rng.choice(['2023', '2024', '2024_rev1'])}.csv"
        row = {"tour": tour, "source_file": file, "line_no": i + 1, "tourney_id": rng.choice(TOURNEYS),
               "tourney_name": rng.choice(["Open", "OPEN", None, "Open "]), "surface": rng.choice(["Hard", None]),
               "draw_size": rng.choice(["32", None, "64"]), "tourney_level": rng.choice(["G", "A"]),
               "tourney_date": rng.choice(DATES), "score": rng.choice(SCORES),
               "winner_seed": rng.choice([None, "1"]), "loser_entry": rng.choice([None, "Q"])}
        for role in ("winner", "loser"):
            row.update({f"{role}_name": rng.choice(NAMES), f"{role}_ioc": rng.choice(COUNTRIES),
                        f"{role}_hand": rng.choice(HANDS), f"{role}_ht": rng.choice(HEIGHTS)})
        rows.append(row)
        if rng.random() < 0.15:
            rows.append(dict(row))
    return rows


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_full_load_matches_the_model(spark, scratch_dir, seed):
    rows = _random_rows(seed)
    stored_players = [(5, "Ann", "R", 170, "FRA"), (9, "Cid", None, None, "ITA")]
    stored_tournaments = [(2, "T2", "Old", None, None, None, None, None)]
    stored_matches = [(7, "T2", 9, 5, None, None, "Cid", "Ann", "6-0")]
    expected = load_model.full_load(rows, list(stored_players), list(stored_tournaments), list(stored_matches))

    spark_players = spark.createDataFrame(stored_players, PLAYERS.schema)
    spark_tournaments = spark.createDataFrame(stored_tournaments, TOURNAMENTS.schema)
    spark_matches = spark.createDataFrame(stored_matches, MATCHES.schema)
    base = f"{scratch_dir}/model-{seed}"
    for df, name in ((spark_players, "p"), (spark_tournaments, "t"), (spark_matches, "m")):
        df.write.parquet(f"{base}/given-{name}")
    store = ParquetStore(spark, f"{base}/store", {"players": f"{base}/given-p", "tournaments": f"{base}/given-t",
                                                  "matches": f"{base}/given-m"})
    loads.full_load(store, raw_frame(spark, rows)).collect()
    for spec, want in zip((PLAYERS, TOURNAMENTS, MATCHES), expected):
        got = sorted(tuple(r) for r in store.read(spec).collect())
        assert got == sorted(want), spec.name


def test_every_match_row_is_counted_once(spark, scratch_dir):
    rows = [{"tour": "atp", "source_file": "atp/a.csv", "line_no": i + 1, "tourney_id": "T1", "winner_name": "Ann", "winner_ioc": "FRA",
             "loser_name": f"Bea {i}", "loser_ioc": "ESP"} for i in range(5)]
    steps = loads.full_load_steps(ParquetStore(spark, f"{scratch_dir}/counted"), raw_frame(spark, rows))
    assert [(s.table_name, s.writer_input, s.inserted) for s in steps][2] == ("matches", 5, 5)
