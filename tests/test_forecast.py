"""Fitted strengths against a dense solution, and what a forecast may know."""

import datetime as dt
import random

import numpy as np
import pytest

from courtline.plans.forecast import _pulls, match_forecast, player_strengths

from tests.helpers import physical_plan


def dense_strengths(results, players):
    """Newton's method on whole matrices."""
    s = np.zeros(len(players))
    at = {p: i for i, p in enumerate(players)}
    for _ in range(50):
        slope, curve = -s.copy(), np.eye(len(s))
        for w, l in ((at[a], at[b]) for a, b in results):
            missed = 1 / (1 + np.exp(s[w] - s[l]))
            e = np.zeros(len(s))
            e[w] += 1
            e[l] -= 1
            slope, curve = slope + missed * e, curve + missed * (1 - missed) * np.outer(e, e)
        s += np.linalg.solve(curve, slope)
    return dict(zip(players, s))


def invented_results(n=400, players=25):
    """Made-up results: player 0 is in a third of them, two players never lose, one meets itself."""
    pick = random.Random(4)
    results = []
    while len(results) < n:
        a, b = pick.sample(range(players), 2)
        a = 0 if pick.random() < 0.33 else a
        if a != b:
            results.append((a, b) if pick.random() < 1 / (1 + 1.2 ** (a - b)) else (b, a))
    return results + [(90, 0), (91, 90), (5, 5)]


def test_strengths_equal_a_dense_solution(spark):
    results = invented_results()
    got = {r.player_id: r.strength for r in player_strengths(spark.createDataFrame(results, "winner_id long, loser_id long")).collect()}
    expected = dense_strengths(results, sorted({p for r in results for p in r}))
    assert got.keys() == expected.keys() and all(abs(got[p] - expected[p]) < 5e-4 for p in got)


@pytest.fixture()
def folder(spark, tmp_path):
    def write(name, results, season_results):
        path = f"{tmp_path}/{name}"
        tournaments = [(1, "old", None, dt.date(2001, 5, 1)), (2, "new", None, dt.date(2002, 1, 1)), (3, "old", None, dt.date(2009, 5, 1)), (4, "undated", None, None)]
        spark.createDataFrame(tournaments, "id long, tourney_id string, surface string, tourney_date date").write.parquet(f"{path}/tournament_store.parquet")
        rows = [("old", *r) for r in results] + [("new", *r) for r in season_results] + [("undated", 1, 2), ("unknown", 1, 2)]
        spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, tourney_id string, winner_id long, loser_id long").write.parquet(f"{path}/match_store.parquet")
        return path

    return write


def test_forecast_knows_earlier_seasons_only(spark, folder):
    results = [(1, 2), (1, 2), (2, 3), (3, 1), (1, 3)]
    strength = dense_strengths(results, [1, 2, 3]) | {7: 0.0}
    season = [(1, 2), (2, 1), (3, 7), (7, 3)]
    got = match_forecast(spark, folder("forecast", results, season)).orderBy("id").collect()
    assert [(r.winner_id, r.loser_id) for r in got] == season
    for r in got:
        assert r.winner_probability == pytest.approx(1 / (1 + np.exp(strength[r.loser_id] - strength[r.winner_id])), rel=1e-3)
    assert got[0].winner_probability + got[1].winner_probability == pytest.approx(1)


def test_without_earlier_matches_every_chance_is_even(spark, folder):
    got = match_forecast(spark, folder("first-season", [], [(1, 2), (2, 3)])).collect()
    assert [r.winner_probability for r in got] == [0.5, 0.5]


def test_a_round_broadcasts_no_strengths(spark, tmp_path):
    spark.createDataFrame([(1, 2, 3)], "winner_id long, loser_id long, n long").write.parquet(f"{tmp_path}/pairs")
    spark.createDataFrame([(1, 0.0), (2, 0.0)], "player_id long, at double").write.parquet(f"{tmp_path}/now")
    pulls = _pulls(spark.read.parquet(f"{tmp_path}/pairs"), spark.read.parquet(f"{tmp_path}/now"))
    assert "Broadcast" not in physical_plan(pulls)
    assert {tuple(r) for r in pulls.collect()} == {(1, 1.5), (2, -1.5)}
