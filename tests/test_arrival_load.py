"""Loading a batch of files in arrival order equals loading them one by one."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.plans import arrival_loads, loads
from courtline.plans.arrival_loads import load_files_in_order
from courtline.schemas import MATCHES, PLAYERS, TOURNAMENTS
from courtline.session import staged
from courtline.sources.store import ParquetStore

from tests.builders import raw_frame

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _line(tour, file, day, tid, w, wi, l, li, score, **extra):
    row = {"tour": tour, "source_file": file, "landed_at": T0 + dt.timedelta(days=day), "tourney_id": tid,
           "tourney_name": f"Open {tid}" if tid else None, "winner_name": w, "winner_ioc": wi,
           "loser_name": l, "loser_ioc": li, "score": score}
    row.update(extra)
    return row


def _files(spark):
    # Made-up deliveries: a name stored only by a later file, a revision restating a line,
    # a rematch, a shared name, a player without country and a tourney_id without name.
    return raw_frame(spark, [
        _line("wta", "wta/2020.csv", 1, "T1", "Ann", "FRA", "Zoe", None, "6-1 6-1"),
        _line("wta", "wta/2020.csv", 1, "T1", "Ann", "FRA", "Bea", "ESP", "6-2 6-2", winner_ht="170"),
        _line("wta", "wta/2020.csv", 1, "T1", "Ann", "FRA", "Bea", "ESP", "7-5 7-5"),
        _line("atp", "atp/2020.csv", 2, "T1", "Cid", "ITA", "Ann", "ITA", "6-3 6-3"),
        _line("wta", "wta/2020_rev1.csv", 3, "T1", "Ann", "FRA", "Zoe", "NZL", "6-1 6-1"),
        _line("wta", "wta/2020_rev1.csv", 3, "T2", "Zoe", "NZL", "Ann", "FRA", "6-0 6-0", winner_ht="180"),
        _line("atp", "atp/2019.csv", 4, "T3", "Ann", "ITA", "Cid", "ITA", "W/O"),
        _line("atp", "atp/2019.csv", 4, None, "Cid", "ITA", "Ann", "ITA", "6-4 6-4"),
        _line("wta", "wta/2020_rev2.csv", 5, "T4", "Zoe", "NZL", "Bea", "ESP", "6-4 6-4", tourney_name=None),
    ])


def _tables(store):
    return {s.name: sorted(tuple(r) for r in store.read(s).collect()) for s in (PLAYERS, TOURNAMENTS, MATCHES)}


def test_batch_equals_file_by_file(spark, scratch_dir):
    raw = _files(spark)
    one_by_one = ParquetStore(spark, f"{scratch_dir}/arrival-each")
    files = sorted((r["landed_at"], r["source_file"]) for r in raw.select("landed_at", "source_file").distinct().collect())
    for _, name in files:
        loads.full_load_steps(one_by_one, raw.where(F.col("source_file") == name))
    batch = ParquetStore(spark, f"{scratch_dir}/arrival-batch")
    load_files_in_order(batch, raw)
    assert _tables(batch) == _tables(one_by_one)


def test_split_batches_and_a_replay_give_the_same_tables(spark, scratch_dir):
    raw = _files(spark)
    whole = ParquetStore(spark, f"{scratch_dir}/arrival-whole")
    load_files_in_order(whole, raw, batch_id=0)
    parts = ParquetStore(spark, f"{scratch_dir}/arrival-parts")
    cut = T0 + dt.timedelta(days=3)
    load_files_in_order(parts, raw.where(F.col("landed_at") < F.lit(cut)), batch_id=0)
    load_files_in_order(parts, raw.where(F.col("landed_at") >= F.lit(cut)), batch_id=1)
    load_files_in_order(parts, raw.where(F.col("landed_at") >= F.lit(cut)), batch_id=1)
    assert _tables(parts) == _tables(whole)


def test_player_candidates_are_computed_once(spark, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(arrival_loads, "staged", lambda df, label: written.append(df.columns) or staged(df, label))
    load_files_in_order(ParquetStore(spark, f"{scratch_dir}/once").ensure_all(), _files(spark))
    assert written == [["name", "hand", "ht", "ioc", "_ord"]]
