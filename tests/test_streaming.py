"""The continuous Parquet load: files land in two waves; the query stops and resumes from its checkpoint."""

import datetime as dt

from pyspark.sql import functions as F

from courtline.plans.arrival_loads import load_files_in_order
from courtline.plans.jobs import streaming_file_load
from courtline.schemas import MATCHES, PLAYERS, TOURNAMENTS
from courtline.sources.store import ParquetStore
from courtline.streaming.file_stream import stream_raw_rows

from tests.builders import raw_frame
from tests.helpers import data_dir, spark_rows

T0 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def _deliveries(spark):
    # Made-up result files: a later revision restates a line, and a name first stored by a later file.
    rows = []
    for day, (file, lines) in enumerate([
        ("wta/a.csv", [("T1", "Ann", "FRA", "Bea", "ESP"), ("T1", "Cat", "ITA", "Ann", "FRA")]),
        ("atp/b.csv", [("T2", "Dan", "GER", "Eli", None), ("T2", "Dan", "GER", "Ann", "FRA")]),
        ("wta/a_rev1.csv", [("T1", "Ann", "FRA", "Bea", "ESP"), ("T3", "Eli", "NOR", "Cat", "ITA")]),
        ("atp/c.csv", [("T2", "Dan", "GER", "Eli", "NOR"), (None, "Eli", "NOR", "Dan", "GER")]),
    ]):
        for tid, w, wi, lo, li in lines:
            rows.append({"tour": file.split("/")[0], "source_file": file, "landed_at": T0 + dt.timedelta(days=day),
                         "tourney_id": tid, "tourney_name": f"Open {tid}", "winner_name": w, "winner_ioc": wi,
                         "loser_name": lo, "loser_ioc": li, "score": "6-1 6-1"})
    return raw_frame(spark, rows)


def _tables(store):
    return {s.name: sorted(tuple(r) for r in store.read(s).collect()) for s in (PLAYERS, TOURNAMENTS, MATCHES)}


def test_stream_with_a_restart_equals_one_batch(spark, scratch_dir):
    raw = _deliveries(spark)
    landing, work = f"{scratch_dir}/landing", f"{scratch_dir}/stream-work"
    store = ParquetStore(spark, f"{work}/tables")
    cut = T0 + dt.timedelta(days=2)
    for wave in (raw.where(F.col("landed_at") < F.lit(cut)), raw.where(F.col("landed_at") >= F.lit(cut))):
        wave.write.mode("append").parquet(landing)
        query = stream_raw_rows(spark, landing, store, f"{work}/checkpoint")
        query.awaitTermination()
    whole = ParquetStore(spark, f"{scratch_dir}/stream-whole")
    load_files_in_order(whole, raw)
    assert _tables(store) == _tables(whole)
    assert len(_tables(store)["matches"]) > 0


def test_restarted_stream_with_nothing_new_changes_nothing(spark, scratch_dir):
    raw = _deliveries(spark)
    landing, work = f"{scratch_dir}/landing-2", f"{scratch_dir}/stream-work-2"
    store = ParquetStore(spark, f"{work}/tables")
    raw.write.parquet(landing)
    stream_raw_rows(spark, landing, store, f"{work}/checkpoint").awaitTermination()
    before = _tables(store)
    stream_raw_rows(spark, landing, store, f"{work}/checkpoint").awaitTermination()
    assert _tables(store) == before


def test_a_table_of_many_part_files_loads_like_one_file(spark, scratch_dir):
    given, parts = data_dir("sf0.001"), f"{scratch_dir}/tables-in-parts"
    for name in ("match_rows", "player_store", "tournament_store", "match_store"):
        # Dealt out at random, so the lines of a result file lie in several parts.
        spark.read.parquet(f"{given}/{name}.parquet").repartition(5).write.parquet(f"{parts}/{name}.parquet")
    whole = sorted(map(repr, spark_rows(streaming_file_load(spark, given))))
    assert whole and sorted(map(repr, spark_rows(streaming_file_load(spark, parts)))) == whole
