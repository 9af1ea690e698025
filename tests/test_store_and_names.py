"""Appends that were cut short, odd file names, late files, and ids without shuffle reuse."""

import os

import pytest
from pyspark.sql import functions as F

from courtline.operators.ranking import assign_dense_ids
from courtline.schemas import MATCHES, PLAYERS
from courtline.sources.result_files import scan_tour
from courtline.sources.store import ParquetStore, conform
from courtline.streaming.file_stream import stream_csv_folders

HEADER = "tourney_id,tourney_name,winner_name,winner_ioc,loser_name,loser_ioc,score\n"


def _file(root, name, *lines, modified=None):
    path = os.path.join(root, "wta", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(HEADER + "".join(f"{line}\n" for line in lines))
    if modified:
        os.utime(path, (modified, modified))


def test_a_half_written_append_is_not_seen(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/half")
    row = lambda i: spark.createDataFrame([(i, f"Player {i}", None, None, "FRA")], PLAYERS.schema)
    store.append(PLAYERS, row(1))
    # What a load leaves behind that is stopped after some files were written but before its commit.
    conform(row(7), PLAYERS).write.parquet(f"{store.path(PLAYERS)}/append-stopped")
    assert [r["id"] for r in store.read(PLAYERS).collect()] == [1] and store.max_id(PLAYERS) == 1
    store.append(PLAYERS, row(2))
    assert sorted(r["id"] for r in store.read(PLAYERS).collect()) == [1, 2]


def test_file_names_with_special_characters(spark, tmp_path):
    for k, name in enumerate(("a b.csv", "c#d.csv", "e%20f.csv", "_g.csv")):
        _file(tmp_path, name, f"T{k},Open,Ann,FRA,Bea,ESP,6-1")
    assert sorted(r["path"] for r in scan_tour(spark, str(tmp_path)).collect()) == ["wta/_g.csv", "wta/a b.csv", "wta/c#d.csv", "wta/e%20f.csv"]


def test_a_record_longer_than_its_header_is_refused(spark, tmp_path):
    _file(tmp_path, "a.csv", "T1,Open,Ann,FRA,Bea,ESP,6-1", "T1,Open,Ann,FRA,Bea,ESP,6-1,more")
    with pytest.raises(Exception, match="wta/a.csv: data line 2 has 8 fields"):
        scan_tour(spark, str(tmp_path)).collect()


def test_late_files_with_old_times_are_loaded_once(spark, tmp_path):
    store = ParquetStore(spark, f"{tmp_path}/tables")

    def load():
        query = stream_csv_folders(spark, f"{tmp_path}/files", store, f"{tmp_path}/checkpoint", ("wta",))
        query.processAllAvailable()
        query.stop()
        return sorted(r["tourney_id"] for r in store.read(MATCHES).collect())

    line = lambda k: f"T{k},Open,Ann {k},FRA,Bea {k},ESP,6-1"
    _file(f"{tmp_path}/files", "m.csv", line(1), modified=2_000_000)
    assert load() == ["T1"]
    _file(f"{tmp_path}/files", "z.csv", line(2), modified=1_000_000)
    _file(f"{tmp_path}/files", "a.csv", line(3), modified=2_000_000)
    assert load() == ["T1", "T2", "T3"]
    assert load() == ["T1", "T2", "T3"]


def test_ids_are_dense_without_shuffle_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse", "true")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(200_000).select(F.xxhash64("id").alias("v")).repartition(5)
        got = assign_dense_ids(rows, ["v"]).agg(F.count("*"), F.countDistinct("id"), F.min("id"), F.max("id")).first()
        assert tuple(got) == (200_000, 200_000, 1, 200_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
