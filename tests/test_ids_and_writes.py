import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtline.operators.ranking import assign_dense_ids
from courtline.plans import loads
from courtline.schemas import PLAYERS
from courtline.sources.store import ParquetStore

from tests.builders import raw_frame


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_dense_ids_follow_the_order_whatever_the_partitions(spark, partitions):
    rows = [(f"f{i % 7}", (i * 37) % 101, None if i % 5 == 0 else f"v{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "f string, line long, v string").dropDuplicates(["f", "line"])
    ordered = df.withColumn("_o", F.struct("f", "line"))
    got = assign_dense_ids(ordered.repartition(5), ["_o"], "id", base=40, num_partitions=partitions)
    expected = ordered.withColumn("id", F.row_number().over(Window.orderBy("f", "line")) + 40)
    assert sorted(got.select("f", "line", "id").collect()) == sorted(expected.select("f", "line", "id").collect())


def test_non_integer_height_fails_the_batch_and_writes_nothing(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/bad-height")
    raw = raw_frame(spark, [
        {"tour": "wta", "source_file": "wta/a.csv", "tourney_id": "T1", "winner_name": "Ann", "winner_ioc": "FRA",
         "winner_ht": "170", "loser_name": "Bea", "loser_ioc": "ESP", "loser_ht": "170.0"},
    ])
    with pytest.raises(Exception, match="not an integer"):
        loads.load_dimensions(store, raw).collect()
    assert store.read(PLAYERS).count() == 0


def test_a_bad_height_on_a_stored_player_is_skipped(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/stored-height")
    first = raw_frame(spark, [{"tour": "wta", "source_file": "wta/a.csv", "winner_name": "Ann", "winner_ioc": "FRA",
                               "winner_ht": "170", "tourney_id": "T1", "tourney_name": "A"}])
    loads.load_dimensions(store, first).collect()
    again = raw_frame(spark, [{"tour": "wta", "source_file": "wta/b.csv", "winner_name": "Ann", "winner_ioc": "FRA",
                               "winner_ht": "170.0", "tourney_id": "T1", "tourney_name": "A"}])
    report = {r["table_name"]: r["inserted"] for r in loads.load_dimensions(store, again).collect()}
    assert report["players"] == 0
    assert [tuple(r) for r in store.read(PLAYERS).collect()] == [(1, "Ann", None, 170, "FRA")]


def test_ids_continue_across_loads_and_keep_earlier_rows(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/two-loads")
    early = raw_frame(spark, [{"tour": "wta", "source_file": "wta/a.csv", "winner_name": "Ann", "winner_ioc": "FRA",
                               "loser_name": "Bea", "loser_ioc": "ESP", "tourney_id": "T1", "tourney_name": "A"}])
    late = raw_frame(spark, [
        {"tour": "wta", "source_file": "wta/a.csv", "winner_name": "Ann", "winner_ioc": "FRA",
         "loser_name": "Bea", "loser_ioc": "ESP", "tourney_id": "T1", "tourney_name": "A"},
        {"tour": "atp", "source_file": "atp/b.csv", "winner_name": "Cid", "winner_ioc": "ITA",
         "loser_name": "Ann", "loser_ioc": "FRA", "tourney_id": "T2", "tourney_name": "B"}])
    loads.full_load(store, early).collect()
    loads.full_load(store, late).collect()
    got = sorted((r["id"], r["name"], r["ioc"]) for r in store.read(PLAYERS).collect())
    assert got == [(1, "Ann", "FRA"), (2, "Bea", "ESP"), (3, "Cid", "ITA")]
