"""Rewriting many appended pieces of a stored table into few files."""

import pytest

from courtline.schemas import PLAYERS
from courtline.sources.store import ParquetStore


def _append(store, *ids):
    store.append(PLAYERS, store.spark.createDataFrame([(i, f"P{i}", None, i, "FRA") for i in ids], PLAYERS.schema).coalesce(1))


def _rows(store):
    return sorted(tuple(r) for r in store.read(PLAYERS).collect())


def test_rewrite_keeps_every_row_once_and_later_appends_work(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/compact")
    assert store.compact(PLAYERS) == 0
    for k in range(6):
        _append(store, 2 * k, 2 * k + 1)
    _append(store, 3)  # a repeated row stays repeated
    before, begun = _rows(store), store.read(PLAYERS)
    assert store.compact(PLAYERS) == 7
    assert _rows(store) == before and len(store.read(PLAYERS).inputFiles()) == 1
    assert sorted(map(tuple, begun.collect())) == before  # a reader that had begun still finds its files
    assert len(store.replaced(PLAYERS)) == 7
    assert store.compact(PLAYERS) == 0 and _rows(store) == before
    _append(store, 50)
    assert len(_rows(store)) == len(before) + 1
    assert store.compact(PLAYERS) == 2 and len(store.read(PLAYERS).inputFiles()) == 1
    assert len(_rows(store)) == len(before) + 1 and store.max_id(PLAYERS) == 50


def test_large_pieces_stay(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/compact-large")
    for k in range(3):
        _append(store, k)
    pieces = store.committed(PLAYERS)
    assert store.compact(PLAYERS, file_bytes=100) == 0 and store.committed(PLAYERS) == pieces


def test_stopped_rewrite_changes_nothing_and_can_run_again(spark, scratch_dir, monkeypatch):
    store = ParquetStore(spark, f"{scratch_dir}/compact-stopped")
    for k in range(4):
        _append(store, k)
    before = _rows(store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ParquetStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.compact(PLAYERS)
    assert _rows(store) == before and store.replaced(PLAYERS) == []
    assert store.compact(PLAYERS) == 4 and _rows(store) == before


def test_second_of_two_rewrites_at_once_has_no_effect(spark, scratch_dir):
    store = ParquetStore(spark, f"{scratch_dir}/compact-twice")
    for k in range(3):
        _append(store, k)
    store.compact(PLAYERS)
    before = _rows(store)
    with pytest.raises(Exception, match="FileAlreadyExists"):
        store._publish(f"{store.path(PLAYERS)}/_rewrites", "000000001", "{}")
    assert _rows(store) == before
