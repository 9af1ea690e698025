"""Loads and reports stay whole and exact when one key holds a third of all rows.

Adaptive execution is set to split skewed partitions even at this size, so the
hot key really is split across tasks.
"""

import random
from collections import defaultdict

import pytest

from courtline.plans import loads
from courtline.plans.raw_reports import cross_file_copies
from courtline.schemas import MATCHES, PLAYERS, TOURNAMENTS
from courtline.sources.store import ParquetStore

from tests import load_model
from tests.builders import raw_frame

SKEW_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _rows(n=600, seed=7):
    """Made-up results: every third row is the same player, tournament and match."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        file = f"{rng.choice(['wta', 'atp'])}/{rng.choice(['2023', '2024'])}.csv"
        hot = i % 3 == 0
        rows.append({
            "tour": file.split("/")[0], "source_file": file, "line_no": i + 1,
            "tourney_id": "HOT" if hot else f"T{rng.randrange(40)}", "tourney_name": "Open",
            "tourney_date": "20240115", "surface": "Hard", "draw_size": "32", "tourney_level": "A",
            "winner_name": "Hot" if hot else f"W{rng.randrange(60)}", "winner_ioc": "FRA",
            "winner_hand": "R", "winner_ht": rng.choice(["180", None]),
            "loser_name": "Cold" if hot else f"L{rng.randrange(60)}", "loser_ioc": rng.choice(["ESP", None]),
            "loser_hand": "L", "loser_ht": None,
            "score": "6-1 6-1" if hot else rng.choice(["6-3 6-4", "7-6 6-2", "W/O"]),
        })
    return rows


def test_full_load_with_a_hot_key_matches_the_model(skewed, scratch_dir):
    rows = _rows()
    expected = load_model.full_load(rows, [], [], [])
    store = ParquetStore(skewed, f"{scratch_dir}/hot-load")
    report = {r["table_name"]: r for r in loads.full_load(store, raw_frame(skewed, rows)).collect()}
    for spec, want in zip((PLAYERS, TOURNAMENTS, MATCHES), expected):
        got = sorted(tuple(r) for r in store.read(spec).collect())
        assert got == sorted(want), spec.name
        assert report[spec.name]["inserted"] == len(want)


def test_cross_file_copies_with_a_hot_content(skewed, tmp_path):
    rows = [r for r in _rows() if r["tour"] == "wta"]
    raw = raw_frame(skewed, rows)
    raw.write.parquet(str(tmp_path / "match_rows.parquet"))
    got = {r["source_file"]: r["shared_lines"] for r in cross_file_copies(skewed, str(tmp_path)).collect()}

    fields = [k for k in rows[0] if k not in ("tour", "source_file", "line_no")]
    files_of = defaultdict(set)
    for r in rows:
        files_of[tuple(r[f] for f in fields)].add(r["source_file"])
    expected = defaultdict(int)
    for r in rows:
        if len(files_of[tuple(r[f] for f in fields)]) > 1:
            expected[r["source_file"]] += 1
    assert got == dict(expected)
