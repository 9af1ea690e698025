import csv
import io
import os

import pyarrow as pa
import pytest

from courtline.plans.file_loads import tour_folder_check
from courtline.schemas import NULL_TOKENS, RAW_COLUMNS
from courtline.sources.result_files import _header_batches, multi_tour_scan, scan_tour


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        fh.write(text)


@pytest.fixture()
def folders(scratch_dir):
    root = os.path.join(scratch_dir, "folders")
    _write(root, "wta/a.csv", 'tourney_id,tourney_name,score\r\nT1,"Open ""Big"", Hard",6-1\r\nT2,NA,\r\n')
    _write(root, "wta/b.csv", "score,tourney_id,notes\nW/O,T3,late\n\nRET,T4,\n")
    _write(root, "wta/_staging.csv", "tourney_id\nT5\n")
    _write(root, "wta/header_only.csv", "tourney_id,score\n")
    _write(root, "wta/x.CSV", "tourney_id\nX1\n")
    _write(root, "wta/x.txt", "tourney_id\nX2\n")
    _write(root, "wta/archive/old.csv", "tourney_id\nX3\n")
    _write(root, "atp/c.csv", "tourney_id,surface\nT9,Clay\n")
    _write(root, "itf/notes.txt", "nothing here\n")
    return root


def test_scan_aligns_by_header_and_reads_quotes_and_tokens(spark, folders):
    got = {(r["path"], r["line_no"]): r for r in scan_tour(spark, folders, "wta").collect()}
    assert set(got) == {("wta/a.csv", 1), ("wta/a.csv", 2), ("wta/b.csv", 1), ("wta/b.csv", 2),
                        ("wta/_staging.csv", 1)}
    assert got[("wta/a.csv", 1)]["tourney_name"] == 'Open "Big", Hard'
    assert got[("wta/a.csv", 2)]["tourney_name"] is None and got[("wta/a.csv", 2)]["score"] is None
    assert got[("wta/b.csv", 1)]["tourney_id"] == "T3" and got[("wta/b.csv", 1)]["notes"] == "late"
    assert got[("wta/b.csv", 2)]["score"] == "RET" and got[("wta/b.csv", 2)]["surface"] is None
    assert got[("wta/_staging.csv", 1)]["tourney_id"] == "T5"


def test_scan_columns_are_the_layout_then_extra_names(spark, folders):
    cols = scan_tour(spark, folders, "wta").columns
    assert cols[:2] == ["path", "line_no"] and cols[2:51] == list(RAW_COLUMNS) and cols[51:] == ["notes"]


def test_missing_folder_or_no_csv_is_not_found(spark, folders):
    with pytest.raises(FileNotFoundError):
        scan_tour(spark, folders, "itf")
    with pytest.raises(FileNotFoundError):
        scan_tour(spark, folders, "challenger")
    with pytest.raises(FileNotFoundError):
        multi_tour_scan(spark, folders, ("wta", "itf"))


def test_multi_tour_scan_keeps_every_row_with_its_tour(spark, folders):
    rows = multi_tour_scan(spark, folders, ("wta", "atp")).select("tour", "path", "surface").collect()
    assert len(rows) == 6
    assert ("atp", "atp/c.csv", "Clay") in [tuple(r) for r in rows]


def test_folder_check(spark, folders):
    got = {r["tour"]: (r["csv_files"], r["status"]) for r in tour_folder_check(spark, folders).collect()}
    assert got == {"wta": (4, "ok"), "atp": (1, "ok"), "itf": (0, "no_csv"), "challenger": (0, "missing")}


def test_parser_agrees_with_a_reference_csv_reader(spark, scratch_dir):
    root = os.path.join(scratch_dir, "parser")
    # Made-up field values with commas, quotes, spaces and tokens.
    values = ['plain', 'a, b', 'say "hi"', ' lead', 'trail ', '', 'NA', 'na', '"', ',,', 'x""y']
    header = ["tourney_id", "tourney_name", "score"]
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(header)
    rows = [[values[i % len(values)], values[(i * 3) % len(values)], values[(i * 7) % len(values)]]
            for i in range(40)]
    writer.writerows(rows)
    _write(root, "wta/p.csv", buf.getvalue())
    got = sorted(tuple(r) for r in scan_tour(spark, root, "wta").select("line_no", *header).collect())
    expected = sorted((i + 1, *[None if v in NULL_TOKENS else v for v in row]) for i, row in enumerate(rows))
    assert got == expected


def test_quoted_fields_may_span_lines(spark, scratch_dir):
    root = os.path.join(scratch_dir, "multiline")
    # Made-up values: a quoted name holding a line break, then a blank line.
    _write(root, "wta/m.csv", 'tourney_id,tourney_name\r\nT1,"Two\r\nlines"\r\n\r\nT2,Open\r\n')
    got = sorted(tuple(r) for r in scan_tour(spark, root, "wta").select("line_no", "tourney_id", "tourney_name")
                 .collect())
    assert got == [(1, "T1", "Two\r\nlines"), (2, "T2", "Open")]


def test_long_files_are_read_in_batches_with_continuous_line_numbers(spark, scratch_dir):
    from courtline.sources.result_files import BATCH_ROWS

    root = os.path.join(scratch_dir, "long")
    n = 2 * BATCH_ROWS + 7
    _write(root, "wta/long.csv", "score,tourney_id\n" + "".join(f"s{i},T{i}\n" for i in range(1, n + 1)))
    _write(root, "wta/short.csv", "tourney_id\nS1\n")
    rows = scan_tour(spark, root, "wta").select("path", "line_no", "tourney_id", "score")
    got = {(r["path"], r["line_no"]): (r["tourney_id"], r["score"]) for r in rows.collect()}
    assert len(got) == n + 1
    assert all(got[("wta/long.csv", i)] == (f"T{i}", f"s{i}") for i in range(1, n + 1))
    assert got[("wta/short.csv", 1)] == ("S1", None)


def test_listing_spreads_files_over_tasks_by_bytes(spark, scratch_dir):
    from courtline.sources.result_files import list_result_files

    root = os.path.join(scratch_dir, "spread")
    for i in range(30):
        _write(root, f"wta/f{i:02d}.csv", "tourney_id,score\n" + "T1,6-0 6-0\n" * 200)
    size = os.path.getsize(os.path.join(root, "wta/f00.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    try:
        listing = list_result_files(spark, root, ("wta",))
        assert listing.rdd.getNumPartitions() == 30
        assert listing.count() == 30
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert scan_tour(spark, root, "wta").count() == 30 * 200


def test_header_names_are_kept_once_however_many_files_share_them(folders):
    uris = [f"file://{folders}/wta/{name}.csv" for name in ("a", "b", "header_only")] * 50
    batches = [pa.RecordBatch.from_pydict({"uri": uris}), pa.RecordBatch.from_pydict({"uri": uris[:2]})]
    names = [n for batch in _header_batches(iter(batches)) for n in batch.column("name").to_pylist()]
    assert names == ["notes", "score", "tourney_id", "tourney_name"]
