"""Loads and checks that start from folders of result CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from courtline.plans import loads
from courtline.schemas import DEFAULT_TOURS
from courtline.session import new_work_dir, staged_table
from courtline.sources.result_files import as_raw_rows, folder_entries, is_result_file_name, scan_tours
from courtline.sources.store import ParquetStore

CHECKED_TOURS = ("wta", "atp", "itf", "challenger")


def tour_folder_check(spark: SparkSession, root: str, tours: Sequence[str] = CHECKED_TOURS) -> DataFrame:
    """Per tour: result files directly in its folder, and 'ok', 'no_csv' or 'missing'.

    Only folder listings are read.  A load of a tour whose status is not 'ok'
    fails with a not-found error.
    """
    rows = []
    for tour in tours:
        entries = folder_entries(spark, f"{root.rstrip('/')}/{tour}")
        if not entries:
            rows.append((tour, 0, "missing"))
            continue
        n = sum(1 for name, is_file, *_ in entries if is_file and is_result_file_name(name))
        rows.append((tour, n, "ok" if n else "no_csv"))
    return spark.createDataFrame(rows, "tour string, csv_files bigint, status string")


def csv_directory_load(spark: SparkSession, root: str, tours: Sequence[str] = DEFAULT_TOURS,
                       store: ParquetStore | None = None) -> DataFrame:
    """Scan the tour folders once and load players, tournaments and matches; return the report.

    The parsed rows are staged once as a Parquet table, so each load step reads
    only its own columns instead of parsing the files again.  Without a store
    the tables are created empty in a fresh folder.
    """
    store = store or ParquetStore(spark, new_work_dir(spark, "csv-load"))
    with staged_table(as_raw_rows(scan_tours(spark, root, tours)), "csv-rows") as rows:
        return loads.full_load(store, rows, tours)
