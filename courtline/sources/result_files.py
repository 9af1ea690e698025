"""Result CSV files in tour folders: listing, reading and parsing.

Layout: ``<root>/<tour>/<name>.csv``.  A tour's scan takes every file directly
in its folder whose name ends in lower-case ``.csv`` (names starting with
``_`` or ``.`` included; subfolders, ``.CSV`` and other names left out).

Spark's own file sources skip names starting with ``_`` or ``.``, so the
folders are listed here through the Hadoop file system of the session (file
metadata only, as Spark's file index does).  The listing becomes a small frame
spread over tasks by bytes; each task streams its files through a CSV reader
and emits Arrow batches of bounded size, so no file is ever held whole in
memory and quoted fields may span lines.  Fields are aligned to columns by
each file's own header, so files with shuffled, missing or extra columns stack
correctly.  The column set is found first by a pass that reads only the first
record of every file.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions.tokens import normalize_nulls
from courtline.schemas import DEFAULT_TOURS, OPTIONAL_FILE_COLUMNS, RAW_COLUMNS
from courtline.session import conf_bytes

LISTING_SCHEMA = "tour string, path string, uri string, landed_at timestamp"
BATCH_ROWS = 8192


@dataclass(frozen=True)
class ResultFile:
    tour: str
    path: str        # relative: <tour>/<name>
    uri: str         # absolute, with special characters escaped
    modified_ms: int
    size: int


def is_result_file_name(name: str) -> bool:
    """A file a tour scan reads: its name ends in lower-case ``.csv``."""
    return name.endswith(".csv")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folder_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool, int, str, int]] | None:
    """``(name, is_file, modified_ms, uri, size)`` of the entries directly in ``folder``; None if absent."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return None
    return [(s.getPath().getName(), bool(s.isFile()), int(s.getModificationTime()), s.getPath().toUri().toString(),
             int(s.getLen())) for s in fs.listStatus(hpath)]


def list_tour_files(spark: SparkSession, root: str, tour: str) -> list[ResultFile]:
    """Result files of one tour folder, sorted by path; not-found error if there are none."""
    folder = f"{root.rstrip('/')}/{tour}"
    entries = folder_entries(spark, folder)
    if entries is None:
        raise FileNotFoundError(f"tour folder not found: {folder}")
    files = sorted(
        (ResultFile(tour, f"{tour}/{name}", uri, mtime, size)
         for name, is_file, mtime, uri, size in entries if is_file and is_result_file_name(name)),
        key=lambda f: f.path)
    if not files:
        raise FileNotFoundError(f"no .csv file in tour folder: {folder}")
    return files


def list_result_files(spark: SparkSession, root: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """The result files of ``tours`` as a frame ``tour, path, uri, landed_at``, spread over tasks.

    ``landed_at`` is the file's modification time.  There is one task per
    ``spark.sql.files.maxPartitionBytes`` of input, and at least one per core
    while there are files for it.  Every chosen tour must hold a result file,
    else a not-found error is raised before anything is read.
    """
    files = [f for tour in tours for f in list_tour_files(spark, root, tour)]
    listing = spark.createDataFrame(
        [(f.tour, f.path, f.uri, f.modified_ms) for f in files],
        "tour string, path string, uri string, modified_ms long",
    ).select("tour", "path", "uri", F.timestamp_millis("modified_ms").alias("landed_at"))
    per_task = max(1, conf_bytes(spark, "spark.sql.files.maxPartitionBytes", "128m"))
    by_bytes = math.ceil(sum(f.size for f in files) / per_task)
    tasks = max(1, min(len(files), max(by_bytes, spark.sparkContext.defaultParallelism)))
    return listing.repartition(tasks)


# --- reading -----------------------------------------------------------------

#: Stands for a carriage return that ends no line while the parser runs; no valid UTF-8 text holds it.
LONE_RETURN = "\udc0d"


def _lines(text: Iterator[str]) -> Iterator[str]:
    """Lines that end in a line feed, with carriage returns inside them put out of the parser's sight."""
    for line in text:
        if "\r" in line:
            end = "\r\n" if line.endswith("\r\n") else ""
            line = line[: len(line) - len(end)].replace("\r", LONE_RETURN) + end
        yield line


def _records(uri: str):
    """Non-empty CSV records of one file, streamed; a UTF-8 byte-order mark is dropped.

    Records end at ``\\n`` or ``\\r\\n`` outside quotes; all other text is kept, at any length.
    """
    import csv
    import io
    import sys

    from pyarrow import fs as pafs

    csv.field_size_limit(sys.maxsize)
    filesystem, path = pafs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as raw, io.TextIOWrapper(raw, encoding="utf-8-sig", newline="\n") as text:
        for record in csv.reader(_lines(text)):
            if record:
                yield [f.replace(LONE_RETURN, "\r") for f in record] if any(LONE_RETURN in f for f in record) else record


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The header names of the listed files (their first records only), each once a task."""
    names = set()
    for batch in batches:
        for uri in batch.column("uri"):
            names.update(next(_records(uri.as_py()), []))
    yield pa.RecordBatch.from_pydict({"name": pa.array(sorted(names), pa.string())})


def header_names(listing: DataFrame) -> list[str]:
    """Column names of a scan: the raw layout, the optional file columns, then other header names by name."""
    found = listing.mapInArrow(_header_batches, "name string").distinct().collect()
    known = (*RAW_COLUMNS, *OPTIONAL_FILE_COLUMNS)
    return [*known, *sorted({r["name"] for r in found} - set(known))]


def _record_reader(names: Sequence[str], batch_rows: int = BATCH_ROWS):
    """A ``mapInArrow`` function: listed files in, their data records out, aligned to ``names``.

    A record's line number counts data records from 1, after the header and
    without blank lines.  A name the file's header lacks, or a short record, gives
    null.  A record longer than its header, or a header that repeats a name, raises
    an error, as its fields can't be told apart.
    """
    names = list(names)

    def chunk(tour, path, landed, first_line, header_pos, rows):
        width = len(header_pos)
        for i, r in enumerate(rows):
            if len(r) > width:
                raise ValueError(f"{path}: data line {first_line + i} has {len(r)} fields, its header {width}")
        padded = [r + [None] * (width - len(r)) for r in rows]
        columns = list(zip(*padded)) if padded else []
        n = len(rows)
        data = {
            "tour": pa.array([tour] * n, pa.string()),
            "path": pa.array([path] * n, pa.string()),
            "landed_at": pa.array([landed] * n, pa.timestamp("us", tz="UTC")),
            "line_no": pa.array(range(first_line, first_line + n), pa.int64()),
        }
        for name in names:
            i = header_pos.get(name)
            data[name] = pa.array(columns[i] if i is not None and columns else [None] * n, pa.string())
        return pa.RecordBatch.from_pydict(data)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.to_pydict()
            for tour, path, uri, landed in zip(listed["tour"], listed["path"], listed["uri"], listed["landed_at"]):
                records = _records(uri)
                header = next(records, None)
                if header is None:
                    continue
                header_pos = {name: i for i, name in enumerate(header)}
                if len(header_pos) < len(header):
                    raise ValueError(f"{path}: the header repeats a name")
                rows, first_line = [], 1
                for record in records:
                    rows.append(record)
                    if len(rows) == batch_rows:
                        yield chunk(tour, path, landed, first_line, header_pos, rows)
                        first_line += len(rows)
                        rows = []
                if rows:
                    yield chunk(tour, path, landed, first_line, header_pos, rows)

    return read


def read_records(listing: DataFrame, names: Sequence[str]) -> DataFrame:
    """``tour, path, landed_at, line_no`` and one column per name for every data record of the listed files.

    Missing-value tokens are made null.  Each file is read once, by one task.
    """
    schema = "tour string, path string, landed_at timestamp, line_no long, " + ", ".join(
        f"`{n.replace('`', '``')}` string" for n in names)
    rows = listing.mapInArrow(_record_reader(names), schema)
    return rows.select("tour", "path", "landed_at", "line_no", *[normalize_nulls(n).alias(n) for n in names])


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Rows of the listed result files, aligned by header name, tokens made null."""
    return read_records(listing, header_names(listing))


def scan_tours(spark: SparkSession, root: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Rows of every result file of ``tours``, aligned by header name, tokens made null.

    Columns: ``tour, path, landed_at, line_no``, the 49 raw fields and any other
    header names.  The header pass runs now; the rows are read when the frame is used.
    """
    return read_listed_files(list_result_files(spark, root, tours))


def scan_tour(spark: SparkSession, root: str, tour: str = "wta") -> DataFrame:
    """``path, line_no`` and the aligned fields of one tour's result files."""
    rows = scan_tours(spark, root, (tour,))
    return rows.drop("tour", "landed_at")


def multi_tour_scan(spark: SparkSession, root: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Rows of several tours stacked in tour order, with the tour; repeated rows kept."""
    return scan_tours(spark, root, tours).drop("landed_at")


def as_raw_rows(scanned: DataFrame) -> DataFrame:
    """Scanned rows in the raw-row layout the loads read: the file path becomes ``source_file``."""
    return scanned.withColumnRenamed("path", "source_file")
