"""A streaming source of result CSV files in tour folders.

Spark's file stream source skips names starting with ``_`` or ``.``, which a
tour scan must read, so this source lists the tour folders itself.  Each time
files are found that were not offered before, their names are written to the next
numbered entry of a log, and the offset is the number of the last entry.  A file is
thus loaded once whenever it lands and whatever its modification time.

The source offers file names only (the listing layout of
:func:`courtline.sources.result_files.list_result_files`); each micro-batch
reads its files in parallel tasks with the same reader as a batch scan.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from courtline.sources.result_files import LISTING_SCHEMA, is_result_file_name

SOURCE_NAME = "courtline_result_files"


def _open(folder: str):
    """The file system of a folder, its path there, and the folder as a URI."""
    from pyarrow import fs

    uri = f"file://{quote(folder)}" if folder.startswith("/") else folder
    return *fs.FileSystem.from_uri(uri), uri.rstrip("/")


def _list(root: str, tours: list[str]) -> list[tuple[int, str, str, str]]:
    """``(modified ns, relative path, tour, uri)`` of every result file now present."""
    from pyarrow import fs

    filesystem, base, uri = _open(root)
    found = []
    for tour in tours:
        for info in filesystem.get_file_info(fs.FileSelector(f"{base.rstrip('/')}/{tour}", allow_not_found=True)):
            if info.type == fs.FileType.File and is_result_file_name(info.base_name):
                found.append((int(info.mtime_ns), f"{tour}/{info.base_name}", tour, f"{uri}/{quote(tour)}/{quote(info.base_name)}"))
    return sorted(found)


class _Log:
    """Numbered entries, each the files first offered together, in one folder."""

    def __init__(self, folder: str):
        self.filesystem, self.folder, _ = _open(folder)
        self.filesystem.create_dir(self.folder, recursive=True)
        self.entries: dict[int, list] = {}

    def read(self) -> dict[int, list]:
        """All entries from 1 on; those read before are remembered."""
        while self.filesystem.get_file_info(name := self._name(len(self.entries) + 1)).is_file:
            with self.filesystem.open_input_stream(name) as source:
                self.entries[len(self.entries) + 1] = [tuple(f) for f in json.loads(source.read())]
        return self.entries

    def add(self, files: list) -> None:
        """Write the next entry whole: under another name first, then moved into place."""
        name = self._name(len(self.entries) + 1)
        with self.filesystem.open_output_stream(f"{name}.part") as out:
            out.write(json.dumps(files).encode())
        self.filesystem.move(f"{name}.part", name)

    def _name(self, number: int) -> str:
        return f"{self.folder}/{number}.json"


class _Files(InputPartition):
    def __init__(self, files: list[tuple[int, str, str, str]], root: str):
        self.files = files
        self.root = root


class ResultFileStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["root"]
        self.tours = [t for t in options.get("tours", "wta,atp").split(",") if t]
        self.log = _Log(options["log"])
        self.files_per_partition = int(options.get("filesPerPartition", "16"))

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        offered = {f[1] for files in self.log.read().values() for f in files}
        if fresh := [f for f in _list(self.root, self.tours) if f[1] not in offered]:
            self.log.add(fresh)
        return {"entry": len(self.log.read())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        entries = self.log.read()
        chosen = sorted(f for k in range(start["entry"] + 1, end["entry"] + 1) for f in entries[k])
        step = self.files_per_partition
        return [_Files(chosen[i:i + step], self.root) for i in range(0, len(chosen), step)]

    def read(self, partition: _Files) -> Iterator[tuple]:
        for mtime, path, tour, uri in partition.files:
            landed = dt.datetime.fromtimestamp(mtime / 1e9, tz=dt.timezone.utc)
            yield (tour, path, uri, landed)

    def commit(self, end: dict) -> None:
        return None


class ResultFileSource(DataSource):
    """``spark.readStream.format("courtline_result_files")with options ``root``, ``log`` and ``tours``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return ResultFileStreamReader(self.options)
