"""The three stored tables as Parquet folders under one root.

Each append goes to a folder of its own and becomes visible with one small file
in ``_commits``, so readers see all of it or none.  Loads only append: a stored row is never changed, so a load can be rerun
after any failure and appends only what is still missing.  Many small appends are
rewritten into few files by :meth:`ParquetStore.compact`, which switches readers over with one
file in ``_rewrites``.  A store can sit on
top of existing read-only tables (``base``): it reads them together with its
own appended rows and writes only to its own folder, so starting from given
tables needs no copy.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.schemas import MATCHES, PLAYERS, TOURNAMENTS, TableSpec


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of ``spec`` in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in a folder that are complete; none if it does not exist."""
    fs, path = file_system(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return [name for name in names if name[0] not in "_."]


@dataclass
class ParquetStore:
    """Players, tournaments and matches tables in ``root/<table name>``.

    ``base`` maps a table name to the path of an existing table whose rows the
    store starts from; those rows are read with the declared schema and never
    written.
    """

    spark: SparkSession
    root: str
    base: dict[str, str] = field(default_factory=dict)

    def path(self, spec: TableSpec) -> str:
        return f"{self.root.rstrip('/')}/{spec.name}"

    def ensure(self, spec: TableSpec) -> None:
        """Create the table's own folder, empty, if it does not exist yet."""
        fs, commits = file_system(self.spark, f"{self.path(spec)}/_commits")
        fs.mkdirs(commits)

    def ensure_all(self) -> "ParquetStore":
        for spec in (PLAYERS, TOURNAMENTS, MATCHES):
            self.ensure(spec)
        return self

    def read(self, spec: TableSpec) -> DataFrame:
        """Full scan with the declared schema: the base rows, then the appended ones."""
        parts = []
        if spec.name in self.base:
            parts.append(self.spark.read.schema(spec.schema).parquet(self.base[spec.name]))
        if committed := self.committed(spec):
            parts.append(self.spark.read.schema(spec.schema).parquet(*committed))
        if not parts:
            return self.spark.createDataFrame([], spec.schema)
        return reduce(lambda a, b: a.unionByName(b), parts)

    def committed(self, spec: TableSpec) -> list[str]:
        """Folders of the appends that were completed, or of what replaced them."""
        appended = list_names(self.spark, f"{self.path(spec)}/_commits")
        state = self._rewritten(spec)[1]
        return sorted(f"{self.path(spec)}/{name}" for name in {*appended, *state["pieces"]} - {*state["replaced"]})

    def replaced(self, spec: TableSpec) -> list[str]:
        """Folders that no new reader opens.  They stay for readers that have begun, and can be removed once those end."""
        return [f"{self.path(spec)}/{name}" for name in self._rewritten(spec)[1]["replaced"]]

    def _rewritten(self, spec: TableSpec) -> tuple[int, dict[str, list[str]]]:
        """Number of rewrites so far, the pieces they made, and the names of all pieces they replaced."""
        done = list_names(self.spark, f"{self.path(spec)}/_rewrites")
        if not done:
            return 0, {"pieces": [], "replaced": []}
        fs, newest = file_system(self.spark, f"{self.path(spec)}/_rewrites/{max(done)}")
        source = fs.open(newest)
        try:
            return int(max(done)), json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def max_id(self, spec: TableSpec) -> int:
        """Largest stored id, 0 for an empty table."""
        value = self.read(spec).agg(F.max("id")).first()[0]
        return int(value) if value is not None else 0

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Write ``rows`` to a new folder, then make it part of the table."""
        name = f"append-{uuid.uuid4().hex}"
        conform(rows, spec).write.parquet(f"{self.path(spec)}/{name}")
        fs, commit = file_system(self.spark, f"{self.path(spec)}/_commits/{name}")
        fs.create(commit, False).close()

    def compact(self, spec: TableSpec, file_bytes: int = 128 << 20) -> int:
        """Rewrite small appended pieces into files of about ``file_bytes``; return how many pieces were replaced.

        Pieces whose files have at least half that size stay, so a large table isn't written
        again for a few new rows.  Readers find either all old pieces or the new one, and appends
        may go on meanwhile.  A rewrite that stops early leaves only a folder that nobody
        reads.  Of two rewrites at the same time the later one fails without effect.
        """
        number, state = self._rewritten(spec)
        small, size, files = [], 0, 0
        for folder in self.committed(spec):
            fs, path = file_system(self.spark, folder)
            lengths = [s.getLen() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")]
            if sum(lengths) < len(lengths) * file_bytes / 2 or not lengths:
                small, size, files = [*small, folder], size + sum(lengths), files + len(lengths)
        wanted = max(1, math.ceil(size / file_bytes))
        if files <= wanted and len(small) < 2:
            return 0
        name = f"rewrite-{uuid.uuid4().hex}"
        self.spark.read.schema(spec.schema).parquet(*small).coalesce(wanted).write.parquet(f"{self.path(spec)}/{name}")
        gone = {folder.rsplit("/", 1)[1] for folder in small}
        state = {"pieces": sorted({*state["pieces"], name} - gone), "replaced": sorted({*state["replaced"], *gone})}
        self._publish(f"{self.path(spec)}/_rewrites", f"{number + 1:09d}", json.dumps(state))
        return len(small)

    def _publish(self, folder: str, name: str, text: str) -> None:
        """Make a file visible under its name only when it is complete; fail if the name is taken."""
        jvm = self.spark.sparkContext._jvm
        fs, draft = file_system(self.spark, f"{folder}/_{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(text.encode())
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"), self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))


def store_over_tables(spark: SparkSession, root: str, players: str, tournaments: str, matches: str) -> ParquetStore:
    """A store in ``root`` that starts from the given stored tables (paths)."""
    return ParquetStore(spark, root, {PLAYERS.name: players, TOURNAMENTS.name: tournaments, MATCHES.name: matches})
