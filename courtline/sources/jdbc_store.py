"""Stored tables kept in a SQL database reached by a JDBC connection URL.

Appends go through Spark's JDBC writer, which creates a missing table on its
first append.  Reads split the table into id ranges so that many tasks read
in parallel; the split changes only how the rows are read, never which.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.lookup import new_keys_only
from courtline.schemas import TableSpec
from courtline.sources.store import conform


@dataclass
class JdbcStore:
    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    read_partitions: int = 8

    def _exists(self, spec: TableSpec) -> bool:
        try:
            self.spark.read.jdbc(self.url, f"(SELECT 1 AS one FROM {spec.name} WHERE 1 = 0) probe",
                                 properties=self.properties).collect()
            return True
        except Exception:
            return False

    def ensure(self, spec: TableSpec) -> None:
        """Create the table if it is missing (an empty append creates it)."""
        if not self._exists(spec):
            empty = self.spark.createDataFrame([], spec.schema)
            empty.write.jdbc(self.url, spec.name, mode="append", properties=self.properties)

    def read(self, spec: TableSpec) -> DataFrame:
        """Whole table, read in id ranges by parallel tasks."""
        bounds = self.spark.read.jdbc(
            self.url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {spec.name}) b",
            properties=self.properties).first()
        options = dict(self.properties, pushDownPredicate="false")
        if bounds is None or bounds["lo"] is None:
            return conform(self.spark.read.jdbc(self.url, spec.name, properties=options), spec)
        df = self.spark.read.jdbc(self.url, spec.name, column="id", lowerBound=int(bounds["lo"]),
                                  upperBound=int(bounds["hi"]) + 1, numPartitions=self.read_partitions,
                                  properties=options)
        return conform(df, spec)

    def append_new(self, spec: TableSpec, rows: DataFrame) -> int:
        """Append the rows whose key is not stored yet; return how many were appended."""
        self.ensure(spec)
        fresh = new_keys_only(conform(rows, spec), self.read(spec), spec.key).cache()
        try:
            n = fresh.count()
            if n:
                fresh.write.jdbc(self.url, spec.name, mode="append", properties=self.properties)
            return n
        finally:
            fresh.unpersist()

    def max_id(self, spec: TableSpec) -> int:
        value = self.read(spec).agg(F.max("id")).first()[0]
        return int(value) if value is not None else 0
