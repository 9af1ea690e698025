"""Structured Streaming loads that apply each arriving file once, in landing order.

Both streams hand each micro-batch to
:func:`courtline.plans.arrival_loads.load_files_in_order`, which loads the
batch's files one by one in (landed_at, file) order on the tables the earlier
files left.  Progress is the stream checkpoint (offsets and commits) plus the
ids each batch records before it writes, so stopping anywhere and restarting
loads every file exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtline.plans.arrival_loads import load_files_in_order
from courtline.schemas import DEFAULT_TOURS
from courtline.session import materialize, staged_table
from courtline.sources.result_files import as_raw_rows, read_listed_files
from courtline.sources.store import ParquetStore
from courtline.streaming.result_file_source import SOURCE_NAME, ResultFileSource


def stream_raw_rows(spark: SparkSession, folder: str, store: ParquetStore, checkpoint: str,
                    tours: Sequence[str] = DEFAULT_TOURS, glob: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Load raw-row Parquet files landing in ``folder`` (rows sharing ``source_file`` form a result file)."""
    probe = spark.read.option("pathGlobFilter", glob).parquet(folder) if glob else spark.read.parquet(folder)
    reader = spark.readStream.schema(probe.schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        load_files_in_order(store, batch, tours, batch_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_csv_folders(spark: SparkSession, root: str, store: ParquetStore, checkpoint: str,
                       tours: Sequence[str] = DEFAULT_TOURS) -> StreamingQuery:
    """Load result CSV files as they land in the tour folders under ``root``."""
    spark.dataSource.register(ResultFileSource)
    stream = (spark.readStream.format(SOURCE_NAME).option("root", root).option("log", f"{checkpoint}/offered-files")
              .option("tours", ",".join(tours)).load())

    def each(batch: DataFrame, batch_id: int) -> None:
        files = materialize(batch)
        if files.isEmpty():
            return
        parsed = as_raw_rows(read_listed_files(files.repartition(spark.sparkContext.defaultParallelism)))
        with staged_table(parsed, f"stream-batch-{batch_id}") as rows:
            load_files_in_order(store, rows, tours, batch_id)

    return stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).start()
