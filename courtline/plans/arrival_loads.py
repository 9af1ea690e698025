"""Loading result files one by one, in arrival order, computed as one batch.

The contract of a continuous load is that every file is loaded on its own, as
a full load (players, tournaments, then matches), on the tables the files
before it left.  Running one full load per file would serialize the work file
by file; instead a whole batch of files is loaded at once with the same result:

* the order that decides which row wins is ``(landed_at, file, role, line)``
  for players and ``(landed_at, file, line)`` otherwise, so the first file that
  offers a key wins it and, inside a file, its first row does;
* match rows are distinct within each file, and a row of file f pairs only
  with players stored before the batch or first offered by a file at or before
  f, exactly the players a file-by-file load would have stored by then.

Each batch records the ids it starts from before it writes anything, so a
batch that stops half way and is replayed finishes as one uninterrupted batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.dedup import distinct_first
from courtline.operators.lookup import attach_available_ids
from courtline.plans import dimensions as dims
from courtline.plans import matches as facts
from courtline.schemas import DEFAULT_TOURS, MATCHES, PLAYERS, TOURNAMENTS
from courtline.session import staged
from courtline.sources.raw import ORDER_COL, files_in_arrival_order
from courtline.sources.store import ParquetStore, path_exists

PROGRESS_SCHEMA = "batch_id long, players_base long, tournaments_base long, matches_base long"


def _start_ids(store: ParquetStore, batch_id: int | None) -> tuple[int, int, int]:
    """Largest ids before the batch; recorded durably on first sight of ``batch_id``."""
    spark = store.spark
    progress = f"{store.root.rstrip('/')}/_progress"
    if batch_id is not None and path_exists(spark, progress):
        seen = spark.read.schema(PROGRESS_SCHEMA).parquet(progress).where(F.col("batch_id") == batch_id).first()
        if seen is not None:
            return int(seen["players_base"]), int(seen["tournaments_base"]), int(seen["matches_base"])
    bases = (store.max_id(PLAYERS), store.max_id(TOURNAMENTS), store.max_id(MATCHES))
    if batch_id is not None:
        spark.createDataFrame([(batch_id, *bases)], PROGRESS_SCHEMA).write.mode("append").parquet(progress)
    return bases


def load_files_in_order(store: ParquetStore, raw: DataFrame, tours: Sequence[str] = DEFAULT_TOURS,
                        batch_id: int | None = None) -> None:
    """Load the files of ``raw`` one by one in (landed_at, file) order, as one batch.

    ``raw`` holds raw rows with ``tour``, ``source_file``, ``line_no`` and
    ``landed_at``.  With ``batch_id`` a replay of the same batch is idempotent.
    """
    rows = files_in_arrival_order(raw, tours)
    players_base, _, _ = _start_ids(store, batch_id)

    candidates = staged(dims.distinct_players(rows), "player-candidates")  # read twice
    store.append(PLAYERS, dims.new_players(candidates, store.read(PLAYERS), store.max_id(PLAYERS)))
    tournaments = dims.distinct_tournaments(rows)
    store.append(TOURNAMENTS, dims.new_tournaments(tournaments, store.read(TOURNAMENTS), store.max_id(TOURNAMENTS)))

    # Players of this batch become available from the file that first offered them.
    players = store.read(PLAYERS)
    valid = candidates.where(F.col("name").isNotNull() & F.col("ioc").isNotNull())
    first_unit = distinct_first(valid.select("name", "ioc", ORDER_COL), ("name", "ioc"), ORDER_COL).select(
        "name", "ioc", F.col(f"{ORDER_COL}.load_unit").alias("available_from"))
    earlier = players.where(F.col("id") <= F.lit(players_base)).select(
        "name", "id", F.lit(None).cast(first_unit.schema["available_from"].dataType).alias("available_from"))
    batch = players.where(F.col("id") > F.lit(players_base)).join(first_unit, ["name", "ioc"]).select(
        "name", "id", "available_from")
    lookup = earlier.unionByName(batch)

    dm = facts.distinct_matches(rows, per_unit=True)
    with_winner = attach_available_ids(dm, lookup, "winner_name", "name", "id", "winner_id",
                                      "load_unit", "available_from")
    resolved = attach_available_ids(with_winner, lookup, "loser_name", "name", "id", "loser_id",
                                    "load_unit", "available_from")
    store.append(MATCHES, facts.new_matches(resolved, store.read(MATCHES), store.max_id(MATCHES)))
