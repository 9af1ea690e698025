"""Each player's record and latest results, kept up to date while result files arrive.

The stream remembers every match in Spark's state store and hands on only matches that it
hasn't seen before.  Each micro-batch adds what its new matches change to a small log:
matches won and lost per player, and the latest results that can still count.  A reader adds
the log up; every :data:`FOLD_EVERY` batches a batch writes the sum instead, from which readers
then start.  A batch becomes visible with one file named after its number, so a batch that is
run again after a stop is neither counted twice nor left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline.functions.dates import parse_compact_date
from courtline.plans.sqltext import chosen_rows_cte, compact_date
from courtline.schemas import DEFAULT_TOURS
from courtline.session import new_work_dir
from courtline.sources.raw import chosen_tours, with_fields
from courtline.sources.store import file_system, list_names
from courtline.sources.tables import table_path

#: Results that a player's form shows.
FORM_LENGTH = 10
#: Batches after which the log starts from a new sum.
FOLD_EVERY = 50

_FIELDS = ("tourney_id", "tourney_date", "winner_name", "winner_ioc", "loser_name", "loser_ioc")
PLAYER = ("name", "ioc")
#: Order of a player's results: day of the tournament, arrival, file, line, and the winner's side first.
RESULT_ORDER = ("played_on", "landed_at", "source_file", "line_no", "lost")
TALLIES = "name string, ioc string, won bigint, lost bigint"
RESULTS = "name string, ioc string, played_on date, landed_at timestamp, source_file string, line_no bigint, lost int"


def first_results(rows: DataFrame, now: str = "now") -> DataFrame:
    """The first row of every tournament, winner and loser, with the first and last time that one was seen.

    Rows without one of the three, or without a readable date, do not count.
    """
    dated = with_fields(rows, _FIELDS).withColumn("played_on", parse_compact_date("tourney_date"))
    known = dated.dropna(subset=["tourney_id", "winner_name", "loser_name", "played_on"])
    row = F.struct("landed_at", "source_file", "line_no", "played_on", "winner_ioc", "loser_ioc")
    return known.groupBy("tourney_id", "winner_name", "loser_name").agg(
        F.min(row).alias("first"), F.min(now).alias("first_seen"), F.max(now).alias("last_seen"))


def player_results(matches: DataFrame) -> DataFrame:
    """One row per player and match; a side without a country is left out."""
    side = lambda role, lost: F.struct(F.col(f"{role}_name").alias("name"), F.col(f"first.{role}_ioc").alias("ioc"), F.lit(lost).alias("lost"))
    sides = matches.select("first.*", F.inline(F.array(side("winner", 0), side("loser", 1))))
    return sides.where("ioc IS NOT NULL").select(*PLAYER, *RESULT_ORDER)


def tallied(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*PLAYER).agg(F.sum("won").alias("won"), F.sum("lost").alias("lost"))


def latest_results(results: DataFrame) -> DataFrame:
    """Each player's latest results.  Spark applies the limit before the shuffle too, so a hot player's rows stay few."""
    newest = Window.partitionBy(*PLAYER).orderBy(*map(F.desc, RESULT_ORDER))
    return results.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= FORM_LENGTH).drop("_n")


class FormLog:
    """The log of a form stream in folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _pieces(self) -> list[str]:
        """Names of the completed batches that count, from the newest sum on."""
        done = sorted(list_names(self.spark, f"{self.root}/_commits"))
        sums = [k for k, name in enumerate(done) if "-sum-" in name]
        return done[sums[-1]:] if sums else done

    def _read(self, kind: str, schema: str) -> DataFrame:
        paths = [f"{self.root}/{name}/{kind}" for name in self._pieces()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, matches: DataFrame, batch_id: int) -> None:
        """Add the new matches of a batch; a batch that is complete already is left as it is."""
        number = f"{batch_id:012d}"
        if any(name.startswith(number) for name in list_names(self.spark, f"{self.root}/_commits")):
            return
        results = player_results(matches).persist()
        try:
            tallies = results.select(*PLAYER, (1 - F.col("lost")).cast("bigint").alias("won"), F.col("lost").cast("bigint").alias("lost"))
            latest, fold = results, batch_id % FOLD_EVERY == FOLD_EVERY - 1
            if fold:
                tallies, latest = tallies.unionByName(self._read("tallies", TALLIES)), latest.unionByName(self._read("results", RESULTS))
            name = f"{number}-{'sum' if fold else 'part'}-{uuid.uuid4().hex}"
            tallied(tallies).write.parquet(f"{self.root}/{name}/tallies")
            latest_results(latest).write.parquet(f"{self.root}/{name}/results")
        finally:
            results.unpersist()
        fs, commit = file_system(self.spark, f"{self.root}/_commits/{name}")
        fs.create(commit, False).close()

    def form(self) -> DataFrame:
        """Per player the matches won and lost, the letters of the latest results, oldest first, and the last day."""
        latest = latest_results(self._read("results", RESULTS)).groupBy(*PLAYER).agg(
            F.array_sort(F.collect_list(F.struct(*RESULT_ORDER))).alias("r"), F.max("played_on").alias("last_date"))
        letters = F.array_join(F.transform("r", lambda r: F.when(r["lost"] == 1, "L").otherwise("W")), "")
        return tallied(self._read("tallies", TALLIES)).join(latest, list(PLAYER)).select(*PLAYER, "won", "lost", letters.alias("form"), "last_date")


def stream_player_form(spark: SparkSession, folder: str, log: FormLog, checkpoint: str, tours: Sequence[str] = DEFAULT_TOURS,
                       glob: str | None = None, files_at_once: int | None = None) -> StreamingQuery:
    """Bring ``log`` up to date with the raw-row Parquet files in ``folder``, then stop.

    Files must land in the order of their rows' ``landed_at``: of a match that comes
    again, the row of the earlier batch stays.  All rows of a batch share the time that Spark
    records for it, also when it is run again.  So a match is new if no row of it has another time.
    """
    options = {"pathGlobFilter": glob, "maxFilesPerTrigger": files_at_once}
    options = {k: v for k, v in options.items() if v is not None}
    schema = spark.read.options(**{k: v for k, v in options.items() if k == "pathGlobFilter"}).parquet(folder).schema
    rows = spark.readStream.schema(schema).options(**options).parquet(folder)
    seen = first_results(chosen_tours(rows, tours).withColumn("now", F.current_timestamp()))

    def each(batch: DataFrame, batch_id: int) -> None:
        log.add(batch.where("first_seen = last_seen"), batch_id)

    writer = seen.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def live_player_form(spark: SparkSession, tables: str) -> DataFrame:
    """Record and form of every player once all result files of ``match_rows`` have been streamed."""
    work, rows = new_work_dir(spark, "player-form"), table_path(tables, "match_rows")
    fs, path = file_system(spark, rows)
    # A stream watches folders; a table kept as one file is picked out of the folder of tables.
    landing, glob = (rows, None) if fs.getFileStatus(path).isDirectory() else (tables, path.getName())
    log = FormLog(spark, f"{work}/log")
    stream_player_form(spark, landing, log, f"{work}/_checkpoint", glob=glob).awaitTermination()
    return log.form()


LIVE_PLAYER_FORM_SQL = f"""WITH {chosen_rows_cte(_FIELDS)},
d AS (SELECT *, {compact_date('tourney_date')} AS d FROM r),
m AS (SELECT * FROM d WHERE tourney_id IS NOT NULL AND winner_name IS NOT NULL AND loser_name IS NOT NULL AND d IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tourney_id, winner_name, loser_name ORDER BY landed_at, source_file, line_no) = 1),
s AS (SELECT winner_name AS name, winner_ioc AS ioc, 0 AS lost, d, landed_at, source_file, line_no FROM m
      UNION ALL SELECT loser_name, loser_ioc, 1, d, landed_at, source_file, line_no FROM m),
n AS (SELECT *, row_number() OVER (PARTITION BY name, ioc ORDER BY d DESC, landed_at DESC, source_file DESC, line_no DESC, lost DESC) AS n
      FROM s WHERE ioc IS NOT NULL)
SELECT name, ioc, count(*) FILTER (lost = 0) AS won, count(*) FILTER (lost = 1) AS lost,
       string_agg(CASE lost WHEN 0 THEN 'W' ELSE 'L' END, '' ORDER BY n DESC) FILTER (n <= {FORM_LENGTH}) AS form, max(d) AS last_date
FROM n GROUP BY name, ioc"""
