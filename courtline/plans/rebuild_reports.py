"""Reports to read before a store is rebuilt from scratch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.names import fold_name
from courtline.operators.changes import table_changes
from courtline.operators.dedup import first_per_key
from courtline.plans import loads
from courtline.plans.jobs import FRESH_PLAYER_TABLE_SQL, FRESH_TOURNAMENT_TABLE_SQL, empty_store, fresh_player_table, raw_rows
from courtline.schemas import PLAYERS, TOURNAMENTS
from courtline.session import default_partitions, staged
from courtline.sources.tables import read_table

PLAYER_VALUES = ("hand", "ht")
TOURNAMENT_VALUES = ("tourney_name", "surface", "draw_size", "tourney_level", "tourney_date", "tourney_start_date")


def store_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Everything that a from-scratch build would add to, remove from or change in the stored players and tournaments.

    Rows are matched by name and country, or by tourney_id; ids are not compared.  Stored rows with a
    null there are left out, and of several with one key the first stored counts.
    """
    store = empty_store(spark, "rebuild")
    loads.load_dimensions(store, raw_rows(spark, tables))

    def changes(name: str, spec, key: list[str], columns: tuple[str, ...]) -> DataFrame:
        old = read_table(spark, tables, name).select("id", *key, *columns).dropna(subset=key)
        return table_changes(first_per_key(old, key, "id"), store.read(spec), key, columns)

    players = changes("player_store", PLAYERS, ["name", "ioc"], PLAYER_VALUES).withColumns({"table_name": F.lit("players"), "key_value": F.col("name")})
    tournaments = changes("tournament_store", TOURNAMENTS, ["tourney_id"], TOURNAMENT_VALUES).withColumns(
        {"table_name": F.lit("tournaments"), "key_value": F.col("tourney_id"), "ioc": F.lit(None).cast("string")})
    columns = ("table_name", "key_value", "ioc", "column_name", "change", "old_value", "new_value")
    return players.select(*columns).union(tournaments.select(*columns))


def _changes_sql(table: str, old: str, new: str, key: tuple[str, ...], ioc: str, columns: tuple[str, ...]) -> str:
    same = " AND ".join(f"o.{k} = n.{k}" for k in key)
    present = " AND ".join(f"{k} IS NOT NULL" for k in key)
    one = f"(SELECT * FROM {old} WHERE {present} QUALIFY row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY id) = 1)"
    return " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, coalesce(o.{key[0]}, n.{key[0]}) AS key_value, {ioc} AS ioc, '{c}' AS column_name,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CAST(o.{c} AS VARCHAR) AS old_value, CAST(n.{c} AS VARCHAR) AS new_value
FROM {one} o FULL JOIN ({new}) n ON {same} WHERE o.id IS NULL OR n.id IS NULL OR o.{c} IS DISTINCT FROM n.{c}""" for c in columns)


STORE_CHANGES_SQL = (
    _changes_sql("players", "player_store", FRESH_PLAYER_TABLE_SQL, ("name", "ioc"), "coalesce(o.ioc, n.ioc)", PLAYER_VALUES) + " UNION ALL "
    + _changes_sql("tournaments", "tournament_store", FRESH_TOURNAMENT_TABLE_SQL, ("tourney_id",), "CAST(NULL AS VARCHAR)", TOURNAMENT_VALUES))


# --- misspelled names ----------------------------------------------------------

def _one_letter_less(name: Column) -> Column:
    cut = lambda i: F.concat(F.substring(name, F.lit(1), i), F.substring(name, i + 2, F.length(name)))
    return F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(0), F.length(name) - 1), cut)).otherwise(F.array().cast("array<string>"))


def similar_names(players: DataFrame) -> DataFrame:
    """Pairs of different folded names in one country that one or two edits turn into each other.

    Two such names become equal when up to two letters are left out of each.  So every name is
    indexed under all its forms with up to two letters left out, and only names that share a form are compared.
    The index has about a hundred rows for each name, most of which no other name shares: these go before
    anything is written or joined.  Players without a name or a country are left out.
    """
    named = players.where("name IS NOT NULL AND ioc IS NOT NULL").select("ioc", fold_name("name").alias("name"))
    # A few tasks would do for the names, but not for all their forms.
    named = named.repartition(default_partitions(players.sparkSession), "ioc", "name").distinct()
    less = named.withColumn("less", _one_letter_less(F.col("name")))
    forms = F.array_distinct(F.concat(F.array("name"), "less", F.flatten(F.transform("less", _one_letter_less))))
    index = less.select("ioc", "name", F.explode(F.transform(forms, lambda f: F.xxhash64("ioc", f))).alias("form"))
    shared = index.withColumn("names", F.count("*").over(Window.partitionBy("form"))).where("names > 1").drop("names")
    index = staged(shared, "name-forms")
    a, b = index.alias("a"), index.alias("b")
    met = a.join(b, (F.col("a.ioc") == F.col("b.ioc")) & (F.col("a.form") == F.col("b.form")) & (F.col("a.name") < F.col("b.name")))
    pairs = met.select("a.ioc", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b")).distinct()
    return pairs.withColumn("distance", F.levenshtein("name_a", "name_b")).where("distance <= 2")


def similar_player_names(spark: SparkSession, tables: str) -> DataFrame:
    """Likely misspellings among the players of a from-scratch build, which it stores as separate players."""
    return similar_names(fresh_player_table(spark, tables))
