"""Column layouts, missing-value tokens and the stored table specifications.

Raw results arrive as text: every field of a result line is a string, and the
loader decides what is missing, what is a number and what is a date.  The
stored tables have fixed schemas; each is described by a :class:`TableSpec`
holding its schema, its unique key and the columns a row must carry to be
stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 49 fields of a result line, in the usual file layout.
RAW_COLUMNS: tuple[str, ...] = (
    "tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date",
    "match_num",
    "winner_id", "winner_seed", "winner_entry", "winner_name", "winner_hand", "winner_ht",
    "winner_ioc", "winner_age",
    "loser_id", "loser_seed", "loser_entry", "loser_name", "loser_hand", "loser_ht",
    "loser_ioc", "loser_age",
    "score", "best_of", "round", "minutes",
    "w_ace", "w_df", "w_svpt", "w_1stIn", "w_1stWon", "w_2ndWon", "w_SvGms", "w_bpSaved",
    "w_bpFaced",
    "l_ace", "l_df", "l_svpt", "l_1stIn", "l_1stWon", "l_2ndWon", "l_SvGms", "l_bpSaved",
    "l_bpFaced",
    "winner_rank", "winner_rank_points", "loser_rank", "loser_rank_points",
)

# Columns some result files add after the raw layout; a file scan always has them.
OPTIONAL_FILE_COLUMNS: tuple[str, ...] = ("notes",)

# The eight fields that identify a match row before player lookup.
MATCH_FIELDS: tuple[str, ...] = (
    "tourney_id", "winner_seed", "winner_entry", "winner_name",
    "loser_seed", "loser_entry", "loser_name", "score",
)

# The six fields that describe a tournament.
TOURNAMENT_FIELDS: tuple[str, ...] = (
    "tourney_id", "tourney_name", "surface", "draw_size", "tourney_level", "tourney_date",
)

# The player attributes taken from each role (age is read but never stored).
PLAYER_FIELDS: tuple[str, ...] = ("name", "hand", "ht", "ioc")
ROLES: tuple[str, ...] = ("winner", "loser")

# Text values that mean "missing" in a results file: the default missing-value
# markers of common CSV readers.  Matching is exact (no trimming, case counts).
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Tours loaded when the caller names none, in load order.
DEFAULT_TOURS: tuple[str, ...] = ("wta", "atp")

# Columns that every raw-row DataFrame handed to the loads carries besides the
# raw fields: the tour folder, the file and the 1-based data line in that file.
LINE_KEY: tuple[str, ...] = ("source_file", "line_no")


@dataclass(frozen=True)
class TableSpec:
    """A stored table: schema, unique key and the columns a row needs to be stored."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def not_null(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]


PLAYERS = TableSpec(
    name="players",
    schema=T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("hand", T.StringType(), True),
        T.StructField("ht", T.IntegerType(), True),
        T.StructField("ioc", T.StringType(), True),
    ]),
    key=("name", "ioc"),
    required=("name", "ioc"),
)

TOURNAMENTS = TableSpec(
    name="tournaments",
    schema=T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("tourney_id", T.StringType(), True),
        T.StructField("tourney_name", T.StringType(), False),
        T.StructField("surface", T.StringType(), True),
        T.StructField("draw_size", T.IntegerType(), True),
        T.StructField("tourney_level", T.StringType(), True),
        T.StructField("tourney_date", T.DateType(), True),
        T.StructField("tourney_start_date", T.DateType(), True),
    ]),
    key=("tourney_id",),
    required=("tourney_id", "tourney_name"),
)

MATCHES = TableSpec(
    name="matches",
    schema=T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("tourney_id", T.StringType(), False),
        T.StructField("winner_id", T.LongType(), False),
        T.StructField("loser_id", T.LongType(), False),
        T.StructField("winner_entry", T.StringType(), True),
        T.StructField("loser_entry", T.StringType(), True),
        T.StructField("winner_name", T.StringType(), True),
        T.StructField("loser_name", T.StringType(), True),
        T.StructField("score", T.StringType(), True),
    ]),
    key=("tourney_id", "winner_id", "loser_id"),
    required=("tourney_id", "winner_id", "loser_id"),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (PLAYERS, TOURNAMENTS, MATCHES)}

# Report of one load: rows handed to a writer, rows it appended, rows it skipped.
LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("writer_input", T.LongType(), False),
    T.StructField("inserted", T.LongType(), False),
    T.StructField("skipped", T.LongType(), False),
])


def raw_schema(extra: tuple[str, ...] = ()) -> T.StructType:
    """All-string schema of the raw fields plus any extra names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in (*RAW_COLUMNS, *extra)])
