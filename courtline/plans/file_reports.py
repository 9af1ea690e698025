"""Reports on delivered result files, read from the ``csv_files`` table (path, landed_at, body).

They answer what a scan of the tour folders will read and how each file's
header differs from the raw layout, before any file is loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.schemas import DEFAULT_TOURS, RAW_COLUMNS
from courtline.sources.tables import read_table


#: The first line of a body that isn't empty, found without splitting the rest.
FIRST_LINE = r"^(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"


def split_lines(body: Column) -> Column:
    """Non-empty lines of a file body held in a table row; lines end in ``\\n`` or ``\\r\\n``."""
    return F.filter(F.split(body, r"\r?\n", -1), lambda x: x != F.lit(""))


def selected(path: Column, tours: Sequence[str]) -> Column:
    """True when a tour scan reads the file: directly in a chosen tour folder, name ending in ``.csv``."""
    parts = F.split(path, "/", -1)
    return (F.element_at(parts, 1).isin(*tours) & (F.size(parts) == 2)
            & F.element_at(parts, -1).endswith(".csv"))


def csv_file_selection(spark: SparkSession, tables: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Every delivered file with its tour, whether a scan selects it and its non-empty data lines."""
    files = read_table(spark, tables, "csv_files")
    return files.select(
        "path",
        F.element_at(F.split("path", "/", -1), 1).alias("tour"),
        selected(F.col("path"), tours).alias("selected"),
        F.greatest(F.size(split_lines(F.col("body"))) - 1, F.lit(0)).cast("long").alias("data_lines"))


CSV_FILE_SELECTION_SQL = """
SELECT path, split_part(path, '/', 1) AS tour,
       (split_part(path, '/', 1) IN ('wta', 'atp') AND len(string_split(path, '/')) = 2
        AND ends_with(path, '.csv')) AS selected,
       CAST(greatest(len(list_filter(regexp_split_to_array(body, '\\r?\\n'), lambda x: x <> '')) - 1, 0) AS BIGINT)
         AS data_lines
FROM csv_files"""


def csv_header_check(spark: SparkSession, tables: str, tours: Sequence[str] = DEFAULT_TOURS) -> DataFrame:
    """Per selected file: layout columns missing from its header, extra names, or a different order."""
    files = read_table(spark, tables, "csv_files").where(selected(F.col("path"), tours))
    layout = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    first_line = F.regexp_extract("body", FIRST_LINE, 1)
    h = files.select("path", F.split(F.when(first_line != "", first_line), ",", -1).alias("_h"))
    missing, extra = F.array_except(layout, F.col("_h")), F.array_except(F.col("_h"), layout)
    reordered = (F.size(missing) == 0) & (F.filter("_h", lambda x: F.array_contains(layout, x)) != layout)

    def problem(name: str, columns: Column) -> Column:
        return F.transform(columns, lambda c: F.struct(F.lit(name).alias("problem"), c.alias("column_name")))

    no_column = F.array(F.lit(None).cast("string"))
    problems = F.concat(problem("missing", missing), problem("extra", extra),
                        problem("order", F.filter(no_column, lambda _: reordered)))
    return h.select("path", F.inline(problems)).distinct()


_LAYOUT_LIST = "[" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + "]"
CSV_HEADER_CHECK_SQL = f"""
WITH f AS (
  SELECT path, string_split(list_filter(regexp_split_to_array(body, '\\r?\\n'), lambda x: x <> '')[1], ',') AS h,
         {_LAYOUT_LIST} AS l
  FROM csv_files
  WHERE split_part(path, '/', 1) IN ('wta', 'atp') AND len(string_split(path, '/')) = 2
    AND ends_with(path, '.csv'))
SELECT DISTINCT * FROM (
  SELECT path, 'missing' AS problem, unnest(list_filter(l, lambda x: NOT list_contains(h, x))) AS column_name FROM f
  UNION ALL
  SELECT path, 'extra', unnest(list_filter(h, lambda x: NOT list_contains(l, x))) FROM f
  UNION ALL
  SELECT path, 'order', CAST(NULL AS VARCHAR) FROM f
  WHERE len(list_filter(l, lambda x: NOT list_contains(h, x))) = 0 AND list_filter(h, lambda x: list_contains(l, x)) <> l)"""
