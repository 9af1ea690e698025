"""Strict text-to-integer conversion for heights and draw sizes.

A value is an integer when, after trimming white space, it is an optional sign
followed by ASCII digits and fits in 32 bits.  ``"183.0"``, ``"1,83"`` and
``"6ft"`` are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_int_text(c: Column | str) -> Column:
    """True for integer text, false for other text, null for null."""
    col = _col(c)
    return F.when(col.isNotNull(), col.rlike(_INT_PATTERN) & F.trim(col).try_cast("int").isNotNull())


def int_or_null(c: Column | str) -> Column:
    """The integer value, or null when the text is null or not an integer."""
    col = _col(c)
    return F.when(is_int_text(col), F.trim(col).try_cast("int"))


def int_or_fail(c: Column | str, what: str) -> Column:
    """The integer value; null stays null; any other text fails the query with a clear error."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit(None).cast("int"))
        .when(is_int_text(col), F.trim(col).try_cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not an integer: '"), col, F.lit("'"))))
        .cast("int")
    )
