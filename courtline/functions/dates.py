"""Compact ``yyyymmdd`` dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_compact_date(c: Column | str) -> Column:
    """The date written as exactly eight ASCII digits ``yyyymmdd``, else null.

    The calendar is checked strictly: ``20190230`` is null, leap days are kept.
    Seven-digit, ``dd/mm/yyyy`` and ``yyyy-mm-dd`` texts are null.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def coerce_date(c: Column | str) -> Column:
    """A date from a date, a timestamp or date text (compact ``yyyymmdd`` or ISO); bad text is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(parse_compact_date(col), col.cast("string").try_cast("date"))
