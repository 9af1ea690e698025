"""Folded player names for spotting spelling variants."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    composed = unicodedata.normalize("NFC", text)
    return " ".join(composed.split()).lower()


@F.pandas_udf(T.StringType())
def _fold_batch(names: pd.Series) -> pd.Series:
    return names.map(_fold, na_action="ignore")


def fold_name(c: Column | str) -> Column:
    """NFC form, outer white space removed, inner runs made one space, full Unicode lower case.

    Spark has no Unicode normalization function, so this runs as an
    Arrow-batched pandas UDF; call it on distinct names, not on every row.
    """
    return _fold_batch(F.col(c) if isinstance(c, str) else c)
