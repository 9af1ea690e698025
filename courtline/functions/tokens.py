"""Missing-value tokens to real nulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.schemas import NULL_TOKENS

_TOKEN_LIST = ", ".join("'" + t.replace("\\", "\\\\").replace("'", "\\'") + "'" for t in NULL_TOKENS)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalize_nulls(c: Column | str) -> Column:
    """Null when the text exactly equals a missing-value token, else the text unchanged.

    No trimming and no case folding: ``" NA"`` and ``"na"`` are kept.
    """
    if isinstance(c, str):
        # One SQL expression per column keeps plan building cheap for wide frames.
        q = _quoted(c)
        return F.expr(f"CASE WHEN {q} IN ({_TOKEN_LIST}) THEN NULL ELSE {q} END")
    return F.when(~c.isin(*NULL_TOKENS), c)


def normalize_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`normalize_nulls` to each named column that the frame has."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalize_nulls(c) for c in present})
