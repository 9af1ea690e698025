"""Column expressions used by the loads: null tokens, strict integers, compact dates, name folding."""

from courtline.functions.casts import is_int_text, int_or_fail, int_or_null
from courtline.functions.dates import coerce_date, parse_compact_date
from courtline.functions.names import fold_name
from courtline.functions.tokens import normalize_nulls, normalize_columns

__all__ = [
    "coerce_date",
    "fold_name",
    "int_or_fail",
    "int_or_null",
    "is_int_text",
    "normalize_columns",
    "normalize_nulls",
    "parse_compact_date",
]
