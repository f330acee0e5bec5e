"""Column expressions shared by the operators and plans."""

from baize.functions.dates import date_key, date_parts, parse_date_or_time, parse_time
from baize.functions.text import fold, null_safe_equal, values_differ

__all__ = [
    "date_key",
    "date_parts",
    "fold",
    "null_safe_equal",
    "parse_date_or_time",
    "parse_time",
    "values_differ",
]
