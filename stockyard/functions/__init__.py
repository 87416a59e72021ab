"""Column expressions shared by the operators. All are built-in Spark expressions."""

from stockyard.functions.dates import is_leap_day, parse_quote_date
from stockyard.functions.numbers import nan_to_null, pct_change
from stockyard.functions.text import clean_name, missing_to_null, MISSING_LABELS

__all__ = [
    "MISSING_LABELS",
    "clean_name",
    "is_leap_day",
    "missing_to_null",
    "nan_to_null",
    "parse_quote_date",
    "pct_change",
]
