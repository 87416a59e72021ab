"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL so that it never wins a minimum or maximum."""
    return F.nanvl(value, F.lit(None).cast("double"))


def pct_change(first: Column, last: Column) -> Column:
    """100 * (last - first) / first; NULL when first is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * (last - first), first)
