"""Strict parsing of the quote date text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, a one- or two-digit month and day, joined by '-', nothing around.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_quote_date(text: Column) -> Column:
    """The calendar date written in ``text``, or NULL when it is not a real Gregorian date.

    ``2016-1-5`` and ``2000-02-29`` parse; ``2016-02-30``, ``1900-02-29``,
    ``2016/03/04``, ``20160304``, year ``0000`` and text with surrounding spaces
    give NULL. The pattern check comes first because the cast alone also
    accepts a bare year or a trailing time; behind it the cast only has to
    check the day of the month, which it does without a formatter.
    """
    shaped = text.rlike(DATE_TEXT_PATTERN) & ~text.startswith("0000-")
    return F.when(shaped, text.try_cast("date"))


def is_leap_day(date: Column) -> Column:
    """True for 29 February of any year."""
    return (F.month(date) == 2) & (F.dayofmonth(date) == 29)
