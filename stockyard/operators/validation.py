"""Quote validation and curation.

A quote counts when its ticker equals a listed ticker exactly (case and spaces
count) and its date text is a real Gregorian date (see ``parse_quote_date``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import is_leap_day, nan_to_null, parse_quote_date
from stockyard.session import materialize

UNKNOWN_TICKER = "unknown_ticker"
INVALID_DATE = "invalid_date"

# Largest number of tickers sent to every task as a broadcast lookup.
BROADCAST_MAX_ROWS = 1_000_000

RAW_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]
CURATED_COLUMNS = ["ticker", "open", "close", "low", "high", "volume", "date", "year"]
PRICE_COLUMNS = ["open", "close", "low", "high"]


def listed_tickers(listings: DataFrame) -> DataFrame:
    """Distinct listed tickers (exact text)."""
    return listings.select("ticker").distinct()


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def ticker_lookup(rows: DataFrame, listings: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """A lookup that tells, per ticker of ``rows``, whether it is listed: ``(lookup, holds_listed)``.

    The lookup has columns ``ticker`` and ``_hit``. When the listed tickers are
    at most ``max_rows``, they are the lookup (``holds_listed`` is True) and are
    broadcast. Otherwise the lookup is the tickers of ``rows`` that are *not*
    listed, usually a handful: they are computed from the distinct tickers of
    ``rows``, written to the shared folder and broadcast when at most
    ``max_rows``. Beyond that the listed tickers are joined by shuffle, and
    adaptive execution splits hot tickers. Quote rows are never shuffled while
    one of the two lookups is small.
    """
    listed = listed_tickers(listings)
    if has_at_most(listed, max_rows):
        return F.broadcast(listed.withColumn("_hit", F.lit(True))), True
    unknown = rows.select("ticker").distinct().join(listed, "ticker", "left_anti").withColumn("_hit", F.lit(True))
    unknown = materialize(unknown, "unlisted-tickers")
    if has_at_most(unknown, max_rows):
        return F.broadcast(unknown), False
    return listed.withColumn("_hit", F.lit(True)), True


def is_listed(lookup_holds_listed: bool):
    """Condition on the joined ``_hit`` column meaning 'the ticker is listed'; a NULL ticker never is."""
    if lookup_holds_listed:
        return F.col("_hit").isNotNull()
    return F.col("_hit").isNull() & F.col("ticker").isNotNull()


def quote_date(date_text, reject_leap_day: bool = False):
    """Parsed quote date; with ``reject_leap_day`` every 29 February is refused too."""
    parsed = parse_quote_date(date_text)
    if reject_leap_day:
        parsed = F.when(~is_leap_day(parsed), parsed)
    return parsed


def validate_quotes(
    quotes: DataFrame, listings: DataFrame, reject_leap_day: bool = False, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Every quote row with ``valid`` and ``reason`` (``unknown_ticker``, then ``invalid_date``).

    One output row per input row; the eight quote columns are copied unchanged.
    The ticker check joins a broadcast lookup of bounded size (``ticker_lookup``).
    """
    lookup, holds_listed = ticker_lookup(quotes, listings, max_rows)
    parsed = quote_date(F.col("date"), reject_leap_day)
    reason = F.when(~is_listed(holds_listed), F.lit(UNKNOWN_TICKER)).when(parsed.isNull(), F.lit(INVALID_DATE))
    return (
        quotes.join(lookup, "ticker", "left")
        .withColumn("reason", reason)
        .select(*RAW_COLUMNS, F.col("reason").isNull().alias("valid"), "reason")
    )


def to_curated(rows: DataFrame, date_col: str = "_date", *more: str) -> DataFrame:
    """Curated layout from raw rows holding a parsed date column, and the columns ``more``: NaN prices become NULL."""
    return rows.select(
        "ticker",
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "volume",
        F.col(date_col).alias("date"),
        F.year(date_col).alias("year"),
        *more,
    )


def dated_quotes(quotes: DataFrame, reject_leap_day: bool = False) -> DataFrame:
    """Quotes with a valid date in the curated layout, tickers not yet checked.

    Reports aggregate these per ticker first and check tickers on the much
    smaller aggregate, so the quote table itself is never joined.
    """
    with_date = quotes.withColumn("_date", quote_date(F.col("date"), reject_leap_day))
    return to_curated(with_date.filter(F.col("_date").isNotNull()))


def keep_listed(rows: DataFrame, listings: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows whose ticker is listed, through a broadcast lookup of bounded size."""
    lookup, holds_listed = ticker_lookup(rows, listings, max_rows)
    if holds_listed:
        return rows.join(lookup.select("ticker"), "ticker", "left_semi")
    return rows.filter(F.col("ticker").isNotNull()).join(lookup.select("ticker"), "ticker", "left_anti")


def curate_quotes(quotes: DataFrame, listings: DataFrame, reject_leap_day: bool = False) -> DataFrame:
    """Counted quotes in the curated layout: ticker listed, date valid, no adj_close, date and year typed."""
    return keep_listed(dated_quotes(quotes, reject_leap_day), listings)
