"""Data quality reports over the raw quotes and listings.

Each report aggregates the quotes per ticker (or ticker and date) first and
checks tickers on that aggregate, so no report joins the quote rows themselves.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.validation import INVALID_DATE, UNKNOWN_TICKER, dated_quotes, listed_tickers, quote_date


def unknown_ticker_quotes(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Quoted tickers equal to no listed ticker, with their number of quote rows."""
    per_ticker = quotes.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_ticker.join(listed_tickers(listings), "ticker", "left_anti")


def rejected_quote_summary(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Rejected quotes per reason: rows and distinct tickers.

    One aggregate per ticker over the quotes, then one reason per ticker: all
    its rows when it is unlisted, else its rows with an invalid date. A single
    branch, so the quotes are scanned once.
    """
    per_ticker = quotes.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(quote_date(F.col("date")).isNull()).alias("_bad_dates"),
    )
    listed = listed_tickers(listings).withColumn("_listed", F.lit(True))
    unlisted = F.col("_listed").isNull()
    reason = F.when(unlisted, F.lit(UNKNOWN_TICKER)).when(F.col("_bad_dates") > 0, F.lit(INVALID_DATE))
    rows = F.when(unlisted, F.col("_rows")).otherwise(F.col("_bad_dates"))
    return (
        per_ticker.join(listed, "ticker", "left")
        .select(reason.alias("reason"), rows.alias("_n"))
        .filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_tickers"))
    )


def listings_without_quotes(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """Listed tickers with no quote carrying a valid date."""
    quoted = dated_quotes(quotes).select("ticker").distinct()
    return listed_tickers(listings).join(quoted, "ticker", "left_anti")


def duplicate_quote_dates(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """(ticker, date) pairs with two or more counted rows and the spread of their closes."""
    per_day = (
        dated_quotes(quotes)
        .groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("close").alias("n_closes"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .filter(F.col("n_rows") >= 2)
    )
    return per_day.join(listed_tickers(listings), "ticker", "left_semi")
