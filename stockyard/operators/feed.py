"""The quote feed as a batch table: redeliveries, final versions, merge into the history.

A message is valid when its ticker equals a listed ticker exactly and its date
text is a real Gregorian date. A redelivered message keeps its msg_id and
content, so it counts once, at its earliest arrival. The final version of a
(ticker, date) is its valid message with the highest msg_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockyard.functions import nan_to_null
from stockyard.operators.validation import (
    BROADCAST_MAX_ROWS,
    CURATED_COLUMNS,
    INVALID_DATE,
    UNKNOWN_TICKER,
    has_at_most,
    listed_tickers,
    quote_date,
)

CONTENT = ["ticker", "date", "open", "close", "adj_close", "low", "high", "volume"]
PRICES = ["open", "close", "low", "high", "volume"]


def tag_messages(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Messages with ``reason`` (unknown_ticker, then invalid_date; NULL when valid) and ``trade_date``.

    ``feed`` may be a stream. The listed tickers are broadcast when their count
    is proven small, and joined by shuffle otherwise.
    """
    listed = listed_tickers(listings).withColumn("_listed", F.lit(True))
    if has_at_most(listed, BROADCAST_MAX_ROWS):
        listed = F.broadcast(listed)
    trade_date = quote_date(F.col("date"))
    reason = F.when(F.col("_listed").isNull(), F.lit(UNKNOWN_TICKER)).when(trade_date.isNull(), F.lit(INVALID_DATE))
    return (
        feed.join(listed, "ticker", "left")
        .withColumn("trade_date", trade_date)
        .withColumn("reason", reason)
        .drop("_listed")
    )


def first_arrivals(messages: DataFrame) -> DataFrame:
    """One row per msg_id with the content of its earliest arrival and that arrival time."""
    earliest = F.min(F.struct("arrived_at", *CONTENT)).alias("_m")
    return messages.groupBy("msg_id").agg(earliest).select("msg_id", "_m.*")


def accepted_messages(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct valid messages: msg_id, ticker, parsed date, prices, earliest arrival.

    Redeliveries are folded per msg_id first, so tickers are checked once per message.
    """
    tagged = tag_messages(first_arrivals(feed), listings)
    return tagged.filter(F.col("reason").isNull()).select(
        "msg_id",
        "ticker",
        F.col("trade_date").alias("date"),
        "open",
        "close",
        "adj_close",
        "low",
        "high",
        "volume",
        "arrived_at",
    )


def final_versions(accepted: DataFrame) -> DataFrame:
    """Per (ticker, date): the highest msg_id's prices, its msg_id and arrival, and the version count."""
    last = F.max(F.struct("msg_id", *PRICES, "arrived_at")).alias("_last")
    return (
        accepted.groupBy("ticker", "date")
        .agg(last, F.count(F.lit(1)).alias("versions"))
        .select("ticker", "date", *[F.col(f"_last.{c}").alias(c) for c in PRICES], "_last.msg_id", "_last.arrived_at", "versions")
    )


def feed_keys(feed: DataFrame, listings: DataFrame) -> DataFrame:
    """(ticker, date) pairs having a valid message: the keys a merge replaces."""
    tagged = tag_messages(feed, listings)
    return tagged.filter(F.col("reason").isNull()).select("ticker", F.col("trade_date").alias("date")).distinct()


def feed_rows(finals: DataFrame, *more: str) -> DataFrame:
    """Final versions in the curated layout with ``source`` 'feed', and the columns ``more``."""
    return finals.select(
        "ticker",
        *[nan_to_null(F.col(c)).alias(c) for c in ("open", "close", "low", "high")],
        "volume",
        "date",
        F.year("date").alias("year"),
        F.lit("feed").alias("source"),
        *more,
    )


def merge_into_history(history: DataFrame, finals: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
    """History rows without a final feed version, plus one row per final version.

    ``replaced`` holds the (ticker, date) keys of the final versions; passing
    them (see ``feed_keys``) spares recomputing the versions for the anti-join.
    The anti-join is keyed on (ticker, date); a ticker with many quotes per day
    spreads over tasks by date, and the key side is broadcast when small.
    Merging the same feed twice gives the same table.
    """
    keys = finals.select("ticker", "date") if replaced is None else replaced
    kept = history.join(keys, ["ticker", "date"], "left_anti").select(
        *CURATED_COLUMNS, F.lit("history").alias("source")
    )
    return kept.unionByName(feed_rows(finals))


def corrections(accepted: DataFrame) -> DataFrame:
    """(ticker, date) pairs with two or more versions: their count, first and final close."""
    return (
        accepted.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min(F.struct("msg_id", "close")).alias("_first"),
            F.max(F.struct("msg_id", "close")).alias("_final"),
        )
        .filter(F.col("n_versions") >= 2)
        .select("ticker", "date", "n_versions", F.col("_first.close").alias("first_close"), F.col("_final.close").alias("final_close"))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def arrival_lag(accepted: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per trading date: messages, the largest lag in days, and messages later than ``late_after_days``."""
    lag = F.datediff(utc_date(F.col("arrived_at")), F.col("date"))
    return accepted.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > late_after_days).alias("late_messages"),
    )
