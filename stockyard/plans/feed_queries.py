"""Named queries over the quote feed read as a batch table."""

from pyspark.sql import DataFrame, SparkSession

from stockyard.operators import feed, feed_review
from stockyard.operators.reports import stock_report_for_curated
from stockyard.operators.validation import curate_quotes
from stockyard.sources.tables import read_listings, read_quote_feed, read_quotes


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return feed.accepted_messages(read_quote_feed(spark, folder), read_listings(spark, folder))


def merge_feed_into_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The curated history with the final feed version of each ticker and date upserted."""
    listings = read_listings(spark, folder)
    history = curate_quotes(read_quotes(spark, folder), listings)
    replaced = feed.feed_keys(read_quote_feed(spark, folder), listings)
    return feed.merge_into_history(history, feed.final_versions(_accepted(spark, folder)), replaced)


def stock_yearly_report_with_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The stock report over the history after the feed merge."""
    merged = merge_feed_into_quotes(spark, folder).drop("source")
    return stock_report_for_curated(merged, read_listings(spark, folder))


def feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-dates corrected in the feed, with first and final close."""
    return feed.corrections(_accepted(spark, folder))


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading date: valid messages, largest arrival lag, late messages."""
    return feed.arrival_lag(_accepted(spark, folder))


def feed_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What a merge of the feed would change: quotes missing on either side, and those that differ."""
    history = curate_quotes(read_quotes(spark, folder), read_listings(spark, folder))
    return feed_review.audit_history(history, _accepted(spark, folder))


def report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far late and corrected messages changed each stock's yearly figures."""
    history = curate_quotes(read_quotes(spark, folder), read_listings(spark, folder))
    return feed_review.restatements(history, _accepted(spark, folder))
