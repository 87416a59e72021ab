"""The per ticker and year summary shared by both reports, and its projections.

The summary is one aggregation over the quotes: the earliest and latest date,
the boundary closes, the price range and the volume. Its partial phase runs
before the shuffle, so a ticker holding a large share of all quotes still sends
only one row per task and year. Reports join listings to this summary, never to
the quotes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import pct_change
from stockyard.operators.listings import distinct_listings
from stockyard.operators.validation import dated_quotes

TY = ["ticker", "year"]

SUMMARY_COLUMNS = [
    "ticker",
    "year",
    "first_date",
    "last_date",
    "first_close",
    "last_close",
    "min_price",
    "max_price",
    "total_volume",
    "quote_count",
    "avg_volume",
]


def yearly_summary(curated: DataFrame) -> DataFrame:
    """Per (ticker, year) of curated quotes.

    first_close is the lowest close on the earliest date having a non-null
    close, last_close the lowest close on the latest such date; ordering a
    (date, close) pair decides both ends in one pass, whatever the row order.
    """
    close = F.col("close")
    has_close = close.isNotNull()
    first = F.min(F.when(has_close, F.struct(F.col("date").alias("d"), close.alias("c"))))
    # The latest date with the lowest close is the maximum of (date, -close).
    last = F.max(F.when(has_close, F.struct(F.col("date").alias("d"), (-close).alias("c"))))
    return (
        curated.groupBy(*TY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            first.alias("_first"),
            last.alias("_last"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            F.sum("volume").alias("total_volume"),
            F.count(F.lit(1)).alias("quote_count"),
            F.count("volume").alias("_volume_count"),
        )
        .select(
            *TY,
            "first_date",
            "last_date",
            F.col("_first.c").alias("first_close"),
            (-F.col("_last.c")).alias("last_close"),
            "min_price",
            "max_price",
            "total_volume",
            "quote_count",
            F.try_divide(F.col("total_volume").cast("double"), F.col("_volume_count")).alias("avg_volume"),
        )
    )


def listed_summary(quotes: DataFrame, listings: DataFrame, reject_leap_day: bool = False) -> DataFrame:
    """Summary of counted quotes with the listing's name, sector and industry attached.

    Aggregating before the join makes the ticker check cost one summary row per
    ticker and year instead of one row per quote.
    """
    summary = yearly_summary(dated_quotes(quotes, reject_leap_day))
    return summary.join(distinct_listings(listings), "ticker", "inner")


def with_pct_change(summary: DataFrame) -> DataFrame:
    """The summary with ``perc_dif``, the change from the first to the last close."""
    return summary.withColumn("perc_dif", pct_change(F.col("first_close"), F.col("last_close")))

