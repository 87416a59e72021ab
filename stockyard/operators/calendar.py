"""Day by day: trading days that a stock missed, and a price index of each industry.

Quotes are first folded to one row per ticker and date. A window over dates then holds a
calendar's days at most, however many quotes there are.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trading_calendar(days: DataFrame) -> DataFrame:
    """Every date of ``days`` (distinct ticker, date) with whether it is a ``trading`` day.

    A ticker is active from its first to its last date. On a trading day at least half of
    the active tickers have a quote. ``number`` counts the trading days up to the date;
    ``previous`` and ``next`` are the nearest ones before and after it.
    """
    spans = days.groupBy("ticker").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    begin = F.struct(F.col("first").alias("date"), F.lit(1).alias("change"))
    end = F.struct(F.date_add("last", 1).alias("date"), F.lit(-1).alias("change"))
    changes = spans.select(F.inline(F.array(begin, end))).select("date", F.lit(0).alias("quoted"), "change")
    dates = days.select("date", F.lit(1).alias("quoted"), F.lit(0).alias("change")).union(changes)
    dates = dates.groupBy("date").agg(F.sum("quoted").alias("quoted"), F.sum("change").alias("change"))
    # One row a date from here on.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    dates = dates.withColumn("trading", 2 * F.col("quoted") >= F.sum("change").over(so_far)).where("quoted > 0")
    day = F.when(F.col("trading"), F.col("date"))
    return dates.select(
        "date",
        "trading",
        F.count(day).over(so_far).alias("number"),
        F.last(day, ignorenulls=True).over(earlier).alias("previous"),
        F.first(day, ignorenulls=True).over(later).alias("next"),
    )


def missing_trading_days(curated: DataFrame) -> DataFrame:
    """Trading days on which a ticker has no quote although it was quoted before and after, as unbroken gaps."""
    days = curated.select("ticker", "date").distinct()
    # There are 3.7 million dates with a four-digit year, so the calendar fits into every task.
    known = days.join(F.broadcast(trading_calendar(days)), "date")
    in_order = Window.partitionBy("ticker").orderBy("date")
    ends = F.lag("date").over(in_order).isNull() | F.lead("date").over(in_order).isNull()
    known = known.withColumn("end", ends).where("trading OR end")
    gaps = known.select(
        "ticker",
        F.lag("next").over(in_order).alias("first_missing"),
        F.col("previous").alias("last_missing"),
        (F.col("number") - F.col("trading").cast("long") - F.lag("number").over(in_order)).alias("n_days"),
    )
    return gaps.where("n_days > 0")


def industry_index(curated: DataFrame, classified: DataFrame) -> DataFrame:
    """A price index per industry and date that starts at 100 and that stocks coming or going don't move.

    From one date to the next the index moves as the closes of the stocks that had one
    before do, taken together. A stock's close on a date is the lowest positive, finite one.
    """
    group = ["industry", "sector"]
    usable = curated.where((F.col("close") > 0) & (F.col("close") < math.inf))
    closes = usable.groupBy("ticker", "date").agg(F.min("close").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    moves = closes.select("*", before.alias("before")).join(classified.select("ticker", *group), "ticker")

    def total(value: str) -> Column:
        return F.sum(F.when(F.col("before").isNotNull(), F.col(value)))

    dates = moves.groupBy(*group, "date").agg(F.count("*").alias("n_stocks"), F.ln(total("close") / total("before")).alias("move"))
    so_far = Window.partitionBy(*group).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    level = 100 * F.exp(F.coalesce(F.sum("move").over(so_far), F.lit(0.0)))
    return dates.select(*group, "date", "n_stocks", level.alias("index_level"))
