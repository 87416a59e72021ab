"""How yearly changes carry on: winners that keep winning, and stocks that moved alike for years."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.operators.ranking import places

#: Years in a row that stocks must have moved alike.
SHARED_YEARS = 3


def _finite(value: Column) -> Column:
    return F.abs(value) < math.inf


def growth_momentum(changes: DataFrame) -> DataFrame:
    """Stocks in ten equal groups by the change of the year before, with the mean change of each group in both years.

    ``changes`` has a row per ticker and year with ``perc_dif``. A stock takes part in a year
    if it has a finite change in that year and the one before; of equal changes the lower
    ticker comes first. Group 10 holds the strongest of the year before.
    """
    in_order = Window.partitionBy("ticker").orderBy("year")
    before = F.when(F.lag("year").over(in_order) == F.col("year") - 1, F.lag("perc_dif").over(in_order))
    pairs = changes.where(_finite(F.col("perc_dif"))).select("ticker", "year", "perc_dif", before.alias("before"))
    # A ticker occurs once a year, so the change after it decides no place.
    standing = F.when(F.col("before").isNotNull(), F.struct("before", "ticker", F.col("perc_dif").alias("after")))
    placed = places(pairs.select("year", standing.alias("standing")), ["year"], "standing")
    taking_part = placed.groupBy("year").agg(F.count("*").alias("n"))
    tenth = 1 + F.floor(10 * (F.col("n") - F.col("place")) / F.col("n"))
    return (
        placed.join(taking_part, "year")
        .groupBy("year", tenth.cast("int").alias("tenth"))
        .agg(F.count("*").alias("n_stocks"), F.avg("standing.before").alias("mean_before"), F.avg("standing.after").alias("mean_after"))
    )


def shared_trends(changes: DataFrame) -> DataFrame:
    """Stocks whose changes, in whole percent, equalled those of another stock for three years in a row.

    ``changes`` has a row per ticker and year with ``name`` and ``perc_dif``. There is a row per
    stock and first year; a longer shared stretch gives a row for each three years of it.
    """
    trends = changes.where(_finite(F.col("perc_dif"))).select("ticker", "name", "year", F.round("perc_dif").alias("change"))
    in_order = Window.partitionBy("ticker").orderBy("year")
    later = range(1, SHARED_YEARS)
    following = trends.select(
        "ticker",
        "name",
        F.col("year").alias("first_year"),
        F.lead("year", SHARED_YEARS - 1).over(in_order).alias("last_year"),
        F.col("change").alias("change_1"),
        *[F.lead("change", i).over(in_order).alias(f"change_{i + 1}") for i in later],
    ).where(F.col("last_year") == F.col("first_year") + SHARED_YEARS - 1)
    key = ["first_year", "change_1", *[f"change_{i + 1}" for i in later]]
    shared = following.groupBy(*key).agg(F.count("*").alias("n_stocks")).where("n_stocks > 1")
    return following.join(shared, key).select(*key, "ticker", "name", "n_stocks")
