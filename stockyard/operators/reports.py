"""The per stock and year report, its variants and the ordered previews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import pct_change
from stockyard.operators.listings import distinct_listings
from stockyard.operators.validation import dated_quotes
from stockyard.operators.yearly import listed_summary, with_pct_change, yearly_summary

STOCK_REPORT_COLUMNS = ["ticker", "name", "year", "perc_dif", "min_price", "max_price", "avg_volume"]
STOCK_REPORT_KEYS = ["ticker", "year"]
INDUSTRY_REPORT_KEYS = ["industry", "sector", "year"]
PREVIEW_ROWS = 20


def stock_report_from_summary(summary_with_names: DataFrame) -> DataFrame:
    """Report columns from a ticker-year summary carrying a ``name`` column."""
    return with_pct_change(summary_with_names).select(*STOCK_REPORT_COLUMNS)


def stock_yearly_report(quotes: DataFrame, listings: DataFrame, reject_leap_day: bool = False) -> DataFrame:
    """Per listed stock and year: name, percentage change, lowest and highest price, mean volume."""
    return stock_report_from_summary(listed_summary(quotes, listings, reject_leap_day))


def stock_yearly_report_left(quotes: DataFrame, listings: DataFrame) -> DataFrame:
    """As the stock report, but unlisted tickers stay, with a NULL name."""
    summary = yearly_summary(dated_quotes(quotes))
    names = distinct_listings(listings).select("ticker", "name")
    return stock_report_from_summary(summary.join(names, "ticker", "left"))


def stock_report_for_curated(curated: DataFrame, listings: DataFrame) -> DataFrame:
    """The stock report over rows already in the curated layout (for example after a feed merge)."""
    summary = yearly_summary(curated)
    return stock_report_from_summary(summary.join(distinct_listings(listings), "ticker", "inner"))


def stock_history_report(summary_with_names: DataFrame) -> DataFrame:
    """Per stock: its quoted years, the change over all of them, and its best and worst year.

    ``summary_with_names`` has a row per ticker and year. Of equally good years the
    earliest counts.
    """
    first = F.min(F.when(F.col("first_close").isNotNull(), F.struct("year", F.col("first_close").alias("close"))))
    last = F.max(F.when(F.col("last_close").isNotNull(), F.struct("year", F.col("last_close").alias("close"))))
    change = F.col("perc_dif")
    best = F.min(F.when(change.isNotNull(), F.struct((-change).alias("order"), "year", change.alias("change"))))
    worst = F.min(F.when(change.isNotNull(), F.struct(change.alias("change"), "year")))
    stocks = with_pct_change(summary_with_names).groupBy("ticker", "name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("n_years"),
        first.alias("first"),
        last.alias("last"),
        best.alias("best"),
        worst.alias("worst"),
    )
    return stocks.select(
        "ticker",
        "name",
        "first_year",
        "last_year",
        "n_years",
        pct_change(F.col("first.close"), F.col("last.close")).alias("perc_dif"),
        F.col("best.year").alias("best_year"),
        F.col("best.change").alias("best_perc_dif"),
        F.col("worst.year").alias("worst_year"),
        F.col("worst.change").alias("worst_perc_dif"),
    )


def sorted_report(report: DataFrame, keys) -> DataFrame:
    """The report in ascending key order (a range-partitioned sort, no single-task step)."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(report: DataFrame, keys, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in key order; planned as a per-task top-n before one small merge."""
    return report.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def yearly_top_gainers(quotes: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stocks with the highest percentage change per year, ties to the lowest ticker.

    The rank filter lets the planner keep only the top ``k`` per year in every
    task before the shuffle, so a year's window never holds all of its stocks.
    """
    report = stock_yearly_report(quotes, listings).filter(F.col("perc_dif").isNotNull())
    order = Window.partitionBy("year").orderBy(F.col("perc_dif").desc(), F.col("ticker").asc())
    return (
        report.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("year", "rank", "ticker", "name", "perc_dif")
    )
