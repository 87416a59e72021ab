"""Approximate aggregates with bounded error: mergeable sketches, partial per task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.validation import curate_quotes, dated_quotes, listed_tickers


def approx_distinct_tickers_per_year(quotes: DataFrame, listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct counted tickers per year (relative std. error ``rsd``)."""
    counted = curate_quotes(quotes, listings)
    return counted.groupBy("year").agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("n_tickers_est"))


def approx_median_close(quotes: DataFrame, listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median close per ticker and year; rank error at most n / ``accuracy``.

    The quantile sketch is aggregated per ticker-year first and tickers are
    checked on that aggregate.
    """
    per_year = (
        dated_quotes(quotes)
        .filter(F.col("close").isNotNull())
        .groupBy("ticker", "year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("close", 0.5, accuracy).alias("median_close"),
        )
    )
    return per_year.join(listed_tickers(listings), "ticker", "left_semi")
