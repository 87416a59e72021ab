"""Named queries over a folder of stored tables.

Every function takes ``(spark, folder)``, reads the tables it needs from the
folder (``quotes``, ``listings``, ``text_lines``, ``quote_feed`` as Parquet) and
returns a lazy DataFrame. Jobs that store their result live in
``stockyard.plans.jobs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.operators import approx, calendar, classify, industry, listings as lst, quality, reports, risk, trends, validation, yearly
from stockyard.sources.tables import read_listings, read_quotes


def _inputs(spark: SparkSession, folder: str):
    return read_quotes(spark, folder), read_listings(spark, folder)


# Validation and curation -------------------------------------------------------------


def validate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw quote with ``valid`` and ``reason`` (unknown_ticker, invalid_date)."""
    return validation.validate_quotes(*_inputs(spark, folder))


def validate_quotes_leap_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Validation that also rejects every 29 February."""
    return validation.validate_quotes(*_inputs(spark, folder), reject_leap_day=True)


def curate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Counted quotes in the curated layout."""
    return validation.curate_quotes(*_inputs(spark, folder))


def curate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with cleaned names and missing classifications as NULL."""
    return lst.curate_listings(read_listings(spark, folder))


def distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned listing per ticker."""
    return lst.distinct_listings(read_listings(spark, folder))


def classified_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One listing per ticker with both sector and industry."""
    return lst.classified_listings(read_listings(spark, folder))


def industry_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks per industry and sector."""
    return lst.industry_membership(read_listings(spark, folder))


def listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers listed more than once."""
    return lst.listing_conflicts(read_listings(spark, folder))


def enriched_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Counted quotes with name, sector and industry of their listing."""
    quotes, listings = _inputs(spark, folder)
    curated = validation.dated_quotes(quotes)
    attrs = lst.distinct_listings(listings).select("ticker", "name", "sector", "industry")
    if validation.has_at_most(attrs, validation.BROADCAST_MAX_ROWS):
        attrs = F.broadcast(attrs)
    return curated.join(attrs, "ticker", "inner").select(
        "ticker", "date", "year", "open", "close", "low", "high", "volume", "name", "sector", "industry"
    )


# Ticker-year summary and its projections ----------------------------------------------


def _counted_summary(spark: SparkSession, folder: str) -> DataFrame:
    quotes, listings = _inputs(spark, folder)
    summary = yearly.yearly_summary(validation.dated_quotes(quotes))
    return summary.join(validation.listed_tickers(listings), "ticker", "left_semi")


def yearly_ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Date span, boundary closes, price range and volume per listed ticker and year."""
    return _counted_summary(spark, folder).select(*yearly.SUMMARY_COLUMNS)


def yearly_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest low and highest high per listed ticker and year."""
    return _counted_summary(spark, folder).select("ticker", "year", "min_price", "max_price")


def yearly_avg_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Mean volume per quote row per listed ticker and year."""
    return _counted_summary(spark, folder).select("ticker", "year", "avg_volume")


def yearly_total_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Exact total volume per listed ticker and year."""
    return _counted_summary(spark, folder).select("ticker", "year", "total_volume")


def yearly_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last quoted date per listed ticker and year."""
    return _counted_summary(spark, folder).select("ticker", "year", "first_date", "last_date")


def yearly_first_last_close(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest close on the first and on the last date having a close, per ticker and year."""
    return _counted_summary(spark, folder).select("ticker", "year", "first_close", "last_close")


def yearly_pct_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage change from the year's first to its last close."""
    return yearly.with_pct_change(_counted_summary(spark, folder)).select("ticker", "year", "perc_dif")


# Stock report --------------------------------------------------------------------------


def stock_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed stock and year: name, percentage change, price range, mean volume."""
    return reports.stock_yearly_report(*_inputs(spark, folder))


def stock_yearly_report_leap_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The stock report after dropping every 29 February."""
    return reports.stock_yearly_report(*_inputs(spark, folder), reject_leap_day=True)


def stock_yearly_report_left(spark: SparkSession, folder: str) -> DataFrame:
    """The stock report keeping unlisted tickers with a NULL name."""
    return reports.stock_yearly_report_left(*_inputs(spark, folder))


def stock_report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 rows of the stock report by ticker and year."""
    return reports.preview(stock_yearly_report(spark, folder), reports.STOCK_REPORT_KEYS)


def stock_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock: the change since its first quoted year, and its best and worst year."""
    return reports.stock_history_report(yearly.listed_summary(*_inputs(spark, folder)))


def yearly_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per stock and year: how much its close varied from day to day, and its deepest fall."""
    return risk.yearly_risk(*_inputs(spark, folder))


def yearly_top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten listed stocks with the highest percentage change per year."""
    return reports.yearly_top_gainers(*_inputs(spark, folder))


def growth_momentum_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether last year's winners keep winning: ten groups of stocks by last year's change."""
    return trends.growth_momentum(yearly_pct_change(spark, folder))


def shared_trend_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks that moved alike, in whole percent, for three years in a row."""
    return trends.shared_trends(stock_yearly_report(spark, folder))


# Industry report ------------------------------------------------------------------------


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return industry.members(yearly.listed_summary(*_inputs(spark, folder)))


def industry_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per industry, sector and year: weighted growth, top gainer, top volume stock."""
    return industry.industry_metrics(_members(spark, folder)).select(*industry.REPORT_COLUMNS)


def industry_tied_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock that leads its industry in a year by growth or by volume, one row per stock and measure."""
    return industry.tied_leaders(_members(spark, folder))


def industry_yearly_report_ties(spark: SparkSession, folder: str) -> DataFrame:
    """The industry report with every tied leader."""
    return industry.industry_report_ties(_members(spark, folder))


def industry_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Price-weighted growth per industry, sector and year."""
    return industry.industry_metrics(_members(spark, folder)).select(*industry.ISY, "industry_growth")


def industry_top_gainer(spark: SparkSession, folder: str) -> DataFrame:
    """The member with the highest growth per group, ties to the lowest ticker."""
    return industry.industry_metrics(_members(spark, folder)).select(
        *industry.ISY, "best_grown_stock", "stock_growth"
    )


def industry_top_gainer_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Every member tying at the highest growth of its group."""
    return industry.all_top_gainers(_members(spark, folder))


def industry_top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The member with the largest volume total per group, and that total."""
    return industry.industry_metrics(_members(spark, folder)).select(*industry.ISY, "best_volume_stock", "volume")


def industry_report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 rows of the industry report by industry, sector and year."""
    return reports.preview(industry_yearly_report(spark, folder), reports.INDUSTRY_REPORT_KEYS)


def industry_daily_index(spark: SparkSession, folder: str) -> DataFrame:
    """A daily price index of every industry, starting at 100."""
    quotes, listings = _inputs(spark, folder)
    return calendar.industry_index(validation.dated_quotes(quotes), lst.classified_listings(listings))


# Data quality -----------------------------------------------------------------------------


def unknown_ticker_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted tickers that match no listing, with their row counts."""
    return quality.unknown_ticker_quotes(*_inputs(spark, folder))


def rejected_quote_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected quote rows and tickers per reason."""
    return quality.rejected_quote_summary(*_inputs(spark, folder))


def listings_without_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tickers without any quote carrying a valid date."""
    return quality.listings_without_quotes(*_inputs(spark, folder))


def duplicate_quote_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-dates quoted more than once, with the spread of their closes."""
    return quality.duplicate_quote_dates(*_inputs(spark, folder))


def missing_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in a stock's quotes: trading days without one although it was quoted before and after."""
    return calendar.missing_trading_days(curate_quotes(spark, folder))


def approx_distinct_tickers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct quoted tickers per year."""
    return approx.approx_distinct_tickers_per_year(*_inputs(spark, folder))


def approx_median_close(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median close per ticker and year."""
    return approx.approx_median_close(*_inputs(spark, folder))


# Missing classifications --------------------------------------------------------------


def missing_classification_model(spark: SparkSession, folder: str) -> DataFrame:
    """Sector and industry predicted from the name for every listed ticker lacking one."""
    return classify.classify_missing(read_listings(spark, folder))


def classification_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the name classifier, against the majority pair."""
    return classify.cross_validated_accuracy(read_listings(spark, folder))
