"""Named views of the inputs and intermediates, for teams that query with Spark SQL."""

from pyspark.sql import SparkSession

from stockyard.operators import industry, listings as lst, reports, validation, yearly
from stockyard.sources.tables import read_listings, read_quote_feed, read_quotes, read_text_lines


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register session views over the tables in ``folder`` and return their names.

    quotes, listings, text_lines, quote_feed    the stored tables as they are
    curated_quotes                              counted quotes in the curated layout
    listing_picks                               one cleaned listing per ticker
    ticker_year_summary                         the per ticker and year summary of counted quotes
    stock_report, industry_report               the two yearly reports

    The views are lazy plans; querying one runs only the work it needs.
    """
    quotes, listings = read_quotes(spark, folder), read_listings(spark, folder)
    summary = yearly.listed_summary(quotes, listings)
    views = {
        "quotes": quotes,
        "listings": listings,
        "text_lines": read_text_lines(spark, folder),
        "quote_feed": read_quote_feed(spark, folder),
        "curated_quotes": validation.curate_quotes(quotes, listings),
        "listing_picks": lst.distinct_listings(listings),
        "ticker_year_summary": summary.select(*yearly.SUMMARY_COLUMNS),
        "stock_report": reports.stock_report_from_summary(summary),
        "industry_report": industry.industry_metrics(industry.members(summary)).select(*industry.REPORT_COLUMNS),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
