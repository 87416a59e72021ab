"""Company listing cleaning, de-duplication and classification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.functions import clean_name, missing_to_null
from stockyard.functions.text import NO_INDUSTRY_LABEL, NO_SECTOR_LABEL

LISTING_COLUMNS = ["ticker", "exchange", "name", "sector", "industry"]


def curate_listings(listings: DataFrame) -> DataFrame:
    """Names with ``&#39;`` as an apostrophe; NULL, empty and ``N/A`` classifications as NULL."""
    return listings.select(
        "ticker",
        "exchange",
        clean_name(F.col("name")).alias("name"),
        missing_to_null(F.col("sector")).alias("sector"),
        missing_to_null(F.col("industry")).alias("industry"),
    )


def distinct_listings(listings: DataFrame) -> DataFrame:
    """One cleaned listing per ticker: the smallest (name, sector, industry, exchange), NULLs first.

    Strings compare by code point. Partial aggregation keeps a ticker with many
    repeated rows from landing whole in one task.
    """
    pick = F.min(F.struct("name", "sector", "industry", "exchange")).alias("_pick")
    return (
        curate_listings(listings)
        .groupBy("ticker")
        .agg(pick)
        .select("ticker", "_pick.exchange", "_pick.name", "_pick.sector", "_pick.industry")
    )


def classified_listings(listings: DataFrame) -> DataFrame:
    """Distinct listings whose sector and industry are both present."""
    return distinct_listings(listings).filter(F.col("sector").isNotNull() & F.col("industry").isNotNull())


def label_unclassified(listings: DataFrame) -> DataFrame:
    """Missing sector and industry written as ``Sector:None`` and ``Industry:None``."""
    return listings.fillna({"industry": NO_INDUSTRY_LABEL, "sector": NO_SECTOR_LABEL})


def industry_membership(listings: DataFrame) -> DataFrame:
    """Listed stocks per (industry, sector) and the number of sectors sharing the industry text."""
    per_pair = classified_listings(listings).groupBy("industry", "sector").agg(F.count(F.lit(1)).alias("n_stocks"))
    # One row per (industry, sector) remains, so this window holds one industry's sectors only.
    n_sectors = F.count(F.lit(1)).over(Window.partitionBy("industry"))
    return per_pair.select("industry", "sector", "n_stocks", n_sectors.alias("n_sectors"))


def listing_conflicts(listings: DataFrame) -> DataFrame:
    """Tickers listed more than once: row count and number of distinct rows (NULLs equal)."""
    versions = listings.groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("ticker")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )
