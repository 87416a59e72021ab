"""Readers of the stored tables, always with their declared schema."""

from pyspark.sql import DataFrame, SparkSession

from stockyard import schemas


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The raw daily quotes: ticker, open, close, adj_close, low, high, volume, date (text)."""
    return read_table(spark, folder, "quotes", schemas.RAW_QUOTES)


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw company listings: ticker, exchange, name, sector, industry."""
    return read_table(spark, folder, "listings", schemas.LISTINGS)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The delimited text files, one row per line: line_id, file, line_no, line."""
    return read_table(spark, folder, "text_lines", schemas.TEXT_LINES)


def read_quote_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The quote messages of the feed as a batch table."""
    return read_table(spark, folder, "quote_feed", schemas.QUOTE_FEED)
