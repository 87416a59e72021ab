"""Named queries of the streaming feed jobs.

Each runs the feed's streaming queries over every message available now, in a
fresh state folder under the session's shared folder, then returns the stored
table read back.
"""

from pyspark.sql import DataFrame, SparkSession

from stockyard.session import fresh_dir
from stockyard.sources.tables import read_listings
from stockyard.streaming import feed_stream as fs


def _run(spark: SparkSession, folder: str, outputs, with_reports: bool) -> fs.FeedTables:
    tables = fs.FeedTables(fresh_dir(spark, "quote-feed"))
    fs.run_feed(
        spark,
        folder,
        read_listings(spark, folder),
        tables,
        outputs=outputs,
        pattern="quote_feed.parquet",
        with_reports=with_reports,
    )
    return tables


def quote_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages, one per msg_id at its earliest arrival; invalid ones quarantined."""
    tables = _run(spark, folder, ("quarantine", "messages"), with_reports=False)
    return fs.accepted_messages(spark, tables)


def quote_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed quote table, one row per ticker and date, corrections applied."""
    tables = _run(spark, folder, ("quotes",), with_reports=False)
    return fs.quote_table(spark, tables)


def streaming_stock_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stock report over the feed's final versions, kept current while streaming."""
    tables = _run(spark, folder, ("quotes",), with_reports=True)
    return fs.stock_report(spark, tables)


def streaming_industry_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The industry report over the feed's final versions, kept current while streaming."""
    tables = _run(spark, folder, ("quotes",), with_reports=True)
    return fs.industry_report(spark, tables)
