"""Streaming ingestion of the quote feed and reports kept current from it.

One source, three streaming queries, each with its own checkpoint:

``quarantine``  invalid messages (unknown ticker, then invalid date), appended
                to a Parquet file sink with their reason; exactly once.
``messages``    accepted messages, one row per msg_id at its earliest arrival:
                a stateful aggregation keyed by msg_id (update mode) whose
                changes are appended to a changelog table.
``quotes``      the keyed quote table, one row per (ticker, date): a stateful
                aggregation keeping the highest msg_id's prices, its earliest
                arrival and the set of msg_ids seen. Each micro-batch also
                refreshes the stock and industry reports for the ticker-years
                and industries it touched, reading only those keys back.

Messages may arrive in any order and be redelivered at any time; the state
store keeps every key, so late corrections take effect and a restart resumes
from the checkpoints without losing or repeating messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from stockyard import schemas
from stockyard.operators import industry
from stockyard.operators.feed import CONTENT, tag_messages
from stockyard.operators.listings import classified_listings
from stockyard.operators.reports import stock_report_for_curated
from stockyard.operators.validation import to_curated
from stockyard.operators.yearly import yearly_summary
from stockyard.streaming import changelog

MESSAGE_SCHEMA = schemas.FEED_MESSAGES
KEYED_SCHEMA = schemas.FEED_QUOTES
# The keyed changelog is partitioned by year inside each batch folder.
KEYED_LOG_SCHEMA = StructType(KEYED_SCHEMA.fields + [StructField("year", IntegerType(), True)])
KEYS = ["ticker", "date"]


@dataclass(frozen=True)
class FeedTables:
    """Locations of the stored outputs and checkpoints under one folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def messages(self) -> str:
        return self.path("messages")

    @property
    def quotes(self) -> str:
        return self.path("quotes")

    @property
    def stock_report(self) -> str:
        return self.path("stock_report")

    @property
    def industry_report(self) -> str:
        return self.path("industry_report")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = "quote_feed*.parquet", max_files: int | None = None) -> DataFrame:
    """The feed as a stream, oldest files first.

    ``pattern`` names the feed in ``folder``: single Parquet files, or tables that are
    folders of part files. It is an error when nothing matches.
    """
    reader = spark.readStream.schema(schemas.QUOTE_FEED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = f"{folder.rstrip('/')}/{pattern}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(hadoop_path)
    if not found:
        raise FileNotFoundError(f"no feed at {path}")
    if any(status.isDirectory() for status in found):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_quarantine(tagged: DataFrame, tables: FeedTables, available_now=True, interval="1 minute"):
    """Invalid messages appended with their reason to a Parquet file sink."""
    rejected = tagged.filter(F.col("reason").isNotNull()).drop("trade_date")
    writer = (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("path", tables.quarantine)
        .option("checkpointLocation", tables.checkpoint("quarantine"))
    )
    return _trigger(writer, available_now, interval).start()


def _with_trade_time(tagged: DataFrame) -> DataFrame:
    """Valid messages with ``trade_ts``, the trading date as a timestamp."""
    return tagged.filter(F.col("reason").isNull()).withColumn("trade_ts", F.to_timestamp("trade_date"))


def start_messages(tagged: DataFrame, tables: FeedTables, available_now=True, interval="1 minute"):
    """Accepted messages, one row per msg_id at its earliest arrival."""
    earliest = F.min(F.struct("arrived_at", *[c if c != "date" else "trade_date" for c in CONTENT])).alias("_m")
    accepted = (
        _with_trade_time(tagged)
        .groupBy("msg_id", "trade_ts")
        .agg(earliest)
        .select(
            "msg_id",
            "_m.ticker",
            F.col("_m.trade_date").alias("date"),
            *[f"_m.{c}" for c in ("open", "close", "adj_close", "low", "high", "volume", "arrived_at")],
        )
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, tables.messages, batch_id)

    writer = (
        accepted.writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", tables.checkpoint("messages"))
    )
    return _trigger(writer, available_now, interval).start()


def keyed_quotes(tagged: DataFrame) -> DataFrame:
    """Per (ticker, date): the highest msg_id's prices, its earliest arrival, the distinct msg_ids."""
    # The highest msg_id wins; among its copies the earliest arrival, hence the negated time.
    last = F.max(
        F.struct(
            "msg_id",
            (-F.unix_micros("arrived_at")).alias("neg_arrival"),
            "open",
            "close",
            "low",
            "high",
            "volume",
            "arrived_at",
        )
    ).alias("_last")
    return (
        _with_trade_time(tagged)
        .groupBy("ticker", "trade_ts")
        .agg(last, F.collect_set("msg_id").alias("_ids"))
        .select(
            "ticker",
            F.to_date("trade_ts").alias("date"),
            *[f"_last.{c}" for c in ("open", "close", "low", "high", "volume", "msg_id", "arrived_at")],
            F.size("_ids").cast("long").alias("versions"),
        )
    )


def _latest_quotes(log: DataFrame) -> DataFrame:
    """Curated rows of the latest version of every (ticker, date) in a slice of the keyed log."""
    folded = changelog.fold(log, KEYS, [f.name for f in KEYED_SCHEMA.fields])
    return to_curated(folded.withColumnRenamed("date", "_date"))


def refresh_reports(spark: SparkSession, tables: FeedTables, listings: DataFrame, batch_id: int) -> None:
    """Recompute the report rows of the ticker-years and industries touched by one batch.

    Only the touched years' folders of the keyed log are read, and only the
    touched tickers (or the members of touched industries) are folded.
    """
    changed = changelog.read_batch(spark, tables.quotes, batch_id, KEYED_LOG_SCHEMA)
    touched = changed.select("ticker", "year").distinct()
    log = changelog.read_log(spark, tables.quotes, KEYED_LOG_SCHEMA)

    stock_rows = _latest_quotes(log.join(touched, ["ticker", "year"], "left_semi"))
    changelog.write_batch(stock_report_for_curated(stock_rows, listings), tables.stock_report, batch_id)

    members = classified_listings(listings).select("ticker", "industry", "sector")
    groups = touched.join(members, "ticker").select("industry", "sector", "year").distinct()
    group_tickers = members.join(groups, ["industry", "sector"], "left_semi").select("ticker", "industry", "sector")
    group_log = log.join(group_tickers.select("ticker"), "ticker", "left_semi").join(
        groups.select("year").distinct(), "year", "left_semi"
    )
    summary = yearly_summary(_latest_quotes(group_log)).join(group_tickers, "ticker")
    report = industry.industry_metrics(industry.members(summary)).join(groups, industry.ISY, "left_semi")
    changelog.write_batch(report.select(*industry.REPORT_COLUMNS), tables.industry_report, batch_id)


def start_quotes(
    tagged: DataFrame,
    tables: FeedTables,
    listings: DataFrame,
    with_reports: bool = True,
    available_now=True,
    interval="1 minute",
):
    """The keyed quote table, and optionally the reports, kept current batch by batch."""

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("year", F.year("date"))
        changelog.write_batch(rows, tables.quotes, batch_id, partition_by=["year"])
        if with_reports:
            refresh_reports(batch.sparkSession, tables, listings, batch_id)

    writer = (
        keyed_quotes(tagged)
        .writeStream.outputMode("update")
        .foreachBatch(store)
        .option("checkpointLocation", tables.checkpoint("quotes"))
    )
    return _trigger(writer, available_now, interval).start()


def run_feed(
    spark: SparkSession,
    feed_folder: str,
    listings: DataFrame,
    tables: FeedTables,
    outputs=("quarantine", "messages", "quotes"),
    pattern: str = "quote_feed*.parquet",
    max_files: int | None = None,
    with_reports: bool = True,
    available_now: bool = True,
    interval: str = "1 minute",
):
    """Start the feed's streaming queries; rerunning resumes from the checkpoints.

    With ``available_now`` (the default) every file present is processed and the
    call returns when all queries have stopped. Otherwise the queries run every
    ``interval`` and are returned for the caller to await or stop.
    """
    tagged = tag_messages(read_feed_stream(spark, feed_folder, pattern, max_files), listings)
    options = {"available_now": available_now, "interval": interval}
    started = []
    if "quarantine" in outputs:
        started.append(start_quarantine(tagged, tables, **options))
    if "messages" in outputs:
        started.append(start_messages(tagged, tables, **options))
    if "quotes" in outputs:
        started.append(start_quotes(tagged, tables, listings, with_reports, **options))
    if available_now:
        for query in started:
            query.awaitTermination()
    return started


def accepted_messages(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The accepted messages table: one row per msg_id."""
    return changelog.current(spark, tables.messages, ["msg_id"], MESSAGE_SCHEMA)


def quote_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The keyed quote table: the final version of every (ticker, date)."""
    log = changelog.read_log(spark, tables.quotes, KEYED_LOG_SCHEMA)
    if log is None:
        return spark.createDataFrame([], KEYED_SCHEMA)
    return changelog.fold(log, KEYS, [f.name for f in KEYED_SCHEMA.fields])


def stock_report(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The stock report kept from the feed."""
    return changelog.current(spark, tables.stock_report, ["ticker", "year"], schemas.STOCK_REPORT)


def industry_report(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The industry report kept from the feed."""
    return changelog.current(spark, tables.industry_report, ["industry", "sector", "year"], schemas.INDUSTRY_REPORT)
