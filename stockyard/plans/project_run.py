"""From raw text files to both yearly reports, in recorded steps.

A run has a name and a folder ``<location>/runs/<name>``, where every step stores its
table as a version. A step whose version is recorded isn't done again, so a run
that stopped goes on where it was when it is started once more under its name. The
raw files are only read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import handoff, industry, reports
from stockyard.operators.listings import curate_listings, distinct_listings
from stockyard.operators.validation import CURATED_COLUMNS, INVALID_DATE, UNKNOWN_TICKER, is_listed, quote_date, ticker_lookup, to_curated
from stockyard.operators.yearly import SUMMARY_COLUMNS, yearly_summary
from stockyard.session import fresh_dir
from stockyard.sources import lines as L
from stockyard.sources import versions
from stockyard.sources.delimited_files import read_delimited, write_delimited, write_table
from stockyard.sources.tables import read_text_lines

WHERE = ["file", "line_no", "line"]


def check_prices(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Parsed price lines in the curated layout, with the ``reason`` why a line is refused, if it is.

    Malformed lines keep their reason; records are refused for an unknown ticker, then for an
    invalid date.
    """
    records = prices.select(*WHERE, F.col("reason").alias("fault"), "record.*")
    lookup, holds_listed = ticker_lookup(records, listings)
    checked = records.join(lookup, "ticker", "left").withColumn("_date", quote_date(F.col("date")))
    reason = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(~is_listed(holds_listed), F.lit(UNKNOWN_TICKER))
        .when(F.col("_date").isNull(), F.lit(INVALID_DATE))
    )
    row = F.struct(*WHERE, reason.alias("reason"))
    return to_curated(checked.withColumn("row", row), "_date", "row").select("row.*", *CURATED_COLUMNS)


def run_project(spark: SparkSession, prices: DataFrame, listings: DataFrame, location: str, run: str) -> None:
    """Curate parsed price and listing lines (see ``stockyard.sources.lines``) and replace both stored reports.

    The run stores ``listing_faults`` and ``checked_prices``, whose part ``outcome=refused`` is the
    quarantine of malformed lines and rejected records; ``listings``, ``prices`` and ``handoff``
    as ';'-separated text with a header; and the ``summary`` that both reports are made from.
    """
    location = location.rstrip("/")

    def step(name: str, make, write=write_table) -> str:
        """Path of the step's table, which is made unless it is recorded."""
        store = f"{location}/runs/{run}/{name}"
        return versions.latest(spark, store) or versions.publish(spark, store, lambda path: write(make(), path))

    step("listing_faults", lambda: listings.where("reason IS NOT NULL").select(*WHERE, "reason"))
    listed = listings.where("reason IS NULL").select("record.*")
    listed = read_delimited(spark, step("listings", lambda: curate_listings(listed), write_delimited), schemas.LISTINGS)
    checked = step(
        "checked_prices",
        lambda: check_prices(prices, listed).withColumn("outcome", F.when(F.col("reason").isNull(), "accepted").otherwise("refused")),
        lambda rows, path: write_table(rows, path, partition_by=["outcome"]),
    )
    accepted = spark.read.parquet(checked).where("outcome = 'accepted'").select(*CURATED_COLUMNS)
    curated = read_delimited(spark, step("prices", lambda: accepted, write_delimited), schemas.CURATED_QUOTES)
    summary = spark.read.parquet(step("summary", lambda: yearly_summary(curated).select(*SUMMARY_COLUMNS)))
    named = summary.join(distinct_listings(listed), "ticker")
    step("handoff", lambda: handoff.ticker_year_handoff(named), write_delimited)
    by_industry = industry.industry_metrics(industry.members(named)).select(*industry.REPORT_COLUMNS)
    for name, report in (("stock_report", reports.stock_report_from_summary(named)), ("industry_report", by_industry)):
        versions.publish(spark, f"{location}/{name}", lambda path, rows=report: write_table(rows, path))


def raw_files_to_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The industry report of a complete run over the raw text lines."""
    location, text = fresh_dir(spark, "project"), read_text_lines(spark, folder)
    run_project(spark, L.parse_layout(text, L.RAW_PRICES), L.parse_layout(text, L.RAW_LISTINGS), location, "all")
    return versions.read_latest(spark, f"{location}/industry_report", spark.read.schema(schemas.INDUSTRY_REPORT).parquet)
