"""The stored quote history, kept up to date from the feed, and both reports made from it.

Under one location lie four tables:

    history          all counted quotes by year; a quote from the feed has the id of its message
    summary          one row per ticker and year, by year
    stock_report     the per stock and year report
    industry_report  the industry report

``refresh`` brings them up to date step by step. Every step publishes its table at once
and looks at what is stored to see what is left to do, so a run that stops is finished by
the next one, and a run without news leaves history and summary as they are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import feed, industry, reports
from stockyard.operators.listings import distinct_listings
from stockyard.operators.validation import BROADCAST_MAX_ROWS, CURATED_COLUMNS, curate_quotes, has_at_most
from stockyard.operators.yearly import SUMMARY_COLUMNS, TY, yearly_summary
from stockyard.plans.jobs import guard
from stockyard.session import fresh_dir, materialize
from stockyard.sources import versions
from stockyard.sources.delimited_files import write_table
from stockyard.sources.tables import read_listings, read_quote_feed, read_quotes
from stockyard.sources.year_store import read_changes, read_years, replace_years, stored_years

KEY = ["ticker", "date"]


def _bounded(keys: DataFrame) -> DataFrame:
    """``keys`` sent to every task if they are few, so that the history they meet isn't shuffled."""
    return F.broadcast(keys) if has_at_most(keys, BROADCAST_MAX_ROWS) else keys


def start_history(spark: SparkSession, location: str, quotes: DataFrame, listings: DataFrame) -> None:
    """Store the curated ``quotes`` as the history, unless there is one."""
    if versions.latest(spark, f"{location}/history") is None:
        rows = curate_quotes(quotes, listings).select(
            *CURATED_COLUMNS, F.lit("history").alias("source"), F.lit(None).cast("long").alias("msg_id")
        )
        replace_years(spark, f"{location}/history", rows)


def merge_feed(spark: SparkSession, location: str, messages: DataFrame, listings: DataFrame) -> None:
    """Merge the feed's final quote of every ticker and date into the stored history.

    It replaces all stored quotes of that ticker and date, unless they come from the same
    or a later message. Only years with news are read and written.
    """
    store = f"{location}/history"
    finals = feed.final_versions(feed.accepted_messages(messages, listings))
    finals = materialize(finals.withColumn("year", F.year("date")), "final-quotes")
    years = [row[0] for row in finals.select("year").distinct().collect()]
    history = read_years(spark, store, schemas.QUOTE_HISTORY, years)
    known = history.where("source = 'feed'").select(*KEY, F.col("msg_id").alias("known"))
    news = finals.join(known, KEY, "left").where("known IS NULL OR msg_id > known").drop("known")
    news = materialize(news, "new-quotes")
    years = [row[0] for row in news.select("year").distinct().collect()]
    if not years:
        return
    kept = read_years(spark, store, schemas.QUOTE_HISTORY, years).join(_bounded(news.select(*KEY)), KEY, "left_anti")
    replace_years(spark, store, kept.unionByName(feed.feed_rows(news, "msg_id")), changes=news.select(*TY).distinct())


def update_summary(spark: SparkSession, location: str) -> None:
    """Bring the stored summary up to date with the history.

    The summary notes from which folder of the history each of its years was made. If that
    is the one just before the current, only the ticker-years that changed since are
    computed again; else the whole year.
    """
    history, summary = stored_years(spark, f"{location}/history"), stored_years(spark, f"{location}/summary")
    stale = {y: year for y, year in history.items() if y not in summary or summary[y].basis != year.folder}
    if not stale:
        return
    one_behind = [y for y, year in stale.items() if y in summary and summary[y].basis == year.before]
    parts = []
    whole = sorted(stale.keys() - set(one_behind))
    if whole:
        parts.append(yearly_summary(read_years(spark, f"{location}/history", schemas.QUOTE_HISTORY, whole)))
    by_version = {}
    for y in one_behind:
        by_version.setdefault(stale[y].folder.split("/")[0], []).append(y)
    for years in by_version.values():
        changed = read_changes(spark, f"{location}/history", stale[years[0]]).where(F.col("year").isin(years))
        changed = _bounded(changed)
        quotes = read_years(spark, f"{location}/history", schemas.QUOTE_HISTORY, years)
        parts.append(yearly_summary(quotes.join(changed, TY, "left_semi")))
        parts.append(read_years(spark, f"{location}/summary", schemas.TICKER_YEAR_SUMMARY, years).join(changed, TY, "left_anti"))
    rows = parts[0].select(*SUMMARY_COLUMNS)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*SUMMARY_COLUMNS))
    replace_years(spark, f"{location}/summary", rows, bases={y: year.folder for y, year in stale.items()})


def publish_reports(spark: SparkSession, location: str, listings: DataFrame) -> None:
    """Replace both stored reports by those of the stored summary."""
    summary = read_years(spark, f"{location}/summary", schemas.TICKER_YEAR_SUMMARY)
    named = summary.join(distinct_listings(listings), "ticker")
    by_industry = industry.industry_metrics(industry.members(named)).select(*industry.REPORT_COLUMNS)
    for name, report in (("stock_report", reports.stock_report_from_summary(named)), ("industry_report", by_industry)):
        versions.publish(spark, f"{location}/{name}", lambda path, rows=report: write_table(rows, path))


def refresh(spark: SparkSession, folder: str, location: str) -> None:
    """Bring history, summary and both reports under ``location`` up to date with the tables in ``folder``.

    The quotes of ``folder`` start the history and aren't read again; its feed is merged every time.
    """
    guard([location], [folder])
    location = location.rstrip("/")
    listings = read_listings(spark, folder)
    start_history(spark, location, read_quotes(spark, folder), listings)
    merge_feed(spark, location, read_quote_feed(spark, folder), listings)
    update_summary(spark, location)
    publish_reports(spark, location, listings)


def read_history(spark: SparkSession, location: str, years=None) -> DataFrame:
    """The stored quotes, each with its ``source``: history or feed."""
    return read_years(spark, f"{location}/history", schemas.QUOTE_HISTORY, years).select(*CURATED_COLUMNS, "source")


def merge_feed_into_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The curated quotes stored as a history, with the final feed version of each ticker and date merged in."""
    location, listings = fresh_dir(spark, "quote-history"), read_listings(spark, folder)
    start_history(spark, location, read_quotes(spark, folder), listings)
    merge_feed(spark, location, read_quote_feed(spark, folder), listings)
    return read_history(spark, location)


def refresh_reports_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The industry report after a refresh that starts from the stored quotes."""
    location = fresh_dir(spark, "quote-history")
    refresh(spark, folder, location)
    return versions.read_latest(spark, f"{location}/industry_report", spark.read.schema(schemas.INDUSTRY_REPORT).parquet)
