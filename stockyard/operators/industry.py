"""Per (industry, sector, year) metrics over the classified member stocks.

Members are the rows of the ticker-year summary whose listing has both a
sector and an industry. All three metrics come from one aggregation keyed by
(industry, sector, year): the growth sums and two arg-max picks written as the
minimum of an ordered struct, so the work has a partial phase and one shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.functions import pct_change
from stockyard.session import materialize

ISY = ["industry", "sector", "year"]

REPORT_COLUMNS = [
    "industry",
    "sector",
    "year",
    "industry_growth",
    "best_grown_stock",
    "stock_growth",
    "best_volume_stock",
    "volume",
]


def members(listed_summary: DataFrame) -> DataFrame:
    """Classified ticker-years with their growth."""
    return listed_summary.filter(F.col("sector").isNotNull() & F.col("industry").isNotNull()).withColumn(
        "growth", pct_change(F.col("first_close"), F.col("last_close"))
    )


def industry_metrics(member_rows: DataFrame) -> DataFrame:
    """Growth, top gainer and top volume stock per (industry, sector, year), ties to the lowest ticker.

    industry_growth is price weighted: 100 * (sum last - sum first) / sum first
    over members having a first close, not a mean of member growths.
    NULL growths and NULL volume totals never win; a total of 0 can.
    """
    has_first = F.col("first_close").isNotNull()
    growth = F.col("growth")
    volume = F.col("total_volume")
    gainer = F.min(F.when(growth.isNotNull(), F.struct((-growth).alias("k"), F.col("ticker").alias("t"), growth.alias("v"))))
    leader = F.min(F.when(volume.isNotNull(), F.struct((-volume).alias("k"), F.col("ticker").alias("t"), volume.alias("v"))))
    sum_first = F.sum(F.when(has_first, F.col("first_close")))
    sum_last = F.sum(F.when(has_first, F.col("last_close")))
    return (
        member_rows.groupBy(*ISY)
        .agg(
            sum_first.alias("_sum_first"),
            sum_last.alias("_sum_last"),
            gainer.alias("_gainer"),
            leader.alias("_leader"),
        )
        .select(
            *ISY,
            pct_change(F.col("_sum_first"), F.col("_sum_last")).alias("industry_growth"),
            F.col("_gainer.t").alias("best_grown_stock"),
            F.col("_gainer.v").alias("stock_growth"),
            F.col("_leader.t").alias("best_volume_stock"),
            F.col("_leader.v").alias("volume"),
        )
    )


def _all_leaders(member_rows: DataFrame, measure: str, ticker_as: str, value_as: str) -> DataFrame:
    """Every member whose non-null ``measure`` equals its group's maximum.

    The maximum is an aggregate, then joined back on (group, value), so a large
    group is spread over tasks by value rather than held by one window task.
    """
    top = member_rows.groupBy(*ISY).agg(F.max(measure).alias("_top"))
    return member_rows.join(
        top,
        [member_rows[k] == top[k] for k in ISY] + [member_rows[measure] == top["_top"]],
        "left_semi",
    ).select(*ISY, F.col("ticker").alias(ticker_as), F.col(measure).alias(value_as))


def all_top_gainers(member_rows: DataFrame) -> DataFrame:
    """Every member tying at its group's highest non-null growth."""
    return _all_leaders(member_rows, "growth", "best_grown_stock", "stock_growth")


def all_top_volume(member_rows: DataFrame) -> DataFrame:
    """Every member tying at its group's largest non-null volume total."""
    return _all_leaders(member_rows, "total_volume", "best_volume_stock", "volume")


def tied_leaders(member_rows: DataFrame) -> DataFrame:
    """One row per (industry, sector, year), measure and member that leads its group by it, ties included.

    ``measure`` is ``growth`` or ``volume``; a member that leads by both has two rows.
    """
    member_rows = materialize(member_rows, "industry-members")
    top = member_rows.groupBy(*ISY).agg(F.max("growth").alias("_growth"), F.max("total_volume").alias("_volume"))
    leads = F.array_compact(
        F.array(
            F.when(F.col("growth") == F.col("_growth"), F.lit("growth")),
            F.when(F.col("total_volume") == F.col("_volume"), F.lit("volume")),
        )
    )
    ranked = member_rows.join(top, ISY).withColumn("measure", F.explode(leads))
    return ranked.select(*ISY, "measure", "ticker", F.col("growth").alias("stock_growth"), F.col("total_volume").alias("volume"))


def industry_report_ties(member_rows: DataFrame) -> DataFrame:
    """The report with every tied gainer paired with every tied volume leader of the group.

    Members are one row per ticker and year, so a group yields (distinct tickers
    tying at the top growth) x (distinct tickers tying at the top volume) rows;
    repeated quote rows never multiply them, and a group without ties yields one.
    The member rows feed three branches that need different columns of them,
    so they are written once to the shared folder (one row per ticker and year)
    and the quotes beneath them are scanned and aggregated once.
    """
    member_rows = materialize(member_rows, "industry-members")
    growth = industry_metrics(member_rows).select(*ISY, "industry_growth")
    return (
        growth.join(all_top_gainers(member_rows), ISY, "inner")
        .join(all_top_volume(member_rows), ISY, "inner")
        .select(*REPORT_COLUMNS)
    )
