"""Properties of the reports on random small inputs built by the tests.

Tickers, names, prices and dates are made up; some are deliberately invalid.
"""

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockyard import schemas
from stockyard.operators import industry, reports, validation, yearly
from stockyard.plans import queries as Q
from stockyard.sources.tables import read_listings, read_quotes
from tests import brute_reports
from tests.compare import assert_same_rows
from tests.conftest import data_root

TICKERS = ["AA", "AB", "NA", "Q-B", "ZZ"]
LISTINGS = [
    ("AA", "NYSE", "Alpha&#39;s", "BASIC", "METALS"),
    ("AA", "NYSE", "Alpha Two", "BASIC", "METALS"),
    ("AB", "AMEX", "Beta", "BASIC", "METALS"),
    ("NA", "NYSE", "Norvan", "TECH", "CHIPS"),
    ("Q-B", "NASDAQ", "Quill", "N/A", "CHIPS"),
]
DATES = ["2016-01-04", "2016-1-5", "2016-06-30", "2016-12-30", "2017-02-28", "2016-02-30", "2016/01/04", None]
PRICES = st.one_of(st.none(), st.just(float("nan")), st.just(0.0), st.floats(0.5, 500, allow_nan=False).map(lambda x: round(x, 2)))

quote_rows = st.lists(
    st.tuples(
        st.sampled_from(TICKERS + ["aa", "AA "]),
        PRICES,
        PRICES,
        PRICES,
        PRICES,
        PRICES,
        st.one_of(st.none(), st.integers(0, 5_000_000_000)),
        st.sampled_from(DATES),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=quote_rows)
def test_reports_match_a_plain_python_reading(spark, rows):
    quotes = spark.createDataFrame(rows + rows[:3], schemas.RAW_QUOTES)
    listings = spark.createDataFrame(LISTINGS, schemas.LISTINGS)
    stock = reports.stock_yearly_report(quotes, listings)
    assert_same_rows(stock, stock.columns, brute_reports.stock_report(rows + rows[:3], LISTINGS))
    ind = industry.industry_metrics(industry.members(yearly.listed_summary(quotes, listings))).select(
        *industry.REPORT_COLUMNS
    )
    assert_same_rows(ind, ind.columns, brute_reports.industry_report(rows + rows[:3], LISTINGS))


def test_results_ignore_partitioning(spark):
    folder = os.path.join(data_root(), "sf0.01")
    quotes, listings = read_quotes(spark, folder), read_listings(spark, folder)
    base = reports.stock_yearly_report(quotes, listings).collect()
    for parts in (1, 7):
        shuffled = quotes.repartition(parts, F.rand(3))
        again = reports.stock_yearly_report(shuffled, listings)
        assert_same_rows(again, again.columns, base)


def test_valid_plus_rejected_is_the_input(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root(), "sf0.01")
    quotes = read_quotes(spark, folder)
    checked = validation.validate_quotes(quotes, read_listings(spark, folder))
    assert_same_rows(checked.drop("valid", "reason"), quotes.columns, quotes.collect())
    assert checked.filter(F.col("valid") != F.col("reason").isNull()).count() == 0


def test_industry_growth_lies_between_member_growths(spark):
    folder = os.path.join(data_root(), "sf0.01")
    members = industry.members(yearly.listed_summary(read_quotes(spark, folder), read_listings(spark, folder)))
    positive = members.filter((F.col("first_close") > 0) & (F.col("last_close") > 0))
    bounds = positive.groupBy(*industry.ISY).agg(F.min("growth").alias("lo"), F.max("growth").alias("hi"))
    growth = industry.industry_metrics(positive).select(*industry.ISY, "industry_growth")
    for r in growth.join(bounds, industry.ISY).collect():
        assert r["lo"] - 1e-9 <= r["industry_growth"] <= r["hi"] + 1e-9, r


def test_single_quote_gives_zero_change(spark):
    folder = os.path.join(data_root(), "sf0.01")
    summary = Q.yearly_ticker_summary(spark, folder).filter("quote_count = 1 AND first_close <> 0")
    changes = Q.yearly_pct_change(spark, folder).join(summary.select("ticker", "year"), ["ticker", "year"])
    assert all(math.isclose(r["perc_dif"], 0.0, abs_tol=0) for r in changes.collect())
