"""Views for Spark SQL give the same answers as the DataFrame queries."""

import os

from stockyard.operators.reports import STOCK_REPORT_KEYS, sorted_report
from stockyard.plans import queries as Q
from stockyard.sources.catalog import register_views
from tests.compare import assert_same_rows
from tests.conftest import data_root


def test_sql_over_views_matches_the_reports(spark):
    folder = os.path.join(data_root(), "sf0.01")
    names = register_views(spark, folder)
    assert {"quotes", "listings", "stock_report", "industry_report", "ticker_year_summary"} <= set(names)
    direct = Q.stock_yearly_report(spark, folder)
    assert_same_rows(spark.sql("SELECT * FROM stock_report"), direct.columns, direct.collect())
    growth = spark.sql(
        """
        SELECT p.industry, p.sector, s.year,
               100 * (sum(s.last_close) - sum(s.first_close)) / sum(s.first_close) AS industry_growth
        FROM ticker_year_summary s JOIN listing_picks p USING (ticker)
        WHERE p.industry IS NOT NULL AND p.sector IS NOT NULL AND s.first_close IS NOT NULL
        GROUP BY p.industry, p.sector, s.year
        """
    )
    expected = Q.industry_growth(spark, folder)
    assert_same_rows(growth, expected.columns, [r for r in expected.collect() if r["industry_growth"] is not None])


def test_sorted_report_is_in_key_order(spark):
    folder = os.path.join(data_root(), "sf0.01")
    rows = sorted_report(Q.stock_yearly_report(spark, folder), STOCK_REPORT_KEYS).collect()
    keys = [(r["ticker"], r["year"]) for r in rows]
    assert keys == sorted(keys)
