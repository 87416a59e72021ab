"""The stored history and summary: merges, reruns, stops after any step, and what a merge leaves alone."""

import datetime as dt

import pytest

from stockyard import schemas
from stockyard.operators.yearly import SUMMARY_COLUMNS, yearly_summary
from stockyard.plans import quote_history as H
from stockyard.plans.queries import industry_yearly_report
from stockyard.session import fresh_dir
from stockyard.sources.year_store import read_years, stored_years
from tests.compare import assert_same_rows


def same(a, b):
    assert_same_rows(a, b.columns, [tuple(r) for r in b.collect()])


@pytest.fixture
def location(spark):
    return fresh_dir(spark, "history-test")


MESSAGE = "msg_id long, ticker string, date string, open double, close double, adj_close double, low double, high double, volume long, arrived_at timestamp"


def message(number, ticker, date, close):
    return (number, ticker, date, close, close, close, close, close, 10, dt.datetime(2021, 1, number))


@pytest.fixture
def small(spark, location):
    """A made-up history of two stocks over three years."""
    listings = spark.createDataFrame([("AA", "NYSE", "A", "S", "I"), ("BB", "NYSE", "B", "S", "I")], schemas.LISTINGS)
    rows = [(t, 1.0, p, p, 1.0, 9.0, 5, f"{y}-03-0{d}") for t in ("AA", "BB") for y in (2018, 2019, 2020) for d, p in ((1, 2.0), (2, 3.0))]
    quotes = spark.createDataFrame(rows + rows[:1], schemas.RAW_QUOTES)
    H.start_history(spark, location, quotes, listings)
    H.update_summary(spark, location)
    return listings


def test_a_merge_rewrites_only_years_with_news(spark, location, small):
    before = stored_years(spark, f"{location}/history")
    H.merge_feed(spark, location, spark.createDataFrame([message(1, "AA", "2019-3-1", 7.0)], MESSAGE), small)
    after = stored_years(spark, f"{location}/history")
    assert {y for y in after if after[y] != before[y]} == {2019}
    assert after[2019].before == before[2019].folder
    closes = {(r["date"].isoformat(), r["close"], r["source"]) for r in H.read_history(spark, location, [2019]).where("ticker = 'AA'").collect()}
    assert closes == {("2019-03-01", 7.0, "feed"), ("2019-03-02", 3.0, "history")}


def test_an_older_message_never_replaces_a_newer_one(spark, location, small):
    for number, close in ((5, 7.0), (4, 6.0), (5, 7.0)):
        H.merge_feed(spark, location, spark.createDataFrame([message(number, "AA", "2019-03-01", close)], MESSAGE), small)
        row = H.read_history(spark, location, [2019]).where("ticker = 'AA' AND date = '2019-03-01'").collect()
        assert [r["close"] for r in row] == [7.0]


def test_the_summary_follows_one_merge_or_several_and_new_years(spark, location, small):
    merges = [[message(1, "AA", "2019-03-01", 7.0)], [message(2, "BB", "2019-03-02", 8.0)], [message(3, "AA", "2022-01-03", 4.0)]]
    for behind in (1, 2):
        for _ in range(behind):
            H.merge_feed(spark, location, spark.createDataFrame(merges.pop(0), MESSAGE), small)
        H.update_summary(spark, location)
        summary = read_years(spark, f"{location}/summary", schemas.TICKER_YEAR_SUMMARY)
        same(summary, yearly_summary(H.read_history(spark, location)).select(*SUMMARY_COLUMNS))
