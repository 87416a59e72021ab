"""The ticker check gives the same rows whichever lookup its size bound selects."""

import os

import pytest

from stockyard.operators import validation
from stockyard.sources.tables import read_listings, read_quotes
from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def inputs(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root(), "sf0.01")
    return read_quotes(spark, folder), read_listings(spark, folder)


def test_lookup_choice_follows_the_bound(inputs):
    quotes, listings = inputs
    n_listed = validation.listed_tickers(listings).count()
    n_unknown = quotes.select("ticker").distinct().join(validation.listed_tickers(listings), "ticker", "left_anti").count()
    assert n_unknown < n_listed
    assert validation.ticker_lookup(quotes, listings, n_listed)[1] is True
    assert validation.ticker_lookup(quotes, listings, n_unknown)[1] is False
    assert validation.ticker_lookup(quotes, listings, n_unknown - 1)[1] is True


@pytest.mark.parametrize("bound", ["listed", "unknown", "neither"])
def test_validation_is_the_same_through_every_lookup(inputs, bound):
    quotes, listings = inputs
    n_listed = validation.listed_tickers(listings).count()
    n_unknown = quotes.select("ticker").distinct().join(validation.listed_tickers(listings), "ticker", "left_anti").count()
    max_rows = {"listed": n_listed, "unknown": n_unknown, "neither": n_unknown - 1}[bound]
    expected = validation.validate_quotes(quotes, listings).collect()
    got = validation.validate_quotes(quotes, listings, max_rows=max_rows)
    assert_same_rows(got, got.columns, expected)
    kept = validation.keep_listed(validation.dated_quotes(quotes), listings, max_rows)
    want = validation.curate_quotes(quotes, listings)
    assert_same_rows(kept, want.columns, want.collect())


def test_null_ticker_is_never_listed(spark):
    from stockyard import schemas

    # Made-up rows: one listed ticker, one unlisted, one without a ticker.
    quotes = spark.createDataFrame(
        [
            ("AA", 1.0, 1.0, 1.0, 1.0, 1.0, 1, "2016-01-04"),
            ("ZZ", 1.0, 1.0, 1.0, 1.0, 1.0, 1, "2016-01-04"),
            (None, 1.0, 1.0, 1.0, 1.0, 1.0, 1, "2016-01-04"),
        ],
        schemas.RAW_QUOTES,
    )
    listings = spark.createDataFrame(
        [("AA", "X", "A", "S", "I"), ("BB", "X", "B", "S", "I"), ("CC", "X", "C", "S", "I")], schemas.LISTINGS
    )
    # 10: listed lookup; 2: unlisted lookup (ZZ and the NULL ticker); 1: shuffle join.
    assert validation.ticker_lookup(quotes, listings, 2)[1] is False
    for max_rows in (10, 2, 1):
        reasons = {r["ticker"]: r["reason"] for r in validation.validate_quotes(quotes, listings, max_rows=max_rows).collect()}
        assert reasons == {"AA": None, "ZZ": "unknown_ticker", None: "unknown_ticker"}, max_rows
        kept = validation.keep_listed(validation.dated_quotes(quotes), listings, max_rows)
        assert [r["ticker"] for r in kept.collect()] == ["AA"], max_rows
