"""A small hand-made fixture with known answers, and one test per edge case.

Every company, ticker and price below is made up for the test.
"""

import pytest

from stockyard import schemas
from stockyard.operators import industry, reports, validation, yearly
from stockyard.operators.listings import distinct_listings

LISTINGS = [
    ("AA", "NYSE", "Alpha Metals", "BASIC", "ALUMINUM"),
    ("AAB", "NYSE", "Beta Metals, Inc.", "BASIC", "ALUMINUM"),
    ("CC", "NASDAQ", "Cora&#39;s Chips", "TECH", "CHIPS"),
    ("DD", "NASDAQ", "Delta Fund", "N/A", "N/A"),
    ("EE-B", "NYSE", "Echo &amp; Sons", "TECH", "CHIPS"),
    ("FF", "NYSE", "Foxtrot Idle", "TECH", "CHIPS"),
]

QUOTES = [
    ("AA", 14, 15, 14.5, 13, 16, 300, "2016-12-30"),
    ("AA", 10, 10, 9.5, 9.5, 10.5, 100, "2016-01-04"),
    ("AA", 11, 12, 11.5, 11, 100, 500, "2016-02-29"),
    ("AA", 15, 16, 15.5, 15, 17, 50, "2017-01-03"),
    ("AAB", 40, 40, 39, 38, 41, 1000, "2016-01-04"),
    ("AAB", 31, 30, 29, 29, 32, 3000000000, "2016-12-30"),
    ("CC", 20, 20, 20, 19, 21, 500, "2016-01-04"),
    ("CC", 24, 25, 25, 24, 26, 500, "2016-12-30"),
    ("DD", 5, 5, 5, 4, 6, 10, "2016-01-04"),
    ("DD", 4, 4, 4, 3, 5, 30, "2016-12-30"),
    ("EE-B", 8, 8, 8, 7, 9, 400, "2016-03-01"),
    ("EE-B", 9, 10, 10, 9, 11, 600, "2016-11-01"),
    ("AAZ", 1, 1, 1, 1, 1, 1, "2016-01-04"),
    ("CC", 1, 1, 1, 1, 1, 1, "2016-13-01"),
    ("CC", 1, 1, 1, 1, 1, 1, "2016-04-31"),
    ("CC", 1, 1, 1, 1, 1, 1, "2015-02-29"),
    ("CC", 1, 1, 1, 1, 1, 1, "not-a-date"),
]


def _quotes(spark, rows):
    typed = [(t, float(o), float(c), float(a), float(lo), float(hi), v, d) for t, o, c, a, lo, hi, v, d in rows]
    return spark.createDataFrame(typed, schemas.RAW_QUOTES)


def _listings(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTINGS)


@pytest.fixture(scope="module")
def fixture(spark):
    return _quotes(spark, QUOTES), _listings(spark, LISTINGS)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_validation_splits_twelve_valid_and_five_rejected(fixture):
    quotes, listings = fixture
    checked = validation.validate_quotes(quotes, listings)
    assert checked.filter("valid").count() == 12
    assert _rows(checked.filter("NOT valid"), "ticker", "date", "reason") == [
        ("AAZ", "2016-01-04", "unknown_ticker"),
        ("CC", "2015-02-29", "invalid_date"),
        ("CC", "2016-04-31", "invalid_date"),
        ("CC", "2016-13-01", "invalid_date"),
        ("CC", "not-a-date", "invalid_date"),
    ]


def test_stock_report(fixture):
    report = reports.stock_yearly_report(*fixture)
    assert _rows(report, *reports.STOCK_REPORT_COLUMNS) == [
        ("AA", "Alpha Metals", 2016, 50.0, 9.5, 100.0, 300.0),
        ("AA", "Alpha Metals", 2017, 0.0, 15.0, 17.0, 50.0),
        ("AAB", "Beta Metals, Inc.", 2016, -25.0, 29.0, 41.0, 1500000500.0),
        ("CC", "Cora's Chips", 2016, 25.0, 19.0, 26.0, 500.0),
        ("DD", "Delta Fund", 2016, -20.0, 3.0, 6.0, 20.0),
        ("EE-B", "Echo &amp; Sons", 2016, 25.0, 7.0, 11.0, 500.0),
    ]


def test_leap_rule_drops_every_29_february(fixture):
    report = reports.stock_yearly_report(*fixture, reject_leap_day=True)
    aa = report.filter("ticker = 'AA' AND year = 2016").first()
    assert (aa["max_price"], aa["avg_volume"]) == (16.0, 200.0)


def _industry(quotes, listings):
    summary = yearly.listed_summary(quotes, listings)
    return industry.members(summary)


def test_industry_report_first_leader(fixture):
    report = industry.industry_metrics(_industry(*fixture)).select(*industry.REPORT_COLUMNS)
    assert _rows(report, *industry.REPORT_COLUMNS) == [
        ("ALUMINUM", "BASIC", 2016, -10.0, "AA", 50.0, "AAB", 3000001000),
        ("ALUMINUM", "BASIC", 2017, 0.0, "AA", 0.0, "AA", 50),
        ("CHIPS", "TECH", 2016, 25.0, "CC", 25.0, "CC", 1000),
    ]


def test_tied_leaders_give_one_row_per_stock_and_measure(spark):
    rows = [("I", "S", 2000, f"T{i:03}", 10.0, 7) for i in range(500)] + [("I", "S", 2000, "LOW", None, 3)]
    members = spark.createDataFrame(rows, "industry string, sector string, year int, ticker string, growth double, total_volume bigint")
    found = industry.tied_leaders(members).groupBy("measure").count().collect()
    assert {r["measure"]: r["count"] for r in found} == {"growth": 500, "volume": 500}


def test_industry_report_all_ties(fixture):
    report = industry.industry_report_ties(_industry(*fixture))
    assert report.count() == 6
    chips = _rows(report.filter("industry = 'CHIPS'"), "best_grown_stock", "best_volume_stock")
    assert chips == [("CC", "CC"), ("CC", "EE-B"), ("EE-B", "CC"), ("EE-B", "EE-B")]


def test_repeated_boundary_date_takes_the_lowest_close(spark):
    listings = _listings(spark, [("AA", "NYSE", "Alpha", "S", "I")])
    quotes = _quotes(
        spark,
        [
            ("AA", 1, 12, 1, 1, 1, 1, "2016-01-04"),
            ("AA", 1, 10, 1, 1, 1, 1, "2016-01-04"),
            ("AA", 1, 18, 1, 1, 1, 1, "2016-12-30"),
            ("AA", 1, 15, 1, 1, 1, 1, "2016-12-30"),
        ],
    )
    report = reports.stock_yearly_report(quotes, listings).first()
    assert report["perc_dif"] == 50.0


def test_zero_first_close_gives_null_growth_but_counts_in_sums(spark):
    listings = _listings(spark, [("AA", "X", "A", "S", "I"), ("BB", "X", "B", "S", "I")])
    quotes = _quotes(
        spark,
        [
            ("AA", 1, 0, 1, 1, 1, 10, "2016-01-04"),
            ("AA", 1, 5, 1, 1, 1, 10, "2016-12-30"),
            ("BB", 1, 10, 1, 1, 1, 10, "2016-01-04"),
            ("BB", 1, 9, 1, 1, 1, 10, "2016-12-30"),
        ],
    )
    stock = reports.stock_yearly_report(quotes, listings)
    assert stock.filter("ticker = 'AA'").first()["perc_dif"] is None
    row = industry.industry_metrics(_industry(quotes, listings)).first()
    assert row["best_grown_stock"] == "BB"
    assert row["industry_growth"] == pytest.approx(100 * (14 - 10) / 10)


def test_no_trading_gives_the_lowest_ticker_with_zero_volume(spark):
    listings = _listings(spark, [("BB", "X", "B", "S", "I"), ("AA", "X", "A", "S", "I")])
    quotes = _quotes(spark, [("BB", 1, 1, 1, 1, 1, 0, "2016-01-04"), ("AA", 1, 1, 1, 1, 1, 0, "2016-01-04")])
    row = industry.industry_metrics(_industry(quotes, listings)).first()
    assert (row["best_volume_stock"], row["volume"]) == ("AA", 0)


def test_half_classified_is_in_the_stock_report_only(spark):
    listings = _listings(
        spark,
        [
            ("A1", "X", "A", "S", ""),
            ("A2", "X", "B", "S", None),
            ("A3", "X", "C", "S", "N/A"),
            ("A4", "X", "D", "", "I"),
            ("A5", "X", "E", "S", "I"),
        ],
    )
    quotes = _quotes(spark, [(t, 1, 1, 1, 1, 1, 1, "2016-01-04") for t in ("A1", "A2", "A3", "A4", "A5")])
    assert reports.stock_yearly_report(quotes, listings).count() == 5
    assert _rows(_industry(quotes, listings), "ticker") == [("A5",)]


def test_same_industry_under_two_sectors_forms_two_groups(spark):
    listings = _listings(spark, [("A", "X", "A", "TECH", "CHIPS"), ("B", "X", "B", "GOODS", "CHIPS")])
    quotes = _quotes(spark, [("A", 1, 1, 1, 1, 1, 1, "2016-01-04"), ("B", 1, 1, 1, 1, 1, 1, "2016-01-04")])
    assert industry.industry_metrics(_industry(quotes, listings)).count() == 2


def test_repeated_listing_never_doubles_volumes(spark):
    listings = _listings(spark, [("AA", "NYSE", "Alpha", "S", "I"), ("AA", "NYSE", "Alpha Corp", "S", "I")])
    quotes = _quotes(spark, [("AA", 1, 1, 1, 1, 1, 7, "2016-01-04")])
    assert distinct_listings(listings).count() == 1
    assert industry.industry_metrics(_industry(quotes, listings)).first()["volume"] == 7
    assert reports.stock_yearly_report(quotes, listings).first()["name"] == "Alpha"


def test_century_and_unpadded_dates(spark):
    listings = _listings(spark, [("AA", "X", "A", "S", "I")])
    quotes = _quotes(
        spark,
        [
            ("AA", 1, 1, 1, 1, 1, 1, "1900-02-29"),
            ("AA", 1, 1, 1, 1, 1, 1, "2000-02-29"),
            ("AA", 1, 1, 1, 1, 1, 1, "2016-1-5"),
            ("AA", 1, 1, 1, 1, 1, 1, " 2016-01-06"),
        ],
    )
    curated = validation.curate_quotes(quotes, listings)
    assert sorted(str(r["date"]) for r in curated.collect()) == ["2000-02-29", "2016-01-05"]


def test_ticker_na_is_an_ordinary_ticker(spark):
    listings = _listings(spark, [("NA", "NYSE", "Norvan", "S", "I")])
    quotes = _quotes(spark, [("NA", 1, 1, 1, 1, 1, 1, "2016-01-04"), ("na", 1, 1, 1, 1, 1, 1, "2016-01-04")])
    assert _rows(reports.stock_yearly_report(quotes, listings), "ticker") == [("NA",)]


def test_empty_input_gives_empty_reports_with_full_schema(spark):
    quotes = spark.createDataFrame([], schemas.RAW_QUOTES)
    listings = spark.createDataFrame([], schemas.LISTINGS)
    stock = reports.stock_yearly_report(quotes, listings)
    assert stock.count() == 0 and stock.columns == reports.STOCK_REPORT_COLUMNS
    ind = industry.industry_metrics(_industry(quotes, listings)).select(*industry.REPORT_COLUMNS)
    assert ind.count() == 0 and ind.columns == industry.REPORT_COLUMNS


def test_nan_close_counts_as_missing(spark):
    listings = _listings(spark, [("AA", "X", "A", "S", "I")])
    quotes = _quotes(
        spark,
        [("AA", 1, float("nan"), 1, 1, 1, 1, "2016-01-04"), ("AA", 1, 4, 1, 1, 1, 1, "2016-01-05"), ("AA", 1, 6, 1, 1, 1, 1, "2016-01-06")],
    )
    row = yearly.yearly_summary(validation.curate_quotes(quotes, listings)).first()
    assert (row["first_close"], row["last_close"]) == (4.0, 6.0)
    assert str(row["first_date"]) == "2016-01-04"
