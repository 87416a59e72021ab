"""Approximate queries stay within their stated error against exact DuckDB answers."""

import math
import os

import pytest

from stockyard.plans import queries as Q
from tests.compare import duckdb_rows
from tests.conftest import data_root

COUNTED = r"""
WITH counted AS (
    SELECT ticker, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CAST(year(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS INTEGER) AS year
    FROM quotes
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date, '0000-')
      AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
      AND ticker IN (SELECT ticker FROM listings)
)"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


def test_distinct_tickers_within_five_percent(spark, folder):
    _, exact = duckdb_rows(folder, COUNTED + "SELECT year, count(DISTINCT ticker) FROM counted GROUP BY year")
    exact = dict(exact)
    got = {r["year"]: r["n_tickers_est"] for r in Q.approx_distinct_tickers_per_year(spark, folder).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n, (year, got[year], n)


def test_median_close_within_rank_bound(spark, folder):
    _, rows = duckdb_rows(
        folder, COUNTED + "SELECT ticker, year, list(close ORDER BY close) FROM counted WHERE close IS NOT NULL GROUP BY ALL"
    )
    closes = {(t, y): c for t, y, c in rows}
    got = Q.approx_median_close(spark, folder).collect()
    assert {(r["ticker"], r["year"]) for r in got} == set(closes)
    for r in got:
        values = closes[(r["ticker"], r["year"])]
        n = len(values)
        assert r["n"] == n
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["median_close"]]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1, r
