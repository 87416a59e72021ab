"""Each named query equals its SQL run in DuckDB on the same tables."""

import os

import pytest
from stockyard.plans import queries as Q
from stockyard.plans import query_sql as R
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

ORDERED = {
    "stock_report_preview": (Q.stock_report_preview, R.STOCK_REPORT_PREVIEW),
    "industry_report_preview": (Q.industry_report_preview, R.INDUSTRY_REPORT_PREVIEW),
}


def _folders():
    root = data_root()
    names = ["sf0.01", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))] or [
        os.path.join(root, "sf0.001")
    ]


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_preview_matches_its_sql_in_order(spark, folder, name):
    query, sql = ORDERED[name]
    columns, rows = duckdb_rows(folder, sql)
    assert_same_rows(query(spark, folder), columns, rows, ordered=True)
