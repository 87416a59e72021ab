"""Physical plans: one quotes scan, partial aggregation before the shuffle, no Python, top-k per task."""

import os
import re

import pytest

from stockyard.plans import queries as Q
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [Q.stock_yearly_report, Q.industry_yearly_report, Q.yearly_ticker_summary])
def test_reports_scan_quotes_once_and_aggregate_partially(spark, folder, query):
    plan = _plan(query(spark, folder))
    assert len(re.findall(r"quotes\.parquet", plan)) == 1
    assert "partial_min" in plan or "partial_" in plan
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    # The listings are small here, so the planner broadcasts them to the summary.
    assert "BroadcastHashJoin" in plan


def test_reports_never_join_quote_rows(spark, folder):
    df = Q.stock_yearly_report(spark, folder)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The only join sits above the aggregate of the quotes.
    join_at = plan.find("Join")
    aggregate_at = plan.find("Aggregate [ticker")
    assert 0 <= join_at < aggregate_at


def test_top_gainers_limit_each_task_before_the_shuffle(spark, folder):
    plan = _plan(Q.yearly_top_gainers(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_preview_is_a_top_n(spark, folder):
    plan = _plan(Q.stock_report_preview(spark, folder))
    assert "TakeOrderedAndProject" in plan
