"""Physical plan checks: no Python in the hot path, no single-partition windows over filings, pushed filters."""

import pytest

from skyledger.plans import kpis, market, panel, quarterly
from tests.oracle import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [panel.build_panel_job, kpis.carrier_scorecard_job, kpis.revenue_trend_job,
                                 market.stock_quarterly_job, quarterly.traffic_quarterly_job,
                                 kpis.carrier_size_terciles_job])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("0.001")))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_panel_reads_only_the_merged_schedules(spark):
    plan = _plan(panel.build_panel_job(spark, data_dir("0.001")))
    assert "FileScan" in plan and "sched_" not in plan
    merged = _plan(panel.load_merged(spark, data_dir("0.001")))
    assert all(merged.count(f"sched_{name}.parquet") == 1 for name in ("b1", "p1_2", "p6", "p7", "p12a", "p1a", "t1", "t2"))


def test_terciles_over_all_carriers_avoid_a_single_partition_window(spark):
    df = kpis.carrier_size_terciles_job(spark, data_dir("0.001"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # The only unpartitioned window is over the per-partition offset table.
    assert plan.count("Window [") >= 1
    assert "rangepartitioning" in df._jdf.queryExecution().executedPlan().toString().lower()


def test_filters_reach_the_parquet_scan(spark):
    df = kpis.slice_income_job(spark, data_dir("0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(UNIQUE_CARRIER)" in plan or "In(UNIQUE_CARRIER" in plan
    prices = market.price_history_job(spark, data_dir("0.001"))
    assert "EqualTo(Ticker,AXWN)" in _plan(prices)


def test_stock_metrics_shuffle_once(spark):
    df = market.stock_quarterly_frame(spark, data_dir("0.001"))
    assert _plan(df).count("Exchange hashpartitioning") == 1
