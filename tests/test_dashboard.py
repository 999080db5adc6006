"""The dashboard refresh gives the same metrics as computing each one from the raw schedules."""

import os

from skyledger.plans import dashboard, kpis
from skyledger.sources.csv import read_csv_typed
from skyledger.sources.tables import load_table
from tests.oracle import data_dir


def test_refresh_matches_metrics_computed_one_by_one(spark, scratch):
    root = data_dir("0.01")
    status = {r["metric"]: r["rows"] for r in dashboard.refresh_dashboard(spark, root, scratch).collect()}
    assert sorted(status) == sorted(dashboard.METRICS)
    raw = {n: load_table(spark, root, f"sched_{n}") for n in dashboard.SCHEDULES_USED}
    for metric in ("operating_margin", "carrier_scorecard", "headcount_trend", "load_factor", "role_distribution"):
        fn, inputs = dashboard.METRICS[metric]
        direct = fn(*[raw[i] for i in inputs])
        assert status[metric] == direct.count(), metric
        types = {f.name: f.dataType.simpleString() for f in direct.schema.fields}
        written = read_csv_typed(spark, os.path.join(scratch, metric), types)
        assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0, metric


def test_copy_free_frames_skip_the_deduplication_shuffle(spark, scratch):
    root = data_dir("0.001")
    tables = dashboard.deduplicated_schedules(spark, root, scratch)
    plan = kpis.operating_margin(tables["p1_2"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    raw_plan = kpis.operating_margin(load_table(spark, root, "sched_p1_2"))._jdf.queryExecution().executedPlan().toString()
    assert raw_plan.count("Exchange hashpartitioning") == 2
