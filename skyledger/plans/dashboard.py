"""Dashboard refresh: every carrier-quarter metric from one de-duplicated copy per schedule.

Each metric removes exact copies of filed rows before summing, which is a
shuffle of the whole schedule.  Computing the metrics one by one repeats that
shuffle for every metric of a schedule.  The refresh de-duplicates each
schedule once, writes the result below the output folder (which also cuts
the lineage), reads it back declared copy-free, and computes every metric
from those copies, so each schedule is shuffled once in all.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.projections import copy_free
from skyledger.plans import kpis
from skyledger.session import fresh_dir
from skyledger.sources.sinks import export_tables
from skyledger.sources.tables import load_table

SCHEDULES_USED = ("b1", "p1_2", "p6", "p7", "p12a", "p1a", "p10", "t1")

# Metric name -> (function, schedules it reads, in argument order).
METRICS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "revenue_trend": (kpis.revenue_trend, ("p1_2",)),
    "debt_to_equity": (kpis.debt_to_equity, ("b1",)),
    "profit_margin": (kpis.profit_margin, ("p1_2",)),
    "operating_margin": (kpis.operating_margin, ("p1_2",)),
    "debt_vs_cash": (kpis.debt_vs_cash, ("b1",)),
    "revenue_expense_breakdown": (kpis.revenue_expense_breakdown, ("p1_2",)),
    "drill_down_revenue": (kpis.drill_down_revenue, ("p1_2",)),
    "carrier_type_quarterly": (kpis.carrier_type_quarterly, ("p1_2",)),
    "carrier_size_terciles": (kpis.carrier_size_terciles, ("p1_2",)),
    "per_employee": (kpis.per_employee, ("p1_2", "p1a")),
    "headcount_trend": (kpis.headcount_trend, ("p1a",)),
    "turnover_retention": (kpis.turnover_retention, ("p1a",)),
    "role_distribution": (kpis.role_distribution, ("p10",)),
    "compensation_breakdown": (kpis.compensation_breakdown, ("p6",)),
    "asm_vs_rpm": (kpis.asm_vs_rpm, ("t1",)),
    "load_factor": (kpis.load_factor, ("t1",)),
    "casm": (kpis.casm, ("p1_2", "t1")),
    "prasm": (kpis.prasm, ("p1_2", "t1")),
    "casm_vs_prasm": (kpis.casm_vs_prasm, ("p1_2", "t1")),
    "operating_expense_trend": (kpis.operating_expense_trend, ("p7",)),
    "expense_by_type": (kpis.expense_by_type, ("p7",)),
    "service_expense_breakdown": (kpis.service_expense_breakdown, ("p7",)),
    "total_vs_other_expense": (kpis.total_vs_other_expense, ("p7",)),
    "fuel_scheduled_split": (kpis.fuel_scheduled_split, ("p12a",)),
    "fuel_cost_per_gallon": (kpis.fuel_cost_per_gallon, ("p12a",)),
    "fuel_domestic_split": (kpis.fuel_domestic_split, ("p12a",)),
    "fuel_intensity": (kpis.fuel_intensity, ("p12a", "t1")),
    "carrier_scorecard": (kpis.carrier_scorecard, ("p1_2", "t1", "p12a", "p1a")),
}


def deduplicated_schedules(spark: SparkSession, root: str, out_root: str,
                           concurrent_writes: int = 4) -> dict[str, DataFrame]:
    """Each schedule without exact copies, written once below ``out_root`` and read back copy-free.

    The schedules are independent jobs, submitted from up to ``concurrent_writes`` threads.
    """
    def write(name: str) -> tuple[str, DataFrame]:
        path = f"{out_root.rstrip('/')}/{name}"
        load_table(spark, root, f"sched_{name}").dropDuplicates().write.mode("errorifexists").parquet(path)
        return name, copy_free(spark.read.parquet(path))

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        return dict(pool.map(write, SCHEDULES_USED))


def refresh_dashboard(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write every metric as CSV under ``out_root/<metric>``; returns one row per metric with its row count.

    A metric that fails is reported with a NULL count and does not stop the others.
    """
    tables = deduplicated_schedules(spark, root, f"{out_root.rstrip('/')}/_deduplicated")
    builders = {m: (lambda fn=fn, inputs=inputs: fn(*[tables[i] for i in inputs])) for m, (fn, inputs) in METRICS.items()}
    status = export_tables(spark, builders, out_root)
    return status.selectExpr("`table` AS metric", "rows")


def refresh_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_dashboard(spark, root, fresh_dir(spark, "dashboard"))


# Reference SQL (DuckDB dialect): the row count of every metric, from each metric's own reference SQL.
REFRESH_DASHBOARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, count(*) AS rows FROM ({getattr(kpis, m.upper() + '_SQL')})" for m in METRICS)
