"""Quarterly rollup jobs: each schedule summed to carrier and quarter as filed.

These are the panel's inputs computed over all carriers and all rows as
filed (no de-duplication), with SQL null rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import FUEL_TOTALS, MEASURES
from skyledger.operators import rollups
from skyledger.sources.tables import load_table


def income_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.income_quarterly(load_table(spark, root, "sched_p1_2"))


def expense_objective_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.expense_objective_quarterly(load_table(spark, root, "sched_p6"))


def expense_functional_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.expense_functional_quarterly(load_table(spark, root, "sched_p7"))


def fuel_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.fuel_quarterly(load_table(spark, root, "sched_p12a"))


def employment_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.employment_quarterly(load_table(spark, root, "sched_p1a"))


def traffic_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.traffic_quarterly(load_table(spark, root, "sched_t1"))


def aircraft_ops_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return rollups.aircraft_ops_quarterly(load_table(spark, root, "sched_t2"))


# Reference SQL (DuckDB dialect, tables registered under their stored names).
def _sums(cols) -> str:
    return ", ".join(f"sum({c}) AS {c}" for c in cols)


_K5 = "AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME, YEAR, QUARTER"
INCOME_QUARTERLY_SQL = f"SELECT {_K5}, {_sums(MEASURES['p1_2'])} FROM sched_p1_2 GROUP BY ALL"
EXPENSE_OBJECTIVE_QUARTERLY_SQL = f"SELECT {_K5}, {_sums(MEASURES['p6'])} FROM sched_p6 GROUP BY ALL"
EXPENSE_FUNCTIONAL_QUARTERLY_SQL = (
    f"SELECT UNIQUE_CARRIER, YEAR, QUARTER, {_sums(MEASURES['p7'])} FROM sched_p7 GROUP BY ALL")
FUEL_QUARTERLY_SQL = f"SELECT UNIQUE_CARRIER, YEAR, QUARTER, {_sums(FUEL_TOTALS)} FROM sched_p12a GROUP BY ALL"
EMPLOYMENT_QUARTERLY_SQL = (
    "SELECT AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME, YEAR, (MONTH - 1) // 3 + 1 AS QUARTER, "
    + ", ".join(f"round(avg({c})) AS {c}" for c in MEASURES["p1a"])
    + " FROM sched_p1a GROUP BY ALL")
TRAFFIC_QUARTERLY_SQL = (
    "SELECT AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME, YEAR, (MONTH - 1) // 3 + 1 AS QUARTER, "
    f"{_sums(MEASURES['t1'])} FROM sched_t1 GROUP BY ALL")
AIRCRAFT_OPS_QUARTERLY_SQL = (
    f"SELECT UNIQUE_CARRIER, YEAR, QUARTER, {_sums(MEASURES['t2'])} FROM sched_t2 GROUP BY ALL")
