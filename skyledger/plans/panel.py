"""The carrier-quarter panel and the jobs built on it.

The panel starts from the balance sheet of the listed carriers and left-joins
seven quarterly rollups (income, expenses by objective and function, fuel,
employment, traffic, aircraft operations) and the quarterly stock metrics on
carrier code, year and quarter.  Every input is filtered to the listed
carrier codes and reduced to one row per group *before* the joins, so each
join side is a small rollup and AQE turns the joins into broadcasts at run
time.  The balance sheet is not aggregated and a rollup grouped by carrier
name can hold two rows for one carrier-quarter, so panel rows can multiply;
``panel_key_check`` reports where.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import K3, LISTED_CARRIERS
from skyledger.functions.scalar import carrier_type
from skyledger.functions.sqltext import ident, literal
from skyledger.operators.joins import merge_panel
from skyledger.operators.projections import (filter_carrier_codes, numeric_columns, prefix_columns,
                                             project_schedule)
from skyledger.operators.rollups import (aircraft_ops_quarterly, employment_quarterly,
                                         expense_functional_quarterly, expense_objective_quarterly,
                                         fuel_quarterly, income_quarterly, traffic_quarterly)
from skyledger.operators.windows import group_means, size_tercile
from skyledger.plans.market import stock_quarterly_frame
from skyledger.session import fresh_dir
from skyledger.sources.sinks import write_csv_unquoted
from skyledger.sources.tables import load_schedules


def carrier_averages(panel: DataFrame) -> DataFrame:
    """All-history carrier means on every row: avg_revenue and avg_employees."""
    return group_means(panel, "UNIQUE_CARRIER", {"avg_revenue": "P1_2_OP_REVENUES", "avg_employees": "P1A_EMPTOTAL"})


def merge_schedules(b1: DataFrame, p1_2: DataFrame, p6: DataFrame, p7: DataFrame, p12a: DataFrame,
                    p1a: DataFrame, t1: DataFrame, t2: DataFrame, stock: DataFrame,
                    carriers: Iterable[str] = LISTED_CARRIERS) -> DataFrame:
    """One wide row per balance-sheet row of a listed carrier.

    Keys, then the prefixed blocks ``B1_``, ``P1_2_``, ``P6_``, ``P7_``,
    ``P12A_``, ``P1A_``, ``T1_``, ``T2_`` and ``STOCK_``.
    """
    codes = list(carriers)

    def listed(df: DataFrame, name: str) -> DataFrame:
        return project_schedule(filter_carrier_codes(df, codes), name)

    parts = [
        prefix_columns(income_quarterly(listed(p1_2, "p1_2")), "P1_2"),
        prefix_columns(expense_objective_quarterly(listed(p6, "p6")), "P6"),
        prefix_columns(expense_functional_quarterly(listed(p7, "p7")), "P7"),
        prefix_columns(fuel_quarterly(listed(p12a, "p12a")), "P12A"),
        prefix_columns(employment_quarterly(listed(p1a, "p1a")), "P1A"),
        prefix_columns(traffic_quarterly(listed(t1, "t1")), "T1"),
        prefix_columns(aircraft_ops_quarterly(listed(t2, "t2")), "T2"),
        prefix_columns(filter_carrier_codes(stock, codes), "STOCK"),
    ]
    base = prefix_columns(listed(b1, "b1"), "B1")
    return merge_panel(base, parts, K3)


def describe_carriers(merged: DataFrame, size_per: str = "row", few_carriers: bool = True) -> DataFrame:
    """Complete the merged schedules to the panel of 101 columns.

    Adds ``avg_revenue``, ``avg_employees``, ``airline_size`` (tercile of rows by mean revenue) and ``carrier_type``.
    ``merged`` is read several times, so it should be stored.  ``few_carriers`` says that it holds a short list of
    carriers; without it, no step orders all carriers in one task.
    """
    order = merged.columns
    panel = carrier_averages(merged).select(*order, "avg_revenue", "avg_employees")
    # Ties within a carrier are broken by period, then by every other column
    # in order, so multiplied rows of one carrier-quarter get a fixed label.
    within = ["YEAR", "QUARTER"] + [c for c in order if c not in K3]
    panel = size_tercile(panel, "avg_revenue", within=within, per=size_per, bounded_entities=few_carriers)
    return panel.withColumn("carrier_type", carrier_type("UNIQUE_CARRIER"))


def load_merged(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored schedules and the daily bars under ``root``."""
    schedules = load_schedules(spark, root, ("b1", "p1_2", "p6", "p7", "p12a", "p1a", "t1", "t2"))
    return merge_schedules(**schedules, stock=stock_quarterly_frame(spark, root))


def load_panel(spark: SparkSession, root: str) -> DataFrame:
    """The full panel under ``root``.

    The merged schedules are written to the shared folder first, so each schedule is read and rolled up once.
    """
    merged, path = load_merged(spark, root), fresh_dir(spark, "merged-schedules")
    merged.write.parquet(path)
    return describe_carriers(spark.read.schema(merged.schema).parquet(path))


def build_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """The full panel."""
    return load_panel(spark, root)


def publish_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as plain CSV without quotes and total its columns as read back from the files.

    Returns position, column_name, filled (rows with a value; empty text is missing) and total (the sum of a
    numeric column, NULL for text and for columns without values).  A text value that holds a comma or a line
    break stops the job, which names the column.
    """
    write_csv_unquoted(panel, path)
    rows = panel.sparkSession.read.schema(panel.schema).option("header", True).option("quote", "").csv(path)
    numeric = set(numeric_columns(panel))
    totals = rows.selectExpr(*[f"count({ident(c)}) AS n{i}" for i, c in enumerate(panel.columns)],
                             *[f"sum(CAST({ident(c)} AS DOUBLE)) AS t{i}" for i, c in enumerate(panel.columns) if c in numeric])
    items = [f"named_struct('position', {i + 1}, 'column_name', {literal(c)}, 'filled', n{i}, 'total', "
             f"{f't{i}' if c in numeric else 'CAST(NULL AS DOUBLE)'})" for i, c in enumerate(panel.columns)]
    return totals.selectExpr(f"inline(array({', '.join(items)}))")


def publish_panel_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the panel below the shared folder and return its control totals."""
    return publish_panel(load_panel(spark, root), fresh_dir(spark, "panel"))


def panel_key_check(panel: DataFrame, keys: Sequence[str] = K3) -> DataFrame:
    """Keys that hold more than one panel row, with the row count (NULL keys group together)."""
    return panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def panel_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return panel_key_check(load_merged(spark, root))


CORRELATION_METRICS = ("P1_2_OP_REVENUES", "P1_2_NET_INCOME", "B1_LONG_TERM_DEBT", "P1A_EMPTOTAL",
                       "T1_AVL_SEAT_MILES_320", "P12A_TOTAL_COST")


def metric_price_correlation(panel: DataFrame, metrics: Sequence[str] = CORRELATION_METRICS,
                             price: str = "STOCK_Average_Price") -> DataFrame:
    """Pearson correlation of each metric with the stock price per carrier, over complete pairs.

    NULL when fewer than two pairs exist or either side is constant over them.
    """
    pairs = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
    long = panel.selectExpr("UNIQUE_CARRIER", f"`{price}` AS __y", f"stack({len(metrics)}, {pairs}) AS (metric, x)")
    both = F.col("x").isNotNull() & F.col("__y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("__y"))
    agg = long.groupBy("UNIQUE_CARRIER", "metric").agg(
        F.count(F.when(both, 1)).alias("pairs"),
        F.covar_samp(x, y).alias("__cov"), F.stddev_samp(x).alias("__sx"), F.stddev_samp(y).alias("__sy"))
    corr = F.when(F.col("pairs") >= 2, F.try_divide(F.col("__cov"), F.col("__sx") * F.col("__sy")))
    return agg.select("UNIQUE_CARRIER", "metric", "pairs", corr.alias("correlation"))


def metric_price_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return metric_price_correlation(load_merged(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _panel_sql() -> str:
    from skyledger.catalog import FUEL_TOTALS, KEEP_LISTS, MEASURES

    listed = "(" + ", ".join(f"'{c}'" for c in LISTED_CARRIERS) + ")"

    def prefixed(alias: str, prefix: str, cols) -> str:
        return ", ".join(f"{alias}.{c} AS {prefix}_{c}" for c in cols)

    def sums(cols) -> str:
        return ", ".join(f"sum({c}) AS {c}" for c in cols)

    k5 = "AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME, YEAR, QUARTER"
    where = f"WHERE UNIQUE_CARRIER IN {listed}"
    stock_cols = ["Average_Price", "End_Price", "Start_Price", "High_Price", "Low_Price", "Volume", "Volatility",
                  "Return", "Ticker", "UNIQUE_CARRIER_NAME"]
    from skyledger.plans.market import STOCK_QUARTERLY_SQL

    block_cols = (["B1_" + c for c in ["AIRLINE_ID", "UNIQUE_CARRIER_NAME"] + MEASURES["b1"]]
                  + ["P1_2_" + c for c in ["AIRLINE_ID", "UNIQUE_CARRIER_NAME"] + MEASURES["p1_2"]]
                  + ["P6_" + c for c in ["AIRLINE_ID", "UNIQUE_CARRIER_NAME"] + MEASURES["p6"]]
                  + ["P7_" + c for c in MEASURES["p7"]] + ["P12A_" + c for c in FUEL_TOTALS]
                  + ["P1A_" + c for c in ["AIRLINE_ID", "UNIQUE_CARRIER_NAME"] + MEASURES["p1a"]]
                  + ["T1_" + c for c in ["AIRLINE_ID", "UNIQUE_CARRIER_NAME"] + MEASURES["t1"]]
                  + ["T2_" + c for c in MEASURES["t2"]] + ["STOCK_" + c for c in stock_cols])
    ties = ", ".join(f"{c} ASC NULLS FIRST" for c in block_cols)
    return f"""
WITH b1 AS (SELECT {', '.join(KEEP_LISTS['b1'])} FROM sched_b1 {where}),
p12 AS (SELECT {k5}, {sums(MEASURES['p1_2'])} FROM sched_p1_2 {where} GROUP BY ALL),
p6 AS (SELECT {k5}, {sums(MEASURES['p6'])} FROM sched_p6 {where} GROUP BY ALL),
p7 AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, {sums(MEASURES['p7'])} FROM sched_p7 {where} GROUP BY ALL),
p12a AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, {sums(FUEL_TOTALS)} FROM sched_p12a {where} GROUP BY ALL),
p1a AS (SELECT AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME, YEAR, (MONTH - 1) // 3 + 1 AS QUARTER,
               {', '.join(f'round(avg({c})) AS {c}' for c in MEASURES['p1a'])} FROM sched_p1a {where} GROUP BY ALL),
t1 AS (SELECT AIRLINE_ID, UNIQUE_CARRIER, UNIQUE_CARRIER_NAME, YEAR, (MONTH - 1) // 3 + 1 AS QUARTER,
              {sums(MEASURES['t1'])} FROM sched_t1 {where} GROUP BY ALL),
t2 AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, {sums(MEASURES['t2'])} FROM sched_t2 {where} GROUP BY ALL),
st AS (SELECT * FROM ({STOCK_QUARTERLY_SQL}) {where}),
m AS (
  SELECT b1.UNIQUE_CARRIER, b1.YEAR, b1.QUARTER,
         {prefixed('b1', 'B1', ['AIRLINE_ID', 'UNIQUE_CARRIER_NAME'] + MEASURES['b1'])},
         {prefixed('p12', 'P1_2', ['AIRLINE_ID', 'UNIQUE_CARRIER_NAME'] + MEASURES['p1_2'])},
         {prefixed('p6', 'P6', ['AIRLINE_ID', 'UNIQUE_CARRIER_NAME'] + MEASURES['p6'])},
         {prefixed('p7', 'P7', MEASURES['p7'])},
         {prefixed('p12a', 'P12A', FUEL_TOTALS)},
         {prefixed('p1a', 'P1A', ['AIRLINE_ID', 'UNIQUE_CARRIER_NAME'] + MEASURES['p1a'])},
         {prefixed('t1', 'T1', ['AIRLINE_ID', 'UNIQUE_CARRIER_NAME'] + MEASURES['t1'])},
         {prefixed('t2', 'T2', MEASURES['t2'])},
         {prefixed('st', 'STOCK', stock_cols)}
  FROM b1
  LEFT JOIN p12 ON p12.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND p12.YEAR = b1.YEAR AND p12.QUARTER = b1.QUARTER
  LEFT JOIN p6 ON p6.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND p6.YEAR = b1.YEAR AND p6.QUARTER = b1.QUARTER
  LEFT JOIN p7 ON p7.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND p7.YEAR = b1.YEAR AND p7.QUARTER = b1.QUARTER
  LEFT JOIN p12a ON p12a.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND p12a.YEAR = b1.YEAR AND p12a.QUARTER = b1.QUARTER
  LEFT JOIN p1a ON p1a.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND p1a.YEAR = b1.YEAR AND p1a.QUARTER = b1.QUARTER
  LEFT JOIN t1 ON t1.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND t1.YEAR = b1.YEAR AND t1.QUARTER = b1.QUARTER
  LEFT JOIN t2 ON t2.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND t2.YEAR = b1.YEAR AND t2.QUARTER = b1.QUARTER
  LEFT JOIN st ON st.UNIQUE_CARRIER = b1.UNIQUE_CARRIER AND st.YEAR = b1.YEAR AND st.QUARTER = b1.QUARTER),
a AS (SELECT *, avg(P1_2_OP_REVENUES) OVER (PARTITION BY UNIQUE_CARRIER) AS avg_revenue,
             avg(P1A_EMPTOTAL) OVER (PARTITION BY UNIQUE_CARRIER) AS avg_employees FROM m)
SELECT *, CASE ntile(3) OVER (ORDER BY avg_revenue ASC NULLS FIRST, UNIQUE_CARRIER, YEAR, QUARTER, {ties})
               WHEN 1 THEN 'Small' WHEN 2 THEN 'Medium' ELSE 'Large' END AS airline_size,
          CASE WHEN UNIQUE_CARRIER IN ('AA', 'UA', 'DL') THEN 'Legacy'
               WHEN UNIQUE_CARRIER IN ('WN', 'B6', 'NK', 'F9', 'G4', 'SY') THEN 'Low-Cost'
               WHEN UNIQUE_CARRIER IN ('OO', 'YV') THEN 'Regional'
               WHEN UNIQUE_CARRIER IN ('AS', 'HA') THEN 'Regional Legacy'
               WHEN UNIQUE_CARRIER = '8C' THEN 'Cargo' ELSE 'Other' END AS carrier_type
FROM a
"""


BUILD_PANEL_SQL = _panel_sql()

PANEL_KEY_CHECK_SQL = f"""
SELECT UNIQUE_CARRIER, YEAR, QUARTER, count(*) AS rows FROM ({BUILD_PANEL_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

METRIC_PRICE_CORRELATION_SQL = f"""
WITH p AS ({BUILD_PANEL_SQL}),
l AS (SELECT UNIQUE_CARRIER, STOCK_Average_Price AS y, metric, x FROM p
      UNPIVOT INCLUDE NULLS (x FOR metric IN ({', '.join(CORRELATION_METRICS)})))
SELECT UNIQUE_CARRIER, metric, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
            THEN covar_samp(x, y) / NULLIF(stddev_samp(CASE WHEN y IS NOT NULL THEN x END)
                                           * stddev_samp(CASE WHEN x IS NOT NULL THEN y END), 0) END AS correlation
FROM l GROUP BY ALL
"""
