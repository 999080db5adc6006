"""Dashboard metrics per carrier and quarter.

Shared rules, applied by the helpers at the top of this module:

* exact copies of a filed row count once (whole-row de-duplication, NULLs
  equal); restated rows, which differ in measures, count as filed;
* rows with a NULL carrier code, year or quarter are ignored;
* flows are summed first and divided afterwards; a ratio is NULL when its
  denominator is 0 or NULL;
* traffic uses one service-class level (``Z``, all services, by default),
  because subtotal classes would otherwise be added to their parts, and its
  quarter is derived from the month.

Each metric is a handful of aggregates over one or two schedules; joins are
between per-quarter rollups, never between raw filings.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import K3, LISTED_CARRIERS, ROLES
from skyledger.functions.scalar import carrier_type, quarter_of_month, ratio
from skyledger.functions.sqltext import ident, literal
from skyledger.operators.projections import dedup_keyed, remove_copies
from skyledger.operators.rollups import sum_by
from skyledger.operators.sets import slice_by
from skyledger.operators.windows import period_change
from skyledger.sources.tables import load_table


# ---------------------------------------------------------------- helpers

def quarter_sums(df: DataFrame, measures: Iterable[str], keys: Sequence[str] = K3) -> DataFrame:
    """De-duplicated rows with all keys present, measures summed per key."""
    return sum_by(dedup_keyed(df, keys), keys, list(measures))


def class_traffic(t1: DataFrame, service_class: str = "Z") -> DataFrame:
    """ASM and RPM per carrier and month-derived quarter for one service class."""
    # The class filter is pushed below the de-duplication by the optimizer.
    rows = remove_copies(t1).where(F.col("SERVICE_CLASS") == service_class)
    rows = rows.withColumn("QUARTER", quarter_of_month("MONTH"))
    rows = rows.where(F.col("UNIQUE_CARRIER").isNotNull() & F.col("YEAR").isNotNull() & F.col("QUARTER").isNotNull())
    return rows.groupBy(*K3).agg(F.sum("AVL_SEAT_MILES_320").alias("ASM"), F.sum("REV_PAX_MILES_140").alias("RPM"))


def monthly_headcount(p1a: DataFrame, measures: Sequence[str] = ("EMPTOTAL",)) -> DataFrame:
    """Headcounts summed per carrier, year and month (exact copies once), with the quarter."""
    rows = dedup_keyed(p1a, ("UNIQUE_CARRIER", "YEAR", "MONTH"))
    monthly = rows.groupBy("UNIQUE_CARRIER", "YEAR", "MONTH").agg(*[F.sum(m).alias(m) for m in measures])
    return monthly.withColumn("QUARTER", quarter_of_month("MONTH"))


def quarterly_employees(p1a: DataFrame, measure: str = "EMPTOTAL") -> DataFrame:
    """Mean of the quarter's monthly headcounts that exist."""
    monthly = monthly_headcount(p1a, (measure,))
    return monthly.groupBy(*K3).agg(F.avg(measure).alias("employees"))


def long_items(df: DataFrame, keys: Sequence[str], items: Sequence[tuple], value_name: str = "amount") -> DataFrame:
    """Unpivot with ``stack``: one row per key and item.

    ``items`` holds (labels dict, amount expression text, total expression
    text or None); every item has the same label names.
    """
    labels = list(items[0][0])
    values = []
    for item_labels, amount, total in items:
        values += [literal(item_labels[k]) for k in labels]
        values += [f"CAST({amount} AS DOUBLE)", f"CAST({total or 'NULL'} AS DOUBLE)"]
    names = ", ".join(labels + [value_name, "__total"])
    return df.selectExpr(*[ident(k) for k in keys], f"stack({len(items)}, {', '.join(values)}) AS ({names})")


def _sum_text(names) -> str:
    """Plain sum of columns as text: NULL when any term is NULL."""
    return "(" + " + ".join(ident(n) for n in names) + ")"


def _sched(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, f"sched_{name}")


# ---------------------------------------------------------------- income and balance sheet

def revenue_trend(p1_2: DataFrame) -> DataFrame:
    """Operating revenue per quarter with change and growth on the previous calendar quarter."""
    sums = quarter_sums(p1_2, ["OP_REVENUES"])
    return period_change(sums, "OP_REVENUES", "revenue_change", "revenue_growth")


def revenue_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_trend(_sched(spark, root, "p1_2"))


def debt_to_equity(b1: DataFrame) -> DataFrame:
    """Long-term debt over shareholders' equity; negative equity keeps its sign, zero gives NULL."""
    sums = quarter_sums(b1, ["LONG_TERM_DEBT", "SH_HLD_EQUITY"])
    return sums.withColumn("debt_to_equity", ratio("LONG_TERM_DEBT", "SH_HLD_EQUITY"))


def debt_to_equity_job(spark: SparkSession, root: str) -> DataFrame:
    return debt_to_equity(_sched(spark, root, "b1"))


def profit_margin(p1_2: DataFrame) -> DataFrame:
    """Net income and net income over operating revenue."""
    sums = quarter_sums(p1_2, ["NET_INCOME", "OP_REVENUES"])
    return sums.withColumn("profit_margin", ratio("NET_INCOME", "OP_REVENUES"))


def profit_margin_job(spark: SparkSession, root: str) -> DataFrame:
    return profit_margin(_sched(spark, root, "p1_2"))


def operating_margin(p1_2: DataFrame) -> DataFrame:
    """Operating profit over operating revenue."""
    sums = quarter_sums(p1_2, ["OP_PROFIT_LOSS", "OP_REVENUES"])
    return sums.withColumn("operating_margin", ratio("OP_PROFIT_LOSS", "OP_REVENUES"))


def operating_margin_job(spark: SparkSession, root: str) -> DataFrame:
    return operating_margin(_sched(spark, root, "p1_2"))


def debt_vs_cash(b1: DataFrame) -> DataFrame:
    """Long-term debt, cash and net debt (debt minus cash)."""
    sums = quarter_sums(b1, ["LONG_TERM_DEBT", "CASH"])
    return sums.withColumn("net_debt", F.col("LONG_TERM_DEBT") - F.col("CASH"))


def debt_vs_cash_job(spark: SparkSession, root: str) -> DataFrame:
    return debt_vs_cash(_sched(spark, root, "b1"))


REVENUE_ITEMS = ("TRANS_REV_PAX", "PROP_BAG", "RES_CANCEL_FEES")
EXPENSE_ITEMS = ("FLYING_OPS", "MAINTENANCE", "PAX_SERVICE")


def revenue_expense_breakdown(p1_2: DataFrame) -> DataFrame:
    """Main revenue and expense items as shares of their totals, with an OTHER remainder per side."""
    sums = quarter_sums(p1_2, list(REVENUE_ITEMS) + ["OP_REVENUES"] + list(EXPENSE_ITEMS) + ["OP_EXPENSES"])
    items = []
    for side, parts, total in (("revenue", REVENUE_ITEMS, "OP_REVENUES"), ("expense", EXPENSE_ITEMS, "OP_EXPENSES")):
        for p in parts:
            items.append(({"side": side, "item": p}, ident(p), ident(total)))
        items.append(({"side": side, "item": "OTHER"}, f"{ident(total)} - {_sum_text(parts)}", ident(total)))
    long = long_items(sums, K3, items)
    return long.select(*K3, "side", "item", "amount", ratio("amount", "__total").alias("share"))


def revenue_expense_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return revenue_expense_breakdown(_sched(spark, root, "p1_2"))


def slice_income(p1_2: DataFrame, carriers: Iterable[str] | None = None, years: tuple[int, int] | None = None,
                 regions: Iterable[str] | None = None) -> DataFrame:
    """Operating revenue and expenses per quarter for chosen carriers, years and regions.

    The filters run before the rollup (which removes REGION) and reach the
    Parquet scan as pushed predicates.
    """
    return quarter_sums(slice_by(p1_2, carriers, years, regions), ["OP_REVENUES", "OP_EXPENSES"])


def slice_income_job(spark: SparkSession, root: str) -> DataFrame:
    return slice_income(_sched(spark, root, "p1_2"), ["WN", "AA", "DL"], (2015, 2019), ["D"])


def drill_down(df: DataFrame, levels: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Totals at every level of a hierarchy (a ROLLUP); ``level`` counts the grouped columns."""
    level = F.lit(len(levels)) - sum(F.grouping(c) for c in levels)
    return df.rollup(*levels).agg(*[F.sum(m).alias(m) for m in measures], level.cast("int").alias("level"))


def drill_down_revenue(p1_2: DataFrame) -> DataFrame:
    """Operating revenue at carrier, carrier-year, carrier-quarter and carrier-quarter-region level, plus the total."""
    rows = dedup_keyed(p1_2, K3)
    out = drill_down(rows, ["UNIQUE_CARRIER", "YEAR", "QUARTER", "REGION"], ["OP_REVENUES"])
    return out.select("level", "UNIQUE_CARRIER", "YEAR", "QUARTER", "REGION", "OP_REVENUES")


def drill_down_expenses(p7: DataFrame) -> DataFrame:
    """Total operating expense at the levels of `drill_down_revenue`."""
    out = drill_down(dedup_keyed(p7, K3), ["UNIQUE_CARRIER", "YEAR", "QUARTER", "REGION"], ["TOTAL_OP_EXPENSE"])
    return out.select("level", "UNIQUE_CARRIER", "YEAR", "QUARTER", "REGION", "TOTAL_OP_EXPENSE")


def drill_down_expenses_job(spark: SparkSession, root: str) -> DataFrame:
    return drill_down_expenses(_sched(spark, root, "p7"))


def drill_down_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return drill_down_revenue(_sched(spark, root, "p1_2"))


def carrier_type_quarterly(p1_2: DataFrame) -> DataFrame:
    """Revenue, expense and operating margin per business model and quarter."""
    rows = dedup_keyed(p1_2, K3).withColumn("carrier_type", carrier_type("UNIQUE_CARRIER"))
    out = rows.groupBy("carrier_type", "YEAR", "QUARTER").agg(
        F.count_distinct("UNIQUE_CARRIER").alias("carriers"),
        *[F.sum(m).alias(m) for m in ("OP_REVENUES", "OP_EXPENSES", "OP_PROFIT_LOSS")])
    return out.withColumn("operating_margin", ratio("OP_PROFIT_LOSS", "OP_REVENUES"))


def carrier_type_quarterly_job(spark: SparkSession, root: str) -> DataFrame:
    return carrier_type_quarterly(_sched(spark, root, "p1_2"))


# ---------------------------------------------------------------- labor

def per_employee(p1_2: DataFrame, p1a: DataFrame) -> DataFrame:
    """Operating revenue and expense per employee (mean monthly headcount of the quarter)."""
    sums = quarter_sums(p1_2, ["OP_REVENUES", "OP_EXPENSES"])
    out = sums.join(quarterly_employees(p1a), list(K3), "left")
    return out.select(*K3, "OP_REVENUES", "OP_EXPENSES", "employees",
                      ratio("OP_REVENUES", "employees").alias("revenue_per_employee"),
                      ratio("OP_EXPENSES", "employees").alias("expense_per_employee"))


def per_employee_job(spark: SparkSession, root: str) -> DataFrame:
    return per_employee(_sched(spark, root, "p1_2"), _sched(spark, root, "p1a"))


HEADCOUNTS = ("EMPFULL", "EMPPART", "EMPTOTAL")


def headcount_trend(p1a: DataFrame) -> DataFrame:
    """Full-time, part-time and total headcount per quarter in long form (rounded monthly means)."""
    monthly = monthly_headcount(p1a, HEADCOUNTS)
    q = monthly.groupBy(*K3).agg(*[F.round(F.avg(m), 0).alias(m) for m in HEADCOUNTS])
    items = [({"measure": m}, ident(m), None) for m in HEADCOUNTS]
    return long_items(q, K3, items, "headcount").select(*K3, "measure", "headcount")


def headcount_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return headcount_trend(_sched(spark, root, "p1a"))


def turnover_retention(p1a: DataFrame, measure: str = "EMPTOTAL") -> DataFrame:
    """Proxy turnover: summed month-on-month headcount falls over the quarter's mean headcount.

    Only falls between adjacent calendar months with both headcounts present
    count.  The per-carrier window holds one row per month.
    """
    from pyspark.sql import Window
    from skyledger.functions.scalar import month_index

    monthly = monthly_headcount(p1a, (measure,)).where(F.col(measure).isNotNull())
    idx = month_index("YEAR", "MONTH")
    w = Window.partitionBy("UNIQUE_CARRIER").orderBy(idx)
    prev = F.when(F.lag(idx).over(w) == idx - 1, F.lag(measure).over(w))
    monthly = monthly.withColumn("__fall", F.greatest(prev - F.col(measure), F.lit(0.0)))
    q = monthly.groupBy(*K3).agg(F.coalesce(F.sum("__fall"), F.lit(0.0)).alias("falls"),
                                 F.avg(measure).alias("avg_headcount"))
    q = q.withColumn("turnover_rate", ratio("falls", "avg_headcount"))
    return q.withColumn("retention_rate", 1 - F.col("turnover_rate"))


def turnover_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return turnover_retention(_sched(spark, root, "p1a"))


def role_distribution(p10: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Share of a carrier-year's staff in each labor category (shares of the non-NULL roles sum to 1)."""
    keys = ("UNIQUE_CARRIER", "YEAR")
    sums = quarter_sums(p10, roles, keys)
    any_present = " OR ".join(f"{ident(r)} IS NOT NULL" for r in roles)
    total = f"CASE WHEN {any_present} THEN {' + '.join(f'coalesce({ident(r)}, 0)' for r in roles)} END"
    items = [({"role": r}, ident(r), total) for r in roles]
    long = long_items(sums, keys, items, "employees")
    return long.select(*keys, "role", "employees", ratio("employees", "__total").alias("share"))


def role_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return role_distribution(_sched(spark, root, "p10"))


COMPENSATION_PARTS = ("SALARIES_FLIGHT", "SALARIES_MAINT", "SALARIES_TRAFFIC", "BENEFITS_PERSONNEL",
                      "BENEFITS_PENSIONS")


def compensation_breakdown(p6: DataFrame) -> DataFrame:
    """Salary and benefit components as shares of total compensation, with an OTHER remainder."""
    sums = quarter_sums(p6, list(COMPENSATION_PARTS) + ["SALARIES_BENEFITS"])
    total = ident("SALARIES_BENEFITS")
    items = [({"component": c}, ident(c), total) for c in COMPENSATION_PARTS]
    items.append(({"component": "OTHER"}, f"{total} - {_sum_text(COMPENSATION_PARTS)}", total))
    long = long_items(sums, K3, items)
    return long.select(*K3, "component", "amount", ratio("amount", "__total").alias("share"))


def compensation_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return compensation_breakdown(_sched(spark, root, "p6"))


# ---------------------------------------------------------------- capacity and unit metrics

def asm_vs_rpm(t1: DataFrame, service_class: str = "Z") -> DataFrame:
    """Available seat miles, revenue passenger miles and the empty seat miles between them."""
    t = class_traffic(t1, service_class)
    return t.withColumn("empty_seat_miles", F.col("ASM") - F.col("RPM"))


def asm_vs_rpm_job(spark: SparkSession, root: str) -> DataFrame:
    return asm_vs_rpm(_sched(spark, root, "t1"))


def load_factor(t1: DataFrame, service_class: str = "Z") -> DataFrame:
    """Revenue passenger miles over available seat miles."""
    return class_traffic(t1, service_class).withColumn("load_factor", ratio("RPM", "ASM"))


def load_factor_job(spark: SparkSession, root: str) -> DataFrame:
    return load_factor(_sched(spark, root, "t1"))


def _unit_base(p1_2: DataFrame, t1: DataFrame, service_class: str, money_scale: float) -> DataFrame:
    sums = quarter_sums(p1_2, ["OP_EXPENSES", "TRANS_REV_PAX"])
    out = sums.join(class_traffic(t1, service_class), list(K3), "inner")
    if money_scale != 1:
        out = out.withColumn("OP_EXPENSES", F.col("OP_EXPENSES") * money_scale)
        out = out.withColumn("TRANS_REV_PAX", F.col("TRANS_REV_PAX") * money_scale)
    return out


def casm(p1_2: DataFrame, t1: DataFrame, service_class: str = "Z", money_scale: float = 1) -> DataFrame:
    """Operating expenses per available seat mile."""
    out = _unit_base(p1_2, t1, service_class, money_scale)
    return out.select(*K3, "OP_EXPENSES", "ASM", ratio("OP_EXPENSES", "ASM").alias("casm"))


def casm_job(spark: SparkSession, root: str) -> DataFrame:
    return casm(_sched(spark, root, "p1_2"), _sched(spark, root, "t1"))


def prasm(p1_2: DataFrame, t1: DataFrame, service_class: str = "Z", money_scale: float = 1) -> DataFrame:
    """Passenger revenue per available seat mile."""
    out = _unit_base(p1_2, t1, service_class, money_scale)
    return out.select(*K3, "TRANS_REV_PAX", "ASM", ratio("TRANS_REV_PAX", "ASM").alias("prasm"))


def prasm_job(spark: SparkSession, root: str) -> DataFrame:
    return prasm(_sched(spark, root, "p1_2"), _sched(spark, root, "t1"))


def casm_vs_prasm(p1_2: DataFrame, t1: DataFrame, service_class: str = "Z", money_scale: float = 1) -> DataFrame:
    """Unit cost, unit passenger revenue and the spread (PRASM minus CASM)."""
    out = _unit_base(p1_2, t1, service_class, money_scale)
    out = out.select(*K3, ratio("OP_EXPENSES", "ASM").alias("casm"), ratio("TRANS_REV_PAX", "ASM").alias("prasm"))
    return out.withColumn("spread", F.col("prasm") - F.col("casm"))


def casm_vs_prasm_job(spark: SparkSession, root: str) -> DataFrame:
    return casm_vs_prasm(_sched(spark, root, "p1_2"), _sched(spark, root, "t1"))


# ---------------------------------------------------------------- expenses by function

def operating_expense_trend(p7: DataFrame) -> DataFrame:
    """Total operating expense per quarter with change and growth on the previous calendar quarter."""
    sums = quarter_sums(p7, ["TOTAL_OP_EXPENSE"])
    return period_change(sums, "TOTAL_OP_EXPENSE", "expense_change", "expense_growth")


def operating_expense_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return operating_expense_trend(_sched(spark, root, "p7"))


EXPENSE_TYPES = ("AIR_OP_EXPENSE", "PAX_SVC_EXPENSE", "AIR_SVC_EXPENSE", "ADMIN_EXPENSE", "DEPR_EXP_MAINT",
                 "MAINT_PROP_EQUIP", "TRAFFIC_EXP_PAX", "RES_EXP_PAX", "AD_EXP_PAX")


def expense_by_type(p7: DataFrame) -> DataFrame:
    """Functional expense items as shares of total operating expense."""
    sums = quarter_sums(p7, list(EXPENSE_TYPES) + ["TOTAL_OP_EXPENSE"])
    items = [({"item": c}, ident(c), ident("TOTAL_OP_EXPENSE")) for c in EXPENSE_TYPES]
    long = long_items(sums, K3, items)
    return long.select(*K3, "item", "amount", ratio("amount", "__total").alias("share"))


def expense_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return expense_by_type(_sched(spark, root, "p7"))


SERVICE_EXPENSE_GROUPS = (("passenger_service", ("FL_ATT_EXPENSE", "FOOD_EXPENSE")),
                          ("aircraft_service", ("LINE_SVC_EXPENSE", "LANDING_FEES")),
                          ("advertising", ("AD_EXP_PAX",)))


def service_expense_breakdown(p7: DataFrame) -> DataFrame:
    """Passenger service, aircraft service and advertising expense items, labelled by group."""
    cols = [c for _, group in SERVICE_EXPENSE_GROUPS for c in group]
    sums = quarter_sums(p7, cols)
    items = [({"expense_group": g, "item": c}, ident(c), None) for g, group in SERVICE_EXPENSE_GROUPS for c in group]
    return long_items(sums, K3, items).select(*K3, "expense_group", "item", "amount")


def service_expense_breakdown_job(spark: SparkSession, root: str) -> DataFrame:
    return service_expense_breakdown(_sched(spark, root, "p7"))


def total_vs_other_expense(p7: DataFrame) -> DataFrame:
    """Total operating expense, the part covered by the named items, and the rest."""
    sums = quarter_sums(p7, list(EXPENSE_TYPES) + ["TOTAL_OP_EXPENSE"])
    out = sums.selectExpr(*[ident(k) for k in K3], "TOTAL_OP_EXPENSE", f"{_sum_text(EXPENSE_TYPES)} AS covered")
    return out.withColumn("other_expense", F.col("TOTAL_OP_EXPENSE") - F.col("covered"))


def total_vs_other_expense_job(spark: SparkSession, root: str) -> DataFrame:
    return total_vs_other_expense(_sched(spark, root, "p7"))


# ---------------------------------------------------------------- fuel

def fuel_scheduled_split(p12a: DataFrame) -> DataFrame:
    """Scheduled gallons and cost, and the unscheduled remainder of the totals."""
    sums = quarter_sums(p12a, ["TS_GALLONS", "TOTAL_GALLONS", "TS_COST", "TOTAL_COST"])
    return sums.select(*K3, "TS_GALLONS", (F.col("TOTAL_GALLONS") - F.col("TS_GALLONS")).alias("unscheduled_gallons"),
                       "TS_COST", (F.col("TOTAL_COST") - F.col("TS_COST")).alias("unscheduled_cost"))


def fuel_scheduled_split_job(spark: SparkSession, root: str) -> DataFrame:
    return fuel_scheduled_split(_sched(spark, root, "p12a"))


def fuel_cost_per_gallon(p12a: DataFrame) -> DataFrame:
    """Total gallons, total cost and average cost per gallon."""
    sums = quarter_sums(p12a, ["TOTAL_GALLONS", "TOTAL_COST"])
    return sums.withColumn("cost_per_gallon", ratio("TOTAL_COST", "TOTAL_GALLONS"))


def fuel_cost_per_gallon_job(spark: SparkSession, root: str) -> DataFrame:
    return fuel_cost_per_gallon(_sched(spark, root, "p12a"))


def fuel_domestic_split(p12a: DataFrame) -> DataFrame:
    """Domestic and international gallons and cost with the domestic shares."""
    sums = quarter_sums(p12a, ["TDOMT_GALLONS", "TINT_GALLONS", "TDOMT_COST", "TINT_COST"])
    return sums.select(
        *K3, "TDOMT_GALLONS", "TINT_GALLONS",
        ratio("TDOMT_GALLONS", F.col("TDOMT_GALLONS") + F.col("TINT_GALLONS")).alias("domestic_gallon_share"),
        "TDOMT_COST", "TINT_COST",
        ratio("TDOMT_COST", F.col("TDOMT_COST") + F.col("TINT_COST")).alias("domestic_cost_share"))


def fuel_domestic_split_job(spark: SparkSession, root: str) -> DataFrame:
    return fuel_domestic_split(_sched(spark, root, "p12a"))


def fuel_intensity(p12a: DataFrame, t1: DataFrame, service_class: str = "Z") -> DataFrame:
    """Gallons burned per thousand available seat miles."""
    fuel = quarter_sums(p12a, ["TOTAL_GALLONS"])
    out = fuel.join(class_traffic(t1, service_class), list(K3), "inner")
    return out.select(*K3, "TOTAL_GALLONS", "ASM",
                      ratio(F.lit(1000.0) * F.col("TOTAL_GALLONS"), "ASM").alias("gallons_per_1000_asm"))


def fuel_intensity_job(spark: SparkSession, root: str) -> DataFrame:
    return fuel_intensity(_sched(spark, root, "p12a"), _sched(spark, root, "t1"))


# ---------------------------------------------------------------- scorecard

def carrier_scorecard(p1_2: DataFrame, t1: DataFrame, p12a: DataFrame, p1a: DataFrame,
                      carriers: Iterable[str] = LISTED_CARRIERS, service_class: str = "Z") -> DataFrame:
    """Headline unit metrics per listed carrier and quarter of the income schedule.

    Every input is filtered to the listed carriers before any shuffle; the
    other metrics are left-joined, so a metric is NULL when its schedule lacks
    the quarter.
    """
    codes = list(carriers)

    def listed(df: DataFrame) -> DataFrame:
        return df.where(F.col("UNIQUE_CARRIER").isin(codes))

    money = quarter_sums(listed(p1_2), ["OP_PROFIT_LOSS", "OP_REVENUES", "OP_EXPENSES", "TRANS_REV_PAX"])
    traffic = class_traffic(listed(t1), service_class)
    fuel = quarter_sums(listed(p12a), ["TOTAL_GALLONS", "TOTAL_COST"])
    staff = quarterly_employees(listed(p1a))
    out = money.join(traffic, list(K3), "left").join(fuel, list(K3), "left").join(staff, list(K3), "left")
    return out.select(*K3, ratio("OP_PROFIT_LOSS", "OP_REVENUES").alias("operating_margin"),
                      ratio("OP_EXPENSES", "ASM").alias("casm"), ratio("TRANS_REV_PAX", "ASM").alias("prasm"),
                      ratio("RPM", "ASM").alias("load_factor"),
                      ratio("TOTAL_COST", "TOTAL_GALLONS").alias("cost_per_gallon"),
                      ratio("OP_REVENUES", "employees").alias("revenue_per_employee"))


def carrier_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return carrier_scorecard(_sched(spark, root, "p1_2"), _sched(spark, root, "t1"),
                             _sched(spark, root, "p12a"), _sched(spark, root, "p1a"))


# ---------------------------------------------------------------- carrier size

def carrier_size_terciles(p1_2: DataFrame) -> DataFrame:
    """Small, Medium or Large by tercile of carriers ranked by mean quarterly operating revenue.

    The carrier table grows with the number of filers, so the ranking uses the
    distributed prefix sum rather than a single-partition window.
    """
    from skyledger.operators.windows import ntile_distributed, size_label

    quarterly = quarter_sums(p1_2, ["OP_REVENUES"])
    carriers = quarterly.groupBy("UNIQUE_CARRIER").agg(F.avg("OP_REVENUES").alias("avg_revenue"))
    order = [F.col("avg_revenue").asc_nulls_first(), F.col("UNIQUE_CARRIER").asc_nulls_first()]
    ranked = ntile_distributed(carriers, order, 3, "__bucket")
    return ranked.select("UNIQUE_CARRIER", "avg_revenue", size_label(F.col("__bucket")).alias("airline_size"))


def carrier_size_terciles_job(spark: SparkSession, root: str) -> DataFrame:
    return carrier_size_terciles(_sched(spark, root, "p1_2"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement restates a metric independently of the DataFrame code above,
# over the raw tables registered under their stored names.

def _dedup(table: str, keys: str = "UNIQUE_CARRIER IS NOT NULL AND YEAR IS NOT NULL AND QUARTER IS NOT NULL") -> str:
    return f"(SELECT DISTINCT * FROM {table} WHERE {keys})"


def _traffic_sql(service_class: str = "Z") -> str:
    return ("SELECT UNIQUE_CARRIER, YEAR, (MONTH - 1) // 3 + 1 AS QUARTER, sum(AVL_SEAT_MILES_320) AS ASM, "
            f"sum(REV_PAX_MILES_140) AS RPM FROM (SELECT DISTINCT * FROM sched_t1 WHERE SERVICE_CLASS = '{service_class}' "
            "AND UNIQUE_CARRIER IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL) GROUP BY ALL")


def _sums_sql(table: str, cols, keys: str = "UNIQUE_CARRIER, YEAR, QUARTER") -> str:
    sums = ", ".join(f"sum({c}) AS {c}" for c in cols)
    return f"SELECT {keys}, {sums} FROM {_dedup(table)} GROUP BY ALL"


REVENUE_TREND_SQL = f"""
WITH s AS ({_sums_sql('sched_p1_2', ['OP_REVENUES'])})
SELECT a.UNIQUE_CARRIER, a.YEAR, a.QUARTER, a.OP_REVENUES,
       a.OP_REVENUES - p.OP_REVENUES AS revenue_change,
       (a.OP_REVENUES - p.OP_REVENUES) / NULLIF(p.OP_REVENUES, 0) AS revenue_growth
FROM s a LEFT JOIN s p
  ON p.UNIQUE_CARRIER = a.UNIQUE_CARRIER AND p.YEAR * 4 + p.QUARTER = a.YEAR * 4 + a.QUARTER - 1
"""

OPERATING_EXPENSE_TREND_SQL = f"""
WITH s AS ({_sums_sql('sched_p7', ['TOTAL_OP_EXPENSE'])})
SELECT a.UNIQUE_CARRIER, a.YEAR, a.QUARTER, a.TOTAL_OP_EXPENSE,
       a.TOTAL_OP_EXPENSE - p.TOTAL_OP_EXPENSE AS expense_change,
       (a.TOTAL_OP_EXPENSE - p.TOTAL_OP_EXPENSE) / NULLIF(p.TOTAL_OP_EXPENSE, 0) AS expense_growth
FROM s a LEFT JOIN s p
  ON p.UNIQUE_CARRIER = a.UNIQUE_CARRIER AND p.YEAR * 4 + p.QUARTER = a.YEAR * 4 + a.QUARTER - 1
"""

DEBT_TO_EQUITY_SQL = f"""
SELECT *, LONG_TERM_DEBT / NULLIF(SH_HLD_EQUITY, 0) AS debt_to_equity
FROM ({_sums_sql('sched_b1', ['LONG_TERM_DEBT', 'SH_HLD_EQUITY'])})
"""

PROFIT_MARGIN_SQL = f"""
SELECT *, NET_INCOME / NULLIF(OP_REVENUES, 0) AS profit_margin
FROM ({_sums_sql('sched_p1_2', ['NET_INCOME', 'OP_REVENUES'])})
"""

OPERATING_MARGIN_SQL = f"""
SELECT *, OP_PROFIT_LOSS / NULLIF(OP_REVENUES, 0) AS operating_margin
FROM ({_sums_sql('sched_p1_2', ['OP_PROFIT_LOSS', 'OP_REVENUES'])})
"""

DEBT_VS_CASH_SQL = f"""
SELECT *, LONG_TERM_DEBT - CASH AS net_debt FROM ({_sums_sql('sched_b1', ['LONG_TERM_DEBT', 'CASH'])})
"""

REVENUE_EXPENSE_BREAKDOWN_SQL = f"""
WITH s AS ({_sums_sql('sched_p1_2', list(REVENUE_ITEMS) + ['OP_REVENUES'] + list(EXPENSE_ITEMS) + ['OP_EXPENSES'])}),
items AS (
  SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'revenue' AS side, 'TRANS_REV_PAX' AS item, TRANS_REV_PAX AS amount, OP_REVENUES AS total FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'revenue', 'PROP_BAG', PROP_BAG, OP_REVENUES FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'revenue', 'RES_CANCEL_FEES', RES_CANCEL_FEES, OP_REVENUES FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'revenue', 'OTHER',
                   OP_REVENUES - (TRANS_REV_PAX + PROP_BAG + RES_CANCEL_FEES), OP_REVENUES FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'expense', 'FLYING_OPS', FLYING_OPS, OP_EXPENSES FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'expense', 'MAINTENANCE', MAINTENANCE, OP_EXPENSES FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'expense', 'PAX_SERVICE', PAX_SERVICE, OP_EXPENSES FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'expense', 'OTHER',
                   OP_EXPENSES - (FLYING_OPS + MAINTENANCE + PAX_SERVICE), OP_EXPENSES FROM s)
SELECT UNIQUE_CARRIER, YEAR, QUARTER, side, item, amount, amount / NULLIF(total, 0) AS share FROM items
"""

SLICE_INCOME_SQL = """
SELECT UNIQUE_CARRIER, YEAR, QUARTER, sum(OP_REVENUES) AS OP_REVENUES, sum(OP_EXPENSES) AS OP_EXPENSES
FROM (SELECT DISTINCT * FROM sched_p1_2
      WHERE UNIQUE_CARRIER IN ('WN', 'AA', 'DL') AND YEAR BETWEEN 2015 AND 2019 AND REGION IN ('D')
        AND QUARTER IS NOT NULL)
GROUP BY ALL
"""

DRILL_DOWN_REVENUE_SQL = f"""
WITH r AS {_dedup('sched_p1_2')}
SELECT 0 AS level, NULL::VARCHAR AS UNIQUE_CARRIER, NULL::INTEGER AS YEAR, NULL::INTEGER AS QUARTER,
       NULL::VARCHAR AS REGION, sum(OP_REVENUES) AS OP_REVENUES FROM r
UNION ALL SELECT 1, UNIQUE_CARRIER, NULL, NULL, NULL, sum(OP_REVENUES) FROM r GROUP BY UNIQUE_CARRIER
UNION ALL SELECT 2, UNIQUE_CARRIER, YEAR, NULL, NULL, sum(OP_REVENUES) FROM r GROUP BY UNIQUE_CARRIER, YEAR
UNION ALL SELECT 3, UNIQUE_CARRIER, YEAR, QUARTER, NULL, sum(OP_REVENUES) FROM r GROUP BY UNIQUE_CARRIER, YEAR, QUARTER
UNION ALL SELECT 4, UNIQUE_CARRIER, YEAR, QUARTER, REGION, sum(OP_REVENUES) FROM r
          GROUP BY UNIQUE_CARRIER, YEAR, QUARTER, REGION
"""

CARRIER_TYPE_QUARTERLY_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN UNIQUE_CARRIER IN ('AA', 'UA', 'DL') THEN 'Legacy'
                 WHEN UNIQUE_CARRIER IN ('WN', 'B6', 'NK', 'F9', 'G4', 'SY') THEN 'Low-Cost'
                 WHEN UNIQUE_CARRIER IN ('OO', 'YV') THEN 'Regional'
                 WHEN UNIQUE_CARRIER IN ('AS', 'HA') THEN 'Regional Legacy'
                 WHEN UNIQUE_CARRIER = '8C' THEN 'Cargo' ELSE 'Other' END AS carrier_type
  FROM {_dedup('sched_p1_2')})
SELECT carrier_type, YEAR, QUARTER, count(DISTINCT UNIQUE_CARRIER) AS carriers,
       sum(OP_REVENUES) AS OP_REVENUES, sum(OP_EXPENSES) AS OP_EXPENSES, sum(OP_PROFIT_LOSS) AS OP_PROFIT_LOSS,
       sum(OP_PROFIT_LOSS) / NULLIF(sum(OP_REVENUES), 0) AS operating_margin
FROM r GROUP BY ALL
"""

_MONTHLY_SQL = """
SELECT UNIQUE_CARRIER, YEAR, MONTH, (MONTH - 1) // 3 + 1 AS QUARTER,
       sum(EMPFULL) AS EMPFULL, sum(EMPPART) AS EMPPART, sum(EMPTOTAL) AS EMPTOTAL
FROM (SELECT DISTINCT * FROM sched_p1a WHERE UNIQUE_CARRIER IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL)
GROUP BY UNIQUE_CARRIER, YEAR, MONTH
"""

PER_EMPLOYEE_SQL = f"""
WITH s AS ({_sums_sql('sched_p1_2', ['OP_REVENUES', 'OP_EXPENSES'])}),
m AS ({_MONTHLY_SQL}),
e AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, avg(EMPTOTAL) AS employees FROM m GROUP BY ALL)
SELECT s.UNIQUE_CARRIER, s.YEAR, s.QUARTER, OP_REVENUES, OP_EXPENSES, employees,
       OP_REVENUES / NULLIF(employees, 0) AS revenue_per_employee,
       OP_EXPENSES / NULLIF(employees, 0) AS expense_per_employee
FROM s LEFT JOIN e USING (UNIQUE_CARRIER, YEAR, QUARTER)
"""

HEADCOUNT_TREND_SQL = f"""
WITH m AS ({_MONTHLY_SQL})
SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'EMPFULL' AS measure, round(avg(EMPFULL)) AS headcount FROM m GROUP BY ALL
UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'EMPPART', round(avg(EMPPART)) FROM m GROUP BY ALL
UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'EMPTOTAL', round(avg(EMPTOTAL)) FROM m GROUP BY ALL
"""

TURNOVER_RETENTION_SQL = f"""
WITH m AS (SELECT * FROM ({_MONTHLY_SQL}) WHERE EMPTOTAL IS NOT NULL),
f AS (SELECT a.UNIQUE_CARRIER, a.YEAR, a.QUARTER, a.EMPTOTAL,
             CASE WHEN p.EMPTOTAL IS NULL THEN NULL ELSE greatest(p.EMPTOTAL - a.EMPTOTAL, 0) END AS fall
      FROM m a LEFT JOIN m p ON p.UNIQUE_CARRIER = a.UNIQUE_CARRIER
                             AND p.YEAR * 12 + p.MONTH = a.YEAR * 12 + a.MONTH - 1),
q AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, coalesce(sum(fall), 0) AS falls, avg(EMPTOTAL) AS avg_headcount
      FROM f GROUP BY ALL)
SELECT *, falls / NULLIF(avg_headcount, 0) AS turnover_rate, 1 - falls / NULLIF(avg_headcount, 0) AS retention_rate
FROM q
"""

ROLE_DISTRIBUTION_SQL = """
WITH s AS (
  SELECT UNIQUE_CARRIER, YEAR, sum(EMP_MANAGEMENT) AS EMP_MANAGEMENT, sum(EMP_PILOTS) AS EMP_PILOTS,
         sum(EMP_OTHER_FLIGHT) AS EMP_OTHER_FLIGHT, sum(EMP_PAX_SERVICE) AS EMP_PAX_SERVICE,
         sum(EMP_MAINTENANCE) AS EMP_MAINTENANCE, sum(EMP_HANDLING) AS EMP_HANDLING, sum(EMP_OTHER) AS EMP_OTHER
  FROM (SELECT DISTINCT * FROM sched_p10 WHERE UNIQUE_CARRIER IS NOT NULL AND YEAR IS NOT NULL) GROUP BY ALL),
l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (employees FOR role IN (EMP_MANAGEMENT, EMP_PILOTS, EMP_OTHER_FLIGHT,
      EMP_PAX_SERVICE, EMP_MAINTENANCE, EMP_HANDLING, EMP_OTHER)))
SELECT UNIQUE_CARRIER, YEAR, role, employees,
       employees / NULLIF(sum(employees) OVER (PARTITION BY UNIQUE_CARRIER, YEAR), 0) AS share
FROM l
"""

COMPENSATION_BREAKDOWN_SQL = f"""
WITH s AS ({_sums_sql('sched_p6', list(COMPENSATION_PARTS) + ['SALARIES_BENEFITS'])}),
l AS (
  SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'SALARIES_FLIGHT' AS component, SALARIES_FLIGHT AS amount, SALARIES_BENEFITS AS total FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'SALARIES_MAINT', SALARIES_MAINT, SALARIES_BENEFITS FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'SALARIES_TRAFFIC', SALARIES_TRAFFIC, SALARIES_BENEFITS FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'BENEFITS_PERSONNEL', BENEFITS_PERSONNEL, SALARIES_BENEFITS FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'BENEFITS_PENSIONS', BENEFITS_PENSIONS, SALARIES_BENEFITS FROM s
  UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'OTHER', SALARIES_BENEFITS - (SALARIES_FLIGHT + SALARIES_MAINT
                   + SALARIES_TRAFFIC + BENEFITS_PERSONNEL + BENEFITS_PENSIONS), SALARIES_BENEFITS FROM s)
SELECT UNIQUE_CARRIER, YEAR, QUARTER, component, amount, amount / NULLIF(total, 0) AS share FROM l
"""

ASM_VS_RPM_SQL = f"SELECT *, ASM - RPM AS empty_seat_miles FROM ({_traffic_sql()})"
LOAD_FACTOR_SQL = f"SELECT *, RPM / NULLIF(ASM, 0) AS load_factor FROM ({_traffic_sql()})"

CASM_SQL = f"""
SELECT s.UNIQUE_CARRIER, s.YEAR, s.QUARTER, OP_EXPENSES, ASM, OP_EXPENSES / NULLIF(ASM, 0) AS casm
FROM ({_sums_sql('sched_p1_2', ['OP_EXPENSES'])}) s JOIN ({_traffic_sql()}) t USING (UNIQUE_CARRIER, YEAR, QUARTER)
"""

PRASM_SQL = f"""
SELECT s.UNIQUE_CARRIER, s.YEAR, s.QUARTER, TRANS_REV_PAX, ASM, TRANS_REV_PAX / NULLIF(ASM, 0) AS prasm
FROM ({_sums_sql('sched_p1_2', ['TRANS_REV_PAX'])}) s JOIN ({_traffic_sql()}) t USING (UNIQUE_CARRIER, YEAR, QUARTER)
"""

CASM_VS_PRASM_SQL = f"""
SELECT s.UNIQUE_CARRIER, s.YEAR, s.QUARTER, OP_EXPENSES / NULLIF(ASM, 0) AS casm,
       TRANS_REV_PAX / NULLIF(ASM, 0) AS prasm,
       TRANS_REV_PAX / NULLIF(ASM, 0) - OP_EXPENSES / NULLIF(ASM, 0) AS spread
FROM ({_sums_sql('sched_p1_2', ['OP_EXPENSES', 'TRANS_REV_PAX'])}) s
JOIN ({_traffic_sql()}) t USING (UNIQUE_CARRIER, YEAR, QUARTER)
"""

EXPENSE_BY_TYPE_SQL = f"""
WITH s AS ({_sums_sql('sched_p7', list(EXPENSE_TYPES) + ['TOTAL_OP_EXPENSE'])}),
l AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (amount FOR item IN ({', '.join(EXPENSE_TYPES)})))
SELECT UNIQUE_CARRIER, YEAR, QUARTER, item, amount, amount / NULLIF(TOTAL_OP_EXPENSE, 0) AS share FROM l
"""

SERVICE_EXPENSE_BREAKDOWN_SQL = f"""
WITH s AS ({_sums_sql('sched_p7', ['FL_ATT_EXPENSE', 'FOOD_EXPENSE', 'LINE_SVC_EXPENSE', 'LANDING_FEES', 'AD_EXP_PAX'])})
SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'passenger_service' AS expense_group, 'FL_ATT_EXPENSE' AS item, FL_ATT_EXPENSE AS amount FROM s
UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'passenger_service', 'FOOD_EXPENSE', FOOD_EXPENSE FROM s
UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'aircraft_service', 'LINE_SVC_EXPENSE', LINE_SVC_EXPENSE FROM s
UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'aircraft_service', 'LANDING_FEES', LANDING_FEES FROM s
UNION ALL SELECT UNIQUE_CARRIER, YEAR, QUARTER, 'advertising', 'AD_EXP_PAX', AD_EXP_PAX FROM s
"""

TOTAL_VS_OTHER_EXPENSE_SQL = f"""
WITH s AS ({_sums_sql('sched_p7', list(EXPENSE_TYPES) + ['TOTAL_OP_EXPENSE'])})
SELECT UNIQUE_CARRIER, YEAR, QUARTER, TOTAL_OP_EXPENSE, {' + '.join(EXPENSE_TYPES)} AS covered,
       TOTAL_OP_EXPENSE - ({' + '.join(EXPENSE_TYPES)}) AS other_expense
FROM s
"""

FUEL_SCHEDULED_SPLIT_SQL = f"""
SELECT UNIQUE_CARRIER, YEAR, QUARTER, TS_GALLONS, TOTAL_GALLONS - TS_GALLONS AS unscheduled_gallons,
       TS_COST, TOTAL_COST - TS_COST AS unscheduled_cost
FROM ({_sums_sql('sched_p12a', ['TS_GALLONS', 'TOTAL_GALLONS', 'TS_COST', 'TOTAL_COST'])})
"""

FUEL_COST_PER_GALLON_SQL = f"""
SELECT *, TOTAL_COST / NULLIF(TOTAL_GALLONS, 0) AS cost_per_gallon
FROM ({_sums_sql('sched_p12a', ['TOTAL_GALLONS', 'TOTAL_COST'])})
"""

FUEL_DOMESTIC_SPLIT_SQL = f"""
SELECT UNIQUE_CARRIER, YEAR, QUARTER, TDOMT_GALLONS, TINT_GALLONS,
       TDOMT_GALLONS / NULLIF(TDOMT_GALLONS + TINT_GALLONS, 0) AS domestic_gallon_share,
       TDOMT_COST, TINT_COST, TDOMT_COST / NULLIF(TDOMT_COST + TINT_COST, 0) AS domestic_cost_share
FROM ({_sums_sql('sched_p12a', ['TDOMT_GALLONS', 'TINT_GALLONS', 'TDOMT_COST', 'TINT_COST'])})
"""

FUEL_INTENSITY_SQL = f"""
SELECT f.UNIQUE_CARRIER, f.YEAR, f.QUARTER, TOTAL_GALLONS, ASM,
       1000 * TOTAL_GALLONS / NULLIF(ASM, 0) AS gallons_per_1000_asm
FROM ({_sums_sql('sched_p12a', ['TOTAL_GALLONS'])}) f JOIN ({_traffic_sql()}) t USING (UNIQUE_CARRIER, YEAR, QUARTER)
"""

_LISTED = "('8C', 'AA', 'AS', 'B6', 'DL', 'F9', 'G4', 'HA', 'NK', 'OO', 'SY', 'UA', 'WN', 'YV')"
CARRIER_SCORECARD_SQL = f"""
WITH s AS ({_sums_sql('sched_p1_2', ['OP_PROFIT_LOSS', 'OP_REVENUES', 'OP_EXPENSES', 'TRANS_REV_PAX'])}),
t AS ({_traffic_sql()}),
f AS ({_sums_sql('sched_p12a', ['TOTAL_GALLONS', 'TOTAL_COST'])}),
e AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, avg(EMPTOTAL) AS employees FROM ({_MONTHLY_SQL}) GROUP BY ALL)
SELECT s.UNIQUE_CARRIER, s.YEAR, s.QUARTER,
       OP_PROFIT_LOSS / NULLIF(OP_REVENUES, 0) AS operating_margin, OP_EXPENSES / NULLIF(ASM, 0) AS casm,
       TRANS_REV_PAX / NULLIF(ASM, 0) AS prasm, RPM / NULLIF(ASM, 0) AS load_factor,
       TOTAL_COST / NULLIF(TOTAL_GALLONS, 0) AS cost_per_gallon, OP_REVENUES / NULLIF(employees, 0) AS revenue_per_employee
FROM s LEFT JOIN t USING (UNIQUE_CARRIER, YEAR, QUARTER) LEFT JOIN f USING (UNIQUE_CARRIER, YEAR, QUARTER)
     LEFT JOIN e USING (UNIQUE_CARRIER, YEAR, QUARTER)
WHERE s.UNIQUE_CARRIER IN {_LISTED}
"""

CARRIER_SIZE_TERCILES_SQL = f"""
WITH q AS ({_sums_sql('sched_p1_2', ['OP_REVENUES'])}),
c AS (SELECT UNIQUE_CARRIER, avg(OP_REVENUES) AS avg_revenue FROM q GROUP BY 1)
SELECT UNIQUE_CARRIER, avg_revenue,
       CASE ntile(3) OVER (ORDER BY avg_revenue ASC NULLS FIRST, UNIQUE_CARRIER ASC NULLS FIRST)
            WHEN 1 THEN 'Small' WHEN 2 THEN 'Medium' ELSE 'Large' END AS airline_size
FROM c
"""
