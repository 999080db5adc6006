"""Dashboard metrics of one carrier's quarter, worked out by hand."""

import pytest

from skyledger.catalog import ROLES
from skyledger.plans import kpis

QUARTER = ("AA", 2020, 1)


def frame(spark, columns, *rows):
    kinds = {"YEAR": "int", "QUARTER": "int", "MONTH": "int", "UNIQUE_CARRIER": "string", "SERVICE_CLASS": "string", "REGION": "string"}
    return spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'double')}" for c in columns.split()))


@pytest.fixture(scope="module")
def income(spark):
    """Two regions; the first row was filed twice."""
    home = (*QUARTER, "D", 100.0, 80.0, 20.0, 60.0)
    return frame(spark, "UNIQUE_CARRIER YEAR QUARTER REGION OP_REVENUES OP_EXPENSES OP_PROFIT_LOSS TRANS_REV_PAX", home, home, (*QUARTER, "A", 50.0, 40.0, 10.0, 30.0))


@pytest.fixture(scope="module")
def traffic(spark):
    """800 seat miles and 640 passenger miles over all services; class F is a part of them."""
    return frame(spark, "UNIQUE_CARRIER YEAR MONTH SERVICE_CLASS AVL_SEAT_MILES_320 REV_PAX_MILES_140",
                 ("AA", 2020, 2, "Z", 500.0, 400.0), ("AA", 2020, 3, "Z", 300.0, 240.0), ("AA", 2020, 3, "F", 200.0, 100.0))


@pytest.fixture(scope="module")
def staff(spark):
    """Headcount falls by 4 in January and by 3 in March."""
    return frame(spark, "UNIQUE_CARRIER YEAR MONTH EMPFULL EMPPART EMPTOTAL",
                 ("AA", 2019, 12, 10.0, 4.0, 14.0), ("AA", 2020, 1, 7.0, 3.0, 10.0), ("AA", 2020, 2, 7.0, 5.0, 12.0), ("AA", 2020, 3, 8.0, 1.0, 9.0))


@pytest.fixture(scope="module")
def fuel(spark):
    return frame(spark, "UNIQUE_CARRIER YEAR QUARTER MONTH TS_GALLONS TOTAL_GALLONS TS_COST TOTAL_COST TDOMT_GALLONS TINT_GALLONS TDOMT_COST TINT_COST",
                 (*QUARTER, 1, 30.0, 40.0, 60.0, 100.0, 30.0, 10.0, 80.0, 20.0), (*QUARTER, 2, 50.0, 60.0, 90.0, 100.0, 50.0, 10.0, 70.0, 30.0))


def values(df, *names):
    (row,) = df.where("YEAR = 2020").collect()
    return [row[name] for name in names]


def items(df, label, *names):
    return {row[label]: tuple(row[name] for name in names) for row in df.where("YEAR = 2020").collect()}


def test_unit_cost_and_revenue(income, traffic):
    assert values(kpis.casm(income, traffic), "OP_EXPENSES", "ASM", "casm") == [120.0, 800.0, 0.15]
    assert values(kpis.prasm(income, traffic), "TRANS_REV_PAX", "ASM", "prasm") == [90.0, 800.0, 0.1125]
    assert values(kpis.casm_vs_prasm(income, traffic), "casm", "prasm", "spread") == pytest.approx([0.15, 0.1125, -0.0375])
    assert values(kpis.load_factor(traffic), "load_factor") == [0.8]
    assert values(kpis.asm_vs_rpm(traffic), "empty_seat_miles") == [160.0]


def test_staff(income, staff):
    assert values(kpis.per_employee(income, staff), "employees", "revenue_per_employee", "expense_per_employee") == pytest.approx([31 / 3, 450 / 31, 360 / 31])
    assert values(kpis.turnover_retention(staff), "falls", "avg_headcount", "turnover_rate", "retention_rate") == pytest.approx([7.0, 31 / 3, 21 / 31, 10 / 31])
    assert items(kpis.headcount_trend(staff), "measure", "headcount") == {"EMPFULL": (7.0,), "EMPPART": (3.0,), "EMPTOTAL": (10.0,)}


def test_a_month_without_the_one_before_has_no_fall(spark):
    staff = frame(spark, "UNIQUE_CARRIER YEAR MONTH EMPTOTAL", ("AA", 2020, 1, 10.0), ("AA", 2020, 3, 5.0))
    assert values(kpis.turnover_retention(staff), "falls", "retention_rate") == [0.0, 1.0]


def test_roles(spark):
    counts = [None, 30.0, 10.0] + [0.0] * (len(ROLES) - 3)
    got = items(kpis.role_distribution(frame(spark, f"UNIQUE_CARRIER YEAR {' '.join(ROLES)}", ("AA", 2020, *counts))), "role", "employees", "share")
    assert [got[role] for role in ROLES[:4]] == [(None, None), (30.0, 0.75), (10.0, 0.25), (0.0, 0.0)]


def test_breakdowns(spark):
    pay = frame(spark, f"UNIQUE_CARRIER YEAR QUARTER {' '.join(kpis.COMPENSATION_PARTS)} SALARIES_BENEFITS", (*QUARTER, 40.0, 20.0, 10.0, 5.0, 5.0, 100.0))
    got = items(kpis.compensation_breakdown(pay), "component", "amount", "share")
    assert got["SALARIES_FLIGHT"] == (40.0, 0.4) and got["OTHER"] == (20.0, 0.2)
    parts = dict.fromkeys((*kpis.EXPENSE_TYPES, *(c for _, group in kpis.SERVICE_EXPENSE_GROUPS for c in group)), 2.0)
    costs = frame(spark, f"UNIQUE_CARRIER YEAR QUARTER {' '.join(parts)} TOTAL_OP_EXPENSE", (*QUARTER, *parts.values(), 20.0))
    assert set(items(kpis.expense_by_type(costs), "item", "amount", "share").values()) == {(2.0, 0.1)}
    assert values(kpis.total_vs_other_expense(costs), "TOTAL_OP_EXPENSE", "covered", "other_expense") == [20.0, 18.0, 2.0]
    assert items(kpis.service_expense_breakdown(costs), "item", "expense_group")["LANDING_FEES"] == ("aircraft_service",)


def test_fuel(fuel, traffic):
    assert values(kpis.fuel_scheduled_split(fuel), "TS_GALLONS", "unscheduled_gallons", "TS_COST", "unscheduled_cost") == [80.0, 20.0, 150.0, 50.0]
    assert values(kpis.fuel_cost_per_gallon(fuel), "cost_per_gallon") == [2.0]
    assert values(kpis.fuel_domestic_split(fuel), "domestic_gallon_share", "domestic_cost_share") == [0.8, 0.75]
    assert values(kpis.fuel_intensity(fuel, traffic), "gallons_per_1000_asm") == [125.0]


def test_scorecard(income, traffic, fuel, staff):
    got = values(kpis.carrier_scorecard(income, traffic, fuel, staff), "operating_margin", "casm", "prasm", "load_factor", "cost_per_gallon", "revenue_per_employee")
    assert got == pytest.approx([0.2, 0.15, 0.1125, 0.8, 2.0, 450 / 31])
