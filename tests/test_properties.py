"""Properties that hold for any input: idempotence, conservation, shares summing to one, partition independence."""

import math

from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.operators.rollups import income_quarterly, traffic_quarterly
from skyledger.plans import kpis
from skyledger.plans.market import stock_quarterly
from skyledger.sources.tables import load_table
from tests.oracle import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rollups_conserve_totals(spark):
    root = data_dir("0.01")
    p1_2 = load_table(spark, root, "sched_p1_2")
    t1 = load_table(spark, root, "sched_t1")
    raw = p1_2.agg(F.sum("OP_REVENUES")).first()[0]
    rolled = income_quarterly(p1_2).agg(F.sum("OP_REVENUES")).first()[0]
    assert math.isclose(raw, rolled, rel_tol=1e-12)
    raw_asm = t1.agg(F.sum("AVL_SEAT_MILES_320")).first()[0]
    rolled_asm = traffic_quarterly(t1).agg(F.sum("AVL_SEAT_MILES_320")).first()[0]
    assert math.isclose(raw_asm, rolled_asm, rel_tol=1e-12)


def test_breakdown_shares_with_remainder_sum_to_one(spark):
    root = data_dir("0.01")
    out = kpis.revenue_expense_breakdown(load_table(spark, root, "sched_p1_2"))
    sides = out.groupBy("UNIQUE_CARRIER", "YEAR", "QUARTER", "side").agg(
        F.sum("share").alias("total"), F.count("share").alias("n"))
    complete = sides.where(F.col("n") == 4).collect()
    assert complete
    assert all(math.isclose(r["total"], 1.0, rel_tol=1e-9) for r in complete)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("0.01")
    p1_2 = load_table(spark, root, "sched_p1_2")
    bars = load_table(spark, root, "daily_bars")
    tickers = load_table(spark, root, "tickers")
    import datetime as dt
    for parts in (1, 7):
        assert _rows(kpis.operating_margin(p1_2.repartition(parts))) == _rows(kpis.operating_margin(p1_2))
        a = stock_quarterly(bars.repartition(parts), tickers, dt.date(2025, 1, 1))
        b = stock_quarterly(bars, tickers, dt.date(2025, 1, 1))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_outlier_removal_is_not_idempotent_in_general(spark):
    df = spark.createDataFrame([(v,) for v in [0.0] * 30 + [10.0] * 2 + [1000.0]], "x double")
    once = quality.remove_outliers(df)
    twice = quality.remove_outliers(once)
    assert once.count() == 32 and twice.count() == 30
