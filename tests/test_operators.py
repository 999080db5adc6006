"""Small hand-made cases that pin the semantics of each operator."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyledger.functions import codes
from skyledger.functions.scalar import decode_keep, decode_strict, round_numeric
from skyledger.operators import quality
from skyledger.operators.bars import daily_indicators, quarterly_bars
from skyledger.operators.joins import merge_panel
from skyledger.operators.projections import quarter_end_snapshot
from skyledger.operators.rollups import (employment_quarterly, fuel_by_carrier_name, group_sum_numeric,
                                         income_quarterly, traffic_quarterly)
from skyledger.operators.windows import exclusive_prefix_sum, ntile_distributed, size_tercile
from skyledger.plans.forecast import forecast_prices
from skyledger.plans.kpis import debt_to_equity
from skyledger.plans.market import collection_summary


def rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()] if cols else [tuple(r) for r in df.collect()]


def test_decode_keep_and_strict(spark):
    df = spark.createDataFrame([("D",), ("X",), (None,)], "REGION string")
    keep = [r[0] for r in df.select(decode_keep("REGION", codes.REGION)).collect()]
    strict = [r[0] for r in df.select(decode_strict("REGION", codes.REGION)).collect()]
    assert keep == ["Domestic", "X", None]
    assert strict == ["Domestic", None, None]


def test_decode_integer_codes_pass_through_as_digits(spark):
    df = spark.createDataFrame([(3,), (5,), (None,)], "CARRIER_GROUP int")
    out = [r[0] for r in df.select(decode_keep("CARRIER_GROUP", codes.CARRIER_GROUP)).collect()]
    assert out == ["Major Carriers", "5", None]


def test_sparse_columns_threshold_is_strict(spark):
    df = spark.createDataFrame([(1, 1, None, None), (2, None, None, None), (3, None, None, None),
                                (4, 1, 1, 1)], "k int, half int, most int, kept int")
    out = quality.drop_sparse_columns(df, 50.0, protected=["kept"])
    assert out.columns == ["k", "half", "kept"]


def _z_frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


def test_zscore_boundary_is_not_flagged(spark):
    df = _z_frame(spark, [0.0] * 9 + [100.0])
    assert quality.remove_outliers(df).count() == 10


def test_zscore_uses_population_deviation(spark):
    df = _z_frame(spark, [0.0] * 9 + [20.0, 100.0])
    kept = sorted(r[0] for r in quality.remove_outliers(df).collect())
    assert 100.0 not in kept and len(kept) == 10


def test_zscore_column_with_null_or_constant_flags_nothing(spark):
    assert quality.remove_outliers(_z_frame(spark, [0.0] * 9 + [20.0, 100.0, None])).count() == 12
    assert quality.remove_outliers(_z_frame(spark, [5.0] * 12)).count() == 12


def test_outlier_counts_omit_policy_ignores_nulls(spark):
    df = _z_frame(spark, [0.0] * 9 + [20.0, 100.0, None])
    got = {r["column_name"]: (r["flagged_propagate"], r["flagged_omit"]) for r in
           quality.outlier_counts(df, "t").collect()}
    assert got == {"x": (0, 1), "*": (0, 1)}


def test_impute_group_mean(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", None), ("A", 3.0), ("B", None), (None, None)], "c string, v double")
    got = sorted(rows(quality.impute_group_mean(df, ["v"], "c")), key=str)
    assert got == sorted([("A", 1.0), ("A", 2.0), ("A", 3.0), ("B", None), (None, None)], key=str)


def test_sum_rules_sql_versus_cleaning(spark):
    df = spark.createDataFrame([(1, "AA", "Amerigo", 2020, 1, None)],
                               "AIRLINE_ID long, UNIQUE_CARRIER string, UNIQUE_CARRIER_NAME string, YEAR int, "
                               "QUARTER int, OP_REVENUES double")
    for m in ["TRANS_REV_PAX", "PROP_BAG", "RES_CANCEL_FEES", "FLYING_OPS", "MAINTENANCE", "PAX_SERVICE",
              "OP_EXPENSES", "OP_PROFIT_LOSS", "NET_INCOME"]:
        df = df.withColumn(m, F.lit(None).cast("double"))
    assert income_quarterly(df).first()["OP_REVENUES"] is None
    cleaned = group_sum_numeric(df.select("YEAR", "QUARTER", "UNIQUE_CARRIER_NAME", "OP_REVENUES"),
                                ["YEAR", "QUARTER", "UNIQUE_CARRIER_NAME"])
    assert cleaned.first()["OP_REVENUES"] == 0.0


def test_first_non_null_by_month(spark):
    df = spark.createDataFrame([(2020, 1, "Amerigo", 1, None, 5.0), (2020, 1, "Amerigo", 2, "AA", 7.0)],
                               "YEAR int, QUARTER int, CARRIER_NAME string, MONTH int, CARRIER string, G double")
    out = fuel_by_carrier_name(df, firsts=("CARRIER", "MONTH")).first()
    assert (out["CARRIER"], out["MONTH"], out["G"]) == ("AA", 1, 12.0)


def test_monthly_mean_versus_quarter_end(spark):
    df = spark.createDataFrame([(1, "AA", "Amerigo", 2020, 1, 11.0), (1, "AA", "Amerigo", 2020, 3, 10.0)],
                               "AIRLINE_ID long, UNIQUE_CARRIER string, UNIQUE_CARRIER_NAME string, YEAR int, "
                               "MONTH int, EMPTOTAL double")
    for m in ["EMPFULL", "EMPPART", "EMPFTE"]:
        df = df.withColumn(m, F.col("EMPTOTAL"))
    assert employment_quarterly(df).first()["EMPTOTAL"] == 11.0
    assert [r["EMPTOTAL"] for r in quarter_end_snapshot(df).collect()] == [10.0]


def test_left_joins_multiply_rows(spark):
    base = spark.createDataFrame([("AA", 2020, 1, 1.0), ("AA", 2020, 1, 2.0)],
                                 "UNIQUE_CARRIER string, YEAR int, QUARTER int, b double")
    other = spark.createDataFrame([("AA", 2020, 1, "n1"), ("AA", 2020, 1, "n2")],
                                  "UNIQUE_CARRIER string, YEAR int, QUARTER int, name string")
    assert merge_panel(base, [other]).count() == 4


def test_service_class_subtotals_add_unless_one_level(spark):
    cols = ("AIRLINE_ID long, UNIQUE_CARRIER string, UNIQUE_CARRIER_NAME string, YEAR int, MONTH int, "
            "SERVICE_CLASS string, AVL_SEAT_MILES_320 double")
    df = spark.createDataFrame([(1, "AA", "A", 2020, 1, sc, 100.0) for sc in "FKZ"], cols)
    for m in ["REV_PAX_ENP_110", "REV_PAX_MILES_140", "REV_ACRFT_MILES_FLOWN_410", "REV_ACRFT_DEP_PERF_510",
              "REV_ACRFT_HRS_AIRBORNE_610", "ACRFT_HRS_RAMPTORAMP_630"]:
        df = df.withColumn(m, F.lit(1.0))
    assert traffic_quarterly(df).first()["AVL_SEAT_MILES_320"] == 300.0
    assert traffic_quarterly(df, ["Z"]).first()["AVL_SEAT_MILES_320"] == 100.0


def test_row_terciles_with_ties_and_null_first(spark):
    panel = spark.createDataFrame(
        [("n", 2020, 1, None)] + [("a", 2020, q, 1.0) for q in (1, 2, 3)] + [("b", 2020, q, 2.0) for q in (1, 2)],
        "UNIQUE_CARRIER string, YEAR int, QUARTER int, avg_revenue double")
    got = {(r[0], r[1]): r[2] for r in size_tercile(panel).select("UNIQUE_CARRIER", "QUARTER", "airline_size").collect()}
    assert got == {("n", 1): "Small", ("a", 1): "Small", ("a", 2): "Medium", ("a", 3): "Medium",
                   ("b", 1): "Large", ("b", 2): "Large"}
    bounded = size_tercile(panel, bounded_entities=True).select("UNIQUE_CARRIER", "QUARTER", "airline_size")
    assert {(r[0], r[1]): r[2] for r in bounded.collect()} == got


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 7, 10, 31])
def test_distributed_ntile_equals_sorted_ntile(spark, n):
    values = [((i * 7919) % 97, f"k{i:03d}") for i in range(n)]
    df = spark.createDataFrame(values, "v long, k string")
    got = {r["k"]: r["b"] for r in ntile_distributed(df, [F.col("v"), F.col("k")], 3, "b").collect()}
    ordered = sorted(values)
    q, r = divmod(n, 3)
    expected = {}
    for pos, (_, k) in enumerate(ordered):
        expected[k] = pos // (q + 1) + 1 if pos < r * (q + 1) else r + (pos - r * (q + 1)) // q + 1
    assert got == expected


def test_prefix_sum_matches_running_total(spark):
    values = [(i, (i * 13) % 5) for i in range(40)]
    df = spark.createDataFrame(values, "k long, w long")
    got = {r["k"]: r["off"] for r in exclusive_prefix_sum(df, [F.col("k")], "w", "off", partitions=4).collect()}
    running, expected = 0, {}
    for k, w in values:
        expected[k] = running
        running += w
    assert got == expected


def _bars(spark, closes, start=dt.date(2020, 1, 1), volumes=None, step=1):
    data = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes else 100
        data.append(("T", start + dt.timedelta(days=i * step), c, c, c, v))
    return spark.createDataFrame(data, "Ticker string, Date date, High double, Low double, Close double, Volume long")


def test_daily_return_carries_missing_close(spark):
    out = daily_indicators(_bars(spark, [10.0, None, 12.0, 0.0, 5.0])).orderBy("Date")
    got = [r["DailyReturn"] for r in out.collect()]
    assert got[0] is None and got[1] == 0.0 and math.isclose(got[2], 0.2) and got[3] == -1.0 and got[4] is None


def test_volume_average_needs_five_bars(spark):
    out = daily_indicators(_bars(spark, [1.0] * 6, volumes=[1, 2, 3, 4, 5, 6])).orderBy("Date")
    assert [r["Volume_MA_5"] for r in out.collect()] == [None] * 4 + [3.0, 4.0]


def test_volatility_needs_twenty_returns(spark):
    out = daily_indicators(_bars(spark, [float(10 + (i % 3)) for i in range(21)])).orderBy("Date")
    vol = [r["Volatility"] for r in out.collect()]
    assert all(v is None for v in vol[:20]) and vol[20] is not None


def test_quarter_without_bars_is_filled(spark):
    df = spark.createDataFrame([("T", dt.date(2020, 2, 1), 10.0, 10.0, 10.0, 1),
                                ("T", dt.date(2020, 8, 1), 12.0, 12.0, 12.0, 1)],
                               "Ticker string, Date date, High double, Low double, Close double, Volume long")
    out = quarterly_bars(daily_indicators(df)).orderBy("YEAR", "QUARTER")
    got = [(r["QUARTER"], r["End_Price"], r["Return"]) for r in out.collect()]
    assert got[0] == (1, 10.0, None) and got[1] == (2, None, 0.0)
    assert got[2][0] == 3 and got[2][1] == 12.0 and math.isclose(got[2][2], 0.2)


def test_binary_rounding(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (0.545,)], "x double")
    assert [r[0] for r in round_numeric(df, 2).collect()] == [1.01, 0.12, 0.55]


def test_collection_summary_reports_real_periods(spark):
    df = spark.createDataFrame([("T", 2020, 3), ("T", 2020, 4), ("T", 2021, 1), ("T", 2021, 2)],
                               "Ticker string, YEAR int, QUARTER int")
    r = collection_summary(df).first()
    assert (r["first_year"], r["first_quarter"], r["last_year"], r["last_quarter"], r["rows"]) == (2020, 3, 2021, 2, 4)


def test_zero_equity_gives_null_ratio(spark):
    df = spark.createDataFrame([("AA", 2020, 1, 5.0, 0.0)],
                               "UNIQUE_CARRIER string, YEAR int, QUARTER int, LONG_TERM_DEBT double, SH_HLD_EQUITY double")
    assert debt_to_equity(df).first()["debt_to_equity"] is None


def _ols(xs, ys):
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    b = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    return my - b * mx, b


@pytest.mark.parametrize("prices", [[10.0, 12.0, 11.0, 15.0, 14.0, 18.0], [5.0, 6.0], [3.0, 4.0, 5.0, 6.0],
                                    [10.0, None, 12.0, 13.5, None, 13.0]])
def test_difference_autoregression_matches_brute_force(spark, prices):
    data = [("T", 2020 + i // 4, i % 4 + 1, p) for i, p in enumerate(prices)]
    df = spark.createDataFrame(data, "Ticker string, YEAR int, QUARTER int, End_Price double")
    got = [r["forecast_price"] for r in forecast_prices(df).orderBy("step").collect()]
    y = [p for p in prices if p is not None]
    d = [b - a for a, b in zip(y, y[1:])]
    pairs = list(zip(d, d[1:]))
    if len(pairs) >= 2 and len({x for x, _ in pairs}) > 1:
        a, b = _ols([x for x, _ in pairs], [v for _, v in pairs])
    else:
        a, b = sum(d) / len(d), 0.0
    level, last, expected = y[-1], d[-1], []
    for _ in range(3):
        last = a + b * last
        level += last
        expected.append(level)
    assert all(math.isclose(g, e, rel_tol=1e-9, abs_tol=1e-9) for g, e in zip(got, expected))
    assert len(got) == 3


def test_surplus_copies_of_a_hot_row_are_split_into_chunks(spark):
    df = spark.range(2500).select(F.lit("AA").alias("c"), F.lit(1).alias("v"))
    df = df.unionByName(spark.createDataFrame([("DL", 2), ("DL", 2), ("UA", 3)], "c string, v int"))
    out = quality.duplicate_rows(df, chunk_rows=300)
    counts = {r["c"]: r["count"] for r in out.groupBy("c").count().collect()}
    assert counts == {"AA": 2499, "DL": 1}


def test_sets_and_slices(spark):
    from skyledger.operators.sets import slice_by, sort_by_period, union_all

    a = spark.createDataFrame([("AA", 2016, 1, "D"), ("AA", 2014, 1, "D"), ("DL", 2016, 2, "d")],
                              "UNIQUE_CARRIER string, YEAR int, QUARTER int, REGION string")
    b = spark.createDataFrame([("WN", 2016, 1)], "UNIQUE_CARRIER string, YEAR int, QUARTER int")
    assert [tuple(r)[:2] for r in sort_by_period(union_all([a, b])).collect()] == [
        ("AA", 2014), ("AA", 2016), ("DL", 2016), ("WN", 2016)]
    sliced = slice_by(a, ["AA", "DL"], (2015, 2019), ["D"])
    assert [tuple(r) for r in sliced.collect()] == [("AA", 2016, 1, "D")]


def test_airframe_statuses_merge_after_decoding(spark):
    from skyledger.plans.cleaning import clean_schedule

    # Made-up airframe inventory rows: the same aircraft filed with lower- and upper-case status codes.
    names = spark.createDataFrame([("Amerigo Airlines Inc.",)], "UNIQUE_CARRIER_NAME string")
    df = spark.createDataFrame([("Amerigo Airlines Inc.", "a", "Y", 2020), ("Amerigo Airlines Inc.", "A", "y", 2020)],
                               "UNIQUE_CARRIER_NAME string, AIRCRAFT_STATUS string, OPERATING_STATUS string, YEAR int")
    out = [tuple(r) for r in clean_schedule(df, "b43", names).collect()]
    assert out == [("Amerigo Airlines Inc.", "capital lease", "Yes", 2020)]


def test_unknown_service_class_leaves_the_traffic_rollup(spark):
    from skyledger.operators.rollups import traffic_by_service_class
    from skyledger.plans.cleaning import DECODES, decode_columns

    cols = ("YEAR int, QUARTER int, MONTH int, REGION string, UNIQUE_CARRIER_NAME string, CARRIER_GROUP int, "
            "CARRIER_GROUP_NEW int, SERVICE_CLASS string, AIRLINE_ID long, AVL_SEAT_MILES_320 double")
    df = spark.createDataFrame([(2020, 1, 1, "D", "A", 3, 3, "F", 1, 10.0), (2020, 1, 2, "D", "A", 3, 3, "F", 1, None),
                                (2020, 1, 1, "D", "A", 3, 3, "N", 1, 5.0)], cols)
    out = traffic_by_service_class(decode_columns(df, DECODES["t1"])).collect()
    assert len(out) == 1
    assert out[0]["SERVICE_CLASS"] == codes.SERVICE_CLASS["F"] and out[0]["AVL_SEAT_MILES_320"] == 10.0
    assert out[0]["AIRLINE_ID"] == 2 and out[0]["REGION"] == "Domestic"
