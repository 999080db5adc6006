"""NaN and other missing values never remove data, and arriving files never overwrite each other."""

import datetime as dt

import pytest

from skyledger.operators.quality import outlier_counts, remove_outliers
from skyledger.plans.cleaning import clean_schedule
from skyledger.plans.forecast import forecast_from_fundamentals
from skyledger.plans.market import BAR_COLUMNS
from skyledger.sources.audit import audit_inputs
from skyledger.streaming.arrivals import clean_on_arrival
from skyledger.streaming.stock_stream import current_result, stock_quarterly_stream

NAMES = "UNIQUE_CARRIER_NAME string"


def test_nan_counts_as_missing_in_outlier_flags(spark):
    rows = spark.createDataFrame([(float(i % 3),) for i in range(39)] + [(float("nan"),)], "x double")
    assert remove_outliers(rows).count() == 40
    assert remove_outliers(rows, nulls="omit").count() == 40


def test_outlier_counts_by_hand(spark):
    rows = spark.createDataFrame([(1.0, None if i == 0 else 1.0) for i in range(29)] + [(100.0, 100.0)], "a double, b double")
    got = {r["column_name"]: (r["flagged_propagate"], r["flagged_omit"]) for r in outlier_counts(rows, "t").collect()}
    assert got == {"a": (1, 1), "b": (0, 1), "*": (1, 1)}


def test_unknown_schedules_are_refused(spark):
    with pytest.raises(ValueError, match="no cleaning recipe"):
        clean_schedule(spark.createDataFrame([(1,)], "a int"), "p77", spark.createDataFrame([("A",)], NAMES))


def test_files_of_one_name_in_two_folders_stay_apart(spark, scratch):
    names = spark.createDataFrame([("A",)], NAMES)
    for day in (1, 2):
        rows = [("A", float(day), float("nan") if i == 0 else 1.0) for i in range(4 + day)]
        path = f"{scratch}/made/{day}"
        spark.createDataFrame(rows, f"{NAMES}, DAY double, X double").repartition(1).write.parquet(path)
        (part,) = spark.read.parquet(path).inputFiles()
        import pathlib

        source, target = pathlib.Path(part.removeprefix("file://")), pathlib.Path(f"{scratch}/in/drop={day}/P12.parquet")
        target.parent.mkdir(parents=True)
        target.write_bytes(source.read_bytes())
    assert clean_on_arrival(spark, f"{scratch}/in", f"{scratch}/out", "p1_2", f"{scratch}/ckpt", names) == 2
    for day in (1, 2):
        got = spark.read.parquet(f"{scratch}/out/drop={day}/P12.parquet").collect()
        # Copies count once; the row whose X is missing stays.
        assert len(got) == 2 and {r["DAY"] for r in got} == {float(day)}


def test_an_empty_folder_counts_as_found(spark, scratch):
    import os

    os.makedirs(f"{scratch}/empty")
    got = {r["name"]: (r["found"], r["bytes"]) for r in audit_inputs(spark, scratch, ["empty", "absent"]).collect()}
    assert got == {"empty": (True, 0), "absent": (False, None)}


def _bars(spark, rows):
    return spark.createDataFrame([(t, dt.date(2025, 2, d), c, c, c, 10) for t, d, c in rows],
                                 "Ticker string, Date date, High double, Low double, Close double, Volume long").select(*BAR_COLUMNS)


def test_stock_stream_takes_unlisted_tickers_late_dates_and_corrections(spark, scratch):
    tickers = spark.createDataFrame([("AAA", "Airline A", "AA")], "Ticker string, UNIQUE_CARRIER_NAME string, UNIQUE_CARRIER string")
    first = _bars(spark, [("ZZZ", 3, 5.0)])
    args = (f"{scratch}/in/*/*.parquet", f"{scratch}/store", f"{scratch}/result", f"{scratch}/ckpt", tickers, first.schema)
    first.write.parquet(f"{scratch}/in/1")
    stock_quarterly_stream(spark, *args)
    assert current_result(spark, f"{scratch}/result").count() == 0
    _bars(spark, [("AAA", 3, 10.0), ("AAA", 4, 10.0)]).write.parquet(f"{scratch}/in/2")
    stock_quarterly_stream(spark, *args)
    _bars(spark, [("AAA", 4, 20.0)]).write.parquet(f"{scratch}/in/3")
    stock_quarterly_stream(spark, *args)
    (row,) = current_result(spark, f"{scratch}/result").collect()
    assert (row["YEAR"], row["QUARTER"], row["Average_Price"], row["End_Price"]) == (2025, 1, 15.0, 20.0)


def test_forecast_reaches_unknown_quarters_and_learns_from_the_past_only(spark):
    rows = [("AA", 2015 + i // 4, 1 + i % 4, float(i), 10.0 + i) for i in range(40)]
    panel = spark.createDataFrame(rows, "UNIQUE_CARRIER string, YEAR int, QUARTER int, revenue double, price double")
    got = forecast_from_fundamentals(panel, features=("revenue",), target="price").collect()
    future = [(r["horizon"], r["TARGET_YEAR"], r["TARGET_QUARTER"]) for r in got
              if (r["FEATURE_YEAR"], r["FEATURE_QUARTER"]) == (2024, 4)]
    assert sorted(future) == [(1, 2025, 1), (2, 2025, 2), (3, 2025, 3)]
    assert all(r["actual_price"] is None for r in got if r["TARGET_YEAR"] == 2025)
    learned = max((r["TARGET_YEAR"], r["TARGET_QUARTER"]) for r in got if r["split"] == "train")
    assert learned <= min((r["FEATURE_YEAR"], r["FEATURE_QUARTER"]) for r in got if r["split"] == "test")
