"""Fleets, market shares, repaired filings and panel refreshes, worked out by hand."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans import fleet, industry, refresh, repairs
from tests.oracle import data_dir, duck

AIRFRAMES = "UNIQUE_CARRIER string, YEAR int, TAIL_NUMBER string, AIRCRAFT_TYPE long, MANUFACTURE_YEAR int, AIRCRAFT_STATUS string"
TRAFFIC = "UNIQUE_CARRIER string, YEAR int, QUARTER int, AIRCRAFT_TYPE long, SERVICE_CLASS string, AIRCRAFT_FUELS_921 double, AVL_SEAT_MILES_320 double"


def keyed(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_fleet_profile(spark):
    rows = [("AA", 2000, "n1", 1, 1990, "O"), ("AA", 2000, "n2", 1, 1996, "a"), ("AA", 2000, "n2", 1, 1994, "O"),
            ("AA", 2001, "n2", 1, 1994, None), ("AA", 2001, "n3", 1, 2001, "B"), ("AA", 2001, "N3", 1, 2001, "O"),
            ("AA", 2003, "n3", 1, 2001, "O"), ("AA", 2003, None, 1, 2001, "O"), (None, 2003, "n9", 1, 2001, "O")]
    got = keyed(fleet.fleet_profile(spark.createDataFrame(rows + rows[:4], AIRFRAMES)), "YEAR")
    assert set(got) == {(2000,), (2001,), (2003,)}
    first, second, third = got[2000,], got[2001,], got[2003,]
    assert (first["aircraft"], first["mean_age"], first["leased_share"], first["joined"], first["retired"]) == (2, 8.0, 0.5, None, None)
    assert (second["aircraft"], second["joined"], second["retired"]) == (3, 2, 1) and second["leased_share"] == pytest.approx(1 / 3)
    assert (third["aircraft"], third["joined"], third["retired"]) == (1, None, None)


def test_fleet_fuel_is_shared_by_age_and_none_is_lost(spark):
    traffic = [("AA", 2010, 1, 1, "Z", 90.0, 900.0), ("AA", 2010, 1, 1, "K", 50.0, 500.0), ("AA", 2010, 1, 2, "F", 7.0, 70.0), ("AA", 2010, 1, 2, "L", 3.0, 30.0),
               ("AA", 2010, 1, 3, "K", 5.0, 10.0), ("AA", 2010, 1, 3, "V", 5.0, 10.0), ("AA", 2010, 1, 3, "F", 99.0, 99.0), ("AA", 2010, 1, 1, "Z", None, 5.0), ("AA", 2010, 1, 1, "Z", 5.0, 0.0)]
    # The inventory of 2010 is too late, that of 2006 is out of date.
    frames = [("AA", 2008, "a", 1, 2007, "O"), ("AA", 2008, "b", 1, 2007, "O"), ("AA", 2008, "c", 1, 1999, "O"), ("AA", 2010, "d", 1, 2010, "O"), ("AA", 2006, "e", 1, 1980, "O"),
              ("AA", 2009, "f", 3, 2006, "O")]
    df, inventory = spark.createDataFrame(traffic * 2, TRAFFIC), spark.createDataFrame(frames * 2, AIRFRAMES)
    got = {k: (v["aircraft"], v["gallons"], v["seat_miles"]) for k, v in keyed(fleet.fleet_fuel(df, inventory), "age_from").items()}
    assert got == {(0,): (3, 70.0, 620.0), (10,): (1, 30.0, 300.0), (None,): (0, 10.0, 100.0)}


def test_fleet_fuel_equals_reference_sql(spark):
    root = data_dir("0.001")
    keys = ("UNIQUE_CARRIER", "YEAR", "QUARTER", "age_from")
    got, want = keyed(fleet.fleet_fuel_job(spark, root), *keys), duck(root).sql(fleet.FLEET_FUEL_SQL).df()
    assert len(got) == len(want) > 0
    for row in want.to_dict("records"):
        own = got[row["UNIQUE_CARRIER"], row["YEAR"], row["QUARTER"], None if row["age_from"] != row["age_from"] else row["age_from"]]
        assert [own[x] for x in ("aircraft", "gallons", "seat_miles")] == pytest.approx([row[x] for x in ("aircraft", "gallons", "seat_miles")])


def test_market_share(spark):
    columns = "UNIQUE_CARRIER string, YEAR int, MONTH int, SERVICE_CLASS string, REV_PAX_MILES_140 double, AVL_SEAT_MILES_320 double"
    rows = [("AA", 2000, 1, "Z", 60.0, 100.0), ("AA", 2000, 1, "F", 60.0, 100.0), ("AA", 2000, 2, "K", 10.0, 20.0), ("AA", 2000, 2, "V", 10.0, None), ("AA", 2000, 2, "F", 9.0, 20.0),
            ("BB", 2000, 3, "F", 20.0, 20.0), ("CC", 2000, 3, "Z", 21.0, 20.0), ("DD", 2000, 4, "Z", 0.0, 1.0)]
    got = {k[0]: tuple(v[x] for x in ("QUARTER", "passenger_miles", "share", "rank", "concentration")) for k, v in
           keyed(industry.market_share(spark.createDataFrame(rows + rows[:3], columns)), "UNIQUE_CARRIER").items()}
    assert got["AA"] == pytest.approx((1, 80.0, 0.8, 1, 0.68)) and got["BB"] == pytest.approx((1, 20.0, 0.2, 2, 0.68))
    assert got["CC"][:4] == (1, None, None, None) and got["CC"][4] == pytest.approx(0.68) and got["DD"] == (2, 0.0, None, 1, None)


def test_profit_effects_add_up(spark):
    rows = industry.profit_drivers_job(spark, data_dir("0.001")).collect()
    assert rows
    for r in rows:
        assert sum(r[f"{x}_effect"] for x in ("capacity", "revenue", "fuel", "labor", "other")) == pytest.approx(r["profit_change"], abs=1e-3)


def test_repairs(spark, scratch):
    columns = "UNIQUE_CARRIER string, YEAR int, MONTH int, EMPTOTAL double, EMPFULL double, EMPPART double"
    rows = {"fine": (30.0, 20.0, 10.0), "rounded": (32.0, 20.0, 10.0), "part": (30.0, 20.0, None), "total": (None, 20.0, 10.0), "unit": (30_000.0, 20.0, 10.0),
            "part unit": (5030.0, 5_000_000.0, 30.0), "wrong": (50.0, 20.0, 10.0), "unknown": (None, None, 10.0)}
    filed = spark.createDataFrame([(c, 2000, 1, *v) for c, v in rows.items()] * 2, columns)
    got = keyed(repairs.repair_filings(spark, {"sched_p1a": filed}, scratch), "UNIQUE_CARRIER")
    assert {k[0]: (v["action"], v["column_name"], v["filed"], v["repaired"]) for k, v in got.items()} == {
        "part": ("filled", "EMPPART", None, 10.0), "total": ("filled", "EMPTOTAL", None, 30.0), "unit": ("rescaled", "EMPTOTAL", 30_000.0, 30.0),
        "part unit": ("rescaled", "EMPFULL", 5_000_000.0, 5000.0), "wrong": ("set aside", None, None, None)}
    repaired = keyed(spark.read.parquet(f"{scratch}/repaired/sched_p1a"), "UNIQUE_CARRIER")
    assert set(repaired) == {(c,) for c in rows if c != "wrong"}
    assert repaired["unit",]["EMPTOTAL"] == 30.0 and repaired["part",]["EMPPART"] == 10.0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/quarantine/sched_p1a").collect()] == [("wrong", 2000, 1, 50.0, 20.0, 10.0)]


def test_panel_refresh(spark, scratch):
    columns = "AIRLINE_ID long, UNIQUE_CARRIER string, YEAR int, QUARTER int, a double, b string"
    same = [(1, "AA", 2000, 1, 1.0, "x"), (1, "AA", 2000, 1, 1.0, "x"), (2, "BB", 2000, 1, None, None), (1, "AA", 2000, 2, 1.0, "x"), (1, "AA", 2000, 2, 2.0, "y")]
    old = same + [(2, "BB", 2000, 2, 5.0, "z"), (3, "CC", 2000, 2, 1.0, "x"), (4, "DD", 2001, 4, 1.0, "x"), (5, "EE", 2000, 1, 1.0, "p"), (5, "EE", 2000, 1, 2.0, "q")]
    new = same + [(2, "BB", 2000, 2, None, "z"), (3, "CC", 2000, 2, 1.0, "x"), (3, "CC", 2000, 2, 1.0, "x"), (6, "FF", 2002, 1, 1.0, "x"), (5, "EE", 2000, 1, 1.0, "q"), (5, "EE", 2000, 1, 2.0, "p")]
    path, panel = f"{scratch}/panel", spark.createDataFrame(new, columns)
    refresh.store_panel(spark.createDataFrame(old, columns), path)
    changes = {k[0]: (v["change"], v["rows"], v["changed_columns"]) for k, v in keyed(refresh.refresh_panel(spark, path, panel), "UNIQUE_CARRIER").items()}
    assert changes == {"BB": ("changed", 1, ["a"]), "CC": ("changed", 2, ["AIRLINE_ID", "a", "b"]), "DD": ("removed", 0, None), "EE": ("changed", 2, []), "FF": ("new", 1, None)}
    stored = refresh.read_panel(spark, path, panel)
    assert sorted(map(str, stored.collect())) == sorted(map(str, panel.collect()))
    before = {r[0] for r in stored.select(F.input_file_name()).collect()}
    assert refresh.refresh_panel(spark, path, panel.repartition(3)).count() == 0
    assert {r[0] for r in refresh.read_panel(spark, path, panel).select(F.input_file_name()).collect()} == before
