"""Forecasts from filings: exact patterns are continued, and nothing after the cut-off is used."""

import pytest
from pyspark.sql import functions as F

from skyledger.functions.scalar import quarter_index
from skyledger.plans import outlook
from skyledger.plans.forecast import forecast_prices

FILINGS = "UNIQUE_CARRIER string, YEAR int, QUARTER int, OP_REVENUES double, OP_EXPENSES double, OP_PROFIT_LOSS double"
STOCK = "Ticker string, UNIQUE_CARRIER string, YEAR int, QUARTER int, End_Price double"


def filings(spark, series):
    """Rows from {carrier: {quarter number: (revenue, expense)}}."""
    return spark.createDataFrame([(c, t // 4, t % 4 + 1, r, e, None if r is None or e is None else r - e)
                                  for c, values in series.items() for t, (r, e) in values.items()], FILINGS)


def test_line_and_season_are_continued(spark):
    season = [40.0, -10.0, 90.0, 0.0]

    def level(t):
        return 5000.0 + 7.0 * (t - 8000) + season[t % 4]

    series = {"AA": {t: (level(t), 3 * level(t)) for t in range(8002, 8021)},
              "SHORT": {8000: (10.0, None), 8001: (20.0, None)},
              "ONCE": {8003: (None, 5.0)},
              "NONE": {8003: (None, None)}}
    rows = filings(spark, series)
    got = outlook.forecast_financials(rows.union(rows)).collect()  # copies count once
    found = {(r["UNIQUE_CARRIER"], r["measure"], r["step"]): r for r in got}
    assert set(found) == {(c, m, s) for c, m in (("AA", "OP_REVENUES"), ("AA", "OP_EXPENSES"), ("SHORT", "OP_REVENUES"), ("ONCE", "OP_EXPENSES")) for s in (1, 2, 3)}
    for step in (1, 2, 3):
        row = found["AA", "OP_REVENUES", step]
        assert row["YEAR"] * 4 + row["QUARTER"] - 1 == 8020 + step
        assert row["forecast"] == pytest.approx(level(8020 + step)) and row["year_ago"] == pytest.approx(level(8016 + step))
        assert found["AA", "OP_EXPENSES", step]["forecast"] == pytest.approx(3 * level(8020 + step))
        assert 10 <= found["SHORT", "OP_REVENUES", step]["forecast"] <= 20
        assert found["ONCE", "OP_EXPENSES", step]["forecast"] == 5 and found["ONCE", "OP_EXPENSES", step]["year_ago"] is None


def history(spark, changed_from=None):
    """Two carriers; every filing and price after `changed_from` differs from the plain history."""
    money, prices = {}, []
    for i, carrier in enumerate(("AA", "BB")):
        money[carrier] = {}
        for t in range(8000, 8030):
            late = changed_from is not None and t > changed_from
            money[carrier][t] = (100.0 + 3 * t % 17 + 500 * late, 90.0 + 5 * t % (7 + i))
            if t % 11:  # some quarters have no price
                prices.append((f"AX{carrier}", carrier, t // 4, t % 4 + 1, 20.0 + 3 * (t % 5) + i + 90 * late))
    return spark.createDataFrame(prices, STOCK), outlook.filed_metrics(filings(spark, money))


def test_outlook_uses_nothing_after_its_origin(spark):
    origins = spark.createDataFrame([("AXAA", "AA", 8020), ("AXBB", "BB", 8014), ("AXBB", "BB", 7990)], "Ticker string, UNIQUE_CARRIER string, origin int")

    def outlooks(changed_from):
        return {(r["Ticker"], r["step"]): (r["last_price"], r["forecast_price"]) for r in outlook.price_outlook(*history(spark, changed_from), origins).collect()}

    plain = outlooks(None)
    assert set(plain) == {(t, s) for t in ("AXAA", "AXBB") for s in (1, 2, 3)}
    later, own = outlooks(8020), outlooks(8014)
    for key, value in plain.items():
        assert later[key] == pytest.approx(value)
        assert (own[key] == pytest.approx(value)) == (key[0] == "AXBB")


def test_outlook_without_history_is_the_last_price(spark):
    stock = spark.createDataFrame([("T", "AA", 2000, 1, 10.0), ("T", "AA", 2000, 2, None)], STOCK)
    metrics = outlook.filed_metrics(filings(spark, {"AA": {8000: (1.0, 1.0)}}))
    origins = spark.createDataFrame([("T", "AA", 8001)], "Ticker string, UNIQUE_CARRIER string, origin int")
    assert [(r["last_price"], r["forecast_price"]) for r in outlook.price_outlook(stock, metrics, origins).collect()] == [(10.0, 10.0)] * 3


def test_accuracy_equals_forecasts_made_one_by_one(spark):
    stock, metrics = history(spark)
    filed = spark.createDataFrame([(f"AX{c}", c, t) for c in ("AA", "BB") for t in (8003, 8012, 8020, 8027)], "Ticker string, UNIQUE_CARRIER string, origin int")
    got = {(r["Ticker"], r["step"]): r for r in outlook.forecast_accuracy(stock, metrics, filed).collect()}
    t = quarter_index("YEAR", "QUARTER")
    actual = {(r["Ticker"], r["t"]): r["End_Price"] for r in stock.select("Ticker", t.alias("t"), "End_Price").collect()}
    errors = {}
    for origin in (8012, 8020, 8027):  # too few prices before the first
        series = {(r["Ticker"], r["YEAR"] * 4 + r["QUARTER"] - 1): r["forecast_price"] for r in forecast_prices(stock.where(t <= origin), 6).collect()}
        for r in outlook.price_outlook(stock, metrics, filed.where(F.col("origin") == origin)).collect():
            price = actual.get((r["Ticker"], origin + r["step"]))
            if price is not None:
                errors.setdefault((r["Ticker"], r["step"]), []).append(
                    [abs(f - price) for f in (r["last_price"], series[r["Ticker"], origin + r["step"]], r["forecast_price"])])
    assert set(got) == set(errors)
    for key, each in errors.items():
        means = [sum(column) / len(each) for column in zip(*each)]
        assert got[key]["forecasts"] == len(each)
        assert [got[key][x] for x in ("no_change_error", "series_error", "filings_error")] == pytest.approx(means)
