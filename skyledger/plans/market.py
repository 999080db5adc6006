"""Stock jobs: daily indicators, quarterly stock metrics and market views.

The quarterly stock metrics are the panel's stock input.  Every job reads the
``daily_bars`` table (one bar per ticker and trading day) and the ``tickers``
dimension that maps listed airlines to carrier codes and names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.scalar import ratio, round_numeric
from skyledger.operators.bars import QUARTERLY_COLUMNS, daily_indicators, quarterly_bars
from skyledger.operators.joins import attach_carrier
from skyledger.session import fresh_dir
from skyledger.sources.sinks import CSV_WRITE_OPTIONS
from skyledger.sources.tables import load_table

# The published stock metrics use the price history up to this day (exclusive).
PUBLISHED_UNTIL = dt.date(2025, 1, 1)
# Days of history kept before that day (34 years of 365 days).
PRICE_HISTORY_DAYS = 365 * 34

STOCK_COLUMNS = QUARTERLY_COLUMNS + ["UNIQUE_CARRIER_NAME", "UNIQUE_CARRIER"]
STOCK_SCHEMA = ("Average_Price double, End_Price double, Start_Price double, High_Price double, "
                "Low_Price double, Volume double, Volatility double, Return double, YEAR int, "
                "QUARTER int, Ticker string, UNIQUE_CARRIER_NAME string, UNIQUE_CARRIER string")
BAR_COLUMNS = ["Ticker", "Date", "High", "Low", "Close", "Volume"]


def stock_quarterly(daily: DataFrame, tickers: DataFrame, as_of: dt.date | None = None,
                    history_days: int = PRICE_HISTORY_DAYS, scale: int | None = 2) -> DataFrame:
    """Quarterly price, range, volume, volatility and return per listed airline.

    Keeps the bars of listed tickers in ``[as_of - history_days, as_of)``,
    computes the daily indicators and the quarterly resampling over them,
    labels each ticker with its carrier, and rounds every double last.
    """
    end = as_of or dt.date.today()
    start = end - dt.timedelta(days=history_days)
    bars = daily.select(*BAR_COLUMNS).where((F.col("Date") >= F.lit(start)) & (F.col("Date") < F.lit(end)))
    bars = bars.join(tickers.select("Ticker"), "Ticker", "left_semi")
    quarterly = quarterly_bars(daily_indicators(bars))
    out = attach_carrier(quarterly, tickers).select(*STOCK_COLUMNS)
    return round_numeric(out, scale)


def publish_single_csv(df: DataFrame, path: str, order: Iterable[str], mode: str = "errorifexists") -> None:
    """Write one headered CSV file sorted by ``order``.

    Only for outputs with a size bound (the stock metrics have one row per
    listed ticker and quarter), since one task writes the file.
    """
    (df.repartition(1).sortWithinPartitions(*order)
       .write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path))


def day_after_last_bar(daily: DataFrame) -> dt.date:
    """The end date that takes in every bar; today if there are none."""
    last = daily.agg(F.max("Date")).first()[0]
    return last + dt.timedelta(days=1) if last else dt.date.today()


def stock_quarterly_job(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = PUBLISHED_UNTIL) -> DataFrame:
    """Compute the stock metrics, publish them as one sorted CSV and return the published rows."""
    daily = load_table(spark, root, "daily_bars")
    tickers = load_table(spark, root, "tickers")
    target = out or fresh_dir(spark, "stock_quarterly")
    publish_single_csv(stock_quarterly(daily, tickers, as_of), target, ["Ticker", "YEAR", "QUARTER"])
    return spark.read.schema(STOCK_SCHEMA).option("header", True).option("escape", '"').csv(target)


def stock_quarterly_frame(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The stock metrics as a lazy frame (no publishing) up to `as_of`, by default over all bars."""
    daily = load_table(spark, root, "daily_bars")
    return stock_quarterly(daily, load_table(spark, root, "tickers"), as_of or day_after_last_bar(daily))


def daily_indicators_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily return, five-bar volume mean and twenty-bar volatility for every bar of every ticker."""
    daily = load_table(spark, root, "daily_bars").select(*BAR_COLUMNS)
    return daily_indicators(daily).select("Ticker", "Date", "Close", "DailyReturn", "Volume_MA_5", "Volatility")


def quarterly_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's bars resampled to calendar quarters, unrounded."""
    daily = load_table(spark, root, "daily_bars").select(*BAR_COLUMNS)
    return quarterly_bars(daily_indicators(daily))


def collection_summary(stock: DataFrame) -> DataFrame:
    """Distinct tickers, first and last (YEAR, QUARTER) pair and row count of the stock metrics."""
    period = F.struct(F.col("YEAR").alias("y"), F.col("QUARTER").alias("q"))
    s = stock.agg(F.count_distinct("Ticker").alias("tickers"), F.min(period).alias("first"),
                  F.max(period).alias("last"), F.count(F.lit(1)).alias("rows"))
    return s.select("tickers", F.col("first.y").alias("first_year"), F.col("first.q").alias("first_quarter"),
                    F.col("last.y").alias("last_year"), F.col("last.q").alias("last_quarter"), "rows")


def stock_collection_summary_job(spark: SparkSession, root: str, as_of: dt.date | None = PUBLISHED_UNTIL) -> DataFrame:
    return collection_summary(stock_quarterly_frame(spark, root, as_of))


def price_history(daily: DataFrame, ticker: str, years: Iterable[int], quarters: Iterable[int]) -> DataFrame:
    """Date, close and volume of one ticker's bars in the chosen years and quarters."""
    years, quarters = sorted(set(years)), sorted(set(quarters))
    if not years or not quarters:
        return daily.where(F.lit(False)).select("Date", "Close", "Volume")
    d = F.col("Date")
    # The date bounds let the Parquet reader skip row groups; the exact test follows.
    bounds = (d >= F.lit(dt.date(years[0], 1, 1))) & (d < F.lit(dt.date(years[-1] + 1, 1, 1)))
    rows = daily.where((F.col("Ticker") == ticker) & bounds)
    rows = rows.where(F.year(d).isin(years) & F.quarter(d).isin(quarters))
    return rows.select("Date", "Close", "Volume")


def price_history_job(spark: SparkSession, root: str, ticker: str = "AXWN",
                      years: Iterable[int] = (2023, 2024), quarters: Iterable[int] = (1, 2)) -> DataFrame:
    return price_history(load_table(spark, root, "daily_bars"), ticker, years, quarters)


def compare_prices(daily: DataFrame, base: str, peers: DataFrame) -> DataFrame:
    """One ticker's close beside each peer's on shared dates, both rebased to 100 on the pair's first shared date.

    ``peers`` is a frame with a ``Ticker`` column.  The base side holds one
    ticker's bars, at most one per trading day; the per-peer window is bounded
    the same way.
    """
    close = F.col("Close")
    base_bars = daily.where((F.col("Ticker") == base) & close.isNotNull()).select("Date", close.alias("__b"))
    peer_bars = (daily.where(close.isNotNull() & (F.col("Ticker") != base))
                 .join(peers.select("Ticker"), "Ticker", "left_semi")
                 .select(F.col("Ticker").alias("peer"), "Date", close.alias("__p")))
    pairs = peer_bars.join(base_bars, "Date")
    w = Window.partitionBy("peer").orderBy("Date")
    first_b = F.first("__b").over(w)
    first_p = F.first("__p").over(w)
    return pairs.select("peer", "Date",
                        ratio(F.lit(100.0) * F.col("__b"), first_b).alias("base_index"),
                        ratio(F.lit(100.0) * F.col("__p"), first_p).alias("peer_index"))


def compare_prices_job(spark: SparkSession, root: str, base: str = "AXWN") -> DataFrame:
    return compare_prices(load_table(spark, root, "daily_bars"), base, load_table(spark, root, "tickers"))


def industry_trend(stock: DataFrame) -> DataFrame:
    """Equal-weight mean return per quarter over tickers, and each ticker's excess over it.

    The window groups one quarter's tickers, a set bounded by the tickers dimension.
    """
    w = Window.partitionBy("YEAR", "QUARTER")
    out = stock.select("Ticker", "YEAR", "QUARTER", "Return", F.avg("Return").over(w).alias("industry_return"))
    return out.withColumn("excess_return", F.col("Return") - F.col("industry_return"))


def industry_trend_job(spark: SparkSession, root: str, as_of: dt.date | None = PUBLISHED_UNTIL) -> DataFrame:
    return industry_trend(stock_quarterly_frame(spark, root, as_of))


def quarter_label(idx):
    """YEAR and QUARTER columns from a consecutive quarter number."""
    year = F.floor(idx / 4).cast("int")
    return year, (idx - year * 4 + 1).cast("int")


__all__ = [
    "stock_quarterly", "stock_quarterly_job", "daily_indicators_job", "quarterly_bars_job",
    "collection_summary", "stock_collection_summary_job", "price_history", "price_history_job",
    "compare_prices", "compare_prices_job", "industry_trend", "industry_trend_job",
    "quarter_label",
]


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _indicators_sql(bars: str = "daily_bars") -> str:
    return f"""
    SELECT Ticker, Date, High, Low, Close, Volume, DailyReturn,
           CASE WHEN count(Volume) OVER w5 = 5 THEN avg(Volume) OVER w5 END AS Volume_MA_5,
           CASE WHEN count(DailyReturn) OVER w20 = 20 THEN stddev_samp(DailyReturn) OVER w20 END AS Volatility
    FROM (SELECT *, CASE WHEN lag(c) OVER w = 0 THEN NULL ELSE c / lag(c) OVER w - 1 END AS DailyReturn
          FROM (SELECT *, last_value(Close IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY Date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM {bars})
          WINDOW w AS (PARTITION BY Ticker ORDER BY Date))
    WINDOW w5 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w20 AS (PARTITION BY Ticker ORDER BY Date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""


def _quarterly_sql(bars: str = "daily_bars") -> str:
    return f"""
    WITH d AS ({_indicators_sql(bars)}),
    q AS (SELECT Ticker, year(Date) * 4 + quarter(Date) - 1 AS qi, avg(Close) AS Average_Price,
                 arg_max(Close, Date) FILTER (WHERE Close IS NOT NULL) AS End_Price,
                 arg_min(Close, Date) FILTER (WHERE Close IS NOT NULL) AS Start_Price,
                 max(High) AS High_Price, min(Low) AS Low_Price, avg(Volume) AS Volume, avg(Volatility) AS Volatility
          FROM d GROUP BY ALL),
    spine AS (SELECT Ticker, unnest(generate_series(min(qi), max(qi))) AS qi FROM q GROUP BY Ticker),
    j AS (SELECT spine.Ticker, spine.qi, Average_Price, End_Price, Start_Price, High_Price, Low_Price, Volume,
                 Volatility FROM spine LEFT JOIN q USING (Ticker, qi)),
    e AS (SELECT *, last_value(End_Price IGNORE NULLS) OVER (PARTITION BY Ticker ORDER BY qi
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS E FROM j)
    SELECT Average_Price, End_Price, Start_Price, High_Price, Low_Price, Volume, Volatility,
           CASE WHEN lag(E) OVER w = 0 THEN NULL ELSE E / lag(E) OVER w - 1 END AS Return,
           CAST(qi // 4 AS INTEGER) AS YEAR, CAST(qi % 4 + 1 AS INTEGER) AS QUARTER, Ticker
    FROM e WINDOW w AS (PARTITION BY Ticker ORDER BY qi)"""


_STOCK_BARS = ("(SELECT * FROM daily_bars WHERE Ticker IN (SELECT Ticker FROM tickers) "
               "AND Date >= DATE '2025-01-01' - INTERVAL 12410 DAY AND Date < DATE '2025-01-01')")
_ROUNDED = ", ".join(f"round_even({c}, 2) AS {c}" for c in
                     ("Average_Price", "End_Price", "Start_Price", "High_Price", "Low_Price", "Volume", "Volatility",
                      "Return"))
STOCK_QUARTERLY_SQL = f"""
SELECT {_ROUNDED}, YEAR, QUARTER, q.Ticker, t.UNIQUE_CARRIER_NAME, t.UNIQUE_CARRIER
FROM ({_quarterly_sql(_STOCK_BARS)}) q JOIN tickers t USING (Ticker)
"""

DAILY_INDICATORS_SQL = f"SELECT Ticker, Date, Close, DailyReturn, Volume_MA_5, Volatility FROM ({_indicators_sql()})"
QUARTERLY_BARS_SQL = _quarterly_sql()

STOCK_COLLECTION_SUMMARY_SQL = f"""
WITH s AS ({STOCK_QUARTERLY_SQL})
SELECT (SELECT count(DISTINCT Ticker) FROM s) AS tickers,
       (SELECT YEAR FROM s ORDER BY YEAR, QUARTER LIMIT 1) AS first_year,
       (SELECT QUARTER FROM s ORDER BY YEAR, QUARTER LIMIT 1) AS first_quarter,
       (SELECT YEAR FROM s ORDER BY YEAR DESC, QUARTER DESC LIMIT 1) AS last_year,
       (SELECT QUARTER FROM s ORDER BY YEAR DESC, QUARTER DESC LIMIT 1) AS last_quarter,
       (SELECT count(*) FROM s) AS rows
"""

INDUSTRY_TREND_SQL = f"""
WITH s AS ({STOCK_QUARTERLY_SQL})
SELECT Ticker, YEAR, QUARTER, Return, avg(Return) OVER (PARTITION BY YEAR, QUARTER) AS industry_return,
       Return - avg(Return) OVER (PARTITION BY YEAR, QUARTER) AS excess_return
FROM s
"""

PRICE_HISTORY_SQL = """
SELECT Date, Close, Volume FROM daily_bars
WHERE Ticker = 'AXWN' AND year(Date) IN (2023, 2024) AND quarter(Date) IN (1, 2)
"""

COMPARE_PRICES_SQL = """
WITH b AS (SELECT Date, Close AS bc FROM daily_bars WHERE Ticker = 'AXWN' AND Close IS NOT NULL),
p AS (SELECT Ticker AS peer, Date, Close AS pc FROM daily_bars
      WHERE Close IS NOT NULL AND Ticker <> 'AXWN' AND Ticker IN (SELECT Ticker FROM tickers)),
j AS (SELECT peer, Date, bc, pc FROM p JOIN b USING (Date))
SELECT peer, Date,
       100.0 * bc / NULLIF(first_value(bc) OVER (PARTITION BY peer ORDER BY Date), 0) AS base_index,
       100.0 * pc / NULLIF(first_value(pc) OVER (PARTITION BY peer ORDER BY Date), 0) AS peer_index
FROM j
"""

__all__ += ["STOCK_QUARTERLY_SQL", "DAILY_INDICATORS_SQL", "QUARTERLY_BARS_SQL", "STOCK_COLLECTION_SUMMARY_SQL",
            "INDUSTRY_TREND_SQL", "PRICE_HISTORY_SQL", "COMPARE_PRICES_SQL"]
