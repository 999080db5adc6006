"""Daily bar indicators and their resampling to calendar quarters.

One window specification, partitioned by ticker and ordered by date, drives
every daily indicator.  A ticker has at most one bar per trading day, so a
window partition is bounded by the length of the price history, not by the
size of the table; more tickers mean more partitions, never bigger ones.

The quarterly aggregate and the quarter-over-quarter windows reuse the
ticker partitioning of the daily window, so the whole daily-to-quarterly
chain costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.scalar import quarter_index, ratio


def _ticker_window(ticker: str = "Ticker", date: str = "Date"):
    return Window.partitionBy(ticker).orderBy(date)


def _return_expr(close: str = "Close"):
    """Close over the previous bar's close, minus one, both carried forward over missing closes.

    The previous bar's carried close is the latest non-NULL close strictly
    before this bar, so both come from one window with two frames.
    """
    w = _ticker_window()
    current = F.last(F.col(close), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    previous = F.last(F.col(close), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return ratio(current, previous) - 1


def _volume_mean_expr(n: int, volume: str = "Volume"):
    w = _ticker_window().rowsBetween(-(n - 1), 0)
    v = F.col(volume)
    return F.when(F.count(v).over(w) == n, F.avg(v).over(w))


def _volatility_expr(n: int, returns: str = "DailyReturn"):
    w = _ticker_window().rowsBetween(-(n - 1), 0)
    r = F.col(returns)
    return F.when(F.count(r).over(w) == n, F.stddev_samp(r).over(w))


def daily_indicators(daily: DataFrame) -> DataFrame:
    """Add DailyReturn, Volume_MA_5 and Volatility to every bar (two projections over one window spec)."""
    first = daily.select("*", _return_expr().alias("DailyReturn"), _volume_mean_expr(5).alias("Volume_MA_5"))
    return first.select("*", _volatility_expr(20).alias("Volatility"))


QUARTERLY_COLUMNS = ["Average_Price", "End_Price", "Start_Price", "High_Price", "Low_Price",
                     "Volume", "Volatility", "Return", "YEAR", "QUARTER", "Ticker"]


def quarterly_bars(indicators: DataFrame) -> DataFrame:
    """Resample bars with indicators to one row per ticker and calendar quarter.

    Quarters from the ticker's first bar to its last are all present; a quarter
    without bars has NULL metrics.  Start and end prices are the first and last
    non-NULL closes by date.  Return compares end prices, each carried forward
    from the latest earlier quarter when missing.
    """
    close = F.col("Close")
    q = indicators.withColumn("__q", quarter_index(F.year("Date"), F.quarter("Date")))
    # Dates are unique within a ticker; a NULL ordering value is skipped by max_by/min_by.
    dated = F.when(close.isNotNull(), F.col("Date"))
    agg = q.groupBy("Ticker", "__q").agg(
        F.avg(close).alias("Average_Price"),
        F.max_by(close, dated).alias("End_Price"),
        F.min_by(close, dated).alias("Start_Price"),
        F.max("High").alias("High_Price"),
        F.min("Low").alias("Low_Price"),
        F.avg("Volume").alias("Volume"),
        F.avg("Volatility").alias("Volatility"),
    )
    w = Window.partitionBy("Ticker").orderBy("__q")
    # Each quarter row also emits the empty quarters up to the next quarter with bars.
    agg = agg.withColumn("__last", F.coalesce(F.lead("__q").over(w) - 1, F.col("__q")))
    metrics = ["Average_Price", "End_Price", "Start_Price", "High_Price", "Low_Price", "Volume", "Volatility"]
    spread = agg.select("Ticker", "__q", *metrics, F.explode(F.sequence(F.col("__q"), F.col("__last"))).alias("__qq"))
    same = F.col("__qq") == F.col("__q")
    w2 = Window.partitionBy("Ticker").orderBy("__qq")
    end = F.when(same, F.col("End_Price"))
    current = F.last(end, ignorenulls=True).over(w2.rowsBetween(Window.unboundedPreceding, 0))
    previous = F.last(end, ignorenulls=True).over(w2.rowsBetween(Window.unboundedPreceding, -1))
    year = F.floor(F.col("__qq") / 4).cast("int")
    out = spread.select(*[F.when(same, F.col(m)).alias(m) for m in metrics],
                        (ratio(current, previous) - 1).alias("Return"), year.alias("YEAR"),
                        (F.col("__qq") - year * 4 + 1).cast("int").alias("QUARTER"), "Ticker")
    return out.select(*QUARTERLY_COLUMNS)
