"""Forecasts from filings: each carrier's revenue and expense, and stock prices from filed metrics.

Both fit many small linear models at once with grouped sums, so one aggregation serves all carriers.

``forecast_financials`` fits a straight line plus a level for each season to every carrier and measure.

``price_outlook`` learns from all carriers how filed metrics relate to the price change that follows.  Every ticker has a cut-off
of its own, the quarter of its latest filing; its model comes from running sums up to that quarter and so knows nothing later.
The same sums give the model of any past quarter, which ``forecast_accuracy`` uses to test the forecasts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.scalar import quarter_index, ratio
from skyledger.plans.forecast import forecast_prices
from skyledger.plans.kpis import quarter_sums
from skyledger.plans.market import PUBLISHED_UNTIL, quarter_label, stock_quarterly_frame
from skyledger.sources.tables import load_table

FINANCIALS = ("OP_REVENUES", "OP_EXPENSES")
SEASONS = 4
#: Metrics that the price model uses, and what a change of the price is limited to (as a logarithm).
METRICS, MOST_CHANGE = ("margin", "growth"), 1.0
#: Pulls the price model towards "no effect" where there are few or similar filings.
RIDGE = 1.0


# ---------------------------------------------------------------- revenue and expense

def forecast_financials(p1_2: DataFrame, measures: Sequence[str] = FINANCIALS, horizon: int = 3) -> DataFrame:
    """Each measure of each carrier for the ``horizon`` quarters after its last filing, with the actual of a year before.

    The trend is the least-squares slope around the levels of the four seasons; the latest year then moves the level.  A
    measure seen only once in each season has no trend, and a season never seen takes the mean level.
    """
    sums = quarter_sums(p1_2, measures).withColumn("t", quarter_index("YEAR", "QUARTER"))
    last = sums.groupBy("UNIQUE_CARRIER").agg(F.max("t").alias("last"))
    stacked = ", ".join(f"'{m}', {m}" for m in measures)
    # Quarters are counted back from the carrier's last one, which keeps the sums small.
    rows = (sums.join(last, "UNIQUE_CARRIER")
            .selectExpr("UNIQUE_CARRIER", "last", "CAST(t - last AS DOUBLE) AS t", f"pmod(t, {SEASONS}) AS season", f"stack({len(measures)}, {stacked}) AS (measure, y)")
            .where("y IS NOT NULL"))
    levels = rows.groupBy("UNIQUE_CARRIER", "measure", "last", "season").agg(
        F.avg("t").alias("mt"), F.avg("y").alias("my"), F.count("y").alias("n"),
        (F.covar_pop("t", "y") * F.count("y")).alias("ty"), (F.var_pop("t") * F.count("t")).alias("tt"),
        F.collect_list(F.when(F.col("t") > -2 * SEASONS, F.struct("t", "y"))).alias("recent"))
    model = levels.groupBy("UNIQUE_CARRIER", "measure", "last").agg(
        F.coalesce(F.try_divide(F.sum("ty"), F.sum("tt")), F.lit(0.0)).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("season", F.struct("mt", "my")))).alias("levels"),
        (F.sum(F.col("mt") * F.col("n")) / F.sum("n")).alias("mt"), (F.sum(F.col("my") * F.col("n")) / F.sum("n")).alias("my"),
        F.flatten(F.collect_list("recent")).alias("recent"))  # eight quarters at most

    def fitted(t: Column, season: Column) -> Column:
        level = F.coalesce(F.try_element_at("levels", season), F.struct("mt", "my"))
        return level["my"] + F.col("slope") * (t - level["mt"])

    # What the latest year differs from the model by.
    misses = F.transform(F.filter("recent", lambda r: r["t"] > -SEASONS), lambda r: r["y"] - fitted(r["t"], F.pmod((F.col("last") + r["t"]).cast("int"), F.lit(SEASONS))))
    shift = F.coalesce(F.try_divide(F.aggregate(misses, F.lit(0.0), lambda a, b: a + b), F.size(misses)), F.lit(0.0))
    steps = model.withColumn("shift", shift).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    year, quarter = quarter_label(F.col("last") + F.col("step"))
    ago = F.filter("recent", lambda r: r["t"] == F.col("step") - SEASONS)
    return steps.select("UNIQUE_CARRIER", "measure", "step", year.alias("YEAR"), quarter.alias("QUARTER"), F.get(ago, 0)["y"].alias("year_ago"),
                        (fitted(F.col("step").cast("double"), F.pmod(F.col("last") + F.col("step"), F.lit(SEASONS))) + F.col("shift")).alias("forecast"))


def forecast_financials_job(spark: SparkSession, root: str) -> DataFrame:
    """Operating revenue and expense of every carrier, three quarters ahead."""
    return forecast_financials(load_table(spark, root, "sched_p1_2"))


# ---------------------------------------------------------------- stock prices

def filed_metrics(p1_2: DataFrame) -> DataFrame:
    """Operating margin, and revenue growth on the year before, of each carrier and quarter ``t``; both from -1 to 1."""
    sums = quarter_sums(p1_2, ["OP_REVENUES", "OP_PROFIT_LOSS"]).withColumn("t", quarter_index("YEAR", "QUARTER"))
    ago = sums.select("UNIQUE_CARRIER", (F.col("t") + 4).alias("t"), F.col("OP_REVENUES").alias("ago"))

    def within_one(value: Column) -> Column:
        return F.greatest(F.least(value, F.lit(1.0)), F.lit(-1.0))

    return sums.join(ago, ["UNIQUE_CARRIER", "t"], "left").select(
        "UNIQUE_CARRIER", "t", within_one(ratio("OP_PROFIT_LOSS", "OP_REVENUES")).alias("margin"),
        within_one(ratio(F.col("OP_REVENUES") - F.col("ago"), F.abs("ago"))).alias("growth"))


def _latest(rows: DataFrame, origins: DataFrame, by: str, value: Column) -> DataFrame:
    """For each origin (columns ``by`` and ``origin``) the latest of the rows of its key that is not after it."""
    return origins.select(by, "origin").distinct().join(rows, by).where(F.col("t") <= F.col("origin")).groupBy(by, "origin").agg(
        F.max(F.struct("t", value.alias("value"))).getField("value").alias("latest"))


def price_outlook(stock: DataFrame, metrics: DataFrame, origins: DataFrame, horizon: int = 3) -> DataFrame:
    """Price of each ticker 1 to ``horizon`` quarters after each of its origins, from filed metrics.

    ``stock`` holds End_Price by Ticker and quarter, ``metrics`` comes from ``filed_metrics``, and ``origins`` holds Ticker,
    UNIQUE_CARRIER and origin (a quarter number).  Returns these, step, last_price and forecast_price.  An origin before the
    ticker's first price has no rows.  Nothing after the origin is used, of any carrier: prices count for training once they
    are known.  Without any history to learn from, the last price is the forecast.
    """
    prices = stock.where("End_Price IS NOT NULL").select("Ticker", "UNIQUE_CARRIER", quarter_index("YEAR", "QUARTER").alias("t"), F.col("End_Price").alias("price"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    later = prices.select("Ticker", F.col("t").alias("known"), F.col("price").alias("later"))
    pairs = prices.join(metrics, ["UNIQUE_CARRIER", "t"]).select("*", steps).withColumn("known", F.col("t") + F.col("step")).join(later, ["Ticker", "known"])
    pairs = pairs.where("price > 0 AND later > 0 AND margin IS NOT NULL AND growth IS NOT NULL")
    a, b = METRICS
    moments = {"n": "1D", "sa": a, "sb": b, "sy": "y", "aa": f"{a} * {a}", "bb": f"{b} * {b}", "ab": f"{a} * {b}", "ay": f"{a} * y", "by": f"{b} * y"}
    y = F.greatest(F.least(F.log(F.col("later") / F.col("price")), F.lit(MOST_CHANGE)), F.lit(-MOST_CHANGE))
    sums = pairs.withColumn("y", y).groupBy("step", "known").agg(*[F.expr(f"sum({text})").alias(name) for name, text in moments.items()])
    # Origins get a place among the quarters, where the sums up to them can be read.
    places = origins.select(steps, F.col("origin").alias("known"), *[F.lit(0.0).alias(name) for name in moments]).distinct()
    so_far = Window.partitionBy("step").orderBy("known")  # one row a quarter
    model = sums.unionByName(places).groupBy("step", "known").agg(*[F.sum(x).alias(x) for x in moments])
    model = model.select("step", F.col("known").alias("origin"), *[F.sum(x).over(so_far).alias(x) for x in moments])

    def around_mean(product: str, left: str, right: str) -> Column:
        return F.col(product) - F.coalesce(F.try_divide(F.col(left) * F.col(right), F.col("n")), F.lit(0.0))

    caa, cbb, cab = around_mean("aa", "sa", "sa") + RIDGE, around_mean("bb", "sb", "sb") + RIDGE, around_mean("ab", "sa", "sb")
    cay, cby = around_mean("ay", "sa", "sy"), around_mean("by", "sb", "sy")
    area = caa * cbb - cab * cab
    model = model.select("step", "origin", *[F.coalesce(F.try_divide(F.col(s), F.col("n")), F.lit(0.0)).alias(m) for s, m in (("sa", "ma"), ("sb", "mb"), ("sy", "my"))],
                         ((cbb * cay - cab * cby) / area).alias("wa"), ((caa * cby - cab * cay) / area).alias("wb"))

    last = _latest(prices.select("Ticker", "t", "price"), origins, "Ticker", F.col("price")).withColumnRenamed("latest", "last_price")
    known = _latest(metrics.where(f"{a} IS NOT NULL AND {b} IS NOT NULL"), origins, "UNIQUE_CARRIER", F.struct(*METRICS))
    rows = origins.join(last, ["Ticker", "origin"]).join(known, ["UNIQUE_CARRIER", "origin"], "left").join(model, "origin")
    # A carrier that filed no metrics is taken for an average one.
    change = F.col("my") + sum((F.col(w) * F.coalesce(F.col(f"latest.{x}") - F.col(m), F.lit(0.0)) for w, x, m in (("wa", a, "ma"), ("wb", b, "mb"))), F.lit(0.0))
    limited = F.greatest(F.least(change, F.lit(MOST_CHANGE)), F.lit(-MOST_CHANGE))
    return rows.select("Ticker", "UNIQUE_CARRIER", "origin", "step", "last_price", (F.col("last_price") * F.exp(limited)).alias("forecast_price"))


def filing_quarters(b1: DataFrame, tickers: DataFrame) -> DataFrame:
    """The quarters in which each ticker's carrier filed a balance sheet: Ticker, UNIQUE_CARRIER, origin."""
    filed = b1.where("YEAR IS NOT NULL AND QUARTER IS NOT NULL").select("UNIQUE_CARRIER", quarter_index("YEAR", "QUARTER").alias("origin")).distinct()
    return tickers.select("Ticker", "UNIQUE_CARRIER").distinct().join(filed, "UNIQUE_CARRIER").select("Ticker", "UNIQUE_CARRIER", "origin")


def price_outlook_job(spark: SparkSession, root: str) -> DataFrame:
    """Each listed airline's price for the three quarters after its latest filing."""
    filed = filing_quarters(load_table(spark, root, "sched_b1"), load_table(spark, root, "tickers"))
    origins = filed.groupBy("Ticker", "UNIQUE_CARRIER").agg(F.max("origin").alias("origin"))
    found = price_outlook(stock_quarterly_frame(spark, root), filed_metrics(load_table(spark, root, "sched_p1_2")), origins)
    year, quarter = quarter_label(F.col("origin") + F.col("step"))
    return found.select("Ticker", "UNIQUE_CARRIER", "step", year.alias("YEAR"), quarter.alias("QUARTER"), "last_price", "forecast_price")


def forecast_accuracy(stock: DataFrame, metrics: DataFrame, filed: DataFrame, least_prices: int = 8, horizon: int = 3) -> DataFrame:
    """Mean error of three price forecasts per ticker and step, over all past quarters with a filing.

    From each quarter in which the carrier filed and up to which ``least_prices`` prices are known: no change of the latest
    price, ``forecast_prices`` on the series so far, and ``price_outlook``.  Only forecasts whose price is known count.
    """
    prices = stock.select("Ticker", "YEAR", "QUARTER", "End_Price", quarter_index("YEAR", "QUARTER").alias("t"))
    upto = filed.select("Ticker", "origin").join(prices, "Ticker").where(F.col("t") <= F.col("origin"))
    tested = upto.groupBy("Ticker", "origin").agg(F.count("End_Price").alias("n"), F.max("t").alias("last")).where(F.col("n") >= least_prices)
    # A series that ends with each origin; one ticker has few quarters, so these series stay small.
    name = F.concat_ws("@", "origin", "Ticker").alias("series")
    series = upto.join(tested, ["Ticker", "origin"], "left_semi").select(name, "YEAR", "QUARTER", "End_Price").withColumnRenamed("series", "Ticker")
    step = quarter_index("YEAR", "QUARTER").alias("known")
    by_series = forecast_prices(series, 2 * horizon).select(F.col("Ticker").alias("series"), step, F.col("forecast_price").alias("by_series"))
    found = price_outlook(stock, metrics, filed.join(tested, ["Ticker", "origin"], "left_semi"), horizon).withColumn("known", F.col("origin") + F.col("step"))
    actual = prices.where("End_Price IS NOT NULL").select("Ticker", F.col("t").alias("known"), F.col("End_Price").alias("actual"))
    rows = found.join(actual, ["Ticker", "known"]).withColumn("series", F.concat_ws("@", "origin", "Ticker")).join(by_series, ["series", "known"], "left")

    def error(forecast: str) -> Column:
        return F.avg(F.abs(F.coalesce(F.col(forecast), F.col("last_price")) - F.col("actual")))

    return rows.groupBy("Ticker", "step").agg(F.count(F.lit(1)).alias("forecasts"), error("last_price").alias("no_change_error"),
                                              error("by_series").alias("series_error"), error("forecast_price").alias("filings_error"))


def forecast_accuracy_job(spark: SparkSession, root: str, as_of: dt.date | None = PUBLISHED_UNTIL) -> DataFrame:
    """How far the price forecasts were off in the past, against assuming no change."""
    stock = stock_quarterly_frame(spark, root, as_of).select("Ticker", "UNIQUE_CARRIER", "YEAR", "QUARTER", "End_Price").checkpoint()
    return forecast_accuracy(stock, filed_metrics(load_table(spark, root, "sched_p1_2")),
                             filing_quarters(load_table(spark, root, "sched_b1"), load_table(spark, root, "tickers")))
