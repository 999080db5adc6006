"""Price forecasts.

``forecast_prices`` fits, per ticker, a first-difference autoregression with
drift, d_t = a + b * d_(t-1), by ordinary least squares, and unrolls it three
quarters ahead.  The fit is a grouped aggregate (``regr_slope``,
``regr_intercept``) over one row per ticker and quarter, so it runs as one
distributed aggregation over all tickers at once.

``forecast_from_fundamentals`` predicts the price one to three quarters ahead
from a carrier's filed quarterly metrics with one linear model per horizon,
trained only on periods earlier than the ones it scores.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.scalar import quarter_index
from skyledger.plans.market import PUBLISHED_UNTIL, quarter_label, stock_quarterly_frame


def forecast_prices(stock: DataFrame, horizon: int = 3, price: str = "End_Price") -> DataFrame:
    """Next ``horizon`` quarterly prices per ticker from an AR(1) model on price differences.

    y is the price series with missing quarters removed and d its first
    difference.  With fewer than two (d_(t-1), d_t) pairs, or a constant
    d_(t-1), the slope is 0 and the drift the mean difference.  Tickers with
    fewer than two prices get no rows.  Forecast periods follow the ticker's
    last quarter.
    """
    q = quarter_index("YEAR", "QUARTER")
    df = stock.select("Ticker", q.alias("__q"), F.col(price).alias("__y"))
    w = Window.partitionBy("Ticker").orderBy("__q")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__d", F.col("__y") - F.last("__y", ignorenulls=True).over(before))
    df = df.withColumn("__dp", F.when(F.col("__d").isNotNull(), F.last("__d", ignorenulls=True).over(before)))
    paired = F.col("__d").isNotNull() & F.col("__dp").isNotNull()
    fit = df.groupBy("Ticker").agg(
        F.count("__y").alias("__n"),
        F.count(F.when(paired, 1)).alias("__pairs"),
        F.min(F.when(paired, F.col("__dp"))).alias("__lo"),
        F.max(F.when(paired, F.col("__dp"))).alias("__hi"),
        F.regr_slope(F.when(paired, F.col("__d")), F.when(paired, F.col("__dp"))).alias("__b"),
        F.regr_intercept(F.when(paired, F.col("__d")), F.when(paired, F.col("__dp"))).alias("__a"),
        F.avg("__d").alias("__mean_d"),
        F.max(F.when(F.col("__y").isNotNull(), F.struct("__q", "__y"))).getField("__y").alias("__last_y"),
        F.max(F.when(F.col("__d").isNotNull(), F.struct("__q", "__d"))).getField("__d").alias("__last_d"),
        F.max("__q").alias("__last_q"),
    ).where(F.col("__n") >= 2)
    fitted = (F.col("__pairs") >= 2) & (F.col("__lo") != F.col("__hi")) & F.col("__b").isNotNull()
    fit = fit.withColumn("__bb", F.when(fitted, F.col("__b")).otherwise(F.lit(0.0)))
    fit = fit.withColumn("__aa", F.when(fitted, F.col("__a")).otherwise(F.col("__mean_d")))
    steps, d, level = [], F.col("__last_d"), F.col("__last_y")
    for h in range(1, horizon + 1):
        d = F.col("__aa") + F.col("__bb") * d
        level = level + d
        steps.append(F.struct(F.lit(h).alias("step"), level.alias("forecast_price")))
    out = fit.select("Ticker", "__last_q", F.inline(F.array(*steps)))
    year, quarter = quarter_label(F.col("__last_q") + F.col("step"))
    return out.select("Ticker", F.col("step").cast("int").alias("step"), year.alias("YEAR"),
                      quarter.alias("QUARTER"), "forecast_price")


def forecast_prices_job(spark: SparkSession, root: str, as_of: dt.date | None = PUBLISHED_UNTIL) -> DataFrame:
    return forecast_prices(stock_quarterly_frame(spark, root, as_of))


FUNDAMENTAL_FEATURES = ("P1_2_OP_REVENUES", "P1_2_NET_INCOME", "B1_LONG_TERM_DEBT", "B1_CASH",
                        "P1A_EMPTOTAL", "T1_AVL_SEAT_MILES_320", "P12A_TOTAL_COST")


def forecast_from_fundamentals(panel: DataFrame, features: Sequence[str] = FUNDAMENTAL_FEATURES,
                               horizon: int = 3, target: str = "STOCK_Average_Price",
                               train_share: float = 0.8) -> DataFrame:
    """Price ``h`` quarters ahead from this quarter's filed metrics, one linear model per ``h``.

    The panel is first reduced to one row per carrier and quarter (means of
    multiplied rows).  For each horizon a row pairs the features at quarter t
    with the target at t + h (a self-join on the shifted quarter).  Periods
    are split by time at a cut-off: models train on rows whose target quarter is
    not after it and score rows whose own quarter is not before it, so no label
    is later than the quarter of any scored row; rows that span the cut-off are
    left out.  Quarters whose price is not known yet are scored as well, with no
    actual price.
    Missing features are imputed with 0 plus a missing-indicator.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    per_q = panel.groupBy("UNIQUE_CARRIER", "YEAR", "QUARTER").agg(
        *[F.avg(f).alias(f) for f in features], F.avg(target).alias("__target"))
    # One row per carrier and quarter, reused by every horizon and every solver
    # pass: written once to the checkpoint folder so the panel is not rebuilt.
    per_q = per_q.withColumn("__q", quarter_index("YEAR", "QUARTER")).checkpoint()
    targets = per_q.where(F.col("__target").isNotNull()).select(
        "UNIQUE_CARRIER", F.col("__q").alias("__tq"), F.col("__target").alias("label"))
    # The first and last target quarter, one row, fix the time split for every horizon.
    bounds = targets.agg(F.min("__tq").alias("lo"), F.max("__tq").alias("hi")).first()
    cut = bounds["lo"] + int((bounds["hi"] - bounds["lo"]) * train_share) if bounds["lo"] is not None else 0
    feats = []
    for f in features:
        feats += [F.coalesce(F.col(f), F.lit(0.0)).alias(f"__f_{f}"),
                  F.col(f).isNull().cast("double").alias(f"__m_{f}")]
    base = per_q.select("UNIQUE_CARRIER", "YEAR", "QUARTER", "__q", *feats)
    inputs = [c for f in features for c in (f"__f_{f}", f"__m_{f}")]
    results = []
    for h in range(1, horizon + 1):
        rows = base.join(targets, (base["UNIQUE_CARRIER"] == targets["UNIQUE_CARRIER"])
                         & (targets["__tq"] == base["__q"] + h), "left").drop(targets["UNIQUE_CARRIER"])
        rows = rows.withColumn("__tq", F.col("__q") + h).withColumn("split", F.when(F.col("__q") >= F.lit(cut), "test").when(
            (F.col("__tq") <= F.lit(cut)) & F.col("label").isNotNull(), "train")).where("split IS NOT NULL")
        model = Pipeline(stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                             elasticNetParam=0.0, standardization=True),
        ]).fit(rows.where(F.col("split") == "train"))
        scored = model.transform(rows)
        year, quarter = quarter_label(F.col("__tq"))
        results.append(scored.select(
            "UNIQUE_CARRIER", F.lit(h).alias("horizon"), F.col("YEAR").alias("FEATURE_YEAR"),
            F.col("QUARTER").alias("FEATURE_QUARTER"), year.alias("TARGET_YEAR"),
            quarter.alias("TARGET_QUARTER"), F.col("label").alias("actual_price"),
            F.col("prediction").alias("predicted_price"), "split"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def forecast_from_fundamentals_job(spark: SparkSession, root: str) -> DataFrame:
    """Fundamentals-based price predictions from the panel, one model per horizon."""
    from skyledger.plans.panel import load_merged

    return forecast_from_fundamentals(load_merged(spark, root))


# Reference SQL (DuckDB dialect) for the difference autoregression over the stock metrics.
def _forecast_sql() -> str:
    from skyledger.plans.market import STOCK_QUARTERLY_SQL

    return f"""
WITH s AS ({STOCK_QUARTERLY_SQL}),
y AS (SELECT Ticker, YEAR * 4 + QUARTER - 1 AS qi, End_Price AS y FROM s WHERE End_Price IS NOT NULL),
d AS (SELECT *, y - lag(y) OVER w AS d FROM y WINDOW w AS (PARTITION BY Ticker ORDER BY qi)),
dd AS (SELECT *, lag(d) OVER w AS dp FROM d WINDOW w AS (PARTITION BY Ticker ORDER BY qi)),
f AS (SELECT Ticker, count(*) AS n,
             count(*) FILTER (WHERE d IS NOT NULL AND dp IS NOT NULL) AS pairs,
             min(dp) FILTER (WHERE d IS NOT NULL) AS lo, max(dp) FILTER (WHERE d IS NOT NULL) AS hi,
             regr_slope(d, dp) AS b, regr_intercept(d, dp) AS a, avg(d) AS mean_d,
             arg_max(y, qi) AS last_y, arg_max(d, qi) FILTER (WHERE d IS NOT NULL) AS last_d
      FROM dd GROUP BY Ticker HAVING count(*) >= 2),
last_q AS (SELECT Ticker, max(YEAR * 4 + QUARTER - 1) AS lq FROM s GROUP BY Ticker),
c AS (SELECT f.*, lq,
             CASE WHEN pairs >= 2 AND lo <> hi AND b IS NOT NULL THEN b ELSE 0 END AS bb,
             CASE WHEN pairs >= 2 AND lo <> hi AND b IS NOT NULL THEN a ELSE mean_d END AS aa
      FROM f JOIN last_q USING (Ticker)),
h1 AS (SELECT *, aa + bb * last_d AS d1 FROM c),
h2 AS (SELECT *, aa + bb * d1 AS d2 FROM h1),
h3 AS (SELECT *, aa + bb * d2 AS d3 FROM h2)
SELECT Ticker, 1 AS step, CAST((lq + 1) // 4 AS INTEGER) AS YEAR, CAST((lq + 1) % 4 + 1 AS INTEGER) AS QUARTER,
       last_y + d1 AS forecast_price FROM h3
UNION ALL SELECT Ticker, 2, CAST((lq + 2) // 4 AS INTEGER), CAST((lq + 2) % 4 + 1 AS INTEGER), last_y + d1 + d2 FROM h3
UNION ALL SELECT Ticker, 3, CAST((lq + 3) // 4 AS INTEGER), CAST((lq + 3) % 4 + 1 AS INTEGER),
                 last_y + d1 + d2 + d3 FROM h3
"""


FORECAST_PRICES_SQL = _forecast_sql()
