"""Carriers against each other and against their own past: traffic shares and what moved operating profit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.catalog import K3
from skyledger.functions.scalar import quarter_of_month
from skyledger.operators.projections import remove_copies
from skyledger.plans.fleet import one_service_level
from skyledger.plans.kpis import class_traffic, quarter_sums
from skyledger.sources.tables import load_table


def market_share(t1: DataFrame) -> DataFrame:
    """Passenger miles, share of the industry and rank per carrier and quarter, and the quarter's concentration.

    Each month counts on one level of service classes, so carriers that file totals and those that file parts compare.  More
    passenger miles than seat miles are impossible and count as missing.  Concentration is the sum of squared shares.
    """
    miles = F.when(F.col("REV_PAX_MILES_140") > F.col("AVL_SEAT_MILES_320"), None).otherwise(F.col("REV_PAX_MILES_140"))
    rows = remove_copies(t1).where("UNIQUE_CARRIER IS NOT NULL AND YEAR IS NOT NULL AND MONTH IS NOT NULL").withColumn("passenger_miles", miles)
    monthly = one_service_level(rows, ["UNIQUE_CARRIER", "YEAR", "MONTH"], ["passenger_miles"])
    quarters = monthly.groupBy("UNIQUE_CARRIER", "YEAR", quarter_of_month("MONTH").alias("QUARTER")).agg(F.sum("passenger_miles").alias("passenger_miles"))
    quarter = Window.partitionBy("YEAR", "QUARTER")  # one row a carrier
    shares = quarters.withColumn("share", F.try_divide("passenger_miles", F.sum("passenger_miles").over(quarter)))
    rank = F.when(F.col("passenger_miles").isNotNull(), F.rank().over(quarter.orderBy(F.desc_nulls_last("passenger_miles"))))
    return shares.select(*K3, "passenger_miles", "share", rank.alias("rank"), F.sum(F.col("share") * F.col("share")).over(quarter).alias("concentration"))


def market_share_job(spark: SparkSession, root: str) -> DataFrame:
    return market_share(load_table(spark, root, "sched_t1"))


def profit_drivers(p1_2: DataFrame, p6: DataFrame, t1: DataFrame) -> DataFrame:
    """The change of operating profit on the same quarter a year ago, split into five effects that add up to it.

    Capacity is what profit had been if all had grown with the seat miles; the others are what revenue, fuel, labor and other
    cost differ from that by.  Quarters that lack any of the figures, now or a year ago, are left out.
    """
    sums = quarter_sums(p1_2, ["OP_REVENUES", "OP_EXPENSES"]).join(quarter_sums(p6, ["AIRCRAFT_FUEL", "SALARIES_BENEFITS"]), list(K3)).join(class_traffic(t1), list(K3))
    now = sums.selectExpr(*K3, "OP_REVENUES AS revenue", "OP_EXPENSES AS expense", "AIRCRAFT_FUEL AS fuel", "SALARIES_BENEFITS AS labor",
                          "OP_EXPENSES - AIRCRAFT_FUEL - SALARIES_BENEFITS AS other", "ASM AS miles").where("revenue IS NOT NULL AND other IS NOT NULL AND miles > 0")
    figures = ("revenue", "expense", "fuel", "labor", "other", "miles")
    ago = now.select("UNIQUE_CARRIER", (F.col("YEAR") + 1).alias("YEAR"), "QUARTER", *[F.col(x).alias(f"{x}_ago") for x in figures])
    pairs = now.join(ago, list(K3)).withColumn("g", F.col("miles") / F.col("miles_ago"))
    return pairs.selectExpr(*K3, "revenue - expense - (revenue_ago - expense_ago) AS profit_change", "(g - 1) * (revenue_ago - expense_ago) AS capacity_effect",
                            "revenue - g * revenue_ago AS revenue_effect", *[f"g * {x}_ago - {x} AS {x}_effect" for x in ("fuel", "labor", "other")])


def profit_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    return profit_drivers(*[load_table(spark, root, name) for name in ("sched_p1_2", "sched_p6", "sched_t1")])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

MARKET_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM sched_t1 WHERE UNIQUE_CARRIER IS NOT NULL),
r AS (SELECT *, CASE WHEN SERVICE_CLASS = 'Z' THEN 0 WHEN SERVICE_CLASS IN ('K', 'V') THEN 1 ELSE 2 END AS level,
             CASE WHEN REV_PAX_MILES_140 > AVL_SEAT_MILES_320 THEN NULL ELSE REV_PAX_MILES_140 END AS miles FROM d),
f AS (SELECT *, min(level) OVER (PARTITION BY UNIQUE_CARRIER, YEAR, MONTH) AS first FROM r),
q AS (SELECT UNIQUE_CARRIER, YEAR, (MONTH - 1) // 3 + 1 AS QUARTER, sum(miles) AS passenger_miles FROM f WHERE level = first GROUP BY ALL),
s AS (SELECT *, passenger_miles / nullif(sum(passenger_miles) OVER (PARTITION BY YEAR, QUARTER), 0) AS share FROM q)
SELECT s.*, CASE WHEN passenger_miles IS NOT NULL THEN
                 1 + (SELECT count(*) FROM q WHERE q.YEAR = s.YEAR AND q.QUARTER = s.QUARTER AND q.passenger_miles > s.passenger_miles) END AS rank,
       sum(share * share) OVER (PARTITION BY YEAR, QUARTER) AS concentration FROM s"""

PROFIT_DRIVERS_SQL = """
WITH i AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, sum(OP_REVENUES) AS r, sum(OP_EXPENSES) AS e FROM (SELECT DISTINCT * FROM sched_p1_2) GROUP BY ALL),
c AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, sum(AIRCRAFT_FUEL) AS f, sum(SALARIES_BENEFITS) AS l FROM (SELECT DISTINCT * FROM sched_p6) GROUP BY ALL),
t AS (SELECT UNIQUE_CARRIER, YEAR, (MONTH - 1) // 3 + 1 AS QUARTER, sum(AVL_SEAT_MILES_320) AS m FROM (SELECT DISTINCT * FROM sched_t1 WHERE SERVICE_CLASS = 'Z') GROUP BY ALL),
x AS (SELECT *, e - f - l AS o FROM i JOIN c USING (UNIQUE_CARRIER, YEAR, QUARTER) JOIN t USING (UNIQUE_CARRIER, YEAR, QUARTER)
      WHERE r IS NOT NULL AND e - f - l IS NOT NULL AND m > 0)
SELECT n.UNIQUE_CARRIER, n.YEAR, n.QUARTER, (n.r - n.e) - (a.r - a.e) AS profit_change, (n.m / a.m - 1) * (a.r - a.e) AS capacity_effect,
       n.r - n.m / a.m * a.r AS revenue_effect, n.m / a.m * a.f - n.f AS fuel_effect, n.m / a.m * a.l - n.l AS labor_effect, n.m / a.m * a.o - n.o AS other_effect
FROM x n JOIN x a ON a.UNIQUE_CARRIER = n.UNIQUE_CARRIER AND a.YEAR = n.YEAR - 1 AND a.QUARTER = n.QUARTER"""
