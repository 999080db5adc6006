"""Fleets and what they cost to fly.

The airframe inventory lists every aircraft of a carrier once a year.  It gives the size, age and turnover of fleets, and together
with traffic by aircraft type the fuel that older and newer aircraft burn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import K3
from skyledger.functions.scalar import ratio
from skyledger.operators.projections import dedup_keyed, remove_copies
from skyledger.operators.rollups import sum_by
from skyledger.sources.tables import load_table

#: Status codes of leased aircraft.
LEASED = ("A", "a", "B", "b")
AGE_BAND_YEARS = 5


def fleet_profile(b43: DataFrame) -> DataFrame:
    """Aircraft, mean age, leased share, and aircraft that joined and retired, per carrier and year of the inventory.

    An aircraft is a tail number, however many rows it has.  Each one also looks at the year before and the year after: it has
    joined if it was not there a year ago, and has retired in the next year if it is not there then.  Both are NULL where
    the carrier has no inventory of the year before.
    """
    rows = b43.where("UNIQUE_CARRIER IS NOT NULL AND TAIL_NUMBER IS NOT NULL AND YEAR IS NOT NULL")
    aircraft = rows.groupBy("UNIQUE_CARRIER", "YEAR", "TAIL_NUMBER").agg(
        F.min("MANUFACTURE_YEAR").alias("built"), F.coalesce(F.max(F.col("AIRCRAFT_STATUS").isin(*LEASED)), F.lit(False)).alias("leased"))
    # Every aircraft stands in its own year and, as one to be missed, in the next.
    seen = aircraft.select("UNIQUE_CARRIER", "TAIL_NUMBER", "built", "leased", F.inline(F.array(
        F.struct("YEAR", F.lit(True).alias("here")), F.struct((F.col("YEAR") + 1).alias("YEAR"), F.lit(False).alias("here")))))
    pairs = seen.groupBy("UNIQUE_CARRIER", "YEAR", "TAIL_NUMBER").agg(
        F.max("here").alias("here"), F.max(~F.col("here")).alias("before"), F.max(F.when(F.col("here"), F.col("built"))).alias("built"),
        F.max(F.col("here") & F.col("leased")).alias("leased"))
    here, before = F.col("here"), F.col("before")
    years = pairs.groupBy("UNIQUE_CARRIER", "YEAR").agg(
        F.count_if(here).alias("aircraft"), F.avg(F.when(here, F.col("YEAR") - F.col("built"))).alias("mean_age"), F.count_if("leased").alias("n_leased"),
        F.count_if(here & ~before).alias("n_joined"), F.count_if(~here & before).alias("n_retired"), F.max(before).alias("known"))
    return years.where("aircraft > 0").select("UNIQUE_CARRIER", "YEAR", "aircraft", "mean_age", (F.col("n_leased") / F.col("aircraft")).alias("leased_share"),
                                              F.when(F.col("known"), F.col("n_joined")).alias("joined"), F.when(F.col("known"), F.col("n_retired")).alias("retired"))


def fleet_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_profile(load_table(spark, root, "sched_b43"))


def one_service_level(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Measures summed per key over one level of service classes, so that no total is added to its parts.

    Rows of class Z (all services) count; where there are none, those of K and V (scheduled and charter), else all.
    """
    level = F.when(F.col("SERVICE_CLASS") == "Z", 0).when(F.col("SERVICE_CLASS").isin("K", "V"), 1).otherwise(2)
    levels = rows.withColumn("level", level).groupBy(*keys, "level").agg(*[F.sum(m).alias(m) for m in measures])
    sums = levels.groupBy(*keys).agg(F.min("level").alias("first"), F.collect_list(F.struct("level", *measures)).alias("levels"))  # three at most

    def total(measure: str) -> Column:
        return F.get(F.filter("levels", lambda x: x["level"] == F.col("first")), 0)[measure].alias(measure)

    return sums.select(*keys, *[total(m) for m in measures])


def fleet_fuel(t2: DataFrame, b43: DataFrame) -> DataFrame:
    """Fuel and seat miles per carrier, quarter and age of the aircraft (in bands of five years).

    A type's traffic is shared equally among the carrier's aircraft of that type in the latest inventory of an earlier year.
    Traffic of types without any goes to a row with age_from NULL, so that no fuel is lost.
    """
    measures = ["AIRCRAFT_FUELS_921", "AVL_SEAT_MILES_320"]
    filed = remove_copies(t2).where("UNIQUE_CARRIER IS NOT NULL AND AIRCRAFT_FUELS_921 IS NOT NULL AND AVL_SEAT_MILES_320 > 0")
    traffic = one_service_level(filed, [*K3, "AIRCRAFT_TYPE"], measures)
    fleet = (b43.where("UNIQUE_CARRIER IS NOT NULL AND TAIL_NUMBER IS NOT NULL").groupBy("UNIQUE_CARRIER", "AIRCRAFT_TYPE", "YEAR", "TAIL_NUMBER")
             .agg(F.min("MANUFACTURE_YEAR").alias("built")).groupBy("UNIQUE_CARRIER", "AIRCRAFT_TYPE", F.col("YEAR").alias("listed"), "built").agg(F.count(F.lit(1)).alias("n")))
    # Few inventories precede a quarter, so the latest is found among them before aircraft are joined.
    kind = ["UNIQUE_CARRIER", "AIRCRAFT_TYPE"]
    latest = (traffic.select(*kind, "YEAR").distinct().join(fleet.select(*kind, "listed").distinct(), kind).where(F.col("listed") < F.col("YEAR"))
              .groupBy(*kind, "YEAR").agg(F.max("listed").alias("listed")))
    sizes = fleet.groupBy(*kind, "listed").agg(F.sum("n").alias("size"))
    shares = latest.join(fleet, [*kind, "listed"]).join(sizes, [*kind, "listed"])
    rows = traffic.join(shares, [*kind, "YEAR"], "left")
    age_from = (F.floor((F.col("YEAR") - F.col("built")) / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    out = rows.groupBy(*K3, age_from.alias("age_from")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("aircraft"), *[F.sum(F.coalesce(F.col(m) * F.col("n") / F.col("size"), F.col(m))).alias(name) for m, name in zip(measures, ("gallons", "seat_miles"))])
    return out.withColumn("gallons_per_1000_seat_miles", ratio(1000 * F.col("gallons"), "seat_miles"))


def fleet_fuel_job(spark: SparkSession, root: str) -> DataFrame:
    return fleet_fuel(load_table(spark, root, "sched_t2"), load_table(spark, root, "sched_b43"))


def aircraft_unit_cost(p5_2: DataFrame, t2: DataFrame, aircraft_types: DataFrame) -> DataFrame:
    """Operating expense and fuel per air hour, and expense per seat mile, per carrier, quarter and aircraft type."""
    keys = [*K3, "AIRCRAFT_TYPE"]
    costs = sum_by(dedup_keyed(p5_2, keys), keys, ["TOT_AIR_OP_EXPENSES", "TOTAL_AIR_HOURS", "AIR_FUELS_ISSUED"])
    miles = sum_by(dedup_keyed(t2, keys).where("SERVICE_CLASS = 'Z'"), keys, ["AVL_SEAT_MILES_320"])
    names = aircraft_types.select(F.col("code").cast("long").alias("AIRCRAFT_TYPE"), F.col("label").alias("aircraft"))
    rows = costs.join(miles, keys, "left").join(names, "AIRCRAFT_TYPE", "left")
    rows = rows.select(*keys, "aircraft", F.col("TOT_AIR_OP_EXPENSES").alias("expenses"), F.col("TOTAL_AIR_HOURS").alias("air_hours"),
                       F.col("AIR_FUELS_ISSUED").alias("gallons"), F.col("AVL_SEAT_MILES_320").alias("seat_miles"))
    return rows.withColumns({"cost_per_hour": ratio("expenses", "air_hours"), "gallons_per_hour": ratio("gallons", "air_hours"),
                             "cost_per_seat_mile": ratio("expenses", "seat_miles")})


def aircraft_unit_cost_job(spark: SparkSession, root: str) -> DataFrame:
    return aircraft_unit_cost(*[load_table(spark, root, name) for name in ("sched_p5_2", "sched_t2", "aircraft_types")])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

FLEET_PROFILE_SQL = """
WITH a AS (SELECT UNIQUE_CARRIER, YEAR, TAIL_NUMBER, min(MANUFACTURE_YEAR) AS built,
                  coalesce(bool_or(AIRCRAFT_STATUS IN ('A', 'a', 'B', 'b')), false) AS leased
           FROM sched_b43 WHERE UNIQUE_CARRIER IS NOT NULL AND TAIL_NUMBER IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT UNIQUE_CARRIER, YEAR FROM a)
SELECT a.UNIQUE_CARRIER, a.YEAR, count(*) AS aircraft, avg(a.YEAR - built) AS mean_age, avg(leased::INT) AS leased_share,
       CASE WHEN (a.UNIQUE_CARRIER, a.YEAR - 1) IN (SELECT (UNIQUE_CARRIER, YEAR) FROM years) THEN
            count(*) FILTER (NOT EXISTS (SELECT 1 FROM a b WHERE b.UNIQUE_CARRIER = a.UNIQUE_CARRIER AND b.YEAR = a.YEAR - 1 AND b.TAIL_NUMBER = a.TAIL_NUMBER)) END AS joined,
       CASE WHEN (a.UNIQUE_CARRIER, a.YEAR - 1) IN (SELECT (UNIQUE_CARRIER, YEAR) FROM years) THEN
            (SELECT count(*) FROM a b WHERE b.UNIQUE_CARRIER = a.UNIQUE_CARRIER AND b.YEAR = a.YEAR - 1
             AND b.TAIL_NUMBER NOT IN (SELECT c.TAIL_NUMBER FROM a c WHERE c.UNIQUE_CARRIER = a.UNIQUE_CARRIER AND c.YEAR = a.YEAR)) END AS retired
FROM a GROUP BY a.UNIQUE_CARRIER, a.YEAR"""

FLEET_FUEL_SQL = """
WITH filed AS (SELECT DISTINCT * FROM sched_t2 WHERE UNIQUE_CARRIER IS NOT NULL AND AIRCRAFT_FUELS_921 IS NOT NULL AND AVL_SEAT_MILES_320 > 0),
ranked AS (SELECT *, CASE WHEN SERVICE_CLASS = 'Z' THEN 0 WHEN SERVICE_CLASS IN ('K', 'V') THEN 1 ELSE 2 END AS level FROM filed),
best AS (SELECT *, min(level) OVER (PARTITION BY UNIQUE_CARRIER, YEAR, QUARTER, AIRCRAFT_TYPE) AS first FROM ranked),
traffic AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, AIRCRAFT_TYPE, sum(AIRCRAFT_FUELS_921) AS g, sum(AVL_SEAT_MILES_320) AS m FROM best WHERE level = first GROUP BY ALL),
tails AS (SELECT UNIQUE_CARRIER, AIRCRAFT_TYPE, YEAR, TAIL_NUMBER, min(MANUFACTURE_YEAR) AS built FROM sched_b43
          WHERE UNIQUE_CARRIER IS NOT NULL AND TAIL_NUMBER IS NOT NULL GROUP BY ALL),
latest AS (SELECT t.*, (SELECT max(b.YEAR) FROM tails b WHERE b.UNIQUE_CARRIER = t.UNIQUE_CARRIER AND b.AIRCRAFT_TYPE = t.AIRCRAFT_TYPE AND b.YEAR < t.YEAR) AS listed FROM traffic t),
shared AS (SELECT l.*, b.built, b.TAIL_NUMBER, count(*) OVER (PARTITION BY l.UNIQUE_CARRIER, l.YEAR, l.QUARTER, l.AIRCRAFT_TYPE) AS n
           FROM latest l LEFT JOIN tails b ON b.UNIQUE_CARRIER = l.UNIQUE_CARRIER AND b.AIRCRAFT_TYPE = l.AIRCRAFT_TYPE AND b.YEAR = l.listed)
SELECT UNIQUE_CARRIER, YEAR, QUARTER, age_from, sum(k) AS aircraft, sum(g * greatest(k, 1) / n) AS gallons, sum(m * greatest(k, 1) / n) AS seat_miles,
       1000 * sum(g * greatest(k, 1) / n) / sum(m * greatest(k, 1) / n) AS gallons_per_1000_seat_miles
FROM (SELECT UNIQUE_CARRIER, YEAR, QUARTER, AIRCRAFT_TYPE, CAST(5 * floor((YEAR - built) / 5) AS INT) AS age_from, count(TAIL_NUMBER) AS k, any_value(g) AS g, any_value(m) AS m, any_value(n) AS n
      FROM shared GROUP BY ALL) GROUP BY UNIQUE_CARRIER, YEAR, QUARTER, age_from"""

AIRCRAFT_UNIT_COST_SQL = """
WITH c AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, AIRCRAFT_TYPE, sum(TOT_AIR_OP_EXPENSES) AS expenses, sum(TOTAL_AIR_HOURS) AS air_hours, sum(AIR_FUELS_ISSUED) AS gallons
           FROM (SELECT DISTINCT * FROM sched_p5_2 WHERE UNIQUE_CARRIER IS NOT NULL) GROUP BY ALL),
m AS (SELECT UNIQUE_CARRIER, YEAR, QUARTER, AIRCRAFT_TYPE, sum(AVL_SEAT_MILES_320) AS seat_miles
      FROM (SELECT DISTINCT * FROM sched_t2 WHERE SERVICE_CLASS = 'Z') GROUP BY ALL)
SELECT c.*, label AS aircraft, seat_miles, expenses / nullif(air_hours, 0) AS cost_per_hour, gallons / nullif(air_hours, 0) AS gallons_per_hour,
       expenses / nullif(seat_miles, 0) AS cost_per_seat_mile
FROM c LEFT JOIN m USING (UNIQUE_CARRIER, YEAR, QUARTER, AIRCRAFT_TYPE) LEFT JOIN aircraft_types ON CAST(code AS BIGINT) = AIRCRAFT_TYPE"""
