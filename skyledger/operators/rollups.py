"""Quarterly rollups of the filing schedules.

The rollups that feed the panel follow SQL null rules: NULL keys form their
own group and a sum over only NULLs is NULL.  The cleaning rollups follow
the notebook rules instead: rows with a NULL key are dropped and an all-NULL
sum is 0.  All of them are hash aggregates with map-side partial
aggregation, so a carrier holding a large share of the rows is combined
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalog import FUEL_TOTALS, K3, K5, MEASURES
from skyledger.functions.scalar import quarter_of_month
from skyledger.functions.sqltext import all_present, cols, exprs, ident
from skyledger.operators.projections import numeric_columns


def sum_by(df: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """Sum each measure per key (NULLs skipped; NULL when all are NULL)."""
    return df.groupBy(*cols(keys)).agg(*exprs(f"sum({ident(m)}) AS {ident(m)}" for m in measures))


def income_quarterly(p1_2: DataFrame) -> DataFrame:
    """The ten profit-and-loss measures summed per carrier id, code, name and quarter."""
    return sum_by(p1_2, K5, MEASURES["p1_2"])


def expense_objective_quarterly(p6: DataFrame) -> DataFrame:
    """The sixteen expense-by-objective measures summed per carrier id, code, name and quarter."""
    return sum_by(p6, K5, MEASURES["p6"])


def expense_functional_quarterly(p7: DataFrame) -> DataFrame:
    """The fourteen expense-by-function measures summed per carrier code and quarter."""
    return sum_by(p7, K3, MEASURES["p7"])


def fuel_quarterly(p12a: DataFrame) -> DataFrame:
    """Domestic, international and total gallons and cost summed per carrier code and filed quarter."""
    return sum_by(p12a, K3, FUEL_TOTALS)


def employment_quarterly(p1a: DataFrame) -> DataFrame:
    """Mean monthly headcounts per carrier and derived quarter, rounded half away from zero."""
    df = p1a.withColumn("QUARTER", quarter_of_month("MONTH"))
    return df.groupBy(*cols(K5)).agg(*exprs(f"round(avg({ident(m)}), 0) AS {ident(m)}" for m in MEASURES["p1a"]))


def traffic_quarterly(t1: DataFrame, service_classes: Iterable[str] | None = None) -> DataFrame:
    """Seven traffic measures summed per carrier and quarter derived from MONTH.

    By default every service class counts, so subtotal classes add to their
    parts as filed; pass ``service_classes=['Z']`` to use one level only.
    """
    df = t1.withColumn("QUARTER", quarter_of_month("MONTH"))
    if service_classes is not None:
        df = df.where(F.col("SERVICE_CLASS").isin(list(service_classes)))
    return sum_by(df, K5, MEASURES["t1"])


def aircraft_ops_quarterly(t2: DataFrame, service_classes: Iterable[str] | None = None) -> DataFrame:
    """Capacity, hours, aircraft days and fuel summed per carrier code and quarter over all aircraft types."""
    df = t2
    if service_classes is not None:
        df = df.where(F.col("SERVICE_CLASS").isin(list(service_classes)))
    return sum_by(df, K3, MEASURES["t2"])


def first_non_null(value: str, order: str) -> str:
    """Aggregate text: the value of the row first in ``order`` (then by the value) among rows where it is not NULL."""
    v = ident(value)
    return f"min(CASE WHEN {v} IS NOT NULL THEN named_struct('o', {ident(order)}, 'v', {v}) END).v"


def fuel_by_carrier_name(p12a: DataFrame, order_by: str = "MONTH",
                         firsts: Sequence[str] = ("AIRLINE_ID", "UNIQUE_CARRIER", "CARRIER",
                                                  "CARRIER_GROUP_NEW", "MONTH"),
                         keys: Sequence[str] = ("YEAR", "QUARTER", "CARRIER_NAME")) -> DataFrame:
    """One row per year, quarter and carrier name.

    Descriptive columns take the first non-NULL value by month; every other
    numeric column is summed, 0 when all values are NULL.  Rows with a NULL
    key are dropped.
    """
    key_set = set(keys) | set(firsts)
    sums = [c for c in numeric_columns(p12a) if c not in key_set]
    df = p12a.where(all_present(keys))
    aggs = [f"{first_non_null(c, order_by)} AS {ident(c)}" for c in firsts]
    aggs += [_zero_sum(p12a, c) for c in sums]
    return df.groupBy(*cols(keys)).agg(*exprs(aggs))


def group_sum_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL key, then sum every other numeric column per key (all-NULL gives 0)."""
    sums = [c for c in numeric_columns(df) if c not in set(keys)]
    out = df.where(all_present(keys)).groupBy(*cols(keys))
    return out.agg(*exprs(_zero_sum(df, c) for c in sums))


def _zero_sum(df: DataFrame, c: str) -> str:
    """Aggregate text: sum of the non-NULL values, 0 when all are NULL, in the column's type."""
    q = ident(c)
    return f"coalesce(sum({q}), CAST(0 AS {df.schema[c].dataType.simpleString()})) AS {q}"


# Group keys of the rolled-up traffic schedules.
SERVICE_CLASS_KEYS = ("YEAR", "QUARTER", "REGION", "UNIQUE_CARRIER_NAME", "CARRIER_GROUP", "CARRIER_GROUP_NEW",
                      "SERVICE_CLASS")
AIRCRAFT_KEYS = ("YEAR", "QUARTER", "UNIQUE_CARRIER", "UNIQUE_CARRIER_NAME", "CARRIER_REGION",
                 "UNIQUE_CARRIER_ENTITY", "CARRIER", "CARRIER_NAME", "CARRIER_GROUP", "CARRIER_GROUP_NEW",
                 "AIRCRAFT_GROUP", "AIRCRAFT_TYPE", "SERVICE_CLASS", "AIRCRAFT_CONFIG")


def traffic_by_service_class(t1: DataFrame) -> DataFrame:
    """Monthly traffic without MONTH, summed by year, filed quarter, region, name, both carrier groups and class.

    Rows with a NULL key are dropped and all-NULL sums are 0; the carrier id is summed like a measure.
    """
    df = t1.drop("MONTH") if "MONTH" in t1.columns else t1
    return group_sum_numeric(df, SERVICE_CLASS_KEYS)


def traffic_by_aircraft(t2: DataFrame) -> DataFrame:
    """Traffic by aircraft type summed by its fourteen descriptive keys (NULL keys dropped, all-NULL sums 0)."""
    return group_sum_numeric(t2, AIRCRAFT_KEYS)
