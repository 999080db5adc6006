"""Joins: the carrier-quarter panel merge and dimension lookups.

Dimension tables (tickers, aircraft types) are joined without hints: Spark
measures their size from file statistics at planning time and again at run
time (AQE) and broadcasts them only under ``spark.sql.autoBroadcastJoinThreshold``;
above it the join falls back to a shuffle join.  A broadcast is therefore
always behind a size check, and a large dimension still works.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.catalog import K3
from skyledger.functions.sqltext import ident


def merge_panel(base: DataFrame, others: Sequence[DataFrame], keys: Sequence[str] = K3) -> DataFrame:
    """Left equi-join every frame onto ``base`` on ``keys``, in order.

    Keys are not required to be unique on either side, so rows can multiply
    exactly as the inputs dictate.
    """
    out = base
    for other in others:
        out = out.join(other, list(keys), "left")
    return out


def attach_carrier(df: DataFrame, tickers: DataFrame, on: str = "Ticker") -> DataFrame:
    """Add carrier name and code for each ticker; rows of unmapped tickers are dropped."""
    dim = tickers.select(on, "UNIQUE_CARRIER_NAME", "UNIQUE_CARRIER")
    return df.join(dim, on, "inner")


def decode_by_dimension(df: DataFrame, column: str, dim: DataFrame, code: str = "code",
                        label: str = "label") -> DataFrame:
    """Replace a code column with its label from a dimension table; unknown codes become NULL.

    The column keeps its position.  A left join on a dimension with unique
    codes, so no fact row is lost or repeated.
    """
    d = dim.selectExpr(f"{ident(code)} AS __code", f"{ident(label)} AS __label")
    joined = df.join(d, F.expr(f"{ident(column)} = __code"), "left")
    return joined.selectExpr(*[f"__label AS {ident(c)}" if c == column else ident(c) for c in df.columns])


def decode_aircraft_type(df: DataFrame, aircraft_types: DataFrame, column: str = "AIRCRAFT_TYPE") -> DataFrame:
    """Aircraft type code to model name from the ``aircraft_types`` dimension (``code``, ``label``); unknown codes become NULL.

    One aircraft type can hold a large share of the rows; the dimension has a
    fixed size (one row per type), so Spark broadcasts it and no fact row is
    shuffled by type.
    """
    return decode_by_dimension(df, column, aircraft_types, "code", "label")
