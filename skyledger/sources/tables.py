"""Load stored tables by logical name.

Tables live under a root folder as ``<name>.parquet`` (a file or a folder of
part files).  Reading is lazy: Catalyst prunes columns and pushes filters
into the Parquet scan of whatever a job selects afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType

from skyledger.functions.sqltext import ident


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL, so that missing values follow one rule."""
    texts, floating = [], False
    for field in df.schema.fields:
        q = ident(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            floating = True
            texts.append(f"nanvl({q}, CAST(NULL AS {field.dataType.simpleString()})) AS {q}")
        else:
            texts.append(q)
    return df.selectExpr(*texts) if floating else df


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table with NaN read as NULL."""
    return nan_to_null(spark.read.parquet(table_path(root, name)))


def load_schedules(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Schedules by logical name (``b1``, ``p1_2``, ...) or stored name, each also a temporary view.

    Names resolve exactly, never by prefix: ``p1`` does not find ``sched_p12a``.
    """
    from skyledger.catalog import SCHEDULES

    out = {}
    for name in names:
        stored = SCHEDULES.get(name, name)
        df = load_table(spark, root, stored)
        df.createOrReplaceTempView(stored)
        out[name] = df
    return out
