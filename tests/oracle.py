"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("sched_b1", "sched_p1_2", "sched_p6", "sched_p7", "sched_p12a", "sched_p1a", "sched_p10", "sched_t1",
          "sched_t2", "sched_p5_2", "sched_b43", "daily_bars", "tickers", "aircraft_types")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below the folder named by TEST_DATA_DIR."""
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf{scale}"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-12:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2 ** 53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _counter(rows, digits):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> tuple[bool, str]:
    """Multiset equality of rows, columns matched by name, floats to ``digits`` significant digits."""
    rel = con.sql(sql)
    cols = spark_df.columns
    if sorted(rel.columns) != sorted(cols):
        return False, f"columns differ: spark {cols} vs sql {rel.columns}"
    quoted = ", ".join(f'"{c}"' for c in cols)
    expected = con.sql(f"SELECT {quoted} FROM ({sql})").fetchall()
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = _counter(actual, digits), _counter(expected, digits)
    if a == e:
        return True, f"{len(actual)} rows equal"
    extra, missing = a - e, e - a
    return False, (f"spark {len(actual)} rows, sql {len(expected)} rows; only in spark: "
                   f"{list(extra.items())[:3]}; only in sql: {list(missing.items())[:3]}")
