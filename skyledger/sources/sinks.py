"""Writers: headered CSV, guarded unquoted CSV and multi-table export.

Every writer is one distributed write per table; row counts come from an
``Observation`` collected during that same write, so nothing is read twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


# Headered CSV that keeps values exactly: Spark trims leading and trailing
# spaces on write unless told not to, and carrier names can end in spaces.
CSV_WRITE_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
                     "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> int:
    """Headered CSV with double-quote quoting and escaping, no index column; returns the rows written.

    ``single_file`` moves all rows to one task and is meant for outputs of a
    known small size.  An existing target is an error unless ``mode`` says
    otherwise, so nothing a caller points at is replaced by accident.
    """
    obs = Observation()
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_csv_unquoted(df: DataFrame, path: str, delimiter: str = ",", mode: str = "errorifexists") -> int:
    """Headered CSV with quoting disabled.

    A value that holds the delimiter, a quote or a line break cannot be
    written unquoted, so the write fails on the first such value instead of
    producing a corrupt file.  The check runs inside the write.  NULL and empty
    text are both written as nothing and read back alike.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            bad = c.contains(delimiter) | c.contains("\n") | c.contains("\r") | c.contains('"')
            msg = F.lit(f"value in column {field.name} cannot be written unquoted")
            c = F.when(bad, F.raise_error(msg).cast("string")).otherwise(c).alias(field.name)
        cols.append(c)
    obs = Observation()
    out = df.select(*cols).observe(obs, F.count(F.lit(1)).alias("rows"))
    (out.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, "quote": "", "emptyValue": "", "escape": "\\"}).option("sep", delimiter)
     .csv(path))
    return int(obs.get["rows"])


EXPORT_SCHEMA = StructType([StructField("table", StringType()), StructField("status", StringType()),
                            StructField("rows", LongType()), StructField("error", StringType())])


def export_tables(spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]], root: str,
                  concurrent_writes: int = 4) -> DataFrame:
    """Write each named table to ``root/<name>`` as CSV; a failure is reported and the rest continue.

    ``tables`` maps names to functions that build the frame, so a failure while
    planning a table is caught as well as one while writing it.  The writes are
    independent Spark jobs and are submitted from up to ``concurrent_writes``
    threads, so small tables do not leave the cluster idle.  Returns one status
    row per table, in the given order.
    """
    def export(item):
        name, build = item
        try:
            return name, "ok", write_csv(build(), f"{root.rstrip('/')}/{name}"), None
        except Exception as exc:
            return name, "failed", None, f"{type(exc).__name__}: {exc}"

    with ThreadPoolExecutor(max_workers=max(1, concurrent_writes)) as pool:
        statuses = list(pool.map(export, tables.items()))
    return spark.createDataFrame(statuses, EXPORT_SCHEMA)
