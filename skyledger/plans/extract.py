"""Extract job: the listed carriers' rows of six schedules, fixed column lists, one CSV folder each.

Filter and projection only, so each schedule is a single map-only stage that
streams from the Parquet scan (with the carrier filter pushed into it) to the
CSV writer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from skyledger.catalog import LISTED_CARRIERS, SCHEDULES
from skyledger.operators.projections import filter_carrier_codes, project_schedule
from skyledger.session import fresh_dir
from skyledger.sources.sinks import write_csv
from skyledger.sources.tables import load_table

EXTRACTED = ("b1", "p1_2", "p6", "p12a", "p7", "p1a")
EXTRACT_SCHEMA = StructType([StructField("schedule", StringType()), StructField("rows_written", LongType())])


def extract_schedule(df: DataFrame, name: str, carriers: Iterable[str] = LISTED_CARRIERS) -> DataFrame:
    """Listed carriers' rows with the schedule's keep-list; a missing column raises naming it."""
    return project_schedule(filter_carrier_codes(df, carriers), name)


def extract_schedules(spark: SparkSession, root: str, out_root: str,
                      names: Iterable[str] = EXTRACTED) -> DataFrame:
    """Write each extracted schedule to ``out_root/<name>``; returns rows written per schedule."""
    counts = []
    for name in names:
        df = extract_schedule(load_table(spark, root, SCHEDULES[name]), name)
        counts.append((name, write_csv(df, f"{out_root.rstrip('/')}/{name}")))
    return spark.createDataFrame(counts, EXTRACT_SCHEMA)


def extract_schedules_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_schedules(spark, root, fresh_dir(spark, "extract"))


# Reference SQL (DuckDB dialect): rows written per schedule are the listed carriers' rows as filed.
EXTRACT_SCHEDULES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS schedule, count(*) AS rows_written FROM sched_{n} "
    f"WHERE UNIQUE_CARRIER IN ({', '.join(repr(c) for c in LISTED_CARRIERS)})" for n in EXTRACTED)
