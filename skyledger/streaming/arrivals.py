"""Clean schedule files as they arrive.

Arrivals are listed with a ``binaryFile`` stream that selects only the file
path, so the stream's checkpoint records which files were seen and a restart
handles only new ones.  Each micro-batch then reads every new file on its own
(a file is a whole snapshot and the unit of work), applies the sparse-column
rule and the schedule's cleaning recipe with statistics from that file alone,
and overwrites one output folder per input file, so a replayed batch is
harmless.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.cleaning import clean_schedule
from skyledger.sources.csv import read_csv_typed
from skyledger.sources.tables import nan_to_null


# The fixed schema of Spark's binaryFile source; only ``path`` is selected, so contents are never read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _read_arrival(spark: SparkSession, path: str, types: dict | None) -> DataFrame:
    if path.lower().endswith(".csv"):
        return read_csv_typed(spark, path, types)
    return nan_to_null(spark.read.parquet(path))


def _below(src: str, path: str) -> str:
    """The part of a file's path below the landing folder, so that equal names in different folders stay apart."""
    top, full = (re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", p) for p in (src.rstrip("/"), path))
    return full.removeprefix(top).lstrip("/")


def clean_on_arrival(spark: SparkSession, src: str, dst: str, name: str, checkpoint: str, names: DataFrame,
                     aircraft_types: DataFrame | None = None, pattern: str = "*.parquet",
                     sparse_threshold: float = 50.0, csv_types: dict | None = None,
                     max_files_per_trigger: int = 16) -> int:
    """Process every file under ``src`` not yet recorded in ``checkpoint``; returns the files cleaned.

    The output of a file goes to a folder of the same relative path, extension included, below ``dst``, as Parquet.
    Runs until the files present at start are processed (``availableNow``).
    """
    done = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch holds file paths only (bounded by max_files_per_trigger).
        for row in batch.select("path").distinct().collect():
            path = row["path"]
            raw = _read_arrival(spark, path, csv_types)
            cleaned = clean_schedule(raw, name, names, aircraft_types, sparse_threshold=sparse_threshold)
            cleaned.write.mode("overwrite").parquet(f"{dst.rstrip('/')}/{_below(src, path)}")
            done.append(path)

    arrivals = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", pattern)
                .option("maxFilesPerTrigger", max_files_per_trigger).load(src).select("path"))
    query = (arrivals.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return len(done)
