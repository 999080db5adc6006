"""Check that required inputs exist before a job starts.

Only the entries that can match the manifest are listed: one glob,
``root/{X,X.*,Y,Y.*,...}``, goes to Spark's ``binaryFile`` source, which lists
the matching files and the part files of matching folders in parallel and
reads only path and length (never the contents).  Other files under the
root are never listed.  An input named ``X`` is found when an entry directly
under the root is called ``X`` or ``X.<extension>``; names never match by
prefix, because the stem is compared exactly afterwards.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _root_pattern(root: str) -> str:
    r = root.rstrip("/")
    if "://" not in r and not r.startswith("file:"):
        r = os.path.abspath(r)
    elif r.startswith("file:"):
        r = re.sub(r"^file:(//)?", "", r)
    return re.escape(r) + r"/([^/]+)"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is there, an empty folder included."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException:
        return False
    return True


def audit_inputs(spark: SparkSession, root: str, manifest: Iterable[str]) -> DataFrame:
    """One row per required name: ``name``, ``found`` and total ``bytes`` (NULL when missing)."""
    names = sorted(set(manifest))
    wanted = spark.createDataFrame([(n,) for n in names], StructType([StructField("name", StringType())]))
    if not names:
        return wanted.selectExpr("name", "CAST(NULL AS BOOLEAN) AS found", "CAST(NULL AS BIGINT) AS bytes")
    pattern = f"{root.rstrip('/')}/{{{','.join(p for n in names for p in (n, n + '.*'))}}}"
    try:
        listing = spark.read.format("binaryFile").load(pattern).select("path", "length")
    except AnalysisException:
        # Nothing under the root matches any required name.
        listing = spark.createDataFrame([], "path string, length bigint")
    entry = F.regexp_extract(F.col("path"), _root_pattern(root), 1)
    stem = F.regexp_replace(entry, r"\.[A-Za-z0-9]+$", "")
    sizes = listing.select(stem.alias("name"), "length").where(F.col("name") != "")
    sizes = sizes.groupBy("name").agg(F.sum("length").alias("bytes"))
    held = {row["name"] for row in sizes.select("name").collect()}  # no more rows than names were asked for
    empty = [n for n in names if n not in held and _exists(spark, f"{root.rstrip('/')}/{{{n},{n}.*}}")]
    sizes = sizes.union(spark.createDataFrame([(n, 0) for n in empty], "name string, bytes long"))
    out = wanted.join(sizes, "name", "left")
    return out.select("name", F.col("bytes").isNotNull().alias("found"), F.col("bytes").cast("long").alias("bytes"))


def require_inputs(report: DataFrame) -> DataFrame:
    """Raise naming every missing input; otherwise return the report unchanged."""
    missing = sorted(r["name"] for r in report.where(~F.col("found")).select("name").collect())
    if missing:
        raise FileNotFoundError(f"missing input(s): {', '.join(missing)}")
    return report
