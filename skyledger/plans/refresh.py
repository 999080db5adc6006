"""Bring a stored panel up to date after late and restated filings by replacing only what changed.

Rows are compared by checksums, one for each column and one for the whole row, summed per carrier and quarter.  Sums don't depend
on the order of rows and count repeated ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.catalog import K3
from skyledger.functions.sqltext import ident, literal
from skyledger.session import fresh_dir

#: The stored panel has a folder for each quarter.
PERIOD = ("YEAR", "QUARTER")


def store_panel(panel: DataFrame, path: str) -> None:
    """Write a panel so that single quarters can be replaced."""
    panel.hint("rebalance", *PERIOD).write.partitionBy(*PERIOD).parquet(path)


def read_panel(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored panel, with the columns of ``like`` in their order."""
    return spark.read.schema(like.schema).parquet(path).select(*[ident(c) for c in like.columns])


def _checksums(panel: DataFrame, side: str) -> DataFrame:
    """Rows and checksums per carrier and quarter.  Half of each hash is summed, which can't overflow below 2 ** 31 rows."""
    values = [c for c in panel.columns if c not in K3]
    sums = [f"sum(shiftright(xxhash64({text}), 32)) AS {side}{i}" for i, text in enumerate([", ".join(map(ident, values)), *map(ident, values)])]
    return panel.groupBy(*K3).agg(F.expr(f"count(1) AS {side}_rows"), *map(F.expr, sums))


def changed_quarters(old: DataFrame, new: DataFrame, keys: Sequence[str] = K3) -> DataFrame:
    """Carrier-quarters whose rows differ: keys, change, rows (in the new panel), changed_columns.

    ``change`` is 'new', 'changed' or 'removed'; the columns are named for changed ones, in order.  The order of rows doesn't
    matter, repeated rows count, and NULLs are equal.
    """
    values = [c for c in new.columns if c not in keys]
    both = _checksums(new, "n").join(_checksums(old, "o"), list(keys), "full")
    change = F.expr("CASE WHEN o_rows IS NULL THEN 'new' WHEN n_rows IS NULL THEN 'removed' WHEN n0 != o0 OR n_rows != o_rows THEN 'changed' END").alias("change")
    columns = ", ".join(f"if(n{i} != o{i}, {literal(c)}, NULL)" for i, c in enumerate(values, 1))
    return both.select(*keys, change, F.expr("coalesce(n_rows, 0L) AS rows"), F.expr(f"CASE WHEN n_rows + o_rows > 0 THEN array_compact(array({columns})) END AS changed_columns")).where("change IS NOT NULL")


def refresh_panel(spark: SparkSession, path: str, panel: DataFrame) -> DataFrame:
    """Make the panel stored at ``path`` equal to ``panel`` and return what changed, as ``changed_quarters`` does.

    Only quarters with changes are written; other carriers' rows in them are taken over as they were.  If nothing changed, nothing is written.
    """
    fresh = _kept(panel, "panel-rebuilt")
    stored = read_panel(spark, path, panel)
    changes = _kept(changed_quarters(stored, fresh), "panel-changes")
    quarters = changes.select(*PERIOD).distinct()
    if changes.isEmpty():
        return changes
    same = stored.join(quarters, list(PERIOD), "left_semi").join(changes, list(K3), "left_anti").select(*[ident(c) for c in panel.columns])
    rows = _kept(same.unionByName(fresh.join(changes, list(K3), "left_semi").select(*[ident(c) for c in panel.columns])), "panel-quarters")
    rows.hint("rebalance", *PERIOD).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD).parquet(path)
    # A quarter that has lost all of its rows is not among those just written.
    for year, quarter in quarters.join(rows, list(PERIOD), "left_anti").collect():
        rows.limit(0).drop(*PERIOD).write.mode("overwrite").parquet(f"{path.rstrip('/')}/YEAR={year}/QUARTER={quarter}")
    return changes


def _kept(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared folder, so that they stay as they are while the stored panel changes."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
