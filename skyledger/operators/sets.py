"""Ordering, previews and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sqltext import in_list, literal
from skyledger.operators.quality import preview


def sort_by_period(df: DataFrame, keys: Sequence[str] = ("UNIQUE_CARRIER", "YEAR", "QUARTER")) -> DataFrame:
    """Ascending sort by entity and period; meant for the final sink, since joins and rollups ignore order."""
    return df.orderBy(*keys)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates; a column missing from a frame is NULL there."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def slice_by(df: DataFrame, carriers: Iterable[str] | None = None, period: tuple[int, int] | None = None,
             regions: Iterable[str] | None = None, carrier_column: str = "UNIQUE_CARRIER",
             region_column: str = "REGION") -> DataFrame:
    """Optional filters by carrier code, year range (inclusive) and region, exact and case-sensitive.

    Apply before a rollup that removes the region.  Each filter is a plain
    predicate, so it reaches the Parquet scan.
    """
    out = df
    if carriers is not None:
        out = out.where(in_list(carrier_column, carriers))
    if period is not None:
        out = out.where(f"`YEAR` BETWEEN {literal(int(period[0]))} AND {literal(int(period[1]))}")
    if regions is not None:
        out = out.where(in_list(region_column, regions))
    return out


__all__ = ["sort_by_period", "union_all", "slice_by", "preview"]
