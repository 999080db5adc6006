"""Row filters and column projections over schedules."""

from __future__ import annotations

import weakref
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.catalog import K3, KEEP_LISTS, LISTED_CARRIERS
from skyledger.functions.sqltext import all_present, ident, in_list


def filter_carrier_codes(df: DataFrame, codes: Iterable[str] = LISTED_CARRIERS,
                         column: str = "UNIQUE_CARRIER") -> DataFrame:
    """Keep rows whose carrier code is listed (exact match; NULL never matches)."""
    return df.where(in_list(column, codes))


def filter_carrier_names(df: DataFrame, names, column: str = "UNIQUE_CARRIER_NAME",
                         names_column: str = "UNIQUE_CARRIER_NAME") -> DataFrame:
    """Keep rows whose name equals one of the listed names (a list, or a names table).

    A left-semi join: case and spaces matter and NULL never matches.  The
    names table is a dimension of listed carriers; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    if not isinstance(names, DataFrame):
        return df.where(in_list(column, list(names)))
    listed = names.selectExpr(f"{ident(names_column)} AS __name").where("__name IS NOT NULL").distinct()
    return df.join(listed, F.expr(f"{ident(column)} = __name"), "left_semi")


def require_columns(df: DataFrame, cols: Iterable[str], what: str = "input") -> None:
    """Raise naming every missing column; Spark would silently ignore unknown names in drop."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")


def project_schedule(df: DataFrame, name: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Ordered keep-list of a schedule; a missing column is an error that names it."""
    cols = list(keep or KEEP_LISTS[name])
    require_columns(df, cols, f"schedule {name}")
    return df.selectExpr(*[ident(c) for c in cols])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def prefix_columns(df: DataFrame, prefix: str, exclude: Iterable[str] = K3) -> DataFrame:
    """Rename every non-key column to ``<prefix>_<name>`` in one projection."""
    keep = set(exclude)
    return df.selectExpr(*[ident(c) if c in keep else f"{ident(c)} AS {ident(prefix + '_' + c)}" for c in df.columns])


def quarter_end_snapshot(df: DataFrame, month: str = "MONTH") -> DataFrame:
    """Keep quarter-end months (3, 6, 9, 12), set QUARTER = MONTH / 3 and drop MONTH."""
    out = df.where(F.col(month).isin(3, 6, 9, 12))
    out = out.withColumn("QUARTER", (F.col(month) / 3).cast("int"))
    return out.drop(month)


# Frames declared free of exact copies (for example a de-duplicated table read
# back from storage); held weakly, so a frame that is no longer used drops out.
_COPY_FREE: "weakref.WeakSet[DataFrame]" = weakref.WeakSet()


def copy_free(df: DataFrame) -> DataFrame:
    """Declare that ``df`` holds no exact copies, so ``remove_copies`` can skip its shuffle."""
    _COPY_FREE.add(df)
    return df


def remove_copies(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication (NULLs equal), skipped for frames declared copy-free."""
    return df if df in _COPY_FREE else df.dropDuplicates()


def dedup_keyed(df: DataFrame, keys: Iterable[str] = K3) -> DataFrame:
    """Rows with every key present, exact copies once (whole-row comparison, NULLs equal)."""
    return remove_copies(df).where(all_present(keys))
