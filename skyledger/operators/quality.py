"""Profiling and cleaning operators: profiles, duplicates, z-score outliers, sparse columns, imputation.

Statistics are computed with one aggregate pass that returns a single row;
that row comes back to the driver and the flags are written with the
statistics as literals, so flagging is a plain filter inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from skyledger.functions.sqltext import cols, exprs, ident, literal
from skyledger.operators.projections import numeric_columns, require_columns


def _missing_text(df: DataFrame, c: str) -> str:
    q = ident(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return f"({q} IS NULL OR isnan({q}))"
    return f"{q} IS NULL"


def _long(pairs) -> str:
    """``inline`` over an array of structs given as lists of (field, expression text)."""
    structs = ", ".join("named_struct(" + ", ".join(f"{literal(k)}, {v}" for k, v in fields) + ")"
                        for fields in pairs)
    return f"inline(array({structs}))"


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table, column, simple Spark type, non-NULL count and row count."""
    aggs = ["count(1) AS __rows"] + [f"count_if(NOT {_missing_text(df, c)}) AS __nn{i}" for i, c in enumerate(df.columns)]
    one = df.selectExpr(*aggs)
    items = [[("column_name", literal(c)), ("data_type", literal(df.schema[c].dataType.simpleString())),
              ("non_null", f"__nn{i}")] for i, c in enumerate(df.columns)]
    long = one.selectExpr("__rows AS rows", _long(items))
    return long.selectExpr(f"{literal(table_name)} AS table_name", "column_name", "data_type", "non_null", "rows")


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: NULL (or NaN) count and percent of the table's rows."""
    aggs = ["count(1) AS __rows"] + [f"count_if({_missing_text(df, c)}) AS __m{i}" for i, c in enumerate(df.columns)]
    one = df.selectExpr(*aggs)
    items = [[("column_name", literal(c)), ("nulls", f"__m{i}")] for i, c in enumerate(df.columns)]
    long = one.selectExpr("__rows", _long(items))
    return long.selectExpr(f"{literal(table_name)} AS table_name", "column_name", "nulls",
                           "try_divide(nulls * CAST(100 AS DOUBLE), __rows) AS pct_missing")


def count_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows and rows that repeat an earlier identical row (NULLs equal): rows minus distinct rows.

    Grouping by every column combines copies map-side before the shuffle.
    """
    groups = df.groupBy(*cols(df.columns)).agg(F.expr("count(1) AS __n"))
    return groups.selectExpr(f"{literal(table_name)} AS table_name", "CAST(sum(__n) AS BIGINT) AS rows",
                             "CAST(sum(__n) - count(1) AS BIGINT) AS duplicate_rows")


def duplicate_rows(df: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """The surplus copies: a row present n times appears n - 1 times, columns in input order.

    Copies are counted with a map-side combined aggregate.  A row with very
    many copies is not expanded by the one task that holds its count: the
    surplus is cut into chunks of at most ``chunk_rows``, the chunks are spread
    over partitions, and each chunk is expanded where it lands.
    """
    names = [ident(c) for c in df.columns]
    groups = df.groupBy(*cols(df.columns)).agg(F.expr("count(1) - 1 AS __extra")).where("__extra > 0")
    chunks = groups.selectExpr(*names, "__extra", f"explode(sequence(0, CAST(floor((__extra - 1) / {chunk_rows}) AS INT))) AS __k")
    chunks = chunks.selectExpr(*names, "__k", f"least({chunk_rows}, __extra - __k * {chunk_rows}) AS __len")
    spread = chunks.repartition(F.expr("__k"), *cols(df.columns))
    return spread.selectExpr(*names, "explode(sequence(1, CAST(__len AS INT))) AS __i").selectExpr(*names)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication."""
    return df.dropDuplicates()


def preview(df: DataFrame, order_by: Sequence[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in an explicit order (a distributed top-n)."""
    return df.orderBy(*order_by).limit(n)


def _number_text(c: str) -> str:
    """The column as a double, with NaN as NULL: a NaN would otherwise be larger than any threshold."""
    return f"nanvl(CAST({ident(c)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def zscore_stats(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row: mean, population standard deviation and count of missing values (NULL or NaN) of each column."""
    aggs = []
    for i, c in enumerate(names):
        x = _number_text(c)
        aggs += [f"avg({x}) AS __mean{i}", f"stddev_pop({x}) AS __std{i}", f"count_if({x} IS NULL) AS __nulls{i}"]
    return df.selectExpr(*aggs)


def flag_texts(df: DataFrame, names: Sequence[str], threshold: float = 3.0) -> list[tuple[str, str]]:
    """Per column, the (propagate, omit) flag predicates as text, with the statistics as literals.

    Runs one aggregate that returns a single row of statistics.  Columns that
    cannot flag (constant, or holding a NULL under the propagate policy) get
    ``false``, which Catalyst folds away.
    """
    stats = zscore_stats(df, names).first()
    out = []
    for i, c in enumerate(names):
        mean, std, nulls = stats[f"__mean{i}"], stats[f"__std{i}"], stats[f"__nulls{i}"]
        if std is None or std == 0:
            omit = "false"
        else:
            z = f"({_number_text(c)} - {literal(float(mean))}) / {literal(float(std))}"
            omit = f"coalesce(abs({z}) > {literal(float(threshold))}, false)"
        out.append((omit if nulls == 0 else "false", omit))
    return out


def flag_outliers(df: DataFrame, names: Sequence[str] | None = None, threshold: float = 3.0,
                  nulls: str = "propagate", out: str = "__outlier") -> DataFrame:
    """Add a boolean column: true where any numeric column has |z| > threshold (strictly).

    ``nulls='propagate'``: a column holding any NULL flags nothing (the rule of
    a z-score with NaN propagation).  ``nulls='omit'``: statistics over the
    non-NULL values and NULL cells never flag.  A constant column flags nothing.
    The statistics are computed once, as one row, before the flagging pass.
    """
    names = list(names) if names is not None else numeric_columns(df)
    flags = flag_texts(df, names, threshold) if names else []
    pick = 0 if nulls == "propagate" else 1
    any_flag = " OR ".join(f[pick] for f in flags) or "false"
    return df.selectExpr(*[ident(c) for c in df.columns], f"({any_flag}) AS {ident(out)}")


def remove_outliers(df: DataFrame, names: Sequence[str] | None = None, threshold: float = 3.0,
                    nulls: str = "propagate") -> DataFrame:
    """Drop every flagged row in one pass (statistics are not recomputed afterwards)."""
    flagged = flag_outliers(df, names, threshold, nulls, "__outlier")
    return flagged.where("NOT __outlier").drop("__outlier")


def outlier_counts(df: DataFrame, table_name: str, threshold: float = 3.0) -> DataFrame:
    """Per numeric column, rows flagged under both NULL policies, plus a '*' row for any column.

    Two scans of the table (statistics, then counts), no shuffle.  Each row's flags are computed once, as an array;
    a column flags the same rows under both policies or, if it holds a NULL, none under the first.
    """
    names = numeric_columns(df)
    flags = flag_texts(df, names, threshold)
    strict = [str(propagate != "false").lower() for propagate, _ in flags]
    flagged = df.selectExpr(f"array({', '.join(omit for _, omit in flags)}) AS __f" if flags else "array(false) AS __f")
    aggs = []
    for i, active in enumerate(strict):
        aggs += [f"count_if({active} AND __f[{i}]) AS __p{i}", f"count_if(__f[{i}]) AS __o{i}"]
    any_p = " OR ".join(f"__f[{i}]" for i, active in enumerate(strict) if active == "true") or "false"
    aggs += [f"count_if({any_p}) AS __pall", "count_if(array_contains(__f, true)) AS __oall"]
    one = flagged.selectExpr(*aggs)
    items = [[("column_name", literal(c)), ("flagged_propagate", f"__p{i}"), ("flagged_omit", f"__o{i}")]
             for i, c in enumerate(names)]
    items.append([("column_name", "'*'"), ("flagged_propagate", "__pall"), ("flagged_omit", "__oall")])
    long = one.selectExpr(_long(items))
    return long.selectExpr(f"{literal(table_name)} AS table_name", "column_name", "flagged_propagate", "flagged_omit")


def distinct_values(df: DataFrame, names: Iterable[str], table_name: str) -> DataFrame:
    """Distinct values of code columns as text with row counts; NULL is its own value."""
    present = [c for c in names if c in df.columns]
    items = [[("column_name", literal(c)), ("value", f"CAST({ident(c)} AS STRING)")] for c in present]
    long = df.selectExpr(_long(items))
    out = long.groupBy("column_name", "value").agg(F.expr("count(1) AS rows"))
    return out.selectExpr(f"{literal(table_name)} AS table_name", "column_name", "value", "rows")


def sparse_columns(df: DataFrame, threshold: float = 50.0, protected: Iterable[str] = ()) -> list[str]:
    """Names of unprotected columns whose NULL share is more than ``threshold`` percent.

    Needs one action that returns a single row of NULL counts.
    """
    keep = set(protected)
    cols = [c for c in df.columns if c not in keep]
    if not cols:
        return []
    row = df.selectExpr("count(1) AS __rows",
                        *[f"count_if({_missing_text(df, c)}) AS __m{i}" for i, c in enumerate(cols)]).first()
    rows = row["__rows"]
    if not rows:
        return []
    return [c for i, c in enumerate(cols) if 100.0 * row[f"__m{i}"] / rows > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 50.0, protected: Iterable[str] = ()) -> DataFrame:
    """Drop unprotected columns with more than ``threshold`` percent NULL (exactly at the threshold stays)."""
    drop = sparse_columns(df, threshold, protected)
    return df.drop(*drop) if drop else df


def impute_group_mean(df: DataFrame, cols: Sequence[str] | None = None, by: str = "UNIQUE_CARRIER") -> DataFrame:
    """Fill NULLs with the mean of the column over rows with the same key (default columns: names containing 'share').

    One aggregate with all column means per key, joined back; the row order
    and column order of the input are kept.  A NULL key is never filled.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if "share" in c.lower()]
    if not cols:
        return df
    require_columns(df, cols + [by])
    means = df.groupBy(F.expr(f"{ident(by)} AS __by")).agg(
        *exprs(f"avg({ident(c)}) AS {ident('__mean_' + c)}" for c in cols)).where("__by IS NOT NULL")
    joined = df.join(means, F.expr(f"{ident(by)} = __by"), "left")
    out = [f"coalesce({ident(c)}, {ident('__mean_' + c)}) AS {ident(c)}" if c in cols else ident(c)
           for c in df.columns]
    return joined.selectExpr(*out)


__all__ = ["profile_table", "missing_profile", "count_duplicates", "duplicate_rows", "drop_duplicates", "preview",
           "flag_outliers", "remove_outliers", "outlier_counts", "distinct_values", "sparse_columns",
           "drop_sparse_columns", "impute_group_mean"]
