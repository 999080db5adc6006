"""Headered CSV readers that bind columns by header name.

Spark's CSV reader with a declared schema binds fields by position, so these
readers read every field as text under its header name and cast by name
afterwards.  Missing-value tokens become NULL.  Casting uses ``try_cast``, so
an unparsable number is NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

# Text read as missing, as in the default missing-value list of pandas' CSV reader.
NA_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
             "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint", "byte", "short", "integer", "long")


def read_csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """Headered comma-separated file(s) with every field as text; a failure names the path."""
    try:
        return (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("mode", "PERMISSIVE").csv(path))
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read CSV at {path}: {exc}") from exc


def missing_to_null(c: Column, tokens=NA_TOKENS) -> Column:
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def cast_text(c: Column, type_name: str) -> Column:
    """Cast text by type name; integers written as whole decimals (``3.0``) read as integers."""
    t = type_name.lower()
    if t in ("string", "str"):
        return c
    if t in INTEGER_TYPES:
        as_double = c.try_cast("double")
        whole = F.when(as_double == F.floor(as_double), as_double.try_cast("bigint"))
        return F.coalesce(c.try_cast("bigint"), whole).try_cast(t)
    return c.try_cast(t)


def bind_types(raw: DataFrame, types: Mapping[str, str] | None = None, na_tokens=NA_TOKENS,
               source: str = "input") -> DataFrame:
    """Declared columns by name and type, in declared order, then any other columns as text.

    A declared column missing from the header is an error naming it.
    """
    types = dict(types or {})
    missing = [c for c in types if c not in raw.columns]
    if missing:
        raise ValueError(f"{source} lacks column(s): {', '.join(missing)}")
    cols = [cast_text(missing_to_null(F.col(f"`{c}`"), na_tokens), t).alias(c) for c, t in types.items()]
    cols += [missing_to_null(F.col(f"`{c}`"), na_tokens).alias(c) for c in raw.columns if c not in types]
    return raw.select(*cols)


def infer_types(raw: DataFrame, names, na_tokens=NA_TOKENS) -> dict[str, str]:
    """Types for text columns from one aggregate pass: bigint if every value is a whole number, else
    double if every value is a number, else string.  Only one row of counts reaches the driver."""
    names = list(names)
    if not names:
        return {}
    checks = []
    for i, c in enumerate(names):
        v = f"CASE WHEN `{c}` IN ({', '.join(repr(t) for t in na_tokens)}) THEN NULL ELSE `{c}` END"
        whole = f"try_cast({v} AS DOUBLE) = floor(try_cast({v} AS DOUBLE))"
        checks += [f"count_if({v} IS NOT NULL AND NOT coalesce({whole}, false)) AS __nw{i}",
                   f"count_if({v} IS NOT NULL AND try_cast({v} AS DOUBLE) IS NULL) AS __nd{i}"]
    row = raw.selectExpr(*checks).first()
    out = {}
    for i, c in enumerate(names):
        out[c] = "bigint" if row[f"__nw{i}"] == 0 else "double" if row[f"__nd{i}"] == 0 else "string"
    return out


def read_csv_typed(spark: SparkSession, path: str, types: Mapping[str, str] | None = None,
                   na_tokens=NA_TOKENS, infer: bool = False) -> DataFrame:
    """A headered CSV bound by header name and typed; missing-value tokens read as NULL.

    Undeclared columns are carried as text, or typed by ``infer_types`` when
    ``infer`` is set.  Give each file its own call when headers may differ
    between files: the header of one file names the fields of that file only.
    """
    raw = read_csv_raw(spark, path)
    declared = dict(types or {})
    if infer:
        declared.update(infer_types(raw, [c for c in raw.columns if c not in declared], na_tokens))
    return bind_types(raw, declared, na_tokens, source=path)


def schema_types(df: DataFrame) -> dict[str, str]:
    """Column name to simple type name, to reuse a table's schema as declared types."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields}
