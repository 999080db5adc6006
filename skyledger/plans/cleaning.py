"""Cleaning recipes for the filing schedules, and the jobs that publish them.

Default order of a recipe: exact de-duplication, z-score outlier removal with
statistics over all carriers, the listed-carrier name filter, decoding, and a
per-schedule finish.  Outliers are removed before the name filter on purpose:
statistics cover every filer, which is what the published cleaned tables
are defined by.  The sparse-column rule is off by default; when enabled it
runs first, before de-duplication.

Each step is a DataFrame transformation; the recipe costs one shuffle for the
de-duplication, one single-row statistics aggregate and, for the rolled-up
schedules, one aggregation.  The name filter is a left-semi join with the
tickers dimension and the aircraft-type decode a join with the aircraft-type
dimension; Spark broadcasts both from their measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import SCHEDULES, STORED_COLUMNS, TEXT_COLUMNS
from skyledger.functions import codes
from skyledger.functions.sqltext import case_label, ident
from skyledger.operators.joins import decode_aircraft_type
from skyledger.operators.projections import filter_carrier_names, quarter_end_snapshot
from skyledger.operators.quality import drop_sparse_columns, remove_outliers
from skyledger.operators.rollups import (AIRCRAFT_KEYS, SERVICE_CLASS_KEYS, fuel_by_carrier_name,
                                         traffic_by_aircraft, traffic_by_service_class)
from skyledger.session import fresh_dir
from skyledger.sources.sinks import export_tables
from skyledger.sources.tables import load_table

# (column, dictionary, strict?) per schedule, applied in this order.
DECODES = {
    "b1": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False)],
    "p1_2": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False)],
    "p6": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False),
           ("CARRIER_GROUP_NEW", codes.CARRIER_GROUP_NEW, False)],
    "p7": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False),
           ("CARRIER_GROUP_NEW", codes.CARRIER_GROUP_NEW, False)],
    "p10": [("ENTITY", codes.REGION, False)],
    "p1a": [],
    "p12a": [],
    "t1": [("REGION", codes.REGION, False), ("SERVICE_CLASS", codes.SERVICE_CLASS, True),
           ("CARRIER_GROUP_NEW", codes.CARRIER_GROUP_NEW_STRICT, True),
           ("CARRIER_GROUP", codes.CARRIER_GROUP_STRICT, True)],
    "t2": [("CARRIER_REGION", codes.REGION, False), ("SERVICE_CLASS", codes.SERVICE_CLASS, True),
           ("CARRIER_GROUP_NEW", codes.CARRIER_GROUP_NEW_STRICT, True),
           ("CARRIER_GROUP", codes.CARRIER_GROUP_STRICT, True),
           ("AIRCRAFT_GROUP", codes.AIRCRAFT_GROUP, True), ("AIRCRAFT_CONFIG", codes.AIRCRAFT_CONFIG, True)],
    # Small-carrier balance sheet and income statement, and aircraft expenses,
    # cleaned like their large-carrier counterparts.
    "b1_1": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False)],
    "p1_1": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False)],
    "p5_1": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False),
             ("CARRIER_GROUP_NEW", codes.CARRIER_GROUP_NEW, False)],
    "p5_2": [("REGION", codes.REGION, False), ("CARRIER_GROUP", codes.CARRIER_GROUP, False),
             ("CARRIER_GROUP_NEW", codes.CARRIER_GROUP_NEW, False)],
    # Airframe inventory statuses; schedules without these columns skip them.
    "b43": [("AIRCRAFT_STATUS", codes.AIRCRAFT_STATUS, False), ("OPERATING_STATUS", codes.OPERATING_STATUS, False)],
}

# Group keys of the rolled-up traffic schedules.
T1_KEYS = SERVICE_CLASS_KEYS
T2_KEYS = AIRCRAFT_KEYS

CLEANED = ("b1", "p1_2", "p6", "p7", "p12a", "p1a", "p10", "t1", "t2")


def decode_columns(df: DataFrame, decodes) -> DataFrame:
    """Replace code columns by labels in place; columns a table lacks are skipped."""
    by_col = {c: (m, strict) for c, m, strict in decodes if c in df.columns}
    if not by_col:
        return df
    out = [f"{case_label(c, *by_col[c])} AS {ident(c)}" if c in by_col else ident(c) for c in df.columns]
    return df.selectExpr(*out)


def clean_schedule(df: DataFrame, name: str, names: DataFrame, aircraft_types: DataFrame | None = None,
                   sparse_threshold: float | None = None, outlier_threshold: float = 3.0) -> DataFrame:
    """Apply the cleaning recipe of schedule ``name``.

    ``names`` is a frame with the listed carriers' ``UNIQUE_CARRIER_NAME``;
    ``aircraft_types`` (``code``, ``label``) is required for ``t2``.
    """
    if name not in DECODES:
        raise ValueError(f"no cleaning recipe for schedule {name!r}; known: {', '.join(sorted(DECODES))}")
    if sparse_threshold is not None:
        df = drop_sparse_columns(df, sparse_threshold)
    if name == "b43":
        # Status codes are decoded first so that rows differing only in letter case merge.
        df = decode_columns(df, DECODES["b43"])
    # The statistics and the result both read the de-duplicated rows, so these are written once.
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, f"deduplicated_{name}")
    df.dropDuplicates().write.parquet(path)
    df = spark.read.schema(df.schema).parquet(path)
    df = remove_outliers(df, threshold=outlier_threshold)
    name_col = "CARRIER_NAME" if name == "p12a" else "UNIQUE_CARRIER_NAME"
    df = filter_carrier_names(df, names, column=name_col)
    if name != "b43":
        df = decode_columns(df, DECODES[name])
    if name == "p1a":
        return quarter_end_snapshot(df)
    if name == "p12a":
        return fuel_by_carrier_name(df)
    if name == "t1":
        return traffic_by_service_class(df)
    if name == "t2":
        if aircraft_types is None:
            raise ValueError("cleaning t2 needs the aircraft_types dimension")
        return traffic_by_aircraft(decode_aircraft_type(df, aircraft_types))
    return df


def cleaned_frame(spark: SparkSession, root: str, name: str, sparse_threshold: float | None = None) -> DataFrame:
    """The cleaned schedule ``name`` read from the stored tables under ``root``."""
    raw = load_table(spark, root, f"sched_{name}")
    names = load_table(spark, root, "tickers")
    dims = load_table(spark, root, "aircraft_types") if name == "t2" else None
    return clean_schedule(raw, name, names, dims, sparse_threshold)


def publish_cleaned(spark: SparkSession, root: str, name: str, out: str | None = None) -> DataFrame:
    """Clean one schedule, write it as Parquet and return the published rows."""
    target = out or fresh_dir(spark, f"clean_{name}")
    cleaned_frame(spark, root, name).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def clean_b1_job(spark: SparkSession, root: str) -> DataFrame:
    """Balance sheet: de-duplicated, outliers removed, listed names, region and carrier group decoded."""
    return publish_cleaned(spark, root, "b1")


def clean_b43_job(spark: SparkSession, root: str) -> DataFrame:
    """Airframe inventory: status codes decoded first, then cleaned like the balance sheet."""
    return publish_cleaned(spark, root, "b43")


def clean_p5_2_job(spark: SparkSession, root: str) -> DataFrame:
    """Aircraft operating expenses of large carriers, cleaned like the balance sheet, with the new carrier group decoded."""
    return publish_cleaned(spark, root, "p5_2")


def fuel_by_carrier_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly fuel gallons and cost of every carrier name, after de-duplication and outlier removal."""
    return fuel_by_carrier_name(remove_outliers(load_table(spark, root, "sched_p12a").dropDuplicates()))


def clean_p1_2_job(spark: SparkSession, root: str) -> DataFrame:
    """Income statement, cleaned like the balance sheet."""
    return publish_cleaned(spark, root, "p1_2")


def clean_p6_job(spark: SparkSession, root: str) -> DataFrame:
    """Expenses by objective, cleaned; the new carrier group is decoded too."""
    return publish_cleaned(spark, root, "p6")


def clean_p7_job(spark: SparkSession, root: str) -> DataFrame:
    """Expenses by function, cleaned; the new carrier group is decoded too."""
    return publish_cleaned(spark, root, "p7")


def clean_p1a_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly employment, cleaned, keeping the quarter-end month as the quarter's headcount."""
    return publish_cleaned(spark, root, "p1a")


def clean_p12a_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fuel, cleaned and rolled up to one row per carrier name and quarter."""
    return publish_cleaned(spark, root, "p12a")


def clean_p10_job(spark: SparkSession, root: str) -> DataFrame:
    """Employees by labor category, cleaned, with the entity decoded."""
    return publish_cleaned(spark, root, "p10")


def clean_t1_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly traffic, cleaned, decoded and rolled up by its seven descriptive keys."""
    return publish_cleaned(spark, root, "t1")


def clean_t2_job(spark: SparkSession, root: str) -> DataFrame:
    """Traffic by aircraft type, cleaned, fully decoded and rolled up by its fourteen descriptive keys."""
    return publish_cleaned(spark, root, "t2")


def export_cleaned_tables(spark: SparkSession, root: str, out_root: str,
                          names: tuple[str, ...] = CLEANED) -> DataFrame:
    """Run every cleaning recipe and write each result as CSV under ``out_root/<name>``.

    Returns one status row per table; a failing table does not stop the others.
    """
    builders: dict[str, Callable[[], DataFrame]] = {
        n: (lambda n=n: cleaned_frame(spark, root, n)) for n in names}
    return export_tables(spark, builders, out_root)


def export_cleaned_tables_job(spark: SparkSession, root: str) -> DataFrame:
    return export_cleaned_tables(spark, root, fresh_dir(spark, "cleaned"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)



def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _case_sql(column: str, mapping, strict: bool) -> str:
    text = f"CAST({column} AS VARCHAR)"
    whens = " ".join(f"WHEN {_quote(str(k))} THEN {_quote(v)}" for k, v in mapping.items())
    fallback = "NULL" if strict else text
    return f"CASE {text} {whens} ELSE {fallback} END"


def clean_sql(name: str) -> str:
    """Reference SQL for the cleaning recipe of one schedule, written from the same dictionaries."""
    table = SCHEDULES[name]
    cols = STORED_COLUMNS[table]
    numeric = [c for c in cols if c not in TEXT_COLUMNS]
    stats = ", ".join(f"avg({c}) AS m{i}, stddev_pop({c}) AS s{i}, count(*) - count({c}) AS n{i}"
                      for i, c in enumerate(numeric))
    flags = " OR ".join(f"coalesce(s{i} > 0 AND n{i} = 0 AND abs(({c} - m{i}) / s{i}) > 3, false)"
                        for i, c in enumerate(numeric))
    name_col = "CARRIER_NAME" if name == "p12a" else "UNIQUE_CARRIER_NAME"
    decodes = {c: (m, strict) for c, m, strict in DECODES.get(name, [])}
    decoded = ", ".join(f"{_case_sql(c, *decodes[c])} AS {c}" if c in decodes else c for c in cols)
    base = f"""
    WITH d AS (SELECT DISTINCT * FROM {table}),
    s AS (SELECT {stats} FROM d),
    kept AS (SELECT d.* FROM d, s WHERE NOT ({flags})),
    listed AS (SELECT * FROM kept WHERE {name_col} IN (SELECT UNIQUE_CARRIER_NAME FROM tickers)),
    c AS (SELECT {decoded} FROM listed)"""
    if name == "p1a":
        keep = ", ".join(c for c in cols if c != "MONTH")
        return base + f"\nSELECT {keep}, CAST(MONTH // 3 AS INTEGER) AS QUARTER FROM c WHERE MONTH IN (3, 6, 9, 12)"
    if name == "p12a":
        firsts = ("AIRLINE_ID", "UNIQUE_CARRIER", "CARRIER", "CARRIER_GROUP_NEW", "MONTH")
        keys = ("YEAR", "QUARTER", "CARRIER_NAME")
        aggs = [f"first({f} ORDER BY MONTH, {f}) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in firsts]
        aggs += [f"coalesce(sum({c}), 0) AS {c}" for c in numeric if c not in firsts and c not in keys]
        return base + (f"\nSELECT YEAR, QUARTER, CARRIER_NAME, {', '.join(aggs)} FROM c "
                       "WHERE YEAR IS NOT NULL AND QUARTER IS NOT NULL AND CARRIER_NAME IS NOT NULL "
                       "GROUP BY YEAR, QUARTER, CARRIER_NAME")
    if name in ("t1", "t2"):
        keys = T1_KEYS if name == "t1" else T2_KEYS
        source = "c"
        if name == "t2":
            source = ("(SELECT c.* REPLACE (a.label AS AIRCRAFT_TYPE) FROM c "
                      "LEFT JOIN aircraft_types a ON a.code = c.AIRCRAFT_TYPE)")
        sums = [c for c in numeric if c not in keys and c != "MONTH" and c not in decodes and c != "AIRCRAFT_TYPE"]
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        return base + (f"\nSELECT {', '.join(keys)}, {', '.join(f'coalesce(sum({c}), 0) AS {c}' for c in sums)} "
                       f"FROM {source} WHERE {not_null} GROUP BY {', '.join(keys)}")
    return base + "\nSELECT * FROM c"


CLEAN_B1_SQL = clean_sql("b1")
CLEAN_P1_2_SQL = clean_sql("p1_2")
CLEAN_P6_SQL = clean_sql("p6")
CLEAN_P7_SQL = clean_sql("p7")
CLEAN_P1A_SQL = clean_sql("p1a")
CLEAN_P12A_SQL = clean_sql("p12a")
CLEAN_P10_SQL = clean_sql("p10")
CLEAN_T1_SQL = clean_sql("t1")
CLEAN_T2_SQL = clean_sql("t2")

# Reference SQL for the export: every table written, with the row count of its recipe.
EXPORT_CLEANED_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS \"table\", 'ok' AS status, count(*) AS rows, NULL::VARCHAR AS error FROM ({clean_sql(n)})"
    for n in CLEANED)
