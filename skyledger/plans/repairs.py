"""Repair filings by their own arithmetic.

Some filed columns add up to others.  A missing value follows from the other two; a value filed in the wrong unit stands out by a
factor of 1000.  Rows that still don't add up are set aside, so that nothing is built on them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.sqltext import ident, literal
from skyledger.session import fresh_dir
from skyledger.sources.tables import load_table


class Identity(NamedTuple):
    """``total`` is the sum of two parts."""
    total: str
    first: str
    second: str


#: What must add up in each schedule.
IDENTITIES = {
    "sched_p1_2": [Identity("OP_REVENUES", "OP_EXPENSES", "OP_PROFIT_LOSS")],
    "sched_p6": [Identity("SALARIES_BENEFITS", "SALARIES", "BENEFITS")],
    "sched_p1a": [Identity("EMPTOTAL", "EMPFULL", "EMPPART")],
    "sched_p12a": [Identity("TOTAL_GALLONS", "TDOMT_GALLONS", "TINT_GALLONS"), Identity("TOTAL_COST", "TDOMT_COST", "TINT_COST")],
}
#: Sides may differ by less than this, as each value is rounded; a wrong unit is off by the factor.
ROUNDING, UNIT = 3, 1000
_ACTION = "struct<action:string,column_name:string,filed:double,repaired:double>"


def repair(identity: Identity) -> Column:
    """What to do about one identity of a row: action, column_name, filed, repaired; NULL if it holds or can't be judged."""
    t, a, b = (ident(c) for c in identity)
    missing = " + ".join(f"int({c} IS NULL)" for c in (t, a, b))

    def change(action: str, column: str, value: str) -> str:
        return f"named_struct('action', '{action}', 'column_name', {literal(column)}, 'filed', double({ident(column)}), 'repaired', double({value}))"

    def holds(t: str, a: str, b: str) -> str:
        return f"abs({t} - ({a} + {b})) < {ROUNDING}"

    rescaled = {identity.total: holds(f"{t} / {UNIT}", a, b), identity.first: holds(t, f"{a} / {UNIT}", b), identity.second: holds(t, a, f"{b} / {UNIT}")}
    cases = [f"WHEN {missing} > 1 THEN NULL"]
    cases += [f"WHEN {ident(c)} IS NULL THEN {change('filled', c, value)}" for c, value in zip(identity, (f"{a} + {b}", f"{t} - {b}", f"{t} - {a}"))]
    cases += [f"WHEN {holds(t, a, b)} THEN NULL", f"WHEN {' + '.join(f'int({x})' for x in rescaled.values())} = 1 THEN CASE "
              + " ".join(f"WHEN {test} THEN {change('rescaled', c, f'{ident(c)} / {UNIT}')}" for c, test in rescaled.items()) + " END"]
    aside = "named_struct('action', 'set aside', 'column_name', string(NULL), 'filed', double(NULL), 'repaired', double(NULL))"
    return F.expr(f"CAST(CASE {' '.join(cases)} ELSE {aside} END AS {_ACTION})")


def repair_filings(spark: SparkSession, schedules: Mapping[str, DataFrame], target: str, identities: Mapping[str, list[Identity]] = IDENTITIES) -> DataFrame:
    """Write repaired schedules and rows set aside below ``target``; returns one row for each distinct filing and identity with an action.

    ``target/repaired/<schedule>`` holds the schedule's distinct rows with their repairs, without those set aside;
    ``target/quarantine/<schedule>`` holds these, whole and as filed.  A row is set aside if any of its identities is.
    """
    actions = []
    for name, filed in schedules.items():
        checks = {f"__{i}": repair(identity) for i, identity in enumerate(identities[name])}
        path = f"{target.rstrip('/')}/checked/{name}"
        filed.distinct().withColumns(checks).write.parquet(path)
        rows = spark.read.parquet(path)
        aside = reduce(Column.__or__, [F.coalesce(F.col(c)["action"] == "set aside", F.lit(False)) for c in checks])
        rows.where(aside).select(*[ident(c) for c in filed.columns]).write.parquet(f"{target.rstrip('/')}/quarantine/{name}")
        owner = {column: f"__{i}" for i, identity in enumerate(identities[name]) for column in identity}
        mended = [F.when(F.col(owner[c])["column_name"] == c, F.col(owner[c])["repaired"]).otherwise(F.col(c)).alias(c) if c in owner else F.expr(ident(c)) for c in filed.columns]
        rows.where(~aside).select(*mended).write.parquet(f"{target.rstrip('/')}/repaired/{name}")
        period = "MONTH" if name in ("sched_p1a", "sched_p12a") else "QUARTER"
        actions += [rows.where(F.col(c).isNotNull()).select(F.lit(name).alias("schedule"), F.lit(identity.total).alias("total"), F.col(c)["action"].alias("action"), "UNIQUE_CARRIER", "YEAR",
                                                            F.col(period).cast("int").alias("period"), *[F.col(c)[x].alias(x) for x in ("column_name", "filed", "repaired")])
                    for c, identity in zip(checks, identities[name])]
    return reduce(DataFrame.union, actions)


def repair_filings_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair the income, expense, employment and fuel schedules below the shared folder and list what was done."""
    return repair_filings(spark, {name: load_table(spark, root, name) for name in IDENTITIES}, fresh_dir(spark, "repairs"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _identity_sql(table: str, identity: Identity) -> str:
    t, a, b = identity
    period = "MONTH" if table in ("sched_p1a", "sched_p12a") else "QUARTER"
    return f"""
SELECT '{table}' AS schedule, '{t}' AS total, action, UNIQUE_CARRIER, YEAR, {period} AS period, c AS column_name,
       CASE c WHEN '{t}' THEN {t} WHEN '{a}' THEN {a} WHEN '{b}' THEN {b} END AS filed,
       CASE WHEN action = 'rescaled' THEN filed / 1000 WHEN c = '{t}' THEN {a} + {b} WHEN c = '{a}' THEN {t} - {b} WHEN c = '{b}' THEN {t} - {a} END AS repaired
FROM (SELECT *, CASE WHEN n = 1 THEN 'filled' WHEN r = 1 THEN 'rescaled' ELSE 'set aside' END AS action,
             CASE WHEN n = 1 THEN CASE WHEN {t} IS NULL THEN '{t}' WHEN {a} IS NULL THEN '{a}' ELSE '{b}' END
                  WHEN r = 1 THEN CASE WHEN rt THEN '{t}' WHEN ra THEN '{a}' ELSE '{b}' END END AS c
      FROM (SELECT *, ({t} IS NULL)::INT + ({a} IS NULL)::INT + ({b} IS NULL)::INT AS n, abs({t} / 1000 - {a} - {b}) < 3 AS rt,
                   abs({t} - {a} / 1000 - {b}) < 3 AS ra, abs({t} - {a} - {b} / 1000) < 3 AS rb, rt::INT + ra::INT + rb::INT AS r
            FROM (SELECT DISTINCT * FROM {table})) WHERE n = 1 OR (n = 0 AND abs({t} - {a} - {b}) >= 3))"""


REPAIR_FILINGS_SQL = " UNION ALL ".join(_identity_sql(table, identity) for table, all_of in IDENTITIES.items() for identity in all_of)
