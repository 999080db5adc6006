"""Spark SQL expression text for wide projections and aggregates.

Jobs over wide schedules build dozens of column expressions at once.  Each
``Column`` method called from Python is a round trip to the JVM, so a wide
select written with ``F.col(...).alias(...)`` costs several round trips per
column before any data moves.  Writing the same expressions as SQL text and
handing them to ``F.expr`` or ``selectExpr`` costs one round trip per
expression; Catalyst sees exactly the same plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """A SQL literal for a Python value (floats as doubles, text with escapes)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return f"CAST('{value!r}' AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def col(name: str) -> Column:
    """A column by name in one round trip."""
    return F.expr(ident(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(n) for n in names]


def exprs(texts: Iterable[str]) -> list[Column]:
    return [F.expr(t) for t in texts]


def all_present(names: Iterable[str]) -> str:
    """True when none of the columns is NULL."""
    parts = [f"{ident(n)} IS NOT NULL" for n in names]
    return " AND ".join(parts) if parts else "true"


def in_list(name: str, values: Iterable) -> str:
    return f"{ident(name)} IN ({', '.join(literal(v) for v in values)})"


def case_label(name: str, mapping: Mapping, strict: bool) -> str:
    """Code to label as a CASE on the code's text; unknown codes pass through or become NULL."""
    text = f"CAST({ident(name)} AS STRING)"
    whens = " ".join(f"WHEN {literal(str(k))} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {text} {whens} ELSE {'NULL' if strict else text} END"
