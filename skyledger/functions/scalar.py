"""Column expressions: decoding, period arithmetic, classification, rounding.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from skyledger.functions.codes import CARRIER_TYPES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_map(mapping: Mapping) -> Column:
    """A literal map from code text to label; integer codes are keyed by their digits."""
    pairs = []
    for code, label in mapping.items():
        pairs += [F.lit(str(code)), F.lit(label)]
    return F.create_map(*pairs)


def decode_keep(c, mapping: Mapping) -> Column:
    """Code to label; an unknown code passes through as text, NULL stays NULL."""
    text = _col(c).cast("string")
    return F.coalesce(F.try_element_at(label_map(mapping), text), text)


def decode_strict(c, mapping: Mapping) -> Column:
    """Code to label; an unknown code becomes NULL."""
    return F.try_element_at(label_map(mapping), _col(c).cast("string"))


def quarter_of_month(c) -> Column:
    """Calendar quarter of a month number: (MONTH - 1) div 3 + 1; NULL stays NULL."""
    return ((_col(c).cast("int") - 1) / 3).cast("int") + 1


def quarter_index(year, quarter) -> Column:
    """Consecutive quarter number (YEAR * 4 + QUARTER - 1), so neighbours differ by one."""
    return _col(year) * 4 + _col(quarter) - 1


def month_index(year, month) -> Column:
    """Consecutive month number (YEAR * 12 + MONTH - 1)."""
    return _col(year) * 12 + _col(month) - 1


def carrier_type(c="UNIQUE_CARRIER", types: Mapping = CARRIER_TYPES) -> Column:
    """Business model of a carrier code: Legacy, Low-Cost, Regional, Regional Legacy, Cargo or Other."""
    code = _col(c)
    expr = None
    for label, codes in types.items():
        cond = code.isin(list(codes))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Other")


def round_numeric(df: DataFrame, scale: int | None = 2) -> DataFrame:
    """Round every floating-point column; ``scale=None`` leaves the frame unchanged."""
    if scale is None:
        return df
    factor = f"CAST('{float(10 ** scale)!r}' AS DOUBLE)"
    texts = []
    for field in df.schema.fields:
        q = "`" + field.name.replace("`", "``") + "`"
        if isinstance(field.dataType, (DoubleType, FloatType)):
            texts.append(f"rint({q} * {factor}) / {factor} AS {q}")
        else:
            texts.append(q)
    return df.selectExpr(*texts)


def ratio(numerator, denominator) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))
