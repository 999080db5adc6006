"""Ingestion jobs: input checks before the panel runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import PANEL_INPUTS
from skyledger.sources.audit import audit_inputs, require_inputs


def audit_panel_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Report every input the panel needs, then stop with an error naming any that is missing."""
    report = audit_inputs(spark, root, PANEL_INPUTS)
    report.show(len(PANEL_INPUTS), truncate=False)
    return require_inputs(report)
