"""Scans of the nightly extracts: ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.sources.bronze import file_row_counts
from rentflow.sources.tables import EXTRACT_TABLES, Warehouse


def scan_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Rows per extract file and night; the spend table reports each vendor export by its stem."""
    w = Warehouse(spark, root)
    return file_row_counts({t: getattr(w, t) for t in EXTRACT_TABLES}, {"spend_exports": "source"})
