"""Nightly vendor-spend and operations loads, and the fact upserts they feed: ``(spark, root)``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions import parse as P
from rentflow.operators import ops as OPS
from rentflow.operators import spend as SP
from rentflow.sinks.tables import replace_scope, upsert
from rentflow.sources.tables import Warehouse

CANONICAL_SOURCE = 1
SPEND_FACT_KEYS = ["DateKey", "PropertyKey", "VendorKey", "DataSource"]


def conform_vendor_spend(spark: SparkSession, root: str) -> DataFrame:
    return SP.conform_vendor_spend(Warehouse(spark, root).spend_exports)


def conform_vendor_funnel(spark: SparkSession, root: str) -> DataFrame:
    return SP.conform_vendor_funnel(Warehouse(spark, root).spend_exports)


def quarantine_spend_rows(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return SP.quarantine_spend_rows(w.spend_exports, w.properties)


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    return SP.quarantine_bad_files(Warehouse(spark, root).spend_exports)


def spend_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend fact rows (source 3) of every night's valid export rows."""
    w = Warehouse(spark, root)
    return SP.spend_load_rows(w.spend_exports, w.properties).select(
        "run_date", "DateKey", "PropertyKey", "VendorKey", "Spend", "DataSource")


def ops_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily operations fact rows (source 4) of every night's snapshots of active properties."""
    w = Warehouse(spark, root)
    return OPS.conform_ops_snapshot(w.ops_snapshots, w.properties)


def baseline_as_of(spark: SparkSession, root: str) -> DataFrame:
    return OPS.baseline_as_of(Warehouse(spark, root).baseline_property_daily)


def canonical_spend_fact(marketing: DataFrame) -> DataFrame:
    """The baseline's spend as gold fact rows of source 1."""
    return marketing.select("DateKey", "PropertyKey", "VendorKey",
                            F.lit(CANONICAL_SOURCE).cast("int").alias("DataSource"), "Spend")


def spend_batch(raw: DataFrame) -> DataFrame:
    """A load batch of the spend fact: valid export rows (repeats once) summed per report date, property, vendor."""
    return SP.spend_batch_rows(raw).select("DateKey", "PropertyKey", "VendorKey", "DataSource", "Spend")


def merge_fact(spark: SparkSession, root: str, first_until: dt.date = dt.date(2025, 8, 15),
               second_from: dt.date = dt.date(2025, 8, 1)) -> DataFrame:
    """Two overlapping spend batches upserted in turn into the multi-source fact seeded with the baseline."""
    w = Warehouse(spark, root)
    target = canonical_spend_fact(w.baseline_marketing_daily)
    raw = w.spend_exports
    a = spend_batch(raw.where(F.col("run_date") <= F.lit(first_until)))
    b = spend_batch(raw.where(F.col("run_date") >= F.lit(second_from)))
    return upsert(upsert(target, a, SPEND_FACT_KEYS), b, SPEND_FACT_KEYS)


def rerun_date_replace(spark: SparkSession, root: str) -> DataFrame:
    """The spend fact after rerunning every even day of month with only the Google export as input.

    A rerun replaces the whole run-date scope, so a rerun date holds just the
    rows its reduced input yields, none if it yields none.
    """
    w = Warehouse(spark, root)
    raw, props = w.spend_exports, w.properties
    cols = ["run_date", "DateKey", "PropertyKey", "VendorKey", "Spend"]
    first = SP.spend_load_rows(raw, props).select(*cols)
    rerun = F.dayofmonth("run_date") % 2 == 0
    scope = raw.where(rerun).select("run_date").distinct()
    again = SP.spend_load_rows(raw.where(rerun & (F.col("source") == "google_ads_export")), props).select(*cols)
    return replace_scope(first, again, scope)


def conform_search_spend(spark: SparkSession, root: str) -> DataFrame:
    return SP.conform_search_spend(Warehouse(spark, root).spend_exports)


def standardize_fields(spark: SparkSession, root: str) -> DataFrame:
    return SP.standardize_fields(Warehouse(spark, root).spend_exports)
