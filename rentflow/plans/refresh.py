"""The whole night in one job: baseline, spend and operations into shared gold facts, then what each fact holds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.plans.jobs import ops_load_job, spend_load_job, utc_now
from rentflow.plans.publish import publish_job
from rentflow.session import work_dir
from rentflow.sources.tables import Warehouse


def refresh_job(spark: SparkSession, root: str, target: str, prefix: str, run_id: str,
                now: dt.datetime | None = None) -> DataFrame:
    """Runs the three loads into the gold tables under ``target``; returns keys and spend per fact, date and source."""
    w = Warehouse(spark, root)
    publish_job(spark, root, target, prefix)
    spend_load_job(spark, w.spend_exports, w.properties, w.baseline_marketing_daily, target, prefix,
                   now or utc_now(), run_id)
    ops_load_job(spark, w.ops_snapshots, w.properties, target, prefix, now or utc_now(), run_id)
    spend = spark.table(f"{prefix}_fact_marketing_spend_daily").groupBy("DateKey", "DataSource").agg(
        F.count_distinct("PropertyKey", "VendorKey").alias("keys"),
        F.sum("Spend").cast("decimal(28,4)").alias("total_spend")).withColumn("fact", F.lit("spend"))
    operations = spark.table(f"{prefix}_fact_property_ops_daily").groupBy("DateKey", "DataSource").agg(
        F.count_distinct("PropertyKey").alias("keys")).select(
        "*", F.lit(None).cast("decimal(28,4)").alias("total_spend"), F.lit("operations").alias("fact"))
    return spend.unionByName(operations).select("fact", "DateKey", "DataSource", "keys", "total_spend")


def nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All loads into a fresh work folder, reported per fact, date and source."""
    target = work_dir(spark, "refresh")
    return refresh_job(spark, root, target, "refresh_" + target.rsplit("-", 1)[-1], "refresh")
