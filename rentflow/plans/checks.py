"""Validation, reconciliation and leasing checks over the warehouse folder: ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions import parse as P
from rentflow.operators import leasing as LE
from rentflow.operators import reconcile as RC
from rentflow.operators import validate as VA
from rentflow.sources.tables import Warehouse


def attribution_coverage(spark: SparkSession, root: str) -> DataFrame:
    return LE.attribution_coverage(Warehouse(spark, root).baseline_property_daily)


def rebalance_attribution(spark: SparkSession, root: str) -> DataFrame:
    return LE.rebalance_attribution(Warehouse(spark, root).baseline_property_daily)


def validate_attribution_bounds(spark: SparkSession, root: str) -> DataFrame:
    return LE.attribution_conflicts(Warehouse(spark, root).baseline_property_daily)


def validate_publish(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return VA.validate_publish(w.baseline_property_daily, w.journey_touches)


def validate_property_dim(spark: SparkSession, root: str) -> DataFrame:
    return VA.validate_property_dim(Warehouse(spark, root).properties)


def validate_ops(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return VA.validate_ops(w.baseline_property_daily, w.properties)


def validate_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return VA.validate_date_coverage(Warehouse(spark, root).baseline_property_daily)


def delivered_files(w: Warehouse) -> tuple[DataFrame, DataFrame, dict[str, tuple[str, ...]]]:
    """Delivered ``(run_date, family, file)``, the date horizon and the expected files per family."""
    parts = [w.spend_exports.select("run_date", F.lit("spend").alias("family"), F.col("source").alias("file"))]
    for name in RC.CRM_FILES:
        parts.append(getattr(w, name).select("run_date", F.lit("crm").alias("family"), F.lit(name).alias("file")))
    parts.append(w.ops_snapshots.select("run_date", F.lit("ops").alias("family"), F.lit("ops_snapshots").alias("file")))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    files = files.distinct()
    lo, hi = files.agg(F.min("run_date"), F.max("run_date")).first()
    dates = w.spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("run_date"))
    expected = {"spend": P.SPEND_SOURCES, "crm": RC.CRM_FILES, "ops": RC.OPS_FILES}
    return files, dates, expected


def recon_delivery(spark: SparkSession, root: str) -> DataFrame:
    files, dates, expected = delivered_files(Warehouse(spark, root))
    return RC.recon_delivery(files, dates, expected)


def recon_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return RC.recon_missing_keys(w.spend_exports, w.crm_leads, w.ops_snapshots, w.properties)


def recon_spend_conflicts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return RC.recon_spend_conflicts(w.spend_exports, w.baseline_marketing_daily)


def recon_spend_divergence(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return RC.recon_spend_divergence(w.spend_exports, w.baseline_marketing_daily)


def recon_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return RC.recon_duplicates(Warehouse(spark, root).crm_leads)


def recon_contact_quality(spark: SparkSession, root: str) -> DataFrame:
    return RC.recon_contact_quality(Warehouse(spark, root).crm_leads)


def recon_orphans(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return RC.recon_orphans(w.crm_leads, w.crm_tasks, w.crm_opportunities, w.crm_campaign_members)


def recon_occupancy(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return RC.recon_occupancy(w.ops_snapshots, w.baseline_property_daily)


def reconcile_actions(spark: SparkSession, root: str) -> DataFrame:
    """Every reconciliation finding per date, in one graded action table."""
    w = Warehouse(spark, root)
    files, dates, expected = delivered_files(w)
    delivery = RC.recon_delivery(files, dates, expected)
    divergence = RC.recon_spend_divergence(w.spend_exports, w.baseline_marketing_daily).select(
        "run_date", "source", F.lit("SPEND_DIVERGENCE").alias("action_type"), F.col("properties").alias("rows"),
        F.col("delta").alias("amount"), "ratio")
    parts = [
        RC.as_actions(delivery.withColumnRenamed("family", "source"), detail=F.col("file")),
        RC.as_actions(RC.recon_missing_keys(w.spend_exports, w.crm_leads, w.ops_snapshots, w.properties)),
        RC.as_actions(divergence),
        RC.as_actions(RC.unresolved_divergence(w.spend_exports)),
        RC.as_actions(RC.recon_duplicates(w.crm_leads), "crm_leads"),
        RC.as_actions(RC.recon_contact_quality(w.crm_leads), "crm_leads"),
        RC.as_actions(RC.recon_orphans(w.crm_leads, w.crm_tasks, w.crm_opportunities, w.crm_campaign_members),
                      "crm_leads"),
        RC.as_actions(RC.recon_occupancy(w.ops_snapshots, w.baseline_property_daily)
                      .withColumn("action_type", F.lit("OCCUPANCY_VARIANCE")), "ops_snapshots"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return RC.grade(out).select("run_date", "source", "action_type", "severity", "rows", "amount", "ratio", "detail")
