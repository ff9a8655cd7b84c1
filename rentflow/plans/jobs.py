"""Nightly load jobs that write: facts, quarantine and run records, idempotent per run date.

Each job reads the extract tables under ``root``, computes its rows with the
operators, and writes Parquet tables under ``target`` registered in the
session catalog with a name ``prefix_<table>``.  A load replaces its own
source's rows of the nights it read, so a rerun leaves exactly what its input
gives, also when that is less than before.  Run records take their start
``now`` from the caller and their finish from ``clock``.  Each load is also
logged event by event, so one that stops halfway shows as failed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.parse import date_key, key_date
from rentflow.operators import campaigns as CA
from rentflow.operators import crm as CRM
from rentflow.operators import crm_load as CL
from rentflow.operators import identity as ID
from rentflow.operators import ops as OPS
from rentflow.operators import spend as SP
from rentflow.operators.reconcile import recon_spend_conflicts
from rentflow.plans.gold import AUDIT_LAYOUTS, FACT_LAYOUTS, store
from rentflow.plans.run_log import Run, recorded_run, utc_now
from rentflow.session import materialize
from rentflow.sinks.tables import create_table, overwrite_partitions, replace_slices


def _table(spark: SparkSession, prefix: str, name: str, target: str, like: DataFrame,
           partition_by: list[str]) -> str:
    table = f"{prefix}_{name}"
    create_table(spark, table, f"{target}/{name}", like, partition_by)
    return table


def run_records(counts: DataFrame, run_id: str, started: dt.datetime, finished: dt.datetime) -> DataFrame:
    """One run row per night from ``(run_date, extracted, loaded, quarantined, failed_files)`` counts."""
    status = (F.when(F.col("loaded") == 0, "FAILED").when(F.col("failed_files") > 0, "PARTIAL")
              .otherwise("SUCCESS"))
    return counts.select("run_date", F.lit(run_id).alias("run_id"), F.lit(started).alias("started_at"),
                         F.lit(finished).alias("finished_at"),
                         F.lit(int((finished - started).total_seconds())).alias("duration_seconds"),
                         status.alias("status"), "extracted", "loaded", "quarantined")


def _record(spark: SparkSession, prefix: str, target: str, pipeline: str, run: Run, nights: list[dt.date], records: DataFrame) -> None:
    """Stores the nights' latest run records and tells the run log about them."""
    records = materialize(records)
    store(spark, prefix, target, "pipeline_runs", records, pipeline, nights)
    run.count(records)


def _nights(df: DataFrame) -> list[dt.date]:
    return [r[0] for r in df.select("run_date").distinct().collect()]


def spend_load_job(spark: SparkSession, raw: DataFrame, properties: DataFrame, baseline: DataFrame,
                   target: str, prefix: str, now: dt.datetime, run_id: str, dry_run: bool = False,
                   clock: Callable[[], dt.datetime] = utc_now) -> DataFrame:
    """Load spend exports: replace the nights' facts and quarantine, record runs; returns conflicts.

    Conflicts with the baseline are reported, never blocking the load.  With
    ``dry_run`` nothing is written.
    """
    if dry_run:
        return recon_spend_conflicts(raw, baseline)
    nights = _nights(raw)
    with recorded_run(spark, prefix, target, "spend", run_id, nights, clock) as run:
        fact = store(spark, prefix, target, "fact_marketing_spend_daily", SP.spend_load_rows(raw, properties),
                     SP.SPEND_DATA_SOURCE, nights)
        quarantine = store(spark, prefix, target, "silver_quarantine", SP.spend_load_rejects(raw, properties),
                           "spend", nights)
        loaded = spark.table(fact).where(F.col("DataSource") == SP.SPEND_DATA_SOURCE)
        rejected = spark.table(quarantine).where(F.col("pipeline") == "spend")
        counts = (raw.groupBy("run_date").agg(F.count(F.lit(1)).alias("extracted"))
                  .join(loaded.groupBy("run_date").agg(F.count(F.lit(1)).alias("loaded")), "run_date", "left")
                  .join(rejected.groupBy("run_date").agg(F.count(F.lit(1)).alias("quarantined")), "run_date", "left")
                  .join(SP.quarantine_bad_files(raw).groupBy("run_date").agg(
                      F.count_if(F.col("status") == "PARSE_FAILED").alias("failed_files")), "run_date", "left")
                  .fillna(0))
        _record(spark, prefix, target, "spend", run, nights, run_records(counts, run_id, now, clock()))
    return recon_spend_conflicts(raw, baseline)


def ops_load_job(spark: SparkSession, raw: DataFrame, properties: DataFrame, target: str, prefix: str,
                 now: dt.datetime, run_id: str, dry_run: bool = False,
                 clock: Callable[[], dt.datetime] = utc_now) -> DataFrame:
    """Load operations snapshots as source 4: replace the nights' rows, record runs.

    Returns the source's stored rows; with ``dry_run`` nothing is written and
    the computed rows are returned.
    """
    rows = OPS.conform_ops_snapshot(raw, properties)
    if dry_run:
        return rows
    nights = _nights(raw)
    with recorded_run(spark, prefix, target, "ops", run_id, nights, clock) as run:
        fact = store(spark, prefix, target, "fact_property_ops_daily", rows.withColumn("DateKey", date_key("run_date")),
                     OPS.OPS_DATA_SOURCE, nights)
        loaded = spark.table(fact).where(F.col("DataSource") == OPS.OPS_DATA_SOURCE)
        counts = (raw.groupBy("run_date").agg(F.count(F.lit(1)).alias("extracted"))
                  .join(loaded.groupBy("run_date").agg(F.count(F.lit(1)).alias("loaded")), "run_date", "left")
                  .fillna(0).withColumn("quarantined", F.col("extracted") - F.col("loaded"))
                  .withColumn("failed_files", F.lit(0)))
        _record(spark, prefix, target, "ops", run, nights, run_records(counts, run_id, now, clock()))
    return loaded


def crm_tables(w) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The tables of one CRM load, the prospects it saw, and the leads its dedup passes suppress."""
    leads, opps, tasks = w.crm_leads, w.crm_opportunities, w.crm_tasks
    current = materialize(CRM.latest_leads(leads).drop("Description"))
    passes = ID.dedup_passes(current, current)
    outcomes = ID.classify_outcomes(current, w.properties)
    vendors = CA.resolve_vendor(leads, w.crm_campaigns, w.ad_vendors)
    touches = CL.crm_touches(current, opps, tasks, vendors)
    summary = CL.summarize_leasing(outcomes, current, opps, tasks, touches)
    leasing = CL.leasing_fact(summary).withColumn("run_date", key_date("DateKey"))
    flags = (CRM.flag_dirty_leads(current, w.properties).withColumnRenamed("Id", "lead_id")
             .unionByName(passes["name"].select("run_date", "lead_id", F.lit("DEDUP_PENDING").alias("FlagType")))
             .unionByName(vendors.where("is_organic").select("run_date", "lead_id",
                                                              F.lit("ATTR_ORGANIC").alias("FlagType"))))
    quarantine = CRM.quarantine_crm_leads(leads, w.properties).withColumnRenamed("Id", "record_id")
    suppressed = passes["email"].unionByName(passes["phone"]).select("lead_id", "master_id")
    tables = {"fact_leasing_daily": leasing, "fact_prospect_journey": touches, "pipeline_flags": flags,
              "silver_quarantine": quarantine, "silver_processed": outcomes}
    return tables, ID.prospect_batch(leads), suppressed


class KeyCollisionError(RuntimeError):
    """Two source ids were given the same prospect key."""


def crm_load_job(spark: SparkSession, w, target: str, prefix: str, now: dt.datetime, run_id: str,
                 dry_run: bool = False, clock: Callable[[], dt.datetime] = utc_now) -> dict[str, DataFrame]:
    """The nightly CRM load over every night present, writing facts and audit tables by night scope.

    Writes the leasing fact (source 2), journeys, flags (data quality,
    pending name matches and organic attribution), quarantine, one outcome
    per lead, the prospect registry and a run record.  Every table except
    the registry is replaced per extract night, so a rerun gives the same
    tables; the registry is upserted, keeping known keys and moving last
    seen forward, and the load stops before writing it if two ids would
    share a key.  With ``dry_run`` nothing is written and the computed
    tables are returned.
    """
    if dry_run:
        tables, seen, suppressed = crm_tables(w)
        return {**tables, "silver_prospects": ID.master_pointers(seen, suppressed)}
    leads = w.crm_leads
    nights = _nights(leads)
    with recorded_run(spark, prefix, target, "crm", run_id, nights, clock) as run:
        tables, seen, suppressed = crm_tables(w)
        outcomes = tables["silver_processed"]
        for name, df in tables.items():
            if name in FACT_LAYOUTS or name in AUDIT_LAYOUTS:
                store(spark, prefix, target, name, df, CL.CRM_SOURCE if name in FACT_LAYOUTS else "crm", nights)
                continue
            table = _table(spark, prefix, name, target, df, ["run_date"])
            replace_slices(spark, table, df, "run_date", nights)
        layout = seen.select("*", F.lit(1).alias("IsMaster"), F.col("ProspectKey").alias("MasterProspectKey"), F.lit(0).alias("_part"))
        reg_table = _table(spark, prefix, "silver_prospects", target, layout, ["_part"])
        known = spark.table(reg_table)
        merged = ID.upsert_prospects(known.select(*seen.columns), seen)
        merged = ID.master_pointers(merged, suppressed.unionByName(ID.stored_pointers(known)))
        merged = merged.withColumn("_part", F.lit(0)).checkpoint(eager=True)
        if ID.key_collisions(merged).limit(1).count():
            raise KeyCollisionError("two source ids share a prospect key; registry left unchanged")
        overwrite_partitions(spark, reg_table, merged)
        counts = (leads.groupBy("run_date").agg(F.count(F.lit(1)).alias("extracted"))
                  .join(outcomes.groupBy("run_date").agg(
                      F.count_if(F.col("outcome").isin("LOADED", "FLAGGED_LOADED")).alias("loaded"),
                      F.count_if(F.col("outcome") == "QUARANTINED").alias("quarantined")), "run_date", "left")
                  .fillna(0).withColumn("failed_files", F.lit(0)))
        _record(spark, prefix, target, "crm", run, nights, run_records(counts, run_id, now, clock()))
    return {name: spark.table(f"{prefix}_{name}") for name in [*tables, "silver_prospects"]}
