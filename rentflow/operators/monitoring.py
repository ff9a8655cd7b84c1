"""Operational reporting over load runs, reconciliation actions and deliveries.

Every report reads the run log and the stored actions, never fact rows.
Reports that look back from a moment take ``now`` as an argument.

Actions have two writers that never touch each other's table: reconciling a
night replaces its findings, and people only ever add decisions.  The ledger
puts the two together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.ranking import rank_within

ACTION_STATUSES = ("OPEN", "ACKNOWLEDGED", "RESOLVED", "IGNORED")


def fold_runs(events: DataFrame) -> DataFrame:
    """One row for each run from its events: how it stands, when it started and ended, and its last counters.

    A run's latest event tells its status, so one that failed and later
    succeeded is a success, and one that never ended is still RUNNING.  A run
    without its start, or without an end, has no duration.  Repeated events
    change nothing.  Of events in the same second an end counts after a start.
    """
    running = F.col("Status") == "RUNNING"
    counters = ("RowsExtracted", "RowsLoaded", "RowsFlagged", "RowsQuarantined", "ErrorMessage")
    folded = events.groupBy("RunId", "PipelineName", "RunDate").agg(
        F.min(F.when(running, F.col("EventTime"))).alias("started_at"),
        F.max(F.struct("EventTime", (~running).alias("ended"), "EventId", "Status", *counters)).alias("last"))
    end = F.when(F.col("last.ended"), F.col("last.EventTime"))
    return folded.select(
        F.col("PipelineName").alias("pipeline"), F.col("RunDate").alias("run_date"), F.col("RunId").alias("run_id"), "started_at",
        end.alias("finished_at"), F.col("last.Status").alias("status"), F.timestamp_diff("SECOND", F.col("started_at"), end).alias("duration_sec"),
        F.col("last.RowsExtracted").alias("extracted"), F.col("last.RowsLoaded").alias("loaded"),
        F.col("last.RowsQuarantined").alias("quarantined"), F.col("last.RowsFlagged").alias("flagged"), F.col("last.ErrorMessage").alias("error"))


def run_history(runs: DataFrame) -> DataFrame:
    """Runs with the rows loaded by all runs of their business date, numbered from the latest activity back."""
    days = runs.groupBy("run_date").agg(F.coalesce(F.sum("loaded"), F.lit(0)).alias("day_rows_loaded"))
    active = runs.join(days, "run_date").withColumn("_at", F.coalesce("finished_at", "started_at"))
    return rank_within(active, [], [F.desc("_at"), "pipeline", "run_id"], "activity_seq").select(*runs.columns, "day_rows_loaded", "activity_seq")


def pending_dates(runs: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per family: the last night loaded successfully and each delivered night not yet loaded.

    A night is pending when it was delivered but has no SUCCESS run; a partial
    load isn't enough.  Pipeline names are compared in lower case.
    Families with nothing pending have one row with a NULL pending date.
    """
    ok = runs.where(F.col("status") == "SUCCESS").select(F.lower("pipeline").alias("family"), "run_date")
    last = ok.groupBy("family").agg(F.max("run_date").alias("last_success"))
    pending = delivered.select("family", "run_date").distinct().join(ok, ["family", "run_date"], "left_anti")
    families = delivered.select("family").distinct().join(last, "family", "left")
    return families.join(pending.withColumnRenamed("run_date", "pending_date"), "family", "left").select(
        "family", "last_success", "pending_date")


def load_alerts(runs: DataFrame, actions: DataFrame, delivery: DataFrame, now: dt.datetime) -> DataFrame:
    """Failed runs in the day before ``now``, open high-severity actions, and delivery gaps in the last week."""
    since_day = F.lit(now - dt.timedelta(days=1)).cast("timestamp_ntz")
    week = F.lit((now - dt.timedelta(days=7)).date())
    failed = runs.where((F.col("status") == "FAILED") & (F.col("finished_at") >= since_day)
                        & (F.col("finished_at") <= F.lit(now).cast("timestamp_ntz"))).select(
        F.lit("FAILED_RUN").alias("alert_type"), "run_date", F.lower("pipeline").alias("source"),
        F.concat_ws(": ", F.col("run_id").cast("string"), "error").alias("detail"))
    status = F.coalesce(F.col("status"), F.lit("OPEN")) if "status" in actions.columns else F.lit("OPEN")
    high = actions.where((F.col("severity") == "high") & (status == "OPEN")).groupBy("run_date", "source").agg(
        F.count(F.lit(1)).alias("_n")).select(F.lit("OPEN_HIGH_ACTIONS").alias("alert_type"), "run_date", "source",
                                              F.format_string("%d open high-severity actions", F.col("_n"))
                                              .alias("detail"))
    gaps = delivery.where((F.col("run_date") >= week) & (F.col("run_date") <= F.lit(now.date()))).select(
        F.lit("DELIVERY_GAP").alias("alert_type"), "run_date", F.col("family").alias("source"),
        F.concat_ws(" ", F.col("action_type"), F.coalesce(F.col("file"), F.lit("all files"))).alias("detail"))
    return failed.unionByName(high).unionByName(gaps)


ACTION_KEY = ["run_date", "source", "action_type", "detail"]


def refresh_findings(known: DataFrame, found: DataFrame, now: dt.datetime) -> DataFrame:
    """The stored findings of some nights after these nights were reconciled again.

    ``known`` holds what is stored for the nights, ``found`` what reconciling
    them gives ``now``.  A finding that is gone stays on record with the time
    it closed, and one that comes back opens anew.
    """
    at = F.lit(now).cast("timestamp_ntz")
    values = ["severity", "rows", "amount", "ratio"]
    both = known.alias("k").join(found.withColumn("_found", F.lit(True)).alias("f"), ACTION_KEY, "full")
    still = F.col("_found") & F.col("k.opened_at").isNotNull() & F.col("k.closed_at").isNull()
    return both.select(
        *ACTION_KEY, *[F.when(F.col("_found"), F.col(f"f.{c}")).otherwise(F.col(f"k.{c}")).alias(c) for c in values],
        F.when(F.col("_found") & ~still, at).otherwise(F.col("k.opened_at")).alias("opened_at"),
        F.when(F.col("_found").isNull(), F.coalesce("k.closed_at", at)).alias("closed_at"))


def action_ledger(findings: DataFrame, decisions: DataFrame) -> DataFrame:
    """Findings with their status: what a person last decided, RESOLVED once the finding is gone, else OPEN.

    A decision lasts through every later reconciliation until its finding
    closes.  If that finding comes back, it is OPEN until somebody decides anew.
    """
    at = F.col("d.decided_at") >= F.col("f.opened_at")
    same = [F.col(f"d.{c}") == F.col(f"f.{c}") for c in ACTION_KEY]
    latest = findings.alias("f").join(decisions.alias("d"), [*same, at]).groupBy(*[F.col(f"f.{c}").alias(c) for c in ACTION_KEY]).agg(
        F.max(F.struct("decided_at", "decided_by", "status")).alias("last"))
    gone = F.col("closed_at").isNotNull()
    return findings.join(latest, ACTION_KEY, "left").select(
        "run_date", "source", "action_type", F.nullif("detail", F.lit("")).alias("detail"), "severity", "rows", "amount", "ratio",
        F.when(gone & ~F.coalesce(F.col("last.status") == "IGNORED", F.lit(False)), "RESOLVED").otherwise(
            F.coalesce("last.status", F.lit("OPEN"))).alias("status"),
        F.col("last.decided_by").alias("decided_by"), "opened_at", "closed_at")


def triage_actions(actions: DataFrame, statuses: tuple[str, ...] = ACTION_STATUSES, severities: tuple[str, ...] = ("high", "med", "low")) -> DataFrame:
    """The ledger's actions of the given statuses and severities."""
    return actions.where(F.col("status").isin(*statuses) & F.col("severity").isin(*severities))
