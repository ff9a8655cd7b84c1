"""Run history, pending nights, alerts and the action ledger: ``(spark, root)``, and the jobs that store actions.

Reports read the run log (``pipeline_runs``), so they show what the loads
recorded and never run a load again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import monitoring as MO
from rentflow.operators import reconcile as RC
from rentflow.plans import checks
from rentflow.plans.run_log import utc_now
from rentflow.session import materialize, work_dir
from rentflow.sinks.tables import create_table, replace_slices
from rentflow.sources.tables import Warehouse

FINDING = ("source string, action_type string, detail string, severity string, rows bigint, amount decimal(18,4), "
           "ratio decimal(18,6), opened_at timestamp_ntz, closed_at timestamp_ntz, run_date date")
DECISION = ("run_date date, source string, action_type string, detail string, status string, decided_by string, "
            "decided_at timestamp_ntz")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return MO.fold_runs(Warehouse(spark, root).pipeline_runs)


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Every run of the run log with its duration, counters and place in the activity list."""
    return MO.run_history(runs(spark, root))


def _delivered(w: Warehouse) -> DataFrame:
    files, _, _ = checks.delivered_files(w)
    return files.select("family", "run_date").distinct()


def pending_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per family, the last night loaded and the delivered nights still to load."""
    return MO.pending_dates(runs(spark, root), _delivered(Warehouse(spark, root)))


def _morning_after_last_night(w: Warehouse) -> dt.datetime:
    last = w.crm_leads.agg(F.max("run_date")).first()[0]
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time(6, 0))


def load_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts as of the morning after the last delivered night."""
    w = Warehouse(spark, root)
    files, dates, expected = checks.delivered_files(w)
    return MO.load_alerts(runs(spark, root), checks.reconcile_actions(spark, root), RC.recon_delivery(files, dates, expected),
                          _morning_after_last_night(w))


def action_tables(spark: SparkSession, prefix: str, target: str) -> tuple[str, str]:
    """Names of the findings and decisions tables under ``target``, made if they aren't there yet."""
    findings, decisions = f"{prefix}_action_findings", f"{prefix}_action_decisions"
    create_table(spark, findings, f"{target}/action_findings", spark.createDataFrame([], FINDING), ["run_date"])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {decisions} ({DECISION}) USING parquet LOCATION '{target}/action_decisions'")
    return findings, decisions


def store_findings(spark: SparkSession, prefix: str, target: str, found: DataFrame, nights: Sequence[dt.date] | None = None,
                   now: dt.datetime | None = None) -> None:
    """Replace the findings of the reconciled ``nights`` (by default those in ``found``); other nights stay."""
    table, _ = action_tables(spark, prefix, target)
    found = materialize(found.withColumn("detail", F.coalesce("detail", F.lit(""))))
    nights = list(nights) if nights is not None else [r[0] for r in found.select("run_date").distinct().collect()]
    known = spark.table(table).where(F.col("run_date").isin(nights))
    replace_slices(spark, table, MO.refresh_findings(known, found.where(F.col("run_date").isin(nights)), now or utc_now()), "run_date", nights)


def decide(spark: SparkSession, prefix: str, target: str, actions: DataFrame, status: str, by: str, now: dt.datetime | None = None) -> None:
    """Record that ``by`` gave all of ``actions`` a new ``status``."""
    if status not in MO.ACTION_STATUSES:
        raise ValueError(f"status must be one of {', '.join(MO.ACTION_STATUSES)}")
    _, table = action_tables(spark, prefix, target)
    actions.select("run_date", "source", "action_type", F.coalesce("detail", F.lit("")).alias("detail"), F.lit(status).alias("status"),
                   F.lit(by).alias("decided_by"), F.lit(now or utc_now()).cast("timestamp_ntz").alias("decided_at")).write.insertInto(table)


def ledger(spark: SparkSession, prefix: str, target: str) -> DataFrame:
    """Every action on record with its present status."""
    findings, decisions = action_tables(spark, prefix, target)
    return MO.action_ledger(spark.table(findings), spark.table(decisions))


def _acknowledged(spark: SparkSession, root: str, purpose: str) -> DataFrame:
    """All nights reconciled, low-severity actions acknowledged in bulk, and all nights reconciled once more."""
    target = work_dir(spark, purpose)
    prefix = f"{purpose}_" + target.rsplit("-", 1)[-1]
    found = materialize(checks.reconcile_actions(spark, root))
    store_findings(spark, prefix, target, found)
    decide(spark, prefix, target, ledger(spark, prefix, target).where("severity = 'low'"), "ACKNOWLEDGED", "bulk rule")
    store_findings(spark, prefix, target, found)
    return ledger(spark, prefix, target)


def action_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The stored actions after a rerun of every night, with the statuses decided before it."""
    return _acknowledged(spark, root, "ledger").drop("opened_at", "closed_at")


def triage_actions(spark: SparkSession, root: str) -> DataFrame:
    """The stored actions that are still open and of high severity, as exported to CSV."""
    open_high = MO.triage_actions(_acknowledged(spark, root, "triage"), ("OPEN",), ("high",)).drop("decided_by", "opened_at", "closed_at")
    path = f"{work_dir(spark, 'triage-export')}/open_high_actions"
    open_high.write.option("header", True).csv(path)
    return spark.read.option("header", True).schema(open_high.schema).csv(path)
