"""The nightly CRM load composed from the CRM operators: journeys, leasing summary and audit rows.

All steps are keyed by ``run_date`` and lead id, so the whole load is one
plan over any number of nights.  The shared intermediate (the night's
current leads with their outcomes) is computed once and reused by every
output.  CRM touches take the lead's resolved vendor and carry the lease
value of the lead's opportunity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions import parse as P
from rentflow.operators import attribution as A
from rentflow.operators import crm as CRM
from rentflow.operators.identity import prospect_key_63
from rentflow.session import materialize

CRM_SOURCE = 2


def crm_touches(leads: DataFrame, opps: DataFrame, tasks: DataFrame, vendors: DataFrame,
                days: int = A.ELIGIBLE_DAYS) -> DataFrame:
    """Eligible, compressed and time-decay credited touches of converted leads, per night.

    Touches are ordered by activity date, then task id, and carry the lead's
    property and resolved vendor.
    """
    el = CRM.eligible_touch_rows(leads, opps, tasks, days).select(
        "run_date", "lead_id", "task_id", "days_before", "funnel_stage_key", "property_key", "lease_date",
        "activity_date",
        P.round_half_up(P.money("monthly_rent") * 12, 2).cast("decimal(18,2)").alias("lease_value_annual"))
    t = el.join(vendors.select("run_date", "lead_id", "vendor_key", "channel_key"), ["run_date", "lead_id"], "left")
    t = t.withColumn("DaysBeforeLease", F.col("days_before")).withColumn(
        "_journey", F.concat_ws("|", F.col("run_date").cast("string"), "lead_id"))
    # Numbering reads the touches several times (sizes, positions, decay totals): write them once.
    t = materialize(t)
    j = A.with_time_decay(A.compress(t, ["activity_date", "task_id"], key="_journey"), key="_journey")
    j = j.withColumnRenamed("decay_credit", "_credit")
    last = F.col("TouchNumber") == F.col("TotalTouches")
    return j.select(
        "run_date", "lead_id", prospect_key_63(F.col("lead_id")).alias("ProspectKey"), "TouchNumber",
        F.col("property_key").alias("PropertyKey"), P.date_key("activity_date").alias("DateKey"),
        F.col("vendor_key").alias("VendorKey"), F.col("channel_key").alias("ChannelKey"),
        F.col("funnel_stage_key").alias("FunnelStageKey"), "TotalTouches", "DaysBeforeLease",
        P.date_key("lease_date").alias("LeaseDateKey"), F.lit(1).alias("Converted"),
        F.round("_credit", 6).cast("decimal(18,6)").alias("AttributedCredit"),
        F.when(last, 1).otherwise(0).alias("IsDirectCredit"), F.when(last, 0).otherwise(1).alias("IsAssistedCredit"),
        F.col("lease_value_annual").alias("LeaseValueAnnual"))


def summarize_leasing(outcomes: DataFrame, leads: DataFrame, opps: DataFrame, tasks: DataFrame,
                      touches: DataFrame) -> DataFrame:
    """Per night and property: surviving leads, leases, their tour visits, attributed and unattributed leases.

    Surviving leads are those loaded (flagged or not).  A lease is a
    surviving converted lead with an opportunity that night; visits are the
    Tour tasks of those leases at any date.
    """
    loaded = outcomes.where(F.col("outcome").isin("LOADED", "FLAGGED_LOADED")).select("run_date", "lead_id")
    cur = CRM.latest_leads(leads).select("run_date", F.col("Id").alias("lead_id"),
                                         P.property_code_key("Property__c").alias("PropertyKey"),
                                         P.is_text("IsConverted", "True").alias("_conv"))
    base = cur.join(loaded, ["run_date", "lead_id"], "left_semi")
    with_opp = CRM.live(opps).select("run_date", F.col("LeadId__c").alias("lead_id")).distinct().withColumn(
        "_opp", F.lit(True))
    tours = (CRM.live_tasks(tasks).where(F.col("task_type") == "Tour").groupBy("run_date", "lead_id")
             .agg(F.count(F.lit(1)).alias("_tours")))
    attributed = touches.select("run_date", "lead_id").distinct().withColumn("_attr", F.lit(True))
    j = (base.join(with_opp, ["run_date", "lead_id"], "left").join(tours, ["run_date", "lead_id"], "left")
         .join(attributed, ["run_date", "lead_id"], "left"))
    lease = F.col("_conv") & F.coalesce(F.col("_opp"), F.lit(False))
    g = j.groupBy("run_date", "PropertyKey").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(lease).alias("new_leases"),
        F.sum(F.when(lease, F.coalesce(F.col("_tours"), F.lit(0))).otherwise(0)).alias("visits"),
        F.count_if(lease & F.coalesce(F.col("_attr"), F.lit(False))).alias("attributed"))
    return g.select("run_date", "PropertyKey", F.col("leads").cast("bigint"), F.col("visits").cast("bigint"),
                    F.col("new_leases").cast("bigint"), F.col("attributed").cast("bigint").alias("attributed_leases"),
                    F.greatest(F.col("new_leases") - F.col("attributed"), F.lit(0)).cast("bigint")
                    .alias("unattributed_leases"))


def leasing_fact(summary: DataFrame) -> DataFrame:
    """The CRM summary as leasing fact rows of source 2, dated by the extract night."""
    return summary.select(P.date_key("run_date").alias("DateKey"), "PropertyKey",
                          F.col("leads").cast("int").alias("Leads"), F.col("visits").cast("int").alias("Visits"),
                          F.col("new_leases").cast("int").alias("NewLeases"),
                          F.col("attributed_leases").cast("int").alias("AttributedNewLeases"),
                          F.col("unattributed_leases").cast("int").alias("UnattributedLeases"),
                          F.lit(CRM_SOURCE).alias("DataSource"))
