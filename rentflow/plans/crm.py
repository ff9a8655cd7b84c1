"""CRM reports and checks over the warehouse folder: one function per report, ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions import parse as P
from rentflow.operators import campaigns as CA
from rentflow.operators import crm as CRM
from rentflow.operators import identity as ID
from rentflow.sources.tables import Warehouse


def live_crm_rows(spark: SparkSession, root: str) -> DataFrame:
    return CRM.live(Warehouse(spark, root).crm_leads).select("run_date", "source_file", "Id")


def latest_lead_versions(spark: SparkSession, root: str) -> DataFrame:
    return CRM.latest_lead_versions(Warehouse(spark, root).crm_leads)


def type_leads(spark: SparkSession, root: str) -> DataFrame:
    return CRM.type_leads(Warehouse(spark, root).crm_leads)


def standardize_contacts(spark: SparkSession, root: str) -> DataFrame:
    return CRM.standardize_contacts(Warehouse(spark, root).crm_leads)


def flag_dirty_leads(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CRM.flag_dirty_leads(w.crm_leads, w.properties)


def quarantine_crm_leads(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CRM.quarantine_crm_leads(w.crm_leads, w.properties)


def build_lead_registry(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CRM.build_lead_registry(w.crm_leads, w.crm_opportunities, w.crm_campaign_members, w.crm_tasks)


def eligible_touches(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CRM.eligible_touches(w.crm_leads, w.crm_opportunities, w.crm_tasks)


def unattributed_reasons(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CRM.unattributed_reasons(w.crm_leads, w.crm_opportunities, w.crm_tasks)


def cross_source_lease_gap(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CRM.cross_source_lease_gap(w.baseline_property_daily, w.crm_leads, w.crm_opportunities)


def dedup_by_email(spark: SparkSession, root: str) -> DataFrame:
    return ID.dedup_by_email(Warehouse(spark, root).crm_leads)


def dedup_by_phone(spark: SparkSession, root: str) -> DataFrame:
    return ID.dedup_by_phone(Warehouse(spark, root).crm_leads)


def dedup_name_review(spark: SparkSession, root: str) -> DataFrame:
    return ID.dedup_name_review(Warehouse(spark, root).crm_leads)


def classify_outcomes(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return ID.classify_outcomes(w.crm_leads, w.properties)


def prospect_registry(spark: SparkSession, root: str) -> DataFrame:
    return ID.prospect_batch(Warehouse(spark, root).crm_leads)


def holdout_cascade(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return ID.holdout_cascade(w.crm_leads, w.crm_opportunities, w.crm_tasks, w.crm_campaign_members)


def map_campaign_vendors(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CA.map_campaign_vendors(w.crm_campaigns, w.ad_vendors)


def resolve_vendor(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CA.resolve_vendor(w.crm_leads, w.crm_campaigns, w.ad_vendors)


def active_campaigns(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    dates = w.baseline_property_daily.select(P.key_date("DateKey").alias("date"))
    return CA.active_campaigns(w.crm_campaigns, dates)


def _crm_parts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The CRM load's intermediates, sharing one materialized copy of the nights' current live leads.

    Outcomes, journeys and the summary all start from each night's current
    live version of every lead; computing it once spares repeated
    aggregations of the raw extract.  Vendor resolution reads the raw
    extract, since it considers deleted versions too.
    """
    from rentflow.operators import crm_load as CL
    from rentflow.session import materialize
    w = Warehouse(spark, root)
    current = materialize(CRM.latest_leads(w.crm_leads).drop("Description"))
    outcomes = ID.classify_outcomes(current, w.properties)
    vendors = CA.resolve_vendor(w.crm_leads, w.crm_campaigns, w.ad_vendors)
    touches = CL.crm_touches(current, w.crm_opportunities, w.crm_tasks, vendors)
    summary = CL.summarize_leasing(outcomes, current, w.crm_opportunities, w.crm_tasks, touches)
    return {"outcomes": outcomes, "vendors": vendors, "touches": touches, "summary": summary}


def summarize_leasing(spark: SparkSession, root: str) -> DataFrame:
    return _crm_parts(spark, root)["summary"]


def crm_load(spark: SparkSession, root: str) -> DataFrame:
    """The leasing fact rows (source 2) the nightly CRM load writes."""
    from rentflow.operators import crm_load as CL
    return CL.leasing_fact(_crm_parts(spark, root)["summary"])


def scan_crm_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and kept per CRM extract and night under the deletion rule."""
    w = Warehouse(spark, root)
    from rentflow.sources.tables import CRM_TABLES
    return CRM.live_counts({t: getattr(w, t) for t in CRM_TABLES})


def upsert_prospects(spark: SparkSession, root: str) -> DataFrame:
    """The prospect registry over all nights, with master pointers from the email and phone passes.

    Loading night by night gives the same registry.
    """
    w = Warehouse(spark, root)
    registry = ID.prospect_batch(w.crm_leads)
    passes = ID.dedup_passes(w.crm_leads)
    return ID.master_pointers(registry, passes["email"].unionByName(passes["phone"]))


def campaign_returns(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CA.campaign_returns(w.crm_campaigns, w.crm_leads, w.crm_opportunities)


def lead_cohorts(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return CRM.lead_cohorts(w.crm_leads, w.crm_tasks, w.crm_opportunities)


def link_people(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every lead, linked by shared emails and phones."""
    return ID.link_people(Warehouse(spark, root).crm_leads)
