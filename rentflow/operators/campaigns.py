"""Campaign lookups and vendor resolution for CRM leads.

The vendor dimension is twelve fixed rows and is broadcast.  The campaign
lookup is joined by key; Spark broadcasts it when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions import parse as P
from rentflow.operators.crm import live, newest

# UTM source shared by the paid-search, display and organic Google vendors;
# campaigns pick between search (4) and display (8) by channel type.
GOOGLE_SOURCE = "google"
GOOGLE_SEARCH_VENDOR = 4
GOOGLE_DISPLAY_VENDOR = 8


def _vendor_by_source(vendors: DataFrame) -> DataFrame:
    """UTM source -> vendor for campaign names (Google resolved separately by channel type)."""
    v = vendors.where((F.col("UtmSource") != GOOGLE_SOURCE) & (F.col("VendorKey") != P.ORGANIC_VENDOR))
    return v.groupBy(F.col("UtmSource").alias("_src")).agg(F.min("VendorKey").alias("_vendor"))


def campaign_vendor(campaigns: DataFrame, vendors: DataFrame, display_only: bool = False) -> DataFrame:
    """Adds ``vendor_key`` to campaign rows whose trimmed lower-case vendor name is a UTM source."""
    name = F.lower(P.strip("VendorName__c"))
    ctype = P.strip("ChannelType__c")
    by_src = F.broadcast(_vendor_by_source(vendors))
    c = campaigns.withColumn("_src", name).join(by_src, "_src", "left")
    google = F.when(ctype == "Display", GOOGLE_DISPLAY_VENDOR).otherwise(GOOGLE_SEARCH_VENDOR)
    vendor = F.when(F.col("_src") == GOOGLE_SOURCE, google).otherwise(F.col("_vendor"))
    return c.withColumn("vendor_key", vendor.cast("bigint")).drop("_src", "_vendor")


def map_campaign_vendors(campaigns: DataFrame, vendors: DataFrame) -> DataFrame:
    """Upserted campaign -> vendor and channel lookup over all nights.

    Live rows with a non-empty id whose vendor name matches; the version with
    the greatest ``SystemModstamp`` (then the latest night) wins per id.
    """
    c = campaign_vendor(live(campaigns).where(P.non_empty("Id")), vendors).where(F.col("vendor_key").isNotNull())
    best = c.groupBy(P.strip("Id").alias("campaign_id")).agg(
        F.max(F.struct("SystemModstamp", "run_date", "vendor_key")).alias("_b"))
    ch = F.broadcast(vendors.select(F.col("VendorKey").alias("vendor_key"), F.col("ChannelKey").alias("channel_key")))
    return best.select("campaign_id", F.col("_b.vendor_key").alias("vendor_key")).join(ch, "vendor_key").select(
        "campaign_id", "vendor_key", F.col("channel_key").cast("int"))


def resolve_vendor(leads: DataFrame, campaigns: DataFrame, vendors: DataFrame) -> DataFrame:
    """Vendor and channel per current lead: UTM pair, else active mapped campaign, else organic."""
    from rentflow.operators.crm import latest_leads
    cur = latest_leads(leads, live_only=False)
    utm = F.broadcast(vendors.where(F.col("VendorKey") != P.ORGANIC_VENDOR).select(
        F.col("UtmSource").alias("_us"), F.col("UtmMedium").alias("_um"),
        F.col("VendorKey").alias("_utm_vendor")))
    l = cur.select("run_date", F.col("Id").alias("lead_id"), "Campaign__c",
                   F.when(P.non_empty("UTM_Source__c") & P.non_empty("UTM_Medium__c"),
                          F.lower(P.strip("UTM_Source__c"))).alias("_us"),
                   F.lower(P.strip("UTM_Medium__c")).alias("_um"))
    l = l.join(utm, ["_us", "_um"], "left")
    camp = campaign_vendor(live(campaigns), vendors).where(F.col("vendor_key").isNotNull()).select(
        P.strip("Id").alias("Campaign__c"), P.iso_date("StartDate").alias("_start"),
        P.iso_date("EndDate").alias("_end"), P.non_empty("EndDate").alias("_has_end"),
        F.col("vendor_key").alias("_camp_vendor"))
    cand = l.select("run_date", "lead_id", "Campaign__c").join(camp, "Campaign__c").where(
        (F.col("_start") <= F.col("run_date"))
        & (~F.col("_has_end") | (F.col("_end") >= F.col("run_date"))))
    cand = cand.groupBy("run_date", "lead_id").agg(F.min("_camp_vendor").alias("_camp_vendor"))
    j = l.join(cand, ["run_date", "lead_id"], "left")
    vendor = F.coalesce("_utm_vendor", "_camp_vendor", F.lit(P.ORGANIC_VENDOR)).cast("bigint")
    method = (F.when(F.col("_utm_vendor").isNotNull(), "UTM")
              .when(F.col("_camp_vendor").isNotNull(), "CAMPAIGN").otherwise("ORGANIC"))
    ch = F.broadcast(vendors.select(F.col("VendorKey").alias("vendor_key"), F.col("ChannelKey").alias("channel_key")))
    return j.select("run_date", "lead_id", vendor.alias("vendor_key"), method.alias("method")).join(
        ch, "vendor_key", "left").select(
        "run_date", "lead_id", "vendor_key", F.col("channel_key").cast("int"), "method",
        (F.col("vendor_key") == P.ORGANIC_VENDOR).alias("is_organic"))


def active_campaigns(campaigns: DataFrame, dates: DataFrame) -> DataFrame:
    """``(date, campaign_id)`` for every business date each campaign runs.

    Current live version per id.  Without an end date a campaign has no end;
    with one that can't be read it runs to the end of its start month.  Spans
    are cut to the business dates before their days are listed, so an open or
    far end costs no more than the dates it matches.
    """
    c = live(campaigns).where(P.non_empty("Id")).withColumn("campaign_id", P.strip("Id"))
    best = c.groupBy("campaign_id").agg(F.max(F.struct("SystemModstamp", "StartDate", "EndDate")).alias("_b"))
    first, last = dates.agg(F.min("date"), F.max("date")).first()
    start = P.iso_date("_b.StartDate")
    end = F.when(P.non_empty("_b.EndDate"), F.coalesce(P.iso_date("_b.EndDate"), F.last_day(start))).otherwise(F.lit(last))
    spans = best.select("campaign_id", F.greatest(start, F.lit(first)).alias("_s"), F.least(end, F.lit(last)).alias("_e"), start.alias("_start")).where(
        F.col("_start").isNotNull() & (F.col("_e") >= F.col("_s")))
    days = spans.select("campaign_id", F.explode(F.sequence("_s", "_e")).alias("date"))
    return days.join(dates.select("date").distinct(), "date").select("date", "campaign_id")


def campaign_returns(campaigns: DataFrame, leads: DataFrame, opps: DataFrame) -> DataFrame:
    """Per campaign: cost against budget, leads, leases, their yearly value and the cost per lease."""
    def plain(c: str):
        return F.when(P.number(c).isNotNull(), P.strip(c).try_cast("decimal(18,2)"))

    budgets = newest(campaigns.withColumn("Id", P.strip("Id")).where(P.non_empty("Id")), "BudgetedCost", "ActualCost")
    rents = newest(opps, "LeadId__c", "MonthlyRent__c").where(F.col("LeadId__c").isNotNull()).groupBy(
        F.col("LeadId__c").alias("lead_id")).agg(F.max(F.struct("SystemModstamp", "Id", "MonthlyRent__c")).alias("o"))
    leased = P.is_text("IsConverted", "True") & F.col("lead_id").isNotNull()
    rent = F.coalesce(P.money("o.MonthlyRent__c"), F.lit(0).cast("decimal(18,4)"))
    brought = (newest(leads, "Campaign__c", "IsConverted").withColumnRenamed("Id", "_lead")
               .where(P.non_empty("Campaign__c"))
               .join(rents, F.col("_lead") == F.col("lead_id"), "left")
               .groupBy(P.strip("Campaign__c").alias("campaign_id"))
               .agg(F.count(F.lit(1)).alias("leads"), F.count_if(leased).alias("leases"),
                    F.sum(F.when(leased, rent * 12)).alias("lease_value")))
    j = budgets.select(F.col("Id").alias("campaign_id"), plain("BudgetedCost").alias("budget"),
                       plain("ActualCost").alias("actual_cost")).join(brought, "campaign_id", "left")
    return j.select(
        "campaign_id", F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("leases", F.lit(0)).cast("bigint").alias("leases"),
        F.coalesce("lease_value", F.lit(0)).cast("decimal(28,2)").alias("lease_value"), "budget", "actual_cost",
        F.try_divide(F.col("actual_cost").cast("double"), F.col("leases")).alias("cost_per_lease"),
        (F.col("actual_cost") > F.col("budget")).alias("over_budget"))
