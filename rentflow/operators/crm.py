"""CRM extract processing: typing, current versions, contact standardisation,
data-quality flags, quarantine, the per-night lead registry and touches.

All CRM work is keyed by ``run_date`` (the extract night) plus a record id, so
any number of nights is processed in one plan.  Picking a record's current
version is an aggregation (``max`` over a struct led by ``SystemModstamp``)
rather than a window: partial aggregation collapses repeated copies before
the shuffle, so a record repeated many times never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions import parse as P

# Email fragments that mark a placeholder or throwaway address (loader rules).
DIRTY_EMAIL_FRAGMENTS = ("test@", "noreply@", "donotcontact@", "@test.com", "@example.com",
                         "@mailinator.com", "@guerrillamail.com", "fake@", "no@no")
# Phone numbers known to be fake (loader rules).
FAKE_PHONES = ("5550000000", "0000000000", "1234567890", "1111111111", "2222222222", "9999999999")
# Full names that are placeholders (loader rules).
PLACEHOLDER_NAMES = ("john doe", "test user", "test test", "aaaa", "xxxx", "n/a", "na", "none", "unknown")

# Task type to funnel stage: Lead 4, Tour 3, Lease 5; anything else is a lead-stage touch.
TASK_STAGE = {"Lead": 4, "Tour": 3, "Lease": 5}
DEFAULT_TASK_STAGE = 4


def live(df: DataFrame) -> DataFrame:
    """Rows whose trimmed ``IsDeleted`` is exactly ``False``."""
    return df.where(P.is_live("IsDeleted"))


def current_versions(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (then by the remaining columns)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in order + rest]))


def newest(df: DataFrame, *columns: str) -> DataFrame:
    """One live row per ``Id`` over all nights (greatest ``SystemModstamp``, then latest night), with ``columns`` only."""
    v = live(df).groupBy("Id").agg(F.max(F.struct("SystemModstamp", "run_date", *columns)).alias("_v"))
    return v.select("Id", *[F.col(f"_v.{c}").alias(c) for c in ("SystemModstamp", *columns)])


def latest_leads(leads: DataFrame, live_only: bool = True) -> DataFrame:
    """Current version of each lead per extract night (greatest ``SystemModstamp``)."""
    src = live(leads) if live_only else leads
    return current_versions(src, ["run_date", "Id"], ["SystemModstamp"]).select(*leads.columns)


def latest_lead_versions(leads: DataFrame) -> DataFrame:
    """Kept version per night and Id, and how many other rows were dropped."""
    return leads.groupBy("run_date", "Id").agg(
        F.max("SystemModstamp").alias("SystemModstamp"),
        (F.count(F.lit(1)) - 1).cast("bigint").alias("dropped"))


def type_leads(leads: DataFrame) -> DataFrame:
    """Raw lead rows with parsed timestamps, dates, booleans and property keys."""
    return leads.select(
        "run_date", "Id",
        P.iso_timestamp("CreatedDate").alias("created_ts"),
        P.iso_timestamp("SystemModstamp").alias("modstamp_ts"),
        P.iso_prefix_date("ConvertedDate").alias("converted_date"),
        P.text_bool("IsConverted").alias("is_converted"),
        P.text_bool("IsDeleted").alias("is_deleted"),
        P.property_code_key("Property__c").alias("property_key"))


def _lower_or_null(c: str) -> Column:
    t = F.lower(P.strip(F.col(c)))
    return F.when(t != "", t)


def _phone_forms(c: str, prefix: str) -> list[Column]:
    d = P.digits(c)
    d = F.when(d != "", d)
    no_country = F.when((F.length(d) == 11) & d.startswith("1"), F.substring(d, 2, 10)).otherwise(d)
    return [d.alias(f"{prefix}_digits"), F.right(d, F.lit(10)).alias(f"{prefix}_last10"),
            no_country.alias(f"{prefix}_no_country")]


def standardize_contacts(leads: DataFrame) -> DataFrame:
    """Comparable email, names and three phone forms for every lead row."""
    return leads.select(
        "run_date", "Id",
        _lower_or_null("Email").alias("email"),
        _lower_or_null("FirstName").alias("first_name"),
        _lower_or_null("LastName").alias("last_name"),
        *_phone_forms("Phone", "phone"), *_phone_forms("MobilePhone", "mobile"))


def _one_distinct_char(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^\s*(\S)(\s*\1)*\s*$"), F.lit(False))


def dirty_lead_flags(leads: DataFrame, properties: DataFrame) -> DataFrame:
    """Adds ``flags``: the loader's data-quality flags of each (current, live) lead."""
    known = properties.select(F.col("PropertyKey").alias("_known_key"))
    e = F.coalesce(F.lower(P.strip("Email")), F.lit(""))
    pd = P.digits("Phone")
    p = F.coalesce(F.when(pd != "", pd), P.digits("MobilePhone"), F.lit(""))
    first = F.coalesce(F.lower(P.strip("FirstName")), F.lit(""))
    last = F.coalesce(F.lower(P.strip("LastName")), F.lit(""))
    full = P.strip(F.concat_ws(" ", first, last))
    created = P.iso_prefix_date("CreatedDate")
    df = leads.withColumn("_pk", P.property_code_key("Property__c"))
    df = df.join(known, df["_pk"] == known["_known_key"], "left")
    all_empty = (e == "") & (p == "") & (first == "") & (last == "")
    email_bad = F.lit(False)
    for frag in DIRTY_EMAIL_FRAGMENTS:
        email_bad = email_bad | e.contains(frag)
    phone_bad = ((F.length(p) >= 1) & (F.length(p) <= 9)) | p.isin(*FAKE_PHONES)
    name_bad = _one_distinct_char(full) | full.isin(*PLACEHOLDER_NAMES)
    key_bad = F.col("_known_key").isNull()
    date_bad = created.isNull() | (created > F.col("run_date"))
    checks = [("DIRTY_EMAIL", email_bad), ("DIRTY_PHONE", phone_bad), ("DIRTY_NAME", name_bad),
              ("DIRTY_KEY", key_bad), ("DIRTY_DATE", date_bad)]
    flags = F.when(all_empty, F.array(F.lit("DIRTY_NULL"))).otherwise(
        F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in checks])))
    return df.withColumn("flags", flags).drop("_pk", "_known_key")


def flag_dirty_leads(leads: DataFrame, properties: DataFrame) -> DataFrame:
    """One flag row per defect of each current live lead: ``(run_date, Id, FlagType)``."""
    flagged = dirty_lead_flags(latest_leads(leads), properties)
    return flagged.select("run_date", "Id", F.explode("flags").alias("FlagType"))


def property_status(df: DataFrame, code_col: str, properties: DataFrame) -> DataFrame:
    """Adds ``property_key`` and ``property_reason``: NULL when the property is active,
    else INVALID_PROPERTY, UNKNOWN_PROPERTY or INACTIVE_PROPERTY."""
    dims = properties.select(F.col("PropertyKey").alias("_dim_key"), F.col("IsActive").alias("_active"))
    df = df.withColumn("property_key", P.property_code_key(code_col))
    df = df.join(dims, df["property_key"] == dims["_dim_key"], "left")
    reason = (F.when(F.col("property_key").isNull(), "INVALID_PROPERTY")
              .when(F.col("_dim_key").isNull(), "UNKNOWN_PROPERTY")
              .when(F.col("_active") != 1, "INACTIVE_PROPERTY"))
    return df.withColumn("property_reason", reason).drop("_dim_key", "_active")


def raw_json(columns: list[str]) -> Column:
    """The whole raw row as a JSON object, NULL cells kept as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def quarantine_crm_leads(leads: DataFrame, properties: DataFrame) -> DataFrame:
    """Current live leads whose property is malformed, unknown or inactive, with the raw row."""
    cur = latest_leads(leads)
    s = property_status(cur, "Property__c", properties)
    return s.where(F.col("property_reason").isNotNull()).select(
        "run_date", "Id", F.col("property_reason").alias("reason"), raw_json(leads.columns).alias("raw_data"))


def lease_opportunities(opps: DataFrame) -> DataFrame:
    """Per night and lead, its live opportunity (greatest SystemModstamp, then Id) with lease date."""
    o = live(opps).where(F.col("LeadId__c").isNotNull())
    best = o.groupBy("run_date", F.col("LeadId__c").alias("lead_id")).agg(
        F.max(F.struct("SystemModstamp", "Id", "LeaseStartDate__c", "CloseDate", "MonthlyRent__c")).alias("o"))
    return best.select(
        "run_date", "lead_id", F.col("o.Id").alias("opportunity_id"),
        F.coalesce(P.iso_date("o.LeaseStartDate__c"), P.iso_date("o.CloseDate")).alias("lease_date"),
        F.col("o.MonthlyRent__c").alias("monthly_rent"))


def first_memberships(members: DataFrame) -> DataFrame:
    m = live(members).where(F.col("LeadId").isNotNull())
    return m.groupBy("run_date", F.col("LeadId").alias("lead_id")).agg(
        F.min(F.struct("Id", "CampaignId")).alias("m")).select(
        "run_date", "lead_id", F.col("m.CampaignId").alias("campaign_id"))


def task_counts(tasks: DataFrame) -> DataFrame:
    t = live(tasks).where(F.col("WhoId").isNotNull())
    return t.groupBy("run_date", F.col("WhoId").alias("lead_id")).agg(
        F.count_distinct("Id").alias("task_count"))


def build_lead_registry(leads: DataFrame, opps: DataFrame, members: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per night and current live lead with its opportunity, membership and task count."""
    cur = latest_leads(leads).select(
        "run_date", F.col("Id").alias("lead_id"),
        P.property_code_key("Property__c").alias("property_key"),
        P.is_text("IsConverted", "True").alias("converted"))
    j = (cur.join(lease_opportunities(opps), ["run_date", "lead_id"], "left")
         .join(first_memberships(members), ["run_date", "lead_id"], "left")
         .join(task_counts(tasks), ["run_date", "lead_id"], "left"))
    value = F.round(P.money("monthly_rent", 18, 4) * 12, 2).cast("decimal(18,2)")
    return j.select("run_date", "lead_id", "property_key", "converted", "opportunity_id", "lease_date",
                    value.alias("lease_value_annual"), "campaign_id",
                    F.coalesce(F.col("task_count"), F.lit(0)).cast("bigint").alias("task_count"))


def converted_leads(leads: DataFrame, opps: DataFrame) -> DataFrame:
    """Current live converted leads per night with their lease date (NULL without opportunity)."""
    cur = latest_leads(leads).where(P.is_text("IsConverted", "True")).select(
        "run_date", F.col("Id").alias("lead_id"), P.property_code_key("Property__c").alias("property_key"))
    return cur.join(lease_opportunities(opps), ["run_date", "lead_id"], "left")


def task_stage(type_col: str = "Type") -> Column:
    t = P.strip(F.col(type_col))
    expr = None
    for name, stage in TASK_STAGE.items():
        expr = F.when(t == name, stage) if expr is None else expr.when(t == name, stage)
    return expr.otherwise(DEFAULT_TASK_STAGE).cast("int")


def live_tasks(tasks: DataFrame) -> DataFrame:
    """Live tasks, one row per night and task id, with parsed activity date and stage."""
    t = live(tasks).where(F.col("WhoId").isNotNull())
    t = t.groupBy("run_date", "Id").agg(F.max(F.struct("WhoId", "ActivityDate", "Type")).alias("t"))
    return t.select("run_date", F.col("Id").alias("task_id"), F.col("t.WhoId").alias("lead_id"),
                    P.iso_date("t.ActivityDate").alias("activity_date"),
                    F.col("t.ActivityDate").alias("activity_text"),
                    task_stage("t.Type").alias("funnel_stage_key"),
                    P.strip(F.col("t.Type")).alias("task_type"))


def eligible_touch_rows(leads: DataFrame, opps: DataFrame, tasks: DataFrame, days: int = 7) -> DataFrame:
    """Tasks of converted leads 0..``days`` days before the lease, with the lead's property, lease
    date and rent and the task's activity date and stage."""
    conv = converted_leads(leads, opps).where(F.col("lease_date").isNotNull())
    t = live_tasks(tasks).where(F.col("activity_date").isNotNull())
    j = conv.join(t, ["run_date", "lead_id"])
    j = j.withColumn("days_before", F.datediff("lease_date", "activity_date").cast("int"))
    return j.where(F.col("days_before").between(0, days))


def eligible_touches(leads: DataFrame, opps: DataFrame, tasks: DataFrame, days: int = 7) -> DataFrame:
    """Tasks of converted leads 0..``days`` days before the lease, with funnel stage by task type."""
    return eligible_touch_rows(leads, opps, tasks, days).select(
        "run_date", "lead_id", "task_id", "days_before", "funnel_stage_key")


def unattributed_reasons(leads: DataFrame, opps: DataFrame, tasks: DataFrame, days: int = 7) -> DataFrame:
    """Converted leads without an eligible touch, counted by their first applicable cause."""
    conv = converted_leads(leads, opps)
    t = live_tasks(tasks)
    j = conv.join(t, ["run_date", "lead_id"], "left")
    d = F.datediff("lease_date", "activity_date")
    per = j.groupBy("run_date", "lead_id").agg(
        F.max(F.col("lease_date").isNotNull()).alias("_has_lease"),
        F.count("task_id").alias("_tasks"),
        F.count("activity_date").alias("_parsed"),
        F.count_if(d.between(0, days)).alias("_eligible"))
    reason = (F.when(~F.col("_has_lease"), "NO_LEASE_DATE").when(F.col("_tasks") == 0, "NO_TASKS")
              .when(F.col("_parsed") == 0, "BAD_DATES").when(F.col("_eligible") == 0, "OUT_OF_WINDOW"))
    return (per.select("run_date", reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("run_date", "reason").agg(F.count(F.lit(1)).alias("leads")))


def crm_lease_counts(leads: DataFrame, opps: DataFrame) -> DataFrame:
    """Per night, distinct current live converted leads that have a live opportunity that night."""
    cur = latest_leads(leads).where(P.is_text("IsConverted", "True")).select(
        "run_date", F.col("Id").alias("lead_id"))
    o = live(opps).select("run_date", F.col("LeadId__c").alias("lead_id")).distinct()
    return cur.join(o, ["run_date", "lead_id"], "left_semi").groupBy("run_date").agg(
        F.count_distinct("lead_id").alias("crm_leases"))


def cross_source_lease_gap(property_daily: DataFrame, leads: DataFrame, opps: DataFrame) -> DataFrame:
    """Daily canonical leases against CRM-recorded leases, the gap and its day-over-day change."""
    canon = property_daily.groupBy(P.key_date("DateKey").alias("date")).agg(
        F.sum(F.col("NewLeases").cast("bigint")).alias("canonical_leases"))
    crm = crm_lease_counts(leads, opps).withColumnRenamed("run_date", "date")
    j = canon.join(crm, "date", "full").select(
        "date", F.coalesce("canonical_leases", F.lit(0)).cast("bigint").alias("canonical_leases"),
        F.coalesce("crm_leases", F.lit(0)).cast("bigint").alias("crm_leases"))
    j = j.withColumn("gap", (F.col("canonical_leases") - F.col("crm_leases")).cast("bigint"))
    prev = j.select(F.date_add("date", 1).alias("date"), F.col("gap").alias("_prev_gap"))
    return j.join(prev, "date", "left").select(
        "date", "canonical_leases", "crm_leases", "gap",
        (F.col("gap") - F.col("_prev_gap")).cast("bigint").alias("gap_change"))


def live_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read and rows kept per CRM extract and night under the loader's deletion rule.

    A row is kept when its trimmed ``IsDeleted`` is exactly ``False``; an
    empty cell drops it; a table without the column keeps every row.
    """
    out = None
    for name, df in tables.items():
        keep = P.is_live("IsDeleted") if "IsDeleted" in df.columns else F.lit(True)
        c = df.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_read"),
                                       F.count_if(keep).alias("rows_kept")).withColumn("table_name", F.lit(name))
        out = c if out is None else out.unionByName(c)
    return out.select("table_name", "run_date", "rows_read", "rows_kept")


def lead_cohorts(leads: DataFrame, tasks: DataFrame, opps: DataFrame) -> DataFrame:
    """Per creation week and lead source: leads, those that toured and leased, and the median days each took.

    Only tours and leases on or after a lead's creation count, the earliest of each.
    """
    created = newest(leads, "CreatedDate", "LeadSource", "IsConverted").select(
        "Id", "LeadSource", P.iso_prefix_date("CreatedDate").alias("created"),
        P.is_text("IsConverted", "True").alias("converted")).where(F.col("created").isNotNull())
    tours = newest(tasks, "WhoId", "Type", "ActivityDate").where(P.is_text("Type", "Tour")).select(
        F.col("WhoId").alias("lead_id"), P.iso_date("ActivityDate").alias("tour"), F.lit(None).cast("date").alias("lease"))
    leases = newest(opps, "LeadId__c", "LeaseStartDate__c", "CloseDate").select(
        F.col("LeadId__c").alias("lead_id"), F.lit(None).cast("date").alias("tour"),
        F.coalesce(P.iso_date("LeaseStartDate__c"), P.iso_date("CloseDate")).alias("lease"))
    events = tours.unionByName(leases)
    later = (F.col("Id") == F.col("lead_id")) & (F.coalesce("tour", "lease") >= F.col("created"))
    firsts = created.join(events, later, "left").groupBy("Id", "LeadSource", "created").agg(
        F.datediff(F.min("tour"), "created").alias("to_tour"),
        F.datediff(F.min(F.when(F.col("converted"), F.col("lease"))), "created").alias("to_lease"))
    return firsts.groupBy(F.trunc("created", "week").alias("week"), "LeadSource").agg(
        F.count(F.lit(1)).alias("leads"), F.count("to_tour").alias("toured"), F.count("to_lease").alias("leased"),
        F.median("to_tour").alias("median_days_to_tour"), F.median("to_lease").alias("median_days_to_lease"))
