"""Lead deduplication, processing outcomes and the prospect key registry.

Each dedup pass groups the night's current leads by a match key and property.
A group merges only when its whole span of created dates fits the window;
then every member but the master is suppressed (or, for the name pass, only
flagged for review).  The master and the span come from one aggregation per
group, which Spark computes partially before the shuffle; members are joined
back to their group's summary.  A placeholder key shared by very many leads
therefore costs one skewed join partition, which adaptive execution splits,
and never a whole group sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions import parse as P
from rentflow.operators import crm as CRM
from rentflow.operators.components import connected_components
from rentflow.operators.ranking import rank_within
from rentflow.session import materialize

EMAIL_WINDOW_DAYS = 7
PHONE_WINDOW_DAYS = 14
NAME_WINDOW_DAYS = 14
MOD_31 = 2147483647  # 2^31 - 1


def _nonblank(c: str) -> Column:
    return P.non_empty(c)


def dedup_candidates(leads: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Current live leads with the fields every pass needs: property, created date and time,
    match keys and the completeness score used to pick a master.

    ``current`` may pass the already computed current leads of ``leads``.
    """
    cur = current if current is not None else CRM.latest_leads(leads)
    email = F.lower(P.strip("Email"))
    pd = P.digits("Phone")
    md = P.digits("MobilePhone")
    # Shorter numbers are fragments or placeholders that many people share.
    phone10 = F.coalesce(F.when(F.length(pd) >= 10, F.right(pd, F.lit(10))),
                         F.when(F.length(md) >= 10, F.right(md, F.lit(10))))
    score = (F.when(email != "", 3).otherwise(0)
             + F.when(_nonblank("Phone") | _nonblank("MobilePhone"), 2).otherwise(0)
             + F.when(_nonblank("FirstName") & _nonblank("LastName"), 2).otherwise(0))
    return cur.select(
        "run_date", F.col("Id").alias("lead_id"),
        P.property_code_key("Property__c").alias("property_key"),
        P.iso_prefix_date("CreatedDate").alias("created_date"),
        F.coalesce(F.substring("CreatedDate", 1, 19), F.lit("")).alias("created_text"),
        F.when(email != "", email).alias("email_key"),
        phone10.alias("phone_key"),
        F.when(_nonblank("FirstName") & _nonblank("LastName"),
               F.concat_ws("|", F.lower(P.strip("FirstName")), F.lower(P.strip("LastName")))).alias("name_key"),
        score.alias("score"))


def match_groups(cands: DataFrame, key: str, days: int) -> DataFrame:
    """``(run_date, lead_id, master_id)`` for every non-master member of a merging group.

    Groups are ``(run_date, key, property_key)`` among candidates with a
    property and a created date.  A group of two or more merges when its
    latest minus earliest created date is at most ``days``.  The master has
    the highest score, then the earliest created time, then the smallest id.
    """
    c = cands.where(F.col(key).isNotNull() & F.col("property_key").isNotNull()
                    & F.col("created_date").isNotNull())
    g = ["run_date", key, "property_key"]
    summary = c.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("created_date").alias("_d0"), F.max("created_date").alias("_d1"),
        F.min(F.struct((-F.col("score")).alias("s"), F.col("created_text").alias("t"),
                       F.col("lead_id").alias("id"))).alias("_m"))
    merging = summary.where((F.col("_n") >= 2) & (F.datediff("_d1", "_d0") <= days)).select(
        *g, F.col("_m.id").alias("master_id"))
    return (c.join(merging, g).where(F.col("lead_id") != F.col("master_id"))
            .select("run_date", "lead_id", "master_id"))


def dedup_by_email(leads: DataFrame, days: int = EMAIL_WINDOW_DAYS) -> DataFrame:
    """First pass: leads sharing a trimmed lower-case email and property within ``days``."""
    return match_groups(dedup_candidates(leads), "email_key", days)


def _survivors(cands: DataFrame, suppressed: DataFrame) -> DataFrame:
    return cands.join(suppressed.select("run_date", "lead_id"), ["run_date", "lead_id"], "left_anti")


def dedup_passes(leads: DataFrame, current: DataFrame | None = None) -> dict[str, DataFrame]:
    """All three passes: ``email`` and ``phone`` suppress, ``name`` only flags for review.

    The candidates are materialized once: each pass reads them, and the
    later passes read them again through the earlier passes' survivors.
    """
    cands = materialize(dedup_candidates(leads, current))
    email = match_groups(cands, "email_key", EMAIL_WINDOW_DAYS)
    after_email = _survivors(cands, email)
    phone = match_groups(after_email, "phone_key", PHONE_WINDOW_DAYS)
    after_phone = _survivors(after_email, phone)
    name = match_groups(after_phone, "name_key", NAME_WINDOW_DAYS)
    return {"email": email, "phone": phone, "name": name}


def dedup_by_phone(leads: DataFrame) -> DataFrame:
    """Second pass: last ten phone digits (else mobile) and property within 14 days, among email survivors."""
    return dedup_passes(leads)["phone"]


def dedup_name_review(leads: DataFrame) -> DataFrame:
    """Third pass: same first and last name and property within 14 days; flagged, nothing suppressed."""
    return dedup_passes(leads)["name"].withColumn("flag_type", F.lit("DEDUP_PENDING"))


def classify_outcomes(leads: DataFrame, properties: DataFrame) -> DataFrame:
    """One outcome per current live lead.

    Precedence: DEDUP_SUPPRESSED (email or phone pass), QUARANTINED (property
    malformed, unknown or inactive), FLAGGED_LOADED (any quality flag),
    LOADED.  A pending name match does not change the outcome but is listed.
    """
    cur = materialize(CRM.latest_leads(leads).drop("Description"))
    passes = dedup_passes(leads, cur)
    suppressed = passes["email"].unionByName(passes["phone"])
    flagged = CRM.dirty_lead_flags(cur, properties)
    status = CRM.property_status(flagged, "Property__c", properties).select(
        "run_date", F.col("Id").alias("lead_id"), "flags", "property_reason")
    review = passes["name"].select("run_date", "lead_id", F.lit(True).alias("_pending"))
    j = (status.join(suppressed, ["run_date", "lead_id"], "left")
         .join(review, ["run_date", "lead_id"], "left"))
    all_flags = F.when(F.col("_pending"), F.array_append("flags", F.lit("DEDUP_PENDING"))).otherwise(F.col("flags"))
    outcome = (F.when(F.col("master_id").isNotNull(), "DEDUP_SUPPRESSED")
               .when(F.col("property_reason").isNotNull(), "QUARANTINED")
               .when(F.size("flags") > 0, "FLAGGED_LOADED").otherwise("LOADED"))
    return j.select("run_date", "lead_id", outcome.alias("outcome"),
                    F.array_join(all_flags, ",").alias("flags"),
                    F.col("property_reason").alias("quarantine_reason"),
                    F.col("master_id").alias("duplicate_of"))


def prospect_key_63(source_id: Column) -> Column:
    """Low 63 bits of the first 16 hex digits of MD5 of the id (read unsigned)."""
    h = F.substring(F.md5(F.encode(source_id, "UTF-8")), 1, 16)
    unsigned = F.conv(h, 16, 10).cast("decimal(20,0)")
    return F.pmod(unsigned, F.lit("9223372036854775808").cast("decimal(20,0)")).cast("bigint")


def prospect_key_31(source_id: Column) -> Column:
    """MD5 of the id as a 128-bit number modulo 2^31 - 1 (the compact key mode).

    Folds the four 32-bit chunks as ``acc = (2 * acc + chunk) mod (2^31 - 1)``,
    which is exact because 2^32 = 2 (mod 2^31 - 1).
    """
    h = F.md5(F.encode(source_id, "UTF-8"))
    acc = F.lit(0).cast("bigint")
    for i in range(4):
        chunk = F.conv(F.substring(h, 1 + 8 * i, 8), 16, 10).cast("bigint")
        acc = F.pmod(acc * 2 + chunk, F.lit(MOD_31).cast("bigint"))
    return acc


def prospect_batch(leads: DataFrame, key_bits: int = 63) -> DataFrame:
    """Registry rows of one load: distinct live non-empty ids with first and last night seen."""
    keyfn = prospect_key_63 if key_bits == 63 else prospect_key_31
    l = CRM.live(leads).where(P.non_empty("Id"))
    return l.groupBy(F.col("Id").alias("SourceId")).agg(
        F.min("run_date").alias("FirstSeen"), F.max("run_date").alias("LastSeen")).select(
        "SourceId", keyfn(F.col("SourceId")).alias("ProspectKey"), "FirstSeen", "LastSeen")


def upsert_prospects(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Known ids keep their key; new ids are added; first seen only moves back, last seen only forward."""
    if existing is None:
        return batch
    e = existing.alias("e")
    b = batch.alias("b")
    j = e.join(b, "SourceId", "full")
    return j.select(
        "SourceId",
        F.coalesce(F.col("e.ProspectKey"), F.col("b.ProspectKey")).alias("ProspectKey"),
        F.least(F.col("e.FirstSeen"), F.col("b.FirstSeen")).alias("FirstSeen"),
        F.greatest(F.col("e.LastSeen"), F.col("b.LastSeen")).alias("LastSeen"))


def key_collisions(registry: DataFrame) -> DataFrame:
    """Keys shared by more than one source id (must be empty)."""
    return (registry.groupBy("ProspectKey").agg(F.count(F.lit(1)).alias("ids"))
            .where(F.col("ids") > 1))


def master_pointers(registry: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Registry with ``IsMaster`` and ``MasterProspectKey``: suppressed leads point at the key of a lead that isn't.

    ``suppressed`` links each suppressed lead to the one it repeats, which may
    be suppressed itself by another pass or night.  Links are followed to the
    end whatever their order: all leads that hang together have one master, the
    smallest id that was never suppressed, or the smallest of all if each was.
    """
    links = suppressed.select("lead_id", "master_id").distinct()
    groups = connected_components(links, "lead_id", "master_id").withColumnRenamed("node", "SourceId")
    gone = links.select(F.col("lead_id").alias("SourceId"), F.lit(True).alias("_gone")).distinct()
    members = groups.join(gone, "SourceId", "left").join(registry.select("SourceId", "ProspectKey"), "SourceId")
    masters = members.groupBy("component").agg(
        F.min(F.struct(F.coalesce("_gone", F.lit(False)).alias("_gone"), "SourceId", "ProspectKey")).alias("_m"))
    pointers = members.where("_gone").join(masters, "component").where(F.col("SourceId") != F.col("_m.SourceId")).select(
        "SourceId", F.col("_m.ProspectKey").alias("_master"))
    return registry.join(pointers, "SourceId", "left").select(
        "SourceId", "ProspectKey", "FirstSeen", "LastSeen", F.when(F.col("_master").isNull(), 1).otherwise(0).alias("IsMaster"),
        F.coalesce("_master", "ProspectKey").alias("MasterProspectKey"))


def stored_pointers(registry: DataFrame) -> DataFrame:
    """``(lead_id, master_id)`` of every prospect that a stored registry points at a master."""
    masters = registry.select(F.col("ProspectKey").alias("MasterProspectKey"), F.col("SourceId").alias("master_id"))
    return registry.where(F.col("IsMaster") == 0).select(F.col("SourceId").alias("lead_id"), "MasterProspectKey").join(
        masters, "MasterProspectKey").select("lead_id", "master_id")


def holdout_ids(leads: DataFrame, rate: float = 0.1, seed: int = 17) -> DataFrame:
    """Per night, exactly ``round(n x rate)`` converted lead ids with the smallest ``md5(seed:Id)``."""
    conv = (leads.where(P.is_text("IsConverted", "True")).select("run_date", "Id").distinct()
            .withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("Id")))))
    n = conv.groupBy("run_date").agg(F.count(F.lit(1)).alias("_n"))
    take = n.select("run_date", P.round_half_up(F.col("_n") * F.lit(rate)).cast("bigint").alias("_k"))
    ranked = rank_within(conv, ["run_date"], ["_h", "Id"], name="_r")
    return ranked.join(take, "run_date").where(F.col("_r") <= F.col("_k")).select("run_date", "Id")


def holdout_cascade(leads: DataFrame, opps: DataFrame, tasks: DataFrame, members: DataFrame,
                    rate: float = 0.1, seed: int = 17) -> DataFrame:
    """Row counts per night and table before and after removing held-out leads and their dependents."""
    held = holdout_ids(leads, rate, seed).withColumnRenamed("Id", "_ref")
    parts = []
    for name, df, ref in (("crm_leads", leads, "Id"), ("crm_opportunities", opps, "LeadId__c"),
                          ("crm_tasks", tasks, "WhoId"), ("crm_campaign_members", members, "LeadId")):
        tagged = df.select("run_date", F.col(ref).alias("_ref")).join(
            held.withColumn("_held", F.lit(1)), ["run_date", "_ref"], "left")
        parts.append(tagged.groupBy("run_date").agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.count_if(F.col("_held").isNull()).alias("rows_after")).withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("run_date", "table_name", "rows_before", "rows_after")


def link_people(leads: DataFrame) -> DataFrame:
    """``(lead_id, person_id, person_leads)``: leads joined by a shared email or phone, over any number of steps.

    All live rows of a lead tell its emails and phones.  Placeholders link
    nobody.  Every lead is linked with the smallest one that has the same email
    or phone, so a key shared by very many leads gives one link for each.
    """
    rows = CRM.live(leads)
    email = F.lower(P.strip("Email"))
    usable = email.contains("@")
    for part in CRM.DIRTY_EMAIL_FRAGMENTS:
        usable &= ~email.contains(part)
    phones = [P.digits(c) for c in ("Phone", "MobilePhone")]
    last_ten = [F.when((F.length(d) >= 10) & ~F.right(d, F.lit(10)).isin(*CRM.FAKE_PHONES), F.right(d, F.lit(10))) for d in phones]
    keys = rows.select(F.col("Id").alias("lead_id"), F.explode(F.array(F.when(usable, email), *last_ten)).alias("key")).where("key is not null").distinct()
    hubs = keys.groupBy("key").agg(F.min("lead_id").alias("hub"))
    groups = connected_components(keys.join(hubs, "key").select("lead_id", "hub"), "lead_id", "hub")
    people = rows.select(F.col("Id").alias("lead_id")).distinct().join(groups.withColumnRenamed("node", "lead_id"), "lead_id", "left").select(
        "lead_id", F.coalesce("component", "lead_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("person_leads"))
    return people.join(sizes, "person_id").select("lead_id", "person_id", "person_leads")
