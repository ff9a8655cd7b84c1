"""CRM typing, flags, dedup and keys on small hand-built lead rows.

Every name, email and phone number below is made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from rentflow.functions import parse as P
from rentflow.operators import crm as CRM
from rentflow.operators import identity as ID

LEAD_COLS = ["Id", "CreatedDate", "SystemModstamp", "FirstName", "LastName", "Email", "Phone", "MobilePhone",
             "LeadSource", "Status", "IsConverted", "ConvertedDate", "ConvertedOpportunityId", "Property__c",
             "Campaign__c", "UTM_Source__c", "UTM_Medium__c", "IsDeleted", "Description", "run_date", "source_file"]
NIGHT = dt.date(2025, 6, 10)


def leads(spark, rows):
    """rows: dicts of lead fields; unspecified text fields are NULL, IsDeleted False, run_date NIGHT."""
    full = []
    for r in rows:
        d = {c: None for c in LEAD_COLS}
        d.update({"IsDeleted": "False", "run_date": NIGHT, "source_file": "sf_leads_raw_20250610.csv",
                  "SystemModstamp": "2025-06-09T10:00:00.000+0000", "CreatedDate": "2025-06-09T10:00:00.000+0000"})
        d.update(r)
        full.append(tuple(d[c] for c in LEAD_COLS))
    schema = ", ".join(f"{c} {'date' if c == 'run_date' else 'string'}" for c in LEAD_COLS)
    return spark.createDataFrame(full, schema)


def props(spark):
    return spark.createDataFrame([(1, "PROP00001", 1), (2, "PROP00002", 0)],
                                 "PropertyKey long, PropertyCode string, IsActive int")


def test_live_filter_needs_exact_false(spark):
    df = leads(spark, [{"Id": "a", "IsDeleted": " False "}, {"Id": "b", "IsDeleted": "false"},
                       {"Id": "c", "IsDeleted": None}, {"Id": "d", "IsDeleted": ""}, {"Id": "e", "IsDeleted": "True"}])
    assert [r.Id for r in CRM.live(df).collect()] == ["a"]


def test_text_parsers(spark):
    row = spark.range(1).select(
        P.property_code_key(F.lit(" PROP00042 ")).alias("k1"), P.property_code_key(F.lit("PROP-1")).alias("k2"),
        P.money(F.lit("$1,234.50")).alias("m1"), P.money(F.lit("n/a")).alias("m2"),
        P.truncated_int(F.lit("5.9")).alias("t1"), P.truncated_int(F.lit("abc")).alias("t2"),
        P.truncated_int(F.lit(None).cast("string")).alias("t3"),
        P.iso_date(F.lit("2025-02-30")).alias("d1"), P.us_date(F.lit("06/01/2025")).alias("d2"),
        P.iso_timestamp(F.lit("2025-06-01T07:08:09.000+0000")).alias("ts")).first()
    assert (row.k1, row.k2) == (42, None)
    assert (float(row.m1), row.m2) == (1234.5, None)
    assert (row.t1, row.t2, row.t3) == (5, 0, 0)
    assert (row.d1, row.d2) == (None, dt.date(2025, 6, 1))
    assert row.ts == dt.datetime(2025, 6, 1, 7, 8, 9)


def test_flags(spark):
    df = leads(spark, [
        {"Id": "null", "Property__c": "PROP00001"},
        {"Id": "email", "Email": " Test@Example.com ", "FirstName": "Ana", "LastName": "Ruiz",
         "Property__c": "PROP00001"},
        {"Id": "phone", "Phone": "555-0000", "FirstName": "Ana", "LastName": "Ruiz", "Property__c": "PROP00001"},
        {"Id": "name", "Email": "ana@mail.test", "FirstName": "aa", "LastName": "A", "Property__c": "PROP00001"},
        {"Id": "key", "Email": "ana@mail.test", "FirstName": "Ana", "LastName": "Ruiz", "Property__c": "PROP00009"},
        {"Id": "date", "Email": "ana@mail.test", "FirstName": "Ana", "LastName": "Ruiz", "Property__c": "PROP00001",
         "CreatedDate": "2025-06-11T00:00:00.000+0000"},
    ])
    got = {(r.Id, r.FlagType) for r in CRM.flag_dirty_leads(df, props(spark)).collect()}
    assert got == {("null", "DIRTY_NULL"), ("email", "DIRTY_EMAIL"), ("phone", "DIRTY_PHONE"),
                   ("name", "DIRTY_NAME"), ("key", "DIRTY_KEY"), ("date", "DIRTY_DATE")}


def test_quarantine_reasons(spark):
    df = leads(spark, [{"Id": "a", "Property__c": "PROP00001"}, {"Id": "b", "Property__c": "PROP00002"},
                       {"Id": "c", "Property__c": "PROP00003"}, {"Id": "d", "Property__c": "12"}])
    got = {r.Id: r.reason for r in CRM.quarantine_crm_leads(df, props(spark)).collect()}
    assert got == {"b": "INACTIVE_PROPERTY", "c": "UNKNOWN_PROPERTY", "d": "INVALID_PROPERTY"}


def test_latest_version_wins(spark):
    df = leads(spark, [{"Id": "a", "SystemModstamp": "2025-06-09T10:00:00.000+0000", "Email": "old@mail.test"},
                       {"Id": "a", "SystemModstamp": "2025-06-09T11:00:00.000+0000", "Email": "new@mail.test"}])
    assert [r.Email for r in CRM.latest_leads(df).collect()] == ["new@mail.test"]


def test_email_group_merges_only_when_whole_span_fits(spark):
    base = {"Email": "same@mail.test", "Property__c": "PROP00001", "FirstName": "Ana", "LastName": "Ruiz"}
    df = leads(spark, [
        {**base, "Id": "a1", "CreatedDate": "2025-06-01T09:00:00.000+0000"},
        {**base, "Id": "a2", "CreatedDate": "2025-06-05T09:00:00.000+0000", "Phone": "6145550123"},
        {**base, "Id": "b1", "Email": "far@mail.test", "CreatedDate": "2025-06-01T09:00:00.000+0000"},
        {**base, "Id": "b2", "Email": "far@mail.test", "CreatedDate": "2025-06-04T09:00:00.000+0000"},
        {**base, "Id": "b3", "Email": "far@mail.test", "CreatedDate": "2025-06-09T09:00:00.000+0000"},
    ])
    got = {(r.lead_id, r.master_id) for r in ID.dedup_by_email(df).collect()}
    # a2 has the better score (a phone), so it is the master; the b group spans 8 days and never merges.
    assert got == {("a1", "a2")}


def test_outcomes_partition_the_leads(spark):
    base = {"Email": "same@mail.test", "Property__c": "PROP00001", "FirstName": "Ana", "LastName": "Ruiz"}
    df = leads(spark, [{**base, "Id": "m"}, {**base, "Id": "s", "CreatedDate": "2025-06-09T12:00:00.000+0000"},
                       {"Id": "q", "Email": "x@mail.test", "Property__c": "PROP00002", "FirstName": "Li",
                        "LastName": "Wu"},
                       {"Id": "f", "Email": "fake@mail.test", "Property__c": "PROP00001", "FirstName": "Li",
                        "LastName": "Wu"}])
    got = {r.lead_id: r.outcome for r in ID.classify_outcomes(df, props(spark)).collect()}
    assert got == {"m": "LOADED", "s": "DEDUP_SUPPRESSED", "q": "QUARANTINED", "f": "FLAGGED_LOADED"}


def test_prospect_keys(spark):
    row = spark.range(1).select(ID.prospect_key_31(F.lit("L1")).alias("k31"),
                                ID.prospect_key_63(F.lit("L1")).alias("k63")).first()
    assert row.k31 == 2048711411
    assert row.k63 == int("9ec4c0afd450ceac", 16) & (2 ** 63 - 1)


def test_registry_upsert_keeps_keys_and_moves_last_seen_forward(spark):
    first = ID.prospect_batch(leads(spark, [{"Id": "a", "run_date": dt.date(2025, 6, 5)}]))
    second = ID.prospect_batch(leads(spark, [{"Id": "a", "run_date": dt.date(2025, 6, 3)},
                                             {"Id": "b", "run_date": dt.date(2025, 6, 3)}]))
    reg = {r.SourceId: r for r in ID.upsert_prospects(first, second).collect()}
    assert reg["a"].ProspectKey == first.first().ProspectKey
    assert (reg["a"].FirstSeen, reg["a"].LastSeen) == (dt.date(2025, 6, 3), dt.date(2025, 6, 5))
    assert ID.key_collisions(ID.upsert_prospects(first, second)).count() == 0


def test_registry_built_night_by_night_in_any_order_equals_one_batch(spark, data_dir):
    all_leads = spark.read.parquet(str(data_dir / "sf0.001" / "crm_leads.parquet"))
    nights = [r[0] for r in all_leads.select("run_date").distinct().orderBy("run_date").collect()][:8]
    subset = all_leads.where(F.col("run_date").isin(nights))
    expected = ID.prospect_batch(subset).collect()
    for order in (nights, list(reversed(nights))):
        reg = None
        for n in order:
            reg = ID.upsert_prospects(reg, ID.prospect_batch(subset.where(F.col("run_date") == n)))
        got = reg.collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
