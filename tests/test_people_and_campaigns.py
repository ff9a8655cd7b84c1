"""Master pointers, people behind leads, open-ended campaigns and the journey publish on small made-up rows."""

import datetime as dt
import random
import uuid

from rentflow.operators import campaigns as CA
from rentflow.operators import identity as ID
from rentflow.plans.publish import publish_journeys_job

N1, N2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)


def _registry(spark, ids, night=N1):
    return spark.createDataFrame([(i, ord(i), night, night) for i in ids], "SourceId string, ProspectKey long, FirstSeen date, LastSeen date")


def _links(spark, *pairs):
    return spark.createDataFrame(list(pairs), "lead_id string, master_id string")


def test_no_pointer_leads_to_a_suppressed_lead(spark):
    links = _links(spark, ("b", "c"), ("c", "d"), ("e", "c"), ("x", "y"), ("y", "x"), ("g", "a"), ("g", "f"))
    found = {r.SourceId: (r.IsMaster, chr(r.MasterProspectKey)) for r in ID.master_pointers(_registry(spark, "abcdefgxyz"), links).collect()}
    assert found == {"a": (1, "a"), "b": (0, "d"), "c": (0, "d"), "d": (1, "d"), "e": (0, "d"), "f": (1, "f"), "g": (0, "a"),
                     "x": (1, "x"), "y": (0, "x"), "z": (1, "z")}


def test_night_by_night_equals_one_batch(spark):
    nights = [(("b", "c"),), (("c", "d"), ("e", "b")), (("d", "a"),)]
    registry = ID.master_pointers(_registry(spark, "bc"), _links(spark, *nights[0]))
    for links in nights[1:]:
        merged = ID.upsert_prospects(registry.select("SourceId", "ProspectKey", "FirstSeen", "LastSeen"), _registry(spark, "abcde", N2))
        registry = ID.master_pointers(merged, _links(spark, *links).unionByName(ID.stored_pointers(registry)))
    whole = ID.master_pointers(_registry(spark, "abcde"), _links(spark, *[p for night in nights for p in night]))
    pointers = lambda df: {(r.SourceId, r.IsMaster, r.MasterProspectKey) for r in df.collect()}
    assert pointers(registry) == pointers(whole) == {(i, int(i == "a"), ord("a")) for i in "abcde"}


def test_people_are_linked_over_long_chains(spark):
    rows = [(f"L{i:02d}", f" Mail{i // 2}@Home.org ", f"+1 (212) 555-{(i + 1) // 2:04d}", None, "False") for i in range(20)]
    rows += [("M1", "fake@home.org", "555-000-0000", "999", "False"), ("M2", "fake@home.org", "5550000000", "999", "False"),
             ("M3", None, None, "12125550003", "False "), ("M4", "mail0@home.org", None, None, "True"), ("M5", "no mail", None, None, "False"),
             ("M5", "MAIL1@home.org", None, None, "False")]
    random.Random(3).shuffle(rows)
    leads = spark.createDataFrame(rows, "Id string, Email string, Phone string, MobilePhone string, IsDeleted string")
    found = {r.lead_id: (r.person_id, r.person_leads) for r in ID.link_people(leads).collect()}
    together = [f"L{i:02d}" for i in range(20)] + ["M3", "M5"]
    assert found == {i: ("L00", 22) for i in together} | {"M1": ("M1", 1), "M2": ("M2", 1)}
    assert ID.link_people(leads.limit(0)).count() == 0


def test_campaigns_without_a_near_end(spark):
    rows = [("open", "2025-06-29", None), ("blank", "2025-07-02", " "), ("far", "0001-01-01", "9999-12-31"), ("odd", "2025-06-30", "soon"),
            ("over", "2025-06-01", "2025-06-30"), ("late", "2025-08-01", None), ("none", "soon", None)]
    campaigns = spark.createDataFrame([(*r, "1", "False") for r in rows], "Id string, StartDate string, EndDate string, SystemModstamp string, IsDeleted string")
    days = spark.createDataFrame([(dt.date(2025, 6, 30),), (N1,), (dt.date(2025, 7, 3),)], "date date")
    found = {}
    for r in CA.active_campaigns(campaigns, days).collect():
        found.setdefault(r.campaign_id, set()).add((r.date.month, r.date.day))
    every = {(6, 30), (7, 1), (7, 3)}
    assert found == {"open": every, "blank": {(7, 3)}, "far": every, "odd": {(6, 30)}, "over": {(6, 30)}}


def test_journeys_of_held_back_dates_keep_their_numbers_and_their_last_publish(spark, tmp_path):
    lease = dt.date(2025, 7, 5)
    touch = lambda who, day, leased=lease, converted=1, vendor=1: (who, dt.datetime(2025, 7, day), 9, vendor, 3, converted, leased, None)
    rows = [touch(1, 1), touch(1, 2), touch(1, 3), touch(1, 4, vendor=7), touch(2, 4, None, 0)]
    prefix, target = "j" + uuid.uuid4().hex[:8], str(tmp_path)
    vendors = spark.createDataFrame([(1, 4)], "VendorKey long, ChannelKey int")

    def publish(rows):
        touches = spark.createDataFrame(rows, "ProspectKey long, TouchTime timestamp, PropertyKey long, VendorKey long, FunnelStageKey int, "
                                              "Converted int, LeaseDate date, LeaseValueAnnual decimal(18,2)")
        log = publish_journeys_job(spark, touches, vendors, target, prefix).collect()
        stored = spark.table(f"{prefix}_fact_prospect_journey").collect()
        return ({(r.DateKey, r.status) for r in log},
                {(r.ProspectKey, r.TouchNumber): (r.TotalTouches, r.DateKey % 100, r.ChannelKey, r.IsDirectCredit, r.AttributedCredit > 0) for r in stored})

    log, stored = publish(rows)
    assert {s for _, s in log} == {"OK"} and len(log) == 4
    assert stored == {(1, 1): (4, 1, 4, 0, True), (1, 2): (4, 2, 4, 0, False), (1, 3): (4, 3, 4, 0, True), (1, 4): (4, 4, None, 1, True), (2, 1): (1, 4, 4, 0, False)}
    log, again = publish(rows[:1] + [touch(3, 4, None), touch(1, 2), touch(1, 4)])
    assert (20250704, "FAILED_LEASE_DATE_MISSING") in log
    assert {k: v for k, v in again.items() if v[1] == 4} == {k: v for k, v in stored.items() if v[1] == 4}
    assert again[1, 1] == (3, 1, 4, 0, True) and again[1, 2] == (3, 2, 4, 0, True)
