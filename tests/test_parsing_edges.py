"""Edge cases of the parsers, the phone match and the report reader, on small made-up rows."""

import datetime as dt

from rentflow.functions import parse as P
from rentflow.operators.identity import dedup_candidates


def _one(spark, expression, *values):
    rows = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in rows.select(expression).collect()]


def test_truncated_int_never_raises_or_rounds(spark):
    found = _one(spark, P.truncated_int("c"), "5.9999999", "-5.9", "1e2", "99999999999", "\t7\r\n", "abc", "", None)
    assert found == [5, -5, 100, 0, 7, 0, 0, 0]


def test_all_surrounding_white_space_is_stripped(spark):
    assert _one(spark, P.is_live("c"), "False\t", "\nFalse\r\n", " False", "Fal se", None) == [True, True, True, False, False]


def test_short_phones_are_no_match_key(spark):
    fields = ["Id", "SystemModstamp", "CreatedDate", "FirstName", "LastName", "Email", "Phone", "MobilePhone",
              "Property__c", "IsDeleted"]
    row = ("a", "2025-06-02T00:00:00", "2025-06-02T00:00:00", "Ann", "Lee", None)
    leads = spark.createDataFrame(
        [(*row, "555", None, "PROP00001", "False", dt.date(2025, 6, 2)),
         ("b", *row[1:], "555", "(212) 555-0100", "PROP00001", "False", dt.date(2025, 6, 2))],
        ", ".join(f"{f} string" for f in fields) + ", run_date date")
    keys = {r.lead_id: r.phone_key for r in dedup_candidates(leads, leads).collect()}
    assert keys == {"a": None, "b": "2125550100"}
