"""Credit models and journey compression on small hand-built journeys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentflow.operators import attribution as A

LEASE = dt.date(2025, 7, 10)


def touches(spark, rows):
    """rows: (prospect, days before lease, vendor, stage, converted, lease date or None)."""
    data = [(p, dt.datetime.combine(LEASE - dt.timedelta(days=d), dt.time(12, i % 60)), 1, v, s, c, ld, None)
            for i, (p, d, v, s, c, ld) in enumerate(rows)]
    return spark.createDataFrame(data, "ProspectKey long, TouchTime timestamp, PropertyKey long, VendorKey long, "
                                       "FunnelStageKey int, Converted int, LeaseDate date, LeaseValueAnnual decimal(18,2)")


def test_window_is_inclusive_and_compression_keeps_first_middle_last(spark):
    # Six touches 0..8 days out: 8 days is outside, 0 and 7 are inside.
    t = touches(spark, [(1, d, d + 1, 4, 1, LEASE) for d in (8, 7, 5, 3, 1, 0)])
    j = A.journeys(t).orderBy("TouchNumber").collect()
    # Five eligible touches ordered by time: days 7, 5, 3, 1, 0 -> keep positions 0, 2, 4.
    assert [(r.TouchNumber, r.DaysBeforeLease, r.TotalTouches) for r in j] == [(1, 7, 3), (2, 3, 3), (3, 0, 3)]


def test_four_touches_keep_first_third_and_fourth(spark):
    t = touches(spark, [(1, d, d + 1, 4, 1, LEASE) for d in (6, 4, 2, 1)])
    assert [r.DaysBeforeLease for r in A.journeys(t).orderBy("TouchNumber").collect()] == [6, 2, 1]


def test_time_decay_matches_worked_example(spark):
    t = touches(spark, [(1, 7, 1, 4, 1, LEASE), (1, 3, 2, 4, 1, LEASE), (1, 0, 3, 4, 1, LEASE)])
    rows = A.attribute_time_decay(A.journeys(t)).orderBy("TouchNumber").collect()
    assert [float(r.AttributedCredit) for r in rows] == [0.221947, 0.331106, 0.446947]
    assert [(r.IsDirectCredit, r.IsAssistedCredit) for r in rows] == [(0, 1), (0, 1), (1, 0)]


@pytest.mark.parametrize("k", [1, 2, 3])
def test_every_model_gives_one_lease_per_journey(spark, k):
    t = touches(spark, [(1, d, d + 1, 4, 1, LEASE) for d in range(k)])
    credits = A.all_model_credits(A.journeys(t))
    sums = credits.agg(*[F.sum(F.col(f"`{m}`")).alias(m) for m in A.MODELS]).first().asDict()
    for m in A.MODELS:
        assert sums[m] == pytest.approx(1.0), m


def test_u_and_w_shapes_on_three_touches(spark):
    t = touches(spark, [(1, d, d + 1, 4, 1, LEASE) for d in (5, 3, 1)])
    c = A.all_model_credits(A.journeys(t)).orderBy("TouchNumber").collect()
    assert [r["U-Shape"] for r in c] == pytest.approx([0.4, 0.2, 0.4])
    assert [r["W-Shape"] for r in c] == pytest.approx([0.3, 0.4, 0.3])


def test_unconverted_and_undated_prospects_have_no_journey(spark):
    t = touches(spark, [(1, 1, 1, 4, 0, None), (2, 1, 1, 4, 1, None), (3, 2, 1, 4, 1, LEASE)])
    assert [r.ProspectKey for r in A.journeys(t).collect()] == [3]


def test_validate_journey_credit_reports_first_problem(spark):
    t = touches(spark, [(1, 1, 1, 4, 1, None), (2, 9, 1, 4, 1, LEASE), (3, 1, 1, 4, 1, LEASE), (3, 2, 1, 4, 0, LEASE),
                        (4, 1, 1, 4, 1, LEASE)])
    got = {r.ProspectKey: r.problem for r in A.validate_journey_credit(t).collect()}
    assert got == {1: "NO_LEASE_DATE", 2: "NO_ELIGIBLE_TOUCH", 3: "MIXED_CONVERSION"}
