"""Measures, leasing adjustments and checks on small hand-built daily rows."""

import datetime as dt
from decimal import Decimal

import pytest

from rentflow.operators import leasing as LE
from rentflow.operators import measures as M
from rentflow.operators import validate as VA

COLS = ("DateKey int, PropertyKey long, Leads int, Visits int, NewLeases int, AttributedNewLeases int, "
        "OccupiedUnits int, VacantUnits int, AvailableUnits int, MoveIns int, MoveOuts int, LeaseExpirations int, "
        "ScheduledMoveIns int, LeaseExpirations_Next60D decimal(18,2), ScheduledMoveIns_Next60D decimal(18,2)")


def daily(spark, rows):
    """rows: dicts with DateKey, PropertyKey and any counts; the rest default to 0."""
    names = [c.split()[0] for c in COLS.split(", ")]
    full = []
    for r in rows:
        d = {n: 0 for n in names}
        d["LeaseExpirations_Next60D"] = Decimal("0")
        d["ScheduledMoveIns_Next60D"] = Decimal("0")
        d.update(r)
        full.append(tuple(d[n] for n in names))
    return spark.createDataFrame(full, COLS)


def test_estimated_moves_worked_example(spark):
    bpd = daily(spark, [{"DateKey": 20250601, "PropertyKey": 1, "NewLeases": 100},
                        {"DateKey": 20250630, "PropertyKey": 1}])
    r = M.estimated_moves(bpd, M.periods_for(bpd)).first()
    assert (r.move_ins, r.move_outs) == (95, 91)


@pytest.mark.parametrize("move_ins, expected", [(15, 20.0), (1, 180.0), (0, None)])
def test_absorption_days_cap_and_null(spark, move_ins, expected):
    bpd = daily(spark, [{"DateKey": 20250601, "PropertyKey": 1},
                        {"DateKey": 20250630, "PropertyKey": 1, "AvailableUnits": 10, "MoveIns": move_ins}])
    assert M.absorption_days(bpd, M.periods_for(bpd)).first().absorption_days == expected


def test_snapshot_missing_on_period_end_is_null_not_earlier(spark):
    bpd = daily(spark, [{"DateKey": 20250601, "PropertyKey": 1, "OccupiedUnits": 9, "VacantUnits": 1},
                        {"DateKey": 20250630, "PropertyKey": 2, "OccupiedUnits": 5, "VacantUnits": 5}])
    got = {r.PropertyKey: r.occupancy for r in M.occupancy_rates(bpd, M.periods_for(bpd)).collect()}
    assert got == {1: None, 2: 0.5}


def test_rebalance_worked_example(spark):
    bpd = daily(spark, [{"DateKey": 20250601, "PropertyKey": 1, "NewLeases": 1, "AttributedNewLeases": 5},
                        {"DateKey": 20250602, "PropertyKey": 1, "NewLeases": 3, "AttributedNewLeases": 0},
                        {"DateKey": 20250603, "PropertyKey": 1, "NewLeases": 2, "AttributedNewLeases": 0}])
    got = [r.AttributedNewLeases for r in LE.rebalance_attribution(bpd).orderBy("DateKey").collect()]
    assert got == [1, 3, 1]


@pytest.mark.parametrize("coverage_leases, status", [(60, "OK"), (59, "LOW"), (80, "OK"), (81, "HIGH")])
def test_attribution_coverage_band_edges(spark, coverage_leases, status):
    bpd = daily(spark, [{"DateKey": 20250601, "PropertyKey": 1, "NewLeases": 100,
                         "AttributedNewLeases": coverage_leases}])
    assert LE.attribution_coverage(bpd).first().status == status


def test_publish_gates(spark):
    bpd = daily(spark, [{"DateKey": 20250601, "PropertyKey": 1, "NewLeases": 1, "AttributedNewLeases": 2},
                        {"DateKey": 20250602, "PropertyKey": 1, "NewLeases": 100, "MoveIns": 90}])
    touches = spark.createDataFrame([(1, dt.datetime(2025, 6, 2, 9), 1, 1, 4, 1, None, None)],
                                    "ProspectKey long, TouchTime timestamp, PropertyKey long, VendorKey long, "
                                    "FunnelStageKey int, Converted int, LeaseDate date, LeaseValueAnnual decimal(18,2)")
    got = {(r.DateKey, r.check): r.status for r in VA.validate_publish(bpd, touches).collect()}
    assert got[(20250601, "ATTR_OVER_ACTUAL")] == "BLOCK"
    assert got[(20250602, "ATTR_OVER_ACTUAL")] == "PASS"
    assert got[(20250602, "CONVERTED_NO_LEASE_DATE")] == "BLOCK"
    assert got[(20250602, "MOVEIN_LEASE_GAP")] == "WARN"


def test_date_coverage_lists_missing_property_days(spark):
    bpd = daily(spark, [{"DateKey": 20250601, "PropertyKey": 1}, {"DateKey": 20250603, "PropertyKey": 1},
                        {"DateKey": 20250602, "PropertyKey": 2}])
    got = sorted((r.PropertyKey, r.DateKey) for r in VA.validate_date_coverage(bpd).collect())
    assert got == [(1, 20250602), (2, 20250601), (2, 20250603)]
