"""Index trends, tiers and vendor scores on hand-computed rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentflow.operators import indexes as IX
from rentflow.operators import insights as IN
from rentflow.operators.calendar import in_periods, month_periods, previous_periods

JULY = dt.date(2025, 7, 1)


def test_a_clipped_month_meets_equally_many_days_before_it(spark):
    days = spark.range(92).select(F.date_add(F.lit(dt.date(2025, 6, 10)), F.col("id").cast("int")).alias("date"))
    days = days.select("date", F.date_format("date", "yyyyMMdd").cast("int").alias("DateKey"))
    periods = month_periods(days)
    before = previous_periods(periods)
    assert [(r.month.month, str(r.start), str(r.end), r.days) for r in before.collect()] == [
        (6, "2025-05-20", "2025-06-09", 21), (7, "2025-05-31", "2025-06-30", 31), (8, "2025-07-01", "2025-07-31", 31), (9, "2025-08-23", "2025-08-31", 9)]
    count = lambda p: {r.month.month: r["count"] for r in in_periods(days, "date", p).groupBy("month").count().collect()}
    assert count(periods) == {6: 21, 7: 31, 8: 31, 9: 9}
    assert count(before) == {7: 21, 8: 31, 9: 9}


FRAME = ("PropertyKey long, month date, cost_per_lease double, cost_per_lead double, sla double, vacancy_fill double, sell_rate double, "
         "ready_share double, leases double, net_absorption double, velocity double")


def test_geographic_index_from_known_inputs(spark):
    now = spark.createDataFrame([(1, JULY, 1075.0, 105.0, 1.0, 0.5, 0.26, 0.231, 12.0, -0.1, 0.03), (2, JULY, *[None] * 9)], FRAME)
    before = spark.createDataFrame([(1, JULY, 1000.0, 105.0, None, None, None, None, 10.0, 0.0, 0.02)], FRAME)
    found = {r.PropertyKey: r for r in IX.gpi_pillars(now, before).collect()}
    # Inputs in the middle of their scale give 50; the SLA input is full and the vacancy fill half.
    absolute = (50 * 24 + 50 * 20 + 100 * 16 + 50 * 16 + 50 * 14 + 50 * 10) / 100
    # Leases rose by a fifth, cost per lease by 7.5 %, velocity by half; net absorption was 0 and has no trend.
    trend = 100 * (0.7 * 24 + 0.425 * 20 + 0.5 * 20 + 1.0 * 16) / 80
    assert found[1].absolute == pytest.approx(absolute) and found[1].trend == pytest.approx(trend)
    assert found[1].gpi == pytest.approx(0.6 * absolute + 0.4 * trend)
    assert found[2].gpi is None


@pytest.mark.parametrize("index, cuts", [("GPI", (88.5, 83.0, 76.7, 73.4)), ("OPI", (86.3, 79.3, 60.0, 49.2)), ("VPI", (75.0, 60.0, 48.0, 35.0))])
def test_a_score_on_a_cut_off_belongs_to_the_better_tier(spark, index, cuts):
    scores = [s for c in cuts for s in (c, c - 0.001)]
    labels = [r[0] for r in spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "i int, s double").orderBy("i").select(IX.tier(index, F.col("s"))).collect()]
    assert labels[::2] == [label for _, label in IX.TIERS[index]][:4]
    assert labels[1::2] == [label for _, label in IX.TIERS[index]][1:]


def test_vendor_index_weighs_its_stages(spark):
    stages = ", ".join(f"{s} double" for s in IX.VPI_STAGE_WEIGHTS)
    rows = spark.createDataFrame([(1, JULY, 10.0, 100.0, 50.0, 0.0, 25.0), (2, JULY, 30.0, 100.0, 100.0, 100.0, 100.0)],
                                 f"VendorKey long, month date, spend double, {stages}")
    scores = IX.vpi_score(rows)
    assert {r.VendorKey: r.vpi for r in scores.collect()} == pytest.approx({1: 35.0, 2: 100.0})
    assert IX.vpi_portfolio(scores).first().vpi == pytest.approx((35 * 10 + 100 * 30) / 40)


def test_movers_name_the_metric_inside_the_pillar(spark):
    phi = "PropertyKey long, month date, operations double, funnel double, geo double"
    now = spark.createDataFrame([(1, JULY, 50.0, 60.0, 40.0), (2, JULY, 50.0, 60.0, 70.0), (3, JULY, 50.0, 60.0, 70.0)], phi)
    before = spark.createDataFrame([(1, JULY, 40.0, 58.0, 45.0), (2, JULY, 50.0, 59.0, 60.0), (3, JULY, None, None, None)], phi)
    inputs = {"occupancy": 0.7, "absorption_days": 21.0, "coverage": 0.7, "cost_per_lease": 700.0, "velocity": 0.01, "net_absorption": 0.0, "lead_to_lease": 0.139}
    frame = spark.createDataFrame([(i, JULY, *inputs.values()) for i in (1, 2, 3)], "PropertyKey long, month date, " + ", ".join(f"{c} double" for c in inputs))
    found = {r.PropertyKey: tuple(r)[2:6] for r in IN.phi_movers(now, before, frame).collect()}
    assert found == {1: ("operations", "absorption_days", "geo", "coverage"), 2: ("geo", "lead_to_lease", "STABLE", "coverage"), 3: (None, None, None, None)}
