"""Ranked insights and signals over the index frames, each with a sentence per row.

Every insight works on an entity x period frame (a few rows per property or
vendor per month), so the orderings here are small window or struct
aggregates, never sorts of fact rows.  Ties are broken explicitly: by name
(the greatest wins) or by formula order, as each function states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.score import band, inv, safe_div
from rentflow.operators.calendar import at_period_end, properties_by_period, trailing_sums
from rentflow.operators.indexes import OPI_COMPONENTS, tier

COVERAGE_RISK = 0.85
COVERAGE_WATCH = 1.00
VELOCITY_MOVE = 0.05
OCCUPANCY_HEALTHY = 0.88
WASTE_SPEND_WEIGHT = 0.6
WASTE_RANGE_PAD = 0.0001


def coverage_risk(frame: DataFrame) -> DataFrame:
    """RISK, WATCH or OK from the 60-day forward coverage at period end, with vacancy fill."""
    c = F.col("coverage")
    signal = F.when(c < COVERAGE_RISK, "RISK").when(c < COVERAGE_WATCH, "WATCH").otherwise("OK")
    return frame.where(c.isNotNull()).select("PropertyKey", "month", "coverage", signal.alias("signal"),
                                             "vacancy_fill")


def velocity_outlook(property_daily: DataFrame, properties: DataFrame, periods: DataFrame) -> DataFrame:
    """Trailing thirty-day lease velocity at period end against the prior equal-length period's end,
    crossed with period-end occupancy into RECOVER, HOLDING, MONITOR, PRESSURE or STABLE."""
    grid = properties_by_period(properties.select("PropertyKey", "TotalUnits"),
                                periods.select("month", "end", "days"))
    anchors = periods.select("month", F.col("end").alias("a_now"), F.date_sub("end", F.col("days")).alias("a_prior"))
    ends = anchors.select(F.col("a_now").alias("anchor")).union(anchors.select(F.col("a_prior").alias("anchor")))
    sums = trailing_sums(property_daily.select("DateKey", "PropertyKey", "NewLeases"), "DateKey", ends,
                         ["PropertyKey"], ["NewLeases"])
    now = sums.select("PropertyKey", F.col("anchor").alias("a_now"), F.col("NewLeases").alias("_now"))
    prior = sums.select("PropertyKey", F.col("anchor").alias("a_prior"), F.col("NewLeases").alias("_prior"))
    snap = at_period_end(property_daily.select("DateKey", "PropertyKey", "OccupiedUnits", "VacantUnits"),
                         "DateKey", periods).drop("DateKey")
    j = (grid.join(F.broadcast(anchors), "month").join(now, ["PropertyKey", "a_now"], "left")
         .join(prior, ["PropertyKey", "a_prior"], "left").join(snap, ["PropertyKey", "month"], "left"))
    units = F.col("TotalUnits")
    v_now = safe_div(F.coalesce(F.col("_now"), F.lit(0)), units)
    v_prior = safe_div(F.coalesce(F.col("_prior"), F.lit(0)), units)
    delta = F.try_divide(v_now - v_prior, v_prior)
    occ = F.coalesce(safe_div(F.col("OccupiedUnits"), F.col("OccupiedUnits") + F.col("VacantUnits")), F.lit(0.0))
    d = F.col("delta")
    healthy = F.col("occ") >= OCCUPANCY_HEALTHY
    signal = (F.when((d > VELOCITY_MOVE) & ~healthy, "RECOVER").when((d > VELOCITY_MOVE) & healthy, "HOLDING")
              .when((d < -VELOCITY_MOVE) & healthy, "MONITOR").when(d < -VELOCITY_MOVE, "PRESSURE")
              .otherwise("STABLE"))
    return (j.select("PropertyKey", "month", delta.alias("delta"), occ.alias("occ"))
            .where(F.col("delta").isNotNull()).select("PropertyKey", "month", "delta", signal.alias("signal")))


def _label_array(names: list[str], values: list[Column]) -> Column:
    return F.array(*[F.struct(v.alias("value"), F.lit(i).alias("order"), F.lit(n).alias("name"))
                     for i, (n, v) in enumerate(zip(names, values))])


def _extreme(arr: Column, weakest: bool) -> Column:
    """Name of the lowest (or highest) non-NULL value; ties go to the earlier entry."""
    present = F.filter(arr, lambda s: s["value"].isNotNull())
    keyed = F.transform(present, lambda s: F.struct(
        (s["value"] if weakest else -s["value"]).alias("k"), s["order"].alias("order"), s["name"].alias("name")))
    return F.array_min(keyed)["name"]


def opi_extreme_components(components: DataFrame) -> DataFrame:
    """Weakest and strongest of the seven OPI terms per property and period; ties follow formula order."""
    names = [n for n, *_ in OPI_COMPONENTS] + ["sla"]
    arr = _label_array(names, [F.col(f"{n}_score") for n in names])
    w, s = _extreme(arr, True), _extreme(arr, False)
    return components.select(
        "PropertyKey", "month", w.alias("weakest"), s.alias("strongest"),
        F.format_string("Weakest operations driver is %s; strongest is %s.", w, s).alias("insight"))


# Portfolio-health drivers: pillar -> metrics with their scale and anchors.
PHI_DRIVERS = {
    "operations": (("occupancy", "band", 0.605, 0.933), ("absorption_days", "inv", 20.56, 166.2),
                   ("coverage", "band", 0.606, 2.29)),
    "funnel": (("cost_per_lease", "inv", 684.9, 1071.9), ("velocity", "band", 0.0073, 0.0536),
               ("net_absorption", "band", -0.8115, 0.0483)),
    "geo": (("lead_to_lease", "band", 0.1323, 0.1398), ("coverage", "band", 0.606, 2.29)),
}


def _scaled(kind: str, c: Column, lo: float, hi: float) -> Column:
    return band(c, lo, hi) if kind == "band" else inv(c, lo, hi)


def _metric_of(pillar: Column, weakest: bool) -> Column:
    """The weakest (or strongest) scaled metric of the named pillar."""
    expr = None
    for p, metrics in PHI_DRIVERS.items():
        m = _extreme(_label_array([m for m, *_ in metrics],
                                  [_scaled(k, F.col(m), lo, hi) for m, k, lo, hi in metrics]), weakest)
        expr = F.when(pillar == p, m) if expr is None else expr.when(pillar == p, m)
    return expr


def phi_extreme_drivers(phi: DataFrame, frame: DataFrame) -> DataFrame:
    """Best and worst PHI pillar per property and period, and that pillar's best or worst metric."""
    j = phi.join(frame, ["PropertyKey", "month"], "left")
    pillars = list(PHI_DRIVERS)
    arr = _label_array(pillars, [F.col(p) for p in pillars])
    best, worst = _extreme(arr, False), _extreme(arr, True)
    bm, wm = _metric_of(best, False), _metric_of(worst, True)
    return j.select("PropertyKey", "month", best.alias("best_pillar"), bm.alias("best_metric"),
                    worst.alias("worst_pillar"), wm.alias("worst_metric"),
                    F.format_string("Strongest pillar %s (led by %s); weakest %s (held back by %s).",
                                    best, bm, worst, wm).alias("insight"))


def phi_movers(phi: DataFrame, previous: DataFrame, frame: DataFrame) -> DataFrame:
    """Most improved and sharpest declining pillar against as many days right before, each with its telling metric.

    ``previous`` has the pillars of those days.  No gain gives a NULL improver.
    If no pillar fell, the decline reads STABLE and its metric is that of the
    pillar that gained least; without anything to compare both are NULL.  Ties
    go to the pillar listed first.
    """
    pillars = list(PHI_DRIVERS)
    keys = ["PropertyKey", "month"]
    before = previous.select(*keys, *[F.col(p).alias(f"prev_{p}") for p in pillars])
    j = phi.join(before, keys, "left").join(frame, keys, "left")
    changes = [F.col(p) - F.col(f"prev_{p}") for p in pillars]
    up = _extreme(_label_array(pillars, [F.when(c > 0, c) for c in changes]), False)
    least = _extreme(_label_array(pillars, changes), True)
    fell = F.least(*changes) < 0
    down = F.when(least.isNotNull(), F.when(fell, least).otherwise("STABLE"))
    told = j.select(*keys, up.alias("most_improved"), _metric_of(up, False).alias("improved_metric"), down.alias("sharpest_decline"),
                    _metric_of(least, True).alias("declined_metric"))
    return told.withColumn("insight", F.when(F.col("sharpest_decline").isNotNull(), F.format_string(
        "Most improved: %s; sharpest decline: %s.", F.coalesce("most_improved", F.lit("none")), F.col("sharpest_decline"))))


def gpi_scorecard(vs_portfolio: DataFrame, levels: DataFrame) -> DataFrame:
    """Score, tier, both pillars and signed gap to the portfolio for every geography and period."""
    lv = levels.select(F.col("level").alias("_l"), F.col("geo_key").alias("_g"), F.col("month").alias("_m"),
                       "absolute", "trend")
    cond = ((vs_portfolio["level"] == lv["_l"]) & vs_portfolio["geo_key"].eqNullSafe(lv["_g"])
            & (vs_portfolio["month"] == lv["_m"]))
    j = vs_portfolio.join(lv, cond, "left")
    gap = F.col("gpi") - F.col("portfolio_gpi")
    t = tier("GPI", F.col("gpi"))
    return j.select("level", "geo_key", "month", "gpi", t.alias("tier"), "absolute", "trend",
                    gap.alias("gap_to_portfolio"),
                    F.format_string("%s %s: GPI %.1f (%s), %+.1f against the portfolio.", F.col("level"),
                                    F.coalesce(F.col("geo_key").cast("string"), F.lit("all")), F.col("gpi"),
                                    F.coalesce(t, F.lit("unscored")), gap).alias("insight"))


def biggest_spend_waste(scores: DataFrame, entity: str = "VendorKey") -> DataFrame:
    """Per month, the entity with the highest 0.6 x scaled spend + 0.4 x (1 - scaled VPI).

    Scaling is min-max over the month's scored rows with spend, with 0.0001
    added to the range; a tie goes to the greatest entity key.
    """
    s = scores.where(F.col("vpi").isNotNull() & (F.col("spend") > 0))
    by_month = Window.partitionBy("month")
    spend = F.col("spend").cast("double")
    scaled_spend = (spend - F.min(spend).over(by_month)) / (F.max(spend).over(by_month) - F.min(spend).over(by_month)
                                                             + WASTE_RANGE_PAD)
    vpi = F.col("vpi")
    scaled_vpi = (vpi - F.min(vpi).over(by_month)) / (F.max(vpi).over(by_month) - F.min(vpi).over(by_month)
                                                       + WASTE_RANGE_PAD)
    waste = WASTE_SPEND_WEIGHT * scaled_spend + (1 - WASTE_SPEND_WEIGHT) * (1 - scaled_vpi)
    s = s.select("month", entity, "spend", "vpi", waste.alias("waste"))
    best = s.groupBy("month").agg(F.max(F.struct("waste", entity, "spend", "vpi")).alias("b"))
    return best.select("month", F.col(f"b.{entity}").alias(entity), F.col("b.spend").alias("spend"),
                       F.col("b.vpi").alias("vpi"), F.col("b.waste").alias("waste_score"),
                       F.format_string("%s %s spends the most for the least performance (VPI %.1f).",
                                       F.lit(entity), F.col(f"b.{entity}").cast("string"), F.col("b.vpi"))
                       .alias("insight"))


def vendor_to_watch(scores: DataFrame) -> DataFrame:
    """Per month, the vendor whose VPI fell most against the month before; NULL when none fell.

    Needs spend and both scores; a tie goes to the greatest vendor key.
    """
    prev = scores.select("VendorKey", F.add_months("month", 1).alias("month"), F.col("vpi").alias("prior_vpi"))
    j = scores.join(prev, ["VendorKey", "month"], "left").where(
        (F.col("spend") > 0) & F.col("vpi").isNotNull() & F.col("prior_vpi").isNotNull())
    months = scores.select("month").distinct()
    falls = j.where(F.col("vpi") < F.col("prior_vpi")).select(
        "month", "VendorKey", "vpi", "prior_vpi", (F.col("prior_vpi") - F.col("vpi")).alias("fall"))
    best = falls.groupBy("month").agg(F.max(F.struct("fall", "VendorKey", "vpi", "prior_vpi")).alias("b"))
    out = months.join(best, "month", "left")
    return out.select("month", F.col("b.VendorKey").alias("VendorKey"), F.col("b.prior_vpi").alias("prior_vpi"),
                      F.col("b.vpi").alias("vpi"), F.col("b.fall").alias("fall"),
                      F.when(F.col("b.VendorKey").isNotNull(),
                             F.format_string("Vendor %d fell %.1f VPI points.", F.col("b.VendorKey"), F.col("b.fall")))
                      .otherwise("No vendor fell.").alias("insight"))
