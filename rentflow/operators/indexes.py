"""Composite 0-100 indexes: operations (OPI), portfolio health (PHI), geography (GPI) and vendors (VPI).

All indexes are column arithmetic over one small frame per entity and
period, built once: facts are aggregated to property x month (or vendor x
month) first, snapshots are taken by an equi-join on the period's last day,
and trailing thirty-day sums use the bucketed anchor join of
:func:`trailing_sums`.  Nothing here touches daily rows twice.

``band(x, lo, hi)`` scales onto 0-100 and clamps; ``inv`` mirrors it for
measures where lower is better.  Where an index treats a missing input as
zero it says so, and the frame keeps the missing input as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.score import band, inv, null_count, safe_div, wavg
from rentflow.operators.calendar import at_period_end, in_periods, properties_by_period, trailing_sums
from rentflow.functions.parse import key_date, round_half_up
from rentflow.operators.ranking import rank_within

# OPI: weight, scale and anchors of each component, in formula order.
OPI_COMPONENTS = (
    ("occupancy", 0.20, "band", 0.605, 0.933),
    ("ready_share", 0.10, "inv", 0.067, 0.395),
    ("absorption_days", 0.15, "inv", 20.56, 166.2),
    ("coverage", 0.20, "band", 0.45, 0.95),
    ("velocity", 0.15, "band", 0.0073, 0.0536),
    ("net_absorption", 0.10, "band", -0.8115, 0.0483),
)
OPI_SLA_DAYS = 60
OPI_SLA_BONUS = 10.0
ABSORPTION_CAP = 180.0
SLA_COST_PER_LEASE = 1200

PHI_WEIGHTS = {"operations": 0.35, "funnel": 0.35, "geo": 0.30}

# GPI absolute pillar: weight, scale and anchors per input.
GPI_ABSOLUTE = (
    ("cost_per_lease", 24, "inv", 150, 2000),
    ("cost_per_lead", 20, "inv", 10, 200),
    ("sla", 16, "pct", None, None),
    ("vacancy_fill", 16, "pct", None, None),
    ("sell_rate", 14, "band", 0.02, 0.5),
    ("ready_share", 10, "inv", 0.067, 0.395),
)
# GPI trend pillar: weight and whether a rise is bad (costs).
GPI_TREND = (
    ("leases", 24, False),
    ("cost_per_lease", 20, True),
    ("cost_per_lead", 20, True),
    ("net_absorption", 20, False),
    ("velocity", 16, False),
)
GPI_WEIGHTS = (0.60, 0.40)

# VPI stages: metric, weight inside the stage, and whether lower is better.
VPI_STAGES = {
    "awareness": (("impressions", 0.25, False), ("ctr", 0.25, False), ("cost_per_click", 0.25, True),
                  ("click_to_visit", 0.25, False)),
    "consideration": (("visits", 0.33, False), ("cost_per_visit", 0.34, True), ("visit_to_lead", 0.33, False)),
    "evaluation": (("leads", 0.33, False), ("cost_per_lead", 0.34, True), ("lead_to_lease", 0.33, False)),
    "conversion": (("leases", 0.33, False), ("cost_per_lease", 0.34, True), ("sell_rate", 0.33, False)),
}
VPI_STAGE_WEIGHTS = {"awareness": 0.15, "consideration": 0.20, "evaluation": 0.25, "conversion": 0.40}
PEER_STEPS = ((1.0, 100), (0.75, 75), (0.5, 50), (0.25, 25))

# Tier cut-offs (inclusive lower bounds) and labels per index.
TIERS = {
    "GPI": ((88.5, "Excellent"), (83.0, "Good"), (76.7, "Average"), (73.4, "Below Average"), (None, "Critical")),
    "OPI": ((86.3, "Excellent"), (79.3, "Good"), (60.0, "Average"), (49.2, "Below Average"), (None, "Critical")),
    "VPI": ((75.0, "Elite"), (60.0, "Strong"), (48.0, "Moderate"), (35.0, "Underperforming"), (None, "Critical")),
}

# Documented framework weights over supplied pillar scores.
FRAMEWORK_WEIGHTS = {
    "PHI": {"GPI": 0.45, "OPI": 0.30, "VPI": 0.25},
    "GPI": {"reality": 0.40, "influence": 0.35, "efficiency": 0.25},
    "OPI": {"current": 0.60, "future": 0.40},
}


def _scale(kind: str, x: Column, lo, hi) -> Column:
    if kind == "band":
        return band(x, lo, hi)
    if kind == "inv":
        return inv(x, lo, hi)
    return x * F.lit(100.0)


def _sum_long(c: str, alias: str) -> Column:
    return F.sum(F.col(c).cast("bigint")).alias(alias)


def property_month_frame(marketing: DataFrame, property_daily: DataFrame, properties: DataFrame,
                         periods: DataFrame) -> DataFrame:
    """One row per property of the dimension and reporting period with every index input.

    Period sums (leases, leads, visits, move-ins and -outs, spend and funnel
    counts), the period-end snapshot and trailing thirty-day sums, joined on
    ``(PropertyKey, month)``.  Sums over no rows are 0; snapshot fields of a
    missing snapshot row are NULL.
    """
    grid = properties_by_period(properties.select("PropertyKey", "TotalUnits"),
                                periods.select("month", "start", "end", "days"))
    bpd = property_daily.withColumn("_date", key_date("DateKey"))
    pd_sums = in_periods(bpd, "_date", periods).groupBy("PropertyKey", "month").agg(
        _sum_long("NewLeases", "leases"), _sum_long("Leads", "leads"), _sum_long("Visits", "visits"),
        _sum_long("MoveIns", "move_ins"), _sum_long("MoveOuts", "move_outs"))
    mk = in_periods(marketing.withColumn("_date", key_date("DateKey")), "_date", periods)
    mk_sums = mk.groupBy("PropertyKey", "month").agg(
        F.sum("Spend").alias("spend"), _sum_long("Impressions", "impressions"), _sum_long("Clicks", "clicks"),
        _sum_long("Visits", "funnel_visits"), _sum_long("Leads", "funnel_leads"),
        _sum_long("Leases", "funnel_leases"))
    snap = at_period_end(property_daily.select(
        "DateKey", "PropertyKey", "OccupiedUnits", "VacantUnits", "AvailableUnits",
        "LeaseExpirations_Next60D", "ScheduledMoveIns_Next60D"), "DateKey", periods).drop("DateKey")
    anchors = periods.select(F.col("end").alias("anchor"), "month")
    t30 = trailing_sums(property_daily.select("DateKey", "PropertyKey", "NewLeases", "MoveIns"), "DateKey",
                        anchors.select("anchor"), ["PropertyKey"], ["NewLeases", "MoveIns"])
    t30 = t30.join(F.broadcast(anchors), "anchor").select(
        "PropertyKey", "month", F.col("NewLeases").cast("bigint").alias("leases_30"),
        F.col("MoveIns").cast("bigint").alias("move_ins_30"))
    keys = ["PropertyKey", "month"]
    j = (grid.join(pd_sums, keys, "left").join(mk_sums, keys, "left").join(snap, keys, "left")
         .join(t30, keys, "left"))
    zero = ["leases", "leads", "visits", "move_ins", "move_outs", "impressions", "clicks", "funnel_visits",
            "funnel_leads", "funnel_leases", "leases_30", "move_ins_30"]
    j = j.fillna(0, zero).withColumn("spend", F.coalesce(F.col("spend"), F.lit(0).cast("decimal(28,4)")))
    return with_derived_inputs(j)


def with_derived_inputs(f: DataFrame) -> DataFrame:
    """Adds the ratios every index reads, NULL where a division is undefined."""
    units = F.col("TotalUnits")
    occ_den = F.col("OccupiedUnits") + F.col("VacantUnits")
    ready = F.col("AvailableUnits")
    mi30 = F.col("move_ins_30")
    est_move_ins = round_half_up(F.col("leases").cast("decimal(20,0)") * F.lit(0.95).cast("decimal(4,2)")).cast("double")
    cpl = safe_div(F.col("spend"), F.col("leases"))
    return f.select(
        "*",
        safe_div(F.col("OccupiedUnits"), occ_den).alias("occupancy"),
        safe_div(ready, units).alias("ready_share"),
        F.when((mi30 != 0) & ready.isNotNull(), F.least(F.lit(ABSORPTION_CAP), F.try_divide(ready, mi30 / 30.0)))
        .alias("absorption_days"),
        safe_div(F.col("ScheduledMoveIns_Next60D"), F.col("LeaseExpirations_Next60D")).alias("coverage"),
        safe_div(F.col("leases_30"), units).alias("velocity"),
        safe_div(F.col("move_ins") - F.col("move_outs"), units).alias("net_absorption"),
        cpl.alias("cost_per_lease"),
        safe_div(F.col("spend"), F.col("leads")).alias("cost_per_lead"),
        safe_div(F.col("leases"), F.col("leads")).alias("lead_to_lease"),
        (F.try_divide(F.col("leases"), units) * 30.0 / F.col("days")).alias("sell_rate"),
        F.when(cpl.isNotNull(), F.when(cpl <= SLA_COST_PER_LEASE, 1.0).otherwise(0.0)).alias("sla"),
        F.when(ready.isNotNull() & (ready >= 3),
               F.least(F.lit(1.0), F.try_divide(est_move_ins, est_move_ins + ready))).alias("vacancy_fill"))


def opi_components(frame: DataFrame) -> DataFrame:
    """The seven unweighted 0-100 OPI terms; a missing input counts as 0, as the index does."""
    cols = [_scale(kind, F.coalesce(F.col(name), F.lit(0.0)), lo, hi).alias(f"{name}_score")
            for name, _, kind, lo, hi in OPI_COMPONENTS]
    sla = F.when(F.coalesce(F.col("absorption_days"), F.lit(0.0)) <= OPI_SLA_DAYS, 100.0).otherwise(0.0)
    return frame.select("*", *cols, sla.alias("sla_score"))


def opi_score(frame: DataFrame) -> DataFrame:
    """OPI 0-110 per property and period, with the number of inputs that were missing."""
    c = opi_components(frame)
    total = None
    for name, weight, *_ in OPI_COMPONENTS:
        term = F.col(f"{name}_score") * F.lit(weight)
        total = term if total is None else total + term
    total = total + F.col("sla_score") / 100.0 * OPI_SLA_BONUS
    missing = null_count([F.col(name) for name, *_ in OPI_COMPONENTS])
    return c.select("PropertyKey", "month", total.alias("opi"), missing.alias("missing_inputs"))


def phi_operations(frame: DataFrame) -> DataFrame:
    """Operations pillar: mean of four bands; NULL when occupancy, absorption or velocity is."""
    terms = [band(F.col("occupancy"), 0.5, 0.95), inv(F.col("absorption_days"), 15, 90),
             band(F.col("velocity"), 0.02, 0.2), band(F.coalesce(F.col("net_absorption"), F.lit(0.0)), -0.1, 0.1)]
    mean = (terms[0] + terms[1] + terms[2] + terms[3]) / 4.0
    ok = F.col("occupancy").isNotNull() & F.col("absorption_days").isNotNull() & F.col("velocity").isNotNull()
    return frame.select("PropertyKey", "month", F.when(ok, mean).alias("pillar"))


def phi_geo(frame: DataFrame) -> DataFrame:
    """Geographic-marketing pillar on actuals; NULL when cost per lease, sell rate or conversion is."""
    cpl, sell, l2l = F.col("cost_per_lease"), F.col("sell_rate"), F.col("lead_to_lease")
    p = (0.25 * inv(cpl, 150, 2000) + 0.20 * band(sell, 0.02, 0.5) + 0.20 * band(l2l, 0, 0.15)
         + 0.20 * band(F.col("leases").cast("double"), 200, 4000) + 0.15 * band(F.col("sla"), 0, 1))
    ok = cpl.isNotNull() & sell.isNotNull() & l2l.isNotNull()
    return frame.select("PropertyKey", "month", F.when(ok, p).alias("pillar"))


def funnel_frame(marketing: DataFrame, property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Funnel inputs per property and period present in either fact."""
    mk = in_periods(marketing.withColumn("_date", key_date("DateKey")), "_date", periods).groupBy(
        "PropertyKey", "month").agg(F.sum("Spend").alias("spend"), _sum_long("Leases", "funnel_leases"),
                                    _sum_long("Visits", "funnel_visits"))
    pd = in_periods(property_daily.withColumn("_date", key_date("DateKey")), "_date", periods).groupBy(
        "PropertyKey", "month").agg(_sum_long("NewLeases", "leases"), _sum_long("Leads", "leads"))
    return mk.join(pd, ["PropertyKey", "month"], "full")


def phi_funnel(funnel: DataFrame) -> DataFrame:
    """Marketing-funnel pillar; NULL when conversion or cost per lease is undefined."""
    l2l = safe_div(F.col("leases"), F.col("leads"))
    cpl = safe_div(F.col("spend"), F.col("funnel_leases"))
    cpv = safe_div(F.col("spend"), F.col("funnel_visits"))
    p = (0.25 * band(l2l, 0.03, 0.15) + 0.25 * inv(cpl, 150, 2000)
         + 0.20 * band(F.col("funnel_leases").cast("double"), 0, 2000)
         + 0.15 * inv(F.coalesce(cpv, F.lit(0.0)), 5, 50)
         + 0.15 * band(F.col("funnel_visits").cast("double"), 1000, 50000))
    return funnel.select("PropertyKey", "month", F.when(l2l.isNotNull() & cpl.isNotNull(), p).alias("pillar"))


def phi_score(operations: DataFrame, funnel: DataFrame, geo: DataFrame,
              weights: dict[str, float] = PHI_WEIGHTS) -> DataFrame:
    """PHI: weighted mean of the three pillars over those present, with each pillar."""
    keys = ["PropertyKey", "month"]
    j = (operations.withColumnRenamed("pillar", "operations")
         .join(funnel.withColumnRenamed("pillar", "funnel"), keys, "full")
         .join(geo.withColumnRenamed("pillar", "geo"), keys, "full"))
    score = wavg([(F.col(k), w) for k, w in weights.items()])
    return j.select(*keys, "operations", "funnel", "geo", score.alias("phi"))


def _trend(now: Column, prior: Column, cost: bool) -> Column:
    change = F.try_divide(now - prior, F.abs(prior))
    change = -change if cost else change
    return F.when(prior != 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.5 + change)))


def gpi_pillars(frame: DataFrame, previous: DataFrame) -> DataFrame:
    """Absolute and trend pillars and the property GPI per period.

    ``previous`` has the same inputs over as many days right before each
    period.  An input that was 0 or missing then has no trend.
    """
    absolute = wavg([(_scale(kind, F.col(name), lo, hi), float(w)) for name, w, kind, lo, hi in GPI_ABSOLUTE])
    prior = previous.select("PropertyKey", "month", *[F.col(name).cast("double").alias(f"prior_{name}") for name, *_ in GPI_TREND])
    t = frame.join(prior, ["PropertyKey", "month"], "left")
    trend = wavg([(_trend(F.col(c).cast("double"), F.col(f"prior_{c}"), cost), float(w)) for c, w, cost in GPI_TREND]) * 100.0
    t = t.select("PropertyKey", "month", absolute.alias("absolute"), trend.alias("trend"))
    a, b = GPI_WEIGHTS
    score = (F.when(F.col("absolute").isNotNull() & F.col("trend").isNotNull(),
                    a * F.col("absolute") + b * F.col("trend"))
             .otherwise(F.coalesce(F.col("absolute"), F.col("trend"))))
    return t.withColumn("gpi", score)


def gpi_levels(pillars: DataFrame, properties: DataFrame) -> DataFrame:
    """GPI and pillars at property, market, region and portfolio level: plain means of property values."""
    geo = properties.select("PropertyKey", F.col("MarketKey").cast("bigint").alias("mk"),
                            F.col("RegionKey").cast("bigint").alias("rk"))
    j = pillars.join(geo, "PropertyKey").withColumnRenamed("PropertyKey", "pk")
    g = j.groupingSets([["pk", "month"], ["mk", "month"], ["rk", "month"], ["month"]], "pk", "mk", "rk", "month").agg(
        F.avg("absolute").alias("absolute"), F.avg("trend").alias("trend"), F.avg("gpi").alias("gpi"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0b0110, "PROPERTY").when(F.col("_gid") == 0b1010, "MARKET")
             .when(F.col("_gid") == 0b1100, "REGION").otherwise("PORTFOLIO"))
    return g.select(level.alias("level"), F.coalesce("pk", "mk", "rk").alias("geo_key"), "month",
                    "absolute", "trend", "gpi")


def gpi_rank(levels: DataFrame) -> DataFrame:
    """Dense descending rank among all entities of a level per period; NULL scores get no rank.

    A dense rank is the position among the distinct scores, so the distinct
    scores of each level and period are numbered with the range-partitioned
    exact numbering (no single task sorts a level holding every property)
    and joined back on the score.
    """
    ent = levels.where(F.col("level") != "PORTFOLIO").select("level", "geo_key", "month", "gpi")
    scores = ent.where(F.col("gpi").isNotNull()).select("level", "month", "gpi").distinct()
    ranked = rank_within(scores, ["level", "month"], [F.desc("gpi")], name="rank")
    return ent.join(ranked, ["level", "month", "gpi"], "left").select(
        "level", "geo_key", "month", "gpi", F.col("rank").cast("int").alias("rank"))


def gpi_vs_portfolio(levels: DataFrame) -> DataFrame:
    """Each geography's GPI minus the mean of market scores, with the unfiltered portfolio score."""
    bench = levels.groupBy("month").agg(
        F.avg(F.when(F.col("level") == "MARKET", F.col("gpi"))).alias("market_mean"),
        F.max(F.when(F.col("level") == "PORTFOLIO", F.col("gpi"))).alias("portfolio_gpi"))
    return levels.join(F.broadcast(bench), "month").select(
        "level", "geo_key", "month", "gpi", (F.col("gpi") - F.col("market_mean")).alias("vs_market_mean"),
        "portfolio_gpi")


def tier(index: str, score: Column) -> Column:
    """The tier label of ``score`` under ``index``'s inclusive lower cut-offs; NULL stays NULL."""
    expr = None
    for cut, label in TIERS[index]:
        cond = F.lit(True) if cut is None else score >= cut
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(score.isNotNull(), expr)


def vendor_month_frame(marketing: DataFrame, properties: DataFrame) -> DataFrame:
    """Vendor funnel, spend and derived ratios per calendar month, over all properties."""
    units = properties.select("PropertyKey", "TotalUnits")
    m = marketing.withColumn("month", F.trunc(key_date("DateKey"), "MM"))
    v = m.groupBy("VendorKey", "month").agg(
        F.sum("Spend").alias("spend"), _sum_long("Impressions", "impressions"), _sum_long("Clicks", "clicks"),
        _sum_long("Visits", "visits"), _sum_long("Leads", "leads"), _sum_long("Leases", "leases"),
        F.min("DateKey").alias("_d0"), F.max("DateKey").alias("_d1"))
    vp = m.select("VendorKey", "month", "PropertyKey").distinct().join(units, "PropertyKey").groupBy(
        "VendorKey", "month").agg(F.sum(F.col("TotalUnits").cast("bigint")).alias("units"))
    v = v.join(vp, ["VendorKey", "month"], "left")
    days = F.datediff(F.last_day("month"), F.col("month")) + 1
    return v.select(
        "VendorKey", "month", "spend", "impressions", "clicks", "visits", "leads", "leases",
        safe_div(F.col("clicks"), F.col("impressions")).alias("ctr"),
        safe_div(F.col("spend"), F.col("clicks")).alias("cost_per_click"),
        safe_div(F.col("visits"), F.col("clicks")).alias("click_to_visit"),
        safe_div(F.col("spend"), F.col("visits")).alias("cost_per_visit"),
        safe_div(F.col("leads"), F.col("visits")).alias("visit_to_lead"),
        safe_div(F.col("spend"), F.col("leads")).alias("cost_per_lead"),
        safe_div(F.col("leases"), F.col("leads")).alias("lead_to_lease"),
        safe_div(F.col("spend"), F.col("leases")).alias("cost_per_lease"),
        F.when(F.col("units") > 0, F.try_divide(F.col("leases"), F.col("units")) * 30.0 / days).alias("sell_rate"))


def peer_score(value: Column, mean: Column, lower_is_better: bool = False) -> tuple[Column, Column]:
    """``(ratio, score)`` of a value against the mean of all vendors, in 25-point steps."""
    ratio = safe_div(mean, value) if lower_is_better else safe_div(value, mean)
    ratio = F.when(mean != 0, ratio)
    expr = None
    for cut, pts in PEER_STEPS:
        expr = F.when(ratio >= cut, pts) if expr is None else expr.when(ratio >= cut, pts)
    return ratio, F.when(ratio.isNotNull(), expr.otherwise(0)).cast("int")


def vendor_peer_scores(vendors: DataFrame, metric: str = "impressions", lower_is_better: bool = False) -> DataFrame:
    """Ratio of each vendor's monthly metric to the mean over vendors with rows that month, and its score."""
    mean = F.avg(F.col(metric).cast("double")).over(Window.partitionBy("month"))
    ratio, score = peer_score(F.col(metric).cast("double"), mean, lower_is_better)
    return vendors.select("VendorKey", "month", ratio.alias("ratio"), score.alias("score"))


def vpi_stage_scores(vendors: DataFrame) -> DataFrame:
    """Four stage scores per vendor and month from twelve peer-scored metrics.

    A NULL metric score counts as 0 and weights are not rescaled; a stage is
    NULL only when all of its metrics are.  The peer means are one window
    per month over the vendors (a dozen rows), never over facts.
    """
    by_month = Window.partitionBy("month")
    scored = vendors
    for stage in VPI_STAGES.values():
        for metric, _, lower in stage:
            mean = F.avg(F.col(metric).cast("double")).over(by_month)
            _, s = peer_score(F.col(metric).cast("double"), mean, lower)
            scored = scored.withColumn(f"{metric}_peer", s)
    out = []
    for name, stage in VPI_STAGES.items():
        total = None
        for metric, w, _ in stage:
            t = F.coalesce(F.col(f"{metric}_peer").cast("double"), F.lit(0.0)) * F.lit(w)
            total = t if total is None else total + t
        any_score = F.greatest(*[F.col(f"{m}_peer").isNotNull() for m, *_ in stage])
        out.append(F.when(any_score, total).alias(name))
    return scored.select("VendorKey", "month", "spend", *out)


def vpi_score(stages: DataFrame) -> DataFrame:
    """VPI per vendor and month: weighted mean of the stages present."""
    score = wavg([(F.col(s), w) for s, w in VPI_STAGE_WEIGHTS.items()])
    return stages.select("VendorKey", "month", "spend", *VPI_STAGE_WEIGHTS, score.alias("vpi"))


def vpi_portfolio(scores: DataFrame) -> DataFrame:
    """Spend-weighted VPI over scored vendors with positive spend, per month, and all vendors' spend."""
    ok = F.col("vpi").isNotNull() & (F.col("spend") > 0)
    return scores.groupBy("month").agg(
        F.sum("spend").cast(scores.schema["spend"].dataType).alias("spend"),
        F.try_divide(F.sum(F.when(ok, F.col("vpi") * F.col("spend"))), F.sum(F.when(ok, F.col("spend")))).cast("double")
        .alias("vpi"))


def framework_indexes(pillars: DataFrame) -> DataFrame:
    """``pillars`` with ``<name>_index`` for each framework: the weighted mean of its pillars present."""
    return pillars.select("*", *[wavg([(F.col(p), w) for p, w in weights.items()]).alias(f"{name}_index")
                                 for name, weights in FRAMEWORK_WEIGHTS.items()])
