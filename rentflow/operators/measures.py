"""Monthly KPI measures over the daily facts.

Every measure aggregates each fact to the target grain first and only then
joins facts together, so ratios are computed from summed parts and no join
multiplies daily rows.  Periods come from :func:`month_periods`; daily rows
reach their period by an equi-join on the month against that small table.

Inputs are the typed daily facts: ``marketing`` (DateKey, PropertyKey,
VendorKey, Spend and the five funnel counts), ``property_daily`` (leasing and
operations counts per property and day) and ``properties``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.parse import key_date, round_half_up
from rentflow.functions.score import safe_div
from rentflow.operators.calendar import (at_period_end, in_periods, month_periods,
                                         properties_by_period, trailing_sums)


def _dated(df: DataFrame) -> DataFrame:
    return df.withColumn("_date", key_date("DateKey"))


def _monthly(df: DataFrame, periods: DataFrame) -> DataFrame:
    return in_periods(_dated(df), "_date", periods)


def _lsum(c: str, alias: str):
    return F.sum(F.col(c).cast("bigint")).alias(alias)


def marketing_spend(marketing: DataFrame, periods: DataFrame) -> DataFrame:
    """Exact total spend per property, vendor and month."""
    return (_monthly(marketing.select("DateKey", "PropertyKey", "VendorKey", "Spend"), periods)
            .groupBy("PropertyKey", "VendorKey", "month")
            .agg(F.sum("Spend").cast("decimal(28,4)").alias("spend")))


def funnel_volumes(marketing: DataFrame, periods: DataFrame) -> DataFrame:
    """Impressions, clicks, visits, leads and leases summed over vendors per property and month."""
    return (_monthly(marketing, periods).groupBy("PropertyKey", "month").agg(
        _lsum("Impressions", "impressions"), _lsum("Clicks", "clicks"), _lsum("Visits", "visits"),
        _lsum("Leads", "leads"), _lsum("Leases", "leases")))


def leasing_actuals(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Recorded leads, visits and new leases per property and month (never mixed with funnel counts)."""
    return (_monthly(property_daily, periods).groupBy("PropertyKey", "month").agg(
        _lsum("Leads", "leads"), _lsum("Visits", "visits"), _lsum("NewLeases", "new_leases")))


def touchpoints(journeys: DataFrame) -> DataFrame:
    """Journey touches per touch vendor and calendar month of the touch."""
    return (journeys.select("VendorKey", F.trunc(F.to_date("TouchTime"), "MM").alias("month"))
            .groupBy("VendorKey", "month").agg(F.count(F.lit(1)).alias("touches")))


def _snapshot(property_daily: DataFrame, periods: DataFrame, cols: list[str]) -> DataFrame:
    return at_period_end(property_daily.select("DateKey", "PropertyKey", *cols), "DateKey",
                         periods).drop("DateKey")


def _fact_properties(property_daily: DataFrame) -> DataFrame:
    return property_daily.select("PropertyKey").distinct()


def unit_snapshot(property_daily: DataFrame, properties: DataFrame, periods: DataFrame) -> DataFrame:
    """Occupied, vacant, available and scheduled move-in units on each period's last day.

    A property without a row on that exact day gets NULLs, never an earlier value.
    """
    grid = properties_by_period(properties.select("PropertyKey", "TotalUnits"),
                                periods.select("month"))
    snap = _snapshot(property_daily, periods,
                     ["OccupiedUnits", "VacantUnits", "AvailableUnits", "ScheduledMoveIns"])
    return grid.join(snap, ["PropertyKey", "month"], "left").select(
        "PropertyKey", "month",
        F.col("OccupiedUnits").alias("occupied"), F.col("VacantUnits").alias("vacant"),
        F.col("AvailableUnits").alias("available"),
        F.col("ScheduledMoveIns").alias("scheduled_move_ins"),
        F.col("TotalUnits").alias("total_units"))


def occupancy_rates(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Occupied and vacant over occupied + vacant at period end (not over total units)."""
    grid = properties_by_period(_fact_properties(property_daily), periods.select("month"))
    snap = _snapshot(property_daily, periods, ["OccupiedUnits", "VacantUnits"])
    j = grid.join(snap, ["PropertyKey", "month"], "left")
    tot = F.col("OccupiedUnits") + F.col("VacantUnits")
    return j.select("PropertyKey", "month",
                    safe_div(F.col("OccupiedUnits"), tot).alias("occupancy"),
                    safe_div(F.col("VacantUnits"), tot).alias("vacancy"))


def _spend_clicks(marketing: DataFrame, periods: DataFrame) -> DataFrame:
    return (_monthly(marketing.select("DateKey", "PropertyKey", "Spend", "Clicks"), periods)
            .groupBy("PropertyKey", "month")
            .agg(F.sum("Spend").alias("spend"), _lsum("Clicks", "clicks")))


def cost_metrics(marketing: DataFrame, property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Spend per actual lead, visit and lease, and per funnel click, per property and month."""
    acts = leasing_actuals(property_daily, periods)
    j = _spend_clicks(marketing, periods).join(acts, ["PropertyKey", "month"], "full")
    spend = F.coalesce(F.col("spend"), F.lit(0))
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return j.select("PropertyKey", "month",
                    safe_div(spend, z("leads")).alias("cost_per_lead"),
                    safe_div(spend, z("visits")).alias("cost_per_visit"),
                    safe_div(spend, z("new_leases")).alias("cost_per_lease"),
                    safe_div(spend, z("clicks")).alias("cost_per_click"))


def conversion_rates(marketing: DataFrame, periods: DataFrame) -> DataFrame:
    """Click-through, click-to-visit, visit-to-lead and lead-to-lease from the funnel."""
    v = funnel_volumes(marketing, periods)
    return v.select("PropertyKey", "month",
                    safe_div(F.col("clicks"), F.col("impressions")).alias("ctr"),
                    safe_div(F.col("visits"), F.col("clicks")).alias("click_to_visit"),
                    safe_div(F.col("leads"), F.col("visits")).alias("visit_to_lead"),
                    safe_div(F.col("leases"), F.col("leads")).alias("lead_to_lease"))


def _period_leases(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    return (_monthly(property_daily.select("DateKey", "PropertyKey", "NewLeases"), periods)
            .groupBy("PropertyKey", "month").agg(_lsum("NewLeases", "leases")))


def sell_rate(property_daily: DataFrame, properties: DataFrame, periods: DataFrame) -> DataFrame:
    """Leases / total units x 30 / days in the (clipped) period."""
    grid = properties_by_period(properties.select("PropertyKey", "TotalUnits"),
                                periods.select("month", "days"))
    j = grid.join(_period_leases(property_daily, periods), ["PropertyKey", "month"], "left")
    leases = F.coalesce(F.col("leases"), F.lit(0))
    rate = F.when(F.col("TotalUnits") != 0,
                  F.try_divide(leases.cast("double"), F.col("TotalUnits")) * 30.0 / F.col("days"))
    return j.select("PropertyKey", "month", rate.alias("sell_rate"))


def move_factor(property_key) -> F.Column:
    """The fixed move-out factor ``0.92 + ((key x 37) mod 51) / 1000`` as an exact decimal."""
    return (F.lit(0.92).cast("decimal(10,4)")
            + (F.pmod(property_key * 37, F.lit(51)).cast("decimal(10,4)") / F.lit(1000)))


def estimated_moves(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Move-ins = round(0.95 x leases) and move-outs = round(move-ins x factor), both half up."""
    l = _period_leases(property_daily, periods)
    mi = round_half_up(F.col("leases").cast("decimal(20,0)") * F.lit(0.95).cast("decimal(4,2)"))
    l = l.withColumn("move_ins", mi.cast("bigint"))
    mo = round_half_up(F.col("move_ins").cast("decimal(20,0)") * move_factor(F.col("PropertyKey")))
    return l.select("PropertyKey", "month", "move_ins", mo.cast("bigint").alias("move_outs"))


def forward_coverage(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Expirations in the period; 60-day expirations, scheduled move-ins and coverage at period end."""
    grid = properties_by_period(_fact_properties(property_daily), periods.select("month"))
    exp = (_monthly(property_daily.select("DateKey", "PropertyKey", "LeaseExpirations"), periods)
           .groupBy("PropertyKey", "month").agg(_lsum("LeaseExpirations", "expirations")))
    snap = _snapshot(property_daily, periods, ["LeaseExpirations_Next60D", "ScheduledMoveIns_Next60D"])
    j = grid.join(exp, ["PropertyKey", "month"], "left").join(snap, ["PropertyKey", "month"], "left")
    return j.select(
        "PropertyKey", "month", "expirations",
        F.col("LeaseExpirations_Next60D").alias("expiring_60d"),
        F.col("ScheduledMoveIns_Next60D").alias("scheduled_60d"),
        safe_div(F.col("ScheduledMoveIns_Next60D"), F.col("LeaseExpirations_Next60D")).alias("coverage"))


def trailing_30(property_daily: DataFrame, periods: DataFrame, values: list[str]) -> DataFrame:
    """Per property and period, sums of ``values`` over the 30 days ending at the period end."""
    anchors = periods.select(F.col("end").alias("anchor"), "month")
    sums = trailing_sums(property_daily.select("DateKey", "PropertyKey", *values), "DateKey",
                         anchors.select("anchor"), ["PropertyKey"], values)
    return sums.join(F.broadcast(anchors), "anchor").drop("anchor")


def trailing_leases(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """New leases in the 30 days ending at each period end, reaching before the period when needed."""
    grid = properties_by_period(_fact_properties(property_daily), periods.select("month"))
    t = trailing_30(property_daily, periods, ["NewLeases"])
    return grid.join(t, ["PropertyKey", "month"], "left").select(
        "PropertyKey", "month",
        F.coalesce(F.col("NewLeases").cast("bigint"), F.lit(0).cast("bigint")).alias("trailing_leases"))


def _estimated_move_ins(leases):
    return round_half_up(leases.cast("decimal(20,0)") * F.lit(0.95).cast("decimal(4,2)"))


def vacancy_fill(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """min(1, m / (m + ready)) with m = round(0.95 x period leases); NULL under 3 ready units."""
    grid = properties_by_period(_fact_properties(property_daily), periods.select("month"))
    snap = _snapshot(property_daily, periods, ["AvailableUnits"])
    j = (grid.join(_period_leases(property_daily, periods), ["PropertyKey", "month"], "left")
         .join(snap, ["PropertyKey", "month"], "left"))
    m = _estimated_move_ins(F.coalesce(F.col("leases"), F.lit(0))).cast("double")
    ready = F.col("AvailableUnits")
    fill = F.when(ready.isNotNull() & (ready >= 3), F.least(F.lit(1.0), F.try_divide(m, m + ready)))
    return j.select("PropertyKey", "month", fill.alias("vacancy_fill"))


def absorption_days(property_daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Ready units over the trailing 30-day daily move-in pace, capped at 180; NULL without move-ins."""
    grid = properties_by_period(_fact_properties(property_daily), periods.select("month"))
    snap = _snapshot(property_daily, periods, ["AvailableUnits"])
    t = trailing_30(property_daily, periods, ["MoveIns"])
    j = (grid.join(snap, ["PropertyKey", "month"], "left")
         .join(t, ["PropertyKey", "month"], "left"))
    mi = F.coalesce(F.col("MoveIns"), F.lit(0))
    days = F.when((mi != 0) & F.col("AvailableUnits").isNotNull(),
                  F.least(F.lit(180.0), F.try_divide(F.col("AvailableUnits"), mi / 30.0)))
    return j.select("PropertyKey", "month", days.alias("absorption_days"))


def geo_rollup(marketing: DataFrame, property_daily: DataFrame, properties: DataFrame,
               periods: DataFrame) -> DataFrame:
    """Spend, leases and cost per lease at property, market, region and portfolio level.

    Facts are summed per property and month first; the levels are grouping
    sets over those small sums, so each rate is recomputed from its own level's
    totals.  A property missing from the dimension counts only in the portfolio.
    """
    spend = (_monthly(marketing.select("DateKey", "PropertyKey", "Spend"), periods)
             .groupBy("PropertyKey", "month").agg(F.sum("Spend").alias("spend")))
    leases = _period_leases(property_daily, periods)
    per_prop = spend.join(leases, ["PropertyKey", "month"], "full")
    dims = properties.select("PropertyKey", "MarketKey", "RegionKey", F.lit(True).alias("_known"))
    j = per_prop.join(dims, "PropertyKey", "left").select(
        F.when(F.col("_known"), F.col("PropertyKey")).alias("pk"),
        F.col("MarketKey").cast("bigint").alias("mk"),
        F.col("RegionKey").cast("bigint").alias("rk"),
        "month",
        F.coalesce(F.col("spend"), F.lit(0)).alias("spend"),
        F.coalesce(F.col("leases"), F.lit(0)).alias("leases"))
    g = j.groupingSets([["pk", "month"], ["mk", "month"], ["rk", "month"], ["month"]],
                       "pk", "mk", "rk", "month").agg(
        F.sum("spend").alias("spend"), F.sum("leases").alias("leases"),
        F.grouping_id().alias("_gid"))
    # grouping_id bits (pk, mk, rk, month): a 1 marks a column rolled up.
    level = (F.when(F.col("_gid") == 0b0110, "PROPERTY").when(F.col("_gid") == 0b1010, "MARKET")
             .when(F.col("_gid") == 0b1100, "REGION").otherwise("PORTFOLIO"))
    geo = F.coalesce(F.col("pk"), F.col("mk"), F.col("rk"))
    out = g.select(level.alias("level"), geo.alias("geo_key"), "month",
                   F.col("spend").cast("decimal(28,4)").alias("spend"),
                   F.col("leases").cast("bigint").alias("leases"))
    out = out.where((F.col("level") == "PORTFOLIO") | F.col("geo_key").isNotNull())
    return out.withColumn("cost_per_lease", safe_div(F.col("spend"), F.col("leases")))


def period_over_period(property_daily: DataFrame) -> DataFrame:
    """New leases per property against the previous calendar month, with change and direction."""
    monthly = (property_daily.select("PropertyKey", F.trunc(key_date("DateKey"), "MM").alias("month"),
                                     "NewLeases")
               .groupBy("PropertyKey", "month").agg(_lsum("NewLeases", "leases")))
    first_month = monthly.agg(F.min("month")).first()[0]
    prev = monthly.select("PropertyKey", F.add_months("month", 1).alias("month"),
                          F.col("leases").alias("_prev"))
    j = monthly.join(prev, ["PropertyKey", "month"], "left")
    prior = F.when(F.col("month") != F.lit(first_month), F.coalesce(F.col("_prev"), F.lit(0)))
    j = j.withColumn("prior", prior.cast("bigint"))
    change = (F.col("leases") - F.col("prior")).cast("bigint")
    return j.select(
        "PropertyKey", "month", "leases", "prior", change.alias("change"),
        safe_div(change, F.col("prior")).alias("pct_change"),
        F.when(F.col("prior").isNull(), F.lit(None).cast("string"))
        .when(change > 0, "UP").when(change < 0, "DOWN").otherwise("FLAT").alias("direction"))


def funnel_monthly(marketing: DataFrame, top: int = 6) -> DataFrame:
    """The vendors with the best lead-to-lease rate, leases capped at leads per property-vendor-month."""
    m = (marketing.select("PropertyKey", "VendorKey", F.trunc(key_date("DateKey"), "MM").alias("month"),
                          "Leads", "Leases")
         .groupBy("PropertyKey", "VendorKey", "month")
         .agg(_lsum("Leads", "leads"), _lsum("Leases", "leases"))
         .withColumn("leases", F.least("leases", "leads")))
    v = (m.groupBy("VendorKey").agg(F.sum("leads").alias("leads"), F.sum("leases").alias("leases"))
         .where(F.col("leads") > 0)
         .withColumn("rate", F.try_divide(F.col("leases"), F.col("leads"))))
    ranked = v.orderBy(F.desc("rate"), F.asc("VendorKey")).limit(top)
    w = Window.orderBy(F.desc("rate"), F.asc("VendorKey"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "VendorKey",
                         F.col("leads").cast("bigint").alias("leads"),
                         F.col("leases").cast("bigint").alias("leases"), "rate")


def highest_cost_market(marketing: DataFrame, property_daily: DataFrame, properties: DataFrame,
                        periods: DataFrame) -> DataFrame:
    """Per period, the market with the highest cost per lease; a tie goes to the greatest name."""
    names = properties.select("PropertyKey", F.col("MarketName").alias("market_name"))
    spend = (_monthly(marketing.select("DateKey", "PropertyKey", "Spend"), periods)
             .join(names, "PropertyKey").groupBy("market_name", "month")
             .agg(F.sum("Spend").alias("spend")))
    leases = (_period_leases(property_daily, periods).join(names, "PropertyKey")
              .groupBy("market_name", "month").agg(F.sum("leases").alias("leases")))
    j = spend.join(leases, ["market_name", "month"], "full").where(F.col("leases") > 0)
    j = j.withColumn("cost_per_lease",
                     F.try_divide(F.coalesce(F.col("spend"), F.lit(0)).cast("double"), F.col("leases")))
    best = j.groupBy("month").agg(F.max(F.struct("cost_per_lease", "market_name")).alias("b"))
    return best.select("month", F.col("b.market_name").alias("market_name"),
                       F.col("b.cost_per_lease").alias("cost_per_lease"))


def periods_for(property_daily: DataFrame) -> DataFrame:
    """Reporting periods of the daily property fact (months clipped to its span)."""
    return month_periods(property_daily, "DateKey")
