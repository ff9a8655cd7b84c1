"""Composite indexes, tiers and insights over the warehouse folder: ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators import indexes as IX
from rentflow.operators import insights as IN
from rentflow.operators import measures as M
from rentflow.operators.calendar import previous_periods
from rentflow.session import materialize
from rentflow.sources.tables import Warehouse


def _periods(spark: SparkSession, root: str, before: bool = False) -> DataFrame:
    """The reporting months, or as many days right before each."""
    months = M.periods_for(Warehouse(spark, root).baseline_property_daily)
    return previous_periods(months) if before else months


def _frame(spark: SparkSession, root: str, before: bool = False) -> DataFrame:
    """The property x month input frame, written once to the checkpoint folder.

    It is one row per property and month, far smaller than the daily facts,
    and every index of a report reads it, so it is computed once per report.
    """
    w = Warehouse(spark, root)
    return materialize(IX.property_month_frame(w.baseline_marketing_daily, w.baseline_property_daily, w.properties, _periods(spark, root, before)))


def opi_score(spark: SparkSession, root: str) -> DataFrame:
    return IX.opi_score(_frame(spark, root))


def phi_operations(spark: SparkSession, root: str) -> DataFrame:
    return IX.phi_operations(_frame(spark, root))


def phi_geo(spark: SparkSession, root: str) -> DataFrame:
    return IX.phi_geo(_frame(spark, root))


def _funnel(spark: SparkSession, root: str, before: bool = False) -> DataFrame:
    w = Warehouse(spark, root)
    return IX.phi_funnel(IX.funnel_frame(w.baseline_marketing_daily, w.baseline_property_daily, _periods(spark, root, before)))


def phi_funnel(spark: SparkSession, root: str) -> DataFrame:
    return _funnel(spark, root)


def _phi(spark: SparkSession, root: str, before: bool = False) -> tuple[DataFrame, DataFrame]:
    frame = _frame(spark, root, before)
    return IX.phi_score(IX.phi_operations(frame), _funnel(spark, root, before), IX.phi_geo(frame)), frame


def phi_score(spark: SparkSession, root: str) -> DataFrame:
    return _phi(spark, root)[0]


def phi_extreme_drivers(spark: SparkSession, root: str) -> DataFrame:
    phi, frame = _phi(spark, root)
    return IN.phi_extreme_drivers(phi, frame)


def phi_movers(spark: SparkSession, root: str) -> DataFrame:
    """Which health pillar of each property rose and fell most against as many days right before."""
    phi, frame = _phi(spark, root)
    return IN.phi_movers(phi, _phi(spark, root, before=True)[0], frame)


def _gpi(spark: SparkSession, root: str, frame: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    pillars = IX.gpi_pillars(frame if frame is not None else _frame(spark, root), _frame(spark, root, before=True))
    return pillars, IX.gpi_levels(pillars, Warehouse(spark, root).properties)


def gpi_absolute(spark: SparkSession, root: str) -> DataFrame:
    return _gpi(spark, root)[0].select("PropertyKey", "month", "absolute")


def gpi_trend(spark: SparkSession, root: str) -> DataFrame:
    return _gpi(spark, root)[0].select("PropertyKey", "month", "trend")


def gpi_score(spark: SparkSession, root: str) -> DataFrame:
    return _gpi(spark, root)[1]


def gpi_rank(spark: SparkSession, root: str) -> DataFrame:
    return IX.gpi_rank(_gpi(spark, root)[1])


def gpi_vs_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return IX.gpi_vs_portfolio(_gpi(spark, root)[1])


def gpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    levels = _gpi(spark, root)[1]
    return IN.gpi_scorecard(IX.gpi_vs_portfolio(levels), levels)


def _vendors(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return IX.vendor_month_frame(w.baseline_marketing_daily, w.properties)


def vendor_peer_scores(spark: SparkSession, root: str) -> DataFrame:
    return IX.vendor_peer_scores(_vendors(spark, root))


def vpi_stage_scores(spark: SparkSession, root: str) -> DataFrame:
    return IX.vpi_stage_scores(_vendors(spark, root)).drop("spend")


def vpi_score(spark: SparkSession, root: str) -> DataFrame:
    """VPI per vendor and month, and spend-weighted across vendors in rows without a vendor."""
    scores = _vendor_scores(spark, root)
    return scores.unionByName(IX.vpi_portfolio(scores), allowMissingColumns=True)


def _vendor_scores(spark: SparkSession, root: str) -> DataFrame:
    return materialize(IX.vpi_score(IX.vpi_stage_scores(_vendors(spark, root))))


def _channel_scores(spark: SparkSession, root: str, vendor_scores: DataFrame) -> DataFrame:
    """Channel VPI: spend-weighted vendor VPI within each channel and month."""
    ch = Warehouse(spark, root).ad_vendors.select("VendorKey", "ChannelKey")
    ok = F.col("vpi").isNotNull() & (F.col("spend") > 0)
    return vendor_scores.join(F.broadcast(ch), "VendorKey").groupBy("ChannelKey", "month").agg(
        F.sum("spend").alias("spend"),
        F.try_divide(F.sum(F.when(ok, F.col("vpi") * F.col("spend"))), F.sum(F.when(ok, F.col("spend")))).cast("double")
        .alias("vpi"))


def biggest_spend_waste(spark: SparkSession, root: str) -> DataFrame:
    scores = _vendor_scores(spark, root)
    vendor = IN.biggest_spend_waste(scores, "VendorKey").select(
        F.lit("VENDOR").alias("level"), "month", F.col("VendorKey").alias("entity_key"), "spend", "vpi",
        "waste_score", "insight")
    channel = IN.biggest_spend_waste(_channel_scores(spark, root, scores), "ChannelKey").select(
        F.lit("CHANNEL").alias("level"), "month", F.col("ChannelKey").alias("entity_key"), "spend", "vpi",
        "waste_score", "insight")
    return vendor.unionByName(channel)


def vendor_to_watch(spark: SparkSession, root: str) -> DataFrame:
    return IN.vendor_to_watch(_vendor_scores(spark, root))


def opi_extreme_components(spark: SparkSession, root: str) -> DataFrame:
    return IN.opi_extreme_components(IX.opi_components(_frame(spark, root)))


def coverage_risk(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    bpd = w.baseline_property_daily
    frame = IX.property_month_frame(w.baseline_marketing_daily, bpd,
                                    bpd.select("PropertyKey").distinct().withColumn("TotalUnits", F.lit(None).cast("int")),
                                    M.periods_for(bpd))
    return IN.coverage_risk(frame)


def velocity_outlook(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    bpd = w.baseline_property_daily
    return IN.velocity_outlook(bpd, w.properties, M.periods_for(bpd))


def index_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Tier labels of every scored property (GPI, OPI) and vendor (VPI) per period."""
    frame = _frame(spark, root)
    gpi = _gpi(spark, root, frame)[0].select(F.lit("GPI").alias("index_name"), F.lit("PROPERTY").alias("entity"),
                                      F.col("PropertyKey").alias("entity_key"), "month",
                                      F.col("gpi").alias("score"))
    opi = IX.opi_score(frame).select(F.lit("OPI").alias("index_name"), F.lit("PROPERTY").alias("entity"),
                                        F.col("PropertyKey").alias("entity_key"), "month",
                                        F.col("opi").alias("score"))
    vpi = _vendor_scores(spark, root).select(F.lit("VPI").alias("index_name"), F.lit("VENDOR").alias("entity"),
                                        F.col("VendorKey").alias("entity_key"), "month",
                                        F.col("vpi").alias("score"))
    u = gpi.unionByName(opi).unionByName(vpi).where(F.col("score").isNotNull())
    label = (F.when(F.col("index_name") == "GPI", IX.tier("GPI", F.col("score")))
             .when(F.col("index_name") == "OPI", IX.tier("OPI", F.col("score")))
             .otherwise(IX.tier("VPI", F.col("score"))))
    return u.withColumn("tier", label)


def framework_indexes(spark: SparkSession, root: str) -> DataFrame:
    """The portfolio, geographic and operations indexes per month from the documented framework weights.

    Portfolio pillars: the portfolio GPI, the mean property OPI and the
    spend-weighted VPI.  The framework leaves the other pillars to its user;
    here reality is the mean operations pillar of portfolio health, influence
    its mean funnel pillar and efficiency the spend-weighted VPI; current is
    the mean occupancy score and future the mean coverage score.
    """
    phi, frame = _phi(spark, root)
    levels = _gpi(spark, root, frame)[1]
    g = levels.where(F.col("level") == "PORTFOLIO").select("month", F.col("gpi").alias("GPI"))
    o = IX.opi_score(frame).groupBy("month").agg(F.avg("opi").alias("OPI"))
    v = IX.vpi_portfolio(_vendor_scores(spark, root)).select("month", F.col("vpi").alias("VPI"))
    health = phi.groupBy("month").agg(F.avg("operations").alias("reality"), F.avg("funnel").alias("influence"))
    units = IX.opi_components(frame).groupBy("month").agg(F.avg("occupancy_score").alias("current"),
                                                          F.avg("coverage_score").alias("future"))
    j = g
    for pillars in (o, v, health, units):
        j = j.join(pillars, "month", "full")
    return IX.framework_indexes(j.withColumn("efficiency", F.col("VPI")))
