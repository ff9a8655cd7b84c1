"""Monthly KPI reports over the warehouse folder: one function per report, ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentflow.operators import calendar as C
from rentflow.operators import measures as M
from rentflow.sources.tables import Warehouse


def _setup(spark: SparkSession, root: str):
    w = Warehouse(spark, root)
    bpd = w.baseline_property_daily
    return w, bpd, M.periods_for(bpd)


def marketing_spend(spark: SparkSession, root: str) -> DataFrame:
    w, _, p = _setup(spark, root)
    return M.marketing_spend(w.baseline_marketing_daily, p)


def funnel_volumes(spark: SparkSession, root: str) -> DataFrame:
    w, _, p = _setup(spark, root)
    return M.funnel_volumes(w.baseline_marketing_daily, p)


def leasing_actuals(spark: SparkSession, root: str) -> DataFrame:
    _, bpd, p = _setup(spark, root)
    return M.leasing_actuals(bpd, p)


def touchpoints(spark: SparkSession, root: str) -> DataFrame:
    return M.touchpoints(Warehouse(spark, root).journey_touches)


def unit_snapshot(spark: SparkSession, root: str) -> DataFrame:
    w, bpd, p = _setup(spark, root)
    return M.unit_snapshot(bpd, w.properties, p)


def occupancy_rates(spark: SparkSession, root: str) -> DataFrame:
    _, bpd, p = _setup(spark, root)
    return M.occupancy_rates(bpd, p)


def cost_metrics(spark: SparkSession, root: str) -> DataFrame:
    w, bpd, p = _setup(spark, root)
    return M.cost_metrics(w.baseline_marketing_daily, bpd, p)


def conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    w, _, p = _setup(spark, root)
    return M.conversion_rates(w.baseline_marketing_daily, p)


def sell_rate(spark: SparkSession, root: str) -> DataFrame:
    w, bpd, p = _setup(spark, root)
    return M.sell_rate(bpd, w.properties, p)


def estimated_moves(spark: SparkSession, root: str) -> DataFrame:
    _, bpd, p = _setup(spark, root)
    return M.estimated_moves(bpd, p)


def forward_coverage(spark: SparkSession, root: str) -> DataFrame:
    _, bpd, p = _setup(spark, root)
    return M.forward_coverage(bpd, p)


def trailing_leases(spark: SparkSession, root: str) -> DataFrame:
    _, bpd, p = _setup(spark, root)
    return M.trailing_leases(bpd, p)


def vacancy_fill(spark: SparkSession, root: str) -> DataFrame:
    _, bpd, p = _setup(spark, root)
    return M.vacancy_fill(bpd, p)


def absorption_days(spark: SparkSession, root: str) -> DataFrame:
    _, bpd, p = _setup(spark, root)
    return M.absorption_days(bpd, p)


def geo_rollup(spark: SparkSession, root: str) -> DataFrame:
    w, bpd, p = _setup(spark, root)
    return M.geo_rollup(w.baseline_marketing_daily, bpd, w.properties, p)


def period_over_period(spark: SparkSession, root: str) -> DataFrame:
    return M.period_over_period(Warehouse(spark, root).baseline_property_daily)


def funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    return M.funnel_monthly(Warehouse(spark, root).baseline_marketing_daily)


def highest_cost_market(spark: SparkSession, root: str) -> DataFrame:
    w, bpd, p = _setup(spark, root)
    return M.highest_cost_market(w.baseline_marketing_daily, bpd, w.properties, p)


def build_calendar(spark: SparkSession, root: str) -> DataFrame:
    return C.build_calendar(Warehouse(spark, root).baseline_property_daily)
