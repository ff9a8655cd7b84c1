"""Leasing-fact checks and adjustments over the daily property baseline.

Everything here is grouped by property and calendar month (or by day), so
a window never holds more than one property's month of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.parse import key_date

COVERAGE_LOW = 0.60
COVERAGE_HIGH = 0.80


def attribution_coverage(property_daily: DataFrame, low: float = COVERAGE_LOW,
                         high: float = COVERAGE_HIGH) -> DataFrame:
    """Attributed over all new leases per property and calendar month, with a band status."""
    m = property_daily.groupBy("PropertyKey", F.trunc(key_date("DateKey"), "MM").alias("month")).agg(
        F.sum(F.col("NewLeases").cast("bigint")).alias("leases"),
        F.sum(F.col("AttributedNewLeases").cast("bigint")).alias("attributed"))
    cov = F.try_divide(F.col("attributed"), F.col("leases"))
    m = m.withColumn("coverage", cov)
    status = (F.when(F.col("coverage").isNull(), F.lit(None).cast("string"))
              .when(F.col("coverage") < low, "LOW").when(F.col("coverage") > high, "HIGH").otherwise("OK"))
    return m.select("PropertyKey", "month", "leases", "attributed", "coverage", status.alias("status"))


def rebalance_attribution(property_daily: DataFrame) -> DataFrame:
    """Attributed leases capped at actual leases, the excess moved to the month's days with most spare room.

    Within a property-month, days are ordered by spare room (descending)
    then date; each takes ``min(spare, max(0, excess - spare of the days
    before it))``.  What cannot fit is dropped, so no day exceeds its leases.
    """
    d = property_daily.select("DateKey", "PropertyKey", "NewLeases", "AttributedNewLeases",
                              F.trunc(key_date("DateKey"), "MM").alias("_month"))
    capped = F.least("AttributedNewLeases", "NewLeases")
    d = d.withColumn("_capped", capped).withColumn("_spare", F.col("NewLeases") - F.col("_capped"))
    group = Window.partitionBy("PropertyKey", "_month")
    d = d.withColumn("_excess", F.sum(F.greatest(F.col("AttributedNewLeases") - F.col("NewLeases"), F.lit(0)))
                     .over(group))
    before = group.orderBy(F.desc("_spare"), F.asc("DateKey")).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_prior", F.coalesce(F.sum("_spare").over(before), F.lit(0)))
    add = F.least(F.col("_spare"), F.greatest(F.lit(0), F.col("_excess") - F.col("_prior")))
    return d.select("DateKey", "PropertyKey", "NewLeases",
                    (F.col("_capped") + add).cast("int").alias("AttributedNewLeases"))


def attribution_conflicts(property_daily: DataFrame) -> DataFrame:
    """Property-days whose attributed leases exceed actual leases, with the excess."""
    return property_daily.where(F.col("AttributedNewLeases") > F.col("NewLeases")).select(
        "DateKey", "PropertyKey", "NewLeases", "AttributedNewLeases",
        (F.col("AttributedNewLeases") - F.col("NewLeases")).cast("int").alias("excess"),
        F.lit("ATTR_CONFLICT").alias("flag_type"))
