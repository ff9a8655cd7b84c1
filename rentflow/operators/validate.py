"""Gate checks and sanity statistics over the canonical baseline and the property dimension.

Each check is one aggregation at the grain it reports (date, property or
market), so the work is a single partial aggregate per check, independent
of how large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.functions.parse import date_key, key_date

MOVEIN_TOLERANCE = 0.05
MOVEIN_WARN_SHARE = 0.10


def validate_publish(property_daily: DataFrame, touches: DataFrame,
                     tolerance: float = MOVEIN_TOLERANCE, warn_share: float = MOVEIN_WARN_SHARE) -> DataFrame:
    """Per business date: two blocking checks and a move-in warning, one row each."""
    per_date = property_daily.groupBy("DateKey").agg(
        F.count_if(F.col("AttributedNewLeases") > F.col("NewLeases")).alias("attr"),
        F.count_if(F.abs(F.col("MoveIns") - F.col("NewLeases")) > F.col("NewLeases") * F.lit(tolerance))
        .alias("gap"),
        F.count(F.lit(1)).alias("props"))
    no_lease = (touches.where((F.col("Converted") == 1) & F.col("LeaseDate").isNull())
                .groupBy(date_key(F.to_date("TouchTime")).alias("DateKey"))
                .agg(F.count(F.lit(1)).alias("nolease")))
    j = per_date.join(no_lease, "DateKey", "left").fillna(0, ["nolease"])
    checks = F.array(
        F.struct(F.lit("ATTR_OVER_ACTUAL").alias("check"), F.col("attr").cast("bigint").alias("rows"),
                 F.when(F.col("attr") > 0, "BLOCK").otherwise("PASS").alias("status")),
        F.struct(F.lit("CONVERTED_NO_LEASE_DATE").alias("check"), F.col("nolease").cast("bigint").alias("rows"),
                 F.when(F.col("nolease") > 0, "BLOCK").otherwise("PASS").alias("status")),
        F.struct(F.lit("MOVEIN_LEASE_GAP").alias("check"), F.col("gap").cast("bigint").alias("rows"),
                 F.when(F.col("gap") > F.col("props") * F.lit(warn_share), "WARN").otherwise("PASS").alias("status")))
    return j.select("DateKey", F.explode(checks).alias("c")).select("DateKey", "c.check", "c.rows", "c.status")


def validate_property_dim(properties: DataFrame) -> DataFrame:
    """Properties with non-positive units, or a market name or region differing from their market's usual pair."""
    pairs = properties.groupBy("MarketKey", "MarketName", "RegionKey").agg(F.count(F.lit(1)).alias("_n"))
    canon = pairs.groupBy("MarketKey").agg(
        F.min(F.struct((-F.col("_n")).alias("n"), F.col("MarketName").alias("name"),
                       F.col("RegionKey").alias("region"))).alias("_best"))
    canon = canon.select("MarketKey", F.col("_best.name").alias("_cname"), F.col("_best.region").alias("_cregion"))
    j = properties.join(canon, "MarketKey", "left")
    issues = F.array_compact(F.array(
        F.when(F.coalesce(F.col("TotalUnits") <= 0, F.lit(True)), F.lit("NONPOSITIVE_UNITS")),
        F.when(~(F.col("MarketName").eqNullSafe(F.col("_cname")) & F.col("RegionKey").eqNullSafe(F.col("_cregion"))),
               F.lit("MARKET_MISMATCH"))))
    return j.select("PropertyKey", F.explode(issues).alias("issue"))


def validate_ops(property_daily: DataFrame, properties: DataFrame) -> DataFrame:
    """Per property: days, capacity breaches, negative vacancy, idle-day share and peak ratios."""
    units = properties.select("PropertyKey", "TotalUnits")
    j = property_daily.join(units, "PropertyKey", "left")
    cov = F.when(F.col("LeaseExpirations_Next60D") > 0,
                 F.try_divide(F.col("ScheduledMoveIns_Next60D").cast("double"),
                              F.col("LeaseExpirations_Next60D").cast("double")))
    attr = F.when(F.col("NewLeases") > 0, F.try_divide(F.col("AttributedNewLeases"), F.col("NewLeases")))
    return j.groupBy("PropertyKey").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("OccupiedUnits") > F.col("TotalUnits")).alias("over_capacity"),
        F.count_if(F.col("VacantUnits") < 0).alias("negative_vacancy"),
        (F.count_if(F.col("MoveIns") == 0) / F.count(F.lit(1))).alias("zero_movein_share"),
        F.max(cov).alias("peak_coverage"),
        F.max(attr).alias("peak_attribution"))


def validate_date_coverage(property_daily: DataFrame) -> DataFrame:
    """Property-days missing inside the horizon from the first to the last date of the table.

    The horizon's two end dates are one small aggregate; each property then
    expands to the horizon's dates (a bounded calendar), and the present rows
    are removed with an anti join on (property, date).
    """
    lo, hi = property_daily.agg(F.min("DateKey"), F.max("DateKey")).first()
    props = property_daily.select("PropertyKey").distinct()
    grid = props.select("PropertyKey", F.explode(F.sequence(key_date(F.lit(lo)), key_date(F.lit(hi)))).alias("_d"))
    grid = grid.select("PropertyKey", date_key("_d").alias("DateKey"))
    return grid.join(property_daily.select("PropertyKey", "DateKey"), ["PropertyKey", "DateKey"], "left_anti")


def validate_row_counts(written: DataFrame, stored: DataFrame, minimum: int = 1,
                        canonical_source: int = 1) -> DataFrame:
    """Per table, source and date: rows written against rows stored, with a status.

    ``written`` and ``stored`` both have ``(table_name, DataSource, DateKey,
    rows)``.  Canonical rows must match exactly (else ROW_COUNT_MISMATCH);
    other sources only need at least ``minimum`` stored rows (else BELOW_MINIMUM).
    """
    keys = ["table_name", "DataSource", "DateKey"]
    j = written.withColumnRenamed("rows", "rows_written").join(
        stored.withColumnRenamed("rows", "rows_stored"), keys, "full")
    w = F.coalesce(F.col("rows_written"), F.lit(0))
    s = F.coalesce(F.col("rows_stored"), F.lit(0))
    status = (F.when(F.col("DataSource") == canonical_source,
                     F.when(w == s, "OK").otherwise("ROW_COUNT_MISMATCH"))
              .otherwise(F.when(s >= minimum, "OK").otherwise("BELOW_MINIMUM")))
    return j.select(*keys, w.cast("bigint").alias("rows_written"), s.cast("bigint").alias("rows_stored"),
                    status.alias("status"))
