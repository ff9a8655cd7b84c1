"""Publishing the canonical baseline as source-1 gold facts, after gate checks.

A date publishes only when it passes its gates; a failing date yields no
rows at all.  Gold facts are partitioned by ``(DataSource, DateKey)`` so a
publish replaces exactly the dates it owns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.parse import date_key, key_date
from rentflow.operators import attribution as A
from rentflow.operators.ranking import rank_within

CANONICAL_SOURCE = 1

# Funnel stage keys of the wide baseline columns, in stage order.
FUNNEL_STAGES = (("Impressions", 1), ("Clicks", 2), ("Visits", 3), ("Leads", 4), ("Leases", 5))

LEASING_COLUMNS = ("Leads", "Visits", "NewLeases", "AttributedNewLeases")
OPS_COLUMNS = ("OccupiedUnits", "VacantUnits", "AvailableUnits", "MoveIns", "MoveOuts", "LeaseExpirations",
               "ScheduledMoveIns", "LeaseExpirations_Next60D", "ScheduledMoveIns_Next60D")


def unpivot_funnel(marketing: DataFrame, data_source: int = CANONICAL_SOURCE, carry: tuple[str, ...] = ()) -> DataFrame:
    """Five stage rows per wide funnel row, each with the ``carry`` columns; a NULL count becomes 0."""
    ids = ["DateKey", "PropertyKey", "VendorKey", *carry]
    wide = marketing.select(*ids, *[F.col(c).alias(str(k)) for c, k in FUNNEL_STAGES])
    long = wide.unpivot(ids, [str(k) for _, k in FUNNEL_STAGES], "FunnelStageKey", "MetricValue")
    return long.select("DateKey", "PropertyKey", "VendorKey", F.col("FunnelStageKey").cast("int"),
                       F.coalesce(F.col("MetricValue"), F.lit(0)).cast("int").alias("MetricValue"), *carry,
                       F.lit(data_source).cast("int").alias("DataSource"))


def failed_gates(property_daily: DataFrame) -> DataFrame:
    """``(DateKey, gate, rows)`` for every date that fails a publish gate."""
    return (property_daily.where(F.col("AttributedNewLeases") > F.col("NewLeases"))
            .groupBy("DateKey").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("gate", F.lit("ATTR_OVER_ACTUAL")).select("DateKey", "gate", "rows"))


def passing(df: DataFrame, gates: DataFrame) -> DataFrame:
    """Rows of ``df`` whose date passed every gate (an anti join on the failing dates)."""
    return df.join(F.broadcast(gates.select("DateKey").distinct()), "DateKey", "left_anti")


def gold_funnel(marketing: DataFrame, property_daily: DataFrame) -> DataFrame:
    """Gold funnel rows of passing dates, each carrying its key's baseline spend."""
    return passing(unpivot_funnel(marketing, carry=("Spend",)), failed_gates(property_daily))


def gold_spend(marketing: DataFrame, property_daily: DataFrame) -> DataFrame:
    return passing(marketing.select("DateKey", "PropertyKey", "VendorKey", "Spend"),
                   failed_gates(property_daily)).withColumn("DataSource", F.lit(CANONICAL_SOURCE))


def gold_leasing(property_daily: DataFrame) -> DataFrame:
    return passing(property_daily.select("DateKey", "PropertyKey", *LEASING_COLUMNS),
                   failed_gates(property_daily)).withColumn("DataSource", F.lit(CANONICAL_SOURCE))


def gold_ops(property_daily: DataFrame) -> DataFrame:
    return passing(property_daily.select("DateKey", "PropertyKey", *OPS_COLUMNS),
                   failed_gates(property_daily)).withColumn("DataSource", F.lit(CANONICAL_SOURCE))


def undated_leases(touches: DataFrame) -> DataFrame:
    """``(DateKey, gate, rows)`` for every date with a converted touch that lacks its lease date."""
    undated = touches.where((F.col("Converted") == 1) & F.col("LeaseDate").isNull())
    return undated.groupBy(date_key(F.to_date("TouchTime")).alias("DateKey")).agg(F.count(F.lit(1)).alias("rows")).select(
        "DateKey", F.lit("LEASE_DATE_MISSING").alias("gate"), "rows")


def gold_journeys(touches: DataFrame, vendors: DataFrame) -> DataFrame:
    """Every touch with its number in the prospect's whole journey and its share of the lease.

    Credit goes to the touches that attribution keeps, by time decay; all
    others have none.  Dates that fail their gate are left out last, so that
    the numbers and credits of the other dates don't depend on them.
    """
    numbered = rank_within(touches, ["ProspectKey"], ["TouchTime", "VendorKey", "FunnelStageKey", "PropertyKey"], "TouchNumber")
    # A journey may hold a large share of all touches, so its size is counted apart and joined.
    sizes = numbered.groupBy("ProspectKey").agg(F.count(F.lit(1)).cast("int").alias("_size"))
    eligible = A.eligible_journey_touches(numbered).select("ProspectKey", F.col("TouchNumber").alias("_at"), "DaysBeforeLease")
    kept = A.with_time_decay(A.compress(eligible, ["_at"])).select(
        "ProspectKey", F.col("_at").alias("TouchNumber"), F.round("decay_credit", 6).alias("_credit"),
        (F.col("TouchNumber") == F.col("TotalTouches")).alias("_last"))
    whole = numbered.join(sizes, "ProspectKey").join(kept, ["ProspectKey", "TouchNumber"], "left").join(
        F.broadcast(vendors.select("VendorKey", "ChannelKey")), "VendorKey", "left")
    day = F.to_date("TouchTime")
    rows = whole.select(
        "ProspectKey", F.col("TouchNumber").cast("int"), F.col("_size").alias("TotalTouches"), "PropertyKey", date_key(day).alias("DateKey"),
        "VendorKey", F.col("ChannelKey").cast("int"), F.col("FunnelStageKey").cast("int"),
        F.when(F.col("Converted") == 1, F.datediff("LeaseDate", day)).alias("DaysBeforeLease"), date_key("LeaseDate").alias("LeaseDateKey"),
        F.col("Converted").cast("int"), F.coalesce("_credit", F.lit(0)).cast("decimal(18,6)").alias("AttributedCredit"),
        F.when(F.col("_last"), 1).otherwise(0).alias("IsDirectCredit"), F.when(~F.col("_last"), 1).otherwise(0).alias("IsAssistedCredit"),
        "LeaseValueAnnual", F.lit(CANONICAL_SOURCE).alias("DataSource"))
    return passing(rows, undated_leases(touches))


def slice_counts(marketing: DataFrame, property_daily: DataFrame, touches: DataFrame) -> DataFrame:
    """Rows per dataset and date, each dataset sliced on its own date column."""
    return (marketing.groupBy(key_date("DateKey").alias("date")).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("dataset", F.lit("baseline_marketing_daily"))
            .unionByName(property_daily.groupBy(key_date("DateKey").alias("date")).agg(F.count(F.lit(1)).alias("rows"))
                         .withColumn("dataset", F.lit("baseline_property_daily")))
            .unionByName(touches.groupBy(F.to_date("TouchTime").alias("date")).agg(F.count(F.lit(1)).alias("rows"))
                         .withColumn("dataset", F.lit("journey_touches")))
            .select("dataset", "date", "rows"))


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, DataSource, DateKey, rows)`` of a gold fact."""
    return df.groupBy("DataSource", "DateKey").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "table_name", F.lit(table_name)).select("table_name", "DataSource", "DateKey", "rows")


def dedup_by_key(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table: rows, distinct primary keys, and the rows keeping one per key would drop.

    One aggregation per table on its key, combined map-side, so a repeated
    key costs a partial count rather than a sort of its rows.
    """
    out = None
    for name, (df, keys) in tables.items():
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        c = per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("keys")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.col("keys").cast("bigint"),
            (F.col("rows") - F.col("keys")).cast("bigint").alias("dropped"))
        out = c if out is None else out.unionByName(c)
    return out
