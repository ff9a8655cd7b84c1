"""Publishing the baseline to gold, daily slices and recounts: ``(spark, root)`` plus the jobs that write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.functions.parse import key_date
from rentflow.operators import publish as PB
from rentflow.operators.validate import validate_row_counts as compare_counts
from rentflow.plans.gold import FACT_LAYOUTS, store
from rentflow.plans.run_log import recorded_run
from rentflow.session import materialize, work_dir
from rentflow.sources.tables import Warehouse


def unpivot_funnel(spark: SparkSession, root: str) -> DataFrame:
    return PB.unpivot_funnel(Warehouse(spark, root).baseline_marketing_daily)


def publish_canonical(spark: SparkSession, root: str) -> DataFrame:
    """The gold funnel and spend rows that publishing the baseline writes, passing dates only."""
    w = Warehouse(spark, root)
    return PB.gold_funnel(w.baseline_marketing_daily, w.baseline_property_daily)


def slice_daily(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return PB.slice_counts(w.baseline_marketing_daily, w.baseline_property_daily, w.journey_touches)


def write_slices(spark: SparkSession, root: str, target: str) -> None:
    """Write each canonical dataset under ``target``, partitioned by its own slice date."""
    w = Warehouse(spark, root)
    for name, df in (("baseline_marketing_daily", w.baseline_marketing_daily.withColumn("date", key_date("DateKey"))),
                     ("baseline_property_daily", w.baseline_property_daily.withColumn("date", key_date("DateKey"))),
                     ("journey_touches", w.journey_touches.withColumn("date", F.to_date("TouchTime")))):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(
            f"{target}/{name}")


def _publish(spark: SparkSession, facts: dict[str, DataFrame], gates: DataFrame, target: str, prefix: str) -> DataFrame:
    """Replace source 1's published dates of each fact, then compare rows written with rows stored.

    A date that fails its gate isn't published; what an earlier publish
    stored for it stays until the date passes again.
    """
    written = stored = None
    for name, df in facts.items():
        df = materialize(df)
        store(spark, prefix, target, name, df.withColumn("run_date", key_date("DateKey")), PB.CANONICAL_SOURCE)
        source = spark.table(f"{prefix}_{name}").where(F.col("DataSource") == PB.CANONICAL_SOURCE)
        out, back = PB.row_counts(df, name), PB.row_counts(source.join(df.select("DateKey").distinct(), "DateKey", "left_semi"), name)
        written, stored = (out, back) if written is None else (written.unionByName(out), stored.unionByName(back))
    held = gates.select(F.lit("publish_gate").alias("table_name"), F.lit(PB.CANONICAL_SOURCE).alias("DataSource"), "DateKey",
                        F.lit(0).cast("bigint").alias("rows_written"), F.col("rows").cast("bigint").alias("rows_stored"),
                        F.concat(F.lit("FAILED_"), F.col("gate")).alias("status"))
    return materialize(compare_counts(written, stored).unionByName(held))


def _nights_log(log: DataFrame) -> DataFrame:
    """What a publish did per date, for the run log: PARTIAL where a gate held the date back."""
    failed = F.col("table_name") == "publish_gate"
    return log.groupBy(key_date("DateKey").alias("run_date")).agg(
        F.when(F.max(failed), "PARTIAL").otherwise("SUCCESS").alias("status"),
        F.sum(F.when(failed, F.col("rows_stored")).otherwise(F.col("rows_written"))).alias("extracted"),
        F.sum(F.when(failed, 0).otherwise(F.col("rows_stored"))).alias("loaded"), F.sum(F.when(failed, F.col("rows_stored")).otherwise(0)).alias("quarantined"))


def publish_job(spark: SparkSession, root: str, target: str, prefix: str = "gold", run_id: str = "publish") -> DataFrame:
    """Publish passing dates of the baseline to four gold tables under ``target`` and recount them.

    The tables are those the nightly loads also write.  Only the published
    dates of source 1 are replaced, so republishing a date is idempotent and other
    sources and dates are untouched.  Returns the recount log per table and
    date (rows written against rows stored), with failed gates as rows of
    their own.
    """
    w = Warehouse(spark, root)
    bmd, bpd = w.baseline_marketing_daily, w.baseline_property_daily
    nights = [r[0] for r in bpd.select(key_date("DateKey")).distinct().collect()]
    with recorded_run(spark, prefix, target, "publish", run_id, nights) as run:
        log = _publish(spark, {"fact_marketing_spend_daily": PB.gold_spend(bmd, bpd),
                               "fact_marketing_funnel_daily": PB.gold_funnel(bmd, bpd),
                               "fact_leasing_daily": PB.gold_leasing(bpd),
                               "fact_property_ops_daily": PB.gold_ops(bpd)}, PB.failed_gates(bpd), target, prefix)
        run.count(_nights_log(log))
    return log


def publish_journeys_job(spark: SparkSession, touches: DataFrame, vendors: DataFrame, target: str, prefix: str = "gold",
                         run_id: str = "journeys") -> DataFrame:
    """Publish the prospect journeys to the gold journey fact; returns the recount log with the dates held back."""
    nights = [r[0] for r in touches.select(F.to_date("TouchTime")).distinct().collect()]
    with recorded_run(spark, prefix, target, "journeys", run_id, nights) as run:
        log = _publish(spark, {"fact_prospect_journey": PB.gold_journeys(touches, vendors)}, PB.undated_leases(touches), target, prefix)
        run.count(_nights_log(log))
    return log


def publish_journeys(spark: SparkSession, root: str) -> DataFrame:
    """The gold journey fact as a publish into a fresh work folder stores it."""
    w = Warehouse(spark, root)
    target = work_dir(spark, "journeys")
    prefix = "journeys_" + target.rsplit("-", 1)[-1]
    publish_journeys_job(spark, w.journey_touches, w.ad_vendors, target, prefix)
    columns = [f.split()[0] for f in FACT_LAYOUTS["fact_prospect_journey"].split(", ")]
    return spark.table(f"{prefix}_fact_prospect_journey").select(*columns, "DataSource")


def validate_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish into a fresh work folder and compare stored with written rows per table and date."""
    target = work_dir(spark, "publish")
    prefix = "gold_" + target.rsplit("-", 1)[-1]
    return _materialized(spark, publish_job(spark, root, target, prefix), f"{target}/_recount")


def _materialized(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Rows each canonical dataset would drop when keeping one row per primary key."""
    w = Warehouse(spark, root)
    return PB.dedup_by_key({
        "baseline_marketing_daily": (w.baseline_marketing_daily, ["DateKey", "PropertyKey", "VendorKey"]),
        "baseline_property_daily": (w.baseline_property_daily, ["DateKey", "PropertyKey"]),
        "journey_touches": (w.journey_touches, ["ProspectKey", "TouchTime", "VendorKey", "FunnelStageKey"]),
    })
