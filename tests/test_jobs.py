"""Load jobs that write: reruns give the same tables, dry runs write nothing."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from compare import diff
from rentflow.operators import identity as ID
from rentflow.plans import jobs
from rentflow.plans.publish import publish_job
from rentflow.sources.tables import Warehouse

NOW = dt.datetime(2025, 10, 1, 6, 0)


def _prefix():
    return "t" + uuid.uuid4().hex[:8]


def _snapshot(spark, names):
    return {n: spark.table(n).collect() for n in names}


def test_crm_load_rerun_is_idempotent_and_dry_run_writes_nothing(spark, data_dir, tmp_path):
    w = Warehouse(spark, str(data_dir / "sf0.001"))
    target, prefix = str(tmp_path / "gold"), _prefix()
    dry = jobs.crm_load_job(spark, w, target, prefix, NOW, "r0", dry_run=True)
    assert not list(tmp_path.iterdir())
    first = jobs.crm_load_job(spark, w, target, prefix, NOW, "r1")
    names = [f"{prefix}_{n}" for n in first]
    before = _snapshot(spark, names)
    jobs.crm_load_job(spark, w, target, prefix, NOW, "r1")
    after = _snapshot(spark, names)
    for n in names:
        assert not diff(before[n], after[n]), n
    assert not diff(dry["fact_leasing_daily"].collect(),
                    spark.table(f"{prefix}_fact_leasing_daily").select(*dry["fact_leasing_daily"].columns).collect())
    outcomes = spark.table(f"{prefix}_silver_processed")
    quarantined = spark.table(f"{prefix}_silver_quarantine").withColumnRenamed("record_id", "lead_id")
    assert quarantined.join(outcomes.where(F.col("outcome") == "QUARANTINED"), ["run_date", "lead_id"],
                            "left_anti").count() == 0


def test_publish_recount_matches_and_republish_is_idempotent(spark, data_dir, tmp_path):
    root, target, prefix = str(data_dir / "sf0.001"), str(tmp_path / "gold"), _prefix()
    log = publish_job(spark, root, target, prefix).collect()
    assert all(r.status == "OK" or r.status.startswith("FAILED_") for r in log)
    first = spark.table(f"{prefix}_fact_marketing_funnel_daily").count()
    publish_job(spark, root, target, prefix).collect()
    assert spark.table(f"{prefix}_fact_marketing_funnel_daily").count() == first


def _spend_row(spark, raw, **cells):
    """A made-up export row with the columns of ``raw``."""
    return spark.createDataFrame([tuple(cells.get(c) for c in raw.columns)], raw.schema)


def test_loads_share_gold_tables_in_any_order_and_a_rerun_leaves_only_its_rows(spark, data_dir, tmp_path):
    root, target, prefix = str(data_dir / "sf0.001"), str(tmp_path / "gold"), _prefix()
    w = Warehouse(spark, root)
    jobs.ops_load_job(spark, w.ops_snapshots, w.properties, target, prefix, NOW, "o1")
    publish_job(spark, root, target, prefix).collect()
    night = dt.date(2025, 7, 1)
    good = _spend_row(spark, w.spend_exports, run_date=night, source="zillow_leads", source_file="a.csv",
                      report_date="07/01/2025", property_ref="PROP00001", spend="10")
    bad = good.withColumn("property_ref", F.lit("none"))
    spend = spark.createDataFrame([], w.baseline_marketing_daily.schema)
    for raw in (good, bad):
        jobs.spend_load_job(spark, raw, w.properties, spend, target, prefix, NOW, "s1",
                            clock=lambda: NOW + dt.timedelta(seconds=90))
        stored = spark.table(f"{prefix}_fact_marketing_spend_daily")
        assert stored.where("DataSource = 3").count() == (1 if raw is good else 0)
    jobs.crm_load_job(spark, w, target, prefix, NOW, "c1")
    sources = {name: {r[0] for r in spark.table(f"{prefix}_{name}").select("DataSource").distinct().collect()}
               for name in ("fact_marketing_spend_daily", "fact_property_ops_daily", "fact_leasing_daily")}
    assert sources == {"fact_marketing_spend_daily": {1}, "fact_property_ops_daily": {1, 4}, "fact_leasing_daily": {1, 2}}
    assert spark.table(f"{prefix}_silver_quarantine").where("pipeline = 'spend'").count() == 1
    run = spark.table(f"{prefix}_pipeline_runs").where("pipeline = 'spend'").collect()
    assert [(r.status, r.duration_seconds, r.quarantined) for r in run] == [("FAILED", 90, 1)]


def test_master_pointers_survive_the_next_night(spark):
    schema = "SourceId string, ProspectKey long, FirstSeen date, LastSeen date"
    night = dt.date(2025, 7, 1)
    seen = spark.createDataFrame([("a", 1, night, night), ("b", 2, night, night)], schema)
    first = ID.master_pointers(seen, spark.createDataFrame([("b", "a")], "lead_id string, master_id string"))
    second = ID.master_pointers(ID.upsert_prospects(first.select(*seen.columns), seen), ID.stored_pointers(first))
    assert sorted((r.SourceId, r.IsMaster, r.MasterProspectKey) for r in second.collect()) == [("a", 1, 1), ("b", 0, 1)]
