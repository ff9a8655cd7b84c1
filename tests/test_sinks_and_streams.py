"""Writes: upserts and scope replacement on Parquet tables, streaming loads, and the CSV readers."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from compare import diff
from rentflow.sources.bronze import scan_bronze
from rentflow.streaming import loads as S

FACT = "run_date date, DateKey int, PropertyKey long, VendorKey long, Spend decimal(18,4), DataSource int"


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _land(raw, landing, nights):
    raw.where(F.col("run_date").isin(nights)).write.mode("append").partitionBy("run_date").parquet(landing)


def test_bronze_scan_reads_dated_folders_and_skips_hidden_files(spark, tmp_path):
    root = tmp_path / "bronze"
    for night in ("2025-06-01", "2025-06-02"):
        folder = root / "spend" / night
        folder.mkdir(parents=True)
        stamp = night.replace("-", "")
        (folder / f"zillow_leads_{stamp}.csv").write_text('Property,Spend\n"PROP00001, main","$1,000.00"\nPROP00002,\n')
        (folder / f"_zillow_leads_{stamp}.csv").write_text("Property,Spend\nPROP00009,1\n")
    df = scan_bronze(spark, str(root), "spend", "zillow_leads")
    rows = sorted((r.run_date.isoformat(), r.source_file, r.Property, r.Spend) for r in df.collect())
    assert rows[0] == ("2025-06-01", "zillow_leads_20250601.csv", "PROP00001, main", "$1,000.00")
    assert len(rows) == 4 and all(r[2] != "PROP00009" for r in rows)


def test_spend_stream_sums_a_night_over_files_of_different_batches(spark, sf001, tmp_path):
    # Made-up export rows: two files of one night and vendor, and one rejected row.
    raw = spark.read.parquet(f"{sf001}/spend_exports.parquet")
    props = spark.read.parquet(f"{sf001}/properties.parquet").where("IsActive = 1")
    code = f"PROP{props.first().PropertyKey:05d}"
    landing, name = str(tmp_path / "landing"), _name("s_files")
    for file, spend, ref in (("a.csv", "10", code), ("b.csv", "5", code), ("c.csv", "7", "none")):
        cells = {"run_date": dt.date(2025, 7, 1), "source": "zillow_leads", "source_file": file,
                 "report_date": "07/01/2025", "property_ref": ref, "spend": spend}
        row = spark.createDataFrame([tuple(cells.get(c) for c in raw.columns)], raw.schema)
        row.write.mode("append").partitionBy("run_date").parquet(landing)
        S.stream_spend_load(spark, landing, raw.schema, props, name, str(tmp_path / "fact"), str(tmp_path / "ckpt"))
    assert [float(r.Spend) for r in spark.table(name).collect()] == [15.0]
    assert [r.reason for r in spark.table(f"{name}_quarantine").collect()] == ["INVALID_PROPERTY"]
