"""Delivery gaps on hand-built deliveries, and the flat (undated-folder) bronze layout."""

import datetime as dt
from rentflow.sources.bronze import scan_bronze

D1, D2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)


def test_flat_layout_takes_the_night_from_the_file_name(spark, tmp_path):
    folder = tmp_path / "bronze" / "ops"
    folder.mkdir(parents=True)
    (folder / "yardi_ops_export_20250601.csv").write_text("PropertyID,OccupiedUnits\n1,90\n2,\n")
    df = scan_bronze(spark, str(tmp_path / "bronze"), "ops", "yardi_ops_export")
    got = sorted((r.run_date, r.source_file, r.PropertyID, r.OccupiedUnits) for r in df.collect())
    assert got == [(D1, "yardi_ops_export_20250601.csv", "1", "90"), (D1, "yardi_ops_export_20250601.csv", "2", None)]
