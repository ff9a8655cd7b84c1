"""Reading delivered files: which files count for a night, and rows behind banner lines."""

import csv
import datetime as dt
import io

import pytest
from rentflow.sources.bronze import scan_bronze

D1, D2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)

# Made-up report texts: banner lines with commas, other column orders, quoted commas, quotes and line ends.
REPORTS = {
    "plain": 'Report\nAccount: A, B, and C\n\nCampaign,Day,Cost\nBrand: Bay,2025-06-01,"$1,000.50"\nLoft,2025-06-01,\n',
    "other order": 'Report: 🏢 Cost, Day, all\n\nCost,Campaign,Day,Extra\n5,"two\nlines, ""quoted""",2025-06-01,x\n',
    "windows": 'Report name: x\r\n\r\nDay,Cost,Campaign\r\n2025-06-01,"7\r\n8",North\r\n\r\n2025-06-02,9,\r\n',
    "quoted header": '"Day","Cost","Campaign"\n2025-06-01,"",5" pipe\n',
    "only banners": "Report\nAccount: A, B, C\n",
    "no rows": "Campaign,Day,Cost",
}


@pytest.fixture
def bronze(tmp_path):
    def put(path, text):
        (tmp_path / "ops" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "ops" / path).write_text(text)
    put("2025-06-01/units_20250601.csv", "A,B\n1,2\n")
    put("2025-06-02/units_20250602.csv", 'B,A\n4,"3, or\nso"\n')
    put("2025-06-02/_units_20250602.csv", "A,B\n9,9\n")
    put("units_20250602.csv", "A,B\n8,8\n")
    put("units_20250603.csv", "A,C\n5,6\n")
    put("2025-06-04/units_20250604.csv", "")
    return str(tmp_path)


def test_nights_with_other_column_orders(spark, bronze):
    rows = scan_bronze(spark, bronze, "ops", "units", columns=["A", "B"]).collect()
    assert sorted((r.run_date.day, r.A, r.B, r.C) for r in rows) == [(1, "1", "2", None), (2, "3, or\nso", "4", None), (3, "5", None, "6")]


def test_absent_nights_are_no_error(spark, bronze):
    one = scan_bronze(spark, bronze, "ops", "units", ["2025-06-01", "2025-05-01"], ["A", "B"])
    assert [(r.A, r.source_file) for r in one.collect()] == [("1", "units_20250601.csv")]
    none = scan_bronze(spark, bronze, "crm", "leads", ["2025-06-01"], ["Id"])
    assert none.columns == ["Id", "run_date", "source_file"] and none.count() == 0
