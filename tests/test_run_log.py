"""The run log: folding events into runs, and loads that stop halfway."""

import datetime as dt
import itertools
import uuid

import pytest
from pyspark.sql import functions as F

from rentflow.operators import monitoring as MO
from rentflow.plans import jobs
from rentflow.sources.tables import Warehouse
from rentflow.streaming.deliveries import stream_deliveries

NIGHT = dt.date(2025, 7, 1)
EVENT = ("EventId long, RunId long, PipelineName string, RunDate date, EventTime timestamp_ntz, Status string, RowsExtracted long, "
         "RowsLoaded long, RowsFlagged long, RowsQuarantined long, ErrorMessage string")


def _at(second):
    return dt.datetime(2025, 7, 2, 3, 0) + dt.timedelta(seconds=second)


def _event(number, run, second, status, loaded=None, error=None):
    return (number, run, "SPEND", NIGHT, _at(second), status, loaded, loaded, None, None, error)


def _runs(spark, *events):
    return {r.run_id: r for r in MO.fold_runs(spark.createDataFrame(list(events), EVENT)).collect()}


def test_events_fold_into_runs(spark):
    found = _runs(
        spark, _event(1, 1, 0, "RUNNING"), _event(2, 1, 60, "SUCCESS", 5), _event(2, 1, 60, "SUCCESS", 5),  # an end told twice
        _event(3, 2, 30, "PARTIAL", 4),  # no start
        _event(4, 3, 0, "RUNNING"),  # no end
        _event(5, 4, 0, "RUNNING"), _event(6, 4, 10, "FAILED", error="lost"), _event(7, 4, 90, "SUCCESS", 7),
        _event(9, 5, 0, "RUNNING"), _event(8, 5, 0, "FAILED", error="at once"))
    assert {k: (r.status, r.duration_sec, r.loaded, r.error) for k, r in found.items()} == {
        1: ("SUCCESS", 60, 5, None), 2: ("PARTIAL", None, 4, None), 3: ("RUNNING", None, None, None),
        4: ("SUCCESS", 90, 7, None), 5: ("FAILED", 0, None, "at once")}
    assert not _runs(spark)


def test_activity_is_numbered_from_the_latest_back(spark):
    events = [_event(1, 1, 0, "RUNNING"), _event(2, 1, 60, "SUCCESS", 5), _event(3, 2, 70, "SUCCESS", 4), _event(4, 3, 65, "RUNNING")]
    found = MO.run_history(MO.fold_runs(spark.createDataFrame(events, EVENT))).collect()
    assert {r.run_id: (r.activity_seq, r.day_rows_loaded) for r in found} == {2: (1, 9), 3: (2, 9), 1: (3, 9)}


def test_alerts_and_pending_nights_come_from_the_log(spark):
    runs = MO.fold_runs(spark.createDataFrame(
        [_event(1, 1, 0, "FAILED", error="disk"), _event(2, 2, -90_000, "FAILED"), _event(3, 3, 5, "PARTIAL", 3)], EVENT))
    none = spark.createDataFrame([], "run_date date, source string, action_type string, severity string, family string, file string")
    alerts = MO.load_alerts(runs, none, none, _at(3600)).collect()
    assert [(r.alert_type, r.source, r.detail) for r in alerts] == [("FAILED_RUN", "spend", "1: disk")]
    delivered = spark.createDataFrame([("spend", NIGHT), ("ops", NIGHT)], "family string, run_date date")
    done = MO.fold_runs(spark.createDataFrame([_event(1, 1, 0, "SUCCESS", 3)], EVENT))
    assert {tuple(r) for r in MO.pending_dates(done, delivered).collect()} == {("spend", NIGHT, None), ("ops", None, NIGHT)}
    assert {r.pending_date for r in MO.pending_dates(runs, delivered).collect()} == {NIGHT}


def _table(spark, tmp_path):
    return "r" + uuid.uuid4().hex[:8], str(tmp_path / "gold")


def test_a_load_that_stops_halfway_shows_as_failed(spark, data_dir, tmp_path, monkeypatch):
    w = Warehouse(spark, str(data_dir / "sf0.001"))
    prefix, target = _table(spark, tmp_path)
    clock = map(_at, itertools.count(0, 30)).__next__

    def broken(*args):
        raise RuntimeError("no space left")

    nights = [r[0] for r in w.spend_exports.select("run_date").distinct().collect()][:2]
    raw = w.spend_exports.where(F.col("run_date").isin(nights))
    with monkeypatch.context() as patch:
        patch.setattr(jobs.SP, "spend_load_rejects", broken)
        with pytest.raises(RuntimeError):
            jobs.spend_load_job(spark, raw, w.properties, w.baseline_marketing_daily, target, prefix, _at(0), "first", clock=clock)
    jobs.spend_load_job(spark, raw, w.properties, w.baseline_marketing_daily, target, prefix, _at(0), "second", clock=clock)
    runs = MO.fold_runs(spark.table(f"{prefix}_run_events")).collect()
    assert sorted((r.run_id, r.run_date, r.status, r.error) for r in runs) == sorted(
        [("first", n, "FAILED", "RuntimeError: no space left") for n in nights] + [("second", n, "SUCCESS", None) for n in nights])
    assert all(r.duration_sec > 0 for r in runs)


def test_files_are_loaded_as_they_arrive(spark, tmp_path):
    prefix, target = _table(spark, tmp_path)
    properties = spark.createDataFrame([(1, 1)], "PropertyKey long, IsActive int")
    landing, header = tmp_path / "landing", "Bing\n\nCampaign ID,Time period,Spend,Property_ID\n"

    def arrive(path, text):
        file = landing / "site one" / "spend" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)

    def run():
        stream_deliveries(spark, str(landing), properties, target, prefix, str(tmp_path / "checkpoint"))
        return sorted((r.run_date.day, float(r.Spend)) for r in spark.table(f"{prefix}_fact_marketing_spend_daily").collect())

    stream_deliveries(spark, str(landing), properties, target, prefix, str(tmp_path / "checkpoint"))  # nothing landed yet
    arrive("bing_ads_export_20250701.csv", header + "B1,07/01/2025,5,1\n")
    arrive("bing_ads_export_20250702.csv", header + "B1,07/02/2025,6,1\n")
    assert run() == [(1, 5.0), (2, 6.0)]
    assert run() == [(1, 5.0), (2, 6.0)]
    arrive("2025-07-01/bing_ads_export_20250701.csv", header + "B1,07/01/2025,7,1\nB1,07/01/2025,1,1\n")  # late, and before the flat one
    arrive("bing_ads_export_20250703.csv", "not a report")
    assert run() == [(1, 8.0), (2, 6.0)]
    assert [(r.run_date.day, r.reason, r.raw_data) for r in spark.table(f"{prefix}_silver_quarantine").collect()] == [(3, "NO_HEADER", "not a report")]
    arrive("bing_ads_export_20250704.csv", header + "B1,07/04/2025,9,1\n")
    assert run() == [(1, 8.0), (2, 6.0), (4, 9.0)]
