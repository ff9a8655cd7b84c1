"""Stored reconciliation actions: decisions outlive reruns, and findings that vanish are closed."""

import datetime as dt
import uuid

import pytest
from rentflow.plans import monitoring as M

D1, D2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
FOUND = "run_date date, source string, action_type string, severity string, rows long, amount decimal(18,4), ratio decimal(18,6), detail string"


def _at(hour):
    return dt.datetime(2025, 7, 3, hour)


def _found(spark, *rows):
    return spark.createDataFrame([(d, "crm", kind, "low", n, None, None, detail) for d, kind, n, detail in rows], FOUND)


@pytest.fixture
def store(spark, tmp_path):
    prefix, target = "a" + uuid.uuid4().hex[:8], str(tmp_path / "gold")

    class Store:
        def reconcile(self, hour, *rows, nights=None):
            M.store_findings(spark, prefix, target, _found(spark, *rows), nights, _at(hour))

        def decide(self, hour, where, status):
            M.decide(spark, prefix, target, M.ledger(spark, prefix, target).where(where), status, "Ada", _at(hour))

        def read(self):
            return {(r.run_date.day, r.action_type, r.detail): (r.rows, r.status) for r in M.ledger(spark, prefix, target).collect()}
    return Store()


def test_a_decision_survives_the_next_reconciliation(store):
    store.reconcile(1, (D1, "DIRTY_EMAIL", 5, None), (D1, "MISSING_BRONZE", 1, "a.csv"), (D1, "MISSING_BRONZE", 1, "b.csv"), (D2, "DIRTY_EMAIL", 9, None))
    store.decide(2, "action_type = 'DIRTY_EMAIL' and run_date = '2025-07-01' or detail = 'b.csv'", "IGNORED")
    store.reconcile(3, (D1, "DIRTY_EMAIL", 7, None), (D1, "MISSING_BRONZE", 1, "a.csv"), (D1, "MISSING_BRONZE", 1, "b.csv"), nights=[D1])
    assert store.read() == {(1, "DIRTY_EMAIL", None): (7, "IGNORED"), (1, "MISSING_BRONZE", "a.csv"): (1, "OPEN"),
                            (1, "MISSING_BRONZE", "b.csv"): (1, "IGNORED"), (2, "DIRTY_EMAIL", None): (9, "OPEN")}


def test_vanished_findings_close_and_open_anew(store):
    finding = (D1, "DIRTY_EMAIL", 5, None)
    store.reconcile(1, finding)
    store.decide(2, "true", "ACKNOWLEDGED")
    store.reconcile(3, nights=[D1])
    assert store.read() == {(1, "DIRTY_EMAIL", None): (5, "RESOLVED")}
    store.reconcile(4, nights=[D1])
    store.reconcile(5, finding)
    assert store.read() == {(1, "DIRTY_EMAIL", None): (5, "OPEN")}
    store.decide(6, "true", "ACKNOWLEDGED")
    store.decide(7, "true", "RESOLVED")
    store.reconcile(8, finding)
    assert store.read() == {(1, "DIRTY_EMAIL", None): (5, "RESOLVED")}
    with pytest.raises(ValueError):
        store.decide(9, "true", "DONE")
