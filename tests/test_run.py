"""The restartable run: a stop loses no finished report, and the end result is that of one whole run."""

from __future__ import annotations

import re

import pytest

from cuadre.plans import run
from cuadre.plans.inventory import table_readiness
from cuadre.sources.tables import Tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_run_goes_on_after_a_stop(spark, sf0001, monkeypatch):
    t = Tables(spark, sf0001)
    computed, whole = [], run.report_rows

    def stops_at_op1(tables, report):
        if report == "OP1" and tables is not t:
            raise RuntimeError("stopped")
        return whole(tables, report)

    ledger = run.Ledger(t, "test_stopped_run")
    monkeypatch.setattr(run, "report_rows", stops_at_op1)
    with pytest.raises(RuntimeError, match="stopped"):
        run.reconcile(ledger, again=False)
    assert {r.report for r in ledger.records().select("report").distinct().collect()} == {"ASISTENCIA"}

    monkeypatch.setattr(run, "report_rows", whole)
    complete = ledger.complete
    monkeypatch.setattr(ledger, "complete", lambda report, *rest: (computed.append(report), complete(report, *rest)))
    resumed = _rows(run.reconcile(ledger, again=False))
    assert computed == ["OP1", "OP2", "COMBINED"]

    other = run.Ledger(t, "test_whole_run")
    assert resumed == _rows(run.reconcile(other, again=True))
    for report in ("ASISTENCIA", "OP1", "OP2", "COMBINED"):
        rows = _rows(ledger.rows(report))
        assert rows and rows == _rows(other.rows(report))
    assert _rows(run.reconcile(ledger, again=False)) == resumed
    assert len(computed) == 3


def test_file_names_are_routed_once_for_each_upload(spark, sf0001):
    plan = table_readiness(Tables(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    scans = [m.start() for m in re.finditer("Relation", plan)]
    assert scans and "POSTULANTE" in plan
    for at in scans:
        assert "POSTULANTE" not in plan[plan.rindex("Aggregate", 0, at) : at]
