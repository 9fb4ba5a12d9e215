"""The three reports: hand-worked cases, and DuckDB reference statements on real folders."""

from __future__ import annotations

import pytest
from compare import assert_same, duck

from cuadre.operators.rules import OP1, OP2
from cuadre.plans import attendance, inventory

ATT_SCHEMA = (
    "batch_id string, file_name string, upload_id long, row_no long, site string, registered string, "
    "at_venue string, in_room string, inconsistencies string, reported_at timestamp_ntz"
)
INV_SCHEMA = (
    "batch_id string, file_name string, upload_id long, row_no long, site string, venue string, "
    "item_type string, qty string, reported_at timestamp_ntz, received_at timestamp_ntz"
)
PLAN_SCHEMA = "batch_id string, row_no long, cell_a string, site string, cell_c string, control string, cell_e string"


def test_attendance_hand_case(spark):
    files = {"ASC": ("ASC - POSTULANTES.xlsx", 1), "NOM": ("NOM - POSTULANTES.xlsx", 2), "ACC": ("ACC - POSTULANTES.xlsx", 3)}
    facts = [
        ("ASC", "LIMA", "100", "90", "88", "2"),
        ("ASC", "LIMA", "50", "s/d", "40", None),
        ("ASC", "LIMA ", "7", "7", "7", "7"),
        ("ASC", None, "157", "97", "135", "9"),
        ("NOM", "LIMA", "30", "28", "27", "1"),
        ("ACC", "CUSCO", "10", "9", "8", "1"),
    ]
    rows = [
        ("b", files[t][0], files[t][1], i, s, a, b, c, d, None) for i, (t, s, a, b, c, d) in enumerate(facts, 3)
    ]
    # A repeated spreadsheet row counts once.
    rows.append(rows[0])
    att = spark.createDataFrame(rows, ATT_SCHEMA)
    plan = spark.createDataFrame(
        [("b", 2, None, " LIMA", None, "3", None), ("b", 3, None, "LIMA", None, "180", None),
         ("b", 4, None, "CUSCO", None, None, None), ("b", 5, None, "Cusco", None, "1", None),
         ("b", 6, None, None, None, "5", None)],
        PLAN_SCHEMA,
    )
    out = {r.row_no: r for r in attendance.attendance_report(plan, attendance.site_sums(attendance.attendance_facts(att))).collect()}
    r = out[2]
    assert (r.asc_registered, r.asc_at_venue, r.asc_in_room, r.asc_inconsistencies) == (150, 90, 128, 2)
    assert (r.total_registered, r.total_at_venue, r.total_in_room, r.total_inconsistencies) == (180, 118, 155, 3)
    assert (r.control_check, r.acc_check) == ("OK", "OK")
    assert out[3].control_check == "ERR"
    assert (out[4].acc_registered, out[4].control_check, out[4].acc_check) == (10, "OK", "ERR")
    assert (out[5].acc_registered, out[5].control_check, out[5].acc_check) == (0, "ERR", "OK")
    assert out[6].control == 5 and out[6].asc_registered is None and out[6].control_check is None


def _inventory_rows(spark):
    items = [
        ("instruments", " JUNÍN ", "IE 1", "Cuadernillo de conocimientos pedagógicos A", "1"),
        ("instruments", "JUNÍN", "IE 1", "CUADERNILLO DE CONOCIMIENTOS PEDAGOGICOS", "2"),
        ("instruments", "junin", "ie 1", "CUADERNILLO DE CONOCIMIENTOS PEDAGÓGICOS", "4"),
        ("instruments", "JUNÍN", "IE 1", "CUADERNILLO DE HABILIDADES GENERALES", "8"),
        ("instruments", "JUNÍN", "IE 1", "FICHA DE RESPUESTAS", "16"),
        ("instruments", "JUNÍN", "IE 1", None, "32"),
        ("forms", "JUNÍN", "IE 1", "SOBRES PARA ACTA FISCAL", "1"),
        ("forms", "JUNÍN", "IE 1", "MATERIAL SOBRANTE", "2"),
        ("forms", "JUNÍN", "IE 1", "INFORME SOBRE EL AULA", "4"),
        ("forms", "JUNÍN", "IE 1", "ACTA FISCAL", None),
        ("forms", "JUNÍN", "IE 2", "ACTA FISCAL", "8"),
    ]
    names = {
        ("ASC", "instruments"): "ASC - INSTRUMENTOS.xlsx", ("ASC", "forms"): "ASC - FA.xlsx",
        ("NOM", "instruments"): "NOM - INSTRUMENTOS.xlsx",
        ("ACC", "instruments"): "ACC - INSTRUMENTOS.xlsx", ("ACC", "forms"): "ACC - FA.xlsx",
    }
    rows, upload = [], 10
    for (track, kind), name in names.items():
        upload += 1
        for i, (k, s, v, t, q) in enumerate(items, 2):
            if k == kind:
                rows.append(("b", name, upload, i, s, v, t, q, None, __import__("datetime").datetime(2026, 5, 1)))
    return spark.createDataFrame(rows, INV_SCHEMA)


def _venue_plan(spark, sheet):
    cols = ["batch_id", "sheet", "row_no", "cell_a", "site", "venue", "cell_d", "exp_booklets", "exp_answer_sheets",
            "exp_booklets_nom", "exp_answer_sheets_nom"] + [f"exp_{f}" for f in (
                "receipt_record", "room_record", "attendance_list", "booklet_removal_list", "objection_reply",
                "extra_instruments_log", "cae_incidents", "breach_record", "health_incidents", "venue_incidents",
                "prosecutor_record", "envelopes")]
    row = ["b", sheet, 2, "1", "JUNÍN", "IE 1", None, "1", "16", "0", None] + ["0"] * 10 + ["1", "s/d"]
    return spark.createDataFrame([tuple(row)], ", ".join(f"{c} {'long' if c == 'row_no' else 'string'}" for c in cols))


@pytest.mark.parametrize("spec", [OP1, OP2], ids=["OP1", "OP2"])
def test_inventory_hand_case(spark, spec):
    facts = inventory.inventory_facts(_inventory_rows(spark), spec.slots)
    plan = inventory.venue_plan_rows(_venue_plan(spark, spec.sheet), spec)
    r = inventory.venue_reconciliation(plan, inventory.venue_counts(facts, spec), spec).collect()[0]
    if spec.sheet == "OP1":
        assert (r.booklets, r.answer_sheets, r.booklets_nom, r.answer_sheets_nom) == (1, 16, 9, 16)
        assert (r.prosecutor_record, r.envelopes) == (1, 1)
        assert r.exp_answer_sheets_nom == 0 and r.booklets_nom_ratio == 1.0 and r.answer_sheets_nom_ratio == 1.0
    else:
        assert (r.booklets, r.answer_sheets) == (7, 16)
        assert (r.prosecutor_record, r.envelopes) == (1, 5)
    assert (r.booklets_shortfall, r.answer_sheets_ratio) == (1 - r.booklets, 1.0)
    assert r.receipt_record == 0 and r.receipt_record_ratio is None
    assert r.prosecutor_check == "OK" and r.breach_check == "OK"
    assert r.envelopes_ratio is None


def test_attendance_report_matches_reference_sql(spark, sf001):
    assert_same(attendance.attendance_report_job(spark, sf001), duck(sf001, attendance.ATTENDANCE_REPORT_SQL))


def test_op1_matches_reference_sql(spark, sf001):
    assert_same(
        inventory.asc_nom_instrument_reconciliation_job(spark, sf001),
        duck(sf001, inventory.ASC_NOM_INSTRUMENT_RECONCILIATION_SQL),
    )
    assert_same(inventory.asc_form_reconciliation_job(spark, sf001), duck(sf001, inventory.ASC_FORM_RECONCILIATION_SQL))


def test_ready_report_rerun_gives_same_table(spark, sf0001):
    first = sorted(map(tuple, inventory.inventory_report_acc_job(spark, sf0001).collect()), key=str)
    second = sorted(map(tuple, inventory.inventory_report_acc_job(spark, sf0001).collect()), key=str)
    assert first == second
