"""Header search, key columns, parsing, template plans, input errors and overlays, on small made-up workbooks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuadre.operators import headers as H
from cuadre.plans.combine import report_layer
from cuadre.plans.workbooks import input_validation_errors

ATTENDANCE = ["N", "Local de Evaluación", "Sede Operativa", "Postulantes ", "Asistencia en Aula"]
INVENTORY = [" Tipo ", "Sede Operativa", "Local", "Inventario en campo"]
# file id -> (batch, name, sheets); rows of a sheet are numbered from 1.
FILES = {
    1: ("a", "ASC - POSTULANTES.xlsx", {"Hoja1": [["Reporte"], [None, "x"], ["n", *ATTENDANCE[1:]], ["1", "LIMA", "no", "9", " 7 "], ["TOTAL", None, None, "9", "s/d"]], "Hoja2": [["N", "Sede"]]}),
    2: ("a", "NOM - POSTULANTES.xlsx", {"Hoja1": [["N°", "Sede"], ["1", "LIMA"]]}),
    3: ("a", "ACC - POSTULANTES.xlsx", {"Hoja1": [["N", "Evaluacion", "Postulantes"], ["1", "LIMA", "5"]]}),
    4: ("a", "ASC - INSTRUMENTOS.xlsx", {"Hoja1": [["Inventario"], INVENTORY, ["SOBRES", "LIMA", "IE 1", "12.0"], [None, "LIMA"]]}),
    5: ("a", "ASC - FA.xlsx", {"Hoja1": [["Resumen por sede operativa"], INVENTORY, ["SOBRES", "LIMA", "IE 1", "3"]]}),
    6: ("a", "NOM - INSTRUMENTOS.xlsx", {}),
    7: ("a", "POSTULANTES.xlsx", {"Hoja1": [["N", "Sede"]]}),
    8: ("a", "NOM - FA.xlsx", {"Hoja1": [["Sede Operativa"]]}),
    9: ("a", "PLANTILLA.xlsx", {"PORTADA": [["hola"]], "ASISTENCIA": [["título"], ["1", "LIMA", None, "3", "e"], [None, None]], "OP1": [["título"], ["1", "LIMA", "IE 1", "d", None, None, "10", "20", "30", "40", *["x"] * 17, "50"]]}),
}


@pytest.fixture(scope="module")
def delivery(spark):
    uploads = [(i, b, n, f"{i:03}/{n}", i) for i, (b, n, _) in FILES.items()]
    rows = [(i, sheet, no, r, cells) for i, (_, _, sheets) in FILES.items() for no, (sheet, grid) in enumerate(sheets.items()) for r, cells in enumerate(grid, 1)]
    return (
        spark.createDataFrame(uploads, "file_id bigint, batch_id string, file_name string, path string, upload_seq bigint"),
        spark.createDataFrame(rows, "file_id bigint, sheet string, sheet_no int, row_no bigint, cells array<string>"),
    )


def test_header_rows(delivery):
    got = {r.file_id: (r.sheet, r.header_row_no, r.header) for r in H.attendance_header_rows(*delivery).collect()}
    assert got == {1: ("Hoja1", 3, ["n", *ATTENDANCE[1:]]), 2: ("Hoja1", None, None), 3: ("Hoja1", 1, ["N", "Evaluacion", "Postulantes"])}
    got = {r.file_id: r.header_row_no for r in H.inventory_header_rows(*delivery).collect()}
    assert got == {4: 2, 5: 1}  # a file without a slot has no header to find


def test_key_column_is_the_leftmost_with_a_keyword(delivery):
    got = {r.file_id: (r.key_col_no, r.key_header) for r in H.site_key_column(H.attendance_header_rows(*delivery)).collect()}
    assert got == {1: (2, "Local de Evaluación"), 3: (None, None)}


def test_parsed_rows(delivery):
    got = sorted(map(tuple, H.attendance_sheet_parse(*delivery).select("track", "file_id", "row_no", "site", "registered", "at_venue", "in_room", "inconsistencies").collect()))
    # The padded header 'Postulantes ' isn't recognized, and absent measures are 0.
    assert got == [("ASC", 1, 4, "LIMA", 0.0, 0.0, 7.0, 0.0), ("ASC", 1, 5, None, 0.0, 0.0, 0.0, 0.0)]
    got = sorted(map(tuple, H.inventory_sheet_parse(*delivery).select("track", "kind", "file_id", "row_no", "site", "venue", "item_type", "qty").collect()))
    assert got == [("ASC", "instruments", 4, 3, "LIMA", "IE 1", "SOBRES", 12.0), ("ASC", "instruments", 4, 4, "LIMA", None, None, 0.0)]


def test_template_plans(delivery):
    got = [tuple(r) for r in H.template_site_plan_scan(*delivery).orderBy("row_no").collect()]
    assert got == [("a", 9, 2, "1", "LIMA", None, "3", "e"), ("a", 9, 3, None, None, None, None, None)]
    (row,) = H.template_venue_plan_scan(*delivery).collect()
    assert (row.sheet, row.site, row.venue, row.cell_d, row.exp_booklets, row.exp_answer_sheets_nom) == ("OP1", "LIMA", "IE 1", "d", "10", "40")
    assert (row.exp_receipt_record, row.exp_room_record) == ("50", None)


def test_every_input_error(delivery):
    got = {(r.report, r.code, r.slot, r.file_id) for r in input_validation_errors(*delivery).collect()}
    assert got == {
        ("ASISTENCIA", "header_not_found", "nom", 2), ("ASISTENCIA", "key_column_not_found", "acc", 3),
        ("OP1", "missing_column", "asc_fa", 5), ("OP1", "unreadable_file", "nom_inst", 6),
        ("OP2", "missing_slot", "acc_inst", None), ("OP2", "missing_slot", "acc_fa", None), ("OP2", "plan_sheet_not_found", None, None),
    }


def test_report_cells_as_a_spreadsheet_shows_them(spark):
    rows = [("a", 2, 12.0, 0.5, "OK"), ("a", 3, 1_000_000.0, None, "ERR"), ("a", 4, None, None, None)]
    report = spark.createDataFrame(rows, "batch_id string, row_no bigint, n double, ratio double, check string")
    cells = report_layer(report, "S", [("n", 5), ("ratio", 6), ("check", 7)], 1, F.col("check").isNotNull()).collect()
    assert {(c.row_no, c.col_no): c.value for c in cells} == {(2, 5): "12", (2, 6): "0.5", (2, 7): "OK", (3, 5): "1000000", (3, 6): "#ERROR", (3, 7): "ERR"}
