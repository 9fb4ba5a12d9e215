"""Spreadsheet files: reading odd ones, writing and reading back, and reports from raw files. All files are made up."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from cuadre.operators.rules import OP1
from cuadre.plans import combine, raw_files, workbooks
from cuadre.sources.spreadsheets import column_letters, decode, number_text, readable_grid, workbook_rows, write_workbook
from cuadre.sources.tables import Tables, store

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
RELATED = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
SHARED = "<si><t> plain </t></si><si><r><t>two </t></r><r><rPr/><t>runs</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
FIRST = (
    '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AB2" t="s"><v>1</v></c><c r="AC2" t="s"><v>2</v></c></row>'
    '<row r="3"><c r="A3"><v>12.0</v></c><c r="B3"><v>12.25</v></c><c r="C3"><v>12E1</v></c><c r="D3" t="b"><v>1</v></c>'
    '<c r="E3" t="e"><v>#N/A</v></c><c r="F3"><f>1+1</f></c><c r="G3" t="str"><f>A3</f><v>x &amp; y</v></c>'
    '<c r="H3" t="inlineStr"><is><t xml:space="preserve">  in\nline </t></is></c><c r="I3" s="4"/></row>'
    '<row r="5"><c r="A5" t="s"><v>2</v></c></row><row><c><v>7</v></c><c t="b"><v>0</v></c></row>'
)


def workbook(sheets=(("Later part", "b.xml", FIRST), ("Earlier part", "a.xml", '<row r="1"><c r="A1"><v>1</v></c></row>'))):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("_rels/.rels", f'<Relationships {RELATED}><Relationship Id="x" Type="{TYPE}/officeDocument" Target="/xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f"<workbook {MAIN}><sheets>" + "".join(f'<sheet name="{n}" sheetId="9" r:id="{p}"/>' for n, p, _ in sheets) + "</sheets></workbook>")
        related = "".join(f'<Relationship Id="{p}" Type="{TYPE}/worksheet" Target="worksheets/{p}"/>' for _, p, _ in sheets)
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships {RELATED}>{related}<Relationship Id="s" Type="{TYPE}/sharedStrings" Target="shared.xml"/></Relationships>')
        z.writestr("xl/shared.xml", f"<sst {MAIN}>{SHARED}</sst>")
        for _, part, rows in sheets:
            z.writestr(f"xl/worksheets/{part}", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


def test_every_kind_of_cell():
    rows = list(workbook_rows(workbook()))
    assert [(r.sheet, r.sheet_no, r.row_no) for r in rows] == [("Later part", 0, 2), ("Later part", 0, 3), ("Later part", 0, 6), ("Earlier part", 1, 1)]
    assert rows[0].cells == [None, " plain ", *[None] * 25, "two runs"]
    assert rows[1].cells == ["12", "12.25", "120", "TRUE", "#N/A", None, "x & y", "  in\nline "]
    assert rows[2].cells == ["7", "FALSE"] and rows[3].cells == ["1"]


def test_numbers():
    assert [number_text(x) for x in ("12.0", "1.2E1", "-0", "0.10", "1E400", "1E-2", "nan", "x")] == ["12", "12", "0", "0.10", "1" + "0" * 400, "1E-2", "nan", "x"]


def test_written_cells_read_back():
    values = ["1", "1.0", "007", "-5", "1.25", " a ", "<&>\"'", "ñ\r\n\tx", "TRUE", "1" * 30, "=A1", "漢"]
    cells = [("One & \"two\"", r, c, v) for r in (1, 4) for c, v in enumerate(values, 1)] + [("Last", 2, 16_384, "end")]
    stream = io.BytesIO()
    assert write_workbook(stream, cells) == len(cells)
    back = [(r.sheet, r.row_no, i, v) for r in workbook_rows(stream.getvalue()) for i, v in enumerate(r.cells, 1) if v is not None]
    assert back == cells
    assert [column_letters(n) for n in (1, 26, 27, 702, 703, 16_384)] == ["A", "Z", "AA", "ZZ", "AAA", "XFD"]


def test_a_broken_file_stops_no_other(spark):
    whole = workbook()
    torn = workbook((("Good", "a.xml", FIRST), ("Torn", "b.xml", "<row><c></row>")))
    files = [(1, "b", whole), (2, "b", whole[:300]), (3, "b", b""), (4, "b", None), (5, "b", torn), (6, "b", workbook((("x", "a.xml", ""),)))]
    decoded = decode(spark.createDataFrame(files, "file_id bigint, batch_id string, content binary"))
    assert {r.file_id for r in decoded.where("problem is not null").collect()} == {2, 3, 4, 5}
    assert [r.file_id for r in readable_grid(decoded).collect()] == [1] * 4


@pytest.fixture(scope="module")
def delivery(spark, sf001):
    """A decoded delivery, and the same as raw files with a lock file and a torn file beside them."""
    t = Tables(spark, sf001)
    batches = t.uploads.select("batch_id").distinct().orderBy("batch_id").limit(4)
    uploads = t.uploads.join(batches, "batch_id", "left_semi").toPandas()
    rows = t.sheet_rows.join(F.broadcast(t.uploads.join(batches, "batch_id", "left_semi")), "file_id", "left_semi")
    grid = rows.orderBy("file_id", "sheet_no", "row_no").toPandas()
    files = []
    for up in uploads.itertuples():
        own = grid[grid["file_id"] == up.file_id]
        cells = [(r.sheet, r.row_no, i, v) for r in own.itertuples() for i, v in enumerate(r.cells, 1) if v]
        stream = io.BytesIO()
        write_workbook(stream, cells)
        files.append((up.file_id, up.batch_id, up.file_name, up.upload_seq, bytearray(stream.getvalue() if cells else b"lock")))
    raw = spark.createDataFrame(files, "file_id bigint, batch_id string, file_name string, upload_seq bigint, content binary")
    return store(t.uploads.join(batches, "batch_id", "left_semi"), "test-uploads"), store(rows, "test-rows"), raw


def test_reports_from_raw_files_equal_those_of_the_decoded_delivery(spark, delivery, tmp_path):
    uploads, sheet_rows, raw = delivery
    raw.write.parquet(f"{tmp_path}/workbook_files.parquet")
    got = raw_files.workbook_files_run_job(spark, str(tmp_path))
    assert got.count() > 1000
    attendance = workbooks.workbook_attendance_report(uploads, sheet_rows)
    op1 = workbooks.workbook_venue_report(uploads, sheet_rows, OP1)
    for report, key, sheet in ((attendance, "control_check", "ASISTENCIA"), (op1, "booklets", "OP1")):
        expected = raw_files.report_cells(report, sheet, F.col(key).isNotNull())
        own = got.where(F.col("sheet") == sheet)
        assert sorted(map(tuple, expected.collect()), key=str) == sorted(map(tuple, own.collect()), key=str)


def test_exported_workbooks_read_back_to_the_combined_cells(spark, delivery, tmp_path):
    uploads, sheet_rows, _ = delivery
    # Only few upload sets are whole, so inputs with problems are left out of the check for them.
    errors = workbooks.input_validation_errors(uploads, sheet_rows).where("false")
    reports = raw_files.report_tables(uploads, sheet_rows, errors)
    written = raw_files.export_reports(uploads, sheet_rows, errors, reports, True, str(tmp_path)).collect()
    assert {w.file_name for w in written} == {"COMBINED.xlsx", "ASISTENCIA.xlsx", "OP1.xlsx", "OP2.xlsx"}
    assert not [p for p in tmp_path.rglob("*.part*")]
    expected = combine.lay_over_template(uploads, sheet_rows, reports).collect()
    found = set()
    for w in written:
        with open(w.path, "rb") as stream:
            rows = list(workbook_rows(stream.read()))
        own = {(w.batch_id, r.sheet, r.row_no, i, v) for r in rows for i, v in enumerate(r.cells, 1) if v is not None}
        assert len(own) == w.n_cells
        if w.file_name == "COMBINED.xlsx":
            found |= own
        else:
            assert {r.sheet for r in rows} == {w.file_name.removesuffix(".xlsx")}
    assert found == {(e.batch_id, e.sheet, e.row_no, e.col_no, e.value) for e in expected if e.value}
