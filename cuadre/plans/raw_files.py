"""From spreadsheet files as they were uploaded to finished reports and report workbooks.

``workbook_files`` holds the files' bytes. They are decoded once; the stored
cell grid then stands for the decoded rows of other deliveries, and the same
reports run on it. What is wrong with a file stops only the report that needs it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.routing import REPORTS
from cuadre.operators.rules import OP1, OP2
from cuadre.plans.combine import REPORT_SHEETS, lay_over_template
from cuadre.plans.report_views import report_cells
from cuadre.plans.workbooks import good_batches, input_validation_errors, valid_attendance_report, valid_venue_report
from cuadre.sources.sinks import read_by_batch, replace_by_batch
from cuadre.sources.spreadsheets import decode, export_workbooks, readable_grid
from cuadre.sources.tables import Tables, arrow_rows, fresh_dir, output_dir, store

#: Files that a task is handed together; each is held whole.
FILES_AT_ONCE = 8


def scan_workbooks(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Decode files of (file_id, batch_id, file_name, content): the stored cell grid, and the files that can't be read."""
    with arrow_rows(files.sparkSession, FILES_AT_ONCE):
        decoded = store(decode(files), "decoded-workbooks")
    names = files.select("file_id", "file_name")
    problems = decoded.where("problem is not null").select("file_id", "batch_id", "problem").join(names, "file_id")
    out = []
    for name, table in (("grid", readable_grid(decoded)), ("unreadable", problems)):
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
        out.append(files.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}"))
    return out[0], out[1]


def as_delivery(files: DataFrame, grid: DataFrame, unreadable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Files and their grid in the form of a decoded delivery: uploads and sheet rows.

    Facts stand on a file's first sheet even if that is blank, so each readable file gets an empty row there.
    """
    # Of two files with the same number the one with the larger id counts, as paths decide among equals.
    uploads = files.select("batch_id", "file_id", "file_name", "upload_seq", F.lpad(F.col("file_id").cast("string"), 20, "0").alias("path"))
    first = files.join(unreadable, "file_id", "left_anti").select(
        "file_id", F.lit(None).cast("string").alias("sheet"), F.lit(0).alias("sheet_no"), F.lit(0).cast("bigint").alias("row_no"), F.array().cast("array<string>").alias("cells")
    )
    return uploads, grid.drop("batch_id").unionByName(first)


def report_tables(uploads: DataFrame, sheet_rows: DataFrame, errors: DataFrame) -> dict[str, DataFrame]:
    """The three reports, each for the upload sets without errors in its own inputs."""
    good = {r: uploads.join(good_batches(uploads, errors, r), "batch_id", "left_semi") for r in REPORTS}
    return {
        "ASISTENCIA": valid_attendance_report(good["ASISTENCIA"], sheet_rows),
        "OP1": valid_venue_report(good["OP1"], sheet_rows, OP1),
        "OP2": valid_venue_report(good["OP2"], sheet_rows, OP2),
    }


def workbook_cells(uploads: DataFrame, sheet_rows: DataFrame, reports: dict[str, DataFrame], template: str, file_name: str) -> DataFrame:
    """Cells of one workbook per upload set, with the places of its sheets; sheets that the template lacks come last."""
    places = sheet_rows.where("sheet is not null").select("file_id", "sheet", "sheet_no").distinct().join(uploads.select("file_id", "batch_id"), "file_id")
    # Names repeat between files; sheets stand in the order in which the template has them.
    files = lay_over_template(uploads, sheet_rows, reports, template)
    order = places.groupBy("batch_id", "sheet").agg(F.max("sheet_no").alias("sheet_no"))
    placed = files.join(order, ["batch_id", "sheet"], "left").withColumn("sheet_no", F.coalesce("sheet_no", F.lit(1 << 20)))
    return placed.select("batch_id", F.lit(file_name).alias("file_name"), "sheet", "sheet_no", "row_no", "col_no", "value")


def export_reports(uploads: DataFrame, sheet_rows: DataFrame, errors: DataFrame, reports: dict[str, DataFrame], singles: bool, folder: str) -> DataFrame:
    """Write the combined workbook of every upload set that has all reports, and one for each report if asked for."""
    whole = uploads.join(errors.select("batch_id").distinct(), "batch_id", "left_anti")
    cells = [workbook_cells(whole, sheet_rows, reports, "ASISTENCIA", "COMBINED.xlsx")]
    for report in REPORT_SHEETS if singles else ():
        own = uploads.join(good_batches(uploads, errors, report), "batch_id", "left_semi")
        cells.append(workbook_cells(own, sheet_rows.where(F.col("sheet") == report), {report: reports[report]}, report, f"{report}.xlsx"))
    return store(export_workbooks(reduce(DataFrame.unionByName, cells), folder), "written-workbooks")


def workbook_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell texts of every readable spreadsheet file; files that can't be read are listed in a table beside them."""
    files = Tables(spark, base_dir).read("workbook_files")
    grid, _ = scan_workbooks(files, output_dir(spark, "workbook_scan", base_dir))
    return grid


def workbook_files_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile every upload set of raw files: errors, three reports and combined workbooks are written; returns all report values."""
    files = Tables(spark, base_dir).read("workbook_files")
    folder = output_dir(spark, "workbook_files_run", base_dir)
    uploads, sheet_rows = as_delivery(files, *scan_workbooks(files, folder))
    errors = store(input_validation_errors(uploads, sheet_rows), "workbook-errors")
    errors.write.mode("overwrite").parquet(f"{folder}/errors")
    written = {}
    for report, rows in report_tables(uploads, sheet_rows, errors).items():
        replace_by_batch(rows, f"{folder}/{report}")
        written[report] = read_by_batch(spark, f"{folder}/{report}", rows.schema)
    export_reports(uploads, sheet_rows, errors, written, False, fresh_dir(spark, "combined_workbooks"))
    return reduce(DataFrame.unionByName, [report_cells(written[r], r, F.col(key).isNotNull()) for r, (_, key) in REPORT_SHEETS.items()])


def report_workbook_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the report workbooks of decoded deliveries, combined and single; returns the list of files."""
    t = Tables(spark, base_dir)
    errors = store(input_validation_errors(t.uploads, t.sheet_rows), "workbook-errors")
    reports = {r: store(rows, "workbook-report") for r, rows in report_tables(t.uploads, t.sheet_rows, errors).items()}
    return export_reports(t.uploads, t.sheet_rows, errors, reports, True, fresh_dir(spark, "report_workbooks"))
