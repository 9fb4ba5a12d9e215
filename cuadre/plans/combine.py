"""The combined report: the three finished report sheets laid over the template.

The template's cells are layer 0; the computed cells of ASISTENCIA, OP1 and
OP2 are layers 1, 2 and 3, placed at the template's column positions. For
each (batch, sheet, row, column) the highest layer with a value wins; an
empty cell never erases one below. A computed number that is NULL on a keyed
row is written as '#ERROR', as the formula it stands for would show. Other
template sheets survive unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators import headers as H
from cuadre.operators.rules import FORM_NAMES, OP1, OP2
from cuadre.plans.attendance import MEASURES
from cuadre.plans.workbooks import input_validation_errors, valid_attendance_report, valid_venue_report
from cuadre.sources.tables import Tables

# 1-based template columns of the computed ASISTENCIA cells: ASC F-I, NOM J-M,
# totals N-Q, control check R, ACC S-V, ACC totals W-Z, ACC check AA.
ATTENDANCE_COLUMNS = (
    [(f"asc_{m}", 6 + i) for i, m in enumerate(MEASURES)]
    + [(f"nom_{m}", 10 + i) for i, m in enumerate(MEASURES)]
    + [(f"total_{m}", 14 + i) for i, m in enumerate(MEASURES)]
    + [("control_check", 18)]
    + [(f"acc_{m}", 19 + i) for i, m in enumerate(MEASURES)]
    + [(f"acc_{m}", 23 + i) for i, m in enumerate(MEASURES)]
    + [("acc_check", 27)]
)
# OP1: ASC instruments M-R, NOM instruments S-X, then forms from AN as count/result pairs.
OP1_COLUMNS = (
    [("booklets", 13), ("answer_sheets", 14), ("booklets_shortfall", 15), ("answer_sheets_shortfall", 16),
     ("booklets_ratio", 17), ("answer_sheets_ratio", 18), ("booklets_nom", 19), ("answer_sheets_nom", 20),
     ("booklets_nom_shortfall", 21), ("answer_sheets_nom_shortfall", 22), ("booklets_nom_ratio", 23),
     ("answer_sheets_nom_ratio", 24)]
)
# OP2: ACC instruments I-N, then forms from AD as count/result pairs.
OP2_COLUMNS = [("booklets", 9), ("answer_sheets", 10), ("booklets_shortfall", 11), ("answer_sheets_shortfall", 12),
               ("booklets_ratio", 13), ("answer_sheets_ratio", 14)]


def _form_columns(first: int) -> list[tuple[str, int]]:
    out = []
    for i, f in enumerate(FORM_NAMES):
        result = f"{f.split('_')[0]}_check" if f in ("breach_record", "prosecutor_record") else f"{f}_ratio"
        out += [(f, first + 2 * i), (result, first + 2 * i + 1)]
    return out


def _text(c: F.Column, is_number: bool) -> F.Column:
    if not is_number:
        return c
    whole = c == F.floor(c)
    return F.when(c.isNull(), F.lit("#ERROR")).when(whole, F.format_number(c, 0).cast("string")).otherwise(c.cast("string"))


def _plain(c: F.Column) -> F.Column:
    return F.regexp_replace(c, ",", "")


def report_layer(df: DataFrame, sheet: str, columns, layer: int, has_key: F.Column) -> DataFrame:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    cells = [
        F.struct(F.lit(col_no).alias("col_no"), _plain(_text(F.col(name), types[name] == "double")).alias("value"))
        for name, col_no in columns
    ]
    return df.where(has_key).select(
        "batch_id", F.lit(sheet).alias("sheet"), "row_no", F.explode(F.array(*cells)).alias("c")
    ).select("batch_id", "sheet", "row_no", "c.col_no", "c.value", F.lit(layer).alias("layer"))


#: The computed columns of each report sheet with their places, and the column that is NULL on rows without a key.
#: A later report lies over an earlier one.
REPORT_SHEETS = {
    "ASISTENCIA": (ATTENDANCE_COLUMNS, "control_check"),
    "OP1": (OP1_COLUMNS + _form_columns(40), "booklets"),
    "OP2": (OP2_COLUMNS + _form_columns(30), "booklets"),
}


def lay_over_template(uploads: DataFrame, sheet_rows: DataFrame, reports: dict[str, DataFrame], template: str = "ASISTENCIA") -> DataFrame:
    """Cells of the workbook of every batch in ``uploads``: its template with finished reports laid over it.

    The template is the batch's file that has a sheet named ``template``.
    """
    files = H.template_files(uploads, sheet_rows, template)
    cells = (
        sheet_rows.join(files.select("batch_id", "file_id"), "file_id")
        .select("batch_id", "sheet", "row_no", F.posexplode("cells").alias("pos", "value"))
        .where(F.col("value").isNotNull())
        .select("batch_id", "sheet", "row_no", (F.col("pos") + 1).alias("col_no"), "value", F.lit(0).alias("layer"))
    )
    batches = uploads.select("batch_id").distinct()
    for layer, (sheet, (columns, key)) in enumerate(REPORT_SHEETS.items(), 1):
        if sheet in reports:
            own = report_layer(reports[sheet], sheet, columns, layer, F.col(key).isNotNull())
            cells = cells.unionByName(own.join(batches, "batch_id", "left_semi"))
    return (
        cells.where(F.col("value").isNotNull())
        .groupBy("batch_id", "sheet", "row_no", "col_no")
        .agg(F.max_by("value", "layer").alias("value"), F.max("layer").alias("layer"))
    )


def combined_report_cells(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Cells of the combined workbook of every batch whose three reports have no input errors."""
    errors = input_validation_errors(uploads, sheet_rows).select("batch_id").distinct()
    good = uploads.join(errors, "batch_id", "left_anti")
    reports = {
        "ASISTENCIA": valid_attendance_report(good, sheet_rows),
        "OP1": valid_venue_report(good, sheet_rows, OP1),
        "OP2": valid_venue_report(good, sheet_rows, OP2),
    }
    return lay_over_template(good, sheet_rows, reports)


def combined_report_cells_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook batch, the three report sheets laid over the template cell by cell."""
    t = Tables(spark, base_dir)
    return combined_report_cells(t.uploads, t.sheet_rows)
