"""Reports of workbook-delivered upload sets, from the decoded cell grids.

The same report functions as for table-delivered sets run on facts parsed
from the chosen workbook of each slot and on plans read from the batch's
template. A problem with an input (missing slot, unreadable file, missing
header, key column or plan sheet) stops only the report that needs it; it is
recorded in the error table and the batch gets no rows for that report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators import headers as H
from cuadre.operators.routing import REPORT_SLOTS, REPORTS, latest_file_per_slot
from cuadre.operators.rules import OP1, OP2, VenueReportSpec
from cuadre.plans.attendance import attendance_report, site_sums
from cuadre.plans.inventory import venue_counts, venue_plan_rows, venue_reconciliation
from cuadre.sources.sinks import read_by_batch, replace_by_batch
from cuadre.sources.tables import Tables, output_dir


def _empty_str():
    return F.lit(None).cast("string")


def input_validation_errors(
    uploads: DataFrame, sheet_rows: DataFrame, attendance_headers: DataFrame | None = None, inventory_headers: DataFrame | None = None
) -> DataFrame:
    """Every input problem per (batch, report); batches without problems give no rows.

    Callers that have the header rows of the files already pass them along.
    """
    if attendance_headers is None:
        attendance_headers = H.attendance_header_rows(uploads, sheet_rows)
    if inventory_headers is None:
        inventory_headers = H.inventory_header_rows(uploads, sheet_rows)
    batches = uploads.select("batch_id").distinct()
    reports = F.array(*[
        F.struct(F.lit(r).alias("report"), F.array(*[F.lit(s) for s in REPORT_SLOTS[r]]).alias("slots"))
        for r in REPORTS
    ])
    needed = batches.select("batch_id", F.explode(reports).alias("r")).select(
        "batch_id", F.col("r.report").alias("report"), F.explode("r.slots").alias("slot")
    )
    chosen = latest_file_per_slot(uploads).select("batch_id", "slot", "file_id")
    with_file = needed.join(chosen, ["batch_id", "slot"], "left")

    readable = sheet_rows.select("file_id").distinct().withColumn("readable", F.lit(True))
    att_h = attendance_headers.select(
        "file_id", F.col("header").alias("a_header"), H.site_key_position("header").alias("key_col_no")
    )
    inv_h = inventory_headers.select("file_id", F.col("header").alias("i_header"))
    required = F.array(*[F.lit(h) for _, h in H.INVENTORY_HEADERS])

    j = (
        with_file.join(readable, "file_id", "left")
        .join(att_h, "file_id", "left")
        .join(inv_h, "file_id", "left")
    )
    is_att = F.col("slot").isin("asc", "nom", "acc")
    stripped_inv = F.transform("i_header", lambda c: H.strip_ws(c))
    lacking = F.array_except(required, F.coalesce(stripped_inv, F.array().cast("array<string>")))
    code = (
        F.when(F.col("file_id").isNull(), F.lit("missing_slot"))
        .when(F.col("readable").isNull(), F.lit("unreadable_file"))
        .when(is_att & F.col("a_header").isNull(), F.lit("header_not_found"))
        .when(~is_att & F.col("i_header").isNull(), F.lit("header_not_found"))
        .when(is_att & F.col("key_col_no").isNull(), F.lit("key_column_not_found"))
        .when(~is_att & (F.size(lacking) > 0), F.lit("missing_column"))
    )
    detail = (
        F.when(F.col("file_id").isNull(), F.concat(F.lit("no file routes to slot "), F.col("slot")))
        .when(F.col("readable").isNull(), F.lit("the file has no decoded rows"))
        .when(is_att & F.col("a_header").isNull(), F.lit("no row starts with the marker N"))
        .when(~is_att & F.col("i_header").isNull(), F.lit("no row mentions 'sede operativa'"))
        .when(is_att & F.col("key_col_no").isNull(), F.lit("no header names the site column"))
        .otherwise(F.concat(F.lit("header lacks: "), F.array_join(lacking, ", ")))
    )
    slot_errors = j.select(
        "batch_id", "report", code.alias("code"), "slot",
        F.when(F.col("file_id").isNotNull(), F.col("file_id")).alias("file_id"), detail.alias("detail"),
    ).where(F.col("code").isNotNull())

    sheets = sheet_rows.select("file_id", "sheet").distinct().join(uploads.select("file_id", "batch_id"), "file_id")
    have_sheet = sheets.where(F.col("sheet").isin(*REPORTS)).select("batch_id", F.col("sheet").alias("report")).distinct()
    plan_errors = (
        batches.select("batch_id", F.explode(F.array(*[F.lit(r) for r in REPORTS])).alias("report"))
        .join(have_sheet, ["batch_id", "report"], "left_anti")
        .select(
            "batch_id", "report", F.lit("plan_sheet_not_found").alias("code"), _empty_str().alias("slot"),
            F.lit(None).cast("bigint").alias("file_id"),
            F.concat(F.lit("no file has a sheet named "), F.col("report")).alias("detail"),
        )
    )
    return slot_errors.unionByName(plan_errors)


def good_batches(uploads: DataFrame, errors: DataFrame, report: str) -> DataFrame:
    bad = errors.where(F.col("report") == report).select("batch_id").distinct()
    return uploads.select("batch_id").distinct().join(bad, "batch_id", "left_anti")


def valid_attendance_report(uploads: DataFrame, sheet_rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The ASISTENCIA report of workbook batches that are known to have no input errors."""
    facts = H.attendance_sheet_parse(uploads, sheet_rows, headers).withColumn("slot", F.lower("track"))
    plan = H.template_site_plan_scan(uploads, sheet_rows)
    return attendance_report(plan, site_sums(facts))


def valid_venue_report(uploads: DataFrame, sheet_rows: DataFrame, spec: VenueReportSpec, headers: DataFrame | None = None) -> DataFrame:
    """The OP1 or OP2 report of workbook batches that are known to have no input errors."""
    parsed = H.inventory_sheet_parse(uploads, sheet_rows, headers)
    suffix = F.when(F.col("kind") == "instruments", F.lit("_inst")).otherwise(F.lit("_fa"))
    facts = parsed.withColumn("slot", F.concat(F.lower("track"), suffix))
    plan = venue_plan_rows(H.template_venue_plan_scan(uploads, sheet_rows), spec)
    return venue_reconciliation(plan, venue_counts(facts, spec), spec)


def workbook_attendance_report(uploads: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """The ASISTENCIA report of workbook batches without ASISTENCIA input errors."""
    good = good_batches(uploads, input_validation_errors(uploads, sheet_rows), "ASISTENCIA")
    return valid_attendance_report(uploads, sheet_rows).join(good, "batch_id", "left_semi")


def workbook_venue_report(uploads: DataFrame, sheet_rows: DataFrame, spec: VenueReportSpec) -> DataFrame:
    """The OP1 or OP2 report of workbook batches without input errors for that sheet."""
    good = good_batches(uploads, input_validation_errors(uploads, sheet_rows), spec.sheet)
    return valid_venue_report(uploads, sheet_rows, spec).join(good, "batch_id", "left_semi")


def _write(spark: SparkSession, base_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a workbook report by batch, replacing the whole table; return the stored rows."""
    path = output_dir(spark, name, base_dir)
    replace_by_batch(df, path)
    return read_by_batch(spark, path, df.schema)


def input_validation_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Input problems per workbook batch and report, written to the error table."""
    t = Tables(spark, base_dir)
    errors = input_validation_errors(t.uploads, t.sheet_rows)
    path = output_dir(spark, "workbook_errors", base_dir)
    errors.write.mode("overwrite").parquet(path)
    return spark.read.schema(errors.schema).parquet(path)


def workbook_attendance_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """ASISTENCIA report of workbook batches, written by batch."""
    t = Tables(spark, base_dir)
    return _write(spark, base_dir, "workbook_report_asistencia", workbook_attendance_report(t.uploads, t.sheet_rows))


def workbook_inventory_report_asc_nom_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """OP1 report of workbook batches, written by batch."""
    t = Tables(spark, base_dir)
    return _write(spark, base_dir, "workbook_report_op1", workbook_venue_report(t.uploads, t.sheet_rows, OP1))


def workbook_inventory_report_acc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """OP2 report of workbook batches, written by batch."""
    t = Tables(spark, base_dir)
    return _write(spark, base_dir, "workbook_report_op2", workbook_venue_report(t.uploads, t.sheet_rows, OP2))


def attendance_header_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header row of every attendance workbook (first row whose first cell is N)."""
    t = Tables(spark, base_dir)
    return H.attendance_header_rows(t.uploads, t.sheet_rows).select("file_id", "batch_id", "sheet", "header_row_no", "header")


def inventory_header_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header row of every instrument and form workbook (first row mentioning 'sede operativa')."""
    t = Tables(spark, base_dir)
    return H.inventory_header_rows(t.uploads, t.sheet_rows).select("file_id", "batch_id", "sheet", "header_row_no", "header")


def site_key_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which column of each attendance workbook holds the site key."""
    t = Tables(spark, base_dir)
    return H.site_key_column(H.attendance_header_rows(t.uploads, t.sheet_rows))


def attendance_sheet_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed attendance rows of the chosen workbook of every applicants slot."""
    t = Tables(spark, base_dir)
    return H.attendance_sheet_parse(t.uploads, t.sheet_rows)


def inventory_sheet_parse_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed inventory rows of the chosen workbook of every instrument and form slot."""
    t = Tables(spark, base_dir)
    return H.inventory_sheet_parse(t.uploads, t.sheet_rows)


def template_site_plan_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ASISTENCIA plan of every workbook batch's template."""
    t = Tables(spark, base_dir)
    return H.template_site_plan_scan(t.uploads, t.sheet_rows)


def template_venue_plan_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The OP1 and OP2 venue plans of every workbook batch's template."""
    t = Tables(spark, base_dir)
    return H.template_venue_plan_scan(t.uploads, t.sheet_rows)
