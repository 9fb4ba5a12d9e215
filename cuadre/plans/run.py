"""The entry point: reconcile every upload set found, and its restartable form.

One run discovers upload sets in both delivery forms, routes their files,
validates workbook inputs and writes the error table. Then it writes the
ASISTENCIA, OP1 and OP2 tables by ``batch_id``, and the combined report of
workbook sets that have all three. After each report it records the batches
that are complete, with a fingerprint of their inputs. The restartable form
reads only batches without such a record, so a stop costs one report at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cuadre.operators.current import routed_uploads
from cuadre.operators.headers import attendance_header_rows, inventory_header_rows
from cuadre.operators.routing import REPORTS, readiness, route
from cuadre.operators.rules import OP1, OP2
from cuadre.plans.attendance import attendance_report_tables
from cuadre.plans.combine import lay_over_template
from cuadre.plans.inventory import table_readiness, venue_report
from cuadre.plans.workbooks import input_validation_errors, valid_attendance_report, valid_venue_report
from cuadre.sources.sinks import replace_by_batch
from cuadre.sources.tables import FrameTables, Tables, output_dir, path_exists, store

STATUS_COLUMNS = ("batch_id", "report", "source", "status", "n_rows")
COMBINED = "COMBINED"
#: What all reports of a run need, worked out once.
PREPARED = ("attendance_uploads", "inventory_uploads", "attendance_headers", "inventory_headers")


def batch_sources(t: Tables) -> DataFrame:
    """Every upload set found, with its delivery form ('workbook' wins when in uploads)."""
    wb = t.uploads.select("batch_id").distinct().withColumn("source", F.lit("workbook"))
    tb = t.attendance_rows.select("batch_id").unionByName(t.inventory_rows.select("batch_id")).distinct()
    tb = tb.join(wb, "batch_id", "left_anti").withColumn("source", F.lit("table"))
    return wb.unionByName(tb)


def fingerprints(t: Tables) -> DataFrame:
    """Per batch: an order-free digest of its upload and file ids, to detect changed inputs."""
    ids = (
        t.uploads.select("batch_id", F.col("file_id").alias("id"))
        .unionByName(t.attendance_rows.select("batch_id", F.col("upload_id").alias("id")))
        .unionByName(t.inventory_rows.select("batch_id", F.col("upload_id").alias("id")))
        .distinct()
    )
    return ids.groupBy("batch_id").agg(
        F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.bit_xor(F.xxhash64("id")).cast("string")).alias("fingerprint")
    )


def statuses(t: Tables, errors: DataFrame) -> DataFrame:
    """(batch_id, report, source, status) before any writing: not_ready, failed or to be written."""
    wb_present = route(t.uploads.select("batch_id", "file_name")).select("batch_id", "slot").distinct()
    wb_ready = readiness(wb_present, t.uploads.select("batch_id"))
    ready = wb_ready.unionByName(table_readiness(t).join(t.uploads.select("batch_id").distinct(), "batch_id", "left_anti"))
    errors = errors.select("batch_id", "report").distinct().withColumn("bad", F.lit(True))
    s = (
        batch_sources(t)
        .join(ready.where(F.col("report").isin(*REPORTS)), "batch_id")
        .join(errors, ["batch_id", "report"], "left")
    )
    status = (
        F.when(~F.col("ready"), F.lit("not_ready"))
        .when((F.col("source") == "workbook") & F.col("bad").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("written"))
    )
    return s.select("batch_id", "report", "source", status.alias("status"))


def inputs_of(t: Tables, batches: DataFrame) -> Tables:
    """The tables cut down to some batches, before anything is joined or summed."""
    names = ("uploads", "attendance_rows", "inventory_rows", "site_plan", "venue_plan")
    batches = F.broadcast(batches)
    frames = {name: t.read(name).join(batches, "batch_id", "left_semi") for name in names}
    frames["sheet_rows"] = t.sheet_rows.join(F.broadcast(frames["uploads"].select("file_id")), "file_id", "left_semi")
    prepared = {name: t.prepared(name) for name in PREPARED}
    return FrameTables(t.spark, frames | prepared)


def prepare(t: Tables) -> tuple[Tables, Tables]:
    """The tables with the uploads of their fact rows and the headers of their files, each worked out once.

    The second form has these uploads in place of the fact rows: a few rows per
    batch, for what depends on names and ids alone.
    """
    names = ("uploads", "sheet_rows", "attendance_rows", "inventory_rows", "site_plan", "venue_plan")
    frames = {name: t.read(name) for name in names}
    attendance, inventory = (store(routed_uploads(frames[name]), "run-uploads") for name in ("attendance_rows", "inventory_rows"))
    headers = (store(find(frames["uploads"], frames["sheet_rows"]), "run-headers") for find in (attendance_header_rows, inventory_header_rows))
    whole = FrameTables(t.spark, frames | dict(zip(PREPARED, (attendance, inventory, *headers))))
    return whole, FrameTables(t.spark, frames | {"attendance_rows": attendance, "inventory_rows": inventory})


def report_rows(t: Tables, report: str) -> DataFrame:
    """A report's rows of both delivery forms, for batches that are known to be ready and valid."""
    if report == "ASISTENCIA":
        return attendance_report_tables(t).unionByName(valid_attendance_report(t.uploads, t.sheet_rows, t.prepared("attendance_headers")))
    spec = {"OP1": OP1, "OP2": OP2}[report]
    return venue_report(t, spec).unionByName(valid_venue_report(t.uploads, t.sheet_rows, spec, t.prepared("inventory_headers")))


class Ledger:
    """Stored reports of a job and the record of which run wrote each batch's rows.

    Rows lie in one folder per report and run. They count once the run has
    recorded them, and until a later record for the same batch and report, so
    partial output of a stopped run and rows of earlier inputs are never read.
    """

    def __init__(self, t: Tables, job: str):
        self.t, self.spark = t, t.spark
        self.run_id = f"r{uuid.uuid4().hex}"
        self.root = output_dir(self.spark, job, t.base_dir)
        #: Rows that this run has written, by report: opening its folders, one for each batch, takes long.
        self.fresh: dict[str, DataFrame] = {}

    def records(self) -> DataFrame:
        """The newest record of every (batch_id, report)."""
        path = f"{self.root}/completion"
        schema = "batch_id string, report string, source string, status string, n_rows bigint, fingerprint string, run_id string, written_at timestamp"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        newest = F.max_by(F.struct("source", "status", "n_rows", "fingerprint", "run_id"), F.struct("written_at", "run_id"))
        return self.spark.read.schema(schema).parquet(path).groupBy("batch_id", "report").agg(newest.alias("r")).select("batch_id", "report", "r.*")

    def rows(self, report: str) -> DataFrame:
        """The rows of a report that count."""
        current = self.records().where((F.col("report") == report) & (F.col("status") == "written")).select("batch_id", "run_id")
        if report in self.fresh and current.where(F.col("run_id") != self.run_id).isEmpty():
            return self.fresh[report]
        schema = self.result(self.t, report).schema
        path = f"{self.root}/{report.lower()}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(StructType([*schema.fields, StructField("run_id", StringType())])).parquet(path)
        return stored.join(current, ["batch_id", "run_id"], "left_semi").select(*schema.names)

    def result(self, t: Tables, report: str) -> DataFrame:
        """What is to be stored for a report; the combined one builds on the stored rows of the others."""
        if report == COMBINED:
            return lay_over_template(t.uploads, t.sheet_rows, {r: self.rows(r) for r in REPORTS})
        return report_rows(t, report)

    def complete(self, report: str, pending: DataFrame, tables: Tables) -> None:
        """Write a report's rows for the pending batches, then record these as complete."""
        batches = pending.where(F.col("status") == "written").select("batch_id")
        rows = self.fresh[report] = store(self.result(inputs_of(tables, batches), report), "run-rows")
        replace_by_batch(rows, f"{self.root}/{report.lower()}/run_id={self.run_id}")
        counts = rows.groupBy("batch_id").agg(F.count("*").alias("n_rows"))
        pending.join(counts, "batch_id", "left").select(
            *STATUS_COLUMNS[:-1], F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "fingerprint",
            F.lit(self.run_id).alias("run_id"), F.current_timestamp().alias("written_at"),
        ).write.mode("append").parquet(f"{self.root}/completion")


def work_list(t: Tables, errors: DataFrame) -> DataFrame:
    """Status of every (batch, report), and of the combined report of workbook batches that have all three."""
    each = statuses(t, errors)
    whole = each.where((F.col("source") == "workbook") & (F.col("status") == "written")).groupBy("batch_id", "source", "status").agg(F.count("*").alias("n"))
    combined = whole.where(F.col("n") == len(REPORTS)).withColumn("report", F.lit(COMBINED)).select(*each.columns)
    return each.unionByName(combined).join(fingerprints(t), "batch_id", "left")


def reconcile(ledger: Ledger, again: bool) -> DataFrame:
    """Bring every report up to date, one after the other; ``again`` also redoes those complete."""
    t = ledger.t
    tables, by_upload = prepare(t)
    errors = input_validation_errors(tables.uploads, tables.sheet_rows, *(tables.prepared(name) for name in PREPARED[2:]))
    errors.write.mode("overwrite").parquet(f"{ledger.root}/errors")
    errors = t.spark.read.schema(errors.schema).parquet(f"{ledger.root}/errors")
    work = store(work_list(by_upload, errors), "run-work")
    for report in (*REPORTS, COMBINED):
        pending = work.where(F.col("report") == report)
        if not again:
            pending = pending.join(ledger.records(), ["batch_id", "report", "fingerprint"], "left_anti")
        if not pending.isEmpty():
            ledger.complete(report, pending, tables)
    asked = work.where(F.col("report") != COMBINED).select("batch_id", "report")
    return ledger.records().join(asked, ["batch_id", "report"], "left_semi").select(*STATUS_COLUMNS)


def reconciliation_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reconcile every upload set found: write reports and errors, return a status per set and report."""
    return reconcile(Ledger(Tables(spark, base_dir), "run"), again=True)


def resumable_reconciliation_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restartable entry point: skips what is complete for unchanged inputs and does the rest."""
    return reconcile(Ledger(Tables(spark, base_dir), "resumable_run"), again=False)
