"""Upload bookkeeping jobs: routing, the file that counts per slot, readiness.

All of these read only names and ids, so their scans prune to a few columns;
each is one partial aggregate at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.current import upload_slots
from cuadre.operators.routing import latest_file_per_slot, readiness, route, route_files
from cuadre.plans.inventory import table_readiness
from cuadre.sources.tables import Tables


def route_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each uploaded file's kind, track and report slot, from its name alone."""
    return route_files(Tables(spark, base_dir).uploads)


def latest_file_per_slot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload set and slot, the one file that counts (latest upload wins)."""
    return latest_file_per_slot(Tables(spark, base_dir).uploads)


def report_readiness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workbook upload set and report: whether every required slot was uploaded."""
    uploads = Tables(spark, base_dir).uploads
    present = route(uploads.select("batch_id", "file_name")).select("batch_id", "slot").distinct()
    return readiness(present, uploads.select("batch_id"))


def report_readiness_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per table-delivered upload set and report: whether every required slot is present."""
    return table_readiness(Tables(spark, base_dir))


def superseded_uploads(attendance_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """Uploads replaced by a later upload of the same slot, whose rows reports ignore."""

    def per_upload(df):
        u = route(df.select("batch_id", "file_name", "upload_id", "row_no")).where(F.col("slot").isNotNull())
        return u.groupBy("batch_id", "slot", "upload_id").agg(
            F.min("file_name").alias("file_name"), F.countDistinct("row_no").alias("n_rows")
        )

    ups = per_upload(attendance_rows).unionByName(per_upload(inventory_rows))
    latest = ups.groupBy("batch_id", "slot").agg(F.max("upload_id").alias("replaced_by"))
    return (
        ups.join(latest, ["batch_id", "slot"])
        .where(F.col("upload_id") != F.col("replaced_by"))
        .select("upload_id", "batch_id", "slot", "file_name", "replaced_by", "n_rows")
    )


def superseded_uploads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads replaced by a later upload of their slot, with their row counts."""
    t = Tables(spark, base_dir)
    return superseded_uploads(t.attendance_rows, t.inventory_rows)


def current_uploads(attendance_rows: DataFrame, inventory_rows: DataFrame) -> DataFrame:
    """(batch_id, slot, upload_id) of uploads that are the latest of their slot."""
    ups = upload_slots(attendance_rows).unionByName(upload_slots(inventory_rows))
    return ups.groupBy("batch_id", "slot").agg(F.max("upload_id").alias("upload_id"))
