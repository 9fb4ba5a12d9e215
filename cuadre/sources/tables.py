"""Access to the Parquet tables of a delivery folder.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``):

* ``uploads``, ``sheet_rows``: workbook-delivered upload sets (file list and
  the decoded cell grid of every readable workbook);
* ``attendance_rows``, ``inventory_rows``, ``site_plan``, ``venue_plan``:
  upload sets delivered as ordinary tables.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "uploads",
    "sheet_rows",
    "attendance_rows",
    "inventory_rows",
    "site_plan",
    "venue_plan",
)


class Tables:
    """Lazy readers for the tables of one folder; each call is a fresh, prunable scan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def prepared(self, name: str) -> DataFrame | None:
        """A table that a caller has worked out before and passes along, if there is one."""
        return None

    @property
    def uploads(self) -> DataFrame:
        return self.read("uploads")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")

    @property
    def attendance_rows(self) -> DataFrame:
        return self.read("attendance_rows")

    @property
    def inventory_rows(self) -> DataFrame:
        return self.read("inventory_rows")

    @property
    def site_plan(self) -> DataFrame:
        return self.read("site_plan")

    @property
    def venue_plan(self) -> DataFrame:
        return self.read("venue_plan")


class FrameTables(Tables):
    """Tables backed by given DataFrames instead of a folder."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self.frames = frames

    def read(self, name: str) -> DataFrame:
        return self.frames[name]

    def prepared(self, name: str) -> DataFrame | None:
        return self.frames.get(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share.

    Lineage is cut and job outputs land under ``spark.checkpoint.dir``. A
    session that names none uses the warehouse folder, which a cluster has to
    share as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def output_dir(spark: SparkSession, job: str, source_dir: str | None = None) -> str:
    """Output folder of a job under the shared folder.

    ``spark.cuadre.output.dir`` overrides the root. Outputs of different input
    folders are kept apart by a digest of the input path, so reruns over the
    same input replace their own rows.
    """
    root = spark.conf.get("spark.cuadre.output.dir", None)
    if not root:
        root = shared_dir(spark) + "/cuadre-output"
    sub = job
    if source_dir is not None:
        digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
        sub = f"{job}/{digest}"
    return f"{root.rstrip('/')}/{sub}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder, for one run's scratch or state."""
    return output_dir(spark, f"{job}/run-{uuid.uuid4().hex[:16]}")


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand at most so many rows to a Python function at once, for jobs that run inside this block."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, rows)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def scratch_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that writes a result and reads it back, as :func:`store` does; the tables go when the block ends.

    What outlives the block must be stored elsewhere inside it.
    """
    folder, number = fresh_dir(spark, job), itertools.count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    What follows starts from the written rows: they are computed once, and a
    lost executor costs no more than reading them again.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
