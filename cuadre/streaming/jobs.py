"""Structured Streaming jobs over fact rows arriving as files in a landing folder.

Each job reads the Parquet files that are new in ``landing`` as a stream,
keeps its progress in ``checkpoint`` and writes every micro-batch's changes
into ``out`` under a folder named by the batch id, overwritten if the batch
is replayed. A restart after a stop therefore resumes from the last committed
batch without double counting, and the final view reads the stored changes:
the newest version of each key wins.

The latest upload of a slot replaces earlier ones whatever the arrival order:
totals are kept per upload, and the view keeps only each slot's largest
``upload_id``, so an earlier upload's totals are retracted as soon as a later
one has arrived.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from cuadre.functions.numbers import measure_value
from cuadre.functions.times import hour_start
from cuadre.functions.text import strip_ws
from cuadre.operators.routing import ATTENDANCE_SLOTS, route
from cuadre.plans.attendance import MEASURES, TRACKS, attendance_report

VERSION = "_version"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Rows of a file that share one entry of the state.
BLOCK_ROWS = 4096


def read_landing(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files of a landing folder; what has arrived since the last run is one micro-batch."""
    return spark.readStream.schema(schema).parquet(landing)


def _versioned_sink(out: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn(VERSION, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def run_until_caught_up(stream: DataFrame, checkpoint: str, out: str, mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_versioned_sink(out))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def latest_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest stored version of each key."""
    stored = spark.read.option("basePath", out).parquet(f"{out}/batch=*")
    w = Window.partitionBy(*keys).orderBy(F.col(VERSION).desc())
    return stored.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", VERSION, "batch")


# --- rows that arrive more than once -----------------------------------------------

@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep the state of streams that start inside this block in an embedded database, not in memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def first_arrivals(rows: DataFrame, order: str | None = None) -> DataFrame:
    """Pass each (upload_id, row_no) of a stream on once; of copies that arrive together, the one with the least ``order``.

    The state holds one bit for each row of a file, in blocks of BLOCK_ROWS rows. A micro-batch reads and writes only
    the blocks that its own rows fall into.
    """
    names, texts = rows.columns, [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]

    def fresh(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(frames))
        arrived = (arrived.sort_values(order, kind="stable") if order else arrived).drop_duplicates("row_no")
        place = arrived["row_no"].to_numpy() % BLOCK_ROWS
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(BLOCK_ROWS, np.uint8)
        new = seen[place] == 0
        if new.any():
            seen[place] = 1
            state.update((np.packbits(seen).tobytes(),))
            yield arrived.loc[new, names].astype(dict.fromkeys(texts, object))

    blocks = rows.withColumn("_block", F.expr(f"row_no div {BLOCK_ROWS}")).groupBy("upload_id", "_block")
    return blocks.applyInPandasWithState(fresh, rows.schema, "seen binary", "append", GroupStateTimeout.NoTimeout)


def store_first_arrivals(rows: DataFrame, checkpoint: str, out: str, order: str | None = None, summarize=lambda rows: rows) -> None:
    """Add to ``out`` what the rows of each micro-batch that are new give; a replayed micro-batch replaces its part."""

    def write(df: DataFrame, batch_id: int) -> None:
        summarize(df).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    with state_on_disk(rows.sparkSession):
        stream = first_arrivals(rows, order).writeStream.option("checkpointLocation", checkpoint)
        stream.foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def stored_parts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.option("basePath", out).parquet(f"{out}/batch=*").drop("batch")


def streaming_dedup_rows(spark: SparkSession, landing: str, schema: StructType, checkpoint: str, out: str) -> DataFrame:
    """Pass each (upload_id, row_no) on once, the first time it arrives."""
    store_first_arrivals(read_landing(spark, landing, schema), checkpoint, out, "received_at")
    return stored_parts(spark, out).select(*schema.names)


# --- per-venue inventory totals -------------------------------------------------

def inventory_sums(rows: DataFrame) -> DataFrame:
    """Sums per (batch, slot, upload, stripped site, stripped venue).

    Rows with empty keys are kept under NULL keys so the slot's latest upload
    is known even when it holds no usable key.
    """
    s, v = strip_ws("site"), strip_ws("venue")
    usable = s.isNotNull() & (s != "") & v.isNotNull() & (v != "")
    return route(rows).where(F.col("slot").isNotNull()).groupBy(
        "batch_id", "slot", "upload_id",
        F.when(usable, s).alias("site"), F.when(usable, v).alias("venue"),
    ).agg(F.sum(measure_value("qty")).alias("qty_total"), F.count(F.lit(1)).alias("n_rows"))


def current_only(df: DataFrame) -> DataFrame:
    """Keep rows of each (batch, slot)'s largest upload_id."""
    latest = df.groupBy("batch_id", "slot").agg(F.max("upload_id").alias("upload_id"))
    return df.join(latest, ["batch_id", "slot", "upload_id"], "left_semi")


def streaming_inventory_totals(spark: SparkSession, landing: str, schema: StructType, checkpoint: str, out: str) -> DataFrame:
    """Add what has arrived in the landing folder to the totals and return the current ones."""
    rows = read_landing(spark, landing, schema).select("batch_id", "file_name", "upload_id", "row_no", "site", "venue", "qty", "received_at")
    store_first_arrivals(rows, checkpoint, out, "received_at", inventory_sums)
    sums = current_only(stored_parts(spark, out))
    return sums.where(F.col("site").isNotNull()).groupBy("batch_id", "slot", "site", "venue").agg(
        F.sum("qty_total").alias("qty_total"), F.sum("n_rows").alias("n_rows")
    )


# --- attendance report ------------------------------------------------------

def attendance_sums(rows: DataFrame) -> DataFrame:
    """Attendance sums per (batch, slot, upload, site as typed)."""
    routed = route(rows).where(F.col("slot").isin(*ATTENDANCE_SLOTS))
    return routed.groupBy("batch_id", "slot", "upload_id", "site").agg(
        *[F.sum(measure_value(m)).alias(m) for m in MEASURES]
    )


def streaming_attendance_report(
    spark: SparkSession, landing: str, schema: StructType, plan: DataFrame, checkpoint: str, out: str
) -> DataFrame:
    """Keep the ASISTENCIA report current while attendance rows stream in; return it at the end."""
    rows = read_landing(spark, landing, schema).select("batch_id", "file_name", "upload_id", "row_no", "site", *MEASURES)
    store_first_arrivals(rows, checkpoint, out, summarize=attendance_sums)
    sums = current_only(stored_parts(spark, out))
    per_site = sums.where(F.col("site").isNotNull()).groupBy("batch_id", F.col("site").alias("site_key")).agg(
        *[F.sum(F.when(F.col("slot") == t, F.col(m)).otherwise(0.0)).alias(f"{t}_{m}") for t in TRACKS for m in MEASURES]
    )
    return attendance_report(plan, per_site)


# --- upload slot tracker ------------------------------------------------------------

def slot_tracker_stream(uploads: DataFrame) -> DataFrame:
    """Streaming current file per (batch, slot): largest upload_seq, then larger path."""
    routed = route(uploads).where(F.col("slot").isNotNull())
    return routed.groupBy("batch_id", "slot").agg(
        F.max_by(F.struct("file_id", "file_name", "path"), F.struct("upload_seq", "path")).alias("f"),
        F.count(F.lit(1)).alias("n_candidates"),
    ).select("batch_id", "slot", "f.file_id", "f.file_name", "f.path", "n_candidates")


def upload_slot_tracker_stream(spark: SparkSession, landing: str, schema: StructType, checkpoint: str, out: str) -> DataFrame:
    """Route uploads as they arrive and keep the current file of every slot."""
    run_until_caught_up(slot_tracker_stream(read_landing(spark, landing, schema)), checkpoint, out)
    return latest_versions(spark, out, ["batch_id", "slot"]).select(
        "batch_id", "slot", "file_id", "file_name", "path", "n_candidates"
    )


# --- event-time hourly counts behind a watermark ---------------------------------

def hourly_receipts_watermark(
    spark: SparkSession, landing: str, schema: StructType, checkpoint: str, out: str, delay_hours: int = 2
) -> DataFrame:
    """Hourly counts by event time (reported_at), dropping rows behind the watermark.

    A row's watermark is the largest reported_at of all rows received strictly
    before it, minus ``delay_hours``. The stream carries that maximum across
    micro-batches in a one-row state written with each batch; inside a batch
    the running maximum is a window over one row per distinct received_at,
    split by minute so no task ranks a whole batch.
    """
    state_dir = f"{out}/state"

    def write(df: DataFrame, batch_id: int) -> None:
        try:
            prev = (
                spark.read.parquet(f"{state_dir}/batch=*").where(F.col(VERSION) < batch_id)
                .agg(F.max("max_reported").alias("m")).first()["m"]
            )
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            prev = None
        per_time = df.groupBy("received_at").agg(F.max("reported_at").alias("m"))
        # Whole minutes as numbers: truncating a time would pass through the session's time zone.
        per_time = per_time.withColumn("minute", F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("received_at")))
        in_minute = Window.partitionBy("minute").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
        per_time = per_time.withColumn("before_in_minute", F.max("m").over(in_minute))
        minutes = per_time.groupBy("minute").agg(F.max("m").alias("mm"))
        earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
        minutes = minutes.withColumn("before_minute", F.max("mm").over(earlier)).drop("mm")
        prev_lit = F.lit(prev).cast("timestamp_ntz")
        marks = per_time.join(minutes, "minute").select(
            "received_at",
            (F.greatest(prev_lit, F.col("before_minute"), F.col("before_in_minute")) - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("wm"),
        )
        rows = df.where(F.col("reported_at").isNotNull()).join(marks, "received_at")
        kept = rows.where(F.col("wm").isNull() | (F.col("reported_at") >= F.col("wm")))
        counts = kept.groupBy("batch_id", hour_start("reported_at").alias("window_start")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum(measure_value("qty")).alias("qty_total")
        )
        counts.withColumn(VERSION, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
        df.agg(F.max("reported_at").alias("max_reported")).withColumn(VERSION, F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).parquet(f"{state_dir}/batch={batch_id}")

    q = (
        read_landing(spark, landing, schema).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    counts = spark.read.option("basePath", f"{out}/counts").parquet(f"{out}/counts/batch=*")
    return counts.groupBy("batch_id", "window_start").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("qty_total").alias("qty_total")
    )

