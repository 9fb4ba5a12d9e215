"""Selection of the fact rows that count: latest upload per slot, one copy per row.

Flattened fact tables carry every delivered upload, so a slot can hold rows of
several uploads; only the largest ``upload_id`` of each (batch, slot) counts.
A spreadsheet row (``upload_id``, ``row_no``) can also arrive more than once
(exact repeats, or re-sends with a later ``received_at``); it counts once,
as its earliest copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.operators.routing import route


def upload_slots(facts: DataFrame) -> DataFrame:
    """Distinct (batch_id, slot, upload_id) of a fact table; routed, NULL slots dropped."""
    return (
        routed_uploads(facts)
        .where(F.col("slot").isNotNull())
        .groupBy("batch_id", "slot", "upload_id")
        .agg(F.min("file_name").alias("file_name"))
    )


def routed_uploads(facts: DataFrame) -> DataFrame:
    """Distinct (batch_id, file_name, upload_id) with their ``kind``, ``track`` and ``slot``."""
    files = facts.groupBy("batch_id", "file_name", "upload_id").agg(F.count("*").alias("n"))
    # The count ties the name to the aggregate; otherwise filters on the slot move below it and route every row.
    return route(files.withColumn("file_name", F.when(F.col("n") > 0, F.col("file_name"))).drop("n"))


def latest_uploads(facts: DataFrame) -> DataFrame:
    """Largest ``upload_id`` per (batch_id, slot): the one upload of a slot that counts.

    Files that route to no slot stand under a NULL slot, so every batch is seen.
    """
    return routed_uploads(facts).groupBy("batch_id", "slot").agg(F.max("upload_id").alias("upload_id"))


def one_copy(df: DataFrame, keys=("upload_id", "row_no"), order: str | None = "received_at") -> DataFrame:
    """Keep one row per ``keys``: the copy with the smallest ``order`` value.

    Copies sharing that value are identical, so the result is deterministic.
    Rows are shuffled on the row key (which is spread evenly, unlike any site
    or batch key) before they are numbered; otherwise Spark sorts them twice,
    to look for copies ahead of the shuffle as well.
    """
    if order is None or order not in df.columns:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc_nulls_last())
    return df.repartition(*keys).withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def current_rows(
    facts: DataFrame,
    slots: tuple[str, ...] | None = None,
    columns: tuple[str, ...] | None = None,
    order: str | None = "received_at",
    latest: DataFrame | None = None,
    routed: DataFrame | None = None,
) -> DataFrame:
    """Routed fact rows of the latest upload per slot, one copy per spreadsheet row.

    Adds ``kind``, ``track`` and ``slot``. ``columns`` prunes the payload
    before the dedup shuffle. The uploads that count are a few rows per batch,
    so they are sent to every executor, and the fact rows are filtered before
    they are shuffled. A caller that has the table of :func:`latest_uploads`
    already passes it as ``latest``, and a stored table of
    :func:`routed_uploads` as ``routed``, which saves a scan of the facts.
    """
    keep = ["batch_id", "file_name", "upload_id", "row_no"]
    if columns:
        keep += [c for c in columns if c not in keep]
        if order and order in facts.columns and order not in keep:
            keep.append(order)
        facts = facts.select(*keep)
    uploads = (routed_uploads(facts) if routed is None else routed).where(F.col("slot").isNotNull())
    if slots is not None:
        uploads = uploads.where(F.col("slot").isin(*slots))
    if latest is None:
        newest = F.max("upload_id").over(Window.partitionBy("batch_id", "slot"))
        uploads = uploads.withColumn("_newest", newest).where("upload_id = _newest").drop("_newest")
    else:
        uploads = uploads.join(latest, ["batch_id", "slot", "upload_id"], "left_semi")
    chosen = facts.join(F.broadcast(uploads), ["batch_id", "file_name", "upload_id"])
    return one_copy(chosen, order=order)
