"""Routing of uploaded files to report slots by name, and slot bookkeeping.

A file's slot comes from its name alone: upper-case it, delete the ASCII
spaces, then test substrings. Kind priority is applicants ('POSTULANTE'),
instruments ('INSTRUMENTO'), forms ('FA'); track priority is 'ASC', 'NOM',
'ACC', and forms never test 'NOM'. So 'ACTAS CUSCO' reads as ASC, and
'NOM ACC FA' is an ACC forms file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.text import compact_upper

APPLICANTS, INSTRUMENTS, FORMS = "applicants", "instruments", "forms"

ATTENDANCE_SLOTS = ("asc", "nom", "acc")
INSTRUMENT_SLOTS = ("asc_inst", "nom_inst", "acc_inst")
FORM_SLOTS = ("asc_fa", "acc_fa")
INVENTORY_SLOTS = INSTRUMENT_SLOTS + FORM_SLOTS
ALL_SLOTS = ATTENDANCE_SLOTS + INVENTORY_SLOTS

# Slots each report needs before it can be produced.
REPORT_SLOTS = {
    "ASISTENCIA": ("acc", "asc", "nom"),
    "OP1": ("asc_fa", "asc_inst", "nom_inst"),
    "OP2": ("acc_fa", "acc_inst"),
    "COMBINED": tuple(sorted(ALL_SLOTS)),
}
REPORTS = ("ASISTENCIA", "OP1", "OP2")


def kind_of(name: Column) -> Column:
    n = compact_upper(name)
    return (
        F.when(n.contains("POSTULANTE"), F.lit(APPLICANTS))
        .when(n.contains("INSTRUMENTO"), F.lit(INSTRUMENTS))
        .when(n.contains("FA"), F.lit(FORMS))
    )


def track_of(name: Column, kind: Column) -> Column:
    n = compact_upper(name)
    return (
        F.when(n.contains("ASC"), F.lit("ASC"))
        .when(n.contains("NOM") & (F.coalesce(kind, F.lit("")) != F.lit(FORMS)), F.lit("NOM"))
        .when(n.contains("ACC"), F.lit("ACC"))
    )


def slot_of(kind: Column, track: Column) -> Column:
    suffix = (
        F.when(kind == APPLICANTS, F.lit(""))
        .when(kind == INSTRUMENTS, F.lit("_inst"))
        .when(kind == FORMS, F.lit("_fa"))
    )
    return F.concat(F.lower(track), suffix)


def route(df: DataFrame, name_col: str = "file_name") -> DataFrame:
    """Add ``kind``, ``track`` and ``slot`` columns computed from the file name."""
    kind = kind_of(F.col(name_col))
    return (
        df.withColumn("kind", kind)
        .withColumn("track", track_of(F.col(name_col), F.col("kind")))
        .withColumn("slot", slot_of(F.col("kind"), F.col("track")))
    )


def route_files(uploads: DataFrame) -> DataFrame:
    """One row per uploaded file with its kind, track and slot (NULL when unrouted)."""
    return route(uploads).select("file_id", "batch_id", "file_name", "kind", "track", "slot")


def latest_file_per_slot(uploads: DataFrame) -> DataFrame:
    """Per (batch, slot) the file that counts: largest ``upload_seq``, then larger path.

    A later upload replaces an earlier one of the same slot; it never adds to it.
    One aggregate, partial on the map side; no window over whole batches.
    """
    routed = route(uploads).where(F.col("slot").isNotNull())
    pick = F.max_by(
        F.struct("file_id", "file_name", "path"), F.struct("upload_seq", "path")
    )
    return (
        routed.groupBy("batch_id", "slot")
        .agg(pick.alias("f"), F.count(F.lit(1)).alias("n_candidates"))
        .select(
            "batch_id",
            "slot",
            F.col("f.file_id").alias("file_id"),
            F.col("f.file_name").alias("file_name"),
            F.col("f.path").alias("path"),
            "n_candidates",
        )
    )


def readiness(present: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch and report: ready flag and sorted missing slots.

    ``present`` holds ``(batch_id, slot)`` pairs found; ``batches`` the batch
    ids to report on. The required slots are a literal array per report, so
    this is one small aggregate and a join, with no per-report passes.
    """
    have = present.where(F.col("slot").isNotNull()).groupBy("batch_id").agg(
        F.collect_set("slot").alias("have")
    )
    reports = F.array(
        *[
            F.struct(F.lit(r).alias("report"), F.array(*[F.lit(s) for s in sorted(REPORT_SLOTS[r])]).alias("need"))
            for r in ("ASISTENCIA", "OP1", "OP2", "COMBINED")
        ]
    )
    return (
        batches.select("batch_id")
        .distinct()
        .join(have, "batch_id", "left")
        .select("batch_id", F.coalesce("have", F.array().cast("array<string>")).alias("have"), F.explode(reports).alias("r"))
        .select(
            "batch_id",
            F.col("r.report").alias("report"),
            F.array_sort(F.array_except(F.col("r.need"), F.col("have"))).alias("missing"),
        )
        .select("batch_id", "report", (F.size("missing") == 0).alias("ready"), "missing")
    )
