"""The ASISTENCIA report: attendance per planned site, per track, with checks.

For each plan row: the four attendance measures summed per track (ASC, NOM,
ACC), ASC+NOM totals, a control check of the plan's column D against total
inconsistencies, and a check that ACC reported no inconsistencies.

Plan: current fact rows -> one aggregate holding all tracks as conditional
sums (partial on the map side, so a site holding a third of the rows costs
one row per task) -> one left join onto the plan -> one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.checks import equality_check, zero_check
from cuadre.functions.numbers import expected_value, measure_value
from cuadre.functions.text import strip_ws
from cuadre.operators.current import current_rows
from cuadre.operators.routing import ATTENDANCE_SLOTS
from cuadre.sources.tables import Tables

MEASURES = ("registered", "at_venue", "in_room", "inconsistencies")
TRACKS = ("asc", "nom", "acc")

REPORT_COLUMNS = (
    ["batch_id", "row_no", "site", "control"]
    + [f"asc_{m}" for m in MEASURES]
    + [f"nom_{m}" for m in MEASURES]
    + [f"total_{m}" for m in MEASURES]
    + ["control_check"]
    + [f"acc_{m}" for m in MEASURES]
    + ["acc_check"]
)


def attendance_facts(attendance_rows: DataFrame, routed: DataFrame | None = None) -> DataFrame:
    """Current attendance rows of slots asc, nom and acc with numeric measures.

    Columns: batch_id, slot, track, upload_id, row_no, site (as typed),
    reported_at and the four measures (stripped plain decimal, else 0).
    """
    cur = current_rows(
        attendance_rows,
        slots=ATTENDANCE_SLOTS,
        columns=("site", *MEASURES, "reported_at"),
        order=None,
        routed=routed,
    )
    return cur.select(
        "batch_id",
        "slot",
        "track",
        "upload_id",
        "row_no",
        "site",
        "reported_at",
        *[measure_value(m).alias(m) for m in MEASURES],
    )


def site_sums(facts: DataFrame, site_key=None, by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Per (``by``..., site key): each measure summed per track, as 12 columns.

    ``site_key`` defaults to the fact site exactly as typed (not stripped),
    which is how the report matches; NULL sites are dropped.
    """
    key = F.col("site") if site_key is None else site_key
    aggs = [
        F.sum(F.when(F.col("slot") == t, F.col(m)).otherwise(F.lit(0.0))).alias(f"{t}_{m}")
        for t in TRACKS
        for m in MEASURES
    ]
    return (
        facts.withColumn("_key", key)
        .where(F.col("_key").isNotNull())
        .groupBy(*by, F.col("_key").alias("site_key"))
        .agg(*aggs)
    )


def attendance_report(plan: DataFrame, sums: DataFrame) -> DataFrame:
    """Left-join per-site sums onto the plan and derive totals and checks.

    Every plan row appears once; a repeated plan site gets the full sums on
    each row. The plan key is stripped of surrounding whitespace, the fact key
    is not, so padded fact sites never match. Rows with an empty plan key keep
    site and control and have every computed column NULL.
    """
    p = plan.select(
        "batch_id",
        "row_no",
        "site",
        expected_value("control").alias("control"),
        F.coalesce(strip_ws("site"), F.lit("")).alias("plan_key"),
    )
    # Both sides can stem from one table, so they are joined by name; references would be ambiguous.
    j = p.join(sums.withColumnRenamed("site_key", "plan_key"), ["batch_id", "plan_key"], "left")
    has_key = F.col("plan_key") != ""

    def v(name):
        return F.when(has_key, F.coalesce(F.col(name), F.lit(0.0)))

    cols = {f"{t}_{m}": v(f"{t}_{m}") for t in TRACKS for m in MEASURES}
    totals = {f"total_{m}": cols[f"asc_{m}"] + cols[f"nom_{m}"] for m in MEASURES}
    out = {
        "batch_id": F.col("batch_id"),
        "row_no": F.col("row_no"),
        "site": F.col("site"),
        "control": F.col("control"),
        **{k: cols[k] for k in cols if k.startswith(("asc_", "nom_"))},
        **totals,
        "control_check": F.when(has_key, equality_check(F.col("control"), totals["total_inconsistencies"])),
        **{k: cols[k] for k in cols if k.startswith("acc_")},
        "acc_check": F.when(has_key, zero_check(cols["acc_inconsistencies"])),
    }
    return j.select(*[out[c].alias(c) for c in REPORT_COLUMNS])


def attendance_report_tables(tables: Tables) -> DataFrame:
    """The ASISTENCIA report of every table-delivered upload set."""
    facts = attendance_facts(tables.attendance_rows, tables.prepared("attendance_uploads"))
    return attendance_report(tables.site_plan, site_sums(facts))


def attendance_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per planned site of each upload set: attendance per track, totals and two checks."""
    return attendance_report_tables(Tables(spark, base_dir))


def _attendance_report_sql() -> str:
    from cuadre.functions import sql_snippets as q

    sums = ",\n".join(
        f"sum(CASE WHEN slot = '{t}' THEN {q.measure(m)} ELSE 0 END) AS {t}_{m}"
        for t in TRACKS
        for m in MEASURES
    )
    key = f"coalesce({q.strip('p.site')}, '')"

    def v(c):
        return f"CASE WHEN {key} <> '' THEN coalesce(s.{c}, 0.0) END"

    cols = ["p.batch_id", "p.row_no", "p.site", f"{q.expected('p.control')} AS control"]
    cols += [f"{v(f'asc_{m}')} AS asc_{m}" for m in MEASURES]
    cols += [f"{v(f'nom_{m}')} AS nom_{m}" for m in MEASURES]
    cols += [f"{v(f'asc_{m}')} + {v(f'nom_{m}')} AS total_{m}" for m in MEASURES]
    cols += [
        f"CASE WHEN {key} <> '' THEN (CASE WHEN {q.expected('p.control')} = "
        f"{v('asc_inconsistencies')} + {v('nom_inconsistencies')} THEN 'OK' ELSE 'ERR' END) END AS control_check"
    ]
    cols += [f"{v(f'acc_{m}')} AS acc_{m}" for m in MEASURES]
    cols += [f"CASE WHEN {key} <> '' THEN (CASE WHEN {v('acc_inconsistencies')} = 0 THEN 'OK' ELSE 'ERR' END) END AS acc_check"]
    return f"""
WITH f AS {q.current('attendance_rows', ATTENDANCE_SLOTS)},
s AS (SELECT batch_id, site, {sums} FROM f WHERE site IS NOT NULL GROUP BY batch_id, site)
SELECT {', '.join(cols)}
FROM site_plan p LEFT JOIN s ON s.batch_id = p.batch_id AND s.site = {key}
"""


# Reference statement (DuckDB) for the report over attendance_rows and site_plan.
ATTENDANCE_REPORT_SQL = _attendance_report_sql()
