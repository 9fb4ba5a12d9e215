"""The OP1 and OP2 venue reports: counted instruments and forms against the plan.

OP1 (tracks ASC and NOM) matches site and venue stripped of surrounding
whitespace with case and accents mattering, and item types ignoring case.
OP2 (track ACC) matches everything on folded text, so case and accents never
matter. Both are one configuration of :func:`venue_reconciliation`:

current fact rows (latest upload per slot, one copy per row) -> keys and
type text prepared once -> one aggregate of conditional sums per (batch,
site, venue), partial on the map side -> one left join onto the plan ->
per-row shortfall, ratio and check formulas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.checks import equality_check, guarded_ratio, plain_ratio, shortfall
from cuadre.functions.numbers import expected_value, measure_value
from cuadre.operators.current import current_rows, latest_uploads, routed_uploads
from cuadre.operators.routing import REPORT_SLOTS, readiness
from cuadre.operators.rules import CHECKED_FORMS, OP1, OP2, VenueReportSpec, key_expr, pattern_pivot, type_text
from cuadre.sources.tables import Tables, store

INSTRUMENT_COLUMNS = ("booklets", "answer_sheets", "booklets_nom", "answer_sheets_nom")


def inventory_facts(
    inventory_rows: DataFrame,
    slots: tuple[str, ...] | None = None,
    uploads: DataFrame | None = None,
    routed: DataFrame | None = None,
) -> DataFrame:
    """Current inventory rows with numeric ``qty``; text columns as typed."""
    cur = current_rows(
        inventory_rows,
        slots=slots,
        columns=("site", "venue", "item_type", "qty", "reported_at"),
        latest=uploads,
        routed=routed,
    )
    return cur.withColumn("qty", measure_value("qty"))


def venue_counts(facts: DataFrame, spec: VenueReportSpec, by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Per (``by``..., site key, venue key): one sum per measure of ``spec``.

    Sums whose key is NULL or empty can never match a plan row, so they are
    dropped.
    """
    p = spec.key_policy
    prepared = facts.where(F.col("slot").isin(*spec.slots)).select(
        *by,
        "slot",
        "qty",
        key_expr("site", p).alias("k_site"),
        key_expr("venue", p).alias("k_venue"),
        type_text("item_type", p).alias("type_text"),
    )
    sums = pattern_pivot(prepared, [*by, "k_site", "k_venue"], spec.measures, p)
    # A test of the keys alone would move below the aggregate, where every row's keys are cleaned a second time for it.
    site, venue = (F.length(F.coalesce(key, F.lit(""))) for key in ("k_site", "k_venue"))
    return sums.where(site * venue * F.col("n_fact_rows") > 0)


def venue_plan_rows(venue_plan: DataFrame, spec: VenueReportSpec) -> DataFrame:
    """Plan rows of the spec's sheet with prepared keys and a ``has_key`` flag."""
    p = spec.key_policy
    plan = venue_plan.where(F.col("sheet") == spec.sheet)
    ks, kv = key_expr("site", p), key_expr("venue", p)
    return plan.withColumn("p_site", ks).withColumn("p_venue", kv).withColumn(
        "has_key",
        F.coalesce(F.col("p_site"), F.lit("")) != F.lit("")
    ).withColumn("has_key", F.col("has_key") & (F.coalesce(F.col("p_venue"), F.lit("")) != F.lit("")))


def venue_reconciliation(plan: DataFrame, counts: DataFrame, spec: VenueReportSpec) -> DataFrame:
    """Join counts onto prepared plan rows and derive every report column.

    Returns batch_id, row_no, site, venue, then per instrument: exp, count,
    shortfall, guarded ratio; per form: exp, count, plain ratio or OK/ERR
    check; then cell_a and cell_d. Blank-key rows have NULL counts and
    results; repeated plan keys each get the full sums.
    """
    # Both sides can stem from one table, so they are joined by name; references would be ambiguous.
    sums = counts.withColumnsRenamed({"k_site": "p_site", "k_venue": "p_venue"})
    j = plan.join(sums, ["batch_id", "p_site", "p_venue"], "left")
    has_key = F.col("has_key")
    cols = [F.col("batch_id"), F.col("row_no"), F.col("site"), F.col("venue")]
    for m in spec.instruments:
        e = expected_value(f"exp_{m.name}")
        a = F.when(has_key, F.coalesce(F.col(m.name), F.lit(0.0)))
        cols += [
            e.alias(f"exp_{m.name}"),
            a.alias(m.name),
            F.when(has_key, shortfall(e, a)).alias(f"{m.name}_shortfall"),
            F.when(has_key, guarded_ratio(e, a)).alias(f"{m.name}_ratio"),
        ]
    for m in spec.forms:
        e = expected_value(f"exp_{m.name}")
        a = F.when(has_key, F.coalesce(F.col(m.name), F.lit(0.0)))
        cols += [e.alias(f"exp_{m.name}"), a.alias(m.name)]
        if m.name in CHECKED_FORMS:
            cols.append(F.when(has_key, equality_check(e, a)).alias(f"{m.name.split('_')[0]}_check"))
        else:
            cols.append(F.when(has_key, plain_ratio(e, a)).alias(f"{m.name}_ratio"))
    cols += [F.col("cell_a"), F.col("cell_d")]
    return j.select(*cols)


def venue_report(tables: Tables, spec: VenueReportSpec, uploads: DataFrame | None = None) -> DataFrame:
    """All plan rows of the spec's sheet, reconciled (no readiness filter)."""
    facts = inventory_facts(tables.inventory_rows, spec.slots, uploads, tables.prepared("inventory_uploads"))
    return venue_reconciliation(venue_plan_rows(tables.venue_plan, spec), venue_counts(facts, spec), spec)


def _columns(df: DataFrame, kinds: str) -> list[str]:
    base = ["batch_id", "row_no", "site", "venue"]
    out = []
    for c in df.columns:
        if c in base or c in ("cell_a", "cell_d"):
            continue
        stem = c.removeprefix("exp_").removesuffix("_shortfall").removesuffix("_ratio")
        is_instr = stem in INSTRUMENT_COLUMNS
        if (kinds == "instrument") == is_instr:
            out.append(c)
    return base + out


def table_readiness(tables: Tables) -> DataFrame:
    """Per table-delivered batch and report: ready flag and missing slots."""
    att = routed_uploads(tables.attendance_rows).select("batch_id", "slot")
    inv = routed_uploads(tables.inventory_rows).select("batch_id", "slot")
    att = att.where(F.col("slot").isin("asc", "nom", "acc"))
    inv = inv.where(~F.col("slot").isin("asc", "nom", "acc"))
    present = att.unionByName(inv).distinct()
    batches = tables.attendance_rows.select("batch_id").unionByName(tables.inventory_rows.select("batch_id"))
    return readiness(present, batches)


def current_uploads(tables: Tables) -> DataFrame:
    """The upload that counts of every (batch, slot) in the inventory rows, stored: a few rows per batch.

    Latest uploads, readiness and error rows all come from it, so the rows
    themselves are read once more only, for the counts.
    """
    return store(latest_uploads(tables.inventory_rows), "inventory-uploads")


def ready_batches(uploads: DataFrame, report: str) -> DataFrame:
    """Batches that have an upload for every slot the report needs."""
    need = REPORT_SLOTS[report]
    present = uploads.where(F.col("slot").isin(*need)).groupBy("batch_id").agg(F.count("*").alias("n"))
    return present.where(F.col("n") == len(need)).select("batch_id")


def ready_report(tables: Tables, spec: VenueReportSpec, uploads: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The full report for ready batches, and one error row per batch that is not ready.

    Errors cover batches found in the plan or the facts of this sheet.
    ``uploads`` is the table of :func:`current_uploads`, for callers that have it.
    """
    uploads = current_uploads(tables) if uploads is None else uploads
    report = venue_report(tables, spec, uploads)
    ready = ready_batches(uploads, spec.sheet)
    rows = report.join(ready, "batch_id", "left_semi").select(*report.columns)
    planned = tables.venue_plan.where(F.col("sheet") == spec.sheet).select("batch_id")
    seen = planned.unionByName(uploads.select("batch_id")).distinct()
    return rows, error_rows(seen.join(ready, "batch_id", "left_anti"), spec.sheet, uploads)


def error_rows(not_ready: DataFrame, report: str, uploads: DataFrame) -> DataFrame:
    """Error table rows (batch_id, report, code, slot, file_id, detail) for unready batches."""
    need = REPORT_SLOTS[report]
    have = uploads.where(F.col("slot").isin(*need)).groupBy("batch_id").agg(F.collect_set("slot").alias("have"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(s) for s in need]), F.coalesce("have", F.array().cast("array<string>"))))
    return not_ready.join(have, "batch_id", "left").select(
        "batch_id",
        F.lit(report).alias("report"),
        F.lit("missing_slot").alias("code"),
        F.lit(None).cast("string").alias("slot"),
        F.lit(None).cast("bigint").alias("file_id"),
        F.concat(F.lit("missing slots: "), F.array_join(missing, ", ")).alias("detail"),
    )


# --- jobs ----------------------------------------------------------------

def asc_nom_instrument_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per OP1 plan venue: ASC and NOM booklets and answer sheets against expected values."""
    df = venue_report(Tables(spark, base_dir), OP1)
    return df.select(*_columns(df, "instrument"))


def asc_form_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per OP1 plan venue: the twelve ASC auxiliary forms against expected values."""
    df = venue_report(Tables(spark, base_dir), OP1)
    return df.select(*_columns(df, "form"))


def acc_instrument_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per OP2 plan venue: ACC booklets and answer sheets, matched on folded text."""
    df = venue_report(Tables(spark, base_dir), OP2)
    return df.select(*_columns(df, "instrument"))


def acc_form_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per OP2 plan venue: the twelve ACC auxiliary forms, matched on folded text."""
    df = venue_report(Tables(spark, base_dir), OP2)
    return df.select(*_columns(df, "form"))


def write_ready_report(spark: SparkSession, base_dir: str, spec: VenueReportSpec) -> DataFrame:
    """Write the sheet's report by batch and its error rows; return the stored rows.

    Both tables are written whole, so a batch that changes its state loses
    the rows it had before; batches missing a slot get one error row each in
    the error table and no report rows.
    """
    from cuadre.sources.sinks import read_by_batch, replace_by_batch
    from cuadre.sources.tables import output_dir

    tables = Tables(spark, base_dir)
    rows, errors = ready_report(tables, spec)
    out = output_dir(spark, f"report_{spec.sheet.lower()}", base_dir)
    err_out = output_dir(spark, f"errors_{spec.sheet.lower()}", base_dir)
    replace_by_batch(rows, out)
    replace_by_batch(errors, err_out)
    return read_by_batch(spark, out, rows.schema)


def inventory_report_asc_nom_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The OP1 report for every ready upload set, written by batch with an error table."""
    return write_ready_report(spark, base_dir, OP1)


def inventory_report_acc_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The OP2 report for every ready upload set, written by batch with an error table."""
    return write_ready_report(spark, base_dir, OP2)


def _op1_sql(kinds: str) -> str:
    """Reference statement (DuckDB) for OP1 columns of one kind ('instrument' or 'form')."""
    from cuadre.functions import sql_snippets as q

    spec = OP1
    ks, kv = q.strip("site"), q.strip("venue")

    def match(m):
        return " OR ".join(f"contains(lower(item_type), lower('{p}'))" for p in m.patterns)

    sums = ",\n".join(
        f"sum(CASE WHEN slot = '{m.slot}' AND ({match(m)}) THEN {q.measure('qty')} END) AS {m.name}"
        for m in spec.measures
    )
    pk = f"coalesce({q.strip('p.site')}, '') <> '' AND coalesce({q.strip('p.venue')}, '') <> ''"
    cols = ["p.batch_id", "p.row_no", "p.site", "p.venue"]
    for m in spec.measures:
        if (m.kind == "instrument") != (kinds == "instrument"):
            continue
        e = q.expected(f"p.exp_{m.name}")
        a = f"(CASE WHEN {pk} THEN coalesce(g.{m.name}, 0.0) END)"
        cols += [f"{e} AS exp_{m.name}", f"{a} AS {m.name}"]
        if m.kind == "instrument":
            cols += [
                f"CASE WHEN {pk} THEN {e} - {a} END AS {m.name}_shortfall",
                f"CASE WHEN {pk} THEN (CASE WHEN {e} = 0 THEN 1.0 ELSE {a} / {e} END) END AS {m.name}_ratio",
            ]
        elif m.name in CHECKED_FORMS:
            cols.append(f"CASE WHEN {pk} THEN (CASE WHEN {a} = {e} THEN 'OK' ELSE 'ERR' END) END AS {m.name.split('_')[0]}_check")
        else:
            cols.append(f"CASE WHEN {pk} AND {e} <> 0 THEN {a} / {e} END AS {m.name}_ratio")
    return f"""
WITH f AS {q.current('inventory_rows', spec.slots, 'received_at')},
g AS (SELECT batch_id, {ks} AS ks, {kv} AS kv, {sums}
      FROM f WHERE coalesce({ks}, '') <> '' AND coalesce({kv}, '') <> '' GROUP BY ALL)
SELECT {', '.join(cols)}
FROM venue_plan p LEFT JOIN g ON g.batch_id = p.batch_id AND g.ks = {q.strip('p.site')} AND g.kv = {q.strip('p.venue')}
WHERE p.sheet = 'OP1'
"""


# Reference statements (DuckDB) for the OP1 instrument and form reconciliations.
ASC_NOM_INSTRUMENT_RECONCILIATION_SQL = _op1_sql("instrument")
ASC_FORM_RECONCILIATION_SQL = _op1_sql("form")
