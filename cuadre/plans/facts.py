"""Analyses of the current fact rows: category totals, attendance rates, mixes.

"Current" rows are those of the latest upload of each (batch, slot), one
copy per spreadsheet row (see :mod:`cuadre.operators.current`). Every job
here is a projection followed by one partial aggregate, so hot sites cost one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.checks import safe_ratio
from cuadre.functions.text import fold_text, strip_ws
from cuadre.operators.routing import FORM_SLOTS, INSTRUMENT_SLOTS, INVENTORY_SLOTS
from cuadre.operators.rule_table import categories_of_texts
from cuadre.operators.rules import (
    FORM_CATEGORIES,
    GENERAL_BOOKLET,
    INSTRUMENT_CATEGORIES,
    PEDAGOGICAL_BOOKLET,
    categories_of,
    pattern_match,
)
from cuadre.plans.attendance import MEASURES, attendance_facts
from cuadre.plans.inventory import inventory_facts
from cuadre.sources.tables import Tables


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def with_categories(facts: DataFrame) -> DataFrame:
    """Add ``categories``: the instrument or form categories the item type matches."""
    text = F.lower(F.col("item_type"))
    return facts.withColumn(
        "categories",
        F.when(F.col("kind") == "instruments", categories_of(text, INSTRUMENT_CATEGORIES))
        .when(F.col("kind") == "forms", categories_of(text, FORM_CATEGORIES))
        .otherwise(F.array().cast("array<string>")),
    )


def category_totals_by_venue(inventory_rows: DataFrame) -> DataFrame:
    """Per (batch, slot, stripped site, stripped venue, category): quantity and rows.

    A row counts in every category it matches; rows matching none, and rows
    with an empty stripped site or venue, are left out.
    """
    facts = inventory_facts(inventory_rows, INVENTORY_SLOTS)
    facts = facts.withColumn("site", strip_ws("site")).withColumn("venue", strip_ws("venue"))
    facts = with_categories(facts.where(_nonempty("site") & _nonempty("venue")))
    return (
        facts.select("batch_id", "slot", "site", "venue", "qty", F.explode("categories").alias("category"))
        .groupBy("batch_id", "slot", "site", "venue", "category")
        .agg(F.sum("qty").alias("qty_total"), F.count(F.lit(1)).alias("n_rows"))
    )


def category_totals_by_venue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pattern pivot behind every inventory report, per venue and category."""
    return category_totals_by_venue(Tables(spark, base_dir).inventory_rows)


def custom_category_totals(inventory_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Quantity and rows per venue in the categories of a rule table of (pattern, category), of any length.

    A row counts once in every category of which its lower-cased item type contains a pattern. Counts are summed by
    item type first, and only distinct item types are compared with the rules.
    """
    facts = inventory_facts(inventory_rows, INVENTORY_SLOTS).where("item_type is not null")
    facts = facts.withColumns({"site": strip_ws("site"), "venue": strip_ws("venue"), "text": F.lower("item_type")})
    key = ["batch_id", "slot", "site", "venue"]
    sums = facts.where(_nonempty("site") & _nonempty("venue")).groupBy(*key, "text").agg(F.sum("qty").alias("qty"), F.count("*").alias("n"))
    # The texts come from the plain table, which is cheaper to read again than the sums.
    texts = inventory_rows.select(F.lower("item_type").alias("text")).distinct()
    sorted_out = sums.join(categories_of_texts(texts, rules), "text")
    return sorted_out.groupBy(*key, "category").agg(F.sum("qty").alias("qty_total"), F.sum("n").alias("n_rows"))


def fold_text_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded form of every distinct site, venue and item-type text of the counts.

    The distinct texts are found first (a partial aggregate), so each text is
    folded once however many rows hold it.
    """
    inv = Tables(spark, base_dir).inventory_rows
    texts = (
        inv.select(F.explode(F.array("site", "venue", "item_type")).alias("input"))
        .where(F.col("input").isNotNull())
        .distinct()
    )
    return texts.select("input", fold_text("input").alias("folded"))


# --- attendance ------------------------------------------------------------

def _attendance_by(facts: DataFrame, keys: list[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])


def attendance_rates_by_site_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload set, track and stripped site: attendance sums and venue and room rates."""
    facts = attendance_facts(Tables(spark, base_dir).attendance_rows)
    facts = facts.withColumn("site", strip_ws("site")).where(_nonempty("site"))
    agg = _attendance_by(facts, ["batch_id", "track", "site"])
    return agg.select(
        "batch_id",
        "track",
        "site",
        *MEASURES,
        safe_ratio(F.col("at_venue"), F.col("registered")).alias("venue_rate"),
        safe_ratio(F.col("in_room"), F.col("at_venue")).alias("room_rate"),
    )


def attendance_funnel_by_track_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload set and track: registered, arrived, seated, no-shows and conversion rates."""
    facts = attendance_facts(Tables(spark, base_dir).attendance_rows)
    agg = _attendance_by(facts, ["batch_id", "track"])
    return agg.select(
        "batch_id",
        "track",
        *MEASURES,
        (F.col("registered") - F.col("at_venue")).alias("no_shows"),
        safe_ratio(F.col("at_venue"), F.col("registered")).alias("venue_rate"),
        safe_ratio(F.col("in_room"), F.col("at_venue")).alias("room_rate"),
    )


def top_inconsistency_sites_job(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per upload set, the five sites with the most inconsistency cases over all tracks.

    The ranking window runs over per-site sums (one row per site), not over
    fact rows.
    """
    facts = attendance_facts(Tables(spark, base_dir).attendance_rows)
    facts = facts.withColumn("site", strip_ws("site")).where(_nonempty("site"))
    agg = facts.groupBy("batch_id", "site").agg(
        F.sum("inconsistencies").alias("inconsistencies"), F.sum("registered").alias("registered")
    )
    w = Window.partitionBy("batch_id").orderBy(F.col("inconsistencies").desc(), F.col("site").asc())
    return (
        agg.where(F.col("inconsistencies") > 0)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(
            "batch_id",
            "rank",
            "site",
            "inconsistencies",
            "registered",
            safe_ratio(F.col("inconsistencies"), F.col("registered")).alias("rate"),
        )
    )


# --- instruments -------------------------------------------------------------

def nom_booklet_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload set and site: NOM booklets split between pedagogical and general-skills."""
    facts = inventory_facts(Tables(spark, base_dir).inventory_rows, ("nom_inst",))
    facts = facts.withColumn("site", strip_ws("site")).where(_nonempty("site"))
    text = F.lower("item_type")
    agg = facts.groupBy("batch_id", "site").agg(
        F.sum(F.when(pattern_match(text, (PEDAGOGICAL_BOOKLET,), "strip"), F.col("qty")).otherwise(0.0)).alias("pedagogical"),
        F.sum(F.when(pattern_match(text, (GENERAL_BOOKLET,), "strip"), F.col("qty")).otherwise(0.0)).alias("general"),
    )
    return agg.select(
        "batch_id", "site", "pedagogical", "general",
        safe_ratio(F.col("general"), F.col("pedagogical") + F.col("general")).alias("general_share"),
    )


def site_monthly_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Booklets counted per site and calendar month over all upload sets."""
    facts = inventory_facts(Tables(spark, base_dir).inventory_rows, INSTRUMENT_SLOTS)
    facts = (
        facts.where(F.col("reported_at").isNotNull())
        .withColumn("site", strip_ws("site"))
        .withColumn("venue", strip_ws("venue"))
        .where(_nonempty("site"))
    )
    booklet = pattern_match(F.lower("item_type"), (PEDAGOGICAL_BOOKLET, GENERAL_BOOKLET), "strip")
    return (
        facts.groupBy("site", F.trunc("reported_at", "month").alias("month"))
        .agg(
            F.sum(F.when(booklet, F.col("qty")).otherwise(0.0)).alias("booklets"),
            F.countDistinct("batch_id").alias("n_batches"),
            F.countDistinct(F.when(_nonempty("venue"), F.col("venue"))).alias("n_venues"),
        )
    )


def applicants_vs_booklets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload set and site: ASC+NOM registered applicants against booklets counted."""
    t = Tables(spark, base_dir)
    att = attendance_facts(t.attendance_rows).where(F.col("slot").isin("asc", "nom"))
    att = att.withColumn("site", strip_ws("site")).where(_nonempty("site"))
    reg = att.groupBy("batch_id", "site").agg(F.sum("registered").alias("registered"))
    inv = inventory_facts(t.inventory_rows, ("asc_inst", "nom_inst"))
    inv = inv.withColumn("site", strip_ws("site")).where(_nonempty("site"))
    text = F.lower("item_type")
    booklet = F.when(
        F.col("slot") == "asc_inst", pattern_match(text, (PEDAGOGICAL_BOOKLET,), "strip")
    ).otherwise(pattern_match(text, (PEDAGOGICAL_BOOKLET, GENERAL_BOOKLET), "strip"))
    bk = inv.groupBy("batch_id", "site").agg(F.sum(F.when(booklet, F.col("qty")).otherwise(0.0)).alias("booklets"))
    j = reg.join(bk, ["batch_id", "site"], "full")
    return j.select(
        "batch_id",
        "site",
        F.coalesce("registered", F.lit(0.0)).alias("registered"),
        F.coalesce("booklets", F.lit(0.0)).alias("booklets"),
        (F.coalesce("booklets", F.lit(0.0)) - F.coalesce("registered", F.lit(0.0))).alias("surplus"),
    )


def negative_quantities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current counted quantities below zero, which reduce report sums."""
    from cuadre.functions.numbers import plain_number
    from cuadre.operators.current import current_rows

    cur = current_rows(
        Tables(spark, base_dir).inventory_rows,
        slots=INVENTORY_SLOTS,
        columns=("site", "venue", "item_type", "qty"),
    )
    q = plain_number("qty")
    return cur.where(q < 0).select(
        "upload_id", "row_no", "batch_id", "slot", "site", "venue", "item_type", q.alias("qty")
    )


def multi_category_form_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form rows whose item type matches several form categories (counted in each)."""
    from cuadre.operators.current import current_rows

    cur = current_rows(Tables(spark, base_dir).inventory_rows, slots=FORM_SLOTS, columns=("item_type",))
    cats = categories_of(F.lower("item_type"), FORM_CATEGORIES)
    return (
        cur.withColumn("categories", F.array_sort(cats))
        .where(F.size("categories") >= 2)
        .select("upload_id", "row_no", "batch_id", "slot", "item_type", "categories")
    )


def uncategorized_item_types_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item types in current counts that match no category of their kind."""
    facts = with_categories(inventory_facts(Tables(spark, base_dir).inventory_rows, INVENTORY_SLOTS))
    return (
        facts.where(F.size("categories") == 0)
        .groupBy("kind", "item_type")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("qty").alias("qty_total"),
            F.countDistinct("batch_id").alias("n_batches"),
        )
    )


def venue_report_span_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload set and venue: first and last report time and how long reporting took."""
    facts = inventory_facts(Tables(spark, base_dir).inventory_rows, INVENTORY_SLOTS)
    facts = facts.withColumn("site", strip_ws("site")).withColumn("venue", strip_ws("venue"))
    facts = facts.where(_nonempty("site") & _nonempty("venue"))
    agg = facts.groupBy("batch_id", "site", "venue").agg(
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    span = F.timestamp_diff("MICROSECOND", F.col("first_reported_at"), F.col("last_reported_at")) / 60e6
    return agg.select(
        "batch_id", "site", "venue", "first_reported_at", "last_reported_at",
        span.cast("double").alias("span_minutes"), "n_rows",
    )
