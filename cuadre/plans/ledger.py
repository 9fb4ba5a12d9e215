"""What became of every delivered count row: counted in a report, or why not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.numbers import is_plain_decimal, measure_value
from cuadre.operators.current import latest_uploads
from cuadre.operators.routing import INVENTORY_SLOTS, route
from cuadre.operators.rules import OP1, OP2, key_expr, pattern_match, type_text
from cuadre.plans.inventory import venue_plan_rows
from cuadre.sources.tables import Tables


def count_row_ledger(inventory_rows: DataFrame, venue_plan: DataFrame) -> DataFrame:
    """Rows and quantity per (batch_id, slot, fate); every row has one fate, the first that applies.

    'unrouted' (no instruments or forms slot), 'superseded' by a later upload,
    'repeat' of an earlier copy, 'no_plan_row', 'no_category', 'not_a_number', 'counted'.
    """
    rows = route(inventory_rows).withColumn("slot", F.when(F.col("slot").isin(*INVENTORY_SLOTS), F.col("slot")))
    copies = Window.partitionBy("upload_id", "row_no").orderBy("received_at")
    rows = rows.withColumn("copy", F.row_number().over(copies))
    latest = latest_uploads(inventory_rows).withColumnRenamed("upload_id", "latest")

    sheet, site, venue, matches = F.lit(None), F.lit(None), F.lit(None), F.lit(False)
    plans = []
    for spec in (OP1, OP2):
        own = F.col("slot").isin(*spec.slots)
        sheet = F.when(own, F.lit(spec.sheet)).otherwise(sheet)
        site = F.when(own, key_expr("site", spec.key_policy)).otherwise(site)
        venue = F.when(own, key_expr("venue", spec.key_policy)).otherwise(venue)
        for m in spec.measures:
            matches = matches | ((F.col("slot") == m.slot) & pattern_match(type_text("item_type", spec.key_policy), m.patterns, spec.key_policy))
        plans.append(venue_plan_rows(venue_plan, spec).where("has_key").select("batch_id", "sheet", "p_site", "p_venue"))
    planned = plans[0].unionByName(plans[1]).distinct().withColumn("planned", F.lit(True))
    rows = rows.select(
        "batch_id", "slot", "upload_id", "copy", sheet.alias("sheet"), site.alias("p_site"), venue.alias("p_venue"),
        F.coalesce(matches, F.lit(False)).alias("matches"), is_plain_decimal("qty").alias("is_number"), measure_value("qty").alias("qty"),
    )
    rows = rows.join(latest, ["batch_id", "slot"], "left").join(planned, ["batch_id", "sheet", "p_site", "p_venue"], "left")
    fate = (
        F.when(F.col("slot").isNull(), "unrouted")
        .when(F.col("upload_id") != F.col("latest"), "superseded")
        .when(F.col("copy") > 1, "repeat")
        .when(F.col("planned").isNull(), "no_plan_row")
        .when(~F.col("matches"), "no_category")
        .when(~F.col("is_number"), "not_a_number")
        .otherwise("counted")
    )
    return rows.groupBy("batch_id", "slot", fate.alias("fate")).agg(F.count("*").alias("n_rows"), F.sum("qty").alias("qty_total"))


def count_row_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account for every delivered count row."""
    t = Tables(spark, base_dir)
    return count_row_ledger(t.inventory_rows, t.venue_plan)
