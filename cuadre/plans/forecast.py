"""Forecasts and scores learned from earlier upload sets, for planning and review.

All are built from the same current-row reports; every model here is a set of
aggregates (sums, medians, token counts) and joins, so it trains and scores as
distributed Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.checks import safe_ratio
from cuadre.functions.numbers import expected_value
from cuadre.functions.text import fold_text, strip_ws
from cuadre.operators.rules import OP1, OP2
from cuadre.plans.attendance import attendance_facts
from cuadre.plans.facts import category_totals_by_venue, with_categories
from cuadre.plans.inventory import inventory_facts, venue_report
from cuadre.sources.tables import Tables, store

DECAY = 0.5  # weight of a set relative to the next more recent one


def _nonempty(c):
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def batch_dates(t: Tables) -> DataFrame:
    """Exam date of each table-delivered upload set: the earliest report time of its rows."""
    rows = t.attendance_rows.select("batch_id", "reported_at").unionByName(t.inventory_rows.select("batch_id", "reported_at"))
    return rows.groupBy("batch_id").agg(F.to_date(F.min("reported_at")).alias("exam_date"))


def attendance_rate_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per planned site: recency-weighted share of registered applicants reaching the venue and the room.

    Sites are matched on folded text, so re-cased or unaccented spellings share
    one history. Each earlier set weighs DECAY times the next more recent one;
    the forecast is the ratio of weighted sums, so large sets count more than
    small ones. A planned site without history has NULL forecasts.
    """
    t = Tables(spark, base_dir)
    planned = t.site_plan.select(fold_text("site").alias("key"), strip_ws("site").alias("site")).where(_nonempty("key"))
    planned = planned.groupBy("key").agg(F.min("site").alias("site"))
    facts = attendance_facts(t.attendance_rows).withColumn("key", fold_text("site")).where(_nonempty("key"))
    per_set = facts.groupBy("key", "batch_id").agg(
        F.sum("registered").alias("registered"), F.sum("at_venue").alias("at_venue"), F.sum("in_room").alias("in_room")
    ).join(batch_dates(t), "batch_id")
    w = Window.partitionBy("key").orderBy(F.col("exam_date").desc(), F.col("batch_id").desc())
    ranked = per_set.withColumn("wt", F.pow(F.lit(DECAY), F.row_number().over(w) - 1))
    history = ranked.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_sets"),
        F.max("exam_date").alias("last_exam_date"),
        safe_ratio(F.sum(F.col("wt") * F.col("at_venue")), F.sum(F.col("wt") * F.col("registered"))).alias("forecast_venue_rate"),
        safe_ratio(F.sum(F.col("wt") * F.col("in_room")), F.sum(F.col("wt") * F.col("registered"))).alias("forecast_room_rate"),
        F.sum(F.col("wt") * F.col("registered")).alias("weighted_registered"),
    )
    return planned.join(history, "key", "left").drop("key").fillna(0, ["n_sets"])


def quantity_anomaly_scores(inventory_rows: DataFrame, venue_plan: DataFrame) -> DataFrame:
    """Per (batch, slot, site, venue, category): how unusual the counted quantity is.

    ``peer_score`` compares it with venues of the same batch, slot and category
    whose planned booklets are of the same order of magnitude: distance from
    their median, in units of their median absolute deviation, or of the mean
    one where most are equal. ``history_score`` compares it with the same venue,
    slot and category in other batches (mean and standard deviation). The score
    is the larger magnitude of the two.
    """
    cells = category_totals_by_venue(inventory_rows).drop("n_rows")
    sheet = F.when(F.col("slot").startswith("acc"), F.lit("OP2")).otherwise(F.lit("OP1"))
    sizes = venue_plan.select(
        "batch_id", "sheet", fold_text("site").alias("k_site"), fold_text("venue").alias("k_venue"), expected_value("exp_booklets").alias("e")
    ).groupBy("batch_id", "sheet", "k_site", "k_venue").agg(F.floor(F.log2(1 + F.greatest(F.max("e"), F.lit(0.0)))).alias("size"))
    cells = cells.withColumn("sheet", sheet).withColumn("k_site", fold_text("site")).withColumn("k_venue", fold_text("venue"))
    cells = cells.join(sizes, ["batch_id", "sheet", "k_site", "k_venue"], "left").withColumn("size", F.coalesce("size", F.lit(-1)))
    cells = store(cells, "quantity-cells")  # every figure below is an aggregate of them, joined back

    group = ["batch_id", "slot", "category", "size"]
    cells = cells.join(cells.groupBy(*group).agg(F.median("qty_total").alias("middle")), group)
    away = F.abs(F.col("qty_total") - F.col("middle"))
    cells = cells.join(cells.groupBy(*group).agg(F.median(away).alias("mad"), F.avg(away).alias("mean_away")), group)
    spread = F.when(F.col("mad") > 0, 1.4826 * F.col("mad")).otherwise(1.2533 * F.col("mean_away"))
    peer = F.when(spread > 0, (F.col("qty_total") - F.col("middle")) / spread).otherwise(F.lit(0.0))

    own = ["k_site", "k_venue", "slot", "category"]
    hist = cells.groupBy(*own).agg(
        F.count(F.lit(1)).alias("n"), F.sum("qty_total").alias("s"), F.sum(F.col("qty_total") ** 2).alias("ss")
    )
    n_o = F.col("n") - 1
    mean_o = safe_ratio(F.col("s") - F.col("qty_total"), n_o)
    var_o = safe_ratio(F.col("ss") - F.col("qty_total") ** 2, n_o) - mean_o**2
    history = F.when(n_o >= 2, safe_ratio(F.col("qty_total") - mean_o, F.sqrt(F.greatest(var_o, F.lit(0.0)))))
    return cells.join(hist, own).select(
        "batch_id", "slot", "site", "venue", "category", "qty_total",
        peer.alias("peer_score"), history.alias("history_score"),
        F.greatest(F.abs(peer), F.abs(history)).alias("score"),
    )


def quantity_anomaly_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every counted quantity against comparable venues and its own history."""
    t = Tables(spark, base_dir)
    return quantity_anomaly_scores(t.inventory_rows, t.venue_plan)


def _tokens(text_col: str):
    return F.array_distinct(F.filter(F.split(fold_text(text_col), "[^a-z0-9]+"), lambda w: w != ""))


def item_type_classifier(inventory_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes over folded word tokens, trained on pattern-matched item types.

    Returns (model, predictions): token counts per (kind, category), and the
    most likely category of every item type that matches no pattern.
    """
    facts = with_categories(inventory_facts(inventory_rows)).where(F.col("item_type").isNotNull())
    texts = facts.groupBy("kind", "item_type", "categories").agg(F.count(F.lit(1)).alias("rows"))
    labelled = texts.where(F.size("categories") == 1).select("kind", "item_type", F.col("categories")[0].alias("category"), "rows")
    model = (
        labelled.select("kind", "category", "rows", F.explode(_tokens("item_type")).alias("token"))
        .groupBy("kind", "category", "token").agg(F.sum("rows").alias("n"))
    )
    priors = labelled.groupBy("kind", "category").agg(F.sum("rows").alias("docs"))
    totals = model.groupBy("kind", "category").agg(F.sum("n").alias("tokens"))
    vocab = model.groupBy("kind").agg(F.countDistinct("token").alias("v"))
    unlabelled = texts.where(F.size("categories") == 0).select("kind", "item_type").distinct()
    toks = unlabelled.select("kind", "item_type", F.explode_outer(_tokens("item_type")).alias("token"))
    cand = toks.join(priors.select("kind", "category"), "kind")
    scored = (
        cand.join(model, ["kind", "category", "token"], "left")
        .join(totals, ["kind", "category"]).join(vocab, "kind")
        .groupBy("kind", "item_type", "category")
        .agg(F.sum(F.when(F.col("token").isNull(), 0.0).otherwise(F.log((F.coalesce("n", F.lit(0)) + 1) / (F.col("tokens") + F.col("v"))))).alias("ll"))
        .join(priors, ["kind", "category"])
        .withColumn("score", F.col("ll") + F.log("docs"))
    )
    best = scored.groupBy("kind", "item_type").agg(
        F.max_by("category", F.struct("score", "category")).alias("predicted_category"), F.max("score").alias("log_score")
    )
    return model, best


def item_type_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most likely category for each free-text item type that no pattern matches."""
    return item_type_classifier(Tables(spark, base_dir).inventory_rows)[1]


def expected_count_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per planned venue and measure: next exam's booklets, answer sheets and forms, drafted from past sets.

    For every earlier set the need is the larger of the planned and the
    counted quantity; the draft is their recency-weighted mean. Venues are
    matched on folded text and shown as first spelled in order of text.
    """
    t = Tables(spark, base_dir)
    parts = []
    for spec in (OP1, OP2):
        needs = F.array(*[F.struct(F.lit(m.name).alias("measure"), F.greatest(f"exp_{m.name}", m.name).alias("need")) for m in spec.measures])
        report = venue_report(t, spec).where(F.col("booklets").isNotNull())
        parts.append(report.select(F.lit(spec.sheet).alias("sheet"), "batch_id", "site", "venue", F.inline(needs)))
    needs = parts[0].unionByName(parts[1]).withColumn("k_site", fold_text("site")).withColumn("k_venue", fold_text("venue"))
    key = ["sheet", "k_site", "k_venue", "measure"]
    per_set = needs.groupBy(*key, "batch_id").agg(
        F.max("need").alias("need"), F.min(strip_ws("site")).alias("site"), F.min(strip_ws("venue")).alias("venue")
    ).join(batch_dates(t), "batch_id")
    w = Window.partitionBy(*key).orderBy(F.col("exam_date").desc(), F.col("batch_id").desc())
    per_set = per_set.withColumn("wt", F.pow(F.lit(DECAY), F.row_number().over(w) - 1))
    return per_set.groupBy(*key).agg(
        F.min("site").alias("site"), F.min("venue").alias("venue"), F.count(F.lit(1)).alias("n_sets"),
        safe_ratio(F.sum(F.col("wt") * F.col("need")), F.sum(F.when(F.col("need").isNotNull(), F.col("wt")))).alias("forecast"),
    ).select("sheet", "site", "venue", "measure", "n_sets", "forecast")
