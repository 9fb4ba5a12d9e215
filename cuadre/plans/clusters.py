"""Site and venue alias clusters: spelling variants resolved by transitive closure.

A text's norm is its fold with runs of spaces collapsed and surrounding spaces
removed. Norms equal or one edit apart are linked; clusters are connected
components, named by their smallest norm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.text import norm_text
from cuadre.operators.clusters import connected_labels
from cuadre.plans.quality import site_texts
from cuadre.sources.tables import Tables, store


def site_alias_clusters(t: Tables) -> DataFrame:
    """One row per distinct site text: its cluster and the cluster's number of texts."""
    texts = store(site_texts(t).distinct().withColumn("node", norm_text("site")), "site-texts")
    labels = connected_labels(texts.select("node").distinct(), [])
    j = texts.join(labels, "node")
    sizes = j.groupBy("label").agg(F.count(F.lit(1)).alias("n_texts"))
    return j.join(sizes, "label").select("site", F.col("label").alias("cluster"), "n_texts")


def site_alias_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Misspelled, padded, re-cased and unaccented site names resolved into clusters."""
    return site_alias_clusters(Tables(spark, base_dir))


def clusters_by_batch(texts: DataFrame) -> DataFrame:
    """Clusters of (batch_id, site) texts; spellings of different upload sets never merge."""
    texts = store(texts.where(F.col("site").isNotNull()).distinct().withColumn("node", norm_text("site")), "site-texts")
    labels = connected_labels(texts.select("batch_id", "node").distinct(), ["batch_id"])
    j = texts.join(labels, ["batch_id", "node"])
    sizes = j.groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("n_texts"))
    return j.join(sizes, ["batch_id", "label"]).select("batch_id", "site", F.col("label").alias("cluster"), "n_texts")


def site_alias_clusters_by_batch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site spelling variants resolved into clusters within each upload set."""
    t = Tables(spark, base_dir)
    tables = (t.attendance_rows, t.inventory_rows, t.site_plan, t.venue_plan)
    return clusters_by_batch(reduce(DataFrame.union, (x.select("batch_id", "site") for x in tables)))


def venue_alias_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Venue spelling variants resolved inside each site cluster."""
    t = Tables(spark, base_dir)
    sites = site_alias_clusters(t).select("site", F.col("cluster").alias("site_cluster"))
    pairs = (
        t.inventory_rows.select("site", "venue")
        .unionByName(t.venue_plan.select("site", "venue"))
        .where(F.col("site").isNotNull() & F.col("venue").isNotNull())
        .distinct()
        .join(sites, "site")
        .withColumn("node", norm_text("venue"))
    )
    labels = connected_labels(pairs.select("site_cluster", "node").distinct(), ["site_cluster"])
    j = pairs.join(labels, ["site_cluster", "node"])
    sizes = j.groupBy("site_cluster", "label").agg(F.count(F.lit(1)).alias("n_texts"))
    return j.join(sizes, ["site_cluster", "label"]).select(
        "site", "venue", "site_cluster", F.col("label").alias("venue_cluster"), "n_texts"
    )
