"""Booklet transfers inside a site, from venues with spare booklets to venues that are short.

Needs and spares are laid end to end in plan order, each on a line of its own.
Every stretch of the two lines between neighbouring ends belongs to one need and
one spare, and its length is what moves between them. So the pairs come from one
ordered pass over a site's venues, without comparing needs with spares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.functions.text import fold_text
from cuadre.plans.report_views import venue_reports
from cuadre.sources.tables import Tables

#: Report sheet and shortfall column of each track.
TRACK_SHORTFALLS = {"ASC": ("OP1", "booklets_shortfall"), "NOM": ("OP1", "booklets_nom_shortfall"), "ACC": ("OP2", "booklets_shortfall")}
SITE = ("batch_id", "track", "site")


def transfers(shortfalls: DataFrame) -> DataFrame:
    """Who gives how much to whom: (batch_id, track, site, from_row_no, to_row_no, from_venue, to_venue, booklets).

    ``shortfalls`` has SITE, row_no, venue and shortfall: above 0 for a need, below 0 for a spare. Needs are served in
    the order of row_no, and a spare is used up before the next one.
    """
    line = Window.partitionBy(*SITE, F.col("shortfall") > 0).orderBy("row_no")
    ends = shortfalls.where("shortfall <> 0").withColumn("end", F.sum(F.abs("shortfall")).over(line))
    venue = F.struct("row_no", "venue")
    along = Window.partitionBy(*SITE).orderBy("end", "row_no")
    ahead = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    stretches = ends.select(
        *SITE,
        (F.col("end") - F.lag("end", 1, 0.0).over(along)).alias("booklets"),
        F.first(F.when(F.col("shortfall") < 0, venue), ignorenulls=True).over(ahead).alias("giver"),
        F.first(F.when(F.col("shortfall") > 0, venue), ignorenulls=True).over(ahead).alias("taker"),
    )
    moved = stretches.where("booklets > 0 and giver is not null and taker is not null")
    return moved.select(
        *SITE, F.col("giver.row_no").alias("from_row_no"), F.col("taker.row_no").alias("to_row_no"),
        F.col("giver.venue").alias("from_venue"), F.col("taker.venue").alias("to_venue"), "booklets",
    )


def booklet_shortfalls(reports: dict[str, DataFrame]) -> DataFrame:
    """Booklet shortfalls of all tracks with folded sites; of plan rows that name one venue twice, the first."""
    parts = []
    for track, (sheet, column) in TRACK_SHORTFALLS.items():
        rows = reports[sheet].where(F.col(column).isNotNull())
        parts.append(rows.select("batch_id", F.lit(track).alias("track"), fold_text("site").alias("site"), fold_text("venue").alias("folded"), "row_no", "venue", F.col(column).alias("shortfall")))
    first = F.min_by(F.struct("row_no", "venue", "shortfall"), "row_no")
    return reduce(DataFrame.unionByName, parts).groupBy(*SITE, "folded").agg(first.alias("r")).select(*SITE, "r.*")


def booklet_transfer_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposed booklet transfers within each site of every ready upload set."""
    return transfers(booklet_shortfalls(venue_reports(Tables(spark, base_dir))))
