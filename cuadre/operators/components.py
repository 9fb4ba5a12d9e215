"""Connected components of a graph given as links.

Large-star and small-star steps alternate: the first hangs every larger
neighbour of a node on the smallest node in reach, the second does the same
for the smaller ones. Chains halve with every round, so the number of rounds
grows with the logarithm of the longest path, and the loop ends when a round
changes nothing. Each step takes the minimum of a group before it joins, so a
node with very many links needs no task that holds them all, and every round is
written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.sources.tables import store


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return least.select("u", F.col("m").alias("v")).union(moved)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that occurs in a link to another node.

    A component is named after its smallest node. Links with a null end, and
    links of a node to itself, join nothing.
    """
    links = store(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components"
    )
    seen = None
    while True:
        links = store(_small_star(_large_star(links)).distinct(), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))
