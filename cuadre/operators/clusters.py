"""Spelling clusters: connected components of texts within edit distance one.

Candidate links come from deletion keys, so no pair of texts is ever
enumerated. For a normalized text t (within an optional scope):

* key ('E', t) marks t itself;
* key ('E', t minus one character) marks every one-character deletion, so a
  text and a deletion of another meet under the same key (one insertion or
  deletion apart). Such a key group is a valid link set only if it holds an
  exact member: two deletions of different texts may be two edits apart;
* key ('S', t minus character i, i) marks a substitution at position i; all
  members of such a group are one substitution apart.

All members of a valid key group are linked to its smallest text, and the
clusters are the connected components of these links. Keys are grouped by a
128-bit hash, so long texts don't travel once for each of their characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.components import connected_components


def deletion_keys(nodes: DataFrame, scope: list[str]) -> DataFrame:
    """Membership rows (scope..., node, kt, k, pos) of every text's edit keys, valid groups only."""
    t = F.col("node")
    exact = nodes.select(*scope, "node", F.lit("E").alias("kt"), t.alias("k"), F.lit(-1).alias("pos"), F.lit(True).alias("is_exact"))
    dels = (
        nodes.where(F.length(t) > 0)
        .select(*scope, "node", F.explode(F.sequence(F.lit(1), F.length(t))).alias("i"))
        .select(*scope, "node", "i", F.expr("concat(substring(node, 1, i - 1), substring(node, i + 1))").alias("d"))
    )
    as_deletion = dels.where(F.col("d") != "").select(
        *scope, "node", F.lit("E").alias("kt"), F.col("d").alias("k"), F.lit(-1).alias("pos"), F.lit(False).alias("is_exact")
    )
    as_substitution = dels.select(
        *scope, "node", F.lit("S").alias("kt"), F.col("d").alias("k"), F.col("i").alias("pos"), F.lit(False).alias("is_exact")
    )
    members = exact.unionByName(as_deletion).unionByName(as_substitution).withColumn("k", F.md5(F.col("k").cast("binary")))
    key = [*scope, "kt", "k", "pos"]
    valid = (
        members.groupBy(*key)
        .agg(F.max(F.col("is_exact").cast("int")).alias("has_exact"), F.countDistinct("node").alias("n"))
        .where((F.col("n") >= 2) & ((F.col("kt") == "S") | (F.col("has_exact") == 1)))
        .select(*key)
    )
    return members.join(valid, key, "left_semi").select(*key, "node").distinct()


def connected_labels(nodes: DataFrame, scope: list[str]) -> DataFrame:
    """(scope..., node, label): label is the smallest node text in the node's component."""
    members = deletion_keys(nodes, scope)
    key = [*scope, "kt", "k", "pos"]
    place = F.struct(*scope, "node")  # texts of different scopes never share a key
    smallest = members.groupBy(*key).agg(F.min("node").alias("first"))
    links = members.join(smallest, key).select(place.alias("a"), F.struct(*scope, F.col("first").alias("node")).alias("b"))
    found = connected_components(links, "a", "b").select("node.*", F.col("component.node").alias("label"))
    return nodes.join(found, [*scope, "node"], "left").select(*scope, "node", F.coalesce("label", "node").alias("label"))
