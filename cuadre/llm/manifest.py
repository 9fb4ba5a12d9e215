"""A Merkle manifest of a document table, with a proof for every document.

The documents of each language are the leaves of a tree in the order of their
ids; eight neighbours at a time become the digest of their digests until one is
left, and the languages' digests are joined in the same way to the root of the
table. Whoever holds the root can check a single document against it: its proof
is the digests beside the path from its leaf to the root.

The work is dealt out by superblocks, subtrees of 4,096 leaves. First every
superblock is reduced to one digest. These digests are the leaves of a tree that
is smaller by the same factor, which is treated likewise, up to the root. On the
way back each superblock meets the digests outside it that its proofs need, in
one cogrouped function that reduces the subtree, joins the proofs and folds
every leaf up to the root. No task sees more than a superblock and the path above
it, and no step orders a whole language in one place.

Defined results: null fields, ids among them, have a mark of their own and count
like others; null ids and null languages come first; rows that share an id
follow one another by content, and equal rows have proofs of their own; texts of
any length are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.sources.tables import store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes that are joined to one.
WIDTH = 8
#: Levels inside a superblock, which has up to 8^4 leaves.
DEPTH = 4
#: About as many neighbouring ids are numbered together, more if there were too many stretches otherwise.
STRETCH_ROWS = 10_000
MOST_STRETCHES = 2_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PATHS = "tree string, superblock bigint, left array<string>, right array<string>, subroot string, root string"


def leaf_digest(fields: dict[str, Column]) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes before it, or a dash for null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in fields.values()]
    return F.sha2(F.concat(*parts), 256)


def lower_cased(doc_id: Column, text: Column) -> Column:
    """Stand-in for damage: the texts of about a third of the documents lose their capitals."""
    changed = F.crc32(doc_id.cast("string").cast("binary")) % 3 == 0
    return F.when(changed, F.translate(text, UPPER, LOWER)).otherwise(text)


def digest_of(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode("ascii")).hexdigest()


def levels_of(digests: list[str], levels: int | None) -> list[list[str]]:
    """A subtree level by level, the given digests first; without a number of levels, up to a single node."""
    out = [digests]
    while len(out) <= levels if levels is not None else len(out[-1]) > 1:
        below = out[-1]
        out.append([digest_of(below[i : i + WIDTH]) for i in range(0, len(below), WIDTH)])
    return out


def siblings(levels: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands left and right of a leaf's path inside its subtree, level by level."""
    left, right = [], []
    for nodes in levels[:-1]:
        first = place - place % WIDTH
        left.append("".join(nodes[first:place]))
        right.append("".join(nodes[place + 1 : first + WIDTH]))
        place //= WIDTH
    return left, right


def folded(digest: str, left: list[str], right: list[str]) -> str:
    """The top of a tree, computed from one leaf and its proof."""
    for before, after in zip(left, right):
        digest = hashlib.sha256((before + digest + after).encode("ascii")).hexdigest()
    return digest


def numbered(rows: DataFrame, order: list[Column], stretch: Column) -> DataFrame:
    """Give the rows of each tree gapless positions, without ordering a tree in one task.

    `stretch` numbers the parts of the order. Positions count up inside a stretch and start where the ones before it
    end. They follow from the rows alone, so a task that runs again finds the same.
    """
    placed = rows.withColumn("stretch", stretch)
    before = Window.partitionBy("tree").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("tree", "stretch").agg(F.count("*").alias("n"))
    starts = sizes.select("tree", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("tree", "stretch").orderBy(*order)) - 1
    return placed.withColumn("place", place).join(starts, ["tree", "stretch"]).withColumn("position", F.col("start") + F.col("place")).drop("stretch", "place", "start")


def stretch_of_id(leaves: DataFrame) -> Column:
    """Number of the stretch of ids that a leaf falls into; the quantiles of the ids part them."""
    shares = min(MOST_STRETCHES, max(1, leaves.count() // STRETCH_ROWS))
    cuts = sorted(set(leaves.approxQuantile("doc_id", [i / shares for i in range(1, shares)], 1 / (4 * shares)))) if shares > 1 else []
    if not cuts:
        return F.lit(0)

    def passed(bounds: Column) -> Column:
        return F.size(F.filter(bounds, lambda cut: F.col("doc_id") >= cut))

    # Cuts are compared in two steps: first one of each section, then those of a single section.
    size = math.isqrt(len(cuts))
    sections = [F.array(*map(F.lit, cuts[i : i + size])) for i in range(0, len(cuts), size)]
    section = passed(F.array(*map(F.lit, cuts[::size]))) - 1
    return F.when(F.col("doc_id").isNull() | (section < 0), 0).otherwise(section * size + passed(F.get(F.array(*sections), section)))


class Exchange:
    """Trees cut into superblocks of `depth` levels, each a group of its own."""

    def __init__(self, depth: int):
        self.depth, self.width = depth, WIDTH**depth

    def grouped(self, nodes: DataFrame):
        """Nodes by superblock, each with the size of its tree."""
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
        return nodes.withColumn("superblock", F.expr(f"position div {self.width}")).join(sizes, "tree").groupBy("tree", "superblock")

    def levels(self, ordered: pd.DataFrame) -> list[list[str]]:
        """A superblock level by level; one that is its whole tree ends with a single node at whatever level."""
        return levels_of(ordered["digest"].tolist(), self.depth if ordered["size"].iloc[0] > self.width else None)

    def reduced(self, nodes: DataFrame) -> DataFrame:
        """The top node of every superblock."""

        def top(own: pd.DataFrame) -> pd.DataFrame:
            (digest,) = self.levels(own.sort_values("position"))[-1]
            return pd.DataFrame({"tree": own["tree"].iloc[:1], "position": own["superblock"].iloc[:1], "digest": digest})

        return self.grouped(nodes).applyInPandas(top, "tree string, position bigint, digest string")

    def joined(self, nodes: DataFrame, outer: DataFrame, finish: Callable, schema: str) -> DataFrame:
        """Bring every superblock together with the path above it.

        `finish` gets the superblock's nodes in order, what stands left and right of each node's path to the root, and
        the row of the outer path.
        """

        def join(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
            ordered, path = own.sort_values("position"), above.iloc[0]
            levels = self.levels(ordered)
            beside = [siblings(levels, i) for i in range(len(ordered))]
            return finish(ordered, [([*left, *path["left"]], [*right, *path["right"]]) for left, right in beside], path)

        return self.grouped(nodes).cogroup(outer.groupBy("tree", "superblock")).applyInPandas(join, schema)

    def paths(self, leaves: DataFrame, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The path above every superblock; `top` gives the path above each tree from the trees' last digests."""
        rounds, nodes = [], leaves
        while True:
            smaller = store(self.reduced(nodes), "manifest-nodes")
            if smaller.where("position > 0").isEmpty():
                break
            rounds.append(smaller)
            nodes = smaller

        def finish(own: pd.DataFrame, beside: list, path: pd.Series) -> pd.DataFrame:
            left, right = [b[0] for b in beside], [b[1] for b in beside]
            return pd.DataFrame({"tree": own["tree"], "superblock": own["position"], "left": left, "right": right, "subroot": path["subroot"], "root": path["root"]})

        outer = top(smaller)
        for nodes in reversed(rounds):
            outer = self.joined(nodes, outer, finish, PATHS)
        return outer

    def above_languages(self, subroots: DataFrame) -> DataFrame:
        """The path from each language's digest to the root; these digests are the leaves of one more tree."""
        named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "digest")
        nodes = store(numbered(named, [F.col("lang")], F.lit(0)), "manifest-languages")
        nothing = F.array().cast("array<string>")

        def nothing_above(tops: DataFrame) -> DataFrame:
            return tops.select("tree", F.col("position").alias("superblock"), nothing.alias("left"), nothing.alias("right"), F.col("digest").alias("subroot"), F.col("digest").alias("root"))

        def finish(own: pd.DataFrame, beside: list, path: pd.Series) -> pd.DataFrame:
            left, right = [b[0] for b in beside], [b[1] for b in beside]
            return pd.DataFrame({"tree": own["lang"], "superblock": 0, "left": left, "right": right, "subroot": own["digest"], "root": path["root"]})

        return self.joined(nodes, self.paths(nodes, nothing_above), finish, PATHS)


def proofs(docs: DataFrame, received: Callable[[Column, Column], Column] = lambda doc_id, text: text, depth: int = DEPTH) -> DataFrame:
    """For every document its leaf, the digests above it, its proof, and whether the received text passes it.

    `received` gives the text to check from a document's id and text. Columns: doc_id, leaf, subroot, root,
    proof_sha256 (digest of the proof), folded_root (the root as the received text gives it) and verified.
    """
    own = {c: F.col(c) for c in FIELDS}
    changed = own | {"text": received(own["doc_id"], own["text"])}
    # Languages are named so that null comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = store(docs.select("doc_id", tree.alias("tree"), leaf_digest(own).alias("digest"), leaf_digest(changed).alias("received")), "manifest-leaves")
    by_id = [F.col("doc_id").asc_nulls_first(), F.col("digest")]
    nodes = store(numbered(leaves, by_id, stretch_of_id(leaves)), "manifest-positions")

    def finish(own: pd.DataFrame, beside: list, path: pd.Series) -> pd.DataFrame:
        tops = [folded(digest, left, right) for digest, (left, right) in zip(own["received"], beside)]
        return pd.DataFrame({
            "doc_id": own["doc_id"],
            "leaf": own["digest"],
            "subroot": path["subroot"],
            "root": path["root"],
            "proof_sha256": [digest_of([a + b for a, b in zip(left, right)]) for left, right in beside],
            "folded_root": tops,
            "verified": [t == path["root"] for t in tops],
        })

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    exchange = Exchange(depth)
    return exchange.joined(nodes, exchange.paths(nodes, exchange.above_languages), finish, schema)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of a folder's documents, tried on texts of which about a third were lower-cased."""
    return proofs(spark.read.parquet(f"{folder}/documents.parquet"), lower_cased)
