"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Its sketch holds, for each of
384 hash functions, the truncated minimum over the set on an exponential scale:
register values of two sets agree about as often as the sets overlap, and the
sketch of a union is the register-wise maximum. Bands of eight registers lead
from a document to those that may resemble it. Documents joined by bands form
clusters; within a cluster the joint likelihood of two sketches tells which
pairs can reach the threshold, and these are confirmed on their full sets.

Copies are one document throughout: equal sets are grouped before banding. A
cluster too large for one task is cut into blocks, and each pair of blocks is a
task; it returns no more links than are needed to connect what it has found.

With 48 bands, a pair at a threshold of 0.85 is missed with a probability of
about 2e-7, and one at 0.8, the lowest threshold, with about 1.5e-4.

Defined results: null and empty texts, and texts of white space alone, have no
shingles and resemble nothing; texts under five words have one shingle, the
whole sequence; a row without an id stays unlinked and is kept; rows that share
an id count as one document; an empty table gives an empty result. Further input
columns play no part and are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cuadre.llm.words import U64, Words, mix, text_blocks
from cuadre.operators.components import connected_components
from cuadre.sources.tables import store

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
BANDS, BAND_REGISTERS = 48, 8
REGISTERS = BANDS * BAND_REGISTERS
#: Ratio of neighbouring steps of the register scale; registers take one byte.
BASE, LOWEST = 1.1, 20
#: A task compares documents of one or two blocks, each of about this size.
BLOCK_DOCS, BLOCK_SHINGLES = 1_000, 2_000_000
#: A pair is dropped unconfirmed if its sketches are e**20 times likelier below the threshold.
LIKELIHOOD_MARGIN = 20.0

_FACTORS = np.random.default_rng(7).integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = Words(texts, fold_case=True)
    full = words.sequences(SHINGLE_WORDS)
    short = {n: words.sequences(n) for n in range(1, SHINGLE_WORDS) if (words.count == n).any()}
    out = []
    for first, count in zip(words.first.tolist(), words.count.tolist()):
        if count >= SHINGLE_WORDS:
            out.append(np.unique(full[first : first + count - SHINGLE_WORDS + 1]))
        else:
            out.append(short[count][first : first + 1] if count else np.empty(0, dtype=U64))
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set: one byte for each hash function."""
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    x = (shingles >> U64(32)).astype(np.uint32)
    for i in range(0, len(x), 512):
        np.minimum(least, np.multiply.outer(x[i : i + 512], _FACTORS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(LOWEST - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, n_shingles, digest_a, digest_b, registers); equal sets have equal digests."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for start, end in text_blocks(texts):
                sets = shingle_sets(texts[start:end])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, end - start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array([s.sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
                        pa.array(np.array([mix(s ^ U64(0xA5A5A5A5)).sum(dtype=U64) for s in sets], dtype=U64).view(np.int64)),
                        pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    names=["id", "n_shingles", "digest_a", "digest_b", "registers"],
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, n_shingles bigint, digest_a bigint, digest_b bigint, registers binary"
    )


def band_links(sketch: DataFrame) -> DataFrame:
    """(a, b): in each band, every document with the smallest one that has the same registers there."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    keyed = sketch.select("id", "registers", band).select(
        "id", F.xxhash64("band", F.expr(f"substring(registers, band * {BAND_REGISTERS} + 1, {BAND_REGISTERS})")).alias("key")
    )
    shared = keyed.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("z")).where("a < z").select("key", "a")
    return keyed.join(shared, "key").where(F.col("id") != F.col("a")).select("a", F.col("id").alias("b")).distinct()


def _exclusive(share: np.ndarray) -> np.ndarray:
    """Chance that one sketch's register is above the other's, by the share of the union that only its set has."""
    return np.clip(-np.log1p(-np.clip(share, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)


def may_reach(above: np.ndarray, below: np.ndarray, size: int, others: np.ndarray, least: float) -> np.ndarray:
    """Whether pairs may have a similarity of `least`, by the joint likelihood of the two sketches.

    above, below: registers in which the set of `size` exceeds each other set, or is exceeded.
    """
    grid = np.append(np.linspace(0, least, 30, endpoint=False), np.linspace(least, 1, 16))
    u = (size / (size + others))[:, None]
    up, down = _exclusive(u - (1 - u) * grid), _exclusive((1 - u) - u * grid)
    equal = np.clip(1 - up - down, 1e-9, 1)
    same = (REGISTERS - above - below)[:, None]
    fit = above[:, None] * np.log(up) + below[:, None] * np.log(down) + same * np.log(equal)
    return fit[:, 30:].max(axis=1) >= fit.max(axis=1) - LIKELIHOOD_MARGIN


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the similarity."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def links_within(ids: list, sides: list[int], sketch: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Confirmed links that connect all documents of a task that links connect.

    With two sides, pairs of one side are left to the task of that block alone.
    """
    sizes, side = np.array([len(s) for s in sets]), np.array(sides)
    across = len(set(sides)) == 2
    root = np.arange(len(ids))
    found = []
    for i in range(1, len(ids)):
        near = root[:i] != root[i]
        near &= 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        if across:
            near &= side[:i] != side[i]
        at = np.flatnonzero(near)
        if not len(at):
            continue
        below, above = (sketch[at] > sketch[i]).sum(axis=1), (sketch[at] < sketch[i]).sum(axis=1)
        likely = may_reach(above, below, int(sizes[i]), sizes[at], percent / 100)
        at, differ = at[likely], (above + below)[likely]
        for j in at[np.argsort(differ, kind="stable")].tolist():
            if root[j] != root[i] and similar(sets[i], sets[j], percent):
                found.append((ids[j], ids[i]))
                root[root == root[i]] = root[j]
    return found


def confirmed_links(clusters: DataFrame, sketch: DataFrame, docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """(a, b): links at the threshold, enough to connect each group of near-duplicates."""
    members = clusters.join(sketch.select("id", "n_shingles", "registers"), clusters.node == sketch.id).drop("node")
    sizes = members.groupBy("component").agg(
        F.expr(f"cast(ceil(greatest(count(*) / {BLOCK_DOCS}, sum(n_shingles) / {BLOCK_SHINGLES})) as int)").alias("n_blocks")
    )
    tasks = (
        members.join(sizes, "component")
        .withColumn("block", F.expr("cast(pmod(xxhash64(id), n_blocks) as int)"))
        .withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
        .select("component", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "block", "id", "registers")
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropDuplicates(["id"])
    key = ["component", "p", "q"]
    rows = tasks.join(texts, "id").select(*key, "block", "id", "registers", "text").repartition(*key).sortWithinPartitions(*key)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Rows with their shingle sets in place of the texts."""
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(6)]
            texts = batch.column(6).to_pylist()
            for start, end in text_blocks(texts):
                yield from zip(*(c[start:end] for c in columns), shingle_sets(texts[start:end]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(read(batches), key=lambda row: row[:3]):
            _, _, _, blocks, ids, kept, sets = zip(*group)
            sketch = np.frombuffer(b"".join(kept), dtype=np.uint8).reshape(len(ids), REGISTERS)
            if found := links_within(list(ids), list(blocks), sketch, list(sets), percent):
                yield pa.RecordBatch.from_arrays([pa.array(x, id_type) for x in zip(*found)], names=["a", "b"])

    kind = sketch.schema["id"].dataType
    id_type = to_arrow_type(kind)
    return rows.mapInArrow(run, f"a {kind.simpleString()}, b {kind.simpleString()}")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row.

    component_id is the smallest id that links lead to; the document with that id is the one to keep.
    """
    if percent < 80:
        raise ValueError("the bands find near-duplicates from a similarity of 80 percent on")
    sketch = store(sketches(docs, doc_id, text), "near-dedup-sketches")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = sketch.where("id is not null and n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("first_id"))
    firsts = sketch.join(classes.select(F.col("first_id").alias("id")).distinct(), "id").dropDuplicates(["id"])
    clusters = connected_components(band_links(firsts), "a", "b")
    groups = connected_components(confirmed_links(clusters, sketch.dropDuplicates(["id"]), docs, doc_id, text, percent), "a", "b")
    named = classes.join(groups, classes.first_id == groups.node, "left").select(
        *digest, F.coalesce("component", "first_id").alias("component")
    )
    component = F.coalesce("component", "id")
    return sketch.join(named, digest, "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
