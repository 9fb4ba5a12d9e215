"""Mixing sources to target weights, by blocks of words.

The documents of a source are laid end to end and cut into blocks of one
length. The mix is a row of output shards with equally many slots; the source
counts of each shard are drawn at random such that, over all shards, each
source gets the slots of its target (a multinomial draw with fixed totals). A
source's slots pass through a keyed permutation of its block numbers, a new one
for each time round, and slots and blocks are joined by block number. So every
block is used once before any is used twice.

Sources are ordered by code point, null last, and weigh 5, 2, 1, 5, 2, 1, ...
Their targets share out the words of all documents by weight; none exceeds three
times its source, and the excess goes to the others by weight.

Defined results: null, empty and white-space texts have size 0 and are never
taken; a null source is a source like others; documents of any length are cut
like others; rows that share an id are separate documents; an empty table gives
an empty result. Documents are laid out by id and content, so reruns over the same
rows give the same mix, in whatever order the rows are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.words import U64, Words, mix, text_blocks
from cuadre.sources.tables import store

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block; small sources are cut finer, into MIN_BLOCKS if they have the words.
BLOCK_WORDS, MIN_BLOCKS = 64, 64
SHARD_SLOTS = 100_000
#: Documents that are laid end to end by one task.
STRETCH_DOCS = 5_000
SEED = 1


def target_sizes(sizes: list[int], weights: list[float], most: float = MAX_REPEATS) -> list[float]:
    """Share out the total size by weight; no source gets over `most` times its own size."""
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of the numbers 0 to n - 1, applied to some of them.

    Four rounds of a Feistel cipher permute a square range that holds n; numbers
    that leave 0 to n - 1 go round again.
    """
    side = U64(int(np.ceil(np.sqrt(n))))
    out = index.astype(U64)
    away = np.ones(len(out), dtype=bool)
    while away.any():
        high, low = np.divmod(out[away], side)
        for turn in range(4):
            high, low = low, (high + mix(low + U64((key * 4 + turn) * 0x9E3779B97F4A7C15 % 2**64))) % side
        out[away] = high * side + low
        away[away] = out[away] >= n
    return out.astype(np.int64)


def plan(sized: DataFrame) -> pd.DataFrame:
    """One row for each source: its size, target, blocks and slots. The mix is set up for as many sources as it names."""
    table = sized.groupBy("source").agg(F.sum("size").alias("source_size")).toPandas()
    table = table.sort_values("source", key=lambda s: s.map(lambda x: (x is None, x or "")), ignore_index=True)
    size = [int(x) for x in table["source_size"]]
    table["source_no"] = range(len(table))
    table["target"] = target_sizes(size, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(table))])
    table["n_blocks"] = [min(s, max(MIN_BLOCKS, round(s / BLOCK_WORDS))) for s in size]
    table["n_slots"] = [round(t * b / s) if s else 0 for t, b, s in zip(table["target"], table["n_blocks"], size)]
    return table


def draw_shards(slots: list[int], seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source_no, first slot, slots): the random source counts of each shard."""
    random = np.random.default_rng(seed)
    left, given = np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64)
    n_shards = max(1, -(-int(left.sum()) // SHARD_SLOTS))
    for shard in range(n_shards):
        take, drawn, rest = int(left.sum()) // (n_shards - shard), [], int(left.sum())
        for n in left.tolist():
            drawn.append(int(random.binomial(take, n / rest)) if n < rest else take)
            drawn[-1] = max(min(drawn[-1], n), take - (rest - n))
            take, rest = take - drawn[-1], rest - n
        yield from ((shard, i, int(given[i]), n) for i, n in enumerate(drawn) if n)
        given, left = given + drawn, left - drawn


def lay_out(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Cut documents into pieces: (row_key, source_no, block, from_word, n_words)."""
    stretches = max(1, sized.count() // STRETCH_DOCS)
    placed = sized.where("size > 0").withColumn("stretch", F.pmod(F.xxhash64("place"), F.lit(stretches)))
    own = Window.partitionBy("source_no", "stretch").orderBy("place", "row_key")  # rows of one place are equal
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
    starts = starts.select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    laid = (
        placed.withColumn("upto", F.sum("size").over(own))
        .join(starts, ["source_no", "stretch"])
        .join(F.broadcast(sources.select("source_no", "source_size", "n_blocks")), "source_no")
        .withColumn("first", F.expr("start + upto - size"))
    )
    # Block b of n holds the words from b * size / n on, rounded up.
    block_of = "cast(floor(({word}) * cast(n_blocks as decimal(20)) / source_size) as bigint)"
    begin = "cast(ceil({b} * cast(source_size as decimal(20)) / n_blocks) as bigint)"
    cut = laid.select("*", F.explode(F.expr(f"sequence({block_of.format(word='first')}, {block_of.format(word='first + size - 1')})")).alias("block"))
    low, high = F.greatest(F.col("first"), F.expr(begin.format(b="block"))), F.least(F.expr("first + size"), F.expr(begin.format(b="(block + 1)")))
    return cut.select("row_key", "source_no", "block", (low - F.col("first")).alias("from_word"), (high - low).alias("n_words")).where("n_words > 0")


def mix_sources(sized: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Mix rows of (row_key, place, source, size), laid out by place: the plan by source, and the pieces taken.

    A piece is (shard, slot, turn, row_key, from_word, n_words); turn counts how
    often its block was taken before.
    """
    spark = sized.sparkSession
    table = plan(sized)
    sources = spark.createDataFrame(
        [(r.source, r.source_no, int(r.source_size), float(r.target), int(r.n_blocks)) for r in table.itertuples()],
        "source string, source_no int, source_size bigint, target double, n_blocks bigint",
    )
    blocks_of = table["n_blocks"].astype(int).tolist()

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, source, first, count in frame.itertuples(index=False):
                n = blocks_of[source]
                turn, place = np.divmod(np.arange(first, first + count), n)
                block = np.empty(count, dtype=np.int64)
                for t in np.unique(turn).tolist():
                    block[turn == t] = permuted(place[turn == t], n, seed * 1_000_003 + source * 101 + t)
                yield pd.DataFrame({"shard": shard, "slot": np.arange(first, first + count), "turn": turn, "source_no": source, "block": block})

    drawn = list(draw_shards(table["n_slots"].astype(int).tolist(), seed))
    counts = spark.createDataFrame(drawn, "shard int, source_no int, first bigint, count bigint")
    slots = counts.repartition("shard", "source_no").mapInPandas(fill, "shard int, slot bigint, turn int, source_no int, block bigint")
    numbered = sized.join(F.broadcast(sources.select("source", "source_no")), sized.source.eqNullSafe(sources.source)).drop("source")
    # Slots come from a small table of counts, so their number is underestimated; they are not to be broadcast.
    pieces = slots.hint("merge").join(lay_out(numbered, sources), ["source_no", "block"])
    return sources, pieces.select("shard", "slot", "turn", "row_key", "from_word", "n_words")


def with_size(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Documents with a key for each row, a place that follows from their content alone, and their number of words."""
    others = F.to_json(F.struct(*[c for c in docs.columns if c != text]))
    place = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("content"), F.xxhash64(others).alias("others"))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.withColumns({"row_key": F.monotonically_increasing_id(), "place": place, "size": size})


def taken_words(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """(id, size, source_size, target, taken) for every row."""
    own = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    sized = store(with_size(own, "id", "text").drop("text"), "mixing-sizes")
    sources, pieces = mix_sources(sized.select("row_key", "place", "source", "size"))
    taken = pieces.groupBy("row_key").agg(F.sum("n_words").alias("taken"))
    known = F.broadcast(sources.select(F.col("source").alias("name"), "source_size", "target"))
    return (
        sized.join(taken, "row_key", "left")
        .join(known, F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("id").alias(doc_id), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def unbroken(pieces: list[dict]) -> Iterator[tuple[int, int]]:
    """First word and end of every run of pieces that follow one another without a gap; pieces are in order."""
    low = high = None
    for piece in pieces:
        if piece["from_word"] != high:
            if high is not None:
                yield low, high
            low = piece["from_word"]
        high = piece["from_word"] + piece["n_words"]
    if high is not None:
        yield low, high


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mix as documents: one row for each unbroken run of words that a turn takes from a document.

    Words that do not stand together in a document never meet in a row. All columns are kept; the text has the white
    space after each word.
    """
    columns = docs.columns
    names = [f"c{i}" for i in range(len(columns))]  # can't clash with the columns added here
    own = docs.toDF(*names)
    id_at, source_at, text_at = (f"c{columns.index(c)}" for c in (doc_id, source, text))
    kept = store(with_size(own, id_at, text_at), "mixing-documents")
    _, pieces = mix_sources(kept.select("row_key", "place", F.col(source_at).alias("source"), "size"))
    turns = pieces.groupBy("row_key", "turn").agg(F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("parts"))
    joined = kept.join(turns, "row_key").select(*names, "parts")
    place = columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = batch.column(place).to_pylist(), batch.column(len(columns)).to_pylist()
            for start, end in text_blocks(texts):
                words = Words(texts[start:end])
                begins = np.append(words.start, 0)
                out, row_of = [], []
                for i, chosen in enumerate(parts[start:end]):
                    first, count = int(words.first[i]), int(words.count[i])
                    text_end = int(words.text_start[i]) + len(texts[start + i].encode("utf-8"))
                    for low, high in unbroken(chosen):
                        stop = text_end if high == count else int(begins[first + high])
                        begin = int(begins[first + low]) if low else int(words.text_start[i])
                        out.append(words.data[begin:stop].tobytes().decode("utf-8"))
                        row_of.append(start + i)
                arrays = [c.take(pa.array(row_of, pa.int64())) for c in batch.columns[:-1]]
                arrays[place] = pa.array(out, arrays[place].type)
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return joined.mapInArrow(cut, own.schema).toDF(*columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return taken_words(spark.read.parquet(f"{folder}/documents.parquet"))
