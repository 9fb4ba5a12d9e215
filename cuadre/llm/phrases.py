"""Phrases whose words stand together more often than their parts suggest.

Texts are cut by prefix-free parsing. A piece (text between punctuation marks or
line breaks) is split into chunks at trigger words, which their own hash names,
so equal passages give equal chunks wherever they stand. A chunk also takes the
few words after its end that a phrase begun in it can reach. Equal chunks are
kept once, with their number, and form the dictionary; phrases are counted in
the dictionary only, each time for as often as its chunk occurs. A phrase that
begins in the words a chunk shares with its successor belongs to the successor,
and the first trigger word inside a chunk shows where these words begin, so
every occurrence counts once.

Few phrases are frequent, and all that a frequent phrase contains is frequent
too. The dictionary is therefore read three times: to count 64-bit hashes of words
and pairs, to count those of triples made of frequent pairs, and to count longer
phrases made of frequent triples by their text. The last pass also looks up the
texts of the frequent words, pairs and triples. Each count carries the mark of one
chunk that has the phrase, and only that chunk gives the text, so there is about
one row for each frequent phrase, however many tasks meet it. Between the passes
the frequent hashes travel as bit tables of fixed size. If these fill up, more rows
are made; results never change.

Defined results: null and empty texts have no words; documents without a
language count under 'und'; texts of any length are read whole; repeated rows
count each time; an empty table, or one without frequent phrases, gives an empty
result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.words import U64, mix, text_blocks, word_hashes
from cuadre.sources.tables import store

#: Phrases of up to so many words, found so often at least.
LONGEST = 5
LEAST_COUNT = 100
#: Phrases of up to so many words are counted by hash, longer ones by text.
HASHED = 3
#: Phrases reported for each language.
REPORTED = 2000
NO_LANGUAGE = "und"

#: One word in so many begins a chunk.
TRIGGER = U64(24)
#: Bits of the table of frequent hashes: 8 MB, whatever the input.
FILTER_BITS = 1 << 26
#: Bytes of text, and hashes, that a task works on at once.
BLOCK_BYTES = 4_000_000
HELD_HASHES = 4_000_000
#: Distinct phrases that a task holds before it passes their counts on.
HELD_PHRASES = 1_000_000

SPACE, BREAK = 32, 10
#: Lower-cases A-Z; a tab is a space, and whatever ends a piece is a line break.
_BYTES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
_NEXT = U64(0xD6E8FEB86659FD93)


class Pieces:
    """Words of translated text: their byte ranges and hashes, and the number of line breaks before each."""

    def __init__(self, data: np.ndarray):
        self.data = data
        is_break = data == BREAK
        apart = is_break | (data == SPACE)
        self.start = np.flatnonzero(apart[:-1] & ~apart[1:]) + 1
        self.end = np.flatnonzero(~apart[:-1] & apart[1:]) + 1
        self.piece = np.cumsum(is_break)[self.start]
        self.hashes = word_hashes(data, self.start) if len(self.start) else np.empty(0, dtype=U64)
        new = np.append(True, self.piece[1:] != self.piece[:-1])[: len(self.start)]
        #: For each word, the first word and the end of its piece.
        firsts = np.flatnonzero(new)
        sizes = np.diff(np.append(firsts, len(self.start)))
        self.piece_first, self.piece_end = np.repeat(firsts, sizes), np.repeat(firsts + sizes, sizes)
        self.triggers = self.hashes % TRIGGER == 0

    def passages(self, first: np.ndarray, end: np.ndarray, close: bytes = b"") -> pa.Array:
        """Texts of runs of words, joined by single spaces; `close` is put after each."""
        sizes = self.end - self.start + 1
        after = np.append(0, np.cumsum(sizes))  # with one space after each word
        keep = np.zeros(len(self.data) + 1, dtype=np.int8)
        np.add.at(keep, self.start, 1)
        np.add.at(keep, self.end + 1, -1)
        joined = self.data[np.cumsum(keep[:-1]) > 0].copy()
        joined[after[1:] - 1] = SPACE
        lengths = after[end] - after[first] - 1 + len(close)
        offsets = np.append(0, np.cumsum(lengths))
        source = np.arange(offsets[-1]) + np.repeat(after[first] - offsets[:-1], lengths)
        out = joined[np.minimum(source, len(joined) - 1)]
        if close:
            out[offsets[1:] - 1] = close[0]
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out))


def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of texts, each closed by a line break, so that a column of them reads as one text."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for low, high in text_blocks(texts):
            encoded = [(t or "").encode("utf-8").translate(_BYTES) for t in texts[low:high]]
            found = Pieces(np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8))
            places = np.arange(len(found.start))
            first = np.flatnonzero(found.triggers | (places == found.piece_first))
            if not len(first):
                continue
            end = np.minimum(np.append(first[1:], len(places)) + LONGEST - 1, found.piece_end[first])
            text_end = np.cumsum([len(t) + 1 for t in encoded]) + 1
            owner = np.searchsorted(text_end, found.start[first], side="right")
            langs = batch.column("lang").slice(low, high - low).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([langs, found.passages(first, end, b"\n")], names=["lang", "chunk"])


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Every distinct chunk of a language, and how often it occurs."""
    return docs.mapInArrow(chunk_texts, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("n"))


class Counted:
    """The words of dictionary rows, with how often each occurs, and hashes of the phrases that begin at them."""

    def __init__(self, batches: list[pa.RecordBatch]):
        chunks, langs, n = (pa.concat_arrays([b.column(name) for b in batches]) for name in ("chunk", "lang", "n"))
        offsets = np.frombuffer(chunks.buffers()[1], dtype=np.int32)[chunks.offset : chunks.offset + len(chunks) + 1]
        text = np.frombuffer(chunks.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        self.words = words = Pieces(np.append(np.uint8(BREAK), text))
        row = words.piece - 1
        langs = langs.dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False)[row]
        seeds = name_hashes(self.langs.to_pylist())
        places = np.arange(len(row))
        inner = np.flatnonzero(words.triggers & (places != words.piece_first))
        inner = np.append(inner, len(row))
        own_end = inner[np.searchsorted(inner, words.piece_first, side="right")]
        own = places < own_end
        self.weight = np.where(own, n.to_numpy()[row], 0)
        self.room = words.piece_end - places
        #: A number of 15 bits that the words of a chunk decide.
        chunk_hashes = np.add.reduceat(words.hashes, np.flatnonzero(places == words.piece_first))
        self.mark = (mix(chunk_hashes) >> U64(49)).astype(np.int16)[row]
        self.phrases = [mix(words.hashes + seeds[self.lang])]

    def hashes(self, size: int) -> np.ndarray:
        """Hash of the phrase of `size` words from each word on; meaningless where its chunk ends before."""
        while len(self.phrases) < size:
            longer = self.phrases[-1] * _NEXT
            shift = len(self.phrases)
            longer[:-shift or None] += self.words.hashes[shift:]
            self.phrases.append(mix(longer))
        return self.phrases[size - 1]

    def starts(self, size: int) -> np.ndarray:
        """Where a phrase of `size` words begins that this chunk has to count."""
        return (self.weight > 0) & (self.room >= size)

    def texts(self, first: np.ndarray, size: int) -> pa.RecordBatch:
        """(lang, phrase, size) of the phrases of `size` words that begin at some words."""
        columns = [self.langs.take(pa.array(self.lang[first])), self.words.passages(first, first + size), pa.array(np.full(len(first), size, dtype=np.int32))]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size"])


def name_hashes(names: list[str]) -> np.ndarray:
    """One 64-bit number for each name."""
    return np.array([int.from_bytes(hashlib.blake2b(n.encode("utf-8"), digest_size=8).digest(), "little") for n in names], dtype=U64)


def summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of their weights, and one place where each stands."""
    if not len(keys):
        return keys, weights, np.empty(0, dtype=np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], np.add.reduceat(weights[order], first), order[first]


def row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Counted]:
    """Dictionary rows in blocks of about BLOCK_BYTES."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            yield Counted(held)
            held, size = [], 0
    if size:
        yield Counted(held)


def count_hashes(batches: Iterator[pa.RecordBatch], phrases: Callable[[Counted], Iterator[tuple[int, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """How often phrases occur, by hash, and the mark of a chunk that has them; a key may come in several rows.

    `phrases` gives sizes, and for each the words at which a phrase to count begins.
    """
    held = []

    def out() -> pa.RecordBatch:
        keys, weights, marks = map(np.concatenate, zip(*held))
        held.clear()
        key, n, one = summed(keys, weights)
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n), pa.array(marks[one])], names=["key", "n", "mark"])

    for counted in row_blocks(batches):
        for size, at in phrases(counted):
            key, n, one = summed(counted.hashes(size)[at], counted.weight[at])
            held.append((key, n, counted.mark[at][one]))
        if sum(len(keys) for keys, _, _ in held) >= HELD_HASHES:
            yield out()
    if held:
        yield out()


class Tally:
    """What a task has counted so far: every phrase once, with its text."""

    def __init__(self):
        #: For each size, the phrases that have a text so far, in order, and their counts.
        self.keys = [np.empty(0, dtype=U64)] * (LONGEST + 1)
        self.n = [np.empty(0, dtype=np.int64)] * (LONGEST + 1)
        self.texts: list[tuple[int, np.ndarray, pa.RecordBatch]] = []
        self.words = Counter()

    def __len__(self) -> int:
        return sum(map(len, self.keys))

    def add(self, counted: Counted, size: int, at: np.ndarray) -> None:
        """Count the phrases of `size` words that begin at some words."""
        keys, n, one = summed(counted.hashes(size)[at], counted.weight[at])
        known, counts = self.keys[size], self.n[size]
        place = np.searchsorted(known, keys)
        new = np.append(known, U64(0))[place] != keys
        new |= place == len(known)
        counts[place[~new]] += n[~new]
        if new.any():
            first = at[one[new]]
            self.texts.append((size, keys[new], counted.texts(first, size)))
            self.keys[size] = np.insert(known, place[new], keys[new])
            self.n[size] = np.insert(counts, place[new], n[new])

    def add_totals(self, counted: Counted) -> None:
        for lang, n in zip(counted.langs.to_pylist(), np.bincount(counted.lang, counted.weight, len(counted.langs)).tolist()):
            self.words[lang] += int(n)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """(lang, phrase, size, n); the number of all words has no phrase and size 0."""
        for size, keys, texts in self.texts:
            yield texts.append_column("n", pa.array(self.n[size][np.searchsorted(self.keys[size], keys)]))
        langs, n = list(self.words), list(self.words.values())
        columns = [pa.array(langs, pa.string()), pa.nulls(len(langs), pa.string()), pa.array([0] * len(langs), pa.int32()), pa.array(n, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])


def bit_table(keys: DataFrame) -> np.ndarray:
    """A table of FILTER_BITS bits in which those that the keys name are set."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    cells = keys.groupBy(F.shiftright(place, 5).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(key & 31L as int))")).alias("bits"))
    found = cells.toPandas()  # at most FILTER_BITS / 32 rows
    table = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    table[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return table


def is_set(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = (keys & U64(FILTER_BITS - 1)).astype(np.int64)
    return table[place >> 5] >> (place & 31).astype(np.uint32) & np.uint32(1) == 1


def in_a_row(often: np.ndarray, n: int) -> np.ndarray:
    """Whether the n values from each place on are all true; those that run past the end are left out."""
    out = often.copy()
    for i in range(1, n):
        out[:-i] &= often[i:]
    return out


def frequent_hashes(dictionary: DataFrame, least: int) -> tuple[DataFrame, Broadcast]:
    """(key, n, mark) of words, pairs and triples found `least` times or more, and the bit table of the triples."""
    spark = dictionary.sparkSession

    def frequent(phrases: Callable[[Counted], Iterator[tuple[int, np.ndarray]]]) -> tuple[DataFrame, Broadcast]:
        counts = dictionary.mapInArrow(lambda batches: count_hashes(batches, phrases), "key bigint, n bigint, mark smallint")
        often = counts.groupBy("key").agg(F.sum("n").alias("n"), F.min("mark").alias("mark")).where(F.col("n") >= least)
        often = store(often, "phrase-hashes")
        return often, spark.sparkContext.broadcast(bit_table(often))

    def short(counted: Counted) -> Iterator[tuple[int, np.ndarray]]:
        return ((size, counted.starts(size)) for size in range(1, HASHED))

    def triples(counted: Counted) -> Iterator[tuple[int, np.ndarray]]:
        yield HASHED, counted.starts(HASHED) & in_a_row(is_set(pairs.value, counted.hashes(HASHED - 1)), 2)

    shorter, pairs = frequent(short)
    longer, table = frequent(triples)
    return shorter.union(longer), table


def phrase_rows(dictionary: DataFrame, frequent: DataFrame, triples: Broadcast) -> DataFrame:
    """(lang, phrase, size, n, key): counts of long phrases and, as size 0, of all words; texts of the frequent hashes.

    Rows with a key have no count. A few belong to hashes that aren't frequent.
    """
    marked = F.explode(F.array(*(F.shiftrightunsigned("key", bits).bitwiseXOR(F.col("mark").cast("bigint")) for bits in (0, 32))))
    chosen = dictionary.sparkSession.sparkContext.broadcast(bit_table(frequent.select(marked.alias("key"))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for counted in row_blocks(batches):
            tally.add_totals(counted)
            mark = counted.mark.astype(U64)
            for size in range(1, HASHED + 1):
                keys = counted.hashes(size)
                at = np.flatnonzero(counted.starts(size) & is_set(chosen.value, keys ^ mark))
                at = at[is_set(chosen.value, (keys[at] >> U64(32)) ^ mark[at])]
                key, one = np.unique(keys[at], return_index=True)
                yield with_key(counted.texts(at[one], size).append_column("n", pa.nulls(len(key), pa.int64())), pa.array(key.view(np.int64)))
            often = is_set(triples.value, counted.hashes(HASHED))
            for size in range(HASHED + 1, LONGEST + 1):
                tally.add(counted, size, np.flatnonzero(counted.starts(size) & in_a_row(often, size - HASHED + 1)))
            if len(tally) >= HELD_PHRASES:
                yield from map(with_key, tally.rows())
                tally = Tally()
        yield from map(with_key, tally.rows())

    return dictionary.mapInArrow(rows, "lang string, phrase string, size int, n bigint, key bigint")


def with_key(rows: pa.RecordBatch, keys: pa.Array | None = None) -> pa.RecordBatch:
    return rows.append_column("key", pa.nulls(len(rows), pa.int64()) if keys is None else keys)


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, size, n): words and phrases found `least` times or more, and the number of all words as size 0."""
    own = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    dictionary = store(chunk_dictionary(own), "phrase-chunks")
    frequent, triples = frequent_hashes(dictionary, least)
    found = phrase_rows(dictionary, frequent, triples).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("by_text"), F.max("key").alias("key"))
    total = found.join(frequent.select("key", F.col("n").alias("by_hash")), "key", "left")
    total = total.select("lang", "phrase", "size", F.coalesce("by_hash", "by_text").alias("n"))
    return total.where((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of each language that hold together best: (lang, rank, phrase, a, l, r, n, score).

    a, l and r count the phrase and the two parts of its weakest cut, n all words. The score is 1000 a n / (l r),
    rounded down. A phrase that never occurs outside a longer one is left out.
    """
    counts = store(frequent_phrases(docs, least), "phrase-counts")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    without_last, without_first = (F.array_join(F.slice(words, at, F.col("size") - 1), " ") for at in (1, 2))
    # A phrase inside a longer one of equal count is also inside one that is a single word longer.
    inside = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array(without_last, without_first)).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = phrases.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")
    cuts = own.select("lang", "phrase", "a", "size", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"),
    )
    part = counts.where("size > 0")
    total = counts.where("size = 0").select("lang", F.col("n").alias("all_words"))
    both = (
        cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(total, "lang")
    )
    # Exact for up to 10^16 words.
    score = F.expr("(cast(a as decimal(17)) * 1000 * cast(all_words as decimal(16))) div (cast(l as decimal(17)) * cast(r as decimal(17)))")
    weakest = both.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("all_words").alias("n"))).alias("c"))
    best = Window.partitionBy("lang").orderBy(F.desc("c.score"), F.desc("c.a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "c.a", "c.l", "c.r", "c.n", "c.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of a folder's documents that hold together best, by language."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
