"""Byte-level BPE encoding and decoding by merge replay over a word list.

A text is cut into pieces by the split pattern of the vocabulary, and every
distinct piece is encoded once per task. The pieces of a block of documents are
laid out in one array; an inverted index maps each mergeable token pair to the
positions where it occurs, and the merges are replayed over the whole block in
rank order. A merge visits only the positions listed for it and re-indexes only
the pairs to the left and right of them. Documents are then assembled from the
encoded pieces, so no shuffle is needed and memory depends on the block size
and not on the table.

Defined results: a null text is encoded like an empty one, to no tokens; a text
of any length is encoded whole; repeated rows give repeated results; an empty
table gives an empty result; further columns of the input are kept, and an input
column named like the output column is replaced.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Texts are handled in blocks of about this many characters.
BLOCK_CHARS = 6_000_000
#: Encoded pieces a task remembers; the memory is emptied when it is full.
REMEMBERED_PIECES = 600_000
NO_PAIR = np.iinfo(np.int32).max


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a rank file: the bytes of every token, by id."""
    with open(path, "rb") as f:
        entries = [line.split() for line in f if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in entries))
    for token, rank in entries:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Vocabulary:
    """Merge table of a token list: which adjacent tokens join, and into what."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {t: i for i, t in enumerate(tokens) if t}
        self.rank = rank
        self.of_byte = np.array([rank[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, merged in rank.items():
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = merged
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int32)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair joins into; NO_PAIR where it joins into none."""
        if not len(self.pair_keys):
            return np.full(len(left), NO_PAIR, dtype=np.int32)
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_PAIR)

    def encode_one(self, piece: bytes) -> list[int]:
        """One piece alone: join the lowest-ranked pair, leftmost first, until none is left."""
        out = [self.rank[piece[i : i + 1]] for i in range(len(piece))]
        while len(out) > 1:
            ranks = [self.rank.get(self.tokens[a] + self.tokens[b], NO_PAIR) for a, b in zip(out, out[1:])]
            best = min(ranks)
            if best == NO_PAIR:
                break
            i = ranks.index(best)
            out[i : i + 2] = [best]
        return out


def replay_merges(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one after another, and the number of tokens of each piece."""
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    n = int(lengths.sum())
    if n == 0:
        return np.empty(0, np.int32), np.zeros(len(pieces), np.int64)
    piece_of = np.repeat(np.arange(len(pieces)), lengths)
    token = np.append(vocabulary.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)], np.int32(-1))
    # Neighbour links; position n stands for "none" on either side.
    right = np.arange(1, n + 2)
    left = np.arange(-1, n)
    ends = np.cumsum(lengths)[lengths > 0]
    right[ends - 1] = n
    left[ends[:-1]] = n
    left[0] = n

    rank_at = np.full(n + 1, NO_PAIR, dtype=np.int32)
    inner = np.flatnonzero(right[:n] < n)
    rank_at[inner] = vocabulary.pair_rank(token[inner], token[right[inner]])

    index: dict[int, list[np.ndarray]] = defaultdict(list)
    waiting: list[int] = []

    def add(positions: np.ndarray, ranks: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
        for r, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            if r not in index:
                heapq.heappush(waiting, r)
            index[r].append(positions[start:end])

    first = inner[rank_at[inner] != NO_PAIR]
    if len(first):
        add(first, rank_at[first])
    redo: set[int] = set()
    while waiting:
        merged = heapq.heappop(waiting)
        lists = index.pop(merged)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        at = at[rank_at[at] == merged]
        if len(at) > 1:
            at = np.sort(at)
            at = at[np.append(True, at[1:] != at[:-1])]
            overlaps = right[at[:-1]] == at[1:]
            if overlaps.any():  # of occurrences that share a token, every other one is joined
                run_start = np.flatnonzero(np.append(True, ~overlaps))
                place = np.arange(len(at)) - np.repeat(run_start, np.diff(np.append(run_start, len(at))))
                at = at[place % 2 == 0]
        if not len(at):
            continue
        gone = right[at]
        after = right[gone]
        token[at] = merged
        right[at] = after
        left[after] = at
        rank_at[gone] = NO_PAIR
        before = left[at]
        touched = np.concatenate((before[before < n], at))
        ranks = vocabulary.pair_rank(token[touched], token[right[touched]])
        rank_at[touched] = ranks
        live = ranks != NO_PAIR
        if live.any():
            touched, ranks = touched[live], ranks[live]
            if (ranks < merged).any():  # an earlier merge became possible: such pieces are encoded alone
                redo.update(piece_of[touched[ranks < merged]].tolist())
            add(touched, ranks)

    kept = np.zeros(n + 1, dtype=bool)
    starts = np.cumsum(lengths) - lengths
    kept[starts[lengths > 0]] = True
    linked = right[:n]
    # A position is alive if it starts a piece or is the right neighbour of a live one; joined ones are unlinked.
    alive = np.ones(n, dtype=bool)
    alive &= kept[:n] | (linked[np.minimum(left[:n], n - 1)] == np.arange(n))
    tokens, counts = token[:n][alive], np.bincount(piece_of[alive], minlength=len(pieces))
    if redo:
        parts = np.split(tokens, np.cumsum(counts)[:-1])
        for i in redo:
            parts[i] = np.array(vocabulary.encode_one(pieces[i]), dtype=np.int32)
        tokens, counts = np.concatenate(parts), np.array([len(p) for p in parts])
    return tokens, counts


def gather_ranges(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[starts[0]:starts[0]+counts[0]], then the next range, and so on, as one array."""
    total = int(counts.sum())
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return values[np.arange(total) + shift]


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, tokens: list[bytes], pattern: str):
        self.vocabulary = Vocabulary(tokens)
        self.split = regex.compile(pattern)
        self.forget()

    def forget(self) -> None:
        self.piece_ids: defaultdict[str, int] = defaultdict()
        self.piece_ids.default_factory = self.piece_ids.__len__
        self.pieces_done = 0
        self.values = np.empty(0, np.int32)
        self.counts = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of tokens of each text."""
        if self.pieces_done > REMEMBERED_PIECES:
            self.forget()
        number = self.piece_ids.__getitem__
        found = [np.fromiter(map(number, self.split.findall(t)), dtype=np.int32) for t in texts]
        new = list(self.piece_ids)[self.pieces_done :] if len(self.piece_ids) > self.pieces_done else []
        if new:
            values, counts = replay_merges([p.encode("utf-8") for p in new], self.vocabulary)
            self.values, self.counts = np.concatenate((self.values, values)), np.concatenate((self.counts, counts))
            self.pieces_done += len(new)
        starts = np.cumsum(self.counts) - self.counts
        lengths = np.array([self.counts[f].sum() for f in found], dtype=np.int64)
        pieces = np.concatenate(found) if found else np.empty(0, np.int32)
        return gather_ranges(self.values, starts[pieces], self.counts[pieces]), lengths


def blocks(column: pa.Array, size: int) -> Iterator[list]:
    """The values of a column in lists of about `size` characters or items together."""
    block, held = [], 0
    for value in column:
        value = value.as_py()
        block.append(value)
        held += len(value or "")
        if held >= size:
            yield block
            block, held = [], 0
    yield block


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one more column, at the end."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", into: str = "tokens", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the token ids of a text column as an array column."""
    docs = docs.drop(into) if into != text else docs
    shared = docs.sparkSession.sparkContext.broadcast(tokens)  # the vocabulary: its size is that of the rank file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, pattern)
        for batch in batches:
            at = 0
            for block in blocks(batch.column(batch.schema.get_field_index(text)), BLOCK_CHARS):
                ids, lengths = encoder.encode([t or "" for t in block])
                offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
                yield with_column(batch.slice(at, len(block)), into, pa.ListArray.from_arrays(offsets, ids))
                at += len(block)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode(rows: DataFrame, tokens: list[bytes], ids: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that an array column of token ids stands for; null ids give no bytes."""
    rows = rows.drop(into)
    shared = rows.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        lengths = np.fromiter(map(len, table), dtype=np.int64, count=len(table))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(table), dtype=np.uint8)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            for row in range(0, batch.num_rows, 256):
                part = column.slice(row, 256)
                out = []
                for value in part:
                    own = value.values.to_numpy(zero_copy_only=False) if value.is_valid else np.empty(0, np.int32)
                    out.append(gather_ranges(data, starts[own], lengths[own]).tobytes())
                yield with_column(batch.slice(row, 256), into, pa.array(out, pa.binary()))

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField(into, T.BinaryType())]))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: token count, and digests of the ids and of the decoded bytes."""
    tokens = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, tokens).drop("text"), tokens)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
