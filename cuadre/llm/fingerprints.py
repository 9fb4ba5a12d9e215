"""Document fingerprints from closed syncmers.

Of all 15-byte substrings, those are chosen whose smallest 5-byte part lies at
one of their two ends. The choice depends on the substring alone, so an edit
moves no anchor outside its own reach. A fingerprint lists the 64 anchors of
least hash in the order of the text, as eight hexadecimal digits each. Two
fingerprints are compared by the anchors that they share in the same order, out
of the least 64 of both together.

Defined results: null texts count as empty; an empty text has the empty
fingerprint, which is like another empty one (1) and unlike all others (0);
texts under 15 bytes have one anchor, the whole text; texts of any length are
read whole; equal texts have equal fingerprints; an empty table gives an empty
result. Further input columns play no part and are not returned.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.words import U64, mix, text_blocks

PART, PARTS = 5, 3
LENGTH = PART * PARTS
ANCHORS = 64
#: Documents that are sorted together to find each one's next.
RANGE_DOCS = 4_000
MAX_RANGES = 50_000

_random = np.random.default_rng(11)
_BYTE = _random.integers(1, 2**63, (PART, 256), dtype=U64)
_ORDER = _random.integers(0, 2**62, PARTS, dtype=U64) * U64(2) + U64(1)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 32-bit hash of every closed syncmer."""
    read = np.frombuffer(data, dtype=np.uint8)
    n = len(read) - PART + 1
    if n < LENGTH - PART + 1:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint32)
    part = _BYTE[0][read[:n]]
    for i in range(1, PART):
        part = part + _BYTE[i][read[i : i + n]]
    part = mix(part)
    # Least part of each substring: windows of 2, 4 and 8 parts, then two of 8 that overlap.
    span, least, width = LENGTH - PART + 1, part, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = n - span + 1
    least = np.minimum(least[:count], least[span - width : span - width + count])
    start = np.flatnonzero((part[:count] == least) | (part[span - 1 :] == least))
    whole = sum((part[start + i * PART] * _ORDER[i] for i in range(PARTS)), np.zeros(len(start), dtype=U64))
    return start, (mix(whole) >> U64(32)).astype(np.uint32)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text."""
    encoded = [t.encode("utf-8") for t in texts]
    # One pass over all texts; substrings that reach across a border are left out.
    start, value = anchors(b"".join(encoded))
    ends = np.cumsum([len(e) for e in encoded]) if encoded else np.empty(0, dtype=np.int64)
    text_of = np.searchsorted(ends, start, side="right")
    inside = start + LENGTH <= ends[text_of] if len(start) else np.empty(0, dtype=bool)
    text_of, value = text_of[inside], value[inside]
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    out = []
    for i, data in enumerate(encoded):
        own, first = np.unique(value[bounds[i] : bounds[i + 1]], return_index=True)
        if len(own):
            chosen = own[:ANCHORS][np.argsort(first[:ANCHORS])]
            out.append(chosen.astype(">u4").tobytes().hex())
        else:
            out.append(hashlib.sha256(data).hexdigest()[:8] if data else "")
    return out


def likeness(a: str, b: str) -> float:
    """About the share of two equally long texts that both have in the same order, from 0 to 1."""
    if a == b:
        return 1.0
    left, right = ([f[i : i + 8] for i in range(0, len(f), 8)] for f in (a, b))
    sample = set(sorted({*left, *right})[:ANCHORS])
    place = {x: i for i, x in enumerate(right) if x in sample}
    run: list[int] = []  # the longest rising sequence of places
    for x in left:
        if x in place and x in sample:
            at = bisect_left(run, place[x])
            run[at : at + 1] = [place[x]]
    return 2 * len(run) / (len(run) + len(sample)) if sample else 0.0


def with_next(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(id, text, next_text): each document with the text of the next id; after the last comes the first.

    Ids are cut into ranges at approximate quantiles. The document that opens a
    range also goes to the range before, so each range is complete by itself. A
    row without an id has no next text.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    known = rows.where("id is not null")
    ranges = min(MAX_RANGES, max(1, known.count() // RANGE_DOCS))
    cuts = [i / ranges for i in range(ranges)]
    least, inner = known.agg(F.min("id"), F.percentile_approx("id", cuts, 4 * ranges + 100)).first()
    bounds = sorted({least, *inner}) if inner else [0]
    edges = np.array(bounds)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), side="right") - 1)

    placed = known.withColumn("range", range_of("id"))
    opens = F.element_at(F.array(*[F.lit(b) for b in bounds]), F.col("range") + 1) == F.col("id")
    before = F.pmod(F.col("range") - 1, F.lit(len(bounds)))
    own = F.struct(F.col("range").alias("range"), F.lit(0).alias("borrowed"))
    lent = F.struct(before.alias("range"), F.lit(1).alias("borrowed"))
    spread = placed.withColumn("place", F.explode(F.when(opens, F.array(own, lent)).otherwise(F.array(own))))
    order = Window.partitionBy("place.range").orderBy("place.borrowed", "id", "text")
    paired = spread.withColumn("next_text", F.lead("text").over(order)).where("place.borrowed = 0")
    return paired.select("id", "text", "next_text").union(rows.where("id is null").withColumn("next_text", F.lit("")))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of another one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def neighbour_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edit of it, and their likeness to each other and to the next document."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, texts, following = frame["id"], frame["text"].tolist(), frame["next_text"].tolist()
            for start, end in text_blocks(texts):
                own, after = texts[start:end], following[start:end]
                changed = [edited(t, f) for t, f in zip(own, after)]
                prints, changed_prints = fingerprints(own), fingerprints(changed)
                next_prints = [
                    prints[i + 1] if i + 1 < len(own) and f == own[i + 1] else fingerprints([f])[0] for i, f in enumerate(after)
                ]
                yield pd.DataFrame(
                    {
                        "id": ids.iloc[start:end].to_numpy(),
                        "n_chars": [len(t) for t in own],
                        "edited_sha256": [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in changed],
                        "fingerprint": prints,
                        "edited_fingerprint": changed_prints,
                        "near_edited": [likeness(a, b) for a, b in zip(prints, changed_prints)],
                        "near_next": [likeness(a, b) for a, b in zip(prints, next_prints)],
                    }
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, doc_id, text).mapInPandas(run, schema).withColumnRenamed("id", doc_id)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, set against an edited copy and the next document."""
    return neighbour_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
