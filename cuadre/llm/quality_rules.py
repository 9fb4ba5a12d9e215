"""Quality rules on repetition, symbols and length.

Word n-grams of several lengths are hashed for a whole block of documents at
once. An n-gram that occurs twice or more in its document marks all its words,
and the share of the document's characters that lie in marked words, or in
repeated lines, is its repetition coverage for that length. Counting covered
characters once, and not n-grams, keeps overlapping repeats from adding up.

A document fails the base rule with fewer than 50 words, or if words in
repeated three-word windows are more than half of all. It is kept if it passes
the base rule and every coverage and symbol limit.

Defined results: null, empty and white-space texts have no words and fail; texts
of any length are measured whole; repeated rows give repeated results; an empty
table gives an empty result; the input's other columns are not returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.words import U64, Words, mix, text_blocks

MIN_WORDS = 50
BASE_WINDOW = 3
MAX_REPEAT_WORDS_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
#: Largest share of word characters inside repeated n-grams, by the words of an n-gram.
MAX_COVERAGE = {3: 0.45, 5: 0.40, 7: 0.35, 10: 0.30}
#: Largest share of word characters inside repeated lines.
MAX_LINE_COVERAGE = 0.30
#: Largest number of symbols for each word character.
MAX_SYMBOL_SHARE = 0.05

_IS_SYMBOL = np.zeros(256, dtype=np.int64)
_IS_SYMBOL[list(SYMBOLS)] = 1


def repeated_words(words: Words, n: int) -> np.ndarray:
    """Which words lie in an n-word window that occurs twice or more in its text."""
    total = len(words.hashes)
    text_of = np.repeat(np.arange(len(words.count)), words.count)
    starts = np.flatnonzero(text_of[: total - n + 1] == text_of[n - 1 :]) if total >= n else np.empty(0, dtype=np.int64)
    if not len(starts):
        return np.zeros(total, dtype=bool)
    window = mix(words.sequences(n)[starts] + text_of[starts].astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(len(starts), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(total + 1, dtype=np.int64)
    change[starts[twice]] += 1
    change[starts[twice] + n] -= 1
    return np.cumsum(change[:-1]) > 0


def repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    seen: set[str] = set()
    count = chars = 0
    for line in (text or "").split("\n"):
        if line in seen:
            count += 1
            chars += sum(len(w) for w in line.encode("utf-8").split())
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    return count, chars


def measure(texts: list[str | None]) -> dict[str, np.ndarray]:
    """The counts and coverage shares of each text."""
    words = Words(texts)

    def per_text(values: np.ndarray) -> np.ndarray:
        """Sums over the words of each text."""
        sums = np.append(0, np.cumsum(values))
        return sums[words.first + words.count] - sums[words.first]

    begins_char = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    chars = begins_char[words.end] - begins_char[words.start]
    word_bytes = words.end - words.start
    symbols = np.append(0, np.cumsum(_IS_SYMBOL[words.data]))
    lines = np.array([repeated_lines(t) for t in texts], dtype=np.int64).reshape(-1, 2)
    out = {
        "n_words": words.count.astype(np.int64),
        "word_chars": per_text(chars),
        "n_symbols": per_text(symbols[words.end] - symbols[words.start]),
        "n_dup_lines": lines[:, 0],
        "n_repeat_words": per_text(repeated_words(words, BASE_WINDOW)),
        "line_coverage": lines[:, 1] / np.maximum(per_text(word_bytes), 1),
    }
    for n in MAX_COVERAGE:
        out[f"coverage_{n}"] = per_text(chars * repeated_words(words, n)) / np.maximum(out["word_chars"], 1)
    return out


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, coverage shares and the verdict for every row."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in text_blocks(texts):
                own = pd.DataFrame(measure(texts[start:end]))
                own.insert(0, "id", frame["id"].iloc[start:end].to_numpy())
                yield own

    kind = docs.schema[doc_id].dataType.simpleString()
    shares = ["line_coverage", *(f"coverage_{n}" for n in MAX_COVERAGE)]
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = ", ".join([f"id {kind}", *(f"{c} bigint" for c in counts), *(f"{c} double" for c in shares)])
    measured = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(run, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_WORDS_PERCENT * F.col("n_words"))
    passes = (F.col("line_coverage") <= MAX_LINE_COVERAGE) & (F.col("n_symbols") <= MAX_SYMBOL_SHARE * F.col("word_chars"))
    for n, most in MAX_COVERAGE.items():
        passes &= F.col(f"coverage_{n}") <= most
    return measured.select(F.col("id").alias(doc_id), *counts, failed.alias("base_failed"), (~failed & passes).alias("kept"), *shares)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over every document."""
    return quality_rules(spark.read.parquet(f"{folder}/documents.parquet"))
