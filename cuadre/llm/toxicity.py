"""Toxicity of documents, from abusive terms and how they are used.

A lexicon is learned from labelled documents: whole words, and word beginnings
that stand for all their endings, which occur in toxic documents far more often
than in others. The terms form a trie. Its product with the Levenshtein automata
of its words is made into one table-driven automaton, which reads a word of any
spelling in a single pass and tells whether it is a term, begins with one, or is
one edit away from a long one. Words of clean documents that happen to lie that
near a term count as ordinary words, not as misspellings.

A window around each find separates use from mention: terms inside quotation
marks or after a word of reporting count less. A logistic model turns the
weight, number and density of the finds into the score.

Lexicon and model are learned on at most FIT_ROWS labelled documents, the ones
whose ids have the least hash; all documents are read whole and scored.

Defined results: null and empty texts are scored as texts without finds; repeated
rows are scored alike; an id with several labels counts as toxic if any of them
says so; without labels of both classes every score is 0; an empty table gives an
empty result.
"""

from __future__ import annotations

import functools
import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm.words import text_blocks
from cuadre.sources.tables import store

FIT_ROWS = 20_000
#: Terms of the lexicon, the strongest first, and how many candidates are compared to find them.
LEXICON_TERMS = 300
CANDIDATES = 20_000
#: Toxic texts that a term has to occur in, and how much likelier it must be in toxic than in other texts.
LEAST_TEXTS = 5
LEAST_RATIO = 4.0
#: Lengths of word beginnings that can be terms.
STEM_LENGTHS = (4, 12)
#: Words from this length on are also found with one edit, which then count for half.
EDITED_FROM = 5
EDITED_SHARE = 0.5
#: Characters looked at on either side of a find, and what a mention counts for.
WINDOW = 80
MENTION_SHARE = 0.5
PREDICTED_FROM = 0.7

QUOTES = re.compile("[\"«»“”„‟]")
#: Words that introduce what someone else said.
REPORTING = re.compile(r"\b(said|says|called|calls|wrote|quote|word|dijo|llamó|palabra|sagte|nannte|wort|dit|appelé|mot)\b")


@dataclass(frozen=True)
class Term:
    text: str
    is_stem: bool
    weight: float


@functools.cache
def word_characters() -> np.ndarray:
    """Whether a code point is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


class Automaton:
    """Recognizes the terms of a lexicon, and its longer words with one edit, in one pass over a word."""

    def __init__(self, terms: list[Term], ordinary: Iterable[str] = ()):
        self.terms = [*terms, *(Term(w, False, 0.0) for w in ordinary)]
        children, ends = [{}], [None]
        for number, term in enumerate(self.terms):
            node = 0
            for c in term.text:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    ends.append(None)
                node = children[node][c]
            if ends[node] is None or self.terms[ends[node]].is_stem:
                ends[node] = number
        self.classes = {c: i for i, c in enumerate(sorted({c for t in self.terms for c in t.text}), 1)}

        def with_skipped(places: set) -> frozenset:
            """Places in the trie, also those that a missing character leads to."""
            return frozenset(places | {(n, 1) for node, edits in places if not edits for n in children[node].values()})

        def found(places: frozenset) -> tuple[int, int]:
            """The term that a word is when it ends here, and its edits; -1 for none."""
            exact = [ends[n] for n, edits in places if not edits and ends[n] is not None]
            if exact:
                return exact[0], 0
            near = [ends[n] for n, edits in places if edits and ends[n] is not None]
            near = [t for t in near if not self.terms[t].is_stem and self.terms[t].weight > 0 and len(self.terms[t].text) >= EDITED_FROM]
            return (max(near, key=lambda t: (self.terms[t].weight, -t)), 1) if near else (-1, 0)

        states: dict[frozenset, int] = {frozenset(): 0, with_skipped({(0, 0)}): 1}
        rows, self.term_of, self.edits_of = [], [], []
        self.final = []
        queue = list(states)
        for places in queue:  # grows while it is read
            term, edits = found(places)
            # After a whole stem the rest of the word doesn't matter.
            closed = not places or (term >= 0 and not edits and self.terms[term].is_stem)
            self.term_of.append(term)
            self.edits_of.append(edits)
            self.final.append(closed)
            row = np.zeros(len(self.classes) + 1, dtype=np.int32)
            if not closed:
                any_character = {(node, 1) for node, edits in places if not edits}
                any_character |= {(n, 1) for node, edits in places if not edits for n in children[node].values()}
                steps = defaultdict(set)
                for node, edits in places:
                    for c, n in children[node].items():
                        steps[c].add((n, edits))
                for c in (None, *steps):
                    target = with_skipped(any_character | steps.get(c, set()))
                    if target not in states:
                        states[target] = len(states)
                        queue.append(target)
                    if c is None:
                        row[:] = states[target]
                    else:
                        row[self.classes[c]] = states[target]
            rows.append(row)
        self.table = np.array(rows)
        self.term_of, self.edits_of, self.final = np.array(self.term_of), np.array(self.edits_of), np.array(self.final)

    @functools.cached_property
    def class_of(self) -> np.ndarray:
        table = np.zeros(sys.maxunicode + 1, dtype=np.uint8 if len(self.classes) < 255 else np.int32)
        for c, i in self.classes.items():
            table[ord(c)] = i
        return table

    def read(self, characters: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The state that each word ends in."""
        state = np.ones(len(start), dtype=np.int32)
        open_words, step = np.arange(len(start)), 0
        while len(open_words):
            reached = self.table[state[open_words], self.class_of[characters[start[open_words] + step]]]
            state[open_words] = reached
            step += 1
            open_words = open_words[~self.final[reached] & (start[open_words] + step < end[open_words])]
        return state


def characters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the texts, one after another, and where their words start and end."""
    characters = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le"), dtype=np.uint32)
    inside = word_characters()[characters]
    return characters, np.flatnonzero(~inside[:-1] & inside[1:]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]) + 1


def used_share(before: str, after: str) -> float:
    """How much a find counts, by the text around it: less in quotation marks, and less after a word of reporting."""
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    quoted = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None
    return (MENTION_SHARE if quoted else 1.0) * (MENTION_SHARE if REPORTING.search(before) else 1.0)


def features(texts: list[str | None], automaton: Automaton) -> np.ndarray:
    """Weight, density and number of the finds in each text."""
    out = []
    weights = np.array([t.weight for t in automaton.terms] + [0.0])
    for low, high in text_blocks(texts):
        block = [(t or "").lower() for t in texts[low:high]]
        characters, start, end = characters_of(block)
        state = automaton.read(characters, start, end)
        first = np.cumsum([1] + [len(t) + 1 for t in block])
        owner = np.searchsorted(first, start, side="right") - 1
        n_words = np.bincount(owner, minlength=len(block))
        weight = weights[automaton.term_of[state]]
        total, finds = np.zeros(len(block)), np.zeros(len(block))
        for i in np.flatnonzero(weight > 0).tolist():
            text, at, stop = block[owner[i]], start[i] - first[owner[i]], end[i] - first[owner[i]]
            share = used_share(text[max(at - WINDOW, 0) : at], text[stop : stop + WINDOW])
            share *= EDITED_SHARE if automaton.edits_of[state[i]] else 1.0
            total[owner[i]] += share * weight[i]
            finds[owner[i]] += share
        out.append(np.column_stack([
            np.ones(len(block)), np.log1p(total), np.log1p(100 * total / (n_words + 20)), np.log1p(n_words) / 5, np.minimum(finds, 1), np.clip(finds - 1, 0, 1),
        ]))
    return np.concatenate(out) if out else np.empty((0, 6))


def fitted(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic model, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(toxic, text) of at most `rows` labelled documents; equal texts once."""
    one = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.join(F.broadcast(chosen), "doc_id").where("text is not null")
    return found.groupBy(F.xxhash64("text").alias("content")).agg(F.max("toxic").alias("toxic"), F.min("text").alias("text")).drop("content")


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word occurs; the empty word stands in every text."""
    for batch in batches:
        counts = (Counter(), Counter())
        for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            lowered = text.lower()
            _, start, end = characters_of([lowered])
            counts[int(toxic > 0)].update({"", *(lowered[a:b] for a, b in zip((start - 1).tolist(), (end - 1).tolist()))})
        for toxic, found in enumerate(counts):
            columns = [pa.array(list(found), pa.string()), pa.array([toxic] * len(found), pa.int32()), pa.array(list(found.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "toxic", "n"])


def strength(toxic: Column, other: Column, all_toxic: int, all_other: int) -> tuple[Column, Column]:
    """Log of how much likelier a term is in toxic texts, and the same less two standard errors."""
    ratio = F.log((toxic + 0.5) / (all_toxic + 1)) - F.log((other + 0.5) / (all_other + 1))
    return ratio, ratio - 2 * F.sqrt(1 / (toxic + 0.5) + 1 / (other + 0.5))


def learned_terms(words: DataFrame, all_toxic: int, all_other: int) -> list[Term]:
    """The strongest words and word beginnings; of those that contain one another, only the strongest."""
    shortest, longest = STEM_LENGTHS
    ends = F.expr(f"sequence({shortest}, least(length(word) - 1, {longest}))")
    stems = words.where(F.length("word") > shortest).select(F.explode(ends).alias("k"), "word", "toxic", "other").selectExpr("left(word, k) as term", "true as is_stem", "toxic", "other")
    whole = words.where("word <> ''").selectExpr("word as term", "false as is_stem", "toxic", "other")
    counted = whole.unionByName(stems).groupBy("term", "is_stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio, least = strength(F.col("toxic"), F.col("other"), all_toxic, all_other)
    strong = counted.where(F.col("toxic") >= LEAST_TEXTS).select("term", "is_stem", ratio.alias("weight"), least.alias("least")).where(F.col("least") > math.log(LEAST_RATIO))
    order = [F.desc("least"), F.desc(F.length("term")), "is_stem", "term"]
    chosen: dict[str, Term] = {}
    beginnings: set[str] = set()
    for row in strong.orderBy(*order).limit(CANDIDATES).collect():
        parts = [row.term[:k] for k in range(1, len(row.term) + 1)]
        if row.term not in beginnings and not any(p in chosen and (chosen[p].is_stem or p == row.term) for p in parts):
            chosen[row.term] = Term(row.term, row.is_stem, row.weight)
            beginnings.update(parts)
        if len(chosen) == LEXICON_TERMS:
            break
    return list(chosen.values())


def near_words(words: DataFrame, automaton: Automaton) -> list[str]:
    """Words of other than toxic texts that are one edit away from a term."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("word").to_pylist()
            edits = automaton.edits_of[automaton.read(*characters_of(own))]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, n in zip(own, edits.tolist()) if n], pa.string())], names=["word"])

    return [r.word for r in words.where("other > 0 and word <> ''").select("word").mapInArrow(near, "word string").collect()]


def toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """(doc_id, score) for every row of (doc_id, text), learned from rows of (doc_id, toxic)."""
    docs = docs.select("doc_id", "text")
    known = store(labelled_texts(docs, labels.select("doc_id", "toxic"), fit_rows), "toxicity-labelled")
    counts = known.mapInArrow(count_words, "word string, toxic int, n bigint").groupBy("word")
    words = store(counts.agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("other")), "toxicity-words")
    texts = words.where("word = ''").first()
    if texts is None or not texts.toxic or not texts.other:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    terms = learned_terms(words, texts.toxic, texts.other)
    automaton = Automaton(terms, near_words(words, Automaton(terms)))

    def described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"] > 0, "features": list(features(frame["text"].tolist(), automaton))})

    sample = known.mapInPandas(described, "toxic boolean, features array<double>").toPandas()  # at most fit_rows rows
    model = fitted(np.array(sample["features"].tolist()), sample["toxic"].to_numpy(dtype=float))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            evidence = np.clip(features(frame["text"].tolist(), automaton) @ model, -30, 30)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-evidence))})

    return docs.mapInPandas(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of a folder's documents; the labels of every third document, by the checksum of its id, are held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
