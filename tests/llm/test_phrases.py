"""Collocations against plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from corpus import frame, texts

from cuadre.llm.phrases import Counted, Tally, chunk_dictionary, collocations, frequent_hashes, phrase_rows


def plain_collocations(rows, least, reported):
    found, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in found.items():
        often = [p for p, a in f.items() if len(p) > 1 and a >= least]
        inside = {p[i:j]: None for p in often for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p] >= f[p[i:j]]}
        scored = []
        for p in often:
            if p not in inside:
                score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(4)
    common = [f"w{i}" for i in range(9)] + ["ñandú", "\u0085x", "漢字"]
    values = [*texts(), "New York, new york; NEW\tYORK new  york", ".,;", "a" * 5000]
    for _ in range(60):
        values.append("".join(rng.choice(common) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n"]) for _ in range(rng.randint(1, 200))))
    values += ["one passage that many documents share. " * 3] * 20
    docs = frame(spark, values).repartition(5)
    rows = [(r.text, r.lang) for r in docs.collect()]
    for least, reported in ((4, 10_000), (12, 7)):
        got = sorted(map(tuple, collocations(docs, least, reported).collect()))
        assert got == plain_collocations(rows, least, reported)


def test_nothing_frequent(spark):
    docs = frame(spark, ["one two three", None, ""])
    assert collocations(docs).count() == 0
    assert collocations(docs.where("false")).count() == 0


def test_counts_of_several_blocks_add_up():
    def batch(*chunks):
        return pa.RecordBatch.from_pydict({"lang": ["es"] * len(chunks), "chunk": [f"{c}\n" for c in chunks], "n": list(range(1, len(chunks) + 1))})

    def tallied(blocks):
        tally = Tally()
        for counted in map(Counted, blocks):
            for size in (1, 2, 3):
                tally.add(counted, size, np.flatnonzero(counted.starts(size)))
        return sorted((r["phrase"], r["size"], r["n"]) for b in tally.rows() for r in b.to_pylist())

    batches = [batch("a b c", "b c d e"), batch("x a b", "c d", "z z z"), batch("a b c")]
    apart = tallied([[b] for b in batches])
    assert apart == tallied([batches])
    assert len({row[:2] for row in apart}) == len(apart)


def test_tasks_do_not_repeat_frequent_phrases(spark):
    rng = random.Random(8)
    values = [" ".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(200)]
    dictionary = chunk_dictionary(frame(spark, values).selectExpr("'en' as lang", "text")).repartition(12).cache()
    frequent, triples = frequent_hashes(dictionary, 10)
    rows = phrase_rows(dictionary, frequent, triples).where("size between 1 and 3").collect()
    found = Counter(p for v in values for size in (1, 2, 3) for p in zip(*(v.split()[i:] for i in range(size))))
    often = {" ".join(p) for p, n in found.items() if n >= 10}
    assert {r.phrase for r in rows} >= often
    assert len(rows) <= 1.1 * len(often)
