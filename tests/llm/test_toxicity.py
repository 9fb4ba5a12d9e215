"""Toxicity: the automaton against edit distances, and the scores on held-out documents. All texts are made up."""

from __future__ import annotations

import random

from corpus import frame, words

from cuadre.llm.toxicity import Automaton, Term, characters_of, toxicity, used_share


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_lies_within_one_edit():
    rng = random.Random(2)
    terms = [Term("abcab", False, 3.0), Term("bacca", False, 2.0), Term("ccab", False, 1.0), Term("ñandú", False, 4.0), Term("aabb", True, 5.0)]
    ordinary = ["abca", "bbcab"]
    automaton = Automaton(terms, ordinary)
    tried = ["".join(rng.choices("abcñú", k=rng.randint(1, 7))) for _ in range(6000)] + [t.text for t in terms] + ordinary + ["ñand", "xñandú", "aabbxyz"]
    states = automaton.read(*characters_of(tried))
    for word, state in zip(tried, states):
        exact = [t for t in terms if word == t.text or t.is_stem and word.startswith(t.text)]
        near = [t for t in terms if not t.is_stem and len(t.text) >= 5 and distance(word, t.text) == 1]
        got = automaton.terms[automaton.term_of[state]] if automaton.term_of[state] >= 0 else None
        if word in ordinary:
            assert got.weight == 0
        elif exact:
            assert got in exact and automaton.edits_of[state] == 0
        elif near:
            assert got == max(near, key=lambda t: t.weight) and automaton.edits_of[state] == 1
        else:
            assert got is None


def test_mentions_count_less_than_use():
    assert used_share("you are an ", " and more") == 1
    assert used_share('he used "', '" about them') == used_share("the paper called them ", "") == 0.5
    assert used_share('they said "', '" twice') == 0.25
    assert used_share('closed " earlier "\n you ', ' "') == 1


def test_held_out_documents(spark):
    rng = random.Random(1)
    insults = ["blorgface", "snorkhead", "wumpling"]
    texts = []
    for n in range(300):
        text = words(60, n)
        if n % 3 == 0:
            for _ in range(3):
                text[rng.randrange(60)] = rng.choice([rng.choice(insults), "GRUMPX" + rng.choice(words(9, n))]) + rng.choice(["", "!", ","])
        texts.append(" ".join(text))
    misspelled = words(30, 1000) + ["blorgfase", "snorkhaed", "wumplings", "blorface"]
    docs = frame(spark, [*texts, None, "", " ".join(misspelled), "x" * 100_000])
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(0, 300, 2)] + [(0, 0), (None, 1), (7, None)], "doc_id bigint, toxic int")
    rows = toxicity(docs, labels).collect()
    score = {r.doc_id: r.score for r in rows}
    assert len(rows) == 304 and all(0 <= s <= 1 for s in score.values())
    assert sum((score[n] >= 0.7) == (n % 3 == 0) for n in range(1, 300, 2)) >= 148
    assert score[302] > score[300] == score[301] and score[303] < 0.7
    assert {r.score for r in toxicity(docs, labels.where("toxic = 1")).collect()} == {0.0}
    assert toxicity(docs.where("false"), labels).count() == 0
