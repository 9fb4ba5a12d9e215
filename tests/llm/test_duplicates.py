"""Near-duplicate documents and repeated lines against comparisons of all pairs."""

from __future__ import annotations

from corpus import frame, split_words, texts, words
from cuadre.llm.near_dedup import near_duplicates


def shingles(text, lower):
    found = split_words(text)
    if lower:
        found = [w.lower() for w in found]
    return frozenset(tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))) if found else frozenset()


def alike(a, b, percent):
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


def test_groups_equal_those_of_all_pairs(spark):
    values = texts()
    sets = [shingles(t, True) for t in values]
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if alike(sets[i], sets[j], 85) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, values)).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}
