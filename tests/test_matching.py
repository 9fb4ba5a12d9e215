"""Nearest keys, booklet transfers and rule tables against plain Python. All names and rules are made up."""

from __future__ import annotations

import random
from collections import defaultdict
from cuadre.operators.nearest import nearest
from cuadre.operators.rule_table import categories_of_texts
from cuadre.plans.transfers import transfers


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randint(0, len(text))
        text = text[:at] + rng.choice(["", "a", "b"]) + text[at + rng.randint(0, 1) :]
    return text


def test_nearest_keys_equal_a_comparison_of_all(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(0, 9)))
    planned = [(f"s{i % 2}", word(), word(), i) for i in range(120)] + [("s0", "", "", 500), ("s0", "x" * 300, "y" * 400, 501)]
    searched = {(s, edited(rng, a, rng.randint(0, 2)), edited(rng, b, rng.randint(0, 2))) for s, a, b, _ in planned for _ in range(3)}
    expected = {}
    for s, a, b in searched:
        best = min((distance(a, p) + distance(b, q), n) for t, p, q, n in planned if t == s)
        if best[0] <= 2:
            expected[s, a, b] = best[::-1]
    left = spark.createDataFrame(sorted(searched), "scope string, a string, b string")
    got = nearest(left, spark.createDataFrame(planned, "scope string, a string, b string, n int"), "scope", ("a", "b"), "n").collect()
    assert {(r.scope, r.a, r.b): (r.nearest, r.distance) for r in got} == expected


def plain_transfers(rows):
    sites = defaultdict(lambda: ([], []))
    for batch, track, site, row_no, _, short in sorted(rows, key=lambda r: r[3]):
        if short:
            sites[batch, track, site][short > 0].append([row_no, abs(short)])
    for site, (spares, needs) in sites.items():
        while spares and needs:
            n = min(spares[0][1], needs[0][1])
            yield *site, spares[0][0], needs[0][0], n
            for side in (spares, needs):
                side[0][1] -= n
                if side[0][1] == 0:
                    side.pop(0)


def test_many_rules_equal_one_by_one_comparison(spark):
    rng = random.Random(8)
    text = lambda low, high: "".join(rng.choices(["ab", "c", " ", "ñ", "%", "_", "sobre"], k=rng.randint(low, high)))
    texts = sorted({text(1, 15) for _ in range(300)} | {"", "a"})
    rules = [(text(1, 5), f"c{rng.randint(0, 40)}") for _ in range(10_000)] + [("", "none"), (None, "none"), ("absent pattern", "none")]
    got = categories_of_texts(spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame(rules, "pattern string, category string"))
    assert sorted(map(tuple, got.collect())) == sorted({(t, c) for t in texts for p, c in set(rules) if p and p in t})
