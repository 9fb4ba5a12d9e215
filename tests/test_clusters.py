"""Edit-distance-one clusters against a brute-force union-find over all pairs."""

from __future__ import annotations

import random

from cuadre.operators.clusters import connected_labels
from cuadre.plans.clusters import clusters_by_batch


def _edit1(a: str, b: str) -> bool:
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute(nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if (a == "") != (b == ""):
                continue
            if _edit1(a, b):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_clusters_match_brute_force(spark):
    rng = random.Random(7)
    words = ["lima", "cusco", "valle aureo", "ancash", "junin", "ab", "ba", "a", "b", ""]
    nodes = set(words)
    for _ in range(120):
        w = list(rng.choice(words))
        for _ in range(rng.randint(0, 2)):
            op = rng.choice("ids")
            pos = rng.randint(0, len(w))
            if op == "i":
                w.insert(pos, rng.choice("aeoxz "))
            elif w and op == "d":
                w.pop(min(pos, len(w) - 1))
            elif w:
                w[min(pos, len(w) - 1)] = rng.choice("aeoxz")
        nodes.add("".join(w))
    nodes = sorted(nodes)
    df = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r.node: r.label for r in connected_labels(df, []).collect()}
    assert got == _brute(nodes)


def test_long_chain_is_one_cluster(spark):
    chain = ["a" * n for n in range(1, 101)]
    df = spark.createDataFrame([(n,) for n in chain], "node string")
    assert {r.label for r in connected_labels(df, []).collect()} == {"a"}


def test_upload_sets_never_merge(spark):
    rows = [("a", "Lima"), ("a", "LIMA "), ("a", "Limas"), ("b", "Limass"), ("b", "Lima"), ("b", None)]
    got = {(r.batch_id, r.site): (r.cluster, r.n_texts) for r in clusters_by_batch(spark.createDataFrame(rows, "batch_id string, site string")).collect()}
    assert len(got) == 5 and {v[1] for k, v in got.items() if k[0] == "a"} == {3}
    assert {v[1] for k, v in got.items() if k[0] == "b"} == {1} and len({v[0] for v in got.values()}) <= 3
