"""Even shards and the source mix."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from corpus import frame, split_words, texts

from cuadre.llm.mixing import mixed_documents, permuted, taken_words, target_sizes
from cuadre.llm.sharding import even_shards


def test_shards_are_even_and_keep_copies_together(spark):
    values = [*texts(), *(f"copy {n % 20}" for n in range(60)), *(f"single {n}" for n in range(100))]
    rows = even_shards(frame(spark, values)).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        data = (values[row.doc_id] or "").encode("utf-8")
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
        places[data].add(row.shard)
    assert len(rows) == len(values) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for text, s in places.items() if text.startswith(b"copy")) <= 2
    assert even_shards(frame(spark, ["x"]).where("false")).count() == 0


def test_group_larger_than_a_shard_fills_as_few_as_can_hold_it(spark):
    values = ["the same text"] * 800 + [f"pair {n // 2}" for n in range(200)] + [f"single {n}" for n in range(1400)]
    rows = even_shards(frame(spark, values)).collect()
    assert set(Counter(r.shard for r in rows).values()) == {300}
    assert sorted(Counter(r.shard for r in rows if r.doc_id < 800).values()) == [200, 300, 300]


def test_targets_share_everything_out():
    assert target_sizes([10, 10, 80], [5, 2, 1]) == [30.0, 30.0, 40.0]
    assert target_sizes([], []) == [] and target_sizes([0, 0], [5, 2]) == [0.0, 0.0]


def test_permutation_reaches_every_number():
    for n in (1, 2, 7, 1000):
        assert sorted(permuted(np.arange(n), n, 5).tolist()) == list(range(n))


def test_mix_comes_near_its_targets(spark):
    values = [t for t in texts() for _ in range(2)]
    docs = frame(spark, values)
    rows = taken_words(docs).collect()
    assert sorted((r.doc_id, r.size) for r in rows) == [(i, len(split_words(t))) for i, t in enumerate(values)]
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for row in rows:
        assert row.taken <= 3 * row.size
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in target.items())
    mixed = mixed_documents(docs)
    again = Counter()
    for row in mixed.collect():
        again[row.doc_id] += len(split_words(row.text))
        assert set(split_words(row.text)) <= set(split_words(values[row.doc_id]))
    assert mixed.columns == docs.columns and again == Counter({r.doc_id: r.taken for r in rows if r.taken})
    assert taken_words(docs.where("false")).count() == 0 and mixed_documents(docs.where("false")).count() == 0
