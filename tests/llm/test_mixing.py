"""What the source mix takes from documents."""

from __future__ import annotations

from corpus import frame, words

from cuadre.llm.mixing import mixed_documents, taken_words, unbroken


def test_runs_end_at_gaps():
    piece = lambda start, n: {"from_word": start, "n_words": n}
    assert list(unbroken([piece(0, 5), piece(5, 2), piece(9, 1), piece(10, 4)])) == [(0, 7), (9, 14)]
    assert list(unbroken([])) == []


def test_no_text_is_joined_across_a_gap(spark):
    values = [" ".join(words(3000, seed)) for seed in range(8)]
    rows = mixed_documents(frame(spark, values)).collect()
    assert len(rows) > len(values) and all(r.text in values[r.doc_id] for r in rows)


def test_mix_does_not_depend_on_the_order_of_reading(spark):
    docs = frame(spark, [" ".join(words(50 + 40 * seed, seed)) for seed in range(30)])
    turned = docs.orderBy("size", docs.doc_id.desc()).repartition(3)
    assert sorted(taken_words(docs).collect()) == sorted(taken_words(turned).collect())
    assert sorted((r.doc_id, r.text) for r in mixed_documents(docs).collect()) == sorted((r.doc_id, r.text) for r in mixed_documents(turned).collect())
