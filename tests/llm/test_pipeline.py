"""Stages of the corpus pipeline."""

from __future__ import annotations

from corpus import frame, words

import corpus_pipeline


def test_one_of_two_documents_with_a_similarity_of_four_fifths_stays(spark):
    base = words(100, 5)
    near, far = list(base), list(base)
    near[30] = near[70] = "edited"  # 86 of 106 shingles in common: 0.81
    far[20] = far[50] = far[80] = "changed"  # 81 of 111: 0.73
    docs = frame(spark, [" ".join(base), " ".join(near), " ".join(far)])
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [0, 2]
