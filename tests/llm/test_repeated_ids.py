"""Documents that share an id are told apart."""

from __future__ import annotations

from corpus import frame, words
from pyspark.sql import functions as F

import corpus_pipeline

A, B, C, D = (" ".join(words(40, seed)) for seed in range(4))


def test_copies_among_rows_that_share_an_id(spark):
    docs = frame(spark, [A, A, B, C, C]).withColumn("doc_id", F.least("doc_id", F.lit(1)))
    assert sorted(r.text for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == sorted([A, B, C])
