"""The training-corpus pipeline: from raw documents to token ids.

Each stage takes the documents that its predecessor kept. Its result is written
to the shared folder and read again, so a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.llm import bpe, line_dedup, mixing, near_dedup, quality_classifier
from cuadre.llm.row_keys import with_row_key
from cuadre.sources.tables import store

#: Documents are copies of each other from this similarity of their word shingles on.
COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    judged = quality_classifier.classify(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = judged.where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones; documents that have no word left go."""
    cut = line_dedup.without_repeated_lines(docs)
    return cut.where(F.col("text").rlike(mixing.WORD)).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    keyed = with_row_key(docs)
    copies = near_dedup.near_duplicates(keyed, "row_key", percent=COPY_PERCENT).where("not kept").select("row_key")
    return keyed.join(copies, "row_key", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document that is taken again is a further row."""
    mixed = mixing.mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return bpe.encode(docs, tokens).select("doc_id", "source", "tokens", F.size("tokens").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("byte-level encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
