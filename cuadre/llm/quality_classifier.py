"""Document quality by hierarchical empirical Bayes.

A logistic model reads the form of a text: its symbols, capitals, repeated
words, word lengths and punctuation. Its evidence is a log-likelihood ratio,
freed from the class shares of the labelled rows. Every document is then judged
against the record of where it comes from: grouped sums of the evidence give a
good-document rate for each path (source and language), which is drawn towards
the rate of its source, as that is towards the rate of the corpus, the more so
the fewer documents it rests on. Sparse sites thus follow the corpus, and large
ones their own record.

The model is fitted on at most FIT_ROWS labelled documents, the ones whose ids
have the least hash; all rates come from all documents.

Defined results: null, empty and white-space texts have no quality and are
rejected; a null source or language is a site like others; texts of any length
are read whole; repeated rows give repeated results; without labels of both
classes the text evidence is 0 and the rates are even; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.words import Words, text_blocks
from cuadre.sources.tables import store

FIT_ROWS = 20_000
#: Documents that the level above counts for in a site's rate.
PRIOR_DOCS = 50.0
#: Bounds of the text evidence, so that no single text outweighs every record.
MAX_EVIDENCE = 12.0
KEEP_FROM = 0.5
FEATURES = 11

_SYMBOL, _UPPER, _DIGIT, _MARK = (np.zeros(256, dtype=np.int64) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>{}[]\\^~=_@+/")] = 1
_UPPER[65:91] = 1
_DIGIT[48:58] = 1
_MARK[list(b"!?")] = 1


def features(texts: list[str | None]) -> np.ndarray:
    """One row of form features for each text; each is between 0 and 1 or so."""
    words = Words(texts, fold_case=False)
    folded = Words(texts, fold_case=True)
    count = np.maximum(words.count, 1)
    stop = words.first + words.count

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[stop] - sums[words.first]

    def inside(table: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(table[words.data]))
        return total(sums[words.end] - sums[words.start])

    size = np.maximum(total(words.end - words.start), 1)
    follows = np.append(False, folded.hashes[1:] == folded.hashes[:-1])
    distinct = np.array([len(np.unique(folded.hashes[a:b])) for a, b in zip(words.first, stop)])
    ends = np.isin(words.data[np.maximum(words.end - 1, 0)], list(b".,;:"))
    lone = (words.end - words.start == 1) & (_SYMBOL[words.data[words.start]] == 1)
    columns = [
        inside(_SYMBOL) / size * 5,
        inside(_UPPER) / size * 2,
        inside(_DIGIT) / size * 5,
        inside(_MARK) / size * 5,
        total(follows) / count,
        np.sqrt(np.maximum(1 - distinct / count, 0)),
        np.minimum(size / count / 20, 3),
        total(ends) / count,
        np.sqrt(total(lone) / count),
        np.log1p(words.count) / 10,
        (words.count == 0).astype(float),
    ]
    return np.column_stack(columns).astype(float).reshape(-1, FEATURES)


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 60) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton steps, both classes weighing the same: weights and intercept."""
    if len(set(y.tolist())) < 2:
        return np.zeros(x.shape[1]), 0.0
    x1 = np.column_stack((x, np.ones(len(x))))
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    ridge = np.diag(np.append(np.full(x.shape[1], penalty), 1e-9))
    beta = np.zeros(x1.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ beta, -30, 30)))
        slope = x1.T @ (share * (p - y)) + ridge @ beta
        step = np.linalg.solve((x1 * (share * p * (1 - p))[:, None]).T @ x1 + ridge + 1e-9 * np.eye(len(beta)), slope)
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return beta[:-1], float(beta[-1])


def fit_on_labels(docs: DataFrame, labels: DataFrame, doc_id: str, text: str) -> tuple[np.ndarray, float]:
    """The text model, from a bounded number of labelled documents."""
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("id"), F.col("quality").alias("y"))
    known = known.orderBy(F.xxhash64("id"), "id", "y").limit(FIT_ROWS)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(known), "id")

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame["text"].tolist()
            for start, end in text_blocks(texts):
                yield pd.DataFrame({"id": frame["id"].iloc[start:end], "x": list(features(texts[start:end])), "y": frame["y"].iloc[start:end]})

    kind = docs.schema[doc_id].dataType.simpleString()
    found = rows.mapInPandas(measure, f"id {kind}, x array<double>, y int").toPandas().sort_values("id", kind="stable")
    if not len(found):
        return np.zeros(FEATURES), 0.0
    return fit(np.array(found["x"].tolist(), dtype=float), found["y"].to_numpy())


def classify(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source", path: str = "lang"
) -> DataFrame:
    """(id, evidence, host_rate, path_rate, quality, kept) for every row of the documents."""
    weights, intercept = fit_on_labels(docs, labels, doc_id, text)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = frame.pop("text").tolist()
            for start, end in text_blocks(texts):
                x = features(texts[start:end])
                own = frame.iloc[start:end].copy()
                own["evidence"] = np.clip(x @ weights + intercept, -MAX_EVIDENCE, MAX_EVIDENCE)
                own["has_words"] = x[:, -1] == 0
                yield own

    named = docs.select(F.col(doc_id).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"), F.col(text).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in named.schema}
    schema = f"id {kinds['id']}, host {kinds['host']}, path {kinds['path']}, evidence double, has_words boolean"
    scored = store(named.mapInPandas(score, schema), "quality-evidence")

    good = F.when(F.col("has_words"), 1 / (1 + F.exp(-F.col("evidence")))).otherwise(0.0)
    paths = scored.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count("*").alias("n"))
    total = paths.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((total["good"] or 0.0) + 1) / ((total["n"] or 0) + 2)
    whole_host = Window.partitionBy("host")
    host_rate = (F.sum("good").over(whole_host) + PRIOR_DOCS * overall) / (F.sum("n").over(whole_host) + PRIOR_DOCS)
    rates = paths.withColumn("host_rate", host_rate).select(
        F.col("host").alias("h"),
        F.col("path").alias("p"),
        "host_rate",
        ((F.col("good") + PRIOR_DOCS * F.col("host_rate")) / (F.col("n") + PRIOR_DOCS)).alias("path_rate"),
    )
    judged = scored.join(rates, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    odds = F.col("evidence") + F.log(F.col("path_rate") / (1 - F.col("path_rate")))
    quality = F.when(F.col("has_words"), 1 / (1 + F.exp(-odds))).otherwise(0.0)
    return judged.select(F.col("id").alias(doc_id), "evidence", "host_rate", "path_rate", quality.alias("quality"), (quality >= KEEP_FROM).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, and whether to keep it."""
    return classify(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
