"""The dataset manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from corpus import frame, texts
from pyspark.sql import functions as F

from cuadre.llm.manifest import lower_cased, proofs


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def upward(nodes):
    """Levels of a tree from its leaves to its top."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels, i):
    """Siblings before and after a leaf's path at each level."""
    out = []
    for nodes in levels[:-1]:
        first = i // 8 * 8
        out.append((nodes[first:i], nodes[i + 1 : first + 8]))
        i //= 8
    return out


def plain_proofs(rows):
    by_lang = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        by_lang.setdefault(row.lang, []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: upward([leaf(r, r.text) for r in by_lang[lang]]) for lang in langs}
    top = upward([trees[lang][-1][0] for lang in langs])
    for at, lang in enumerate(langs):
        for i, row in enumerate(by_lang[lang]):
            path = beside(trees[lang], i) + beside(top, at)
            text = row.text
            if text is not None and zlib.crc32(str(row.doc_id).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            fold = leaf(row, text)
            for left, right in path:
                fold = digest([*left, fold, *right])
            proof = digest(d for left, right in path for d in left + right)
            yield row.doc_id, trees[lang][0][i], trees[lang][-1][0], top[-1][0], proof, fold, fold == top[-1][0]


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_proofs_equal_a_tree_built_level_by_level(spark, depth):
    values = texts() * 3
    docs = frame(spark, values).withColumns({
        "doc_id": F.col("doc_id") * 37 % 1009,
        "n_chars": F.when(F.col("doc_id") % 4 > 0, F.length("text").cast("bigint")),
        "lang": F.when(F.col("doc_id") < 2, "x").when(F.col("doc_id") < 11, "é").when(F.col("doc_id") < 19, F.concat(F.lit("l"), "doc_id")).otherwise(F.col("lang")),
    }).repartition(4)
    assert sorted(map(tuple, proofs(docs, lower_cased, depth).collect())) == sorted(plain_proofs(docs.collect()))


def test_untouched_documents_pass_whatever_their_number(spark, monkeypatch):
    monkeypatch.setattr("cuadre.llm.manifest.STRETCH_ROWS", 400)
    docs = spark.range(9000).repartition(7).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit(1).cast("bigint").alias("n_chars"), F.col("id").cast("string").alias("text"))
    rows = proofs(docs).collect()
    assert len(rows) == 9000 and all(r.verified for r in rows)
    assert {(r.doc_id, r.subroot) for r in rows} == {(i, rows[0].root) for i in range(9000)}
    leaves = [r.leaf for r in sorted(rows, key=lambda r: r.doc_id)]
    assert upward(leaves)[-1] == [rows[0].root]


def test_empty_table_and_rows_that_share_an_id(spark):
    docs = frame(spark, ["a", "a", "B", None]).withColumns({"n_chars": F.lit(None).cast("bigint"), "doc_id": F.when(F.col("doc_id") > 0, F.lit(1).cast("bigint"))})
    assert proofs(docs.where("false")).count() == 0
    rows = proofs(docs).collect()
    assert len(rows) == 4 and all(r.verified for r in rows)
