"""Language of web pages by Bayesian fusion of four kinds of evidence.

* Text: letter trigrams, hashed into a table of counts per language that is
  summed over all documents of known language.
* Markup: the language the page declares. How far declarations are to be trusted
  is counted over all pages: how often each is declared where the text says each
  language.
* Address suffix and host: language shares of all pages of a suffix, and of a
  host. A host's shares are drawn towards those of its suffix, and these towards
  the shares of all pages, the more so the fewer pages they rest on.

The evidences are added as logarithms; the result is a probability for each
language that the documents know.

Defined results: a null, empty or textless page is judged by its address and
markup alone, and one without these too by the shares of all pages; pages and
documents of any length are read whole; repeated rows give repeated results; an
empty page table, or documents without any language, give an empty result.
"""

from __future__ import annotations

import html as entities
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadre.llm.words import U64, text_blocks
from cuadre.sources.tables import store

CELLS = 1 << 14
#: A text counts for at most this many independent trigrams.
MAX_TRIGRAMS = 200
#: Pages that the level above counts for in the language shares of a suffix or host.
PRIOR_PAGES = 20.0

_random = np.random.default_rng(3)
_LETTER = _random.integers(1, 2**63, (3, 256), dtype=U64)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32
_FOLD[65:91] += 32

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^<>]*>", re.DOTALL | re.IGNORECASE)


def visible_text(page: str | None) -> str:
    """The text of a page without tags, scripts, styles and comments."""
    return entities.unescape(_HIDDEN.sub(" ", page or ""))


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of all trigrams that have a letter, and the text of each."""
    encoded = [(t or "").encode("utf-8") for t in texts]
    data = _FOLD[np.frombuffer(b"  " + b"  ".join(encoded) + b"  ", dtype=np.uint8)]
    code = _LETTER[0][data[:-2]] + _LETTER[1][data[1:-1]] + _LETTER[2][data[2:]]
    at = np.flatnonzero((data[1:-1] != 32) | ((data[:-2] != 32) & (data[2:] != 32)))
    ends = np.cumsum([len(e) + 2 for e in encoded])
    return (code[at] >> U64(50)).astype(np.int64), np.searchsorted(ends, at, side="right").clip(max=len(texts) - 1)


def trigram_counts(docs: DataFrame, text: str, lang: str) -> tuple[list[str], np.ndarray]:
    """The languages, and their trigram counts summed over all documents: one row of CELLS for each language."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, own in frame.groupby("lang"):
                texts = own["text"].tolist()
                for start, end in text_blocks(texts):
                    cells, _ = trigrams(texts[start:end])
                    sums[name] = sums.get(name, 0) + np.bincount(cells, minlength=CELLS)
        for name, cells in sums.items():
            at = np.flatnonzero(cells)
            yield pd.DataFrame({"lang": name, "cell": at, "n": cells[at]})

    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    found = known.mapInPandas(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    table = np.zeros((len(names), CELLS))
    table[found["lang"].map({n: i for i, n in enumerate(names)}).to_numpy(dtype=int), found["cell"].to_numpy(dtype=int)] = found["n"]
    return names, table


def text_evidence(texts: list[str], log_share: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text in each language."""
    cells, text_of = trigrams(texts)
    count = np.bincount(text_of, minlength=len(texts))
    sums = np.column_stack([np.bincount(text_of, weights=row[cells], minlength=len(texts)) for row in log_share])
    return sums * (np.minimum(count, MAX_TRIGRAMS) / np.maximum(count, 1))[:, None]


def _each(n: int, value) -> Column:
    return F.array(*[value(i) for i in range(n)])


def _share(sums: str, above: str, n: int) -> Column:
    """Language shares of a group, drawn towards those of the group above."""
    total = sum((F.col(sums)[i] for i in range(n)), F.lit(0.0)) + PRIOR_PAGES
    return _each(n, lambda i: (F.col(sums)[i] + PRIOR_PAGES * F.col(above)[i]) / total)


def _softmax(logs: Column) -> Column:
    """Logarithms to shares that add up to 1."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, y: a + y))


def identify(pages: DataFrame, docs: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", text: str = "text", lang: str = "lang") -> DataFrame:
    """(id, host, declared, text_lang, lang, probability) for every page."""
    names, counts = trigram_counts(docs, text, lang)
    kind = pages.schema[page_id].dataType.simpleString()
    if not names:
        return pages.sparkSession.createDataFrame([], f"{page_id} {kind}, host string, declared string, text_lang string, lang string, probability double")
    n = len(names)
    log_share = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            raw = frame.pop("html").tolist()
            for start, end in text_blocks(raw):
                own = frame.iloc[start:end].copy()
                own["logs"] = list(text_evidence([visible_text(p) for p in raw[start:end]], log_share))
                yield own

    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]+)", 1))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    facts = pages.select(F.col(page_id).alias("id"), F.nullif(host, F.lit("")).alias("host"), F.nullif(declared, F.lit("")).alias("declared"), F.col(html).alias("html"))
    seen = store(facts.mapInPandas(read, f"id {kind}, host string, declared string, logs array<double>"), "language-evidence")
    seen = seen.withColumn("suffix", F.element_at(F.split("host", r"\."), -1)).withColumn("by_text", _softmax(F.col("logs")))

    sums = _each(n, lambda i: F.sum(F.col("by_text")[i]))
    everything = seen.agg(sums.alias("s")).first()["s"]
    whole = [(x or 0.0) + 1 for x in everything]
    base = F.array(*[F.lit(x / sum(whole)) for x in whole])

    hosts = seen.groupBy("suffix", "host").agg(sums.alias("host_sums"))
    same_suffix = Window.partitionBy("suffix")
    hosts = hosts.withColumn("suffix_sums", _each(n, lambda i: F.sum(F.col("host_sums")[i]).over(same_suffix))).withColumn("base", base)
    hosts = hosts.withColumn("suffix_share", _share("suffix_sums", "base", n))
    hosts = hosts.select(F.col("host").alias("h"), _share("host_sums", "suffix_share", n).alias("prior"))
    # How often each declaration stands on pages of each language, out of all pages of that language.
    said = seen.where("declared is not null").groupBy("declared").agg(sums.alias("said"))
    said = said.select(F.col("declared").alias("d"), _each(n, lambda i: (F.col("said")[i] + 0.5) / (whole[i] + 1)).alias("trust"))

    joined = seen.join(hosts, F.col("host").eqNullSafe(F.col("h"))).join(said, F.col("declared") == F.col("d"), "left")
    fused = _each(n, lambda i: F.col("logs")[i] + F.log(F.col("prior")[i]) + F.coalesce(F.log(F.col("trust")[i]), F.lit(0.0)))
    best = lambda shares: F.element_at(F.array(*map(F.lit, names)), F.array_position(shares, F.array_max(shares)).cast("int"))
    judged = joined.withColumn("shares", _softmax(fused))
    return judged.select(
        F.col("id").alias(page_id), "host", "declared", best(F.col("by_text")).alias("text_lang"), best(F.col("shares")).alias("lang"), F.array_max("shares").alias("probability")
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page."""
    return identify(spark.read.parquet(f"{folder}/pages.parquet"), spark.read.parquet(f"{folder}/documents.parquet"))
