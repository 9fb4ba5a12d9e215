"""Personal data in texts: fixed formats, and candidates judged by boosted trees.

E-mail and network addresses, payment cards and phone numbers are found by their
formats and check rules. Two generators with high recall then propose further
spans, which may overlap those: long digit groups, and long tokens of letters and
digits. Boosted trees score each proposal by its format and its surroundings.

The trees learn from the corpus. A digit group counts as labelled if it is a
valid card, phone number or address, a token if a word like "key" or "password"
introduces it; both facts are hidden from the trees. As labels are missing for
most personal data, the threshold is calibrated for each generator: a span is
chosen if its score is at least half the mean score of the labelled ones.

All features have few values. The corpus is summed up to one row for each
combination of them, at most a few ten thousand, so the fit covers all texts.

Defined results: null and empty texts have no spans; texts of any length are read
whole; repeated rows give repeated results; an empty table gives an empty result.
Further input columns are kept where the result is a table of texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.sources.tables import store

#: Possessive forms of the formats: the same matches, without backtracking over long texts.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSALS = {
    "number": r"(?<![0-9])[0-9]++(?:[ ./()-]{1,2}+[0-9]++)*+",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+",
}
LEAST_DIGITS = 7
INTRODUCTION = r"(?i)(?:key|token|secret|passw[a-z]*|pwd|credential[s]?)[^A-Za-z0-9]{1,5}$"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

FEATURES = ("kind", "length", "digits", "letters", "breaks", "before", "after")
TREES, RATE = 30, 0.3


def _matches(docs: DataFrame, text: str, pattern: str, into: str, hint: str | None = None) -> DataFrame:
    """Add an array of (start, end, value, before, after): code points, and the text near each match."""
    value = F.col(text) if hint is None else F.when(F.contains(text, F.lit(hint)), F.col(text))
    found = docs.withColumn("_m", F.regexp_extract_all(value, F.lit(pattern), F.lit(0))).withColumn(
        "_p", F.when(F.size("_m") > 0, F.split(text, pattern, -1))
    )
    steps = F.transform("_m", lambda m, i: F.length(F.get("_p", i)) + F.when(i > 0, F.length(F.get("_m", i - 1))).otherwise(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
    add = lambda a, step: F.struct((a["at"] + step).alias("at"), F.concat(a["all"], F.array(a["at"] + step)).alias("all"))
    found = found.withColumn("_s", F.aggregate(steps, start, add, lambda a: a["all"]))
    spans = F.transform(
        "_m",
        lambda m, i: F.struct(
            F.get("_s", i).alias("start"),
            (F.get("_s", i) + F.length(m)).alias("end"),
            m.alias("value"),
            F.right(F.get("_p", i), F.lit(24)).alias("before"),
            F.left(F.get("_p", i + 1), F.lit(1)).alias("after"),
        ),
    )
    return found.withColumn(into, F.coalesce(spans, F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>"))).drop("_m", "_p", "_s")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    digits = F.reverse(F.lpad(_digits(value), 19, "0"))
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = sum((F.substring(doubled if i % 2 else digits, i + 1, 1).cast("int") for i in range(19)), F.lit(0))
    return total % 10 == 0


_VALID = {
    "email": lambda x: F.lit(True),
    "ip": lambda x: x["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
    "card": lambda x: _luhn(x["value"]),
    "phone": lambda x: F.length(_digits(x["value"])).between(9, 15),
}


def _span_of(kind_no: int):
    """Function from a match to its span; later arguments of a lambda would be taken for the position in the array."""
    return lambda x: F.struct(F.lit(kind_no).alias("kind_no"), x["start"].alias("start"), x["end"].alias("end"))


def _count_of(kind_no: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind_no"] == kind_no)).cast("bigint")


def _overlaps(span: Column, others: str) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def _edge(character: Column) -> Column:
    """Class of a neighbouring character: none or space, letter, quote or assignment, other."""
    return (
        F.when((character == "") | character.rlike(r"^\s"), 0).when(character.rlike(r"^[\p{L}\p{N}]"), 1).when(character.rlike("^[\"'=:`]"), 2).otherwise(3)
    )


def _describe(span: Column, kind: int) -> Column:
    """A proposal with the features that the trees see and the label that they don't."""
    value = span["value"]
    size, digits = F.length(value), F.length(_digits(value))
    letters = F.when(value.rlike("^[0-9a-fA-F]+$"), 1).otherwise(0) + F.when(value.rlike("[a-z]") & value.rlike("[A-Z]"), 2).otherwise(0)
    labelled = span["before"].rlike(INTRODUCTION) if kind else _overlaps(span, "base")
    return F.struct(
        span["start"].alias("start"),
        span["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.least(F.floor(size / 4), F.lit(15)).cast("int").alias("length"),
        F.floor(4 * digits / size).cast("int").alias("digits"),
        letters.alias("letters"),
        F.least(F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")), F.lit(4)).alias("breaks"),
        _edge(F.right(span["before"], F.lit(1))).alias("before"),
        _edge(span["after"]).alias("after"),
        F.coalesce(labelled, F.lit(False)).cast("int").alias("labelled"),
    )


def find_spans(docs: DataFrame, text: str) -> DataFrame:
    """Add, without the text, `base` (kind_no, start, end) and `proposed` spans with their features."""
    found = docs
    for kind, pattern in FORMATS.items():
        found = _matches(found, text, pattern, f"_{kind}", {"email": "@", "phone": "+"}.get(kind))
    for kind, pattern in PROPOSALS.items():
        found = _matches(found, text, pattern, f"_{kind}")
    kinds = [F.transform(F.filter(f"_{k}", _VALID[k]), _span_of(no)) for no, k in enumerate(FORMATS)]
    found = found.withColumn("base", F.concat(*kinds))
    numbers = F.filter("_number", lambda x: F.length(_digits(x["value"])) >= LEAST_DIGITS)
    tokens = F.filter("_secret", lambda x: x["value"].rlike("[0-9]"))
    proposed = F.concat(F.transform(numbers, lambda x: _describe(x, 0)), F.transform(tokens, lambda x: _describe(x, 1)))
    return found.withColumn("proposed", proposed).drop(text, *(f"_{k}" for k in [*FORMATS, *PROPOSALS]))


def fit_trees(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> tuple[float, list[tuple]]:
    """Boosted trees of two levels on counted feature rows: first score, and trees as nested (feature, limit, low, high)."""
    start = float(np.log((positive.sum() + 0.5) / (n.sum() - positive.sum() + 0.5)))
    score, trees = np.full(len(n), start), []

    def grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int):
        leaf = RATE * float(slope[rows].sum() / (bend[rows].sum() + 1.0))
        best = (slope[rows].sum() ** 2 / (bend[rows].sum() + 1.0) + 1e-6, None)
        for f in range(x.shape[1]) if depth else ():
            for limit in np.unique(x[rows, f])[:-1].tolist():
                low, high = rows & (x[:, f] <= limit), rows & (x[:, f] > limit)
                gain = sum(slope[side].sum() ** 2 / (bend[side].sum() + 1.0) for side in (low, high))
                if gain > best[0]:
                    best = (gain, (f, limit, low, high))
        if best[1] is None:
            return leaf
        f, limit, low, high = best[1]
        return f, limit, grow(low, slope, bend, depth - 1), grow(high, slope, bend, depth - 1)

    for _ in range(TREES if len(n) else 0):
        p = 1 / (1 + np.exp(-score))
        trees.append(grow(np.ones(len(n), dtype=bool), positive - n * p, n * p * (1 - p), 2))
        score = score + np.array([_value(trees[-1], row) for row in x])
    return start, trees


def _value(tree, row: np.ndarray) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def _expression(tree, span: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    return F.when(span[FEATURES[tree[0]]] <= tree[1], _expression(tree[2], span)).otherwise(_expression(tree[3], span))


def personal_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows without their text, with `base` and `added` spans: arrays of (kind_no, start, end), in order."""
    found = store(find_spans(docs, text), "personal-data")
    one = found.select(F.explode("proposed").alias("x")).select("x.*")
    cells = one.groupBy(*FEATURES).agg(F.count("*").alias("n"), F.sum("labelled").alias("positive")).collect()
    cells.sort()
    x = np.array([row[: len(FEATURES)] for row in cells], dtype=int).reshape(-1, len(FEATURES))
    n, positive = (np.array([row[c] for row in cells], dtype=float) for c in ("n", "positive"))
    start, trees = fit_trees(x, n, positive)
    chance = np.array([1 / (1 + np.exp(-start - sum(_value(t, row) for t in trees))) for row in x])
    limits = []
    for kind in range(len(PROPOSALS)):
        own = positive * (x[:, 0] == kind)
        limit = float((own * chance).sum() / own.sum() / 2) if own.sum() else 1.0
        limits.append(float(np.log(limit / (1 - limit))) if limit < 1 else float("inf"))

    def chosen(span: Column) -> Column:
        score = sum((_expression(t, span) for t in trees), F.lit(start))
        return (score >= F.when(span["kind"] == 0, limits[0]).otherwise(limits[1])) & ~_overlaps(span, "base")

    added = F.transform(F.filter("proposed", chosen), lambda x: F.struct((x["kind"] + len(FORMATS)).alias("kind_no"), x["start"].alias("start"), x["end"].alias("end")))
    return found.withColumn("added", F.array_sort(F.array_distinct(added))).withColumn("base", F.array_sort("base")).drop("proposed")


def _written(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = F.array(*map(F.lit, [*FORMATS, *PROPOSALS]))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def redacted(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind in brackets; of overlapping spans, the one that begins last is replaced first."""
    names = F.array(*map(F.lit, [*FORMATS, *PROPOSALS]))
    order = F.reverse(F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind_no"].alias("kind_no")))))
    put = lambda t, s: F.overlay(t, F.concat(F.lit("["), F.get(names, s["kind_no"]), F.lit("]")), s["start"] + 1, s["end"] - s["start"])
    marked = spans.select(F.col(doc_id).alias("_id"), order.alias("_spans"))
    joined = docs.join(marked, F.col(doc_id) == F.col("_id"), "left")
    return joined.withColumn(text, F.when(F.size("_spans") > 0, F.aggregate("_spans", F.col(text), put)).otherwise(F.col(text))).drop("_id", "_spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts by format, a digest of these spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counts = [_count_of(no).alias(f"n_{k}") for no, k in enumerate(FORMATS)]
    return personal_spans(docs).select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.concat("base", "added")).alias("spans"))
