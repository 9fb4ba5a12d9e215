"""Text keys: stripping, file-name compaction, accent folding and number parsing."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from cuadre.functions.numbers import expected_value, measure_value
from cuadre.functions.text import compact_upper, fold_text, fold_text_py, strip_ws

# Hand-worked folding cases: input and the expected key.
FOLD_CASES = [
    (None, ""),
    ("  ÁNCASH ", "ancash"),
    ("Cañete", "canete"),
    ("Lima – Norte", "lima norte"),
    ("Lima - Norte", "lima - norte"),
    ("a   b", "a  b"),
    ("Nº 5", "no 5"),
    ("N° 5", "n 5"),
    ("Lima –", "lima "),
    ("№ ½", "No 12"),
    (" VALLE ÁUREO ", "valle aureo"),
    ("COSTA – NORTE", "costa norte"),
    ("IE N° 5", "ie n 5"),
]


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_fold_hand_cases(spark):
    got = _one(spark, fold_text("s"), [c[0] for c in FOLD_CASES])
    assert got == [c[1] for c in FOLD_CASES]


def test_fold_column_form_matches_name_form(spark):
    values = [c[0] for c in FOLD_CASES]
    assert _one(spark, fold_text(F.col("s")), values) == _one(spark, fold_text("s"), values)


def test_fold_every_code_point_matches_python(spark):
    chars = [
        chr(c) for c in range(0x20, 0x30000)
        if not (0xD800 <= c <= 0xDFFF) and unicodedata.category(chr(c)) != "Cn"
    ]
    texts = ["".join(chars[i:i + 64]) for i in range(0, len(chars), 64)]
    got = _one(spark, fold_text("s"), texts)
    want = [fold_text_py(t) for t in texts]
    bad = [i for i, (a, b) in enumerate(zip(got, want)) if a != b]
    assert not bad, f"{len(bad)} chunks differ, first {texts[bad[0]][:20]!r}"


def test_strip_is_unicode_whitespace(spark):
    values = ["  LIMA\t", "　x ", None, " ", "a b"]
    assert _one(spark, strip_ws("s"), values) == [v.strip() if v is not None else None for v in values]


def test_compact_upper(spark):
    assert _one(spark, compact_upper("s"), ["A C C - F A.xlsx", "asc - postulantes.xlsx"]) == [
        "ACC-FA.XLSX",
        "ASC-POSTULANTES.XLSX",
    ]


def test_measure_and_expected_parsing(spark):
    values = ["12", " 8 ", "12.0", "-3", "1e2", "s/d", "1,200", "", " ", None, "N/A", "inf", "—"]
    assert _one(spark, measure_value("s"), values) == [12.0, 8.0, 12.0, -3.0, 100.0, 0, 0, 0, 0, 0, 0, 0, 0]
    assert _one(spark, expected_value("s"), values) == [
        12.0, 8.0, 12.0, -3.0, 100.0, None, None, 0.0, None, 0.0, None, None, None,
    ]
