"""Small documents for the tests of the corpus operators; all texts are made up."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, key string, id string, size int"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeinorst", k=rng.randint(1, 8))) for _ in range(n)]


def texts() -> list[str | None]:
    """Ordinary, copied, edited, odd and long texts, with some null and empty ones."""
    out: list[str | None] = [None, "", "  \n\t ", "one", "One", "one two three", "é ü\u0085x 漢字 👩‍👩‍👧", "x" * 3000]
    for seed in range(12):
        base = words(40 + 15 * seed, seed)
        out += [" ".join(base), " ".join(base).upper()]
        for edits in (1, 2, 4):
            changed = list(base)
            for at in random.Random(seed + edits).sample(range(len(base)), edits):
                changed[at] = "edited"
            out.append("\n".join(" ".join(changed[i : i + 30]) for i in range(0, len(changed), 30)))
    return [*out, " ".join(words(6000, 99)), "repeat me now " * 400]


def frame(spark, values: list[str | None]):
    """Documents with columns whose names clash with those that operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "k", "i", -1) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
