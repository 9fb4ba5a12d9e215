"""Nearest match between keys of two texts, up to a few edits apart.

Comparing every key with every other is avoided by the pigeonhole rule: if one
text turns into another by k edits, then of the k + 1 equal parts of the one at
least one stands unchanged in the other, and no further from its place than the
edits before it can have moved it. Each planned text offers its parts, each
searched text the few substrings that can equal one of them; only keys that meet
in such a part are compared. The number of parts doesn't depend on the length of
the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(text: str, length: str, number: int, parts: int, shift: int = 0) -> str:
    """SQL for a label of part ``number`` of a text of some length, read from ``text`` at a shifted place."""
    start = f"({number} * ({length}) div {parts})"
    size = f"({number + 1} * ({length}) div {parts} - {start})"
    fits = f"{length} >= 0 AND {start} + {shift} >= 0 AND {start} + {shift} + {size} <= length({text})"
    return f"CASE WHEN {fits} THEN concat_ws(':', {length}, {number}, substring({text}, {start} + {shift} + 1, {size})) END"


def offered_parts(text: str, edits: int) -> Column:
    """The equal parts of a text in column ``text``, one of which stays whole under so many edits."""
    return F.expr(f"array({', '.join(_part(text, f'length({text})', i, edits + 1) for i in range(edits + 1))})")


def searched_parts(text: str, edits: int) -> Column:
    """Every substring of a text that can be the whole part of one that lies so many edits away."""
    found = []
    for longer in range(-edits, edits + 1):
        for i in range(edits + 1):
            # At most i edits lie before the part, and at most edits - i after it.
            shifts = [s for s in range(-i, i + 1) if abs(s + longer) <= edits - i]
            found += [_part(text, f"(length({text}) + {longer})", i, edits + 1, s) for s in shifts]
    return F.expr(f"filter(array({', '.join(found)}), x -> x IS NOT NULL)")


def nearest(searched: DataFrame, planned: DataFrame, scope: str, texts: tuple[str, str], number: str, edits: int = 2) -> DataFrame:
    """For each searched key the nearest planned one of the same ``scope``: (scope, texts..., nearest, distance).

    A key is a pair of texts, and its distance the sum of both edit distances, at most ``edits``. Among equally near
    ones the smallest ``number`` wins. Keys without such a match give no row.
    """
    a, b = texts
    keys = []
    for first in range(edits + 1):  # edits in the first text; the rest are in the second
        split = (first, edits - first)
        sides = []
        for side, parts in ((searched, searched_parts), (planned, offered_parts)):
            one = side.withColumn("part_a", F.explode(parts(a, split[0]))).withColumn("part_b", F.explode(parts(b, split[1])))
            sides.append(one.withColumn("part", F.xxhash64(F.lit(first), "part_a", "part_b")).drop("part_a", "part_b"))
        keys.append(sides)
    left, right = (reduce(DataFrame.unionByName, [k[i] for k in keys]) for i in (0, 1))
    right = right.select(scope, "part", F.col(a).alias("planned_a"), F.col(b).alias("planned_b"), F.col(number).alias("nearest"))
    apart = F.levenshtein(F.col(a), F.col("planned_a")) + F.levenshtein(F.col(b), F.col("planned_b"))
    # Parts are many times the keys, so neither side is sent whole to every executor.
    near = left.join(right.hint("merge"), [scope, "part"]).withColumn("distance", apart).where(F.col("distance") <= edits)
    best = near.groupBy(scope, a, b).agg(F.min(F.struct("distance", "nearest")).alias("best"))
    return best.select(scope, a, b, "best.nearest", "best.distance")
