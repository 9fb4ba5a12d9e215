"""Category rules from a table of any length: literal patterns found anywhere in a text.

No text is compared with every pattern. Each pattern is known by its rarest
substring of GRAM characters (or by itself if shorter), and a text is compared
only with the patterns whose substring it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 6


def _grams(text: str, size: str) -> Column:
    """The distinct substrings of one size of a text column."""
    return F.expr(f"array_distinct(transform(sequence(1, greatest(length({text}) - {size} + 1, 1)), i -> substring({text}, i, {size})))")


def categories_of_texts(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """(text, category) for every text that contains at least one of the category's patterns.

    ``texts`` has distinct ``text``, ``rules`` has ``pattern`` and ``category``; both are compared as they are. Empty
    and NULL patterns are ignored.
    """
    own = rules.where("pattern <> '' and category is not null").select("pattern", "category").distinct()
    patterns = own.select("pattern").distinct().withColumn("size", F.least(F.length("pattern"), F.lit(GRAM)))
    sizes = [r.size for r in patterns.select("size").distinct().collect()]  # GRAM rows at most
    sized = texts.where("text is not null").select("text", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size"))
    held = sized.where("size <= length(text)").select("text", F.explode(_grams("text", "size")).alias("gram"))
    frequency = held.groupBy("gram").agg(F.count("*").alias("n"))
    # Patterns with a substring that no text holds can't occur.
    parts = patterns.select("pattern", F.explode(_grams("pattern", "size")).alias("gram"))
    rarest = parts.join(frequency, "gram", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "gram")).alias("r"))
    known = rarest.where("r.n > 0").select("pattern", "r.gram")
    found = held.join(known, "gram").where(F.contains(F.col("text"), F.col("pattern"))).select("text", "pattern")
    return found.join(own, "pattern").select("text", "category").distinct()
