"""Parsing of count and expected-value cells, which arrive as spreadsheet text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.functions.text import ident, strip_sql, strip_ws

# A plain decimal: optional sign, digits, optional point and fraction,
# optional exponent. Anything else ('s/d', 'N/A', '1,200', 'inf', '0x10')
# is not a number, whatever a permissive cast would make of it.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# The same pattern inside a Spark SQL string literal, where backslashes escape.
_PLAIN_DECIMAL_SQL = PLAIN_DECIMAL.replace("\\", "\\\\")


def plain_number_sql(expr: str) -> str:
    s = strip_sql(expr)
    return f"CASE WHEN {s} RLIKE '{_PLAIN_DECIMAL_SQL}' THEN CAST({s} AS DOUBLE) END"


def measure_sql(expr: str) -> str:
    return f"coalesce({plain_number_sql(expr)}, 0D)"


def expected_sql(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR {expr} = '' THEN 0D ELSE {plain_number_sql(expr)} END"


def is_plain_decimal(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal; NULL text gives false."""
    if isinstance(c, str):
        return F.expr(f"coalesce({strip_sql(ident(c))} RLIKE '{_PLAIN_DECIMAL_SQL}', false)")
    return F.coalesce(strip_ws(c).rlike(PLAIN_DECIMAL), F.lit(False))


def measure_value(c: Column | str) -> Column:
    """A count cell as a number: the stripped plain decimal, else 0 (blank, junk, NULL)."""
    if isinstance(c, str):
        return F.expr(measure_sql(ident(c)))
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double")).otherwise(F.lit(0.0))


def plain_number(c: Column | str) -> Column:
    """The stripped plain decimal as a number, else NULL."""
    if isinstance(c, str):
        return F.expr(plain_number_sql(ident(c)))
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.cast("double"))


def expected_value(c: Column | str) -> Column:
    """An expected-value cell of a plan.

    A blank cell (NULL or empty text) counts as 0, as a spreadsheet formula
    treats an empty cell; a plain decimal gives its number; any other text
    (junk such as 's/d', '-' or a lone space) gives NULL, the error a
    formula over it would produce.
    """
    if isinstance(c, str):
        return F.expr(expected_sql(ident(c)))
    return F.when(c.isNull() | (c == F.lit("")), F.lit(0.0)).otherwise(plain_number(c))
