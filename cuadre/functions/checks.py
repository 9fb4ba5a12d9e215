"""Per-row reconciliation formulas: shortfall, coverage ratios and OK/ERR checks.

``e`` is an expected value (NULL when the plan cell is unparseable) and ``a``
the counted actual. A NULL result stands for the error value a spreadsheet
formula would show.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "OK"
ERR = "ERR"


def shortfall(e: Column, a: Column) -> Column:
    """Expected minus actual; negative means surplus."""
    return e - a


def guarded_ratio(e: Column, a: Column) -> Column:
    """actual / expected, or 1 when expected is 0; not capped."""
    return F.when(e == 0, F.lit(1.0)).otherwise(F.try_divide(a, e))


def plain_ratio(e: Column, a: Column) -> Column:
    """actual / expected; NULL when expected is 0 or NULL."""
    return F.when(e != 0, F.try_divide(a, e))


def equality_check(e: Column, a: Column) -> Column:
    """'OK' when actual equals expected exactly, else 'ERR' (also for NULL expected)."""
    return F.when(a == e, F.lit(OK)).otherwise(F.lit(ERR))


def zero_check(a: Column) -> Column:
    """'OK' when the value is 0, else 'ERR'."""
    return F.when(a == 0, F.lit(OK)).otherwise(F.lit(ERR))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.when(den != 0, F.try_divide(num, den))
