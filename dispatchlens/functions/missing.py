"""Three meanings of a missing value.

* ``null``  only SQL NULL is missing (the required-field rule).
* ``empty`` NULL or the empty string is missing (warehouse checks,
  timestamp presence).
* ``blank`` NULL, empty or only U+0020 spaces is missing (the profile).

Spark's ``trim`` removes spaces only, so a tab or a line break is content.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null(c) -> Column:
    return _col(c).isNull()


def is_null_or_empty(c) -> Column:
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_present(c) -> Column:
    """Neither NULL nor the empty string; spaces and any other text count."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def is_blank(c) -> Column:
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (a NULL predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def count_where(predicate: Column) -> Column:
    """Sum of a 0/1 flag: NULL on no rows, like SQL's SUM(CASE ...)."""
    return F.sum(flag(predicate)).cast("bigint")
