"""Exact half-up rounding to two decimal places.

Response times are kept as whole hundredths of a minute ("cents").  Means and
percentages are then computed with integer arithmetic and rounded half up
exactly, so results do not depend on the order in which partial sums are
combined across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_cents(seconds) -> Column:
    """Hundredths of a minute of a non-negative whole number of seconds,
    rounded half up: round(s / 60, 2) * 100 == (10 s + 3) div 6."""
    s = _col(seconds).cast("long")
    return _div(s * F.lit(10) + F.lit(3), F.lit(6))


def _div(a: Column, b: Column) -> Column:
    """Integral division of non-negative longs (SQL ``div``)."""
    return F.call_function("div", a, b)


def cents_to_double(cents) -> Column:
    return _col(cents).cast("double") / F.lit(100.0)


def mean_from_cents(cents_sum, n) -> Column:
    """Exact mean of values given as hundredths, rounded half up to two
    places, as a double: ((2 c + n) div 2 n) / 100 for c >= 0."""
    c = _col(cents_sum).cast("long")
    n = _col(n).cast("long")
    return cents_to_double(_div(c * F.lit(2) + n, n * F.lit(2)))


def pct_half_up(part, whole) -> Column:
    """100 * part / whole rounded half up to two places, as a double."""
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    return cents_to_double(_div(p * F.lit(20000) + w, w * F.lit(2)))
