"""Column expressions shared by the jobs: all are Spark built-ins."""

from dispatchlens.functions.missing import is_blank, is_null, is_null_or_empty, is_present
from dispatchlens.functions.parsing import (
    strict_date,
    strict_hour,
    seconds_between,
    strict_stamp_ntz,
    strict_stamp_seconds,
)
from dispatchlens.functions.rounding import (
    half_up_cents,
    mean_from_cents,
    pct_half_up,
)

__all__ = [
    "is_blank",
    "is_null",
    "is_null_or_empty",
    "is_present",
    "strict_date",
    "strict_hour",
    "seconds_between",
    "strict_stamp_seconds",
    "strict_stamp_ntz",
    "half_up_cents",
    "mean_from_cents",
    "pct_half_up",
]


def compute_once(df, **exprs):
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst substitutes a projected expression into every filter and column
    that refers to it, so an expensive parse used three times runs three
    times.  Emitting the values from a one-row generator (``inline``) keeps
    them as computed columns: predicates on them stay above the generator
    and each row parses its text once.
    """
    from pyspark.sql import functions as F

    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
