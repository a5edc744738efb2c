"""Grouped counts and response statistics, with deterministic ordering.

Every statistic is algebraic (counts and integer sums), so Spark computes a
partial aggregate per task before the shuffle and a hot group costs no more
than any other.  Means and percentages are finished after the final
aggregate with exact half-up rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.missing import flag
from dispatchlens.functions.rounding import mean_from_cents, pct_half_up


def cents_of(minutes: str = "response_time_mins") -> Column:
    """Hundredths of a minute of an already rounded minute value."""
    return F.round(F.col(minutes) * F.lit(100)).cast("long")


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def grouped_count(df: DataFrame, keys: Sequence, name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def response_stats(
    curated: DataFrame,
    keys: Sequence[str],
    *,
    total: str = "total",
    avg: str = "avg_response",
    slow_count: str | None = None,
    slow_pct: str | None = None,
    minutes: str = "response_time_mins",
    slow: str = "slow_response",
) -> DataFrame:
    """Per group: row count, exact mean minutes (half up, two places), and
    the slow rows as a count and/or a percentage."""
    agg = curated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents_of(minutes)).alias("_cents"),
        F.sum(F.col(slow)).cast("long").alias("_slow"),
    )
    out = [F.col(f"`{k}`") for k in keys]
    out += [F.col("_n").alias(total), mean_from_cents("_cents", "_n").alias(avg)]
    if slow_count:
        out.append(F.col("_slow").alias(slow_count))
    if slow_pct:
        out.append(pct_half_up("_slow", "_n").alias(slow_pct))
    return agg.select(*out)


def conditional_counts(df: DataFrame, predicates: dict[str, Column], keys: Sequence = ()) -> DataFrame:
    """Count several predicates in one pass, overall or per key.

    Overall sums are NULL on empty input, as SQL's SUM(CASE ...) is.
    """
    aggs = [F.sum(flag(p)).cast("long").alias(name) for name, p in predicates.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_name: str
) -> DataFrame:
    """Keep the first n rows of each group by the given order, numbered
    1..n without gaps or shared ranks.  Run it on aggregated rows, whose
    groups are small."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= F.lit(n))


def rank_in_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], rank_name: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w))
