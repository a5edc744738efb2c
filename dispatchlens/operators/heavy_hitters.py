"""Frequent values in one pass of bounded memory, by Spark's mergeable sketch."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(values: DataFrame, support: float = 0.02, error: float = 0.0025) -> DataFrame:
    """Values with a frequency of at least ``support`` of the rows, estimated within
    ``error`` of the rows.  Takes a column ``value`` without NULLs and returns
    (value, est_frequency)."""
    tracked = 1 << ceil(8 / error).bit_length()  # the sketch's error is below 4 / tracked
    top = F.expr(f"approx_top_k(value, {ceil(2 / support)}, {tracked})")
    found = values.agg(F.count(F.lit(1)).alias("n"), top.alias("top")).select("n", F.inline("top"))
    found = found.where(F.col("count") >= support * F.col("n"))
    return found.select(F.col("item").alias("value"), F.col("count").alias("est_frequency"))
