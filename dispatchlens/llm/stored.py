"""Intermediate results written to the shared folder of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.sources.tables import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write df as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps read the files, so a lost executor costs no more than its own
    tasks, and the rows keep their order and partitions between reads.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(keys: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few plain columns for broadcast if it is known to
    have at most ``rows`` rows; a larger one is joined by a shuffle."""
    return F.broadcast(keys) if keys.limit(rows + 1).count() <= rows else keys
