"""Exactly-once sinks for streaming results.

* Row streams go to Spark's file sink, whose commit log makes every batch
  appear once across restarts.
* Running aggregates run in update mode; each batch's changed groups are
  appended to a change log tagged with the batch id.  A retried batch
  appends identical rows, so the current result, the row of each group from
  its latest batch, is the same however often a batch ran.  Nothing is ever
  overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "_batch_id"


def to_files(stream: DataFrame, out: str, checkpoint: str, fmt: str = "parquet", options=None) -> StreamingQuery:
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    return writer.trigger(availableNow=True).start(out)


def to_change_log(stream: DataFrame, log: str, checkpoint: str) -> StreamingQuery:
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(log)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append)
        .trigger(availableNow=True)
        .start()
    )


def current_from_change_log(spark: SparkSession, log: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Each group's row from the latest batch that changed it."""
    try:
        changes = spark.read.parquet(log)
    except AnalysisException:
        # no batch has produced a change yet
        return spark.createDataFrame([], schema)
    value_cols = [c for c in changes.columns if c not in (*keys, BATCH)]
    latest = F.max_by(F.struct(*value_cols), BATCH)
    if keys:
        out = changes.groupBy(*keys).agg(latest.alias("_v"))
    else:
        out = changes.agg(latest.alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run(query: StreamingQuery) -> None:
    """Process everything available, then stop."""
    query.awaitTermination()
