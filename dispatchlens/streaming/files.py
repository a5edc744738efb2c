"""Curate delivered CSV files as they appear in a watched zone.

Files are landed as numbered lines with a note of each finished file (see
``sources.landing.land_feed_lines``).  A stream follows the notes; each micro-batch
reads the noted files' lines with a normal Spark read and curates them with the batch
reader of delivered files.  So a file of any length is read by many tasks.  The output's
manifest records which files are done, so a batch retried after a failure adds nothing
twice and loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.plans.incremental import append_new_files
from dispatchlens.sources.landing import ARRIVAL, arrivals_path, read_landed_lines


def arrival_stream(spark: SparkSession, zone: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Stream the notes of files that finished landing."""
    return spark.readStream.schema(ARRIVAL).option("maxFilesPerTrigger", max_files_per_trigger).parquet(arrivals_path(zone))


def curate_new_files(spark: SparkSession, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new_files(spark, read_landed_lines(spark, batch), out)

    return handle


def file_curation_job(spark: SparkSession, zone: str, out: str, checkpoint: str):
    return (
        arrival_stream(spark, zone)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(curate_new_files(spark, out))
        .trigger(availableNow=True)
        .start()
    )
