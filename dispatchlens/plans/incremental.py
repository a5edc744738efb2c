"""Incremental curation of delivered files into an append-only table.

Each run writes the curated rows of new files to a batch folder of its own.
Only when that write is complete does a manifest list the batch with its
files, those without surviving rows and those refused for their header too.
Readers take listed batches only, so rows of a stopped run are never seen and
its files are curated again by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlens.functions.rounding import mean_from_cents, pct_half_up
from dispatchlens.operators.aggregates import cents_of
from dispatchlens.operators.features import curate, incident_month
from dispatchlens.schema import CURATED_SCHEMA
from dispatchlens.sources import feed_csv

MANIFEST_SCHEMA = "file_name STRING, accepted BOOLEAN, batch STRING"


def manifest(spark: SparkSession, out: str) -> DataFrame:
    """Finished files of the table at ``out``: file_name, accepted (false if
    refused for its header) and the batch that holds its rows."""
    path = f"{out}/manifest"
    spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def curate_feed_files(lines: DataFrame) -> DataFrame:
    """Curated rows of accepted files, with file_name in front."""
    return curate(feed_csv.read_accepted_records(lines), keep=["file_name"])


APPENDED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), *CURATED_SCHEMA])


def appended_rows(spark: SparkSession, out: str, schema=APPENDED_SCHEMA) -> DataFrame:
    """The rows of all finished batches, by default curated ones; none before the first."""
    batches = [r.batch for r in manifest(spark, out).select("batch").distinct().collect()]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{out}/rows/{b}" for b in sorted(batches)))


def append_new_files(spark: SparkSession, lines: DataFrame, out: str, build=curate_feed_files) -> None:
    """Curate the files of ``lines`` that are not finished yet as one batch.

    ``build`` makes the batch's rows from its lines."""
    new = lines.join(manifest(spark, out), "file_name", "left_anti")
    if new.isEmpty():
        return
    batch = uuid.uuid4().hex
    build(new).write.parquet(f"{out}/rows/{batch}")
    checked = feed_csv.header_check(new).select("file_name", "matches_expected")
    files = new.select("file_name").distinct().join(checked, "file_name", "left")
    files = files.select("file_name", F.coalesce("matches_expected", F.lit(False)).alias("accepted"), F.lit(batch).alias("batch"))
    # One file, so the whole batch is listed at once or not at all.
    files.coalesce(1).write.mode("append").parquet(f"{out}/manifest")


SUMMARY_SCHEMA = "month STRING, BORO_NM STRING, total BIGINT, cents BIGINT, slow BIGINT, last_file STRING"


def monthly_sums(lines: DataFrame) -> DataFrame:
    """What the curated calls of some files add to the monthly summary."""
    curated = curate_feed_files(lines).withColumn("month", incident_month()).where("month is not null")
    return curated.groupBy("month", "BORO_NM").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum(cents_of()).alias("cents"),
        F.sum("slow_response").cast("long").alias("slow"),
        F.max("file_name").alias("last_file"),
    )


def summarize_new_files(spark: SparkSession, lines: DataFrame, out: str) -> None:
    """Add the files of ``lines`` that are not counted yet to the summary stored at ``out``.

    A batch stores its own sums, a few rows for each month and area, and is listed once
    they are complete.  Files counted before are not read again."""
    append_new_files(spark, lines, out, monthly_sums)


def monthly_summary(spark: SparkSession, out: str) -> DataFrame:
    """The stored summary: calls, mean response and share slow per month and area."""
    sums = appended_rows(spark, out, SUMMARY_SCHEMA).groupBy("month", "BORO_NM")
    sums = sums.agg(*(F.sum(c).alias(c) for c in ("total", "cents", "slow")), F.max("last_file").alias("last_file"))
    return sums.select(
        "month",
        "BORO_NM",
        "total",
        mean_from_cents("cents", "total").alias("avg_response"),
        pct_half_up("slow", "total").alias("slow_pct"),
        "last_file",
    )
