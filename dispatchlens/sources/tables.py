"""Table access and the job work folder.

Tables are Parquet files named ``<name>.parquet`` in a data folder given by
the caller.  Jobs that store output write under the shared folder that the
session names in ``spark.checkpoint.dir``, in a new sub-folder per run, so a
run never touches another run's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.schema import RAW_SCHEMA

FEED_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with a schema, no footer is read
    to infer one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def incidents_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw call extract: 18 nullable strings in export order."""
    return read_table(spark, data_dir, "incidents_raw", RAW_SCHEMA)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of delivered CSV files: file_name, line_no, line."""
    return read_table(spark, data_dir, "feed_lines", FEED_LINES_SCHEMA)


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw call messages read from the topic."""
    from dispatchlens.sources.messages import MESSAGE_SCHEMA

    return read_table(spark, data_dir, "feed_messages", MESSAGE_SCHEMA)


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job (created by the first write)."""
    return f"{work_root(spark)}/dispatchlens/{job}/run-{uuid.uuid4().hex}"
