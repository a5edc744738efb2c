"""Versioned Parquet storage published through the session catalog.

Each write goes to a new version folder and is then published by pointing a
catalog table at it.  Readers of the table see only the newest output, and
no earlier file is ever deleted by a job; cleaning up old versions is left to
the storage's retention policy.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _norm(path: str) -> str:
    p = re.sub(r"^file:/+", "/", path)
    return p.rstrip("/")


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, sql: str) -> DataFrame:
    """Name df as a temporary view (replacing an earlier one) and query it."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql)


def refuse_if_input(df: DataFrame, path: str, input_files=None) -> None:
    """Raise when ``path`` is one of df's input files, is the folder holding
    one, or lies inside one.  Inputs in other folders below ``path`` (such
    as earlier versions of a stored table) are untouched by a new write."""
    target = _norm(path)
    for f in input_files if input_files is not None else df.inputFiles():
        src = _norm(f)
        folder = src.rsplit("/", 1)[0]
        if src == target or target == folder or target.startswith(src + "/"):
            raise ValueError(f"output path {path} is also an input of the job ({f})")


def write_parquet_version(df: DataFrame, root: str, partition_by=None, input_files=None) -> str:
    """Write df to a new version folder under root and return its path.

    The folder is new, so the write uses Spark's error-if-exists mode and a
    rerun never overwrites earlier output.
    """
    path = f"{root.rstrip('/')}/version={uuid.uuid4().hex}"
    refuse_if_input(df, path, input_files)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _withdraw_declaration(spark: SparkSession, table: str) -> None:
    """Drop the declaration of an external table; its files stay."""
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} owns its files and is not replaced")
    spark.sql(f"DROP TABLE {table}")


def publish_table(spark: SparkSession, table: str, path: str, schema: StructType | None = None, partition_by=None) -> None:
    """Point catalog table ``table`` (``db.name``) at ``path``, creating the
    database and table on first use.  A version in partitions needs its ``schema``.

    Where the old or new version has partitions, the table is declared anew, since
    known partitions stay behind when a table's location changes.
    """
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.', 1)[0]}")
    exists = spark.catalog.tableExists(table)
    if exists and not partition_by and not any(c.isPartition for c in spark.catalog.listColumns(table)):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
        return
    if exists:
        _withdraw_declaration(spark, table)
    if not partition_by:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
        return
    keys = ", ".join(f"`{c}`" for c in partition_by)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({keys}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def store_and_publish(
    spark: SparkSession, df: DataFrame, root: str, table: str | None = None, partition_by=None
) -> DataFrame:
    """Store df as a new version, publish it if a table is named, and return
    the stored rows read back from storage.  An output root that is an
    input, or the folder holding one, is refused.

    The rows written are counted while writing (an ``Observation``, no
    extra pass) and compared with a count of the stored version before it
    is published, so an incomplete write is never published.
    """
    inputs = df.inputFiles()
    refuse_if_input(df, root, inputs)
    written = Observation()
    path = write_parquet_version(
        df.observe(written, F.count(F.lit(1)).alias("rows")), root, partition_by, inputs
    )
    stored = spark.read.schema(df.schema).parquet(path)  # also without a row, thus without a file
    stored_rows = stored.count()
    if stored_rows != written.get["rows"]:
        raise RuntimeError(f"stored {stored_rows} rows at {path}, wrote {written.get['rows']}")
    if table:
        publish_table(spark, table, path, stored.schema, partition_by)
    return stored
