"""Jobs over delivered CSV files (the ``feed_lines`` table).

Delivered files are read with quoted-CSV rules by Spark jobs over their
lines (see ``sources.feed_csv``); headers are normalized and validated per
file, and only files with the expected header are curated or landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlens.operators import reports as R
from dispatchlens.operators.features import curate
from dispatchlens.schema import RAW_SCHEMA
from dispatchlens.sources import feed_csv
from dispatchlens.sources.landing import (
    declare_warehouse,
    land_feed_text,
    land_records_csv,
    path_digest,
    read_landed_csv,
)
from dispatchlens.sources.store import store_and_publish
from dispatchlens.sources.tables import feed_lines, new_run_dir, table_path, work_root

WAREHOUSE_DB = "dispatch"


def _root(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/dispatchlens/{name}"


def read_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data record of every delivered file, bound by header name."""
    lines = feed_lines(spark, data_dir)
    return feed_csv.bind_by_header(feed_csv.records(lines), feed_csv.header_lines(lines))


def header_normalization_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's normalized header, whether it is the expected one, and
    whether it repeats a name."""
    return feed_csv.header_check(feed_lines(spark, data_dir))


def malformed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records without exactly 18 fields, stored with their text in a side
    table; returns where each starts and its field count."""
    recs = feed_csv.records(feed_lines(spark, data_dir)).withColumn(
        "field_count", F.size("fields").cast("int")
    )
    bad = recs.where(F.col("field_count") != 18).select("file_name", "line_no", "field_count", "record")
    stored = store_and_publish(spark, bad, _root(spark, "quarantine"), f"{WAREHOUSE_DB}.quarantined_records")
    return stored.select("file_name", "line_no", "field_count")


def raw_zone_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file with data: its record count and its size in bytes
    (UTF-8 bytes of every line plus one line feed each)."""
    lines = feed_lines(spark, data_dir)
    sizes = lines.groupBy("file_name").agg(
        (F.sum(F.octet_length("line")) + F.count(F.lit(1))).cast("long").alias("bytes")
    )
    counts = feed_csv.records(lines).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(sizes, "file_name").select("file_name", "records", "bytes").orderBy("file_name")


def rejected_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files refused for their header, stored as a side table and returned."""
    rejected = feed_csv.rejected_files(feed_lines(spark, data_dir))
    return store_and_publish(spark, rejected, _root(spark, "rejected_files"), f"{WAREHOUSE_DB}.rejected_files")


def curate_csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered files, validate headers, curate and store; returns
    the stored curated rows.  Refused files are listed in a side table."""
    lines = feed_lines(spark, data_dir)
    rejected_feed_files(spark, data_dir)
    curated = curate(feed_csv.read_accepted_records(lines))
    return store_and_publish(
        spark, curated, _root(spark, "csv_curated"), f"{WAREHOUSE_DB}.incidents_curated_csv"
    )


def land_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the records of accepted files as CSV in a new raw-zone folder and
    read them back."""
    lines = feed_lines(spark, data_dir)
    rejected_feed_files(spark, data_dir)
    zone = land_records_csv(spark, feed_csv.read_accepted_records(lines), new_run_dir(spark, "raw_zone"))
    return read_landed_csv(spark, zone)


def _warehouse(spark: SparkSession, data_dir: str) -> str:
    path = table_path(data_dir, "feed_lines")
    return declare_warehouse(spark, WAREHOUSE_DB, f"incidents_landed_{path_digest(path)}", path)


def warehouse_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position-bound warehouse table over the landed delivered files."""
    return spark.table(_warehouse(spark, data_dir))


def landed_volume_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per area over the position-bound warehouse table."""
    return R.volume_by_borough(warehouse_external_table(spark, data_dir))


def landed_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts over the position-bound warehouse table."""
    return R.data_quality_summary(warehouse_external_table(spark, data_dir))


def read_header_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first look at the delivered files with Spark's plain CSV reader:
    names from the header, all text, one record per line."""
    lines = feed_lines(spark, data_dir)
    if lines.isEmpty():  # no header to take names from
        return spark.createDataFrame([], T.StructType([*RAW_SCHEMA, T.StructField("file_name", T.StringType())]))
    zone = land_feed_text(spark, lines, new_run_dir(spark, "landed_text"))
    return spark.read.option("header", "true").csv(zone).drop("part")


def incremental_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the monthly response summary per area up to date as files land.

    The stored summary and the new files are all that a run reads; a second run over the
    same delivery finds every file counted and adds nothing.
    """
    from dispatchlens.plans.incremental import monthly_summary, summarize_new_files

    lines = feed_lines(spark, data_dir)
    out = f"{new_run_dir(spark, 'incremental')}/monthly"
    summarize_new_files(spark, lines, out)
    summarize_new_files(spark, lines, out)
    return monthly_summary(spark, out)


def incremental_curation_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate delivered files into an append-only table, each file once.

    Runs the incremental step twice over the same delivery: the second run
    finds every file done and appends nothing.
    """
    from dispatchlens.plans.incremental import append_new_files, appended_rows

    lines = feed_lines(spark, data_dir)
    out = f"{new_run_dir(spark, 'incremental')}/curated"
    append_new_files(spark, lines, out)
    append_new_files(spark, lines, out)
    return appended_rows(spark, out)
