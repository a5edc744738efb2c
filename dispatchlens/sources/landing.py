"""Landing delivered data in a raw zone, and the warehouse table over it.

* ``land_records_csv`` writes parsed records as CSV files with a header,
  keeping outer spaces, and refuses a zone folder that already exists.
* ``declare_warehouse`` puts an external table over the delivered lines where
  they lie, and a view that binds them to 18 text columns by position.
* ``land_feed_text`` writes each delivered file back as text (one folder per
  file), for plain CSV reads.
* ``land_feed_lines`` adds delivered files to a zone that a stream watches.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.schema import RAW_COLUMNS, RAW_SCHEMA
from dispatchlens.sources.store import refuse_if_input

# Spark CSV options that write and read back every value exactly: quotes
# doubled inside quoted fields, multi-line values, outer spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def path_digest(path: str) -> str:
    """A short key for a path, to name catalog tables by."""
    return hashlib.sha1(path.encode()).hexdigest()[:16]


def land_records_csv(
    spark: SparkSession, recs: DataFrame, zone: str, files: int | None = None, max_records_per_file: int = 1_000_000
) -> str:
    """Write records (the 18 raw columns) as CSV files into a new zone.

    Spark's error-if-exists mode refuses a zone that is already there.  The
    records are hash-partitioned on their position in the delivery, so the
    output is several files whatever their number, each capped in size.
    """
    n = files or max(2, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))
    refuse_if_input(recs, zone)
    (
        recs.repartition(n, "file_name", "line_no")
        .select(*RAW_COLUMNS)
        .write.mode("errorifexists")
        .options(**CSV_WRITE_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(zone)
    )
    return zone


def read_landed_csv(spark: SparkSession, zone: str) -> DataFrame:
    """Read landed CSV files back: all text, empty fields NULL."""
    return spark.read.schema(RAW_SCHEMA).options(**CSV_READ_OPTIONS).csv(zone)


def landed_zone_inventory(spark: SparkSession, zone: str) -> DataFrame:
    """Per landed CSV file: its path, size in bytes and record count, read
    from Spark's file metadata column (files without records do not
    appear)."""
    return (
        read_landed_csv(spark, zone)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("bytes"))
        .groupBy("file_path", "bytes")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy("file_path")
    )


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _positional_select(columns=RAW_COLUMNS) -> str:
    cols = ",\n  ".join(
        f"nullif(get(split(line, ',', -1), {i}), '\\\\N') AS `{c}`" for i, c in enumerate(columns)
    )
    return f"SELECT\n  {cols}"


def declare_warehouse(spark: SparkSession, db: str, name: str, path: str) -> str:
    """Create the database, an external table over the stored lines at
    ``path`` and a view binding them by position to the 18 text columns (line 1
    of each file and empty lines skipped, quotes ignored, '\\N' NULL).
    Every statement is IF NOT EXISTS, so a rerun changes nothing; files that
    were replaced since are listed anew."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {db}.{name}_lines "
        f"(file_name STRING, line_no BIGINT, line STRING) USING parquet LOCATION {_literal(path)}"
    )
    spark.sql(f"REFRESH TABLE {db}.{name}_lines")
    spark.sql(
        f"CREATE VIEW IF NOT EXISTS {db}.{name} AS {_positional_select()} "
        f"FROM {db}.{name}_lines WHERE line_no > 1 AND line <> ''"
    )
    return f"{db}.{name}"


#: Lines that one task writes of a landed file.
PART_LINES = 1_000_000


def _line_part(part_lines: int):
    return F.floor((F.col("line_no") - 1) / part_lines)


def land_feed_text(spark: SparkSession, lines: DataFrame, zone: str, part_lines: int = PART_LINES) -> str:
    """Write every delivered file back as text, lines in order, below a folder of its own.
    A zone that already exists is refused.

    A long file is written in parts of ``part_lines`` lines by as many tasks.  Each part
    begins with the file's header line, so any CSV reader takes the parts for files.
    """
    refuse_if_input(lines, zone)
    dealt = lines.select("file_name", _line_part(part_lines).alias("part"), "line_no", "line")
    headers = dealt.where("line_no = 1").select("file_name", F.lit(0).cast("long").alias("line_no"), "line")
    later = dealt.where("part > 0").select("file_name", "part").distinct()
    repeated = later.join(headers, "file_name").select(*dealt.columns)
    (
        dealt.union(repeated)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .select("file_name", "part", F.col("line").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("file_name", "part")
        .text(zone)
    )
    return zone


LANDED_LINES = "file_name STRING, line_no BIGINT, line STRING"
ARRIVAL = "file_name STRING, folder STRING"


def arrivals_path(zone: str) -> str:
    return f"{zone}/arrivals"


def land_feed_lines(spark: SparkSession, lines: DataFrame, zone: str, part_lines: int = PART_LINES) -> str:
    """Add a delivery to a watched zone: numbered lines first, then a note of each file.

    The lines of a file are written by several tasks if there are many.  A watcher follows
    the notes, one small file for each delivered file, so it never sees half a file.
    """
    folder = f"{zone}/lines/delivery={uuid.uuid4().hex}"
    dealt = lines.select("file_name", "line_no", "line").repartition("file_name", _line_part(part_lines))
    dealt.sortWithinPartitions("file_name", "line_no").write.partitionBy("file_name").parquet(folder)
    notes = lines.select("file_name", F.lit(folder).alias("folder")).distinct()
    notes.write.mode("append").option("maxRecordsPerFile", 1).parquet(arrivals_path(zone))
    return zone


def read_landed_lines(spark: SparkSession, arrived: DataFrame) -> DataFrame:
    """The numbered lines of a few noted files; only their folders are read."""
    folders: dict[str, list[str]] = {}
    for row in arrived.collect():
        folders.setdefault(row.folder, []).append(row.file_name)
    found = spark.createDataFrame([], LANDED_LINES)
    for folder, names in folders.items():
        lines = spark.read.schema(LANDED_LINES).parquet(folder).where(F.col("file_name").isin(names))
        found = found.unionByName(lines)
    return found
