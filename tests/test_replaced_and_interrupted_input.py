"""Jobs see input that was replaced, and recover from writes that were stopped."""

import tempfile

from pyspark.sql import functions as F

from dispatchlens.plans import feeds, reports
from dispatchlens.plans.incremental import append_new_files, appended_rows, curate_feed_files, manifest


def _new_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(str, df.collect()))


def test_warehouse_table_sees_replaced_lines(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/feed_lines.parquet")
    folder = _new_dir()
    expected = lines.where("line_no > 1 and line <> ''")
    for part in (lines.where("line_no < 50"), lines):
        part.write.mode("overwrite").parquet(f"{folder}/feed_lines.parquet")
        want = expected.join(part.select("file_name", "line_no").distinct(), ["file_name", "line_no"], "left_semi").count()
        for _ in range(2):
            assert feeds.warehouse_external_table(spark, folder).count() == want


def test_current_versions_follow_the_extract_and_merge_into_the_store(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/incidents_raw.parquet")
    folder = _new_dir()
    even = F.pmod(F.crc32(F.col("CAD_EVNT_ID").cast("binary")), F.lit(2)) == 0
    spark.sql("CREATE DATABASE IF NOT EXISTS dispatch")
    before = {t.name for t in spark.catalog.listTables("dispatch")}
    for part in (raw.where(even), raw.where(~even).limit(100)):
        part.write.mode("overwrite").parquet(f"{folder}/incidents_raw.parquet")
        stored = spark.read.parquet(f"{folder}/incidents_raw.parquet")
        got = reports.latest_version_per_event(spark, folder)
        assert got.count() == stored.select("CAD_EVNT_ID").distinct().count()
        assert got.join(stored, "CAD_EVNT_ID", "left_anti").isEmpty()
    (table,) = {t.name for t in spark.catalog.listTables("dispatch")} - before
    ids = raw.where(even).select("CAD_EVNT_ID").union(stored.select("CAD_EVNT_ID")).distinct()
    assert spark.table(f"dispatch.{table}").count() == ids.count()


def test_append_after_a_stopped_write(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/feed_lines.parquet")
    # Made up for the test: a file with a good header and no record, and one with a foreign header.
    header = lines.where("line_no = 1").join(curate_feed_files(lines).select("file_name").distinct(), "file_name").first()
    extra = [("empty.csv", 1, header.line), ("foreign.csv", 1, "a,b,c"), ("foreign.csv", 2, "1,2,3")]
    lines = lines.unionByName(spark.createDataFrame(extra, lines.schema))
    out = _new_dir()
    # Rows of a batch that was stopped before it was listed.
    curate_feed_files(lines).limit(5).write.parquet(f"{out}/rows/stopped")
    for _ in range(2):
        append_new_files(spark, lines, out)
    assert _rows(appended_rows(spark, out)) == _rows(curate_feed_files(lines))
    files = {r.file_name: r.accepted for r in manifest(spark, out).collect()}
    assert manifest(spark, out).count() == lines.select("file_name").distinct().count()
    assert files["empty.csv"] and not files["foreign.csv"]
