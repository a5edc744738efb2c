"""Plain reads, previews, inventories and side tables against their input."""

import csv
import tempfile

from pyspark.sql import functions as F

from dispatchlens.operators import models as MD
from dispatchlens.operators.cleaning import FEATURE_PREVIEW_COLUMNS, PREVIEW_COLUMNS
from dispatchlens.operators.features import curate
from dispatchlens.plans import feeds, models, reports, streams
from dispatchlens.schema import RAW_COLUMNS
from dispatchlens.sources.landing import land_feed_lines, land_feed_text, read_landed_lines
from dispatchlens.sources.messages import dedup_messages, message_stream, records
from dispatchlens.sources.tables import feed_lines, feed_messages, incidents_raw
from dispatchlens.streaming import messages as M
from dispatchlens.streaming.sinks import run


def _new_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _files(spark, data):
    """The lines of each delivered file, in order."""
    files = {}
    for row in feed_lines(spark, data).distinct().orderBy("file_name", "line_no").collect():
        files.setdefault(row.file_name, []).append(row.line)
    return files


def test_read_header_csv_takes_each_line_for_a_record(spark, data_root):
    data = f"{data_root}/odd"
    found = feeds.read_header_csv(spark, data)
    assert found.columns[-1] == "file_name" and len(found.columns) == 19
    files = _files(spark, data)
    lines = sum(1 for own in files.values() for line in own[1:] if line.strip("\r"))
    assert found.count() == lines
    ids = {r[0] for r in found.select(found.columns[0]).collect()}
    assert {line.split(",")[0].strip('"') for own in files.values() for line in own[1:] if line[:1].isdigit()} <= ids


def test_a_long_file_is_landed_by_many_tasks(spark):
    # Made up: one file holds most of all lines.  So few would fit in one task otherwise.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines = spark.range(5000).select(
        F.when(F.col("id") < 4900, "long").otherwise("short").alias("file_name"),
        (F.when(F.col("id") < 4900, F.col("id")).otherwise(F.col("id") - 4900) + 1).alias("line_no"),
        F.when(F.col("id").isin(0, 4900), "a,b").otherwise(F.concat(F.col("id"), F.lit(",x"))).alias("line"),
    )
    zone = land_feed_text(spark, lines, _new_dir() + "/text", part_lines=500)
    read = spark.read.option("header", "true").csv(zone)
    assert read.where("file_name = 'long'").select("part").distinct().count() == 10
    assert _rows(read.select("a", "b", "file_name")) == _rows(
        lines.where("line_no > 1").select(F.split("line", ",")[0], F.lit("x"), "file_name")
    )
    watched = land_feed_lines(spark, lines, _new_dir() + "/lines", part_lines=500)
    arrived = spark.read.parquet(watched + "/arrivals")
    assert arrived.select("_metadata.file_path").distinct().count() == arrived.count() == 2
    landed = read_landed_lines(spark, arrived)
    assert _rows(landed.select(*lines.columns)) == _rows(lines)
    assert sum("file_name=long" in f for f in landed.inputFiles()) > 1
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_previews_show_rows_of_their_table(spark, data_root):
    data = f"{data_root}/odd"
    raw = incidents_raw(spark, data)
    for found, columns, source in (
        (reports.preview_incidents(spark, data), PREVIEW_COLUMNS, raw),
        (reports.curated_feature_preview(spark, data), FEATURE_PREVIEW_COLUMNS, curate(raw)),
    ):
        assert found.columns == columns
        rows = _rows(found)
        assert 0 < len(rows) <= 20 and set(rows) <= set(_rows(source.select(*columns)))


def test_inventory_and_quarantine_equal_a_plain_reader(spark, data_root):
    data = f"{data_root}/odd"
    counts, bad = {}, set()
    for name, lines in _files(spark, data).items():
        numbered = iter(lines[1:])
        start, read = 2, csv.reader((line.removesuffix("\r") + "\n" for line in numbered), strict=False)
        for fields in read:
            if fields:
                counts[name] = counts.get(name, 0) + 1
                if len(fields) != 18:
                    bad.add((name, start, len(fields)))
            start = read.line_num + 2
    # A line that was delivered twice is two lines; these tables have none.
    sizes = {name: sum(len(line.encode()) + 1 for line in lines) for name, lines in _files(spark, data).items()}
    assert _rows(feeds.raw_zone_inventory(spark, data)) == sorted((name, n, sizes[name]) for name, n in counts.items())
    assert set(_rows(feeds.malformed_record_quarantine(spark, data))) == bad


def test_streamed_records_and_response_equal_the_batch(spark, data_root):
    data = f"{data_root}/odd"
    distinct = records(dedup_messages(feed_messages(spark, data)))
    assert _rows(streams.stream_land_raw_messages(spark, data)) == _rows(distinct.select(*RAW_COLUMNS))
    from dispatchlens.operators.reports import response_by_borough

    assert _rows(streams.stream_response_by_borough(spark, data)) == _rows(response_by_borough(curate(distinct)))


def test_pending_calls_are_scored_by_their_features(spark, data_root):
    data = f"{data_root}/odd"
    found = models.score_missing_arrivals(spark, data)
    pending = incidents_raw(spark, data).where(
        "BORO_NM is not null and TYP_DESC is not null and INCIDENT_DATE is not null and coalesce(ARRIVD_TS, '') = ''"
    )
    pending = pending.where(F.col("DISP_TS").rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [AP]M$"))
    assert _rows(found.drop("slow_probability")) == _rows(pending.select("CAD_EVNT_ID", "BORO_NM", "TYP_DESC"))
    assert found.where("slow_probability between 0 and 1").count() == found.count()


def test_scored_stream_resumes_without_repeats(spark, data_root):
    data = f"{data_root}/odd"
    messages, inbox, out = feed_messages(spark, data), _new_dir(), _new_dir()
    model = models.slow_model(spark, data)
    for half in (0, 1):
        messages.where(F.col("msg_offset") % 2 == half).coalesce(1).write.mode("append").parquet(inbox)
        for _ in range(2):  # the second run finds nothing new
            run(M.slow_risk_job(message_stream(spark, inbox), model, out + "/scores", out + "/ck"))
    found = spark.read.parquet(out + "/scores")
    distinct = records(dedup_messages(messages))
    identity = ["topic", "kafka_partition", "msg_offset", "CAD_EVNT_ID", "BORO_NM", "TYP_DESC"]
    assert _rows(found.select(*identity)) == _rows(distinct.select(*identity))
    assert found.where("slow_probability between 0 and 1").count() == found.count()
    # What becomes known later changes no score.
    later = [F.lit(None).cast("string").alias(c) if c in ("DISP_TS", "ARRIVD_TS", "CLOSNG_TS") else F.col(c) for c in distinct.columns]
    from dispatchlens.operators.features import with_calendar_features

    blind = MD.slow_probability(model, with_calendar_features(distinct.select(*later)))
    key = identity[:3]
    assert _rows(found.select(*key, F.round("slow_probability", 12))) == _rows(blind.select(*key, F.round("slow_probability", 12)))
