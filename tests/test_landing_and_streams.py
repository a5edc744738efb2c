"""Landing round trips and restartable streaming jobs."""

import shutil
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dispatchlens.schema import RAW_COLUMNS
from dispatchlens.sources import feed_csv
from dispatchlens.sources.landing import land_records_csv, read_landed_csv
from dispatchlens.sources.messages import dedup_messages, message_stream, records
from dispatchlens.streaming import messages as M
from dispatchlens.streaming.sinks import run


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_land_records_round_trip(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/feed_lines.parquet")
    recs = feed_csv.read_accepted_records(lines)
    zone = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/zone"
    land_records_csv(spark, recs, zone, files=3)
    back = read_landed_csv(spark, zone)
    want = recs.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS])
    assert _rows(back) == _rows(want)
    assert len(back.inputFiles()) >= 2
    with pytest.raises(AnalysisException):
        land_records_csv(spark, recs, zone)


def test_land_keeps_outer_spaces(spark):
    data = [tuple(f" v{i} " if i != 2 else 'a "quoted", \n multi-line' for i in range(18))]
    recs = spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in RAW_COLUMNS)).select(
        F.lit("f").alias("file_name"), F.lit(2).cast("long").alias("line_no"), *RAW_COLUMNS
    )
    zone = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/zone"
    land_records_csv(spark, recs, zone, files=2)
    assert [tuple(r) for r in read_landed_csv(spark, zone).collect()] == data


def _split_messages(spark, data_root, scale):
    """Copy the message table into two files of a fresh folder."""
    src = spark.read.parquet(f"{data_root}/{scale}/feed_messages.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = src.where(F.col("msg_offset") % 2 == 0)
    second = src.where(F.col("msg_offset") % 2 == 1)
    first.coalesce(1).write.parquet(folder + "/part1")
    second.coalesce(1).write.parquet(folder + "/part2")
    return src, folder


def _stage(folder, part, dest):
    import glob
    import os

    for f in glob.glob(f"{folder}/{part}/*.parquet"):
        shutil.copy(f, os.path.join(dest, f"{part}.parquet"))


@pytest.mark.parametrize("scale", ["odd"])
def test_streams_resume_without_repeats(spark, data_root, scale):
    src, folder = _split_messages(spark, data_root, scale)
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs = {
        "dedup": M.dedup_job,
        "curate": M.curate_job,
        "volume": M.volume_job,
        "quality": M.quality_job,
    }
    for step in ("part1", "part2"):
        _stage(folder, step, inbox)
        for name, job in jobs.items():
            stream = message_stream(spark, inbox)
            run(job(stream, f"{out}/{name}", f"{out}/{name}_ck"))
        if step == "part1":
            # a rerun with nothing new changes nothing
            run(M.dedup_job(message_stream(spark, inbox), f"{out}/dedup", f"{out}/dedup_ck"))
    distinct = dedup_messages(src)
    assert _rows(spark.read.parquet(f"{out}/dedup")) == _rows(
        distinct.select("topic", "kafka_partition", "msg_offset", "msg_key", "msg_value", "broker_ts")
    )
    want_curated = M.curated_messages(src)
    assert _rows(spark.read.parquet(f"{out}/curate")) == _rows(want_curated)
    want_volume = (
        records(distinct).where(F.col("BORO_NM").isNotNull()).groupBy("BORO_NM").count()
    )
    assert _rows(M.current_volume(spark, f"{out}/volume")) == _rows(want_volume)
    q = M.current_quality(spark, f"{out}/quality").first()
    assert q.total_records + q.non_records == distinct.count()
    assert q.total_records == records(distinct).count()


def test_stream_rows_match_batch(spark, data_root):
    """Alerts, late messages and hourly windows equal their batch results."""
    from dispatchlens.functions.parsing import strict_date_ts_ntz, strict_stamp_ntz

    src = spark.read.parquet(f"{data_root}/odd/feed_messages.parquet")
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src.coalesce(2).write.mode("append").parquet(inbox + "/in")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = message_stream(spark, inbox + "/in")
    run(M.slow_alert_job(stream, f"{out}/alerts", f"{out}/alerts_ck"))
    run(M.late_message_job(message_stream(spark, inbox + "/in"), f"{out}/late", f"{out}/late_ck"))
    run(M.hourly_window_job(message_stream(spark, inbox + "/in"), f"{out}/hours", f"{out}/hours_ck"))

    curated = M.curated_messages(src)
    want_alerts = curated.where("slow_response = 1").select(
        "topic", "kafka_partition", "msg_offset", "CAD_EVNT_ID", "BORO_NM", "TYP_DESC",
        "response_time_mins", "broker_ts",
    )
    assert _rows(spark.read.parquet(f"{out}/alerts")) == _rows(want_alerts)

    recs = records(dedup_messages(src)).toPandas()
    late = spark.read.parquet(f"{out}/late").toPandas()
    added = records(dedup_messages(src)).select(
        "msg_offset", "kafka_partition", strict_stamp_ntz("ADD_TS").alias("a"), "broker_ts"
    ).toPandas().dropna()
    gap = (added.broker_ts - added.a).dt.total_seconds().astype("int64")
    assert len(late) == int((gap > 3600).sum())
    assert (late.lateness_seconds > 3600).all()

    recs_sp = records(dedup_messages(src)).withColumn(
        "t", strict_date_ts_ntz("INCIDENT_DATE", "INCIDENT_TIME")
    ).where("t IS NOT NULL")
    want_hours = recs_sp.groupBy(F.date_trunc("hour", "t").alias("w"), "BORO_NM").count()
    got_hours = M.current_windows(spark, f"{out}/hours").select("window_start", "BORO_NM", "incidents")
    assert _rows(got_hours) == _rows(want_hours)
    assert len(recs) > 0


def test_landed_zone_inventory(spark, data_root):
    from dispatchlens.sources.landing import landed_zone_inventory

    lines = spark.read.parquet(f"{data_root}/sf0.01/feed_lines.parquet")
    recs = feed_csv.read_accepted_records(lines)
    zone = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/zone"
    land_records_csv(spark, recs, zone, files=4)
    inv = landed_zone_inventory(spark, zone).collect()
    assert sum(r.records for r in inv) == recs.count()
    assert all(r.bytes > 0 for r in inv) and len(inv) >= 2


def test_file_curation_resumes_without_repeats(spark, data_root):
    from dispatchlens.plans.incremental import append_new_files, appended_rows, curate_feed_files
    from dispatchlens.sources.landing import land_feed_lines
    from dispatchlens.streaming.files import file_curation_job

    lines = spark.read.parquet(f"{data_root}/sf0.1/feed_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first = lines.where(F.col("file_name").isin(names[: len(names) // 2]))
    want = _rows(curate_feed_files(lines))

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    append_new_files(spark, first, out + "/incremental")
    append_new_files(spark, lines, out + "/incremental")
    append_new_files(spark, lines, out + "/incremental")
    assert _rows(appended_rows(spark, out + "/incremental")) == want

    watched = out + "/landing"
    land_feed_lines(spark, first, watched, part_lines=700)
    run(file_curation_job(spark, watched, out + "/stream", out + "/ck"))
    # the remaining files arrive in the watched zone after the first run
    rest = lines.join(first.select("file_name").distinct(), "file_name", "left_anti")
    land_feed_lines(spark, rest, watched)
    run(file_curation_job(spark, watched, out + "/stream", out + "/ck"))
    run(file_curation_job(spark, watched, out + "/stream", out + "/ck"))
    assert _rows(appended_rows(spark, out + "/stream")) == want
