"""Streaming jobs run over the message table, each to completion.

Each function streams ``feed_messages`` from ``data_dir`` through its job
with a fresh checkpoint under the session's shared folder, processes every
available message (an available-now trigger), and returns the job's
committed output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators.models import weekly_quality
from dispatchlens.plans.models import slow_model
from dispatchlens.schema import MESSAGE_KEY
from dispatchlens.sources.messages import message_table_stream
from dispatchlens.sources.tables import new_run_dir
from dispatchlens.streaming import messages as M
from dispatchlens.streaming.sinks import run


def _start(spark: SparkSession, data_dir: str, name: str):
    run_dir = new_run_dir(spark, f"streams/{name}")
    stream = message_table_stream(spark, f"{data_dir.rstrip('/')}/feed_messages.parquet")
    return stream, f"{run_dir}/out", f"{run_dir}/checkpoint"


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message once, redeliveries dropped."""
    stream, out, ck = _start(spark, data_dir, "dedup")
    run(M.dedup_job(stream, out, ck))
    return spark.read.parquet(out)


def stream_curate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of distinct record messages; non-records set aside."""
    stream, out, ck = _start(spark, data_dir, "curate")
    run(M.curate_job(stream, out, ck))
    run(M.non_record_job(stream, out + "_non_records", ck + "_non_records"))
    return spark.read.parquet(out)


def stream_slow_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert row per streamed call slower than ten minutes."""
    stream, out, ck = _start(spark, data_dir, "slow_alerts")
    run(M.slow_alert_job(stream, out, ck))
    return spark.read.parquet(out)


def stream_predict_slow_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every call on the topic for the risk of a slow response, with a stored model
    trained on the extract."""
    model = slow_model(spark, data_dir)
    stream, out, ck = _start(spark, data_dir, "slow_risk")
    run(M.slow_risk_job(stream, model, out, ck))
    return spark.read.parquet(out)


def weekly_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each week's live risk scores with how the calls went."""
    outcomes = stream_curate_messages(spark, data_dir).select(*MESSAGE_KEY, "broker_ts", "slow_response")
    scores = stream_predict_slow_response(spark, data_dir).select(*MESSAGE_KEY, "slow_probability")
    return weekly_quality(outcomes.join(scores, MESSAGE_KEY))


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that reached the broker over an hour after they were added."""
    stream, out, ck = _start(spark, data_dir, "late")
    run(M.late_message_job(stream, out, ck))
    return spark.read.parquet(out)


def stream_land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record message landed once as CSV, read back."""
    stream, out, ck = _start(spark, data_dir, "land")
    run(M.land_job(stream, out, ck))
    return M.read_landed(spark, out)


def stream_volume_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record count per area."""
    stream, out, ck = _start(spark, data_dir, "volume")
    run(M.volume_job(stream, out, ck))
    return M.current_volume(spark, out)


def stream_response_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running calls, mean response and slow calls per area."""
    stream, out, ck = _start(spark, data_dir, "response")
    run(M.response_job(stream, out, ck))
    return M.current_response(spark, out)


def stream_hourly_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per area in tumbling hours of incident time, late ones included."""
    stream, out, ck = _start(spark, data_dir, "hourly")
    run(M.hourly_window_job(stream, out, ck))
    return M.current_windows(spark, out)


def stream_data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running records, missing values and unusable messages."""
    stream, out, ck = _start(spark, data_dir, "quality")
    run(M.quality_job(stream, out, ck))
    return M.current_quality(spark, out)


def file_stream_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land delivered files in a watched zone and curate each as it
    appears, as a stream; returns the curated rows with file_name."""
    from dispatchlens.plans.incremental import appended_rows
    from dispatchlens.sources.landing import land_feed_lines
    from dispatchlens.sources.tables import feed_lines
    from dispatchlens.streaming.files import file_curation_job

    run_dir = new_run_dir(spark, "streams/files")
    zone = land_feed_lines(spark, feed_lines(spark, data_dir), f"{run_dir}/landing")
    out = f"{run_dir}/curated"
    run(file_curation_job(spark, zone, out, f"{run_dir}/checkpoint"))
    return appended_rows(spark, out)
