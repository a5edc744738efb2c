"""Streaming jobs over the call topic.

Every job deduplicates message identities first (state kept in the state
store, so a redelivery is dropped whenever it arrives), parses records
statelessly, and writes through an exactly-once sink.  Each job takes a
streaming DataFrame of messages plus output and checkpoint paths; restarting
with the same checkpoint resumes where it stopped without repeating or
losing a message.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.parsing import strict_date_ts_ntz, strict_stamp_ntz
from dispatchlens.functions.rounding import mean_from_cents
from dispatchlens.operators.aggregates import cents_of
from dispatchlens.operators.features import curate, with_calendar_features
from dispatchlens.operators.models import slow_probability
from dispatchlens.schema import RAW_COLUMNS
from dispatchlens.sources.landing import CSV_WRITE_OPTIONS, read_landed_csv
from dispatchlens.sources.messages import dedup_messages, records, with_record
from dispatchlens.streaming import sinks

IDENTITY = ["topic", "kafka_partition", "msg_offset", "broker_ts"]


def curated_messages(messages: DataFrame) -> DataFrame:
    """Distinct messages whose record survives curation, with identity."""
    return curate(records(dedup_messages(messages)), keep=IDENTITY)


def dedup_job(messages: DataFrame, out: str, checkpoint: str):
    cols = ["topic", "kafka_partition", "msg_offset", "msg_key", "msg_value", "broker_ts"]
    return sinks.to_files(dedup_messages(messages).select(*cols), out, checkpoint)


def curate_job(messages: DataFrame, out: str, checkpoint: str):
    return sinks.to_files(curated_messages(messages), out, checkpoint)


def non_record_job(messages: DataFrame, out: str, checkpoint: str):
    """Set aside distinct messages that are not records, with identity."""
    bad = with_record(dedup_messages(messages)).where(~F.col("is_record"))
    return sinks.to_files(bad.select("topic", "kafka_partition", "msg_offset", "msg_key", "msg_value", "broker_ts"), out, checkpoint)


def slow_alert_job(messages: DataFrame, out: str, checkpoint: str):
    alerts = curated_messages(messages).where(F.col("slow_response") == 1).select(
        "topic", "kafka_partition", "msg_offset", "CAD_EVNT_ID", "BORO_NM", "TYP_DESC",
        "response_time_mins", "broker_ts",
    )
    return sinks.to_files(alerts, out, checkpoint)


def slow_risk_job(messages: DataFrame, model: PipelineModel | None, out: str, checkpoint: str):
    """Score each distinct call, as it arrives, for the risk of a slow response.

    The model sees only what is known when a call is added, so a message is scored
    the same with and without its later times."""
    calls = with_calendar_features(records(dedup_messages(messages)))
    scored = slow_probability(model, calls).select(
        "topic", "kafka_partition", "msg_offset", "CAD_EVNT_ID", "BORO_NM", "TYP_DESC", "slow_probability"
    )
    return sinks.to_files(scored, out, checkpoint)


def late_message_job(messages: DataFrame, out: str, checkpoint: str, late_seconds: int = 3600):
    recs = records(dedup_messages(messages)).withColumn("added_ts", strict_stamp_ntz("ADD_TS"))
    late = (
        recs.where(F.col("added_ts").isNotNull())
        .withColumn("lateness_seconds", F.timestamp_diff("SECOND", F.col("added_ts"), F.col("broker_ts")))
        .where(F.col("lateness_seconds") > F.lit(late_seconds))
        .select("topic", "kafka_partition", "msg_offset", "CAD_EVNT_ID", "added_ts", "broker_ts", "lateness_seconds")
    )
    return sinks.to_files(late, out, checkpoint)


def land_job(messages: DataFrame, out: str, checkpoint: str):
    """Land each distinct record once as CSV files with a header."""
    recs = records(dedup_messages(messages)).select(*RAW_COLUMNS)
    return sinks.to_files(recs, out, checkpoint, fmt="csv", options=CSV_WRITE_OPTIONS)


def volume_job(messages: DataFrame, log: str, checkpoint: str):
    counts = (
        records(dedup_messages(messages))
        .where(F.col("BORO_NM").isNotNull())
        .groupBy("BORO_NM")
        .agg(F.count(F.lit(1)).alias("total_incidents"))
    )
    return sinks.to_change_log(counts, log, checkpoint)


def response_job(messages: DataFrame, log: str, checkpoint: str):
    stats = (
        curated_messages(messages)
        .where(F.col("BORO_NM").isNotNull())
        .groupBy("BORO_NM")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.sum(cents_of()).alias("cents"),
            F.sum("slow_response").cast("long").alias("slow_count"),
        )
    )
    return sinks.to_change_log(stats, log, checkpoint)


def hourly_window_job(messages: DataFrame, log: str, checkpoint: str):
    """Calls per area per hour of incident time.  No watermark: a window's
    count is updated whenever a late record for it arrives."""
    recs = records(dedup_messages(messages)).withColumn(
        "incident_ts", strict_date_ts_ntz("INCIDENT_DATE", "INCIDENT_TIME")
    )
    counts = (
        recs.where(F.col("incident_ts").isNotNull())
        .groupBy(F.window("incident_ts", "1 hour").alias("w"), "BORO_NM")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "BORO_NM",
            "incidents",
        )
    )
    return sinks.to_change_log(counts, log, checkpoint)


def quality_job(messages: DataFrame, log: str, checkpoint: str):
    tagged = with_record(dedup_messages(messages))
    rec = F.col("is_record")

    def count_rec(c):
        return F.count_if(rec & F.col(c).isNull())

    summary = tagged.agg(
        F.count_if(rec).alias("total_records"),
        count_rec("BORO_NM").alias("null_borough"),
        count_rec("TYP_DESC").alias("null_type"),
        count_rec("ARRIVD_TS").alias("null_arrival"),
        count_rec("DISP_TS").alias("null_dispatch"),
        F.count_if(~rec).alias("non_records"),
    )
    return sinks.to_change_log(summary, log, checkpoint)


# Reading the current results back.


def current_volume(spark: SparkSession, log: str) -> DataFrame:
    return sinks.current_from_change_log(spark, log, ["BORO_NM"], "BORO_NM string, total_incidents bigint").orderBy(
        F.desc("total_incidents"), "BORO_NM"
    )


def current_response(spark: SparkSession, log: str) -> DataFrame:
    cur = sinks.current_from_change_log(
        spark, log, ["BORO_NM"], "BORO_NM string, total_incidents bigint, cents bigint, slow_count bigint"
    )
    return cur.select(
        "BORO_NM",
        "total_incidents",
        mean_from_cents("cents", "total_incidents").alias("avg_response_mins"),
        "slow_count",
    ).orderBy(F.desc("avg_response_mins"), "BORO_NM")


def current_windows(spark: SparkSession, log: str) -> DataFrame:
    return sinks.current_from_change_log(
        spark,
        log,
        ["window_start", "BORO_NM"],
        "window_start timestamp_ntz, BORO_NM string, window_end timestamp_ntz, incidents bigint",
    ).select("window_start", "window_end", "BORO_NM", "incidents").orderBy("window_start", F.asc_nulls_first("BORO_NM"))


def current_quality(spark: SparkSession, log: str) -> DataFrame:
    return sinks.current_from_change_log(
        spark,
        log,
        [],
        "total_records bigint, null_borough bigint, null_type bigint, null_arrival bigint, "
        "null_dispatch bigint, non_records bigint",
    )


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    return read_landed_csv(spark, out)
