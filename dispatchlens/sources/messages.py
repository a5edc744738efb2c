"""Call messages: identity, record parsing and stream sources.

A message is identified by (topic, kafka_partition, msg_offset); every copy
of it is identical.  Its value is one record: the 18 raw fields as one
quoted-CSV record without a header.  Parsing is stateless, so the same
expressions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.csvtext import ends_open_from_outside, parse_fields
from dispatchlens.schema import MESSAGE_KEY, RAW_COLUMNS

MESSAGE_SCHEMA = (
    "msg_offset BIGINT, kafka_partition INT, topic STRING, msg_key STRING, "
    "msg_value STRING, broker_ts TIMESTAMP_NTZ"
)
MESSAGE_COLUMNS = ["topic", "kafka_partition", "msg_offset", "msg_key", "msg_value", "broker_ts"]


def message_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream message files as they appear in ``folder`` (Parquet)."""
    return (
        spark.readStream.schema(MESSAGE_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def message_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """Stream a stored message table: every part file of a folder, or one file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    status = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path)
    if status.isDirectory():
        return message_stream(spark, table, file_glob="*")
    folder, name = table.rsplit("/", 1)
    return message_stream(spark, folder, file_glob=name)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """Stream a Kafka topic as call messages (needs Spark's Kafka connector
    on the classpath).  Kafka's key, value, partition, offset and timestamp
    map onto the message columns; broker time is taken as UTC wall clock."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("kafka_partition"),
        F.col("topic"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.timestamp_add(
            "MICROSECOND", F.unix_micros("timestamp"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        ).alias("broker_ts"),
    )


def dedup_messages(messages: DataFrame) -> DataFrame:
    """Each message identity once (exact; on a stream the identities seen
    are kept in the state store)."""
    return messages.dropDuplicates(MESSAGE_KEY)


def with_record(messages: DataFrame) -> DataFrame:
    """Add ``is_record`` and the 18 raw columns parsed from msg_value.

    A value is a record when it splits into exactly 18 fields and leaves no
    quoted field open; empty fields are NULL.
    """
    fields = parse_fields("msg_value")
    ok = (
        F.col("msg_value").isNotNull()
        & (F.col("msg_value") != "")
        & ~ends_open_from_outside("msg_value")
    )
    parsed = messages.withColumn("_fields", F.when(ok, fields))
    is_record = F.coalesce(F.size("_fields") == F.lit(len(RAW_COLUMNS)), F.lit(False))
    return parsed.select(
        *messages.columns,
        is_record.alias("is_record"),
        *[F.when(is_record, F.get(F.col("_fields"), i)).alias(c) for i, c in enumerate(RAW_COLUMNS)],
    )


def records(messages: DataFrame) -> DataFrame:
    """Messages that are records, with identity, broker time and 18 fields."""
    return with_record(messages).where("is_record").select(
        "topic", "kafka_partition", "msg_offset", "broker_ts", *RAW_COLUMNS
    )
