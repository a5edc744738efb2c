"""The curation job: clean the raw extract, derive features, store Parquet.

The job is one shuffle-free stage (scan, filter, project, write).  Output goes
to a new version folder under the session's shared folder and is published as
the catalog table ``dispatch.incidents_curated``, so a rerun replaces what
readers see without deleting earlier files.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.missing import is_blank, is_null_or_empty
from dispatchlens.operators import reports as R
from dispatchlens.operators import typed
from dispatchlens.operators.dedup import unify_deliveries
from dispatchlens.operators.features import curate, incident_month
from dispatchlens.schema import RAW_COLUMNS, REQUIRED_COLUMNS
from dispatchlens.sources import feed_csv, messages
from dispatchlens.sources.store import store_and_publish
from dispatchlens.sources.tables import feed_lines, feed_messages, incidents_raw, work_root

CURATED_TABLE = "dispatch.incidents_curated"
MONTHLY_TABLE = "dispatch.incidents_curated_by_month"
UNIFIED_TABLE = "dispatch.incidents_unified"


def curated_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/dispatchlens/incidents_curated"


def store_curated(
    spark: SparkSession, raw: DataFrame, root: str | None = None, partition_by=None
) -> DataFrame:
    """Curate raw rows, store them as a new version and publish it.

    ``partition_by`` lays the version out in folders that later filters can prune;
    off by default.
    """
    return store_and_publish(
        spark, curate(raw), root or curated_root(spark), CURATED_TABLE, partition_by
    )


def curate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate incidents_raw, store it, and return the stored rows."""
    return store_curated(spark, incidents_raw(spark, data_dir))


def curated_readback_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curated table, read it back and report its rows and columns."""
    stored = store_curated(spark, incidents_raw(spark, data_dir))
    return stored.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(len(stored.columns)).cast("int").alias("columns")
    )


def store_curated_by_month(spark: SparkSession, raw: DataFrame, root: str | None = None) -> DataFrame:
    """Curate raw rows and store them in one folder per ``incident_month``.

    Rows without a readable incident date have a folder of their own.  Returns the
    published table, so a filter on the month reads only that month's files.  Extracts
    come about in order of time, so each task writes few months and nothing is shuffled.
    """
    monthly = curate(raw).withColumn("incident_month", incident_month())
    root = root or f"{work_root(spark)}/dispatchlens/incidents_curated_by_month"
    store_and_publish(spark, monthly, root, MONTHLY_TABLE, ["incident_month"])
    return spark.table(MONTHLY_TABLE)


def curated_partitioned_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate incidents_raw into the table partitioned by month, and return its rows."""
    return store_curated_by_month(spark, incidents_raw(spark, data_dir))


def latest_months(spark: SparkSession, table: str = MONTHLY_TABLE) -> tuple[str, str] | None:
    """The latest month of the stored table and the calendar month before it, from the
    catalog's list of partitions; None if no row has a month."""
    names = [row.partition.partition("=")[2] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    months = [name for name in names if name[:4].isdigit()]
    if not months:
        return None
    year, month = map(int, max(months).split("-"))
    return max(months), f"{year - (month == 1):04}-{(month - 2) % 12 + 1:02}"


def month_over_month_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How response speed changed per area in the latest month, from the monthly table."""
    stored = curated_partitioned_by_month(spark, data_dir)
    month, previous = latest_months(spark) or ("", "")
    return R.month_over_month(stored, month, previous)


def curate_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the extract once, store it, and run the three response reports on what is
    stored.  One row per report, group and measure."""
    stored = store_curated(spark, incidents_raw(spark, data_dir))
    by_area = R.long_form(R.response_by_borough(stored), "response_by_borough", "BORO_NM")
    by_hour = R.long_form(R.response_by_hour(stored), "response_by_hour", "hour_of_day")
    balance = R.long_form(R.slow_class_balance(stored), "slow_class_balance", "slow_response")
    return by_area.union(by_hour).union(balance)


def typed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the extract with real dates, times and numbers, and list in a side table what
    could not be read."""
    values = typed.typed_values(incidents_raw(spark, data_dir))
    root = f"{work_root(spark)}/dispatchlens"
    store_and_publish(spark, typed.unread_values(values), f"{root}/unread_values", "dispatch.unread_values")
    return store_and_publish(spark, typed.typed_incidents(values), f"{root}/incidents_typed", "dispatch.incidents_typed")


def unified_curated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract, the delivered CSV files and the call topic into one curated
    table with each event once, in its current version.

    The version is chosen before the cleaning rules apply, so an event whose current
    version fails them has no row.  Side tables hold the records without an event id and
    the files refused for their header.
    """
    lines = feed_lines(spark, data_dir)
    root = f"{work_root(spark)}/dispatchlens"
    store_and_publish(spark, feed_csv.rejected_files(lines), f"{root}/rejected_files", "dispatch.rejected_files")
    deliveries = {
        "extract": incidents_raw(spark, data_dir),
        "files": feed_csv.read_accepted_records(lines),
        "topic": messages.records(messages.dedup_messages(feed_messages(spark, data_dir))),
    }
    no_id = [d.where(is_null_or_empty("CAD_EVNT_ID")).select(F.lit(name).alias("delivery"), *RAW_COLUMNS) for name, d in deliveries.items()]
    store_and_publish(spark, functools.reduce(DataFrame.union, no_id), f"{root}/records_without_id", "dispatch.records_without_id")
    unified = curate(unify_deliveries(list(deliveries.values())))
    return store_and_publish(spark, unified, f"{root}/incidents_unified", UNIFIED_TABLE)


def rejected_rows_side_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every rejected raw row with its reason, and return them."""
    from dispatchlens.operators.reports import rejected_reason

    from dispatchlens.operators.features import CENTS, with_response_cents

    raw = incidents_raw(spark, data_dir)
    rejected = (
        with_response_cents(raw)
        .withColumn("reason", rejected_reason())
        .where(F.col("reason") != "kept")
        .drop(CENTS)
    )
    return store_and_publish(
        spark, rejected, f"{work_root(spark)}/dispatchlens/rejected_rows", "dispatch.rejected_rows"
    )


def curate_with_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curated table and report, from the same single scan of the
    raw extract, the cleaning audit and the blank profile.

    Observations attached below the cleaning filters count every raw row
    while the curated rows are written; the stored version's own count gives
    the rows kept.  One row: before_rows, after_rows, rows_dropped,
    emergency_rows, then one blank count per raw column (``blank_<name>``).
    """
    from pyspark.sql import Observation

    raw = incidents_raw(spark, data_dir)
    required = F.lit(True)
    for c in REQUIRED_COLUMNS:
        required = required & F.col(c).isNotNull()
    seen = Observation()
    observed = raw.observe(
        seen,
        F.count(F.lit(1)).alias("before_rows"),
        F.count_if(required).alias("after_rows"),
        *[F.count_if(is_blank(F.col(f"`{c}`"))).alias(f"blank_{c}") for c in RAW_COLUMNS],
    )
    stored = store_curated(spark, observed)
    kept = stored.count()
    m = seen.get
    row = (m["before_rows"], m["after_rows"], m["before_rows"] - m["after_rows"], kept) + tuple(
        m[f"blank_{c}"] for c in RAW_COLUMNS
    )
    schema = "before_rows bigint, after_rows bigint, rows_dropped bigint, emergency_rows bigint, " + ", ".join(
        f"`blank_{c}` bigint" for c in RAW_COLUMNS
    )
    return spark.createDataFrame([row], schema)
