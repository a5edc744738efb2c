"""Curated tables that later jobs read: by month, for reports, and over all deliveries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dispatchlens.functions.parsing import strict_date
from dispatchlens.operators import reports as R
from dispatchlens.operators.features import curate
from dispatchlens.plans import curation, reports
from dispatchlens.schema import CURATED_COLUMNS
from dispatchlens.sources.store import publish_table
from dispatchlens.sources.tables import incidents_raw


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_monthly_table_shows_every_partition(spark, data_root):
    for scale in ("sf0.001", "odd"):  # the second run replaces the first
        raw = incidents_raw(spark, f"{data_root}/{scale}")
        stored = curation.curated_partitioned_by_month(spark, f"{data_root}/{scale}")
        assert stored.columns == [*CURATED_COLUMNS, "incident_month"]
        assert _rows(stored.drop("incident_month")) == _rows(curate(raw))
        assert spark.table(curation.MONTHLY_TABLE).count() == curate(raw).count()
    # Some incident dates can't be read; these rows are kept in a partition of their own.
    assert stored.where("incident_month is null").count() == curate(raw).where(strict_date("INCIDENT_DATE").isNull()).count() > 0
    per_month = stored.where("incident_month is not null").groupBy("incident_month").count()
    assert _rows(per_month) == _rows(reports.monthly_slow_trend(spark, f"{data_root}/odd").select("month", "total"))


def test_one_month_reads_one_folder(spark, data_root):
    stored = curation.curated_partitioned_by_month(spark, f"{data_root}/odd")
    month = stored.where("incident_month = '2025-03'")
    plan = month._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(incident_month" in plan
    files = month.select(F.col("_metadata.file_path")).distinct().collect()
    assert files and all("incident_month=2025-03" in f.file_path for f in files)


def test_a_monthly_table_refuses_its_input_as_output(spark, data_root):
    raw = incidents_raw(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError):
        curation.store_curated_by_month(spark, raw, root=f"{data_root}/sf0.001")


def test_publishing_never_drops_a_table_with_its_own_files(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS dispatch")
    name = f"dispatch.own_{os.urandom(4).hex()}"
    spark.range(3).withColumn("part", F.lit(1)).write.partitionBy("part").saveAsTable(name)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/new"
    new = spark.range(5)
    new.write.parquet(path)
    with pytest.raises(ValueError):
        publish_table(spark, name, path, new.schema)
    assert spark.table(name).count() == 3


def test_a_table_can_lose_its_partitions(spark, data_root):
    raw = incidents_raw(spark, f"{data_root}/sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for partition_by in (["is_night"], None, ["is_weekend"], None):
        curation.store_curated(spark, raw, root=root, partition_by=partition_by)
        assert _rows(spark.table(curation.CURATED_TABLE).select(*CURATED_COLUMNS)) == _rows(curate(raw))


def test_month_over_month(spark, data_root):
    found = curation.month_over_month_response(spark, f"{data_root}/odd").collect()
    curated = curate(incidents_raw(spark, f"{data_root}/odd")).withColumn("d", strict_date("INCIDENT_DATE"))
    months = {
        month: {r.BORO_NM: r for r in R.response_by_borough(curated.where(F.date_format("d", "yyyy-MM") == month)).collect()}
        for month in ("2025-11", "2025-12")
    }
    before, now = months["2025-11"], months["2025-12"]
    assert {r.BORO_NM for r in found} == before.keys() | now.keys()
    for row in found:
        new, old = now.get(row.BORO_NM), before.get(row.BORO_NM)
        assert row.month == "2025-12"
        assert (row.total, row.avg_response) == ((new.total_incidents, new.avg_response_mins) if new else (0, None))
        assert (row.prev_total, row.prev_avg_response) == ((old.total_incidents, old.avg_response_mins) if old else (0, None))
        assert row.change_mins == (round(new.avg_response_mins - old.avg_response_mins, 2) if new and old else None)
    order = [(r.change_mins is None, -(r.change_mins or 0), r.BORO_NM) for r in found]
    assert order == sorted(order)


def test_month_before_january(spark):
    rows = [("A", 4.0, "2025-01"), ("A", 2.0, "2024-12"), ("B", 1.0, "2024-11")]
    table = spark.createDataFrame(rows, "BORO_NM string, response_time_mins double, incident_month string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/months"
    table.write.partitionBy("incident_month").parquet(path)
    publish_table(spark, "dispatch.few_months", path, table.schema, ["incident_month"])
    assert curation.latest_months(spark, "dispatch.few_months") == ("2025-01", "2024-12")
    found = R.month_over_month(spark.table("dispatch.few_months"), "2025-01", "2024-12").collect()
    assert [tuple(r) for r in found] == [("2025-01", "A", 1, 1, 4.0, 2.0, 2.0)]


def test_reports_run_on_the_stored_table(spark, data_root):
    data = f"{data_root}/odd"
    found = curation.curate_and_report(spark, data)
    assert all("incidents_curated/version=" in f for f in found.inputFiles())
    want = []
    for name, group in (("response_by_borough", "BORO_NM"), ("response_by_hour", "hour_of_day"), ("slow_class_balance", "slow_response")):
        for row in getattr(reports, name)(spark, data).collect():
            key = row[group]
            want += [(name, None if key is None else str(key), c, float(v)) for c, v in row.asDict().items() if c != group]
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(want, found.schema).collect())
