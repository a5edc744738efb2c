"""Every job gives a result with its columns on tables without rows."""

import inspect
import tempfile

import pytest

from dispatchlens.plans import curation, feeds, models, reports, streams
from dispatchlens.schema import RAW_SCHEMA
from dispatchlens.sources.messages import MESSAGE_SCHEMA
from dispatchlens.sources.tables import FEED_LINES_SCHEMA

JOBS = {
    name: job
    for module in (curation, feeds, models, reports, streams)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and list(inspect.signature(job).parameters) == ["spark", "data_dir"] and name[0] != "_"
}
#: Jobs whose single row counts the rows, and the model, which has none to give.
ONE_ROW = {
    "blank_profile", "cleaning_audit", "curated_readback_count", "curate_with_audit", "data_quality_summary",
    "duplicate_summary", "landed_data_quality_summary", "stream_data_quality_summary",
}
ROW_PER_COLUMN = {"blank_profile_long", "timestamp_parse_failures"}


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in (("incidents_raw", RAW_SCHEMA), ("feed_lines", FEED_LINES_SCHEMA), ("feed_messages", MESSAGE_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS.keys() - {"slow_model"}))
def test_job_on_empty_tables(spark, empty_dir, name):
    found = JOBS[name](spark, empty_dir)
    rows = found.count()
    assert found.columns
    if name not in ROW_PER_COLUMN:
        assert rows == (name in ONE_ROW)


def test_no_model_without_rows(spark, empty_dir):
    assert models.slow_model(spark, empty_dir) is None
