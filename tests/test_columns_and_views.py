"""Column-name clean-up, dotted names, and SQL over a named view."""

import pytest

from dispatchlens.operators.cleaning import normalize_headers
from dispatchlens.operators.features import curate
from dispatchlens.operators.reports import blank_profile, blank_profile_long, response_by_borough
from dispatchlens.sources.store import sql_over_view
from dispatchlens.sources.tables import incidents_raw


def test_normalize_headers(spark):
    df = spark.createDataFrame([("1", "2", "3", "4", "5")], "a string, b string, c string, d string, e string")
    df = df.toDF(" BORO_NM ", '"TYP_DESC"', ' "DISP_TS" ', '" C "', "a.b")
    assert normalize_headers(df).columns == ["BORO_NM", "TYP_DESC", "DISP_TS", " C ", "a.b"]
    with pytest.raises(ValueError):
        normalize_headers(df.toDF("A", '"A"', "x", "y", "z"))


def test_profile_handles_dotted_names(spark):
    df = spark.createDataFrame(
        [(None, " ", "\t"), ("", "x", "  ")], "`a.b` string, c string, `d e` string"
    )
    assert blank_profile(df).first().asDict() == {"a.b": 2, "c": 1, "d e": 1}
    assert sorted(map(tuple, blank_profile_long(df).collect())) == [("a.b", 2), ("c", 1), ("d e", 1)]


def test_empty_profile_is_null(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert blank_profile(df).first().asDict() == {"a": None, "b": None}
    assert [tuple(r) for r in blank_profile_long(df).collect()] == [("a", None), ("b", None)]


def test_sql_over_view_matches_dataframe_report(spark, data_root):
    curated = curate(incidents_raw(spark, f"{data_root}/sf0.01"))
    sql = """
        SELECT BORO_NM, COUNT(*) AS total_incidents,
               CAST((2 * SUM(CAST(ROUND(response_time_mins * 100) AS BIGINT)) + COUNT(*))
                    DIV (2 * COUNT(*)) AS DOUBLE) / 100 AS avg_response_mins,
               SUM(slow_response) AS slow_count
        FROM incidents WHERE BORO_NM IS NOT NULL GROUP BY BORO_NM
        ORDER BY avg_response_mins DESC, BORO_NM
    """
    got = [tuple(r) for r in sql_over_view(spark, curated, "incidents", sql).collect()]
    assert got == [tuple(r) for r in response_by_borough(curated).collect()]


def test_store_refuses_input_folder(spark, data_root):
    from dispatchlens.plans.curation import store_curated

    raw = incidents_raw(spark, f"{data_root}/sf0.001")
    with pytest.raises(ValueError):
        store_curated(spark, raw, root=f"{data_root}/sf0.001")


def test_partitioned_curated_store(spark, data_root):
    import tempfile

    from pyspark.sql import functions as F

    from dispatchlens.plans.curation import store_curated

    raw = incidents_raw(spark, f"{data_root}/odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = store_curated(spark, raw, root=root, partition_by=["is_weekend"])
    cols = curate(raw).columns
    got = sorted(map(tuple, stored.select(*cols).collect()), key=str)
    assert got == sorted(map(tuple, curate(raw).collect()), key=str)
    assert stored.where(F.col("is_weekend") == 1).count() == curate(raw).where("is_weekend = 1").count()


def test_curate_with_audit_matches_separate_reports(spark, data_root):
    from dispatchlens.operators.reports import cleaning_audit
    from dispatchlens.plans.curation import curate_with_audit

    d = f"{data_root}/odd"
    got = curate_with_audit(spark, d).first().asDict()
    raw = incidents_raw(spark, d)
    assert {k: got[k] for k in ("before_rows", "after_rows", "rows_dropped", "emergency_rows")} == (
        cleaning_audit(raw).first().asDict()
    )
    prof = blank_profile(raw).first().asDict()
    assert {k[len("blank_"):]: v for k, v in got.items() if k.startswith("blank_")} == prof
