"""Physical plans: pushdown, pruning, no Python in the hot path, no
needless shuffles."""

from dispatchlens.operators import reports as R
from dispatchlens.operators.features import curate
from dispatchlens.sources.tables import incidents_raw


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_curation_is_one_stage_without_python(spark, data_root):
    plan = _plan(curate(incidents_raw(spark, f"{data_root}/sf0.01")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    for c in ("BORO_NM", "TYP_DESC", "INCIDENT_DATE", "DISP_TS", "ARRIVD_TS"):
        assert f"IsNotNull({c})" in pushed


def test_reports_prune_columns_and_aggregate_partially(spark, data_root):
    raw = incidents_raw(spark, f"{data_root}/sf0.01")
    plan = _plan(R.volume_by_borough(raw))
    assert "ReadSchema: struct<BORO_NM:string>" in plan
    assert plan.count("HashAggregate") >= 2
    plan = _plan(R.top_incident_types(raw))
    assert "TakeOrderedAndProject" in plan


def test_curated_report_is_one_fused_stage_before_its_shuffle(spark, data_root):
    from dispatchlens.plans.reports import response_by_borough

    df = response_by_borough(spark, f"{data_root}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert "*(1) Generate inline" in final
    assert "*(1) HashAggregate" in final and "partial_count" in final
    scan = [line for line in final.split("\n") if "FileScan parquet" in line][0]
    assert "ADD_TS" not in scan and "Latitude" not in scan
