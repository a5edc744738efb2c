"""Reports without reference SQL, checked against brute-force pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from dispatchlens.operators import reports as R
from dispatchlens.operators.clustering import grid_points, kmeans_fixed_point
from dispatchlens.operators.features import curate
from dispatchlens.operators.heavy_hitters import heavy_hitters
from dispatchlens.schema import RAW_COLUMNS
from dispatchlens.sources.tables import incidents_raw

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    raw = incidents_raw(spark, d)
    return raw, raw.toPandas(), curate(raw).toPandas()


def _present(s):
    return s.notna() & (s != "")


def test_coverage_laws(tables, spark):
    raw, pdf, cur = tables
    vol = {r.BORO_NM: r.total_incidents for r in R.volume_by_borough(raw).collect()}
    dq = R.data_quality_summary(raw).first()
    assert sum(vol.values()) + dq.null_borough == len(pdf)
    for r in R.arrival_coverage_by_borough(raw).collect():
        assert r.has_arrival + r.missing_arrival == r.total_incidents == vol[r.BORO_NM]
    prof = R.blank_profile(raw).first()
    assert prof.BORO_NM >= dq.null_borough and prof.TYP_DESC >= dq.null_type
    hours = R.response_by_hour(curate(raw)).collect()
    assert sum(r.total for r in hours) == len(cur) == R.cleaning_audit(raw).first().emergency_rows


def test_exact_percentiles(tables, spark):
    raw, pdf, cur = tables
    got = {r.BORO_NM: (r.total_incidents, r.p50_mins, r.p90_mins) for r in
           R.response_percentiles_by_borough(curate(raw)).collect()}
    want = {}
    for b, g in cur[cur.BORO_NM.notna()].groupby("BORO_NM"):
        v = np.sort(g.response_time_mins.values)
        n = len(v)
        want[b] = (n, v[math.ceil(0.5 * n) - 1], v[math.ceil(0.9 * n) - 1])
    assert got == want
    approx = R.approx_response_percentiles_by_borough(curate(raw)).collect()
    for r in approx:
        v = np.sort(cur[cur.BORO_NM == r.BORO_NM].response_time_mins.values)
        n = len(v)
        for p, q in ((0.5, r.p50_mins), (0.9, r.p90_mins)):
            assert (v < q).sum() / n <= p + 0.01 and (v <= q).sum() / n >= p - 0.01


def _version_key(row):
    d = row["CREATE_DATE"]
    try:
        created = pd.to_datetime(d, format="%m/%d/%Y").toordinal() if isinstance(d, str) and len(d) == 10 else -1
    except ValueError:
        created = -1
    return (created, tuple((v is not None, v or "") for v in (row[c] for c in RAW_COLUMNS)))


def test_heavy_hitters(tables, spark):
    raw, pdf, _ = tables
    t = pdf.TYP_DESC[_present(pdf.TYP_DESC)]
    n = len(t)
    freq = t.value_counts()
    from pyspark.sql import functions as F

    values = raw.where((F.col("TYP_DESC").isNotNull()) & (F.col("TYP_DESC") != "")).select(
        F.col("TYP_DESC").alias("value")
    )
    got = {r.value: r.est_frequency for r in heavy_hitters(values.repartition(7), 0.02, 0.0025).collect()}
    for v, f in freq.items():
        if f >= 0.02 * n:
            assert v in got
        if f < 0.01 * n:
            assert v not in got
    for v, e in got.items():
        assert abs(e - freq[v]) <= 0.005 * n


def test_rolling_and_busiest(tables, spark):
    raw, pdf, _ = tables
    got = {(r.BORO_NM, r.incident_date): (r.incidents, r.trailing_7d) for r in R.rolling_7day_volume(raw).collect()}
    ok = _present(pdf.BORO_NM) & pdf.INCIDENT_DATE.str.fullmatch(r"\d{2}/\d{2}/\d{4}", na=False)
    sub = pdf[ok].copy()
    sub["d"] = pd.to_datetime(sub.INCIDENT_DATE, format="%m/%d/%Y", errors="coerce").dt.date
    sub = sub[sub.d.notna()]
    daily = sub.groupby(["BORO_NM", "d"]).size()
    for (b, d), n in daily.items():
        window = sum(daily.get((b, d - pd.Timedelta(days=k).to_pytimedelta()), 0) for k in range(7))
        assert got[(b, d)] == (n, window)
    assert len(got) == len(daily)


def test_kmeans_fixed_point(spark, data_root):
    raw = incidents_raw(spark, f"{data_root}/sf0.01")
    pts = grid_points(raw)
    centers, members = kmeans_fixed_point(pts, k=8)
    p = pts.toPandas()
    c = np.array(centers)
    d = ((p[["x", "y"]].values[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d.argmin(axis=1)
    assert len(centers) == 8 and min(members) > 0
    assert sum(members) == int(p.w.sum())
    for j in range(len(c)):
        m = p[own == j]
        assert np.isclose((m.x * m.w).sum() / m.w.sum(), c[j][0])
        assert np.isclose((m.y * m.w).sum() / m.w.sum(), c[j][1])
        assert int(m.w.sum()) == members[j]


def test_current_versions_rerun_is_stable(spark, data_root):
    from dispatchlens.plans.reports import latest_version_per_event as job

    d = f"{data_root}/odd"
    first = sorted(map(tuple, job(spark, d).collect()), key=str)
    second = sorted(map(tuple, job(spark, d).collect()), key=str)
    assert first == second


def test_approx_distinct_within_bounds(tables, spark):
    raw, pdf, _ = tables
    got = {r.BORO_NM: (r.total_incidents, r.approx_distinct_ids) for r in
           R.approx_distinct_events_by_borough(raw).collect()}
    sub = pdf[_present(pdf.BORO_NM)]
    for b, g in sub.groupby("BORO_NM"):
        total, est = got[b]
        exact = g.CAD_EVNT_ID.nunique()
        assert total == len(g) and est <= total
        assert abs(est - exact) <= 0.05 * exact


def test_small_aggregate_helpers(spark):
    from pyspark.sql import functions as F

    from dispatchlens.operators.aggregates import conditional_counts, grouped_count, row_count

    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3), (None, 4)], "k string, v int")
    assert row_count(df).first()[0] == 4
    assert sorted(map(tuple, grouped_count(df, ["k"]).collect()), key=str) == sorted(
        [("a", 2), ("b", 1), (None, 1)], key=str
    )
    got = conditional_counts(df, {"big": F.col("v") > 2, "null_v": F.col("v").isNull()}).first()
    assert (got.big, got.null_v) == (2, 1)
    empty = conditional_counts(df.limit(0), {"big": F.col("v") > 2}).first()
    assert empty.big is None
