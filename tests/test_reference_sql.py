"""Spark jobs against their DuckDB reference SQL over the shared tables."""

import duckdb
import pytest

from dispatchlens.plans import curation, feeds, reports, streams
from dispatchlens.plans.reference_sql import reference_sql

SQL = reference_sql()
ORDERED = {
    "response_by_borough", "response_by_hour", "response_by_type", "response_by_weekday",
    "response_by_cip_class", "response_by_cip_class_and_hour", "night_weekend_response", "response_percentiles_by_borough",
    "volume_by_borough", "top_incident_types", "volume_by_hour_prefix",
    "arrival_coverage_by_borough", "arrival_coverage_by_hour", "volume_by_date",
    "volume_by_month_and_borough", "volume_by_type_and_borough", "top_types_per_borough",
    "geo_grid_volume", "response_by_borough_and_hour", "response_by_borough_and_type",
    "response_by_hour_and_weekday", "response_by_precinct", "precinct_rank_within_borough",
    "monthly_slow_trend", "response_minutes_histogram", "dispatch_delay_by_borough",
    "busiest_hour_per_borough", "volume_by_borough_and_hour", "arrival_coverage_by_type",
    "borough_spelling_variants", "rejected_rows_by_reason", "landed_volume_by_borough",
    "on_scene_by_type", "response_by_patrol_area", "response_by_radio_code",
    "volume_by_precinct_and_hour", "rolling_7day_volume",
}


def _job(name):
    for module in (reports, curation, feeds, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("incidents_raw", "feed_lines", "feed_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _plain(row):
    return tuple(list(v) if isinstance(v, (list, tuple)) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    got = [_plain(tuple(r)) for r in _job(name)(spark, data_dir).collect()]
    want = [_plain(r) for r in _duck(data_dir, SQL[name])]
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
