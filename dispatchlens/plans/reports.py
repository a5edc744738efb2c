"""Reports over the raw extract and the curated calls.

Each function reads ``incidents_raw`` from ``data_dir``; curated reports
curate it on the fly (a fused, shuffle-free stage) and aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.operators import dedup, demand, repeats
from dispatchlens.operators import reports as R
from dispatchlens.operators.cleaning import (
    FEATURE_PREVIEW_COLUMNS,
    PREVIEW_COLUMNS,
    drop_missing_required,
    filter_timestamps_present,
    preview_rows,
    select_columns,
)
from dispatchlens.operators.features import curate
from dispatchlens.sources.tables import incidents_raw


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_raw(spark, data_dir)


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate(incidents_raw(spark, data_dir))


# Warehouse reports over raw rows.


def volume_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw call volume per area, largest first."""
    return R.volume_by_borough(_raw(spark, data_dir))


def top_incident_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent incident types."""
    return R.top_incident_types(_raw(spark, data_dir))


def volume_by_hour_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call volume per two-character hour prefix of the time text."""
    return R.volume_by_hour_prefix(_raw(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows and missing area, type, arrival and dispatch counts."""
    return R.data_quality_summary(_raw(spark, data_dir))


def arrival_coverage_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with and without a recorded arrival, per area."""
    return R.arrival_coverage_by_borough(_raw(spark, data_dir))


def arrival_coverage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with and without a recorded arrival, per incident type."""
    return R.arrival_coverage_by_type(_raw(spark, data_dir))


def arrival_coverage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with and without a recorded arrival, per parsed hour."""
    return R.arrival_coverage_by_hour(_raw(spark, data_dir))


def volume_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily call volume (unparseable dates form the NULL day)."""
    return R.volume_by_date(_raw(spark, data_dir))


def volume_by_month_and_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly call volume per area."""
    return R.volume_by_month_and_borough(_raw(spark, data_dir))


def volume_by_borough_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call volume per area and parsed hour, for staffing by shift."""
    return R.volume_by_borough_and_hour(_raw(spark, data_dir))


def volume_by_type_and_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call volume per incident type and area."""
    return R.volume_by_type_and_borough(_raw(spark, data_dir))


def top_types_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent incident types within each area."""
    return R.top_types_per_borough(_raw(spark, data_dir))


def busiest_hour_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's busiest hour of day."""
    return R.busiest_hour_per_borough(_raw(spark, data_dir))


def rolling_7day_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls per area with a trailing seven-day total."""
    return R.rolling_7day_volume(_raw(spark, data_dir))


def geo_grid_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per 5000 x 5000 grid cell."""
    return R.geo_grid_volume(_raw(spark, data_dir))


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column, rows that are NULL, empty or only spaces."""
    return R.blank_profile(_raw(spark, data_dir))


def blank_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blank profile as one row per column."""
    return R.blank_profile_long(_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after the required-field rule and after curation."""
    return R.cleaning_audit(_raw(spark, data_dir))


def timestamp_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and unparseable values of each date or time column."""
    return R.timestamp_parse_failures(_raw(spark, data_dir))


def rejected_rows_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per first failed cleaning rule ('kept' for curated rows).
    The rejected rows are also stored, with their reason, as a side table."""
    from dispatchlens.plans.curation import rejected_rows_side_table

    rejected_rows_side_table(spark, data_dir)
    return R.rejected_rows_by_reason(_raw(spark, data_dir))


def dispatch_delay_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from call entry to dispatch per area."""
    return R.dispatch_delay_by_borough(_raw(spark, data_dir))


def borough_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored spelling of the area name with its normalized form."""
    return R.borough_spelling_variants(_raw(spark, data_dir))


def late_recorded_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls recorded more than a day after the incident date."""
    return R.late_recorded_incidents(_raw(spark, data_dir))


def approx_distinct_events_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct event ids per area next to the exact row count."""
    return R.approx_distinct_events_by_borough(_raw(spark, data_dir))


def preview_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten raw calls with id, date, time, area, type and position."""
    return preview_rows(select_columns(_raw(spark, data_dir), PREVIEW_COLUMNS), 10)


def required_fields_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw calls with area, type and incident date present (not NULL)."""
    return drop_missing_required(_raw(spark, data_dir))


def timestamped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with required fields and dispatch and arrival text."""
    return filter_timestamps_present(drop_missing_required(_raw(spark, data_dir)))


def incident_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every call with required fields."""
    return R.incident_calendar_features(_raw(spark, data_dir))


# Reports over curated calls.


def response_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, mean response and slow calls per area, slowest first."""
    return R.response_by_borough(_curated(spark, data_dir))


def response_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, mean response and percentage slow per hour of day."""
    return R.response_by_hour(_curated(spark, data_dir))


def slow_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated calls per value of the slow-response flag."""
    return R.slow_class_balance(_curated(spark, data_dir))


def response_by_borough_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response and percentage slow per area and hour."""
    return R.response_by_borough_and_hour(_curated(spark, data_dir))


def response_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response speed per incident type, slowest first."""
    return R.response_by_type(_curated(spark, data_dir))


def response_by_borough_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response speed per area and incident type."""
    return R.response_by_borough_and_type(_curated(spark, data_dir))


def response_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response speed per day of week."""
    return R.response_by_weekday(_curated(spark, data_dir))


def response_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-by-hour grid of calls and mean response."""
    return R.response_by_hour_and_weekday(_curated(spark, data_dir))


def night_weekend_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response speed by night/day and weekend/weekday."""
    return R.night_weekend_response(_curated(spark, data_dir))


def response_by_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response speed per precinct and patrol area."""
    return R.response_by_precinct(_curated(spark, data_dir))


def response_by_cip_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response speed per crime-in-progress class, fastest first."""
    return R.response_by_cip_class(_curated(spark, data_dir))


def precinct_rank_within_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precincts ranked within each area from slowest to fastest."""
    return R.precinct_rank_within_borough(_curated(spark, data_dir))


def monthly_slow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly calls, mean response and percentage slow."""
    return R.monthly_slow_trend(_curated(spark, data_dir))


def response_minutes_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response times in ten-minute bins with each bin's share."""
    return R.response_minutes_histogram(_curated(spark, data_dir))


def response_percentiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per area."""
    return R.response_percentiles_by_borough(_curated(spark, data_dir))


def approx_response_percentiles_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile per area."""
    return R.approx_response_percentiles_by_borough(_curated(spark, data_dir))


def curated_feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten curated calls with area, type and derived features."""
    return preview_rows(select_columns(_curated(spark, data_dir), FEATURE_PREVIEW_COLUMNS), 10)


def emergency_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dispatch and arrival times and response minutes."""
    return R.emergency_response_rows(_raw(spark, data_dir))


# Repetition in the raw extract.


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids in more than one row, with rows and distinct versions."""
    from dispatchlens.operators.dedup import duplicate_event_ids as build

    return build(_raw(spark, data_dir))


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and distinct event ids of the raw extract."""
    from dispatchlens.operators.dedup import duplicate_summary as build

    return build(_raw(spark, data_dir))


def latest_version_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per event id of the extract.

    The versions are also merged into the stored table of current versions for
    this source (newer versions replace older ones, new ids are inserted), which
    keeps ids of earlier extracts too."""
    from dispatchlens.operators.dedup import latest_version_per_event as build
    from dispatchlens.operators.dedup import merge_latest
    from dispatchlens.sources.landing import path_digest
    from dispatchlens.sources.store import store_and_publish
    from dispatchlens.sources.tables import table_path, work_root

    key = path_digest(table_path(data_dir, "incidents_raw"))
    root, table = f"{work_root(spark)}/dispatchlens/current_versions/{key}", f"dispatch.incidents_current_{key}"
    if not spark.catalog.tableExists(table):
        return store_and_publish(spark, build(_raw(spark, data_dir)), root, table)
    current = store_and_publish(spark, build(_raw(spark, data_dir)), f"{root}/extracts")
    store_and_publish(spark, merge_latest(spark.table(table), current), root, table)
    return current


def approx_heavy_hitter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident types with at least 2% of calls, from one mergeable sketch."""
    from pyspark.sql import functions as F

    from dispatchlens.functions.missing import is_present
    from dispatchlens.operators.heavy_hitters import heavy_hitters

    raw = _raw(spark, data_dir)
    values = raw.where(is_present("TYP_DESC")).select(F.col("TYP_DESC").alias("value"))
    return (
        heavy_hitters(values, support=0.02, error=0.0025)
        .select(F.col("value").alias("TYP_DESC"), "est_frequency")
        .orderBy(F.desc("est_frequency"), "TYP_DESC")
    )


def on_scene_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes on scene (arrival to closing) per incident type."""
    return R.on_scene_by_type(_raw(spark, data_dir))


def response_by_patrol_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, mean response and percentage slow per patrol area."""
    return R.response_by_patrol_area(_curated(spark, data_dir))


def response_by_radio_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls, mean response and percentage slow per radio call code."""
    return R.response_by_radio_code(_curated(spark, data_dir))


def volume_by_precinct_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw call volume per precinct and hour of day, for precinct shifts."""
    return R.volume_by_precinct_and_hour(_raw(spark, data_dir))


def response_by_cip_class_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response speed per crime-in-progress class and hour of day."""
    return R.response_by_cip_class_and_hour(_curated(spark, data_dir))


def precinct_slow_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow responses per precinct against what its kinds of calls let one expect."""
    return R.precinct_slow_vs_expected(_curated(spark, data_dir))


def record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that re-sent records changed, old and new."""
    return dedup.record_corrections(_raw(spark, data_dir))


def repeat_calls_for_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that return to the same place for the same reason within a week."""
    return repeats.repeat_calls(_raw(spark, data_dir))


# Demand for units.


def peak_open_calls_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most calls being handled at the same moment, per area and day."""
    return demand.peak_open_calls(_raw(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected calls per area and hour for the next four weeks, and a backtest of the last
    four."""
    return demand.forecast_calls(demand.calls_by_hour(_raw(spark, data_dir)).checkpoint())
