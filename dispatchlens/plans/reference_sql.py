"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is an independent statement of a report's result over the
tables registered as views under their own names (``incidents_raw``,
``feed_lines``).  Tests run them in DuckDB and compare with the Spark jobs;
DuckDB's own regular expressions and ``strptime`` give an independent check
of the strict parsing rules.
"""

from __future__ import annotations

_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y')::DATE END"
_HOUR = "CASE WHEN regexp_full_match({c}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN substr({c}, 1, 2)::INTEGER END"
_STAMP = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M') "
    "THEN epoch(try_strptime({c}, '%m/%d/%Y %I:%M:%S %p'))::BIGINT END"
)
_PRESENT = "({c} IS NOT NULL AND {c} <> '')"

RAW = (
    "CAD_EVNT_ID, CREATE_DATE, INCIDENT_DATE, INCIDENT_TIME, NYPD_PCT_CD, BORO_NM, PATRL_BORO_NM, "
    "GEO_CD_X, GEO_CD_Y, RADIO_CODE, TYP_DESC, CIP_JOBS, ADD_TS, DISP_TS, ARRIVD_TS, CLOSNG_TS, "
    "Latitude, Longitude"
)

# Curated calls: required fields, present and strictly parsed dispatch and
# arrival, response strictly between 0 and 120 minutes, six features.
CURATED_CTE = f"""
WITH _timed AS (
  SELECT *, {_STAMP.format(c='ARRIVD_TS')} - {_STAMP.format(c='DISP_TS')} AS _secs
  FROM incidents_raw
  WHERE BORO_NM IS NOT NULL AND TYP_DESC IS NOT NULL AND INCIDENT_DATE IS NOT NULL
    AND {_PRESENT.format(c='DISP_TS')} AND {_PRESENT.format(c='ARRIVD_TS')}
), _cents AS (
  SELECT *, (10 * _secs + 3) // 6 AS _c FROM _timed WHERE _secs > 0
), curated AS (
  SELECT {RAW},
    _c::DOUBLE / 100 AS response_time_mins,
    {_HOUR.format(c='INCIDENT_TIME')} AS hour_of_day,
    (dayofweek({_DATE.format(c='INCIDENT_DATE')}) + 1)::INTEGER AS day_of_week,
    CASE WHEN {_HOUR.format(c='INCIDENT_TIME')} >= 22 OR {_HOUR.format(c='INCIDENT_TIME')} <= 6 THEN 1 ELSE 0 END AS is_night,
    CASE WHEN dayofweek({_DATE.format(c='INCIDENT_DATE')}) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN _c > 1000 THEN 1 ELSE 0 END AS slow_response,
    _c
  FROM _cents WHERE _c < 12000
)
"""

_MEAN = "((2 * sum(_c) + count(*)) // (2 * count(*)))::DOUBLE / 100"
_PCT = "((20000 * sum(slow_response) + count(*)) // (2 * count(*)))::DOUBLE / 100"

CURATED_ROWS_SQL = CURATED_CTE + f"SELECT {RAW}, response_time_mins, hour_of_day, day_of_week, is_night, is_weekend, slow_response FROM curated"

RESPONSE_BY_BOROUGH_SQL = CURATED_CTE + f"""
SELECT BORO_NM, count(*) AS total_incidents, {_MEAN} AS avg_response_mins,
       sum(slow_response)::BIGINT AS slow_count
FROM curated WHERE BORO_NM IS NOT NULL GROUP BY BORO_NM
ORDER BY avg_response_mins DESC, BORO_NM
"""

RESPONSE_BY_HOUR_SQL = CURATED_CTE + f"""
SELECT hour_of_day, count(*) AS total, {_MEAN} AS avg_response, {_PCT} AS slow_pct
FROM curated GROUP BY hour_of_day ORDER BY hour_of_day NULLS FIRST
"""

SLOW_CLASS_BALANCE_SQL = CURATED_CTE + """
SELECT slow_response, count(*) AS count FROM curated GROUP BY slow_response
"""

RESPONSE_BY_TYPE_SQL = CURATED_CTE + f"""
SELECT TYP_DESC, count(*) AS total_incidents, {_MEAN} AS avg_response_mins, {_PCT} AS slow_pct
FROM curated GROUP BY TYP_DESC ORDER BY avg_response_mins DESC, TYP_DESC
"""

RESPONSE_BY_WEEKDAY_SQL = CURATED_CTE + f"""
SELECT day_of_week, count(*) AS total, {_MEAN} AS avg_response, {_PCT} AS slow_pct
FROM curated GROUP BY day_of_week ORDER BY day_of_week NULLS FIRST
"""

RESPONSE_BY_CIP_CLASS_SQL = CURATED_CTE + f"""
SELECT CIP_JOBS, count(*) AS total_incidents, {_MEAN} AS avg_response_mins, {_PCT} AS slow_pct
FROM curated GROUP BY CIP_JOBS ORDER BY avg_response_mins, CIP_JOBS NULLS FIRST
"""

RESPONSE_BY_CIP_CLASS_AND_HOUR_SQL = CURATED_CTE + f"""
SELECT CIP_JOBS, hour_of_day, count(*) AS total, {_MEAN} AS avg_response, {_PCT} AS slow_pct
FROM curated GROUP BY CIP_JOBS, hour_of_day ORDER BY CIP_JOBS NULLS FIRST, hour_of_day NULLS FIRST
"""

NIGHT_WEEKEND_RESPONSE_SQL = CURATED_CTE + f"""
SELECT is_night, is_weekend, count(*) AS total, {_MEAN} AS avg_response, {_PCT} AS slow_pct
FROM curated GROUP BY is_night, is_weekend ORDER BY is_night, is_weekend
"""

RESPONSE_PERCENTILES_BY_BOROUGH_SQL = CURATED_CTE + """
, ranked AS (
  SELECT BORO_NM, response_time_mins,
         row_number() OVER (PARTITION BY BORO_NM ORDER BY response_time_mins) AS r,
         count(*) OVER (PARTITION BY BORO_NM) AS n
  FROM curated WHERE BORO_NM IS NOT NULL
)
SELECT BORO_NM, max(n) AS total_incidents,
       min(CASE WHEN 10 * r >= 5 * n THEN response_time_mins END) AS p50_mins,
       min(CASE WHEN 10 * r >= 9 * n THEN response_time_mins END) AS p90_mins
FROM ranked GROUP BY BORO_NM ORDER BY p90_mins DESC, BORO_NM
"""

CLEANING_AUDIT_SQL = CURATED_CTE + """
SELECT (SELECT count(*) FROM incidents_raw) AS before_rows,
       (SELECT count(*) FROM incidents_raw WHERE BORO_NM IS NOT NULL AND TYP_DESC IS NOT NULL AND INCIDENT_DATE IS NOT NULL) AS after_rows,
       (SELECT count(*) FROM incidents_raw) - (SELECT count(*) FROM incidents_raw WHERE BORO_NM IS NOT NULL AND TYP_DESC IS NOT NULL AND INCIDENT_DATE IS NOT NULL) AS rows_dropped,
       (SELECT count(*) FROM curated) AS emergency_rows
"""

VOLUME_BY_BOROUGH_SQL = """
SELECT BORO_NM, count(*) AS total_incidents FROM incidents_raw
WHERE BORO_NM IS NOT NULL AND BORO_NM <> '' GROUP BY BORO_NM
ORDER BY total_incidents DESC, BORO_NM
"""

TOP_INCIDENT_TYPES_SQL = """
SELECT TYP_DESC, count(*) AS frequency FROM incidents_raw
WHERE TYP_DESC IS NOT NULL AND TYP_DESC <> '' GROUP BY TYP_DESC
ORDER BY frequency DESC, TYP_DESC LIMIT 10
"""

VOLUME_BY_HOUR_PREFIX_SQL = """
SELECT substr(INCIDENT_TIME, 1, 2) AS hour_of_day, count(*) AS incidents FROM incidents_raw
WHERE INCIDENT_TIME IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DATA_QUALITY_SUMMARY_SQL = """
SELECT count(*) AS total_rows,
  sum(CASE WHEN BORO_NM IS NULL OR BORO_NM = '' THEN 1 ELSE 0 END)::BIGINT AS null_borough,
  sum(CASE WHEN TYP_DESC IS NULL OR TYP_DESC = '' THEN 1 ELSE 0 END)::BIGINT AS null_type,
  sum(CASE WHEN ARRIVD_TS IS NULL OR ARRIVD_TS = '' THEN 1 ELSE 0 END)::BIGINT AS null_arrival,
  sum(CASE WHEN DISP_TS IS NULL OR DISP_TS = '' THEN 1 ELSE 0 END)::BIGINT AS null_dispatch
FROM incidents_raw
"""

ARRIVAL_COVERAGE_BY_BOROUGH_SQL = f"""
SELECT BORO_NM, count(*) AS total_incidents,
  sum(CASE WHEN {_PRESENT.format(c='ARRIVD_TS')} THEN 1 ELSE 0 END)::BIGINT AS has_arrival,
  sum(CASE WHEN {_PRESENT.format(c='ARRIVD_TS')} THEN 0 ELSE 1 END)::BIGINT AS missing_arrival
FROM incidents_raw WHERE {_PRESENT.format(c='BORO_NM')} GROUP BY BORO_NM
ORDER BY total_incidents DESC, BORO_NM
"""

ARRIVAL_COVERAGE_BY_HOUR_SQL = f"""
SELECT {_HOUR.format(c='INCIDENT_TIME')} AS hour_of_day, count(*) AS total_incidents,
  sum(CASE WHEN {_PRESENT.format(c='ARRIVD_TS')} THEN 1 ELSE 0 END)::BIGINT AS has_arrival,
  sum(CASE WHEN {_PRESENT.format(c='ARRIVD_TS')} THEN 0 ELSE 1 END)::BIGINT AS missing_arrival
FROM incidents_raw GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

VOLUME_BY_DATE_SQL = f"""
SELECT {_DATE.format(c='INCIDENT_DATE')} AS incident_date, count(*) AS incidents
FROM incidents_raw GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

VOLUME_BY_MONTH_AND_BOROUGH_SQL = f"""
SELECT strftime({_DATE.format(c='INCIDENT_DATE')}, '%Y-%m') AS month, BORO_NM, count(*) AS incidents
FROM incidents_raw
WHERE {_PRESENT.format(c='BORO_NM')} AND {_DATE.format(c='INCIDENT_DATE')} IS NOT NULL
GROUP BY 1, 2 ORDER BY month, incidents DESC, BORO_NM
"""

VOLUME_BY_TYPE_AND_BOROUGH_SQL = f"""
SELECT TYP_DESC, BORO_NM, count(*) AS incidents FROM incidents_raw
WHERE {_PRESENT.format(c='TYP_DESC')} AND {_PRESENT.format(c='BORO_NM')}
GROUP BY 1, 2 ORDER BY incidents DESC, TYP_DESC, BORO_NM
"""

TOP_TYPES_PER_BOROUGH_SQL = f"""
WITH pairs AS (
  SELECT BORO_NM, TYP_DESC, count(*) AS frequency FROM incidents_raw
  WHERE {_PRESENT.format(c='BORO_NM')} AND {_PRESENT.format(c='TYP_DESC')} GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY BORO_NM ORDER BY frequency DESC, TYP_DESC) AS type_rank FROM pairs
)
SELECT BORO_NM, type_rank::INTEGER AS type_rank, TYP_DESC, frequency FROM ranked
WHERE type_rank <= 3 ORDER BY BORO_NM, type_rank
"""

GEO_GRID_VOLUME_SQL = """
SELECT (GEO_CD_X::HUGEINT // 5000)::BIGINT AS cell_x, (GEO_CD_Y::HUGEINT // 5000)::BIGINT AS cell_y,
       count(*) AS incidents
FROM incidents_raw
WHERE regexp_full_match(GEO_CD_X, '[0-9]+') AND regexp_full_match(GEO_CD_Y, '[0-9]+')
GROUP BY 1, 2 ORDER BY incidents DESC, cell_x, cell_y
"""

DUPLICATE_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {RAW} FROM incidents_raw)) AS distinct_rows,
  count(DISTINCT CAD_EVNT_ID) AS distinct_event_ids,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {RAW} FROM incidents_raw)) AS repeated_rows
FROM incidents_raw
"""

TIMESTAMP_PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_PRESENT.format(c=c)}) AS present, "
    f"count(*) FILTER (WHERE {_PRESENT.format(c=c)} AND ({parse.format(c=c)}) IS NULL) AS unparseable "
    "FROM incidents_raw"
    for c, parse in [
        ("CREATE_DATE", _DATE),
        ("INCIDENT_DATE", _DATE),
        ("INCIDENT_TIME", _HOUR),
        ("ADD_TS", _STAMP),
        ("DISP_TS", _STAMP),
        ("ARRIVD_TS", _STAMP),
        ("CLOSNG_TS", _STAMP),
    ]
)


RESPONSE_BY_BOROUGH_AND_HOUR_SQL = CURATED_CTE + f"""
SELECT BORO_NM, hour_of_day, count(*) AS total, {_MEAN} AS avg_response, {_PCT} AS slow_pct
FROM curated GROUP BY BORO_NM, hour_of_day ORDER BY BORO_NM, hour_of_day NULLS FIRST
"""

RESPONSE_BY_BOROUGH_AND_TYPE_SQL = CURATED_CTE + f"""
SELECT BORO_NM, TYP_DESC, count(*) AS total_incidents, {_MEAN} AS avg_response_mins,
       sum(slow_response)::BIGINT AS slow_count
FROM curated GROUP BY BORO_NM, TYP_DESC ORDER BY BORO_NM, avg_response_mins DESC, TYP_DESC
"""

RESPONSE_BY_HOUR_AND_WEEKDAY_SQL = CURATED_CTE + f"""
SELECT day_of_week, hour_of_day, count(*) AS total, {_MEAN} AS avg_response,
       sum(slow_response)::BIGINT AS slow_count
FROM curated WHERE hour_of_day IS NOT NULL AND day_of_week IS NOT NULL
GROUP BY day_of_week, hour_of_day ORDER BY day_of_week, hour_of_day
"""

RESPONSE_BY_PRECINCT_SQL = CURATED_CTE + f"""
SELECT NYPD_PCT_CD, PATRL_BORO_NM, count(*) AS total_incidents, {_MEAN} AS avg_response_mins,
       sum(slow_response)::BIGINT AS slow_count
FROM curated WHERE NYPD_PCT_CD IS NOT NULL GROUP BY NYPD_PCT_CD, PATRL_BORO_NM
ORDER BY avg_response_mins DESC, NYPD_PCT_CD, PATRL_BORO_NM NULLS FIRST
"""

PRECINCT_RANK_WITHIN_BOROUGH_SQL = CURATED_CTE + f"""
, stats AS (
  SELECT BORO_NM, NYPD_PCT_CD, count(*) AS total_incidents, {_MEAN} AS avg_response_mins
  FROM curated WHERE NYPD_PCT_CD IS NOT NULL GROUP BY BORO_NM, NYPD_PCT_CD
)
SELECT *, (row_number() OVER (PARTITION BY BORO_NM ORDER BY avg_response_mins DESC, NYPD_PCT_CD))::INTEGER AS speed_rank
FROM stats ORDER BY BORO_NM, speed_rank
"""

MONTHLY_SLOW_TREND_SQL = CURATED_CTE + f"""
SELECT strftime({_DATE.format(c='INCIDENT_DATE')}, '%Y-%m') AS month, count(*) AS total,
       {_MEAN} AS avg_response, {_PCT} AS slow_pct
FROM curated WHERE {_DATE.format(c='INCIDENT_DATE')} IS NOT NULL GROUP BY 1 ORDER BY 1
"""

RESPONSE_MINUTES_HISTOGRAM_SQL = CURATED_CTE + """
, bins AS (SELECT (10 * (_c // 1000))::INTEGER AS bin_start_mins, count(*) AS incidents FROM curated GROUP BY 1)
SELECT bin_start_mins, incidents,
       ((20000 * incidents + (SELECT sum(incidents) FROM bins)) // (2 * (SELECT sum(incidents) FROM bins)))::DOUBLE / 100 AS share_pct
FROM bins ORDER BY bin_start_mins
"""

DISPATCH_DELAY_BY_BOROUGH_SQL = f"""
WITH d AS (
  SELECT BORO_NM, (10 * ({_STAMP.format(c='DISP_TS')} - {_STAMP.format(c='ADD_TS')}) + 3) // 6 AS _c
  FROM incidents_raw WHERE {_PRESENT.format(c='BORO_NM')}
), k AS (SELECT * FROM d WHERE _c > 0 AND _c < 12000)
SELECT BORO_NM, count(*) AS total_incidents, {_MEAN} AS avg_delay_mins,
       count(*) FILTER (WHERE _c > 500) AS over_5_count
FROM k GROUP BY BORO_NM ORDER BY avg_delay_mins DESC, BORO_NM
"""

BUSIEST_HOUR_PER_BOROUGH_SQL = f"""
WITH h AS (
  SELECT BORO_NM, {_HOUR.format(c='INCIDENT_TIME')} AS hr, count(*) AS n FROM incidents_raw
  WHERE {_PRESENT.format(c='BORO_NM')} AND {_HOUR.format(c='INCIDENT_TIME')} IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY BORO_NM ORDER BY n DESC, hr) AS k,
         sum(n) OVER (PARTITION BY BORO_NM) AS area_total FROM h
)
SELECT BORO_NM, hr AS busiest_hour, n AS incidents, area_total::BIGINT AS area_total FROM r WHERE k = 1 ORDER BY BORO_NM
"""

VOLUME_BY_BOROUGH_AND_HOUR_SQL = f"""
SELECT BORO_NM, {_HOUR.format(c='INCIDENT_TIME')} AS hour_of_day, count(*) AS incidents FROM incidents_raw
WHERE {_PRESENT.format(c='BORO_NM')} GROUP BY 1, 2 ORDER BY BORO_NM, hour_of_day NULLS FIRST
"""

ARRIVAL_COVERAGE_BY_TYPE_SQL = f"""
WITH t AS (
  SELECT TYP_DESC, count(*) AS total_incidents,
    sum(CASE WHEN {_PRESENT.format(c='ARRIVD_TS')} THEN 1 ELSE 0 END)::BIGINT AS has_arrival,
    sum(CASE WHEN {_PRESENT.format(c='ARRIVD_TS')} THEN 0 ELSE 1 END)::BIGINT AS missing_arrival
  FROM incidents_raw WHERE {_PRESENT.format(c='TYP_DESC')} GROUP BY TYP_DESC
)
SELECT *, ((20000 * missing_arrival + total_incidents) // (2 * total_incidents))::DOUBLE / 100 AS missing_pct
FROM t ORDER BY total_incidents DESC, TYP_DESC
"""

BLANK_PROFILE_SQL = "SELECT " + ", ".join(
    f"sum(CASE WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN 1 ELSE 0 END)::BIGINT AS {c}" for c in RAW.split(", ")
) + " FROM incidents_raw"

BLANK_PROFILE_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, sum(CASE WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN 1 ELSE 0 END)::BIGINT AS blank_count FROM incidents_raw"
    for c in RAW.split(", ")
)

REJECTED_ROWS_BY_REASON_SQL = f"""
WITH r AS (
  SELECT CASE
    WHEN BORO_NM IS NULL OR TYP_DESC IS NULL OR INCIDENT_DATE IS NULL THEN 'missing_required'
    WHEN NOT ({_PRESENT.format(c='DISP_TS')} AND {_PRESENT.format(c='ARRIVD_TS')}) THEN 'missing_timestamp'
    WHEN {_STAMP.format(c='DISP_TS')} IS NULL OR {_STAMP.format(c='ARRIVD_TS')} IS NULL THEN 'unparseable_timestamp'
    WHEN ({_STAMP.format(c='ARRIVD_TS')} - {_STAMP.format(c='DISP_TS')}) <= 0
      OR (10 * ({_STAMP.format(c='ARRIVD_TS')} - {_STAMP.format(c='DISP_TS')}) + 3) // 6 >= 12000 THEN 'out_of_range'
    ELSE 'kept' END AS reason
  FROM incidents_raw
)
SELECT reason, count(*) AS rows FROM r GROUP BY reason ORDER BY reason
"""

DUPLICATE_EVENT_IDS_SQL = f"""
WITH v AS (SELECT {RAW}, count(*) AS copies FROM incidents_raw GROUP BY ALL)
SELECT CAD_EVNT_ID, sum(copies)::BIGINT AS rows, count(*) AS versions FROM v
GROUP BY CAD_EVNT_ID HAVING sum(copies) >= 2 ORDER BY rows DESC, CAD_EVNT_ID
"""

BOROUGH_SPELLING_VARIANTS_SQL = """
WITH b AS (SELECT BORO_NM, count(*) AS rows FROM incidents_raw WHERE BORO_NM IS NOT NULL GROUP BY BORO_NM),
n AS (SELECT *, nullif(upper(regexp_replace(BORO_NM, '^\\s+|\\s+$', '', 'g')), '') AS normalized FROM b)
SELECT BORO_NM, rows, normalized, (normalized IS NULL OR normalized <> BORO_NM) AS is_variant FROM n ORDER BY BORO_NM
"""

LATE_RECORDED_INCIDENTS_SQL = f"""
WITH d AS (
  SELECT CAD_EVNT_ID, {_DATE.format(c='INCIDENT_DATE')} AS incident_date, {_DATE.format(c='CREATE_DATE')} AS create_date
  FROM incidents_raw
)
SELECT CAD_EVNT_ID, incident_date, create_date, (create_date - incident_date)::INTEGER AS days_late
FROM d WHERE incident_date IS NOT NULL AND create_date IS NOT NULL AND create_date - incident_date > 1
"""

REQUIRED_FIELDS_ROWS_SQL = f"""
SELECT {RAW} FROM incidents_raw WHERE BORO_NM IS NOT NULL AND TYP_DESC IS NOT NULL AND INCIDENT_DATE IS NOT NULL
"""

TIMESTAMPED_ROWS_SQL = f"""
SELECT {RAW} FROM incidents_raw WHERE BORO_NM IS NOT NULL AND TYP_DESC IS NOT NULL AND INCIDENT_DATE IS NOT NULL
  AND {_PRESENT.format(c='DISP_TS')} AND {_PRESENT.format(c='ARRIVD_TS')}
"""

INCIDENT_CALENDAR_FEATURES_SQL = f"""
SELECT CAD_EVNT_ID, {_HOUR.format(c='INCIDENT_TIME')} AS hour_of_day,
  (dayofweek({_DATE.format(c='INCIDENT_DATE')}) + 1)::INTEGER AS day_of_week,
  CASE WHEN {_HOUR.format(c='INCIDENT_TIME')} >= 22 OR {_HOUR.format(c='INCIDENT_TIME')} <= 6 THEN 1 ELSE 0 END AS is_night,
  CASE WHEN dayofweek({_DATE.format(c='INCIDENT_DATE')}) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM incidents_raw WHERE BORO_NM IS NOT NULL AND TYP_DESC IS NOT NULL AND INCIDENT_DATE IS NOT NULL
"""

EMERGENCY_RESPONSE_ROWS_SQL = CURATED_CTE.replace(
    "SELECT {RAW},".format(RAW=RAW), "SELECT {RAW}, try_strptime(DISP_TS, '%m/%d/%Y %I:%M:%S %p') AS _d, try_strptime(ARRIVD_TS, '%m/%d/%Y %I:%M:%S %p') AS _a,".format(RAW=RAW)
) + "SELECT CAD_EVNT_ID, _d AS dispatch_ts, _a AS arrival_ts, response_time_mins FROM curated"

CURATED_READBACK_COUNT_SQL = CURATED_CTE + "SELECT count(*) AS rows, 24 AS columns FROM curated"

LATEST_VERSION_PER_EVENT_SQL = f"""
WITH k AS (
  SELECT *, coalesce({_DATE.format(c='CREATE_DATE')}, DATE '0001-01-01') AS _created FROM incidents_raw
), r AS (
  SELECT *, row_number() OVER (PARTITION BY CAD_EVNT_ID ORDER BY _created DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in RAW.split(", "))}) AS _k FROM k
)
SELECT {RAW} FROM r WHERE _k = 1
"""

WAREHOUSE_EXTERNAL_TABLE_SQL = "SELECT " + ", ".join(
    f"nullif(string_split(line, ',')[{i + 1}], '\\N') AS {c}" for i, c in enumerate(RAW.split(", "))
) + " FROM feed_lines WHERE line_no > 1 AND line <> ''"

LANDED_VOLUME_BY_BOROUGH_SQL = f"""
WITH w AS ({WAREHOUSE_EXTERNAL_TABLE_SQL})
SELECT BORO_NM, count(*) AS total_incidents FROM w WHERE BORO_NM IS NOT NULL AND BORO_NM <> ''
GROUP BY BORO_NM ORDER BY total_incidents DESC, BORO_NM
"""

LANDED_DATA_QUALITY_SUMMARY_SQL = f"""
WITH w AS ({WAREHOUSE_EXTERNAL_TABLE_SQL})
SELECT count(*) AS total_rows,
  sum(CASE WHEN BORO_NM IS NULL OR BORO_NM = '' THEN 1 ELSE 0 END)::BIGINT AS null_borough,
  sum(CASE WHEN TYP_DESC IS NULL OR TYP_DESC = '' THEN 1 ELSE 0 END)::BIGINT AS null_type,
  sum(CASE WHEN ARRIVD_TS IS NULL OR ARRIVD_TS = '' THEN 1 ELSE 0 END)::BIGINT AS null_arrival,
  sum(CASE WHEN DISP_TS IS NULL OR DISP_TS = '' THEN 1 ELSE 0 END)::BIGINT AS null_dispatch
FROM w
"""


ON_SCENE_BY_TYPE_SQL = f"""
WITH d AS (
  SELECT TYP_DESC, (10 * ({_STAMP.format(c='CLOSNG_TS')} - {_STAMP.format(c='ARRIVD_TS')}) + 3) // 6 AS _c
  FROM incidents_raw WHERE {_PRESENT.format(c='TYP_DESC')}
), k AS (SELECT * FROM d WHERE _c > 0 AND _c < 144000)
SELECT TYP_DESC, count(*) AS total_incidents, {_MEAN} AS avg_on_scene_mins,
       count(*) FILTER (WHERE _c > 6000) AS over_60_count
FROM k GROUP BY TYP_DESC ORDER BY avg_on_scene_mins DESC, TYP_DESC
"""

RESPONSE_BY_PATROL_AREA_SQL = CURATED_CTE + f"""
SELECT PATRL_BORO_NM, count(*) AS total_incidents, {_MEAN} AS avg_response_mins, {_PCT} AS slow_pct
FROM curated GROUP BY PATRL_BORO_NM ORDER BY avg_response_mins DESC, PATRL_BORO_NM NULLS FIRST
"""


RESPONSE_BY_RADIO_CODE_SQL = CURATED_CTE + f"""
SELECT RADIO_CODE, count(*) AS total_incidents, {_MEAN} AS avg_response_mins, {_PCT} AS slow_pct
FROM curated GROUP BY RADIO_CODE ORDER BY avg_response_mins DESC, RADIO_CODE NULLS FIRST
"""

VOLUME_BY_PRECINCT_AND_HOUR_SQL = f"""
SELECT NYPD_PCT_CD, {_HOUR.format(c='INCIDENT_TIME')} AS hour_of_day, count(*) AS incidents
FROM incidents_raw WHERE NYPD_PCT_CD IS NOT NULL GROUP BY 1, 2
ORDER BY NYPD_PCT_CD, hour_of_day NULLS FIRST
"""


ROLLING_7DAY_VOLUME_SQL = f"""
WITH d AS (
  SELECT BORO_NM, {_DATE.format(c='INCIDENT_DATE')} AS incident_date, count(*) AS incidents
  FROM incidents_raw
  WHERE {_PRESENT.format(c='BORO_NM')} AND {_DATE.format(c='INCIDENT_DATE')} IS NOT NULL
  GROUP BY 1, 2
)
SELECT BORO_NM, incident_date, incidents,
  (sum(incidents) OVER (PARTITION BY BORO_NM ORDER BY incident_date
     RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS trailing_7d
FROM d ORDER BY BORO_NM, incident_date
"""

HEADER_NORMALIZATION_CHECK_SQL = """
WITH h AS (
  SELECT file_name,
    list_transform(string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ','),
                   lambda x: replace(regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '"', '')) AS header_names
  FROM feed_lines WHERE line_no = 1
)
SELECT file_name, header_names,
  header_names = ['CAD_EVNT_ID', 'CREATE_DATE', 'INCIDENT_DATE', 'INCIDENT_TIME', 'NYPD_PCT_CD',
                  'BORO_NM', 'PATRL_BORO_NM', 'GEO_CD_X', 'GEO_CD_Y', 'RADIO_CODE', 'TYP_DESC',
                  'CIP_JOBS', 'ADD_TS', 'DISP_TS', 'ARRIVD_TS', 'CLOSNG_TS', 'Latitude', 'Longitude']
    AS matches_expected,
  len(list_distinct(header_names)) < len(header_names) AS has_duplicates
FROM h
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, msg_offset, msg_key, msg_value, broker_ts FROM feed_messages
"""


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {
        "curate_incidents": CURATED_ROWS_SQL,
        "response_by_borough": RESPONSE_BY_BOROUGH_SQL,
        "response_by_hour": RESPONSE_BY_HOUR_SQL,
        "slow_class_balance": SLOW_CLASS_BALANCE_SQL,
        "response_by_type": RESPONSE_BY_TYPE_SQL,
        "response_by_weekday": RESPONSE_BY_WEEKDAY_SQL,
        "response_by_cip_class": RESPONSE_BY_CIP_CLASS_SQL,
        "response_by_cip_class_and_hour": RESPONSE_BY_CIP_CLASS_AND_HOUR_SQL,
        "night_weekend_response": NIGHT_WEEKEND_RESPONSE_SQL,
        "response_percentiles_by_borough": RESPONSE_PERCENTILES_BY_BOROUGH_SQL,
        "cleaning_audit": CLEANING_AUDIT_SQL,
        "volume_by_borough": VOLUME_BY_BOROUGH_SQL,
        "top_incident_types": TOP_INCIDENT_TYPES_SQL,
        "volume_by_hour_prefix": VOLUME_BY_HOUR_PREFIX_SQL,
        "data_quality_summary": DATA_QUALITY_SUMMARY_SQL,
        "arrival_coverage_by_borough": ARRIVAL_COVERAGE_BY_BOROUGH_SQL,
        "arrival_coverage_by_hour": ARRIVAL_COVERAGE_BY_HOUR_SQL,
        "volume_by_date": VOLUME_BY_DATE_SQL,
        "volume_by_month_and_borough": VOLUME_BY_MONTH_AND_BOROUGH_SQL,
        "volume_by_type_and_borough": VOLUME_BY_TYPE_AND_BOROUGH_SQL,
        "top_types_per_borough": TOP_TYPES_PER_BOROUGH_SQL,
        "geo_grid_volume": GEO_GRID_VOLUME_SQL,
        "duplicate_summary": DUPLICATE_SUMMARY_SQL,
        "timestamp_parse_failures": TIMESTAMP_PARSE_FAILURES_SQL,
        "response_by_borough_and_hour": RESPONSE_BY_BOROUGH_AND_HOUR_SQL,
        "response_by_borough_and_type": RESPONSE_BY_BOROUGH_AND_TYPE_SQL,
        "response_by_hour_and_weekday": RESPONSE_BY_HOUR_AND_WEEKDAY_SQL,
        "response_by_precinct": RESPONSE_BY_PRECINCT_SQL,
        "precinct_rank_within_borough": PRECINCT_RANK_WITHIN_BOROUGH_SQL,
        "monthly_slow_trend": MONTHLY_SLOW_TREND_SQL,
        "response_minutes_histogram": RESPONSE_MINUTES_HISTOGRAM_SQL,
        "dispatch_delay_by_borough": DISPATCH_DELAY_BY_BOROUGH_SQL,
        "busiest_hour_per_borough": BUSIEST_HOUR_PER_BOROUGH_SQL,
        "volume_by_borough_and_hour": VOLUME_BY_BOROUGH_AND_HOUR_SQL,
        "arrival_coverage_by_type": ARRIVAL_COVERAGE_BY_TYPE_SQL,
        "blank_profile": BLANK_PROFILE_SQL,
        "blank_profile_long": BLANK_PROFILE_LONG_SQL,
        "rejected_rows_by_reason": REJECTED_ROWS_BY_REASON_SQL,
        "duplicate_event_ids": DUPLICATE_EVENT_IDS_SQL,
        "borough_spelling_variants": BOROUGH_SPELLING_VARIANTS_SQL,
        "late_recorded_incidents": LATE_RECORDED_INCIDENTS_SQL,
        "required_fields_rows": REQUIRED_FIELDS_ROWS_SQL,
        "timestamped_rows": TIMESTAMPED_ROWS_SQL,
        "incident_calendar_features": INCIDENT_CALENDAR_FEATURES_SQL,
        "emergency_response_rows": EMERGENCY_RESPONSE_ROWS_SQL,
        "curated_readback_count": CURATED_READBACK_COUNT_SQL,
        "latest_version_per_event": LATEST_VERSION_PER_EVENT_SQL,
        "warehouse_external_table": WAREHOUSE_EXTERNAL_TABLE_SQL,
        "landed_volume_by_borough": LANDED_VOLUME_BY_BOROUGH_SQL,
        "landed_data_quality_summary": LANDED_DATA_QUALITY_SUMMARY_SQL,
        "on_scene_by_type": ON_SCENE_BY_TYPE_SQL,
        "response_by_patrol_area": RESPONSE_BY_PATROL_AREA_SQL,
        "response_by_radio_code": RESPONSE_BY_RADIO_CODE_SQL,
        "volume_by_precinct_and_hour": VOLUME_BY_PRECINCT_AND_HOUR_SQL,
        "rolling_7day_volume": ROLLING_7DAY_VOLUME_SQL,
        "header_normalization_check": HEADER_NORMALIZATION_CHECK_SQL,
        "stream_dedup_messages": STREAM_DEDUP_MESSAGES_SQL,
    }
