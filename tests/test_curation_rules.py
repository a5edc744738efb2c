"""Boundary rows for parsing, response time and calendar features."""

import pytest

from dispatchlens.operators.features import curate
from dispatchlens.operators.reports import cleaning_audit, rejected_rows_by_reason
from dispatchlens.schema import RAW_COLUMNS

BASE = dict(
    CAD_EVNT_ID="1",
    CREATE_DATE="01/08/2024",
    INCIDENT_DATE="01/08/2024",
    INCIDENT_TIME="10:00:00",
    NYPD_PCT_CD="5",
    BORO_NM="NORTHGATE",
    PATRL_BORO_NM="PATROL NORTHGATE NORTH",
    GEO_CD_X="1000",
    GEO_CD_Y="2000",
    RADIO_CODE="X10S",
    TYP_DESC="ALARM",
    CIP_JOBS="Critical",
    ADD_TS="01/08/2024 09:59:00 AM",
    DISP_TS="01/08/2024 10:00:00 AM",
    ARRIVD_TS="01/08/2024 10:05:00 AM",
    CLOSNG_TS="01/08/2024 11:00:00 AM",
    Latitude="41.1",
    Longitude="-72.1",
)


def rows(spark, changes):
    data = []
    for i, ch in enumerate(changes):
        r = dict(BASE, CAD_EVNT_ID=str(i), **ch)
        data.append(tuple(r[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(data, ", ".join(f"`{c}` string" for c in RAW_COLUMNS))


RESPONSE_CASES = [
    ("01/08/2024 10:00:00 AM", "01/08/2024 09:59:00 AM", None),
    ("01/08/2024 10:00:00 AM", "01/08/2024 10:00:00 AM", None),
    ("01/08/2024 10:00:00 AM", "01/08/2024 10:00:01 AM", (0.02, 0)),
    ("01/08/2024 10:00:00 AM", "01/08/2024 10:10:00 AM", (10.0, 0)),
    ("01/08/2024 10:00:00 AM", "01/08/2024 10:10:01 AM", (10.02, 1)),
    ("01/08/2024 10:00:00 AM", "01/08/2024 11:59:59 AM", (119.98, 1)),
    ("01/08/2024 10:00:00 AM", "01/08/2024 12:00:00 PM", None),
    ("01/08/2024 11:58:00 AM", "01/08/2024 12:03:00 PM", (5.0, 0)),
    ("12/31/2023 11:58:00 PM", "01/01/2024 12:03:00 AM", (5.0, 0)),
    ("03/10/2024 01:55:00 AM", "03/10/2024 03:05:00 AM", (70.0, 1)),
    ("01/08/2024 10:00:00 AM", "not recorded", None),
    ("01/08/2024 10:00:00 AM", "1/8/2024 10:05:00 AM", None),
    ("01/08/2024 10:00:00 AM", "", None),
    ("01/08/2024 10:00:00 AM", "02/30/2024 10:05:00 AM", None),
    ("01/08/2024 10:00:00 AM", "01/08/2024 10:05:00 am", None),
    ("01/08/2024 10:00:00 AM", " 01/08/2024 10:05:00 AM", None),
    ("01/08/2024 10:00:00 AM", "01/08/2024 00:05:00 AM", None),
    (None, "01/08/2024 10:05:00 AM", None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_response_time_rules(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = rows(spark, [dict(DISP_TS=d, ARRIVD_TS=a) for d, a, _ in RESPONSE_CASES])
        got = {r.CAD_EVNT_ID: (r.response_time_mins, r.slow_response) for r in curate(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = {str(i): w for i, (_, _, w) in enumerate(RESPONSE_CASES) if w is not None}
    assert got == want


TIME_CASES = [
    ("00:00:00", 0, 1),
    ("06:59:59", 6, 1),
    ("07:00:00", 7, 0),
    ("21:59:59", 21, 0),
    ("22:00:00", 22, 1),
    ("7:05:00", None, 0),
    ("24:00:00", None, 0),
    ("", None, 0),
    (None, None, 0),
    ("12:60:00", None, 0),
]

DATE_CASES = [
    ("01/05/2024", 6, 0),
    ("01/06/2024", 7, 1),
    ("01/07/2024", 1, 1),
    ("01/08/2024", 2, 0),
    ("02/29/2024", 5, 0),
    ("02/30/2024", None, 0),
    ("2024-01-08", None, 0),
    ("", None, 0),
]


def test_calendar_features(spark):
    df = rows(spark, [dict(INCIDENT_TIME=t) for t, _, _ in TIME_CASES])
    got = {r.CAD_EVNT_ID: (r.hour_of_day, r.is_night) for r in curate(df).collect()}
    assert got == {str(i): (h, n) for i, (_, h, n) in enumerate(TIME_CASES)}
    df = rows(spark, [dict(INCIDENT_DATE=d) for d, _, _ in DATE_CASES])
    got = {r.CAD_EVNT_ID: (r.day_of_week, r.is_weekend) for r in curate(df).collect()}
    assert got == {str(i): (d, w) for i, (_, d, w) in enumerate(DATE_CASES)}


def test_required_fields_and_repeats(spark):
    df = rows(
        spark,
        [
            dict(),
            dict(BORO_NM=None),
            dict(TYP_DESC=None),
            dict(INCIDENT_DATE=None),
            dict(BORO_NM=""),
            dict(BORO_NM=" "),
            dict(DISP_TS=""),
        ],
    )
    df = df.unionByName(df.limit(1))  # an exact repeat counts twice
    kept = sorted(r.CAD_EVNT_ID for r in curate(df).collect())
    assert kept == ["0", "0", "4", "5"]
    audit = cleaning_audit(df).first().asDict()
    assert audit == dict(before_rows=8, after_rows=5, rows_dropped=3, emergency_rows=4)
    reasons = {r.reason: r.rows for r in rejected_rows_by_reason(df).collect()}
    assert reasons == {"kept": 4, "missing_required": 3, "missing_timestamp": 1}


def test_empty_input(spark):
    df = rows(spark, []).limit(0)
    assert curate(df).count() == 0
    assert cleaning_audit(df).first().asDict() == dict(
        before_rows=0, after_rows=0, rows_dropped=0, emergency_rows=0
    )


def test_curated_schema(spark):
    from dispatchlens.schema import CURATED_SCHEMA

    out = curate(rows(spark, [dict()]))
    assert [(f.name, f.dataType) for f in out.schema.fields] == [
        (f.name, f.dataType) for f in CURATED_SCHEMA.fields
    ]
    assert out.first().asDict()["response_time_mins"] == 5.0
