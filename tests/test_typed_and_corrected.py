"""Typed values, corrections, fair precinct comparison and summaries against plain Python."""

import collections
import datetime as dt
import math
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from dispatchlens.operators import models as MD
from dispatchlens.operators.features import curate, incident_month
from dispatchlens.operators.reports import precinct_slow_vs_expected, response_by_cip_class, response_by_cip_class_and_hour, response_by_hour
from dispatchlens.operators.typed import typed_incidents, typed_values, unread_values
from dispatchlens.plans import curation, feeds, streams
from dispatchlens.plans.incremental import curate_feed_files, monthly_summary, summarize_new_files
from dispatchlens.schema import RAW_COLUMNS
from dispatchlens.sources.tables import feed_lines, incidents_raw


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _date(text):
    for pattern, order in ((r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2)), (r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3))):
        if found := re.fullmatch(pattern, text, re.ASCII):
            try:
                return dt.date(*(int(found[i]) for i in order))
            except ValueError:
                return None


def _stamp(text):
    found = re.fullmatch(r"(\S+/\S+) (\d{1,2}):([0-5]\d):([0-5]\d) ([AP])M", text, re.ASCII | re.IGNORECASE)
    if found and _date(found[1]) and 1 <= int(found[2]) <= 12:
        hour = int(found[2]) % 12 + 12 * (found[5].upper() == "P")
        return dt.datetime.combine(_date(found[1]), dt.time(hour, int(found[3]), int(found[4])))


def _clock(text):
    found = re.fullmatch(r"(\d{1,2}):[0-5]\d:[0-5]\d", text, re.ASCII)
    return text.zfill(8) if found and int(found[1]) < 24 else None


def _typed(name, text):
    text = (text or "").strip(" ")
    if not text:
        return None
    if name in ("BORO_NM", "PATRL_BORO_NM", "TYP_DESC"):
        return text.upper()
    if name.endswith("_DATE"):
        return _date(text)
    if name.endswith("_TS"):
        return _stamp(text)
    if name == "INCIDENT_TIME":
        return _clock(text)
    if name.startswith("GEO_"):
        return int(text) if re.fullmatch(r"[0-9]{1,18}", text) else None
    if name in ("Latitude", "Longitude"):
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    return text


def test_typed_values_equal_a_plain_reader(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = incidents_raw(spark, f"{data_root}/odd")
    # Made up: spellings that the table may lack.
    odd = {"BORO_NM": " straße ", "INCIDENT_DATE": "2025-3-7", "INCIDENT_TIME": "7:05:00", "ADD_TS": "3/7/2025 1:05:00 pm", "DISP_TS": "03/07/2025 13:00:00 PM"}
    odd |= {"ARRIVD_TS": "03/07/2025 12:00:00 am", "GEO_CD_X": "1e5", "Latitude": "-1.5", "Longitude": ".5", "CLOSNG_TS": "02/30/2025 01:00:00 AM"}
    raw.union(spark.createDataFrame([tuple(odd.get(c) for c in RAW_COLUMNS)], raw.schema)).write.parquet(f"{folder}/incidents_raw.parquet")
    rows = incidents_raw(spark, folder).collect()
    want, unread = [], []
    for row in rows:
        typed = [_typed(c, row[c]) for c in RAW_COLUMNS]
        day, clock = typed[RAW_COLUMNS.index("INCIDENT_DATE")], typed[RAW_COLUMNS.index("INCIDENT_TIME")]
        want.append((*typed, dt.datetime.combine(day, dt.time.fromisoformat(clock)) if day and clock else None))
        unread += [(row.CAD_EVNT_ID, c, row[c].strip(" ")) for c, v in zip(RAW_COLUMNS, typed) if v is None and (row[c] or "").strip(" ")]
    assert sorted(map(str, want)) == sorted(map(str, _rows(curation.typed_incidents(spark, folder))))
    assert sorted(map(str, unread)) == sorted(map(str, _rows(spark.table("dispatch.unread_values"))))


def test_typed_values_are_read_by_code_that_the_jvm_compiles(spark):
    # Made up: noon, midnight, missing zeros, hours that no clock shows, and the first year.
    stamps = ["1/2/2025 7:05:09 pm", "01/02/2025 12:00:00 AM", "01/02/2025 12:00:00 PM", "01/02/2025 13:00:00 PM", "01/02/2025 0:10:00 AM", "02/30/2025 01:00:00 AM", "01/02/0000 01:00:00 AM"]
    raw = spark.createDataFrame([tuple(s if c == "ADD_TS" else None for c in RAW_COLUMNS) for s in stamps], ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    values = typed_values(raw)
    read = [r.t for r in values.select(F.col("typed.ADD_TS").cast("string").alias("t")).collect()]
    assert read == ["2025-01-02 19:05:09", "2025-01-02 00:00:00", "2025-01-02 12:00:00", None, None, None, "0000-01-02 01:00:00"]
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    for rows in (typed_incidents(values), unread_values(values)):
        stages = debug.codegenStringSeq(rows._jdf.queryExecution().executedPlan())
        assert stages.size() and max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


@pytest.mark.parametrize("copies", [1, 2])
def test_precincts_against_their_mix_of_calls(spark, data_root, copies):
    curated = curate(incidents_raw(spark, f"{data_root}/odd"))
    curated = curated if copies == 1 else curated.union(curated)
    rows, kinds = curated.collect(), collections.defaultdict(list)
    for row in rows:
        kinds[row.TYP_DESC, row.is_night, row.is_weekend].append(row.slow_response)
    want = collections.defaultdict(lambda: [0, 0, 0.0, 0.0])
    for row in rows:
        own = kinds[row.TYP_DESC, row.is_night, row.is_weekend]
        chance = sum(own) / len(own)
        for i, value in enumerate((1, row.slow_response, chance, chance * (1 - chance))):
            want[row.NYPD_PCT_CD][i] += value
    want.pop(None, None)
    found = precinct_slow_vs_expected(curated).collect()
    assert {r.NYPD_PCT_CD for r in found} == want.keys()
    for row in found:
        calls, slow, expected, variance = want[row.NYPD_PCT_CD]
        assert (row.total_incidents, row.slow_count) == (calls, slow)
        assert row.expected_slow == pytest.approx(expected) and row.expected_sd == pytest.approx(math.sqrt(variance), abs=1e-6)
        assert row.slow_ratio == (pytest.approx(slow / expected) if expected else None)


def test_class_and_hour_totals_add_up(spark, data_root):
    curated = curate(incidents_raw(spark, f"{data_root}/odd"))
    found = response_by_cip_class_and_hour(curated)
    assert _rows(found.groupBy("CIP_JOBS").agg(F.sum("total"))) == _rows(response_by_cip_class(curated).select("CIP_JOBS", "total_incidents"))
    assert _rows(found.groupBy("hour_of_day").agg(F.sum("total"))) == _rows(response_by_hour(curated).select("hour_of_day", "total"))


def test_monthly_summary_follows_files_as_they_land(spark, data_root):
    lines = feed_lines(spark, f"{data_root}/sf0.1")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/monthly"
    assert monthly_summary(spark, out).count() == 0
    for count in (len(names) // 2, len(names) // 2, len(names)):  # the second run finds nothing new
        landed = lines.where(F.col("file_name").isin(names[:count]))
        summarize_new_files(spark, landed, out)
        curated = curate_feed_files(landed).withColumn("month", incident_month()).where("month is not null")
        want = collections.defaultdict(list)
        for row in curated.select("month", "BORO_NM", "response_time_mins", "slow_response", "file_name").collect():
            want[row.month, row.BORO_NM].append((round(row.response_time_mins * 100), row.slow_response, row.file_name))
        expected = [
            (*key, len(own), (2 * sum(c for c, _, _ in own) + len(own)) // (2 * len(own)) / 100,
             (20000 * sum(s for _, s, _ in own) + len(own)) // (2 * len(own)) / 100, max(f for _, _, f in own))
            for key, own in want.items()
        ]
        assert _rows(monthly_summary(spark, out)) == sorted(expected)
    assert feeds.incremental_monthly_summary(spark, f"{data_root}/sf0.1").count() == len(expected)


def test_weekly_quality_counts_pairs(spark):
    day = dt.datetime(2025, 3, 5)
    calls = [(day, 0.2, 0), (day, 0.5, 1), (day, 0.5, 0), (day, 0.9, 1), (day + dt.timedelta(days=5), 0.4, 1)]
    table = spark.createDataFrame(calls, "broker_ts timestamp_ntz, slow_probability double, slow_response int")
    found = sorted(map(tuple, MD.weekly_quality(table).collect()))
    assert found == [(dt.date(2025, 3, 3), 4, 2, pytest.approx(2.1), 3.5 / 4), (dt.date(2025, 3, 10), 1, 1, 0.4, None)]


def test_weekly_quality_of_live_scores(spark, data_root):
    found = streams.weekly_prediction_quality(spark, f"{data_root}/sf0.01").collect()
    calls = sum(r.calls for r in found)
    assert calls == streams.stream_curate_messages(spark, f"{data_root}/sf0.01").count()
    assert sum(r.expected_slow for r in found) == pytest.approx(sum(r.slow_count for r in found), rel=0.15)
    judged = [r for r in found if r.auc is not None]
    assert sum(r.auc * r.calls for r in judged) / sum(r.calls for r in judged) > 0.66
