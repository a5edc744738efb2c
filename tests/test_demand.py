"""Open calls and demand forecasts against plain Python."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispatchlens.operators import demand
from dispatchlens.schema import RAW_COLUMNS
from dispatchlens.sources.tables import incidents_raw

RAW_DDL = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


def stamp(text):
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p") if text and len(text) == 22 else None
    except ValueError:
        return None


def peaks(rows):
    """Count the open calls at every start of a call and every midnight."""
    calls = collections.defaultdict(list)
    for row in rows:
        start, end = stamp(row.DISP_TS), stamp(row.CLOSNG_TS)
        if row.BORO_NM and start and end and end > start:
            calls[row.BORO_NM].append((start, end))
    out = []
    for area, own in calls.items():
        days = collections.defaultdict(list)
        for start, end in own:
            day = start.date()
            while dt.datetime.combine(day, dt.time()) < end:
                days[day].append((start, end))
                day += dt.timedelta(days=1)
        for day, found in days.items():
            moments = {max(start, dt.datetime.combine(day, dt.time())) for start, _ in found}
            moments.add(dt.datetime.combine(day, dt.time()))
            level = {m: sum(start <= m < end for start, end in found) for m in moments}
            top = max(level.values())
            out.append((area, day, len(found), top, min(m for m, n in level.items() if n == top)))
    return sorted(out)


def test_calls_over_several_days_and_at_midnight(spark):
    # Made up: one call over four days, one that ends and one that begins at midnight, and
    # one from before 1970.
    times = [
        ("03/01/2025 10:00:00 PM", "03/04/2025 06:00:00 AM"),
        ("03/01/2025 11:00:00 PM", "03/02/2025 12:00:00 AM"),
        ("03/04/2025 12:00:00 AM", "03/04/2025 12:00:01 AM"),
        ("12/31/1968 11:59:59 PM", "01/01/1969 12:00:01 AM"),
    ]
    rows = [{"CAD_EVNT_ID": str(i), "BORO_NM": "A", "DISP_TS": a, "CLOSNG_TS": b} for i, (a, b) in enumerate(times)]
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_DDL)
    got = [tuple(r) for r in demand.peak_open_calls(raw).collect()]
    assert got == peaks(raw.collect())
    assert [r[1].day for r in got] == [31, 1, 1, 2, 3, 4]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_covers_every_hour_and_beats_the_month_before(spark, data_root, scale):
    hourly = demand.calls_by_hour(incidents_raw(spark, f"{data_root}/{scale}")).checkpoint()
    counts = {(r.BORO_NM, r.day, r.hour_of_day): r.calls for r in hourly.collect()}
    last = max(day for _, day, _ in counts)
    month = dt.timedelta(days=28)
    found = demand.forecast_calls(hourly).collect()
    want = {(a, last + dt.timedelta(days=d), h) for a in {k[0] for k in counts} for d in range(-27, 29) for h in range(24)}
    assert len(found) == len(want) and {tuple(r)[:3] for r in found} == want
    error = naive = 0
    for area, day, hour, expected, actual in found:
        assert expected >= 0
        if day > last:
            assert actual is None
            continue
        assert actual == counts.get((area, day, hour), 0)
        error += (expected - actual) ** 2
        naive += (counts.get((area, day - month, hour), 0) - actual) ** 2
    assert error <= 0.6 * naive


def test_backtest_knows_no_later_call(spark, data_root):
    hourly = demand.calls_by_hour(incidents_raw(spark, f"{data_root}/sf0.001")).checkpoint()
    last = hourly.agg(F.max("day")).first()[0]
    before = last - dt.timedelta(days=28)
    # The same past, and many more calls since.
    busier = hourly.withColumn("calls", F.when(F.col("day") > before, F.col("calls") * 50).otherwise(F.col("calls")))
    past = F.col("forecast_date") <= last

    def forecast(calls):
        rows = demand.forecast_calls(calls).where(past).drop("actual_calls").collect()
        return sorted((r.BORO_NM, r.forecast_date, r.hour_of_day, round(r.expected_calls, 9)) for r in rows)

    assert forecast(hourly) == forecast(busier)
