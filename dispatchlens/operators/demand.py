"""Demand for units: how many calls are open at once, and how many will come."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.missing import is_present
from dispatchlens.functions.parsing import seconds_to_ntz, strict_date, strict_hour, strict_stamp_seconds
from dispatchlens.operators.dedup import latest_version_per_event

DAY = 86400


def peak_open_calls(raw: DataFrame) -> DataFrame:
    """The most calls open at the same moment, per area and day.

    A call is open from the second of its dispatch up to the second of its closing, over
    as many days as that takes.  Starts and ends are first counted per second.  Then each
    day is swept by itself, from the number of calls that it takes over from the day
    before; that number comes from the days' totals, so no task sees all calls of an area.
    """
    calls = latest_version_per_event(raw).where(is_present("BORO_NM"))
    calls = calls.select("BORO_NM", strict_stamp_seconds("DISP_TS").alias("start"), strict_stamp_seconds("CLOSNG_TS").alias("end"))
    calls = calls.where(F.col("end") > F.col("start"))
    # A call that ends at midnight isn't open on the new day: its end belongs to the day before.
    start = F.struct(F.col("start").alias("second"), F.floor(F.col("start") / DAY).alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended"))
    end = F.struct(F.col("end").alias("second"), F.floor((F.col("end") - 1) / DAY).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended"))
    seconds = calls.select("BORO_NM", F.inline(F.array(start, end))).groupBy("BORO_NM", "day", "second")
    seconds = seconds.agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))

    sweep = Window.partitionBy("BORO_NM", "day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    seconds = seconds.withColumn("level", F.sum(F.col("started") - F.col("ended")).over(sweep))
    highest = F.max(F.struct("level", (-F.col("second")).alias("earliest"))).alias("highest")
    days = seconds.groupBy("BORO_NM", "day").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"), highest)

    by_day = Window.partitionBy("BORO_NM").orderBy("day")
    days = days.withColumn("after", F.sum(F.col("started") - F.col("ended")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    days = days.withColumn("carried", F.col("after") - F.col("started") + F.col("ended"))
    days = days.withColumn("next_day", F.lead("day").over(by_day))
    top = F.col("carried") + F.greatest(F.col("highest.level"), F.lit(0))
    at = F.when(F.col("highest.level") > 0, -F.col("highest.earliest")).otherwise(F.col("day") * DAY)
    busy = days.select("BORO_NM", "day", (F.col("carried") + F.col("started")).alias("open_calls"), top.alias("peak_calls"), at.alias("peak"))
    # Days on which calls stay open and none begins or ends.
    quiet = days.where((F.col("after") > 0) & (F.col("next_day") > F.col("day") + 1))
    quiet = quiet.select("BORO_NM", F.explode(F.sequence(F.col("day") + 1, F.col("next_day") - 1)).alias("day"), "after")
    quiet = quiet.select("BORO_NM", "day", F.col("after").alias("open_calls"), F.col("after").alias("peak_calls"), (F.col("day") * DAY).alias("peak"))
    return (
        busy.union(quiet)
        .select(
            "BORO_NM",
            F.date_from_unix_date(F.col("day").cast("int")).alias("open_date"),
            "open_calls",
            "peak_calls",
            seconds_to_ntz(F.col("peak")).alias("peak_at"),
        )
        .orderBy("BORO_NM", "open_date")
    )


#: Days ahead that are forecast, and the days before them that test the forecast.
AHEAD = 28
#: A forecast looks back over this many weeks at most.
WEEKS = 52
#: Calls that a weekday needs before its own rate counts half.
WEEKDAY_CALLS = 200


def calls_by_hour(raw: DataFrame) -> DataFrame:
    """Calls per area, date and hour of day."""
    timed = raw.select("BORO_NM", strict_date("INCIDENT_DATE").alias("day"), strict_hour("INCIDENT_TIME").alias("hour_of_day"))
    timed = timed.where(is_present("BORO_NM") & F.col("day").isNotNull() & F.col("hour_of_day").isNotNull())
    return timed.groupBy("BORO_NM", "day", "hour_of_day").agg(F.count(F.lit(1)).alias("calls"))


def _expected(grid: DataFrame, hourly: DataFrame, first: datetime.date, until: datetime.date) -> DataFrame:
    """Add ``expected_calls`` to areas, days and hours, learned from the days up to ``until``.

    An hour's mean over the last year of whole weeks, times the weekday's share.  Weekdays
    with few calls are drawn towards the mean of all.
    """
    known = (until - first).days + 1
    days = min(WEEKS, known // 7) * 7 or max(known, 1)
    past = hourly.where(F.col("day").between(until - datetime.timedelta(days=days - 1), until))
    hours = past.groupBy("BORO_NM", "hour_of_day").agg(F.sum("calls").alias("in_hour"))
    hours = hours.withColumn("in_all", F.sum("in_hour").over(Window.partitionBy("BORO_NM")))
    weekdays = past.groupBy("BORO_NM", F.dayofweek("day").alias("weekday")).agg(F.sum("calls").alias("on_weekday"))
    found = grid.withColumn("weekday", F.dayofweek("day")).join(hours, ["BORO_NM", "hour_of_day"], "left")
    found = found.join(weekdays, ["BORO_NM", "weekday"], "left")
    factor = (F.coalesce("on_weekday", F.lit(0)) + WEEKDAY_CALLS) / (F.col("in_all") / 7 + WEEKDAY_CALLS)
    expected = F.coalesce(F.col("in_hour") / days * factor, F.lit(0.0))
    return found.select("BORO_NM", "day", "hour_of_day", expected.alias("expected_calls"))


def forecast_calls(hourly: DataFrame) -> DataFrame:
    """Expected calls per area, date and hour for the next four weeks, and for the last
    four, where ``actual_calls`` tells how good the forecast is.

    ``hourly`` comes from ``calls_by_hour`` and is read several times.  The forecast for
    the last four weeks knows only the calls before them.  No calls give no rows.
    """
    first, last = hourly.agg(F.min("day"), F.max("day")).first()
    columns = ["BORO_NM", "forecast_date", "hour_of_day", "expected_calls", "actual_calls"]
    if last is None:
        return hourly.select("BORO_NM", "day", "hour_of_day", F.lit(0.0), "calls").toDF(*columns)
    parts = []
    for until in (last - datetime.timedelta(days=AHEAD), last):
        ahead = F.sequence(F.lit(until + datetime.timedelta(days=1)), F.lit(until + datetime.timedelta(days=AHEAD)))
        grid = hourly.select("BORO_NM").distinct().select("BORO_NM", F.explode(ahead).alias("day"))
        grid = grid.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
        parts.append(_expected(grid, hourly, first, until))
    actual = F.when(F.col("day") <= F.lit(last), F.coalesce("calls", F.lit(0)))
    return (
        parts[0]
        .union(parts[1])
        .join(hourly, ["BORO_NM", "day", "hour_of_day"], "left")
        .select("BORO_NM", "day", "hour_of_day", "expected_calls", actual)
        .toDF(*columns)
    )
