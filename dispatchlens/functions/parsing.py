"""Strict, time-zone-free parsing of the record's date and time text.

A value parses only when every field has exactly its digit count, the date
exists and nothing precedes or follows: a regular expression checks the
shape, then Spark's datetime parser reads the value.  Timestamps are read
with an explicit UTC zone appended, so epoch seconds, durations and the
derived wall-clock values are the same in every session time zone, and the
``try_`` parsers never raise in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlens.schema import DATE_FORMAT, STAMP_FORMAT

# Shapes of the three formats: MM/dd/yyyy, HH:mm:ss and MM/dd/yyyy hh:mm:ss a.
DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
TIME_SHAPE = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
STAMP_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def strict_date(c) -> Column:
    """``MM/dd/yyyy`` as a date, NULL when absent, malformed or impossible."""
    c = _col(c)
    return F.when(c.rlike(DATE_SHAPE), F.try_to_date(c, DATE_FORMAT))


def strict_hour(c) -> Column:
    """Hour 0-23 of ``HH:mm:ss`` text, NULL otherwise ('7:05:00', '24:00:00')."""
    c = _col(c)
    return F.when(c.rlike(TIME_SHAPE), F.substring(c, 1, 2).try_cast("int"))


def strict_stamp_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00 of ``MM/dd/yyyy hh:mm:ss a`` text read
    as UTC; NULL when the text does not parse strictly."""
    c = _col(c)
    utc = F.try_to_timestamp(F.concat(c, F.lit(" UTC")), F.lit(STAMP_FORMAT + " VV"))
    return F.when(c.rlike(STAMP_SHAPE), F.unix_seconds(utc))


def seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a timestamp without time zone (UTC wall clock)."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def strict_stamp_ntz(c) -> Column:
    """``MM/dd/yyyy hh:mm:ss a`` text as a timestamp without time zone."""
    return seconds_to_ntz(strict_stamp_seconds(c))


def seconds_between(start_seconds: Column, end_seconds: Column) -> Column:
    """Whole seconds from start to end, both given as epoch seconds."""
    return end_seconds - start_seconds


def strict_date_ts_ntz(date_col, time_col) -> Column:
    """Incident date and time of day combined as a timestamp without zone."""
    day = strict_date(date_col)
    t = _col(time_col)
    sod = (
        F.substring(t, 1, 2).try_cast("int") * 3600
        + F.substring(t, 4, 2).try_cast("int") * 60
        + F.substring(t, 7, 2).try_cast("int")
    )
    seconds = F.unix_date(day).cast("long") * F.lit(86400) + sod
    return F.when(day.isNotNull() & t.rlike(TIME_SHAPE), seconds_to_ntz(seconds))
