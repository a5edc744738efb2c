"""Response time and calendar features: the curation job's derived columns.

All rules are column expressions, so curation is one fused scan-filter-project
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions import compute_once
from dispatchlens.functions.missing import flag
from dispatchlens.functions.parsing import seconds_between, strict_date, strict_hour, strict_stamp_seconds
from dispatchlens.functions.rounding import cents_to_double, half_up_cents
from dispatchlens.operators.cleaning import drop_missing_required, filter_timestamps_present
from dispatchlens.schema import (
    ARRIVAL_COLUMN,
    CURATED_COLUMNS,
    DISPATCH_COLUMN,
    MAX_RESPONSE_MINS,
    MIN_RESPONSE_MINS,
    NIGHT_END_HOUR,
    NIGHT_START_HOUR,
    RAW_COLUMNS,
    SLOW_RESPONSE_MINS,
    WEEKEND_DAYS,
)

CENTS = "_response_cents"


def response_cents(start: str = DISPATCH_COLUMN, end: str = ARRIVAL_COLUMN) -> Column:
    """Arrival minus dispatch in hundredths of a minute, rounded half up.

    NULL when either time does not parse strictly.  A difference of zero or
    less seconds gives zero or less, so the "more than 0 minutes" rule drops
    it, as rounding it to two places would.
    """
    seconds = seconds_between(strict_stamp_seconds(start), strict_stamp_seconds(end))
    return half_up_cents(seconds)


def with_response_time(
    df: DataFrame,
    start: str = DISPATCH_COLUMN,
    end: str = ARRIVAL_COLUMN,
    lo: int = MIN_RESPONSE_MINS,
    hi: int = MAX_RESPONSE_MINS,
) -> DataFrame:
    """Add ``response_time_mins`` and keep rows strictly between lo and hi
    minutes (after rounding to two places)."""
    cents = F.col(CENTS)
    return (
        compute_once(df, **{CENTS: response_cents(start, end)})
        .where((cents > F.lit(lo * 100)) & (cents < F.lit(hi * 100)))
        .withColumn("response_time_mins", cents_to_double(cents))
        .drop(CENTS)
    )


def with_response_cents(df: DataFrame) -> DataFrame:
    """Add the response in hundredths of a minute, parsed once per row."""
    return compute_once(df, **{CENTS: response_cents()})


def hour_of_day(col: str = "INCIDENT_TIME") -> Column:
    return strict_hour(col)


def day_of_week(col: str = "INCIDENT_DATE") -> Column:
    """Sunday 1 to Saturday 7, NULL for an unparseable date."""
    return F.dayofweek(strict_date(col))


def incident_month(col: str = "INCIDENT_DATE") -> Column:
    """``yyyy-MM`` of the incident date, NULL for an unparseable date."""
    return F.date_format(strict_date(col), "yyyy-MM")


def night_flag(hour: Column, start: int = NIGHT_START_HOUR, end: int = NIGHT_END_HOUR) -> Column:
    return flag((hour >= F.lit(start)) | (hour <= F.lit(end)))


def weekend_flag(day: Column, days=WEEKEND_DAYS) -> Column:
    return flag(day.isin(*days))


def slow_flag(minutes: Column, threshold: int = SLOW_RESPONSE_MINS) -> Column:
    return flag(minutes > F.lit(threshold))


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add hour_of_day, day_of_week, is_night and is_weekend."""
    return (
        compute_once(df, hour_of_day=hour_of_day(), day_of_week=day_of_week())
        .withColumn("is_night", night_flag(F.col("hour_of_day")))
        .withColumn("is_weekend", weekend_flag(F.col("day_of_week")))
    )


def curate(raw: DataFrame, keep=()) -> DataFrame:
    """The cleaning and feature job: 18 raw columns in, 24 curated out.

    Keeps rows with area, type and incident date present (NULL only is
    missing), dispatch and arrival text present, both parsing strictly, and a
    response strictly between 0 and 120 minutes; then derives the features.
    Columns named in ``keep`` (such as a source file or message identity)
    are carried in front of the curated columns.
    """
    df = drop_missing_required(raw.select(*keep, *RAW_COLUMNS))
    df = filter_timestamps_present(df)
    df = with_response_time(df)
    df = with_calendar_features(df)
    df = df.withColumn("slow_response", slow_flag(F.col("response_time_mins")))
    return df.select(*keep, *CURATED_COLUMNS)


def curated_predicate() -> Column:
    """True exactly for raw rows that survive curation; needs the response
    hundredths from :func:`with_response_cents` in the row."""
    cents = F.col(CENTS)
    required = F.col("BORO_NM").isNotNull() & F.col("TYP_DESC").isNotNull() & F.col(
        "INCIDENT_DATE"
    ).isNotNull()
    present = (
        F.col(DISPATCH_COLUMN).isNotNull()
        & (F.col(DISPATCH_COLUMN) != "")
        & F.col(ARRIVAL_COLUMN).isNotNull()
        & (F.col(ARRIVAL_COLUMN) != "")
    )
    in_range = (cents > F.lit(MIN_RESPONSE_MINS * 100)) & (cents < F.lit(MAX_RESPONSE_MINS * 100))
    return F.coalesce(required & present & in_range, F.lit(False))
