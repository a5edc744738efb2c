"""Projection, header clean-up and the row filters of the cleaning job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.missing import is_present
from dispatchlens.schema import ARRIVAL_COLUMN, DISPATCH_COLUMN, REQUIRED_COLUMNS

# The raw columns shown by the preview of raw calls.
PREVIEW_COLUMNS = [
    "CAD_EVNT_ID",
    "INCIDENT_DATE",
    "INCIDENT_TIME",
    "BORO_NM",
    "TYP_DESC",
    "Latitude",
    "Longitude",
]

# The curated columns shown by the feature preview.
FEATURE_PREVIEW_COLUMNS = [
    "BORO_NM",
    "TYP_DESC",
    "hour_of_day",
    "day_of_week",
    "is_night",
    "is_weekend",
    "response_time_mins",
    "slow_response",
]


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in cols])


def normalize_name(name: str) -> str:
    """Strip outer white space, then delete every double quote."""
    return name.strip().replace('"', "")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns by :func:`normalize_name`; refuse duplicate results."""
    names = [normalize_name(c) for c in df.columns]
    seen: set[str] = set()
    dupes = sorted({n for n in names if n in seen or seen.add(n)})
    if dupes:
        raise ValueError(f"duplicate column names after normalization: {dupes}")
    return df.toDF(*names)


def drop_missing_required(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any required column is NULL; '' and spaces stay.

    Written as IS NOT NULL conjuncts (not ``na.drop``) so the rule reaches
    the Parquet scan as pushed filters."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)


def filter_timestamps_present(
    df: DataFrame, start: str = DISPATCH_COLUMN, end: str = ARRIVAL_COLUMN
) -> DataFrame:
    """Keep rows whose dispatch and arrival text are neither NULL nor ''."""
    return df.where(is_present(start) & is_present(end))


def filter_nonempty(df: DataFrame, col: str) -> DataFrame:
    return df.where(is_present(col))


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any n rows, as a sample for a visual check."""
    return df.limit(n)
