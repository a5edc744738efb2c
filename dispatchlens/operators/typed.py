"""Real dates, times and numbers from the extract's text, as an analyst would read them.

Curation reads timestamps strictly.  Here outer spaces, missing leading zeros and ISO
dates are forgiven, and names of areas and types get one spelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions import compute_once
from dispatchlens.schema import DATE_COLUMNS, RAW_COLUMNS, STAMP_COLUMNS

UPPER_COLUMNS = ["BORO_NM", "PATRL_BORO_NM", "TYP_DESC"]
GRID_COLUMNS = ["GEO_CD_X", "GEO_CD_Y"]
POSITION_COLUMNS = ["Latitude", "Longitude"]

DATE = "([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
CLOCK = "[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]"
STAMP = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} (0?[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"


def _whole(pattern: str) -> str:
    return f"^{pattern}\\z"


def padded(text: Column, pattern: str, length: int) -> Column:
    """Text of the given shape with its leading zeros, ``length`` characters in all; else NULL."""
    zeros = F.when(F.length(text) < length, F.regexp_replace(text, "(?<![0-9])([0-9])(?![0-9])", "0$1")).otherwise(text)
    return F.when(text.rlike(_whole(pattern)), zeros)


def _iso_day(text: Column) -> Column:
    return F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2), F.lit("-"), F.substring(text, 4, 2))


def read_date(text: Column) -> Column:
    """Padded ``MM/dd/yyyy`` or ``yyyy-MM-dd`` as a date; NULL if there is no such day."""
    return F.when(F.substring(text, 3, 1) == "/", _iso_day(text)).otherwise(text).try_cast("date")


def read_stamp(text: Column) -> Column:
    """Padded ``MM/dd/yyyy hh:mm:ss`` and AM or PM as a timestamp; NULL if there is no such day."""
    hour = F.substring(text, 12, 2)
    morning = F.concat(_iso_day(text), F.lit(" "), F.when(hour == "12", "00").otherwise(hour), F.substring(text, 14, 6))
    return F.timestamp_add("HOUR", F.when(F.upper(F.substring(text, 21, 1)) == "P", 12).otherwise(0), morning.try_cast("timestamp_ntz"))


def typed_values(raw: DataFrame) -> DataFrame:
    """One row per raw row: a struct ``text`` of trimmed values (empty ones NULL) and a
    struct ``typed`` of what could be read of them.

    Dates and times get their leading zeros in a step before they are read.  In one step, Spark
    generates a method of more than 8000 bytes of bytecode, which the JVM never compiles."""
    trimmed = raw.select(F.struct(*[F.nullif(F.trim(c), F.lit("")).alias(c) for c in RAW_COLUMNS]).alias("text"))
    value = {c: F.col(f"text.{c}") for c in RAW_COLUMNS}
    shapes = {c: (DATE, 10) for c in DATE_COLUMNS} | {c: (STAMP, 22) for c in STAMP_COLUMNS} | {"INCIDENT_TIME": (CLOCK, 8)}
    shaped = compute_once(trimmed, shaped=F.struct(*[padded(value[c], *shape).alias(c) for c, shape in shapes.items()]))
    ready = {c: F.col(f"shaped.{c}") for c in shapes}
    read = dict(value)
    read |= {c: F.upper(value[c]) for c in UPPER_COLUMNS}
    read |= {c: read_date(ready[c]) for c in DATE_COLUMNS}
    read |= {c: read_stamp(ready[c]) for c in STAMP_COLUMNS}
    read |= {c: F.when(value[c].rlike(_whole("[0-9]{1,18}")), value[c].try_cast("long")) for c in GRID_COLUMNS}
    read |= {c: F.when(value[c].rlike(_whole(r"-?[0-9]+(\.[0-9]+)?")), value[c].try_cast("double")) for c in POSITION_COLUMNS}
    read["INCIDENT_TIME"] = F.when(ready["INCIDENT_TIME"] < "24", ready["INCIDENT_TIME"])
    return compute_once(shaped, typed=F.struct(*[read[c].alias(c) for c in RAW_COLUMNS])).select("text", "typed")


def typed_incidents(values: DataFrame) -> DataFrame:
    """The typed columns, and INCIDENT_TS: the incident's date at its time of day."""
    day, clock = F.date_format("INCIDENT_DATE", "yyyy-MM-dd"), F.col("INCIDENT_TIME")
    return values.select("typed.*").withColumn("INCIDENT_TS", F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz"))


def unread_values(values: DataFrame) -> DataFrame:
    """Every value that is there but could not be read: CAD_EVNT_ID, column_name, value."""
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(f"typed.{c}").isNull(), F.col(f"text.{c}")).alias("value")) for c in RAW_COLUMNS
    ]
    return values.select("text.CAD_EVNT_ID", F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
