"""Column names, text formats and thresholds of dispatch call records."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 raw columns, in the order the source system exports them.
RAW_COLUMNS = [
    "CAD_EVNT_ID",
    "CREATE_DATE",
    "INCIDENT_DATE",
    "INCIDENT_TIME",
    "NYPD_PCT_CD",
    "BORO_NM",
    "PATRL_BORO_NM",
    "GEO_CD_X",
    "GEO_CD_Y",
    "RADIO_CODE",
    "TYP_DESC",
    "CIP_JOBS",
    "ADD_TS",
    "DISP_TS",
    "ARRIVD_TS",
    "CLOSNG_TS",
    "Latitude",
    "Longitude",
]

# The six columns the curation job derives, in output order.
DERIVED_COLUMNS = [
    "response_time_mins",
    "hour_of_day",
    "day_of_week",
    "is_night",
    "is_weekend",
    "slow_response",
]

CURATED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CURATED_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("response_time_mins", T.DoubleType(), True),
        T.StructField("hour_of_day", T.IntegerType(), True),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("is_night", T.IntegerType(), True),
        T.StructField("is_weekend", T.IntegerType(), True),
        T.StructField("slow_response", T.IntegerType(), True),
    ]
)

# Text formats of the date and time columns (Spark datetime patterns).
DATE_FORMAT = "MM/dd/yyyy"
TIME_FORMAT = "HH:mm:ss"
STAMP_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Columns parsed with each format.
DATE_COLUMNS = ["CREATE_DATE", "INCIDENT_DATE"]
TIME_COLUMNS = ["INCIDENT_TIME"]
STAMP_COLUMNS = ["ADD_TS", "DISP_TS", "ARRIVD_TS", "CLOSNG_TS"]

# Cleaning rules.
REQUIRED_COLUMNS = ["BORO_NM", "TYP_DESC", "INCIDENT_DATE"]
DISPATCH_COLUMN = "DISP_TS"
ARRIVAL_COLUMN = "ARRIVD_TS"
MIN_RESPONSE_MINS = 0  # exclusive lower bound
MAX_RESPONSE_MINS = 120  # exclusive upper bound

# Feature rules.
NIGHT_START_HOUR = 22  # night runs from this hour ...
NIGHT_END_HOUR = 6  # ... through the end of this hour
WEEKEND_DAYS = (1, 7)  # Sunday and Saturday in Spark's dayofweek
SLOW_RESPONSE_MINS = 10  # slower than this many minutes is slow

# Call attributes a model may use: nothing measured after dispatch.
MODEL_CATEGORICAL = ["BORO_NM", "TYP_DESC", "CIP_JOBS", "NYPD_PCT_CD", "PATRL_BORO_NM", "RADIO_CODE"]
MODEL_NUMERIC = ["hour_of_day", "day_of_week", "is_night", "is_weekend"]

# Message identity on the call topic.
MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]
