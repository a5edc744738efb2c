"""Report builders: each takes raw or curated rows and returns a small
aggregate DataFrame with a deterministic order.

Raw-row reports group values exactly as stored (no trimming or case
folding).  Curated-row reports use exact half-up means and percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.missing import count_where, is_blank, is_null_or_empty, is_present
from dispatchlens.functions.parsing import strict_date, strict_hour
from dispatchlens.functions.rounding import cents_to_double, mean_from_cents, pct_half_up
from dispatchlens.operators.aggregates import (
    cents_of,
    rank_in_group,
    response_stats,
    top_n_per_group,
)
from dispatchlens.operators.features import curated_predicate
from dispatchlens.schema import REQUIRED_COLUMNS

# ---------------------------------------------------------------- raw rows


def volume_by_borough(raw: DataFrame) -> DataFrame:
    """Rows per non-empty area, largest first."""
    return (
        raw.where(is_present("BORO_NM"))
        .groupBy("BORO_NM")
        .agg(F.count(F.lit(1)).alias("total_incidents"))
        .orderBy(F.desc("total_incidents"), F.asc("BORO_NM"))
    )


def top_incident_types(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent non-empty incident types; ties by type."""
    return (
        raw.where(is_present("TYP_DESC"))
        .groupBy("TYP_DESC")
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.desc("frequency"), F.asc("TYP_DESC"))
        .limit(k)
    )


def volume_by_hour_prefix(raw: DataFrame) -> DataFrame:
    """Rows per first two characters of the time text ('' is a group)."""
    return (
        raw.where(F.col("INCIDENT_TIME").isNotNull())
        .groupBy(F.substring("INCIDENT_TIME", 1, 2).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.asc("hour_of_day"))
    )


def _arrival_counts(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_incidents"),
        count_where(is_present("ARRIVD_TS")).alias("has_arrival"),
        count_where(is_null_or_empty("ARRIVD_TS")).alias("missing_arrival"),
    )


def arrival_coverage_by_borough(raw: DataFrame) -> DataFrame:
    return _arrival_counts(raw.where(is_present("BORO_NM")), ["BORO_NM"]).orderBy(
        F.desc("total_incidents"), F.asc("BORO_NM")
    )


def arrival_coverage_by_type(raw: DataFrame) -> DataFrame:
    return (
        _arrival_counts(raw.where(is_present("TYP_DESC")), ["TYP_DESC"])
        .withColumn("missing_pct", pct_half_up("missing_arrival", "total_incidents"))
        .orderBy(F.desc("total_incidents"), F.asc("TYP_DESC"))
    )


def arrival_coverage_by_hour(raw: DataFrame) -> DataFrame:
    return _arrival_counts(
        raw.withColumn("hour_of_day", strict_hour("INCIDENT_TIME")), ["hour_of_day"]
    ).orderBy(F.asc_nulls_first("hour_of_day"))


def volume_by_date(raw: DataFrame) -> DataFrame:
    return (
        raw.groupBy(strict_date("INCIDENT_DATE").alias("incident_date"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.asc_nulls_first("incident_date"))
    )


def volume_by_month_and_borough(raw: DataFrame) -> DataFrame:
    d = strict_date("INCIDENT_DATE")
    return (
        raw.where(is_present("BORO_NM") & d.isNotNull())
        .groupBy(F.date_format(d, "yyyy-MM").alias("month"), "BORO_NM")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.asc("month"), F.desc("incidents"), F.asc("BORO_NM"))
    )


def volume_by_borough_and_hour(raw: DataFrame) -> DataFrame:
    return (
        raw.where(is_present("BORO_NM"))
        .groupBy("BORO_NM", strict_hour("INCIDENT_TIME").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.asc("BORO_NM"), F.asc_nulls_first("hour_of_day"))
    )


def volume_by_type_and_borough(raw: DataFrame) -> DataFrame:
    return (
        raw.where(is_present("TYP_DESC") & is_present("BORO_NM"))
        .groupBy("TYP_DESC", "BORO_NM")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.desc("incidents"), F.asc("TYP_DESC"), F.asc("BORO_NM"))
    )


def top_types_per_borough(raw: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent types within each area (aggregate first, then a
    window over the small per-pair counts)."""
    pairs = (
        raw.where(is_present("BORO_NM") & is_present("TYP_DESC"))
        .groupBy("BORO_NM", "TYP_DESC")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    ranked = top_n_per_group(
        pairs, ["BORO_NM"], [F.desc("frequency"), F.asc("TYP_DESC")], k, "type_rank"
    )
    return ranked.select("BORO_NM", "type_rank", "TYP_DESC", "frequency").orderBy(
        "BORO_NM", "type_rank"
    )


def busiest_hour_per_borough(raw: DataFrame) -> DataFrame:
    """Per area the hour with most calls (earliest on a tie) and its count."""
    hours = (
        raw.where(is_present("BORO_NM"))
        .withColumn("_h", strict_hour("INCIDENT_TIME"))
        .where(F.col("_h").isNotNull())
        .groupBy("BORO_NM", "_h")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # max of (count, -hour) picks the most calls, then the earliest hour
    best = F.max(F.struct(F.col("_n"), (-F.col("_h")).alias("_neg_h")))
    return (
        hours.groupBy("BORO_NM")
        .agg(best.alias("_best"), F.sum("_n").cast("long").alias("area_total"))
        .select(
            "BORO_NM",
            (-F.col("_best._neg_h")).cast("int").alias("busiest_hour"),
            F.col("_best._n").alias("incidents"),
            "area_total",
        )
        .orderBy("BORO_NM")
    )


def rolling_7day_volume(raw: DataFrame) -> DataFrame:
    """Daily rows per area with a trailing seven-calendar-day total.

    The window runs over the per-day counts (one row per area and day), so
    its partitions stay small whatever the raw volume.
    """
    d = strict_date("INCIDENT_DATE")
    daily = (
        raw.where(is_present("BORO_NM") & d.isNotNull())
        .groupBy("BORO_NM", d.alias("incident_date"))
        .agg(F.count(F.lit(1)).alias("incidents"))
    )
    w = (
        Window.partitionBy("BORO_NM")
        .orderBy(F.unix_date("incident_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("trailing_7d", F.sum("incidents").over(w).cast("long")).orderBy(
        "BORO_NM", "incident_date"
    )


DIGITS = r"^[0-9]+\z"


def geo_grid_volume(raw: DataFrame, cell: int = 5000) -> DataFrame:
    ok = F.col("GEO_CD_X").rlike(DIGITS) & F.col("GEO_CD_Y").rlike(DIGITS)
    x = F.col("GEO_CD_X").try_cast("decimal(38,0)")
    y = F.col("GEO_CD_Y").try_cast("decimal(38,0)")
    return (
        raw.where(ok)
        .groupBy(
            F.floor(x / F.lit(cell)).cast("long").alias("cell_x"),
            F.floor(y / F.lit(cell)).cast("long").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.desc("incidents"), "cell_x", "cell_y")
    )


def data_quality_summary(raw: DataFrame) -> DataFrame:
    """Total rows and NULL-or-'' counts of area, type, arrival, dispatch."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(is_null_or_empty("BORO_NM")).alias("null_borough"),
        count_where(is_null_or_empty("TYP_DESC")).alias("null_type"),
        count_where(is_null_or_empty("ARRIVD_TS")).alias("null_arrival"),
        count_where(is_null_or_empty("DISP_TS")).alias("null_dispatch"),
    )


def blank_profile(raw: DataFrame, columns=None) -> DataFrame:
    """One row: per column the rows that are NULL, empty or only spaces."""
    cols = list(columns or raw.columns)
    return raw.agg(*[count_where(is_blank(F.col(f"`{c}`"))).alias(c) for c in cols])


def blank_profile_long(raw: DataFrame, columns=None) -> DataFrame:
    """The blank profile as one row per column."""
    cols = list(columns or raw.columns)
    wide = blank_profile(raw, cols)
    return wide.unpivot([], [f"`{c}`" for c in cols], "column_name", "blank_count")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Row counts through cleaning, in one pass over the raw rows."""
    required = F.lit(True)
    for c in REQUIRED_COLUMNS:
        required = required & F.col(c).isNotNull()
    from dispatchlens.operators.features import with_response_cents

    return with_response_cents(raw).agg(
        F.count(F.lit(1)).alias("before_rows"),
        F.count_if(required).alias("after_rows"),
        F.count_if(curated_predicate()).alias("emergency_rows"),
    ).select(
        "before_rows",
        "after_rows",
        (F.col("before_rows") - F.col("after_rows")).alias("rows_dropped"),
        "emergency_rows",
    )


def timestamp_parse_failures(raw: DataFrame) -> DataFrame:
    """Per date or time column: present values and those that fail to parse."""
    from dispatchlens.functions.parsing import strict_stamp_seconds

    checks = [
        ("CREATE_DATE", strict_date),
        ("INCIDENT_DATE", strict_date),
        ("INCIDENT_TIME", strict_hour),
        ("ADD_TS", strict_stamp_seconds),
        ("DISP_TS", strict_stamp_seconds),
        ("ARRIVD_TS", strict_stamp_seconds),
        ("CLOSNG_TS", strict_stamp_seconds),
    ]
    aggs = []
    for c, parse in checks:
        aggs.append(F.count_if(is_present(c)).alias(f"p_{c}"))
        aggs.append(F.count_if(is_present(c) & parse(c).isNull()).alias(f"u_{c}"))
    wide = raw.agg(*aggs)
    stack = ", ".join(f"'{c}', p_{c}, u_{c}" for c, _ in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (column_name, present, unparseable)")


def rejected_reason():
    """The first cleaning rule a raw row fails, or 'kept'.  Needs the
    response hundredths added by ``features.with_response_cents``."""
    from dispatchlens.functions.parsing import strict_stamp_seconds
    from dispatchlens.operators.features import CENTS

    required = F.col("BORO_NM").isNull() | F.col("TYP_DESC").isNull() | F.col("INCIDENT_DATE").isNull()
    missing_ts = is_null_or_empty("DISP_TS") | is_null_or_empty("ARRIVD_TS")
    unparseable = strict_stamp_seconds("DISP_TS").isNull() | strict_stamp_seconds("ARRIVD_TS").isNull()
    cents = F.col(CENTS)
    in_range = (cents > F.lit(0)) & (cents < F.lit(12000))
    return (
        F.when(required, "missing_required")
        .when(missing_ts, "missing_timestamp")
        .when(unparseable, "unparseable_timestamp")
        .when(~in_range, "out_of_range")
        .otherwise("kept")
    )


def rejected_rows_by_reason(raw: DataFrame) -> DataFrame:
    from dispatchlens.operators.features import with_response_cents

    return (
        with_response_cents(raw)
        .groupBy(rejected_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("reason")
    )


def dispatch_delay_by_borough(raw: DataFrame) -> DataFrame:
    """Minutes from call entry to dispatch per area (0 < delay < 120)."""
    from dispatchlens.functions.parsing import seconds_between, strict_stamp_ntz
    from dispatchlens.functions.rounding import half_up_cents, mean_from_cents

    from dispatchlens.functions import compute_once

    secs = seconds_between(strict_stamp_ntz("ADD_TS"), strict_stamp_ntz("DISP_TS"))
    return (
        compute_once(raw.where(is_present("BORO_NM")), _c=half_up_cents(secs))
        .where((F.col("_c") > 0) & (F.col("_c") < 12000))
        .groupBy("BORO_NM")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.sum("_c").alias("_cents"),
            F.count_if(F.col("_c") > 500).alias("over_5_count"),
        )
        .select(
            "BORO_NM",
            "total_incidents",
            mean_from_cents("_cents", "total_incidents").alias("avg_delay_mins"),
            "over_5_count",
        )
        .orderBy(F.desc("avg_delay_mins"), "BORO_NM")
    )


def borough_spelling_variants(raw: DataFrame) -> DataFrame:
    norm = F.upper(F.regexp_replace(F.col("BORO_NM"), r"^\s+|\s+$", ""))
    return (
        raw.where(F.col("BORO_NM").isNotNull())
        .groupBy("BORO_NM")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.nullif(norm, F.lit("")))
        .withColumn(
            "is_variant",
            F.col("normalized").isNull() | (F.col("normalized") != F.col("BORO_NM")),
        )
        .orderBy("BORO_NM")
    )


def late_recorded_incidents(raw: DataFrame, min_days: int = 1) -> DataFrame:
    inc = strict_date("INCIDENT_DATE")
    cre = strict_date("CREATE_DATE")
    return (
        raw.select(
            "CAD_EVNT_ID",
            inc.alias("incident_date"),
            cre.alias("create_date"),
        )
        .withColumn("days_late", F.datediff("create_date", "incident_date").cast("int"))
        .where(F.col("days_late") > F.lit(min_days))
    )


def approx_distinct_events_by_borough(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per area, capped by the rows."""
    return (
        raw.where(is_present("BORO_NM"))
        .groupBy("BORO_NM")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.approx_count_distinct("CAD_EVNT_ID", rsd).alias("_est"),
        )
        .select(
            "BORO_NM",
            "total_incidents",
            F.least(F.col("_est"), F.col("total_incidents")).cast("long").alias("approx_distinct_ids"),
        )
        .orderBy(F.desc("total_incidents"), "BORO_NM")
    )


def incident_calendar_features(raw: DataFrame) -> DataFrame:
    from dispatchlens.operators.cleaning import drop_missing_required
    from dispatchlens.operators.features import with_calendar_features

    return with_calendar_features(drop_missing_required(raw)).select(
        "CAD_EVNT_ID", "hour_of_day", "day_of_week", "is_night", "is_weekend"
    )


# ------------------------------------------------------------ curated rows


def response_by_borough(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated.where(F.col("BORO_NM").isNotNull()),
        ["BORO_NM"],
        total="total_incidents",
        avg="avg_response_mins",
        slow_count="slow_count",
    ).orderBy(F.desc("avg_response_mins"), F.asc("BORO_NM"))


def response_by_hour(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated, ["hour_of_day"], total="total", avg="avg_response", slow_pct="slow_pct"
    ).orderBy(F.asc_nulls_first("hour_of_day"))


def slow_class_balance(curated: DataFrame) -> DataFrame:
    return curated.groupBy("slow_response").agg(F.count(F.lit(1)).alias("count"))


def long_form(report: DataFrame, name: str, group: str) -> DataFrame:
    """A grouped report as one row per group and measure: report, group_value (as
    text), measure and value."""
    measures = [c for c in report.columns if c != group]
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return report.select(F.lit(name).alias("report"), F.col(group).cast("string").alias("group_value"), F.inline(pairs))


def month_over_month(curated: DataFrame, month: str, previous: str) -> DataFrame:
    """Response speed per area in ``month`` beside ``previous``, the largest slowdown first.

    ``curated`` has a column ``incident_month``; only its two months are read.
    """
    two = curated.where(F.col("incident_month").isin(month, previous))
    now = F.col("incident_month") == month
    cents = cents_of()
    sums = two.groupBy("BORO_NM").agg(
        F.count_if(now).alias("total"),
        F.count_if(~now).alias("prev_total"),
        F.sum(F.when(now, cents)).alias("cents"),
        F.sum(F.when(~now, cents)).alias("prev_cents"),
    )

    def mean(total: str, part: str):
        return F.when(F.col(part) > 0, mean_from_cents(total, part))

    means = sums.withColumn("avg_response", mean("cents", "total")).withColumn("prev_avg_response", mean("prev_cents", "prev_total"))
    change = F.round((F.col("avg_response") - F.col("prev_avg_response")) * 100) / 100
    return means.select(
        F.lit(month).alias("month"), "BORO_NM", "total", "prev_total", "avg_response", "prev_avg_response", change.alias("change_mins")
    ).orderBy(F.desc_nulls_last("change_mins"), "BORO_NM")


def response_by_borough_and_hour(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated, ["BORO_NM", "hour_of_day"], total="total", avg="avg_response", slow_pct="slow_pct"
    ).orderBy(F.asc("BORO_NM"), F.asc_nulls_first("hour_of_day"))


def response_by_cip_class_and_hour(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated, ["CIP_JOBS", "hour_of_day"], total="total", avg="avg_response", slow_pct="slow_pct"
    ).orderBy(F.asc_nulls_first("CIP_JOBS"), F.asc_nulls_first("hour_of_day"))


def precinct_slow_vs_expected(curated: DataFrame) -> DataFrame:
    """Slow responses per precinct beside those that its mix of calls lets one expect.

    A call's chance of being slow is the share among all calls of its type at such a time
    (night or day, weekend or weekday).  Calls are counted per precinct and kind of call
    first; everything else works on those counts.
    """
    kind = ["TYP_DESC", "is_night", "is_weekend"]
    counts = curated.groupBy("NYPD_PCT_CD", *kind).agg(F.count(F.lit(1)).alias("calls"), F.sum("slow_response").alias("slow"))
    everywhere = Window.partitionBy(*kind)
    chance = F.sum("slow").over(everywhere) / F.sum("calls").over(everywhere)
    counts = counts.withColumn("chance", chance).where(F.col("NYPD_PCT_CD").isNotNull())
    found = counts.groupBy("NYPD_PCT_CD").agg(
        F.sum("calls").alias("total_incidents"),
        F.sum("slow").cast("long").alias("slow_count"),
        F.sum(F.col("calls") * F.col("chance")).alias("expected_slow"),
        F.sqrt(F.sum(F.col("calls") * F.col("chance") * (1 - F.col("chance")))).alias("expected_sd"),
    )
    return found.withColumn("slow_ratio", F.when(F.col("expected_slow") > 0, F.col("slow_count") / F.col("expected_slow")))


def response_by_type(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated, ["TYP_DESC"], total="total_incidents", avg="avg_response_mins", slow_pct="slow_pct"
    ).orderBy(F.desc("avg_response_mins"), F.asc("TYP_DESC"))


def response_by_borough_and_type(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated,
        ["BORO_NM", "TYP_DESC"],
        total="total_incidents",
        avg="avg_response_mins",
        slow_count="slow_count",
    ).orderBy(F.asc("BORO_NM"), F.desc("avg_response_mins"), F.asc("TYP_DESC"))


def response_by_weekday(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated, ["day_of_week"], total="total", avg="avg_response", slow_pct="slow_pct"
    ).orderBy(F.asc_nulls_first("day_of_week"))


def response_by_hour_and_weekday(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated.where(F.col("hour_of_day").isNotNull() & F.col("day_of_week").isNotNull()),
        ["day_of_week", "hour_of_day"],
        total="total",
        avg="avg_response",
        slow_count="slow_count",
    ).orderBy("day_of_week", "hour_of_day")


def night_weekend_response(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated, ["is_night", "is_weekend"], total="total", avg="avg_response", slow_pct="slow_pct"
    ).orderBy("is_night", "is_weekend")


def response_by_precinct(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated.where(F.col("NYPD_PCT_CD").isNotNull()),
        ["NYPD_PCT_CD", "PATRL_BORO_NM"],
        total="total_incidents",
        avg="avg_response_mins",
        slow_count="slow_count",
    ).orderBy(F.desc("avg_response_mins"), F.asc("NYPD_PCT_CD"), F.asc_nulls_first("PATRL_BORO_NM"))


def response_by_cip_class(curated: DataFrame) -> DataFrame:
    return response_stats(
        curated, ["CIP_JOBS"], total="total_incidents", avg="avg_response_mins", slow_pct="slow_pct"
    ).orderBy(F.asc("avg_response_mins"), F.asc_nulls_first("CIP_JOBS"))


def precinct_rank_within_borough(curated: DataFrame) -> DataFrame:
    stats = response_stats(
        curated.where(F.col("NYPD_PCT_CD").isNotNull()),
        ["BORO_NM", "NYPD_PCT_CD"],
        total="total_incidents",
        avg="avg_response_mins",
    )
    return rank_in_group(
        stats, ["BORO_NM"], [F.desc("avg_response_mins"), F.asc("NYPD_PCT_CD")], "speed_rank"
    ).orderBy(F.asc("BORO_NM"), "speed_rank")


def monthly_slow_trend(curated: DataFrame) -> DataFrame:
    d = strict_date("INCIDENT_DATE")
    return response_stats(
        curated.where(d.isNotNull()).withColumn("month", F.date_format(d, "yyyy-MM")),
        ["month"],
        total="total",
        avg="avg_response",
        slow_pct="slow_pct",
    ).orderBy("month")


def response_minutes_histogram(curated: DataFrame, width: int = 10) -> DataFrame:
    """Rows per ten-minute bin of response time, with their share."""
    bins = curated.groupBy(
        (F.floor(F.col("response_time_mins") / F.lit(width)) * F.lit(width)).cast("int").alias(
            "bin_start_mins"
        )
    ).agg(F.count(F.lit(1)).alias("incidents"))
    # a window over all bins: at most 12 aggregated rows
    total = F.sum("incidents").over(Window.partitionBy())
    return (
        bins.withColumn("share_pct", pct_half_up("incidents", total))
        .orderBy("bin_start_mins")
    )


def _value_histogram(curated: DataFrame, keys) -> DataFrame:
    """Rows per (group, response hundredths): response values take at most
    11,999 distinct values, so this is small and exact however large the
    input, and partial aggregation absorbs hot groups."""
    return curated.groupBy(*keys, cents_of().alias("_c")).agg(F.count(F.lit(1)).alias("_k"))


def response_percentiles_by_borough(curated: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per area.

    The p-th percentile is the smallest value v with at least p * n values
    <= v.  It is read off a cumulative histogram of the (bounded) response
    values instead of sorting each group's rows.
    """
    hist = _value_histogram(curated.where(F.col("BORO_NM").isNotNull()), ["BORO_NM"])
    w = Window.partitionBy("BORO_NM").orderBy("_c").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("_cum", F.sum("_k").over(w)).withColumn(
        "_n", F.sum("_k").over(Window.partitionBy("BORO_NM"))
    )
    # at least p * n values <= v, in integers: 10 * cum >= p10 * n
    p50 = F.min(F.when(F.col("_cum") * 10 >= F.col("_n") * 5, F.col("_c")))
    p90 = F.min(F.when(F.col("_cum") * 10 >= F.col("_n") * 9, F.col("_c")))
    return (
        cum.groupBy("BORO_NM")
        .agg(F.max("_n").alias("total_incidents"), p50.alias("_p50"), p90.alias("_p90"))
        .select(
            "BORO_NM",
            F.col("total_incidents").cast("long"),
            cents_to_double("_p50").alias("p50_mins"),
            cents_to_double("_p90").alias("p90_mins"),
        )
        .orderBy(F.desc("p90_mins"), "BORO_NM")
    )


def approx_response_percentiles_by_borough(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per area from a bounded-memory quantile
    sketch (rank error about 1 / accuracy of each group)."""
    q = F.percentile_approx("response_time_mins", [0.5, 0.9], accuracy)
    return (
        curated.where(F.col("BORO_NM").isNotNull())
        .groupBy("BORO_NM")
        .agg(F.count(F.lit(1)).alias("total_incidents"), q.alias("_q"))
        .select(
            "BORO_NM",
            "total_incidents",
            F.col("_q")[0].alias("p50_mins"),
            F.col("_q")[1].alias("p90_mins"),
        )
        .orderBy("BORO_NM")
    )


def emergency_response_rows(raw: DataFrame) -> DataFrame:
    """Parsed dispatch and arrival times and response minutes per curated row."""
    from dispatchlens.functions.parsing import strict_stamp_ntz
    from dispatchlens.operators.features import curate

    return curate(raw).select(
        "CAD_EVNT_ID",
        strict_stamp_ntz("DISP_TS").alias("dispatch_ts"),
        strict_stamp_ntz("ARRIVD_TS").alias("arrival_ts"),
        "response_time_mins",
    )


def on_scene_by_type(raw: DataFrame, max_hours: int = 24) -> DataFrame:
    """Minutes from arrival to closing per incident type.

    Rows whose arrival and closing times both parse strictly and whose time
    on scene is strictly between 0 and ``max_hours`` hours (after rounding
    to two places) count; types exactly as stored, '' and NULL excluded.
    """
    from dispatchlens.functions import compute_once
    from dispatchlens.functions.parsing import seconds_between, strict_stamp_seconds
    from dispatchlens.functions.rounding import half_up_cents, mean_from_cents

    secs = seconds_between(strict_stamp_seconds("ARRIVD_TS"), strict_stamp_seconds("CLOSNG_TS"))
    limit = max_hours * 60 * 100
    return (
        compute_once(raw.where(is_present("TYP_DESC")), _c=half_up_cents(secs))
        .where((F.col("_c") > 0) & (F.col("_c") < F.lit(limit)))
        .groupBy("TYP_DESC")
        .agg(
            F.count(F.lit(1)).alias("total_incidents"),
            F.sum("_c").alias("_cents"),
            F.count_if(F.col("_c") > 6000).alias("over_60_count"),
        )
        .select(
            "TYP_DESC",
            "total_incidents",
            mean_from_cents("_cents", "total_incidents").alias("avg_on_scene_mins"),
            "over_60_count",
        )
        .orderBy(F.desc("avg_on_scene_mins"), "TYP_DESC")
    )


def response_by_patrol_area(curated: DataFrame) -> DataFrame:
    """Response speed per patrol area (NULL a group of its own)."""
    return response_stats(
        curated,
        ["PATRL_BORO_NM"],
        total="total_incidents",
        avg="avg_response_mins",
        slow_pct="slow_pct",
    ).orderBy(F.desc("avg_response_mins"), F.asc_nulls_first("PATRL_BORO_NM"))


def response_by_radio_code(curated: DataFrame) -> DataFrame:
    """Response speed per radio call code (NULL a group of its own)."""
    return response_stats(
        curated,
        ["RADIO_CODE"],
        total="total_incidents",
        avg="avg_response_mins",
        slow_pct="slow_pct",
    ).orderBy(F.desc("avg_response_mins"), F.asc_nulls_first("RADIO_CODE"))


def volume_by_precinct_and_hour(raw: DataFrame) -> DataFrame:
    """Raw calls per precinct (not NULL) and parsed hour (NULL a group)."""
    return (
        raw.where(F.col("NYPD_PCT_CD").isNotNull())
        .groupBy("NYPD_PCT_CD", strict_hour("INCIDENT_TIME").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy("NYPD_PCT_CD", F.asc_nulls_first("hour_of_day"))
    )
