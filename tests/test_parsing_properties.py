"""Property tests: strict parsing against plain Python, and results that do
not depend on partitioning."""

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dispatchlens.functions.parsing import strict_date, strict_hour, strict_stamp_seconds
from dispatchlens.operators.features import curate
from dispatchlens.operators.reports import response_by_borough, volume_by_borough
from dispatchlens.sources.tables import incidents_raw

STAMP_RE = re.compile(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)")


def py_stamp(s):
    m = STAMP_RE.fullmatch(s) if s is not None else None
    if not m:
        return None
    mo, d, y, h, mi, sec, ap = m.groups()
    h = int(h)
    if not 1 <= h <= 12:
        return None
    h = h % 12 + (12 if ap == "PM" else 0)
    try:
        t = dt.datetime(int(y), int(mo), int(d), h, int(mi), int(sec))
    except ValueError:
        return None
    return calendar.timegm(t.timetuple())


def py_date(s):
    if s is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", s):
        return None
    try:
        return dt.date(int(s[6:]), int(s[:2]), int(s[3:5]))
    except ValueError:
        return None


def py_hour(s):
    m = re.fullmatch(r"(\d{2}):(\d{2}):(\d{2})", s) if s is not None else None
    if not m or int(m[1]) > 23 or int(m[2]) > 59 or int(m[3]) > 59:
        return None
    return int(m[1])


two = st.integers(0, 99).map(lambda v: f"{v:02d}")
one_or_two = st.one_of(two, st.integers(0, 9).map(str))
year = st.integers(1900, 2100).map(str)
ampm = st.sampled_from(["AM", "PM", "am", "XM", ""])
stamp = st.builds(
    lambda mo, d, y, h, mi, s, a, pad: f"{pad}{mo}/{d}/{y} {h}:{mi}:{s} {a}".rstrip(" ") if a else f"{mo}/{d}/{y} {h}:{mi}:{s}",
    one_or_two, one_or_two, year, one_or_two, two, two, ampm, st.sampled_from(["", "", " "]),
)
texts = st.lists(st.one_of(stamp, st.none(), st.just(""), st.just("not recorded")), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_strict_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    dates = [v[:10] if v else v for v in values]
    times = [v[11:19] if v is not None else None for v in values]
    got = df.select(
        strict_stamp_seconds("v").alias("s"),
        strict_date(df.v.substr(1, 10)).alias("d"),
        strict_hour(df.v.substr(12, 8)).alias("h"),
    ).collect()
    assert [r.s for r in got] == [py_stamp(v) for v in values]
    assert [r.d for r in got] == [py_date(v) for v in dates]
    assert [r.h for r in got] == [py_hour(v) for v in times]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = incidents_raw(spark, f"{data_root}/odd")
    for build in (volume_by_borough, lambda r: response_by_borough(curate(r))):
        one = [tuple(r) for r in build(raw.coalesce(1)).collect()]
        many = [tuple(r) for r in build(raw.repartition(13)).collect()]
        assert one == many
