"""Reading delivered CSV lines as records, checked against a brute-force
reading of the same lines."""

import re

import pandas as pd
import pytest

from csv_reference import file_records, split_record
from dispatchlens.sources import feed_csv
from dispatchlens.schema import RAW_COLUMNS

HEADER = ",".join(RAW_COLUMNS)

# Made-up delivered files exercising every dialect rule.
FILES = {
    "a.csv": [
        HEADER,
        "1,,x",
        '2,"",x',
        "3, ,x",
        '4,"p,q",x',
        '5,"say ""hi""",x',
        '6,"l1',
        'l2",x',
        "7,short",
        "",
        "8,a,b,extra",
        "9,\\N,x",
        '10,"open quote never closed',
        "11,still inside",
    ],
    "b.csv": [
        "\ufeff " + ", ".join(f'"{c}"' for c in RAW_COLUMNS) + " \r",
        '"1","x y","multi\r',
        'line","end"\r',
        "\r",
        'plain,ab"c,"q""",,\r',
    ],
    "c.csv": [HEADER.replace("Latitude,Longitude", "Longitude,Latitude"), "1,2,3"],
}


def lines_df(spark, files):
    data = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(data, "file_name string, line_no long, line string")


def brute(files):
    out = []
    for f, ls in files.items():
        for start, text in file_records(list(enumerate(ls, start=1))):
            out.append((f, start, text, tuple(split_record(text))))
    return sorted(out)


@pytest.mark.parametrize("chunk", [100_000, 1, 2, 3])
def test_records_match_brute_force(spark, chunk):
    got = feed_csv.records(lines_df(spark, FILES), chunk).collect()
    got = sorted((r.file_name, r.line_no, r.record, tuple(r.fields)) for r in got)
    assert got == brute(FILES)


def test_dialect_values(spark):
    recs = {
        (r.file_name, r.line_no): r.fields for r in feed_csv.records(lines_df(spark, FILES)).collect()
    }
    a = {k[1]: v for k, v in recs.items() if k[0] == "a.csv"}
    assert a[2][1] is None and a[3][1] is None and a[4][1] == " "
    assert a[5][1] == "p,q" and a[6][1] == 'say "hi"' and a[7][1] == "l1\nl2"
    assert a[9] == ["7", "short"] and a[11][1] == "a" and len(a[11]) == 4
    assert a[12][1] == "\\N"
    assert a[13] == ["10", "open quote never closed\n11,still inside"]
    b = {k[1]: v for k, v in recs.items() if k[0] == "b.csv"}
    assert b[2] == ["1", "x y", "multi\nline", "end"]
    assert b[5] == ["plain", 'ab"c', 'q"', None, None]


def test_header_check(spark):
    got = {r.file_name: (r.matches_expected, r.has_duplicates) for r in
           feed_csv.header_check(lines_df(spark, FILES)).collect()}
    assert got == {"a.csv": (True, False), "b.csv": (True, False), "c.csv": (False, False)}
    dup = {"d.csv": [" A ,\"A\", \" C \" "]}
    r = feed_csv.header_check(lines_df(spark, dup)).first()
    assert r.header_names == ["A", "A", " C "] and r.has_duplicates and not r.matches_expected


def test_bind_by_header_swaps_columns(spark):
    lines = lines_df(spark, FILES)
    bound = feed_csv.bind_by_header(feed_csv.records(lines), feed_csv.header_lines(lines))
    row = bound.where("file_name = 'c.csv'").first()
    assert row.CAD_EVNT_ID == "1" and row.CREATE_DATE == "2" and row.Latitude is None


def test_positional_binding(spark):
    lines = lines_df(spark, {"b.csv": FILES["b.csv"]})
    got = [tuple(r) for r in feed_csv.bind_positional_lines(lines).collect()]
    assert got[0][:3] == ('"1"', '"x y"', '"multi\r')
    assert got[2][0] == "\r" and got[2][1] is None
    assert got[3][:5] == ("plain", 'ab"c', '"q"""', "", "\r")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivered_files_match_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}/feed_lines.parquet"
    pdf = pd.read_parquet(path)
    want = []
    for f, g in pdf.groupby("file_name"):
        for start, text in file_records(list(zip(g.line_no, g.line))):
            want.append((f, start, text, tuple(split_record(text))))
    got = feed_csv.records(spark.read.parquet(path), 500).collect()
    got = sorted((r.file_name, r.line_no, r.record, tuple(r.fields)) for r in got)
    assert got == sorted(want)


def _py_header(line):
    names = line.removeprefix("\ufeff").split(",")
    return [re.sub(r"^\s+|\s+$", "", n).replace('"', "") for n in names]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_curation_end_to_end(spark, data_root, scale):
    from dispatchlens.operators.features import curate
    from dispatchlens.plans.incremental import curate_feed_files

    pdf = pd.read_parquet(f"{data_root}/{scale}/feed_lines.parquet")
    rows = []
    for f, g in pdf.groupby("file_name"):
        head = g[g.line_no == 1].line
        if head.empty or _py_header(head.iloc[0]) != RAW_COLUMNS:
            continue
        for _, text in file_records(list(zip(g.line_no, g.line))):
            fields = split_record(text)
            rows.append((f, *[fields[i] if i < len(fields) else None for i in range(18)]))
    schema = "file_name string, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    want = curate(spark.createDataFrame(rows, schema), keep=["file_name"])
    got = curate_feed_files(spark.read.parquet(f"{data_root}/{scale}/feed_lines.parquet"))
    key = lambda t: tuple((v is None, str(v)) for v in t)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)
