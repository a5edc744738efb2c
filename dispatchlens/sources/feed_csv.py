"""Delivered CSV files, given as their physical lines, read as records.

``feed_lines`` holds one row per physical line (file_name, line_no, line).
A quoted field may span lines, so whether a line starts a record depends on
every line before it in the file.  That is a prefix scan, done here in two
levels so no window partition ever holds more than ``chunk_lines`` rows:

1. Each line is a transition of a two-state machine (outside or inside a
   quoted field): identity, negation or a constant.  Within a chunk of a
   file, a running window gives each line's state for both possible chunk
   start states.
2. A window over the (much smaller) per-chunk summaries fixes each chunk's
   real start state, and a join brings it back to the lines.  The windowed
   lines are checkpointed in between, so they are parsed once.

Record lines are then grouped by their start line and split into fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.functions.csvtext import (
    ends_open_from_inside,
    ends_open_from_outside,
    normalize_header,
    parse_fields,
    strip_cr,
)
from dispatchlens.schema import RAW_COLUMNS

CHUNK_LINES = 100_000

_PREV = Window.unboundedPreceding


def _xor(a, b):
    return F.when(a == b, F.lit(0)).otherwise(F.lit(1))


def _state_from(last_const, neg_before, start):
    """State before a line: after the last constant transition, flipped by
    each negation since; else the start state flipped by every negation."""
    return F.when(
        last_const.isNotNull(),
        _xor(last_const["value"], (neg_before - last_const["neg_before"]) % 2),
    ).otherwise(_xor(start, neg_before % 2))


def header_lines(lines: DataFrame) -> DataFrame:
    """One row per file: the raw header line and its normalized names."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header_line"), normalize_header("line").alias("header_names")
    )


def header_check(lines: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """Per file: normalized header names, whether they equal the expected
    names in order (case significant), and whether any name repeats."""
    expected_arr = F.array(*[F.lit(c) for c in expected])
    return header_lines(lines).select(
        "file_name",
        "header_names",
        (F.col("header_names") == expected_arr).alias("matches_expected"),
        (F.size(F.array_distinct("header_names")) < F.size("header_names")).alias("has_duplicates"),
    )


def record_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Data lines with the line number where their record starts.

    Returns file_name, line_no, text (carriage return dropped), rec_start.
    Header lines, and blank lines outside quotes, are not part of records.
    """
    data = lines.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        strip_cr("line").alias("text"),
        ((F.col("line_no") - 2) / F.lit(chunk_lines)).cast("long").alias("chunk"),
    )
    f0 = ends_open_from_outside("text").cast("int")
    f1 = ends_open_from_inside("text").cast("int")
    data = data.withColumn("f0", f0).withColumn("f1", f1)
    is_const = F.col("f0") == F.col("f1")
    is_neg = (F.col("f0") == 1) & (F.col("f1") == 0)

    w_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    before = w_chunk.rowsBetween(_PREV, -1)
    upto = w_chunk.rowsBetween(_PREV, 0)
    data = data.withColumn(
        "neg_before", F.coalesce(F.sum(is_neg.cast("int")).over(before), F.lit(0))
    )
    const_mark = F.when(is_const, F.struct(F.col("f0").alias("value"), F.col("neg_before")))
    data = data.withColumn("last_const", F.last(const_mark, ignorenulls=True).over(before))
    for s in (0, 1):
        sb = _state_from(F.col("last_const"), F.col("neg_before"), F.lit(s))
        data = data.withColumn(f"sb{s}", sb)
        data = data.withColumn(f"sa{s}", F.when(F.col(f"sb{s}") == 0, F.col("f0")).otherwise(F.col("f1")))
        starts = (F.col(f"sb{s}") == 0) & (F.col("text") != "")
        data = data.withColumn(f"start{s}", F.when(starts, F.col("line_no")))
        data = data.withColumn(f"lstart{s}", F.max(f"start{s}").over(upto))
    # both the per-chunk summaries and the final join read these lines:
    # materialize them once in the checkpoint folder instead of scanning,
    # parsing and shuffling the lines twice
    data = data.select(
        "file_name", "chunk", "line_no", "text", "sa0", "sa1", "sb0", "sb1",
        "start0", "start1", "lstart0", "lstart1",
    ).checkpoint()

    chunks = data.groupBy("file_name", "chunk").agg(
        F.max_by(F.struct("sa0", "sa1"), "line_no").alias("fn"),
        F.max("start0").alias("max_start0"),
        F.max("start1").alias("max_start1"),
    )
    w_file = Window.partitionBy("file_name").orderBy("chunk")
    c_before = w_file.rowsBetween(_PREV, -1)
    c_const = F.col("fn.sa0") == F.col("fn.sa1")
    c_neg = (F.col("fn.sa0") == 1) & (F.col("fn.sa1") == 0)
    chunks = chunks.withColumn(
        "neg_before", F.coalesce(F.sum(c_neg.cast("int")).over(c_before), F.lit(0))
    )
    c_mark = F.when(c_const, F.struct(F.col("fn.sa0").alias("value"), F.col("neg_before")))
    chunks = chunks.withColumn("last_const", F.last(c_mark, ignorenulls=True).over(c_before))
    chunks = chunks.withColumn(
        "chunk_start", _state_from(F.col("last_const"), F.col("neg_before"), F.lit(0))
    )
    chosen = F.when(F.col("chunk_start") == 0, F.col("max_start0")).otherwise(F.col("max_start1"))
    chunks = chunks.withColumn("prev_start", F.max(chosen).over(c_before)).select(
        "file_name", "chunk", "chunk_start", "prev_start"
    )

    joined = data.join(chunks, ["file_name", "chunk"], "inner")
    s0 = F.col("chunk_start") == 0
    state = F.when(s0, F.col("sb0")).otherwise(F.col("sb1"))
    local_start = F.when(s0, F.col("lstart0")).otherwise(F.col("lstart1"))
    rec_start = F.coalesce(local_start, F.col("prev_start"))
    out = joined.select(
        "file_name",
        "line_no",
        "text",
        state.alias("in_quotes"),
        rec_start.alias("rec_start"),
    )
    # blank lines outside quotes belong to no record
    keep = (F.col("in_quotes") == 1) | (F.col("text") != "")
    return out.where(keep & F.col("rec_start").isNotNull()).drop("in_quotes")


def records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per data record: file_name, line_no (where it starts), the
    record text with its line breaks, and its parsed field values."""
    parts = record_lines(lines, chunk_lines)
    grouped = parts.groupBy("file_name", F.col("rec_start").alias("line_no")).agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_parts")
    )
    text = F.array_join(F.transform("_parts", lambda p: p["text"]), "\n")
    return grouped.select("file_name", "line_no", text.alias("record")).withColumn(
        "fields", parse_fields("record")
    )


def bind_by_position(recs: DataFrame, columns=RAW_COLUMNS, keep=("file_name",)) -> DataFrame:
    """Field i gives column i; short records get NULLs, extra fields drop."""
    return recs.select(
        *keep, *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(columns)]
    )


def bind_by_header(recs: DataFrame, headers: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Each column takes the field at its name's position in the file's
    normalized header (first occurrence); absent names give NULL."""
    joined = recs.join(headers.select("file_name", "header_names"), "file_name", "inner")
    cols = [
        F.get(F.col("fields"), F.array_position("header_names", F.lit(c)).cast("int") - 1).alias(c)
        for c in columns
    ]
    return joined.select("file_name", *cols)


def accepted_files(lines: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    return header_check(lines, expected).where(F.col("matches_expected")).select("file_name")


def rejected_files(lines: DataFrame, expected=RAW_COLUMNS) -> DataFrame:
    """Files whose normalized header is not the expected one, with why."""
    return header_check(lines, expected).where(~F.col("matches_expected")).select(
        "file_name",
        "header_names",
        F.when(F.col("has_duplicates"), F.lit("duplicate_names"))
        .otherwise(F.lit("header_mismatch"))
        .alias("reason"),
    )


def read_accepted_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records of files whose header matches, bound to the 18 raw columns,
    with file_name and the record's start line."""
    recs = records(lines, chunk_lines).join(accepted_files(lines), "file_name", "left_semi")
    return bind_by_position(recs, keep=("file_name", "line_no"))


def bind_positional_lines(lines: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Warehouse binding of physical lines: skip line 1 and empty lines,
    split on every comma (quotes are ordinary), '\\N' is NULL, '' stays."""
    parts = F.split(F.col("line"), ",", -1)
    return lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        *[F.nullif(F.get(parts, i), F.lit("\\N")).alias(c) for i, c in enumerate(columns)]
    )
