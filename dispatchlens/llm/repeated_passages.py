"""Find and remove byte strings that repeat anywhere in a corpus.

A string of ``length`` bytes has an earlier copy if the longest previous factor
at its first byte is that long.  Factors come from the order of all suffixes.

One suffix array of a whole corpus fits no machine, so suffixes are first
dealt into groups that can hold a match: each window of ``length`` bytes is
named after the smallest hash among its short byte runs, and equal windows
have equal names.  Neighbouring windows mostly share their name, so a text
becomes a short list of runs.  Runs with equal bytes are copies as a whole,
and only runs that share a name but not all bytes need their suffixes sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.factors import previous_factors
from dispatchlens.llm.stored import small_side, stored
from dispatchlens.llm.words import mix, span_hashes, text_bytes

#: Bytes of the short runs that windows are named after.
GRAM = 64
#: Longest run of windows that is kept as one record.
RUN = 512
#: Groups of more records than this are matched by the hash of each window
#: instead of in one task's suffix order.
SORTED_RECORDS = 1000
#: Bytes of groups whose suffixes are put in order together.
SORTED_BYTES = 1 << 18
#: What a cut leaves of a UTF-8 character: its last bytes at the start, or its first ones at the end.
SPLIT_CHARACTER = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, by doubling from 8 bytes."""
    found = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,)) * np.uint64(0x9FB21C651E98DF25)
    size = 8
    while size < GRAM:
        found ^= found >> np.uint64(29)
        found = found[:-size] * np.uint64(0xD6E8FEB86659FD93) + found[size:]
        size *= 2
    return mix(found)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def window_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of one text with the same name: names, first windows,
    numbers of windows, and whether a run may hold copies of its own windows."""
    grams = gram_hashes(data)
    width = length - GRAM + 1
    names = sliding_least(grams, width)
    first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
    sizes = np.diff(np.append(first, len(names)))
    if sizes.max() > RUN:
        first = np.concatenate([np.arange(a, a + n, RUN) for a, n in zip(first, sizes)])
        sizes = np.diff(np.append(first, len(names)))
    names = names[first]
    periodic = [np.count_nonzero(grams[a : a + n + width - 1] == v) > 1 for a, n, v in zip(first.tolist(), sizes.tolist(), names)]
    return names, first, sizes, np.array(periodic)


def repeated_spans(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """For each row of ``docs`` (columns ``row``, ``rank``, ``text``) with repeated
    strings: ``row`` and ``spans``, an array of byte ranges to remove."""
    job = "repeated_passages"

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            parts, rows = [], []
            for i in np.flatnonzero(np.diff(offsets) >= length).tolist():
                text = data[offsets[i] : offsets[i + 1]]
                names, first, sizes, periodic = window_runs(text, length)
                content = span_hashes(text, first, first + sizes + length - 1)
                parts.append((names.view(np.int64), content.view(np.int64), first, sizes, periodic))
                rows.append(np.full(len(first), i))
            if parts:
                same = batch.select(["row", "rank"]).take(pa.array(np.concatenate(rows)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
                columns[3] = columns[3].cast(pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*same.columns, *columns], ["row", "rank", "name", "content", "first", "size", "periodic"]
                )

    rank = docs.schema["rank"].dataType.simpleString()
    runs = stored(
        docs.mapInArrow(scan, f"row long, rank {rank}, name long, content long, first long, size int, periodic boolean"), job
    )
    # A name that occurs once can't match, and most do.
    names = runs.groupBy("name").agg(F.count("*").alias("n"), F.max("periodic").alias("inner")).where("n > 1 or inner")
    runs = stored(runs.join(small_side(stored(names.select("name"), job)), "name"), job)
    contents = runs.groupBy("name", "content", "size").agg(
        F.count("*").alias("copies"), F.min(F.struct("rank", "row", "first")).alias("origin"), F.max("periodic").alias("periodic")
    )
    groups = contents.groupBy("name").agg(F.count("*").alias("records"), F.max("periodic").alias("inner"))
    groups = groups.where("records > 1 or inner")
    # Only contents that are copied, or may share a part, matter from here on.
    contents = stored(contents.join(groups, "name", "left").where("copies > 1 or records is not null"), job)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            out = []
            for i, wanted in enumerate(batch.column("wanted").to_pylist()):
                text = data[offsets[i] : offsets[i + 1]]
                out.extend(w | {"bytes": text[w["origin"]["first"] :][: w["size"] + length - 1].tobytes()} for w in wanted)
            yield pa.RecordBatch.from_pylist(out, cut_schema)

    wanted_fields = ["name", "content", "size", "origin", "records"]
    partly = contents.where("records is not null").select(*wanted_fields)
    from pyspark.sql.pandas.types import to_arrow_schema

    cut_type = partly.withColumn("bytes", F.lit(b"")).schema
    cut_schema = to_arrow_schema(cut_type)
    asked = partly.groupBy(F.col("origin.row").alias("row")).agg(F.collect_list(F.struct(*wanted_fields)).alias("wanted"))
    records = stored(docs.select("row", "text").join(asked, "row").select("text", "wanted").mapInArrow(cut, cut_type), job)

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("group")
            texts, sizes = group.flatten(), group.value_lengths().to_numpy()
            data, offsets = text_bytes(texts.field("bytes"))
            owner, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
            at = 0
            while at < len(owner):
                # Whole groups, and one at least.
                full = owner[min(np.searchsorted(offsets, offsets[at] + SORTED_BYTES), len(owner) - 1)]
                after = int(ends[max(full - 1, owner[at])])
                part = offsets[at : after + 1]
                factors, earlier = previous_factors(data[part[0] : part[-1]], part - part[0], owner[at:after] - owner[at], length)
                later = np.flatnonzero(factors >= length)
                found = later if keep_first else np.union1d(later, earlier[later])
                record = np.searchsorted(part - part[0], found, side="right") - 1
                own, first = np.unique(record, return_index=True)
                hits = pa.ListArray.from_arrays(
                    pa.array(np.append(first, len(found)), pa.int32()), pa.array(found - (part - part[0])[record], pa.int32())
                )
                taken = texts.take(pa.array(own + at))
                yield pa.RecordBatch.from_arrays([taken.field("name"), taken.field("content"), hits], schema=hit_schema)
                at = after

    hit_schema = pa.schema([("name", pa.int64()), ("content", pa.int64()), ("hits", pa.list_(pa.int32()))])
    ordered = F.sort_array(F.collect_list(F.struct("origin", "name", "content", "size", "bytes")))
    small = records.where(f"records <= {SORTED_RECORDS}").groupBy("name").agg(ordered.alias("group"))
    hits = small.select("group").mapInArrow(match, "name long, content long, hits array<int>")

    @F.pandas_udf("array<long>")
    def window_hashes(texts, sizes):
        import pandas as pd

        def of(text: bytes, n: int) -> np.ndarray:
            start = np.arange(n)
            return span_hashes(np.frombuffer(text, np.uint8), start, start + length).view(np.int64)

        return pd.Series([of(t, n) for t, n in zip(texts, sizes)])

    windows = records.where(f"records > {SORTED_RECORDS}").select(
        "name", "content", "origin", F.posexplode(window_hashes("bytes", "size")).alias("at", "window")
    )
    place = F.struct("origin", "at")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    repeated = windows.join(repeated, "window")
    if keep_first:
        repeated = repeated.where(place > F.col("earliest"))
    hits = hits.union(repeated.groupBy("name", "content").agg(F.sort_array(F.collect_list(F.col("at").cast("int")))))

    marked = contents.select("name", "content", "copies", "origin").join(stored(hits, job), ["name", "content"], "left")
    marked = marked.where("copies > 1 or size(hits) > 0")
    placed = runs.join(marked, ["name", "content"])
    original = F.expr("copies = 1") if not keep_first else F.expr("row = origin.row and first = origin.first")
    # A run's windows from a to b cover the bytes from a to b + length.
    parts = F.when(original, F.transform(F.coalesce("hits", F.array()), lambda i: F.struct(i.alias("a"), i.alias("b"))))
    parts = parts.otherwise(F.array(F.struct(F.lit(0).alias("a"), (F.col("size") - 1).alias("b"))))
    # Neighbouring windows are one range already here, which keeps the lists short.
    merged = F.aggregate(
        parts,
        F.expr("cast(array() as array<struct<a:int,b:int>>)"),
        lambda done, p: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["b"] + 1 == p["a"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["a"].alias("a"), p["b"].alias("b")))),
        ).otherwise(F.concat(done, F.array(p))),
    )
    span = F.transform(
        merged, lambda p: F.struct((F.col("first") + p["a"]).alias("start"), (F.col("first") + p["b"] + length).alias("end"))
    )
    return placed.groupBy("row").agg(F.flatten(F.collect_list(span)).alias("spans"))


def merged_spans(spans: str) -> Column:
    """Ordered spans, with those that meet or overlap as one.  No span may end before an earlier one."""
    first = F.filter(spans, lambda s, i: F.coalesce(s["start"] > F.get(spans, i - 1)["end"], F.lit(True)))
    last = F.filter(spans, lambda s, i: F.coalesce(s["end"] < F.get(spans, i + 1)["start"], F.lit(True)))
    return F.zip_with(first, last, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))


def without_spans(text: str, removed: str, whole_characters: bool) -> Column:
    """The bytes of ``text`` outside the merged spans ``removed``."""
    start = F.concat(F.array(F.lit(0).cast("long")), F.transform(removed, lambda s: s["end"]))
    end = F.concat(F.transform(removed, lambda s: s["start"]), F.array(F.octet_length(text).cast("long")))

    def piece(data: Column, a: Column, b: Column) -> Column:
        # Latin-1 has a character for each byte, and only strings can be joined from an array.
        part = F.decode(F.substring(data, (a + 1).cast("int"), (b - a).cast("int")), "ISO-8859-1")
        return F.regexp_replace(part, SPLIT_CHARACTER, "") if whole_characters else part

    # As a lambda's variable the text's bytes are copied once, not for each piece.
    whole = F.array(F.col(text).cast("binary"))
    joined = F.transform(whole, lambda data: F.array_join(F.zip_with(start, end, lambda a, b: piece(data, a, b)), ""))
    return F.encode(joined[0], "ISO-8859-1")


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, whole_characters: bool = False) -> DataFrame:
    """Remove every byte of ``text`` that a repeated string of ``length`` bytes covers.

    With ``keep_first`` the first copy stays, in order of ``doc_id``; else all
    copies go.  Matches never cross texts, may overlap, and are judged on the
    texts as given.  Returns ``docs`` with ``kept_bytes`` (what is left of the
    text), ``n_bytes`` and ``removed`` (the byte ranges that went, merged).  A cut may
    split a character; with ``whole_characters`` its other bytes are left out of
    ``kept_bytes`` too, which then casts to a string.

    Null is an empty text; a text shorter than ``length`` is left as it is;
    repeated rows are copies of each other.  ``docs`` must give the same rows in
    the same order each time it is read, as a stored table does.
    """
    docs = docs.drop("kept_bytes", "n_bytes", "removed")
    numbered = docs.withColumn("\0row", F.monotonically_increasing_id())
    texts = numbered.select(F.col("\0row").alias("row"), F.col("doc_id").alias("rank"), "text")
    spans = repeated_spans(texts, length, keep_first).select(F.col("row").alias("\0row"), F.sort_array("spans").alias("\0spans"))
    joined = numbered.join(spans, "\0row", "left").withColumn("\0removed", merged_spans("\0spans"))
    return joined.select(
        *(F.col(f"`{c}`") for c in docs.columns),
        F.when(F.col("\0removed").isNull(), F.coalesce("text", F.lit("")).cast("binary"))
        .otherwise(without_spans("text", "\0removed", whole_characters))
        .alias("kept_bytes"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce("\0removed", F.expr("cast(array() as array<struct<start:long,end:long>>)")).alias("removed"),
    )
