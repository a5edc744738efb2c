"""Phrases whose words belong together, found by sampling first.

A phrase can only be frequent if its parts are.  A sample of the documents proposes
frequent words and phrases.  One pass over all documents then counts, exactly, the
proposed ones together with their border: every phrase whose own parts were all
proposed.  Where a part turns out to be frequent though the sample missed it, another
pass counts the phrases that were left out because of it.  So the result is that of
counting everything, whatever the sample held, without a row for each rare phrase.

Words are runs of anything but space and tab, in pieces between the marks of ``BREAKS``;
A to Z are lower-cased, and phrases never cross pieces.  Null and empty texts have no
words, repeated rows count each time, a null language is ``und``, and an empty table
gives no phrases.  Columns besides the text and the language play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.stored import stored
from dispatchlens.llm.words import blocks, separators, span_hashes, text_bytes

BREAKS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Share of the documents in the sample.
SAMPLE = 0.2
#: log2 of a filter's bits: 8 MB whatever the number of phrases.  A crowded filter
#: lets more phrases through to be counted, which costs time and changes no count.
FILTER_BITS = 26
#: 64-bit words of a filter that are put together before they reach the driver.
PAGE = 1024
#: Bytes of text that a task looks at together.
TOGETHER = 1 << 21

_BREAK, _OUTSIDE = separators(BREAKS), separators(BREAKS + BLANKS)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _slots(phrases: pa.Array) -> np.ndarray:
    """The bit of the filter that stands for each phrase."""
    data, offsets = text_bytes(phrases)
    return span_hashes(data, offsets[:-1], offsets[1:]) >> np.uint64(64 - FILTER_BITS)


def _holds(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def filter_of(phrases: DataFrame) -> np.ndarray:
    """A filter of fixed size that holds every phrase of the table and may seem to hold
    others."""

    def bits(batches):
        for batch in batches:
            slots = _slots(batch.column(0))
            word, bit = (slots >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slots & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bit.view(np.int64))], ["word", "bit"])

    def page(group: pa.Table) -> pa.Table:
        number, own = group["word"][0].as_py() // PAGE, np.zeros(PAGE, np.int64)
        own[group["word"].to_numpy() % PAGE] = group["bits"].to_numpy()
        return pa.table({"page": pa.array([number], pa.int64()), "bytes": pa.array([own.tobytes()], pa.binary())})

    found = phrases.select("phrase").mapInArrow(bits, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits"))
    pages = found.groupBy(F.expr(f"word div {PAGE}")).applyInArrow(page, "page long, bytes binary")
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    for row in pages.collect():
        table[row.page * PAGE : (row.page + 1) * PAGE] = np.frombuffer(row.bytes, np.uint64)
    return table


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of a block as numbers, the text of each number, and whether the next
    word stands in the same piece."""
    inside = ~_OUTSIDE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    start = np.flatnonzero(inside & (first[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (first[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    ends = np.concatenate(([0], np.cumsum(end - start)))
    text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])])
    coded = text.dictionary_encode()
    piece = np.cumsum(_BREAK[data], dtype=np.int32)[start] + np.searchsorted(offsets, start, side="right")
    follows = np.concatenate((piece[1:] == piece[:-1], [False]))[: len(start)]
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary.cast(pa.large_string()), follows


def count_block(data: np.ndarray, offsets: np.ndarray, longest: int, filters: list[np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Phrases of up to ``longest`` words in a block of texts with their counts.

    Without filters, all are counted.  With one, those whose parts it holds; with two,
    those that the second filter adds to what was counted with the first.
    """
    words, names, follows = _words(data, offsets)
    if not len(words):
        return
    extra = len(filters) > 1
    ids, texts, at = words, names, np.arange(len(words))
    # Of each different phrase: was it counted with the first filter, is it counted with the second.
    before, now = np.ones(len(texts), bool), np.zeros(len(texts), bool)
    for size in range(1, longest + 1):
        chosen = now if extra else before
        counts = np.bincount(ids, minlength=len(texts))
        yield texts.filter(pa.array(chosen)), counts[chosen]
        if size == longest or not len(at):
            return
        if filters:
            slots = _slots(texts)
            open_before = before & _holds(filters[0], slots)
            open_now = now | before & _holds(filters[1], slots) if extra else now
        else:
            open_before, open_now = before, now
        # The phrase that starts at a word, and the one that starts at the next word.
        own = np.full(len(words) + 1, -1)
        own[at] = ids
        left, right = own[at], own[at + 1]
        fits = follows[at] & (right >= 0)
        at, left, right = at[fits], left[fits], right[fits]
        wide_before = open_before[left] & open_before[right]
        wide_now = open_now[left] & open_now[right] & ~wide_before
        kept = wide_before | wide_now
        if extra and size + 1 == longest:
            kept = wide_now
        at, left = at[kept], left[kept]
        last = words[at + size]
        ids, keys = pd.factorize(left * len(names) + last)
        texts = pc.binary_join_element_wise(texts.take(pa.array(keys // len(names))), names.take(pa.array(keys % len(names))), pa.scalar(" ", pa.large_string()))
        before, now = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        before[ids], now[ids] = wide_before[kept], wide_now[kept]


def count_phrases(docs: DataFrame, longest: int, filters: list[np.ndarray]) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``count`` of the phrases that ``count_block``
    counts.  The empty phrase of size 0 has the number of words."""
    shared = [docs.sparkSession.sparkContext.broadcast(bits) for bits in filters]

    def run(batches):
        for batch in batches:
            known = [bits.value for bits in shared]
            langs = batch.column(0)
            for lang in langs.unique():
                for _, data, offsets in blocks(batch.column(1).filter(pc.equal(langs, lang)), TOGETHER):
                    for size, (texts, counts) in enumerate(count_block(data, offsets, longest, known), 1):
                        columns = [pa.repeat(lang, len(texts)), texts.cast(pa.string()), pa.array(counts, pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, names)
                        if size == 1 and len(known) < 2:
                            yield pa.RecordBatch.from_pylist([{"lang": lang.as_py(), "phrase": "", "count": int(counts.sum())}])

    names = ["lang", "phrase", "count"]
    parts = docs.mapInArrow(run, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return parts.select("lang", size.alias("size"), "phrase", "count")


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, text: str = "text", lang: str = "lang") -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a
    language, with exact counts.  The empty phrase of size 0 has the number of words."""
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    often = (F.col("count") >= least) | (F.col("size") == 0)
    sample = count_phrases(docs.sample(SAMPLE, seed=1), max(longest - 1, 1), [])
    proposed = stored(sample.where(F.col("count") >= max(2, int(least * SAMPLE))), "collocations")
    first = filter_of(proposed)
    found = stored(count_phrases(docs, longest, [first]).where(often), "collocations")
    parts = found.where(F.col("size").between(1, longest - 1))
    if parts.join(proposed, ["lang", "phrase"], "left_anti").isEmpty():
        return found
    more = count_phrases(docs, longest, [first, filter_of(parts)]).where(often)
    return found.union(stored(more, "collocations"))


def _parts(phrases: DataFrame) -> DataFrame:
    """Each phrase cut in two after its first ``cut`` words."""
    words = F.split("phrase", " ")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    left = F.array_join(F.slice(words, 1, F.col("cut")), " ")
    right = F.array_join(F.slice(words, F.col("cut") + 1, F.col("size") - F.col("cut")), " ")
    return cut.select("*", left.alias("left"), right.alias("right"))


def _inner(phrases: DataFrame) -> DataFrame:
    """For phrases that lie within longer ones, the count of the most frequent of those."""
    words = F.split("phrase", " ")
    shorter = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    inside = phrases.where("size > 2").select("lang", "size", words.alias("words"), "count", shorter)
    inside = inside.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    phrase = F.array_join(F.slice("words", F.col("at"), F.col("length")), " ")
    return inside.groupBy("lang", phrase.alias("phrase")).agg(F.max("count").alias("longer"))


def score_phrases(found: DataFrame, covered: int = 50) -> DataFrame:
    """Score the phrases of two words or more by how rarely their parts occur apart.

    A cut into parts that occur l and r times gives a phrase that occurs a times
    floor(1000000 * a * a / (l * r)), and the weakest cut counts.  Phrases that at least
    ``covered`` percent of the time are part of one longer phrase are left out.
    """
    phrases = found.where("size > 1")
    counts = found.where("size > 0").select("lang", "phrase", "count")
    cuts = _parts(phrases)
    for side in ("left", "right"):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(side[0])), ["lang", side])
    score = F.expr("(1000000BD * cast(count as decimal(16)) * cast(count as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(weakest)
    scored = scored.join(_inner(phrases), ["lang", "phrase"], "left")
    scored = scored.where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True)))
    return scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")


def best_phrases(found: DataFrame, count: int = 2000) -> DataFrame:
    """The first ``count`` scored phrases of each language, numbered from 1; ``n`` is the
    number of the language's words."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    scored = score_phrases(found).withColumn("share", F.expr("pmod(xxhash64(phrase), 256)"))
    # First within shares of a language, so that no task sorts all of its phrases.
    for keys in (["lang", "share"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        scored = scored.where(F.col("rank") <= count)
    totals = found.where("size = 0").select("lang", F.col("count").alias("n"))
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
