"""A bigram language model held in a log-frequency Bloom filter.

Counts of words and word pairs are rounded down to powers of two.  An n-gram
of level q is entered in the filters of the levels 1 to q, so its count is
found by asking for one level after the other until the answer is no.  The
filters take about ten bits for each entry and hold no words, which lets every
worker have a copy.  Where they are too large for that, the pairs are dealt over several
passes.  Word and pair counts are mixed to a smoothed probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.stored import stored
from dispatchlens.llm.words import blocks, mix, words

#: Probes and bits for each entry of a filter: about 1 in 80 absent entries is found.
PROBES, BITS = 4, 10
LEVELS = 48
#: The token that ends every text, and stands before its first word.
END = np.uint64(0x5851F42D4C957F2C)
#: Share of the pair estimate in a probability.
PAIR_SHARE = 0.3
#: Bytes of filters that are sent to each worker at a time.
FILTER_BYTES = 1 << 30
#: Words whose exact counts are sent to each worker, at most; others are joined.  Only
#: the plain word model needs exact counts.
FREQUENT_WORDS = 1_000_000
#: Tokens that a task counts together before the shuffle.
COUNTED_TOGETHER = 2_000_000


def token_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token of a block and of the pair it ends, and row offsets.
    Word keys are even and pair keys odd."""
    found = words(data, offsets)
    tokens = np.insert(found.hashes, found.rows[1:], END) & ~np.uint64(1)
    before = np.concatenate(([END], tokens[:-1]))
    rows = found.rows + np.arange(len(found.rows))
    return tokens, mix(before * np.uint64(5) + tokens) | np.uint64(1), rows


def levels_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.frexp(counts.astype(np.float64))[1]


def count_ngrams(texts: DataFrame, cells: int) -> DataFrame:
    """Exact counts of all words and pairs of ``text``: ``cell``, ``key``, ``count``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def totals() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            cell = (keys >> np.uint64(8)) % np.uint64(cells)
            columns = [pa.array(cell.astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)]
            return pa.RecordBatch.from_arrays(columns, ["cell", "key", "count"])

        for batch in batches:
            for _, data, offsets in blocks(batch.column("text")):
                tokens, pairs, _ = token_keys(data, offsets)
                held += [tokens, pairs]
                size += 2 * len(tokens)
                if size > COUNTED_TOGETHER:
                    yield totals()
                    held, size = [], 0
        if held:
            yield totals()

    found = texts.select("text").mapInArrow(count, "cell int, key long, count long")
    return found.repartition(cells, "cell").groupBy("cell", "key").agg(F.sum("count").alias("count"))


def _probes(keys: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Bit numbers of entries within filters of ``sizes`` bits."""
    hashes = mix(keys + np.array([level], np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    for i in range(PROBES):
        yield (((low + np.uint64(i) * high) & np.uint64(0xFFFFFFFF)) * sizes) >> np.uint64(32)


def build_filters(counts: DataFrame) -> DataFrame:
    """Rows of two kinds: each word's ``key`` and ``count``, and the ``bits`` of each
    filter, which holds the pairs or words of one ``cell`` from one ``level`` up."""

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "count", "pairs", "cell", "level", "bits"]
        types = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.binary()]
        held = [[b.column(i).to_numpy() for i in range(3)] for b in batches]
        if not held:
            return
        cells, keys, counts = (np.concatenate(c) for c in zip(*held))
        held.clear()
        word = keys & 1 == 0
        n = int(word.sum())
        known = [pa.array(keys[word]), pa.array(counts[word]), *(pa.nulls(n, t) for t in types[2:])]
        yield pa.RecordBatch.from_arrays(known, names)
        levels = levels_of(counts)
        for cell in np.unique(cells):
            for pairs in (False, True):
                own = (cells == cell) & (word != pairs)
                own_keys, own_levels = keys[own].view(np.uint64), levels[own]
                for level in range(1, int(own_levels.max(initial=0)) + 1):
                    entries = own_keys[own_levels >= level]
                    size = (BITS * len(entries) + 63) // 8
                    bits = np.zeros(8 * size, bool)
                    for at in _probes(entries, level, np.uint64(8 * size)):
                        bits[at.astype(np.int64)] = True
                    row = [None, None, pairs, int(cell), level, np.packbits(bits, bitorder="little").tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    return counts.select("cell", "key", "count").mapInArrow(
        build, "key long, count long, pairs boolean, cell int, level int, bits binary"
    )


class Filters(NamedTuple):
    """The filters of all words, and of the pairs of some cells, in one array.  ``start`` and
    ``size`` give the first byte and the number of bits of each, by kind, level and cell."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    #: The cells whose pairs are here.
    held: range

    def cells(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(8)) % np.uint64(self.start.shape[2])).astype(np.int64)

    def has_pairs(self, keys: np.ndarray) -> np.ndarray:
        """Whether the filters can tell the counts of these pairs."""
        cells = self.cells(keys)
        return (cells >= self.held.start) & (cells < self.held.stop)

    def counts(self, keys: np.ndarray, pairs: bool) -> np.ndarray:
        """Estimated counts of keys; 0 where a key was not seen."""
        level = np.zeros(len(keys), np.int64)
        cells = self.cells(keys)
        left = np.arange(len(keys))
        for q in range(1, LEVELS):
            start, size = self.start[int(pairs), q][cells[left]], self.size[int(pairs), q][cells[left]]
            found = size > 0
            for at in _probes(keys[left], q, size.astype(np.uint64)):
                at = np.where(found, at.astype(np.int64), 0)
                found &= self.data[np.minimum(start + (at >> 3), len(self.data) - 1)] >> (at & 7).astype(np.uint8) & 1 == 1
            left = left[found]
            if not len(left):
                break
            level[left] = q
        # The middle of a level's range, on a log scale; level 1 is exact.
        return np.where(level > 0, np.where(level == 1, 1.0, 2.0 ** (level - 0.5)), 0.0)


def parts_of_cells(built: DataFrame, cells: int) -> list[range]:
    """Cut the cells into runs whose filters of pairs fit into FILTER_BYTES beside those of all words."""
    sizes = np.zeros((2, cells), np.int64)
    filters = built.where("bits is not null").groupBy("pairs", "cell").agg(F.sum(F.length("bits")).alias("bytes"))
    for row in filters.collect():
        sizes[int(row["pairs"]), row["cell"]] = row["bytes"]
    room = max(FILTER_BYTES - int(sizes[0].sum()), FILTER_BYTES // 2)
    parts, at = [], 0
    while at < cells:
        after = at + max(int(np.searchsorted(np.cumsum(sizes[1, at:]), room, side="right")), 1)
        parts.append(range(at, after))
        at = after
    return parts


def collect_filters(built: DataFrame, cells: int, held: range) -> Filters:
    """Bring together the filters of all words and of the pairs in the cells ``held``."""
    filters = built.where(f"bits is not null and (not pairs or cell >= {held.start} and cell < {held.stop})")
    data = np.zeros((filters.agg(F.sum(F.length("bits"))).first()[0] or 0) + 1, np.uint8)
    start, bits, used = np.zeros((2, LEVELS, cells), np.int64), np.zeros((2, LEVELS, cells), np.int64), 0
    for row in filters.select("pairs", "level", "cell", "bits").toLocalIterator():
        part = np.frombuffer(row["bits"], np.uint8)
        at = int(row["pairs"]), row["level"], row["cell"]
        start[at], bits[at] = used, 8 * len(part)
        data[used : used + len(part)] = part
        used += len(part)
    return Filters(data, start, bits, held)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score ``text`` of every row with a model of the texts of ``training``.

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (exact add-one word model) and ``score``, both log10
    probabilities.  A null or blank text has just its end.  A token never seen has the
    chance of a new word: distinct words over all tokens plus distinct words.
    Repeated rows count each time, and an empty table gives no rows.
    Columns of ``docs`` with these names are replaced.
    """
    session, job = docs.sparkSession, "language_model"
    cells = max(8, int(session.conf.get("spark.sql.shuffle.partitions")))
    built = stored(build_filters(count_ngrams(training, cells)), job)
    known = built.where("bits is null").select("key", "count")
    by_level = known.groupBy(F.floor(F.log2("count")).cast("int").alias("q")).agg(F.count("*").alias("n"), F.sum("count").alias("total"))
    by_level = sorted(map(tuple, by_level.collect()), reverse=True)
    distinct, total = sum(n for _, n, _ in by_level), sum(t for _, _, t in by_level)
    least, room = 1 << 62, FREQUENT_WORDS
    for q, n, _ in by_level:
        room -= n
        if room < 0:
            break
        least = 1 << q
    frequent = known.where(F.col("count") >= least).toArrow().sort_by("key")
    frequent = frequent["key"].to_numpy(), frequent["count"].to_numpy()
    first, *others = parts_of_cells(built, cells)
    shared = session.sparkContext.broadcast((collect_filters(built, cells, first), *frequent))
    names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*names)

    def evaluate(text):
        import pandas as pd

        filters, keys, counts = shared.value
        parts = []
        slices = (pa.array(text[i : i + 500], pa.large_string(), from_pandas=True) for i in range(0, len(text), 500))
        for _, data, offsets in (block for part in slices for block in blocks(part, 1 << 19)):
            tokens, pairs, rows = token_keys(data, offsets)
            unique, at = np.unique(tokens, return_inverse=True)
            places = np.minimum(np.searchsorted(keys, unique.view(np.int64)), max(len(keys) - 1, 0))
            exact = np.where(keys[places] == unique.view(np.int64), counts[places], 0) if len(keys) else np.zeros(len(unique), int)
            word, exact = filters.counts(unique, False)[at], exact[at]
            unique, at = np.unique(pairs, return_inverse=True)
            pair, here = filters.counts(unique, True)[at], filters.has_pairs(unique)[at]
            before = np.concatenate(([0.0], word[:-1]))
            before[rows[:-1]] = word[rows[1:] - 1]  # the first word follows an end
            alone = np.where(word > 0, word, distinct) / max(total + distinct, 1)
            mixed = PAIR_SHARE * np.minimum(pair / np.maximum(before, 1), 1) + (1 - PAIR_SHARE) * alone
            score = np.log10(np.where(before > 0, mixed, alone)) if distinct else np.zeros(len(word))
            score = np.where(here, score, 0)  # the other pairs' scores come from other passes
            base = np.where(exact > 0, np.log10((exact + 1) / (total + distinct + 1)), 0)
            sums = [np.add.reduceat(v, rows[:-1]) for v in (exact > 0, base, score)]
            cut = np.concatenate(([0], np.cumsum(exact == 0)))[rows]
            rare = tokens[exact == 0].view(np.int64)
            parts.append(
                pd.DataFrame(
                    {
                        "n_tokens": np.diff(rows),
                        "n_known": sums[0].astype(np.int64),
                        "base_score": sums[1],
                        "score": sums[2],
                        "rare": [rare[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())],
                    }
                )
            )
        return pd.concat(parts, ignore_index=True)

    def evaluated():
        """The model's column with the filters that are shared now."""
        kind = "n_tokens long, n_known long, base_score double, score double, rare array<long>"
        return F.pandas_udf(evaluate, kind)("text")

    scored = docs.withColumn("\0model", evaluated())
    scored = stored(scored if others else scored.drop("text"), job).withColumn("\0row", F.monotonically_increasing_id())
    more = []
    for held in others:
        shared.unpersist()
        shared = session.sparkContext.broadcast((collect_filters(built, cells, held), *frequent))
        more.append(stored(scored.select("\0row", evaluated()["score"].alias("score")), job))
    if more:
        more = reduce(DataFrame.union, more).groupBy("\0row").agg(F.sum("score").alias("\0more"))
        scored = scored.join(stored(more, job), "\0row")
    else:
        scored = scored.withColumn("\0more", F.lit(0.0))
    # Words without an exact count in the table of frequent ones get it from a join.
    rare = scored.select("\0row", F.explode("`\0model`.rare").alias("key")).join(known, "key", "left")
    chance = F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(total + distinct + 1)))
    rare = rare.groupBy("\0row").agg(F.count("count").alias("\0known"), F.sum(chance).alias("\0base"))
    return scored.join(rare, "\0row", "left").select(
        *(F.col(f"`{c}`") for c in docs.columns if c != "text"),
        "`\0model`.n_tokens",
        (F.col("`\0model`.n_known") + F.coalesce("\0known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("`\0model`.base_score") + F.coalesce("\0base", F.lit(0.0))).alias("base_score"),
        (F.col("`\0model`.score") + F.col("\0more")).alias("score"),
    )
