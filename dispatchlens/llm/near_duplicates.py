"""Near-duplicate documents by b-bit MinHash over word shingles.

Every document is reduced to the set of its word runs.  For each of many hash
functions the smallest hash of the set is found.  Groups of minima form band
keys, and documents that share one are candidates.  Of each minimum only the
lowest bits are kept, packed into a few long integers: the share of equal
bits, corrected for bits that agree by chance, estimates the similarity and
drops most false candidates.  The rest are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.grouping import shared_buckets, similar_groups
from dispatchlens.llm.stored import small_side, stored
from dispatchlens.llm.words import blocks, mix, shingles, words

#: 24 bands of 4 minima: at a similarity of 0.8, 3 pairs in a million share no band.
BANDS, ROWS = 24, 4
#: Bits kept of each minimum.
BITS = 4

_FACTORS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).reshape(2, -1, 1)


def minima(values: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(values), 2048):
        part = values[at : at + 2048] * (_FACTORS[0] | np.uint64(1)) + _FACTORS[1]
        np.minimum(low, part.min(axis=1), out=low)
    return low


def band_keys(low: np.ndarray) -> np.ndarray:
    """One key for each band of minima; bands never share a key."""
    bands = low.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, 16 to a long."""
    lanes = (low & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return (lanes << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64).view(np.int64)


def estimated_similarity(a: str, b: str):
    """Similarity of two packed signatures, corrected for chance agreement."""
    differ = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    ones = 0x1111111111111111  # the lowest bit of every lane
    lanes = lambda z: z.bitwiseOR(F.shiftrightunsigned(z, 1)).bitwiseOR(F.shiftrightunsigned(z, 2)).bitwiseOR(F.shiftrightunsigned(z, 3))
    unequal = F.aggregate(differ, F.lit(0), lambda total, z: total + F.bit_count(lanes(z).bitwiseAND(F.lit(ones))))
    chance = 1 / (1 << BITS)
    return (1 - unequal / (BANDS * ROWS) - chance) / (1 - chance)


def shingle_sets(column, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of an Arrow column."""
    for _, data, offsets in blocks(column):
        hashes, rows = shingles(words(data, offsets), size)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            yield np.unique(hashes[a:b])


def node_of(values: np.ndarray) -> int:
    """One number for a set; equal sets have the same."""
    return int(mix(values.sum(dtype=np.uint64) + mix(np.array([len(values)], np.uint64)))[0].view(np.int64))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs are similar.

    Two documents are linked if their sets' intersection is at least
    ``percent`` hundredths of their union.  Returns for each row of ``docs``
    its ``key``, ``n_shingles``, ``component_id`` (the smallest key reachable over
    links, its own included) and ``kept`` (it is that smallest one).

    A text with fewer words than a shingle has its whole sequence as its only
    shingle.  Null, empty and blank texts have no shingles and are linked with
    nothing.  Repeated rows are copies of each other; rows with a null key are
    grouped like others, but never give a component its name unless no other
    key is there.
    """
    job = "near_duplicates"

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, keys, bits = [], [], [], []
            for values in shingle_sets(batch.column("text"), shingle):
                low = minima(values)
                counts.append(len(values))
                nodes.append(node_of(values))
                keys.append(band_keys(low))
                bits.append(packed_bits(low))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array(counts, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(bits, pa.list_(pa.int64())),
                ],
                ["key", "n_shingles", "node", "buckets", "bits"],
            )

    texts = docs.select(F.col(key).alias("key"), "text")
    kind = texts.schema["key"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(sketch, f"key {kind}, n_shingles long, node long, buckets array<long>, bits array<long>"), job
    )
    # One item for each distinct set, however many documents have it.
    items = stored(
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(F.min("key").alias("key"), *(F.any_value(c).alias(c) for c in ("n_shingles", "buckets", "bits"))),
        job,
    )
    margin = 5 * sqrt(percent / 100 * (1 - percent / 100) / (BANDS * ROWS)) * (1 << BITS) / ((1 << BITS) - 1)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = list(shingle_sets(batch.column("text"), shingle))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([node_of(v) for v in values], pa.int64()),
                    pa.array([v.view(np.int64) for v in values], pa.list_(pa.int64())),
                ],
                ["node", "members"],
            )

    def sets(nodes: DataFrame) -> DataFrame:
        asked = stored(items.join(nodes, "node").select(F.col("key").alias("asked")).distinct(), job)
        found = texts.join(small_side(asked), F.col("key").eqNullSafe(F.col("asked")), "left_semi").select("text")
        return found.mapInArrow(hashed, "node long, members array<long>").join(nodes, "node").dropDuplicates(["node"])

    @F.pandas_udf("long")
    def common(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    def confirm(pairs: DataFrame) -> DataFrame:
        side = lambda name: items.select(
            F.col("node").alias(name), F.col("bits").alias(f"bits_{name}"), F.col("n_shingles").alias(f"n_{name}")
        )
        likely = pairs.join(side("a"), "a").join(side("b"), "b")
        # The smaller set bounds the intersection.
        likely = likely.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        likely = stored(
            likely.where(estimated_similarity("bits_a", "bits_b") >= percent / 100 - margin).select("a", "b", "n_a", "n_b"), job
        )
        found = stored(sets(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()), job)
        both = likely.join(found.select(F.col("node").alias("a"), F.col("members").alias("set_a")), "a")
        both = both.join(found.select(F.col("node").alias("b"), F.col("members").alias("set_b")), "b")
        both = both.withColumn("common", common("set_a", "set_b"))
        return both.where(f"100 * common >= {percent} * (n_a + n_b - common)").select("a", "b")

    members = shared_buckets(items.select("node", "buckets"), job)
    groups = similar_groups(members, confirm, lambda nodes: stored(sets(nodes), job), percent, job)
    named = items.select("node", "key").join(groups, "node", "left").select("node", "key", F.coalesce("root", "node").alias("root"))
    names = named.groupBy("root").agg(F.min("key").alias("component_id"))
    named = named.join(names, "root").select("node", "component_id")
    out = sketches.select("key", "n_shingles", F.expr("if(n_shingles > 0, node, null)").alias("node")).join(named, "node", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return out.select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept")
    )
