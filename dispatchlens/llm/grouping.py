"""Group similar items: candidate pairs from shared buckets, then components.

Items that share a bucket may be similar.  Comparing all pairs of a bucket
would grow with the square of its size, so items are first compared with the
bucket's hubs only, which joins almost all of a true group.  What is left are
items that share a bucket but lie in different groups.  In small buckets all of
these are compared.  For large ones, note that two similar sets can't both keep their rarest values to themselves, so of these items only pairs that share one
of their rarest values are compared.  No similar pair is lost by that, and
documents that merely share a common passage are never paired.  A pair within one
group can't change the groups and is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.stored import small_side, stored
from dispatchlens.llm.words import mix

#: Counters for how common values are.  Values that share one only make the search slower.
COUNTERS = 1 << 20
#: Items of a bucket whose pairs are all compared, unless they are in one group already.
SMALL_BUCKET = 16


def _counter(values: np.ndarray) -> np.ndarray:
    return (mix(values.view(np.uint64)) % np.uint64(COUNTERS)).astype(np.int64)


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """The smallest item reachable from each linked item: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``.  Distributed union-find: every
    step hangs each item's neighbours under the smallest of them, first the
    larger neighbours and then the smaller ones, until nothing moves.  The
    steps grow with the logarithm of a group's size.
    """
    now = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), job)
    state = None
    while True:
        new_state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        state = new_state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(small.union(least).distinct(), job)


def rarest_values(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest values of each set, as many as a similar set can't all lack.

    ``sets`` has ``node`` and ``members`` (distinct longs).  Returns ``node``, the set's
    size ``n``, ``value`` and its place ``at`` (from 0) in the set's order, rarest first.
    All sets follow one order, so sets whose intersection is at least ``percent``
    hundredths of their union share a value here.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            total += np.bincount(_counter(batch.column("members").flatten().to_numpy()), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["counter", "n"])

    counted = sets.select("members").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    # At most COUNTERS rows, kept as one byte each.
    common = np.zeros(COUNTERS, np.uint8)
    common[counted["counter"].to_numpy()] = 4 * np.log2(counted["n"].to_numpy())

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, members in zip(batch.column("node").to_pylist(), batch.column("members")):
                values = members.values.to_numpy()
                n = len(values)
                first = n - -(-percent * n // 100) + 1
                values = values[np.lexsort((values, common[_counter(values)]))[:first]]
                columns = [np.full(len(values), node), np.full(len(values), n), values, np.arange(len(values))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "n", "value", "at"])

    return sets.select("node", "members").mapInArrow(rarest, "node long, n long, value long, at long")


def pairs_between_groups(sets: DataFrame, groups: DataFrame, percent: int, job: str) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that may be similar: all that are, and few others."""
    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    placed = rarest_values(sets, percent).join(groups.join(sizes, "root"), "node", "left")
    placed = placed.withColumn("root", F.coalesce("root", "node")).withColumn("size", F.coalesce("size", F.lit(1)))
    placed = stored(placed, job)
    # The largest group at a value is compared with the others, not with itself.
    main = F.max(F.struct("size", "root"))["root"].alias("main")
    mixed = placed.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high"), main).where("low < high")
    placed = stored(placed.join(small_side(stored(mixed.select("value", "main"), job)), "value").drop("size"), job)
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("node", "root", "n", "at")]
    left = placed.where("root <> main").select("value", "main", *side("a"))
    both = left.join(placed.select("value", *side("b")), "value")
    both = both.where("root_a <> root_b and (root_b = main or root_a < root_b)")
    # At the first value that two sets share, what follows in each bounds their intersection.
    both = both.where(f"{100 + percent} * least(n_a - at_a, n_b - at_b) >= {percent} * (n_a + n_b)")
    return both.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def shared_buckets(items: DataFrame, job: str) -> DataFrame:
    """The buckets that different items share: a row of ``bucket``, ``node``, ``size`` and
    ``first`` (the bucket's smallest node) for each of their items.

    ``items`` has ``node`` (long) and ``buckets`` (array of long) for each item; a
    repeated item is one node.
    """
    members = items.select("node", F.explode("buckets").alias("bucket"))
    # Copies of one item share all their buckets, which says nothing about others.
    shared = members.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("first"), F.max("node").alias("last"))
    shared = stored(shared.where("first < last").drop("last"), job)
    return members.join(small_side(shared), "bucket").distinct()


def pairs_in_buckets(placed: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different groups in each bucket of ``placed`` (bucket, node, root)."""
    side = lambda name: placed.select("bucket", F.col("node").alias(f"node_{name}"), F.col("root").alias(f"root_{name}"))
    both = side("a").join(side("b"), "bucket").where("root_a < root_b")
    return both.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def similar_groups(
    members: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    sets: Callable[[DataFrame], DataFrame],
    percent: int,
    job: str,
) -> DataFrame:
    """Components of similar items as ``node``, ``root``; items without a link are left out.

    ``members`` has the rows of ``shared_buckets``.  ``confirm`` takes distinct pairs ``a``, ``b``
    and returns those that are similar: whose sets share at least ``percent`` hundredths of
    their union.  ``sets`` takes a stored table of distinct ``node`` and returns their sets as
    ``node``, ``members`` (array of distinct longs); they are read twice.
    """
    members = stored(members, job)
    # The item that shares most buckets is the likeliest original of its copies.
    degrees = members.groupBy("node").agg(F.sum("size").alias("degree"))
    hubs = members.join(degrees, "node").groupBy("bucket").agg(F.max(F.struct("degree", "node"))["node"].alias("hub"))
    members = stored(members.join(hubs, "bucket").select("bucket", "node", "size", "first", "hub"), job)
    near = members.select("node", F.explode(F.array("hub", "first")).alias("hub")).where("node <> hub")
    pairs = stored(near.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct(), job)
    links = stored(confirm(pairs), job)
    groups = connected_components(links, job)

    # Each item has been compared with its buckets' hubs, so only the others can have missed each other.
    others = members.where("node <> hub and node <> first")
    placed = others.join(groups, "node", "left").select("bucket", "node", "size", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = stored(placed.join(mixed.select("bucket"), "bucket"), job)
    rest = pairs_in_buckets(placed.where(f"size <= {SMALL_BUCKET}"))
    large = stored(placed.where(f"size > {SMALL_BUCKET}").select("node").distinct(), job)
    if large.take(1):
        rest = rest.union(pairs_between_groups(sets(large), groups, percent, job)).distinct()
    more = stored(confirm(rest.join(pairs, ["a", "b"], "left_anti")), job)
    return connected_components(more.union(groups), job) if more.take(1) else groups
