"""A Merkle manifest of a dataset: fingerprints that prove single rows.

Every row has a leaf digest.  The leaves of a section, such as a language, are
put in order, and every eight neighbours are hashed into their parent until one
digest is left, the section's root.  The sections' roots give the dataset's root
in the same way.  A row is proved by its siblings on the way up: whoever holds
the root can check a row without reading any other.

The tree is stored in blocks, aligned subtrees of up to 4096 leaves.  A block
keeps its digests in van Emde Boas order: the tree is split at half its height,
the top part comes first, then each subtree below it, and every part is laid out
in the same way.  A walk from a leaf to the root then stays in few short stretches
of the block whatever the size of a page or cache line.  The roots of the blocks
are the leaves of the next tier of blocks.

Blocks are built and read by separate tasks, so neither a large section nor a
large dataset meets in one task.  Repeated rows are leaves of their own, a null
section is a section that comes first, and an empty table has no root.
"""

from __future__ import annotations

import functools
import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlens.llm.stored import small_side, stored

#: Children of a node.
FAN = 8
#: Levels of a full block, its root included: 4096 leaves.
LEVELS = 5
#: Bytes of a digest.
SIZE = 32

STEP = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
KEY = ["section", "block"]


class Manifest(NamedTuple):
    """The stored tree: the rows' ``leaves``, ``tiers`` of blocks from the leaves up, and
    the same over the sections' roots."""

    leaves: DataFrame
    tiers: list[DataFrame]
    section_leaves: DataFrame
    section_tiers: list[DataFrame]
    levels: int

    def root(self) -> str | None:
        """The digest of the whole dataset, None without rows."""
        top = self.section_tiers[-1].first()
        return top.root if top else None


def digest_of(*values: Column) -> Column:
    """SHA-256, as lower-case hex text, of values written one after another as their
    UTF-8 length, a colon and their text; a null is written as ``-``."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


@functools.cache
def layout(levels: int) -> list[np.ndarray]:
    """Where the nodes of a complete subtree lie: for each depth, the place of every
    node from left to right."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = layout(levels // 2), layout(levels - levels // 2)
    top, bottom = (sum(map(len, part)) for part in (upper, lower))
    first = top + bottom * np.arange(FAN ** len(upper))
    return [*upper, *((first[:, None] + places).ravel() for places in lower)]


def capacity(levels: int) -> int:
    """Leaves of a full block."""
    return FAN ** (levels - 1)


def levels_for(total: int, most: int) -> int:
    """Levels of a block in a section of ``total`` leaves: a lone block ends at its single
    top node, one of several has full height."""
    return next((n for n in range(1, most) if capacity(n) >= total), most)


def _level_sizes(count: int, levels: int) -> list[int]:
    """How many nodes of each depth a block with ``count`` leaves has."""
    sizes = [count]
    for _ in range(levels - 1):
        sizes.insert(0, -(-sizes[0] // FAN))
    return sizes


def build_block(leaves: list[str], levels: int) -> bytes:
    """The digests of a block in van Emde Boas order, its root first."""
    places = layout(levels)
    nodes = np.zeros((sum(map(len, places)), SIZE), np.uint8)
    text, run = "".join(leaves), FAN * SIZE * 2
    for depth in range(len(places) - 1, -1, -1):
        level = np.frombuffer(bytes.fromhex(text), np.uint8).reshape(-1, SIZE)
        nodes[places[depth][: len(level)]] = level
        if depth:
            text = "".join(hashlib.sha256(text[i : i + run].encode()).hexdigest() for i in range(0, len(text), run))
    return nodes.tobytes()


def sibling_steps(nodes: bytes, count: int, levels: int) -> tuple[list[list[str]], list[list[str]]]:
    """For every leaf of a block, the digests to its left and to its right in each
    run of eight on the way to the block's root, as one text for each step."""
    places = layout(levels)
    table = np.frombuffer(nodes, np.uint8).reshape(-1, SIZE)
    left: list[list[str]] = [[]]
    right: list[list[str]] = [[]]
    width = 2 * SIZE
    for depth, size in enumerate(_level_sizes(count, len(places))[1:], 1):
        text = table[places[depth][:size]].tobytes().hex()
        below_left, below_right = [], []
        for at in range(size):
            low = at // FAN * FAN
            below_left.append([text[low * width : at * width], *left[at // FAN]])
            below_right.append([text[(at + 1) * width : (low + FAN) * width], *right[at // FAN]])
        left, right = below_left, below_right
    return left, right


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` within the section, from 0, and the section's ``total``.

    Rows are dealt out by ranges of their order and numbered within each range; the
    counts of the ranges, a small table, give the numbers before it.
    """
    order = ["section", *order]
    kept = stored(rows.withColumn("\0row", F.monotonically_increasing_id()), "merkle_rows")
    ordered = kept.repartitionByRange(*order, "\0row").sortWithinPartitions(*order, "\0row")
    ordered = stored(ordered.withColumn("\0row", F.monotonically_increasing_id()), "merkle_order")
    ordered = ordered.withColumn("\0range", F.shiftright("\0row", 33))
    ranges = ordered.groupBy("section", "\0range").agg(F.min("\0row").alias("\0first"), F.count(F.lit(1)).alias("\0count"))
    own = Window.partitionBy("section")
    earlier = own.orderBy("\0range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("\0before", F.coalesce(F.sum("\0count").over(earlier), F.lit(0)))
    ranges = ranges.withColumn("total", F.sum("\0count").over(own))
    ranges = stored(ranges.drop("\0count"), "merkle_ranges")
    found = ordered.join(small_side(ranges), ["section", "\0range"])
    found = found.withColumn("position", F.col("\0row") - F.col("\0first") + F.col("\0before"))
    return found.select(*rows.columns, "position", "total")


def _with_block(rows: DataFrame, levels: int) -> DataFrame:
    return rows.withColumn("block", F.expr(f"position div {capacity(levels)}"))


def _blocks(rows: DataFrame, most: int) -> DataFrame:
    """Hash the blocks of numbered digests: one task holds one block at a time."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        levels = levels_for(group["total"][0].as_py(), most)
        nodes = build_block(group["leaf"].to_pylist(), levels)
        first = group.slice(0, 1)
        return pa.table(
            {
                "section": first["section"],
                "block": first["block"],
                "total": first["total"],
                "count": pa.array([len(group)], pa.int32()),
                "levels": pa.array([levels], pa.int32()),
                "root": [nodes[:SIZE].hex()],
                "nodes": pa.array([nodes], pa.binary()),
            }
        )

    rows = _with_block(rows.select("section", "position", "total", "leaf"), most)
    schema = "section string, block long, total long, count int, levels int, root string, nodes binary"
    return stored(rows.groupBy(*KEY).applyInArrow(build, schema), "merkle_blocks")


def _tiers(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks over the leaves, blocks over their roots and so on, until each section
    has a single block: four tiers hold 10^14 rows."""
    tiers = [_blocks(leaves, levels)]
    while True:
        several = tiers[-1].where(F.col("total") > capacity(levels))
        if several.isEmpty():
            return tiers
        total = F.ceil(F.col("total") / capacity(levels)).cast("long")
        roots = several.select("section", F.col("block").alias("position"), total.alias("total"), F.col("root").alias("leaf"))
        tiers.append(_blocks(roots, levels))


def build_manifest(rows: DataFrame, columns: list[str], section: str, key: str, carried: Column | None = None, levels: int = LEVELS) -> Manifest:
    """Build the tree over the values of ``columns``, with a section for each value of
    ``section`` (text or null).  Leaves are in order of ``key``, null first, and rows
    that tie there in order of their digest.  ``carried`` travels with each leaf to its
    proof.  Other columns of ``rows``, whatever their names, play no part."""
    # A prefix keeps a null section apart from every text, and before it.
    named = F.coalesce(F.concat(F.lit("="), F.col(section)), F.lit(""))
    leaf = digest_of(*(F.col(f"`{c}`") for c in columns))
    carried = F.lit(None).cast("string") if carried is None else carried
    leaves = rows.select(named.alias("section"), F.col(key).alias("key"), leaf.alias("leaf"), carried.alias("carried"))
    leaves = stored(_numbered(leaves, ["key", "leaf"]), "merkle_leaves")
    tiers = _tiers(leaves, levels)
    tops = [tier.where(F.col("total") <= capacity(levels)) for tier in tiers]
    roots = [top.select(F.lit("").alias("section"), F.col("section").alias("key"), F.col("root").alias("leaf")) for top in tops]
    sections = stored(_numbered(functools.reduce(DataFrame.union, roots), ["key"]), "merkle_sections")
    return Manifest(leaves, tiers, sections, _tiers(sections, levels), levels)


def _steps(leaves: DataFrame, tier: DataFrame, above: DataFrame | None, most: int) -> DataFrame:
    """The leaves of a tier with ``steps``, their siblings up to the dataset's root.
    ``above`` has those of the tier's blocks, None if these are at the top."""
    blocks = tier.select(*KEY, "count", "levels", "nodes")
    if above is None:
        blocks = blocks.withColumn("above", F.array().cast(T.ArrayType(STEP)))
    else:
        blocks = blocks.join(above, KEY)
    columns = leaves.columns
    schema = T.StructType([*leaves.schema, T.StructField("steps", T.ArrayType(STEP))])

    def prove(rows: pa.Table, own: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        left, right = sibling_steps(row["nodes"], row["count"], row["levels"])
        upper_left, upper_right = ([step[side] for step in row["above"]] for side in ("left", "right"))
        at = (rows["position"].to_numpy() % capacity(most)).tolist()
        height = len(left[0]) + len(upper_left)
        lefts = pa.array([text for i in at for text in (*left[i], *upper_left)], pa.string())
        rights = pa.array([text for i in at for text in (*right[i], *upper_right)], pa.string())
        ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * height)
        steps = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([lefts, rights], ["left", "right"]))
        return rows.select(columns).append_column("steps", steps)

    dealt = _with_block(leaves, most).groupBy(*KEY)
    return dealt.cogroup(blocks.groupBy(*KEY)).applyInArrow(prove, schema)


def _walk_down(leaves: DataFrame, tiers: list[DataFrame], tops: DataFrame | None, levels: int) -> DataFrame:
    """Steps of all leaves.  ``tops`` has those of each section's single top block."""
    above = tops
    for below, tier in zip(tiers[-2::-1], tiers[:0:-1], strict=True):
        roots = below.where(F.col("total") > capacity(levels)).select("section", F.col("block").alias("position"))
        found = _steps(roots, tier, above, levels).select("section", F.col("position").alias("block"), F.col("steps").alias("above"))
        found = stored(found, "merkle_steps")
        if tops is not None:  # sections whose top block is in a lower tier
            found = found.union(tops.join(found.select("section").distinct(), "section", "left_anti"))
        above = found
    return _steps(leaves, tiers[0], above, levels)


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every leaf (``key``, ``leaf``, ``carried``) with its ``steps``: the digests to its
    left and right, then those of its parent and so on, up to the dataset's root.
    ``subroot`` is the root of its section."""
    sections = _walk_down(manifest.section_leaves, manifest.section_tiers, None, manifest.levels)
    sections = sections.select(F.col("key").alias("section"), F.col("leaf").alias("subroot"), F.col("steps").alias("above"))
    sections = stored(sections, "merkle_steps")
    tops = sections.select("section", F.lit(0).cast("long").alias("block"), "above")
    found = _walk_down(manifest.leaves, manifest.tiers, tops, manifest.levels)
    found = found.join(small_side(sections.select("section", "subroot")), "section")
    return found.select("key", "leaf", "carried", "subroot", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(steps, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]).cast("binary"), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    text = F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")
    return F.sha2(text.cast("binary"), 256)
