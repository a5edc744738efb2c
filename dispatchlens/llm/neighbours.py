"""Nearest neighbours by inner product with a small projected index.

Vectors get one more component that makes them equally long; the largest
inner product is then the smallest distance.  A few random normal projections
are stable: the squared distance of two projected vectors, divided by the true
one, follows a chi-square distribution.  A kd-tree over the projected vectors
gives candidates in order of projected distance.  They are compared in full,
until the test says that a nearer one would by now have been met.
"""

from __future__ import annotations

from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.llm.stored import stored

#: Projections; an even number, for which the chi-square distribution has a short form.
PROJECTIONS = 8
#: The search stops when a nearer vector would have been met with this probability.
CERTAINTY = 0.99
LEAF = 256
#: Vectors in one tree, and queries that one task brings to it.
BLOCK, QUERIES = 20_000, 2_000


def chi_square_quantile(probability: float, degrees: int = PROJECTIONS) -> float:
    """The value that a chi-square variable stays below with ``probability``."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        term = tail = exp(-middle / 2)
        for i in range(1, degrees // 2):
            term *= middle / 2 / i
            tail += term
        low, high = (middle, high) if 1 - tail < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points at the median of their widest dimension, down to leaves."""
    open_parts, leaves = [np.arange(len(points))], []
    while open_parts:
        part = open_parts.pop()
        if len(part) <= LEAF:
            leaves.append(np.sort(part))
            continue
        wide = np.ptp(points[part], axis=0).argmax()
        half = len(part) // 2
        order = np.argpartition(points[part, wide], half)
        open_parts += [part[order[:half]], part[order[half:]]]
    return leaves


def search(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, longest: float, k: int):
    """The up to k best vectors of a block for each query, as query number, vector
    number and inner product.  ``vectors`` are in the order that breaks ties;
    a vector is no neighbour of the query with the same row number."""
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    points = vectors @ directions[:-1] + rest[:, None] * directions[-1]
    asked = queries @ directions[:-1]
    leaves = kd_leaves(points)
    bounds = np.stack(
        [
            (np.maximum(np.maximum(points[leaf].min(axis=0) - asked, asked - points[leaf].max(axis=0)), 0) ** 2).sum(axis=1)
            for leaf in leaves
        ],
        axis=1,
    )
    order = np.argsort(bounds, axis=1)
    stop = chi_square_quantile(CERTAINTY)
    lengths = (queries**2).sum(axis=1) + longest**2
    best = np.full((len(queries), k), -np.inf)
    found, active = [], np.arange(len(queries))
    for turn in range(len(leaves)):
        # True squared distance of the k-th best so far, against the next leaf's projected one.
        far = lengths[active] - 2 * best[active, 0]
        active = active[bounds[active, order[active, turn]] <= stop * far]
        turn_leaves = order[active, turn]
        for number in np.unique(turn_leaves):
            own, leaf = active[turn_leaves == number], leaves[number]
            scores = np.einsum("qd,nd->qn", queries[own], vectors[leaf])
            scores[query_rows[own][:, None] == rows[leaf]] = -np.inf
            better = (scores >= best[own, :1]) & (scores > -np.inf)
            hit = better.any(axis=1)
            own, scores = own[hit], scores[hit]
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, top, axis=1)
            keep = (values >= best[own, :1]) & (values > -np.inf)
            found.append((np.repeat(own, keep.sum(axis=1)), leaf[top[keep]], values[keep]))
            best[own] = np.partition(np.concatenate([best[own], values], axis=1), -k, axis=1)[:, -k:]
            best[own] = np.sort(best[own], axis=1)
    query, vector, value = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int),) * 3
    keep = value >= best[query, 0]
    return query[keep], vector[keep], value[keep]


def nearest(vectors: DataFrame, is_query, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product with each query.

    ``is_query`` is a condition that picks the queries from ``vectors``; every other row
    is a candidate, whatever its key.  Returns ``query_id``, ``rank`` (from 1),
    ``key`` and ``score``, nearest first and ties by smaller key.  Vectors that are null, all
    zero, of another length than most, or hold null or non-finite values take
    no part.  A repeated query row is answered once for each row.
    """
    job = "neighbours"
    usable = f"forall({column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists({column}, x -> x <> 0)"
    clean = vectors.where(F.col(column).isNotNull()).where(usable)
    clean = stored(clean.select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("v"), is_query.alias("asks")), job)
    sizes = clean.groupBy(F.size("v").alias("d")).agg(
        F.count("*").alias("n"), F.sum(F.col("asks").cast("int")).alias("q"), F.max(F.expr("aggregate(v, 0d, (s, x) -> s + x * x)")).alias("m")
    )
    main = sizes.orderBy(F.desc("n"), "d").first()
    schema = f"query_row long, query_id {vectors.schema[key].dataType.simpleString()}, id {vectors.schema[key].dataType.simpleString()}, score double"
    if main is None:
        return vectors.sparkSession.createDataFrame([], schema).select(
            "query_id", F.lit(1).alias("rank"), F.col("id").alias(key), "score"
        )
    blocks, parts, longest = -(-main["n"] // BLOCK), -(-max(main["q"] or 0, 1) // QUERIES), float(np.sqrt(main["m"]))
    clean = clean.withColumn("row", F.monotonically_increasing_id()).where(F.size("v") == main["d"])
    # Every block of vectors meets every part of the queries once.
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    place = lambda seed, n: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(n))
    candidates = clean.select("row", "id", "v", place(0, blocks).alias("block"), spread(parts).alias("part"))
    asked = clean.where("asks").select("row", "id", "v", spread(blocks).alias("block"), place(1, parts).alias("part"))

    def meet(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_row": [], "query_id": [], "id": [], "score": []})
        block = block.sort_values(["id", "row"], ignore_index=True)
        query, vector, score = search(
            np.stack(queries["v"]), queries["row"].to_numpy(), np.stack(block["v"]), block["row"].to_numpy(), longest, k
        )
        own = queries.iloc[query]
        return pd.DataFrame({"query_row": own["row"].array, "query_id": own["id"].array, "id": block["id"].array[vector], "score": score})

    met = asked.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")).applyInPandas(meet, schema)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
