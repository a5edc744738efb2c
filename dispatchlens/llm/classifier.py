"""A text classifier on hashed word n-grams.

Words and word pairs are hashed into a fixed table of weights.  Training is
logistic regression with follow-the-regularised-leader updates, which keep a
learning rate for each weight and leave rare, useless ones at zero.  A score is
the sparse dot product of a text's n-gram counts and the weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.words import blocks, mix, words

#: Weights in the table; the last one is the bias.
SIZE = 1 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` labelled documents, chosen by a hash of their key: ``text``,
    ``label``, ``order``.  Conflicting labels of a key count as the larger one."""
    labels = labels.where("label is not null").groupBy(key).agg(F.max("label").alias("label"))
    total = labels.count()
    order = F.xxhash64(F.col(key), F.lit("sample"))
    if total > rows:
        labels = labels.where(F.pmod(order, F.lit(1_000_000)) < F.lit(int(1_000_000 * rows / total)))
    # The sample is bounded by ``rows``, so its keys may go to every worker.
    return docs.select(key, "text").join(F.broadcast(labels), key).select("text", "label", order.alias("order"))


def ngram_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of every word and word pair of a block, and the texts' offsets."""
    found = words(data, offsets, lower=False)
    pairs = np.zeros_like(found.hashes)
    if len(pairs):
        pairs[1:] = mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:])
    first = found.rows[:-1][np.diff(found.rows) > 0]
    pairs[first] = found.hashes[first]  # a text's first word has no pair and counts twice
    slots = np.stack([found.hashes, pairs], axis=1).ravel() % np.uint64(SIZE - 1)
    return slots.astype(np.int64), found.rows * 2


def train(sample: DataFrame, epochs: int = 8, alpha: float = 5.0, l1: float = 0.02, l2: float = 1e-4) -> np.ndarray:
    """Weights fitted to ``sample`` (text, label, order).  The updates follow each
    other, so one task runs them; the sample's size is the caller's bound."""

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = []
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False)
            for row, data, offsets in blocks(batch.column("text")):
                slots, rows = ngram_slots(data, offsets)
                for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist())):
                    at, count = np.unique(slots[a:b], return_counts=True)
                    value = count / np.sqrt(max(b - a, 1))
                    texts.append((np.append(at, SIZE - 1), np.append(value, 1.0), float(labels[row + i])))
        z, n = np.zeros(SIZE), np.zeros(SIZE)

        def weights(at):
            return np.where(np.abs(z[at]) > l1, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / alpha + l2), 0)

        for _ in range(epochs):
            for at, value, label in texts:
                w = weights(at)
                gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
                rate = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
                z[at] += gradient - rate * w
                n[at] += gradient**2
        yield pa.RecordBatch.from_arrays([pa.array([weights(slice(None)).astype("<f4").tobytes()])], ["weights"])

    one = sample.repartition(1).sortWithinPartitions("order")
    found = one.mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(bytes(found[0]["weights"]), "<f4") if found else np.zeros(SIZE, "<f4")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row.  Null and empty
    texts have the score of the bias alone; a column ``score`` is replaced."""
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def probability(text):
        import pandas as pd

        table, out = shared.value, np.empty(len(text))
        for row, data, offsets in blocks(pa.array(text, pa.large_string(), from_pandas=True)):
            slots, rows = ngram_slots(data, offsets)
            sums = np.concatenate(([0.0], np.cumsum(table[slots], dtype=np.float64)))
            total = (sums[rows[1:]] - sums[rows[:-1]]) / np.sqrt(np.maximum(np.diff(rows), 1)) + table[-1]
            out[row : row + len(total)] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return pd.Series(out)

    return docs.withColumn("score", probability("text"))
