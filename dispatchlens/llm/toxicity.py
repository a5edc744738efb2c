"""Score toxic language by a weighted grammar over clauses.

Words are sorted into classes: insults, threats, targets, negations and verbs of
reported speech.  Small transducers read the classes of a clause and pass on
a factor for each insult or threat: more if somebody is addressed, less if it
is negated or only quoted.  They run side by side, as one composed machine,
and their factors multiply.  A text's score follows the clauses that matched.

Insults differ between languages and times, so their weights are learned from
labelled texts: words, and beginnings of words, that toxic texts have far more often.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.words import blocks, mix, separators, span_hashes, words

INSULT, THREAT, TARGET, NEGATION, REPORT = 1, 2, 3, 4, 5
#: Words of each class besides the learned insults.
WORDS = {
    THREAT: "kill hurt destroy beat punch stab shoot burn attack crush",
    TARGET: "you your yours yourself u du dich dir ihr euch tu toi vous vos usted ustedes",
    NEGATION: "not never no isn aren wasn weren don doesn didn nicht kein keine pas jamais nunca jamás",
    REPORT: "said says called calls wrote writes claimed quoted sagte nannte schrieb dit écrit dijo llamó escribió",
}
THREAT_WEIGHT = 2.0
#: Bytes of word beginnings that are learned besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: How much less likely than by chance a word's count in toxic texts must be (as a
#: log), its least log-odds, and the most learned words.
LEAST_EVIDENCE, LEAST_WEIGHT, MOST_WORDS = 9.0, 2.5, 100_000

_NOT_LETTERS = separators(bytes(b for b in range(128) if not chr(b).isalpha()))
_BREAKS = separators(b".!?;:\n")


class Transducer(NamedTuple):
    """Reads word classes.  ``moves`` maps (state, class) to the next state, or any
    other word to ``moves[state, None]``; ``factors`` holds what a match in a state weighs."""

    moves: dict[tuple[int, int | None], int]
    factors: dict[int, float]


#: A target in the same clause, a negation up to two words before it, reported speech before it.
TARGETED = Transducer({(0, TARGET): 1, (1, None): 1}, {1: 1.5})
NEGATED = Transducer({(0, NEGATION): 1, (1, None): 2, (2, None): 0, (1, NEGATION): 1, (2, NEGATION): 1}, {1: 0.6, 2: 0.6})
REPORTED = Transducer({(0, REPORT): 1, (1, None): 1}, {1: 0.7})


def clause_weight(classes: list[int], weights: list[float], grammar=(TARGETED, NEGATED, REPORTED)) -> float:
    """Run the composed transducers over one clause and add up its matches.

    The one for targets also reads the clause from its end, since a target may follow."""
    states, total = [0] * len(grammar), 0.0
    behind, state = [], 0
    for kind in reversed(classes):
        behind.append(TARGETED.factors.get(state, 1.0))
        state = TARGETED.moves.get((state, kind), TARGETED.moves.get((state, None), 0))
    for kind, weight, after in zip(classes, weights, reversed(behind)):
        if kind in (INSULT, THREAT):
            for state, part in zip(states, grammar):
                factor = part.factors.get(state, 1.0)
                weight *= max(factor, after) if part is TARGETED else factor
            total += weight
        states = [part.moves.get((s, kind), part.moves.get((s, None), 0)) for s, part in zip(states, grammar)]
    return total


class Lexicon(NamedTuple):
    """Sorted word hashes with their class and weight."""

    hashes: np.ndarray
    classes: np.ndarray
    weights: np.ndarray


def _word_forms(data: np.ndarray, offsets: np.ndarray):
    """The words of a block, and the hashes of each word and its beginnings."""
    found = words(data, offsets, split=_NOT_LETTERS)
    forms = [found.hashes]
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    for n in BEGINNINGS:
        long = np.flatnonzero(found.end - found.start >= n)
        form = np.zeros(len(found.hashes), np.uint64)
        form[long] = mix(span_hashes(lower, found.start[long], found.start[long] + n) + np.uint64(n))
        forms.append(form)
    return found, forms


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn insults from ``sample`` (text, label) and add the fixed classes."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(bool)
            seen: tuple[list, list] = [], []
            for row, data, offsets in blocks(batch.column("text")):
                found, forms = _word_forms(data, offsets)
                for i, (a, b) in enumerate(zip(found.rows[:-1].tolist(), found.rows[1:].tolist())):
                    seen[int(labels[row + i])].append(np.unique(np.concatenate([f[a:b] for f in forms])))
            for label, parts in enumerate(seen):
                if parts:
                    form, texts = np.unique(np.concatenate(parts), return_counts=True)
                    toxic = texts * label
                    columns = [pa.array(form.view(np.int64)), pa.array(toxic), pa.array(texts - toxic)]
                    yield pa.RecordBatch.from_arrays(columns, ["form", "toxic", "clean"])

    distinct = sample.dropDuplicates(["text"])  # copies say nothing new about a word
    totals = {r["label"]: r["count"] for r in distinct.groupBy("label").count().collect()}
    counts = distinct.select("text", "label").mapInArrow(count, "form long, toxic long, clean long")
    counts = counts.groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (totals.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (totals.get(0, 0) + 1))
    expected = (F.col("toxic") + F.col("clean")) * (totals.get(1, 0) / max(sum(totals.values()), 1))
    evidence = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    counts = counts.where((F.col("toxic") > 0) & (F.col("form") != 0) & (evidence >= LEAST_EVIDENCE))
    learned = counts.select("form", "toxic", odds.alias("weight"))
    learned = learned.where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("toxic"), "form").limit(MOST_WORDS).toPandas()
    table = {f: (INSULT, w) for f, w in zip(learned["form"].to_numpy("int64").view("uint64").tolist(), learned["weight"])}
    for kind, listed in WORDS.items():
        for word in listed.split():
            data = np.frombuffer(word.encode(), np.uint8)
            form = int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])
            table[form] = kind, THREAT_WEIGHT if kind == THREAT else 0.0
    hashes = np.array(sorted(table), np.uint64)
    return Lexicon(hashes, *(np.array([table[h][i] for h in hashes.tolist()]) for i in (0, 1)))


def text_weights(column, lexicon: Lexicon) -> np.ndarray:
    """The summed weight of the matched clauses of each text of an Arrow column."""
    out = []
    for _, data, offsets in blocks(column):
        found, forms = _word_forms(data, offsets)
        classes, weights = np.zeros(len(found.hashes), int), np.zeros(len(found.hashes))
        for form in forms[::-1]:  # whole words last: they overrule beginnings
            at = np.minimum(np.searchsorted(lexicon.hashes, form), len(lexicon.hashes) - 1)
            hit = np.flatnonzero(lexicon.hashes[at] == form)
            classes[hit], weights[hit] = lexicon.classes[at[hit]], lexicon.weights[at[hit]]
        total = np.zeros(len(offsets) - 1)
        matches = np.flatnonzero((classes == INSULT) | (classes == THREAT))
        if len(matches):
            # A clause is what lies between two break characters within a text.
            breaks = np.cumsum(_BREAKS[data])[found.start]
            texts = np.repeat(np.arange(len(offsets) - 1), np.diff(found.rows))
            new = np.flatnonzero((np.diff(breaks) != 0) | (np.diff(texts) != 0)) + 1
            edges = np.concatenate(([0], new, [len(classes)]))
            for clause in np.unique(np.searchsorted(edges, matches, side="right") - 1).tolist():
                a, b = edges[clause], edges[clause + 1]
                total[texts[a]] += clause_weight(classes[a:b].tolist(), weights[a:b].tolist())
        out.append(total)
    return np.concatenate(out) if out else np.zeros(0)


def _weights_column(lexicon: Lexicon, session):
    shared = session.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def weight(text):
        import pandas as pd

        return pd.Series(text_weights(pa.array(text, pa.large_string(), from_pandas=True), shared.value))

    return weight("text")


def calibrate(sample: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    """Slope and intercept that turn text weights into log-odds of label 1, by
    logistic regression on ``sample``, whose size is the caller's bound."""
    found = sample.select(_weights_column(lexicon, sample.sparkSession).alias("w"), "label").toPandas()
    x, y = np.log1p(found["w"].to_numpy(float)), found["label"].to_numpy(float)
    slope, base = 1.0, -1.0
    for _ in range(50):  # Newton steps with a weak pull towards the start
        p = 1 / (1 + np.exp(-(slope * x + base)))
        v = p * (1 - p)
        gradient = np.array([((p - y) * x).sum() + 0.1 * (slope - 1), (p - y).sum() + 0.1 * (base + 1)])
        curve = np.array([[(v * x * x).sum() + 0.1, (v * x).sum()], [(v * x).sum(), v.sum() + 0.1]])
        slope, base = np.array([slope, base]) - np.linalg.solve(curve, gradient)
    return float(slope), float(base)


def score(docs: DataFrame, lexicon: Lexicon, slope: float, base: float) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic.  Null, empty and unmatched
    texts have the lowest score; a column ``score`` is replaced."""
    weight = _weights_column(lexicon, docs.sparkSession)
    return docs.drop("score").withColumn("score", 1 / (1 + F.exp(-(F.log1p(weight) * slope + base))))
