"""Pack documents into training sequences of a fixed number of tokens.

Minimum bin slack: each sequence starts with the longest piece left, and a
subset-sum search over the lengths that are left finds the combination that
fills it best.  The search keeps its reachable sums as the bits of one
integer.  Only lengths matter to it, so it runs on the number of pieces of
each length (as many rows as a sequence has tokens, whatever the input), and
a combination that was found is used as often as the counts allow.  Spark then
numbers the pieces of each length and looks up the place of each number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlens.llm.bpe import _PLAIN_BELOW, WORD_PATTERN, Encoder, map_token_ids
from dispatchlens.llm.stored import stored

#: Parts that the pieces of one length are numbered in; a very common length is spread over them.
PARTS = 64
#: Chunks of text that a worker remembers from one run of texts to the next.  Most are
#: rare, and the library encodes them again faster than a full memory could be kept.
LIBRARY_REMEMBERED = 50_000

PIECE = T.StructType(
    [
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)
PIECE_WITH_IDS = T.StructType([*PIECE.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])


def _library_words(encoder: Encoder, texts: list[str]) -> None:
    """Have the tiktoken library encode the words that the encoder doesn't know
    yet, all in one call; packing needs only the ids."""
    vocabulary = encoder.vocabulary
    if not hasattr(encoder, "library"):
        ranks = {t: i for i, t in vocabulary.token.items() if i not in vocabulary.special.values()}
        merged = [encoder.vocabulary.rank[pair[1:]] for _, pair in sorted(vocabulary.parts.items())]
        if merged != sorted(merged):
            raise ValueError("the vocabulary's ids are not in the order of its merges")
        encoder.library = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    plain = [
        c
        for c in encoder.unknown_chunks(texts, LIBRARY_REMEMBERED)
        if c and not c[0].isspace() and (c.isascii() or max(c) < _PLAIN_BELOW) and not any(s in c for s in vocabulary.special)
    ]
    if not plain:
        return
    ids = np.array(encoder.library.encode_ordinary(" " + " ".join(plain)), "<u4")
    token_ends = np.cumsum(encoder.offsets[ids.astype(np.int64) + 1] - encoder.offsets[ids])
    chunk_ends = np.cumsum([len(c.encode()) + 1 for c in plain])
    cuts = (4 * (np.searchsorted(token_ends, chunk_ends) + 1)).tolist()
    raw = ids.tobytes()
    encoder.remember({c: raw[a:b] for c, a, b in zip(plain, [0, *cuts], cuts)})


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Encode texts, end each with ``end_id`` and cut those over ``capacity``
    tokens; the first piece takes what isn't a whole sequence."""

    def cut(encoder: Encoder, text: str, ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(ids, np.uint32(end_id)).astype("<u4")
        first = len(ids) % capacity or capacity
        starts = [0, *range(first, len(ids), capacity)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            row = piece, a, b - a, zlib.crc32(ids[a:b].tobytes())
            yield (*row, ids[a:b].astype(np.int32)) if with_ids else row

    return map_token_ids(docs, vocabulary_path, cut, PIECE_WITH_IDS if with_ids else PIECE, prepare=_library_words)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The pieces, as length -> number, whose sum comes closest to ``room``."""
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:  # 1, 2, 4 ... copies reach every number of copies
            take = min(copies, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & mask
            left, copies = left - take, copies * 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Minimum bin slack over piece counts by length: (number of sequences,
    their pieces as length -> number), until no piece is left."""
    counts, plan = {n: c for n, c in counts.items() if c}, []
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest({n: c for n, c in rest.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in chosen.items())
        plan.append((times, chosen))
        for n, k in chosen.items():
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """For each run of piece numbers of one length, where the pieces go."""
    rows, used, sequence = [], {}, 0
    for times, chosen in plan:
        offset = 0
        for length, copies in chosen.items():
            first = used.get(length, 0)
            rows.append((length, first, sequence, copies, offset))
            used[length] = first + copies * times
            offset += length * copies
        sequence += times
    table = pd.DataFrame(rows, columns=["length", "first", "sequence", "copies", "offset"], dtype="int64")
    return table.sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``.  The pieces of a sequence lie side by side from offset 0.

    ``pieces`` must give the same rows in the same order each time it is
    read, as a stored table does.
    """
    numbered = pieces.withColumn("\0row", F.monotonically_increasing_id())
    numbered = numbered.withColumn("\0part", F.expr(f"`\0row` % {PARTS}"))
    counts = numbered.groupBy("length", "\0part").count().toPandas()  # at most capacity x PARTS rows
    counts = counts.sort_values(["length", "\0part"], ignore_index=True)
    before = counts.groupby("length")["count"].cumsum() - counts["count"]
    part_keys = (counts["length"] * PARTS + counts["\0part"]).to_numpy("int64")
    part_first = before.to_numpy("int64")
    totals = counts.groupby("length")["count"].sum()
    places = _places(plan_sequences({int(n): int(c) for n, c in totals.items()}, capacity))
    columns = {c: places[c].to_numpy() for c in places}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(), number.to_numpy() - 1
        number = number + part_first[np.searchsorted(part_keys, length * PARTS + part.to_numpy())]
        # Runs are in order of length and first number.
        order = np.lexsort((number, length))
        run, low = np.empty(len(length), np.int64), np.searchsorted(columns["length"], length)
        for n in np.unique(length):
            own = order[np.searchsorted(length[order], n) : np.searchsorted(length[order], n, side="right")]
            firsts = columns["first"][low[own[0]] : np.searchsorted(columns["length"], n, side="right")]
            run[own] = low[own] + np.searchsorted(firsts, number[own], side="right") - 1
        at, copies = number - columns["first"][run], columns["copies"][run]
        return pd.DataFrame(
            {
                "sequence_id": columns["sequence"][run] + at // copies,
                "offset": columns["offset"][run] + at % copies * length,
            }
        )

    number = F.row_number().over(Window.partitionBy("length", "\0part").orderBy("\0row"))
    placed = numbered.withColumn("\0number", number.cast("long"))
    placed = placed.withColumn("\0place", place("length", "\0part", "\0number"))
    return placed.select(*pieces.columns, "\0place.sequence_id", "\0place.offset")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode documents and pack them into sequences of ``capacity`` tokens.

    One row per piece: the document's other columns, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``, and the ids themselves with
    ``with_ids``.  A null or empty text is one piece that holds ``end_id``;
    repeated rows are packed once each; an empty table gives no rows.
    Columns of ``docs`` with one of these names are replaced.
    """
    docs = docs.drop("sequence_id", "offset")
    return pack(stored(token_pieces(docs, vocabulary_path, capacity, end_id, with_ids), "packing"), capacity)
