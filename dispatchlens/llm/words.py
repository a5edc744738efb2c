"""Words of many texts at once, as arrays.

A text column arrives in a task as one Arrow buffer of bytes with row
offsets.  These helpers find and hash every word of that buffer with numpy,
so no Python object is made per word.  Texts are cut into blocks of whole
rows, which bounds the memory that a block needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Hashes of all words in reading order.  Row i of the block has the words
    ``rows[i]:rows[i + 1]``; word j covers the bytes ``start[j]:end[j]``."""

    hashes: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    end: np.ndarray


def separators(chars: bytes) -> np.ndarray:
    """A table over the 256 byte values that is true for ``chars``."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_SPACE_TABLE = separators(SPACES)


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow text column and its row offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(column, size: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole rows of about ``size`` bytes.

    Yields the first row's number, the bytes and the row offsets.  A text
    longer than ``size`` is a block of its own.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        after = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        after = min(max(after, row + 1), rows)
        part = offsets[row : after + 1]
        yield row, data[part[0] : part[-1]], part - part[0]
        row = after


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < n:
        size = 1 << (int(n) - 1).bit_length()
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, window: int = 1 << 18) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order of start.

    A polynomial hash: the difference of two running sums, moved to power 0.
    Sums are taken over about ``window`` bytes at a time.
    """
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        after = max(int(np.searchsorted(end, low + window)), at + 1)
        high = int(end[at:after].max())
        up, down = powers(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        a, b = start[at:after] - low, end[at:after] - low
        out[at:after] = (sums[b] - sums[a]) * down[a]
        at = after
    return mix(out)


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True, split: np.ndarray = _SPACE_TABLE) -> Words:
    """Find and hash the words of a block: longest runs of bytes outside ``split``.
    Words never cross rows.  ``lower`` folds the letters A to Z."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = ~split[data]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    edges = offsets[1:-1]
    after[edges[edges > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(_LOWER[data] if lower else data, start, end)
    return Words(hashes, np.searchsorted(start, offsets), start, end)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the offsets of the
    rows.  A row with fewer words, but at least one, has its whole sequence."""
    counts = np.diff(found.rows)
    total = len(found.hashes)
    runs = np.zeros(total, np.uint64)
    # Rows shorter than a run: words beyond the row's end are left out of its hash.
    left = np.repeat(found.rows[1:], counts) - np.arange(total)
    for step in range(size):
        runs *= np.uint64(0xD6E8FEB86659FD93)
        shifted = np.zeros(total, np.uint64)
        shifted[: max(total - step, 0)] = found.hashes[step:]
        runs += np.where(left > step, shifted, np.uint64(step + 1))
    first = np.repeat(found.rows[:-1], counts) == np.arange(total)
    keep = (left >= size) | (first & (left < size))
    kept_rows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(runs[keep]), np.concatenate(([0], np.cumsum(kept_rows)))
