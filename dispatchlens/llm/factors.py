"""Longest previous factors: for each place in some texts, the longest string
from there on that also starts at an earlier place.

All suffixes are put in order.  Of the suffixes that start earlier, the one
that shares most with a suffix is either the nearest before it in that order
or the nearest after it, so two searches for the nearest smaller position
find it.
"""

from __future__ import annotations

import numpy as np


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each of the distinct ``values``, where the nearest smaller one before it is, or -1."""
    # One place further on, so that a smallest value stands before all others.
    values = np.concatenate(([-1], values))
    found = np.maximum(np.arange(-1, len(values) - 1), 0)
    open_ = np.flatnonzero(values[found] > values)
    # All values passed over so far are larger, so the search goes on from where theirs ended.
    while len(open_):
        found[open_] = found[found[open_]]
        open_ = open_[values[found[open_]] > values[open_]]
    return found[1:] - 1


def previous_factors(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The length of the longest previous factor at each byte of ``data``, and where it starts earlier.

    Text i has the bytes ``offsets[i]:offsets[i + 1]`` and belongs to group
    ``groups[i]``.  Factors never leave a text and are found within a group.  They are
    exact up to ``length``; longer ones have at least that length.  Without
    a factor both numbers are 0.
    """
    # Each text gets an end of its own, which equals nothing else.
    number = np.repeat(np.arange(len(groups)), np.diff(offsets))
    place = np.arange(len(data)) + number
    total = len(data) + len(groups)
    codes = np.empty(total, np.int64)
    codes[place] = data + 256 * groups[number].astype(np.int64)
    codes[offsets[1:] + np.arange(len(groups))] = 256 * (int(groups.max(initial=0)) + 1) + np.arange(len(groups))

    def ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        keys = keys[order]
        out = np.empty(total, np.int32)  # half the memory, for all levels stay
        out[order] = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1])))
        return out

    # ranks[i] orders suffixes by their first 2^i codes.
    ranks, size, base = [codes], 1, int(codes.max(initial=0)) + total
    while size * 2 <= length:
        ranks.append(ranked(ranks[-1].astype(np.int64) * base + np.roll(ranks[-1], -size)))
        size *= 2
    order = np.argsort(ranks[-1].astype(np.int64) * base + np.roll(ranks[-1], size - length), kind="stable")

    best, source = np.zeros(total, np.int64), np.zeros(total, np.int64)
    before = nearest_smaller(order)
    after = len(order) - 1 - nearest_smaller(order[::-1])[::-1]
    for near in (before, after):
        known = (near >= 0) & (near < total)
        own, other = order[known], order[near[known]]
        shared = np.zeros(len(own), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = ranks[level][own + shared] == ranks[level][other + shared]
            shared += same.astype(np.int64) << level
        better = shared > best[own]
        best[own[better]], source[own[better]] = shared[better], other[better]
    best, source = best[place], source[place]
    return best, np.where(best > 0, source - np.searchsorted(offsets[1:] + np.arange(len(groups)), source), 0)
