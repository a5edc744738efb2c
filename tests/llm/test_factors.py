"""Longest previous factors against brute force, on random made-up texts."""

import numpy as np
import pytest

from dispatchlens.llm.factors import nearest_smaller, previous_factors


def brute_force(texts: list[bytes], groups: list[int]) -> list[int]:
    starts = [(g, t[i:]) for g, t in zip(groups, texts) for i in range(len(t))]

    def shared(a: bytes, b: bytes) -> int:
        return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))

    return [max((shared(s, e) for h, e in starts[:i] if h == g), default=0) for i, (g, s) in enumerate(starts)]


@pytest.mark.parametrize("letters", [1, 2, 4])
@pytest.mark.parametrize("length", [1, 2, 7, 16])
def test_factors_equal_brute_force(letters, length):
    rng = np.random.default_rng(letters * 100 + length)
    for _ in range(12):
        texts = [bytes(rng.integers(97, 97 + letters, rng.integers(0, 70)).tolist()) for _ in range(5)]
        groups = np.sort(rng.integers(0, 3, 5))
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        whole = b"".join(texts)
        found, earlier = previous_factors(np.frombuffer(whole, np.uint8), offsets, groups, length)
        want = brute_force(texts, groups.tolist())
        assert np.minimum(found, length).tolist() == np.minimum(want, length).tolist()
        for i in np.flatnonzero(found).tolist():
            assert earlier[i] < i and whole[earlier[i] :][: found[i]] == whole[i:][: found[i]]


def test_no_texts_have_no_factors():
    found, earlier = previous_factors(np.zeros(0, np.uint8), np.zeros(2, np.int64), np.zeros(1, np.int64), 5)
    assert len(found) == len(earlier) == 0


def test_nearest_smaller_value_before_each():
    assert nearest_smaller(np.array([3, 1, 4, 2, 5, 0])).tolist() == [-1, -1, 1, 1, 3, -1]
