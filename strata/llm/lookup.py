"""Vectorised lookup of 64-bit keys in a table of bounded size."""

from __future__ import annotations

import numpy as np


class LookupTable:
    """Finds keys by their leading bits, then by a short walk; misses give 0."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray):
        order = np.argsort(keys)
        self._keys = np.concatenate([keys[order], np.full(1, 2**64 - 1, np.uint64)])
        self._values = [np.concatenate([v[order], np.zeros(1, v.dtype)]) for v in values]
        self._number()

    def _number(self) -> None:
        bits = max(1, (len(self._keys) - 1).bit_length())
        self._shift = np.uint64(64 - bits)
        self._index = np.zeros(2**bits, np.int32)
        for at in range(0, 2**bits, 1 << 18):
            some = np.arange(at, min(at + (1 << 18), 2**bits), dtype=np.uint64)
            self._index[at:at + (1 << 18)] = np.searchsorted(self._keys[:-1], some << self._shift)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Whether each query is a key, and its values."""
        at = self._index[queries >> self._shift]
        behind = np.flatnonzero(self._keys[at] < queries)
        while len(behind):
            at[behind] += 1
            behind = behind[self._keys[at[behind]] < queries[behind]]
        hit = (self._keys[at] == queries) & (at < len(self._keys) - 1)
        return hit, [np.where(hit, v[at], v.dtype.type(0)) for v in self._values]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each document's run of values."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]
