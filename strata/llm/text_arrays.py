"""Words and word n-grams of Arrow text columns, as numpy arrays.

A text column is handled in slices of whole documents. Words are runs of bytes
other than space and the controls 9 to 13; their 64-bit hashes come from one
polynomial prefix sum over the slice, so no Python string is made per word.
Null texts read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_STEPS = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


class Slice(NamedTuple):
    """Consecutive documents of a batch: ``data`` holds their bytes, ``bounds`` where each begins and ends."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Byte ranges of a slice's words; document i has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(text: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole documents of about ``slice_bytes``."""
    text = text.cast(pa.string())
    if text.null_count:
        text = pc.fill_null(text, "")
    if len(text) == 0:
        return
    _, offsets, values = text.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(text) + 1, text.offset * 4).astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1)
        yield Slice(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def find_words(part: Slice) -> Words:
    """Byte ranges of the words of each document; no word crosses documents."""
    solid = ~_WHITE[part.data]
    cut = np.zeros(len(solid) + 1, bool)
    cut[part.bounds] = True
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1] | cut[1:-1]
    ends[:-1] &= ~solid[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, part.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES * 5 // 4), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """64-bit hashes of byte ranges; with ``fold_case``, A-Z hash as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = _BYTE_CODES[_LOWER[data]] if fold_case else _BYTE_CODES[data]
    np.cumsum(codes * _power_table(_BASE, len(data))[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the bounds of each document's runs.

    A document with fewer words has its whole sequence as one run; one without
    words has none.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(padded) - size + 1, np.uint64)
    for k in range(size):
        total += padded[k:k + len(total)] * _STEPS[k]
    values = total[first]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        values[out_bounds[i]] = (words[bounds[i]:bounds[i + 1]] * _STEPS[:counts[i]]).sum(dtype=np.uint64)
    return mix(values), out_bounds


def distinct_per_document(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct values in ascending order, and their bounds."""
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((values, document))
    values, document = values[order], document[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (document[1:] != document[:-1])
    return values[keep], np.searchsorted(document[keep], np.arange(len(bounds)))
