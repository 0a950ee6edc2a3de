"""Shuffle many small fixed-width entries as a few packed rows per bucket.

A task packs the entries that go to one bucket into one binary value, column by
column; the receiving task unpacks them into numpy arrays. This moves hundreds of
millions of entries at little more than their own size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "bucket int, entries binary"


def pack(bucket: np.ndarray, columns: Sequence[np.ndarray], buckets: int) -> pa.RecordBatch:
    """One row per bucket that has entries."""
    order = np.argsort(bucket, kind="stable")
    columns = [column[order] for column in columns]
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(bounds))
    blobs = [b"".join(column[bounds[i]:bounds[i + 1]].tobytes() for column in columns) for i in used]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(blobs, pa.binary())], ["bucket", "entries"])


def unpack(blobs: Iterable[bytes], dtypes: Sequence[str]) -> list[np.ndarray]:
    """The entries of packed values, as one array per column."""
    widths = [np.dtype(t).itemsize for t in dtypes]
    parts: list[list[np.ndarray]] = [[] for _ in dtypes]
    for blob in blobs:
        count, at = len(blob) // sum(widths), 0
        for k, (dtype, width) in enumerate(zip(dtypes, widths)):
            parts[k].append(np.frombuffer(blob, dtype, count, at))
            at += count * width
    return [np.concatenate(p) if p else np.zeros(0, t) for p, t in zip(parts, dtypes)]


def received(batches: Iterator[pa.RecordBatch], dtypes: Sequence[str]) -> list[np.ndarray]:
    """All entries that reached this task."""
    return unpack((blob for batch in batches for blob in batch.column("entries").to_pylist()), dtypes)
