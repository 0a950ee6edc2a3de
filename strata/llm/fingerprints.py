"""Document fingerprints: threshold-scaled sketches of word 5-grams.

A sketch keeps every 5-gram hash below a fixed fraction of all hash values, so its
size follows the text's, and texts of very unequal length stay comparable: how much
of a short text a long one contains can be read from the hashes alone. The sketch of
a union is the union of the sketches. A text with few 5-grams keeps its
``FEWEST_HASHES`` smallest hashes, so short texts are compared exactly.

A fingerprint is text: eight Base64 characters for each hash, in ascending order. An
empty text has an empty one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.text_arrays import distinct_per_document, find_words, ngram_hashes, span_hashes, text_slices

NGRAM_WORDS = 5
#: Hashes have this many bits; those below ``2**HASH_BITS // KEPT_ONE_IN`` are always kept.
HASH_BITS = 48
KEPT_ONE_IN = 8
FEWEST_HASHES = 32
#: Documents whose fingerprints a task computes at once.
ROWS = 500

_LIMIT = (1 << HASH_BITS) // KEPT_ONE_IN


def sketches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The kept hashes of all texts in a row, ascending within a text, and each text's bounds."""
    kept, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for part in text_slices(texts):
        words = find_words(part)
        hashes, bounds = ngram_hashes(span_hashes(part.data, words.starts, words.ends), words.bounds, NGRAM_WORDS)
        hashes, bounds = distinct_per_document(hashes >> np.uint64(64 - HASH_BITS), bounds)
        rank = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
        keep = (hashes < _LIMIT) | (rank < FEWEST_HASHES)
        kept.append(hashes[keep].astype(np.int64))
        sizes.append(np.diff(np.concatenate([[0], np.cumsum(keep)])[bounds]))
    return np.concatenate(kept), np.cumsum(np.concatenate(sizes))


def _complete_below(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each sketch, the value below which it holds all hashes of its text."""
    sizes = np.diff(bounds)
    last = np.append(hashes, 0)[np.maximum(bounds[1:] - 1, 0)]
    return np.where(sizes < FEWEST_HASHES, 1 << HASH_BITS, np.maximum(last + 1, _LIMIT))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard index of each text of ``a`` with the same one of ``b``, and the share of a's 5-grams that b contains.

    Both are 1 for two texts without words, and 0 if only one has none or if none of a
    very short text's hashes is among those that a long one's sketch keeps.
    """
    limit = np.minimum(_complete_below(*a), _complete_below(*b))
    owner, value = (np.concatenate(x) for x in zip(*((np.repeat(np.arange(len(limit)), np.diff(bounds)), hashes) for hashes, bounds in (a, b))))
    of_a = np.arange(len(owner)) < len(a[0])
    inside = value < limit[owner]
    owner, value, of_a = owner[inside], value[inside], of_a[inside]
    order = np.lexsort((value, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (value[order][1:] == value[order][:-1])
    count = lambda owners: np.bincount(owners, minlength=len(limit))
    common, all_a, every = count(owner[order][1:][same]), count(owner[of_a]), count(owner)
    bare = (np.diff(a[1]) == 0) & (np.diff(b[1]) == 0)
    return tuple(np.where(bare, 1.0, common / np.maximum(n, 1)) for n in (every - common, all_a))


def written(hashes: np.ndarray, bounds: np.ndarray) -> list[str]:
    """Each sketch as text."""
    raw = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BITS // 8:].tobytes()
    return [base64.b64encode(raw[a * 6:b * 6]).decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def read(fingerprints: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The sketches that ``written`` gave as text."""
    raw = np.frombuffer(base64.b64decode("".join(fingerprints)), np.uint8).reshape(-1, 6)
    wide = np.concatenate([np.zeros((len(raw), 2), np.uint8), raw], axis=1)
    return np.ascontiguousarray(wide).view(">u8").ravel().astype(np.int64), np.cumsum([0, *(len(f) // 8 for f in fingerprints)])


def merged(fingerprints: list[str]) -> str:
    """The fingerprint of all the texts together, from theirs alone."""
    hashes, bounds = read(fingerprints)
    limit = _complete_below(hashes, bounds).min() if fingerprints else 0
    union = np.unique(hashes)
    union = union[union < limit]
    union = union[(union < _LIMIT) | (np.arange(len(union)) < FEWEST_HASHES)]
    return written(union, np.array([0, len(union)]))[0]


def _schema(frame: DataFrame, dropped: Iterable[str], added: dict[str, str]) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema if f.name not in dropped and f.name not in added]
    return ", ".join(kept + [f"`{name}` {kind}" for name, kind in added.items()])


def _with_columns(batch: pa.RecordBatch, dropped: Iterable[str], added: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in dropped and n not in added]
    return pa.RecordBatch.from_arrays([*map(batch.column, kept), *added.values()], [*kept, *added])


def fingerprinted_batches(batches: Iterable[pa.RecordBatch], columns: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """What ``fingerprinted`` does, for use inside another step over Arrow batches."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            yield _with_columns(batch, columns, {new: pa.array(written(*sketches(batch.column(text))), pa.string()) for text, new in columns.items()})


def fingerprinted(documents: DataFrame, columns: dict[str, str] = {"text": "fingerprint"}) -> DataFrame:
    """``documents`` with the fingerprint of each text column in place of the texts.

    ``columns`` names the text columns and those that get their fingerprints. A null text
    reads as empty. Equal texts have equal fingerprints, on any cluster and in any run.
    """
    return documents.mapInArrow(lambda batches: fingerprinted_batches(batches, columns), _schema(documents, columns, dict.fromkeys(columns.values(), "string")))


def with_likeness(documents: DataFrame, one: str, other: str, likeness_column: str, contained_column: str | None = None) -> DataFrame:
    """``documents`` with the estimated Jaccard index of two fingerprint columns, and optionally the share of the first that the second contains.

    Null fingerprints read as those of empty texts.
    """
    names = [n for n in (likeness_column, contained_column) if n]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = likeness(*(read([x or "" for x in batch.column(c).to_pylist()]) for c in (one, other)))
            yield _with_columns(batch, (), dict(zip(names, map(pa.array, found))))

    return documents.mapInArrow(run, _schema(documents, (), dict.fromkeys(names, "double")))
