"""Encode texts piece by piece, each distinct piece once per worker.

A text is cut into pieces at places where the tokenizer always splits as well, so
its ids are those of its pieces in order. Pieces are known by a rolling hash;
their ids stay in a bounded memory that all documents of a worker share.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np

from strata.llm.text_arrays import Slice, find_words, span_hashes

#: Pieces kept per worker; beyond it the memory starts afresh.
KEPT_PIECES = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True

_encoders: dict[tuple[int, bool], PieceEncoder] = {}


def tokenizer_json(tokenizer_dir: str | None, name: str) -> str:
    """The tokenizer file's text; the folder defaults to the one ``TOKENIZER_DIR`` names."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def encoder_for(definition: str, keep_white: bool) -> PieceEncoder:
    """This worker's encoder of a tokenizer definition."""
    key = hash(definition), keep_white
    if key not in _encoders:
        _encoders[key] = PieceEncoder(definition, keep_white)
    return _encoders[key]


class PieceEncoder:
    """``keep_white``: white space belongs to the following word's piece, else it is dropped."""

    def __init__(self, definition: str, keep_white: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._keep_white = keep_white
        self._model = self._tokenizer.model
        self._direct = all(self._plain_ids(x) == self._tokenizer.encode(x, add_special_tokens=False).ids for x in ("a", "Token", " Word", " streams"))
        self._forget()

    def _plain_ids(self, text: str) -> list[int]:
        """Ids of a word of ASCII letters, without the tokenizer's text preparation."""
        text = text.replace(" ", "\u0120") if self._keep_white else text.strip().lower()
        return [token.id for token in self._model.tokenize(text)]

    def _forget(self) -> None:
        self._ids, self._held = np.zeros(1 << 20, np.uint16), 0
        self._old = self._new = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32))

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice's documents in a row, and the bounds of each document's ids."""
        starts, ends, bounds = _pieces(part, self._keep_white)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(part.bounds), np.int64)
        hashes = span_hashes(part.data, starts, ends, fold_case=not self._keep_white)
        keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._old[0]) + len(self._new[0]) + len(keys) > KEPT_PIECES + len(keys):
            self._forget()
        at, size = self._find(keys)
        missing = np.flatnonzero(size < 0)
        if len(missing):
            self._learn(part.data, keys[missing], starts[first[missing]], ends[first[missing]])
            at, size = self._find(keys)
        at, size = at[inverse], size[inverse]
        ends_of = np.cumsum(size, dtype=np.int64)
        ids = self._ids[np.arange(ends_of[-1]) + np.repeat(at - ends_of + size, size)]
        return ids.astype(np.uint32), np.concatenate([[0], ends_of])[bounds]

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, size = np.zeros(len(keys), np.int64), np.full(len(keys), -1, np.int32)
        for known, starts, sizes in (self._old, self._new):
            if len(known):
                spot = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                hit = known[spot] == keys
                at[hit], size[hit] = starts[spot[hit]], sizes[spot[hit]]
        return at, size

    def _learn(self, data: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        plain = [self._direct and x.isascii() and x.removeprefix(" ").isalpha() for x in texts]
        others = iter(self._tokenizer.encode_batch_fast([x for x, p in zip(texts, plain) if not p], add_special_tokens=False))
        ids = [self._plain_ids(x) if p else next(others).ids for x, p in zip(texts, plain)]
        sizes = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(sizes.sum()))
        if len(flat) and flat.max() > np.iinfo(self._ids.dtype).max:
            self._ids = self._ids.astype(np.uint32)
        while self._held + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ids[self._held:self._held + len(flat)] = flat
        places = self._held + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)[:-1]])
        self._held += len(flat)
        self._new = _merged(self._new, (keys, places, sizes))
        if 4 * len(self._new[0]) > len(self._old[0]):
            self._old, self._new = _merged(self._old, self._new), tuple(x[:0] for x in self._new)


def _merged(a: tuple, b: tuple) -> tuple:
    keys = np.concatenate([a[0], b[0]])
    order = np.argsort(keys, kind="stable")
    return keys[order], np.concatenate([a[1], b[1]])[order], np.concatenate([a[2], b[2]])[order]


def _pieces(part: Slice, keep_white: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, cut again before a full stop, comma or the like that follows an ASCII letter.

    With ``keep_white``, a piece also has the white space before it, and white space
    at a text's end is a piece. A byte-level tokenizer never joins a visible
    character with white space after it. Where the character before a join is not
    known to be visible (it could be Unicode white space), the join is repaired:
    both pieces become one.
    """
    data, bounds = part.data, part.bounds
    words = find_words(part)
    stops = np.flatnonzero(_STOP[data[1:]] & _LETTER[data[:-1]]) + 1
    if not keep_white:
        starts = _distinct(words.starts, stops)
        return starts, _distinct(words.ends, stops), np.searchsorted(starts, bounds)
    finals = bounds[1:][np.diff(bounds) > 0]
    ends = _distinct(words.ends, stops, finals)
    last = data[ends - 1]
    sure = ((last > 0x20) & (last < 0x7F)) | ((last >= 0x80) & (data[np.maximum(ends - 2, 0)] == 0xC3))
    final = np.zeros(len(data) + 1, bool)
    final[finals] = True
    ends = ends[sure | final[ends]]
    starts = np.concatenate([np.zeros(min(len(ends), 1), np.int64), ends[:-1]])
    return starts, ends, np.searchsorted(starts, bounds)


def _distinct(*positions: np.ndarray) -> np.ndarray:
    merged = np.sort(np.concatenate(positions), kind="stable")
    return merged[np.concatenate([[True], merged[1:] != merged[:-1]])] if len(merged) else merged
