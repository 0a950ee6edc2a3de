"""Passages that repeat across documents, exactly or nearly.

A text is a sequence of word 5-grams. For each of a few hash functions, every
stretch of 50 words has a smallest 5-gram; stretches that share it form one compact
window, a node of the Cartesian tree over the hashes. All windows of a text are found
with one sliding minimum. Texts whose windows meet in the same smallest 5-gram are
paired, pairs that agree in enough hash functions are joined over the interval that
their windows cover, and the 5-grams of both intervals are compared.

Within a bucket, each window is paired with the first text that has it, so a
passage in very many documents gives one pair per document. Common windows are
paired within a task's own texts first; only one of them travels on.

That first text may have no more than a common phrase in common with the others. All
stretches of windows that met another text are therefore paired once more under the
hash of their 50 words, where whoever meets does share them.

Passages that differ in some words have no such hash in common, but always a run of 20
words, and so the smallest 8 words of that run. Texts that meet in these are compared by
the words around them: each with each where they are few. Where they are many, they are
joined into groups, until no text outside a group shares a passage with one inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.packing import PACKED_SCHEMA, pack, received
from strata.llm.storage import scratch_table, shuffle_partitions, stored
from strata.llm.text_arrays import Slice, find_words, mix, ngram_hashes, span_hashes, text_slices

NGRAM_WORDS = 5
PASSAGE_WORDS = 50
HASH_FUNCTIONS, AGREEING_FUNCTIONS = 4, 2
SIMILARITY = 0.75
#: Shared 5-grams further apart than this belong to different passages.
GAP_WORDS = 16
#: Matches of two texts held at once; texts that repeat themselves more are compared in halves.
MATCHES = 4_000_000
#: Two passages that are similar enough have so many words in a row in common, whatever their length.
RUN_WORDS = 20
KEY_WORDS = 8
#: So many different surroundings of the same words are compared each with each.
FEW = 8
#: 5-grams before those words, and all around them, that a passage of 50 words with them can reach.
BEFORE = PASSAGE_WORDS - KEY_WORDS
AROUND = BEFORE + PASSAGE_WORDS - NGRAM_WORDS + 1

_WINDOW = ["u8", "i8", "i4", "i4"]
_PAIR = "a long, a_first int, a_last int, b long, b_first int, b_last int, turn int"
_SURROUNDED = ["u8", "i8", "i4", f"V{4 * AROUND}"]


def _ngrams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(part)
    return ngram_hashes(span_hashes(part.data, words.starts, words.ends), words.bounds, NGRAM_WORDS)


def compact_windows(ngrams: np.ndarray, bounds: np.ndarray, turn: int, length: int) -> tuple[np.ndarray, ...]:
    """Smallest 5-gram, document, first and last position of each compact window of at least ``length`` 5-grams."""
    count = len(ngrams)
    if count < length:
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), empty, empty, empty
    place_bits = np.uint64(max(1, count.bit_length()))
    keys = (mix(ngrams ^ np.uint64(0x9E3779B97F4A7C15 * (turn + 1) % 2**64)) >> place_bits << place_bits) | np.arange(count, dtype=np.uint64)
    span, least = 1, keys
    while 2 * span <= length:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < length:
        least = np.minimum(least[:len(keys) - length + 1], least[length - span:])
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(document[:len(least)] == document[length - 1:])
    center = (least[inside] & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    opens = np.concatenate([[True], (center[1:] != center[:-1]) | (inside[1:] != inside[:-1] + 1)]) if len(center) else np.zeros(0, bool)
    first = np.flatnonzero(opens)
    last = np.concatenate([first[1:], [len(center)]]) - 1 if len(first) else first
    owner = document[inside[first]]
    return ngrams[center[first]], owner, inside[first] - bounds[owner], inside[last] + length - 1 - bounds[owner]


def _paired(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort windows by key, document and place; tell for each the position of its key's first one."""
    order = np.lexsort((columns[2], columns[1], columns[0]))
    columns = [c[order] for c in columns]
    opens = np.concatenate([[True], columns[0][1:] != columns[0][:-1]])
    return columns, np.maximum.accumulate(np.where(opens, np.arange(len(opens)), 0))


def _windows(turn: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                ngrams, bounds = _ngrams(part)
                keys, owner, first, last = compact_windows(ngrams, bounds, turn, PASSAGE_WORDS - NGRAM_WORDS + 1)
                if not len(keys):
                    continue
                yield _sent([keys, ids[owner + part.first], first.astype(np.int32), last.astype(np.int32)], buckets)
    return run


def _sent(columns: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Windows packed by key; a window whose key is already known here goes with the first one that has it."""
    columns, head = _paired(columns)
    alone = head == np.arange(len(head))
    bucket = (columns[0] >> np.uint64(11)).astype(np.uint32).astype(np.int64) % buckets
    bucket[~alone] = np.arange((~alone).sum()) % buckets
    other = [np.where(alone, 0, c[head]) for c in columns[1:]]
    return pack(bucket, [*columns, ~alone, *other], buckets)


def _whole_stretches(buckets: int):
    """Every stretch of 50 words inside the asked-for windows of each text, under the hash of all its words."""
    length = PASSAGE_WORDS - NGRAM_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                words = find_words(part)
                keys, bounds = ngram_hashes(span_hashes(part.data, words.starts, words.ends), words.bounds, PASSAGE_WORDS)
                asked = batch.column("asked").slice(part.first, part.last - part.first)
                owner = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
                first, last = (asked.flatten().field(n).to_numpy() for n in ("first", "last"))
                # Rows that share a doc_id can have shorter texts than the one with the window.
                ends = np.where(np.diff(words.bounds) >= PASSAGE_WORDS, bounds[1:], bounds[:-1])[owner]
                change = np.zeros(len(keys) + 1, np.int64)
                np.add.at(change, np.minimum(bounds[owner] + first, ends), 1)
                np.add.at(change, np.minimum(bounds[owner] + last - length + 2, ends), -1)
                at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                if len(at):
                    document = np.searchsorted(bounds, at, "right") - 1
                    place = (at - bounds[document]).astype(np.int32)
                    yield _sent([keys[at], ids[document + part.first], place, place + np.int32(length - 1)], buckets)
    return run


def run_keys(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first word of the smallest ``KEY_WORDS`` words of every run of ``RUN_WORDS``.

    Up to four words said over and over are no key: whole passages of them are found by all their words.
    """
    keys, key_bounds = ngram_hashes(words, bounds, KEY_WORDS)
    length = RUN_WORDS - KEY_WORDS + 1
    if len(keys) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(key_bounds))
    at = np.arange(len(keys)) - key_bounds[document] + bounds[document]
    stutters = np.zeros(len(keys), bool)
    for apart in range(1, KEY_WORDS // 2 + 1):
        same = np.concatenate([[0], np.cumsum(words[apart:] == words[:-apart])])
        stutters |= same[np.minimum(at + KEY_WORDS - apart, len(same) - 1)] - same[at.clip(max=len(same) - 1)] == KEY_WORDS - apart
    ranks = np.where(stutters, np.uint64(2**64 - 1), mix(keys))
    least = np.lib.stride_tricks.sliding_window_view(ranks, length).argmin(axis=1) + np.arange(len(ranks) - length + 1)
    least = np.unique(least[document[:len(least)] == document[length - 1:]])
    least = least[~stutters[least]]
    return keys[least], document[least], at[least] - bounds[document[least]]


def _runs(buckets: int):
    """The keys of all texts' runs, with a hash of the words around each; equal surroundings are sent once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                words = find_words(part)
                hashes = span_hashes(part.data, words.starts, words.ends)
                keys, document, place = run_keys(hashes, words.bounds)
                if not len(keys):
                    continue
                at = words.bounds[document] + place
                first = np.maximum(at - BEFORE, words.bounds[document])
                last = np.minimum(at + PASSAGE_WORDS, words.bounds[document + 1])
                around = span_hashes(part.data, words.starts[first], words.ends[last - 1])
                _, once = np.unique(mix(keys) ^ around, return_index=True)
                yield pack((keys[once] >> np.uint64(11)).astype(np.int64) % buckets,
                           [keys[once], ids[document[once] + part.first], place[once].astype(np.int32), (around[once] >> np.uint64(32)).astype(np.uint32)], buckets)
    return run


def _compared(keys: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts to compare around the given places; those without a second text (-1) are to be compared by their surroundings."""
    for at in range(0, len(keys), 1 << 17):
        some = slice(at, at + (1 << 17))
        columns = [c for ids, place in (a, b) for c in (ids[some], np.maximum(place[some] - BEFORE, 0).astype(np.int32), (place[some] - BEFORE + AROUND - 1).astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(columns[0]), HASH_FUNCTIONS, np.int32)),
                                          pa.array(keys[some].view(np.int64)), pa.array(a[1][some].astype(np.int32))],
                                         ["a", "a_first", "a_last", "b", "b_first", "b_last", "turn", "key", "place"])


def _run_meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, ids, place, around = received(batches, ["u8", "i8", "i4", "u4"])
    if not len(keys):
        return
    order = np.lexsort((place, ids, around, keys))
    keys, ids, place, around = (c[order] for c in (keys, ids, place, around))
    differs = np.concatenate([[True], (keys[1:] != keys[:-1]) | (around[1:] != around[:-1])])
    keys, ids, place = (c[differs] for c in (keys, ids, place))
    order = np.lexsort((ids, keys))
    keys, ids, place = (c[order] for c in (keys, ids, place))
    opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.append(opens, len(keys)))
    many = np.flatnonzero(np.repeat(size > FEW, size))
    yield from _compared(keys[many], (ids[many], place[many]), (np.full(len(many), -1), place[many]))
    few = np.repeat(size <= FEW, size)
    for step in range(1, FEW):
        at = np.flatnonzero(few[step:] & (keys[step:] == keys[:-step]) & (ids[step:] != ids[:-step]))
        yield from _compared(keys[at], (ids[at + step], place[at + step]), (ids[at], place[at]))


def _surroundings(buckets: int):
    """The 5-grams around the asked-for places of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                words = find_words(part)
                hashes = span_hashes(part.data, words.starts, words.ends)
                ngrams, bounds = ngram_hashes(hashes, words.bounds, NGRAM_WORDS)
                own, own_bounds = ngram_hashes(hashes, words.bounds, KEY_WORDS)
                asked = batch.column("asked").slice(part.first, part.last - part.first)
                document = np.repeat(np.arange(len(asked)), asked.value_lengths().to_numpy())
                keys, place = (asked.flatten().field(n).to_numpy() for n in ("key", "place"))
                keys = keys.view(np.uint64)
                # Rows that share a doc_id can have other texts than the one with the key.
                at = own_bounds[document] + place
                real = np.flatnonzero((at < own_bounds[document + 1]) & (own[np.minimum(at, len(own) - 1)] == keys)) if len(own) else np.zeros(0, np.int64)
                for some in np.array_split(real, len(real) // 20000 + 1):
                    if len(some):
                        near = (bounds[document[some]] + place[some] - BEFORE)[:, None] + np.arange(AROUND)
                        inside = (near >= bounds[document[some], None]) & (near < bounds[document[some] + 1, None])
                        around = np.where(inside, (ngrams[np.clip(near, 0, len(ngrams) - 1)] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0))
                        yield pack((keys[some] >> np.uint64(11)).astype(np.int64) % buckets,
                                   [keys[some], ids[document[some] + part.first], place[some], around.view(_SURROUNDED[3]).ravel()], buckets)
    return run


def _most_in_a_passage(hits: np.ndarray) -> np.ndarray:
    """The most hits that each row has within 50 words."""
    length = PASSAGE_WORDS - NGRAM_WORDS + 1
    sums = np.zeros((len(hits), AROUND + 1), np.int16)
    np.cumsum(hits, axis=1, out=sums[:, 1:])
    return (sums[:, length:] - sums[:, :-length]).max(axis=1)


def linked_surroundings(around: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of rows that share a passage, enough of them to join all that do, directly or through others.

    Each row holds the 5-grams around the same words; 0 stands for none.
    """
    length = PASSAGE_WORDS - NGRAM_WORDS + 1
    shared = 2 * similarity / (1 + similarity) * length  # by two passages of 50 words
    least = shared - NGRAM_WORDS + 1  # the longer of two passages can have more words between the shared ones
    rows, before = np.arange(len(around)), -1
    while len(rows) != before:  # leave out who shares too little with all others together
        before = len(rows)
        _, kind, times = np.unique(around[rows], return_inverse=True, return_counts=True)
        rows = rows[_most_in_a_passage((times[kind].reshape(before, -1) > 1) & (around[rows] > 0)) >= least] if before else rows
    around, links = around[rows], []
    low = (around >> np.uint32(1)).astype(np.uint16)
    group, tried = np.arange(len(rows)), np.zeros(len(rows), bool)
    known = np.zeros(1 << 16, bool)
    while len(rows):
        # Each row outside the largest group is compared with all other groups, which covers that one too.
        left = np.flatnonzero(~tried & (group != np.bincount(group).argmax()))
        if not len(left):
            break
        i = left[0]
        tried[i] = True
        others = np.flatnonzero(group != group[i])
        known[low[i]] = True
        for some in np.array_split(others, len(others) // 20000 + 1):
            hits = _most_in_a_passage(known[low[some]] & (around[some] > 0))
            some, hits = some[hits >= least], hits[hits >= least]
            # The shorter of two passages has the larger share in common, so one side must show it.
            unsure = np.flatnonzero(hits < shared)
            for part in np.array_split(unsure, len(unsure) // 1000 + 1):
                hits[part] = _most_in_a_passage((around[some[part]][:, None, :] == around[i][None, :, None]).any(axis=2) & (around[i] > 0))
            some = some[hits >= shared]
            alike = _most_in_a_passage((around[some] == around[i]) & (around[some] > 0)) >= shared
            for j, sure in zip(some.tolist(), alike.tolist()):
                if group[j] != group[i] and (sure or shared_passages(around[i][around[i] > 0], around[j][around[j] > 0], similarity, PASSAGE_WORDS)):
                    links.append((int(rows[i]), int(rows[j])))
                    group[group == group[j]] = group[i]
        known[low[i]] = False
    return links


def _grouped(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, place, around = received(batches, _SURROUNDED)
        order = np.lexsort((ids, keys))
        keys, ids, place = (c[order] for c in (keys, ids, place))
        opens = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        for first, last in zip(opens, np.append(opens[1:], len(keys))):
            links = linked_surroundings(around[order[first:last]].view(np.uint32).reshape(last - first, AROUND), similarity)
            if links:
                b, a = first + np.array(links).T
                yield from _compared(keys[a], *((ids[x], place[x]) for x in (np.maximum(a, b), np.minimum(a, b))))
    return run


def _covered(pairs: list[np.ndarray]) -> list[np.ndarray]:
    """One row for each two texts, over all places where they met."""
    if not len(pairs[0]):
        return pairs
    order = np.lexsort((pairs[3], pairs[0]))
    a, a_first, a_last, b, b_first, b_last = (p[order] for p in pairs)
    opens = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return [a[opens], np.minimum.reduceat(a_first, opens), np.maximum.reduceat(a_last, opens),
            b[opens], np.minimum.reduceat(b_first, opens), np.maximum.reduceat(b_last, opens)]


def _meetings(turn: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *columns, known, b, b_first, b_last = received(batches, [*_WINDOW, "?", *_WINDOW[1:]])
        if not len(known):
            return
        pairs = [x[known] for x in (*columns[1:], b, b_first, b_last)]
        columns = [c[~known] for c in columns]
        if len(columns[0]):
            columns, head = _paired(columns)
            met = head != np.arange(len(head))
            pairs = [np.concatenate([p, x]) for p, x in zip(pairs, [*(c[met] for c in columns[1:]), *(c[head][met] for c in columns[1:])])]
        across = pairs[0] != pairs[3]
        pairs = _covered([p[across] for p in pairs]) if turn == HASH_FUNCTIONS else [p[across] for p in pairs]
        for at in range(0, len(pairs[0]), 1 << 17):
            some = [p[at:at + (1 << 17)] for p in pairs]
            yield pa.RecordBatch.from_arrays([*map(pa.array, some), pa.array(np.full(len(some[0]), turn, np.int32))],
                                             ["a", "a_first", "a_last", "b", "b_first", "b_last", "turn"])
    return run


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 5-grams of the asked-for stretches of each text."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            ngrams, bounds = _ngrams(part)
            some = batch.slice(part.first, part.last - part.first)
            asked = some.column("asked").to_pylist()
            rows = [(k["a"], k["b"], k["side"], k["first"], ngrams[bounds[i] + k["first"]:min(bounds[i] + k["last"] + 1, bounds[i + 1])].view(np.int64))
                    for i, x in enumerate(asked) for k in x]
            for at in range(0, len(rows), 2000):
                a, b, side, first, values = zip(*rows[at:at + 2000])
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(side, pa.int32()), pa.array(first, pa.int32()),
                                                  pa.array(values, pa.list_(pa.int64()))], ["a", "b", "side", "first", "ngrams"])


def _matches(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """All places of the common 5-grams in both sequences; None if they are too many to hold."""
    order = np.argsort(b, kind="stable")
    first = np.searchsorted(b[order], a, "left")
    times = np.searchsorted(b[order], a, "right") - first
    if times.sum() > MATCHES and len(a) > 4 * PASSAGE_WORDS:
        return None
    at_a = np.repeat(np.arange(len(a)), times)
    return at_a, order[np.arange(len(at_a)) + np.repeat(first - np.cumsum(times) + times, times)]


def _neighbours(at_a: np.ndarray, offset: np.ndarray, group: np.ndarray, gap: int) -> list[np.ndarray]:
    """Split matches wherever more than ``gap`` lies between their offsets or between their places."""
    done, waiting = [], [(group, True, False)]
    while waiting:
        group, by_offset, close = waiting.pop()
        by, apart = (offset, gap) if by_offset else (at_a, max(gap, 1))
        group = group[np.argsort(by[group], kind="stable")]
        parts = np.split(group, np.flatnonzero(np.diff(by[group]) > apart) + 1)
        if close and len(parts) == 1:
            done.append(group)
        else:
            waiting += [(part, not by_offset, True) for part in parts if len(part) > 1]
    return done


def _passages_within(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, similarity: float, words: int) -> list[tuple[int, int, int, int, float]]:
    """The passages inside a group of matches that is not similar as a whole, in the form of ``shared_passages``."""
    length, first = words - NGRAM_WORDS + 1, at_a.min()
    order = np.argsort(at_a, kind="stable")
    at_a, at_b = at_a[order], at_b[order]
    hits = np.zeros(max(at_a[-1] - first + 1, length) + 1, np.int64)
    hits[np.unique(at_a) - first + 1] = 1
    sums = np.cumsum(hits)
    # The 5-grams that two passages of equal length share at least; a longer second one has to share more.
    starts = np.flatnonzero(sums[length:] - sums[:-length] >= 2 * similarity / (1 + similarity) * length)
    found, done = [], -1
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
        for start in run:
            if start <= done:
                continue
            for end in (run[-1] + length, start + length):
                some = slice(*np.searchsorted(at_a, [first + start, first + end]))
                x0, x1, y0, y1 = at_a[some][0], at_a[some][-1], at_b[some].min(), at_b[some].max()
                # Changed 5-grams at either end belong to the passage if it is too short without them.
                x0, y0 = (max(0, v - max(0, length - 1 - min(x1 - x0, y1 - y0))) for v in (x0, y0))
                x1, y1 = (min(len(c) - 1, max(v, u + length - 1)) for c, u, v in ((a, x0, x1), (b, y0, y1)))
                x, y = np.unique(a[x0:x1 + 1]), np.unique(b[y0:y1 + 1])
                shared = len(np.intersect1d(x, y, assume_unique=True))
                likeness = shared / (len(x) + len(y) - shared)
                if likeness >= similarity and min(x1 - x0, y1 - y0) + NGRAM_WORDS >= words:
                    found.append((int(x0), int(x1 - x0) + NGRAM_WORDS, int(y0), int(y1 - y0) + NGRAM_WORDS, float(likeness)))
                    done = end - 1
                    break
    return found


def shared_passages(a: np.ndarray, b: np.ndarray, similarity: float, words: int) -> list[tuple[int, int, int, int, float]]:
    """``(first in a, words, first in b, words, similarity)`` of the passages that two 5-gram sequences share.

    Matches belong together by their offset (place in a minus place in b), so a 5-gram
    that also occurs elsewhere does not split a passage.
    """
    kinds_a, kinds_b = np.unique(a), np.unique(b)
    common = len(np.intersect1d(kinds_a, kinds_b, assume_unique=True))
    if not common:
        return []
    likeness = common / (len(kinds_a) + len(kinds_b) - common)
    if likeness >= similarity and min(len(a), len(b)) + NGRAM_WORDS > words:
        return [(0, len(a) + NGRAM_WORDS - 1, 0, len(b) + NGRAM_WORDS - 1, likeness)]
    matches = _matches(a, b)
    if matches is None:  # the halves overlap by a passage, so none is lost between them
        half = len(a) // 2
        return shared_passages(a[:half + words], b, similarity, words) + [(x + half, *rest) for x, *rest in shared_passages(a[half:], b, similarity, words)]
    at_a, at_b = matches
    found, open_groups = [], [(np.arange(len(at_a)), 2 * GAP_WORDS)]
    while open_groups:
        whole, gap = open_groups.pop()
        gap //= 2
        for group in _neighbours(at_a, at_a - at_b, whole, gap):
            x0, x1, y0, y1 = at_a[group].min(), at_a[group].max(), at_b[group].min(), at_b[group].max()
            if min(x1 - x0, y1 - y0) + NGRAM_WORDS < words:
                continue
            x, y = np.unique(a[x0:x1 + 1]), np.unique(b[y0:y1 + 1])
            shared = len(np.intersect1d(x, y, assume_unique=True))
            likeness = shared / (len(x) + len(y) - shared)
            if likeness >= similarity:
                found.append((int(x0), int(x1 - x0) + NGRAM_WORDS, int(y0), int(y1 - y0) + NGRAM_WORDS, float(likeness)))
            else:  # too many changes as a whole: look for passages with fewer
                some = _passages_within(a, b, at_a[group], at_b[group], similarity, words)
                found += some
                if gap and not some:
                    open_groups.append((group, gap))
    return found


_PASSAGE = "doc_id long, first_word long, n_words long, other_doc_id long, other_first_word long, other_n_words long, similarity double"


def _verified(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                for x, n, y, m, s in shared_passages(np.array(r["ngrams"]), np.array(r["others"]), similarity, PASSAGE_WORDS):
                    one, two = (r["a"], r["first"] + x, n), (r["b"], r["other_first"] + y, m)
                    rows += [(*one, *two, s), (*two, *one, s)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in _PASSAGE.split(", ")])
    return run


def repeated_passages(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages of at least 50 words that two of ``documents(doc_id, text)`` share, listed from both sides.

    Columns: ``doc_id, first_word, n_words, other_doc_id, other_first_word,
    other_n_words, similarity``; words count from 0, and similarity is the Jaccard
    index of the passages' word 5-grams. Of many documents with one passage, each is
    paired with an earlier one, not with all. Texts that are null or shorter, rows
    without doc_id, and repeats within one document give nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    buckets = shuffle_partitions(texts)
    met = None
    for turn in range(HASH_FUNCTIONS):
        part = (texts.mapInArrow(_windows(turn, buckets), PACKED_SCHEMA).repartitionById(buckets, F.col("bucket")).mapInArrow(_meetings(turn), _PAIR))
        met = part if met is None else met.unionByName(part)
    met = stored(met, "meetings")
    # Texts that share 50 words have them in windows of every hash function, so those of one suffice.
    windows = [met.where("turn = 0").select(F.col(x).alias("doc_id"), F.struct(F.col(f"{x}_first").alias("first"), F.col(f"{x}_last").alias("last")).alias("w")) for x in "ab"]
    suspected = texts.join(windows[0].unionByName(windows[1]).groupBy("doc_id").agg(F.collect_set("w").alias("asked")), "doc_id")
    same = suspected.select("doc_id", "text", "asked").mapInArrow(_whole_stretches(buckets), PACKED_SCHEMA).repartitionById(buckets, F.col("bucket"))
    met = met.unionByName(same.mapInArrow(_meetings(HASH_FUNCTIONS), _PAIR))
    runs, _ = scratch_table(texts.mapInArrow(_runs(buckets), PACKED_SCHEMA).repartitionById(buckets, F.col("bucket"))
                            .mapInArrow(_run_meetings, f"{_PAIR}, key long, place int"), "runs")
    many = runs.where("b = -1").groupBy(F.col("a").alias("doc_id")).agg(F.collect_list(F.struct("key", "place")).alias("asked"))
    grouped, _ = scratch_table(texts.join(many, "doc_id").select("doc_id", "text", "asked").mapInArrow(_surroundings(buckets), PACKED_SCHEMA)
                               .repartitionById(buckets, F.col("bucket")).mapInArrow(_grouped(similarity), f"{_PAIR}, key long, place int"), "grouped")
    met = met.unionByName(runs.where("b <> -1").unionByName(grouped).where("a <> b").drop("key", "place"))
    pairs = stored(met.groupBy("a", "b").agg(F.min("a_first").alias("a_first"), F.max("a_last").alias("a_last"), F.min("b_first").alias("b_first"),
                                             F.max("b_last").alias("b_last"), F.bit_count(F.bit_or(F.expr("shiftleft(1, turn)"))).alias("agree"), F.max("turn").alias("turn"))
                   .where((F.col("agree") >= AGREEING_FUNCTIONS) | (F.col("turn") == HASH_FUNCTIONS)), "pairs")

    def asked(side: int, own: str) -> DataFrame:
        return pairs.select(F.col(own).alias("doc_id"), F.struct("a", "b", F.lit(side).alias("side"), F.col(f"{own}_first").alias("first"), F.col(f"{own}_last").alias("last")).alias("k"))

    # A document that very many others are paired with is asked for in many rows, each with its text.
    requests = (asked(0, "a").unionByName(asked(1, "b")).groupBy("doc_id", F.pmod(F.xxhash64("k.a", "k.b"), F.lit(1024)).alias("share"))
                .agg(F.collect_list("k").alias("asked")))
    found = stored(texts.join(requests, "doc_id").select("text", "asked").mapInArrow(_stretches, "a long, b long, side int, first int, ngrams array<long>"), "stretches")
    other = found.where("side = 1").select("a", "b", F.col("first").alias("other_first"), F.col("ngrams").alias("others"))
    return found.where("side = 0").drop("side").join(other, ["a", "b"]).mapInArrow(_verified(similarity), _PASSAGE).distinct()


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages repeated across the documents table."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
