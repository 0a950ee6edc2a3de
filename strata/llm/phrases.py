"""Phrase collocations: runs of words that occur together more often than their parts suggest.

Counting needs one shuffle per step, and each step is told what the one before found
common, since a phrase is never commoner than its parts: words first, then pairs of
common words, then phrases of 3 to 5 words whose pairs are all common. What is common
reaches the tasks as a bitmap of fixed size; whatever passes it by chance is counted
exactly like the rest and dropped.

The counts are then kept as two sorted streams. In prefix order, a phrase follows all
phrases that it begins with, so one pass that remembers at most five of them gives the
counts of its first words and sees by which word it can be extended without loss. In
suffix order, which compares words from the last one backwards, the same pass gives the
counts of its last words. A merge join of both streams brings a phrase's sides together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.packing import PACKED_SCHEMA, pack, received
from strata.llm.storage import shuffle_partitions, stored
from strata.llm.text_arrays import _LOWER, Slice, mix, span_hashes, text_slices

LONGEST_PHRASE = 5
FEWEST_TIMES = 100
LISTED_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"
#: Bits of the map of what is common.
MAP_BITS = 2**27
#: Bytes of text whose words are counted at once.
COUNTED_BYTES = 4 << 20

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
_OUTSIDE = _ENDS_PIECE.copy()
_OUTSIDE[[9, 32]] = True


class _Words:
    """The words of a slice: their byte ranges, language, piece, and hashes that differ by language."""

    def __init__(self, part: Slice, languages: list[str]):
        inside = ~_OUTSIDE[part.data]
        cut = np.zeros(len(inside) + 1, bool)
        cut[part.bounds] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | cut[1:-1]
        ends[:-1] &= ~inside[1:] | cut[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        document = np.searchsorted(part.bounds, self.starts, "right") - 1
        self.names, code = np.unique(np.array(languages, object), return_inverse=True)
        self.language = code[document]
        salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in self.names], np.uint64)
        self.hashes = mix(span_hashes(part.data, self.starts, self.ends) ^ salts[self.language])
        self.piece = np.concatenate([[0], np.cumsum(_ENDS_PIECE[part.data])])[self.starts] + document
        self.raw = _LOWER[part.data].tobytes()

    def together(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each one on lie in one piece."""
        return self.piece[:len(self.piece) - size + 1] == self.piece[size - 1:] if len(self.piece) >= size else np.zeros(0, bool)

    def counted(self) -> pa.RecordBatch:
        """``language, word, hash, n`` of the distinct words."""
        hashes, first, times = np.unique(self.hashes, return_index=True, return_counts=True)
        texts = [self.raw[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first].tolist())]
        return pa.RecordBatch.from_arrays([pa.array(self.names[self.language[first]], pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                                           pa.array(hashes.view(np.int64)), pa.array(times, pa.int64())], ["language", "word", "hash", "n"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        languages = batch.column("language").to_pylist()
        for part in text_slices(batch.column("text"), COUNTED_BYTES):
            words = _Words(part, languages[part.first:part.last])
            if len(words.starts):
                yield words


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Hash of each word with the next."""
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _on(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    spot = (hashes % np.uint64(MAP_BITS)).astype(np.int64)
    return (bitmap[spot >> 6] >> (spot & 63).astype(np.uint64)) & np.uint64(1) > 0


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The map in which the places of ``hashes(hash)`` are marked."""
    spot = F.col("hash").bitwiseAND(MAP_BITS - 1)
    rows = hashes.groupBy(F.shiftright(spot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(MAP_BITS // 64, np.uint64)
    bitmap[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _packed(keys: np.ndarray, hashes: np.ndarray, first: np.ndarray, size: int, longest: int, buckets: int) -> pa.RecordBatch:
    """Distinct phrases of ``size`` words, known by their keys, with their words' hashes and their number, by bucket."""
    _, at, times = np.unique(keys, return_index=True, return_counts=True)
    words = [hashes[first[at] + k] if k < size else np.zeros(len(at), np.uint64) for k in range(longest)]
    bucket = (mix(keys[at]) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return pack(bucket.astype(np.int64), [*words, times.astype(np.uint32)], buckets)


def _common_phrases(texts: DataFrame, count, longest: int, fewest: int) -> DataFrame:
    """``words, n`` of the packed phrases of ``count`` that occur ``fewest`` times; ``words`` holds their words' hashes."""
    buckets = shuffle_partitions(texts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *words, times = received(batches, [*["u8"] * longest, "u4"])
        key = np.zeros(len(times), np.uint64)
        for column in words:
            key = mix(key * np.uint64(3) + column)
        _, at, same = np.unique(key, return_index=True, return_inverse=True)
        total = np.bincount(same, times, len(at)).astype(np.int64)
        at, total = at[total >= fewest], total[total >= fewest]
        phrases = np.stack([column[at] for column in words], axis=1)
        sizes = np.count_nonzero(phrases, axis=1)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(phrases[phrases > 0].view(np.int64)))
        yield pa.RecordBatch.from_arrays([lists, pa.array(total)], ["words", "n"])

    return texts.mapInArrow(lambda batches: count(batches, buckets), PACKED_SCHEMA).repartitionById(buckets, F.col("bucket")).mapInArrow(add, "words array<long>, n long")


def _pairs_of(common: Broadcast):
    """The pairs of common words."""
    def run(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            known = _on(common.value, words.hashes)
            first = np.flatnonzero(words.together(2) & known[:-1] & known[1:])
            # Pairs with the same first word lie together, which compresses well.
            high = np.uint64(2**64 - 2**32)
            yield _packed((words.hashes[first] & high) | (words.hashes[first + 1] >> np.uint64(32)), words.hashes, first, 2, 2, buckets)
    return run


def _longer_of(common: Broadcast):
    """The phrases of 3 words and more in which all pairs are common."""
    def run(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
        for words in _slices(batches):
            likely = first = np.flatnonzero(words.together(2) & _on(common.value, _pairs(words.hashes)))
            keys = words.hashes[first]
            for size in range(2, LONGEST_PHRASE + 1):
                keys = mix(keys * np.uint64(3) + words.hashes[first + size - 1])
                if size > 2:
                    yield _packed(keys, words.hashes, first, size, LONGEST_PHRASE, buckets)
                more = np.isin(first + size - 1, likely, assume_unique=True)
                first, keys = first[more], keys[more]
    return run


def phrase_counts(documents: DataFrame, fewest: int = FEWEST_TIMES) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 5 words that occur ``fewest`` times, and all words.

    The first table has ``words, n``, where ``words`` holds a hash for each word; the second
    has ``language, word, hash, n``. Phrases lie within pieces of ``documents(text, lang)``:
    texts are cut at ``.,;:!?`` and line ends. Words are what spaces and tabs separate, with
    A-Z in lower case. The same word of another language has another hash.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("language"), F.col("text").cast("string").alias("text"))
    context = texts.sparkSession.sparkContext
    counted = texts.mapInArrow(lambda batches: (w.counted() for w in _slices(batches)), "language string, word string, hash long, n long")
    every = stored(counted.groupBy("language", "word").agg(F.min("hash").alias("hash"), F.sum("n").alias("n")), "words")
    words = every.where(F.col("n") >= fewest)
    pairs = stored(_common_phrases(texts, _pairs_of(context.broadcast(_bitmap(words))), 2, fewest), "pairs")
    hashed = pairs.mapInArrow(_pair_hashes, "hash long")
    longer = _common_phrases(texts, _longer_of(context.broadcast(_bitmap(hashed))), LONGEST_PHRASE, fewest)
    return stored(words.select(F.array("hash").alias("words"), "n").unionByName(pairs).unionByName(longer), "phrases"), every


def _pair_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("words").flatten().to_numpy().view(np.uint64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(mix(words[:, 0] * np.uint64(3) + words[:, 1]).view(np.int64))], ["hash"])


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``words, n, parts, whole`` of phrases that come after all that they begin with.

    ``parts`` has the counts of the first 1, 2, ... words; ``whole`` tells that a phrase one
    word longer occurs as often.
    """
    def batch(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, kinds)], ["words", "n", "parts", "whole"])

    begun: list[list] = []
    for rows in batches:
        done = []
        for words, n in zip(rows.column("words").to_pylist(), rows.column("n").to_pylist()):
            while begun and begun[-1][0] != words[:len(begun[-1][0])]:
                done.append(begun.pop())
            if begun and len(words) == len(begun[-1][0]) + 1 and n == begun[-1][1]:
                begun[-1][3] = True
            begun.append([words, n, [b[1] for b in begun], False])
        yield batch(done)
    yield batch(begun)


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with ``language`` and ``phrase`` in place of the hashes in ``words``."""
    one = phrases.select("words", F.posexplode("words").alias("place", "hash")).join(words.select("hash", "language", "word"), "hash")
    texts = one.groupBy("words").agg(F.first("language").alias("language"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    return phrases.join(texts, "words").select("*", F.array_join("spelled.word", " ").alias("phrase")).drop("words", "spelled")


def collocations(documents: DataFrame, fewest: int = FEWEST_TIMES, listed: int = LISTED_PHRASES) -> DataFrame:
    """The strongest phrases of 2 to 5 words of each language of ``documents(text, lang)``.

    Columns: ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase, ``l`` and
    ``r`` its two parts where it is cut, ``n`` all words. The score is ``1000 * a * n / (l *
    r)``, rounded down, at the cut where it is lowest (the first of equals). Phrases that
    always occur within one longer phrase are left out. A null language is ``und``, a null
    text reads as empty, and no common phrases give no rows.
    """
    phrases, words = phrase_counts(documents, fewest)
    totals = words.groupBy("language").agg(F.sum("n").alias("total"))

    def stream(ordered: DataFrame) -> DataFrame:
        """Phrases that begin alike meet in one partition, in order."""
        return (ordered.repartition(F.col("words")[0]).sortWithinPartitions("words")
                .mapInArrow(_sides, "words array<long>, n long, parts array<long>, whole boolean").where(F.size("words") > 1))

    prefixes = stream(phrases)
    suffixes = stream(phrases.withColumn("words", F.reverse("words"))).select(F.reverse("words").alias("words"), F.col("parts").alias("ends"), F.col("whole").alias("whole_end"))
    both = prefixes.join(suffixes.hint("merge"), "words").where("not whole and not whole_end").select("words", "n", "parts", "ends")
    both = _spelled(stored(both, "sides"), words.where(F.col("n") >= fewest)).join(F.broadcast(totals), "language")

    # Products can pass 64 bits. After a cut behind k words, the rest is the k-th longest ending.
    exact = lambda c: c.cast("decimal(38,0)")
    cuts = F.transform("parts", lambda l, k: F.struct(
        F.call_function("div", exact(F.lit(1000)) * F.col("n") * F.col("total"), exact(l) * F.element_at("ends", -(k + 1))).alias("score"),
        k.alias("k"), l.alias("l"), F.element_at("ends", -(k + 1)).alias("r")))
    scored = both.select(F.col("language").alias("lang"), "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut"), F.col("total").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
