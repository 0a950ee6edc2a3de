"""Language-model scoring of documents: a byte-context trie next to word frequencies.

The byte model is prediction by partial matching over all byte values. Its trie of
contexts up to five bytes deep is counted over all training documents. A byte not yet
seen in a context escapes to the next shorter one, from which the bytes already ruled
out are excluded.

The trie grows with the text, so it lies in buckets, each with all contexts that end in
the same three bytes. Texts are gathered in groups; a group asks the buckets once for
each byte in context that occurs in it, and adds up the answers for its texts. Only the
counts of contexts up to two bytes long are sent to every task.

The base score uses smoothed word frequencies. Words that make up a
``1 / HEAD_WORDS`` share of all tokens (so at most ``HEAD_WORDS`` of them) are sent to
every task; rarer ones meet their counts in a shuffle by word. Common words
therefore never gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.lookup import LookupTable, sums
from strata.llm.packing import PACKED_SCHEMA, pack, received, unpack
from strata.llm.storage import shuffle_partitions, stored
from strata.llm.text_arrays import _LOWER, Slice, find_words, mix, span_hashes, text_slices

HEAD_WORDS = 500_000
#: Bytes of the longest context, and of the longest one whose counts every task gets.
CONTEXT_BYTES, SHARED_BYTES = 5, 2
#: Lower-cased text has no A-Z, so ``A`` marks where it begins and ends.
SYMBOLS = 256 - 26 + 1
_END = ord("A")
#: Entries that a task counts before it adds up the equal ones.
COUNTED = 1 << 22
_END_OF_TEXT = np.uint64(0xE0D0F7E57)


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each document, and each document's bounds."""
    words = find_words(part)
    hashes = np.insert(span_hashes(part.data, words.starts, words.ends), words.bounds[1:], _END_OF_TEXT)
    return hashes, words.bounds + np.arange(len(words.bounds))


def word_counts(training: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs in ``training(text)``, with one end token a text."""
    buckets = shuffle_partitions(training)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, counts = _counted(_tokens(part)[0])
                yield pack(_buckets(words, buckets), [words, counts], buckets)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = _counted(*received(batches, ["u8", "i8"]))
        for at in range(0, len(words), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(words[at:at + (1 << 17)].view(np.int64)), pa.array(counts[at:at + (1 << 17)])], ["word", "n"])

    return training.select("text").mapInArrow(count, PACKED_SCHEMA).repartitionById(buckets, F.col("bucket")).mapInArrow(add, "word long, n long")


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with their summed counts."""
    order = np.argsort(keys) if counts is not None else None
    keys = np.sort(keys) if order is None else keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.concatenate([first, [len(keys)]]))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and each text's end with the five symbols before it, as one number; and each document's bounds."""
    stream = np.insert(_LOWER[part.data], np.repeat(part.bounds, CONTEXT_BYTES), _END).astype(np.uint64)
    count = len(stream) - CONTEXT_BYTES
    grams = np.zeros(count, np.uint64)
    for k in range(CONTEXT_BYTES + 1):
        grams = grams << np.uint64(8) | stream[k:k + count]
    # The first mark after a text is its end; the others only keep it apart from the next one.
    own = np.ones(count, bool)
    ends = part.bounds[1:] + CONTEXT_BYTES * np.arange(len(part.bounds) - 1)
    own[(ends[:, None] + np.arange(1, CONTEXT_BYTES)).ravel()] = False
    return grams[own], part.bounds + np.arange(len(part.bounds))


def _last(grams: np.ndarray, count: int) -> np.ndarray:
    """The last ``count`` symbols of each gram."""
    return grams & np.uint64((1 << 8 * count) - 1)


def _trie_buckets(grams: np.ndarray, buckets: int) -> np.ndarray:
    return _buckets(mix(_last(grams >> np.uint64(8), SHARED_BYTES + 1)), buckets)


def _halves(grams: np.ndarray) -> list[np.ndarray]:
    """Grams as two columns, of which the first compresses well when they are sorted."""
    return [(grams >> np.uint64(32)).astype(np.uint16), grams.astype(np.uint32)]


def _joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low


def trie_counts(training: DataFrame) -> DataFrame:
    """How often each symbol follows each five others in ``training(text)``, packed in buckets."""
    buckets = shuffle_partitions(training)

    def packed(grams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pack(_trie_buckets(grams, buckets), [*_halves(grams), counts], buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for part in text_slices(batch.column("text")):
                waiting.append(_counted(_grams(part)[0]))
                size += len(waiting[-1][0])
                if size > COUNTED:
                    grams, counts = _counted(*map(np.concatenate, zip((grams, counts), *waiting)))
                    waiting, size = [], 0
                    if len(grams) > COUNTED:
                        yield packed(grams, counts)
                        grams, counts = grams[:0], counts[:0]
        yield packed(*_counted(*map(np.concatenate, zip((grams, counts), *waiting))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *grams, counts = received(batches, ["u2", "u4", "i8"])
        yield packed(*_counted(_joined(*grams), counts))

    return training.select("text").mapInArrow(count, PACKED_SCHEMA).repartitionById(buckets, F.col("bucket")).mapInArrow(add, PACKED_SCHEMA)


def trie_levels(grams: np.ndarray, counts: np.ndarray, longest: int, shorter: list[tuple[LookupTable, LookupTable]]) -> list[tuple[LookupTable, LookupTable]]:
    """``shorter``, the levels of the shortest contexts, continued to contexts of ``longest`` bytes.

    A level has the count of each symbol in its context, and for each context the number
    of symbols after it, how many kinds they are, and how often these kinds follow the
    context that is one byte shorter.
    """
    levels = list(shorter)
    for length in range(len(shorter), longest + 1):
        found, times = _counted(_last(grams, length + 1), counts)
        contexts = found >> np.uint64(8)
        first = np.flatnonzero(np.concatenate([[True], contexts[1:] != contexts[:-1]])) if len(found) else np.zeros(0, np.int64)
        again = levels[-1][0].find(mix(_last(found, length)))[1][0] if length else np.zeros(len(found), np.int64)
        sums = [np.add.reduceat(x, first) if len(first) else x for x in (times, again)]
        levels.append((LookupTable(mix(found), times), LookupTable(mix(contexts[first]), sums[0], np.diff(np.append(first, len(found))), sums[1])))
    return levels


def symbol_scores(grams: np.ndarray, levels: list[tuple[LookupTable, LookupTable]]) -> np.ndarray:
    """Log10 probability of each gram's last symbol after the others, with escapes and exclusion."""
    result, weight = np.zeros(len(grams)), np.ones(len(grams))
    again = kinds_out = np.zeros(len(grams), np.int64)  # what longer contexts have ruled out
    for length in reversed(range(len(levels))):
        symbols, contexts = levels[length]
        times = symbols.find(mix(_last(grams, length + 1)))[1][0]
        total, kinds, shorter = contexts.find(mix(_last(grams >> np.uint64(8), length)))[1]
        rest, new = total - again, np.where(kinds == SYMBOLS, 0, kinds - kinds_out)
        whole = np.maximum(rest + new, 1)
        result = np.where((result == 0) & (times > 0), weight * times / whole, result)
        weight = np.where(rest > 0, weight * new / whole, weight)
        again, kinds_out = shorter, kinds
    return np.log10(np.where(result == 0, weight / np.maximum(SYMBOLS - kinds_out, 1), result))


def _asked(texts: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of a group of texts by bucket, and each bucket's bounds."""
    grams, size = [np.zeros(0, np.uint64)], 0
    for column in texts.column("text").chunks:
        for part in text_slices(column):
            grams.append(_counted(_grams(part)[0])[0])
            size += len(grams[-1])
            if size > COUNTED:
                grams = [_counted(np.concatenate(grams))[0]]
                size = 0
    distinct = _counted(np.concatenate(grams))[0]
    bucket = _trie_buckets(distinct, buckets)
    order = np.argsort(bucket, kind="stable")
    return distinct[order], np.searchsorted(bucket[order], np.arange(buckets + 1))


def byte_costs(training: DataFrame, texts: DataFrame) -> DataFrame:
    """``part, bucket, costs``: what the trie of ``training(text)`` answers to each group of ``texts(part, text)``.

    The log10 probabilities are in the order of the group's distinct grams.
    """
    buckets = shuffle_partitions(training)
    counts = stored(trie_counts(training), "trie")

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *grams, times = received(batches, ["u2", "u4", "i8"])
        grams, times = _counted(_last(_joined(*grams), SHARED_BYTES + 1), times)
        yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(times)], ["gram", "n"])

    short = counts.mapInArrow(shortened, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    shared = training.sparkSession.sparkContext.broadcast(
        trie_levels(short.column("gram").to_numpy().view(np.uint64), short.column("n").to_numpy(), SHARED_BYTES, []))

    def ask(group: pa.Table) -> pa.Table:
        grams, bounds = _asked(group, buckets)
        used = np.flatnonzero(np.diff(bounds))
        blobs = [b"".join(x.tobytes() for x in _halves(grams[bounds[i]:bounds[i + 1]])) for i in used]
        return pa.table([pa.array(used, pa.int32()), pa.array(blobs, pa.binary()), pa.array(np.full(len(used), group.column("part")[0].as_py(), np.int32))],
                        ["bucket", "entries", "part"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, questions = [], []
        for batch in batches:
            for bucket, entries, part in zip(*(batch.column(n).to_pylist() for n in ("bucket", "entries", "part"))):
                (known if part is None else questions).append((bucket, entries, part))
        *grams, times = unpack([entries for _, entries, _ in known], ["u2", "u4", "i8"])
        levels = trie_levels(_joined(*grams), times, CONTEXT_BYTES, shared.value)
        for bucket, entries, part in questions:
            costs = symbol_scores(_joined(*unpack([entries], ["u2", "u4"])), levels).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([bucket], pa.int32()), pa.array([costs.tobytes()], pa.binary())],
                                             ["part", "bucket", "costs"])

    asked = texts.groupBy("part").applyInArrow(ask, f"{PACKED_SCHEMA}, part int")
    return (asked.unionByName(counts.withColumn("part", F.lit(None).cast("int"))).repartitionById(buckets, F.col("bucket"))
            .mapInArrow(answer, "part int, bucket int, costs binary"))


def scored_documents(documents: DataFrame, held_out: str) -> DataFrame:
    """Log10 probabilities of every text of ``documents(doc_id, text)``.

    ``held_out`` is a SQL condition on doc_id; documents that meet it are scored but
    not learnt from (a null result counts as not met). Returns ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``. Tokens are the lower-cased
    words and one end; a null text reads as empty and has the end alone.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"),
                             F.col("text").cast("string").alias("text"))
    training = texts.where("not held_out")
    vocabulary = stored(word_counts(training), "words")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = vocabulary.where(F.col("n") * HEAD_WORDS >= total).toArrow()
    session = texts.sparkSession.sparkContext
    common = session.broadcast(LookupTable(head.column("word").to_numpy().view(np.uint64), np.log10(head.column("n").to_numpy() + 0.5)))
    buckets = shuffle_partitions(texts)
    grouped = texts.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int"))

    def score(group: pa.Table, answers: pa.Table) -> pa.Table:
        grams, places = _asked(group, buckets)
        costs = np.zeros(len(grams), np.float32)
        for bucket, found in zip(answers.column("bucket").to_pylist(), answers.column("costs").to_pylist()):
            costs[places[bucket]:places[bucket + 1]] = np.frombuffer(found, np.float32)
        trie = LookupTable(mix(grams), costs)
        rows = []
        for batch in group.to_batches():
            for part in text_slices(batch.column("text")):
                words, bounds = _tokens(part)
                known, (logs,) = common.value.find(words)
                symbols, ends = _grams(part)
                rows.append(pa.RecordBatch.from_arrays(
                    [*(batch.column(n).slice(part.first, part.last - part.first) for n in ("doc_id", "held_out")),
                     pa.array(_text_keys(words, bounds).view(np.int64)), pa.array(np.diff(bounds)), pa.array(sums(known, bounds).astype(np.int64)),
                     pa.array(sums(logs, bounds)), pa.array(sums(trie.find(mix(symbols))[1][0], ends))],
                    ["doc_id", "held_out", "text_key", "n_tokens", "known", "logs", "score"]))
        return pa.Table.from_batches(rows)

    rows = grouped.groupBy("part").cogroup(byte_costs(training, grouped).groupBy("part")).applyInArrow(
        score, "doc_id long, held_out boolean, text_key long, n_tokens long, known long, logs double, score double")
    rare = _rare_words(texts, vocabulary.where(F.col("n") * HEAD_WORDS < total), common)
    missing = F.col("n_tokens") - F.col("known") - F.coalesce("rare_known", F.lit(0))
    return rows.join(rare, "text_key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - missing).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + missing * float(np.log10(0.5))
         - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"), "score")


def _text_keys(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per document over its words and their places."""
    place = (np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))).astype(np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]])


def _rare_words(texts: DataFrame, vocabulary: DataFrame, common) -> DataFrame:
    """``text_key, rare_known, rare_logs``: known rare words of each distinct text and the sum of their log10 counts."""
    buckets = shuffle_partitions(texts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, bounds = _tokens(part)
                keys = np.repeat(_text_keys(words, bounds), np.diff(bounds))
                rare = ~common.value.find(words)[0]
                words, keys, times = _triples(words[rare], keys[rare], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[rare])
                yield pack(_buckets(words, buckets), [words, keys, times], buckets)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = (batch.column(n).to_numpy() for n in ("word", "n"))
            words = words.view(np.uint64)
            yield pack(_buckets(words, buckets), [words, np.zeros(len(words), np.uint64), counts], buckets)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, keys, numbers = received(batches, ["u8", "u8", "i8"])
        entry = keys == 0
        table = LookupTable(words[entry], np.log10(numbers[entry] + 0.5))
        words, keys, times, _ = _once(words[~entry], keys[~entry], numbers[~entry])
        hit, (logs,) = table.find(words)
        order = np.argsort(keys[hit])
        keys, times, logs = keys[hit][order], times[hit][order], logs[hit][order]
        if len(keys):
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            yield pack(_buckets(keys[first], buckets), [keys[first], np.add.reduceat(times, first), np.add.reduceat(times * logs, first)], buckets)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, logs = received(batches, ["u8", "i8", "f8"])
        if len(keys):
            order = np.argsort(keys)
            keys, times, logs = keys[order], times[order], logs[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(np.add.reduceat(times, first)), pa.array(np.add.reduceat(logs, first))],
                                             ["text_key", "rare_known", "rare_logs"])

    asked = texts.select("text").mapInArrow(ask, PACKED_SCHEMA).unionByName(vocabulary.mapInArrow(known, PACKED_SCHEMA))
    answered = asked.repartitionById(buckets, F.col("bucket")).mapInArrow(answer, PACKED_SCHEMA)
    return answered.repartitionById(buckets, F.col("bucket")).mapInArrow(total, "text_key long, rare_known long, rare_logs double")


def _triples(words: np.ndarray, keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text with their number; texts that are equal are told once."""
    order = np.lexsort((words, documents))
    words, keys, documents = words[order], keys[order], documents[order]
    first = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (documents[1:] != documents[:-1])])) if len(words) else np.zeros(0, np.int64)
    return _once(words[first], keys[first], np.diff(np.concatenate([first, [len(words)]])))[:3]


def _once(words: np.ndarray, keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((keys, words))
    words, keys, times = words[order], keys[order], times[order]
    keep = np.ones(len(words), bool)
    keep[1:] = (words[1:] != words[:-1]) | (keys[1:] != keys[:-1])
    return words[keep], keys[keep], times[keep], keep


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table, holding out every fifth document by the checksum of its id."""
    return scored_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), "crc32(cast(doc_id as string)) % 5 = 1")
