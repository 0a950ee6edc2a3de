"""Benchmark decontamination by templates, which also catches re-parameterised questions.

Numbers, units after them and names inside sentences become typed placeholders.
Runs of eight template words of every document are joined by hash with those of the
benchmark. The values behind the placeholders are then compared: a document repeats
an item word for word, or with other values put in consistently, or not at all.
An item of which little but placeholders would be left, such as a question in title
case, is searched by its own words instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.lookup import LookupTable
from strata.llm.storage import stored
from strata.llm.text_arrays import Slice, find_words, ngram_hashes, span_hashes, text_slices

WINDOW_WORDS = 8
#: Items with fewer words are too short to be told from ordinary text.
LEAST_WORDS = 5
#: Share of an item's windows that a document must hold.
COVERAGE = 0.5
#: Benchmark windows sent to the tasks at once; larger benchmarks take more passes.
BLOCK_WINDOWS = 4_000_000
#: Words read as units when they follow a number.
UNITS = ("%", "percent", "mm", "cm", "m", "km", "meters", "metres", "kilometers", "kilometres", "inches", "feet", "ft", "yards", "miles",
         "mg", "g", "kg", "grams", "kilograms", "ounces", "oz", "pounds", "lbs", "tons", "ml", "l", "liters", "litres", "gallons", "cups",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "cents", "dollars", "euros", "usd", "eur", "degrees", "mph", "km/h")

_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (0xA1, 0xA2, 0xA3))
#: Keeps the hashes of literal windows apart from those of templates.
_LITERAL = np.uint64(0x9E3779B97F4A7C15)


def _flags(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_DIGIT, _NUMERIC = _flags("0123456789"), _flags("0123456789.,:/-+$%")
_MARK, _CAPITAL, _STOP = _flags(".,;:!?\"'()"), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _flags(".!?:\"")
_unit_bytes = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
_unit_words = find_words(Slice(0, 1, _unit_bytes, np.array([0, len(_unit_bytes)])))
_UNIT_HASHES = np.sort(span_hashes(_unit_bytes, _unit_words.starts, _unit_words.ends))


class Template:
    """Words of a slice without outer punctuation (``values``), and with typed placeholders (``words``)."""

    def __init__(self, part: Slice):
        data = part.data
        starts, ends, self.bounds = find_words(part)
        raw_ends = ends
        for _ in range(3):
            ends = ends - ((ends - starts > 1) & _MARK[data[ends - 1]])
            starts = starts + ((ends - starts > 1) & _MARK[data[starts]])
        self.values = span_hashes(data, starts, ends)
        count = lambda table: np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        digits, numeric = count(_DIGIT), count(_NUMERIC)
        number = (digits[ends] > digits[starts]) & (numeric[ends] - numeric[starts] == ends - starts)
        first = np.zeros(len(starts) + 1, bool)
        first[self.bounds] = True
        first = first[:-1]
        after_number = np.concatenate([[False], number[:-1]]) & ~first if len(starts) else first
        at = np.minimum(np.searchsorted(_UNIT_HASHES, self.values), len(_UNIT_HASHES) - 1)
        unit = after_number & (_UNIT_HASHES[at] == self.values)
        previous = data[np.concatenate([[0], raw_ends[:-1]]) - 1] if len(starts) else data
        name = (_CAPITAL[data[starts]] & (ends - starts > 1) & ~first & ~_STOP[previous] & (data[np.maximum(starts, 1) - 1] != 10))
        self.filled = number | unit | name
        self.words = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, self.values)))

    def windows(self, size: int, literal: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, document and first word of each window of ``size`` words.

        Template windows that are mostly placeholders are left out; ``literal`` gives all windows, without placeholders.
        """
        hashes, runs = ngram_hashes(self.values if literal else self.words, self.bounds, size)
        document = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
        first = np.arange(len(hashes)) - runs[document] + self.bounds[document]
        filled = np.concatenate([[0], np.cumsum(self.filled)])
        whole = first + size <= self.bounds[document + 1]
        if literal:
            return hashes[whole] ^ _LITERAL, document[whole], first[whole]
        some = np.flatnonzero(whole & (2 * (filled[np.minimum(first + size, len(filled) - 1)] - filled[first]) <= size))
        return hashes[some], document[some], first[some]

    def slots(self, first: int, size: int) -> list[int]:
        """Values behind the placeholders of one window."""
        return self.values[first:first + size][self.filled[first:first + size]].view(np.int64).tolist()


_FOUND = "id long, row long, size int, literal boolean, window long, place long, slots array<long>"
_FOUND_SCHEMA = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("size", pa.int32()), ("literal", pa.bool_()), ("window", pa.int64()), ("place", pa.int64()), ("slots", pa.list_(pa.int64()))])


def _own_windows(template: Template) -> Iterator[tuple]:
    """Windows of each text's own size: of its template, or of its words where the template has none."""
    sizes = np.minimum(np.diff(template.bounds), WINDOW_WORDS)
    found = np.zeros(len(sizes), bool)
    for literal in (False, True):
        for size in range(LEAST_WORDS, WINDOW_WORDS + 1):
            hashes, document, first = template.windows(size, literal)
            yield size, literal, hashes, document, first, (sizes[document] == size) & ~(found[document] & literal)
            if not literal:
                found[document[sizes[document] == size]] = True


def _wanted_windows(template: Template, kinds: list[tuple[int, bool]], wanted) -> Iterator[tuple]:
    """Windows of the given sizes and kinds that are ``wanted``."""
    for size, literal in kinds:
        hashes, document, first = template.windows(size, literal)
        yield size, literal, hashes, document, first, wanted.value.find(hashes)[0]


def _window_rows(texts: DataFrame, select) -> DataFrame:
    """The windows of ``texts(id, row, text)`` that ``select`` picks from their templates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("id"), batch.column("row").to_numpy()
            for part in text_slices(batch.column("text")):
                template = Template(part)
                for size, literal, hashes, document, first, keep in select(template):
                    hashes, document, first = hashes[keep], document[keep], first[keep]
                    if len(hashes):
                        slots = [[] if literal else template.slots(f, size) for f in first.tolist()]
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(document + part.first)), pa.array(rows[document + part.first]), pa.array(np.full(len(hashes), size, np.int32)),
                             pa.array(np.full(len(hashes), literal)), pa.array(hashes.view(np.int64)), pa.array(first - template.bounds[document]),
                             pa.array(slots, pa.list_(pa.int64()))], schema=_FOUND_SCHEMA)
    return texts.mapInArrow(run, _FOUND)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, reparameterised`` of every benchmark item that a document contains.

    ``coverage`` is the share of the item's windows found in the document whose
    placeholder values are consistent: each value of the item stands for one value of
    the document throughout. Of several occurrences the best counts. ``reparameterised``
    tells that some values differ. Items whose windows are all mostly placeholders are
    found word for word only. Null or empty texts, items of fewer than
    five words and items without an id match nothing. Rows that share a doc_id are judged apart.
    """
    named = lambda table, key: table.select(F.col(key).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").alias("text"))
    items = stored(_window_rows(named(benchmark, "item_id").where("id is not null"), _own_windows).withColumnsRenamed({"row": "item_row", "id": "item_id", "place": "item_place", "slots": "item_slots"}), "items")
    texts = named(documents, "doc_id")
    kinds = [(r["size"], r["literal"]) for r in items.select("size", "literal").distinct().collect()]
    blocks = -(-items.count() // BLOCK_WINDOWS)
    found = None
    for block in range(blocks):
        hashes = items.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).select("window").distinct().toArrow().column("window").to_numpy()
        wanted = texts.sparkSession.sparkContext.broadcast(LookupTable(hashes.view(np.uint64)))
        part = _window_rows(texts, partial(_wanted_windows, kinds=kinds, wanted=wanted))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return texts.limit(0).select(F.col("id").alias("doc_id"), F.col("id").alias("item_id"), F.lit(0.0).alias("coverage"), F.lit(False).alias("reparameterised"))

    # A document can hold an item's template several times, with other values each. Every occurrence, told
    # by its offset, is judged by itself; the wider ranges of offsets are for items with words put in or left out.
    offset = F.col("place") - F.col("item_place")
    parts = [F.struct(F.lit(width).alias("width"), F.floor((offset + shift) / width).cast("long").alias("at")) for width, shift in ((1, 0), (16, 0), (16, 8))]
    parts.append(F.struct(F.lit(0).alias("width"), F.lit(0).cast("long").alias("at")))
    occurrence = ["row", "item_row", "part"]
    matched = stored(found.join(items, ["size", "literal", "window"]).withColumn("part", F.explode(F.array(*parts))).groupBy("id", "item_id", *occurrence, "item_place")
                     .agg(F.min(F.struct("place", "slots", "item_slots")).alias("m")), "matched")
    pairs = matched.select(*occurrence, "item_place", F.explode(F.arrays_zip("m.slots", "m.item_slots")).alias("s"))
    values = pairs.groupBy(*occurrence, F.col("s.item_slots").alias("value")).agg(F.min("s.slots").alias("low"), F.max("s.slots").alias("high"))
    torn = (pairs.join(values.where("low <> high").select(*occurrence, "value"), occurrence)
            .where("s.item_slots = value").select(*occurrence, "item_place").distinct().withColumn("torn", F.lit(True)))
    totals = items.groupBy("item_row").agg(F.countDistinct("item_place").alias("windows"))
    return (matched.join(torn, [*occurrence, "item_place"], "left").where("torn is null").groupBy("id", "item_id", *occurrence)
            .agg(F.count("*").alias("hits"), F.max(F.col("m.slots") != F.col("m.item_slots")).alias("reparameterised"))
            .groupBy("id", "row", "item_id", "item_row").agg(F.max(F.struct("hits", (~F.col("reparameterised")).alias("literal"))).alias("best"))
            .join(totals, "item_row").withColumn("coverage", F.col("best.hits") / F.col("windows")).where(F.col("coverage") >= coverage)
            .select(F.col("id").alias("doc_id"), "item_id", "coverage", (~F.col("best.literal")).alias("reparameterised")))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in the documents table."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
