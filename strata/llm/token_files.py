"""Token files: all documents' ids in doc_id order, as patched frame-of-reference blocks.

A file is one partition of a Parquet table, written in segments of whole
documents. Within a segment, every block of ids is stored as its minimum, a bit
width that most of its values fit, the packed differences, and a list of the
exceptions. Each segment indexes its blocks' first bytes and its documents, so a
reader can start at any of them. Writing through Spark's own committer keeps
files whole when executors are lost, on any store that Spark can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.bpe import packed_ids
from strata.llm.piece_encoding import encoder_for, tokenizer_json
from strata.llm.storage import shuffle_partitions
from strata.session import new_run_dir
from strata.llm.text_arrays import text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
BLOCK_IDS = 4096
#: Percentage of a block's values that its bit width must hold.
FITTING_PERCENT = 95

_SEGMENT = ("file int, first_token long, doc_ids array<long>, lengths array<long>, minima array<long>, widths array<int>, "
            "block_starts array<long>, packed binary, exception_places binary, exception_values binary")


def pack_blocks(ids: np.ndarray) -> dict:
    """Blocks of ``BLOCK_IDS`` ids as minima, widths, first bytes, packed bits and exceptions."""
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.pad(ids.astype(np.uint32), (0, blocks * BLOCK_IDS - len(ids)), "edge") if blocks else ids.astype(np.uint32)
    rows = padded.reshape(blocks, BLOCK_IDS)
    minima = rows.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rows - minima[:, None]
    at = BLOCK_IDS * FITTING_PERCENT // 100
    widths = np.frexp(np.partition(rest, at, axis=1)[:, at].astype(float))[1] if blocks else np.zeros(0, int)
    exceptions = np.flatnonzero(rest.ravel() >> widths.repeat(BLOCK_IDS).astype(np.uint64))
    values = rest.ravel()[exceptions]
    rest.ravel()[exceptions] = 0
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK_IDS // 8))]).astype(np.int64)
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        some = np.ascontiguousarray(rest[chosen].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :-(-width // 8)])
        if width % 8:
            some = np.packbits(np.unpackbits(some, axis=1, bitorder="little")[:, :width].ravel(), bitorder="little")
        packed[starts[chosen][:, None] + np.arange(width * BLOCK_IDS // 8)] = some.reshape(len(chosen), -1)
    return {"minima": minima, "widths": widths, "block_starts": starts[:-1], "packed": packed.tobytes(),
            "exception_places": exceptions.astype("<u4").tobytes(), "exception_values": values.astype("<u4").tobytes()}


def unpack_blocks(segment: dict, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack_blocks`` stored."""
    minima, widths = np.array(segment["minima"], np.uint32), np.array(segment["widths"], np.int64)
    starts, packed = np.array(segment["block_starts"], np.int64), np.frombuffer(segment["packed"], np.uint8)
    rest = np.zeros((len(widths), BLOCK_IDS), np.uint32)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        some = packed[starts[chosen][:, None] + np.arange(width * BLOCK_IDS // 8)].ravel()
        if width % 8:
            some = np.packbits(np.unpackbits(some, bitorder="little").reshape(-1, width), axis=1, bitorder="little")
        whole = np.zeros((len(chosen) * BLOCK_IDS, 4), np.uint8)
        whole[:, :-(-width // 8)] = some.reshape(len(whole), -1)
        rest[chosen] = whole.view("<u4").reshape(len(chosen), BLOCK_IDS)
    rest.ravel()[np.frombuffer(segment["exception_places"], "<u4")] = np.frombuffer(segment["exception_values"], "<u4")
    return (rest + minima[:, None]).ravel()[:count]


def write_token_files(documents: DataFrame, path: str, definition: str, end_id: int = END_ID) -> None:
    """Encode ``documents(doc_id, text)``, add ``end_id`` to each, and write token files in doc_id order.

    A null text reads as empty and so has the end id alone; rows without a doc_id
    come first; rows that share one stay next to each other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, first = encoder_for(definition, keep_white=False), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(part)
                ids = np.insert(ids, bounds[1:], end_id)
                lengths = np.diff(bounds) + 1
                names = batch.column("doc_id").slice(part.first, part.last - part.first).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [{"file": file, "first_token": first, "doc_ids": names, "lengths": lengths, **pack_blocks(ids)}], schema)
                first += len(ids)

    schema = pa.schema([("file", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                        ("minima", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())), ("block_starts", pa.list_(pa.int64())),
                        ("packed", pa.binary()), ("exception_places", pa.binary()), ("exception_values", pa.binary())])
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    (texts.repartitionByRange(shuffle_partitions(texts), "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _SEGMENT).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all documents before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1).to_pylist()[0]
                bounds = np.concatenate([[0], np.cumsum(segment["lengths"])]).astype(np.int64)
                ids = unpack_blocks(segment, bounds[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([segment["file"]] * len(segment["lengths"]), pa.int32()), pa.array(segment["doc_ids"], pa.int64()),
                     pa.array(segment["first_token"] + bounds[:-1]), pa.array(np.diff(bounds)), packed_ids(ids, bounds)],
                    ["file", "doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(_SEGMENT).parquet(path)
    # One row per file, of which there are as many as the writer had partitions.
    sizes = segments.groupBy("file").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("tokens"))
    before = sizes.select("file", (F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")).alias("before"))
    return (segments.mapInArrow(run, "file int, doc_id long, start long, n_tokens long, ids binary").join(F.broadcast(before), "file")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as token files and list every document's place and checksum in them."""
    path = f"{new_run_dir(spark, 'llm')}/tokens"
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_json(None, TOKENIZER_FILE))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
