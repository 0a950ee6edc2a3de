"""Byte-level BPE over documents: texts to token ids and back.

Texts are cut at content-defined places into chunks known by a rolling hash.
A worker encodes each distinct chunk once and reuses its ids in every document;
joins where the tokenizer might look across are repaired by encoding both sides
together, so the ids equal those of encoding the whole text. Neither direction
shuffles anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.piece_encoding import encoder_for, tokenizer_json
from strata.llm.text_arrays import text_slices

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Rows a worker takes at once while decoding.
DECODED_ROWS = 500

_vocabularies: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def encode_texts(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of ``documents(doc_id, text)``; other columns are left out.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text has
    no ids. The tokenizer's truncation and padding are not applied.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(definition, keep_white=True)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.last - part.first), pa.array(np.diff(bounds)), packed_ids(ids, bounds)],
                    ["doc_id", "n_tokens", "ids"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def packed_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per document, sharing the ids' memory."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with its ``ids`` decoded into ``text``, special tokens included.

    Bytes that are no valid UTF-8 become replacement characters; null ids give an
    empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, bounds = _vocabulary(definition)
        for whole in batches:
            for at in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(at, DECODED_ROWS)
                rows = [x or b"" for x in batch.column("ids").to_pylist()]
                ids = np.frombuffer(b"".join(rows), "<u4").astype(np.int64)
                sizes = bounds[ids + 1] - bounds[ids]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                data = values[np.arange(ends[-1]) + np.repeat(bounds[ids] - ends[:-1], sizes)]
                cuts = ends[np.concatenate([[0], np.cumsum([len(x) // 4 for x in rows])]).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([*batch.columns, _texts(data, cuts)], [*batch.schema.names, "text"])

    kept = encoded.drop("text")
    return kept.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema) + ", text string")


def _texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    texts = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = data.tobytes()
        return pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string())
    return texts


def _vocabulary(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all tokens in a row, and where each token's bytes begin."""
    key = hash(definition)
    if key not in _vocabularies:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
        raw = [bytes(byte_of[c] for c in t) if all(c in byte_of for c in t) else t.encode() for t in tokens]
        _vocabularies[key] = np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])])
    return _vocabularies[key]


def round_trip(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    definition = tokenizer_json(tokenizer_dir, TOKENIZER_FILE)
    return decode_ids(encode_texts(documents, definition), definition).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the documents table, with digests of both."""
    return round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet"))
