"""Prepare a documents table for training: quality, duplicates, benchmark leaks, personal data, tokens.

Each stage takes the documents that the one before it kept and returns a table with
the same columns; the last returns token ids. ``run`` writes every stage's result to
the shared work folder and goes on from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.benchmark_leaks import benchmark_leaks
from strata.llm.bpe import TOKENIZER_FILE, decode_ids, encode_texts
from strata.llm.jaccard_join import jaccard_components
from strata.llm.personal_data import masked
from strata.llm.piece_encoding import tokenizer_json
from strata.llm.quality import judged_quality
from strata.llm.storage import stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the listed doc_ids; rows without a doc_id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds their language's threshold."""
    judged = judged_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, judged.where("not keep"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies, and one row of it."""
    groups = jaccard_components(docs)
    # Rows without a doc_id are told apart by their place, so each of them stays.
    lone = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = _without(docs, groups.where("doc_id <> component_id"))
    return kept.withColumn("_lone", lone).dropDuplicates(["doc_id", "_lone"]).select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also with other values filled in."""
    return _without(docs, benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    clean = masked(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    definition = tokenizer_json(None, TOKENIZER_FILE)
    return decode_ids(encode_texts(docs, definition), definition)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
