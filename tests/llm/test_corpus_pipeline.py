"""Each stage of the corpus pipeline keeps, drops and changes what it should, also for odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm.storage import stored

# All texts and contact details here are made up for the test.
_pick = random.Random(5)


def _prose(words: int) -> list[str]:
    return ["".join(_pick.choice("aeioustrnl") for _ in range(7)) for _ in range(words)]


ITEM = "a farmer sells 12 baskets of pears for 30 dollars and keeps the other 5 baskets at home"
COPIED = _prose(120)
TEXTS = {
    1: " ".join(COPIED),
    2: " ".join(COPIED[:60] + ["changed"] + COPIED[61:]),
    3: " ".join([*_prose(20), ITEM, *_prose(20)]),
    4: "write to mail joe@mail.example about the garden",
    5: " ".join(_prose(30_000)),
    6: "",
    7: None,
}
#: Names that the stages use for columns of their own.
CLASHING = ["spans", "strict_spans", "loose_spans", "component_id", "item_id", "coverage", "keep", "row"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", len(t or "")) for i, t in TEXTS.items()] + [(4, TEXTS[4], "en", len(TEXTS[4])), (None, "a text without an id", None, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    docs.select("*", *[F.lit(name).alias(name) for name in CLASHING]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_in_order(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns, name
        kept.append(sorted((r.doc_id or 0) for r in docs.select("doc_id").collect()))
    every = [0, 1, 2, 3, 4, 4, 5, 6, 7]
    assert kept == [every, [0, 1, 3, 4, 5, 6, 7], [0, 1, 4, 5, 6, 7], [0, 1, 4, 5, 6, 7]]
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[4].text == "write to mail <email> about the garden" and texts[4].n_chars == len(texts[4].text)
    assert [texts[i].text for i in (1, 5, 6, 7)] == [TEXTS[i] for i in (1, 5, 6, 7)]
    assert all(r[name] == name for r in texts.values() for name in CLASHING)

    decoded = {r.doc_id: r.text for r in corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()}
    assert decoded == {i: r.text or "" for i, r in texts.items()}


def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0, name
