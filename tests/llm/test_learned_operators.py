"""Classifiers by held-out accuracy; embedding groups against brute force."""

from __future__ import annotations

import os

import numpy as np
import pytest

from strata.llm import byte_model, embedding_groups, toxicity


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_toxicity_on_held_out_documents(spark, tables):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    held = [(r.predicted, labels[r.doc_id]) for r in toxicity.document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([p == t for p, t in held]) > 0.9


def test_kernel_forgives_inserted_characters():
    # Words made up for the test.
    rows = toxicity._rows([b"grumblor", b"gru-mb-lor", b"grumblorish", b"sandwich"], 24)
    landmark = np.tile(rows[:1], (4, 1))
    same, gapped, longer, other = toxicity.subsequence_kernel(rows, landmark)
    assert longer >= same > gapped > 5 * other


def test_embedding_groups_equal_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((40, 16))
    vectors = [*base, *(base[:20] + 0.1 * random.standard_normal((20, 16))), *base[:5], *(3 * base[5:8])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1e-200] * 16, [1.0] * 16, [1.0] * 3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    usable = {i: np.array(v) / max(v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    linked = {i: {j for j, w in usable.items() if i != j and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) * np.sign(max(rows_by(rows, i)) * max(rows_by(rows, j))) >= 0.9}
              for i, v in usable.items()}
    label = {i: i for i, _ in rows}
    for _ in rows:
        for i, others in linked.items():
            label[i] = min(label[j] for j in {i, *others})
    got = embedding_groups.embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (len(linked.get(i, ())), label[i], label[i] == i) for i, _ in rows}
    assert embedding_groups.embedding_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def rows_by(rows, key):
    return next(v for i, v in rows if i == key)


def test_scores_do_not_depend_on_how_texts_are_grouped(spark):
    rows = [(i, " ".join(f"word{(i * k) % 37}" for k in range(1, 12 + i % 9))) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = [{r.doc_id: r.score for r in byte_model.scored_documents(documents.repartition(n), "doc_id % 5 = 1").collect()} for n in (1, 7, 120)]
    assert scores[0].keys() == scores[1].keys()
    assert all(scores[0][i] == pytest.approx(scores[1][i]) == pytest.approx(scores[2][i]) for i in scores[0])
