"""Groups of near-copies around the similarity bound, against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from strata.llm import jaccard_join


def plain_components(texts: list[str]) -> list[int]:
    """Smallest index reachable from each text, from the similarity of all pairs."""
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    near = [[100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets]
    lowest = np.arange(len(sets))
    while True:
        lower = np.where(near, lowest[None, :], len(sets)).min(axis=1)
        if (lower == lowest).all():
            return lowest.tolist()
        lowest = lower


@pytest.mark.parametrize("block", [8, 256])
def test_large_group_around_the_bound_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    chance = random.Random(4)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(220):
        words = list(original)
        for _ in range(chance.choice([1, 3, 4, 5, 6])):
            words[chance.randrange(150)] = f"x{chance.random()}"
        texts.append(" ".join(words[:chance.randrange(110, 151)]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(documents).collect()}
    expected = plain_components(texts)
    assert len(set(expected)) > 20
    assert [found[i] for i in range(len(texts))] == expected


def test_overlaps_count_common_values():
    sets = [{1, 2, 3}, {2, 3, 4}, set(), set(range(5000)), {9}]
    values = np.array([v for s in sets for v in s])
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = jaccard_join.overlaps(values, owners, len(sets))
    assert all(common[i, j] == len(a & b) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j)
