"""Fingerprints against the 5-gram sets that they stand for."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from strata.llm import fingerprints as fp


def words(seed: int, count: int) -> list[str]:
    chance = random.Random(seed)
    return [f"w{chance.randrange(10**6)}" for _ in range(count)]


def shingles(text: str) -> set:
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture
def pairs(spark):
    long, short = words(1, 4000), words(2, 300)
    texts = [
        (1, " ".join(long), " ".join(long)),
        (2, " ".join(long), " ".join(long[:2000] + words(3, 2000))),
        (3, " ".join(short), " ".join(words(4, 9000) + short)),
        (4, " ".join(short[:12]), " ".join(short[:9] + words(5, 3))),
        (5, None, ""),
        (6, None, "three little words"),
        (7, "Three  LITTLE\twords", "three little words"),
    ]
    return spark.createDataFrame([(*t, "other") for t in texts], "doc_id int, text string, copy string, fingerprint string")


def test_likeness_and_containment_follow_the_sets(pairs):
    prints = fp.fingerprinted(pairs, {"text": "one", "copy": "two"})
    assert prints.columns == ["doc_id", "fingerprint", "one", "two"]
    found = {r.doc_id: r for r in fp.with_likeness(prints, "one", "two", "near", "inside").collect()}
    for row in pairs.collect():
        a, b = shingles(row.text or ""), shingles(row.copy or "")
        near = len(a & b) / len(a | b) if a | b else 1.0
        inside = len(a & b) / len(a) if a else float(not b)
        exact = len(a) < 32 and len(b) < 32 or a == b
        assert found[row.doc_id].near == pytest.approx(near, abs=1e-9 if exact else 0.06)
        assert found[row.doc_id].inside == pytest.approx(inside, abs=1e-9 if exact else 0.12)
    assert found[1].one == found[1].two and found[5].one == ""


def test_fingerprints_merge_like_their_texts():
    parts = [" ".join(words(seed, size)) for seed, size in ((1, 40), (2, 900), (3, 7), (1, 40))]
    prints = fp.written(*fp.sketches(pa.array(parts)))
    hashes, bounds = fp.read(prints)
    assert fp.written(hashes, bounds) == prints
    whole = fp.read([fp.merged(prints)])
    kinds = len(set().union(*map(shingles, parts)))
    estimate = (whole[0] < fp._LIMIT).sum() * fp.KEPT_ONE_IN
    assert estimate == pytest.approx(kinds, rel=0.3)
    contained = [fp.likeness(fp.read([p]), whole)[1][0] for p in prints]
    assert contained[0] == contained[1] == contained[3] == 1.0
    assert fp.merged([]) == "" == fp.merged([""])


def test_no_documents_give_no_rows(pairs):
    assert fp.fingerprinted(pairs.limit(0), {"text": "one"}).isEmpty()
