"""Collocations against counts taken the plain way."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from strata.llm.phrases import collocations


def plain_collocations(rows, fewest, listed):
    """The same report from dictionaries of all phrases."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= fewest}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p[i:j]] <= a}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                score, k = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:listed], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    stock = ["red Tape", "by and large", "ad hoc", "out of the blue sky", "de facto", "été", "x x x x x x x", "New\tYork City", "of the"]
    rows = []
    for i in range(300):
        parts = [chance.choice(stock) if chance.random() < 0.6 else chance.choice(["the", "of", "cat", "über", "sky"]) for _ in range(chance.randrange(30))]
        rows.append((chance.choice([" ", "  ", ", ", ".", "\n"]).join(parts), chance.choice(["en", "en", "en", "de", None, "und"])))
    return rows + [(None, "en"), ("", None), ("...", "fr"), ("word " * 20_000, "en")]


def test_equals_plain_counts(spark, texts):
    documents = spark.createDataFrame([(*r, "other") for r in texts], "text string, lang string, language string").repartition(5)
    for fewest, listed in ((5, 2000), (20, 7)):
        found = sorted(tuple(r) for r in collocations(documents, fewest, listed).collect())
        assert found == plain_collocations(texts, fewest, listed)


def test_nothing_common_gives_no_rows(spark):
    documents = spark.createDataFrame([("only once", "en")], "text string, lang string")
    assert collocations(documents).isEmpty() and collocations(documents.limit(0)).isEmpty()
