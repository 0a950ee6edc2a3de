"""Text operators against brute force and exact round trips, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import benchmark_leaks, bpe, byte_model, jaccard_join, personal_data, repeated_passages, token_files
from strata.llm.piece_encoding import tokenizer_json

ODD_TEXTS = ["", None, " ", "one", "One two THREE four", "a  \nfoo", "trail  ", "é è", "　 x", "a  \n b", "<|endoftext|> b", "it's don't  we'll",
             "日本 語\n\n\n x\t\ty", "word " * 400, "x" * 5000, "foo.bar a.", "😀 naïve", "\x1c x"]


def made_up_texts(seed: int = 5) -> list[tuple[int | None, str | None]]:
    """Random prose with copies, near-copies and one passage that many texts share; repeated and null ids."""
    pick = random.Random(seed)
    words = ["".join(pick.choice("aeioustrnl") for _ in range(pick.randint(2, 7))) for _ in range(800)]
    prose = lambda n: [pick.choice(words) for _ in range(n)]
    texts, passage = [], prose(60)
    for _ in range(25):
        text = prose(pick.randint(5, 150))
        texts.append(text)
        for changes in range(pick.randint(0, 4)):
            copy = list(text)
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(copy)
    texts += [prose(70) + passage + prose(70) for _ in range(6)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    return rows + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(3, rows[3][1]), (None, rows[4][1]), (None, None)]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash", 1) for i, t in made_up_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, set_id string, row int").repartition(5)


def test_jaccard_groups_equal_brute_force(documents):
    rows = made_up_texts()
    sets = []
    for i, text in rows:
        w = words_of(text)
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, left in enumerate(sets):
        for b, right in enumerate(sets[:a]):
            if left and right and rows[a][0] is not None and rows[b][0] is not None and 100 * len(left & right) >= 75 * len(left | right):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    least: dict[int, int] = {}
    for k, (i, _) in enumerate(rows):
        if i is not None:
            least[root(k)] = min(least.get(root(k), i), i)
    expected = Counter((i, len(sets[k]), None if i is None else least[root(k)]) for k, (i, _) in enumerate(rows))
    assert Counter(tuple(r) for r in jaccard_join.jaccard_components(documents).collect()) == expected


def test_bpe_equals_the_tokenizer_and_decodes_back(documents):
    from tokenizers import Tokenizer
    definition = tokenizer_json(None, bpe.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_str(definition)
    got = bpe.decode_ids(bpe.encode_texts(documents, definition), definition).collect()
    expected = Counter()
    for i, text in made_up_texts():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[(i, len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False))] += 1
    assert Counter((r.doc_id, r.n_tokens, bytes(r.ids), r.text) for r in got) == expected


def test_token_files_hold_all_ids_in_order(spark, documents, scratch):
    from tokenizers import Tokenizer
    definition = tokenizer_json(None, token_files.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_str(definition)
    token_files.write_token_files(documents, f"{scratch}/tokens", definition)
    got = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in got), key=lambda i: (i is not None, i))
    expected = Counter((i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in made_up_texts())
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == expected


@pytest.mark.parametrize("ids", [[], [7], [5] * 5000, [*range(0, 49000, 7)] * 2, [1, 2**31, 3] * 3000])
def test_packed_blocks_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.unpack_blocks(token_files.pack_blocks(ids), len(ids)) == ids).all()


def test_word_scores_equal_brute_force(documents):
    rows = [(i, [*words_of(t), "\n"]) for i, t in made_up_texts()]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    count = Counter(w for i, ws in rows if not held(i) for w in ws)
    total, distinct = sum(count.values()), len(count)
    expected = Counter((i, held(i), len(ws), sum(w in count for w in ws), total,
                        round(sum(math.log10((count[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws), 6)) for i, ws in rows)
    got = byte_model.scored_documents(documents, "crc32(cast(doc_id as string)) % 5 = 1").collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    assert all(r.score < 0 for r in got)


def symbols_of(text: str | None) -> list[int]:
    """The text's bytes behind five marks, and its end."""
    return [ord("A")] * 5 + [*lowered(text).encode(), ord("A")]


def trie_of(texts: list[str | None]) -> dict[tuple, Counter]:
    trie: dict[tuple, Counter] = {}
    for s in map(symbols_of, texts):
        for i in range(5, len(s)):
            for length in range(6):
                trie.setdefault(tuple(s[i - length:i]), Counter())[s[i]] += 1
    return trie


def test_byte_probabilities_add_up_to_one():
    texts = ["abracadabra", "the cat sat on the mat", "日本 語", "\x00"]
    grams = np.array([int.from_bytes(bytes(s[i - 5:i + 1])) for s in map(symbols_of, texts) for i in range(5, len(s))], np.uint64)
    levels = byte_model.trie_levels(grams, np.ones(len(grams), np.int64), 5, [])
    contexts = [*np.unique(grams >> np.uint64(8)), *(int.from_bytes(c) for c in (b"zzzzz", b"xxxat", b"\xff\xff\xff\xffa"))]
    alphabet = np.array([b for b in range(256) if not ord("B") <= b <= ord("Z")], np.uint64)
    for context in contexts:
        assert np.isclose((10 ** byte_model.symbol_scores(np.uint64(context) << np.uint64(8) | alphabet, levels)).sum(), 1, atol=1e-9)


def test_byte_scores_equal_brute_force(documents):
    held = lambda i: i is not None and i % 5 == 1
    trie = trie_of([t for i, t in made_up_texts() if not held(i)])

    def score(text: str | None) -> float:
        s, total = symbols_of(text), 0.0
        for i in range(5, len(s)):
            out: set[int] = set()
            for length in (5, 4, 3, 2, 1, 0):
                seen = {b: n for b, n in trie.get(tuple(s[i - length:i]), {}).items() if b not in out}
                if not seen:
                    continue
                whole = sum(seen.values()) + len(seen)
                total += math.log10(seen.get(s[i], len(seen)) / whole)
                if s[i] in seen:
                    break
                out |= set(seen)
            else:
                total -= math.log10(256 - 26 + 1 - len(out))
        return total

    in_order = lambda rows: np.array(sorted((-1 if i is None else i, x) for i, x in rows))
    got = in_order((r.doc_id, r.score) for r in byte_model.scored_documents(documents, "doc_id % 5 = 1").collect())
    expected = in_order((i, score(t)) for i, t in made_up_texts())
    assert got.shape == expected.shape and np.allclose(got, expected, rtol=1e-6, atol=1e-4)


def test_repeated_passages_are_found_from_both_sides(documents):
    texts = {i: words_of(t) for i, t in made_up_texts() if i is not None}
    seen: dict[tuple, set[int]] = {}
    for i, w in texts.items():
        for k in range(len(w) - 49):
            seen.setdefault(tuple(w[k:k + 50]), set()).add(i)
    expected = {i for ids in seen.values() if len(ids) > 1 for i in ids}
    found = repeated_passages.repeated_passages(documents).collect()
    assert expected and expected <= {r.doc_id for r in found}
    for r in found:
        assert r.doc_id != r.other_doc_id and r.n_words >= 50 and r.similarity >= 0.75


def test_passages_are_found_behind_earlier_texts_with_the_same_phrases(spark):
    # Texts made up for the test: every 5-gram of the passage also occurs in earlier texts of its own.
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("aeioustrnl") for _ in range(8))
    prose = lambda n: [word() for _ in range(n)]
    passage = prose(50)
    texts = [prose(60) + passage[k:k + 5] + prose(60) for k in range(46) for _ in range(6)] + [prose(60) + passage + prose(60) for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(276, 277), (277, 276)}


@pytest.mark.parametrize("others", [0, 12])
def test_changed_passages_are_found_behind_earlier_texts_with_the_same_phrases(spark, others):
    # Texts made up for the test: every 5-gram of the passage also occurs in earlier texts, and ``others`` share 20 words of it.
    pick = random.Random(9)
    word = lambda: "".join(pick.choice("aeioustrnl") for _ in range(8))
    prose = lambda n: [word() for _ in range(n)]
    passage = prose(70)
    texts = [prose(60) + passage[k:k + 5] + prose(60) for k in range(66) for _ in range(6)]
    texts += [prose(60) + passage[k:k + 20] + prose(60) for k in (0, 25, 50) for _ in range(others)]
    first = len(texts)
    texts += [prose(60) + passage[:35] + [word()] + passage[36:] + prose(60) for _ in range(2)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = repeated_passages.repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_doc_id) for r in found} == {(first, first + 1), (first + 1, first)}


def test_passages_between_many_changes_are_found():
    words = np.random.default_rng(3).integers(1, 2**50, 400)
    changed = words.copy()
    changed[::30] += 1
    ngrams = [sum(w[k:len(w) - 4 + k] * (2 * k + 3) for k in range(5)) for w in (words, changed)]
    found = repeated_passages.shared_passages(*ngrams, 0.75, 50)
    assert len(found) > 3 and all(n >= 50 and m >= 50 and s >= 0.75 for _, n, _, m, s in found)


@pytest.mark.parametrize("held", [repeated_passages.MATCHES, 10])
def test_a_repeated_phrase_does_not_split_a_passage(monkeypatch, held):
    monkeypatch.setattr(repeated_passages, "MATCHES", held)
    a, b = np.arange(1000, 1400), np.arange(5000, 5400)
    a[200:256] = b[300:356] = np.arange(56)
    b[50] = 28  # the passage's middle 5-gram, once more before it
    assert (200, 60, 300, 60, 1.0) in repeated_passages.shared_passages(a, b, 0.75, 50)


def test_benchmark_items_are_found_with_other_values(spark):
    # Questions made up for the test.
    docs = spark.createDataFrame([
        (1, "So Tom has 12 apples and gives 5 kg apples to Anna every single day of the week, they say"),
        (2, "Tom has 7 apples and gives 9 kg apples to Berta every single day of the week"),
        (3, "Nothing of the kind is written here at all in this text"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Tom has 12 apples and gives 5 kg apples to Anna every single day of the week."), (None, "a b c d e f"), (3, None)],
                                  "item_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.reparameterised) for r in found) == [(1, 1, False), (2, 1, True)]


def test_benchmark_items_in_title_case_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who Wrote The Famous Play Hamlet And When Was It Written"), (2, "Name Five Rivers In Europe")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Quiz night. Who Wrote The Famous Play Hamlet And When Was It Written? Nobody knew."),
        (2, "Quiz night. Who Wrote The Famous Play Othello And Where Was It Staged? Nobody knew."),
        (3, "we were told to Name Five Rivers In Europe before lunch"),
        (4, "Name Five Lakes In Europe")], "doc_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.reparameterised) for r in found) == [(1, 1, 1.0, False), (3, 2, 1.0, False)]


def test_benchmark_item_is_found_behind_similar_questions(spark):
    # Worksheet made up for the test: half the question with other values comes before the exact one.
    item = "If Tom has 12 apples and Tom gives 5 apples to Anna then 12 less 5 apples are left for Tom and for Anna there are 5 apples"
    other = "If Bob has 31 apples and Bob gives 8 apples to Cleo then 31 less 8 apples"
    docs = spark.createDataFrame([(1, f"{other} remain here. {item}")], "doc_id long, text string")
    found = benchmark_leaks.benchmark_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.reparameterised) for r in found] == [(1, 1, 1.0, False)]


# Addresses and numbers made up for the test.
PERSONAL_TEXTS = ["a@b.c_x@d.e", "x@y.z@w.v a@b", "1.2.3.4.5.6.7.8 300.1.1.1 0255.1.1.01", "4111 1111 1111 1111", "😀 +1 (222) 333-4444 é 4111-1111-1111-1111",
                  "+12345678+12345678", "9" * 30000, "a.b" * 5000 + "@x.y", "", None, "1 2 3 4 " * 3000, "@" * 2000, "+1" * 3000, "a@b" + ".c" * 20000]


def strict_matches(text: str) -> list[str]:
    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, valid in rules for m in re.finditer(pattern, text) if valid(m)]


def test_personal_data_keeps_every_strict_match(spark, scratch):
    spark.createDataFrame(list(enumerate(PERSONAL_TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in personal_data.document_spans(spark, scratch).collect():
        strict = strict_matches(PERSONAL_TEXTS[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(",".join(strict).encode()).hexdigest()
        assert set(strict) <= set(r.spans.split(",")) | {""}


def test_personal_data_is_masked(spark):
    docs = spark.createDataFrame([(1, "mail joe@mail.example or +1 (222) 333-4444 now"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in personal_data.masked(docs).collect()} == {1: "mail <email> or <phone> now", 2: None}


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    definition = tokenizer_json(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (jaccard_join.jaccard_components(docs), bpe.encode_texts(docs, definition), byte_model.scored_documents(docs, "doc_id = 1"),
                   repeated_passages.repeated_passages(docs), benchmark_leaks.benchmark_leaks(docs, items), personal_data.personal_data(docs)):
        assert result.count() == 0
    assert benchmark_leaks.benchmark_leaks(docs.union(spark.range(1).select("id", F.lit("some text"))), items).count() == 0
