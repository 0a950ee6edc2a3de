"""Conversation repair against an exhaustive search, and the rows it gives for odd input."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from strata.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(turns, most_inserts=2):
    """Every edit sequence and its cost, for turns given as (initial, must go, cut off)."""
    for inserts in itertools.product(range(most_inserts + 1), repeat=len(turns) + 1):
        for edits in itertools.product("KRD", repeat=len(turns)):
            free = sum(inserts) + edits.count("R")
            for roles in itertools.product("ua", repeat=free):
                roles, out, audit, cost = iter(roles), "", "", 0
                for i, count in enumerate(inserts):
                    out, audit, cost = out + "".join(next(roles) for _ in range(count)), audit + "I" * count, cost + 5 * count
                    if i < len(turns):
                        initial, must_go, cut_off = turns[i]
                        edit = edits[i]
                        if must_go and edit != "D":
                            break
                        audit += edit
                        cost += {"K": 0, "R": 1, "D": 2}[edit] + (5 if cut_off and edit != "D" else 0)
                        out += {"K": initial, "D": ""}[edit] if edit != "R" else next(roles)
                else:
                    if SOUND.fullmatch(out):
                        yield cost, audit


def test_cheapest_repair_equals_exhaustive_search():
    chance = random.Random(5)
    for _ in range(60):
        turns = [(chance.choice("sua?"), chance.random() < 0.15, chance.random() < 0.2) for _ in range(chance.randrange(5))]
        coded = bytes(repair._KINDS.get(i, 0) | (repair._MUST_GO if m else repair._CUT_OFF if c else 0) for i, m, c in turns)
        assert repair.lightest_repair(coded) == min(all_repairs(turns, 1)), turns


def test_long_conversations_are_repaired_in_order():
    turns = bytes([repair._USER, repair._ASSISTANT] * 20_000 + [repair._USER])
    cost, audit = repair.lightest_repair(turns)
    assert (cost, len(audit)) == (2, 40_001) and audit.count("D") == 1


@pytest.fixture
def chats(spark):
    # Made-up turns, some broken on purpose.
    rows = [
        (1, 2, "assistant", "Yes."), (1, 1, "user", "Is it so?"),
        (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "Two"),
        (3, None, "user", None), (3, 7, None, "Who?"),
        (None, 1, "user", "Lost?"), (None, 2, "assistant", "Found."),
        (4, 1, "system", "Be kind."), (4, 2, "user", "Hi!\n"), (4, 3, "assistant", "Hello."), (4, 9, "user", "Hi!\n"),
    ]
    return spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, audit string")


def test_plans_and_repaired_turns(chats):
    plans = repair.repair_plans(chats)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 1, 1, 1, 6, "DDD"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        4: (5, 0, 1, 0, 0, 2, "KKKD"),
    }
    turns = repair.repaired_turns(chats, plans)
    assert [tuple(r)[1:] for r in turns.where("conv_id = 4").orderBy("place").collect()] == [
        (1, "K", "system", "Be kind."), (2, "K", "user", "Hi!\n"), (3, "K", "assistant", "Hello.")]
    assert turns.where("conv_id in (2, 3)").isEmpty()


def test_inserted_and_renamed_turns(spark):
    chats = spark.createDataFrame([(1, t, "user", f"Line {t}.") for t in range(1, 4)] + [(2, 1, "user", "Only this one."), (2, 2, "user", "No, two.")],
                                  "conv_id long, turn int, role string, text string")
    plans = repair.repair_plans(chats)
    turns = repair.repaired_turns(chats, plans)
    assert {r.conv_id: (r.cost, r.audit) for r in plans.collect()} == {1: (3, "DKR"), 2: (1, "KR")}
    assert [(r.role, r.text) for r in turns.where("conv_id = 1").orderBy("place").collect()] == [("user", "Line 2."), ("assistant", "Line 3.")]


def test_no_conversations_give_no_rows(chats):
    empty = repair.repair_plans(chats.limit(0))
    assert empty.isEmpty() and repair.repaired_turns(chats.limit(0), empty).isEmpty()
