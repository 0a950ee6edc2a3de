"""Repair of conversations by their lightest derivation.

A sound conversation is empty or is one system turn at most, then pairs of a user's turn
and an assistant's. Repairing one means to keep, re-role or delete each of its turns
and to insert empty ones, at the least total cost.

The search is a weighted deduction. An item says: from this turn on, and after a turn
of this kind, the rest can be repaired at this cost. Each edit deduces an item from
one further on. An agenda holds what has been deduced, lightest first, by cost, then by
turns read, then by the edit's letter; an edit never makes an item lighter than what
it came from, so the first value popped for an item is final, as in Knuth's
generalisation of Dijkstra's algorithm. The search ends when the item of the whole
conversation is popped. Equally cheap repairs are decided by the letters of their
edits in order, alphabetically.

Turns are streamed in order from a sorted shuffle: of a conversation of any length, a
task holds a few bytes per turn and never its texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

#: What the last turn was: none yet, system, user or assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The role that an inserted or re-roled turn gets after each.
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_KINDS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_SOUND_PAIRS = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}
#: A turn in one byte: its kind, and whether it must go or is cut off.
_MUST_GO, _CUT_OFF = 4, 8

_VISIBLE = r"[^\x20\x09-\x0D]"


def _may_keep(last: int, kind: int) -> bool:
    return kind == _FOLLOWS[last] or (last == _NOTHING and kind == _SYSTEM)


def lightest_repair(turns: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; ``turns`` holds one byte for each."""
    count = len(turns)
    edits = bytearray(4 * (count + 1))  # the final edit of each item, by turn and last kind
    agenda = [(0, 0, "-", count, _NOTHING), (0, 0, "-", count, _ASSISTANT)]
    while True:
        cost, read, edit, at, last = heapq.heappop(agenda)
        if edits[4 * at + last]:
            continue
        edits[4 * at + last] = ord(edit)
        if at == 0 and last == _NOTHING:
            return cost, _edits_in_order(turns, edits)
        for before in range(4):
            if _FOLLOWS[before] == last:
                heapq.heappush(agenda, (cost + INSERT_COST, read, INSERT, at, before))
        if at == 0:
            continue
        turn = turns[at - 1]
        heapq.heappush(agenda, (cost + DELETE_COST, read + 1, DELETE, at - 1, last))
        if turn & _MUST_GO:
            continue
        stays = cost + (TRUNCATED_COST if turn & _CUT_OFF else 0)
        for before in range(4):
            if turn & 3 == last and _may_keep(before, last):
                heapq.heappush(agenda, (stays, read + 1, KEEP, at - 1, before))
            if _FOLLOWS[before] == last:
                heapq.heappush(agenda, (stays + REROLE_COST, read + 1, REROLE, at - 1, before))


def _edits_in_order(turns: bytes, edits: bytearray) -> str:
    order, at, last = [], 0, _NOTHING
    while (edit := chr(edits[4 * at + last])) != "-":
        order.append(edit)
        if edit == KEEP:
            last = turns[at] & 3
        elif edit != DELETE:
            last = _FOLLOWS[last]
        at += edit != INSERT
    return "".join(order)


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows in one partition, by turn; those of one turn by role and text."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _plain(conversations: DataFrame) -> DataFrame:
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))


class _Examined:
    """What is known of the conversation that is being read."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = bytearray()
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.lowest = self.highest = self.previous = None

    def read(self, number: int | None, role: str, digest: int, blank: bool, seen: bool, cut_off: bool) -> None:
        if number is not None and number != self.highest:
            self.numbers, self.highest = self.numbers + 1, number
            self.lowest = number if self.lowest is None else self.lowest
        again = seen or (number, role, digest) == self.previous
        self.previous = number, role, digest
        self.blank += blank
        self.duplicate += again and not blank
        self.truncated += cut_off and not again and not blank
        kind = _KINDS.get(role[:1], 0)
        if self.turns:
            self.illegal += (self.turns[-1] & 3, kind) not in _SOUND_PAIRS
        self.turns.append(kind | (_MUST_GO if blank or again else _CUT_OFF if cut_off else 0))

    def found(self) -> tuple:
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.numbers
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *lightest_repair(bytes(self.turns))


_FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_TURN = "conv_id long, place long, edit string, role string, text string"


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows) if rows else ([] for _ in fields)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if t == "long" else pa.string()) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current.conv_id != conv_id:
                done += [current.found()] if current else []
                current = _Examined(conv_id)
            current.read(*turn)
        yield _rows(done, _FOUND)
    if current:
        yield _rows([current.found()], _FOUND)


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``conversations(conv_id, turn, role, text)``.

    Turns are taken by number, null first; those that share one by role and text. A turn
    has one fault at most: ``blank`` without a visible character, else ``duplicate`` if role
    and text came before, else ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``. Other
    columns: ``gaps`` (missing turn numbers), ``illegal`` (neighbours whose roles can't
    follow each other), ``cost``, and ``audit``: the edits in order, K(eep), R(erole),
    D(elete) and I(nsert). Roles count by their first letter. Null roles and texts read
    as empty; rows without conv_id form a conversation of their own.
    """
    plain = _plain(conversations)
    digest = F.md5("text")
    # A struct of a null orders before all others, as the turn itself does.
    firsts = plain.groupBy("conv_id", "role", digest.alias("digest")).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times")).where("times > 1")
    firsts = firsts.select(F.col("conv_id").alias("of"), F.col("role").alias("by"), "digest", F.col("first.turn").alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("role") == F.col("by")) & (digest == F.col("digest"))
    seen = F.col("by").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first"))
    marked = plain.join(firsts, same, "left").select("conv_id", "turn", "role", "text", seen.alias("seen"))
    blank = ~F.col("text").rlike(_VISIBLE)
    cut_off = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return _ordered(marked).select("conv_id", "turn", "role", F.xxhash64("text").alias("digest"), blank.alias("blank"), "seen", cut_off.alias("cut_off")).mapInArrow(_examined, _FOUND)


class _Repaired:
    """Follows a conversation's edits while its turns are read."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.audit = conv_id, audit
        self.at = self.place = 0
        self.last = _NOTHING

    def _put(self, edit: str, role: str | None, text: str) -> tuple:
        self.last = _KINDS[role[:1]] if edit == KEEP else _FOLLOWS[self.last]
        self.place += 1
        return self.conv_id, self.place, edit, role if edit == KEEP else _NAMES[self.last], text

    def inserted(self) -> Iterator[tuple]:
        """The turns to insert before the next one."""
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at += 1
            yield self._put(INSERT, None, "")

    def read(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            yield self._put(edit, role, text)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conv_id, audit, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "audit", "role", "text"))):
            if audit is None:
                done += current.read(role, text)
            else:
                done += current.inserted() if current else []
                current = _Repaired(conv_id, audit)
        yield _rows(done, _TURN)
    if current:
        yield _rows(list(current.inserted()), _TURN)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, edit, role, text``: the conversations after the edits of ``repair_plans``.

    ``place`` counts from 1. The rows of a conversation lie in one partition, in order.
    """
    turns = _plain(conversations).withColumn("audit", F.lit(None).cast("string"))
    rows = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return _ordered(rows.withColumn("is_turn", F.col("audit").isNull()), "is_turn").select("conv_id", "audit", "role", "text").mapInArrow(_repaired, _TURN)
