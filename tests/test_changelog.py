"""Changelog laws: order and repeats do not matter; compaction, retention and merges keep state."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from strata import schemas as S
from strata.operators import changelog

T0 = dt.datetime(2025, 4, 1)


def change(order_id, seq, op, amount="10.00", user=1, minutes=0):
    return (order_id, user, f"item {order_id}", "电子产品", 1, Decimal(amount), Decimal(amount), "PENDING",
            T0, T0, op, seq, T0 + dt.timedelta(minutes=minutes))


def frame(spark, rows):
    return spark.createDataFrame(rows, S.ORDER_CHANGES)


def state(df):
    return sorted(tuple(r) for r in df.collect())


LOG = [change(1, 1, "r"), change(1, 2, "u", "20.00", minutes=5), change(2, 1, "c"),
       change(2, 2, "d", minutes=10), change(3, 1, "c", minutes=20), change(3, 2, "u", "0.00", minutes=30),
       change(4, 5, "c", minutes=40)]


def test_last_change_wins_and_deletes_remove(spark):
    cur = changelog.current_state(frame(spark, LOG), S.ORDER_KEY)
    got = {r["order_id"]: r["total_amount"] for r in cur.collect()}
    assert got == {1: Decimal("20.00"), 3: Decimal("0.00"), 4: Decimal("10.00")}
    assert "_op" not in cur.columns


ops = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 6), st.sampled_from("rcud")), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None)
@given(ops, st.randoms(use_true_random=False))
def test_shuffling_and_repeating_changes_gives_same_state(spark, changes, rnd):
    unique = {(k, s): change(k, s, op, str(k * 10 + s) + ".00", minutes=s) for k, s, op in changes}
    rows = list(unique.values())
    noisy = rows + [rnd.choice(rows) for _ in range(5)]
    rnd.shuffle(noisy)
    base = state(changelog.current_state(frame(spark, rows), S.ORDER_KEY))
    assert state(changelog.current_state(frame(spark, noisy), S.ORDER_KEY)) == base
    compacted = changelog.compact(frame(spark, noisy), S.ORDER_KEY)
    assert state(changelog.current_state(compacted, S.ORDER_KEY)) == base
    retained = changelog.retain(frame(spark, noisy), S.ORDER_KEY, "2025-04-01 00:03:00")
    assert state(changelog.current_state(retained, S.ORDER_KEY)) == base


def test_apply_changes_equals_full_log_and_is_idempotent(spark):
    log = frame(spark, LOG)
    cut = T0 + dt.timedelta(minutes=7)
    base = changelog.current_state(log.where(log._ts < cut), S.ORDER_KEY)
    later = log.where(log._ts >= cut)
    once = changelog.apply_changes(base, later, S.ORDER_KEY)
    twice = changelog.apply_changes(once, later, S.ORDER_KEY)
    full = changelog.current_state(log, S.ORDER_KEY)
    assert state(once) == state(full) == state(twice)


def test_retain_keeps_last_change_before_cutoff_including_deletes(spark):
    kept = changelog.retain(frame(spark, LOG), S.ORDER_KEY, T0 + dt.timedelta(minutes=25))
    got = sorted((r["order_id"], r["_seq"]) for r in kept.collect())
    assert got == [(1, 2), (2, 2), (3, 1), (3, 2), (4, 5)]


def test_table_as_of_and_changes_between(spark):
    log = frame(spark, LOG + [LOG[0], LOG[4]])
    as_of = changelog.table_as_of(log, S.ORDER_KEY, T0 + dt.timedelta(minutes=5))
    assert sorted((r["order_id"], r["_seq"]) for r in as_of.collect()) == [(1, 2), (2, 1)]
    between = changelog.changes_between(log, S.ORDER_KEY, T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(minutes=21))
    assert sorted((r["order_id"], r["_seq"]) for r in between.collect()) == [(1, 2), (2, 2), (3, 1)]


def test_touch_updated_at_only_on_updates(spark):
    out = changelog.touch_updated_at(frame(spark, LOG))
    for r in out.collect():
        assert r["updated_at"] == (r["_ts"] if r["_op"] == "u" else T0)


def test_fill_defaults_keeps_explicit_nulls(spark):
    df = spark.createDataFrame([(None, True), (None, False), (3, True)], "quantity int, _present_quantity boolean")
    out = changelog.fill_defaults(df, {"quantity": 1}, {"quantity": "_present_quantity"})
    assert [r["quantity"] for r in out.collect()] == [None, 1, 3]


def test_random_large_log_matches_python(spark):
    rnd = random.Random(7)
    rows, expected = [], {}
    for k in range(200):
        n = rnd.randint(1, 5)
        for s in range(1, n + 1):
            op = "d" if (s == n and rnd.random() < 0.2) else ("c" if s == 1 else "u")
            rows.append(change(k, s, op, f"{rnd.randint(1, 999)}.00"))
        last = rows[-1]
        if last[10] != "d":
            expected[k] = last[6]
    rnd.shuffle(rows)
    got = {r["order_id"]: r["total_amount"] for r in changelog.current_state(frame(spark, rows), S.ORDER_KEY).collect()}
    assert got == expected
