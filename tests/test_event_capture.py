"""The event capture stores every change once, whatever the split, and sets bad events aside."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from strata.sources import tables
from strata.sources.change_log import ChangeLog
from strata.streaming.event_capture import capture_events


def order(number: int, status: str, amount: str = "12345678.91") -> dict:
    return {"order_id": number, "user_id": 5, "product_name": " 茶　", "product_category": None, "quantity": 2, "unit_price": "AMOUNT" + amount,
            "total_amount": "AMOUNT0.10", "order_status": status, "order_time": "2025-03-01 08:00:00.000001", "updated_at": "2025-03-01T08:00:00"}


def event(position, op, before, after, **more) -> str:
    text = json.dumps({"before": before, "after": after, "op": op, "ts_us": 1740816000123456, "source": {"lsn": position}, **more}, ensure_ascii=False)
    # Amounts are plain numbers with all their decimals.
    return text.replace('"AMOUNT', "").replace('.91"', ".91").replace('.10"', ".10")


# Events made up for the test; some are damaged on purpose.
GOOD = [event(1, "c", None, order(1, "PENDING")), event(2, "u", order(1, "PENDING"), order(1, "SHIPPED")), event(3, "d", order(1, "SHIPPED"), None),
        event(1, "r", None, order(2, "PENDING")), event(4, "u", None, order(2, "DONE"))]
BAD = {"not a change event of this table": ["{", event(5, "c", None, order(3, "PENDING")).replace('"quantity": 2', '"quantity": "two"'), None],
       "unknown operation": [event(5, "x", None, order(3, "PENDING"))],
       "no row image": [event(5, "u", order(3, "PENDING"), None), "{}".replace("{}", '{"op": "c"}')],
       "no position or commit time": [event(None, "c", None, order(3, "PENDING"))]}


def test_any_split_with_restarts_stores_each_change_once(spark, scratch):
    user = {"user_id": 5, "username": "林", "email": None, "phone": "1", "city": "x", "register_time": None, "updated_at": None}
    records = [("orders", e) for e in GOOD * 3] + [("orders", e) for bad in BAD.values() for e in bad] + [
        ("users", event(9, "c", None, user)), ("users", event(9, "c", None, user)), ("carts", "{}")]
    random.Random(1).shuffle(records)
    for start in range(0, len(records), 7):
        part = spark.createDataFrame(records[start:start + 7], "topic string, value string").coalesce(2)
        tables.write_parquet(part, f"{scratch}/in/{start}")
        # Each round is a restart that finds new files; the first ones are split into several batches.
        capture = capture_events(spark, f"{scratch}/in/*", f"{scratch}/state", max_files_per_trigger=1)
    rows = capture.logs["orders"].read().collect()
    assert sorted((r.order_id, r._seq, r._op, r.order_status) for r in rows) == [
        (1, 1, "c", "PENDING"), (1, 2, "u", "SHIPPED"), (1, 3, "d", "SHIPPED"), (2, 1, "r", "PENDING"), (2, 4, "u", "DONE")]
    first = rows[0]
    assert (first.unit_price, first.total_amount, first.product_name, first.product_category) == (Decimal("12345678.91"), Decimal("0.10"), " 茶　", None)
    assert (first.order_time, first.updated_at) == (dt.datetime(2025, 3, 1, 8, 0, 0, 1), dt.datetime(2025, 3, 1, 8))
    assert first._ts == dt.datetime(2025, 3, 1, 8, 0, 0, 123456)
    assert capture.logs["users"].read().count() == 1
    aside = {(r._problem, r.value) for r in capture.undecodable().collect()}
    assert aside == {(problem, e) for problem, bad in BAD.items() for e in bad} | {("unknown topic", "{}")}


def test_a_replayed_batch_changes_nothing(spark, scratch):
    capture = capture_events(spark, _written(spark, scratch, GOOD[:3]), f"{scratch}/state")
    batch = spark.createDataFrame([("orders", e) for e in GOOD], "topic string, value string")
    for _ in range(2):
        capture.process(batch, 1)
    assert capture.logs["orders"].read().count() == len(GOOD)


def _written(spark, scratch, events) -> str:
    tables.write_parquet(spark.createDataFrame([("orders", e) for e in events], "topic string, value string"), f"{scratch}/events")
    return f"{scratch}/events"


def test_events_of_a_batch_are_not_kept_in_memory(spark, scratch, monkeypatch):
    kept, append = [], ChangeLog.append

    def watched(log, changes, batch_id):
        append(log, changes, batch_id)
        kept.append(spark.sparkContext._jsc.getPersistentRDDs().size())

    monkeypatch.setattr(ChangeLog, "append", watched)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    capture = capture_events(spark, _written(spark, scratch, GOOD), f"{scratch}/state")
    assert kept == [before, before]
    assert capture.logs["orders"].read().count() == len(GOOD)
