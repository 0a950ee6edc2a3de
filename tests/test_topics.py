"""Decoding raw topic records: malformed values are set aside, everything else decodes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from strata import schemas as S
from strata.sources import topics

T = dt.datetime(2025, 4, 1, 12, 0)
GOOD = ('{"order_id":7,"user_id":3,"product_name":" a ","product_category":"图书","quantity":2,'
        '"unit_price":1.5,"total_amount":3.00,"order_status":"PENDING","order_time":"2025-04-01 10:00:00.123",'
        '"updated_at":"2025-04-01 10:00:01.000"}')

# Records made up for the test, each with one kind of damage or oddity.
RECORDS = [
    (0, 0, '{"order_id":7}', GOOD),
    (0, 1, '{"order_id":7}', GOOD.replace('"total_amount":3.00', '"total_amount":"4.00"')),  # quoted number
    (0, 2, '{"order_id":8}', GOOD.replace('"order_id":7', '"order_id"=8')),  # bad separator
    (0, 3, '{"order_id":9}', GOOD[:60]),  # cut short
    (1, 0, '{"order_id":10}', GOOD.replace("2025-04-01 10:00:00.123", "2025-04-01T10:00:00.123")),  # ISO time
    (1, 1, '{"order_id":11}', GOOD.replace(',"updated_at":"2025-04-01 10:00:01.000"', ',"coupon_code":"X"')),
    (1, 2, '{"order_id":12}', None),  # tombstone
    (1, 3, '{"order_id":13}', GOOD.replace('"quantity":2', '"quantity":"two"')),  # wrong type
    (1, 4, '{"order_id":14}', GOOD.replace('"order_time":"2025-04-01 10:00:00.123"', '"order_time":"01/04/2025"')),
    (2, 0, '{"order_id":15}', "[1, 2]"),  # not an object
    (2, 1, '{"order_id":16}', GOOD.replace('"user_id":3', '"user_id":null')),  # explicit null
    (2, 2, '{"order_id":17}', GOOD.replace('{"order_id":7', "{'order_id':17")),  # single quotes
    (2, 3, '{"order_id":18}', GOOD + " xyz"),  # text after the object
    (2, 4, '{"order_id":19}', GOOD + GOOD),
    (2, 5, '{"order_id":20}', GOOD + "}"),
    (2, 6, '{"order_id":21}', GOOD + "," + GOOD),
]


def messages(spark):
    rows = [("ods_orders", p, o, k, v, T) for p, o, k, v in RECORDS]
    return spark.createDataFrame(rows, S.TOPIC_MESSAGES)


def test_quarantine_lists_exactly_the_malformed_records(spark):
    got = sorted((r["topic_partition"], r["topic_offset"]) for r in topics.quarantine(messages(spark)).collect())
    assert got == [(0, 2), (0, 3), (1, 3), (1, 4), (2, 0), (2, 2), (2, 3), (2, 4), (2, 5), (2, 6)]


def test_decoding_types_and_flags(spark):
    rows = {(r["topic_partition"], r["topic_offset"]): r
            for r in topics.decode_topic(messages(spark), "ods_orders", with_presence=True).collect()}
    assert rows[(0, 1)]["total_amount"] == Decimal("4.00")
    assert rows[(1, 0)]["order_time"] == dt.datetime(2025, 4, 1, 10, 0, 0, 123000)
    assert rows[(1, 1)]["_well_formed"] and not rows[(1, 1)]["_present_updated_at"]
    assert rows[(1, 2)]["_tombstone"] and not rows[(1, 2)]["_well_formed"]
    assert rows[(2, 1)]["_well_formed"] and rows[(2, 1)]["user_id"] is None and rows[(2, 1)]["_present_user_id"]
    assert rows[(0, 0)]["product_name"] == " a "


def test_latest_record_per_key_with_tombstones(spark):
    extra = [("ods_orders", 0, 9, '{"order_id":7}', None, T),
             ("ods_orders", 0, 10, '{"order_id":12}', GOOD.replace('"order_id":7', '"order_id":12'), T),
             ("ods_orders", 0, 11, '{"order_id":12}', "{broken", T)]
    df = messages(spark).unionByName(spark.createDataFrame(extra, S.TOPIC_MESSAGES))
    latest = {r["order_id"]: r for r in topics.latest_records(df, "ods_orders").collect()}
    assert 7 not in latest  # deleted by the later tombstone
    assert 12 in latest  # the malformed record after it is ignored
    assert 8 not in latest and 9 not in latest  # only malformed records
    assert latest[10]["order_time"] == dt.datetime(2025, 4, 1, 10, 0, 0, 123000)
