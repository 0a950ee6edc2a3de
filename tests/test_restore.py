"""Restoring the orders table: every rule refuses its record, and the record before stays in force."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from strata import schemas as S
from strata.plans import restore_jobs
from tests.conftest import assert_matches_sql

TIME = dt.datetime(2025, 4, 1, 12, 0)
GOOD = {"order_id": 1, "user_id": 3, "product_name": "tea", "product_category": None, "quantity": 2, "unit_price": 1.5,
        "total_amount": -3, "order_status": "PENDING", "order_time": "2025-04-01 10:00:00", "updated_at": None}

# Records made up for the test: what each changes in the good one, and the rules that it breaks.
REFUSED = [
    ({"user_id": None}, {"user_id_null"}),
    ({"quantity": None, "product_name": "x" * 201}, {"quantity_null", "product_name_length"}),
    ({"total_amount": 99999999.995}, {"total_amount_range"}),
    ({"unit_price": "-1e8", "quantity": "two"}, {"unit_price_range", "quantity_type"}),
    ({"unit_price": "cheap"}, {"unit_price_type"}),
    ({"order_time": "01/04/2025"}, {"order_time_type"}),
    ({"order_status": "s" * 21, "product_category": "茶" * 101}, {"order_status_length", "product_category_length"}),
    (None, {"not_an_object"}),
]


def messages(spark, values, key=lambda i: i):
    rows = [(S.TOPIC_ORDERS, 0, i, json.dumps({"order_id": key(i)}), v, TIME) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, S.TOPIC_MESSAGES)


def test_each_rule_is_listed_and_leaves_the_earlier_record(spark, scratch):
    broken = [json.dumps({**GOOD, **change}) if change is not None else "[1]" for change, _ in REFUSED]
    found = restore_jobs.restore_orders(spark, messages(spark, [json.dumps(GOOD), *broken], lambda i: 1), f"{scratch}/out")
    listed = {}
    for r in found.rejected.collect():
        listed.setdefault(r.topic_offset, set()).add(r.rule)
    assert listed == {i: rules for i, (_, rules) in enumerate(REFUSED, 1)}
    row = found.table.collect()
    assert len(row) == 1 and (row[0].product_name, str(row[0].total_amount), row[0].updated_at) == ("tea", "-3.00", None)


def test_defaults_edges_and_tombstones(spark, scratch):
    few = {k: GOOD[k] for k in ("user_id", "product_name", "unit_price")} | {"total_amount": "99999999.994", "coupon": 1}
    values = [json.dumps(few), None, json.dumps({**GOOD, "product_name": " " * 200, "order_status": None})]
    found = restore_jobs.restore_orders(spark, messages(spark, values), f"{scratch}/out", "2025-04-30 23:59:59")
    rows = {r.order_id: r for r in found.table.collect()}
    assert set(rows) == {0, 2} and found.rejected.isEmpty()
    assert (rows[0].quantity, rows[0].order_status, str(rows[0].total_amount)) == (1, "PENDING", "99999999.99")
    assert rows[0].order_time == rows[0].updated_at == dt.datetime(2025, 4, 30, 23, 59, 59)
    assert rows[2].order_status is None


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equals_its_statement(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_matches_sql(restore_jobs.restore_orders_table(spark, tables_dir), tables_dir, restore_jobs.RESTORED_ORDERS_SQL)
