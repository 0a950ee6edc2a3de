"""Change events and a snapshot become change rows whose current state is right."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from strata import schemas as S
from strata.operators import changelog
from strata.sources import cdc

# Change events made up for the test, in the shape a CDC connector emits.
ROW = ('{"order_id":%d,"user_id":1001,"product_name":"AirPods Pro 测试","product_category":"电子产品",'
       '"quantity":1,"unit_price":1999.00,"total_amount":1999.00,"order_status":"%s",'
       '"order_time":"2024-01-15 10:00:00","updated_at":"2024-01-15 10:00:0%d.000"}')
EVENTS = [
    '{"before":null,"after":%s,"op":"c","ts_ms":1705312800000,"source":{"lsn":1}}' % (ROW % (2100, "PENDING", 0)),
    '{"before":%s,"after":%s,"op":"u","ts_ms":1705312803000,"source":{"lsn":2}}'
    % (ROW % (2100, "PENDING", 0), ROW % (2100, "SHIPPED", 3)),
    '{"before":%s,"after":%s,"op":"u","ts_ms":1705312806000,"source":{"lsn":3}}'
    % (ROW % (2100, "SHIPPED", 3), ROW % (2100, "COMPLETED", 6)),
    '{"before":%s,"after":null,"op":"d","ts_ms":1705312809000,"source":{"lsn":4}}' % (ROW % (2001, "COMPLETED", 0)),
]


def test_live_scenario_reaches_completed_and_delete_removes(spark):
    t = dt.datetime(2024, 1, 15, 10, 0)
    snapshot = spark.createDataFrame(
        [(2001, 1001, "iPhone 15", "电子产品", 1, Decimal("5999.00"), Decimal("5999.00"), "COMPLETED", t, t)],
        S.ORDERS)
    events = spark.createDataFrame([(e,) for e in EVENTS], "value string")
    log = cdc.cdc_source(snapshot, events, S.ORDERS, "2024-01-15 09:00:00")
    assert log.where("order_id = 2100").count() == 3
    current = {r["order_id"]: r for r in changelog.current_state(log, S.ORDER_KEY).collect()}
    assert set(current) == {2100}
    assert current[2100]["order_status"] == "COMPLETED" and current[2100]["_seq"] == 3
    assert current[2100]["_ts"] == dt.datetime(2024, 1, 15, 10, 0, 6)
    assert current[2100]["updated_at"] == dt.datetime(2024, 1, 15, 10, 0, 6)
