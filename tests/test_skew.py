"""One user owning a third of the orders: without a broadcast, the wide join splits the
hot user's partition (adaptive skew handling) and the result is unchanged."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from strata import schemas as S
from strata.operators import layers

T = dt.datetime(2025, 4, 1, 9, 0)
SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _frames(spark):
    orders = [(i, 7 if i % 3 == 0 else 100 + i % 200, f"item {i}", "图书", 1, Decimal("9.90"), Decimal("9.90"),
               "PENDING", T, T) for i in range(6000)]
    users = [(u, f"user {u}", f"u{u}@example.com", "13800000000", "北京", T, T) for u in [7] + list(range(100, 300))]
    return spark.createDataFrame(orders, S.ORDERS), spark.createDataFrame(users, S.USERS)


def test_hot_user_partition_is_split_and_result_unchanged(spark):
    orders, users = _frames(spark)
    expected = sorted(tuple(r) for r in layers.orders_wide(orders, users, "2025-04-30 23:59:59")
                      .select("order_id", "username", "city").collect())
    saved = {k: spark.conf.get(k, None) for k in SETTINGS}
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        wide = layers.orders_wide(orders.repartition(8), users.repartition(8), "2025-04-30 23:59:59") \
            .select("order_id", "username", "city")
        got = sorted(tuple(r) for r in wide.collect())
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            wide.explain()
        plan = buf.getvalue()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "skew=true" in plan
