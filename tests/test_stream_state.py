"""A micro-batch reads only the part of the stored state that can hold what it affects."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas as S
from strata.operators import changelog, layers, metrics
from strata.streaming.incremental import WarehouseMaintainer
from tests.conftest import rows_of

CLOCK = "2025-04-30 00:00:00"


def _changes(rows, schema: T.StructType, **values):
    """``rows`` with the given columns as expressions, and NULL for the schema's other columns."""
    return rows.select(*[F.expr(values.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in schema.fields])


def _orders(rows, **values):
    columns = {"order_id": "id", "user_id": "id % 700", "product_name": "'lamp'", "product_category": "'图书'", "quantity": "1",
               "unit_price": "id % 90 + 1", "total_amount": "id % 90 + 1", "order_time": "timestamp_ntz'2025-04-01 10:00:00' + make_interval(0, 0, 0, id % 5)",
               "_op": "'c'", "_seq": "id", "_ts": "timestamp_ntz'2025-04-02 00:00:00'"}
    return _changes(rows, S.ORDER_CHANGES, **(columns | values))


def _users(rows, **values):
    columns = {"user_id": "id", "username": "concat('user', id)", "city": "element_at(array('北京', '杭州', '拉萨'), int(id % 3) + 1)",
               "_op": "'c'", "_seq": "id", "_ts": "timestamp_ntz'2025-04-02 00:00:00'"}
    return _changes(rows, S.USER_CHANGES, **(columns | values))


def _scanned(frame) -> int:
    """Rows that the scans of a query pass on."""
    frame.collect()
    leaves = frame._jdf.queryExecution().executedPlan().collectLeaves()
    found = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return sum(m.apply("numOutputRows").value() for m in found if m.contains("numFiles"))


def test_small_batches_read_few_buckets_and_equal_the_batch_result(spark, scratch):
    m = WarehouseMaintainer(spark, scratch, {"wide", "dws"}, snapshot_every=0)
    batches = [
        (_orders(spark.range(7000)), _users(spark.range(690))),
        # A user moves to another city. One of its orders goes to a user without a record, one is deleted, one loses its amount.
        (_orders(spark.range(5, 6), user_id="695", _seq="8000")
         .union(_orders(spark.range(705, 706), _op="'d'", _seq="8001"))
         .union(_orders(spark.range(1405, 1406), total_amount="null", _seq="8002")),
         _users(spark.range(5, 6), city="'上海'", _seq="8003")),
        # The order comes back, an older change arrives late, and an order has no user at all.
        (_orders(spark.range(5, 6), _seq="9000").union(_orders(spark.range(705, 706), _seq="7500"))
         .union(_orders(spark.range(9000, 9001), user_id="null")), _users(spark.range(0))),
    ]
    for number, (orders, users) in enumerate(batches):
        m.apply(orders, users, number)
        seen = [batches[0][side] for side in (0, 1)]
        for later in batches[1:number + 1]:
            seen = [seen[side].union(later[side]) for side in (0, 1)]
        orders, users = changelog.latest_by_key(seen[0], S.ORDER_KEY), changelog.latest_by_key(seen[1], S.USER_KEY)
        orders, users = orders.where("_op <> 'd'"), users.where("_op <> 'd'")
        assert rows_of(m.dws.current(), ["stat_time"]) == rows_of(metrics.dws_order_summary(orders, users, CLOCK), ["stat_time"])
        assert rows_of(m.wide.current(), ["join_time"]) == rows_of(layers.orders_wide(orders, users, CLOCK), ["join_time"])

    one_user = spark.range(5, 6).select(F.col("id").alias(S.USER_KEY))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for table in (m.user_orders, m.user_log, m.dws_members):
            assert 0 < _scanned(table.rows_for(one_user)) < _scanned(table.history()) / 8
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
