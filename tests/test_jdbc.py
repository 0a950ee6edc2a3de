"""Serving table over JDBC on an embedded, in-memory Derby database (no server, no port)."""

from __future__ import annotations

import uuid

from strata.sources import jdbc

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_range_predicates_cover_every_value():
    preds = jdbc.range_predicates("k", 10, 100, 4)
    values = [None, -5, 9, 10, 33, 57, 100, 101, 10**12]

    def holds(pred, v):
        for clause in pred.split(" OR "):
            if clause == "k IS NULL":
                if v is None:
                    return True
                continue
            if v is None:
                continue
            ok = True
            for cond in clause.split(" AND "):
                _, op, num = cond.split()
                ok &= (v < int(num)) if op == "<" else (v >= int(num))
            if ok:
                return True
        return False

    for v in values:
        assert sum(holds(p, v) for p in preds) == 1, v


def test_upsert_delete_and_partitioned_scan(spark):
    url = f"jdbc:derby:memory:strata{uuid.uuid4().hex[:8]};create=true"
    jdbc._execute(spark, url, DRIVER, ["CREATE TABLE serving (order_id BIGINT PRIMARY KEY, status VARCHAR(20))"])
    first = spark.createDataFrame([(1, "PENDING"), (2, "PENDING"), (500, "SHIPPED")], "order_id long, status string")
    jdbc.jdbc_upsert(first, url, "serving", "order_id", ["order_id", "status"], DRIVER)
    second = spark.createDataFrame([(2, "COMPLETED"), (3, None)], "order_id long, status string")
    jdbc.jdbc_upsert(second, url, "serving", "order_id", ["order_id", "status"], DRIVER)
    jdbc.jdbc_upsert(second, url, "serving", "order_id", ["order_id", "status"], DRIVER)  # rerun: no change
    jdbc.jdbc_delete_keys(spark.createDataFrame([(1,)], "order_id long"), url, "serving", "order_id", DRIVER)
    scan = jdbc.jdbc_scan(spark, url, "SERVING", "order_id", 1, 3, 3, DRIVER)
    assert scan.rdd.getNumPartitions() == 3
    got = sorted((r[0], r[1]) for r in scan.collect())
    assert got == [(2, "COMPLETED"), (3, None), (500, "SHIPPED")]
