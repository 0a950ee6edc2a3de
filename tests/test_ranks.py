"""Amount ranks equal a brute-force count of strictly larger amounts in the group."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.operators import layers


def test_amount_rank_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(400):
        date = rnd.choice(["2025-04-01", "2025-04-02", None])
        cat = rnd.choice(["电子产品", " 电子产品 ", None, "图书"])
        rows.append((i, date, cat, Decimal(rnd.choice([5, 10, 10, 20, 35, 35, 35, 99])) / 1))
    df = spark.createDataFrame(rows, "order_id long, order_date string, product_category string, total_amount decimal(10,2)")
    ranked = layers.category_order_rank(layers.daily_order_rank(df))
    got = {r["order_id"]: (r["daily_order_rank"], r["category_order_rank"]) for r in ranked.collect()}
    for oid, date, cat, amt in rows:
        daily = 1 + sum(1 for _, d, _, a in rows if d == date and a > amt)
        catr = 1 + sum(1 for _, d, c, a in rows if d == date and c == cat and a > amt)
        assert got[oid] == (daily, catr)


def test_ties_share_rank_and_leave_gap(spark):
    df = spark.createDataFrame([(1, "d", Decimal("9")), (2, "d", Decimal("9")), (3, "d", Decimal("1"))],
                               "order_id long, order_date string, total_amount decimal(10,2)")
    got = sorted((r["order_id"], r["daily_order_rank"]) for r in layers.daily_order_rank(df).collect())
    assert got == [(1, 1), (2, 1), (3, 3)]


def test_combined_ranks_equal_separate_ranks(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["d1", "d2", None]), rnd.choice(["a", "b", None]), Decimal(rnd.choice([1, 2, 2, 7])))
            for i in range(300)]
    df = spark.createDataFrame(rows, "order_id long, order_date string, product_category string, total_amount decimal(10,2)")
    both = layers.amount_ranks(df, {"daily_order_rank": ["order_date"],
                                    "category_order_rank": ["product_category", "order_date"]})
    separate = layers.category_order_rank(layers.daily_order_rank(df))
    key = lambda d: sorted(tuple(r) for r in d.select("order_id", "daily_order_rank", "category_order_rank").collect())
    assert key(both) == key(separate)


def test_several_tasks_rank_a_single_day(spark):
    rnd = random.Random(8)
    amounts = [Decimal(rnd.randrange(1, 500_000)) / 100 for _ in range(3000)] * 2
    rows = spark.createDataFrame([("d", a) for a in amounts], "order_date string, total_amount decimal(10,2)")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = rows.groupBy("order_date", "total_amount").agg(F.count("*").alias("_n"))
        found = layers.rank_table(counts, ["order_date"], "place").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len({r.task for r in found}) > 4
    ordered = sorted(amounts, reverse=True)
    assert all(r.place == 1 + ordered.index(r._k_total_amount) for r in found)
