"""Golden rows from the shop's seed data, and the metric rules kept on purpose."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from strata import schemas as S
from strata.operators import layers, metrics

T = dt.datetime(2024, 1, 15, 10, 0)  # a Monday
AS_OF = "2024-01-15 12:00:00"

USERS = [(1001, "张三", "zhangsan@example.com", "13812345678", "北京"),
         (1002, "李四", "lisi@example.com", "13987654321", "上海"),
         (1003, "王五", "wangwu@example.com", "13611112222", "广州"),
         (1004, "赵六", "zhaoliu@example.com", "13733334444", "深圳"),
         (1005, "钱七", "qianqi@example.com", "13855556666", "杭州")]
ORDERS = [(2001, 1001, "iPhone 15", "电子产品", 1, "5999.00", "5999.00", "COMPLETED"),
          (2002, 1002, "MacBook Pro", "电子产品", 1, "12999.00", "12999.00", "PENDING"),
          (2003, 1003, "运动鞋", "服装鞋帽", 2, "299.00", "598.00", "SHIPPED"),
          (2004, 1001, "咖啡杯", "家居用品", 3, "89.00", "267.00", "COMPLETED"),
          (2005, 1004, "笔记本", "办公用品", 5, "15.00", "75.00", "PENDING")]


@pytest.fixture
def seeds(spark):
    users = spark.createDataFrame([(*u, T, T) for u in USERS], S.USERS)
    orders = spark.createDataFrame([(o[0], o[1], o[2], o[3], o[4], Decimal(o[5]), Decimal(o[6]), o[7], T, T)
                                    for o in ORDERS], S.ORDERS)
    return orders, users


def test_detail_and_wide_rows(spark, seeds):
    orders, users = seeds
    wide = {r["order_id"]: r for r in layers.orders_wide(orders, users, AS_OF).collect()}
    assert wide[2005]["product_category_normalized"] == "OFFICE"
    assert wide[2002]["total_amount_yuan"] == "¥12999.00"
    assert wide[2001]["order_status_desc"] == "已完成" and wide[2001]["user_city_tier"] == "一线城市"
    lake = {r["order_id"]: r for r in layers.unified_orders(orders, AS_OF).collect()}
    assert [lake[i]["daily_order_rank"] for i in range(2001, 2006)] == [2, 1, 3, 4, 5]
    assert [lake[i]["category_order_rank"] for i in range(2001, 2006)] == [2, 1, 1, 1, 1]
    assert lake[2005]["product_category_code"] == "OTHER" and lake[2003]["order_status_code"] == 3


def test_summary_and_metrics(spark, seeds):
    orders, users = seeds
    dws = metrics.dws_order_summary(orders, users, AS_OF)
    got = {r["product_category_code"]: (r["order_count"], r["total_amount"], r["avg_amount"], r["unique_users"])
           for r in dws.collect()}
    assert got == {"ELEC": (2, Decimal("18998.00"), Decimal("9499.00"), 2),
                   "CLOTH": (1, Decimal("598.00"), Decimal("598.00"), 1),
                   "HOME": (1, Decimal("267.00"), Decimal("267.00"), 1),
                   "OTHER": (1, Decimal("75.00"), Decimal("75.00"), 1)}
    ads = metrics.ads_business_metrics(dws, AS_OF).first()
    assert ads["total_orders"] == 5 and ads["total_revenue"] == Decimal("19938.00")
    assert ads["avg_order_value"] == Decimal("2609.75")  # mean of category means
    assert ads["user_penetration"] == Decimal("1.0000")  # a user counts once per category
    assert ads["top_category"] == "ELEC" and ads["growth_rate"] == 0
    view = metrics.ads_metrics_view(metrics.dws_summary_view(orders, users, AS_OF), AS_OF).first()
    assert view["growth_rate"] is None


def test_profile_drops_users_without_recent_orders(spark, seeds):
    orders, users = seeds
    rows = {(r["city_level"], r["phone_carrier"]): r
            for r in metrics.user_profile_report(users, orders, AS_OF, 30).collect()}
    assert set(rows) == {("一线", "中国移动"), ("一线", "其他")}
    assert rows[("一线", "中国移动")]["total_spend"] == Decimal("19265.00")
    assert rows[("一线", "中国移动")]["avg_order_value"] == Decimal("6421.666667")
    assert rows[("一线", "其他")]["avg_order_value"] == Decimal("336.500000")


def test_orphan_orders_get_null_level_in_layered_and_drop_in_unified(spark, seeds):
    orders, users = seeds
    orphan = spark.createDataFrame([(2999, 4242, "x", "图书", 1, Decimal("5"), Decimal("5"), "PENDING", T, T)], S.ORDERS)
    all_orders = orders.unionByName(orphan)
    levels = {r["city_level"] for r in metrics.dws_order_summary(all_orders, users, AS_OF).collect()}
    assert levels == {"一线", None}
    view_levels = {r["city_level"] for r in metrics.dws_summary_view(all_orders, users, AS_OF).collect()}
    assert view_levels == {"一线"}


def test_growth_against_previous_existing_date(spark):
    rows = [("2025-04-01", "一线", Decimal("100.00")), ("2025-04-05", "一线", Decimal("2000.00")),
            ("2025-04-06", "一线", Decimal("2200.00")), (None, "一线", Decimal("50.00")),
            ("2025-04-02", "其他", Decimal("0.00")), ("2025-04-03", "其他", Decimal("10.00"))]
    df = spark.createDataFrame(rows, "metric_date string, city_level string, total_revenue decimal(20,2)")
    prev, growth = metrics.growth_over_previous(df, "total_revenue", "metric_date", "city_level")
    got = {(r[0], r[1]): r[2] for r in df.select("metric_date", "city_level", growth).collect()}
    assert got[("2025-04-01", "一线")] is None
    assert got[("2025-04-05", "一线")] == pytest.approx(19.0)
    assert got[("2025-04-06", "一线")] == pytest.approx(0.1)
    assert got[(None, "一线")] is None
    assert got[("2025-04-03", "其他")] is None  # previous revenue is 0


def test_top_category_ties_go_to_smallest_code(spark):
    dws = spark.createDataFrame([("d", "一线", "HOME", 3), ("d", "一线", "CLOTH", 3), ("d", "一线", "ELEC", 1)],
                                "stat_date string, city_level string, product_category_code string, order_count long")
    row = metrics.top_category(dws).first()
    assert (row["top_category"], row["top_orders"]) == ("CLOTH", 3)
