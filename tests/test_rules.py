"""Business rules on hand-built rows, every branch and NULL path included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import rules


def one(spark, col, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(col(F.col("v")).alias("r")).first()["r"]


def test_clean_name_strips_ascii_spaces_only(spark):
    assert one(spark, rules.clean_name, "  iPhone 15  ") == "iPhone 15"
    assert one(spark, rules.clean_name, "\tname　") == "\tname　"
    assert one(spark, rules.clean_name, None) is None


def test_amount_yuan_keeps_two_decimals(spark):
    assert one(spark, rules.amount_yuan, Decimal("5999.00"), "decimal(10,2)") == "¥5999.00"
    assert one(spark, rules.amount_yuan, None, "decimal(10,2)") is None


def test_email_domain(spark):
    assert one(spark, rules.email_domain, "a@b.com") == "b.com"
    assert one(spark, rules.email_domain, "abc") == "abc"
    assert one(spark, rules.email_domain, "a@b@c") == "b@c"
    assert one(spark, rules.email_domain, None) is None


def test_category_maps_disagree_on_office(spark):
    cases = {"电子产品": ("ELECTRONICS", "ELEC"), "服装鞋帽": ("CLOTHING", "CLOTH"),
             "家居用品": ("HOME", "HOME"), "办公用品": ("OFFICE", "OTHER"),
             " 电子产品": ("OTHER", "OTHER"), "图书": ("OTHER", "OTHER"), None: ("OTHER", "OTHER")}
    for raw, (normalized, code) in cases.items():
        assert one(spark, rules.category_normalized, raw) == normalized
        assert one(spark, rules.category_code, raw) == code


def test_status_maps(spark):
    cases = {"PENDING": ("待处理", 1), "COMPLETED": ("已完成", 2), "SHIPPED": ("已发货", 3),
             "CANCELLED": ("已取消", 4), "pending": ("未知状态", 0), "REFUNDED": ("未知状态", 0),
             None: ("未知状态", 0)}
    for raw, (desc, code) in cases.items():
        assert one(spark, rules.status_desc, raw) == desc
        assert one(spark, rules.status_code, raw) == code


def test_city_maps_disagree_on_chongqing(spark):
    assert one(spark, rules.city_tier, "重庆") == "新一线城市"
    assert one(spark, rules.city_level, "重庆") == "其他"
    assert one(spark, rules.city_tier, "北京") == "一线城市"
    assert one(spark, rules.city_tier, "西安") == "其他城市"
    assert one(spark, rules.city_tier, None) == "未知"
    assert one(spark, rules.city_level, None) == "其他"
    assert one(spark, rules.city_level, "成都") == "新一线"
    assert one(spark, rules.city_level, "北京市") == "其他"


def test_province_and_carrier(spark):
    assert one(spark, rules.province, "深圳") == "广东省"
    assert one(spark, rules.province, "杭州") == "浙江省"
    assert one(spark, rules.province, None) == "其他省份"
    assert one(spark, rules.phone_carrier, "13812345678") == "中国移动"
    assert one(spark, rules.phone_carrier, "18912345678") == "中国联通"
    assert one(spark, rules.phone_carrier, "15312345678") == "中国电信"
    assert one(spark, rules.phone_carrier, "+86 13812345678") == "其他"
    assert one(spark, rules.phone_carrier, None) == "其他"


def test_time_parts(spark):
    saturday = dt.datetime(2025, 4, 26, 23, 5)
    assert one(spark, rules.is_weekend, saturday, "timestamp_ntz") is True
    assert one(spark, rules.is_weekend, dt.datetime(2025, 4, 28, 1), "timestamp_ntz") is False
    assert one(spark, rules.is_weekend, None, "timestamp_ntz") is False
    assert one(spark, rules.date_string, saturday, "timestamp_ntz") == "2025-04-26"
    assert one(spark, rules.order_hour, saturday, "timestamp_ntz") == 23


def test_time_text_ignores_the_session_time_zone(spark):
    # 02:30 on this date does not exist in New York (clocks jump to 03:00).
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 15, 250000),)], "t timestamp_ntz")
        row = df.select(rules.date_string("t"), rules.clock_time("t"), rules.order_hour("t"),
                        rules.format_time("t")).first()
        assert tuple(row) == ("2025-03-09", "02:30:15", 2, "2025-03-09 02:30:15")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_calendar_days_and_days_ago(spark):
    late = spark.createDataFrame([(dt.datetime(2025, 4, 29, 23, 0),)], "t timestamp_ntz")
    assert late.select(rules.days_since("t", "2025-04-30 01:00:00")).first()[0] == 1
    assert spark.range(1).select(rules.days_ago("2025-04-30 23:59:59", 7)).first()[0] == "2025-04-23"


def test_growth_level_boundaries(spark):
    for rate, level in [(0.2, "高增长"), (0.1, "中增长"), (0.05, "低增长"), (0.0, "负增长"),
                        (-0.3, "负增长"), (None, "负增长")]:
        assert one(spark, rules.growth_level, rate, "double") == level


def test_latency_grade_boundaries(spark):
    for sec, grade in [(Decimal("4.99"), "优秀"), (Decimal("5.00"), "良好"), (Decimal("10.00"), "需要优化"),
                       (None, None)]:
        assert one(spark, rules.latency_grade, sec, "decimal(18,2)") == grade


def test_seconds_between_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2025, 1, 1, 0, 0, 1, 5000)),
                                (dt.datetime(2025, 1, 1, 0, 0, 1, 5000), dt.datetime(2025, 1, 1, 0, 0, 0)),
                                (None, dt.datetime(2025, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(rules.seconds_between("a", "b")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), None]


def test_round_mean_is_exact(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.02"),)], "x decimal(10,2)")
    got = df.agg(rules.round_mean(F.sum("x"), F.count("x"), 2)).first()[0]
    assert got == Decimal("0.02")
    neg = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("-0.02"),)], "x decimal(10,2)")
    assert neg.agg(rules.round_mean(F.sum("x"), F.count("x"), 2)).first()[0] == Decimal("-0.02")
