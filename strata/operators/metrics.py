"""Summary (DWS), business-metric (ADS) and report operators.

Business rules kept on purpose:

* ``avg_order_value`` of the metrics is an unweighted mean of the summary
  rows' means, not revenue over orders.
* ``user_penetration`` adds up per-category distinct users, so a user who
  bought in two categories counts twice.
* ``top_category`` is the code with the most orders; ties go to the
  smallest code.
* Growth compares with the previous date that *exists* for the level; the
  first date of a level has no growth.

Money stays decimal; means and ratios are computed exactly, then rounded
half away from zero.  Every grouping aggregates partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import rules
from strata.operators import layers

DWS_KEYS = ["stat_date", "city_level", "product_category_code"]
ADS_KEYS = ["metric_date", "city_level"]


def _ratio(num, den) -> F.Column:
    return num.cast("decimal(20,0)") / den.cast("decimal(20,0)")


def _top_code() -> F.Column:
    """The code with the largest order count, ties to the smallest code."""
    return F.min_by(F.col("product_category_code"),
                    F.struct(-F.col("order_count"), F.col("product_category_code")))


def _summary_rows(orders: DataFrame, users: DataFrame, how: str) -> DataFrame:
    cols = orders.select("order_id", "user_id", "product_category", "total_amount", "order_time")
    j = layers.with_city_level(cols, users, how)
    return j.select(
        rules.date_string("order_time").alias("stat_date"),
        "city_level",
        rules.category_code("product_category").alias("product_category_code"),
        "user_id", "total_amount",
        rules.is_weekend("order_time").alias("_weekend"),
    )


def _summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DWS_KEYS).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
        F.count("total_amount").alias("_n_amount"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if("_weekend").alias("weekend_orders"),
    )


def summary_members(orders: DataFrame, users: DataFrame) -> DataFrame:
    """The layered summary's counts per group and user.

    They can be added and taken away, so a stored summary follows from changes
    alone; a group's distinct users are its members with a user id.
    """
    return _summary_rows(orders, users, "left").groupBy(*DWS_KEYS, "user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
        F.count("total_amount").alias("_n_amount"),
        F.count_if("_weekend").alias("weekend_orders"),
    )


def dws_order_summary(orders: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Layered daily summary by date, city level and category code.

    Every current order counts, invalid ones included; an order with no user
    gets a NULL level, which forms its own group.  ``avg_amount`` is narrowed
    to two decimals.
    """
    return summary_columns(_summary(_summary_rows(orders, users, "left")), as_of)


def summary_columns(totals: DataFrame, as_of=None) -> DataFrame:
    """The layered summary's columns from each group's totals; no amounts give a NULL total and mean."""
    total = F.when(F.col("_n_amount") > 0, F.col("total_amount"))
    return totals.select(
        *DWS_KEYS, "order_count",
        total.cast("decimal(20,2)").alias("total_amount"),
        rules.round_mean(total, F.col("_n_amount"), 2).alias("avg_amount"),
        "unique_users", "weekend_orders",
        rules.processing_time(as_of).alias("stat_time"),
    )


def dws_summary_view(orders: DataFrame, users: DataFrame, as_of=None) -> DataFrame:
    """Unified daily summary: valid orders with a matching user only; mean to six decimals."""
    s = _summary(_summary_rows(layers.valid_orders(orders), users, "inner"))
    return s.select(
        *DWS_KEYS, "order_count",
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        rules.round_mean(F.col("total_amount"), F.col("_n_amount"), 6, 14).alias("avg_amount"),
        "unique_users", "weekend_orders",
        rules.processing_time(as_of).alias("stat_time"),
    )


def _metrics(dws: DataFrame) -> DataFrame:
    return dws.groupBy(F.col("stat_date").alias("metric_date"), "city_level").agg(
        F.sum("order_count").alias("total_orders"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("avg_amount").alias("_sum_avg"),
        F.count("avg_amount").alias("_n_avg"),
        _top_code().alias("top_category"),
        F.sum("weekend_orders").alias("_weekend"),
        F.sum("unique_users").alias("_users"),
    )


def ads_business_metrics(dws: DataFrame, as_of=None) -> DataFrame:
    """Layered business metrics per date and level; ratios narrowed to four decimals, growth 0."""
    m = _metrics(dws)
    return m.select(
        *ADS_KEYS, "total_orders", "total_revenue",
        rules.round_mean(F.col("_sum_avg"), F.col("_n_avg"), 2).alias("avg_order_value"),
        "top_category",
        F.round(_ratio(F.col("_weekend"), F.col("total_orders")), 4).cast("decimal(5,4)").alias("weekend_ratio"),
        F.lit(0).cast("decimal(5,4)").alias("growth_rate"),
        F.round(_ratio(F.col("_users"), F.col("total_orders")), 4).cast("decimal(5,4)").alias("user_penetration"),
        rules.processing_time(as_of).alias("create_time"),
    )


def growth_over_previous(rows: DataFrame, value: str, date_col: str, level_col: str) -> tuple:
    """(previous value, growth) of ``value`` against the level's previous existing date.

    Rows with a NULL date are never a previous date and get no growth.  The
    window is partitioned by level over already aggregated rows (one per date
    and level), so each task holds at most the level's dates.
    """
    w = Window.partitionBy(level_col).orderBy(F.col(date_col).asc_nulls_last())
    prev = F.when(F.col(date_col).isNotNull(), F.lag(value).over(w))
    growth = F.when(prev.isNotNull() & (prev != 0),
                    ((F.col(value) - prev) / prev).cast("double"))
    return prev, growth


def ads_metrics_view(dws_view: DataFrame, as_of=None) -> DataFrame:
    """Unified business metrics with day-over-day revenue growth; ratios not rounded."""
    m = _metrics(dws_view)
    _, growth = growth_over_previous(m, "total_revenue", "metric_date", "city_level")
    return m.select(
        *ADS_KEYS, "total_orders", "total_revenue",
        (F.col("_sum_avg") / F.col("_n_avg").cast("decimal(20,0)")).cast("double").alias("avg_order_value"),
        "top_category",
        (F.col("_weekend").cast("double") / F.col("total_orders").cast("double")).alias("weekend_ratio"),
        growth.alias("growth_rate"),
        (F.col("_users").cast("double") / F.col("total_orders").cast("double")).alias("user_penetration"),
        rules.processing_time(as_of).alias("create_time"),
    )


def top_category(dws: DataFrame) -> DataFrame:
    """The category code with the most orders per date and level, and its order count."""
    top = dws.groupBy("stat_date", "city_level").agg(
        F.min_by(F.struct("product_category_code", "order_count"),
                 F.struct(-F.col("order_count"), F.col("product_category_code"))).alias("_t"))
    return top.select("stat_date", "city_level", F.col("_t.product_category_code").alias("top_category"),
                      F.col("_t.order_count").alias("top_orders"))


def revenue_growth(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue per date and level of valid orders with a user, and growth over the previous date."""
    j = layers.with_city_level(layers.valid_orders(orders).select("user_id", "total_amount", "order_time"),
                               users, "inner")
    daily = (j.select(rules.date_string("order_time").alias("metric_date"), "city_level", "total_amount")
             .where(F.col("metric_date").isNotNull())
             .groupBy("metric_date", "city_level")
             .agg(F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    prev, growth = growth_over_previous(daily, "revenue", "metric_date", "city_level")
    return daily.select("metric_date", "city_level", "revenue",
                        prev.cast("decimal(20,2)").alias("previous_revenue"), growth.alias("growth_rate"))


def today_orders_report(orders: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Today's valid orders by level and category code, highest revenue first."""
    today = layers.on_date(layers.valid_orders(orders).withColumn(
        "order_date", rules.date_string("order_time")), "order_date", _date_of(as_of))
    j = layers.with_city_level(today.select("user_id", "product_category", "total_amount"), users, "left")
    g = (j.withColumn("product_category_code", rules.category_code("product_category"))
         .groupBy("city_level", "product_category_code")
         .agg(F.count(F.lit(1)).alias("order_count"),
              F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n")))
    return g.select(
        "city_level", "product_category_code", "order_count",
        F.col("_sum").cast("decimal(20,2)").alias("revenue"),
        rules.round_mean(F.col("_sum"), F.col("_n"), 6, 14).alias("avg_order_value"),
    ).transform(lambda df: sorted_report(df, [F.col("revenue").desc()], ["city_level", "product_category_code"]))


def growth_report(ads_view: DataFrame, as_of, days: int = 7) -> DataFrame:
    """The last ``days`` days of revenue per level with growth and a grade.

    Growth is computed over all dates first, then the date filter applies.
    """
    recent = layers.recent(ads_view, "metric_date", days, as_of)
    return recent.select(
        "metric_date", "city_level", "total_revenue", "growth_rate",
        rules.growth_level("growth_rate").alias("growth_level"),
    ).transform(lambda df: sorted_report(df, [F.col("metric_date").desc(), F.col("total_revenue").desc()],
                                         ["city_level"]))


def user_profile_report(users: DataFrame, orders: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Buyers, orders, spend and mean order value by city level and carrier, last ``days`` days."""
    recent_orders = layers.recent(layers.valid_orders(orders).withColumn(
        "order_date", rules.date_string("order_time")), "order_date", days, as_of)
    j = users.select("user_id", "city", "phone").join(
        recent_orders.select("user_id", "total_amount"), "user_id", "inner")
    g = (j.select(rules.city_level("city").alias("city_level"),
                  rules.phone_carrier("phone").alias("phone_carrier"), "user_id", "total_amount")
         .groupBy("city_level", "phone_carrier")
         .agg(F.count_distinct("user_id").alias("user_count"),
              F.count(F.lit(1)).alias("total_orders"),
              F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n")))
    return g.select(
        "city_level", "phone_carrier", "user_count", "total_orders",
        F.col("_sum").cast("decimal(20,2)").alias("total_spend"),
        rules.round_mean(F.col("_sum"), F.col("_n"), 6, 14).alias("avg_order_value"),
    ).transform(lambda df: sorted_report(df, [F.col("total_spend").desc()], ["city_level", "phone_carrier"]))


def daily_revenue(orders: DataFrame, date: str) -> DataFrame:
    """Revenue and order count of one day's valid orders; no row when the day has none."""
    day = layers.on_date(layers.valid_orders(orders).withColumn(
        "order_date", rules.date_string("order_time")), "order_date", date)
    return day.groupBy("order_date").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("daily_revenue"),
        F.count(F.lit(1)).alias("daily_orders"))


def daily_city_summary(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Order count and revenue per day and city of the wide order table.

    Reads only what the wide row's date and (defaulted) city need: valid
    orders left-joined to their users' city.
    """
    j = layers.valid_orders(orders).select("user_id", "total_amount", "order_time").join(
        users.select("user_id", "city"), "user_id", "left")
    wide = j.select(rules.date_string("order_time").alias("order_date"),
                    rules.with_user_default("city", "city").alias("city"), "total_amount")
    return wide.groupBy("order_date", "city").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_amount"))


def daily_level_revenue(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue per day and city level of valid orders; orders without a user under NULL."""
    j = layers.with_city_level(layers.valid_orders(orders).select("user_id", "total_amount", "order_time"),
                               users, "left")
    return (j.select(rules.date_string("order_time").alias("order_date"), "city_level", "total_amount")
            .groupBy("order_date", "city_level")
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def sorted_report(rows: DataFrame, keys: list, tie_break: list[str]) -> DataFrame:
    """Rows in report order: ``keys`` (columns, ascending or descending), then the group
    columns in ``tie_break`` so equal keys always come out in the same order."""
    return rows.orderBy(*keys, *tie_break)


def latest_processed(serving: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recently processed rows, NULL times first, with their position.

    A top-k: each task keeps its best ``n`` rows, so only ``n`` rows per task
    reach the final merge.
    """
    top = serving.select("order_id", "order_status", "processed_time").orderBy(
        F.col("processed_time").desc_nulls_first(), F.col("order_id").asc()).limit(n)
    w = Window.orderBy(F.col("processed_time").desc_nulls_first(), F.col("order_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "order_id", "order_status", "processed_time")


def _date_of(as_of) -> str:
    return str(as_of)[:10]
