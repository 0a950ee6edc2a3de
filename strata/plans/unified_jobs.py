"""Jobs of the unified design: one keyed lake table per entity, layers as views,
summaries and metrics as views over them, and the three business reports.

The lake tables hold only valid rows; the summary pairs each valid order
with its current user by an inner join, so orders without a user drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions import rules
from strata.operators import audit, layers, metrics
from strata.plans.common import AS_OF, current_orders, current_users, current_valid_orders, materialize
from strata.plans.layered_jobs import (_ADS, _CURRENT, _DWS_ROWS, CATEGORY_CODE_SQL, CITY_LEVEL_SQL,
                                       USER_DERIVED_SQL, WEEKEND_SQL, _round_mean_sql)

DAILY_REVENUE_DATE = "2025-04-15"
GROWTH_DAYS = 7
PROFILE_DAYS = 30
RECENT_DAYS = 7
# Order columns the summaries and reports read.
SUMMARY_ORDER_COLUMNS = ["user_id", "product_category", "total_amount", "order_time"]

_RANKED = f"""
uo AS (SELECT o.order_id, o.user_id, trim(o.product_name, ' ') AS product_name, o.product_category,
              o.quantity, o.unit_price, o.total_amount, o.order_status, o.order_time, o.updated_at,
              {CATEGORY_CODE_SQL} AS product_category_code,
              CASE o.order_status WHEN 'PENDING' THEN 1 WHEN 'COMPLETED' THEN 2 WHEN 'SHIPPED' THEN 3
                   WHEN 'CANCELLED' THEN 4 ELSE 0 END AS order_status_code,
              strftime(o.order_time, '%Y-%m-%d') AS order_date,
              CAST(hour(o.order_time) AS INTEGER) AS order_hour, {WEEKEND_SQL} AS is_weekend
       FROM vo o)"""

UNIFIED_ORDERS_SQL = f"""
WITH {_CURRENT}, {_RANKED}
SELECT *, CAST(rank() OVER (PARTITION BY order_date ORDER BY total_amount DESC) AS INTEGER) AS daily_order_rank,
       CAST(rank() OVER (PARTITION BY product_category, order_date ORDER BY total_amount DESC) AS INTEGER)
         AS category_order_rank,
       'DWD' AS data_layer, TIMESTAMP '2025-04-30 23:59:59' AS process_time, 1 AS data_version
FROM uo
"""

DAILY_ORDER_RANK_SQL = f"""
WITH {_CURRENT}
SELECT order_id, strftime(order_time, '%Y-%m-%d') AS order_date, total_amount,
       CAST(rank() OVER (PARTITION BY strftime(order_time, '%Y-%m-%d') ORDER BY total_amount DESC) AS INTEGER)
         AS daily_order_rank
FROM vo
"""

CATEGORY_ORDER_RANK_SQL = f"""
WITH {_CURRENT}
SELECT order_id, product_category, strftime(order_time, '%Y-%m-%d') AS order_date, total_amount,
       CAST(rank() OVER (PARTITION BY product_category, strftime(order_time, '%Y-%m-%d')
                         ORDER BY total_amount DESC) AS INTEGER) AS category_order_rank
FROM vo
"""

UNIFIED_USERS_SQL = f"""
WITH {_CURRENT}
SELECT u.user_id, u.username, u.email, u.phone, u.city, u.register_time, u.updated_at, {USER_DERIVED_SQL},
       'DWD' AS data_layer, TIMESTAMP '2025-04-30 23:59:59' AS process_time, 1 AS data_version
FROM cu u
"""

_VIEW_DWS = f"""
vr AS (SELECT strftime(o.order_time, '%Y-%m-%d') AS stat_date, {CITY_LEVEL_SQL} AS city_level,
              {CATEGORY_CODE_SQL} AS product_category_code, o.user_id, o.total_amount,
              {WEEKEND_SQL} AS weekend
       FROM vo o JOIN cu u ON o.user_id = u.user_id),
vdws AS (SELECT stat_date, city_level, product_category_code, count(*) AS order_count,
                CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount,
                {_round_mean_sql('sum(total_amount)', 'count(total_amount)', 6, 14)} AS avg_amount,
                count(DISTINCT user_id) AS unique_users, CAST(count_if(weekend) AS BIGINT) AS weekend_orders,
                TIMESTAMP '2025-04-30 23:59:59' AS stat_time
         FROM vr GROUP BY ALL)"""

DWS_SUMMARY_VIEW_SQL = f"WITH {_CURRENT}, {_VIEW_DWS} SELECT * FROM vdws"

_VIEW_ADS = f"""
va AS (SELECT stat_date AS metric_date, city_level, CAST(sum(order_count) AS BIGINT) AS total_orders,
              CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
              avg(CAST(avg_amount AS DOUBLE)) AS avg_order_value,
              arg_min(product_category_code, (-order_count, product_category_code)) AS top_category,
              sum(weekend_orders) / sum(order_count) AS weekend_ratio,
              sum(unique_users) / sum(order_count) AS user_penetration
       FROM vdws GROUP BY ALL),
vg AS (SELECT *, CASE WHEN metric_date IS NOT NULL THEN
                   lag(total_revenue) OVER (PARTITION BY city_level ORDER BY metric_date NULLS LAST) END AS prev
       FROM va),
vads AS (SELECT metric_date, city_level, total_orders, total_revenue, avg_order_value, top_category,
                CAST(weekend_ratio AS DOUBLE) AS weekend_ratio,
                CASE WHEN prev IS NULL OR prev = 0 THEN NULL
                     ELSE CAST((total_revenue - prev) AS DOUBLE) / CAST(prev AS DOUBLE) END AS growth_rate,
                CAST(user_penetration AS DOUBLE) AS user_penetration,
                TIMESTAMP '2025-04-30 23:59:59' AS create_time
         FROM vg)"""

ADS_METRICS_VIEW_SQL = f"WITH {_CURRENT}, {_VIEW_DWS}, {_VIEW_ADS} SELECT * FROM vads"

GROWTH_REPORT_SQL = f"""
WITH {_CURRENT}, {_VIEW_DWS}, {_VIEW_ADS}
SELECT metric_date, city_level, total_revenue, growth_rate,
       CASE WHEN growth_rate > 0.1 THEN '高增长' WHEN growth_rate > 0.05 THEN '中增长'
            WHEN growth_rate > 0 THEN '低增长' ELSE '负增长' END AS growth_level
FROM vads WHERE metric_date >= '2025-04-23'
"""

TODAY_ORDERS_REPORT_SQL = f"""
WITH {_CURRENT}
SELECT CASE WHEN u.user_id IS NULL THEN NULL ELSE {CITY_LEVEL_SQL} END AS city_level,
       {CATEGORY_CODE_SQL} AS product_category_code, count(*) AS order_count,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue,
       {_round_mean_sql('sum(o.total_amount)', 'count(o.total_amount)', 6, 14)} AS avg_order_value
FROM vo o LEFT JOIN cu u ON o.user_id = u.user_id
WHERE strftime(o.order_time, '%Y-%m-%d') = '2025-04-30'
GROUP BY ALL
"""

USER_PROFILE_REPORT_SQL = f"""
WITH {_CURRENT}
SELECT {CITY_LEVEL_SQL} AS city_level,
       CASE WHEN substring(u.phone, 1, 3) IN ('138', '139') THEN '中国移动'
            WHEN substring(u.phone, 1, 3) IN ('188', '189') THEN '中国联通'
            WHEN substring(u.phone, 1, 3) IN ('133', '153') THEN '中国电信' ELSE '其他' END AS phone_carrier,
       count(DISTINCT u.user_id) AS user_count, count(*) AS total_orders,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_spend,
       {_round_mean_sql('sum(o.total_amount)', 'count(o.total_amount)', 6, 14)} AS avg_order_value
FROM vo o JOIN cu u ON o.user_id = u.user_id
WHERE strftime(o.order_time, '%Y-%m-%d') >= '2025-03-31'
GROUP BY ALL
"""

DAILY_REVENUE_SQL = f"""
WITH {_CURRENT}
SELECT strftime(order_time, '%Y-%m-%d') AS order_date, CAST(sum(total_amount) AS DECIMAL(20,2)) AS daily_revenue,
       count(*) AS daily_orders
FROM vo WHERE strftime(order_time, '%Y-%m-%d') = '2025-04-15' GROUP BY ALL
"""

REVENUE_GROWTH_SQL = f"""
WITH {_CURRENT},
r AS (SELECT strftime(o.order_time, '%Y-%m-%d') AS metric_date, {CITY_LEVEL_SQL} AS city_level,
             CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue
      FROM vo o JOIN cu u ON o.user_id = u.user_id
      WHERE o.order_time IS NOT NULL GROUP BY ALL),
g AS (SELECT *, lag(revenue) OVER (PARTITION BY city_level ORDER BY metric_date) AS previous_revenue FROM r)
SELECT metric_date, city_level, revenue, CAST(previous_revenue AS DECIMAL(20,2)) AS previous_revenue,
       CASE WHEN previous_revenue IS NULL OR previous_revenue = 0 THEN NULL
            ELSE CAST(revenue - previous_revenue AS DOUBLE) / CAST(previous_revenue AS DOUBLE) END AS growth_rate
FROM g
"""

RECENT_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT order_id, user_id, strftime(order_time, '%Y-%m-%d') AS order_date, total_amount
FROM vo WHERE strftime(order_time, '%Y-%m-%d') >= '2025-04-23'
"""

USERS_WITH_RECENT_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT o.user_id, o.order_id, strftime(o.order_time, '%Y-%m-%d') AS order_date, o.total_amount
FROM vo o JOIN cu u ON o.user_id = u.user_id
WHERE strftime(o.order_time, '%Y-%m-%d') >= '2025-03-31'
"""

ORDERS_WITH_LEVEL_MATCHED_SQL = f"""
WITH {_CURRENT}
SELECT o.order_id, o.user_id, {CITY_LEVEL_SQL} AS city_level FROM vo o JOIN cu u ON o.user_id = u.user_id
"""

DESIGN_GAPS_SQL = f"""
WITH {_CURRENT},
j AS (SELECT strftime(o.order_time, '%Y-%m-%d') AS metric_date, CASE WHEN u.user_id IS NOT NULL THEN {CITY_LEVEL_SQL} END AS city_level,
             {CATEGORY_CODE_SQL} AS code, o.total_amount AS amount, o.total_amount > 0 AS valid, u.user_id IS NOT NULL AS known
      FROM co o LEFT JOIN cu u ON o.user_id = u.user_id),
c AS (SELECT metric_date, city_level, code, count(*) AS l, count(*) FILTER (WHERE valid AND known) AS n FROM j GROUP BY ALL),
t AS (SELECT metric_date, city_level, first(code ORDER BY l DESC, code) AS layered_top,
             first(code ORDER BY n DESC, code) FILTER (WHERE n > 0) AS unified_top FROM c GROUP BY ALL)
SELECT j.metric_date, j.city_level, count(*) AS layered_orders, count(*) FILTER (WHERE valid AND known) AS unified_orders,
       CAST(sum(amount) AS DECIMAL(20,2)) AS layered_revenue,
       CAST(coalesce(sum(amount) FILTER (WHERE valid AND known), 0) AS DECIMAL(20,2)) AS unified_revenue,
       first(layered_top) AS layered_top_category, first(unified_top) AS unified_top_category,
       count(*) FILTER (WHERE NOT valid) AS invalid_orders, count(*) FILTER (WHERE valid AND NOT known) AS unmatched_orders
FROM j JOIN t ON j.metric_date IS NOT DISTINCT FROM t.metric_date AND j.city_level IS NOT DISTINCT FROM t.city_level
GROUP BY j.metric_date, j.city_level
HAVING count(*) <> count(*) FILTER (WHERE valid AND known)
"""

RECONCILED_LAYERS_SQL = f"""
WITH {_CURRENT}, {_DWS_ROWS}, {_ADS}, {_VIEW_DWS}, {_VIEW_ADS},
l AS (SELECT metric_date, count(*) AS n FROM a GROUP BY ALL),
v AS (SELECT metric_date, count(*) AS n FROM vads GROUP BY ALL)
SELECT coalesce(l.metric_date, v.metric_date) AS metric_date, coalesce(l.n, 0) AS layered_rows,
       coalesce(v.n, 0) AS unified_rows, coalesce(l.n, 0) = coalesce(v.n, 0) AS matches
FROM l FULL JOIN v ON l.metric_date IS NOT DISTINCT FROM v.metric_date
"""


def unified_orders_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake rows for orders as a lazy frame, not written."""
    return layers.unified_orders(current_orders(spark, tables_dir), AS_OF)


def unified_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows for orders with codes, ranks and layer metadata, written as the keyed orders table."""
    return materialize(spark, unified_orders_frame(spark, tables_dir), "lake_orders")


def unified_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows for users with derived attributes, written as the keyed users table."""
    return materialize(spark, layers.unified_users(current_users(spark, tables_dir), AS_OF), "lake_users")


def dws_summary_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily summary over the lake: valid orders with a matching user."""
    return metrics.dws_summary_view(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                    current_users(spark, tables_dir, ["city"]), AS_OF)


def ads_metrics_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business metrics over the summary view, with growth against the previous existing date."""
    return metrics.ads_metrics_view(dws_summary_view(spark, tables_dir), AS_OF)


def today_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's orders by city level and category code, highest revenue first."""
    return metrics.today_orders_report(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                       current_users(spark, tables_dir, ["city"]), AS_OF)


def growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last seven days of revenue per level with growth rate and grade."""
    return metrics.growth_report(ads_metrics_view(spark, tables_dir), AS_OF, GROWTH_DAYS)


def user_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers, orders, spend and mean order value by city level and carrier, last 30 days."""
    return metrics.user_profile_report(current_users(spark, tables_dir, ["city", "phone"]),
                                       current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                       AS_OF, PROFILE_DAYS)


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and order count of one day."""
    return metrics.daily_revenue(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS), DAILY_REVENUE_DATE)


def daily_order_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's valid orders ranked by amount, largest first, ties sharing a rank."""
    orders = current_valid_orders(spark, tables_dir, ["order_time"]).withColumn(
        "order_date", rules.date_string("order_time"))
    return layers.daily_order_rank(orders.select("order_id", "order_date", "total_amount"))


def category_order_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's valid orders ranked by amount within their raw category."""
    orders = current_valid_orders(spark, tables_dir, ["product_category", "order_time"]).withColumn(
        "order_date", rules.date_string("order_time"))
    return layers.category_order_rank(orders.select("order_id", "product_category", "order_date", "total_amount"))


def revenue_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day revenue growth per city level against the previous date with revenue."""
    return metrics.revenue_growth(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                  current_users(spark, tables_dir, ["city"]))


def recent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current orders of the last seven days by order date, open-ended toward the future."""
    orders = current_valid_orders(spark, tables_dir, ["order_time"]).withColumn(
        "order_date", rules.date_string("order_time"))
    return layers.recent(orders, "order_date", RECENT_DAYS, AS_OF).select(
        "order_id", "user_id", "order_date", "total_amount")


def users_with_recent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users paired with their valid orders of the last 30 days."""
    return layers.users_with_recent_orders(current_users(spark, tables_dir, ["user_id"]),
                                           current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                           AS_OF, PROFILE_DAYS)


def orders_with_level_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current orders with their user's city level; orders without a user drop out."""
    return layers.orders_with_level_matched(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                            current_users(spark, tables_dir, ["city"]))


def design_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates and city levels whose metrics would change with the unified design, and the orders that cause it."""
    orders = current_orders(spark, tables_dir, ["user_id", "total_amount", "order_time", "product_category"])
    return audit.design_gaps(orders, current_users(spark, tables_dir, ["city"]))
