"""Jobs over the change history of orders and users: fulfilment, restated revenue,
orders with the user of their time, and order features per user.

Each ``*_SQL`` constant states in DuckDB SQL what the job beside it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas as S
from strata.operators import history
from strata.plans.common import AS_OF, current_orders, current_users, current_valid_orders, order_changes, user_changes
from strata.plans.layered_jobs import _CURRENT, CATEGORY_CODE_SQL, CITY_LEVEL_SQL
from strata.session import new_run_dir
from strata.sources.tables import write_parquet

TABLE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_cdc),
v AS (SELECT *, min(_ts) OVER (PARTITION BY order_id ORDER BY _seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to FROM d)
SELECT order_id, user_id, product_name, product_category, quantity, unit_price, total_amount, order_status, order_time,
       updated_at, _seq, _ts AS valid_from, valid_to
FROM v WHERE _op <> 'd' AND (valid_to IS NULL OR valid_to > _ts)
"""

FULFILMENT_REPORT_SQL = """
WITH s AS (SELECT order_id, min(_seq) AS first_seq, arg_min(_ts, _seq) AS start FROM order_cdc WHERE _op = 'c' GROUP BY order_id),
r AS (SELECT s.order_id, any_value(s.start) AS start,
             arg_min(_ts, _seq) FILTER (WHERE _op <> 'd' AND order_status = 'SHIPPED') AS shipped_at,
             arg_min(_ts, _seq) FILTER (WHERE _op <> 'd' AND order_status = 'COMPLETED') AS completed_at,
             arg_min(_ts, _seq) FILTER (WHERE _op <> 'd' AND order_status = 'CANCELLED') AS cancelled_at,
             arg_max(_op, _seq) AS last_op
      FROM s JOIN order_cdc c ON c.order_id = s.order_id AND c._seq >= s.first_seq GROUP BY s.order_id)
SELECT strftime(start, '%Y-%m-%d') AS insert_date, count(*) AS orders, count(shipped_at) AS shipped,
       count(completed_at) AS completed, count(cancelled_at) AS cancelled,
       count(*) FILTER (WHERE completed_at IS NULL AND cancelled_at IS NULL AND last_op <> 'd') AS open_orders,
       avg(date_diff('microsecond', start, shipped_at)) / 3.6e9 AS hours_to_ship,
       avg(date_diff('microsecond', start, completed_at)) / 3.6e9 AS hours_to_complete
FROM r GROUP BY 1
"""

REVENUE_RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT order_id, _seq, strftime(_ts, '%Y-%m-%d') AS commit_date,
                  strftime(order_time, '%Y-%m-%d') AS order_date, total_amount, _op <> 'd' AND total_amount > 0 AS counts
           FROM order_cdc),
p AS (SELECT *, lag(order_date) OVER w AS old_date, lag(total_amount) OVER w AS old_amount, lag(counts) OVER w AS old_counts
      FROM d WINDOW w AS (PARTITION BY order_id ORDER BY _seq)),
e AS (SELECT commit_date, order_date, total_amount AS amount, 1 AS n FROM p WHERE counts
      UNION ALL SELECT commit_date, old_date, -old_amount, -1 FROM p WHERE old_counts)
SELECT commit_date, order_date, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue_change, CAST(sum(n) AS BIGINT) AS order_change
FROM e GROUP BY commit_date, order_date HAVING sum(amount) <> 0 OR sum(n) <> 0
"""

ORDERS_AT_PURCHASE_SQL = f"""
WITH {_CURRENT},
k AS (SELECT o.order_id AS for_order, c.*, row_number() OVER (PARTITION BY o.order_id ORDER BY c._seq DESC) AS _rn
      FROM vo o JOIN user_cdc c ON c.user_id = o.user_id
       AND (c._ts <= o.order_time OR (c._op = 'r' AND o.order_time IS NOT NULL)))
SELECT o.order_id, o.user_id, o.order_time, o.total_amount, u._seq AS user_seq, u.username, u.email, u.phone, u.city,
       CASE WHEN u._seq IS NOT NULL THEN {CITY_LEVEL_SQL} END AS city_level
FROM vo o LEFT JOIN k u ON u.for_order = o.order_id AND u._rn = 1 AND u._op <> 'd'
"""

USER_ORDER_FEATURES_SQL = f"""
WITH {_CURRENT},
p AS (SELECT *, {CATEGORY_CODE_SQL} AS code FROM vo o WHERE order_time <= TIMESTAMP '{AS_OF}'),
t AS (SELECT user_id, code, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, code) AS place
      FROM p GROUP BY user_id, code),
f AS (SELECT user_id, count(*) AS orders, sum(total_amount) AS spend,
             count(*) FILTER (WHERE order_time >= TIMESTAMP '2025-04-23') AS orders_7d,
             sum(total_amount) FILTER (WHERE order_time >= TIMESTAMP '2025-04-23') AS spend_7d,
             count(*) FILTER (WHERE order_time >= TIMESTAMP '2025-03-31') AS orders_30d,
             sum(total_amount) FILTER (WHERE order_time >= TIMESTAMP '2025-03-31') AS spend_30d,
             max(order_time) AS last_order_time,
             count(*) FILTER (WHERE order_status = 'CANCELLED') / count(*) AS cancelled_share
      FROM p GROUP BY user_id)
SELECT u.user_id, coalesce(orders, 0) AS orders, CAST(coalesce(spend, 0) AS DECIMAL(20,2)) AS spend,
       coalesce(orders_7d, 0) AS orders_7d, CAST(coalesce(spend_7d, 0) AS DECIMAL(20,2)) AS spend_7d,
       coalesce(orders_30d, 0) AS orders_30d, CAST(coalesce(spend_30d, 0) AS DECIMAL(20,2)) AS spend_30d,
       last_order_time, t.code AS top_category, cancelled_share
FROM cu u LEFT JOIN f ON f.user_id = u.user_id LEFT JOIN t ON t.user_id = u.user_id AND t.place = 1
"""


def fulfilment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per insert date, how many orders shipped, completed or were cancelled, how long it took, and what is open."""
    return history.fulfilment_report(order_changes(spark, tables_dir))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each commit date's order changes moved the revenue and order count of each order date."""
    return history.revenue_restatements(order_changes(spark, tables_dir))


def orders_at_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid orders with their user as known when the order was placed."""
    return history.orders_at_purchase(current_valid_orders(spark, tables_dir, ["order_time"]), user_changes(spark, tables_dir))


def user_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order features of every current user at the end of the captured period, for models."""
    orders = current_orders(spark, tables_dir, ["user_id", "product_category", "total_amount", "order_status", "order_time"])
    return history.user_order_features(current_users(spark, tables_dir, ["user_id"]), orders, AS_OF)


def table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the versions of the orders and users tables with their time spans, so that any past moment is a filter."""
    path = new_run_dir(spark, "table_history")
    for name, changes, key, columns in (("orders", order_changes(spark, tables_dir), S.ORDER_KEY, S.ORDER_COLUMNS),
                                        ("users", user_changes(spark, tables_dir), S.USER_KEY, S.USER_COLUMNS)):
        write_parquet(history.version_spans(changes, key, columns), f"{path}/{name}")
    return spark.read.parquet(f"{path}/orders")
