"""Jobs of the layered design: every layer materialised (ODS, coded DWD orders and
users, DWS, ADS), plus reports and the reconciliation with the unified design.

The layered detail layer keeps invalid orders (no user, amount ≤ 0) and its
summary left-joins users, so orders without a user form a NULL level; the
unified design drops both.  ``reconcile_layers`` shows where they differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import json_codec
from strata.operators import audit, changelog, layers, metrics
from strata.plans.common import (AS_OF, current_orders, current_users, materialize, order_changes,
                                 user_changes)
from strata.session import new_run_dir
from strata.sources import logs

SLICE_DATE = "2025-04-15"
# Order columns the summaries and reports read.
SUMMARY_ORDER_COLUMNS = ["user_id", "product_category", "total_amount", "order_time"]

_CURRENT = """
co AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn
                      FROM order_cdc) WHERE _rn = 1 AND _op <> 'd'),
cu AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) AS _rn
                      FROM user_cdc) WHERE _rn = 1 AND _op <> 'd'),
vo AS (SELECT * FROM co WHERE user_id IS NOT NULL AND total_amount IS NOT NULL AND total_amount > 0)"""

CITY_LEVEL_SQL = ("CASE WHEN u.city IN ('北京', '上海', '广州', '深圳') THEN '一线' "
                  "WHEN u.city IN ('杭州', '南京', '武汉', '成都') THEN '新一线' ELSE '其他' END")
CATEGORY_CODE_SQL = ("CASE o.product_category WHEN '电子产品' THEN 'ELEC' WHEN '服装鞋帽' THEN 'CLOTH' "
                     "WHEN '家居用品' THEN 'HOME' ELSE 'OTHER' END")
WEEKEND_SQL = "coalesce(dayofweek(o.order_time) IN (0, 6), false)"

# Mean of decimal amounts rounded half away from zero, exactly, via integer cents.
def _round_mean_sql(total: str, count: str, scale: int, precision: int) -> str:
    factor = 10 ** (scale - 2)
    cents = f"CAST(round({total} * 100) AS HUGEINT) * {factor}"
    return (f"CAST(sign({total}) * ((2 * abs({cents}) + {count}) // (2 * {count})) "
            f"/ {10 ** scale}::DECIMAL(38,{scale}) AS DECIMAL({precision},{scale}))")


LAYERED_DWD_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT o.order_id, o.user_id, trim(o.product_name, ' ') AS product_name, o.product_category,
       {CATEGORY_CODE_SQL} AS product_category_code, o.quantity, o.unit_price, o.total_amount,
       o.order_status,
       CASE o.order_status WHEN 'PENDING' THEN 1 WHEN 'COMPLETED' THEN 2 WHEN 'SHIPPED' THEN 3
            WHEN 'CANCELLED' THEN 4 ELSE 0 END AS order_status_code,
       o.order_time, strftime(o.order_time, '%Y-%m-%d') AS order_date,
       CAST(hour(o.order_time) AS INTEGER) AS order_hour, {WEEKEND_SQL} AS is_weekend,
       o.updated_at, TIMESTAMP '2025-04-30 23:59:59' AS dwd_insert_time
FROM co o
"""

USER_DERIVED_SQL = f"""
       CASE WHEN u.email IS NULL THEN NULL ELSE substring(u.email, instr(u.email, '@') + 1) END AS email_domain,
       CASE WHEN substring(u.phone, 1, 3) IN ('138', '139') THEN '中国移动'
            WHEN substring(u.phone, 1, 3) IN ('188', '189') THEN '中国联通'
            WHEN substring(u.phone, 1, 3) IN ('133', '153') THEN '中国电信' ELSE '其他' END AS phone_carrier,
       {CITY_LEVEL_SQL} AS city_level,
       CASE WHEN u.city = '北京' THEN '北京市' WHEN u.city = '上海' THEN '上海市'
            WHEN u.city IN ('广州', '深圳') THEN '广东省' WHEN u.city = '杭州' THEN '浙江省'
            ELSE '其他省份' END AS province,
       strftime(u.register_time, '%Y-%m-%d') AS register_date,
       CAST(date_diff('day', CAST(u.register_time AS DATE), DATE '2025-04-30') AS INTEGER) AS user_age_days"""

LAYERED_DWD_USERS_SQL = f"""
WITH {_CURRENT}, d AS (SELECT u.*, {USER_DERIVED_SQL} FROM cu u)
SELECT user_id, username, email, email_domain, phone, phone_carrier, city, city_level, province,
       register_time, register_date, user_age_days, updated_at,
       TIMESTAMP '2025-04-30 23:59:59' AS dwd_insert_time
FROM d
"""

_DWS_ROWS = f"""
r AS (SELECT strftime(o.order_time, '%Y-%m-%d') AS stat_date,
             CASE WHEN u.user_id IS NULL THEN NULL ELSE {CITY_LEVEL_SQL} END AS city_level,
             {CATEGORY_CODE_SQL} AS product_category_code, o.user_id, o.total_amount,
             {WEEKEND_SQL} AS weekend
      FROM co o LEFT JOIN cu u ON o.user_id = u.user_id),
dws AS (SELECT stat_date, city_level, product_category_code, count(*) AS order_count,
               CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount,
               {_round_mean_sql('sum(total_amount)', 'count(total_amount)', 2, 10)} AS avg_amount,
               count(DISTINCT user_id) AS unique_users, CAST(count_if(weekend) AS BIGINT) AS weekend_orders,
               TIMESTAMP '2025-04-30 23:59:59' AS stat_time
        FROM r GROUP BY ALL)"""

DWS_ORDER_SUMMARY_SQL = f"WITH {_CURRENT}, {_DWS_ROWS} SELECT * FROM dws"


def _round4_sql(num: str, den: str) -> str:
    return f"CAST(((2 * {num} * 10000 + {den}) // (2 * {den})) / 10000::DECIMAL(38,4) AS DECIMAL(5,4))"


_ADS = f"""
a AS (SELECT stat_date AS metric_date, city_level, CAST(sum(order_count) AS BIGINT) AS total_orders,
             CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
             {_round_mean_sql('sum(avg_amount)', 'count(avg_amount)', 2, 10)} AS avg_order_value,
             arg_min(product_category_code, (-order_count, product_category_code)) AS top_category,
             CAST(sum(weekend_orders) AS HUGEINT) AS w, CAST(sum(unique_users) AS HUGEINT) AS uu
      FROM dws GROUP BY ALL)"""

ADS_BUSINESS_METRICS_SQL = f"""
WITH {_CURRENT}, {_DWS_ROWS}, {_ADS}
SELECT metric_date, city_level, total_orders, total_revenue, avg_order_value, top_category,
       {_round4_sql('w', 'total_orders')} AS weekend_ratio, CAST(0 AS DECIMAL(5,4)) AS growth_rate,
       {_round4_sql('uu', 'total_orders')} AS user_penetration,
       TIMESTAMP '2025-04-30 23:59:59' AS create_time
FROM a
"""

METRICS_SLICE_SQL = f"SELECT * FROM ({ADS_BUSINESS_METRICS_SQL}) WHERE metric_date = '2025-04-15'"

TOP_CATEGORY_SQL = f"""
WITH {_CURRENT}, {_DWS_ROWS}
SELECT stat_date, city_level,
       arg_min(product_category_code, (-order_count, product_category_code)) AS top_category,
       arg_min(order_count, (-order_count, product_category_code)) AS top_orders
FROM dws GROUP BY ALL
"""

ORDERS_WITH_LEVEL_SQL = f"""
WITH {_CURRENT}
SELECT o.order_id, o.user_id, o.total_amount, strftime(o.order_time, '%Y-%m-%d') AS order_date, u.city,
       CASE WHEN u.user_id IS NULL THEN NULL ELSE {CITY_LEVEL_SQL} END AS city_level
FROM co o LEFT JOIN cu u ON o.user_id = u.user_id
"""

DAILY_LEVEL_REVENUE_SQL = f"""
WITH {_CURRENT}
SELECT strftime(o.order_time, '%Y-%m-%d') AS order_date,
       CASE WHEN u.user_id IS NULL THEN NULL ELSE {CITY_LEVEL_SQL} END AS city_level,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue, count(*) AS order_count
FROM vo o LEFT JOIN cu u ON o.user_id = u.user_id GROUP BY ALL
"""

DAILY_CITY_SUMMARY_SQL = f"""
WITH {_CURRENT}
SELECT strftime(o.order_time, '%Y-%m-%d') AS order_date, coalesce(u.city, 'Unknown City') AS city,
       count(*) AS order_count, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_amount
FROM vo o LEFT JOIN cu u ON o.user_id = u.user_id GROUP BY ALL
"""


def layered_dwd_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded detail-layer orders of the layered design, written as the DWD orders log."""
    return materialize(spark, layers.dwd_orders_coded(current_orders(spark, tables_dir), AS_OF),
                       "layered_dwd_orders")


def layered_dwd_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail-layer users, written as the DWD users log."""
    return materialize(spark, layers.dwd_users(current_users(spark, tables_dir), AS_OF),
                       "layered_dwd_users")


def dws_order_summary_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily order summary as a lazy frame, not written."""
    return metrics.dws_order_summary(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                     current_users(spark, tables_dir, ["city"]), AS_OF)


def dws_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order summary by date, city level and category code, written keyed by its groups."""
    return materialize(spark, dws_order_summary_frame(spark, tables_dir), "dws_order_summary")


def ads_business_metrics_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business metrics as a lazy frame, not written."""
    return metrics.ads_business_metrics(dws_order_summary_frame(spark, tables_dir), AS_OF)


def ads_business_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business metrics per date and city level, written keyed by date and level."""
    return materialize(spark, ads_business_metrics_frame(spark, tables_dir), "ads_business_metrics")


def metrics_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business metrics of one date, as a dashboard reads them."""
    return layers.metrics_slice(ads_business_metrics_frame(spark, tables_dir), metric_date=SLICE_DATE)


def top_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category code with the most orders per date and level of the daily summary."""
    return metrics.top_category(dws_order_summary_frame(spark, tables_dir))


def orders_with_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current order with its user's city level (NULL when the user is unknown)."""
    return layers.orders_with_level(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                    current_users(spark, tables_dir, ["city"]))


def daily_level_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day and city level over valid current orders."""
    return metrics.daily_level_revenue(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                       current_users(spark, tables_dir, ["city"]))


def daily_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count and revenue per day and city of the wide order table."""
    return metrics.daily_city_summary(current_orders(spark, tables_dir, SUMMARY_ORDER_COLUMNS),
                                      current_users(spark, tables_dir, ["city"]))


def layered_warehouse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layered design end to end: six JSON layer logs materialised from the change logs.

    ODS orders and users are keyed logs (deletes as tombstones, records of a
    key in log order); DWD orders, DWD users, DWS and ADS are append logs of
    JSON rows.  Returns, per log, its name, folder and record count as stored.
    """
    root = new_run_dir(spark, "layered_warehouse")
    # Each layer reads the deduplicated logs and the current state; they are
    # cached for the job (memory, spilling to disk) instead of recomputed per log.
    oc = changelog.distinct_changes(order_changes(spark, tables_dir), S.ORDER_KEY).persist()
    uc = changelog.distinct_changes(user_changes(spark, tables_dir), S.USER_KEY).persist()
    orders = changelog.current_state(oc, S.ORDER_KEY).persist()
    users = changelog.current_state(uc, S.USER_KEY).persist()
    try:
        return _write_layer_logs(spark, root, oc, uc, orders, users)
    finally:
        for cached in (oc, uc, orders, users):
            cached.unpersist()


def _write_layer_logs(spark: SparkSession, root: str, oc: DataFrame, uc: DataFrame,
                      orders: DataFrame, users: DataFrame) -> DataFrame:
    dws = metrics.dws_order_summary(orders, users, AS_OF)
    dws_path = f"{root}/dws_order_summary"
    logs.write_log(logs.append_records(dws, "dws_order_summary"), dws_path)
    stored_dws = _decode_dws(spark, dws_path, dws.schema)
    written = {
        "ods_orders": logs.keyed_records(oc, "ods_orders", [S.ORDER_KEY], S.ORDER_COLUMNS),
        "ods_users": logs.keyed_records(uc, "ods_users", [S.USER_KEY], S.USER_COLUMNS),
        "dwd_orders": logs.append_records(layers.dwd_orders_coded(orders, AS_OF), "dwd_orders"),
        "dwd_users": logs.append_records(layers.dwd_users(users, AS_OF), "dwd_users"),
        "ads_business_metrics": logs.append_records(metrics.ads_business_metrics(stored_dws, AS_OF),
                                                    "ads_business_metrics"),
    }
    for name, records in written.items():
        keyed = name.startswith("ods_")
        logs.write_log(records, f"{root}/{name}", order_cols=["_seq"] if keyed else None)
    names = ["ods_orders", "ods_users", "dwd_orders", "dwd_users", "dws_order_summary", "ads_business_metrics"]
    parts = [spark.read.parquet(f"{root}/{n}").groupBy().agg(F.count(F.lit(1)).alias("records"))
             .select(F.lit(n).alias("log"), F.lit(f"{root}/{n}").alias("path"), "records") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _decode_dws(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.parquet(path).select(json_codec.decode_exact("value", schema).alias("r")).select("r.*")


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, the row counts of the layered and unified business metrics, and whether they agree."""
    from strata.plans import unified_jobs
    return audit.reconcile_counts(ads_business_metrics_frame(spark, tables_dir),
                                  unified_jobs.ads_metrics_view(spark, tables_dir))

