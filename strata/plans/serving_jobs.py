"""Jobs of the deployed flow's end: the wide order table, merges into the serving
table, and audits of the serving table (tracing, latency, consistency).

The serving table is keyed by ``order_id``.  Merges never overwrite the table
they read: the merged table is written to a fresh folder, with retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.operators import audit, changelog, layers, metrics
from strata.plans.common import (AS_OF, current_orders, current_users, materialize, order_changes,
                                 user_changes)
from strata.plans.layered_jobs import _CURRENT
from strata.plans.topic_jobs import CATEGORY_NORMALIZED_SQL, STATUS_DESC_SQL
from strata.sources import tables

_SERVING_FROM_WIDE = """
       o.order_id, o.user_id, coalesce(u.username, 'Unknown User') AS username,
       coalesce(u.email, 'unknown@example.com') AS email, coalesce(u.phone, '00000000000') AS phone,
       coalesce(u.city, 'Unknown City') AS city, trim(o.product_name, ' ') AS product_name,
       o.product_category"""

ORDERS_WIDE_SQL = f"""
WITH {_CURRENT}
SELECT {_SERVING_FROM_WIDE}, {CATEGORY_NORMALIZED_SQL.replace('product_category', 'o.product_category')}
         AS product_category_normalized,
       o.quantity, o.unit_price, o.total_amount, '¥' || CAST(o.total_amount AS VARCHAR) AS total_amount_yuan,
       o.order_status, {STATUS_DESC_SQL.replace('order_status', 'o.order_status')} AS order_status_desc,
       o.order_time, strftime(o.order_time, '%Y-%m-%d') AS order_date,
       CAST(hour(o.order_time) AS INTEGER) AS order_hour, u.register_time AS user_register_time,
       CASE WHEN u.city IN ('北京', '上海', '广州', '深圳') THEN '一线城市'
            WHEN u.city IN ('杭州', '南京', '武汉', '成都', '重庆') THEN '新一线城市'
            WHEN u.city IS NOT NULL THEN '其他城市' ELSE '未知' END AS user_city_tier,
       TIMESTAMP '2025-04-30 23:59:59' AS join_time
FROM vo o LEFT JOIN cu u ON o.user_id = u.user_id
"""

_SERVING_ROW = f"""{_SERVING_FROM_WIDE}, o.quantity, o.unit_price, o.total_amount, o.order_status,
       o.order_time, u.register_time AS user_register_time,
       TIMESTAMP '2025-04-30 23:59:59' AS processed_time, TIMESTAMP '2025-04-30 23:59:59' AS updated_at"""

SERVING_UPSERT_SQL = f"""
WITH {_CURRENT}, n AS (SELECT {_SERVING_ROW} FROM vo o LEFT JOIN cu u ON o.user_id = u.user_id)
SELECT * FROM n
UNION ALL
SELECT s.* FROM serving_rows s WHERE s.order_id NOT IN (SELECT order_id FROM order_cdc)
"""

SERVING_PARITY_MERGE_SQL = f"""
WITH {_CURRENT},
pv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn2
                      FROM order_cdc WHERE _op <> 'd' AND user_id IS NOT NULL AND total_amount IS NOT NULL
                        AND total_amount > 0) WHERE _rn2 = 1),
n AS (SELECT {_SERVING_ROW} FROM pv o LEFT JOIN cu u ON o.user_id = u.user_id)
SELECT * FROM n
UNION ALL
SELECT s.* FROM serving_rows s WHERE s.order_id NOT IN (SELECT order_id FROM n)
"""

LATE_USER_CORRECTIONS_SQL = f"""
WITH {_CURRENT}
SELECT o.order_id, o.user_id, o._ts AS order_ts, u._ts AS user_ts, u._op AS user_op
FROM vo o JOIN cu u ON o.user_id = u.user_id WHERE u._ts > o._ts
"""

LAYER_TRACE_SQL = """
WITH d AS (SELECT DISTINCT order_id, _seq, _op, user_id, total_amount FROM order_cdc),
c AS (SELECT order_id, count(*) AS ods_records,
             count(*) FILTER (WHERE _op <> 'd' AND user_id IS NOT NULL AND total_amount > 0) AS dwd_records
      FROM d GROUP BY order_id),
s AS (SELECT DISTINCT order_id FROM serving_rows)
SELECT coalesce(c.order_id, s.order_id) AS order_id, coalesce(c.ods_records, 0) AS ods_records,
       coalesce(c.dwd_records, 0) AS dwd_records, s.order_id IS NOT NULL AS in_serving
FROM c FULL JOIN s ON c.order_id = s.order_id
"""

_LATENCY_MICROS = "date_diff('microsecond', order_time, processed_time)"

ORDER_LATENCY_SQL = f"""
SELECT order_id, order_status,
       CAST(round(CAST({_LATENCY_MICROS} AS DECIMAL(30,6)) / 1000000, 2) AS DECIMAL(18,2)) AS latency_seconds,
       strftime(order_time, '%H:%M:%S') AS source_time, strftime(processed_time, '%H:%M:%S') AS result_time
FROM serving_rows
"""

_MEAN_LATENCY = f"""
CAST(round(sum(CAST({_LATENCY_MICROS} AS HUGEINT)) FILTER (WHERE {_LATENCY_MICROS} > 0 AND {_LATENCY_MICROS} < 3600000000)
     ::DECIMAL(38,0) / count(*) FILTER (WHERE {_LATENCY_MICROS} > 0 AND {_LATENCY_MICROS} < 3600000000)
     / 1000000, 2) AS DECIMAL(18,2))"""

LATENCY_SUMMARY_SQL = f"""
SELECT count(*) AS total_orders, {_MEAN_LATENCY} AS avg_latency_seconds FROM serving_rows
"""

LATENCY_GRADE_SQL = f"""
WITH m AS (SELECT {_MEAN_LATENCY} AS mean FROM serving_rows),
l AS (SELECT order_id,
             CAST(round(CAST({_LATENCY_MICROS} AS DECIMAL(30,6)) / 1000000, 2) AS DECIMAL(18,2)) AS latency_seconds
      FROM serving_rows)
SELECT order_id, latency_seconds, coalesce(latency_seconds, m.mean) AS graded_seconds,
       CASE WHEN coalesce(latency_seconds, m.mean) IS NULL THEN NULL
            WHEN coalesce(latency_seconds, m.mean) < 5 THEN '优秀'
            WHEN coalesce(latency_seconds, m.mean) < 10 THEN '良好' ELSE '需要优化' END AS grade
FROM l, m
"""

INGEST_LATENCY_SQL = """
WITH i AS (SELECT order_id, min(_ts) AS inserted_at FROM order_cdc WHERE _op = 'c' GROUP BY order_id)
SELECT s.order_id, i.inserted_at, s.processed_time,
       CAST(round(CAST(date_diff('microsecond', i.inserted_at, s.processed_time) AS DECIMAL(30,6)) / 1000000, 2)
            AS DECIMAL(18,2)) AS latency_seconds
FROM serving_rows s JOIN i ON s.order_id = i.order_id
"""

LATEST_PROCESSED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY processed_time DESC NULLS FIRST, order_id) AS INTEGER) AS position,
       order_id, order_status, processed_time
FROM serving_rows ORDER BY processed_time DESC NULLS FIRST, order_id LIMIT 3
"""

SERVING_TABLE_SCAN_SQL = "SELECT * FROM serving_rows"

SERVING_CONSISTENCY_SQL = f"""
WITH {_CURRENT}, e AS (SELECT {_SERVING_ROW} FROM vo o LEFT JOIN cu u ON o.user_id = u.user_id),
j AS (SELECT coalesce(e.order_id, s.order_id) AS order_id, e.order_id IS NOT NULL AS in_e,
             s.order_id IS NOT NULL AS in_s,
             (e.user_id IS DISTINCT FROM s.user_id)::INT + (e.username IS DISTINCT FROM s.username)::INT
             + (e.email IS DISTINCT FROM s.email)::INT + (e.phone IS DISTINCT FROM s.phone)::INT
             + (e.city IS DISTINCT FROM s.city)::INT + (e.product_name IS DISTINCT FROM s.product_name)::INT
             + (e.product_category IS DISTINCT FROM s.product_category)::INT
             + (e.quantity IS DISTINCT FROM s.quantity)::INT + (e.unit_price IS DISTINCT FROM s.unit_price)::INT
             + (e.total_amount IS DISTINCT FROM s.total_amount)::INT
             + (e.order_status IS DISTINCT FROM s.order_status)::INT
             + (e.order_time IS DISTINCT FROM s.order_time)::INT
             + (e.user_register_time IS DISTINCT FROM s.user_register_time)::INT AS diff
      FROM e FULL JOIN serving_rows s ON e.order_id = s.order_id)
SELECT order_id, CASE WHEN NOT in_s THEN 'missing' WHEN NOT in_e THEN 'orphan'
                      WHEN diff > 0 THEN 'stale' ELSE 'match' END AS state,
       CAST(CASE WHEN in_e AND in_s THEN diff ELSE 0 END AS INTEGER) AS differing
FROM j
"""


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.serving_rows(spark, tables_dir)


def orders_wide_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide order rows as a lazy frame."""
    return layers.orders_wide(current_orders(spark, tables_dir), current_users(spark, tables_dir), AS_OF)


def orders_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current valid order joined to its current user into the 21-column wide row."""
    return orders_wide_frame(spark, tables_dir)


def merge_serving(target: DataFrame, upserts: DataFrame, source_keys: DataFrame | None = None) -> DataFrame:
    """Upsert rows into a serving table by ``order_id``.

    ``source_keys``, when given, holds every key that the source knows, those
    of ``upserts`` included; target rows of such keys without an upsert are
    removed.  Rows of other keys stay unchanged.  Only keys are joined to the
    target (an anti-join), and rerunning with the same input gives the same table.
    """
    replaced = upserts if source_keys is None else source_keys
    kept = target.join(replaced.select("order_id"), "order_id", "left_anti")
    return kept.select(*S.SERVING_COLUMNS).unionByName(upserts.select(*S.SERVING_COLUMNS))


def serving_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the current wide orders into the serving table, removing orders gone at source.

    Orders present in the change log but no longer current (deleted or
    invalid) are removed; orders the log never mentions stay as they are.
    The merged table is written to a new folder, with retries.
    """
    # One last-change-per-key pass gives both the current orders and every key the log names.
    latest = changelog.latest_by_key(order_changes(spark, tables_dir), S.ORDER_KEY)
    wide = layers.orders_wide(changelog.apply_deletes(latest), current_users(spark, tables_dir), AS_OF)
    rows = layers.serving_orders(wide, AS_OF)
    merged = merge_serving(_serving(spark, tables_dir), rows, source_keys=latest.select(S.ORDER_KEY))
    return materialize(spark, merged, "serving_upserted")


def serving_parity_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving merge in which deletes never arrive and invalid updates are skipped.

    Each order's version is its last valid, non-delete change; those rows
    replace or add to the target, and nothing is removed.
    """
    changes = order_changes(spark, tables_dir)
    versions = changelog.latest_by_key(layers.valid_orders(changes.where(F.col("_op") != "d")), S.ORDER_KEY)
    wide = layers.orders_wide(versions, current_users(spark, tables_dir), AS_OF)
    merged = merge_serving(_serving(spark, tables_dir), layers.serving_orders(wide, AS_OF))
    return materialize(spark, merged, "serving_parity")


def late_user_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows a streaming join must correct: the user's current version is newer than the order's."""
    orders = layers.valid_orders(current_orders(spark, tables_dir, ["user_id", "total_amount", "_ts"])).select(
        "order_id", "user_id", F.col("_ts").alias("order_ts"))
    users = changelog.latest_by_key(
        user_changes(spark, tables_dir).select("user_id", "_op", "_seq", "_ts"), S.USER_KEY)
    users = users.where(F.col("_op") != "d").select("user_id", F.col("_ts").alias("user_ts"),
                                                    F.col("_op").alias("user_op"))
    return (orders.join(users, "user_id", "inner").where(F.col("user_ts") > F.col("order_ts"))
            .select("order_id", "user_id", "order_ts", "user_ts", "user_op"))


def serving_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders missing from, orphaned in, or stale in the serving table against the source."""
    return audit.serving_consistency(orders_wide_frame(spark, tables_dir), _serving(spark, tables_dir))


def serving_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole serving table, every row once, read in parallel splits.

    From a database, :func:`strata.sources.jdbc.jdbc_scan` reads it in
    open-ended key ranges side by side; from files, the Parquet scan splits it.
    """
    return _serving(spark, tables_dir).select(*S.SERVING_COLUMNS)


def layer_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: records in the raw and cleaned layers, and whether it reached serving."""
    return audit.layer_trace(order_changes(spark, tables_dir), _serving(spark, tables_dir))


def order_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per served order: creation-to-join latency and readable clock times."""
    return audit.order_latency(_serving(spark, tables_dir))


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving row count and the mean latency of rows between zero and one hour."""
    return audit.latency_summary(_serving(spark, tables_dir))


def latency_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served order's latency grade, falling back to the table mean."""
    return audit.latency_grade(_serving(spark, tables_dir))


def ingest_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each order's insert commit at the source to its serving row's processing."""
    return audit.ingest_latency(_serving(spark, tables_dir), order_changes(spark, tables_dir))


def latest_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most recently processed serving rows."""
    return metrics.latest_processed(_serving(spark, tables_dir), 3)


def latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency percentiles per processing day."""
    return audit.latency_quantiles(_serving(spark, tables_dir))

