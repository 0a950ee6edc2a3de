"""Jobs over the raw ODS topics: decoding, quarantine, defaults, constraint
reports, the topic-fed detail and wide layers, and the JSON round trip.

Malformed records never stop a job: they are listed by ``topic_quarantine``
and skipped everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas as S
from strata.functions import json_codec, rules
from strata.operators import changelog, layers, quality
from strata.plans.common import AS_OF, materialize, order_changes
from strata.sources import tables, topics

# Order rules checked per raw record, in report order.
ORDER_RULES = ["user_id_null", "product_name_null", "product_name_length", "product_category_length",
               "quantity_null", "unit_price_null", "total_amount_null", "order_status_length"]

# Column defaults of the orders source table.
ORDER_DEFAULTS = {"quantity": 1, "order_status": "PENDING"}


def _topic_sql(topic: str, fields: list[T.StructField], key: str) -> str:
    """DuckDB SQL decoding one topic: well-formedness, typed fields and presence flags."""
    def typed(f: T.StructField) -> str:
        t = f"t_{f.name}"
        if isinstance(f.dataType, T.StringType):
            return t
        if isinstance(f.dataType, T.TimestampNTZType):
            return (f"CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{3}})?') "
                    f"THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END")
        sql_type = {T.LongType: "BIGINT", T.IntegerType: "INTEGER"}.get(type(f.dataType), "DECIMAL(10,2)")
        return f"TRY_CAST({t} AS {sql_type})"
    texts = ", ".join(f"try(json_extract_string(msg_value, '$.{f.name}')) AS t_{f.name}" for f in fields)
    present = ", ".join(f"try(json_exists(msg_value, '$.{f.name}')) AS p_{f.name}" for f in fields)
    typed_cols = ", ".join(f"{typed(f)} AS {f.name}" for f in fields)
    checks = " AND ".join(f"(t_{f.name} IS NULL OR {typed(f)} IS NOT NULL)" for f in fields)
    nulls = ", ".join(f"NULL AS t_{f.name}" for f in fields)
    npresent = ", ".join(f"NULL AS p_{f.name}" for f in fields)
    return f"""
    raw_{topic} AS (
      SELECT topic_partition, topic_offset, msg_key, msg_value,
             TRY_CAST(json_extract_string(msg_key, '$.{key}') AS BIGINT) AS _key,
             msg_value IS NULL AS _tombstone,
             msg_value IS NOT NULL AND coalesce(try(json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'), false)
               AS _object
      FROM topic_messages WHERE topic = '{topic}'),
    text_{topic} AS (
      SELECT *, {texts}, {present} FROM raw_{topic} WHERE _object
      UNION ALL
      SELECT *, {nulls}, {npresent} FROM raw_{topic} WHERE NOT _object),
    dec_{topic} AS (
      SELECT topic_partition, topic_offset, msg_key, msg_value, _key, _tombstone, {typed_cols},
             {", ".join(f"p_{f.name}" for f in fields)},
             _object AND {checks} AS _well_formed
      FROM text_{topic})"""


ORDERS_TOPIC_CTE = _topic_sql("ods_orders", S.ORDER_FIELDS, "order_id")
USERS_TOPIC_CTE = _topic_sql("ods_users", S.USER_FIELDS, "user_id")

QUARANTINED_RECORDS_SQL = f"""
WITH {ORDERS_TOPIC_CTE}, {USERS_TOPIC_CTE}
SELECT 'ods_orders' AS topic, topic_partition, topic_offset, msg_key, msg_value
FROM dec_ods_orders WHERE NOT _tombstone AND NOT _well_formed
UNION ALL
SELECT 'ods_users', topic_partition, topic_offset, msg_key, msg_value
FROM dec_ods_users WHERE NOT _tombstone AND NOT _well_formed
"""

ORDER_VIOLATIONS_SQL = f"""
WITH {ORDERS_TOPIC_CTE}, w AS (SELECT * FROM dec_ods_orders WHERE _well_formed)
SELECT topic_partition, topic_offset, _key AS order_id, 'user_id_null' AS rule FROM w WHERE user_id IS NULL
UNION ALL SELECT topic_partition, topic_offset, _key, 'product_name_null' FROM w WHERE product_name IS NULL
UNION ALL SELECT topic_partition, topic_offset, _key, 'product_name_length' FROM w WHERE length(product_name) > 200
UNION ALL SELECT topic_partition, topic_offset, _key, 'product_category_length' FROM w WHERE length(product_category) > 100
UNION ALL SELECT topic_partition, topic_offset, _key, 'quantity_null' FROM w WHERE quantity IS NULL
UNION ALL SELECT topic_partition, topic_offset, _key, 'unit_price_null' FROM w WHERE unit_price IS NULL
UNION ALL SELECT topic_partition, topic_offset, _key, 'total_amount_null' FROM w WHERE total_amount IS NULL
UNION ALL SELECT topic_partition, topic_offset, _key, 'order_status_length' FROM w WHERE length(order_status) > 20
"""

ORDER_DEFAULTS_SQL = f"""
WITH {ORDERS_TOPIC_CTE}
SELECT topic_partition, topic_offset, _key AS order_id,
       CASE WHEN p_quantity THEN quantity ELSE 1 END AS quantity,
       CASE WHEN p_order_status THEN order_status ELSE 'PENDING' END AS order_status,
       CASE WHEN p_order_time THEN order_time ELSE TIMESTAMP '2025-04-30 23:59:59' END AS order_time,
       CASE WHEN p_updated_at THEN updated_at ELSE TIMESTAMP '2025-04-30 23:59:59' END AS updated_at
FROM dec_ods_orders WHERE _well_formed
"""

VALID_USER_RECORDS_SQL = f"""
WITH {USERS_TOPIC_CTE}
SELECT topic_partition, topic_offset, user_id, city FROM dec_ods_users
WHERE _well_formed AND user_id IS NOT NULL
"""

TOPIC_USERS_CURRENT_SQL = f"""
WITH {USERS_TOPIC_CTE},
l AS (SELECT *, row_number() OVER (PARTITION BY _key ORDER BY topic_offset DESC, topic_partition DESC) AS _rn
      FROM dec_ods_users WHERE _tombstone OR _well_formed)
SELECT _key AS user_id, username, email, phone, city, register_time, updated_at
FROM l WHERE _rn = 1 AND NOT _tombstone
"""

_LATEST_TOPIC_ORDERS = f"""
WITH {ORDERS_TOPIC_CTE}, {USERS_TOPIC_CTE},
lo AS (SELECT *, row_number() OVER (PARTITION BY _key ORDER BY topic_offset DESC, topic_partition DESC) AS _rn
       FROM dec_ods_orders WHERE _tombstone OR _well_formed),
o AS (SELECT * REPLACE (_key AS order_id) FROM lo
      WHERE _rn = 1 AND NOT _tombstone AND user_id IS NOT NULL AND total_amount IS NOT NULL AND total_amount > 0),
lu AS (SELECT *, row_number() OVER (PARTITION BY _key ORDER BY topic_offset DESC, topic_partition DESC) AS _rn
       FROM dec_ods_users WHERE _tombstone OR _well_formed),
u AS (SELECT _key AS user_id, username, email, phone, city, register_time FROM lu WHERE _rn = 1 AND NOT _tombstone)
"""

CATEGORY_NORMALIZED_SQL = ("CASE product_category WHEN '电子产品' THEN 'ELECTRONICS' WHEN '服装鞋帽' THEN 'CLOTHING' "
                           "WHEN '家居用品' THEN 'HOME' WHEN '办公用品' THEN 'OFFICE' ELSE 'OTHER' END")
STATUS_DESC_SQL = ("CASE order_status WHEN 'PENDING' THEN '待处理' WHEN 'COMPLETED' THEN '已完成' "
                   "WHEN 'SHIPPED' THEN '已发货' WHEN 'CANCELLED' THEN '已取消' ELSE '未知状态' END")
CITY_TIER_SQL = ("CASE WHEN u.city IN ('北京', '上海', '广州', '深圳') THEN '一线城市' "
                 "WHEN u.city IN ('杭州', '南京', '武汉', '成都', '重庆') THEN '新一线城市' "
                 "WHEN u.city IS NOT NULL THEN '其他城市' ELSE '未知' END")

TOPIC_ORDERS_DWD_SQL = _LATEST_TOPIC_ORDERS + f"""
SELECT order_id, user_id, trim(product_name, ' ') AS product_name, product_category,
       {CATEGORY_NORMALIZED_SQL} AS product_category_normalized,
       quantity, unit_price, total_amount, '¥' || CAST(total_amount AS VARCHAR) AS total_amount_yuan,
       order_status, {STATUS_DESC_SQL} AS order_status_desc, order_time,
       strftime(order_time, '%Y-%m-%d') AS order_date, CAST(hour(order_time) AS INTEGER) AS order_hour,
       updated_at, TIMESTAMP '2025-04-30 23:59:59' AS etl_time
FROM o
"""

TOPIC_ORDERS_WIDE_SQL = _LATEST_TOPIC_ORDERS + f"""
SELECT o.order_id, o.user_id, coalesce(u.username, 'Unknown User') AS username,
       coalesce(u.email, 'unknown@example.com') AS email, coalesce(u.phone, '00000000000') AS phone,
       coalesce(u.city, 'Unknown City') AS city, trim(o.product_name, ' ') AS product_name,
       o.product_category, {CATEGORY_NORMALIZED_SQL} AS product_category_normalized,
       o.quantity, o.unit_price, o.total_amount, '¥' || CAST(o.total_amount AS VARCHAR) AS total_amount_yuan,
       o.order_status, {STATUS_DESC_SQL} AS order_status_desc, o.order_time,
       strftime(o.order_time, '%Y-%m-%d') AS order_date, CAST(hour(o.order_time) AS INTEGER) AS order_hour,
       u.register_time AS user_register_time, {CITY_TIER_SQL} AS user_city_tier,
       TIMESTAMP '2025-04-30 23:59:59' AS join_time
FROM o LEFT JOIN u ON o.user_id = u.user_id
"""

TOPIC_JSON_ROUNDTRIP_SQL = f"""
SELECT order_id, user_id, product_name, product_category, quantity, unit_price, total_amount, order_status,
       date_trunc('millisecond', order_time) AS order_time, date_trunc('millisecond', updated_at) AS updated_at,
       _seq, date_trunc('millisecond', _ts) AS _ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn FROM order_cdc)
WHERE _rn = 1 AND _op <> 'd'
"""


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.topic_messages(spark, tables_dir)


def topic_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside raw records that cannot be decoded, in a quarantine folder."""
    return materialize(spark, topics.quarantine(_messages(spark, tables_dir)), "topic_quarantine")


def order_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order record's violations of the source table's rules, written beside the load."""
    records = topics.well_formed_records(_messages(spark, tables_dir), S.TOPIC_ORDERS)
    report = quality.violations(records.withColumnRenamed("order_id", "_value_order_id")
                                .withColumnRenamed("_key", "order_id"),
                                ["topic_partition", "topic_offset", "order_id"],
                                S.ORDER_NOT_NULL, S.ORDER_LENGTH_LIMITS, rule_order=ORDER_RULES)
    return materialize(spark, report, "order_violations")


def fill_order_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order records with the source table's defaults applied to omitted columns."""
    records = topics.well_formed_records(_messages(spark, tables_dir), S.TOPIC_ORDERS, with_presence=True)
    now = rules.ts_literal(AS_OF)
    filled = changelog.fill_defaults(
        records, {**ORDER_DEFAULTS, "order_time": now, "updated_at": now},
        {c: "_present_" + c for c in ("quantity", "order_status", "order_time", "updated_at")})
    return filled.select("topic_partition", "topic_offset", F.col("_key").alias("order_id"),
                         "quantity", "order_status", "order_time", "updated_at")


def valid_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw user records carrying a user id."""
    records = topics.well_formed_records(_messages(spark, tables_dir), S.TOPIC_USERS)
    return layers.valid_users(records).select("topic_partition", "topic_offset", "user_id", "city")


def topic_users_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users from the raw users topic: latest record per key, tombstones deleting."""
    return topics.latest_records(_messages(spark, tables_dir), S.TOPIC_USERS).select(*S.USER_COLUMNS)


def topic_orders_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders from the raw orders topic: latest record per key, tombstones deleting."""
    return topics.latest_records(_messages(spark, tables_dir), S.TOPIC_ORDERS).select(*S.ORDER_COLUMNS)


def topic_orders_dwd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail-layer orders cleaned from the raw orders topic, written as the DWD orders log.

    Malformed order records are set aside in a quarantine folder beside it;
    the cleaning continues past them.
    """
    messages = _messages(spark, tables_dir)
    malformed = topics.quarantine(messages.where(F.col("topic") == S.TOPIC_ORDERS))
    materialize(spark, malformed, "topic_dwd_orders_quarantine")
    dwd = layers.dwd_orders(topics.latest_records(messages, S.TOPIC_ORDERS).select(*S.ORDER_COLUMNS), AS_OF)
    return materialize(spark, dwd, "topic_dwd_orders")


def topic_orders_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deployed join on the raw topics: latest valid order per key with its latest user."""
    return layers.orders_wide(topic_orders_current(spark, tables_dir),
                              topic_users_current(spark, tables_dir), AS_OF)


def topic_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode current orders as topic JSON and decode them back.

    The result equals the input except that times lose their sub-millisecond part.
    """
    current = changelog.current_state(order_changes(spark, tables_dir), S.ORDER_KEY)
    cols = S.ORDER_COLUMNS + ["_seq", "_ts"]
    schema = T.StructType(S.ORDER_FIELDS + [f for f in S.ORDER_CHANGES.fields if f.name in ("_seq", "_ts")])
    encoded = current.select(json_codec.encode(*cols).alias("value"))
    decoded = encoded.select(json_codec.decode_exact("value", schema).alias("r"))
    return decoded.select("r.*")
