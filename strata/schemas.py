"""Schemas, keys and column lists of the warehouse tables, declared once."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
TS = T.TimestampNTZType()

ORDER_KEY = "order_id"
USER_KEY = "user_id"

# The source `orders` table, in declared order.
ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_time", TS),
    T.StructField("updated_at", TS),
]

# The source `users` table, in declared order.
USER_FIELDS = [
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("register_time", TS),
    T.StructField("updated_at", TS),
]

# A change row is the entity's columns plus the operation, log position and commit time.
CHANGE_FIELDS = [
    T.StructField("_op", T.StringType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("_ts", TS),
]

ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]
USER_COLUMNS = [f.name for f in USER_FIELDS]

ORDERS = T.StructType(ORDER_FIELDS)
USERS = T.StructType(USER_FIELDS)
ORDER_CHANGES = T.StructType(ORDER_FIELDS + CHANGE_FIELDS)
USER_CHANGES = T.StructType(USER_FIELDS + CHANGE_FIELDS)

# Raw records of the ODS upsert topics, with Kafka's column layout.
TOPIC_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_time", TS),
])

SERVING_COLUMNS = [
    "order_id", "user_id", "username", "email", "phone", "city", "product_name",
    "product_category", "quantity", "unit_price", "total_amount", "order_status",
    "order_time", "user_register_time", "processed_time", "updated_at",
]

SERVING = T.StructType(
    [f for f in ORDER_FIELDS if f.name in ("order_id", "user_id")]
    + [T.StructField(c, T.StringType()) for c in ("username", "email", "phone", "city")]
    + [f for f in ORDER_FIELDS if f.name not in ("order_id", "user_id", "updated_at")]
    + [T.StructField(c, TS) for c in ("user_register_time", "processed_time", "updated_at")]
)

# Declared column limits of the source tables (characters), checked by the
# constraint reports.
ORDER_LENGTH_LIMITS = {"product_name": 200, "product_category": 100, "order_status": 20}
USER_LENGTH_LIMITS = {"username": 100, "email": 200, "phone": 20, "city": 50}
ORDER_NOT_NULL = ["user_id", "product_name", "quantity", "unit_price", "total_amount"]
USER_NOT_NULL = ["username"]

TOPIC_ORDERS = "ods_orders"
TOPIC_USERS = "ods_users"
