"""Jobs over the source change logs: current state, merges, compaction, retention,
time travel, incremental reads, trigger emulation and constraint reports.

Each ``*_SQL`` constant states in DuckDB SQL what the job beside it returns,
over views named after the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import rules
from strata.operators import changelog, layers, quality
from strata.plans.common import AS_OF, materialize, order_changes, user_changes

MERGE_CUTOFF = "2025-04-01 00:00:00"
ORDER_RETENTION_DAYS = 7
USER_RETENTION_DAYS = 30
AS_OF_MOMENT = "2025-04-01 00:00:00"
CHANGES_FROM = "2025-04-10 00:00:00"
CHANGES_UNTIL = "2025-04-11 00:00:00"

_ORDER_COLS = ", ".join(S.ORDER_COLUMNS)
_USER_COLS = ", ".join(S.USER_COLUMNS)

CURRENT_ORDERS_SQL = f"""
SELECT {_ORDER_COLS}, _seq, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn FROM order_cdc)
WHERE _rn = 1 AND _op <> 'd'
"""

CURRENT_USERS_SQL = f"""
SELECT {_USER_COLS}, _seq, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) AS _rn FROM user_cdc)
WHERE _rn = 1 AND _op <> 'd'
"""

MERGED_ORDERS_SQL = CURRENT_ORDERS_SQL

COMPACTED_ORDER_LOG_SQL = f"""
SELECT {_ORDER_COLS}, _op, _seq, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn FROM order_cdc)
WHERE _rn = 1
"""

RETAINED_ORDER_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_cdc)
SELECT {_ORDER_COLS}, _op, _seq, _ts FROM d WHERE _ts >= TIMESTAMP '2025-04-23 23:59:59'
UNION ALL
SELECT {_ORDER_COLS}, _op, _seq, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn
      FROM d WHERE _ts < TIMESTAMP '2025-04-23 23:59:59')
WHERE _rn = 1
"""

RETAINED_USER_LOG_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM user_cdc)
SELECT {_USER_COLS}, _op, _seq, _ts FROM d WHERE _ts >= TIMESTAMP '2025-03-31 23:59:59'
UNION ALL
SELECT {_USER_COLS}, _op, _seq, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) AS _rn
      FROM d WHERE _ts < TIMESTAMP '2025-03-31 23:59:59')
WHERE _rn = 1
"""

ORDERS_AS_OF_SQL = f"""
SELECT {_ORDER_COLS}, _seq, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn
      FROM order_cdc WHERE _ts <= TIMESTAMP '2025-04-01 00:00:00')
WHERE _rn = 1 AND _op <> 'd'
"""

ORDER_CHANGES_BETWEEN_SQL = f"""
SELECT DISTINCT {_ORDER_COLS}, _op, _seq, _ts FROM order_cdc
WHERE _ts >= TIMESTAMP '2025-04-10 00:00:00' AND _ts < TIMESTAMP '2025-04-11 00:00:00'
"""

USERS_AS_OF_SQL = f"""
SELECT {_USER_COLS}, _seq, _ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) AS _rn
      FROM user_cdc WHERE _ts <= TIMESTAMP '2025-04-01 00:00:00')
WHERE _rn = 1 AND _op <> 'd'
"""

USER_CHANGES_BETWEEN_SQL = f"""
SELECT DISTINCT {_USER_COLS}, _op, _seq, _ts FROM user_cdc
WHERE _ts >= TIMESTAMP '2025-04-10 00:00:00' AND _ts < TIMESTAMP '2025-04-11 00:00:00'
"""

TOUCHED_UPDATED_AT_SQL = """
SELECT DISTINCT order_id, _seq, _op, CASE WHEN _op = 'u' THEN _ts ELSE updated_at END AS updated_at
FROM order_cdc
"""

VALID_ORDER_CHANGES_SQL = """
SELECT DISTINCT order_id, _seq, _op, user_id, total_amount FROM order_cdc
WHERE _op <> 'd' AND user_id IS NOT NULL AND total_amount IS NOT NULL AND total_amount > 0
"""

USER_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT user_id, _seq, username, email, phone, city FROM user_cdc)
SELECT user_id, _seq, 'username_null' AS rule, CAST(NULL AS VARCHAR) AS value FROM d WHERE username IS NULL
UNION ALL SELECT user_id, _seq, 'username_length', username FROM d WHERE length(username) > 100
UNION ALL SELECT user_id, _seq, 'email_length', email FROM d WHERE length(email) > 200
UNION ALL SELECT user_id, _seq, 'phone_length', phone FROM d WHERE length(phone) > 20
UNION ALL SELECT user_id, _seq, 'city_length', city FROM d WHERE length(city) > 50
"""


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of the orders table rebuilt from its change log."""
    return changelog.current_state(order_changes(spark, tables_dir), S.ORDER_KEY)


def current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of the users table rebuilt from its change log."""
    return changelog.current_state(user_changes(spark, tables_dir), S.USER_KEY)


def merge_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the changes committed from the cutoff on to the stored table as it was before.

    The base table is written first; the merged table goes to a new folder,
    never over the one being read.
    """
    changes = order_changes(spark, tables_dir)
    cut = rules.ts_literal(MERGE_CUTOFF)
    base = changelog.current_state(changes.where(F.col("_ts") < cut), S.ORDER_KEY)
    stored = materialize(spark, base, "orders_base")
    merged = changelog.apply_changes(stored, changes.where(F.col("_ts") >= cut), S.ORDER_KEY)
    return materialize(spark, merged, "orders_merged")


def compact_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the orders change log to its last change per key, delete markers kept."""
    return materialize(spark, changelog.compact(order_changes(spark, tables_dir), S.ORDER_KEY),
                       "order_log_compacted")


def retention_cutoff(days: int, as_of: str = AS_OF) -> F.Column:
    return rules.ts_literal(as_of) - F.expr(f"INTERVAL {days} DAYS")


def retain_order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim the orders history to its 7-day window, keeping each key's last earlier change."""
    kept = changelog.retain(order_changes(spark, tables_dir), S.ORDER_KEY,
                            retention_cutoff(ORDER_RETENTION_DAYS))
    return materialize(spark, kept, "order_log_retained")


def retain_user_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim the users history to its 30-day window, keeping each key's last earlier change."""
    kept = changelog.retain(user_changes(spark, tables_dir), S.USER_KEY,
                            retention_cutoff(USER_RETENTION_DAYS))
    return materialize(spark, kept, "user_log_retained")


def orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table as it stood at a past moment."""
    return changelog.table_as_of(order_changes(spark, tables_dir), S.ORDER_KEY, AS_OF_MOMENT)


def order_changes_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order change committed in a one-day range."""
    return changelog.changes_between(order_changes(spark, tables_dir), S.ORDER_KEY,
                                     CHANGES_FROM, CHANGES_UNTIL)


def users_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table as it stood at a past moment, e.g. to join orders with the user of that time."""
    return changelog.table_as_of(user_changes(spark, tables_dir), S.USER_KEY, AS_OF_MOMENT)


def user_changes_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct user change committed in a one-day range: an incremental read of users."""
    return changelog.changes_between(user_changes(spark, tables_dir), S.USER_KEY, CHANGES_FROM, CHANGES_UNTIL)


def touch_updated_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``updated_at`` of each distinct change as the source's update trigger stamps it."""
    changes = order_changes(spark, tables_dir).select("order_id", "_seq", "_op", "_ts", "updated_at")
    return changelog.touch_updated_at(changelog.distinct_changes(changes, S.ORDER_KEY)).drop("_ts")


def valid_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order changes the cleaning layer accepts (not deletes)."""
    changes = order_changes(spark, tables_dir).select("order_id", "_seq", "_op", "user_id", "total_amount")
    return changelog.distinct_changes(layers.valid_orders(changes.where(F.col("_op") != "d")), S.ORDER_KEY)


def user_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured user version's violations of the users table's declared rules."""
    versions = changelog.distinct_changes(user_changes(spark, tables_dir), S.USER_KEY)
    return quality.violations(versions, ["user_id", "_seq"], S.USER_NOT_NULL, S.USER_LENGTH_LIMITS,
                              with_value=True)


