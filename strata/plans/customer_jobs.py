"""Jobs about the shop's customers: erasure of deleted users' personal data, and retention of buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import customers
from strata.plans.common import AS_OF, current_orders, materialize, user_changes
from strata.sources import tables

_ERASED = """
erased AS (SELECT user_id FROM (SELECT DISTINCT user_id, _seq, _op FROM user_cdc)
           GROUP BY user_id HAVING arg_max(_op, _seq) = 'd')"""

ERASED_SERVING_SQL = f"""
WITH {_ERASED}
SELECT s.* REPLACE (
    CASE WHEN e.user_id IS NULL THEN username ELSE 'Unknown User' END AS username,
    CASE WHEN e.user_id IS NULL THEN email ELSE 'unknown@example.com' END AS email,
    CASE WHEN e.user_id IS NULL THEN phone ELSE '00000000000' END AS phone,
    CASE WHEN e.user_id IS NULL THEN city ELSE 'Unknown City' END AS city,
    CASE WHEN e.user_id IS NULL THEN user_register_time END AS user_register_time,
    CASE WHEN e.user_id IS NULL THEN updated_at ELSE TIMESTAMP '{AS_OF}' END AS updated_at)
FROM serving_rows s LEFT JOIN erased e ON s.user_id = e.user_id
"""

# The users change log that the erasure writes beside the serving table.
ERASED_USER_CHANGES_SQL = f"""
WITH {_ERASED}
SELECT u.* REPLACE (
    CASE WHEN e.user_id IS NULL THEN username ELSE 'Unknown User' END AS username,
    CASE WHEN e.user_id IS NULL THEN email END AS email,
    CASE WHEN e.user_id IS NULL THEN phone END AS phone,
    CASE WHEN e.user_id IS NULL THEN city END AS city,
    CASE WHEN e.user_id IS NULL THEN register_time END AS register_time)
FROM user_cdc u LEFT JOIN erased e ON u.user_id = e.user_id
"""

BUYER_RETENTION_SQL = """
WITH o AS (
  SELECT user_id, total_amount, date_trunc('month', order_time) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _seq DESC) AS _rn FROM order_cdc)
  WHERE _rn = 1 AND _op <> 'd' AND total_amount > 0 AND order_time IS NOT NULL),
first_months AS (SELECT user_id, min(month) AS cohort FROM o GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_buyers FROM first_months GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       cohort_buyers, count(DISTINCT user_id) AS buyers, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT user_id) / cohort_buyers AS retention
FROM o JOIN first_months USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_buyers
"""


def erased_tables(spark: SparkSession, serving: DataFrame, changes: DataFrame, as_of=AS_OF) -> tuple[DataFrame, DataFrame]:
    """Write the serving table and the users change log without deleted users' personal data, and return both."""
    erased = materialize(spark, customers.deleted_users(changes), "erased_users")
    return (materialize(spark, customers.erase_from_serving(serving, erased, as_of), "erased_serving"),
            materialize(spark, customers.erase_from_changes(changes, erased), "erased_user_changes"))


def erase_deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table without the personal data of users deleted at the source; their change history is rewritten too."""
    return erased_tables(spark, tables.serving_rows(spark, tables_dir), user_changes(spark, tables_dir))[0]


def buyer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention: how many buyers of each first-purchase month buy again later, and what they spend."""
    return customers.buyer_retention(current_orders(spark, tables_dir, ["user_id", "total_amount", "order_time"]))
