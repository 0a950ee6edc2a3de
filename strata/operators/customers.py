"""Operators about the shop's customers: erasing their data, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import rules
from strata.operators import changelog


def deleted_users(user_changes: DataFrame) -> DataFrame:
    """Ids of the users whose last change is a delete; a user inserted again isn't among them."""
    latest = changelog.latest_by_key(user_changes.select(S.USER_KEY, "_op", "_seq"), S.USER_KEY)
    return latest.where("_op = 'd'").select(S.USER_KEY)


def _erased(rows: DataFrame, users: DataFrame, values: dict) -> DataFrame:
    """``rows`` with ``values`` in the given columns where the row belongs to one of ``users``."""
    marked = rows.join(users.select(S.USER_KEY, F.lit(True).alias("_erase")), S.USER_KEY, "left")
    return marked.select(*[F.when(F.col("_erase"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                           for c in rows.columns])


def erase_from_serving(serving: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """The serving table with erased users shown like missing ones; orders and amounts stay."""
    unknown = {field: F.lit(text) for field, text in rules.USER_DEFAULTS.items()}
    return _erased(serving, users, unknown | {"user_register_time": F.lit(None), "updated_at": rules.ts_literal(as_of)})


def erase_from_changes(user_changes: DataFrame, users: DataFrame) -> DataFrame:
    """The users change log without personal data in any version of the erased users.

    Keys, positions and operations stay, so current state and deletes are still
    rebuilt from it.  The name may not be NULL and becomes the default one.
    """
    gone = dict.fromkeys(["email", "phone", "city", "register_time"], F.lit(None))
    return _erased(user_changes, users, gone | {"username": F.lit(rules.USER_DEFAULTS["username"])})


def buyer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: who bought again, and for how much.

    Orders without a time or a positive amount don't count.  They are added up per
    buyer and month first, so a large account is a few rows in every later step.
    """
    month = F.year("order_time") * 12 + F.month("order_time") - 1
    monthly = (orders.where("total_amount > 0 and order_time is not null").groupBy(S.USER_KEY, month.alias("_month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")))
    first = F.min("_month").over(Window.partitionBy(S.USER_KEY))
    cohorts = (monthly.withColumn("_first", first).groupBy("_first", (F.col("_month") - F.col("_first")).alias("months_later"))
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")))
    # Everyone buys in the month of their first purchase. A cohort has one row a month here.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("_first"))
    return cohorts.withColumn("cohort_buyers", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1).alias("cohort_month"),
        "months_later", "cohort_buyers", "buyers", "orders", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        (F.col("buyers") / F.col("cohort_buyers")).alias("retention"))
