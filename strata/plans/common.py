"""Shared inputs and parameters of the warehouse jobs.

Every job is a function ``job(spark, tables_dir) -> DataFrame`` reading the
input tables from ``tables_dir``.  Jobs that materialise a layer write it to
a fresh folder under the session's shared work folder and return the table
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas as S
from strata.operators import changelog, layers
from strata.session import new_run_dir
from strata.sources import tables

# The clock of the warehouse's reports: the end of the captured period.
AS_OF = "2025-04-30 23:59:59"


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.order_changes(spark, tables_dir)


def user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.user_changes(spark, tables_dir)


def _pruned(changes: DataFrame, key: str, columns: list[str] | None) -> DataFrame:
    """Keep only ``columns`` (plus key and change metadata) before the last-change-wins step.

    The step packs the row into one struct, which hides unused columns from
    Catalyst's pruning; selecting first keeps them out of the Parquet scan.
    """
    if not columns:
        return changes
    return changes.select(*dict.fromkeys([key, *columns, "_op", "_seq"]))


def current_orders(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current orders: last change per order wins, deletes remove the order (10 columns, _seq, _ts).

    With ``columns``, only those columns (and the key and ``_seq``) are read.
    """
    return changelog.current_state(_pruned(order_changes(spark, tables_dir), S.ORDER_KEY, columns), S.ORDER_KEY)


def current_users(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current users: last change per user wins, deletes remove the user (7 columns, _seq, _ts)."""
    return changelog.current_state(_pruned(user_changes(spark, tables_dir), S.USER_KEY, columns), S.USER_KEY)


def current_valid_orders(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current orders the cleaning layer accepts (a user and a positive amount)."""
    if columns:
        columns = [*columns, "user_id", "total_amount"]
    return layers.valid_orders(current_orders(spark, tables_dir, columns))


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder for ``job`` and return the stored table."""
    path = new_run_dir(spark, job)
    tables.write_parquet(df, path, mode="overwrite")
    return spark.read.parquet(path)
