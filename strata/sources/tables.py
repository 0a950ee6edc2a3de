"""Readers for the warehouse's input tables and a retrying Parquet writer.

Every reader takes the folder that holds the tables as an argument; tables
are stored one Parquet dataset per name (``<folder>/<name>.parquet``).
Explicit schemas keep types stable and let Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata import schemas as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of the orders source table (``order_cdc``)."""
    return read_table(spark, tables_dir, "order_cdc", S.ORDER_CHANGES)


def user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of the users source table (``user_cdc``)."""
    return read_table(spark, tables_dir, "user_cdc", S.USER_CHANGES)


def topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of the ODS upsert topics, in Kafka's column layout."""
    return read_table(spark, tables_dir, "topic_messages", S.TOPIC_MESSAGES)


def serving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dump of the serving table, one row per order."""
    return read_table(spark, tables_dir, "serving_rows", S.SERVING)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder, or an empty frame of ``schema`` if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None, retries: int = 3,
                  backoff_seconds: float = 1.0) -> None:
    """Write ``df`` to ``path``, retrying a failed attempt.

    By default an existing folder is an error.  Only a caller that owns the
    folder (one it created in this run, or a micro-batch's own folder that a
    replay rewrites) passes ``mode="overwrite"``.  A retry after a failed
    attempt overwrites what that attempt left.
    """
    attempt = 0
    while True:
        try:
            writer = df.write.mode(mode if attempt == 0 else "overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            return
        except AnalysisException as err:
            if "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err):
                raise  # someone else's folder: never retried into an overwrite
            attempt += 1
            if attempt >= retries:
                raise
            time.sleep(backoff_seconds * attempt)
        except Exception:
            attempt += 1
            if attempt >= retries:
                raise
            time.sleep(backoff_seconds * attempt)
