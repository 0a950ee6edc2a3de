"""Restore a source table from its raw topic under the table's declared rules.

A load into the source database would fill omitted columns with their defaults
and reject rows that break a rule.  The restore does both in one pass over the
topic: every record is parsed once and stored with the rules that it breaks,
and the table, the list of rejected records and the key check read that.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import json_codec, rules
from strata.operators import changelog, quality
from strata.plans.common import AS_OF
from strata.plans.topic_jobs import ORDER_DEFAULTS, ORDERS_TOPIC_CTE
from strata.session import new_run_dir
from strata.sources import tables

# The latest tombstone or accepted record of each order decides.
RESTORED_ORDERS_SQL = f"""
WITH {ORDERS_TOPIC_CTE},
filled AS (
  SELECT * REPLACE (CASE WHEN p_quantity THEN quantity ELSE 1 END AS quantity,
                    CASE WHEN p_order_status THEN order_status ELSE 'PENDING' END AS order_status,
                    CASE WHEN p_order_time THEN order_time ELSE TIMESTAMP '2025-04-30 23:59:59' END AS order_time,
                    CASE WHEN p_updated_at THEN updated_at ELSE TIMESTAMP '2025-04-30 23:59:59' END AS updated_at)
  FROM dec_ods_orders WHERE _tombstone OR _well_formed),
usable AS (
  SELECT *, row_number() OVER (PARTITION BY _key ORDER BY topic_offset DESC, topic_partition DESC) AS _rn FROM filled
  WHERE _tombstone OR (user_id IS NOT NULL AND product_name IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
        AND total_amount IS NOT NULL AND length(product_name) <= 200 AND coalesce(length(product_category) <= 100, true)
        AND coalesce(length(order_status) <= 20, true)))
SELECT _key AS order_id, user_id, product_name, product_category, quantity, unit_price, total_amount, order_status,
       order_time, updated_at
FROM usable WHERE _rn = 1 AND NOT _tombstone
"""

_POSITION = ["topic_partition", "topic_offset"]


class RestoredTable(NamedTuple):
    """``table``: the restored rows; ``rejected``: each refused record with every rule that it breaks."""

    table: DataFrame
    rejected: DataFrame


def judged_orders(messages: DataFrame, as_of: str) -> DataFrame:
    """Order records with the table's defaults filled in and ``_broken``, the rules that each breaks.

    A field that the record omits takes its default, or NULL without one; a JSON
    null stays NULL.  Tombstones break no rule.
    """
    names = [f.name for f in S.ORDER_FIELDS if f.name != S.ORDER_KEY]
    keep = [*_POSITION, json_codec.key_id("msg_key", S.ORDER_KEY).alias(S.ORDER_KEY)]
    parsed = json_codec.with_parsed(messages.where(F.col("topic") == S.TOPIC_ORDERS), "msg_value", names, keep)
    fields = [f for f in S.ORDER_FIELDS if f.name != S.ORDER_KEY]
    typed = json_codec.typed_fields(fields)
    texts = {f.name: F.col(f"{json_codec.PARSED}.{f.name}") for f in fields}
    unreadable = [(~json_codec.object_ok(), "not_an_object", F.lit(None).cast("string"))]
    unreadable += [check for f in fields for check in quality.text_checks(texts[f.name], typed[f.name], f)]
    rows = parsed.select(*_POSITION, S.ORDER_KEY, "_tombstone", *[typed[n].alias(n) for n in names],
                         *[F.coalesce(typed["_present_" + n], F.lit(False)).alias("_present_" + n) for n in names],
                         quality.broken_rules(unreadable).alias("_unreadable"))
    now = rules.ts_literal(as_of)
    defaults = {**ORDER_DEFAULTS, "order_time": now, "updated_at": now}
    filled = changelog.fill_defaults(rows, defaults, {c: "_present_" + c for c in defaults})
    # A field that doesn't parse is no missing one, and nothing more is known of a record that isn't an object.
    declared = quality.broken_rules(quality.rule_checks([S.ORDER_KEY, *S.ORDER_NOT_NULL], S.ORDER_LENGTH_LIMITS))
    misread = F.transform("_unreadable", lambda x: F.regexp_replace(x["rule"], "_(type|range)$", "_null"))
    declared = F.filter(declared, lambda x: ~F.array_contains(misread, x["rule"]) & ~F.array_contains(misread, "not_an_object"))
    broken = F.when(F.col("_tombstone"), F.slice("_unreadable", 1, 0)).otherwise(F.concat("_unreadable", declared))
    return filled.select(*_POSITION, *S.ORDER_COLUMNS, "_tombstone", broken.alias("_broken"))


def restore_orders(spark: SparkSession, messages: DataFrame, path: str, as_of: str = AS_OF) -> RestoredTable:
    """Restore the orders table under ``path/table``; list refused records under ``path/rejected``.

    Per order, the latest tombstone or accepted record decides, by offset, then by
    partition: a refused record leaves the one before it in force.
    """
    tables.write_parquet(judged_orders(messages, as_of), f"{path}/judged")
    judged = spark.read.parquet(f"{path}/judged")
    values = [c for c in S.ORDER_COLUMNS if c != S.ORDER_KEY]
    latest = judged.where(F.size("_broken") == 0).groupBy(S.ORDER_KEY).agg(
        F.max_by(F.struct(*values, "_tombstone"), F.struct("topic_offset", "topic_partition")).alias("r"))
    tables.write_parquet(latest.where("not r._tombstone").select(S.ORDER_KEY, *[f"r.{c}" for c in values]), f"{path}/table")
    rejected = judged.select(*_POSITION, S.ORDER_KEY, F.explode("_broken").alias("b")).select(*_POSITION, S.ORDER_KEY, "b.rule", "b.value")
    tables.write_parquet(rejected, f"{path}/rejected")
    restored = RestoredTable(spark.read.parquet(f"{path}/table"), spark.read.parquet(f"{path}/rejected"))
    repeated = quality.duplicate_keys(restored.table, S.ORDER_KEY).first()
    if repeated:
        raise ValueError(f"restored table breaks its primary key: order {repeated[0]} has {repeated[1]} rows")
    return restored


def restore_orders_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table restored from its raw topic: defaults filled in, records that break a rule set aside."""
    return restore_orders(spark, tables.topic_messages(spark, tables_dir), new_run_dir(spark, "restore_orders_table")).table
