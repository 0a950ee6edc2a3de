"""Constraint checks: report each violated rule instead of rejecting the load.

The source database would reject a row that breaks ``NOT NULL`` or a
``VARCHAR(n)`` limit.  These checks keep loading and list every (record,
rule) pair instead, in one pass over the input and with no shuffle: the
broken rules of a row are collected into an array and exploded.  Lengths
count Unicode characters, spaces included; a NULL breaks only a null rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rule_checks(not_null: list[str], limits: dict[str, int]) -> list:
    """(condition, rule name, offending value) per rule; a NULL breaks only its null rule."""
    checks = []
    for col in not_null:
        value = F.lit(None).cast("string")
        checks.append((F.col(col).isNull(), f"{col}_null", value))
    for col, limit in limits.items():
        checks.append((F.length(F.col(col)) > limit, f"{col}_length", F.col(col).cast("string")))
    return checks


def broken_rules(checks: list) -> Column:
    """The (rule, value) pairs of a row's checks that hold, as one array; empty for a row without fault."""
    fields = [F.when(cond, F.struct(F.lit(name).alias("rule"), value.alias("value"))) for cond, name, value in checks]
    return F.filter(F.array(*fields), lambda x: x.isNotNull())


def text_checks(text: Column, typed: Column, field: T.StructField) -> list:
    """(condition, rule, value) for a field given as text: it must parse as its type, and a number must fit it."""
    unusable = text.isNotNull() & typed.isNull()
    if not isinstance(field.dataType, T.DecimalType):
        return [(unusable, f"{field.name}_type", text)]
    number = text.try_cast("double").isNotNull()
    return [(unusable & ~number, f"{field.name}_type", text), (unusable & number, f"{field.name}_range", text)]


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """``key, rows`` of each key that several rows have; partial counts cross the shuffle, not the rows."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def violations(rows: DataFrame, id_cols: list[str], not_null: list[str], limits: dict[str, int],
               with_value: bool = False, rule_order: list[str] | None = None) -> DataFrame:
    """One row per (row, broken rule): ``id_cols``, ``rule`` and optionally ``value``."""
    checks = rule_checks(not_null, limits)
    if rule_order:
        checks.sort(key=lambda c: rule_order.index(c[1]))
    out = rows.select(*id_cols, F.explode(broken_rules(checks)).alias("_v"))
    cols = [*id_cols, F.col("_v.rule").alias("rule")]
    if with_value:
        cols.append(F.col("_v.value").alias("value"))
    return out.select(*cols)
