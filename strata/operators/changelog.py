"""Changelog and keyed-table operators.

A change row is the entity's columns plus ``_op`` ('r' snapshot, 'c' insert,
'u' update, 'd' delete), ``_seq`` (strictly increasing per key) and ``_ts``
(commit time).  The current state is the row with the greatest ``_seq`` per
key unless it is a delete.  ``updated_at`` never orders changes: it is the
transaction start, can tie, and does not advance on a delete.

The same change may be delivered more than once (identical rows) and out of
order; every operator here gives the same result for any order and any number
of repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import rules


def distinct_changes(changes: DataFrame, keys: list[str] | str, seq: str = "_seq") -> DataFrame:
    """One row per change (key, ``_seq``): repeated deliveries are identical rows and count once.

    Identical rows are dropped with ``distinct``, a hash aggregation on the
    whole row that removes copies on each task before the shuffle.  The
    change logs guarantee that rows equal in key and ``_seq`` are copies.
    """
    return changes.distinct()


def latest_by_key(changes: DataFrame, keys: list[str] | str, seq: str = "_seq") -> DataFrame:
    """The row with the greatest ``seq`` per key, deletes included (all columns kept).

    A grouped ``max_by`` aggregates partially on each task before the shuffle,
    so only one row per key and task crosses the network.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(seq)).alias("_last"))
    return latest.select(*[F.col(c) if c in keys else F.col("_last." + c).alias(c)
                           for c in changes.columns])


def apply_deletes(latest: DataFrame, op: str = "_op") -> DataFrame:
    """Remove keys whose last change is a delete; must run after :func:`latest_by_key`."""
    return latest.where(F.col(op) != "d").drop(op)


def current_state(changes: DataFrame, keys: list[str] | str) -> DataFrame:
    """Current table from a change log: last change per key wins, deletes remove the key."""
    return apply_deletes(latest_by_key(changes, keys))


def replicate(changes: DataFrame, columns: list[str]) -> DataFrame:
    """ODS copy of a change log: the source columns unchanged, with the change metadata."""
    return changes.select(*columns, "_op", "_seq", "_ts")


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str] | str) -> DataFrame:
    """Apply a batch of changes to a current-state table by key.

    Per key, the batch's last change replaces the row ('r', 'c', 'u') or
    removes it ('d'); keys absent from the table are inserted; rows of
    unchanged keys stay.  Only the changed keys are shuffled against the
    table (an anti-join), and applying the same batch twice changes nothing
    because the stored row of a changed key is always replaced.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    last = latest_by_key(changes, keys)
    kept = table.join(last.select(*keys), keys, "left_anti")
    return kept.unionByName(apply_deletes(last).select(*table.columns))


def touch_updated_at(changes: DataFrame, op: str = "_op", ts: str = "_ts") -> DataFrame:
    """Re-stamp ``updated_at`` on updates with the commit time, as the source trigger does.

    Inserts, snapshot rows and deletes keep their own ``updated_at``.
    """
    return changes.withColumn(
        "updated_at", F.when(F.col(op) == "u", F.col(ts)).otherwise(F.col("updated_at")))


def compact(changes: DataFrame, keys: list[str] | str) -> DataFrame:
    """Discard superseded versions: the last change per key, delete markers kept.

    Current state computed from the result equals that of the full log, and a
    late older change still cannot revive a deleted key.
    """
    return latest_by_key(changes, keys)


def retain(changes: DataFrame, keys: list[str] | str, cutoff, ts: str = "_ts") -> DataFrame:
    """Trim a change history to changes at or after ``cutoff``.

    For each key, its last change before the cutoff (deletes included) is kept
    too, so the current state rebuilt from the result is unchanged.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cut = rules.ts_literal(cutoff)
    recent = changes.where(F.col(ts) >= cut)
    older = latest_by_key(changes.where(F.col(ts) < cut), keys)
    return distinct_changes(recent, keys).unionByName(older)


def table_as_of(changes: DataFrame, keys: list[str] | str, moment, ts: str = "_ts") -> DataFrame:
    """The table as it stood at ``moment``: changes committed up to then, last per key."""
    return current_state(changes.where(F.col(ts) <= rules.ts_literal(moment)), keys)


def changes_between(changes: DataFrame, keys: list[str] | str, start, end, ts: str = "_ts") -> DataFrame:
    """Every distinct change committed in ``[start, end)``: an incremental read of the table."""
    window = (F.col(ts) >= rules.ts_literal(start)) & (F.col(ts) < rules.ts_literal(end))
    return distinct_changes(changes.where(window), keys)


def fill_defaults(rows: DataFrame, defaults: dict[str, object], present: dict[str, str]) -> DataFrame:
    """Apply column defaults to records that omit a column.

    ``present`` maps a column to a boolean column telling whether the record
    named it.  An omitted column takes its default; a column given as NULL
    stays NULL, as a database column default behaves.
    """
    out = rows
    for col, default in defaults.items():
        value = default if isinstance(default, Column) else F.lit(default)
        out = out.withColumn(col, F.when(F.col(present[col]), F.col(col))
                             .otherwise(value.cast(rows.schema[col].dataType)))
    return out
