"""Change rows from a database's change events.

A change-data-capture connector emits one JSON event per row change with the
row image before and after it, an operation code and a commit time, for
example ``{"before": null, "after": {...}, "op": "c", "ts_ms": 1735689600000,
"source": {"lsn": 42}}``.  The initial snapshot is read as rows tagged 'r'.
This module turns both into the warehouse's change rows: the entity's
columns plus ``_op``, ``_seq`` (the log position) and ``_ts`` (commit time).
A delete carries its before image.  Connectors that also send ``ts_us`` keep
commit times to the microsecond.  Events that can't be decoded carry the
reason, so a job can set them aside (:func:`decode_events`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import json_codec


_CORRUPT = "_corrupt_record"
PROBLEM = "_problem"


def envelope_schema(row: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("source", T.StructType([T.StructField("lsn", T.LongType())])),
        T.StructField(_CORRUPT, T.StringType()),
    ])


def decode_events(events: DataFrame, row: T.StructType, key: str, value: str = "value") -> DataFrame:
    """Parse change events (JSON text in ``value``) into change rows of ``row``'s columns.

    Each event is parsed once.  ``value`` stays, and ``_problem`` says why an event
    can't be used; it is NULL for a good one.  Times inside a row image are
    ``yyyy-MM-dd HH:mm:ss`` with up to six decimals, or with a ``T``; ``_seq`` is
    the source log position and ``_ts`` the commit time (UTC).
    """
    parsed = events.select(F.col(value).alias(value), F.from_json(F.col(value), envelope_schema(row), {
        "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "mode": "PERMISSIVE"}).alias("e"))
    image = F.when(F.col("e.op") == "d", F.col("e.before")).otherwise(F.col("e.after"))
    micros = F.coalesce(F.col("e.ts_us"), F.col("e.ts_ms") * 1000)
    # Zoneless arithmetic from the epoch: no session time zone shifts the UTC commit time.
    commit = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(micros.cast("decimal(20,0)") / 1000000).cast("decimal(18,6)"))
    problem = (F.when(F.col("e").isNull() | F.col(f"e.{_CORRUPT}").isNotNull(), "not a change event of this table")
               .when(F.col("e.op").isNull() | ~F.col("e.op").isin("r", "c", "u", "d"), "unknown operation")
               .when(image[key].isNull(), "no row image")
               .when(F.col("e.source.lsn").isNull() | micros.isNull(), "no position or commit time"))
    return parsed.select(value, *[image[f.name].alias(f.name) for f in row.fields], F.col("e.op").alias("_op"),
                         F.col("e.source.lsn").alias("_seq"), commit.alias("_ts"), problem.alias(PROBLEM))


def from_change_events(events: DataFrame, row: T.StructType, value: str = "value") -> DataFrame:
    """The change rows of all events of ``row``'s table that can be decoded."""
    decoded = json_codec.keep_where(decode_events(events, row, row.fieldNames()[0], value).withColumn("_good", F.col(PROBLEM).isNull()), "_good")
    return decoded.drop(value, PROBLEM, "_good")


def snapshot_changes(rows: DataFrame, snapshot_time, first_seq: int = 0) -> DataFrame:
    """An initial snapshot as change rows: ``_op='r'``, positions before every live change."""
    return rows.select("*", F.lit("r").alias("_op"),
                       (F.lit(first_seq) - F.lit(1)).cast("long").alias("_seq"),
                       F.lit(str(snapshot_time)).cast("timestamp_ntz").alias("_ts"))


def cdc_source(snapshot: DataFrame, events: DataFrame, row: T.StructType, snapshot_time,
               value: str = "value") -> DataFrame:
    """Snapshot rows followed by parsed change events, as one change log."""
    return snapshot_changes(snapshot.select(*row.fieldNames()), snapshot_time).unionByName(
        from_change_events(events, row, value))
