"""Decoding of the ODS upsert topics.

A topic record has a JSON key (``{"order_id": 7}``) and a JSON value holding
the row, or no value for a delete (a tombstone).  Later offsets of a key
supersede earlier ones.  Malformed values are set aside rather than failing
the job; see :func:`quarantine`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import json_codec

TOPIC_FIELDS = {S.TOPIC_ORDERS: S.ORDER_FIELDS, S.TOPIC_USERS: S.USER_FIELDS}
TOPIC_KEYS = {S.TOPIC_ORDERS: S.ORDER_KEY, S.TOPIC_USERS: S.USER_KEY}


def decode_topic(messages: DataFrame, topic: str, with_presence: bool = False) -> DataFrame:
    """Decode every record of one topic.

    Output: ``topic_partition``, ``topic_offset``, ``msg_time``, ``_key`` (the
    id in ``msg_key``), the typed fields of the value, and the flags
    ``_tombstone`` and ``_well_formed``; with ``with_presence`` also a
    ``_present_<field>`` flag per field (true when the object names it).
    """
    fields = TOPIC_FIELDS[topic]
    key = TOPIC_KEYS[topic]
    keep = ["topic_partition", "topic_offset", "msg_time",
            json_codec.key_id("msg_key", key).alias("_key")]
    parsed = json_codec.with_parsed(messages.where(F.col("topic") == topic), "msg_value",
                                    [f.name for f in fields], keep)
    decoded = json_codec.typed_fields(fields)
    cols = ["topic_partition", "topic_offset", "msg_time", "_key"]
    cols += [decoded[f.name].alias(f.name) for f in fields]
    if with_presence:
        cols += [decoded["_present_" + f.name].alias("_present_" + f.name) for f in fields]
    cols += ["_tombstone", decoded["_well_formed"].alias("_well_formed")]
    return parsed.select(*cols)


def well_formed_records(messages: DataFrame, topic: str, with_presence: bool = False) -> DataFrame:
    """Records whose value is a well-formed object (tombstones and malformed values dropped)."""
    return json_codec.keep_where(decode_topic(messages, topic, with_presence), "_well_formed")


def latest_records(messages: DataFrame, topic: str) -> DataFrame:
    """Current rows of a topic: per key, the latest tombstone or well-formed record wins.

    A tombstone removes the key.  The winner is chosen with a grouped
    ``max_by`` on the offset, which aggregates partially on each partition
    before the shuffle, so a key with many records costs one row per task.
    """
    key = TOPIC_KEYS[topic]
    fields = [f.name for f in TOPIC_FIELDS[topic] if f.name != key]
    decoded = decode_topic(messages, topic).withColumn("_usable", F.col("_tombstone") | F.col("_well_formed"))
    decoded = json_codec.keep_where(decoded, "_usable")
    latest = (decoded.groupBy(F.col("_key").alias(key))
              .agg(F.max_by(F.struct(*fields, "_tombstone"),
                            F.struct("topic_offset", "topic_partition")).alias("_r")))
    return latest.where(~F.col("_r._tombstone")).select(key, *[F.col("_r." + c).alias(c) for c in fields])


def quarantine(messages: DataFrame) -> DataFrame:
    """Records of either topic whose value cannot be decoded, unchanged.

    A value is malformed when it is not NULL and is not a well-formed JSON
    object, or a field does not parse as its column's type.  Tombstones are
    not malformed.  Records of other topics are not checked.  Each value is
    parsed once, against the union of both topics' fields.
    """
    names = list(dict.fromkeys(f.name for fs in TOPIC_FIELDS.values() for f in fs))
    cols = ["topic", "topic_partition", "topic_offset", "msg_key", "msg_value"]
    parsed = json_codec.with_parsed(messages.where(F.col("topic").isin(*TOPIC_FIELDS)), "msg_value", names, cols)
    malformed = F.lit(False)
    for topic, fields in TOPIC_FIELDS.items():
        bad = ~F.col("_tombstone") & ~json_codec.typed_fields(fields)["_well_formed"]
        malformed = F.when(F.col("topic") == topic, bad).otherwise(malformed)
    flagged = parsed.select(*cols, malformed.alias("_malformed"))
    return json_codec.keep_where(flagged, "_malformed").select(*cols)
