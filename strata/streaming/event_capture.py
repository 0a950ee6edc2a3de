"""Capture a database's raw change events into the change logs that feed every layer.

Events arrive as ``topic, value`` records, one topic for each source table.  One
stream reads them all, so a single checkpoint covers them.  Each micro-batch
appends the distinct changes to the orders and the users change log; events
that can't be decoded go to their own folder with the reason, and the stream
goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas as S
from strata.functions import json_codec
from strata.sources import cdc
from strata.sources.change_log import ChangeLog
from strata.sources.tables import read_or_empty, write_parquet
from strata.streaming import incremental
from strata.streaming.sources import read_files_stream

EVENTS = "topic string, value string"
UNDECODABLE = "topic string, value string, _problem string"
#: Topic of each source table, with its row and key.
SOURCE_TABLES = {"orders": (S.ORDERS, S.ORDER_CHANGES, S.ORDER_KEY), "users": (S.USERS, S.USER_CHANGES, S.USER_KEY)}


class EventCapture:
    """The change logs under ``state_dir`` and the handler that fills them."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        self.logs = {topic: ChangeLog(spark, f"{state_dir}/{topic}", key, changes) for topic, (_, changes, key) in SOURCE_TABLES.items()}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Append one micro-batch of events to the logs; a replay gives the same.

        Each output reads the source again: packed event files unfold to many times
        their size, too much for one task to keep.
        """
        aside = batch.where(~F.col("topic").isin(*SOURCE_TABLES) | F.col("topic").isNull()).withColumn(cdc.PROBLEM, F.lit("unknown topic"))
        for topic, (row, _, key) in SOURCE_TABLES.items():
            decoded = cdc.decode_events(batch.where(F.col("topic") == topic), row, key)
            # The filters must not repeat the parsing of each event for every column.
            good = json_codec.keep_where(decoded.withColumn("_good", F.col(cdc.PROBLEM).isNull()), "_good")
            self.logs[topic].append(good, batch_id)
            bad = json_codec.keep_where(decoded.withColumn("_bad", F.col(cdc.PROBLEM).isNotNull()), "_bad")
            write_parquet(bad.select(F.lit(topic).alias("topic"), "value", cdc.PROBLEM),
                          f"{self.state_dir}/undecodable/{topic}/batch_id={batch_id}", mode="overwrite")
        write_parquet(aside.select("topic", "value", cdc.PROBLEM), f"{self.state_dir}/undecodable/other/batch_id={batch_id}", mode="overwrite")

    def undecodable(self) -> DataFrame:
        """``topic, value, _problem`` of every event that was set aside."""
        schema = self.spark.createDataFrame([], UNDECODABLE).schema
        parts = [read_or_empty(self.spark, f"{self.state_dir}/undecodable/{name}", schema) for name in (*SOURCE_TABLES, "other")]
        return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("topic", "value", cdc.PROBLEM)


def capture_events(spark: SparkSession, folder: str, state_dir: str, trigger: str | None = None,
                   max_files_per_trigger: int | None = None, name_glob: str = "*.parquet") -> EventCapture:
    """Run (or resume) the capture of the event files in ``folder``.

    Without ``trigger`` it processes what has landed and returns.  Started again with
    the same ``state_dir``, it goes on where it stopped, without loss or repeats.
    """
    capture = EventCapture(spark, state_dir)
    events = read_files_stream(spark, folder, name_glob, EVENTS, max_files_per_trigger)
    query = incremental.start(events, capture.process, f"{state_dir}/checkpoint", trigger)
    if trigger is None:
        query.awaitTermination()
    capture.query = query
    return capture
