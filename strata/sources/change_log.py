"""Change logs without repeats, written batch by batch.

A source delivers some changes more than once, in the same batch or much
later.  A :class:`ChangeLog` stores each change (key and position) once.  It
lies in folders ``batch_id=N/bucket=B``, with the bucket taken from the key: a
batch looks for its changes among the keys and positions of its own buckets,
not in the whole log.  Writing a batch again replaces exactly its own folder
and compares with earlier batches only, so a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.tables import read_or_empty, write_parquet

BUCKETS = 64
_PLACE = [T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())]


class ChangeLog:
    """The distinct changes of one source table, by key and ``_seq``."""

    def __init__(self, spark: SparkSession, path: str, key: str, columns: T.StructType, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.columns = columns
        self.buckets = buckets

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Store the changes of one batch that no earlier batch holds."""
        identity = [self.key, "_seq"]
        fresh = (changes.select(*self.columns.fieldNames()).dropDuplicates(identity)
                 .withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")))
        if batch_id > 0:
            # At most one number for each bucket.
            touched = [r.bucket for r in fresh.select("bucket").distinct().collect()]
            known = self._stored().where((F.col("batch_id") < batch_id) & F.col("bucket").isin(touched)).select(*identity)
            fresh = fresh.join(known, identity, "left_anti")
        # A large batch's buckets are split over several tasks.
        write_parquet(fresh.hint("rebalance", F.col("bucket")), f"{self.path}/batch_id={batch_id}", mode="overwrite", partition_by=["bucket"])

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, T.StructType(self.columns.fields + _PLACE))

    def read(self) -> DataFrame:
        """Every change once."""
        return self._stored().select(*self.columns.fieldNames())
