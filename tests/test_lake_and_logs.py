"""Versioned keyed tables and keyed logs: replays, tombstones, time travel, compaction."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

COLS = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def rows(spark, data):
    return spark.createDataFrame(data, "k long, v string, _version long, _deleted boolean")


def current(table):
    return sorted((r["k"], r["v"]) for r in table.current().collect())


def test_writers_never_overwrite_a_callers_folder(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException
    from strata.sources.tables import write_parquet
    target = f"{scratch}/theirs"
    spark.range(3).write.parquet(target)
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3


def _names(table):
    return sorted(tuple(r) for r in table.current().collect())
