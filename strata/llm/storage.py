"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from strata.session import new_run_dir

_FREED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and return it as read back.

    Cuts the lineage: later steps read the files, so neither a lost executor nor
    a second use repeats the work before this point.
    """
    path = f"{new_run_dir(frame.sparkSession, 'llm')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def scratch_table(frame: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stored``, for large tables: also returns a function that removes the table once nothing reads it.

    Spark keeps the shuffle files of a finished query until the driver collects garbage;
    those of this write are freed with it.
    """
    session = frame.sparkSession
    path = f"{new_run_dir(session, 'llm')}/{name}"
    before = session.conf.get(_FREED, None)
    session.conf.set(_FREED, "true")
    try:
        frame.write.parquet(path)
    finally:
        session.conf.unset(_FREED) if before is None else session.conf.set(_FREED, before)

    def remove() -> None:
        folder = session._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return session.read.schema(frame.schema).parquet(path), remove


def shuffle_partitions(frame: DataFrame) -> int:
    """The session's number of shuffle partitions, which sizes all hash buckets."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
