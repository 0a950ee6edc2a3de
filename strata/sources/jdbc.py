"""Relational sources and sinks: partitioned scans and keyed upserts over JDBC.

The serving table of the warehouse lives in a relational database.  Reads are
split into key ranges read side by side; writes stage a batch, then merge it
by key in one statement, retried as a whole.  The first and last ranges are
open-ended, so keys outside the expected bounds are read as well.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

# Longest text a merge carries over from the staging table.
VARCHAR_LIMIT = 32672


def range_predicates(column: str, lower: int, upper: int, parts: int) -> list[str]:
    """WHERE clauses that split ``column`` into ``parts`` ranges covering every value.

    The first range is open below (and holds NULLs), the last open above.
    """
    parts = max(1, parts)
    if upper < lower:
        lower, upper = upper, lower
    stride = max(1, (upper - lower + parts) // parts)
    bounds = [lower + i * stride for i in range(1, parts)]
    bounds = [b for b in bounds if b <= upper]
    if not bounds:
        return ["1 = 1"]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              parts: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table in ``parts`` key ranges, each by its own task."""
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, parts),
                           properties=properties or {})


def jdbc_upsert(batch: DataFrame, url: str, table: str, key: str, columns: list[str],
                properties: dict[str, str] | None = None, staging: str | None = None,
                batch_size: int = 1000, writers: int = 4, retries: int = 3) -> None:
    """Upsert ``batch`` into ``table`` by ``key`` through a staging table.

    The staging write is parallel (``writers`` connections, ``batch_size`` rows
    per round trip); the merge runs in the database as one statement, so a
    failed attempt leaves the target unchanged and is retried as a whole.
    """
    props = dict(properties or {})
    staging = staging or f"{table}_staging"
    spark = batch.sparkSession
    # Spark creates the staging table with quoted column names (the target's are
    # the user's) and may store text as a large-object type, which some databases
    # cannot merge from; text is cast to VARCHAR on the way in.
    text = {f.name for f in batch.schema.fields if f.dataType.simpleString() == "string"}

    def src(c: str) -> str:
        return f'CAST(s."{c}" AS VARCHAR({VARCHAR_LIMIT}))' if c in text else f's."{c}"'

    cols = ", ".join(columns)
    sets = ", ".join(f"{c} = {src(c)}" for c in columns if c != key)
    merge = (f'MERGE INTO {table} t USING {staging} s ON t.{key} = s."{key}" '
             f"WHEN MATCHED THEN UPDATE SET {sets} "
             f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({', '.join(src(c) for c in columns)})")
    attempt = 0
    while True:
        try:
            (batch.select(*columns).coalesce(writers).write.mode("overwrite")
             .option("batchsize", batch_size).option("truncate", "true")
             .jdbc(url, staging, properties=props))
            _execute(spark, url, props, [merge])
            return
        except Exception:
            attempt += 1
            if attempt >= retries:
                raise
            time.sleep(attempt)


def jdbc_delete_keys(keys: DataFrame, url: str, table: str, key: str,
                     properties: dict[str, str] | None = None, staging: str | None = None) -> None:
    """Delete the rows of ``table`` whose key appears in ``keys``."""
    props = dict(properties or {})
    staging = staging or f"{table}_deletes"
    keys.select(key).write.mode("overwrite").option("truncate", "true").jdbc(url, staging, properties=props)
    _execute(keys.sparkSession, url, props,
             [f'DELETE FROM {table} WHERE {key} IN (SELECT "{key}" FROM {staging})'])


def _execute(spark: SparkSession, url: str, props: dict[str, str], statements: list[str]) -> None:
    """Run statements in one transaction on the driver's JDBC connection."""
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            info.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def serving_sink(url: str, table: str, columns: list[str], key: str = "order_id",
                 properties: dict[str, str] | None = None):
    """A per-batch sink for the streamed serving table: upsert live rows, delete removed keys.

    Both statements are idempotent, so a replayed micro-batch leaves the
    database as it was.
    """
    def write(live: DataFrame, removed_keys: DataFrame | None, batch_id: int) -> None:
        jdbc_upsert(live, url, table, key, columns, properties, staging=f"{table}_staging")
        if removed_keys is not None:
            jdbc_delete_keys(removed_keys, url, table, key, properties, staging=f"{table}_deletes")
    return write
