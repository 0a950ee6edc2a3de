"""Shared fixtures: one local Spark session, the table folders, and a DuckDB comparer."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest

from strata.session import build_session

TABLES = ["order_cdc", "user_cdc", "topic_messages", "serving_rows"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("strata-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "4",
    })
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set beside the scale folders")
    return path


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="strata-test-")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, drop=()):
    df = df.drop(*drop)
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key), df.columns


def sql_rows(tables_dir: str, sql: str, drop=()):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    idx = [i for i, c in enumerate(cols) if c not in drop]
    rows = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)
    return rows, [cols[i] for i in idx]


def assert_matches_sql(df, tables_dir: str, sql: str, drop=()):
    got, got_cols = rows_of(df, drop)
    want, want_cols = sql_rows(tables_dir, sql, drop)
    assert got_cols == want_cols
    assert len(got) == len(want)
    assert got == want
