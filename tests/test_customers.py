"""Erasure reaches every stored copy of a deleted user's data and nothing else; retention equals its statement."""

from __future__ import annotations

import pytest

from strata.plans import customer_jobs as jobs
from strata.sources import tables
from tests.conftest import assert_matches_sql, rows_of


@pytest.fixture(params=["small_dir", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_erasure_rewrites_both_tables_once(spark, tables_dir):
    serving, changes = jobs.erased_tables(spark, tables.serving_rows(spark, tables_dir), tables.user_changes(spark, tables_dir))
    assert_matches_sql(serving, tables_dir, jobs.ERASED_SERVING_SQL)
    assert_matches_sql(changes, tables_dir, jobs.ERASED_USER_CHANGES_SQL)
    again = jobs.erased_tables(spark, serving, changes)
    assert [rows_of(t) for t in again] == [rows_of(serving), rows_of(changes)]


def test_retention(spark, tables_dir):
    result = jobs.buyer_retention(spark, tables_dir)
    assert_matches_sql(result, tables_dir, jobs.BUYER_RETENTION_SQL)
    assert {r.retention for r in result.where("months_later = 0").collect()} == {1.0}
