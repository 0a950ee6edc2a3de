"""A stored history gives the table of any past moment by a filter."""

from __future__ import annotations

import pytest

from strata import schemas as S
from strata.operators import changelog, history
from strata.sources import tables


@pytest.mark.parametrize("moment", ["2025-02-28 23:59:59", "2025-03-01 00:00:00", "2025-04-01 12:00:00", "2025-05-02 00:00:00"])
def test_filtered_history_equals_time_travel(spark, odd_dir, moment):
    changes = tables.order_changes(spark, odd_dir)
    spans = history.version_spans(changes, S.ORDER_KEY, S.ORDER_COLUMNS)
    then = history.rows_at(spans, moment).select(*S.ORDER_COLUMNS)
    expected = changelog.table_as_of(changes, S.ORDER_KEY, moment).select(*S.ORDER_COLUMNS)
    assert then.exceptAll(expected).isEmpty() and expected.exceptAll(then).isEmpty()
