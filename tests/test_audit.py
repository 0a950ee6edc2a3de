"""Serving audits without a stated SQL result, checked against brute force."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from strata import schemas as S
from strata.operators import audit, metrics
from strata.plans import serving_jobs
from strata.sources.tables import serving_rows


def test_latency_quantiles_within_allowed_rank_error(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        serving = serving_rows(spark, folder)
        got = {r["processed_date"]: r for r in serving_jobs.latency_quantiles(spark, folder).collect()}
        per_day: dict[str, list[float]] = {}
        for r in serving.select("order_time", "processed_time").collect():
            if r[0] is None or r[1] is None:
                continue
            per_day.setdefault(r[1].strftime("%Y-%m-%d"), []).append((r[1] - r[0]) / dt.timedelta(seconds=1))
        assert set(got) == set(per_day)
        for day, lats in per_day.items():
            lats.sort()
            n = len(lats)
            assert got[day]["n"] == n
            for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
                value = got[day][col]
                target = math.ceil(q * n)
                lo, hi = bisect.bisect_left(lats, value - 1e-6), bisect.bisect_right(lats, value + 1e-6)
                assert hi > lo, (day, col)  # the value is a latency of that day
                assert any(abs((k + 1) - target) <= 0.01 * n + 1 for k in range(lo, hi)), (day, col)


def test_latest_processed_puts_missing_times_first(spark):
    t = dt.datetime(2025, 4, 30, 12)
    rows = [(i, 1, "u", "e", "p", "c", "n", "cat", 1, None, None, "S", t, t, pt, t)
            for i, pt in [(5, t), (3, None), (4, t + dt.timedelta(seconds=1)), (1, t), (2, None)]]
    df = spark.createDataFrame(rows, S.SERVING)
    got = [(r["position"], r["order_id"]) for r in metrics.latest_processed(df, 3).collect()]
    assert got == [(1, 2), (2, 3), (3, 4)]


def test_latency_grade_falls_back_to_mean(spark):
    t = dt.datetime(2025, 4, 30, 12)
    rows = [(1, t, t + dt.timedelta(seconds=2)), (2, t, t + dt.timedelta(seconds=12)),
            (3, None, t), (4, t, t + dt.timedelta(hours=2))]
    df = spark.createDataFrame(rows, "order_id long, order_time timestamp_ntz, processed_time timestamp_ntz")
    got = {r["order_id"]: (r["graded_seconds"], r["grade"]) for r in audit.latency_grade(df).collect()}
    assert str(got[3][0]) == "7.00" and got[3][1] == "良好"  # mean of 2 s and 12 s; 2 h is left out
    assert got[1][1] == "优秀" and got[2][1] == "需要优化" and got[4][1] == "需要优化"


def test_reconcile_counts_with_null_dates(spark):
    a = spark.createDataFrame([("d1",), ("d1",), (None,)], "metric_date string")
    b = spark.createDataFrame([("d1",), ("d2",), (None,)], "metric_date string")
    got = sorted((tuple(r) for r in audit.reconcile_counts(a, b).collect()), key=str)
    assert got == sorted([("d1", 2, 1, False), ("d2", 0, 1, False), (None, 1, 1, True)], key=str)
