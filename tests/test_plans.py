"""Plan shape: no Python UDFs, no cartesian products, filters and column pruning reach the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.plans import changelog_jobs as cj
from strata.plans import layered_jobs as lj
from strata.plans import serving_jobs as sj
from strata.plans import topic_jobs as tj
from strata.plans import unified_jobs as uj


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


FRAMES = [cj.current_orders, cj.orders_as_of, cj.touch_updated_at, cj.user_constraint_violations,
          tj.fill_order_defaults, tj.topic_orders_wide, tj.topic_users_current, tj.topic_json_roundtrip,
          lj.dws_order_summary_frame, lj.ads_business_metrics_frame, lj.top_category, lj.daily_city_summary,
          uj.unified_orders_frame, uj.ads_metrics_view, uj.growth_report, uj.user_profile_report,
          uj.daily_order_rank, uj.revenue_growth, sj.orders_wide, sj.serving_consistency, sj.layer_trace,
          sj.latency_grade, sj.latency_quantiles, sj.ingest_latency]


@pytest.mark.parametrize("job", FRAMES, ids=[f.__name__ for f in FRAMES])
def test_no_python_udf_or_cartesian_product(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    # No window or sort funnels a whole table into one task.  A global aggregate
    # (the scalar mean of latency_grade) merges one partial row per task there.
    if job is not sj.latency_grade:
        assert "SinglePartition" not in text


def test_filters_are_pushed_to_the_scan(spark, small_dir):
    text = plan(cj.orders_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(_ts), LessThanOrEqual(_ts," in text


def test_report_reads_only_needed_columns(spark, small_dir):
    text = plan(uj.daily_revenue(spark, small_dir))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "product_name" not in scan and "order_status" not in scan and "total_amount" in scan


def test_top_k_keeps_only_k_rows_per_task(spark, small_dir):
    text = plan(sj.latest_processed(spark, small_dir))
    assert "TakeOrderedAndProject" in text
