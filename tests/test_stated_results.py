"""Every job with a stated result equals its DuckDB statement, on the small and the odd tables."""

from __future__ import annotations

import pytest

from strata.plans import changelog_jobs as cj
from strata.plans import history_jobs as hj
from strata.plans import layered_jobs as lj
from strata.plans import serving_jobs as sj
from strata.plans import topic_jobs as tj
from strata.plans import unified_jobs as uj
from tests.conftest import assert_matches_sql

CASES = [
    (cj.current_orders, cj.CURRENT_ORDERS_SQL),
    (cj.current_users, cj.CURRENT_USERS_SQL),
    (cj.merge_order_changes, cj.MERGED_ORDERS_SQL),
    (cj.compact_order_log, cj.COMPACTED_ORDER_LOG_SQL),
    (cj.retain_order_log, cj.RETAINED_ORDER_LOG_SQL),
    (cj.retain_user_log, cj.RETAINED_USER_LOG_SQL),
    (cj.orders_as_of, cj.ORDERS_AS_OF_SQL),
    (cj.order_changes_between, cj.ORDER_CHANGES_BETWEEN_SQL),
    (cj.users_as_of, cj.USERS_AS_OF_SQL),
    (cj.user_changes_between, cj.USER_CHANGES_BETWEEN_SQL),
    (cj.touch_updated_at, cj.TOUCHED_UPDATED_AT_SQL),
    (cj.valid_order_changes, cj.VALID_ORDER_CHANGES_SQL),
    (cj.user_constraint_violations, cj.USER_VIOLATIONS_SQL),
    (tj.order_constraint_violations, tj.ORDER_VIOLATIONS_SQL),
    (tj.fill_order_defaults, tj.ORDER_DEFAULTS_SQL),
    (tj.valid_user_records, tj.VALID_USER_RECORDS_SQL),
    (tj.topic_quarantine, tj.QUARANTINED_RECORDS_SQL),
    (tj.topic_users_current, tj.TOPIC_USERS_CURRENT_SQL),
    (tj.topic_orders_dwd, tj.TOPIC_ORDERS_DWD_SQL),
    (tj.topic_orders_wide, tj.TOPIC_ORDERS_WIDE_SQL),
    (tj.topic_json_roundtrip, tj.TOPIC_JSON_ROUNDTRIP_SQL),
    (lj.layered_dwd_orders, lj.LAYERED_DWD_ORDERS_SQL),
    (lj.layered_dwd_users, lj.LAYERED_DWD_USERS_SQL),
    (lj.dws_order_summary, lj.DWS_ORDER_SUMMARY_SQL),
    (lj.ads_business_metrics, lj.ADS_BUSINESS_METRICS_SQL),
    (lj.metrics_slice, lj.METRICS_SLICE_SQL),
    (lj.top_category, lj.TOP_CATEGORY_SQL),
    (lj.orders_with_level, lj.ORDERS_WITH_LEVEL_SQL),
    (lj.daily_city_summary, lj.DAILY_CITY_SUMMARY_SQL),
    (lj.daily_level_revenue, lj.DAILY_LEVEL_REVENUE_SQL),
    (lj.reconcile_layers, uj.RECONCILED_LAYERS_SQL),
    (uj.unified_orders, uj.UNIFIED_ORDERS_SQL),
    (uj.unified_users, uj.UNIFIED_USERS_SQL),
    (uj.dws_summary_view, uj.DWS_SUMMARY_VIEW_SQL),
    (uj.ads_metrics_view, uj.ADS_METRICS_VIEW_SQL),
    (uj.today_orders_report, uj.TODAY_ORDERS_REPORT_SQL),
    (uj.growth_report, uj.GROWTH_REPORT_SQL),
    (uj.user_profile_report, uj.USER_PROFILE_REPORT_SQL),
    (uj.daily_revenue, uj.DAILY_REVENUE_SQL),
    (uj.daily_order_rank, uj.DAILY_ORDER_RANK_SQL),
    (uj.category_order_rank, uj.CATEGORY_ORDER_RANK_SQL),
    (uj.revenue_growth, uj.REVENUE_GROWTH_SQL),
    (uj.recent_orders, uj.RECENT_ORDERS_SQL),
    (uj.users_with_recent_orders, uj.USERS_WITH_RECENT_ORDERS_SQL),
    (uj.orders_with_level_matched, uj.ORDERS_WITH_LEVEL_MATCHED_SQL),
    (sj.orders_wide, sj.ORDERS_WIDE_SQL),
    (sj.serving_upsert, sj.SERVING_UPSERT_SQL),
    (sj.serving_parity_merge, sj.SERVING_PARITY_MERGE_SQL),
    (sj.late_user_corrections, sj.LATE_USER_CORRECTIONS_SQL),
    (sj.serving_consistency, sj.SERVING_CONSISTENCY_SQL),
    (sj.serving_table_scan, sj.SERVING_TABLE_SCAN_SQL),
    (sj.layer_trace, sj.LAYER_TRACE_SQL),
    (sj.order_latency, sj.ORDER_LATENCY_SQL),
    (sj.latency_summary, sj.LATENCY_SUMMARY_SQL),
    (sj.latency_grade, sj.LATENCY_GRADE_SQL),
    (sj.ingest_latency, sj.INGEST_LATENCY_SQL),
    (sj.latest_processed, sj.LATEST_PROCESSED_SQL),
    (hj.fulfilment_report, hj.FULFILMENT_REPORT_SQL),
    (hj.revenue_restatements, hj.REVENUE_RESTATEMENTS_SQL),
    (hj.orders_at_purchase, hj.ORDERS_AT_PURCHASE_SQL),
    (hj.user_order_features, hj.USER_ORDER_FEATURES_SQL),
    (hj.table_history, hj.TABLE_HISTORY_SQL),
    (uj.design_gap_report, uj.DESIGN_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
