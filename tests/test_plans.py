"""Physical-plan properties that matter at scale, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest

from silverline.plans import catalog

BATCH_REPORTS = [
    "customers_bronze", "orders_bronze", "standardize_customers", "derive_region", "customers_silver",
    "orders_silver", "customers_rejected", "orders_rejected", "order_rollup", "customer_order_summary",
    "orphan_orders", "customers_without_orders", "region_summary", "top_customers", "negative_totals",
    "rejected_rows", "rejection_summary", "expectation_metrics", "expect_warn", "quality_reconciliation",
    "column_profile", "duplicate_keys", "orders_dedup", "cdc_current_state", "cdc_state_with_tombstones",
    "cdc_feed_rejects", "late_changes", "cdc_delivery_stats", "customers_as_of", "current_vs_silver",
    "run_history", "flow_progress", "run_failures", "expectation_history", "flow_durations", "run_throughput",
    "row_count_drift", "quality_trend", "drop_rate_anomalies", "run_duration_model", "landing_file_audit",
    "schema_registry", "schema_drift_alerts", "rescued_column_summary", "landing_late_orders",
    "landing_duplicate_orders", "approx_distinct_customers", "approx_amount_quantiles", "amount_outliers",
    "quarantine_by_source_file", "change_hotspots", "quality_alerts",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_on_the_data_path(spark, sf_dir, name):
    plan = plan_text(getattr(catalog, name)(spark, sf_dir))
    for marker in ("EvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow"):
        assert marker not in plan, f"{name} evaluates Python: {marker}"


def test_gold_aggregates_before_the_join_and_prunes_columns(spark, sf_dir):
    df = catalog.customer_order_summary(spark, sf_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan and "partial_count" in plan
    join_at = max(plan.find("SortMergeJoin"), plan.find("BroadcastHashJoin"))
    assert join_at >= 0 and plan.find("partial_sum") > join_at  # the aggregate sits below the join
    scans = [line for line in plan.splitlines() if "customer_rows" in line and "ReadSchema" in line]
    assert scans and all("customer_email" not in line for line in scans)  # email is never read for gold


def test_top_customers_limits_before_ranking(spark, sf_dir):
    plan = plan_text(catalog.top_customers(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_change_winner_is_a_partial_aggregate(spark, sf_dir):
    plan = plan_text(catalog.cdc_current_state(spark, sf_dir))
    assert "partial_max" in plan and "Window" not in plan
