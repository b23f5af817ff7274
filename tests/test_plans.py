"""Physical plans: filters reach the scans, no Python in the reports, no cartesian products."""

from __future__ import annotations

import pytest

from washlane.plans import analytics, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["subscription_status_counts", "new_subscribers", "dormant_customers", "multi_vehicle_subscriptions",
           "churn_risk", "engagement_scores", "top_engaged_by_city", "monthly_revenue", "top_cities_by_revenue",
           "revenue_growth", "revenue_forecast", "revenue_per_customer", "plan_mix", "visit_frequency_segments",
           "multi_vehicle_visits", "behavior_drift", "plan_downgrades"]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, small_dir, name):
    text = plan_text(getattr(reports, name)(spark, small_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_date_bounds_are_pushed_to_the_scan(spark, small_dir):
    text = plan_text(reports.monthly_revenue(spark, small_dir))
    assert "PushedFilters: [IsNotNull(payment_date), GreaterThanOrEqual(payment_date,2025-01-01T00:00)]" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(reports.top_cities_by_revenue(spark, small_dir))
    assert "ReadSchema: struct<customer_id:bigint,city_id:bigint>" in text
    assert "password" not in text


def test_top_k_per_city_is_limited_before_the_shuffle(spark, small_dir):
    text = plan_text(reports.top_engaged_by_city(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_store_windows_run_on_aggregated_rows(spark, small_dir):
    df = analytics.store_rating_trend(spark, small_dir)
    text = plan_text(df)
    window_at = text.index("Window [")
    assert "HashAggregate" in text[window_at:]
