"""Reports whose order is part of the result come back sorted as promised."""

from __future__ import annotations

import datetime as dt

import pytest

from washlane.plans import reports


def _key(value, descending, nulls_last):
    missing = value is None
    if descending:
        return (missing if nulls_last else not missing, _neg(value))
    return (missing if nulls_last else not missing, value)


def _neg(value):
    if value is None:
        return 0
    if isinstance(value, dt.datetime):
        return -value.timestamp()
    if isinstance(value, dt.date):
        return -value.toordinal()
    return -value


# report -> (column, descending, NULLs last)
ORDERS = {
    "subscription_status_counts": ("total_customers", False, True),
    "subscription_status_counts_by_vehicle": ("total_vehicles", False, True),
    "dormant_customers": ("last_visit_date", True, True),
    "multi_vehicle_subscriptions": ("customer_id", False, True),
    "churn_risk": ("last_visit", False, True),
    "multi_vehicle_visits": ("customer_id", False, True),
}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_sorted(spark, mid_dir, name):
    column, descending, nulls_last = ORDERS[name]
    values = [r[column] for r in getattr(reports, name)(spark, mid_dir).collect()]
    keys = [_key(v, descending, nulls_last) for v in values]
    assert keys == sorted(keys)


def test_monthly_labels_in_calendar_order(spark, mid_dir):
    labels = [r["month_year"] for r in reports.monthly_revenue(spark, mid_dir).collect()]
    months = [dt.datetime.strptime(x, "%B %Y") for x in labels]
    assert months == sorted(months) and len(months) >= 6


def test_growth_labels_in_calendar_order(spark, mid_dir):
    labels = [r["month_of_month"] for r in reports.revenue_growth(spark, mid_dir).collect()]
    months = [dt.datetime.strptime(x.split(" vs ")[1], "%B %Y") for x in labels]
    assert months == sorted(months)


def test_top_cities_keeps_five_in_descending_order(spark, mid_dir):
    rows = reports.top_cities_by_revenue(spark, mid_dir).collect()
    totals = [float(r["total_revenue_this_year"].replace("Rp ", "").replace(",", "")) for r in rows]
    assert len(rows) == 5 and totals == sorted(totals, reverse=True)
