"""Accounts and customer extracts on hand-built rows."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.tables import PLANS, d, frame, ts
from washlane.operators import accounts, privacy


def periods(spark, *rows, **extra):
    """(id, vehicle, payment, plan, start, end)"""
    return frame(spark, "subscription", [dict(subscription_id=i, vehicle_id=v, payment_id=p, plan_id=q, start_date=d(a), end_date=d(b), customer_id=v, **extra)
                                         for i, v, p, q, a, b in rows])


def test_revenue_is_earned_over_the_days_paid_for(spark):
    pay = frame(spark, "payment", [dict(payment_id=p, amount=None if a is None else Decimal(a), payment_date=t and ts(f"{t} 08:00:00")) for p, a, t in [
        (1, 100, "2024-01-30"), (1, 100, "2024-01-30"), (2, 70, "2024-04-02"), (3, None, "2024-01-01"), (4, 9, None), (5, -10, "2024-02-28")]])
    subs = periods(spark, (1, 1, 1, 1, "2024-01-31", "2024-02-02"), (2, 2, 1, 1, "2024-02-29", "2024-03-01"), (3, 3, 3, 1, "2023-01-01", "2023-02-01"),
                   (4, 4, 5, 1, "2024-02-29", "2024-03-03"), (5, 5, 5, 1, "2024-03-03", "2024-03-03"), (6, 6, None, 1, "2020-01-01", "2020-02-01"))
    got = [tuple(r) for r in accounts.recognised_revenue(pay, subs).orderBy("month").collect()]
    # payment 1: one day in January, two in February; payment 5: one of three days in February
    assert got == [(d("2024-01-01"), 100, 33, 67), (d("2024-02-01"), -10, 67 - 3, -7), (d("2024-03-01"), 0, -7, 0), (d("2024-04-01"), 70, 70, 0)]
    assert accounts.recognised_revenue(pay.limit(0), subs).collect() == []


def test_days_paid_for_twice(spark):
    cars = frame(spark, "vehicle", [dict(vehicle_id=v, license_plate=p) for v, p in [(1, "B 1 X"), (2, "b1x"), (3, "C2"), (4, "D3"), (5, "E4")]])
    subs = periods(spark, (1, 1, 1, 1, "2025-01-01", "2025-01-31"), (2, 2, 1, 2, "2025-01-10", "2025-01-20"),  # inside the first
                   (3, 1, 1, 9, "2025-01-21", "2025-02-10"), (4, 3, 1, 1, "2025-01-01", "2025-01-11"), (5, 3, 1, 1, "2025-01-11", "2025-01-21"),  # touching
                   (7, 4, 1, 3, "2025-03-01", "2025-03-04"), (6, 4, 1, 3, "2025-03-01", "2025-03-04"), (8, 99, 1, 1, "2025-01-01", "2025-02-01"))
    got = accounts.double_billed_days(subs, cars, frame(spark, "service_plan", PLANS)).orderBy("subscription_id").collect()
    assert [tuple(r) for r in got] == [(2, "B1X", 10, 10, 455000), (3, "B1X", 20, 10, None), (7, "D3", 3, 3, 665000)]


def test_running_subscriptions_count_as_unfinished(spark):
    subs = periods(spark, (1, 1, 1, 1, "2025-01-01", "2025-02-01"), (2, 1, 1, 2, "2025-02-08", "2025-03-08"),  # seven days later: one lifetime of two
                   (3, 1, 1, 1, "2025-03-16", "2025-04-16"),                                                     # eight days later: a new one
                   (4, 2, 1, 1, "2025-05-12", "2025-06-12"), (5, 3, 1, 1, "2025-05-04", "2025-06-04"),        # still running; just over
                   (6, 4, 1, None, "2025-06-01", "2025-07-01"), (7, 5, 1, 1, "2025-06-12", "2025-07-12"))
    got = [tuple(r) for r in accounts.subscription_lifetimes(subs, "2025-06-11").orderBy("plan_id", "period").collect()]
    assert got == [(1, 1, 3, 2, pytest.approx(1 / 3)), (1, 2, 1, 1, 0.0)]


def test_no_small_group_is_left(spark):
    def people(first, n, **traits):
        return [dict(customer_id=first + k, **traits) for k in range(n)]

    thirty = dict(date_of_birth=d("1995-06-11"), gender=" m")
    rows = (people(0, 10, city_id=1, **thirty) + people(100, 9, city_id=2, **thirty) + people(200, 1, city_id=3, **thirty)
            + people(300, 9, city_id=1, date_of_birth=d("1995-06-12"), gender="M") + people(400, 10, city_id=99) + people(500, 9, city_id=4, gender="X"))
    customer = frame(spark, "wash_customer", rows)
    city = frame(spark, "city", [dict(city_id=c, province_id=p) for c, p in [(1, 1), (2, 1), (3, 1), (4, 2)]])
    subs = periods(spark, (1, 0, 1, 1, "2025-01-01", "2025-02-01"), (2, 0, 1, 1, "2025-02-01", "2025-03-01"))
    first = privacy.anonymised_customers(customer, city, subs, "2025-06-11").collect()
    groups = {}
    for r in first:
        groups[tuple(r)[1:5]] = groups.get(tuple(r)[1:5], 0) + 1
    assert groups == {(1, 1, "30-39", "M"): 10, (1, None, "30-39", "M"): 10, (None, None, None, None): 10}
    assert sorted(r["subscriptions"] for r in first) == [0] * 29 + [2]

    def names(secret):
        return {r["pseudonym"] for r in privacy.anonymised_customers(customer, city, subs, "2025-06-11", secret=secret).collect()}
    assert len(names("k")) == 30 and names("k") == names("k")
    assert not names(None) & names(None) and not names("k") & names("other")
