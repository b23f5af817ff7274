"""Hand-worked cases for the reports' less obvious rules (reference day 2025-06-11)."""

from __future__ import annotations

from decimal import Decimal

from washlane.operators import behavior, revenue, segmentation
from tests.tables import PLANS, customers, d, frame, ts

AS_OF = d("2025-06-11")


def sub(i, customer, vehicle, start, end, active=1, plan=1, payment=None):
    return dict(subscription_id=i, customer_id=customer, vehicle_id=vehicle, plan_id=plan, payment_id=payment,
                store_id=1, start_date=d(start), end_date=d(end), is_active=active)


def visit(i, sub_id, vehicle, when, rating=5):
    return dict(visit_id=i, subscription_id=sub_id, vehicle_id=vehicle, store_id=1, visit_date=ts(when),
                rating=rating, feedback="ok")


def pay(i, customer, amount, when):
    return dict(payment_id=i, customer_id=customer, payment_method_id=1,
                amount=None if amount is None else Decimal(amount), payment_date=ts(when))


def rows(df):
    return [tuple(r) for r in df.collect()]


# --- behaviour -----------------------------------------------------------------

def test_status_counts_customer_under_both_labels(spark):
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-04-01", "2025-05-01", 1),
                                      sub(2, 1, 11, "2025-04-01", "2025-05-01", 0),
                                      sub(3, 1, 11, "2025-03-01", "2025-04-01", 1)])
    out = dict(rows(behavior.subscription_status_counts(customers(spark, 1), s)))
    assert out == {"Active": 1, "Inactive": 1}


def test_status_counts_by_vehicle_counts_ties_twice(spark):
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-04-01", "2025-05-01"),
                                      sub(2, 1, 10, "2025-04-02", "2025-05-01")])
    assert rows(behavior.subscription_status_counts_by_vehicle(customers(spark, 1), s)) == [("Active", 2)]


def test_new_subscribers_by_customer_and_by_vehicle(spark):
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-04-03", "2025-05-03"),
                                      sub(2, 1, 11, "2025-05-03", "2025-06-03")])
    assert rows(behavior.new_subscribers(s, d("2025-05-01"))) == [(0,)]
    assert rows(behavior.new_subscribers(s, d("2025-05-01"), key="vehicle_id")) == [(1,)]


def test_new_subscribers_empty_gives_zero(spark):
    s = frame(spark, "subscription", [])
    assert rows(behavior.new_subscribers(s, d("2025-05-01"))) == [(0,)]


def test_dormant_boundaries_order_and_names(spark):
    c = frame(spark, "wash_customer", [dict(customer_id=1, first_name="A", last_name=None, email="a@x",
                                            phone_number="1", created_date=ts("2024-01-01 00:00:00"))])
    v = frame(spark, "vehicle", [dict(vehicle_id=v, customer_id=1, license_plate=f"P{v}", color="red")
                                 for v in (10, 11, 12)])
    s = frame(spark, "subscription", [sub(v, 1, v, "2025-05-01", "2025-06-01") for v in (10, 11, 12)])
    vis = frame(spark, "visit", [visit(1, 10, 10, "2025-05-12 00:00:00"), visit(2, 11, 11, "2025-05-11 23:59:00")])
    out = rows(behavior.dormant_customers(c, v, s, vis, AS_OF))
    assert [(r[4], r[5]) for r in out] == [("P11", ts("2025-05-11 23:59:00")), ("P12", None)]
    assert out[0][1] == "A "


def test_multi_vehicle_subscriptions(spark):
    c = customers(spark, 1, 2)
    v = frame(spark, "vehicle", [dict(vehicle_id=i, customer_id=o, license_plate="x", color="c")
                                 for i, o in ((10, 1), (11, 1), (12, 2), (13, 2))])
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-01-01", "2025-02-01", 0),
                                      sub(2, 1, 10, "2025-02-01", "2025-03-01"),
                                      sub(3, 1, 11, "2025-02-01", "2025-03-01")])
    assert rows(behavior.multi_vehicle_subscriptions(c, v, s)) == [(1, 3)]


def test_churn_risk_window_and_inner_join(spark):
    ends = {1: "2025-06-10", 2: "2025-06-11", 3: "2025-06-25", 4: "2025-06-26", 5: "2025-06-20", 6: "2025-06-20"}
    s = frame(spark, "subscription", [sub(i, 1, i, "2025-05-10", e) for i, e in ends.items()])
    vis = frame(spark, "visit", [visit(i, i, i, "2025-04-11 10:00:00") for i in (1, 2, 3, 4)]
                + [visit(5, 5, 5, "2025-04-12 00:00:00")])
    out = rows(behavior.churn_risk(s, vis, AS_OF))
    assert sorted(r[2] for r in out) == [2, 3]


def _plans(spark):
    return frame(spark, "service_plan", PLANS)


def test_engagement_mixed_groups(spark):
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-06-01", "2025-07-01", plan=1),
                                      sub(2, 1, 11, "2025-06-01", "2025-07-01", plan=1)])
    vis = frame(spark, "visit", [visit(1, 1, 10, "2025-06-02 09:00:00"), visit(2, 1, 10, "2025-06-04 00:00:00")])
    out = rows(behavior.engagement_scores(customers(spark, 1), s, _plans(spark), vis, AS_OF))
    assert out == [(1, 1, Decimal("2.50"))]


def test_engagement_unlimited_plan_read_as_thirty(spark):
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-05-01", "2025-06-01", plan=4)])
    vis = frame(spark, "visit", [visit(i, 1, 10, f"2025-05-{25 + i} 00:00:00") for i in (0, 1, 2)])
    out = rows(behavior.engagement_scores(customers(spark, 1), s, _plans(spark), vis, AS_OF))
    assert out[0][2] == Decimal("0.75")


def test_engagement_pools_equal_caps_and_counts_repeats_once(spark):
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-03-01", "2025-04-01"),
                                      sub(2, 1, 10, "2025-03-01", "2025-04-01")])
    vis = [visit(i, 1 + i % 2, 10, f"2025-03-{10 + i} 00:00:00") for i in range(6)]
    vis_df = frame(spark, "visit", vis + vis[:2])  # repeated rows count once
    out = rows(behavior.engagement_scores(customers(spark, 1), s, _plans(spark), vis_df, AS_OF))
    assert out[0][2] == Decimal("7.50")


def test_top_engaged_breaks_ties_by_age(spark):
    c = frame(spark, "wash_customer", [dict(customer_id=i, first_name="F", last_name=str(i), city_id=1,
                                            created_date=ts(f"2024-01-0{i} 00:00:00")) for i in (1, 2, 3, 4)])
    city = frame(spark, "city", [dict(city_id=1, province_id=1, city_name="Town")])
    scores = spark.createDataFrame([(i, 1, Decimal("1.00")) for i in (4, 3, 2, 1)],
                                   "customer_id long, city_id long, engagement_score decimal(38,2)")
    out = rows(behavior.top_engaged_by_city(scores, c, city))
    assert sorted((r[1], r[5]) for r in out) == [("F 1", 1), ("F 2", 2), ("F 3", 3)]


# --- revenue -------------------------------------------------------------------

def test_monthly_revenue_window_and_labels(spark):
    p = frame(spark, "payment", [pay(1, 1, 1000, "2024-12-31 00:00:00"), pay(2, 1, 1000, "2025-01-01 00:00:00"),
                                 pay(3, 1, 1000, "2025-07-01 00:00:00"), pay(3, 1, 1000, "2025-07-01 00:00:00")])
    assert rows(revenue.monthly_revenue(p, AS_OF)) == [("January 2025", "Rp 1,000.00"),
                                                       ("July 2025", "Rp 1,000.00")]


def test_top_cities_keep_namesakes_apart(spark):
    c = frame(spark, "wash_customer", [dict(customer_id=1, city_id=1), dict(customer_id=2, city_id=2)])
    city = frame(spark, "city", [dict(city_id=1, city_name="Same"), dict(city_id=2, city_name="Same")])
    p = frame(spark, "payment", [pay(1, 1, 5, "2025-02-01 00:00:00"), pay(2, 2, 7, "2025-02-01 00:00:00")])
    assert rows(revenue.top_cities_by_revenue(p, c, city, AS_OF)) == [("Same", "Rp 7.00"), ("Same", "Rp 5.00")]


def test_revenue_growth_rounds_before_percent(spark):
    p = frame(spark, "payment", [pay(1, 1, 1000, "2025-01-05 00:00:00"), pay(2, 1, 1126, "2025-02-05 00:00:00"),
                                 pay(3, 1, 563, "2025-04-05 00:00:00"), pay(4, 1, 563, "2025-05-05 00:00:00")])
    assert rows(revenue.revenue_growth(p, AS_OF)) == [
        ("January vs February 2025", "13.00%"), ("February vs March 2025", "-50.00%"),
        ("April vs May 2025", ".00%")]
    p2 = frame(spark, "payment", [pay(1, 1, 200, "2025-01-05 00:00:00"), pay(2, 1, 229, "2025-02-05 00:00:00")])
    assert rows(revenue.revenue_growth(p2, AS_OF)) == [("January vs February 2025", "15.00%")]


def test_revenue_forecast_spans_four_months(spark):
    p = frame(spark, "payment", [pay(i, 1, 100 * i, f"2025-0{2 + i}-03 00:00:00") for i in (1, 2, 3, 4)])
    assert rows(revenue.revenue_forecast(p, AS_OF)) == [("July 2025", "Rp 250.00")]


def test_revenue_forecast_without_payments_is_one_null_row(spark):
    assert rows(revenue.revenue_forecast(frame(spark, "payment", []), AS_OF)) == [(None, None)]


def test_revenue_per_customer_null_customer_adds_revenue_only(spark):
    p = frame(spark, "payment", [pay(1, 1, 100, "2025-03-01 00:00:00"), pay(2, 1, 100, "2025-03-02 00:00:00"),
                                 pay(3, None, 50, "2025-03-03 00:00:00")])
    assert rows(revenue.revenue_per_customer(p, AS_OF)) == [("March 2025", "Rp 250.00")]


# --- segmentation --------------------------------------------------------------

def test_plan_mix_divides_by_sum_of_counts(spark):
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-05-01", "2025-06-01", plan=1),
                                      sub(2, 1, 11, "2025-05-01", "2025-06-01", plan=2),
                                      sub(3, 2, 12, "2025-05-01", "2025-06-01", plan=1)])
    assert sorted(rows(segmentation.plan_mix(s, _plans(spark)))) == [("Basic", 2, "66.67%"), ("Plus", 1, "33.33%")]


def test_visit_frequency_bounds_and_strict_names(spark):
    c = frame(spark, "wash_customer", [dict(customer_id=1, first_name="A", last_name=None),
                                       dict(customer_id=2, first_name="B", last_name="C")])
    counts = {10: 0, 11: 1, 12: 2, 13: 4, 14: 5}
    s = frame(spark, "subscription", [sub(v, 2, v, "2025-05-01", "2025-06-01", plan=2) for v in counts]
              + [sub(20, 1, 20, "2025-05-01", "2025-06-01", plan=2)])
    vis = [visit(v * 10 + k, v, v, "2025-05-05 00:00:00") for v, n in counts.items() for k in range(n)]
    vis_df = frame(spark, "visit", vis + [visit(999, 20, 20, "2025-05-05 00:00:00")])
    out = rows(segmentation.visit_frequency_segments(c, s, _plans(spark), vis_df))
    by_vehicle = {r[2]: (r[1], r[3]) for r in out}
    assert {v: f for v, (_, f) in by_vehicle.items() if v != 20} == {11: "Low", 12: "Medium", 13: "Medium",
                                                                     14: "High"}
    assert by_vehicle[20][0] is None


def test_multi_vehicle_visits_cutoff(spark):
    v = frame(spark, "vehicle", [dict(vehicle_id=10, customer_id=1), dict(vehicle_id=11, customer_id=1)])
    vis = frame(spark, "visit", [visit(1, 1, 10, "2025-05-12 00:00:00"), visit(2, 1, 11, "2025-05-11 23:59:59")])
    assert rows(segmentation.multi_vehicle_visits(v, vis, AS_OF)) == [(1, 10, 1)]


def test_behavior_drift_labels(spark):
    pairs = {10: (0, 2), 11: (3, 3), 12: (3, 2), 13: (2, 1), 14: (101, 51)}
    v = frame(spark, "vehicle", [dict(vehicle_id=i, customer_id=1) for i in (*pairs, 15, 16)])
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-05-01", "2025-06-01")])
    vis, n = [], 0
    for vehicle, (p, c) in pairs.items():
        for k in range(p):
            n += 1
            vis.append(visit(n, 1, vehicle, f"2025-05-{1 + k % 28:02d} 10:00:00"))
        for k in range(c):
            n += 1
            vis.append(visit(n, 1, vehicle, f"2025-06-{1 + k % 28:02d} 10:00:00"))
    vis += [visit(10_001, 1, 15, "2025-07-02 00:00:00"), visit(10_002, 1, 16, "2025-04-02 00:00:00")]
    out = dict((r[1], r[2]) for r in rows(segmentation.behavior_drift(s, v, frame(spark, "visit", vis), AS_OF)))
    assert out == {10: "Safe", 11: "Safe", 12: "Low Churn Risk", 13: "High Churn Risk", 14: "High Churn Risk",
                   15: "Safe"}


def test_plan_downgrades_pairs_and_lookback(spark):
    c = frame(spark, "wash_customer", [dict(customer_id=1, first_name="A", last_name="B")])
    s = frame(spark, "subscription", [sub(1, 1, 10, "2025-03-01", "2025-04-01", plan=4),
                                      sub(2, 1, 10, "2025-04-01", "2025-05-01", plan=2),
                                      sub(3, 1, 10, "2025-05-01", "2025-06-01", plan=3),
                                      sub(4, 1, 10, "2025-06-01", "2025-07-01", plan=2),
                                      sub(5, 1, 11, "2024-11-01", "2024-12-01", plan=3),
                                      sub(6, 1, 11, "2025-05-01", "2025-06-01", plan=1)])
    out = sorted(rows(segmentation.plan_downgrades(c, s, _plans(spark), AS_OF)))
    assert [(r[2], r[6]) for r in out] == [("March 2025", "-2 tiers"), ("May 2025", "-1 tiers")]


def test_fleet_accounts_hand_worked(spark):
    # customer 1 owns five vehicles (one row repeated), customer 2 owns four, customer 3 owns five and never paid
    vehicles = ([dict(vehicle_id=v, customer_id=1) for v in (10, 11, 12, 13, 14, 14)]
                + [dict(vehicle_id=v, customer_id=2) for v in (20, 21, 22, 23)]
                + [dict(vehicle_id=v, customer_id=3) for v in (30, 31, 32, 33, 34)] + [dict(vehicle_id=99)])
    subs = [dict(subscription_id=1, customer_id=1, vehicle_id=10, plan_id=2, is_active=1),
            dict(subscription_id=1, customer_id=1, vehicle_id=10, plan_id=2, is_active=1),
            dict(subscription_id=2, customer_id=1, vehicle_id=11, plan_id=3, is_active=0),
            dict(subscription_id=3, customer_id=3, vehicle_id=30, plan_id=4, is_active=1),
            dict(subscription_id=4, customer_id=2, vehicle_id=20, plan_id=1, is_active=1)]
    pays = [dict(payment_id=1, customer_id=1, amount=Decimal(300)), dict(payment_id=1, customer_id=1, amount=Decimal(300)),
            dict(payment_id=2, customer_id=2, amount=Decimal(500)), dict(payment_id=3, amount=Decimal(200))]
    visits = [dict(visit_id=i, vehicle_id=v) for i, v in ((1, 10), (1, 10), (2, 11), (3, 14), (4, 20), (5, 30))]
    out = segmentation.fleet_accounts(
        customers(spark, 1, 2), frame(spark, "vehicle", vehicles), frame(spark, "subscription", subs),
        frame(spark, "service_plan", PLANS), frame(spark, "payment", pays), frame(spark, "visit", visits)).collect()
    got = {r["customer_id"]: tuple(r)[1:] for r in out}
    assert got == {
        1: ("F1 L1", 5, 2, 1, "Plus", Decimal(300), 0.3, 3, 0.6),
        3: (None, 5, 1, 1, "Unlimited", Decimal(0), 0.0, 1, 0.2),
    }


def test_early_payments_hand_worked(spark):
    pays = [dict(payment_id=1, payment_method_id=1, amount=Decimal(100), payment_date=ts("2025-03-10 09:00:00")),
            dict(payment_id=1, payment_method_id=1, amount=Decimal(100), payment_date=ts("2025-03-10 09:00:00")),
            dict(payment_id=2, payment_method_id=1, amount=Decimal(200), payment_date=ts("2025-03-20 23:59:00")),
            dict(payment_id=3, payment_method_id=None, amount=Decimal(50), payment_date=ts("2025-03-05 00:00:00")),
            dict(payment_id=4, payment_method_id=1, amount=Decimal(70), payment_date=ts("2025-03-01 00:00:00"))]
    subs = [dict(subscription_id=1, payment_id=1, start_date=d("2025-03-15")),
            dict(subscription_id=2, payment_id=1, start_date=d("2025-03-11")),
            dict(subscription_id=3, payment_id=2, start_date=d("2025-03-20")),
            dict(subscription_id=4, payment_id=3, start_date=d("2025-03-06"))]
    methods = frame(spark, "payment_method", [dict(payment_method_id=1, payment_method="Card")])
    out = revenue.early_payments(frame(spark, "payment", pays), frame(spark, "subscription", subs), methods).collect()
    got = {r["payment_method_id"]: tuple(r) for r in out}
    assert got == {1: (d("2025-03-01"), 1, "Card", 2, 1, Decimal(100), 1.0),
                   None: (d("2025-03-01"), None, None, 1, 1, Decimal(50), 1.0)}


def test_fleet_figures_are_gathered_without_joining_them(spark):
    out = segmentation.fleet_accounts(*[frame(spark, t, []) for t in ("wash_customer", "vehicle", "subscription", "service_plan", "payment", "visit")])
    assert out._jdf.queryExecution().analyzed().toString().count("Join LeftOuter") == 2  # names of owners and plans
