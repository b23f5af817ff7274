"""Customer segmentation and subscription life-cycle reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlane.functions.calendar import (add_months, as_date, date_lit, month_index, month_of, month_start,
                                         month_year_label, ts_lit)
from washlane.functions.numeric import percent_label, round_ratio
from washlane.functions.text import full_name_strict
from washlane.operators.behavior import visits_per_subscription
from washlane.operators.common import multi_vehicle_owners, plan_caps, with_next
from washlane.session import stored


def plan_mix(subscription: DataFrame, plan: DataFrame, formatted: bool = True) -> DataFrame:
    """Distinct active customers per plan and each plan's share of the sum of those counts.

    A customer on two plans counts in both, so the shares divide by the sum of
    the per-plan counts, not by the number of customers.
    """
    per_plan = (subscription.where(F.col("is_active") == 1).select("plan_id", "customer_id")
                .join(plan.select("plan_id", "plan_name"), "plan_id")
                .groupBy("plan_id", "plan_name")
                .agg(F.countDistinct("customer_id").alias("total_customer")))
    share = round_ratio(F.col("total_customer") * 100, F.sum("total_customer").over(Window.partitionBy()))
    out = per_plan.select("plan_name", "total_customer", share.alias("ratio"))
    if not formatted:
        return out
    # plain number text, leading zero kept: '52.80%', '0.50%'
    return out.select("plan_name", "total_customer", F.concat(F.col("ratio").cast("string"), F.lit("%")).alias("ratio"))


def visit_frequency_segments(customer: DataFrame, subscription: DataFrame, plan: DataFrame, visit: DataFrame,
                             low: float = 0.25, high: float = 0.5, cap_overrides: dict | None = None) -> DataFrame:
    """Low / Medium / High use of each actively subscribed vehicle against its plan cap.

    Visits reach a vehicle through its active subscriptions (inner join: an
    unvisited subscription contributes nothing). Rows of one vehicle with equal
    caps pool; a vehicle under two caps gives two rows. Both bounds are Medium.
    """
    overrides = {4: 30} if cap_overrides is None else cap_overrides
    caps = plan_caps(plan, overrides).select("plan_id", "cap")
    active = (subscription.where(F.col("is_active") == 1)
              .select("subscription_id", "customer_id", "vehicle_id", "plan_id")
              .join(caps, "plan_id"))
    used = visits_per_subscription(visit, active)
    groups = (active.join(used, "subscription_id")
              .groupBy("customer_id", "vehicle_id", "cap").agg(F.sum("visits").alias("visits")))
    visits, cap = F.col("visits").cast("decimal(38,6)"), F.col("cap").cast("decimal(38,6)")
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    frequency = F.when(visits < lo * cap, "Low").when(visits > hi * cap, "High").otherwise("Medium")
    people = customer.select("customer_id", full_name_strict().alias("full_name"))
    return groups.join(people, "customer_id").select(
        "customer_id", "full_name", "vehicle_id", frequency.alias("visit_frequency"))


def multi_vehicle_visits(vehicle: DataFrame, visit: DataFrame, as_of, days: int = 30,
                         min_vehicles: int = 2) -> DataFrame:
    """Visits since ``days`` before ``as_of`` per vehicle of owners of several vehicles."""
    since = ts_lit(as_date(as_of) - dt.timedelta(days=days))
    fleet = (vehicle.select("customer_id", "vehicle_id")
             .join(multi_vehicle_owners(vehicle, min_vehicles), "customer_id", "left_semi"))
    counts = (visit.where((F.col("visit_date") >= since) & F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id").agg(F.countDistinct("visit_id").alias("total_visit")))
    return (fleet.join(counts, "vehicle_id").select("customer_id", "vehicle_id", "total_visit")
            .orderBy("customer_id", "vehicle_id"))


def behavior_drift(subscription: DataFrame, vehicle: DataFrame, visit: DataFrame, as_of,
                   high_risk_drop: float = 0.5) -> DataFrame:
    """This month's visits against last month's per vehicle, labelled by churn risk.

    All vehicles of owners with an active subscription are candidates; a
    vehicle needs a visit since the start of last month to appear. The change
    is rounded to 2 places before it is classified.
    """
    current = month_start(as_of)
    previous, following = add_months(current, -1), add_months(current, 1)
    candidates = (vehicle.select("customer_id", "vehicle_id")
                  .join(subscription.where(F.col("is_active") == 1).select("customer_id"), "customer_id", "left_semi"))
    recent = (visit.where((F.col("visit_date") >= ts_lit(previous)) & F.col("vehicle_id").isNotNull())
              .select("visit_id", "vehicle_id", "visit_date").distinct())
    in_prev = F.col("visit_date") < ts_lit(current)
    in_cur = (F.col("visit_date") >= ts_lit(current)) & (F.col("visit_date") < ts_lit(following))
    counts = recent.groupBy("vehicle_id").agg(
        F.sum(F.when(in_prev, 1).otherwise(0)).alias("p"), F.sum(F.when(in_cur, 1).otherwise(0)).alias("c"))
    return candidates.join(counts, "vehicle_id").select("customer_id", "vehicle_id", _drift_label(high_risk_drop).alias("customer_status"))


def _drift_label(high_risk_drop: float) -> F.Column:
    """Churn risk of a vehicle with ``p`` visits in one month and ``c`` in the next."""
    drift = round_ratio(F.col("c") - F.col("p"), F.col("p"))
    return (F.when(F.col("p") == 0, "Safe").when(drift >= 0, "Safe")
            .when(drift <= F.lit(Decimal(str(-high_risk_drop))), "High Churn Risk").otherwise("Low Churn Risk"))


def drift_label_backtest(subscription: DataFrame, visit: DataFrame, first_month, last_month,
                         high_risk_drop: float = 0.5) -> DataFrame:
    """(month, customer_status, vehicles, lost, lost_share): what became of the vehicles behind each churn label.

    Each month labels the vehicles subscribed on its last day that were washed in
    it or the month before. They are lost if they are not subscribed on the last
    day of the next month. Periods count whatever their active flag says.
    """
    first, last = month_start(first_month), month_start(last_month)
    one_month = F.expr("INTERVAL 1 MONTH")
    in_range = F.col("month").between(date_lit(first), date_lit(add_months(last, 1)))
    subscribed = (subscription.where(F.col("vehicle_id").isNotNull() & (F.col("end_date") > F.col("start_date")))
                  .select("vehicle_id", "start_date", "end_date",
                          F.explode(F.sequence(month_of("start_date"), month_of("end_date"), one_month)).alias("month"))
                  .where(in_range & F.last_day("month").between(F.col("start_date"), F.date_sub("end_date", 1)))
                  .select("vehicle_id", "month").distinct())
    washed = (visit.where(F.col("vehicle_id").isNotNull() & (F.col("visit_date") >= ts_lit(add_months(first, -1)))
                          & (F.col("visit_date") < ts_lit(add_months(last, 1))))
              .select("visit_id", "vehicle_id", month_of("visit_date").alias("month")).distinct()
              .groupBy("vehicle_id", "month").agg(F.count(F.lit(1)).alias("n")))
    pairs = washed.select("vehicle_id", F.explode(F.array(
        F.struct("month", F.lit(0).cast("long").alias("p"), F.col("n").alias("c")),
        F.struct(F.add_months("month", 1).alias("month"), F.col("n").alias("p"), F.lit(0).cast("long").alias("c")))).alias("r"))
    counts = (pairs.select("vehicle_id", "r.*").where(F.col("month").between(date_lit(first), date_lit(last)))
              .groupBy("vehicle_id", "month").agg(F.sum("p").alias("p"), F.sum("c").alias("c")))
    later = subscribed.select("vehicle_id", F.add_months("month", -1).alias("month"), F.lit(True).alias("stays"))
    labelled = counts.join(subscribed, ["vehicle_id", "month"]).join(later, ["vehicle_id", "month"], "left")
    per_label = labelled.groupBy("month", _drift_label(high_risk_drop).alias("customer_status")).agg(
        F.count(F.lit(1)).alias("vehicles"), F.count(F.when(F.col("stays").isNull(), 1)).alias("lost"))
    return per_label.withColumn("lost_share", F.col("lost") / F.col("vehicles"))


def _plan_steps(customer: DataFrame, subscription: DataFrame, plan: DataFrame, as_of, lookback_months: int,
                fell: bool, label: str) -> DataFrame:
    """Consecutive subscriptions of a vehicle where the plan tier (``plan_id``) fell or rose.

    Within (customer, vehicle), rows are ordered by start month, then start
    date and id, and paired with the next row, active or not. Pairs whose
    earlier row started in the last ``lookback_months`` months are kept; the
    ``label`` column is the signed tier difference, as in ``-1 tiers``.
    """
    since = add_months(month_start(as_of), -lookback_months)
    # the next row never starts in an earlier month, so older rows are not needed
    subs = (subscription.where(F.col("start_date") >= date_lit(since))
            .select("subscription_id", "customer_id", "vehicle_id", "plan_id", "start_date"))
    step = (F.col("next_plan_id") < F.col("plan_id")) if fell else (F.col("next_plan_id") > F.col("plan_id"))
    paired = (with_next(subs, ["customer_id", "vehicle_id"], month_of("start_date"), ["start_date", "subscription_id"],
                        ["plan_id", "start_date"])
              .withColumnRenamed("next_start_date", "next_start")
              .where(step))
    names = plan.select("plan_id", "plan_name")
    next_names = plan.select(F.col("plan_id").alias("next_plan_id"), F.col("plan_name").alias("next_plan_name"))
    people = customer.select("customer_id", full_name_strict().alias("full_name"))
    return (paired.join(names, "plan_id").join(next_names, "next_plan_id").join(people, "customer_id")
            .select("full_name", "vehicle_id",
                    month_year_label(month_of("start_date")).alias("start_month"), "plan_name",
                    month_year_label(month_of("next_start")).alias("next_month"), "next_plan_name",
                    F.concat((F.col("next_plan_id") - F.col("plan_id")).cast("string"), F.lit(" tiers"))
                    .alias(label)))


def plan_downgrades(customer: DataFrame, subscription: DataFrame, plan: DataFrame, as_of,
                    lookback_months: int = 6) -> DataFrame:
    """Consecutive subscriptions of a vehicle where the plan tier fell, the earlier one recent."""
    return _plan_steps(customer, subscription, plan, as_of, lookback_months, fell=True, label="downgrade")


def plan_upgrades(customer: DataFrame, subscription: DataFrame, plan: DataFrame, as_of,
                  lookback_months: int = 6) -> DataFrame:
    """Consecutive subscriptions of a vehicle where the plan tier rose, the earlier one recent; sizes upsell."""
    return _plan_steps(customer, subscription, plan, as_of, lookback_months, fell=False, label="upgrade")


def plan_transition_matrix(subscription: DataFrame) -> DataFrame:
    """Moves between plans over consecutive subscriptions of each vehicle, staying included."""
    subs = (subscription.where(F.col("vehicle_id").isNotNull() & F.col("plan_id").isNotNull())
            .select("vehicle_id", "subscription_id", "start_date", F.col("plan_id").alias("from_plan_id")))
    moves = (with_next(subs, ["vehicle_id"], month_of("start_date"), ["start_date", "subscription_id"],
                       ["from_plan_id"])
             .withColumnRenamed("next_from_plan_id", "to_plan_id")
             .where(F.col("to_plan_id").isNotNull()))
    return moves.groupBy("from_plan_id", "to_plan_id").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("vehicle_id").alias("vehicles"))


def renewed_periods(ended: DataFrame, subscription: DataFrame, before_days: int = 3, after_days: int = 7) -> DataFrame:
    """``subscription_id`` of the periods in ``ended`` that another period of the vehicle renews.

    The other period starts from ``before_days`` before to ``after_days`` after
    the end. Days are cut into blocks as long as that span, so each period looks
    into two blocks of its vehicle and never meets all the vehicle's rows.
    """
    def block(day: F.Column) -> F.Column:
        return F.floor(F.unix_date(day) / (before_days + after_days + 1))

    first, last = F.date_sub("end_date", before_days), F.date_add("end_date", after_days)
    looks = ended.select("subscription_id", "vehicle_id", first.alias("_first"), last.alias("_last"),
                         F.explode(F.array_distinct(F.array(block(first), block(last)))).alias("_block"))
    starts = subscription.where(F.col("vehicle_id").isNotNull()).select(
        F.col("subscription_id").alias("_other"), "vehicle_id", "start_date", block(F.col("start_date")).alias("_block"))
    return (looks.join(starts, ["vehicle_id", "_block"])
            .where(F.col("start_date").between(F.col("_first"), F.col("_last")) & (F.col("_other") != F.col("subscription_id")))
            .select("subscription_id").distinct())


def renewal_rate(subscription: DataFrame, as_of, before_days: int = 3, after_days: int = 7) -> DataFrame:
    """Per month of ending and plan, the share of ended subscriptions renewed in time."""
    ended = (subscription.where(F.col("vehicle_id").isNotNull() & F.col("plan_id").isNotNull()
                                & (F.col("end_date") <= date_lit(as_date(as_of))))
             .select("subscription_id", "vehicle_id", "plan_id", "end_date"))
    renewed = renewed_periods(ended, subscription, before_days, after_days).withColumn("_renewed", F.lit(1))
    flagged = ended.join(renewed, "subscription_id", "left")
    return (flagged.groupBy(month_of("end_date").alias("end_month"), "plan_id")
            .agg(F.count(F.lit(1)).alias("ended"), F.count("_renewed").alias("renewed"))
            .withColumn("renewal_rate", F.col("renewed").cast("double") / F.col("ended")))


def over_cap_usage(subscription: DataFrame, plan: DataFrame, visit: DataFrame) -> DataFrame:
    """Subscriptions with more visits inside their period than the plan's stored monthly cap."""
    subs = (subscription.select("subscription_id", "vehicle_id", "plan_id", "start_date", "end_date")
            .join(plan.select("plan_id", F.col("max_visit_per_month").alias("cap")), "plan_id"))
    inside = (visit.select("subscription_id", "visit_id", "visit_date")
              .join(subs.select("subscription_id", "start_date", "end_date"), "subscription_id")
              .where((F.col("visit_date") >= F.col("start_date").cast("timestamp_ntz"))
                     & (F.col("visit_date") < F.col("end_date").cast("timestamp_ntz")))
              .groupBy("subscription_id").agg(F.countDistinct("visit_id").alias("visits")))
    return (subs.join(inside, "subscription_id").where(F.col("visits") > F.col("cap"))
            .select("subscription_id", "vehicle_id", "plan_id", "cap", "visits",
                    (F.col("visits") - F.col("cap")).cast("long").alias("excess")))


def cohort_retention(subscription: DataFrame) -> DataFrame:
    """Customers by month of first subscription and how many start again in each later month."""
    starts = (subscription.where(F.col("customer_id").isNotNull())
              .select("customer_id", month_of("start_date").alias("month")).distinct())
    cohorts = starts.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (starts.join(cohorts, "customer_id")
              .withColumn("months_since", (month_index("month") - month_index("cohort_month")).cast("int"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers")))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "customers", "cohort_size")


def revenue_by_plan_month(subscription: DataFrame, plan: DataFrame) -> DataFrame:
    """Starts, distinct vehicles and list-price revenue per plan and month of start."""
    return (subscription.select("plan_id", "vehicle_id", "start_date")
            .join(plan.select("plan_id", "plan_name", "price"), "plan_id")
            .groupBy(month_of("start_date").alias("month"), "plan_id", "plan_name")
            .agg(F.count(F.lit(1)).alias("starts"), F.countDistinct("vehicle_id").alias("vehicles"),
                 F.sum("price").cast("decimal(29,0)").alias("list_revenue")))


def churned_customers_monthly(subscription: DataFrame, as_of) -> DataFrame:
    """Per month, customers whose last subscription period ever ended then (up to ``as_of``)."""
    finals = (subscription.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.max("end_date").alias("final_end")))
    return (finals.where(F.col("final_end") <= date_lit(as_of))
            .groupBy(month_of("final_end").alias("month")).agg(F.count(F.lit(1)).alias("churned")))


def fleet_accounts(customer: DataFrame, vehicle: DataFrame, subscription: DataFrame, plan: DataFrame,
                   payment: DataFrame, visit: DataFrame, min_vehicles: int = 5) -> DataFrame:
    """Owners of at least ``min_vehicles`` distinct vehicles, for account management.

    Per owner: vehicles; subscriptions and active subscriptions billed to them
    (distinct ids); the plan most of those subscriptions are on (ties go to the
    lowest plan id); revenue from their distinct payments and its share of all
    payment revenue; distinct visits of their vehicles and visits per vehicle.
    The owners are found first and stored, as every figure needs them. Each figure
    is aggregated per owner and stored too: one task working on all of them would
    hold the memory of every step at once. The revenue total is a scalar subquery.
    """
    fleet = stored(vehicle.where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id").agg(F.countDistinct("vehicle_id").alias("vehicles"))
                   .where(F.col("vehicles") >= min_vehicles), "fleet_owners")
    subs = (subscription.where(F.col("customer_id").isNotNull() & F.col("subscription_id").isNotNull())
            .join(fleet.select("customer_id"), "customer_id", "left_semi"))
    counts = (subs.groupBy("customer_id", "subscription_id")
              .agg(F.max((F.col("is_active") == 1).cast("int")).alias("_active"))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("subscriptions"),
                                          F.coalesce(F.sum("_active"), F.lit(0)).alias("active_subscriptions")))
    per_plan = (subs.where(F.col("plan_id").isNotNull()).select("customer_id", "plan_id", "subscription_id").distinct()
                .groupBy("customer_id", "plan_id").agg(F.count(F.lit(1)).alias("_n")))
    top = (per_plan.groupBy("customer_id").agg(F.max(F.struct("_n", (-F.col("plan_id")).alias("_neg"))).alias("_top"))
           .select("customer_id", (-F.col("_top._neg")).alias("plan_id")))
    paid = payment.select("payment_id", "customer_id", "amount").distinct()
    total = paid.select(F.sum("amount").cast("double")).scalar()
    revenue = (paid.join(fleet.select("customer_id"), "customer_id", "left_semi")
               .groupBy("customer_id").agg(F.sum("amount").alias("revenue")))
    owned = (vehicle.where(F.col("vehicle_id").isNotNull()).select("customer_id", "vehicle_id").distinct()
             .join(fleet.select("customer_id"), "customer_id", "left_semi"))
    visits = (visit.where(F.col("vehicle_id").isNotNull()).select("visit_id", "vehicle_id")
              .join(owned, "vehicle_id").select("customer_id", "visit_id").distinct()
              .groupBy("customer_id").agg(F.count("visit_id").alias("visits")))
    people = customer.select("customer_id", full_name_strict().alias("full_name"))
    figures = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                     [fleet, *[stored(figure, "fleet_figures") for figure in (counts, top, revenue, visits)]])
    owners = figures.groupBy("customer_id").agg(*[F.max(c).alias(c) for c in figures.columns if c != "customer_id"])
    out = (owners.join(people, "customer_id", "left")
           .join(plan.select("plan_id", F.col("plan_name").alias("top_plan_name")), "plan_id", "left"))
    revenue_col = F.coalesce("revenue", F.lit(0).cast("decimal(29,0)"))
    visits_col = F.coalesce("visits", F.lit(0)).cast("long")
    return out.select(
        "customer_id", "full_name", F.col("vehicles").cast("long"),
        F.coalesce("subscriptions", F.lit(0)).cast("long").alias("subscriptions"),
        F.coalesce("active_subscriptions", F.lit(0)).cast("long").alias("active_subscriptions"),
        "top_plan_name", revenue_col.alias("revenue"), (revenue_col.cast("double") / total).alias("revenue_share"),
        visits_col.alias("visits"), (visits_col / F.col("vehicles")).alias("visits_per_vehicle"))
