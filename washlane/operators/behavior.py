"""Customer behaviour reports: status, acquisition, dormancy, churn risk, engagement.

``as_of`` is the reporting day. It acts as a clock, not a snapshot: look-back
filters have no upper bound, so rows dated after ``as_of`` still count where a
report only bounds the past.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlane.functions.calendar import as_date, date_lit, ts_lit
from washlane.functions.numeric import round_ratio
from washlane.functions.text import full_name_lenient
from washlane.operators.common import plan_caps


def _latest_rows_by_label(customer: DataFrame, subscription: DataFrame) -> DataFrame:
    """Rows holding the latest ``end_date`` per (customer, vehicle), ties kept.

    Subscriptions are first reduced to one row per (customer, vehicle,
    end_date) carrying the number of rows flagged inactive (0) and active
    (anything else), so the ranking window sees at most one row per distinct
    end date of a pair, however many rows one pair (or the NULL vehicle) holds.
    """
    inactive = F.col("is_active") == 0
    per_end = (subscription
               .groupBy("customer_id", "vehicle_id", "end_date")
               .agg(F.sum(F.when(inactive, 1).otherwise(0)).alias("inactive_rows"),
                    F.sum(F.when(inactive, 0).otherwise(1)).alias("active_rows"))
               .join(customer.select("customer_id"), "customer_id", "left_semi"))
    latest = Window.partitionBy("customer_id", "vehicle_id").orderBy(F.col("end_date").desc_nulls_first())
    return per_end.withColumn("_rank", F.rank().over(latest)).where(F.col("_rank") == 1).drop("_rank")


def _label_rows(kept: DataFrame) -> DataFrame:
    """(subscription_status, customer_id, rows) for each label present in a kept row."""
    return kept.select(
        "customer_id",
        F.explode(F.array(
            F.struct(F.lit("Inactive").alias("label"), F.col("inactive_rows").alias("rows")),
            F.struct(F.lit("Active").alias("label"), F.col("active_rows").alias("rows")))).alias("s"),
    ).where(F.col("s.rows") > 0).select(
        F.col("s.label").alias("subscription_status"), "customer_id", F.col("s.rows").alias("rows"))


def subscription_status_counts(customer: DataFrame, subscription: DataFrame) -> DataFrame:
    """Distinct customers whose latest subscription per vehicle is flagged active vs inactive.

    The flag is read as stored, never derived from dates. A customer with one
    vehicle of each kind counts under both labels; a label without rows is
    absent. Ordered by the count ascending.
    """
    labelled = _label_rows(_latest_rows_by_label(customer, subscription))
    return (labelled.groupBy("subscription_status")
            .agg(F.countDistinct("customer_id").alias("total_customers"))
            .orderBy(F.col("total_customers").asc(), "subscription_status"))


def subscription_status_counts_by_vehicle(customer: DataFrame, subscription: DataFrame) -> DataFrame:
    """Latest subscription rows per vehicle by label; tied latest rows each count."""
    labelled = _label_rows(_latest_rows_by_label(customer, subscription))
    return (labelled.groupBy("subscription_status")
            .agg(F.sum("rows").cast("long").alias("total_vehicles"))
            .orderBy(F.col("total_vehicles").asc(), "subscription_status"))


def new_subscribers(subscription: DataFrame, month, key: str = "customer_id") -> DataFrame:
    """Number of ``key`` values whose earliest start ever falls in ``month``.

    The minimum is taken over all history before filtering; NULL keys form one
    group. Always one row.
    """
    first = as_date(month).replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    firsts = subscription.groupBy(key).agg(F.min("start_date").alias("first_start"))
    return (firsts.where((F.col("first_start") >= date_lit(first)) & (F.col("first_start") < date_lit(nxt)))
            .agg(F.count(F.lit(1)).alias("total_new_subs")))


def dormant_customers(customer: DataFrame, vehicle: DataFrame, subscription: DataFrame,
                      visit: DataFrame, as_of, idle_days: int = 30) -> DataFrame:
    """Actively subscribed vehicles not washed for ``idle_days`` (or never), per owner and plate.

    A vehicle counts when any of its subscription rows is flagged active; its
    last visit is taken under any subscription. Rows are (customer, plate):
    the latest visit over that owner's vehicles with the plate.
    """
    cutoff = ts_lit(as_date(as_of) - dt.timedelta(days=idle_days))
    active_vehicles = (vehicle.select("vehicle_id", "customer_id", "license_plate")
                       .join(subscription.where(F.col("is_active") == 1).select("vehicle_id"),
                             "vehicle_id", "left_semi")
                       .join(customer.select("customer_id"), "customer_id", "left_semi"))
    last_visit = (visit.where(F.col("vehicle_id").isNotNull())
                  .groupBy("vehicle_id").agg(F.max("visit_date").alias("last_visit_date")))
    per_plate = (active_vehicles.join(last_visit, "vehicle_id", "left")
                 .groupBy("customer_id", "license_plate")
                 .agg(F.max("last_visit_date").alias("last_visit_date"))
                 .where(F.col("last_visit_date").isNull() | (F.col("last_visit_date") < cutoff)))
    people = customer.select("customer_id", full_name_lenient().alias("full_name"),
                             F.col("email").alias("customer_email"),
                             F.col("phone_number").alias("customer_phone"))
    return (per_plate.join(people, "customer_id")
            .select("customer_id", "full_name", "customer_email", "customer_phone",
                    F.col("license_plate").alias("vehicle_plate"), "last_visit_date")
            .orderBy(F.col("last_visit_date").desc_nulls_last(), "customer_id", "vehicle_plate"))


def multi_vehicle_subscriptions(customer: DataFrame, vehicle: DataFrame, subscription: DataFrame,
                                min_vehicles: int = 2) -> DataFrame:
    """All subscription rows of customers owning at least ``min_vehicles`` vehicles."""
    owners = (vehicle.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_vehicles)
              .join(customer.select("customer_id"), "customer_id", "left_semi")
              .select("customer_id"))
    counts = subscription.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_subscriptions"))
    return counts.join(owners, "customer_id").orderBy("customer_id")


def churn_risk(subscription: DataFrame, visit: DataFrame, as_of, idle_days: int = 60,
               ending_days: int = 14) -> DataFrame:
    """Active subscriptions ending within ``ending_days`` whose last visit under them is stale.

    The join to visits is inner: a subscription that was never used is not
    reported. Ordered by the last visit, oldest first.
    """
    day = as_date(as_of)
    ending = (subscription.where((F.col("is_active") == 1)
                                 & F.col("end_date").between(date_lit(day), date_lit(day + dt.timedelta(days=ending_days))))
              .select("customer_id", "vehicle_id", "subscription_id", "end_date"))
    last = (visit.select("subscription_id", "visit_date")
            .join(ending.select("subscription_id"), "subscription_id", "left_semi")
            .groupBy("subscription_id").agg(F.max("visit_date").alias("last_visit")))
    return (ending.join(last, "subscription_id")
            .where(F.col("last_visit") < ts_lit(day - dt.timedelta(days=idle_days)))
            .select("customer_id", "vehicle_id", "subscription_id", "end_date", "last_visit")
            .orderBy(F.col("last_visit").asc(), "subscription_id"))


def visits_per_subscription(visit: DataFrame, subscriptions: DataFrame | None = None) -> DataFrame:
    """(subscription_id, visits, last_visit) with repeated visit ids counted once.

    When ``subscriptions`` is given, visits are first reduced to those
    subscriptions; the per-subscription count then reuses that join's
    partitioning.
    """
    v = visit.select("subscription_id", "visit_id", "visit_date").where(F.col("subscription_id").isNotNull())
    if subscriptions is not None:
        v = v.join(subscriptions.select("subscription_id"), "subscription_id", "left_semi")
    return v.groupBy("subscription_id").agg(F.countDistinct("visit_id").alias("visits"),
                                            F.max("visit_date").alias("last_visit"))


def engagement_scores(customer: DataFrame, subscription: DataFrame, plan: DataFrame, visit: DataFrame,
                      as_of, cap_overrides: dict | None = None, recent_days: int = 7, mid_days: int = 15,
                      weights=(10, 7.5, 5)) -> DataFrame:
    """Per customer, use of active plans against their caps, weighted by recency.

    Active rows of a vehicle with equal caps pool their visits. Per (customer,
    vehicle, cap) group the weight is ``weights[0]`` if the last visit is
    within ``recent_days``, ``weights[1]`` within ``mid_days``, else
    ``weights[2]`` (also with no visit). The score is the mean over the
    customer's groups with a vehicle of ``visits / cap * weight``, rounded half
    away from zero to 2 places, computed as one exact ratio of whole numbers.
    """
    day = as_date(as_of)
    overrides = {4: 30} if cap_overrides is None else cap_overrides
    w_hi, w_mid, w_lo = (int(round(w * 10)) for w in weights)
    caps = plan_caps(plan, overrides)
    active = (subscription.where(F.col("is_active") == 1)
              .select("subscription_id", "customer_id", "vehicle_id", "plan_id")
              .join(caps.select("plan_id", "cap", "cap_factor", "cap_multiple"), "plan_id"))
    used = visits_per_subscription(visit, active)
    groups = (active.join(used, "subscription_id", "left")
              .groupBy("customer_id", "vehicle_id", "cap", "cap_factor", "cap_multiple")
              .agg(F.sum(F.coalesce("visits", F.lit(0))).alias("visits"), F.max("last_visit").alias("last_visit")))
    weight10 = (F.when(F.col("last_visit") >= ts_lit(day - dt.timedelta(days=recent_days)), w_hi)
                .when(F.col("last_visit") >= ts_lit(day - dt.timedelta(days=mid_days)), w_mid)
                .otherwise(w_lo))
    per_customer = (groups.groupBy("customer_id").agg(
        F.sum(F.col("visits") * F.col("cap_factor") * weight10).alias("_num"),
        F.count("vehicle_id").alias("_groups"),
        F.max("cap_multiple").alias("_multiple")))
    score = round_ratio(F.col("_num"), F.col("_multiple") * F.col("_groups") * 10)
    return (per_customer.join(customer.select("customer_id", "city_id"), "customer_id")
            .select("customer_id", "city_id", score.alias("engagement_score")))


def top_engaged_by_city(scores: DataFrame, customer: DataFrame, city: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-scoring customers of each home city.

    Ties fall to the older account, then the lower id; a NULL score ranks
    last. Customers without a known city drop out; namesake cities stay apart.
    """
    ranked_by = Window.partitionBy("city_id").orderBy(
        F.col("engagement_score").desc_nulls_last(), F.col("created_date").asc_nulls_last(),
        F.col("customer_id").asc())
    people = customer.select("customer_id", "first_name", "last_name", "email", "phone_number", "created_date")
    top = (scores.where(F.col("city_id").isNotNull())
           .join(people, "customer_id")
           .withColumn("engagement_rank", F.row_number().over(ranked_by))
           .where(F.col("engagement_rank") <= n))
    return (top.join(city.select("city_id", "city_name"), "city_id")
            .select("city_name", full_name_lenient().alias("customer_name"),
                    F.col("email").alias("customer_email"), F.col("phone_number").alias("customer_phone"),
                    "engagement_score", F.col("engagement_rank").cast("int")))
