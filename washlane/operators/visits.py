"""Visit analytics: store load and ratings, vehicle habits, customer profiles.

Repeated rows of one ``visit_id`` are copies and count once. Per-store
figures are always aggregated before any window runs over them: one store
(the flagship) takes a large share of all visits, so no operator here sorts
raw visits by store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from washlane.functions.calendar import add_months, date_lit, month_index, month_of, month_start, ts_lit
from washlane.functions.text import feedback_key
from washlane.operators.common import spread

DAY_MICROS = 86_400_000_000.0


def distinct_visits(visit: DataFrame, *columns: str) -> DataFrame:
    """One row per visit with ``visit_id`` and ``columns``."""
    return visit.select("visit_id", *[c for c in columns if c != "visit_id"]).distinct()


def _valid_rating():
    return F.col("rating").between(1, 5)


def visit_gap_stats(visit: DataFrame) -> DataFrame:
    """Typical and longest gap in days between consecutive washes of each vehicle.

    The gaps are found in two steps so that no single vehicle's whole history
    is sorted in one task: first within each (vehicle, day), then across the
    days of a vehicle, using one summary row per (vehicle, day).
    """
    washes = (visit.where(F.col("vehicle_id").isNotNull() & F.col("visit_date").isNotNull())
              .select("visit_id", "vehicle_id", "visit_date", F.col("visit_date").cast("date").alias("day")))
    v = spread(washes, "vehicle_id", "day").distinct()  # copies of a visit share its vehicle and day
    in_day = Window.partitionBy("vehicle_id", "day").orderBy("visit_date")
    gaps = v.withColumn("gap", F.timestamp_diff("MICROSECOND", F.lag("visit_date").over(in_day), F.col("visit_date")))
    days = gaps.groupBy("vehicle_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("visit_date").alias("first"), F.max("visit_date").alias("last"),
        F.max("gap").alias("inner_gap"))
    across = Window.partitionBy("vehicle_id").orderBy("day")
    days = days.withColumn("boundary_gap",
                           F.timestamp_diff("MICROSECOND", F.lag("last").over(across), F.col("first")))
    per = days.groupBy("vehicle_id").agg(
        F.sum("n").alias("visits"), F.min("first").alias("first_visit"), F.max("last").alias("last_visit"),
        F.max(F.greatest(F.coalesce("inner_gap", F.lit(0)), F.coalesce("boundary_gap", F.lit(0)))).alias("max_gap"))
    span = F.timestamp_diff("MICROSECOND", F.col("first_visit"), F.col("last_visit")).cast("double")
    return per.where(F.col("visits") >= 2).select(
        "vehicle_id", F.col("visits").cast("long"), "first_visit", "last_visit",
        (span / DAY_MICROS / (F.col("visits") - 1)).alias("mean_gap_days"),
        (F.col("max_gap").cast("double") / DAY_MICROS).alias("max_gap_days"))


def store_rating_trend(visit: DataFrame) -> DataFrame:
    """Monthly rating per store, a pooled three-calendar-month rolling rating and last month's rating."""
    v = distinct_visits(visit, "store_id", "visit_date", "rating").where(F.col("store_id").isNotNull())
    monthly = v.groupBy("store_id", month_of("visit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(F.when(_valid_rating(), F.col("rating"))).alias("r_sum"),
        F.count(F.when(_valid_rating(), F.lit(1))).alias("r_n"))
    monthly = monthly.withColumn("m", month_index("month"))
    by_store = Window.partitionBy("store_id").orderBy("m")
    last3 = by_store.rangeBetween(-2, 0)
    prev = by_store.rangeBetween(-1, -1)

    def ratio(total, count):
        return F.when(count > 0, total.cast("double") / count)

    return monthly.select(
        "store_id", "month", "visits",
        ratio(F.col("r_sum"), F.col("r_n")).alias("avg_rating"),
        ratio(F.sum("r_sum").over(last3), F.sum("r_n").over(last3)).alias("rolling_avg_3m"),
        ratio(F.sum("r_sum").over(prev), F.sum("r_n").over(prev)).alias("prev_avg_rating"))


def monthly_visit_streaks(visit: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months in which each vehicle was washed."""
    months = (visit.where(F.col("vehicle_id").isNotNull() & F.col("visit_date").isNotNull())
              .select("vehicle_id", month_index("visit_date").alias("m")).distinct())
    order = Window.partitionBy("vehicle_id").orderBy("m")
    runs = (months.withColumn("run", F.col("m") - F.row_number().over(order))
            .groupBy("vehicle_id", "run").agg(F.count(F.lit(1)).alias("length"), F.min("m").alias("start"),
                                              F.max("m").alias("end")))
    per = runs.groupBy("vehicle_id").agg(
        F.sum("length").alias("active_months"), F.count(F.lit(1)).alias("streaks"),
        F.max(F.struct(F.col("length"), (-F.col("start")).alias("neg_start"))).alias("best"),
        F.max("end").alias("last_m"))

    def month_date(index):
        return F.make_date((index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))

    return per.select(
        "vehicle_id", F.col("active_months").cast("int"), F.col("streaks").cast("int"),
        F.col("best.length").cast("int").alias("longest_streak"),
        month_date(-F.col("best.neg_start")).alias("longest_start"),
        month_date(F.col("last_m")).alias("last_active_month"))


def store_home_affinity(visit: DataFrame, subscription: DataFrame) -> DataFrame:
    """Share of each store's washes that come from vehicles subscribed at another store.

    Visits are first counted per (store, subscription), so the join to
    ``subscription`` sees one row per pair rather than one per visit.
    """
    per_pair = (distinct_visits(visit, "store_id", "subscription_id").where(F.col("store_id").isNotNull())
                .groupBy("store_id", "subscription_id").agg(F.count(F.lit(1)).alias("n")))
    homes = (subscription.where(F.col("store_id").isNotNull())
             .select("subscription_id", F.col("store_id").alias("home_store")))
    joined = per_pair.join(homes, "subscription_id", "left")
    per_store = joined.groupBy("store_id").agg(
        F.sum("n").alias("visits"),
        F.sum(F.when(F.col("home_store").isNotNull(), F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("home_store") == F.col("store_id"), F.col("n")).otherwise(0)).alias("home_visits"))
    return per_store.select(
        "store_id", F.col("visits").cast("long"), F.col("matched").cast("long"),
        F.col("home_visits").cast("long"),
        F.when(F.col("matched") > 0,
               (F.col("matched") - F.col("home_visits")).cast("double") / F.col("matched")).alias("away_share"))


def store_monthly_performance(visit: DataFrame) -> DataFrame:
    """Visits, distinct vehicles, mean rating and low-rating share per store and month."""
    v = distinct_visits(visit, "store_id", "vehicle_id", "visit_date", "rating").where(F.col("store_id").isNotNull())
    valid = _valid_rating()
    per = v.groupBy("store_id", month_of("visit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("vehicle_id").alias("vehicles"),
        F.sum(F.when(valid, F.col("rating"))).alias("r_sum"), F.count(F.when(valid, 1)).alias("r_n"),
        F.count(F.when(F.col("rating").isin(1, 2), 1)).alias("low"))
    return per.select(
        "store_id", "month", "visits", "vehicles",
        F.when(F.col("r_n") > 0, F.col("r_sum").cast("double") / F.col("r_n")).alias("avg_rating"),
        F.when(F.col("r_n") > 0, F.col("low").cast("double") / F.col("r_n")).alias("low_rating_share"))


def store_hourly_load(visit: DataFrame) -> DataFrame:
    """Visits per store, weekday (1 = Monday) and hour of day, as stored (no zone shift)."""
    v = distinct_visits(visit, "store_id", "visit_date").where(
        F.col("store_id").isNotNull() & F.col("visit_date").isNotNull())
    return v.groupBy("store_id", (F.weekday("visit_date") + 1).alias("weekday"),
                     F.hour("visit_date").alias("hour")).agg(F.count(F.lit(1)).alias("visits"))


def feedback_summary(visit: DataFrame) -> DataFrame:
    """Frequency and mean rating of each feedback text after normalising case and spacing."""
    v = distinct_visits(visit, "feedback", "rating").where(F.col("feedback").isNotNull())
    valid = _valid_rating()
    per = v.groupBy(feedback_key("feedback").alias("feedback_key")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum(F.when(valid, F.col("rating"))).alias("r_sum"), F.count(F.when(valid, 1)).alias("r_n"))
    return per.select("feedback_key", "visits",
                      F.when(F.col("r_n") > 0, F.col("r_sum").cast("double") / F.col("r_n")).alias("avg_rating"))


def monthly_active_vehicles(spark: SparkSession, subscription: DataFrame, visit: DataFrame,
                            first_month, last_month) -> DataFrame:
    """Per month of the span, vehicles that visited and vehicles whose period overlaps the month."""
    first, last = month_start(first_month), month_start(last_month)
    months_between = (last.year - first.year) * 12 + last.month - first.month
    spine = spark.range(months_between + 1).select(
        F.add_months(date_lit(first), F.col("id").cast("int")).alias("month"))
    in_span = (F.col("visit_date") >= ts_lit(first)) & (F.col("visit_date") < ts_lit(add_months(last, 1)))
    visiting = (visit.where(F.col("vehicle_id").isNotNull() & in_span)
                .select("vehicle_id", month_of("visit_date").alias("month")).distinct()
                .groupBy("month").agg(F.count(F.lit(1)).alias("visiting_vehicles")))
    lo, hi = date_lit(first), date_lit(last)
    spans = (subscription.where(F.col("vehicle_id").isNotNull() & (F.col("start_date") <= F.last_day(hi))
                                & (F.col("end_date") >= lo))
             .select("vehicle_id", F.greatest(month_of("start_date"), lo).alias("m0"),
                     F.least(month_of("end_date"), hi).alias("m1")).where("m0 <= m1"))
    subscribed = (spans.select("vehicle_id", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 1 MONTH")))
                               .alias("month"))
                  .distinct().groupBy("month").agg(F.count(F.lit(1)).alias("subscribed_vehicles")))
    return (spine.join(visiting, "month", "left").join(subscribed, "month", "left")
            .select("month", F.coalesce("visiting_vehicles", F.lit(0)).alias("visiting_vehicles"),
                    F.coalesce("subscribed_vehicles", F.lit(0)).alias("subscribed_vehicles")))


def customer_360(customer: DataFrame, vehicle: DataFrame, subscription: DataFrame, payment: DataFrame,
                 visit: DataFrame) -> DataFrame:
    """One profile row per customer: vehicles, subscriptions, money paid and washes.

    Every fact table is reduced per customer (visits per vehicle first) before
    the joins, so each join sees at most one row per customer.
    """
    vehicles = (vehicle.where(F.col("customer_id").isNotNull())
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("vehicles")))
    subs = (subscription.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count(F.when(F.col("is_active") == 1, 1)).alias("active_subscriptions")))
    paid = (payment.select("payment_id", "customer_id", "amount").distinct()
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.sum("amount").alias("total_paid")))
    valid = _valid_rating()
    per_vehicle = (distinct_visits(visit, "vehicle_id", "visit_date", "rating")
                   .where(F.col("vehicle_id").isNotNull())
                   .groupBy("vehicle_id").agg(
                       F.count(F.lit(1)).alias("visits"), F.max("visit_date").alias("last_visit"),
                       F.sum(F.when(valid, F.col("rating"))).alias("r_sum"),
                       F.count(F.when(valid, 1)).alias("r_n")))
    washes = (per_vehicle.join(vehicle.select("vehicle_id", "customer_id").where(F.col("customer_id").isNotNull()),
                               "vehicle_id")
              .groupBy("customer_id").agg(F.sum("visits").alias("visits"), F.max("last_visit").alias("last_visit"),
                                          F.sum("r_sum").alias("r_sum"), F.sum("r_n").alias("r_n")))
    zero = F.lit(0).cast("long")
    return (customer.select("customer_id")
            .join(vehicles, "customer_id", "left").join(subs, "customer_id", "left")
            .join(paid, "customer_id", "left").join(washes, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("vehicles", zero).alias("vehicles"),
                    F.coalesce("subscriptions", zero).alias("subscriptions"),
                    F.coalesce("active_subscriptions", zero).alias("active_subscriptions"),
                    F.coalesce("total_paid", F.lit(0)).cast("decimal(29,0)").alias("total_paid"),
                    F.coalesce("visits", zero).cast("long").alias("visits"),
                    "last_visit",
                    F.when(F.col("r_n") > 0, F.col("r_sum").cast("double") / F.col("r_n")).alias("avg_rating")))
