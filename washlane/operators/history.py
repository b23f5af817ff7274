"""Visit history for analysts: one wide table without contact data, and bookings put right."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.functions.calendar import day_of, month_of
from washlane.operators.common import distinct_by_key
from washlane.operators.maintenance import dedupe_rows


def visit_mart(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per visit with its store's place, its vehicle's model and the plan and home city of who pays.

    No visit is lost: what hangs on a missing or unknown reference is NULL. The
    vehicle is the visit's own, the payer that of its subscription. Small tables
    are joined with each other first, so that each visit is joined three times.
    """
    city = tables["city"]
    stores = (tables["store"].select("store_id", "city_id").join(city, "city_id", "left")
              .join(tables["province"], "province_id", "left")
              .select("store_id", F.col("city_name").alias("store_city"), F.col("province_name").alias("store_province")))
    vehicles = (tables["vehicle"].select("vehicle_id", "vehicle_type_id").join(tables["vehicle_type"], "vehicle_type_id", "left")
                .join(tables["vehicle_brand"], "vehicle_brand_id", "left").select("vehicle_id", "vehicle_type", "vehicle_brand_name"))
    homes = tables["wash_customer"].select("customer_id", "city_id").join(city, "city_id").select(
        "customer_id", F.col("city_name").alias("home_city"))
    payers = (tables["subscription"].select("subscription_id", "customer_id", "plan_id")
              .join(tables["service_plan"].select("plan_id", "plan_name"), "plan_id", "left")
              .join(homes, "customer_id", "left").select("subscription_id", "customer_id", "plan_name", "home_city"))
    visits = distinct_by_key(tables["visit"], "visit_id", "visit_date", "rating", "store_id", "vehicle_id", "subscription_id")
    return (visits.join(stores, "store_id", "left").join(vehicles, "vehicle_id", "left").join(payers, "subscription_id", "left")
            .select("visit_id", "visit_date", "rating", "store_id", "store_city", "store_province", "vehicle_id",
                    "vehicle_type", "vehicle_brand_name", "customer_id", "plan_name", "home_city"))


def rebooked_visits(visit: DataFrame, subscription: DataFrame) -> DataFrame:
    """Visits booked on a subscription that covered their vehicle that day, with ``old_subscription_id`` and ``outcome``.

    A visit keeps its subscription if that one fits ('kept'); otherwise it moves to
    the fitting one that started last, ties going to the highest id ('moved').
    Without any it stays as it is ('open'). Periods are matched by vehicle and
    month, so a vehicle's long history is not compared with all its visits. The
    visits then meet the periods of their vehicle and day once, and copies are
    removed where they lie, so the wide rows are moved only once.
    """
    fits = (F.col("start_date") <= F.col("day")) & (F.col("day") < F.col("end_date"))
    periods = subscription.where("end_date > start_date AND vehicle_id IS NOT NULL")
    by_month = periods.select("subscription_id", "vehicle_id", "start_date", "end_date", F.explode(F.sequence(
        month_of("start_date"), month_of(F.date_sub("end_date", 1)), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    wash_days = visit.where("vehicle_id IS NOT NULL").select("vehicle_id", day_of("visit_date").alias("day")).distinct()
    covering = (wash_days.withColumn("month", month_of("day")).join(by_month, ["vehicle_id", "month"]).where(fits)
                .groupBy("vehicle_id", "day").agg(F.max(F.struct("start_date", "subscription_id"))["subscription_id"].alias("covering"),
                                                  F.collect_set("subscription_id").alias("fitting")))  # the few that overlap on a day
    rows = (visit.withColumnRenamed("subscription_id", "old_subscription_id").withColumn("day", day_of("visit_date"))
            .join(covering, ["vehicle_id", "day"], "left"))
    kept = F.coalesce(F.array_contains("fitting", F.col("old_subscription_id")), F.lit(False))
    rows = rows.withColumn("outcome", F.when(kept, "kept").when(F.col("covering").isNotNull(), "moved").otherwise("open"))
    booked = F.when(F.col("outcome") == "moved", F.col("covering")).otherwise(F.col("old_subscription_id"))
    return dedupe_rows(rows.withColumn("subscription_id", booked).select(*visit.columns, "old_subscription_id", "outcome", "day")).drop("day")
