"""Data-quality findings over the raw feed: mismatched paths, stale flags, shared identities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.functions.calendar import date_lit
from washlane.functions.text import email_key, plate_key
from washlane.operators.visits import distinct_visits


def subscription_owner_mismatch(subscription: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Subscriptions billed to a customer other than the vehicle's registered owner (ids only)."""
    owners = (vehicle.where(F.col("customer_id").isNotNull())
              .select("vehicle_id", F.col("customer_id").alias("owner_customer_id")))
    return (subscription.where(F.col("customer_id").isNotNull() & F.col("vehicle_id").isNotNull())
            .select("subscription_id", "vehicle_id", F.col("customer_id").alias("subscription_customer_id"),
                    "start_date")
            .join(owners, "vehicle_id")
            .where(F.col("subscription_customer_id") != F.col("owner_customer_id"))
            .select("subscription_id", "vehicle_id", "subscription_customer_id", "owner_customer_id", "start_date"))


def stale_active_flags(subscription: DataFrame, as_of) -> DataFrame:
    """Subscriptions whose stored flag disagrees with their period on ``as_of``."""
    day = date_lit(as_of)
    current = (F.col("start_date") <= day) & (day < F.col("end_date"))
    issue = (F.when((F.col("is_active") == 1) & ~current, "stale_active")
             .when(current & (F.col("is_active") == 0), "current_inactive"))
    return (subscription.select("subscription_id", "vehicle_id", "start_date", "end_date", "is_active",
                                issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def visit_path_conflicts(visit: DataFrame, subscription: DataFrame) -> DataFrame:
    """Visits whose vehicle differs from the vehicle of the subscription they are booked on."""
    v = distinct_visits(visit, "subscription_id", "vehicle_id").where(
        F.col("subscription_id").isNotNull() & F.col("vehicle_id").isNotNull())
    s = (subscription.where(F.col("vehicle_id").isNotNull())
         .select("subscription_id", F.col("vehicle_id").alias("subscription_vehicle_id")))
    return (v.join(s, "subscription_id")
            .where(F.col("vehicle_id") != F.col("subscription_vehicle_id"))
            .select("visit_id", "subscription_id", F.col("vehicle_id").alias("visit_vehicle_id"),
                    "subscription_vehicle_id"))


def visits_outside_period(visit: DataFrame, subscription: DataFrame) -> DataFrame:
    """Visits dated outside their subscription's period, with the whole days they are off by.

    Early visits get (visit day - start), negative; late ones (visit day - end + 1).
    """
    v = distinct_visits(visit, "subscription_id", "visit_date").where(F.col("subscription_id").isNotNull())
    s = subscription.select("subscription_id", "start_date", "end_date")
    joined = v.join(s, "subscription_id")
    early = F.col("visit_date") < F.col("start_date").cast("timestamp_ntz")
    late = F.col("visit_date") >= F.col("end_date").cast("timestamp_ntz")
    day = F.col("visit_date").cast("date")
    days_off = F.when(early, F.datediff(day, F.col("start_date"))).otherwise(F.datediff(day, F.col("end_date")) + 1)
    return (joined.where(early | late)
            .select("visit_id", "subscription_id", "visit_date", "start_date", "end_date",
                    days_off.cast("int").alias("days_off")))


def plate_conflicts(vehicle: DataFrame) -> DataFrame:
    """Normalised plates (upper case, no white space) held by two or more vehicles."""
    return (vehicle.where(F.col("license_plate").isNotNull())
            .groupBy(plate_key().alias("plate_key"))
            .agg(F.count(F.lit(1)).alias("vehicles"), F.countDistinct("customer_id").alias("owners"),
                 F.sort_array(F.collect_list("vehicle_id")).alias("vehicle_ids"))
            .where(F.col("vehicles") >= 2))


def duplicate_contact_identities(customer: DataFrame) -> DataFrame:
    """Normalised emails (trimmed, lower case) shared by two or more customers."""
    return (customer.where(F.col("email").isNotNull())
            .groupBy(email_key().alias("email_key"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
                 F.min("created_date").alias("first_created"))
            .where(F.col("customers") >= 2))
