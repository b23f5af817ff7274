"""Reports for the accounts: when money is earned, what was charged twice, and how long subscriptions last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washlane.functions.calendar import date_lit, month_of
from washlane.functions.text import plate_key
from washlane.operators.common import distinct_by_key

MONEY = "decimal(29,0)"
BEFORE = Window.unboundedPreceding


def share(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` in whole numbers, rounded toward zero; NULL if ``whole`` is 0."""
    product = (amount.cast("decimal(19,0)") * part.cast("decimal(10,0)")).cast("decimal(30,0)")
    divisor = F.nullif(whole.cast("decimal(10,0)"), F.lit(0).cast("decimal(10,0)"))
    return ((product - product % divisor) / divisor).cast(MONEY)


def recognised_revenue(payment: DataFrame, subscription: DataFrame) -> DataFrame:
    """(month, received, earned, deferred): payments spread over the service days they pay for.

    A period serves from its start up to, not including, its end, and each
    calendar month it touches is one row. By the end of a month a payment has
    earned its share of the days so far, rounded toward zero, so nothing is left
    over at the end. Payments without service days are earned when paid. Payments
    without an amount or date do not count; repeated ones count once.
    """
    paid = distinct_by_key(payment, "payment_id", "amount", "payment_date").where("amount IS NOT NULL AND payment_date IS NOT NULL")
    periods = subscription.where("payment_id IS NOT NULL AND end_date > start_date").withColumn(
        "month", F.explode(F.sequence(month_of("start_date"), month_of(F.date_sub("end_date", 1)), F.expr("INTERVAL 1 MONTH"))))
    within = F.date_diff(F.least("end_date", F.add_months("month", 1)), F.greatest("start_date", "month"))
    served = periods.groupBy("payment_id", "month").agg(F.sum(within).alias("days"))
    of_payment = Window.partitionBy("payment_id")
    so_far = F.sum("days").over(of_payment.orderBy("month").rowsBetween(BEFORE, 0))
    due = paid.join(served, "payment_id").withColumns({"so_far": so_far, "days_in_all": F.sum("days").over(of_payment)})
    due = due.select("month", (share(F.col("amount"), F.col("so_far"), F.col("days_in_all"))
                               - share(F.col("amount"), F.col("so_far") - F.col("days"), F.col("days_in_all"))).alias("earned"))
    at_once = paid.join(served.select("payment_id").distinct(), "payment_id", "left_anti")
    nothing = F.lit(0).cast(MONEY)
    flows = (due.select("month", nothing.alias("received"), F.col("earned").cast(MONEY).alias("earned"))
             .unionByName(at_once.select(month_of("payment_date").alias("month"), nothing.alias("received"), F.col("amount").cast(MONEY).alias("earned")))
             .unionByName(paid.select(month_of("payment_date").alias("month"), F.col("amount").cast(MONEY).alias("received"), nothing.alias("earned"))))
    monthly = flows.groupBy("month").agg(F.sum("received").cast(MONEY).alias("received"), F.sum("earned").cast(MONEY).alias("earned"))
    months = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(monthly, "month", "left").select("month", *[F.coalesce(c, nothing).alias(c) for c in ("received", "earned")])
    running = Window.orderBy("month").rowsBetween(BEFORE, 0)  # one row per month
    return filled.withColumn("deferred", F.sum(F.col("received") - F.col("earned")).over(running).cast(MONEY))


def double_billed_days(subscription: DataFrame, vehicle: DataFrame, plan: DataFrame) -> DataFrame:
    """(subscription_id, plate_key, days, double_days, overcharge) of subscriptions that cover a car already covered.

    A car is all vehicles with one plate. On each day the covering subscription
    that started first is rightful (ties: the lowest id). Whatever started before a
    subscription covers its days up to the latest of their ends.
    """
    cars = vehicle.select("vehicle_id", plate_key().alias("plate_key")).distinct()
    covers = subscription.where("end_date > start_date").join(cars, "vehicle_id").select(
        "subscription_id", "plate_key", "plan_id", "start_date", "end_date")
    earlier = Window.partitionBy("plate_key").orderBy("start_date", "subscription_id").rowsBetween(BEFORE, -1)
    covered_until = F.max("end_date").over(earlier)  # NULL for the first
    days = F.date_diff("end_date", "start_date")
    double = covers.select("subscription_id", "plate_key", "plan_id", days.cast("long").alias("days"),
                           F.when(
                               covered_until > F.col("start_date"), F.date_diff(F.least("end_date", covered_until), "start_date").cast("long")).alias("double_days")).where("double_days > 0")
    overcharge = share(F.col("price"), F.col("double_days"), F.col("days")).cast("decimal(19,0)")
    return double.join(plan.select("plan_id", "price"), "plan_id", "left").select(
        "subscription_id", "plate_key", "days", "double_days", overcharge.alias("overcharge"))


def store_settlement(payment: DataFrame, subscription: DataFrame, visit: DataFrame) -> DataFrame:
    """(month, store_id, washes, collected, earned, balance): subscription money shared among the stores that washed.

    A payment is collected by the store of the first subscription it pays for. Each
    store earns the share of its washes, rounded toward zero; the collecting store
    also earns what is left, which is everything where nobody washed. So the
    balances of a month add up to 0. Washes without a store count as one store.
    """
    paid = distinct_by_key(payment, "payment_id", "amount", "payment_date").where("amount IS NOT NULL AND payment_date IS NOT NULL")
    named = subscription.where("payment_id IS NOT NULL").select("payment_id", "subscription_id", "store_id")
    homes = named.groupBy("payment_id").agg(F.min(F.struct("subscription_id", "store_id"))["store_id"].alias("store_id"))
    washed = (distinct_by_key(visit, "visit_id", "subscription_id", "store_id").where("subscription_id IS NOT NULL")
              .groupBy("subscription_id", "store_id").agg(F.count(F.lit(1)).alias("washes"))
              .join(named.drop("store_id"), "subscription_id").groupBy("payment_id", "store_id").agg(F.sum("washes").alias("washes")))
    parts = washed.withColumn("collects", F.lit(False)).unionByName(
        homes.withColumns({"washes": F.lit(0).cast("long"), "collects": F.lit(True)}))
    of_payment = Window.partitionBy("payment_id")  # a row per store
    nothing = F.lit(0).cast(MONEY)
    parts = parts.join(paid, "payment_id").withColumn("all_washes", F.sum("washes").over(of_payment))
    parts = parts.withColumn("earned", F.coalesce(share(F.col("amount"), F.col("washes"), F.col("all_washes")), nothing))
    parts = parts.withColumn("left_over", F.col("amount") - F.sum("earned").over(of_payment))
    settled = parts.groupBy(month_of("payment_date").alias("month"), "store_id").agg(
        F.sum("washes").alias("washes"), F.sum(F.when(F.col("collects"), F.col("amount")).otherwise(nothing)).cast(MONEY).alias("collected"),
        F.sum(F.col("earned") + F.when(F.col("collects"), F.col("left_over")).otherwise(nothing)).cast(MONEY).alias("earned"))
    return settled.withColumn("balance", (F.col("earned") - F.col("collected")).cast("decimal(30,0)"))


def subscription_lifetimes(subscription: DataFrame, as_of, grace_days: int = 7) -> DataFrame:
    """(plan_id, period, at_risk, ended, survival): how many vehicles stay subscribed for how many periods.

    A period that starts more than ``grace_days`` after all earlier ones of its
    vehicle have ended begins a new lifetime. Lifetimes that may still go on at
    ``as_of`` count as unfinished: they are at risk in the periods before their
    present one (the product-limit estimate).
    """
    rows = subscription.where(F.col("vehicle_id").isNotNull() & (F.col("start_date") <= date_lit(as_of)))
    order = Window.partitionBy("vehicle_id").orderBy("start_date", "subscription_id")
    latest = F.max("end_date").over(order.rowsBetween(BEFORE, -1))
    begins = latest.isNull() | (F.col("start_date") > F.date_add(latest, grace_days))
    rows = rows.select("vehicle_id", "subscription_id", "plan_id", "start_date", "end_date", begins.cast("int").alias("begins"))
    lives = rows.withColumn("life", F.sum("begins").over(order.rowsBetween(BEFORE, 0))).groupBy("vehicle_id", "life").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.max("end_date").alias("until"),
        F.min(F.struct("start_date", "subscription_id", "plan_id"))["plan_id"].alias("plan_id"))
    over = F.date_add("until", grace_days) <= date_lit(as_of)
    lengths = lives.groupBy("plan_id", "length").agg(F.count(F.when(over, 1)).alias("ended"), F.count(F.when(~over, 1)).alias("running"))

    periods = lengths.groupBy("plan_id").agg(F.max("length").alias("n")).select("plan_id", F.explode(F.sequence(F.lit(1), "n")).alias("period"))
    same = periods["plan_id"].eqNullSafe(lengths["plan_id"]) & (F.col("period") == F.col("length"))
    table = periods.join(lengths, same, "left").select(
        periods["plan_id"], "period", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "running")])
    by_plan = Window.partitionBy("plan_id").orderBy("period")  # one row per plan and period
    table = table.withColumn("at_risk", F.sum(F.col("ended") + F.col("running")).over(by_plan.rowsBetween(0, Window.unboundedFollowing)) - F.col("running"))
    stays = 1 - F.col("ended") / F.col("at_risk")
    return table.where("at_risk > 0").select("plan_id", "period", "at_risk", "ended",
                                             F.product(stays).over(by_plan.rowsBetween(BEFORE, 0)).alias("survival"))
