"""Running the business day to day: late deliveries, store capacity, plan advice and recurring revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washlane.functions.calendar import add_months, month_of, month_start, ts_lit

UNLIMITED = 100  # a monthly cap of this size means no limit


def late_visit_backlog(delivery: DataFrame, days: int = 7) -> DataFrame:
    """Visits per store and month of their first arrival, and how many came over ``days`` days late."""
    first = delivery.groupBy("visit_id").agg(F.min(F.struct("received_on", "store_id", "visit_date")).alias("r")).select("r.*")
    delay = F.datediff("received_on", F.to_date("visit_date"))
    return (first.groupBy("store_id", month_of("received_on").alias("month"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(delay > days).alias("late_visits"), F.max(delay).alias("longest_delay"))
            .select("store_id", "month", "visits", "late_visits", (F.col("late_visits") / F.col("visits")).alias("late_share"), "longest_delay"))


def store_capacity_utilisation(visit: DataFrame, bay: DataFrame) -> DataFrame:
    """Visits per store and clock hour against what the bays open on that day can wash in an hour.

    Hours are counted first, so the bays meet one row per store and day.
    """
    day = F.to_date("visit_date")
    hour = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour("visit_date"))
    busy = (visit.where(F.col("store_id").isNotNull()).select("visit_id", "store_id", "visit_date").distinct()
            .groupBy("store_id", day.alias("day"), hour.alias("hour")).agg(F.count(F.lit(1)).alias("visits")))
    in_use = (F.col("opened_on") <= F.col("day")) & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("day")))
    capacity = (busy.select("store_id", "day").distinct().join(bay.select("store_id", "washes_per_hour", "opened_on", "closed_on"), "store_id")
                .where(in_use).groupBy("store_id", "day").agg(F.sum("washes_per_hour").alias("capacity")))
    some = F.col("capacity") > 0
    return (busy.join(capacity, ["store_id", "day"], "left").withColumn("capacity", F.coalesce("capacity", F.lit(0)).cast("long"))
            .select("store_id", "hour", "visits", "capacity", F.when(some, F.col("visits") / F.col("capacity")).alias("utilisation"),
                    F.when(some, F.col("visits") >= F.col("capacity")).alias("full")))


def plan_advice(subscription: DataFrame, plan: DataFrame, visit: DataFrame, as_of, months: int = 3) -> DataFrame:
    """The cheapest plan that covers each active vehicle's busiest of the last full months, and the saving."""
    until = month_start(as_of)
    since = add_months(until, -months)
    current = (subscription.where((F.col("is_active") == 1) & F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
               .agg(F.max_by("plan_id", F.struct("end_date", "start_date", "subscription_id")).alias("plan_id")))
    busiest = (visit.where(F.col("vehicle_id").isNotNull() & (F.col("visit_date") >= ts_lit(since)) & (F.col("visit_date") < ts_lit(until)))
               .select("visit_id", "vehicle_id", month_of("visit_date").alias("month")).distinct()
               .groupBy("vehicle_id", "month").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("vehicle_id").agg(F.max("n").alias("busiest_month")))
    # the few plans, cheapest first, as one value beside each vehicle
    offers = plan.where(F.col("price").isNotNull()).select(F.sort_array(F.collect_list(F.struct(
        "price", "plan_id", F.col("max_visit_per_month").alias("cap")))).alias("offers")).scalar()
    vehicles = (current.join(busiest, "vehicle_id", "left").withColumn("busiest_month", F.coalesce("busiest_month", F.lit(0)))
                .withColumn("_offers", offers))
    advised = F.get(F.filter("_offers", lambda o: (o["cap"] >= F.col("busiest_month")) | (o["cap"] == UNLIMITED)), F.lit(0))
    paid = F.get(F.filter("_offers", lambda o: o["plan_id"] == F.col("plan_id")), F.lit(0))
    return vehicles.withColumns({"_advised": advised, "_paid": paid}).select(
        "vehicle_id", "plan_id", "busiest_month", F.col("_advised.plan_id").alias("advised_plan_id"),
        (F.col("_paid.price") - F.col("_advised.price")).cast("decimal(20,0)").alias("saving"))


def recurring_revenue_movements(subscription: DataFrame, plan: DataFrame) -> DataFrame:
    """How new, returning, growing, shrinking and lost customers change the revenue of subscriptions each month.

    A customer's value in a month is the list price of the periods they start in
    it. Each value is compared with the customer's previous and next one.
    """
    priced = plan.where("price > 0").select("plan_id", "price")
    value = (subscription.where(F.col("customer_id").isNotNull()).select("customer_id", "plan_id", month_of("start_date").alias("month"))
             .join(priced, "plan_id").groupBy("customer_id", "month").agg(F.sum("price").alias("value")))
    line = Window.partitionBy("customer_id").orderBy("month")
    steps = value.withColumns({"last_month": F.lag("month").over(line), "last": F.lag("value").over(line), "next_month": F.lead("month").over(line)})
    kept = F.col("last_month") == F.add_months("month", -1)
    change = F.col("value") - F.col("last")

    def move(month: Column, kind: str, amount: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(kind).alias("kind"), amount.cast("decimal(29,0)").alias("amount"))
    now = F.col("month")
    kind = (F.when(F.col("last_month").isNull(), move(now, "new_business", F.col("value")))
            .when(~kept, move(now, "reactivated", F.col("value")))
            .when(change >= 0, move(now, "expansion", change)).otherwise(move(now, "contraction", -change)))
    after = F.add_months(now, 1)
    lost = F.when(F.col("next_month").isNull() | (F.col("next_month") != after), move(after, "churned", F.col("value")))
    moves = steps.select(F.explode(F.array(kind, lost, move(now, "closing", F.col("value")))).alias("m")).where("m IS NOT NULL").select("m.*")
    kinds = ("new_business", "reactivated", "expansion", "contraction", "churned", "closing")
    sums = moves.groupBy("month").agg(*[F.sum(F.when(F.col("kind") == k, F.col("amount"))).alias(k) for k in kinds])
    span = value.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
    months = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(sums, "month", "left").select("month", *[F.coalesce(k, F.lit(0)).cast("decimal(29,0)").alias(k) for k in kinds])
    opening = F.coalesce(F.lag("closing").over(Window.orderBy("month")), F.lit(0)).cast("decimal(29,0)")  # one row per month
    return full.select("month", opening.alias("opening"), *kinds)
