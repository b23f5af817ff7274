"""Revenue reports over the payment table.

Revenue is always summed from ``payment`` alone: one payment may cover several
subscriptions, so joining to ``subscription`` first would count it more than
once. Repeated rows of one ``payment_id`` are copies and count once.

Reports that print money, percentages or months take ``formatted=True``;
``False`` returns decimals and dates for further work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlane.functions.calendar import (add_months, as_date, month_name, month_of, month_start,
                                         month_year_label, ts_lit, year_start)
from washlane.functions.numeric import money_label, percent_label, round_ratio


def distinct_payments(payment: DataFrame, since=None, *columns: str) -> DataFrame:
    """Payments (one row per payment id) dated on or after ``since``, with ``columns``."""
    p = payment
    if since is not None:
        p = p.where(F.col("payment_date") >= ts_lit(since))
    cols = ["payment_id", *[c for c in columns if c != "payment_id"]]
    return p.select(*cols).distinct()


def monthly_totals(payment: DataFrame, since) -> DataFrame:
    """(month, total) per calendar month with payments dated on or after ``since``."""
    return (distinct_payments(payment, since, "payment_date", "amount")
            .groupBy(month_of("payment_date").alias("month"))
            .agg(F.sum("amount").alias("total")))


def monthly_revenue(payment: DataFrame, as_of, months: int = 6, formatted: bool = True) -> DataFrame:
    """Revenue per calendar month from the start of the month ``months - 1`` before ``as_of``'s.

    No upper bound: later months appear too. Ordered by month.
    """
    since = add_months(month_start(as_of), -(months - 1))
    totals = monthly_totals(payment, since).orderBy("month")
    if not formatted:
        return totals.select("month", F.col("total").alias("total_revenue"))
    return totals.select(month_year_label("month").alias("month_year"),
                         money_label("total").alias("total_revenue"))


def top_cities_by_revenue(payment: DataFrame, customer: DataFrame, city: DataFrame, as_of,
                          n: int = 5, formatted: bool = True) -> DataFrame:
    """The ``n`` customer home cities with the most revenue since the start of ``as_of``'s year.

    Payments are summed per customer before the join, so the join sees one row
    per paying customer. NULL sums sort first, ties by ``city_id``.
    """
    per_customer = (distinct_payments(payment, year_start(as_of), "customer_id", "amount")
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")))
    per_city = (per_customer.join(customer.select("customer_id", "city_id"), "customer_id")
                .join(city.select("city_id", "city_name"), "city_id")
                .groupBy("city_id", "city_name").agg(F.sum("amount").alias("total")))
    top = per_city.orderBy(F.col("total").desc_nulls_first(), F.col("city_id").asc()).limit(n)
    if not formatted:
        return top.select("city_id", "city_name", F.col("total").alias("total_revenue_this_year"))
    return top.select("city_name", money_label("total").alias("total_revenue_this_year"))


def revenue_growth(payment: DataFrame, as_of, formatted: bool = True) -> DataFrame:
    """Month-over-month growth between consecutive months present since the start of the year.

    The rate ``(next - current) / current`` is rounded half away from zero to 2
    places and then multiplied by 100, so rates are whole percents. The label
    names the calendar month after the current one even when that month has
    no payments and the figure is a later month's. The last month gives no row.
    """
    totals = monthly_totals(payment, year_start(as_of))
    by_month = Window.orderBy("month")
    paired = (totals.withColumn("next_month_present", F.lead("month").over(by_month))
              .withColumn("next_total", F.lead("total").over(by_month))
              .where(F.col("next_month_present").isNotNull()))
    rate = round_ratio(F.col("next_total") - F.col("total"), F.col("total")) * 100
    paired = paired.withColumn("rate", rate.cast("decimal(38,2)")).orderBy("month")
    if not formatted:
        return paired.select("month", "next_month_present", "rate")
    label = F.concat(month_name("month"), F.lit(" vs "), month_year_label(F.add_months("month", 1)))
    return paired.select(label.alias("month_of_month"), percent_label("rate").alias("mom_rate"))


def revenue_forecast(payment: DataFrame, as_of, lookback_months: int = 3, formatted: bool = True) -> DataFrame:
    """Next month's revenue as the mean of monthly totals since ``lookback_months`` before ``as_of``'s month.

    The window includes the partial current month and any later month; the
    divisor is the number of months present. One row; NULLs without payments.
    """
    since = add_months(month_start(as_of), -lookback_months)
    agg = monthly_totals(payment, since).agg(
        F.max("month").alias("last_month"), F.sum("total").alias("sum_total"),
        F.count(F.lit(1)).alias("months"))
    forecast = agg.select(F.add_months("last_month", 1).alias("next_month"),
                          round_ratio("sum_total", "months").alias("prediction"))
    if not formatted:
        return forecast
    return forecast.select(month_year_label("next_month").alias("next_month"),
                           money_label("prediction").alias("price_prediction"))


def revenue_per_customer(payment: DataFrame, as_of, formatted: bool = True) -> DataFrame:
    """Revenue divided by distinct paying customers, per month since the start of the year.

    A payment without a customer adds to the revenue but not to the count; a
    month without any known customer gives NULL.
    """
    per_month = (distinct_payments(payment, year_start(as_of), "payment_date", "customer_id", "amount")
                 .groupBy(month_of("payment_date").alias("month"))
                 .agg(F.sum("amount").alias("total"), F.countDistinct("customer_id").alias("payers")))
    avg = per_month.select("month", round_ratio("total", "payers").alias("average"))
    if not formatted:
        return avg
    return avg.select(month_year_label("month").alias("month_year"),
                      money_label("average").alias("average_revenue_per_customer"))


def revenue_by_method_month(payment: DataFrame, method: DataFrame) -> DataFrame:
    """Payments and revenue per calendar month and payment method (NULL method its own group)."""
    per = (distinct_payments(payment, None, "payment_date", "payment_method_id", "amount")
           .where(F.col("payment_date").isNotNull())
           .groupBy(month_of("payment_date").alias("month"), "payment_method_id")
           .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_amount")))
    return (per.join(method.select("payment_method_id", "payment_method"), "payment_method_id", "left")
            .select("month", "payment_method_id", "payment_method", "payments",
                    F.col("total_amount").cast("decimal(29,0)").alias("total_amount")))


def revenue_rollup_by_geography(payment: DataFrame, customer: DataFrame, city: DataFrame,
                                province: DataFrame, as_of) -> DataFrame:
    """Year-to-date revenue by customer province and city, with province subtotals and a grand total.

    Payments are summed per customer first; a payment whose customer, city or
    province is unknown has that level and all finer ones NULL.
    """
    per_customer = (distinct_payments(payment, year_start(as_of), "customer_id", "amount")
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue")))
    # a city counts as known only together with a known province
    known = (city.select(F.col("city_id").alias("known_city"), "province_id")
             .join(province.select("province_id"), "province_id", "left_semi"))
    placed = (per_customer.join(customer.select("customer_id", "city_id"), "customer_id", "left")
              .join(known, F.col("city_id") == F.col("known_city"), "left")
              .select("province_id", F.col("known_city").alias("city_id"), "payments", "revenue"))
    rolled = (placed.rollup("province_id", "city_id")
              .agg(F.sum("payments").cast("long").alias("payments"),
                   F.sum("revenue").cast("decimal(29,0)").alias("revenue"),
                   F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "city").when(F.col("_g") == 1, "province").otherwise("all")
    return rolled.select(level.alias("level"), "province_id", "city_id", "payments", "revenue")


def customer_lifetime_value(payment: DataFrame, customer: DataFrame) -> DataFrame:
    """Per customer: total paid, first and last payment, paying months and mean paid per paying month."""
    paid = (distinct_payments(payment, None, "customer_id", "payment_date", "amount")
            .where(F.col("customer_id").isNotNull() & F.col("payment_date").isNotNull()
                   & F.col("amount").isNotNull()))
    per = (paid.groupBy("customer_id")
           .agg(F.sum("amount").alias("total_paid"), F.min("payment_date").alias("first_payment"),
                F.max("payment_date").alias("last_payment"),
                F.countDistinct(month_of("payment_date")).alias("paying_months")))
    return (per.join(customer.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", F.col("total_paid").cast("decimal(29,0)").alias("total_paid"),
                    "first_payment", "last_payment", "paying_months",
                    round_ratio("total_paid", "paying_months").cast("decimal(31,2)").alias("avg_per_month")))


def payment_reconciliation(payment: DataFrame, subscription: DataFrame, plan: DataFrame) -> DataFrame:
    """Payments whose amount differs from the list prices of the subscriptions they cover.

    Subscriptions are priced and summed per payment first; only payments that
    exist and are referenced are compared. NULL differences are kept.
    """
    priced = (subscription.where(F.col("payment_id").isNotNull()).select("payment_id", "plan_id")
              .join(plan.select("plan_id", "price"), "plan_id", "left")
              .groupBy("payment_id")
              .agg(F.count(F.lit(1)).alias("covered"),
                   F.sum(F.when(F.col("price").isNull(), 1).otherwise(0)).cast("long").alias("plan_unpriced"),
                   F.sum(F.coalesce("price", F.lit(0).cast("decimal(19,0)"))).alias("list_total")))
    paid = distinct_payments(payment, None, "amount")
    out = paid.join(priced, "payment_id").select(
        "payment_id", "covered", "plan_unpriced", "amount",
        F.col("list_total").cast("decimal(29,0)").alias("list_total"),
        (F.col("amount") - F.col("list_total")).cast("decimal(30,0)").alias("difference"))
    return out.where(F.col("difference").isNull() | (F.col("difference") != 0))


def early_payments(payment: DataFrame, subscription: DataFrame, method: DataFrame, min_lead_days: int = 1) -> DataFrame:
    """Payments made at least ``min_lead_days`` before the period they pay for, per month and method.

    A payment pays for the subscriptions naming it; its lead is the number of
    days from the payment day to the earliest start of those periods. Start
    dates are reduced to one row per payment id before the join, so the join
    sees one row per payment. Per calendar month of payment and payment method
    (NULL method its own group): payments that cover a period, how many were
    early, their amount and their mean lead in days (NULL when none was early).
    """
    starts = (subscription.where(F.col("payment_id").isNotNull() & F.col("start_date").isNotNull())
              .groupBy("payment_id").agg(F.min("start_date").alias("first_start")))
    paid = (distinct_payments(payment, None, "payment_date", "payment_method_id", "amount")
            .where(F.col("payment_date").isNotNull())
            .join(starts, "payment_id")
            .withColumn("lead_days", F.datediff("first_start", F.col("payment_date").cast("date"))))
    early = F.col("lead_days") >= min_lead_days
    per = (paid.groupBy(month_of("payment_date").alias("month"), "payment_method_id")
           .agg(F.count(F.lit(1)).alias("payments"), F.count(F.when(early, 1)).alias("early_payments"),
                F.sum(F.when(early, F.col("amount"))).alias("early_amount"),
                F.avg(F.when(early, F.col("lead_days"))).alias("avg_lead_days")))
    return (per.join(method.select("payment_method_id", "payment_method"), "payment_method_id", "left")
            .select("month", "payment_method_id", "payment_method", "payments", "early_payments",
                    F.coalesce(F.col("early_amount"), F.lit(0)).cast("decimal(29,0)").alias("early_amount"),
                    "avg_lead_days"))
