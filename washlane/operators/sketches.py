"""Approximate and heavy-hitter summaries of the feeds.

These run in one aggregation pass whose partial results are combined
map-side, so a hot store or month never funnels raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.functions.calendar import month_of


def approx_distinct_payers_monthly(payment: DataFrame, precision: int = 14) -> DataFrame:
    """Distinct paying customers per month, estimated with one HyperLogLog sketch per month.

    With ``2 ** precision`` registers the standard error is below 1 %, and the
    sketch lists small sets as they are, so months with few payers are exact.
    """
    paid = (payment.where(F.col("payment_date").isNotNull() & F.col("customer_id").isNotNull())
            .select(month_of("payment_date").alias("month"), "customer_id"))
    return paid.groupBy("month").agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("payers"))


def approx_visit_quantiles_by_store(visit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of visits per (vehicle, month) at each store.

    Counts per (store, vehicle, month) are exact; their quantiles per store come
    from Spark's mergeable quantile sketch with rank error at most
    ``1 / accuracy`` of the store's groups.
    """
    counts = (visit.where(F.col("store_id").isNotNull() & F.col("vehicle_id").isNotNull())
              .select("visit_id", "store_id", "vehicle_id", month_of("visit_date").alias("month")).distinct()
              .groupBy("store_id", "vehicle_id", "month").agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (counts.groupBy("store_id").agg(F.count(F.lit(1)).alias("groups"), q.alias("q"))
            .select("store_id", "groups", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90")))


def heavy_hitter_store_days(visit: DataFrame, share: float = 1e-4) -> DataFrame:
    """(store, day) cells holding more than ``share`` of all distinct visits.

    One aggregation pass with map-side combining counts every cell exactly, so
    counts never undercount or overcount. The total is a scalar subquery over
    the cell counts: Spark computes it once and filters the cells against the
    value, so no task ever holds the whole cell table.
    """
    cells = (visit.where(F.col("store_id").isNotNull())
             .select("visit_id", "store_id", F.col("visit_date").cast("date").alias("day")).distinct()
             .groupBy("store_id", "day").agg(F.count(F.lit(1)).alias("visits")))
    total = cells.select(F.sum("visits")).scalar()
    return cells.where(F.col("visits") > total * F.lit(share)).select("store_id", "day", "visits")
