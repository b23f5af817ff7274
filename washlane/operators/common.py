"""Steps shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 1_000_000


def distinct_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` for a table whose rows sharing a key are exact copies.

    Only ``key`` and ``columns`` are kept, so the shuffle carries just the
    columns the caller needs. Rows with a NULL key are kept once per distinct
    row.
    """
    cols = [key, *[c for c in columns if c != key]]
    return df.select(*cols).distinct()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over parts of about ``ROWS_PER_PART`` rows each.

    Spark sizes partitions by their compressed bytes. Ids compress so well that
    one partition could hold more rows than a task can count or sort in memory.
    """
    return df.repartition(df.count() // ROWS_PER_PART + 1, *keys)


def plan_caps(plan: DataFrame, cap_overrides: dict[int, int] | None = None) -> DataFrame:
    """Plans with their effective monthly cap and an exact integer weight factor.

    ``cap`` is ``max_visit_per_month`` unless ``cap_overrides`` names the plan.
    ``cap_multiple`` is a common multiple of all caps (the product of the
    distinct caps of this fixed-size dimension) and ``cap_factor`` is
    ``cap_multiple / cap``, so ``visits / cap == visits * cap_factor / cap_multiple``
    in whole numbers.
    """
    cap = F.col("max_visit_per_month")
    for plan_id, value in (cap_overrides or {}).items():
        cap = F.when(F.col("plan_id") == F.lit(plan_id), F.lit(value)).otherwise(cap)
    caps = plan.select("plan_id", "plan_name", cap.cast("long").alias("cap"))
    everything = Window.partitionBy()
    multiple = F.aggregate(
        F.collect_set(F.when(F.col("cap") > 0, F.col("cap"))).over(everything),
        F.lit(1).cast("long"), lambda acc, x: acc * x)
    return (caps.withColumn("cap_multiple", multiple)
            .withColumn("cap_factor", (F.col("cap_multiple") / F.col("cap")).cast("long")))


def with_next(df: DataFrame, group: list[str], bucket: F.Column, order: list[str],
              values: list[str]) -> DataFrame:
    """Add ``next_<value>`` columns: the values of the next row of the same group.

    Rows are ordered by ``bucket`` (a coarse key such as the month, which must
    agree with the order), then ``order``. The window runs per (group, bucket),
    so a group with a very long history is spread over many tasks; the last
    row of each bucket then takes the first row of the group's next non-empty
    bucket, found over one summary row per bucket. NULL group keys form their
    own groups.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    within = Window.partitionBy(*group, b).orderBy(*order)
    nexts = {f"next_{v}": F.lead(v).over(within) for v in values}
    rows = rows.withColumns({**nexts, "_pos": F.row_number().over(within), "_has_next": F.lead(F.lit(1)).over(within)})
    firsts = rows.where(F.col("_pos") == 1).select(*group, b, *[F.col(v).alias(f"_first_{v}") for v in values])
    across = Window.partitionBy(*group).orderBy(b)
    firsts = firsts.select(*[F.col(g).alias(f"_g_{g}") for g in group], F.col(b).alias("_g_bucket"),
                           *[F.lead(f"_first_{v}").over(across).alias(f"_carry_{v}") for v in values])
    cond = (F.col(b) == F.col("_g_bucket")) & F.col("_has_next").isNull()
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = rows.join(firsts, cond, "left")
    return joined.select(*df.columns, *[
        F.when(F.col("_has_next").isNull(), F.col(f"_carry_{v}")).otherwise(F.col(f"next_{v}")).alias(f"next_{v}")
        for v in values])


def with_position(df: DataFrame, group: list[str], bucket: F.Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group.

    Rows are ordered by ``bucket`` (a coarse key such as the month, which must
    agree with the order), then ``order``. Positions are numbered per (group,
    bucket) and offset by the number of the group's rows in earlier buckets,
    taken over one count row per bucket, so a group with a very long history
    is spread over many tasks. NULL group keys form their own groups.
    """
    b = "_bucket"
    rows = df.withColumn(b, bucket).withColumn(
        "_pos", F.row_number().over(Window.partitionBy(*group, b).orderBy(*order)) - 1)
    earlier = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(*group, b).agg(F.count(F.lit(1)).alias("_n"))
              .select(*[F.col(g).alias(f"_g_{g}") for g in group], F.col(b).alias("_g_bucket"),
                      F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    cond = F.col(b).eqNullSafe(F.col("_g_bucket"))
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    return rows.join(counts, cond, "inner").select(*df.columns, (F.col("_before") + F.col("_pos")).alias(name))


def multi_vehicle_owners(vehicle: DataFrame, min_vehicles: int = 2) -> DataFrame:
    """``customer_id`` of owners with at least ``min_vehicles`` vehicle rows (NULL excluded)."""
    return (vehicle.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_vehicles"))
            .where(F.col("_vehicles") >= min_vehicles).select("customer_id"))
