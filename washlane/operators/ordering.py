"""Number rows in a global order without moving them all through one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washlane.session import job_folder

LOCAL_BITS = 33  # monotonically_increasing_id keeps the position within a partition in its lower 33 bits


def numbered_rows(rows: DataFrame, order_by: Sequence[str], within: Sequence[str] = (),
                  name: str = "row_number", nulls_first: bool = True, merged: Sequence[Column] = (),
                  options: Mapping[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """``rows`` plus ``name``: 0, 1, 2, ... following ``order_by``, restarting in each ``within`` group.

    Rows are range-partitioned and sorted on the group and sort columns, so a
    hot group is spread over many tasks, and each row is stored with its place
    in its partition. Group sizes per partition are counted from those stored
    rows, never from a second run of the partitioning, which could cut the
    ranges elsewhere. Ties in ``order_by`` are numbered in any order, or with
    ``merged``, a list of aggregates, become one row that holds these.
    ``options`` are those of the Parquet files that store the rows, and
    ``partitions`` the number of ranges, else chosen by their bytes.
    """
    spark = rows.sparkSession
    keys = [F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last() for c in (*within, *order_by)]
    folder = job_folder(spark, "numbered_rows")
    ranged = rows.repartitionByRange(*([partitions] if partitions else []), *keys)
    if merged:  # equal rows lie in one range, so they need not move again
        ranged = ranged.groupBy(*within, *order_by).agg(*merged)
    (ranged.sortWithinPartitions(*keys)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)))
     .write.options(**(options or {})).parquet(folder))
    stored = spark.read.parquet(folder)
    pieces = stored.groupBy(*within, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(*[F.col(c).alias(f"_g_{c}") for c in within], F.col("_part").alias("_piece"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    if not within:  # one row per range
        pieces = F.broadcast(pieces)
    same = F.col("_part") == F.col("_piece")
    for c in within:
        same &= F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return (stored.join(pieces, same).withColumn(name, F.col("_place") + F.col("_shift"))
            .select(*ranged.columns, name))
