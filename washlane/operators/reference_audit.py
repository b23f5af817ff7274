"""Broken references counted batch by batch, without reading earlier batches again.

After each batch the audit stores, in a part of its own, what later batches need:
the ids that arrived (``key``), and per foreign key how many references were
checked (``checked``), name nothing received so far (``broken``), or were broken in
an earlier batch and now have their parent (``mended``). A batch that runs again
replaces its part, so it counts once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from washlane.functions.calendar import as_date
from washlane.sources.parts import part_folders, read_parts, replace_part
from washlane.sources.schema import FOREIGN_KEYS, primary_key

ARRIVING = ("payment", "subscription", "visit")
CHECKED = [fk for fk in FOREIGN_KEYS if fk[0] in ARRIVING]
STATE = "month date, kind string, name string, ref_key long, n long"
NEVER, NOW, BEFORE = 0, 1, 2  # when the row of a key was received


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _constraint(fk: tuple[str, str, str, str]) -> str:
    return f"{fk[0]}_{fk[1]}_fkey"


def audit_batch(spark: SparkSession, root: str, month, batch: Mapping[str, DataFrame], complete: Mapping[str, DataFrame]) -> None:
    """Check the references of one month's ``batch`` and store the counts under ``root``.

    ``batch`` holds the month's rows of the arriving tables, ``complete`` the other
    tables. Batches must be given in order of their months; one given again counts once.
    """
    month = as_date(month)
    schema = spark.createDataFrame([], STATE).schema
    earlier = read_parts(spark, root, schema, {name for name in part_folders(spark, root)[1] if name < month.isoformat()})

    # every key and reference as (parent, ref_key, seen, ...), so that one grouping by key settles all of them
    parents = sorted({fk[2] for fk in CHECKED})
    arriving = [p for p in parents if p in ARRIVING]
    tallies = [f"{kind}_{child}" for kind in ("used", "waiting") for child in ARRIVING]

    def marked(rows: DataFrame, parent: Column, key: Column, seen: int, **counts: Column) -> DataFrame:
        return rows.select(parent.alias("parent"), key.alias("ref_key"), F.lit(seen).alias("seen"),
                           *[counts.get(t, F.lit(0)).cast("long").alias(t) for t in tallies])

    def number(table: str) -> Column:
        return F.lit(parents.index(table))

    rows = [marked(complete[p], number(p), F.col(primary_key(p)), BEFORE) for p in parents if p not in arriving]
    rows += [marked(batch[p], number(p), F.col(primary_key(p)), NOW) for p in arriving]
    numbers = F.create_map(*[v for p in arriving for v in (F.lit(p), number(p))])
    rows.append(marked(earlier.where("kind = 'key'"), numbers[F.col("name")], F.col("ref_key"), BEFORE))
    for child in ARRIVING:
        of_child = [fk for fk in CHECKED if fk[0] == child]
        refs = batch[child].select(F.explode(F.array(*[F.struct(number(fk[2]).alias("parent"), F.col(fk[1]).alias("ref_key")) for fk in of_child])).alias("r")).select("r.*")
        rows.append(marked(refs, F.col("parent"), F.col("ref_key"), NEVER, **{f"used_{child}": F.lit(1)}))
        numbers = F.create_map(*[v for fk in of_child for v in (F.lit(_constraint(fk)), number(fk[2]))])
        waiting = earlier.where((F.col("kind") == "broken") & F.col("name").isin([_constraint(fk) for fk in of_child]))
        rows.append(marked(waiting, numbers[F.col("name")], F.col("ref_key"), NEVER, **{f"waiting_{child}": F.col("n")}))
    by_key = (_union(rows).where("ref_key IS NOT NULL").groupBy("parent", "ref_key")
              .agg(F.max("seen").alias("seen"), *[F.sum(t).alias(t) for t in tallies]).where(F.col("seen") < BEFORE))

    def entry(kind: str, name: str, n: Column, holds: Column) -> Column:
        return F.when(holds & (n > 0), F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), n.cast("long").alias("n")))

    new = F.col("seen") == NOW
    entries = [entry("key", p, F.lit(1), new & (F.col("parent") == number(p))) for p in arriving]
    for fk in CHECKED:
        of_parent = F.col("parent") == number(fk[2])
        entries += [entry("broken", _constraint(fk), F.col(f"used_{fk[0]}"), ~new & of_parent),
                    entry("mended", _constraint(fk), F.col(f"waiting_{fk[0]}"), new & of_parent)]
    changes = by_key.select("ref_key", F.explode(F.array_compact(F.array(*entries))).alias("e")).select("ref_key", "e.*")
    checked = [batch[child].agg(*[F.count(fk[1]).alias(fk[1]) for fk in CHECKED if fk[0] == child])
               .select(F.explode(F.array(*[F.struct(F.lit(_constraint(fk)).alias("name"), F.col(fk[1]).alias("n")) for fk in CHECKED if fk[0] == child])).alias("e"))
               .select(F.lit(None).cast("long").alias("ref_key"), F.lit("checked").alias("kind"), "e.*") for child in ARRIVING]
    state = _union([changes, *checked]).select(F.lit(month).alias("month"), "kind", "name", "ref_key", "n")
    replace_part(spark, root, state, month.isoformat())


def audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """(month, constraint_name, checked, broken) after each batch, counted over all batches up to it."""
    state = read_parts(spark, root, spark.createDataFrame([], STATE).schema).where("kind <> 'key'")
    signed = F.when(F.col("kind") == "broken", F.col("n")).when(F.col("kind") == "mended", -F.col("n")).otherwise(0)
    changes = state.groupBy("month", "name").agg(F.sum(F.when(F.col("kind") == "checked", F.col("n")).otherwise(0)).alias("checked"), F.sum(signed).alias("broken"))
    so_far = Window.partitionBy("name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row per month
    return changes.select("month", F.col("name").alias("constraint_name"), F.sum("checked").over(so_far).alias("checked"),
                          F.sum("broken").over(so_far).alias("broken"))
