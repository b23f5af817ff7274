"""Mix sources to target weights by systematic sampling.

Within a source every document is expected the same number of times: the
source's target over its size. Running totals of these expected copies, shifted
by one random offset, cross whole numbers; a document is taken once for each
whole number its share crosses. Documents are lined up by length first, so each
length class is taken in proportion and the taken words come close to the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.operators.ordering import numbered_rows

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the sum of all sizes. No target passes ``most`` times its source's size;
    what lies above is shared out again by weight until nothing does.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = numbered_rows(sizes, ["source"], name="_place", nulls_first=False).withColumn(
        "_weight", F.element_at(cycle, (F.col("_place") % len(weights) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(most))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    per_weight, capped = 0.0, -1
    while True:
        full = F.col("_weight") * F.lit(per_weight) > cap
        spent, free, n = weighed.agg(F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)),
                                     F.coalesce(F.sum(F.when(~full, F.col("_weight"))), F.lit(0.0)),
                                     F.count_if(full)).first()
        if n == capped or not free:
            break
        per_weight, capped = (total - spent) / free, n
    return weighed.select("source", "source_size",
                          F.least(F.col("_weight") * F.lit(per_weight), cap).alias("target"))


def mixed_copies(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
                 seed: int = 17, key: str = "doc_id") -> DataFrame:
    """``sized`` (key, source, size and any others) plus source_size, target and copies.

    Each row is taken ``copies`` times, at most ``most`` rounded up. Rows of
    equal size are lined up by ``key``; runs with the same seed agree. An empty
    source has target 0 and is not taken. NULL is a source of its own.
    """
    lined = numbered_rows(sized, ["size", key], within=["source"], name="_place", nulls_first=False)
    sizes = lined.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most).select(
        F.col("source").alias("_source"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"))
    offset = F.lit(random.Random(seed).random())
    crossed = F.floor(F.col("_rate") * (F.col("_place") + 1) + offset) - F.floor(F.col("_rate") * F.col("_place") + offset)
    return (lined.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select(*sized.columns, "source_size", "target", crossed.alias("copies")))


def with_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``size``, the number of words of its text (NULL: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, seed: int = 17,
                  key: str = "doc_id") -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, and left out where it takes none.

    The sample is drawn over (key, source, size); texts are joined back by key,
    so rows that repeat a key must agree in source and length and count once.
    """
    sized = with_sizes(docs).select(F.col(key), "source", "size").dropDuplicates([key])
    taken = mixed_copies(sized, weights, most, seed, key).where("copies > 0").select(
        F.col(key).alias("_key"), F.col("copies").alias("_copies"))
    return (docs.join(taken, F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns))
