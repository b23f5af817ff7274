"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortened(parents: DataFrame, materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Point every node of a forest (node, label) straight at its root, doubling the reach each time."""
    while True:
        above = parents.select(F.col("node").alias("label"), F.col("label").alias("_above"))
        jumped = materialize(parents.join(above, "label", "left").select(
            "node", F.coalesce("_above", "label").alias("label"), F.col("_above").isNotNull().alias("_moved")))
        parents = jumped.select("node", "label")
        if jumped.where("_moved").isEmpty():
            return parents


def connected_labels(nodes: DataFrame, edges: DataFrame,
                     materialize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, label) with label the smallest node of the node's connected component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``, in one
    or both directions. In each round every group hooks onto its smallest
    neighbouring group, chains of hooks are shortened by pointer jumping, and
    the edges are carried over to the merged groups. The loop ends when no edge
    joins two groups, however long the chains were. ``materialize`` stores each
    step (a checkpoint or a written table), so lineage stays short.
    """
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    links = edges.where(F.col("src") != F.col("dst"))
    links = materialize(links.select("src", "dst").union(links.select("dst", "src")).distinct())
    while not links.isEmpty():
        hooks = (links.groupBy("src").agg(F.min("dst").alias("label")).where(F.col("label") < F.col("src"))
                 .select(F.col("src").alias("node"), "label"))
        hooks = _shortened(hooks, materialize)
        to = hooks.select(F.col("node").alias("_old"), F.col("label").alias("_new"))
        labels = materialize(labels.join(to, F.col("label") == F.col("_old"), "left")
                             .select("node", F.coalesce("_new", "label").alias("label")))
        for end in ("src", "dst"):
            links = (links.join(to, F.col(end) == F.col("_old"), "left")
                     .withColumn(end, F.coalesce("_new", end)).select("src", "dst"))
        links = materialize(links.where(F.col("src") != F.col("dst")).distinct())
    return labels
