"""Find toxic documents with a small recurrent network trained on labelled ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washlane.llm.gated_network import fit

THRESHOLD = 0.7
TRAIN_TEXTS = {1: 1_000, 0: 2_000}  # toxic and other labelled texts to train on, at most
TRAIN_BYTES = 20_000                # longer texts are used for training only where others are missing
PART_BYTES = 500_000                # texts that a task scores at once; a longer text is a part of its own


def held_out(key: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all ids, by checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def training_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> list[tuple[str, bool]]:
    """Up to ``TRAIN_TEXTS`` labelled texts of each kind, spread evenly over the ids.

    Texts above ``TRAIN_BYTES`` fill up what the others leave free, the shortest
    first, until the texts of a kind have that many bytes each on average.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(key)).groupBy(key).agg(F.max("toxic").alias("_toxic"))
    sizes = docs.where(F.col("text").rlike(r"\S")).groupBy(key).agg(F.max(F.octet_length("text")).alias("_size"))
    order = [F.greatest("_size", F.lit(TRAIN_BYTES)), F.xxhash64(key), F.col(key)]
    before = F.sum("_size").over(Window.orderBy(*order)) - F.col("_size")
    picked = [known.where(F.col("_toxic") == kind).join(sizes, key).orderBy(*order).limit(n)
              .withColumn("_before", before).where(F.col("_before") < n * TRAIN_BYTES).select(key, "_toxic") for kind, n in TRAIN_TEXTS.items()]
    picked = F.broadcast(picked[0].union(picked[1]).withColumnRenamed(key, "_key"))  # a few thousand ids
    rows = docs.where(F.col("text").isNotNull()).join(picked, F.col(key) == F.col("_key")).select("_key", "text", "_toxic").collect()
    return [(r["text"], r["_toxic"] == 1) for r in sorted(rows, key=tuple) if r["text"].strip()]


def with_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` plus ``toxicity``, 0 to 1; an existing column of that name is replaced.

    The score reads the text alone. Texts without words score 0, and so does
    every text when ``labels`` (key, toxic) has no usable text of one kind.
    """
    texts = training_texts(docs, labels, key)
    if len({toxic for _, toxic in texts}) < 2:
        return docs.withColumn("toxicity", F.lit(0.0))
    network = docs.sparkSession.sparkContext.broadcast(fit(*zip(*texts, strict=True)))

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores, first, size = [], 0, 0
            for k, length in enumerate(pc.binary_length(batch).to_pylist(), 1):
                size += length or 0
                if size >= PART_BYTES or k == len(batch):
                    scores.extend(network.value.scores([t or "" for t in batch.slice(first, k - first).to_pylist()]))
                    first, size = k, 0
            yield pa.array(scores, pa.float64())

    return docs.withColumn("toxicity", scored("text"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``."""
    return with_toxicity(docs, labels).where(F.col("toxicity") < threshold).select(*docs.columns)
