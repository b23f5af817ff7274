"""Near-duplicate groups by SimHash, found with covering locality-sensitive hashing.

Each of the 64 bit positions gets a non-zero vector of ``max_bits + 1`` bits,
and each non-zero vector ``v`` gives one table that keeps the positions whose
vector has an odd overlap with ``v``. For any ``max_bits`` positions some ``v``
is orthogonal to all their vectors, so two fingerprints that differ in at most
``max_bits`` bits agree on everything that table keeps: no pair is missed.

Fingerprints that share a table entry with another one are then checked without
forming pairs. Two of them are within the radius exactly when one value lies
within half the radius of both, so each fingerprint is sent to the values around
it that differ only in bits its tables left open. At most 65 fingerprints can
meet at one value for a radius of 2, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.operators.components import connected_labels
from washlane.session import stored

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # on bytes: lower-cases A-Z alone and splits at ASCII white space
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])
    n = len(hashes) // 8
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(np.frombuffer(hashes[8 * start:8 * (start + (1 << 16))], np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp) of every row; a NULL text counts as empty."""
    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t or b"", shingle_words) for t in batch], dtype="int64")

    return docs.select(F.col(key), hashed(F.encode(F.col(text), "UTF-8")).alias("fp"))


def covering_masks(max_bits: int) -> list[int]:
    """The kept bits of each table, as signed 64-bit masks."""
    vectors = range(1, 1 << (max_bits + 1))
    of_bit = [vectors[i % len(vectors)] for i in range(BITS)]
    return [_signed(sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2)) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints ``fp`` within ``max_bits`` of each other."""
    masks = covering_masks(max_bits)
    entries = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                         .alias("table", "entry"))
    shared = entries.groupBy("table", "entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    open_bits = F.element_at(F.array(*[F.lit(~m) for m in masks]), F.col("table") + 1)
    company = entries.join(shared, ["table", "entry"]).groupBy("fp").agg(F.bit_or(open_bits).alias("open"))

    far = (max_bits + 1) // 2
    flips = [_signed(sum(1 << i for i in c)) for k in range(far + 1) for c in combinations(range(BITS), k)]
    near = {_signed(sum(1 << i for i in c)) for k in range(max_bits // 2 + 1) for c in combinations(range(BITS), k)}
    flip = F.explode(F.filter(F.array(*map(F.lit, flips)),
                              lambda m: m.bitwiseAND(F.bitwise_not(F.col("open"))) == 0))
    meetings = company.select("fp", flip.alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), F.col("flip").isin(*near).alias("near"))
    groups = meetings.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("dst"),
                                           F.collect_set("fp").alias("around"))
    return (groups.where(F.col("dst").isNotNull() & (F.size("around") > 1))
            .select(F.explode("around").alias("src"), "dst").where("src != dst").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest key reachable over such links. Texts
    without words have fingerprint zero and are linked like any other. Rows that
    repeat a key keep one row each. A NULL key gets the id of its group, and
    NULL if nobody in the group has a key. An empty table gives no rows.
    """
    hashed = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    distinct = stored(hashed.groupBy("fp").agg(F.min(key).alias("first")), "distinct_fingerprints")
    links = stored(near_links(distinct, max_bits), "fingerprint_links")
    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    labels = connected_labels(nodes, links, lambda df: stored(df, "fingerprint_groups"))
    member = distinct.join(labels, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("root"))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "root").select(F.col("fp").alias("_fp"), "component_id")
    return hashed.join(named, F.col("fp") == F.col("_fp")).select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                            key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest key.

    Rows that share a key are one document and stay together; rows without a key stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, key, text)
    surplus = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(surplus, key, "left_anti").select(*docs.columns)
