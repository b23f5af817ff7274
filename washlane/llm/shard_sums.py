"""Add up what the shards of a corpus count for the same keys, and answer each shard with the sums.

A table of all n-grams or token pairs grows with the corpus, so no task can hold
it. Instead each shard lists its own distinct keys in ascending order with its
counts. The lists are cut by the keys' top bits, Spark brings together what all
shards have in one range, and each gets the sums back in the order of its keys.
Lists are made where they are sent and packed, so only the packed form is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.session import stored

Listed = Callable[[dict[str, pa.Scalar]], tuple[np.ndarray, np.ndarray]]
KEYS_AT_ONCE = 2_000_000  # keys of all shards together that one task adds up, about


def packed(numbers: np.ndarray) -> bytes:
    """Ascending unsigned 64-bit numbers as compressed differences, whose equal bytes lie together."""
    steps = np.diff(numbers, prepend=np.uint64(0))
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(value: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers given to ``packed``."""
    steps = np.frombuffer(pa.decompress(value, 8 * n, "zstd"), np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64).reshape(-1), dtype=np.uint64)


def _cut(batches: Iterator[pa.RecordBatch], listed: Listed, bits: int) -> Iterator[pa.RecordBatch]:
    """The parts of each shard's list that fall into the ranges of keys."""
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64)
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {c: batch.column(c)[row] for c in batch.schema.names}
            keys, counts = listed(shard)
            at = np.append(np.searchsorted(keys, starts), len(keys))
            some, ends = np.flatnonzero(np.diff(at)), at[1:]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(some), "shard": pa.array([shard["shard"].as_py()] * len(some), pa.string()),
                "n_keys": pa.array((ends - at[:-1])[some]), "keys": pa.array([packed(keys[at[p]:ends[p]]) for p in some], pa.binary()),
                "counts": pa.array([counts[at[p]:ends[p]].astype(np.uint32).tobytes() for p in some], pa.binary())})


def shard_sums(shards: DataFrame, listed: Listed, summary: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(shard, part, sums, names, values) for ``shards``, which has the columns shard and n_keys besides others.

    ``listed`` makes a shard's keys and counts from its columns, at most ``n_keys``
    of each. Keys are evenly spread unsigned 64-bit numbers, distinct and ascending.
    The ``sums`` of a shard, 64-bit numbers joined in the order of ``part``,
    follow its keys. ``summary`` turns distinct keys and their sums into names
    and values; each part has them once.
    """
    total = shards.agg(F.sum("n_keys")).first()[0] or 0
    bits = (total // KEYS_AT_ONCE).bit_length()

    def added(group: pa.Table) -> pa.Table:
        sizes = group["n_keys"].to_numpy()
        keys = np.concatenate([unpacked(k.as_py(), n) for k, n in zip(group["keys"], sizes, strict=True)])
        counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in group["counts"]])
        keys, which = np.unique(keys, return_inverse=True)
        sums = np.bincount(which, counts, len(keys)).astype(np.int64)
        (names, values), none = summary(keys, sums), [None] * (len(sizes) - 1)
        each = np.split(sums[which], np.cumsum(sizes)[:-1])
        return pa.table({"shard": group["shard"], "part": group["part"], "sums": pa.array([s.tobytes() for s in each], pa.binary()),
                         "names": pa.array([names, *none], pa.list_(pa.int64())), "values": pa.array([values, *none], pa.list_(pa.int64()))})

    cuts = shards.mapInArrow(lambda batches: _cut(batches, listed, bits), "part long, shard string, n_keys long, keys binary, counts binary")
    return stored(cuts.groupBy("part").applyInArrow(
        added, "shard string, part long, sums binary, names array<long>, values array<long>"), "shard_sums")


def joined_sums(sums: pa.Table) -> np.ndarray:
    """The sums of one shard in the order of its keys."""
    parts = sums.sort_by("part")["sums"]
    return np.frombuffer(b"".join(p.as_py() for p in parts), np.int64)
