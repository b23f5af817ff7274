"""Ranked lexical search: the highest-scoring documents of every query, exactly.

Documents are indexed in shards that hold postings of the queries' terms alone.
Each shard is searched term at a time, the rarest first. Once the terms that are
left cannot lift a new document to the k-th best partial score, no further
documents are taken up, and those already taken up are scored to the end. A task
hands on at most k documents per query and shard, so neither the postings nor
the scores of all documents ever meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from washlane.session import stored

BLOCK_BYTES = 4 << 20  # query texts searched for in one pass over the documents
#: ASCII letters in lower case, digits and all bytes above ASCII as they are; everything else separates terms.
PLAIN = bytes(b if chr(b).isalnum() else 32 for b in range(128)).lower() + bytes(range(128, 256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return text.translate(PLAIN).split()


def _blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """(key, distinct terms) of each query, in blocks of bounded size, one of which is on the driver at a time."""
    block, size = [], 0
    for name, value in queries.select(key, F.encode(F.coalesce(text, F.lit("")), "UTF-8")).toLocalIterator():
        block.append((name, sorted(set(terms_of(bytes(value))))))
        size += len(value)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _indexed(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """One shard per batch; its documents are numbered in the order of their keys."""
    for batch in batches:
        batch = batch.take(pc.array_sort_indices(batch.column(0)))  # NULL keys come last
        sizes, terms = [], []
        for value in batch.column(1).cast(pa.binary()):
            words = terms_of(value.as_py() or b"")
            sizes.append(len(words))
            found = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            terms.append(found[found >= 0])
        place = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        posting, uses = np.unique(np.concatenate(terms) * len(terms) + place, return_counts=True)
        term, held = np.unique(posting // len(terms), return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "keys": pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), batch.column(0)),
            "sizes": [np.array(sizes, np.int64).tobytes()], "n_docs": [sum(n > 0 for n in sizes)], "n_terms": [sum(sizes)],
            "terms": pa.array([term.astype(np.int32)], pa.list_(pa.int32())), "held": pa.array([held], pa.list_(pa.int64())),
            "places": [(posting % len(terms)).astype(np.uint32).tobytes()], "uses": [uses.astype(np.uint32).tobytes()]})


def best_places(terms: list[tuple[np.ndarray, np.ndarray, int]], n_docs: int, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, scores) of the ``k`` best documents of a shard that score at least ``floor`` and above 0.

    ``terms`` holds (places, gains, greatest gain) of each term, the rarest first.
    """
    scores, left, done, growing = np.zeros(n_docs, np.int64), sum(most for *_, most in terms), 0, True
    for places, gains, most in terms:
        if growing and (left < floor or left < done and n_docs >= k and left < np.partition(scores, -k)[-k]):
            growing = False  # what is left cannot lift a new document among the best
        if not growing:
            taken = scores[places] > 0
            places, gains = places[taken], gains[taken]
        scores[places] += gains
        left, done = left - most, done + most
    found = np.flatnonzero(scores >= max(floor, 1))
    order = np.lexsort([found, -scores[found]])[:k]
    return found[order], scores[found[order]]


def _ranked(batches: Iterator[pa.RecordBatch], queries: list[list[int]], weights: np.ndarray, rarity: np.ndarray,
            n_docs: int, n_terms: int, k: int) -> Iterator[pa.RecordBatch]:
    """(query, key, score) of each shard's best documents, leaving out those that earlier shards of the task rule out."""
    queries = [sorted(q, key=lambda t: (rarity[t], t)) for q in queries]
    floors = [0] * len(queries)
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {c: batch.column(c)[row] for c in batch.schema.names}
            sizes, places, uses = (np.frombuffer(shard[c].as_py(), t).astype(np.int64)
                                   for c, t in (("sizes", np.int64), ("places", np.uint32), ("uses", np.uint32)))
            middle = 50 + 50 * sizes * n_docs // max(n_terms, 1)
            term, held = shard["terms"].values.to_numpy(), shard["held"].values.to_numpy()
            gains = 1_000_000_000 * uses // (1000 * uses + 20 * middle[places]) * np.repeat(weights[term], held)
            starts = np.cumsum(held) - held
            most = np.maximum.reduceat(gains, starts) if len(term) else held
            postings = {t: (places[a:a + n], gains[a:a + n], m) for t, a, n, m in
                        zip(term.tolist(), starts.tolist(), held.tolist(), most.tolist(), strict=True)}
            found = []
            for number, query in enumerate(queries):
                at, scores = best_places([postings[t] for t in query if t in postings], len(sizes), k, floors[number])
                if len(at) == k:
                    floors[number] = int(scores[-1])
                found.append((np.full(len(at), number), at, scores))
            number, at, scores = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(number), shard["keys"].values.take(pa.array(at)), pa.array(scores)],
                                             ["_query", "_key", "score"])


def search(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """(query_key, rank, key, score): the ``k`` highest-scoring rows of ``docs`` for each row of ``queries``.

    A term weighs floor(1000 ln((2N + 2) / (2df + 1))) and gains more with each
    use, less in long documents, all in whole numbers; only scores above 0 count.
    Ties go to the smaller key, NULL keys last. Rows that repeat a key or a text
    are ranked one by one, and so are repeated queries. A NULL text has no terms,
    and a query without terms, or an empty table, gives no rows. Other columns
    are ignored.
    """
    spark, key_type, query_type = docs.sparkSession, *(t.schema[c].dataType.simpleString() for t, c in ((docs, key), (queries, query_key)))
    results = spark.createDataFrame([], f"`{query_key}` {query_type}, rank int, `{key}` {key_type}, score long")
    for block in _blocks(queries, query_key, query_text):
        names = spark.createDataFrame([(n, name) for n, (name, _) in enumerate(block)], f"_query long, `{query_key}` {query_type}")
        vocabulary = {t: n for n, t in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
        known = spark.sparkContext.broadcast(vocabulary)
        shards = stored(docs.select(key, text).mapInArrow(
            lambda batches, known=known: _indexed(batches, known.value),
            f"keys array<{key_type}>, sizes binary, n_docs long, n_terms long, terms array<int>, held array<long>, places binary, "
            "uses binary"), "search_index")
        n_docs, n_terms = (n or 0 for n in shards.agg(F.sum("n_docs"), F.sum("n_terms")).first())
        held = np.zeros(len(vocabulary), np.int64)
        counts = shards.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy("t.terms").agg(F.sum("t.held"))
        for term, n in counts.collect():  # at most one row per term of the block
            held[term] = n
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)
        asks = spark.sparkContext.broadcast(([[vocabulary[t] for t in terms] for _, terms in block], weights, held))
        best = shards.mapInArrow(lambda batches, asks=asks, n=n_docs, size=n_terms: _ranked(batches, *asks.value, n, size, k),
                                 f"_query long, _key {key_type}, score long")
        place = Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("_key"))
        best = best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).join(names, "_query")
        best = best.select(query_key, "rank", F.col("_key").alias(key), "score")
        results = results.union(stored(best, "search_results"))
    return results
