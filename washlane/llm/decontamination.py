"""Find and cut benchmark passages in training documents.

A benchmark item is searched for by its windows of ten words (an item with fewer
words is one window). Documents are indexed shard by shard: a shard is a run of
a partition's documents of up to ``SHARD_WORDS`` words. Words that no window
uses cannot take part in a match, so the index covers only the runs of used
words that are long enough for the shortest window. Backward search finds all
windows of a shard together, and overlapping occurrences merge into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.llm.fm_index import FMIndex
from washlane.session import stored

SHARD_WORDS = 2_000_000
BLOCK_BYTES = 5_000_000  # benchmark text prepared at once, which takes the driver about 75 times as much
#: Lower-cases A-Z and turns every ASCII byte but digits and letters into a space; other bytes are parts of words.
TO_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


class Phrases:
    """The distinct windows of some benchmark items, as word numbers from 1."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[start:start + window]), set()).update([] if item is None else [item])
        self.owners = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.zeros((len(owners), window), np.int32)
        for row, phrase in enumerate(owners):
            self.table[row, :len(phrase)] = phrase


def _occurrences(ids: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(position, phrase row) of every occurrence in ``ids``, where 0 is a word of no phrase."""
    none = np.zeros(0, np.int64)
    if not len(phrases.owners):
        return none, none
    edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= phrases.lengths.min()
    starts, sizes = starts[long], (ends - starts)[long] + 1  # each run keeps the 0 behind it as its end
    if not len(starts):
        return none, none
    into = np.cumsum(sizes) - sizes
    origin = np.arange(sizes.sum()) + np.repeat(starts - into, sizes)
    index = FMIndex(np.append(ids, 0)[origin])
    low, high = index.ranges(phrases.table, phrases.lengths)
    n = high - low
    rows = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
    return origin[index.positions(rows)], np.repeat(np.arange(len(n)), n)


def _search(shard: list[np.ndarray], phrases: Phrases) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """For each document of word numbers: merged spans of hit words [start, end), and the items found."""
    sizes = np.array([len(x) + 1 for x in shard], np.int64)  # with a 0 between documents
    begins = np.cumsum(sizes) - sizes
    ids = np.zeros(int(sizes.sum()), np.int32)
    for begin, words in zip(begins, shard, strict=True):
        ids[begin:begin + len(words)] = words
    at, phrase = _occurrences(ids, phrases)
    found: list[tuple[list, list]] = [([], []) for _ in shard]
    if not len(at):
        return found
    depth = np.zeros(len(ids) + 1, np.int64)
    np.add.at(depth, at, 1)
    np.add.at(depth, at + phrases.lengths[phrase], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(depth) > 0]).astype(np.int8)))
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        doc = int(np.searchsorted(begins, start, "right")) - 1
        found[doc][0].append((int(start - begins[doc]), int(end - begins[doc])))
    docs = np.searchsorted(begins, at, "right") - 1
    owners: dict[int, set[str]] = {}
    for doc, row in np.unique(np.stack([docs, phrase], axis=1), axis=0).tolist():
        owners.setdefault(doc, set()).update(phrases.owners[row])
    for doc, items in owners.items():
        found[doc][1].extend(sorted(items))
    return found


def _scan(batches: Iterator[pa.RecordBatch], text: str, phrases: Phrases, cut: bool) -> Iterator[pa.RecordBatch]:
    """Each batch with ``FOUND`` added or brought up to date, searched in shards of bounded size."""
    for batch in batches:
        texts = batch.column(text).cast(pa.binary())
        counts, shard, size, found = [], [], 0, []
        for value in texts:
            words = words_of(value.as_py() or b"")
            counts.append(len(words))
            shard.append(np.fromiter(map(phrases.vocabulary.get, words, repeat(0)), np.int32, len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                found += _search(shard, phrases)
                shard, size = [], 0
        found += _search(shard, phrases) if shard else []
        spans, items = [x for x, _ in found], [y for _, y in found]
        if "_spans" in batch.schema.names:  # what earlier blocks of the benchmark found
            spans = [merged_spans(x, [(s["start"], s["end"]) for s in e]) for x, e in zip(spans, batch.column("_spans").to_pylist(), strict=True)]
            items = [sorted({*y, *e}) for y, e in zip(items, batch.column("_items").to_pylist(), strict=True)]
            batch = batch.drop_columns([c for c in batch.schema.names if c in ("_n_words", "_spans", "_items", "_cut")])
        left = [cut_words(value.as_py(), x) if cut and x else None for value, x in zip(texts, spans, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(counts, pa.int64()), pa.array([[{"start": a, "end": b} for a, b in x] for x in spans], SPANS),
             pa.array(items, ITEMS), pa.array(left, pa.string())], [*batch.schema.names, "_n_words", "_spans", "_items", "_cut"])


def merged_spans(*found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(span for spans in found for span in spans):
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(end, merged.pop()[1])
        merged.append((start, end))
    return merged


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
ITEMS = pa.list_(pa.string())
FOUND = "_n_words long, _spans array<struct<start: long, end: long>>, _items array<string>, _cut string"


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark in blocks of bounded size, one of which is on the driver at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(item).cast("string"), F.encode(F.col(text), "UTF-8"))
    for name, value in rows.where(F.col(text).isNotNull()).toLocalIterator():
        block.append((name, bytes(value)))
        size += len(value)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                   item: str = "item_id", item_text: str = "text", cut: bool = False) -> DataFrame:
    """``docs`` plus ``_n_words``, ``_spans`` (merged hit words, [start, end)), ``_items`` (ids as text) and ``_cut``.

    Any document and any benchmark item may be empty or NULL: such texts have no
    words and no hits. An item without an id is searched for too, but is not
    among ``_items``. A benchmark above ``BLOCK_BYTES`` is searched for in
    several passes over the documents, each stored before the next. ``_cut`` is
    the text without its hit words if ``cut`` asks for it and it has any, else NULL.
    """
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    passes = docs
    for block in _blocks(benchmark, item, item_text):
        phrases: Broadcast[Phrases] = docs.sparkSession.sparkContext.broadcast(Phrases(block, window))
        if passes is not docs:
            passes = stored(passes, "benchmark_passes")
        passes = passes.mapInArrow(lambda batches, phrases=phrases: _scan(batches, text, phrases.value, cut), f"{names}, {FOUND}")
    return passes


def cut_words(raw: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words of ``spans`` and what stands between them; a line break marks each cut."""
    places = [m.span() for m in WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"\n".join([*kept, raw[at:]]).decode()


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with benchmark passages cut from their texts; documents without hits are unchanged.

    ``n_chars`` is counted anew where a text was cut. A document that consists
    of benchmark passages alone is left out.
    """
    hits = benchmark_hits(docs, benchmark, window, cut=True)
    hit_words = F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    hits = hits.where((F.size("_spans") == 0) | (hit_words < F.col("_n_words")))
    hits = hits.withColumn("text", F.coalesce("_cut", "text"))
    if "n_chars" in docs.columns:
        counted = F.length("_cut").cast(docs.schema["n_chars"].dataType)
        hits = hits.withColumn("n_chars", F.coalesce(counted, "n_chars"))
    return hits.select(*docs.columns)
