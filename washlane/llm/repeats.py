"""Remove passages of many words that already stand in an earlier document.

Texts are parsed by recompression: in each of three rounds a pair of neighbours
becomes one symbol when the first is a "left" and the second a "right" symbol.
Names and sides are hashes of what a symbol stands for, so every task names
alike without exchanging a dictionary. What happens to a symbol depends on its
neighbours only, so wherever a passage occurs it gets the same symbols, but for
``MARGIN`` words at its ends.

Each window of words picks one of these inner symbols as its landmark. Documents
that share a landmark are compared by the hash of all words around it; only one
document of each distinct surrounding is then compared window by window. So the
number of rows grows with the text and not with the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.session import stored

ROUNDS = 3
LONGEST = 1 << ROUNDS   # words that a symbol stands for at most
MARGIN = LONGEST - 1    # words at each end of a passage whose symbols depend on what stands beside it
BATCH_BYTES = 2_000_000
PLACE = np.uint64(0xFFFFFFFF)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
LANDMARK = "_id long, _version long, name long, around long, at int, windows int"
WINDOW = "_id long, _version long, name long, around long, at int"


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


OF_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * ODD[0])


class RangeHashes:
    """Hashes of any ranges of a sequence of 64-bit numbers, from running sums."""

    powers = {}

    def __init__(self, values: np.ndarray, base: np.uint64):
        up, self.down = self._powers(len(values), base)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    @classmethod
    def _powers(cls, n: int, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        if base not in cls.powers or len(cls.powers[base][0]) <= n:
            inverse = np.uint64(pow(int(base), -1, 1 << 64))
            cls.powers[base] = tuple(np.cumprod(np.r_[np.uint64(1), np.full(n + n // 4, x)]) for x in (base, inverse))
        return cls.powers[base]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.down[start])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, which ASCII white space divides, and how many words each text has."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    blank = np.ones(len(data) + 1, bool)
    blank[1:] = (data == 0x20) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    return RangeHashes(OF_BYTE[data], ODD[3]).of(starts, ends), np.diff(first)


def parsed(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(names, begins) of the symbols after all rounds; no symbol reaches into the next text."""
    names, begins = words, np.arange(len(words))
    last = np.zeros(len(words), bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    for turn in range(1, ROUNDS + 1):
        right = mixed(names + np.uint64(turn)) >> np.uint64(63) == 1
        at = np.flatnonzero(~right[:-1] & right[1:] & ~last[:-1])
        names = names.copy()
        names[at] = mixed(names[at] * ODD[0] + names[at + 1])
        last[at] = last[at + 1]
        keep = np.ones(len(names), bool)
        keep[at + 1] = False
        names, begins, last = names[keep], begins[keep], last[keep]
    return names, begins


def landmarks(words: np.ndarray, sizes: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """One row per landmark and run of windows that picked it.

    ``name`` is the landmark's, ``around`` that of all words in its windows. A
    run of equal rows, as repeated words give, is one row with more windows.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.flatnonzero(owner[:len(words) - window + 1] == owner[window - 1:]) if len(words) >= window else []
    if not len(whole):
        return {k: np.zeros(0, np.int64) for k in ("text", "name", "around", "at", "windows")}
    names, begins = parsed(words, sizes)
    rank = np.repeat(mixed(names ^ ODD[1]) & ~PLACE | begins.astype(np.uint64), np.diff(np.append(begins, len(words))))
    width, inner = 1, window - 2 * MARGIN
    while 2 * width <= inner:
        rank = np.minimum(rank[:-width], rank[width:])
        width *= 2
    if width < inner:
        rank = np.minimum(rank[:width - inner], rank[inner - width:])
    picked = (rank[whole + MARGIN] & PLACE).astype(np.int64)
    cut = np.flatnonzero(np.diff(picked)) + 1
    first, last = whole[np.r_[0, cut]], whole[np.r_[cut - 1, len(whole) - 1]]
    mark = picked[np.r_[0, cut]]
    ranges = RangeHashes(words, ODD[0])
    name = mixed(ranges.of(mark, mark + LONGEST) + names[np.searchsorted(begins, mark)])
    around = mixed(ranges.of(first, last + window) + (mark - first).astype(np.uint64) * ODD[1] + (last - first).astype(np.uint64) * ODD[2])
    text = owner[first]
    fresh = np.flatnonzero(np.r_[True, (np.diff(name) != 0) | (np.diff(around) != 0) | (np.diff(text) != 0)])
    end = last[np.r_[fresh[1:] - 1, len(last) - 1]]
    first, text = first[fresh], text[fresh]
    return {"text": text, "name": name[fresh], "around": around[fresh],
            "at": first - (np.cumsum(sizes) - sizes)[text], "windows": end - first + 1}


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) in parts of bounded size; a longer text is a part of its own."""
    start, texts, size = 0, [], 0
    for k, value in enumerate(batch.column("text")):
        texts.append(value.as_py() or b"")
        size += len(texts[-1])
        if size >= BATCH_BYTES or k + 1 == batch.num_rows:
            yield start, texts
            start, texts, size = k + 1, [], 0


def _rows(batch: pa.RecordBatch, row: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The ids of the given rows beside ``columns``."""
    ids = [batch.column(name).take(pa.array(row)) for name in ("_id", "_version")]
    kinds = {"name": np.int64, "around": np.int64}
    values = [v.view(np.int64) if k in kinds else v.astype(np.int32) for k, v in columns.items()]
    return pa.RecordBatch.from_arrays([*ids, *map(pa.array, values)], ["_id", "_version", *columns])


def _landmark_rows(docs: DataFrame, window: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _parts(batch):
                found = landmarks(*word_hashes(texts), window)
                yield _rows(batch, start + found.pop("text"), found)

    return docs.mapInArrow(rows, LANDMARK)


def _window_rows(docs: DataFrame, window: int) -> DataFrame:
    """Two hashes of every window in the ranges ``spans`` (at, windows) of each text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            for start, texts in _parts(batch):
                words, sizes = word_hashes(texts)
                here = spans.slice(start, len(texts))
                n = here.value_lengths().to_numpy(zero_copy_only=False)
                at, windows = (here.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                text = np.repeat(np.repeat(np.arange(len(texts)), n), windows)
                place = np.repeat(at - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
                first = place + (np.cumsum(sizes) - sizes)[text]
                one, two = (RangeHashes(w, base).of(first, first + window) for w, base in ((words, ODD[0]), (mixed(words), ODD[3])))
                yield _rows(batch, start + text, {"name": one, "around": two, "at": place})

    return docs.mapInArrow(rows, WINDOW)


def repeated_ranges(docs: DataFrame, window: int) -> DataFrame:
    """(_id, _version, spans) for (_id, _version, text): where windows start that an earlier document has too."""
    marks = _landmark_rows(docs, window)
    shared = marks.groupBy("name").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"),
                                       (F.min("around") != F.max("around")).alias("differ"))
    shared = shared.where("_first < _last").select("name", "differ")
    known = stored(marks.join(shared, "name"), "shared_landmarks")
    earliest = known.groupBy("name", "around").agg(F.min("_id").alias("_first"))
    judged = stored(known.join(earliest, ["name", "around"]).select(
        "_id", "_version", "at", "windows", (F.col("_id") > F.col("_first")).alias("repeats"), "differ"), "judged_landmarks")

    spans = F.collect_list(F.struct("at", "windows")).alias("spans")
    open_spans = judged.where("differ AND NOT repeats").groupBy("_id", "_version").agg(spans)
    windows = stored(_window_rows(docs.join(open_spans, ["_id", "_version"]), window), "compared_windows")
    earlier = windows.groupBy("name", "around").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last")).where("_first < _last")
    single = windows.join(earlier, ["name", "around"]).where("_id > _first").select(
        "_id", "_version", "at", F.lit(1).alias("windows"))
    return judged.where("repeats").select("_id", "_version", "at", "windows").union(single).groupBy("_id", "_version").agg(spans)


def without_repeats(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_words, n_removed and the kept ``text`` of every row of ``docs``.

    A word goes when it lies in a run of ``window`` words (at least 16) that also
    starts in a document with a smaller key. Kept words are joined by one space.
    All documents are judged as they came in. A NULL text has no words. Rows
    that share a key are not earlier than each other; a row without a key is
    earlier than none and stays whole.
    """
    if window <= 2 * MARGIN + 1:
        raise ValueError(f"a window needs more than {2 * MARGIN + 1} words")
    texts = docs.select(F.col(key).alias("_id"), F.xxhash64(text).alias("_version"), F.encode(F.col(text), "UTF-8").alias("text"))
    ranges = repeated_ranges(texts, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for value, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                words = (value.as_py() or b"").split()
                stay = np.ones(len(words), bool)
                for span in spans or ():
                    stay[span["at"]:span["at"] + span["windows"] + window - 1] = False
                sizes.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join([words[k] for k in np.flatnonzero(stay)] if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                [key, "n_words", "n_removed", text])

    return texts.join(ranges, ["_id", "_version"], "left").select("_id", "text", "spans").mapInArrow(
        cut, f"`{key}` long, n_words long, n_removed long, `{text}` string")
