"""Align the tokens that two tokenizers make of the same texts, and count which ids go together.

Both token streams of a text cover the same bytes. Tokens are linked where their
bytes overlap; where tokens of both end at one byte, a group of them ends.

Most ids of the first tokenizer have one id of the second that stands for the
same bytes. Links between such twins are counted in arrays as long as the
vocabulary. Only the other pairs of ids are added up through Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from washlane.llm.shard_sums import joined_sums, packed, shard_sums, unpacked
from washlane.session import job_folder

SHARD_BYTES = 4_000_000
KNOWN_WORDS = 200_000  # words whose pieces a task keeps at hand
#: How byte-level vocabularies with merges split a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes without a visible character, which such vocabularies show as the characters from 256 on.
HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
ODD = 0x9E3779B97F4A7C15  # spreads pairs of ids over all 64-bit numbers; multiplying by BACK undoes it
BACK = pow(ODD, -1, 1 << 64)


def bytes_of_merges(definition: str) -> dict[bytes, int]:
    """The bytes of each id of a byte-level vocabulary, whose ids must follow the order of its merges."""
    shown, model = {chr(256 + k): b for k, b in enumerate(HIDDEN)}, json.loads(definition)["model"]
    ids = {token: n for token, n in model["vocab"].items()}
    merged = [ids["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    return {bytes(shown.get(c, ord(c) & 0xFF) for c in token): n for token, n in ids.items()}


class Tokenizers:
    """Both tokenizers, with the bytes behind their ids."""

    def __init__(self, merges: str, pieces: bytes):
        ranks = bytes_of_merges(merges)
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for value, n in ranks.items():
            self.first_bytes[n] = value
        names = [model.id_to_piece(n) for n in range(model.get_piece_size())]
        self.second_bytes = [b"" if model.is_control(n) or model.is_unknown(n) else bytes([int(name[1:-1], 16)]) if model.is_byte(n)
                             else name.replace("▁", " ").encode() for n, name in enumerate(names)]
        self.by_word = not any("▁" in name.lstrip("▁") for name in names)  # no piece reaches into a second word
        same = {value: n for n, value in reversed(list(enumerate(self.second_bytes))) if not model.is_byte(n)}
        single = {value: n for n, value in enumerate(self.second_bytes) if model.is_byte(n)}
        self.twin = np.array([same.get(value, single.get(value, -1)) for value in self.first_bytes], np.int64)
        self.sizes = [np.array([len(b) for b in table], np.int64) for table in (self.first_bytes, self.second_bytes)]
        #: an id as text with what follows it: the next of its side, or the other side or next group
        self.shown = [b"%d%c" % (n, mark) for table, marks in ((self.first_bytes, b",|"), (self.second_bytes, b",;"))
                      for n in range(len(table)) for mark in marks]
        self.words: dict[str, bytes | None] = {}

    def pieces(self, text: str) -> bytes | None:
        """The second tokenizer's ids as 32-bit numbers; None if they stand for other bytes than a space and the text."""
        words = text.split(" ")
        if not self.by_word or "" in words:
            return self._checked(text, self.second.encode(text))
        found = list(map(self.words.get, words, repeat(b"")))
        if b"" in found:
            if len(self.words) > KNOWN_WORDS:
                self.words = {}
            new = list({w for w in words if w not in self.words})
            self.words.update(zip(new, map(self._checked, new, self.second.encode(new, num_threads=1)), strict=True))
            found = list(map(self.words.__getitem__, words))
        return None if None in found else b"".join(found)

    def _checked(self, text: str, ids: list[int]) -> bytes | None:
        same = b"".join(map(self.second_bytes.__getitem__, ids)) == b" " + text.encode()
        return np.array(ids, np.uint32).tobytes() if same else None


@lru_cache(maxsize=1)
def _tokenizers(merges: str, pieces: bytes) -> Tokenizers:
    """Built once per Python worker."""
    return Tokenizers(merges, pieces)


def _aligned(texts: list[tuple[np.ndarray, np.ndarray]], both: Tokenizers) -> dict[str, np.ndarray | list]:
    """Counts, checksums and links of texts given as the ids of either side; (text, first id, second id) per link."""
    counts = [np.array([len(t[side]) for t in texts], np.int64) for side in (0, 1)]
    ids = [np.concatenate([t[side] for t in texts]).astype(np.int64) for side in (0, 1)]
    ends = [np.cumsum(both.sizes[side][ids[side]]) for side in (0, 1)]
    marks = [np.zeros((ends[0][-1] if len(ends[0]) else 0) + 1, bool) for _ in (0, 1)]
    for mark, end in zip(marks, ends, strict=True):
        mark[end] = True
    last = [marks[1][ends[0]], marks[0][ends[1]]]  # whether a token closes its group
    text = [np.repeat(np.arange(len(texts)), n) for n in counts]

    # every overlap ends where a token of either side ends
    stops = np.flatnonzero(marks[0] | marks[1])
    over = [np.cumsum(mark)[stops] - mark[stops] for mark in marks]
    links = text[0][over[0]], ids[0][over[0]], ids[1][over[1]]

    # write the ids of each group side by side: those of the first tokenizer, then those of the second
    group = [np.cumsum(x) - x for x in last]
    held = [np.bincount(g, minlength=max((int(g[-1]) + 1 if len(g) else 0) for g in group)) for g in group]
    before = [np.cumsum(held[1]) - held[1], np.cumsum(held[0])]
    written = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for side in (0, 1):
        written[np.arange(len(ids[side])) + before[side][group[side]]] = 2 * (ids[side] + side * len(both.first_bytes)) + last[side]
    cuts, sums = [0, *np.cumsum(counts[0] + counts[1]).tolist()], []
    for start, stop in zip(cuts, cuts[1:], strict=False):
        shown = b"".join(map(both.shown.__getitem__, written[start:stop].tolist()))
        sums.append(sha256(shown[:-1]).hexdigest() if shown else "")
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": np.bincount(text[0], last[0], len(texts)).astype(np.int64),
            "sums": sums, "links": links}


def _shards(batches: Iterator[pa.RecordBatch], both: Tokenizers) -> Iterator[pa.RecordBatch]:
    """Texts with their figures, their pairs of ids as numbers, and how many of the shard's texts hold each pair."""
    part, number, keys, texts, size = TaskContext.get().partitionId(), 0, [], [], 0
    none = np.zeros(0, np.uint32), np.zeros(0, np.uint32)

    def shard() -> pa.RecordBatch:
        figures, twins = _aligned(texts, both), len(both.first_bytes)
        text, first, second = figures["links"]
        pair = np.where(both.twin[first] == second, first, twins + first * len(both.second_bytes) + second)
        kinds = twins + twins * len(both.second_bytes)
        entry, links = np.unique(text * kinds + pair, return_counts=True)
        text, pair = entry // kinds, entry % kinds
        other = pair >= twins
        listed, at, uses = np.unique((pair[other] - twins).astype(np.uint64) * np.uint64(ODD), return_inverse=True, return_counts=True)
        pair[other] = twins + at
        return pa.RecordBatch.from_pydict({
            "shard": [f"{part}-{number}"], "ids": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.concat_arrays(keys)),
            **{c: pa.array([figures[c]], pa.list_(pa.int64())) for c in ("n_a", "n_b", "n_groups")}, "sums": [figures["sums"]],
            "entries": pa.array([np.bincount(text, minlength=len(texts))], pa.list_(pa.int64())),
            "pairs": [_compressed(pair)], "links": [_compressed(links)],
            "twins": pa.array([np.bincount(pair[~other], minlength=twins)], pa.list_(pa.int64())),
            "keys": [packed(listed)], "n_keys": [len(listed)], "counts": [uses.astype(np.uint32).tobytes()]})

    for batch in batches:
        for row, value in enumerate(batch.column(1)):
            value = value.as_py()
            pieces = both.pieces(value) if value else None
            texts.append(none if pieces is None else (np.array(both.first.encode_ordinary(" " + value), np.uint32), np.frombuffer(pieces, np.uint32)))
            keys.append(batch.column(0).slice(row, 1))
            size += len(value or "") + 100
            if size >= SHARD_BYTES:
                yield shard()
                number, keys, texts, size = number + 1, [], [], 0
    if keys:
        yield shard()


def _compressed(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.uint32).tobytes(), "zstd", asbytes=True)


def _restored(value: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(value, 4 * n, "zstd"), np.uint32).astype(np.int64)


def _twin_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The arrays of a task's shards, added up."""
    total = 0
    for batch in batches:
        for value in batch.column(0):
            total = total + value.values.to_numpy()
    if not isinstance(total, int):
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": some, "n": total[some]})


def aligned_texts(docs: DataFrame, merges_file: str, pieces_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of each row of ``docs``.

    The byte-level vocabulary in ``merges_file`` reads a space and the text; the
    sentencepiece model in ``pieces_file`` adds the space itself. A pair of ids
    counts as often as there are rows that link it. ``count_sum`` adds this count
    over all links of a text; ``n_best`` counts the links whose pair no other pair
    of the same first id exceeds. NULL and empty texts, and those that either
    tokenizer changes, have no tokens. Rows that repeat a key or a text count one
    by one; an empty table gives no rows.
    """
    spark, key_type = docs.sparkSession, docs.schema[key].dataType.simpleString()
    with open(merges_file, encoding="utf-8") as merges, open(pieces_file, "rb") as pieces:  # files of fixed size
        files = spark.sparkContext.broadcast((merges.read(), pieces.read()))
    both = Tokenizers(*files.value)
    twins, width = len(both.first_bytes), len(both.second_bytes)

    folder, columns = job_folder(spark, "aligned_shards"), (
        f"shard string, ids array<{key_type}>, n_a array<long>, n_b array<long>, n_groups array<long>, sums array<string>, "
        "entries array<long>, pairs binary, links binary, twins array<long>, keys binary, n_keys long, counts binary")
    docs.select(key, text).mapInArrow(lambda batches: _shards(batches, _tokenizers(*files.value)), columns).write.parquet(folder)
    shards = spark.read.schema(columns).parquet(folder)

    def first_of(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(BACK)).astype(np.int64) // width

    def most_per_id(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        most = np.zeros(twins, np.int64)
        np.maximum.at(most, first_of(keys), sums)
        return np.flatnonzero(most), most[most > 0]

    def listed(shard: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
        return unpacked(shard["keys"].as_py(), shard["n_keys"].as_py()), np.frombuffer(shard["counts"].as_py(), np.uint32)

    sums = shard_sums(shards.select("shard", "n_keys", "keys", "counts"), listed, most_per_id)
    same, best = np.zeros(twins, np.int64), np.zeros(twins, np.int64)  # as long as the vocabulary
    for n, count in shards.select("twins").mapInArrow(_twin_counts, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        same[n] = best[n] = count
    tops = sums.select(F.explode(F.arrays_zip("names", "values")).alias("t")).groupBy("t.names").agg(F.max("t.values"))
    for n, count in tops.collect():
        best[n] = max(best[n], count)
    tables = spark.sparkContext.broadcast((same, best))

    def counted(shard: pa.Table, added: pa.Table) -> pa.Table:
        row, (same, best) = {c: shard[c][0] for c in shard.column_names}, tables.value
        entries = row["entries"].values.to_numpy()
        pairs, links = (_restored(row[c].as_py(), int(entries.sum())) for c in ("pairs", "links"))
        other = first_of(unpacked(row["keys"].as_py(), row["n_keys"].as_py()))
        count = np.concatenate([same, joined_sums(added)])[pairs]
        top = np.concatenate([best, best[other]])[pairs]
        ends = np.cumsum(entries)

        def per_text(values: np.ndarray) -> np.ndarray:
            upto = np.append(0, np.cumsum(values))
            return upto[ends] - upto[ends - entries]
        return pa.table({key: row["ids"].values, "n_a": row["n_a"].values, "n_b": row["n_b"].values, "n_groups": row["n_groups"].values,
                         "n_links": per_text(links), "n_best": per_text(links * (count == top)), "count_sum": per_text(links * count),
                         "groups_sha256": row["sums"].values})

    return (shards.drop("twins", "counts").groupBy("shard").cogroup(sums.select("shard", "part", "sums").groupBy("shard"))
            .applyInArrow(counted, f"`{key}` {key_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                   "groups_sha256 string"))
