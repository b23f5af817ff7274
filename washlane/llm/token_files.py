"""Token-id files compressed with Re-Pair grammars.

Documents are tokenized in ascending order of their ids and packed into shards.
In each shard frequent pairs of neighbouring ids are replaced by new symbols,
again and again; the shard keeps the rules, the length each rule expands to and
the remaining sequence, so any range of ids can be decoded on its own. Shards
are rows of Parquet files, which Spark writes to and reads from any store.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SHARD_TOKENS = 1_000_000
LEAST_USES = 16      # a pair must occur this often in its shard to become a rule
LEAST_GAIN = 0.03    # stop when a round shortens the sequence by less
LEAST_ROOM = 512     # a round for fewer new symbols is not worth counting the pairs again
CACHED_WORDS = 800_000
HASH_BITS = 19
MIXER = np.uint64(0x9E3779B97F4A7C15)
PUNCTUATION = ".,;:!?*&%$#|"
#: Byte-level vocabularies show UTF-8 bytes as characters; those without a visible one are numbered on from 256.
BYTE_SIGNS = {byte: 256 + 33 + k for k, byte in enumerate([*range(0x7F, 0xA1), 0xAD])}
SHARD = ("part int, number int, n_tokens long, vocabulary long, doc_ids array<long>, doc_tokens array<long>, "
         "rules binary, lengths binary, symbols binary")


class WordEncoder:
    """Encodes texts word by word, remembering what the tokenizer made of each word.

    Right for byte-level tokenizers that lower-case, split at white space and
    drop it. Words of Western European letters with closing punctuation are
    looked up without it; all others go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}    # words learned or used lately
        self.earlier: dict[str, bytes] = {}  # those before them, forgotten unless used again

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _recall(self, word: str) -> bytes:
        """The ids of a word that was not used lately."""
        ids = self.earlier.get(word)
        if ids is None:
            core = word.rstrip(PUNCTUATION)
            if not core.isalpha() or not (core.isascii() or max(core) <= "ÿ"):
                ids = self._ids(word)
            elif len(core) < len(word):
                tail = word[len(core):]
                ids = (self.words.get(core) or self._recall(core)) + (self.words.get(tail) or self._recall(tail))
            elif (low := core.lower()) != word:
                ids = self.words.get(low) or self._recall(low)
            else:
                shown = low if low.isascii() else low.encode().decode("latin-1").translate(BYTE_SIGNS)
                ids = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # Python splits at these, the tokenizer keeps them
            return self._ids(text)
        if len(self.words) > CACHED_WORDS // 2:
            self.words, self.earlier = {}, self.words
        known, recall = self.words.get, self._recall
        return b"".join([known(w) or recall(w) for w in text.split()])


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that what it has learned serves the worker's next tasks."""
    return WordEncoder(definition)


def _highest_places(rank: np.ndarray) -> np.ndarray:
    """Places above both neighbours, and every second place of a level stretch above what surrounds it."""
    starts = np.concatenate([[0], np.flatnonzero(np.diff(rank)) + 1])
    height = np.concatenate([[0], rank[starts], [0]])
    top = (height[1:-1] > height[:-2]) & (height[1:-1] > height[2:])
    uses = (np.diff(np.append(starts, len(rank)))[top] + 1) // 2
    first = np.cumsum(uses) - uses
    return np.repeat(starts[top] - 2 * first, uses) + 2 * np.arange(uses.sum())


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, rules): each row of ``rules`` is the pair that symbol ``vocabulary + row`` stands for.

    Pairs are counted by hash; where two pairs share a hash value, one of them
    is counted again on its own. Overlapping uses go to the more frequent pair.
    Up to 65,536 - ``vocabulary`` rules are made, so that symbols fit two bytes,
    or 65,536 for vocabularies beyond that.
    """
    symbols, rules = ids.astype(np.int64), []
    room = 65_536 - vocabulary if vocabulary < 65_536 else 65_536
    while room > LEAST_ROOM and len(symbols) > LEAST_USES:
        pairs = symbols[:-1] << 32 | symbols[1:]
        slot = (pairs.view(np.uint64) * MIXER >> np.uint64(64 - HASH_BITS)).view(np.int64)
        pair_of = np.zeros(1 << HASH_BITS, np.int64)
        pair_of[slot] = pairs
        same = pair_of[slot] == pairs
        uses = np.bincount(slot[same], minlength=1 << HASH_BITS)
        chosen = np.flatnonzero(uses >= LEAST_USES)
        if len(chosen) > room:
            chosen = chosen[np.argsort(-uses[chosen], kind="stable")[:room]]
        rank = np.zeros(1 << HASH_BITS, np.int64)
        rank[chosen] = uses[chosen] << HASH_BITS | chosen
        at = _highest_places(np.where(same, rank[slot], 0))
        if len(at) < LEAST_GAIN * len(symbols):
            break
        used = np.unique(slot[at])
        name = np.zeros(1 << HASH_BITS, np.int64)
        name[used] = vocabulary + sum(map(len, rules)) + np.arange(len(used))
        rules.append(np.stack([pair_of[used] >> 32, pair_of[used] & 0xFFFFFFFF], axis=1))
        room -= len(used)
        symbols[at] = name[slot[at]]
        symbols = np.delete(symbols, at + 1)
    return symbols, np.concatenate([np.zeros((0, 2), np.int64), *rules])


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each rule stands for; a rule only uses rules before it."""
    lengths = [1] * len(rules)
    for k, (left, right) in enumerate(rules.tolist()):
        lengths[k] = sum(lengths[s - vocabulary] if s >= vocabulary else 1 for s in (left, right))
    return np.array(lengths, np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while (made := symbols >= vocabulary).any():
        pair = rules[symbols[made] - vocabulary]
        place = np.arange(len(symbols)) + np.cumsum(made) - made
        out = np.empty(len(symbols) + int(made.sum()), np.int64)
        out[place] = symbols
        out[place[made]], out[place[made] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def decode_range(shard: dict, start: int, stop: int) -> np.ndarray:
    """The ids [start, stop) of a shard row, expanding only the symbols that hold them."""
    vocabulary = shard["vocabulary"]
    width = np.uint16 if vocabulary < 65_536 else np.uint32
    symbols = np.frombuffer(shard["symbols"], width).astype(np.int64)
    rules = np.frombuffer(shard["rules"], np.uint32).astype(np.int64).reshape(-1, 2)
    sizes = np.concatenate([np.ones(1, np.int64), np.frombuffer(shard["lengths"], np.uint32)])
    ends = np.cumsum(sizes[np.maximum(symbols - vocabulary + 1, 0)])
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first:last + 1], rules, vocabulary)[start - before:stop - before]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, key: str = "doc_id",
                      text: str = "text") -> None:
    """Tokenize ``docs`` in ascending order of ``key`` and write the shards to the new ``folder``.

    ``end_id`` follows each document. A NULL text has no other id. A NULL key
    comes first; rows that share a key lie next to each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:  # one file of fixed size, read on the driver
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], np.uint32).tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        vocabulary = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        part, number, keys, parts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def shard() -> pa.RecordBatch:
            symbols, rules = compress(np.frombuffer(b"".join(parts), np.uint32), vocabulary)
            width = np.uint16 if vocabulary < 65_536 else np.uint32
            return pa.RecordBatch.from_pylist([{
                "part": part, "number": number, "n_tokens": size // 4, "vocabulary": vocabulary, "doc_ids": keys,
                "doc_tokens": [len(p) // 4 for p in parts], "rules": rules.astype(np.uint32).tobytes(),
                "lengths": expansion_lengths(rules, vocabulary).astype(np.uint32).tobytes(),
                "symbols": symbols.astype(width).tobytes()}], SHARD_SCHEMA)

        for batch in batches:
            for doc, value in zip(batch.column(0), batch.column(1), strict=True):
                keys.append(doc.as_py())
                parts.append(encoder.encode(value.as_py() or "") + end)
                size += len(parts[-1])
                if size >= 4 * SHARD_TOKENS:
                    yield shard()
                    number, keys, parts, size = number + 1, [], [], 0
        if keys:
            yield shard()

    (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key).mapInArrow(shards, SHARD)
     .write.parquet(folder))


SHARD_SCHEMA = pa.schema([
    ("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()), ("vocabulary", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("rules", pa.binary()),
    ("lengths", pa.binary()), ("symbols", pa.binary())])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) per document; ``start`` counts the ids of all documents before it.

    ``ids`` are little-endian 32-bit integers, ``ids_crc32`` their unsigned CRC-32.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch.slice(k, 1).to_pylist()[0]
                ids = decode_range(shard, 0, shard["n_tokens"]).astype("<u4").tobytes()
                ends = 4 * np.cumsum(shard["doc_tokens"])
                texts = [ids[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([shard["part"]] * len(texts), pa.int32()),
                    "number": pa.array([shard["number"]] * len(texts), pa.int32()),
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "within": pa.array([0, *(ends[:-1] // 4)], pa.int64()),
                    "n_tokens": pa.array(shard["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array(map(zlib.crc32, texts), pa.int64()), "ids": pa.array(texts, pa.binary())})

    files = spark.read.schema(SHARD).parquet(folder)
    docs = files.mapInArrow(documents, "part int, number int, doc_id long, within long, n_tokens long, ids_crc32 long, "
                                       "ids binary")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(  # one row per partition written
        F.col("part"), F.coalesce(F.sum("n").over(earlier.orderBy("part")), F.lit(0)).alias("_before_part"))
    shards = files.select("part", "number", F.coalesce(F.sum("n_tokens").over(
        earlier.partitionBy("part").orderBy("number")), F.lit(0)).alias("_before_shard")).join(parts, "part")
    return docs.join(shards, ["part", "number"]).select(
        "doc_id", (F.col("within") + F.col("_before_shard") + F.col("_before_part")).alias("start"), "n_tokens",
        "ids_crc32", "ids")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
