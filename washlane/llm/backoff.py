"""Score texts with an n-gram model of the whole corpus, read as a weighted backoff automaton.

Every n-gram that the training texts hold is an arc from the state of its first
words; the state of a context also has a failure arc to the context without its
first word. Reading a text from left to right follows one arc per word, after as
many failure arcs as it takes to find it, and adds up their log-probabilities.

The model has as many n-grams as the corpus. It is never held whole: each shard
of texts gets the counts of the n-grams it contains, and builds the part of the
automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washlane.llm.shard_sums import joined_sums, shard_sums
from washlane.session import job_folder

SHARD_TOKENS = 400_000
ORDER = 2          # words per n-gram, at most
STRENGTH = 1000.0  # how many uses of a context its shorter context counts for
END = 0            # the token after each text, and what the first word follows
ODD = np.uint64(0x9E3779B97F4A7C15)


def ngrams(words: np.ndarray, tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """For n from 1 to ``order``, the keys of the n-grams that end at each place; 0 where none does.

    ``words`` holds a hash per word, ``tokens`` their numbers from the end of an
    earlier text on. No n-gram reaches over the end of a text; it may start with
    one. Keys of single words are odd, all others even.
    """
    found = [words[tokens] | np.uint64(1)]
    for n in range(2, order + 1):
        before = np.append(np.uint64(0), found[-1][:-1])
        key = (before ^ before >> np.uint64(31)) * ODD + words[tokens]
        key = (key ^ key >> np.uint64(29)) * ODD & ~np.uint64(1)
        whole = before != 0
        if n > 2:
            whole[1:] &= tokens[:-1] != END
        found.append(np.where(whole, key, np.uint64(0)))
    return found


def _shards(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """Shards of texts as numbers of their distinct words."""
    part, number = TaskContext.get().partitionId(), 0
    names, keys, learn, sizes, tokens = {b"": END}, [], [], [], [np.array([END])]

    def shard() -> pa.RecordBatch:
        words, stream = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names)), np.concatenate(tokens)
        return pa.RecordBatch.from_pydict({
            "shard": [f"{part}-{number}"], "ids": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), pa.concat_arrays(keys)),
            "sizes": pa.array([sizes], pa.list_(pa.int64())), "learn": pa.array([learn], pa.list_(pa.bool_())), "words": [words.tobytes()],
            "tokens": [pa.compress(stream.astype(np.uint32).tobytes(), "zstd", asbytes=True)], "n_tokens": [len(stream)],
            "n_learned": [int(np.dot(learn, sizes))], "n_keys": [order * len(stream)]})

    held = 0
    for batch in batches:
        for row, (value, learns) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True)):
            words = (value.as_py() or b"").lower().split()  # on bytes: lower-cases A-Z alone and splits at ASCII white space
            for word in words:
                if word not in names:
                    names[word] = len(names)
            tokens.append(np.array([*map(names.__getitem__, words), END], np.int64))
            keys.append(batch.column(0).slice(row, 1))
            learn.append(bool(learns.as_py()))
            sizes.append(len(words) + 1)
            held += len(words) + 1
            if held >= SHARD_TOKENS:
                yield shard()
                number, held = number + 1, 0
                names, keys, learn, sizes, tokens = {b"": END}, [], [], [], [np.array([END])]
    if keys:
        yield shard()


def _read(shard: dict[str, pa.Scalar], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, distinct n-grams with 0 for none, which of them end at each place for every length) of a shard."""
    tokens = np.frombuffer(pa.decompress(shard["tokens"].as_py(), 4 * shard["n_tokens"].as_py(), "zstd"), np.uint32)
    found = ngrams(np.frombuffer(shard["words"].as_py(), np.uint64), tokens, order)
    grams, at = np.unique(np.concatenate([np.zeros(1, np.uint64), *found]), return_inverse=True)
    return tokens, grams, at[1:].reshape(order, -1)


def _learned(shard: dict[str, pa.Scalar], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a shard and how often its training texts use them."""
    _, grams, at = _read(shard, order)
    used = np.append(False, np.repeat(shard["learn"].values.to_numpy(zero_copy_only=False), shard["sizes"].values.to_numpy()))
    return grams[1:], np.bincount(at[:, used].reshape(-1), minlength=len(grams))[1:]


class Automaton:
    """The states and arcs that a stretch of tokens can reach.

    ``at[n - 1]`` tells which n-gram ends at each place, ``uses`` how often the
    training texts have it. The probability of a word after a context is (uses of
    both + strength * its probability after the shorter context) / (uses of the
    context + strength); without context it is (uses + 1) / (all tokens + distinct
    words + 1). So the words after any context, an unknown one included, add up to 1.
    """

    def __init__(self, tokens: np.ndarray, at: np.ndarray, uses: np.ndarray, learned: int, known: int, strength: float):
        chance, size = np.zeros(len(uses)), np.zeros(len(uses), np.uint8)
        target, shorter = np.zeros(len(uses), np.int64), np.zeros(len(uses), np.int64)  # state 0 is the empty context
        for n, here in enumerate(at, 1):
            place = np.flatnonzero(here)
            gram = here[place]
            if n == 1:
                chance[gram], less = (uses[gram] + 1) / (learned + known + 1), 0
            else:
                context, less = at[n - 2][place - 1], at[n - 2][place]
                chance[gram] = (uses[gram] + strength * chance[less]) / (uses[context] + strength)
                less = target[less]
            state = (uses[gram] > 0) & (n < len(at)) & ((tokens[place] != END) | (n == 1))
            target[gram], shorter[gram], size[gram] = np.where(state, gram, less), less, n
        arc = (uses > 0) | (size == 1)
        self.at, self.tokens, self.size = at, tokens, size.tobytes()
        self.weight = np.where(arc, np.log10(np.maximum(chance, 1e-300)), 1.0).tolist()  # above 0 where there is no arc
        self.leave, self.target, self.shorter = np.log10(strength / (uses + strength)).tolist(), target.tolist(), shorter.tolist()

    def read(self) -> list[float]:
        """The log10 probability of each text; the first token only ends what came before."""
        size, weight, leave, target, shorter = self.size, self.weight, self.leave, self.target, self.shorter
        state, score, scores = target[self.at[0][0]], 0.0, []
        for token, *grams in zip(self.tokens[1:].tolist(), *self.at[:, 1:].tolist(), strict=True):
            while (step := weight[gram := grams[size[state]]]) > 0:  # the state's words and this one were never seen together
                score += leave[state]
                state = shorter[state]
            score += step
            state = target[gram]
            if token == END:
                scores.append(score)
                score = 0.0
        return scores


def with_scores(docs: DataFrame, learn: Column, order: int = ORDER, strength: float = STRENGTH, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of each row of ``docs``.

    The model learns from the rows where ``learn`` is true. Tokens are lower-cased
    words and one end per text, also of an empty or NULL one; ``n_known`` of them
    occur in training texts, which have ``train_tokens``. ``score`` is the log10
    probability of the text, ``base_score`` the same without any context. Rows
    that repeat a key or a text count and are scored one by one. Without training
    texts every token is unknown; an empty table gives no rows.
    """
    spark, key_type = docs.sparkSession, docs.schema[key].dataType.simpleString()
    folder, columns = job_folder(spark, "text_shards"), (
        f"shard string, ids array<{key_type}>, sizes array<long>, learn array<boolean>, words binary, tokens binary, n_tokens long, "
        "n_learned long, n_keys long")
    docs.select(key, text, learn.alias("_learn")).mapInArrow(lambda batches: _shards(batches, order), columns).write.parquet(folder)
    shards = spark.read.schema(columns).parquet(folder)

    def distinct_words(keys: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(1, np.int64), np.array([((keys % 2 == 1) & (sums > 0)).sum()])

    sums = shard_sums(shards.drop("ids"), lambda shard: _learned(shard, order), distinct_words)
    known = sums.select(F.explode("values").alias("n")).agg(F.sum("n")).first()[0] or 0
    learned = shards.agg(F.sum("n_learned")).first()[0] or 0

    def scored(shard: pa.Table, counted: pa.Table) -> pa.Table:
        row = {c: shard[c][0] for c in shard.column_names}
        (tokens, _, at), uses, sizes = _read(row, order), np.append(0, joined_sums(counted)), row["sizes"].values.to_numpy()
        single, starts = uses[at[0][1:]], np.cumsum(sizes) - sizes
        return pa.table({
            key: row["ids"].values, "n_tokens": sizes, "n_known": np.add.reduceat(single > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(sizes), learned),
            "base_score": np.add.reduceat(np.log10((single + 1) / (learned + known + 1)), starts),
            "score": Automaton(tokens, at, uses, learned, known, strength).read()})

    return (shards.select("shard", "ids", "sizes", "words", "tokens", "n_tokens").groupBy("shard")
            .cogroup(sums.select("shard", "part", "sums").groupBy("shard"))
            .applyInArrow(scored, f"`{key}` {key_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
