import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose
from washlane.llm import backoff, shard_sums


def learn():
    return F.col("doc_id") % 3 != 0


def tokens(text):
    return [*(text or "").encode().lower().split(), ""]


def by_hand(docs, order, strength):
    """Sum the smoothed probabilities straight from counts of all n-grams."""
    learned = [["", *tokens(t)] for k, t in docs if k % 3]
    count = Counter(tuple(t[i:i + n]) for t in learned for n in range(1, order + 1) for i in range(len(t) - n + 1) if i or n > 1)
    size, words = sum(len(t) - 1 for t in learned), len({w for t in learned for w in t[1:]})

    def chance(word, context):
        if not context:
            return (count[word,] + 1) / (size + words + 1)
        return (count[*context, word] + strength * chance(word, context[1:])) / (count[context] + strength)

    rows = []
    for key, text in docs:
        stream = ["", *tokens(text)]
        rows.append((key, len(stream) - 1, sum(count[w,] > 0 for w in stream[1:]), size,
                     sum(math.log10(chance(w, ())) for w in stream[1:]),
                     sum(math.log10(chance(w, tuple(stream[max(i - order + 1, 0):i]))) for i, w in enumerate(stream) if i)))
    return sorted(rows)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_counting_by_hand(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "SHARD_TOKENS", 300)
    monkeypatch.setattr(shard_sums, "KEYS_AT_ONCE", 500)
    rng = random.Random(order)
    docs = [(k, " ".join(rng.choices(["a", "b", "B", "c", "é", "\t", "\n", "d"], k=rng.randrange(40)))) for k in range(80)]
    docs += [(k, prose(30, k)) for k in range(80, 90)] + [(90, None), (91, ""), (92, None), (5, docs[5][1]), (93, prose(2_000, 1))]
    table = documents(spark, docs).withColumn("score", F.lit("kept out")).repartition(3)
    got = sorted(map(tuple, backoff.with_scores(table, learn(), order, 5.0).collect()))
    for have, want in zip(got, by_hand(docs, order, 5.0), strict=True):
        assert have == pytest.approx(want)


def test_context_tells_known_order_from_shuffled_words(spark):
    words = prose(60, 4).split()
    docs = {3 * k + 1: " ".join(words[k % 20:k % 20 + 30]) for k in range(100)}
    docs |= {3: " ".join(words[5:30]), 6: " ".join(random.Random(1).sample(words[5:30], 25))}
    got = {r["doc_id"]: r for r in backoff.with_scores(documents(spark, docs), learn(), strength=5.0).collect()}
    assert got[3]["base_score"] == pytest.approx(got[6]["base_score"]) and got[3]["score"] > got[6]["score"] + 5


def test_without_rows_or_training_texts(spark):
    assert backoff.with_scores(documents(spark, {}), learn()).collect() == []
    (row,) = backoff.with_scores(documents(spark, {3: "a b"}), learn()).collect()
    assert tuple(row) == (3, 3, 0, 0, 0.0, 0.0)
