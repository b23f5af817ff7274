import random
import zlib

import numpy as np

from tests.llm.rows import by_key, documents, prose
from washlane.llm import gated_network, toxicity


def made_up(spark, n=500):
    """Invented prose; the made-up insults stand for toxic words, some only as stems with changing ends."""
    rng, texts, toxic = random.Random(1), {}, {}
    for k in range(n):
        words = prose(rng.randint(20, 200), k).split()
        toxic[k] = int(rng.random() < 0.2)
        for _ in range(toxic[k] * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "flurzel", "Snarkwit" + rng.choice(["a", "os", "ent"])]))
        texts[k] = " ".join(words)
    return texts, toxic


def test_held_out_texts_are_told_apart(spark):
    texts, toxic = made_up(spark)
    extra = {9000: None, 9001: "", 9002: " \n", 9003: prose(8000, 1), 9004: prose(8000, 2) + " flurzel you grobnik flurzel", 9005: "x" * 100_000}
    labels = spark.createDataFrame([*toxic.items(), (3, None), (77_777, 1)], "doc_id long, toxic int")
    docs = documents(spark, texts | extra)
    got = {k: r["toxicity"] for k, r in by_key(toxicity.with_toxicity(docs, labels)).items()}
    held = [k for k in texts if zlib.crc32(str(k).encode()) % 3 == 1]
    assert {r[0] for r in docs.where(toxicity.held_out()).select("doc_id").collect()} >= set(held)
    right = [(got[k] >= toxicity.THRESHOLD) == toxic[k] for k in held]
    assert np.mean(right) > 0.95
    assert [got[k] for k in (9000, 9001, 9002)] == [0.0] * 3 and got[9003] < toxicity.THRESHOLD <= got[9004]
    assert all(0 <= x <= 1 for x in got.values())


def test_long_and_missing_texts_do_not_use_up_the_places(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAIN_TEXTS", {1: 5, 0: 5})
    long, short = "word " * 5000, "a few words"
    texts = {k: None if k < 100 else long if k < 200 else short for k in range(50, 210)}
    labels = spark.createDataFrame([(k, k % 2) for k in range(210)], "doc_id long, toxic int")
    chosen = toxicity.training_texts(documents(spark, texts), labels)
    free = [k % 2 for k in range(200, 210) if zlib.crc32(str(k).encode()) % 3 != 1]
    assert sorted(toxic for text, toxic in chosen if text == short) == sorted(map(bool, free))
    only_long = toxicity.training_texts(documents(spark, {k: long for k in range(40)}), labels)
    assert {toxic for _, toxic in only_long} == {True, False}


def test_without_labels_nothing_is_toxic(spark):
    docs, labels = documents(spark, {1: "a b", 2: None}), spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.without_toxic(docs, labels).count() == 2


def test_gradients_match_differences():
    texts = [" ".join(random.Random(k).choices(["aa", "bbb", "cab", "dada", "evil"], k=30)) for k in range(30)]
    network = gated_network.fit(texts, [k % 2 == 0 for k in range(30)])
    weights = network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    features = network.features(["aa", "evil", "cab"])
    windows, goal = np.random.default_rng(1).integers(0, 4, (5, gated_network.WINDOW)), np.array([1, 0, 1, 0, 0])

    def loss():
        inputs = np.pad(network.projected(*features), ((0, 0), (1, 0), (0, 0)))
        score = gated_network.sigmoid(network.read(inputs, windows).astype(float))
        return -np.mean(np.where(goal, np.log(score), np.log(1 - score)))
    found = network.gradients(windows, goal, features)
    for name in ("in", "bias", "state", "attend", "out", "shift"):
        at = tuple(s // 2 for s in weights[name].shape)
        before, moved = weights[name][at], []
        for step in (0.01, -0.01):
            weights[name][at] = before + step
            moved.append(loss())
        weights[name][at] = before
        assert abs((moved[0] - moved[1]) / 0.02 - found[name][at]) < 1e-3 + 0.05 * abs(found[name][at]), name
