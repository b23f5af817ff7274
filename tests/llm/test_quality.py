import random
from collections import Counter

import pytest

from tests.llm.rows import by_key, documents, prose
from washlane.llm import quality


def by_hand(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    count = Counter(windows)
    again = {p for k, w in enumerate(windows) if count[w] > 1 for p in range(k, k + 8)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return {"n_words": len(words), "word_chars": sum(len(w.decode()) for w in words), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again)}


def test_rules_match_counting_by_hand(spark):
    rng, passage = random.Random(2), prose(12, 3)
    texts = {1: None, 2: "", 3: " \n\t ", 4: "a\nb\na\n\na", 5: "x " * 7, 6: "x " * 8, 7: "x " * 9, 8: passage + " " + passage, 9: "é# 🚗* \x0b <b>\r\n<b>\r\n",
             10: passage + "\n" + prose(30, 4) + "\n" + passage + "\n" + passage[:40]}
    texts |= {k: " ".join(rng.choices("ab", k=rng.randrange(60))) for k in range(20, 60)}
    texts[99] = prose(30_000, 5) + " " + passage + " " + passage
    assert by_key(quality.text_rules(documents(spark, texts).select("doc_id", "text")).drop("text")) == {k: by_hand(t) for k, t in texts.items()}


def test_prose_stays_and_noise_goes(spark):
    good = {k: ". ".join([prose(60, k), prose(40, k + 1)]) for k in range(300)}
    noise = {k: " | ".join(prose(60, k).split()) if k % 2 else prose(60, k).upper().replace(" ", "!! ") for k in range(1000, 1040)}
    docs = documents(spark, good | noise | {5000: None, 5001: "short text", 5002: "again and " * 30})
    trusted = spark.range(0, 300, 2).withColumnRenamed("id", "doc_id")
    got = by_key(quality.judged(docs.select("doc_id", "text"), trusted))
    assert all(got[k]["kept"] for k in good) and not any(got[k]["kept"] for k in noise)
    assert [got[k]["base_failed"] for k in (0, 1000, 5000, 5001, 5002)] == [False, False, True, True, True]
    assert got[5000]["quality"] == 0.0
    assert quality.judged(docs.where("false"), trusted).count() == 0


def test_score_is_the_mean_log_ratio(spark):
    docs = documents(spark, {1: "a b", 2: "a c", 3: None}).select("doc_id", "text")
    weights = quality.bucket_weights(docs, docs.where("doc_id = 1").select("doc_id")).first()["weights"]
    import math
    n = quality.BUCKETS
    expected = sorted([math.log(2 / (n + 4)) - math.log(3 / (n + 8)), math.log(2 / (n + 4)) - math.log(2 / (n + 8)), math.log(1 / (n + 4)) - math.log(2 / (n + 8))])
    assert min(weights) == pytest.approx(expected[0]) and max(weights) == pytest.approx(expected[-1])


def test_all_trusted_documents_count(spark):
    docs = spark.range(25_000).selectExpr("id AS doc_id", "concat('word ', id % 7) AS text")
    assert set(quality.bucket_weights(docs, docs.select("doc_id")).first()["weights"]) == {0.0}  # both distributions are the same
