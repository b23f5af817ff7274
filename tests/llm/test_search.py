import math
import random
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, prose
from washlane.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEM = "item_id long, text string, text2 string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def by_hand(docs, queries, k):
    """Score every document for every query."""
    bags = [(key, Counter(terms(text))) for key, text in docs]
    held = Counter(t for _, bag in bags for t in bag)
    n_docs, n_terms = sum(bool(bag) for _, bag in bags), sum(bag.total() for _, bag in bags)
    found = []
    for item, text in queries:
        scores = []
        for key, bag in bags:
            middle = 50 + 50 * bag.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * middle)) for t in set(terms(text)) if t in bag)
            scores.append((-score, key is None, key, score))
        best = sorted(s for s in scores if s[3] > 0)[:k]
        found += [(item, rank, key, score) for rank, (_, _, key, score) in enumerate(best, 1)]
    return found


def test_same_documents_as_scoring_all(spark):
    texts = {k: prose(random.Random(k).randrange(1, 120), k) for k in range(400)}
    texts |= {k: texts[k % 7] for k in range(500, 560)}  # ties
    texts |= {600: None, 601: "", 602: " ;--\n", 603: "Ko KO ko É é naïve 12-12", 604: prose(40_000, 9)}
    docs = list(texts.items()) + [(3, texts[3]), (None, texts[3])]
    queries = [(k, texts[k][:80]) for k in range(0, 60, 3)] + [(100, None), (101, ""), (102, "É ko 12"), (102, "ko"), (103, "nowhere")]
    table = spark.createDataFrame([(k, t, "x") for k, t in queries], ITEM)
    for k in (3, 50):
        got = search.search(documents(spark, docs).repartition(3), table, k)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(by_hand(docs, queries, k), key=str)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 60)
    docs = [(k, prose(20, k)) for k in range(50)]
    queries = [(k, docs[k][1]) for k in range(4)]
    got = search.search(documents(spark, docs), spark.createDataFrame([(k, t, "") for k, t in queries], ITEM), 5)
    assert sorted(map(tuple, got.collect())) == sorted(by_hand(docs, queries, 5))


@pytest.mark.parametrize("docs, queries", [([], [(1, "ko", "")]), ([(1, "ko")], []), ([(1, None)], [(1, "ko", "")])])
def test_nothing_to_find(spark, docs, queries):
    assert search.search(documents(spark, docs), spark.createDataFrame(queries, ITEM)).collect() == []
