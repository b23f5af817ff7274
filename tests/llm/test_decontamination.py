import re

import numpy as np

from tests.llm.rows import by_key, documents, prose
from washlane.llm import decontamination
from washlane.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_comparison(docs, items, window=10):
    """Compare every window of every item with every place of every document."""
    found = {}
    for doc, text in docs.items():
        have, hit, names = words(text), set(), set()
        for item, phrase in items:
            w = words(phrase)
            for s in range(max(1, len(w) - window + 1) if w else 0):
                part = w[s:s + window]
                for at in range(len(have) - len(part) + 1):
                    if have[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        names.add(str(item))
        found[doc] = (len(have), len(hit), sorted(names))
    return found


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id string, text string")


ITEMS = [("b1", prose(30, 1)), ("b2", "Short ITEM, of five words"), ("b3", None), ("b4", ""), ("b5", prose(10, 2)), ("b1", prose(12, 3)),
         ("b6", "tic tic tic"), ("b7", prose(30, 1))]
DOCS = {1: prose(40, 7) + " " + prose(30, 1).upper() + "! " + prose(20, 8), 2: prose(50, 9), 3: None, 4: "", 5: "tic tic tic tic tic",
        6: "x short item; of FIVE-words y", 7: " ".join(prose(30, 1).split()[5:16]) + " . " + prose(10, 2), 8: "short item of five", 9: prose(10, 2),
        10: "née ÉTÉ 'short item of five words' über", 11: " ".join(prose(30, 1).split()[:9]), 12: prose(3000, 12) + " " + prose(12, 3)}


def test_hits_match_comparison_of_all_places(spark, monkeypatch):
    found = by_key(decontamination.benchmark_hits(documents(spark, DOCS), benchmark(spark, ITEMS)).select("doc_id", "_n_words", "_spans", "_items"))
    got = {k: (r["_n_words"], sum(s["end"] - s["start"] for s in r["_spans"]), sorted(r["_items"])) for k, r in found.items()}
    assert got == by_comparison(DOCS, ITEMS)


def test_small_blocks_of_items_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    found = by_key(decontamination.benchmark_hits(documents(spark, DOCS), benchmark(spark, ITEMS)).select("doc_id", "_n_words", "_spans", "_items"))
    got = {k: (r["_n_words"], sum(s["end"] - s["start"] for s in r["_spans"]), sorted(r["_items"])) for k, r in found.items()}
    assert got == by_comparison(DOCS, ITEMS)


def test_passages_are_cut_and_clean_documents_stay(spark):
    clean = by_key(decontamination.without_benchmark_passages(documents(spark, DOCS), benchmark(spark, ITEMS)))
    assert clean[1]["text"] == prose(40, 7) + " \n! " + prose(20, 8)
    assert clean[1]["n_chars"] == len(clean[1]["text"])
    assert {k: clean[k]["text"] for k in (2, 3, 4, 8)} == {k: DOCS[k] for k in (2, 3, 4, 8)}
    assert 9 not in clean and 5 not in clean  # nothing but benchmark text
    assert all(n == 0 for _, n, _ in by_comparison({k: r["text"] for k, r in clean.items()}, ITEMS).values())


def test_no_benchmark_and_no_documents(spark):
    assert decontamination.without_benchmark_passages(documents(spark, DOCS), benchmark(spark, [])).count() == len(DOCS)
    assert decontamination.benchmark_hits(documents(spark, {}), benchmark(spark, ITEMS)).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 4, 500)
    index = FMIndex(text)
    phrases = rng.integers(0, 5, (60, 3))
    lengths = rng.integers(1, 4, 60)
    low, high = index.ranges(phrases, lengths)
    for phrase, n, a, b in zip(phrases, lengths, low, high, strict=True):
        places = [k for k in range(len(text) - n + 1) if (text[k:k + n] == phrase[:n]).all()]
        assert sorted(index.positions(np.arange(a, b))) == places


def test_items_without_an_id_are_found_and_cut(spark):
    docs, items = documents(spark, {1: "before " + prose(12, 1) + " after"}), benchmark(spark, [(None, prose(12, 1)), ("b1", prose(12, 2))])
    found = by_key(decontamination.benchmark_hits(docs, items))[1]
    assert found["_spans"] == [{"start": 1, "end": 13}] and found["_items"] == []
    assert by_key(decontamination.without_benchmark_passages(docs, items))[1]["text"] == "before \n after"
