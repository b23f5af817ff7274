import random

import numpy as np
import pytest

from tests.llm.rows import by_key, documents, prose
from washlane.llm import repeats


def by_comparison(docs, window):
    """Compare every window with all windows of earlier documents."""
    split = {d: [w.decode() for w in (t or "").encode().split()] for d, t in docs.items()}
    earliest = {}
    for d in sorted(docs):
        for k in range(len(split[d]) - window + 1):
            earliest.setdefault(tuple(split[d][k:k + window]), d)
    out = {}
    for d, words in split.items():
        gone = set()
        for k in range(len(words) - window + 1):
            if earliest[tuple(words[k:k + window])] < d:
                gone.update(range(k, k + window))
        out[d] = {"n_words": len(words), "n_removed": len(gone), "text": " ".join(w for k, w in enumerate(words) if k not in gone)}
    return out


def corpus(seed):
    """Copies, passages in other surroundings, runs, periodic text and single changed words."""
    rng = random.Random(seed)
    passage, other = prose(90, seed), prose(50, seed + 1)
    docs = {1: None, 2: "", 3: "few words", 4: prose(49, 5), 5: prose(50, 5), 6: "\n" + prose(50, 5).replace(" ", "\t\n"), 7: prose(51, 5)}
    for k in range(10, 60):
        parts = [prose(rng.randint(0, 80), 100 + k), rng.choice([passage, other, "tick " * 130, "tick tock " * 70, "a b c " * 30]), prose(rng.randint(0, 30), 200 + k)]
        words = " ".join(parts).split()
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "changed"
        start = rng.randrange(20)
        docs[k] = " ".join(words[start:len(words) - rng.randrange(20)])
    base = prose(300, seed + 2).split()
    for k in range(60, 80):
        docs[k] = " ".join(rng.choice(base) if rng.random() < 0.01 else w for w in base)
    return docs


@pytest.mark.parametrize(("seed", "window"), [(1, 50), (2, 50), (3, 17)])
def test_same_words_go_as_by_comparing_all_windows(spark, seed, window):
    docs = corpus(seed)
    assert by_key(repeats.without_repeats(documents(spark, docs), window)) == by_comparison(docs, window)


def test_equal_passages_have_equal_inner_symbols():
    rng = np.random.default_rng(1)
    for _ in range(300):
        passage = rng.integers(0, 6, 30)
        seen = []
        for _ in range(2):
            before, after = rng.integers(0, 6, rng.integers(0, 9)), rng.integers(0, 6, rng.integers(0, 9))
            names, begins = repeats.parsed(repeats.mixed(np.concatenate([before, passage, after]).astype(np.uint64)), np.array([30 + len(before) + len(after)]))
            ends, begins = np.append(begins[1:], 30 + len(before) + len(after)) - len(before), begins - len(before)
            inner = (ends > repeats.MARGIN) & (begins < 30 - repeats.MARGIN)
            seen.append((names[inner].tolist(), begins[inner].tolist()))
        assert seen[0] == seen[1]


def test_repeated_and_missing_keys(spark):
    rows = [(2, prose(60, 1)), (2, prose(60, 1)), (2, prose(60, 2)), (1, prose(60, 2)), (None, prose(60, 1)), (None, prose(60, 2)), (3, prose(60, 1))]
    got = repeats.without_repeats(documents(spark, rows)).select("doc_id", "n_removed").collect()
    assert sorted((r[0] or 0, r[1]) for r in got) == [(0, 0), (0, 0), (1, 0), (2, 0), (2, 0), (2, 60), (3, 60)]
    assert repeats.without_repeats(documents(spark, {})).count() == 0
