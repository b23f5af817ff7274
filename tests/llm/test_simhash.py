import random

import xxhash

from tests.llm.rows import by_key, documents, prose
from washlane.llm import simhash


def by_comparison(docs, shingle=3, max_bits=2):
    """Fingerprints bit by bit, and groups from all pairs."""
    prints = {}
    for doc, text in docs.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0
    group = {d: d for d in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    group[a] = group[b] = min(group[a], group[b])
    return {d: {"fingerprint": f"{prints[d]:016x}", "component_id": group[d]} for d in docs}


def test_groups_match_comparison_of_all_pairs(spark):
    base = prose(400, 1).split()
    docs = {1: None, 2: "", 3: " \n", 4: "one", 5: "ONE", 6: "two words", 7: prose(50, 2), 8: prose(50, 2).upper(), 9: "Été née"}
    for k in range(10, 40):
        rng = random.Random(k)
        docs[k] = " ".join(rng.choice(base) if rng.random() < 0.004 else w for w in base)
    assert by_key(simhash.near_duplicate_groups(documents(spark, docs))) == by_comparison(docs)


def test_no_pair_within_the_radius_is_missed(spark):
    """Chains and stars of made fingerprints against all pairs, for several radii."""
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(160):
        v = rng.choice(sorted(values))
        for _ in range(rng.randint(1, 4)):
            v ^= 1 << rng.randrange(64)
        values.add(v)
    signed = sorted(simhash._signed(v) for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "fp long")

    def closed(pairs):
        root = {v: v for v in signed}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
        return root
    for radius in (1, 2, 3):
        near = [(a, b) for a in signed for b in signed if 0 < ((a ^ b) & (1 << 64) - 1).bit_count() <= radius]
        assert closed([tuple(r) for r in simhash.near_links(frame, radius).collect()]) == closed(near)


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d"), (3, "A b C d"), (3, "A b C d"), (9, prose(40, 3)), (None, "a b c d"), (7, None), (8, "")]
    kept = simhash.without_near_duplicates(documents(spark, rows))
    assert sorted(((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())) == sorted(
        [(3, "A b C d"), (3, "A b C d"), (9, prose(40, 3)), (0, "a b c d"), (7, "")])
    assert simhash.near_duplicate_groups(documents(spark, {})).count() == 0
