from collections import defaultdict

import pytest

from tests.llm.rows import by_key, documents, prose
from washlane.llm import mixing


def targets_by_hand(sizes, weights=(1, 2, 3), most=3.0):
    """Share by weight; what lies above a cap goes to the sources still below theirs."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * share > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else {s: weight[s] * share for s in free}
        left -= sum(most * sizes[s] for s in over)
        free = free - over if over else set()
    return target


def rows(spark):
    made = [(k, ["a", "B", "é", None, "z"][k * k % 5], prose(k % 37 * (1 + 3 * (k % 5 == 0)), k)) for k in range(600)]
    made += [(1000, "empty", None), (1001, "empty", ""), (1002, "tiny", "one")]
    return spark.createDataFrame(made, "doc_id long, source string, text string")


def test_taken_words_come_near_their_targets(spark):
    sized = mixing.with_sizes(rows(spark))
    got = by_key(mixing.mixed_copies(sized.drop("text")))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got.values():
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    target = targets_by_hand(sizes)
    for r in got.values():
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 3
    for source, goal in target.items():
        assert abs(taken[source] - goal) <= 150  # the longest document
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert by_key(mixing.mixed_copies(sized.drop("text"))) == got


def test_copies_are_written_out(spark):
    docs = rows(spark)
    copies = by_key(mixing.mixed_copies(mixing.with_sizes(docs).drop("text")))
    counts = {r["doc_id"]: r["count"] for r in mixing.mix_documents(docs).groupBy("doc_id").count().collect()}
    assert counts == {k: r["copies"] for k, r in copies.items() if r["copies"]}


def test_odd_tables(spark):
    assert mixing.mix_documents(documents(spark, {})).count() == 0
    assert mixing.mix_documents(documents(spark, {1: None, 2: ""})).count() == 0
    twice = documents(spark, [(1, "a b c"), (1, "a b c"), (None, "x y z")]).withColumn("copies", mixing.F.lit("kept"))
    assert mixing.mix_documents(twice).columns == twice.columns
