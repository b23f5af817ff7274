"""Shared expressions: exact rounding, labels, normalised keys and the next-row helper."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from washlane.functions.numeric import money_label, percent_label, round_ratio
from washlane.operators.common import with_next, with_position


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**6, 10**6), rng.choice([1, 2, 3, 7, 8, 200, 999, rng.randint(1, 10**5)]))
             for _ in range(3000)]
    pairs += [(29, 200), (-29, 200), (1, 8), (5, 1000), (-5, 1000), (0, 5), (7, 0), (10**20, 3)]
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = {(int(r.n), int(r.d)): r.q for r in df.select("n", "d", round_ratio("n", "d").alias("q")).collect()}
    for n, d in pairs:
        if d == 0:
            assert got[(n, d)] is None
            continue
        q = (Decimal(abs(n)) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[(n, d)] == (q if n >= 0 else -q)


def test_money_and_percent_labels(spark):
    df = spark.createDataFrame([(Decimal("1250000"),), (Decimal("0.5"),), (Decimal("-3"),), (None,),
                                (Decimal("12345678901234"),)], "v decimal(38,2)")
    got = [tuple(r) for r in df.select(money_label("v"), percent_label("v")).collect()]
    assert got == [("Rp 1,250,000.00", "1,250,000.00%"), ("Rp .50", ".50%"), ("Rp -3.00", "-3.00%"),
                   (None, None), ("Rp 12,345,678,901,234.00", "12,345,678,901,234.00%")]


def test_with_next_matches_a_sorted_scan(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        group = rng.choice([1, 2, 3, None])
        month = rng.randint(1, 12)
        rows.append((group, i, month, rng.randint(1, 28), rng.randint(1, 4)))
    df = spark.createDataFrame(rows, "g long, id long, m int, day int, v int")
    out = with_next(df, ["g"], F.col("m"), ["day", "id"], ["v", "id"]).collect()
    got = {r.id: (r.next_v, r.next_id) for r in out}
    expect = {}
    for group in (1, 2, 3, None):
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[2], r[3], r[1]))
        for a, b in zip(members, members[1:] + [None]):
            expect[a[1]] = (b[4], b[1]) if b else (None, None)
    assert len(out) == len(rows) and got == expect


def test_with_position_matches_a_sorted_scan(spark):
    rng = random.Random(7)
    rows = []
    for i in range(400):
        group = rng.choice([1, 1, 1, 2, 3, None])
        month = rng.choice([1, 2, 2, 5, 9, 12])
        rows.append((group, i, month, rng.randint(1, 28)))
    df = spark.createDataFrame(rows, "g long, id long, m int, day int")
    out = with_position(df, ["g"], F.col("m"), ["day", "id"], "pos").collect()
    expect = {}
    for group in (1, 2, 3, None):
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (r[2], r[3], r[1]))
        expect.update({r[1]: n for n, r in enumerate(members)})
    assert len(out) == len(rows) and {r.id: r.pos for r in out} == expect
    assert out[0].asDict().keys() == {"g", "id", "m", "day", "pos"}
