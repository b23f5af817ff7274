"""Approximate, graph, model and text jobs against brute-force answers or held-out data."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.tables import d, frame, ts
from washlane.operators import common, sentiment, sketches
from washlane.sources.tables import read_tables, table_path

AS_OF = d("2025-06-11")


def test_distinct_payers_within_five_percent(spark, mid_dir):
    est = {r["month"]: r["payers"] for r in
           sketches.approx_distinct_payers_monthly(read_tables(spark, mid_dir)["payment"]).collect()}
    exact = dict(duckdb.sql(
        f"SELECT CAST(date_trunc('month', payment_date) AS DATE), count(DISTINCT customer_id) "
        f"FROM read_parquet('{mid_dir}/payment.parquet') WHERE payment_date IS NOT NULL "
        f"AND customer_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(est) == set(exact)
    for month, n in exact.items():
        if n < 100:
            assert est[month] == n
        assert abs(est[month] - n) <= 0.05 * n


def test_small_months_are_exact(spark):
    p = frame(spark, "payment", [dict(payment_id=i, customer_id=i % 37, payment_date=ts("2025-01-05 00:00:00"))
                                 for i in range(500)])
    assert [tuple(r) for r in sketches.approx_distinct_payers_monthly(p).collect()] == [(d("2025-01-01"), 37)]


def test_visit_quantiles_rank_within_tolerance(spark, mid_dir):
    out = {r["store_id"]: r for r in sketches.approx_visit_quantiles_by_store(
        read_tables(spark, mid_dir)["visit"]).collect()}
    counts = defaultdict(list)
    for store, n in duckdb.sql(
            f"SELECT store_id, count(*) FROM (SELECT DISTINCT visit_id, store_id, vehicle_id, "
            f"date_trunc('month', visit_date) m FROM read_parquet('{mid_dir}/visit.parquet') "
            f"WHERE store_id IS NOT NULL AND vehicle_id IS NOT NULL) GROUP BY store_id, vehicle_id, m").fetchall():
        counts[store].append(n)
    assert set(out) == set(counts)
    for store, values in counts.items():
        values.sort()
        assert out[store]["groups"] == len(values)
        tolerance = max(1, math.floor(0.01 * len(values)))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * len(values))
            got = out[store][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= tolerance


def test_heavy_hitters_match_exact_cells(spark, mid_dir):
    got = {(r[0], r[1]): r[2] for r in sketches.heavy_hitter_store_days(read_tables(spark, mid_dir)["visit"]).collect()}
    cells = duckdb.sql(
        f"SELECT store_id, CAST(visit_date AS DATE), count(DISTINCT visit_id) FROM "
        f"read_parquet('{mid_dir}/visit.parquet') WHERE store_id IS NOT NULL GROUP BY 1, 2").fetchall()
    total = sum(c[2] for c in cells)
    for store, day, n in cells:
        if n > total / 10_000:
            assert got[(store, day)] == n
    assert all(n > total / 20_000 for n in got.values())


def _union_find_clusters(customers, vehicles):
    parent = {c["customer_id"]: c["customer_id"] for c in customers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = defaultdict(list)
    for c in customers:
        if c["email"] is not None:
            holders[("e", c["email"].strip().lower())].append(c["customer_id"])
        digits = "".join(ch for ch in (c["phone_number"] or "") if ch.isdigit())
        if digits:
            holders[("p", digits)].append(c["customer_id"])
    for v in vehicles:
        if v["customer_id"] is not None and v["license_plate"] is not None and v["customer_id"] in parent:
            holders[("v", "".join(v["license_plate"].upper().split()))].append(v["customer_id"])
    for ids in holders.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in parent:
        members[find(c)].append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


def terms(spark, folder):
    return spark.read.parquet(table_path(folder, "sentiment_term"))


def test_sentiment_scores_made_up_feedback(spark, small_dir):
    # made-up feedback texts in several languages, with emoji, phrases and negations
    texts = {1: "Great service👍", 2: "not  satisfied with the interior", 3: "Sangat bersih, terima kasih",
             4: "Schnell und gründlich", 5: "n/a", 6: "", 7: None, 8: "très bien", 9: "Waited too long",
             10: "Could be cleaner", 11: "not friendly", 12: "unfriendly, goodness"}
    v = frame(spark, "visit", [dict(visit_id=i, store_id=1, feedback=t, rating=4) for i, t in texts.items()])
    got = {r["visit_id"]: r["sentiment_score"] for r in sentiment.visit_sentiment(v, terms(spark, small_dir)).collect()}
    assert got == {1: 2, 2: -2, 3: 2, 4: 2, 5: 0, 6: 0, 7: 0, 8: 1, 9: -2, 10: -1, 11: -1, 12: 0}
    per_store = sentiment.store_sentiment(v, terms(spark, small_dir)).collect()[0]
    assert (per_store["visits"], per_store["positive"], per_store["negative"]) == (11, 4, 4)
    assert {r["sentiment"] for r in sentiment.visit_sentiment(v, terms(spark, small_dir).limit(0)).collect()} == {"neutral"}


def _brute_force_score(text, weights):
    """Walks through the text and takes the longest term at each place."""
    text, at, total = " ".join((text or "").lower().split()), 0, 0

    def word(i):
        return 0 <= i < len(text) and re.match(r"\w", text[i]) is not None

    def longest(i):
        fits = [t for t in weights if text.startswith(t, i) and not (word(i) and word(i + len(t)))]
        return max(fits, key=len, default=None)

    while at < len(text):
        found, sign, skip = None, 1, 0
        if not (word(at) and word(at - 1)):
            found = longest(at)
            negator = next((n for n in sentiment.NEGATORS if text.startswith(n + " ", at)), None)
            if found is None and negator and word(at + len(negator) + 1):
                skip = len(negator) + 1
                found, sign = longest(at + skip), -1
        total += sign * weights[found] if found else 0
        at += skip + len(found) if found else 1
    return total


def test_sentiment_score_matches_brute_force_on_every_text(spark, mid_dir):
    weights = sentiment.lexicon(terms(spark, mid_dir))
    texts = read_tables(spark, mid_dir)["visit"].select("feedback").distinct()
    rows = texts.select("feedback", sentiment.sentiment_score(F.col("feedback"), weights).alias("score")).collect()
    assert rows
    assert [tuple(r) for r in rows if r["score"] != _brute_force_score(r["feedback"], weights)] == []


@pytest.mark.parametrize("payers", [5, 99, 150])
def test_few_payers_are_counted_exactly(spark, payers):
    paid = frame(spark, "payment", [dict(payment_id=k, customer_id=k % payers, payment_date=ts("2025-01-05 00:00:00")) for k in range(3 * payers)])
    assert [r["payers"] for r in sketches.approx_distinct_payers_monthly(paid).collect()] == [payers]


def test_rows_of_well_compressed_ids_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_PART", 100)
    rows = common.spread(spark.range(1000), "id")
    assert rows.groupBy("id").count().select(F.spark_partition_id().alias("part")).distinct().count() == 11
