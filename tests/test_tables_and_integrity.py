"""Audits, cascades, merges, keys and layouts on small hand-built tables."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tests.tables import d, frame, ts
from washlane.operators import integrity
from washlane.sources.tables import (append_rows, assign_keys, read_tables, read_written_table, write_table)

AS_OF = d("2025-06-11")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_check_rules_adult_boundary_and_nulls(spark):
    c = frame(spark, "wash_customer", [dict(customer_id=1, gender="M", date_of_birth=d("2007-06-11")),
                                       dict(customer_id=2, gender="F", date_of_birth=d("2007-06-12")),
                                       dict(customer_id=3, gender=" F", date_of_birth=None)])
    out = sorted(rows(integrity.check_violations({"wash_customer": c}, AS_OF)))
    assert out == [("wash_customer", "wash_customer_date_of_birth_check", 2),
                   ("wash_customer", "wash_customer_gender_check", 3)]
    nn = rows(integrity.not_null_violations({"wash_customer": c}))
    assert ("wash_customer", "wash_customer_date_of_birth_not_null", 3) in nn


def test_foreign_keys_null_passes_unknown_fails(spark):
    tables = {
        "vehicle": frame(spark, "vehicle", [dict(vehicle_id=1)]),
        "visit": frame(spark, "visit", [dict(visit_id=1, vehicle_id=None), dict(visit_id=2, vehicle_id=-1),
                                        dict(visit_id=3, vehicle_id=1), dict(visit_id=2, vehicle_id=-1)]),
    }
    out = rows(integrity.foreign_key_violations(tables))
    assert out == [("visit", "visit_vehicle_id_fkey", 2, -1), ("visit", "visit_vehicle_id_fkey", 2, -1)]


def test_primary_keys_repeats_and_nulls(spark):
    p = frame(spark, "payment", [dict(payment_id=1), dict(payment_id=1), dict(payment_id=2), dict(payment_id=None)])
    out = sorted(rows(integrity.primary_key_violations({"payment": p})), key=str)
    assert out == sorted([("payment", "payment_pkey", 1, 2), ("payment", "payment_pkey", None, 1)], key=str)


def test_length_counts_characters_not_bytes(spark):
    v = frame(spark, "vehicle", [dict(vehicle_id=1, license_plate="ÄÖÜÄÖÜÄÖÜÄ"),
                                 dict(vehicle_id=2, license_plate="B 1234 XYZW")])
    assert rows(integrity.length_violations({"vehicle": v})) == [("vehicle", "vehicle_license_plate_length", 2)]


def test_clean_tables_give_no_violation(spark, small_dir):
    t = read_tables(spark, small_dir)
    clean = {"province": t["province"], "payment_method": t["payment_method"], "vehicle_brand": t["vehicle_brand"]}
    assert integrity.integrity_summary(clean, AS_OF).count() == 0


def _cascade_tables(spark):
    return {
        "wash_customer": frame(spark, "wash_customer", [dict(customer_id=1, created_date=ts("2023-05-01 00:00:00")),
                                                        dict(customer_id=2, created_date=ts("2024-05-01 00:00:00"))]),
        "vehicle": frame(spark, "vehicle", [dict(vehicle_id=10, customer_id=1), dict(vehicle_id=20, customer_id=2),
                                            dict(vehicle_id=30, customer_id=None)]),
        "payment": frame(spark, "payment", [dict(payment_id=100, customer_id=1), dict(payment_id=200, customer_id=2)]),
        "subscription": frame(spark, "subscription", [
            dict(subscription_id=1, customer_id=2, vehicle_id=20, payment_id=100),  # paid by a deleted payment
            dict(subscription_id=2, customer_id=2, vehicle_id=20, payment_id=100),
            dict(subscription_id=3, customer_id=2, vehicle_id=20, payment_id=200),
            dict(subscription_id=4, customer_id=None, vehicle_id=None, payment_id=999)]),
        "visit": frame(spark, "visit", [dict(visit_id=1, subscription_id=1, vehicle_id=20),
                                        dict(visit_id=2, subscription_id=3, vehicle_id=20),
                                        dict(visit_id=3, subscription_id=None, vehicle_id=10),
                                        dict(visit_id=4, subscription_id=77, vehicle_id=None)]),
    }


def test_keys_follow_a_million_rows_with_further_columns(spark):
    rows = spark.range(1_000_000).select(F.col("id"), F.xxhash64("id").alias("when"), F.repeat(F.lit("x"), 20).alias("more"))
    keyed = assign_keys(rows, "id", ["when", "id"])
    total, distinct, low, high = keyed.agg(F.count("*"), F.countDistinct("new_id"), F.min("new_id"), F.max("new_id")).first()
    assert (total, distinct, low, high) == (1_000_000, 1_000_000, 1, 1_000_000)
    after = keyed.select("when", (F.col("new_id") - 1).alias("new_id")).withColumnRenamed("when", "next")
    assert keyed.join(after, "new_id").where("when > next").isEmpty()


def test_assign_keys_dense_and_ordered(spark, mid_dir):
    c = read_tables(spark, mid_dir)["wash_customer"].select("customer_id", "created_date")
    keyed = assign_keys(c.repartition(7), "customer_id", ["created_date", "customer_id"]).collect()
    ordered = sorted(keyed, key=lambda r: (r["created_date"], r["customer_id"]))
    assert [r["new_id"] for r in ordered] == list(range(1, len(ordered) + 1))


def test_layout_round_trip_keeps_every_row(spark, small_dir, scratch_dir):
    t = read_tables(spark, small_dir)
    for name in ("visit", "payment", "vehicle", "province"):
        write_table(t[name], name, f"{scratch_dir}/{name}")
        back = read_written_table(spark, name, f"{scratch_dir}/{name}")
        assert Counter(map(tuple, back.collect())) == Counter(map(tuple, t[name].collect()))
    months = spark.read.parquet(f"{scratch_dir}/visit").select("part_month").distinct().count()
    assert months >= 12


def test_append_coerces_text_and_fills_missing(spark):
    existing = frame(spark, "visit", [dict(visit_id=1, notes="n", visit_date=ts("2025-06-01 00:00:00"))])
    text = spark.createDataFrame([("2", "5", " 2025-07-01 10:11:12", "3", "fine")],
                                 "visit_id string, store_id string, visit_date string, rating string, feedback string")
    out = sorted(rows(append_rows(existing, text, "visit")))
    assert out[1] == (2, None, None, 5, ts("2025-07-01 10:11:12"), None, 3, "fine")


def test_type_violations_of_a_text_delivery(spark):
    # made-up text rows: clean values with stray spaces, NULLs, and values that do not fit
    text = spark.createDataFrame([
        ("1", " 10 ", "3", "2025-07-01 10:00:00", "fine", "5", "good"),
        ("2", "x", "3", "2025-13-01", "n" * 256, "4.5", "f" * 255),
        (" 3", None, None, "2025-07-02", None, "", None),
        ("z", "12345678901234567890", "7", "  2025-07-03 08:30:00 ", "ok", "2", "é" * 256),
    ], "visit_id string, subscription_id string, vehicle_id string, visit_date string, notes string, "
       "rating string, feedback string")
    got = Counter((r["constraint_name"], r["row_key"]) for r in integrity.type_violations(text, "visit").collect())
    assert got == Counter([("visit_subscription_id_type", 2), ("visit_visit_date_type", 2), ("visit_notes_length", 2),
                          ("visit_rating_type", 2), ("visit_rating_type", 3), ("visit_visit_id_type", None),
                          ("visit_feedback_length", None), ("visit_subscription_id_type", None)])


def test_amount_over_nineteen_digits_does_not_fit(spark):
    text = spark.createDataFrame([("1", "9999999999999999999"), ("2", "10000000000000000000"), ("3", "-5")],
                                 "payment_id string, amount string")
    got = [(r["constraint_name"], r["row_key"]) for r in integrity.type_violations(text, "payment").collect()]
    assert got == [("payment_amount_type", 2)]


def test_references_to_large_parents_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(integrity, "ROWS_PER_PART", 2)
    tables = {"store": frame(spark, "store", [dict(store_id=1)]), "vehicle": frame(spark, "vehicle", [dict(vehicle_id=i) for i in (1, 2, 3)]),
              "visit": frame(spark, "visit", [dict(visit_id=i, vehicle_id=v, store_id=s) for i, v, s in [(1, 1, 1), (2, 9, 1), (2, 9, 1), (3, None, 8), (4, 3, None)]])}
    found = integrity.foreign_key_violations(tables)
    assert found._jdf.queryExecution().analyzed().toString().count("RepartitionByExpression [ref_key") == 2  # vehicles and what refers to them
    assert sorted(map(tuple, found.collect())) == [("visit", "visit_store_id_fkey", 3, 8), *[("visit", "visit_vehicle_id_fkey", 2, 9)] * 2]
