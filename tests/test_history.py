"""Rebooked visits and the batch-wise reference audit on hand-built rows."""

from __future__ import annotations

from tests.tables import d, frame, ts
from washlane.operators import history, reference_audit


def test_repairing_again_moves_nothing(spark):
    subs = frame(spark, "subscription", [dict(subscription_id=i, vehicle_id=v, start_date=d(a), end_date=d(b)) for i, v, a, b in [
        (1, 1, "2025-01-31", "2025-02-28"), (2, 1, "2025-02-10", "2025-03-10"), (3, 1, "2025-02-10", "2025-03-10"), (4, 2, "2025-01-01", "2025-02-01")]])
    visits = frame(spark, "visit", [dict(visit_id=i, subscription_id=s, vehicle_id=v, visit_date=ts(t), notes=f"n{i}") for i, s, v, t in [
        (1, 1, 1, "2025-02-27 23:59:00"), (1, 1, 1, "2025-02-27 23:59:00"), (2, 1, 1, "2025-02-28 00:00:00"), (3, 4, 1, "2025-01-31 08:00:00"),
        (4, None, 2, "2025-01-01 00:00:00"), (5, 99, 2, "2025-02-01 00:00:00"), (6, 1, None, "2025-02-11 00:00:00")]])
    once = history.rebooked_visits(visits, subs)
    assert sorted((r["visit_id"], r["old_subscription_id"], r["subscription_id"], r["outcome"], r["notes"]) for r in once.collect()) == [
        (1, 1, 1, "kept", "n1"), (2, 1, 3, "moved", "n2"), (3, 4, 1, "moved", "n3"), (4, None, 4, "moved", "n4"), (5, 99, 99, "open", "n5"), (6, 1, 1, "open", "n6")]
    again = history.rebooked_visits(once.select(*visits.columns), subs)
    assert {r["outcome"] for r in again.collect()} == {"kept", "open"}


def test_a_batch_that_runs_twice_counts_once(spark, scratch_dir):
    names = ("wash_customer", "vehicle", "store", "service_plan", "payment_method")
    complete = {name: frame(spark, name, []) for name in names} | {"store": frame(spark, "store", [dict(store_id=1)])}

    def run(month, payments, visits):
        batch = {"payment": frame(spark, "payment", []), "visit": frame(spark, "visit", [dict(visit_id=1, store_id=s, subscription_id=i) for s, i in visits]),
                 "subscription": frame(spark, "subscription", [dict(subscription_id=i) for i in payments])}
        reference_audit.audit_batch(spark, scratch_dir, month, batch, complete)

    run("2025-01-01", [5], [(1, 5), (2, 6), (None, 6)])
    for _ in range(2):
        run("2025-02-01", [6], [(1, 7)])
    got = {(r["month"].month, r["constraint_name"]): (r["checked"], r["broken"]) for r in reference_audit.audit_counts(spark, scratch_dir).collect()}
    assert len(got) == 20
    assert [got[m, "visit_subscription_id_fkey"] for m in (1, 2)] == [(3, 2), (4, 1)]  # both references to 6 are mended
    assert [got[m, "visit_store_id_fkey"] for m in (1, 2)] == [(2, 1), (3, 1)]
    assert got[2, "payment_customer_id_fkey"] == (0, 0)


def test_a_batch_moves_keys_and_references_once(spark, scratch_dir, monkeypatch):
    plans, commit = [], reference_audit.replace_part

    def watched(session, root, rows, name):
        plans.append(rows._jdf.queryExecution().analyzed().toString())
        commit(session, root, rows, name)

    monkeypatch.setattr(reference_audit, "replace_part", watched)
    complete = {name: frame(spark, name, []) for name in ("wash_customer", "vehicle", "store", "service_plan", "payment_method")}
    for month, ids in [("2025-01-01", [None]), ("2025-02-01", [6, 6]), ("2025-03-01", [6])]:  # 6 is mended once, though it comes again
        batch = {"payment": frame(spark, "payment", []), "subscription": frame(spark, "subscription", [dict(subscription_id=i) for i in ids]),
                 "visit": frame(spark, "visit", [dict(visit_id=1, subscription_id=6 if month < "2025-02" else 8)])}
        reference_audit.audit_batch(spark, scratch_dir, month, batch, complete)
    counts = reference_audit.audit_counts(spark, scratch_dir).where("constraint_name = 'visit_subscription_id_fkey'").orderBy("month").collect()
    assert [(r["checked"], r["broken"]) for r in counts] == [(1, 1), (2, 1), (3, 2)]
    assert len(plans) == 3 and not any("Join " in plan for plan in plans)


def test_visits_meet_the_periods_once(spark):
    rows = history.rebooked_visits(frame(spark, "visit", []), frame(spark, "subscription", []).repartition(2))
    assert rows._jdf.queryExecution().analyzed().toString().count("Join LeftOuter") == 1
