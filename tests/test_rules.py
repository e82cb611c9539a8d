"""Order-dependent rules against the sequential versions in tests/brute.py."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from tests import brute
from wasteflow.operators.statements import StatementError, statement_results, strict_replay
from wasteflow.plans import rules as P


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)

D = decimal.Decimal


def test_admit_by_vehicle_capacity(spark, data_dir):
    got = {r.seq: r.accepted for r in P.admit_by_vehicle_capacity(spark, data_dir).collect()}
    assert got == brute.admit_by_vehicle_capacity(data_dir)


def test_enforce_daily_limit(spark, data_dir):
    got = {r.seq: (r.accepted, r.reason) for r in P.enforce_daily_limit(spark, data_dir).collect()}
    want, _ = brute.enforce_daily_limit(data_dir)
    assert got == want


def test_daily_limit_run_final_state(spark, data_dir):
    got = {r.collection_id: r.weight for r in P.daily_limit_run(spark, data_dir).collect()}
    _, state = brute.enforce_daily_limit(data_dir)
    want = {k: brute._none(v["weight"]) for k, v in state.items()}
    assert got == want


def test_capacity_ledger(spark, data_dir):
    got = {r.disposal_id: (r.accepted, r.remaining) for r in P.capacity_ledger(spark, data_dir).collect()}
    assert got == brute.capacity_ledger(data_dir)


def test_plant_capacity_run_matches_ledger(spark, data_dir):
    ledger = brute.capacity_ledger(data_dir)
    res = {r.plant_id: r for r in P.plant_capacity_run(spark, data_dir).collect()}
    accepted = sum(r.accepted for r in res.values())
    rejected = sum(r.rejected for r in res.values())
    assert accepted == sum(1 for a, _ in ledger.values() if a)
    assert rejected == sum(1 for a, _ in ledger.values() if not a)
    for r in res.values():
        assert r.final_capacity <= r.opening_capacity
        if r.opening_capacity <= 0:
            assert r.accepted == 0


def test_audit_totals(spark, data_dir):
    got = {
        r.statement_id: (r.operation, r.rows_affected, r.count_before, r.count_after)
        for r in P.audit_totals(spark, data_dir).collect()
    }
    assert got == brute.audit_totals(data_dir)


def test_guarded_collection_ingest(spark, data_dir):
    got = {r.collection_id: r.decision for r in P.guarded_collection_ingest(spark, data_dir).collect()}
    assert got == brute.guarded_collection_ingest(data_dir)


def _loads(spark, rows):
    return spark.createDataFrame(rows, "g string, seq long, w decimal(10,2), cap decimal(10,2)")


def test_daily_limit_run_writes_rejections_and_audit(spark, data_dir):
    paths = P.replay_daily_limit(spark, data_dir)
    decisions, _ = brute.enforce_daily_limit(data_dir)
    rejected = {r.seq: r.reason for r in spark.read.parquet(paths["rejected_changes"]).collect()}
    assert rejected == {seq: reason for seq, (ok, reason) in decisions.items() if not ok}
    audit = spark.read.parquet(paths["audit"]).collect()
    assert {r.statement_id: tuple(r)[1:] for r in audit} == brute.limit_audit(data_dir)
    assert max(audit, key=lambda r: r.statement_id).count_after == spark.read.parquet(paths["collection"]).count()


def test_strict_replay(spark, data_dir):
    paths = P.replay_statements(spark, data_dir)
    results, present = brute.strict_replay(data_dir)
    assert {r.statement_id: tuple(r)[1:] for r in spark.read.parquet(paths["statements"]).collect()} == results
    assert {r.collection_id for r in spark.read.parquet(paths["collection"]).collect()} == present
    aborted = spark.read.parquet(paths["aborted_changes"]).collect()
    assert {r.statement_id for r in aborted} == {k for k, v in results.items() if not v[0]}
    first = {s: min(r.seq for r in aborted if r.statement_id == s and r.rule) for s in {r.statement_id for r in aborted}}
    assert first == {k: v[1] for k, v in results.items() if not v[0]}


def test_strict_mode_stops_at_the_first_violation(spark, data_dir):
    results, _ = brute.strict_replay(data_dir)
    first = min(v[1] for v in results.values() if not v[0])
    with pytest.raises(StatementError, match=f"at seq {first}$"):
        P.replay_statements(spark, data_dir, strict=True)


def test_an_aborted_statement_frees_its_keys(spark):
    """The second statement can insert 7 only because the first one is undone; the third then can't."""
    rows = [(1, 1, "INSERT", 7, 1), (2, 1, "INSERT", 8, None), (3, 2, "INSERT", 7, 1), (4, 3, "INSERT", 7, 1), (5, 4, "DELETE", 7, None), (6, 4, "INSERT", 7, 1), (7, 5, "MERGE", 1, 1)]
    changes = spark.createDataFrame(rows, "seq long, statement_id long, op string, collection_id long, weight int")
    start = spark.createDataFrame([(1,)], "collection_id long")
    found = strict_replay(start, changes, {"weight": F.col("weight").isNotNull()})
    got = {tuple(r) for r in statement_results(start, found).collect()}
    assert got == {(1, False, 2, 0, 1), (2, True, None, 1, 2), (3, False, 4, 0, 2), (4, True, None, 2, 2), (5, False, 7, 0, 2)}


def test_plant_capacity_refunds(spark, data_dir):
    found = P.plant_capacity_refunds(spark, data_dir).collect()
    assert {r.disposal_id: (r.accepted, r.remaining, r.refunded_at) for r in found} == brute.capacity_refunds(data_dir)


def test_daily_limit_replay_finds_the_current_loads_once(spark, small_dir, monkeypatch):
    calls, find = [], P.current_loads
    monkeypatch.setattr(P, "current_loads", lambda loads: calls.append(1) or find(loads))
    paths = P.replay_daily_limit(spark, small_dir)
    assert len(calls) == 1
    assert all(spark.read.parquet(path).count() for path in paths.values())
