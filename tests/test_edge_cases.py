"""Edge cases on small hand-built rows (all rows are made up for the tests)."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from wasteflow.operators import graph
from wasteflow.operators import quality as Q
from wasteflow.operators import reports as R
from wasteflow.sources.tables import SCHEMAS

D = decimal.Decimal
DAY = datetime.date(2024, 1, 2)


def loads(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["collection"])


def test_null_check_passes_but_not_null_fails(spark):
    df = loads(spark, [
        (1, "A", 1, 1, 1, DAY, None, None, None),          # NULL weight: nn fails, check passes
        (2, "A", 1, 1, 1, DAY, D("-5.00"), "DONE", None),   # both checks fail
        (3, "A", 1, 1, 1, DAY, D("5.00"), "PENDING", None), # clean
    ])
    empty = spark.createDataFrame([], SCHEMAS["disposal"])
    got = {r.row_id: r.failed for r in Q.check_rows(df, empty).collect()}
    assert got == {1: ["nn_weight"], 2: ["status_allowed", "weight_positive"]}


def test_null_unique_values_do_not_collide_but_null_primary_keys_are_reported(spark):
    col = spark.createDataFrame(
        [(1, "a", None, None, None, None, None), (2, "b", None, None, None, None, None),
         (2, "c", None, None, "X1", None, None), (None, "d", None, None, "X1", None, None)],
        SCHEMAS["collector"],
    )
    pk = {(r.value, r.occurrences) for r in Q.key_collisions(col, "collector_id", True).collect()}
    uq = {(r.value, r.occurrences) for r in Q.key_collisions(col, "vehicle_no", False).collect()}
    assert pk == {(2, 2), (None, 1)}
    assert uq == {("X1", 2)}


def test_empty_fragment_reports_zero_rows_and_null_checksum(spark):
    df = loads(spark, [(96, "A", 1, 1, 1, DAY, D("1.00"), None, None), (-1, "A", 1, 1, 1, DAY, D("1.00"), None, None)])
    got = {r.fragment: (r.rows, r.checksum) for r in R.fragment_checksums(df).collect()}
    assert got == {"A": (2, 96 + 96), "B": (0, None), "ALL": (2, 192)}
    placed = R.fragment_rebalance_report(R.assign_fragment(df))
    got = {r.fragment: (r.rows, r.checksum, r.moved) for r in placed.collect()}
    assert got == {"A": (1, 96, 0), "B": (1, 96, 1), "ALL": (2, 192, 1)}


def test_id_on_both_sites_counts_in_both_fragments(spark):
    df = loads(spark, [(10, "A", 1, 1, 1, DAY, D("1.00"), None, None), (10, "B", 1, 1, 1, DAY, D("2.00"), None, None)])
    got = {r.fragment: r.rows for r in R.fragment_checksums(df).collect()}
    assert got == {"A": 1, "B": 1, "ALL": 2}


def test_current_row_is_the_latest_recorded(spark):
    t1, t2 = datetime.datetime(2024, 1, 1, 8), datetime.datetime(2024, 1, 3, 8)
    df = loads(spark, [(5, "B", 1, 1, 1, DAY, D("1.00"), None, t2), (5, "A", 1, 1, 1, DAY, D("2.00"), None, t1),
                       (6, "A", 1, 1, 1, DAY, D("3.00"), None, None), (6, "B", 1, 1, 1, DAY, D("4.00"), None, t1)])
    got = {r.collection_id: r.weight for r in R.current_loads(df).collect()}
    assert got == {5: D("1.00"), 6: D("4.00")}


def test_pairs_are_counted_not_built(spark):
    rows = [(i, "A", 7, 1, 1, DAY, D(w) if w else None, None, None) for i, w in [(1, "10.00"), (3, "16.00"), (5, None)]]
    rows += [(i, "B", 7, 1, 1, DAY, D(w) if w else None, None, None) for i, w in [(2, "25.00"), (4, "5.00")]]
    got = R.cross_site_pair_counts(loads(spark, rows)).first()
    # pairs with a > 15 (a=16: 2 pairs) or b > 20 (b=25 with a=10 and a=NULL: 2 more)
    assert (got.pairs, got.a_rows, got.b_rows) == (4, 3, 2)


def test_site_union_stacks_separate_exports_and_keeps_duplicates(spark):
    a = loads(spark, [(2, None, 1, 1, 1, DAY, D("1.00"), None, None), (2, None, 1, 1, 1, DAY, D("1.00"), None, None)])
    b = loads(spark, [(3, None, 1, 1, 1, DAY, D("2.00"), None, None)])
    rows = sorted((r.collection_id, r.site) for r in R.site_union({"A": a, "B": b}).collect())
    assert rows == [(2, "A"), (2, "A"), (3, "B")]


def test_a_small_cycle_among_many_nodes_is_found_early(spark, monkeypatch):
    """Chains of three edges and one cycle of two: the walks stop getting fewer after a few rounds."""
    rounds = []
    monkeypatch.setattr(graph, "_materialize", lambda df: rounds.append(1) or df.checkpoint(eager=True))
    edges = [(f"{c}.{k}", f"{c}.{k + 1}") for c in range(60) for k in range(3)] + [("x", "y"), ("y", "x")]
    with pytest.raises(graph.CycleError):
        graph.inference_stats(spark.createDataFrame(edges, "s string, o string"))
    assert len(rounds) <= 6
