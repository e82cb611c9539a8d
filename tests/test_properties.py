"""Properties and small hand-built cases: cycles, ordering, identities, boundaries.

All rows below are made up for the tests.
"""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wasteflow.operators import changes as C
from wasteflow.operators import graph as G
from wasteflow.operators import reports as R
from wasteflow.operators.ordered import running_sum, serial_numbers
from wasteflow.plans import reports
from wasteflow.sources.tables import SCHEMAS

D = decimal.Decimal


def edges(spark, rows):
    return spark.createDataFrame(rows, "tree string, parent_id string, child_id string, relationship string")


def test_reachable_cycle_fails_unreachable_cycle_is_ignored(spark):
    ok = edges(spark, [("t", None, "A", None), ("t", "A", "B", None), ("t", "X", "Y", None), ("t", "Y", "X", None)])
    paths = G.hierarchy_paths(ok).collect()
    assert sorted(p.node for p in paths) == ["A", "B"]
    bad = edges(spark, [("t", None, "A", None), ("t", "A", "B", None), ("t", "B", "A", None)])
    with pytest.raises(G.CycleError):
        G.hierarchy_paths(bad)


def test_diamond_gives_one_path_per_route_and_two_roots(spark):
    e = edges(spark, [("t", None, "R", None), ("t", "R", "A", None), ("t", "R", "B", None), ("t", "A", "D", None),
                      ("t", "B", "D", None), ("t", None, "S", None), ("t", "R", "A", None)])
    paths = G.hierarchy_paths(e)
    assert paths.where("node = 'D'").count() == 2
    stats = G.hierarchy_stats(paths).first()
    assert (stats.path_rows, stats.max_depth, stats.roots) == (6, 2, 2)


def test_subtree_totals_count_each_descendant_once(spark):
    e = edges(spark, [("t", None, "R", None), ("t", "R", "A", None), ("t", "R", "B", None), ("t", "A", "D", None),
                      ("t", "B", "D", None)])
    facts = spark.createDataFrame([("D", 3, D("10.00"))], "node string, loads long, weight decimal(20,2)")
    rolled = {r.node: r.team_loads for r in G.node_totals_rollup(G.hierarchy_paths(e), facts).collect()}
    assert rolled == {"R": 3, "A": 3, "B": 3, "D": 3}


def test_inference_stats_counts_walks_and_rejects_cycles(spark):
    e = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e")], "s string, o string")
    st = G.inference_stats(e).first()
    # walks: 5 of length 1, a-b-d, a-c-d, b-d-e, c-d-e (4 of length 2), a-b-d-e, a-c-d-e (2 of length 3)
    assert (st.subjects, st.inferred_types, st.max_length, st.chains) == (4, 4, 3, 11)
    chains = G.infer_chains(e, 5)
    assert chains.count() == 11
    cyc = spark.createDataFrame([("a", "b"), ("b", "a")], "s string, o string")
    with pytest.raises(G.CycleError):
        G.inference_stats(cyc)
    assert G.infer_chains(cyc, 5).count() == 10


def test_like_pattern_underscore_is_a_wildcard(spark):
    t = spark.createDataFrame([("PLASTIC", "isA", "x"), ("PLASTICMIX", "isA", "x"), ("PLASTIC_PET", "isA", "x"),
                               ("plastic_pet", "isA", "x"), (None, "isA", "x")], SCHEMAS["triple"])
    left = C.delete_where(t, F.col("s").like("PLASTIC_%")).collect()
    assert sorted(str(r.s) for r in left) == ["None", "PLASTIC", "plastic_pet"]


def test_running_sum_matches_window_with_a_hot_key(spark):
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 5).alias("k"),
        F.col("id").alias("o"),
        (F.col("id") % 13).alias("v"),
    )
    got = running_sum(df, ["k"], ["o"], "v", "c", slices=6)
    want = df.withColumn("r", F.sum("v").over(Window.partitionBy("k").orderBy("o"))).select("k", "o", "r")
    assert got.join(want, ["k", "o"]).where("c != r").count() == 0
    excl = running_sum(df, ["k"], ["o"], "v", "c", inclusive=False, slices=6)
    assert excl.join(want, ["k", "o"]).where("c != r - v").count() == 0


def test_serial_numbers_are_gap_free(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("seq"))
    got = serial_numbers(df, ["seq"], slices=5)
    assert got.agg(F.min("serial"), F.max("serial"), F.count_distinct("serial")).first() == (1, 3000, 3000)
    bad = got.withColumn("prev", F.lag("seq").over(Window.orderBy("serial"))).where("prev >= seq").count()
    assert bad == 0


def test_fragment_split_then_union_is_identity(spark, small_dir):
    from wasteflow.sources.tables import read_table

    coll = read_table(spark, small_dir, "collection")
    placed = R.assign_fragment(coll)
    a = placed.where("fragment = 'A'").drop("fragment")
    b = placed.where("fragment = 'B'").drop("fragment")
    assert a.unionByName(b).exceptAll(coll).isEmpty() and coll.exceptAll(a.unionByName(b)).isEmpty()
    report = {r.fragment: r for r in reports.fragment_rebalance(spark, small_dir).collect()}
    assert report["ALL"].rows == report["A"].rows + report["B"].rows == coll.count()
    assert report["ALL"].checksum == report["A"].checksum + report["B"].checksum


def test_cascade_leaves_no_orphan(spark, odd_dir):
    from wasteflow.sources.tables import read_table

    coll, disp = read_table(spark, odd_dir, "collection"), read_table(spark, odd_dir, "disposal")
    rem_c, rem_d, gone = C.delete_cascade(coll, disp, F.col("status") == "CANCELLED")
    deleted_ids = coll.where(F.col("status") == "CANCELLED").select("collection_id")
    assert rem_d.join(deleted_ids, "collection_id", "left_semi").isEmpty()
    assert rem_d.count() + gone.count() == disp.count()


def test_weight_by_city_is_ordered_heaviest_first(spark, small_dir):
    rows = reports.weight_by_city(spark, small_dir).collect()
    weights = [r.total_weight for r in rows if r.total_weight is not None]
    assert weights == sorted(weights, reverse=True)
    assert all(r.total_weight is not None for r in rows[: len(weights)])


def test_weight_by_city_sums_per_city(spark):
    client = spark.createDataFrame(
        [(1, "k", None, "Oulu", None), (2, "l", None, "Turku", None), (3, "m", None, "Oulu", None)], SCHEMAS["client"])
    loads = [(11, 1, "12.25"), (12, 2, "40.00"), (13, 3, "7.05"), (14, 2, "0.70")]
    coll = spark.createDataFrame(
        [(i, "A", 9, c, 3, None, D(w), "PENDING", None) for i, c, w in loads], SCHEMAS["collection"])
    got = [(r.city, r.total_weight, r.loads) for r in R.weight_by_city(coll, client).collect()]
    assert got == [("Turku", D("40.70"), 2), ("Oulu", D("19.30"), 2)]


def test_average_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, D("2.01")), (1, D("2.04"))], "k int, w decimal(10,2)")
    from wasteflow.functions.columns import avg_half_up

    assert df.groupBy("k").agg(avg_half_up("w").alias("a")).first().a == D("2.03")


def test_heaviest_loads_plans_as_take_ordered(spark, small_dir):
    df = reports.heaviest_loads_top_k(spark, small_dir)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_parquet_scan(spark, small_dir):
    df = reports.cross_site_disposal_join(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(site), IsNotNull(date_collected), EqualTo(site,A)" in plan
