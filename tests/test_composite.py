"""Jobs without reference SQL: the approximate count against the exact one, and the nightly batch."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from wasteflow.operators.quality import validate_for_load
from wasteflow.plans import nightly, quality, reports
from wasteflow.sources.tables import SCHEMAS, Tables


def test_approx_recycling_loads_within_five_percent(spark, mid_dir):
    t = Tables(spark, mid_dir)
    exact = (
        t.collection.join(t.waste_type.where(F.col("recyclable")), "type_id")
        .groupBy("collector_id")
        .agg(F.count_distinct("collection_id").alias("exact"))
    )
    est = reports.approx_recycling_loads_per_collector(spark, mid_dir)
    joined = exact.join(est, exact["collector_id"].eqNullSafe(est["collector_id"]), "full_outer").collect()
    assert joined and all(r.exact is not None and r.loads_estimate is not None for r in joined)
    assert all(abs(r.loads_estimate - r.exact) <= 0.05 * r.exact for r in joined)


def test_nightly_run_chains_its_steps(spark, small_dir):
    summary = {r.name: (r.step, r.rows) for r in nightly.nightly_operations_run(spark, small_dir).collect()}
    assert [n for n, _ in sorted(summary.items(), key=lambda kv: kv[1][0])] == [
        "core_table_load", "guarded_collection_ingest", "plant_capacity_run", "daily_limit_run",
        "plant_summary", "weight_by_city",
    ]
    counts = {r.table_name: r for r in quality.core_table_load(spark, small_dir).collect()}
    clean_loads = counts["collection"].rows_clean
    # every clean load id is judged once by the guarded ingest of the nightly run
    assert summary["guarded_collection_ingest"][1] <= clean_loads
    assert summary["core_table_load"][1] == 6
    assert summary["plant_capacity_run"][1] == counts["processing_plant"].rows_clean


def test_rows_are_validated_where_they_are(spark, capsys):
    """Broken keys are sent to the rows, which aren't shuffled to find them."""
    rows = [(k, f"type {k}", True, False, Decimal(1)) for k in (1, 2, 2, 3)]
    df = spark.createDataFrame(rows, SCHEMAS["waste_type"])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = validate_for_load("waste_type", df, {}, {})
        tagged.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted((r.type_id, r.failed) for r in tagged.collect()) == [(1, []), (2, ["pk_type_id"]), (2, ["pk_type_id"]), (3, [])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
