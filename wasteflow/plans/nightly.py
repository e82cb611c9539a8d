"""The nightly batch: validate, guard, apply, replay, report; each step reads the previous one's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.plans import reports, rules
from wasteflow.plans.quality import load_core_tables
from wasteflow.sources.snapshots import write_snapshot
from wasteflow.sources.tables import Tables


def nightly_operations_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day's batch in order and return one summary row per step.

    1. load and validate the core tables (clean tables form a new data folder,
       joined by the change feed and rule table of the day);
    2. guard the clean loads against vehicle capacity;
    3. apply the clean disposals to plant capacities;
    4. replay the change feed under the daily limit;
    5. refresh the plant summary and the city report.
    Columns: step (1-based), name, rows (rows in the step's result).
    """
    counts, clean_dir = load_core_tables(spark, data_dir)
    t = Tables(spark, data_dir)
    for name in ("collection_change", "business_limit"):
        write_snapshot(t[name], f"{clean_dir}/{name}.parquet")
    steps = [
        ("core_table_load", counts),
        ("guarded_collection_ingest", rules.guarded_collection_ingest(spark, clean_dir)),
        ("plant_capacity_run", rules.plant_capacity_run(spark, clean_dir)),
        ("daily_limit_run", rules.daily_limit_run(spark, clean_dir)),
        ("plant_summary", reports.plant_summary(spark, clean_dir)),
        ("weight_by_city", reports.weight_by_city(spark, clean_dir)),
    ]
    summary = None
    for i, (name, df) in enumerate(steps, start=1):
        one = df.agg(F.count("*").alias("rows")).select(
            F.lit(i).alias("step"), F.lit(name).alias("name"), "rows"
        )
        summary = one if summary is None else summary.unionByName(one)
    return summary
