"""Plan checks: no cartesian products or nested-loop joins, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import re

import pytest

from wasteflow.plans import activity, changes, graph, quality, reports, rules

JOBS = [
    reports.weight_by_city, reports.top_recyclers, reports.plant_summary, reports.daily_output_counts,
    reports.city_type_totals, reports.collector_by_site, reports.collector_type_mix,
    reports.collections_in_weight_band, reports.collection_details, reports.cross_site_pair_counts,
    reports.plant_disposal_chain, reports.federated_type_report, reports.collector_overload_days,
    quality.check_unique, quality.check_foreign_key, quality.constraint_report, quality.reconcile_pairs,
    changes.insert_if_absent, changes.change_feed_upsert, changes.two_site_transaction_apply,
    graph.hierarchy_totals, graph.type_category_labels, rules.should_alert, rules.audit_totals,
    activity.lock_contention_report, activity.long_running_sessions,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python_rows(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan)


def test_report_scans_only_the_columns_it_needs(spark, small_dir):
    plan = plan_of(reports.weight_by_city(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert sorted(s.count(",") + 1 for s in scans) == [2, 3]


def test_idle_plants_are_found_among_distinct_plants(spark, small_dir):
    """A busy plant's disposals must not meet in one task only to show that it isn't idle."""
    plan = reports.plant_disposal_chain(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    anti = plan[plan.index("LeftAnti") :]
    assert re.search(r"Aggregate \[plant_id#\d+L?\], \[plant_id", anti)
