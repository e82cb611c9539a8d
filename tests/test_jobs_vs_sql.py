"""Every job that has reference SQL returns the same rows as that SQL run on DuckDB."""

from __future__ import annotations

import pytest

from wasteflow.plans import activity, changes, graph, ledgers, quality, reports, rules, sites
from wasteflow.sources.tables import TABLE_NAMES
from wasteflow.testing import duckdb_over, rows_of_duckdb, rows_of_spark, same_multiset

CASES = [
    (reports.weight_by_city, reports.WEIGHT_BY_CITY_SQL),
    (reports.top_recyclers, reports.TOP_RECYCLERS_SQL),
    (reports.plant_summary, reports.PLANT_SUMMARY_SQL),
    (reports.daily_output_counts, reports.DAILY_OUTPUT_COUNTS_SQL),
    (reports.city_type_totals, reports.CITY_TYPE_TOTALS_SQL),
    (reports.site_city_type_totals, reports.SITE_CITY_TYPE_TOTALS_SQL),
    (reports.type_totals, reports.TYPE_TOTALS_SQL),
    (reports.collector_by_site, reports.COLLECTOR_BY_SITE_SQL),
    (reports.collector_type_mix, reports.COLLECTOR_TYPE_MIX_SQL),
    (reports.collector_daily_totals, reports.COLLECTOR_DAILY_TOTALS_SQL),
    (reports.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    (reports.collections_in_weight_band, reports.COLLECTIONS_IN_WEIGHT_BAND_SQL),
    (reports.collection_details, reports.COLLECTION_DETAILS_SQL),
    (reports.cross_site_pair_counts, reports.CROSS_SITE_PAIR_COUNTS_SQL),
    (reports.plant_disposal_chain, reports.PLANT_DISPOSAL_CHAIN_SQL),
    (reports.loads_without_disposal, reports.LOADS_WITHOUT_DISPOSAL_SQL),
    (reports.disposals_without_load, reports.DISPOSALS_WITHOUT_LOAD_SQL),
    (reports.collector_totals, reports.COLLECTOR_TOTALS_SQL),
    (reports.heaviest_loads_top_k, reports.HEAVIEST_LOADS_TOP_K_SQL),
    (reports.fragment_checksums, reports.FRAGMENT_CHECKSUMS_SQL),
    (reports.fragment_rebalance, reports.FRAGMENT_REBALANCE_SQL),
    (reports.payment_status_report, reports.PAYMENT_STATUS_REPORT_SQL),
    (reports.federated_type_report, reports.FEDERATED_TYPE_REPORT_SQL),
    (reports.cross_site_disposal_join, reports.CROSS_SITE_DISPOSAL_JOIN_SQL),
    (reports.cross_site_disposal_counts, reports.CROSS_SITE_DISPOSAL_COUNTS_SQL),
    (reports.collector_overload_days, reports.COLLECTOR_OVERLOAD_DAYS_SQL),
    (quality.check_rows, quality.CHECK_ROWS_SQL),
    (quality.check_unique, quality.CHECK_UNIQUE_SQL),
    (quality.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    (quality.constraint_report, quality.CONSTRAINT_REPORT_SQL),
    (quality.reconcile_pairs, quality.RECONCILE_PAIRS_SQL),
    (quality.purge_orphans, quality.PURGE_ORPHANS_SQL),
    (quality.core_table_load, quality.CORE_TABLE_LOAD_SQL),
    (changes.append_with_defaults, changes.APPEND_WITH_DEFAULTS_SQL),
    (changes.insert_if_absent, changes.INSERT_IF_ABSENT_SQL),
    (changes.update_disposal_method, changes.UPDATE_DISPOSAL_METHOD_SQL),
    (changes.delete_cancelled_loads, changes.DELETE_CANCELLED_LOADS_SQL),
    (changes.delete_cascade, changes.DELETE_CASCADE_SQL),
    (changes.delete_restrict, changes.DELETE_RESTRICT_SQL),
    (changes.assign_serial, changes.ASSIGN_SERIAL_SQL),
    (changes.add_column_default, changes.ADD_COLUMN_DEFAULT_SQL),
    (changes.change_feed_upsert, changes.CHANGE_FEED_UPSERT_SQL),
    (changes.collection_snapshot_copy, changes.COLLECTION_SNAPSHOT_COPY_SQL),
    (changes.two_site_transaction_apply, changes.TWO_SITE_TRANSACTION_APPLY_SQL),
    (changes.purge_triples_like, changes.PURGE_TRIPLES_LIKE_SQL),
    (ledgers.site_export_merge, ledgers.SITE_EXPORT_MERGE_SQL),
    (ledgers.processing_backlog_daily, ledgers.PROCESSING_BACKLOG_DAILY_SQL),
    (ledgers.client_account_run, ledgers.CLIENT_ACCOUNT_RUN_SQL),
    (ledgers.load_version_history, ledgers.LOAD_VERSION_HISTORY_SQL),
    (ledgers.plant_recovery_monthly, ledgers.PLANT_RECOVERY_MONTHLY_SQL),
    (ledgers.check_text_lengths, ledgers.CHECK_TEXT_LENGTHS_SQL),
    (graph.hierarchy_paths, graph.HIERARCHY_PATHS_SQL),
    (graph.hierarchy_stats, graph.HIERARCHY_STATS_SQL),
    (graph.hierarchy_totals, graph.HIERARCHY_TOTALS_SQL),
    (graph.category_rollup_report, graph.CATEGORY_ROLLUP_REPORT_SQL),
    (graph.team_rollup_report, graph.TEAM_ROLLUP_REPORT_SQL),
    (graph.infer_chains, graph.INFER_CHAINS_SQL),
    (graph.inference_stats, graph.INFERENCE_STATS_SQL),
    (graph.type_category_labels, graph.TYPE_CATEGORY_LABELS_SQL),
    (graph.type_inference_run, graph.TYPE_INFERENCE_RUN_SQL),
    (rules.should_alert, rules.SHOULD_ALERT_SQL),
    (rules.capacity_ledger, rules.CAPACITY_LEDGER_SQL),
    (rules.plant_capacity_run, rules.PLANT_CAPACITY_RUN_SQL),
    (rules.admit_by_vehicle_capacity, rules.ADMIT_BY_VEHICLE_CAPACITY_SQL),
    (rules.guarded_collection_ingest, rules.GUARDED_COLLECTION_INGEST_SQL),
    (rules.audit_totals, rules.AUDIT_TOTALS_SQL),
    (activity.lock_contention_report, activity.LOCK_CONTENTION_REPORT_SQL),
    (activity.lock_waiters_granted_only, activity.LOCK_WAITERS_GRANTED_ONLY_SQL),
    (activity.long_running_sessions, activity.LONG_RUNNING_SESSIONS_SQL),
    (sites.remote_table_scan, sites.REMOTE_TABLE_SCAN_SQL),
    (sites.remote_schema_import, sites.REMOTE_SCHEMA_IMPORT_SQL),
    (sites.remote_append, sites.REMOTE_APPEND_SQL),
]


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    d = request.getfixturevalue(request.param)
    return d, duckdb_over(d, TABLE_NAMES)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    data_dir, con = folder
    ok, msg = same_multiset(rows_of_spark(job(spark, data_dir)), rows_of_duckdb(con, sql))
    assert ok, msg
