"""Jobs over loads in time: site merge, backlog, client accounts, versions, recovery and text lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import ledgers as L
from wasteflow.operators.changes import feed
from wasteflow.plans.changes import FEED_SQL
from wasteflow.plans.reports import CURRENT_LOADS_SQL
from wasteflow.session import new_output_dir
from wasteflow.sources.snapshots import write_snapshot
from wasteflow.sources.tables import TEXT_LIMITS, Tables


def site_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both sites' exports into one row per load; write them, and the stored rows of conflicting loads for review."""
    t = Tables(spark, data_dir)
    base = new_output_dir(spark, "site_export_merge")
    merged = spark.read.parquet(write_snapshot(L.merge_exports(t.collection), f"{base}/collection"))
    conflicting = merged.where(F.size("conflicts") > 0).select("collection_id", "conflicts")
    write_snapshot(t.collection.join(conflicting, "collection_id"), f"{base}/conflicts")
    return merged


def _chosen_sql(column: str) -> str:
    order = "(site = CASE WHEN collection_id % 2 = 0 THEN 'A' ELSE 'B' END) DESC, recorded_at DESC NULLS LAST"
    return f"first({column} ORDER BY {order}, {column} DESC) FILTER (WHERE {column} IS NOT NULL) AS {column}"


SITE_EXPORT_MERGE_SQL = f"""
SELECT collection_id, {", ".join(map(_chosen_sql, L.LOAD_VALUES))}, COUNT(*) AS copies,
       list_filter([{", ".join(f"CASE WHEN COUNT(DISTINCT {c}) > 1 THEN '{c}' END" for c in sorted(L.LOAD_VALUES))}], lambda x: x IS NOT NULL) AS conflicts
FROM collection GROUP BY collection_id
"""


def processing_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the weight collected and processed, and the loads still waiting at its end."""
    t = Tables(spark, data_dir)
    return L.processing_backlog(t.collection, t.disposal)


_USABLE_SQL = f"""
SELECT * FROM ({CURRENT_LOADS_SQL}) WHERE date_collected IS NOT NULL AND weight > 0
  AND COALESCE(upper(trim(status, ' ')), '') <> 'CANCELLED'
"""

PROCESSING_BACKLOG_DAILY_SQL = f"""
WITH l AS (
  SELECT u.collection_id, u.weight, u.date_collected AS came, CASE WHEN d.done IS NOT NULL THEN GREATEST(u.date_collected, d.done) END AS gone
  FROM ({_USABLE_SQL}) u LEFT JOIN (
    SELECT collection_id, MIN(date_processed) AS done FROM disposal WHERE upper(trim(status, ' ')) = 'COMPLETED' GROUP BY collection_id) d
  ON d.collection_id = u.collection_id),
days AS (SELECT came AS date FROM l UNION SELECT gone FROM l WHERE gone IS NOT NULL)
SELECT date, CAST(COALESCE(SUM(weight) FILTER (WHERE came = date), 0) AS DECIMAL(20,2)) AS collected,
       CAST(COALESCE(SUM(weight) FILTER (WHERE gone = date), 0) AS DECIMAL(20,2)) AS processed,
       CAST(COALESCE(SUM(weight) FILTER (WHERE gone IS NULL OR gone > date), 0) AS DECIMAL(20,2)) AS waiting_weight,
       COUNT(*) FILTER (WHERE gone IS NULL OR gone > date) AS waiting_loads
FROM days JOIN l ON came <= date GROUP BY date
"""


def client_account_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and month: charges for its loads, completed payments and the running balance."""
    t = Tables(spark, data_dir)
    return L.client_accounts(t.collection, t.waste_type, t.payment)


CLIENT_ACCOUNT_RUN_SQL = f"""
WITH m AS (
  SELECT u.client_id, CAST(date_trunc('month', u.date_collected) AS DATE) AS month, u.weight * w.unit_cost AS charged, 0 AS paid
  FROM ({_USABLE_SQL}) u JOIN waste_type w ON w.type_id = u.type_id WHERE u.client_id IS NOT NULL AND w.unit_cost >= 0
  UNION ALL
  SELECT client_id, CAST(date_trunc('month', transaction_date) AS DATE), 0, amount FROM payment
  WHERE upper(trim(status, ' ')) = 'COMPLETED' AND client_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT client_id, month, SUM(charged) AS charged, SUM(paid) AS paid FROM m GROUP BY ALL)
SELECT client_id, month, CAST(charged AS DECIMAL(38,4)) AS charged, CAST(paid AS DECIMAL(38,2)) AS paid,
       CAST(SUM(charged - paid) OVER (PARTITION BY client_id ORDER BY month) AS DECIMAL(38,4)) AS balance
FROM s
"""


def load_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version that each load had through the change feed (see ``loads_as_of`` for any point in it)."""
    t = Tables(spark, data_dir)
    return spark.read.parquet(write_snapshot(L.load_versions(t.collection, feed(t.collection_change)), new_output_dir(spark, "load_version_history")))


_VALUES_SQL = ", ".join(L.LOAD_VALUES)

LOAD_VERSION_HISTORY_SQL = f"""
WITH e AS (
  SELECT collection_id, NULL AS seq, 'INSERT' AS op, {_VALUES_SQL} FROM ({CURRENT_LOADS_SQL})
  UNION ALL
  SELECT collection_id, seq, op, {_VALUES_SQL} FROM ({FEED_SQL}) WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND collection_id IS NOT NULL),
n AS (SELECT *, LEAD(seq) OVER (PARTITION BY collection_id ORDER BY seq NULLS FIRST) AS to_seq FROM e)
SELECT collection_id, ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY seq NULLS FIRST) AS version, seq AS from_seq, to_seq, {_VALUES_SQL}
FROM n WHERE op <> 'DELETE'
"""


def plant_recovery_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and month, how its waste was treated and how much recyclable waste was lost."""
    t = Tables(spark, data_dir)
    return L.plant_recovery(t.collection, t.disposal, t.waste_type, t.processing_plant)


def _method_sql(name: str, condition: str) -> str:
    return f"CAST(COALESCE(SUM(l.weight) FILTER (WHERE {condition}), 0) AS DECIMAL(20,2)) AS {name}"


PLANT_RECOVERY_MONTHLY_SQL = f"""
WITH d AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY date_processed, disposal_id) AS k FROM disposal
  WHERE upper(trim(status, ' ')) = 'COMPLETED' AND date_processed IS NOT NULL AND plant_id IN (SELECT plant_id FROM processing_plant)),
r AS (
  SELECT d.plant_id, CAST(date_trunc('month', d.date_processed) AS DATE) AS month,
         {_method_sql("processed", "TRUE")}, {_method_sql("recycled", "method = 'RECYCLING'")}, {_method_sql("composted", "method = 'COMPOST'")},
         {_method_sql("incinerated", "method = 'INCINERATION'")}, {_method_sql("landfilled", "method = 'LANDFILL'")},
         {_method_sql("recyclable_lost", "method IN ('INCINERATION', 'LANDFILL') AND w.recyclable")}
  FROM ({CURRENT_LOADS_SQL}) l JOIN d ON d.collection_id = l.collection_id AND d.k = 1 LEFT JOIN waste_type w ON w.type_id = l.type_id
  WHERE l.weight > 0 GROUP BY ALL)
SELECT *, CAST(recycled + composted AS DOUBLE) / CAST(processed AS DOUBLE) AS recovery_rate FROM r
"""


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored texts longer than their declared column allows, over all tables."""
    t = Tables(spark, data_dir)
    return L.too_long({name: t[name] for name in TEXT_LIMITS}, TEXT_LIMITS)


CHECK_TEXT_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, CAST(length(rtrim({column}, ' ')) AS INTEGER) AS length, "
    f"{most} AS max_length, COUNT(*) AS occurrences FROM {table} WHERE length(rtrim({column}, ' ')) > {most} GROUP BY {column}"
    for table, columns in TEXT_LIMITS.items()
    for column, most in columns.items()
)
