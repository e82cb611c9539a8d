"""Table-change jobs: each writes a new snapshot and returns what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import changes as C
from wasteflow.plans.reports import CURRENT_LOADS_SQL
from wasteflow.session import new_output_dir
from wasteflow.sources.snapshots import write_snapshot
from wasteflow.sources.tables import Tables

# Feed rows de-duplicated on seq with the operation in upper case (reference SQL).
FEED_SQL = """
SELECT * EXCLUDE (op, rn), upper(op) AS op FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY seq) AS rn FROM collection_change) WHERE rn = 1
"""

COLLECTION_COLUMNS_SQL = (
    "collection_id, site, collector_id, client_id, type_id, date_collected, weight, status, recorded_at"
)


def append_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's inserted loads to the stored loads, filling site and recorded_at."""
    t = Tables(spark, data_dir)
    new_rows = C.as_collection_rows(C.inserted_loads(t.collection_change))
    path = write_snapshot(C.append_rows(t.collection, new_rows), new_output_dir(spark, "append_with_defaults"))
    return spark.read.parquet(path)


APPEND_WITH_DEFAULTS_SQL = f"""
SELECT {COLLECTION_COLUMNS_SQL} FROM collection
UNION ALL
SELECT collection_id, CASE WHEN collection_id % 2 = 0 THEN 'A' ELSE 'B' END, collector_id, client_id,
       type_id, date_collected, weight, status, changed_at
FROM ({FEED_SQL}) WHERE op = 'INSERT' AND collection_id IS NOT NULL
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new loads unless their id exists; write collection with them added."""
    t = Tables(spark, data_dir)
    inserted = C.insert_if_absent(t.collection, t.collection_change)
    base = new_output_dir(spark, "insert_if_absent")
    ins_path = write_snapshot(inserted, f"{base}/inserted")
    written = spark.read.parquet(ins_path)
    write_snapshot(C.append_rows(t.collection, C.as_collection_rows(written)), f"{base}/collection")
    return written.select("collection_id", "seq", "collector_id", "date_collected", "weight")


INSERT_IF_ABSENT_SQL = f"""
SELECT collection_id, seq, collector_id, date_collected, weight FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY seq) AS k
  FROM ({FEED_SQL}) WHERE op = 'INSERT' AND collection_id IS NOT NULL)
WHERE k = 1 AND collection_id NOT IN (SELECT collection_id FROM collection)
"""


def update_disposal_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set method to COMPOST where the output is exactly 'Compost batch'; write the updated table."""
    t = Tables(spark, data_dir)
    updated = C.update_where(
        t.disposal, F.col("output") == "Compost batch", {"method": F.lit("COMPOST")}, flag="changed"
    )
    path = write_snapshot(updated, new_output_dir(spark, "update_disposal_method"))
    return spark.read.parquet(path).select("disposal_id", "method", "changed")


UPDATE_DISPOSAL_METHOD_SQL = """
SELECT disposal_id, CASE WHEN output = 'Compost batch' THEN 'COMPOST' ELSE method END AS method,
       COALESCE(output = 'Compost batch', FALSE) AS changed
FROM disposal
"""


def delete_cancelled_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored load rows that remain after removing status exactly 'CANCELLED'."""
    t = Tables(spark, data_dir)
    return C.delete_where(t.collection, F.col("status") == "CANCELLED").select(
        "collection_id", "site", "status", "weight"
    )


DELETE_CANCELLED_LOADS_SQL = """
SELECT collection_id, site, status, weight FROM collection WHERE status IS NULL OR status <> 'CANCELLED'
"""


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cancelled loads and their disposals; write both remaining tables, return deleted disposals."""
    t = Tables(spark, data_dir)
    remaining_c, remaining_d, deleted_d = C.delete_cascade(
        t.collection, t.disposal, F.col("status") == "CANCELLED"
    )
    base = new_output_dir(spark, "delete_cascade")
    write_snapshot(remaining_c, f"{base}/collection")
    write_snapshot(remaining_d, f"{base}/disposal")
    path = write_snapshot(deleted_d.select("disposal_id", "collection_id"), f"{base}/deleted_disposal")
    return spark.read.parquet(path)


DELETE_CASCADE_SQL = """
SELECT disposal_id, collection_id FROM disposal
WHERE collection_id IN (SELECT collection_id FROM collection WHERE status = 'CANCELLED')
"""


def delete_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to delete non-recyclable waste types; used types are refused. Writes the remaining types."""
    t = Tables(spark, data_dir)
    verdict = C.delete_restrict(
        t.waste_type, "type_id", ~F.col("recyclable"), [(t.collection, "type_id")],
    )
    base = new_output_dir(spark, "delete_restrict")
    v_path = write_snapshot(
        verdict.select("type_id", "type_name", F.col("referencing_rows").alias("referencing_loads"), "deleted"),
        f"{base}/verdict",
    )
    written = spark.read.parquet(v_path)
    gone = written.where("deleted").select("type_id")
    write_snapshot(t.waste_type.join(gone, "type_id", "left_anti"), f"{base}/waste_type")
    return written


DELETE_RESTRICT_SQL = """
SELECT w.type_id, w.type_name, COUNT(c.type_id) AS referencing_loads, COUNT(c.type_id) = 0 AS deleted
FROM waste_type w LEFT JOIN collection c ON c.type_id = w.type_id
WHERE w.recyclable = FALSE
GROUP BY w.type_id, w.type_name
"""


def assign_serial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free serial ids for the feed's inserts in arrival (seq) order."""
    t = Tables(spark, data_dir)
    return C.assign_serial(t.collection_change)


ASSIGN_SERIAL_SQL = f"""
SELECT seq, collection_id, ROW_NUMBER() OVER (ORDER BY seq) AS serial
FROM ({FEED_SQL}) WHERE op = 'INSERT'
"""


def add_column_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add daily_cap = 1000.00 to every collector and write the widened table."""
    t = Tables(spark, data_dir)
    widened = C.add_column_default(t.collector, "daily_cap", "decimal(10,2)", "1000.00")
    path = write_snapshot(widened, new_output_dir(spark, "add_column_default"))
    return spark.read.parquet(path).select("collector_id", "vehicle_capacity", "daily_cap")


ADD_COLUMN_DEFAULT_SQL = """
SELECT collector_id, vehicle_capacity, CAST(1000.00 AS DECIMAL(10,2)) AS daily_cap FROM collector
"""


def change_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the current loads (last write per key wins) as a new snapshot."""
    t = Tables(spark, data_dir)
    merged = C.apply_changes(C.current_rows(t.collection), t.collection_change)
    path = write_snapshot(merged, new_output_dir(spark, "change_feed_upsert"))
    return spark.read.parquet(path)


CHANGE_FEED_UPSERT_SQL = f"""
WITH cur AS ({CURRENT_LOADS_SQL}),
ch AS (SELECT * FROM ({FEED_SQL}) WHERE collection_id IS NOT NULL AND op IN ('INSERT', 'UPDATE', 'DELETE')),
last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY seq DESC) AS k FROM ch) WHERE k = 1)
SELECT collection_id, collector_id, client_id, type_id, date_collected, weight, status FROM cur
WHERE collection_id NOT IN (SELECT collection_id FROM last)
UNION ALL
SELECT collection_id, collector_id, client_id, type_id, date_collected, weight, status FROM last WHERE op <> 'DELETE'
"""


def collection_snapshot_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored loads to a new standalone table (no keys or checks) and read it back."""
    t = Tables(spark, data_dir)
    path = write_snapshot(t.collection, new_output_dir(spark, "collection_snapshot_copy"))
    return spark.read.parquet(path)


COLLECTION_SNAPSHOT_COPY_SQL = f"SELECT {COLLECTION_COLUMNS_SQL} FROM collection"


def two_site_transaction_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a transaction's changes and disposals only if it is complete and valid; write both sets."""
    t = Tables(spark, data_dir)
    base = new_output_dir(spark, "two_site_transaction_apply")
    v_path = write_snapshot(C.transaction_groups(t.collection_change, t.disposal), f"{base}/transactions")
    verdict = spark.read.parquet(v_path)
    kept = verdict.where("kept").select("txn_id")
    write_snapshot(C.feed(t.collection_change).join(kept, "txn_id", "left_semi"), f"{base}/kept_changes")
    write_snapshot(t.disposal.join(kept, "txn_id", "left_semi"), f"{base}/kept_disposals")
    write_snapshot(verdict.where(~F.col("kept")), f"{base}/dropped_transactions")
    return verdict


TWO_SITE_TRANSACTION_APPLY_SQL = f"""
WITH ch AS (SELECT * FROM ({FEED_SQL}) WHERE txn_id IS NOT NULL),
d AS (SELECT txn_id, collection_id FROM disposal WHERE txn_id IS NOT NULL),
rows_ok AS (
  SELECT ch.txn_id, COUNT(*) AS change_rows, BOOL_AND(
    CASE WHEN op = 'INSERT' THEN (collection_id IS NOT NULL AND collector_id IS NOT NULL AND client_id IS NOT NULL
                                 AND type_id IS NOT NULL AND date_collected IS NOT NULL AND COALESCE(weight > 0, FALSE)
                                 AND EXISTS (SELECT 1 FROM d WHERE d.txn_id = ch.txn_id AND d.collection_id = ch.collection_id))
         WHEN op = 'UPDATE' THEN (collection_id IS NOT NULL AND collector_id IS NOT NULL AND client_id IS NOT NULL
                                 AND type_id IS NOT NULL AND date_collected IS NOT NULL AND COALESCE(weight > 0, FALSE))
         WHEN op = 'DELETE' THEN collection_id IS NOT NULL
         ELSE FALSE END) AS ok
  FROM ch GROUP BY ch.txn_id),
disp AS (
  SELECT d.txn_id, COUNT(*) AS disposal_rows, BOOL_AND(EXISTS (
    SELECT 1 FROM ch WHERE ch.txn_id = d.txn_id AND ch.op = 'INSERT' AND ch.collection_id = d.collection_id)) AS ok
  FROM d GROUP BY d.txn_id)
SELECT r.txn_id, r.change_rows, COALESCE(disp.disposal_rows, 0) AS disposal_rows,
       r.ok AND COALESCE(disp.ok, TRUE) AS kept
FROM rows_ok r LEFT JOIN disp ON disp.txn_id = r.txn_id
"""


def purge_triples_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples left after deleting those whose subject matches LIKE 'PLASTIC_%'."""
    t = Tables(spark, data_dir)
    return C.delete_where(t.triple, F.col("s").like("PLASTIC_%")).select("s", "p", "o")


PURGE_TRIPLES_LIKE_SQL = "SELECT s, p, o FROM triple WHERE s IS NULL OR NOT (s LIKE 'PLASTIC_%')"
