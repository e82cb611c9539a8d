"""Jobs over exported lock snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wasteflow.operators import activity as A
from wasteflow.sources.tables import Tables


def lock_contention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each waiting lock request paired with every other session on the same target."""
    return A.blocking_pairs(Tables(spark, data_dir).lock_snapshot)


def lock_waiters_granted_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting lock requests paired only with sessions holding the same target."""
    return A.blocking_pairs(Tables(spark, data_dir).lock_snapshot, granted_only=True).select(
        "snapshot_id", "waiting_pid", "blocking_pid", "locktype", "waiting_mode", "blocking_mode"
    )


def long_running_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-idle sessions by elapsed query time at snapshot time, longest first."""
    return A.long_running_sessions(Tables(spark, data_dir).lock_snapshot)


_TARGET_MATCH = " AND ".join(f"w.{c} IS NOT DISTINCT FROM b.{c}" for c in A.LOCK_TARGET)

LOCK_CONTENTION_REPORT_SQL = f"""
SELECT w.snapshot_id, w.pid AS waiting_pid, b.pid AS blocking_pid, w.locktype, w.mode AS waiting_mode,
       b.mode AS blocking_mode, b.granted AS blocking_granted, w.query AS waiting_query, b.query AS blocking_query
FROM lock_snapshot w JOIN lock_snapshot b
  ON w.snapshot_id = b.snapshot_id AND {_TARGET_MATCH} AND w.pid <> b.pid
WHERE NOT w.granted
"""

LOCK_WAITERS_GRANTED_ONLY_SQL = f"""
SELECT w.snapshot_id, w.pid AS waiting_pid, b.pid AS blocking_pid, w.locktype, w.mode AS waiting_mode,
       b.mode AS blocking_mode
FROM lock_snapshot w JOIN lock_snapshot b
  ON w.snapshot_id = b.snapshot_id AND {_TARGET_MATCH} AND w.pid <> b.pid
WHERE NOT w.granted AND b.granted
"""

LONG_RUNNING_SESSIONS_SQL = """
WITH s AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_id, pid ORDER BY query_start DESC NULLS LAST) AS rn
  FROM lock_snapshot)
SELECT snapshot_id, pid, usename, state, query,
       CAST(floor(epoch_us(taken_at) / 1000000.0 - epoch_us(query_start) / 1000000.0) AS BIGINT) AS elapsed_seconds
FROM s WHERE rn = 1 AND state <> 'idle' AND query_start IS NOT NULL
ORDER BY elapsed_seconds DESC, snapshot_id, pid
"""
