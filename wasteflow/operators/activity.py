"""Reports over exported database activity: lock waits and long-running sessions.

The exports hold one row per lock held or awaited by a session at a
snapshot, joined with that session's state and query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import null_safe_join_condition

# Columns that identify the target of a lock; NULL matches NULL.
LOCK_TARGET = [
    "locktype", "database", "relation", "page", "tuple", "virtualxid", "transactionid", "classid",
    "objid", "objsubid",
]


def blocking_pairs(locks: DataFrame, granted_only: bool = False) -> DataFrame:
    """Pair each waiting lock row with every other session's row on the same target and snapshot.

    An equi-join on the snapshot and the null-safe target columns, with the
    pid difference as a residual condition. With ``granted_only`` the other
    row must hold its lock, so two waiters never block each other.
    """
    w = locks.where(~F.col("granted")).alias("w")
    b = locks.alias("b")
    if granted_only:
        b = locks.where(F.col("granted")).alias("b")
    cond = (F.col("w.snapshot_id") == F.col("b.snapshot_id")) & null_safe_join_condition(
        w, b, LOCK_TARGET
    ) & (F.col("w.pid") != F.col("b.pid"))
    return w.join(b, cond).select(
        F.col("w.snapshot_id").alias("snapshot_id"),
        F.col("w.pid").alias("waiting_pid"),
        F.col("b.pid").alias("blocking_pid"),
        F.col("w.locktype").alias("locktype"),
        F.col("w.mode").alias("waiting_mode"),
        F.col("b.mode").alias("blocking_mode"),
        F.col("b.granted").alias("blocking_granted"),
        F.col("w.query").alias("waiting_query"),
        F.col("b.query").alias("blocking_query"),
    )


def long_running_sessions(locks: DataFrame) -> DataFrame:
    """Non-idle sessions per snapshot by how long their query has run at snapshot time, longest first.

    A session is one (snapshot_id, pid); its row with the greatest
    query_start is taken with one partial aggregate.
    """
    cols = ["taken_at", "usename", "state", "query", "query_start"]
    sessions = locks.groupBy("snapshot_id", "pid").agg(
        F.max_by(F.struct(*cols), F.col("query_start")).alias("s")
    ).select("snapshot_id", "pid", "s.*")
    # Both columns are timestamps without zone: the difference needs no session zone.
    micros = F.timestamp_diff("MICROSECOND", F.col("query_start"), F.col("taken_at"))
    return (
        sessions.where((F.col("state") != "idle") & F.col("query_start").isNotNull())
        .select(
            "snapshot_id", "pid", "usename", "state", "query",
            F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("elapsed_seconds"),
        )
        .orderBy(F.col("elapsed_seconds").desc(), "snapshot_id", "pid")
    )
