"""Jobs that reach the other site's tables, copy or grow the stored loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.session import new_output_dir
from wasteflow.sources.committed import CommittedAppendLog
from wasteflow.sources.generate import expand_collections as expand
from wasteflow.sources.remote import FolderSite, remote_import, remote_scan
from wasteflow.sources.snapshots import write_snapshot
from wasteflow.sources.tables import SCHEMAS, Tables


def remote_table_scan(spark: SparkSession, data_dir: str, since: str = "2024-01-01") -> DataFrame:
    """Disposals of the other site processed on or after ``since``, filter applied at the source.

    The site here is the folder of its exports; ``JdbcSite`` reads the same
    table over a connection in parallel key ranges.
    """
    return remote_scan(spark, FolderSite(data_dir), "disposal", since_col="date_processed", since=since)


REMOTE_TABLE_SCAN_SQL = "SELECT * FROM disposal WHERE date_processed >= DATE '2024-01-01'"


def remote_schema_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the other site's processing_plant and disposal as remote_* views; report the import."""
    return remote_import(spark, FolderSite(data_dir), ["processing_plant", "disposal"])


REMOTE_SCHEMA_IMPORT_SQL = """
SELECT 'remote_processing_plant' AS local_name, 'processing_plant' AS remote_name, 4 AS columns,
       (SELECT COUNT(*) FROM processing_plant) AS rows
UNION ALL
SELECT 'remote_disposal', 'disposal', 10, (SELECT COUNT(*) FROM disposal)
"""


def append_new_rows(spark: SparkSession, rows: DataFrame, target: str) -> int:
    """Append the rows that the table at ``target`` lacks, and return how many.

    Equal rows are counted: the table gets as many of each as ``rows`` has beyond
    those it holds. So a run may be repeated, and may follow one that failed, or
    changes of the source.
    """
    log = CommittedAppendLog(spark, target)
    held = log.read(rows.schema)
    missing = rows.exceptAll(held.drop("batch")).persist()
    n = missing.count()
    if n:
        log.append(missing, uuid.uuid4().hex)
    missing.unpersist()
    return n


def remote_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append site B's loads to the other site's load table, each exactly once over any number of runs.

    ``target`` is that table's folder, a new one unless given. Returns the rows
    as they stand there.
    """
    rows = Tables(spark, data_dir).collection.where(F.col("site") == "B")
    target = target or new_output_dir(spark, "remote_append") + "/collection"
    append_new_rows(spark, rows, target)
    return CommittedAppendLog(spark, target).read(SCHEMAS["collection"]).drop("batch")


REMOTE_APPEND_SQL = "SELECT * FROM collection WHERE site = 'B'"


def expand_collections(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    """Stored loads plus n generated rows following fixed cycles, written as a new snapshot."""
    t = Tables(spark, data_dir)
    grown = expand(spark, t.collection, t.collector, t.client, t.waste_type, n=n)
    path = write_snapshot(grown, new_output_dir(spark, "expand_collections"))
    return spark.read.parquet(path)
