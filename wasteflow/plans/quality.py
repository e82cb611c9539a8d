"""Data-quality jobs: row rules, keys, references, reconciliation and the validated load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import quality as Q
from wasteflow.session import new_output_dir
from wasteflow.sources.snapshots import stored, write_snapshot
from wasteflow.sources.tables import Tables


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and disposal rows that break a row rule, with the rules they break.

    Each input is split into passing and failing rows, both written; the
    result lists the failing rows from what was written.
    """
    t = Tables(spark, data_dir)
    base = new_output_dir(spark, "check_rows")
    for name, df, rules in (
        ("collection", t.collection, Q.COLLECTION_RULES),
        ("disposal", t.disposal, Q.DISPOSAL_RULES),
    ):
        tagged = df.withColumn("failed", Q.failed_rules(rules)).withColumn(
            "outcome", F.when(F.size("failed") == 0, F.lit("passing")).otherwise(F.lit("failing"))
        )
        write_snapshot(tagged, f"{base}/{name}", partition_by=["outcome"])
    failing = {
        name: spark.read.parquet(f"{base}/{name}").where(F.col("outcome") == "failing")
        for name in ("collection", "disposal")
    }
    return Q.check_rows(failing["collection"].drop("failed", "outcome"),
                        failing["disposal"].drop("failed", "outcome"))


CHECK_ROWS_SQL = """
SELECT 'collection' AS table_name, collection_id AS row_id, f AS failed FROM (
  SELECT collection_id, list_sort(list_filter([
    CASE WHEN collector_id IS NULL THEN 'nn_collector' END,
    CASE WHEN client_id IS NULL THEN 'nn_client' END,
    CASE WHEN type_id IS NULL THEN 'nn_type' END,
    CASE WHEN date_collected IS NULL THEN 'nn_date' END,
    CASE WHEN weight IS NULL THEN 'nn_weight' END,
    CASE WHEN NOT (weight > 0) THEN 'weight_positive' END,
    CASE WHEN NOT (status IN ('SCHEDULED', 'PENDING', 'COMPLETED', 'CANCELLED')) THEN 'status_allowed' END
  ], lambda x: x IS NOT NULL)) AS f FROM collection) WHERE len(f) > 0
UNION ALL
SELECT 'disposal', disposal_id, f FROM (
  SELECT disposal_id, list_sort(list_filter([
    CASE WHEN collection_id IS NULL THEN 'nn_collection' END,
    CASE WHEN plant_id IS NULL THEN 'nn_plant' END,
    CASE WHEN NOT (status IN ('Pending', 'Processing', 'Completed', 'Failed')) THEN 'status_allowed' END,
    CASE WHEN NOT (method IN ('LANDFILL', 'RECYCLING', 'COMPOST', 'INCINERATION')) THEN 'method_allowed' END,
    CASE WHEN facility IS NULL THEN 'facility_present' END
  ], lambda x: x IS NOT NULL)) AS f FROM disposal) WHERE len(f) > 0
"""


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {n: t[n] for n in names}


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of every primary and unique key, and NULL primary keys."""
    names = ["collector", "client", "waste_type", "processing_plant", "collection", "disposal", "payment"]
    return Q.check_unique(_tables(spark, data_dir, names))


def _unique_sql() -> str:
    parts = []
    for k in Q.CORE_KEYS:
        cond = "COUNT(*) > 1 OR {c} IS NULL" if k.primary else "COUNT(*) > 1 AND {c} IS NOT NULL"
        parts.append(
            f"SELECT '{k.table}' AS table_name, '{k.column}' AS column_name, CAST({k.column} AS VARCHAR) AS value, "
            f"COUNT(*) AS occurrences FROM {k.table} GROUP BY {k.column} HAVING " + cond.format(c=k.column)
        )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child key values with no parent row, per declared reference."""
    names = ["collection", "disposal", "payment", "collector", "client", "waste_type", "processing_plant"]
    return Q.check_foreign_key(_tables(spark, data_dir, names))


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.name}' AS fk_name, CAST(c.{fk.child_col} AS BIGINT) AS missing_key, COUNT(*) AS child_rows "
    f"FROM {fk.child} c WHERE c.{fk.child_col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_col} = c.{fk.child_col}) GROUP BY c.{fk.child_col}"
    for fk in Q.CORE_FOREIGN_KEYS
)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared constraint of the core tables with its kind and violating row count."""
    names = ["collector", "client", "waste_type", "processing_plant", "collection", "disposal"]
    return Q.constraint_report(_tables(spark, data_dir, names))


def _constraint_sql() -> str:
    parts = []
    for name, k in Q.CONSTRAINT_KEYS:
        cond = "COUNT(*) > 1 OR {c} IS NULL" if k.primary else "COUNT(*) > 1 AND {c} IS NOT NULL"
        kind = "PRIMARY KEY" if k.primary else "UNIQUE"
        parts.append(
            f"SELECT '{name}' AS name, '{k.table}' AS table_name, '{kind}' AS kind, "
            f"CAST(COALESCE((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM {k.table} GROUP BY {k.column} "
            f"HAVING {cond.format(c=k.column)})), 0) AS BIGINT) AS violations"
        )
    for name, fk in Q.CONSTRAINT_FKS:
        parts.append(
            f"SELECT '{name}', '{fk.child}', 'FOREIGN KEY', (SELECT COUNT(*) FROM {fk.child} c "
            f"WHERE c.{fk.child_col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {fk.parent} p "
            f"WHERE p.{fk.parent_col} = c.{fk.child_col}))"
        )
    for name, table, cond in Q.CONSTRAINT_CHECKS:
        parts.append(f"SELECT '{name}', '{table}', 'CHECK', (SELECT COUNT(*) FROM {table} WHERE NOT ({cond}))")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_REPORT_SQL = _constraint_sql()


def reconcile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads without disposal, disposals without load, matched loads and extra disposals."""
    t = Tables(spark, data_dir)
    return Q.reconcile_pairs(t.collection, t.disposal)


RECONCILE_PAIRS_SQL = """
WITH loads AS (SELECT DISTINCT collection_id FROM collection WHERE collection_id IS NOT NULL),
     d AS (SELECT collection_id, COUNT(*) AS n FROM disposal GROUP BY collection_id)
SELECT
  (SELECT COUNT(*) FROM loads l WHERE NOT EXISTS (SELECT 1 FROM disposal x WHERE x.collection_id = l.collection_id)) AS loads_without_disposal,
  (SELECT COUNT(*) FROM disposal x WHERE x.collection_id IS NULL OR x.collection_id NOT IN (SELECT collection_id FROM loads)) AS disposals_without_load,
  (SELECT COUNT(*) FROM loads l JOIN d ON d.collection_id = l.collection_id) AS matched_loads,
  (SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) FROM loads l JOIN d ON d.collection_id = l.collection_id) AS extra_disposals
"""


def purge_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the disposal table without half-written rows whose load does not exist."""
    t = Tables(spark, data_dir)
    path = write_snapshot(Q.purge_orphans(t.disposal, t.collection), new_output_dir(spark, "purge_orphans"))
    return spark.read.parquet(path).select("disposal_id", "collection_id", "plant_id", "status")


PURGE_ORPHANS_SQL = """
SELECT disposal_id, collection_id, plant_id, status FROM disposal d
WHERE EXISTS (SELECT 1 FROM collection c WHERE c.collection_id = d.collection_id)
"""


def load_core_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Validate the six core tables; write clean tables and quarantined rows.

    Tables are validated parents first, so references are checked against
    the clean rows of the parent. The tagged rows of each table are
    stored once; clean rows are written as ``<out>/clean/<name>.parquet``
    (a data folder the other jobs can read) and failing rows, with the names
    of the failed rules, under ``<out>/quarantine/<name>``. Returns the
    per-table counts and the clean folder.
    """
    t = Tables(spark, data_dir)
    base = new_output_dir(spark, "core_table_load")
    clean: dict[str, DataFrame] = {}
    key_of: dict[str, str] = {}
    counts = []
    for name in Q.LOAD_ORDER:
        df = t[name]
        key_of[name] = df.columns[0]
        tagged = stored(Q.validate_for_load(name, df, clean, key_of))
        c_path = write_snapshot(tagged.where(F.size("failed") == 0).drop("failed"), f"{base}/clean/{name}.parquet")
        q_path = write_snapshot(tagged.where(F.size("failed") > 0), f"{base}/quarantine/{name}")
        clean[name] = spark.read.parquet(c_path)
        quarantined = spark.read.parquet(q_path)
        counts.append(
            clean[name].agg(F.count("*").alias("rows_clean")).select(
                F.lit(name).alias("table_name"),
                (F.col("rows_clean") + quarantined.agg(F.count("*")).scalar()).alias("rows_read"),
                "rows_clean",
                quarantined.agg(F.count("*")).scalar().alias("rows_quarantined"),
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out, f"{base}/clean"


def core_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six core tables under declared schemas, validate them, write clean and quarantined rows.

    One row per table: rows read, clean and quarantined.
    """
    counts, _ = load_core_tables(spark, data_dir)
    return counts


def _load_sql() -> str:
    """Reference SQL for core_table_load: clean rows per table, parents first."""

    def clean(name: str, extra: list[str]) -> str:
        key = {"collector": "collector_id", "client": "client_id", "waste_type": "type_id",
               "processing_plant": "plant_id", "collection": "collection_id", "disposal": "disposal_id"}[name]
        conds = [f"{c} IS NOT NULL" for c in Q.LOAD_NOT_NULL[name]]
        conds += [f"COALESCE({cond}, TRUE)" for _, cond in Q.LOAD_CHECKS.get(name, [])]
        conds.append(f"{key} NOT IN (SELECT {key} FROM {name} GROUP BY {key} HAVING COUNT(*) > 1)")
        conds += extra
        return f"clean_{name} AS (SELECT * FROM {name} WHERE " + " AND ".join(conds) + ")"

    ctes = [
        clean("collector", []),
        clean("client", []),
        clean("waste_type", []),
        clean("processing_plant", []),
        clean("collection", [
            "collector_id IN (SELECT collector_id FROM clean_collector)",
            "client_id IN (SELECT client_id FROM clean_client)",
            "type_id IN (SELECT type_id FROM clean_waste_type)",
        ]),
        clean("disposal", [
            "plant_id IN (SELECT plant_id FROM clean_processing_plant)",
            "collection_id IN (SELECT collection_id FROM clean_collection)",
        ]),
    ]
    rows = "\nUNION ALL\n".join(
        f"SELECT '{n}' AS table_name, (SELECT COUNT(*) FROM {n}) AS rows_read, "
        f"(SELECT COUNT(*) FROM clean_{n}) AS rows_clean, "
        f"(SELECT COUNT(*) FROM {n}) - (SELECT COUNT(*) FROM clean_{n}) AS rows_quarantined"
        for n in Q.LOAD_ORDER
    )
    return "WITH " + ",\n".join(ctes) + "\n" + rows


CORE_TABLE_LOAD_SQL = _load_sql()
