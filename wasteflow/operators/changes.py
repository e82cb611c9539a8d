"""Set-based table changes: appends, keyed upserts, updates, deletes and cascades.

Parquet snapshots are immutable, so every change is a function from the old
snapshot (and a change feed) to a new one; jobs write the result to a new
path. The change feed is ordered by ``seq``; rows sharing a ``seq`` are
replayed copies and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.operators.ordered import serial_numbers

LOAD_COLUMNS = ["collector_id", "client_id", "type_id", "date_collected", "weight", "status"]
COLLECTION_COLUMNS = [
    "collection_id", "site", "collector_id", "client_id", "type_id", "date_collected", "weight",
    "status", "recorded_at",
]


def feed(changes: DataFrame) -> DataFrame:
    """The change feed with replayed rows removed and ``op`` in upper case."""
    return changes.dropDuplicates(["seq"]).withColumn("op", F.upper(F.col("op")))


def inserted_loads(changes: DataFrame) -> DataFrame:
    """INSERT rows of the feed (one per seq) that name a load id."""
    return feed(changes).where((F.col("op") == "INSERT") & F.col("collection_id").isNotNull())


def site_for(key: str = "collection_id") -> Column:
    """Placement rule: even ids live on site A, odd ids on site B."""
    return F.when(F.pmod(F.col(key), F.lit(2)) == 0, F.lit("A")).otherwise(F.lit("B"))


def as_collection_rows(inserts: DataFrame) -> DataFrame:
    """Shape feed rows as collection rows; site and recorded_at take their defaults."""
    return inserts.select(
        "collection_id",
        site_for().alias("site"),
        *LOAD_COLUMNS,
        F.col("changed_at").alias("recorded_at"),
    )


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``target`` by column name (no conflict check)."""
    return target.select(*target.columns).unionByName(rows.select(*target.columns))


def insert_if_absent(collection: DataFrame, changes: DataFrame) -> DataFrame:
    """Feed inserts whose id is not stored and not inserted earlier in the feed (``ON CONFLICT DO NOTHING``).

    The first candidate per id is picked with one partial aggregate; stored
    ids are removed with an anti join.
    """
    cand = inserted_loads(changes)
    cols = [c for c in cand.columns if c != "collection_id"]
    first = cand.groupBy("collection_id").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("r")).select(
        "collection_id", "r.*"
    )
    return first.join(collection.select("collection_id"), "collection_id", "left_anti")


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column], flag: str | None = None) -> DataFrame:
    """Set ``assignments`` where ``condition`` is true; false or NULL leaves the row as it is."""
    hit = F.coalesce(condition, F.lit(False))
    out = df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})
    return out.withColumn(flag, hit) if flag else out


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_cascade(
    collection: DataFrame, disposal: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete loads matching ``condition`` and every disposal of a deleted load id.

    Returns (remaining collection, remaining disposal, deleted disposals).
    """
    hit = F.coalesce(condition, F.lit(False))
    deleted_ids = collection.where(hit).select("collection_id").distinct()
    remaining_c = collection.where(~hit)
    deleted_d = disposal.join(deleted_ids, "collection_id", "left_semi")
    remaining_d = disposal.join(deleted_ids, "collection_id", "left_anti")
    return remaining_c, remaining_d, deleted_d


def delete_restrict(parent: DataFrame, key: str, candidates: Column, children: list[tuple[DataFrame, str]]) -> DataFrame:
    """Try to delete ``parent`` rows matching ``candidates``; rows still referenced are refused.

    Returns one row per candidate with ``referencing_rows`` and ``deleted``.
    """
    cand = parent.where(F.coalesce(candidates, F.lit(False)))
    refs = None
    for child, col in children:
        c = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(key)).agg(F.count("*").alias("n"))
        refs = c if refs is None else refs.unionByName(c)
    refs = refs.groupBy(key).agg(F.sum("n").alias("n"))
    return cand.join(refs, key, "left").withColumn(
        "referencing_rows", F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    ).withColumn("deleted", F.col("referencing_rows") == 0).drop("n")


def assign_serial(changes: DataFrame) -> DataFrame:
    """Gap-free surrogate ids 1, 2, ... for the feed's inserts in seq order."""
    ins = feed(changes).where(F.col("op") == "INSERT").select("seq", "collection_id")
    return serial_numbers(ins, ["seq"], "serial").select("seq", "collection_id", "serial")


def add_column_default(df: DataFrame, name: str, type_: str, value) -> DataFrame:
    """Add column ``name`` holding ``value`` on every existing row."""
    return df.withColumn(name, F.lit(value).cast(type_))


def current_rows(collection: DataFrame) -> DataFrame:
    """One row per load id: its row last by recorded_at (NULL first), then site."""
    from wasteflow.operators.reports import current_loads

    return current_loads(collection)


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the feed into ``snapshot`` (one row per id); the change with the highest seq wins.

    DELETE removes the key; INSERT or UPDATE sets the key's row to the
    change's values, NULLs included, whether or not it existed. Rows with
    other operations or no id take no effect. Deterministic, so a rerun on
    the same feed yields the same snapshot.
    """
    ch = feed(changes).where(
        F.col("collection_id").isNotNull() & F.col("op").isin("INSERT", "UPDATE", "DELETE")
    )
    last = ch.groupBy("collection_id").agg(
        F.max_by(F.struct("op", *LOAD_COLUMNS), F.col("seq")).alias("r")
    ).select("collection_id", "r.*")
    kept = snapshot.select("collection_id", *LOAD_COLUMNS).join(last.select("collection_id"), "collection_id", "left_anti")
    upserts = last.where(F.col("op") != "DELETE").select("collection_id", *LOAD_COLUMNS)
    return kept.unionByName(upserts)


def transaction_groups(changes: DataFrame, disposal: DataFrame) -> DataFrame:
    """Judge each transaction of the feed: kept only if complete and valid (all or nothing).

    A transaction is kept when every inserted load has a disposal written by
    it, every disposal it wrote names a load it inserted, every INSERT or
    UPDATE row is a valid load, every DELETE names a key and every op is
    known. Columns: txn_id, change_rows, disposal_rows, kept.
    """
    ch = feed(changes).where(F.col("txn_id").isNotNull())
    d = disposal.where(F.col("txn_id").isNotNull()).select("txn_id", "collection_id")
    d_keys = d.where(F.col("collection_id").isNotNull()).groupBy("txn_id", "collection_id").agg(
        F.lit(True).alias("has_disposal")
    )
    ins_keys = ch.where((F.col("op") == "INSERT") & F.col("collection_id").isNotNull()).groupBy(
        "txn_id", "collection_id"
    ).agg(F.lit(True).alias("inserted"))
    valid_load = (
        F.col("collection_id").isNotNull() & F.col("collector_id").isNotNull() & F.col("client_id").isNotNull()
        & F.col("type_id").isNotNull() & F.col("date_collected").isNotNull()
        & F.coalesce(F.col("weight") > 0, F.lit(False))
    )
    row_ok = (
        F.when(F.col("op") == "INSERT", valid_load & F.coalesce(F.col("has_disposal"), F.lit(False)))
        .when(F.col("op") == "UPDATE", valid_load)
        .when(F.col("op") == "DELETE", F.col("collection_id").isNotNull())
        .otherwise(F.lit(False))
    )
    per_change = (
        ch.join(d_keys, ["txn_id", "collection_id"], "left")
        .groupBy("txn_id")
        .agg(F.count("*").alias("change_rows"), F.bool_and(row_ok).alias("changes_ok"))
    )
    per_disposal = (
        d.join(ins_keys, ["txn_id", "collection_id"], "left")
        .groupBy("txn_id")
        .agg(
            F.count("*").alias("disposal_rows"),
            F.bool_and(F.coalesce(F.col("inserted"), F.lit(False))).alias("disposals_ok"),
        )
    )
    return per_change.join(per_disposal, "txn_id", "left").select(
        "txn_id",
        "change_rows",
        F.coalesce("disposal_rows", F.lit(0)).cast("bigint").alias("disposal_rows"),
        (F.col("changes_ok") & F.coalesce(F.col("disposals_ok"), F.lit(True))).alias("kept"),
    )
