"""Data-quality checks: row rules, keys, references and reconciliation.

Parquet tables cannot carry constraints, so the constraints of the service's
schema are evaluated as jobs that return the violating rows or counts. A
CHECK whose condition is NULL passes (as in SQL); NOT NULL rules fail on NULL.
All rules of a table are evaluated in one projection, so one scan answers
them all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.columns import checked_broadcast
from wasteflow.sources.snapshots import stored

# Broken keys that are sent to all executors; a table of so many takes about 100 MB.
MAX_BROKEN_KEYS = 4_000_000


@dataclass(frozen=True)
class Rule:
    """A named row rule over SQL text.

    ``kind`` 'not_null': ``condition`` is a column name and the rule fails on
    NULL. ``kind`` 'check': ``condition`` is a boolean SQL expression and the
    rule fails only when it is false.
    """

    name: str
    condition: str
    kind: str = "check"

    def fails(self) -> Column:
        if self.kind == "not_null":
            return F.col(self.condition).isNull()
        return F.coalesce(~F.expr(self.condition), F.lit(False))


def not_null(name: str, col: str) -> Rule:
    return Rule(name, col, "not_null")


def check(name: str, condition: str) -> Rule:
    return Rule(name, condition, "check")


def _in_list(col: str, values: list[str]) -> str:
    return f"{col} IN (" + ", ".join(f"'{v}'" for v in values) + ")"


# Allowed values, compared exactly (case and blanks matter).
COLLECTION_STATUSES = ["SCHEDULED", "PENDING", "COMPLETED", "CANCELLED"]
DISPOSAL_STATUSES = ["Pending", "Processing", "Completed", "Failed"]
DISPOSAL_METHODS = ["LANDFILL", "RECYCLING", "COMPOST", "INCINERATION"]

COLLECTION_RULES = [
    not_null("nn_collector", "collector_id"),
    not_null("nn_client", "client_id"),
    not_null("nn_type", "type_id"),
    not_null("nn_date", "date_collected"),
    not_null("nn_weight", "weight"),
    check("weight_positive", "weight > 0"),
    check("status_allowed", _in_list("status", COLLECTION_STATUSES)),
]

DISPOSAL_RULES = [
    not_null("nn_collection", "collection_id"),
    not_null("nn_plant", "plant_id"),
    check("status_allowed", _in_list("status", DISPOSAL_STATUSES)),
    check("method_allowed", _in_list("method", DISPOSAL_METHODS)),
    not_null("facility_present", "facility"),
]


def failed_rules(rules: list[Rule]) -> Column:
    """Sorted array of the names of the rules a row breaks (empty when it passes)."""
    names = [F.when(r.fails(), F.lit(r.name)) for r in rules]
    return F.array_sort(F.array_compact(F.array(*names)))


def split_by_rules(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with a ``failed`` array column)."""
    tagged = df.withColumn("failed", failed_rules(rules))
    passing = tagged.where(F.size("failed") == 0).drop("failed")
    failing = tagged.where(F.size("failed") > 0)
    return passing, failing


def check_rows(collection: DataFrame, disposal: DataFrame) -> DataFrame:
    """Every load and disposal row breaking a row rule, with the sorted rule names."""
    _, bad_c = split_by_rules(collection, COLLECTION_RULES)
    _, bad_d = split_by_rules(disposal, DISPOSAL_RULES)
    return bad_c.select(
        F.lit("collection").alias("table_name"), F.col("collection_id").alias("row_id"), "failed"
    ).unionByName(
        bad_d.select(F.lit("disposal").alias("table_name"), F.col("disposal_id").alias("row_id"), "failed")
    )


@dataclass(frozen=True)
class Key:
    table: str
    column: str
    primary: bool = False


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    child_col: str
    parent: str
    parent_col: str


CORE_KEYS = [
    Key("collector", "collector_id", True),
    Key("client", "client_id", True),
    Key("waste_type", "type_id", True),
    Key("processing_plant", "plant_id", True),
    Key("collection", "collection_id", True),
    Key("disposal", "disposal_id", True),
    Key("payment", "transaction_id", True),
    Key("collector", "vehicle_no"),
    Key("waste_type", "type_name"),
]

CORE_FOREIGN_KEYS = [
    ForeignKey("collection_collector", "collection", "collector_id", "collector", "collector_id"),
    ForeignKey("collection_client", "collection", "client_id", "client", "client_id"),
    ForeignKey("collection_type", "collection", "type_id", "waste_type", "type_id"),
    ForeignKey("disposal_collection", "disposal", "collection_id", "collection", "collection_id"),
    ForeignKey("disposal_plant", "disposal", "plant_id", "processing_plant", "plant_id"),
    ForeignKey("payment_client", "payment", "client_id", "client", "client_id"),
]


def key_collisions(df: DataFrame, column: str, primary: bool) -> DataFrame:
    """Values of ``column`` stored more than once (and the NULL group for a primary key).

    Columns: value (the key as stored), occurrences. One partial aggregate per
    key, so a hot value is counted map-side.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("occurrences"))
    bad = F.col("occurrences") > 1
    cond = (bad & F.col(column).isNotNull()) | F.col(column).isNull() if primary else bad & F.col(column).isNotNull()
    return counts.where(cond).select(F.col(column).alias("value"), "occurrences")


def check_unique(tables: dict[str, DataFrame], keys: list[Key] = CORE_KEYS) -> DataFrame:
    """Key values stored more than once, and NULL primary keys, for every declared key."""
    out = None
    for k in keys:
        part = key_collisions(tables[k.table], k.column, k.primary).select(
            F.lit(k.table).alias("table_name"),
            F.lit(k.column).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            "occurrences",
        )
        out = part if out is None else out.unionByName(part)
    return out


def missing_parents(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-NULL child key values with no parent row, with the number of child rows carrying each."""
    counts = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(child_col)
        .agg(F.count("*").alias("child_rows"))
    )
    parents = parent.select(F.col(parent_col).alias(child_col))
    return counts.join(parents, child_col, "left_anti").select(
        F.col(child_col).alias("missing_key"), "child_rows"
    )


def check_foreign_key(tables: dict[str, DataFrame], fks: list[ForeignKey] = CORE_FOREIGN_KEYS) -> DataFrame:
    """For each reference, the child key values that have no parent row."""
    out = None
    for fk in fks:
        part = missing_parents(tables[fk.child], fk.child_col, tables[fk.parent], fk.parent_col).select(
            F.lit(fk.name).alias("fk_name"), F.col("missing_key").cast("bigint"), "child_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


CONSTRAINT_CHECKS = [
    ("collection_weight_check", "collection", "weight > 0"),
    ("waste_type_cost_check", "waste_type", "unit_cost >= 0"),
    ("plant_capacity_check", "processing_plant", "capacity > 0"),
    ("disposal_status_check", "disposal", _in_list("status", DISPOSAL_STATUSES)),
    ("disposal_method_check", "disposal", _in_list("method", DISPOSAL_METHODS)),
    ("disposal_facility_check", "disposal", "facility IS NOT NULL"),
]

CONSTRAINT_KEYS = [
    ("collection_pk", Key("collection", "collection_id", True)),
    ("disposal_pk", Key("disposal", "disposal_id", True)),
    ("collector_pk", Key("collector", "collector_id", True)),
    ("waste_type_pk", Key("waste_type", "type_id", True)),
    ("plant_pk", Key("processing_plant", "plant_id", True)),
    ("collector_vehicle_unique", Key("collector", "vehicle_no")),
    ("waste_type_name_unique", Key("waste_type", "type_name")),
]

CONSTRAINT_FKS = [
    ("collection_collector_fk", CORE_FOREIGN_KEYS[0]),
    ("collection_client_fk", CORE_FOREIGN_KEYS[1]),
    ("collection_type_fk", CORE_FOREIGN_KEYS[2]),
    ("disposal_collection_fk", CORE_FOREIGN_KEYS[3]),
    ("disposal_plant_fk", CORE_FOREIGN_KEYS[4]),
]


def constraint_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One line per declared constraint with its kind and number of violating stored rows."""
    parts = []
    for name, key in CONSTRAINT_KEYS:
        v = key_collisions(tables[key.table], key.column, key.primary).agg(F.sum("occurrences").alias("v"))
        kind = "PRIMARY KEY" if key.primary else "UNIQUE"
        parts.append(v.select(F.lit(name).alias("name"), F.lit(key.table).alias("table_name"),
                              F.lit(kind).alias("kind"), "v"))
    for name, fk in CONSTRAINT_FKS:
        v = missing_parents(tables[fk.child], fk.child_col, tables[fk.parent], fk.parent_col).agg(
            F.sum("child_rows").alias("v")
        )
        parts.append(v.select(F.lit(name).alias("name"), F.lit(fk.child).alias("table_name"),
                              F.lit("FOREIGN KEY").alias("kind"), "v"))
    by_table: dict[str, list] = {}
    for name, table, cond in CONSTRAINT_CHECKS:
        by_table.setdefault(table, []).append((name, cond))
    for table, checks in by_table.items():
        agg = tables[table].agg(
            *[F.count_if(check(name, cond).fails()).alias(name) for name, cond in checks]
        )
        stack = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
        parts.append(
            agg.selectExpr(f"stack({len(checks)}, {stack}) as (name, v)").select(
                "name", F.lit(table).alias("table_name"), F.lit("CHECK").alias("kind"), "v"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("name", "table_name", "kind", F.coalesce("v", F.lit(0)).cast("bigint").alias("violations"))


def reconcile_pairs(collection: DataFrame, disposal: DataFrame) -> DataFrame:
    """Loads without disposal, disposals without load, matched loads and extra disposals.

    Load ids and per-id disposal counts meet in one full outer join; NULL
    disposal keys never match and count as disposals without a load.
    """
    loads = collection.where(F.col("collection_id").isNotNull()).groupBy("collection_id").agg(
        F.lit(True).alias("is_load")
    )
    disp = disposal.groupBy("collection_id").agg(F.count("*").alias("n"))
    j = loads.join(disp, loads["collection_id"] == disp["collection_id"], "full_outer")
    is_load = F.coalesce(F.col("is_load"), F.lit(False))
    n = F.coalesce(F.col("n"), F.lit(0))
    return j.agg(
        F.count_if(is_load & (n == 0)).alias("loads_without_disposal"),
        F.sum(F.when(~is_load, n).otherwise(0)).cast("bigint").alias("disposals_without_load"),
        F.count_if(is_load & (n > 0)).alias("matched_loads"),
        F.sum(F.when(is_load & (n > 0), n - 1).otherwise(0)).cast("bigint").alias("extra_disposals"),
    )


def purge_orphans(disposal: DataFrame, collection: DataFrame) -> DataFrame:
    """Disposals whose load exists; NULL or unmatched load ids are removed."""
    return disposal.join(collection.select("collection_id"), "collection_id", "left_semi")


# Rules applied when loading the core tables (core_table_load).
LOAD_NOT_NULL = {
    "collector": ["collector_id", "full_name", "zone", "contact", "vehicle_no"],
    "client": ["client_id", "name", "address", "city", "category"],
    "waste_type": ["type_id", "type_name", "disposable", "recyclable", "unit_cost"],
    "processing_plant": ["plant_id", "location", "capacity", "supervisor"],
    "collection": ["collection_id", "collector_id", "client_id", "type_id", "date_collected", "weight"],
    "disposal": ["disposal_id", "collection_id", "plant_id", "date_processed", "output", "status"],
}
LOAD_CHECKS = {
    "collection": [("weight_positive", "weight > 0")],
    "processing_plant": [("capacity_positive", "capacity > 0")],
    "waste_type": [("cost_not_negative", "unit_cost >= 0")],
    "disposal": [("status_allowed", _in_list("status", DISPOSAL_STATUSES))],
}
# (child table, child column, parent table); parents are loaded first.
LOAD_REFERENCES = {
    "collection": [("collector_id", "collector"), ("client_id", "client"), ("type_id", "waste_type")],
    "disposal": [("plant_id", "processing_plant"), ("collection_id", "collection")],
}
LOAD_ORDER = ["collector", "client", "waste_type", "processing_plant", "collection", "disposal"]


def _flagged(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag`` set where ``column`` is one of the distinct ``keys``.

    Broken keys are few as a rule, so they go to the rows and the rows aren't shuffled.
    """
    broken = stored(keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias(flag)))
    return df.join(checked_broadcast(broken, MAX_BROKEN_KEYS), column, "left")


def validate_for_load(
    name: str, df: DataFrame, clean_parents: dict[str, DataFrame], key_of: dict[str, str]
) -> DataFrame:
    """Tag every row of table ``name`` with the rules it fails (``failed``, empty when clean).

    Rules: NOT NULL columns, CHECKs, a first-column key stored more than once
    (every copy fails) and references to the key of a clean parent row.
    """
    key = df.columns[0]
    rules = [not_null(f"nn_{c}", c) for c in LOAD_NOT_NULL[name]]
    rules += [check(n, c) for n, c in LOAD_CHECKS.get(name, [])]
    tagged = _flagged(df, key, key_collisions(df, key, primary=False), "_dup")
    extra = [F.when(F.col("_dup"), F.lit(f"pk_{key}"))]
    for col, parent in LOAD_REFERENCES.get(name, []):
        flag = f"_no_{col}"
        tagged = _flagged(tagged, col, missing_parents(df, col, clean_parents[parent], key_of[parent]), flag)
        extra.append(F.when(F.col(flag), F.lit(f"fk_{col}")))
    names = [F.when(r.fails(), F.lit(r.name)) for r in rules] + extra
    failed = F.array_sort(F.array_compact(F.array(*names)))
    return tagged.withColumn("failed", failed).select(*df.columns, "failed")
