"""Rule jobs: vehicle and plant capacity, daily weight limits and statement audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wasteflow.functions.columns import checked_broadcast
from wasteflow.operators import changes as C
from wasteflow.operators import rules as RU
from wasteflow.operators import statements as ST
from wasteflow.operators.capacity import greedy_admit
from wasteflow.operators.reports import current_loads
from wasteflow.plans.changes import FEED_SQL
from wasteflow.plans.reports import CURRENT_LOADS_SQL
from wasteflow.session import new_output_dir, remove_output
from wasteflow.sources.snapshots import write_snapshot
from wasteflow.sources.tables import Tables


def admit_by_vehicle_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide the feed's new loads in seq order against each collector's daily vehicle capacity.

    Stored loads (current row per id) fill each collector-day first; feed
    loads are then admitted greedily, rejected ones using no capacity.
    """
    t = Tables(spark, data_dir)
    stored = (
        current_loads(t.collection)
        .groupBy("collector_id", "date_collected")
        .agg(F.coalesce(F.sum("weight"), F.lit(0)).alias("stored"))
    )
    incoming = C.feed(t.collection_change).where(
        (F.col("op") == "INSERT") & F.col("collector_id").isNotNull() & F.col("date_collected").isNotNull()
        & (F.col("weight") > 0)
    ).select("seq", "collection_id", "collector_id", "date_collected", "weight")
    cands = incoming.join(stored, ["collector_id", "date_collected"], "left").join(
        t.collector.select("collector_id", "vehicle_capacity"), "collector_id", "left"
    )
    judged = greedy_admit(
        cands,
        ["collector_id", "date_collected"],
        [F.col("seq")],
        F.col("weight"),
        F.col("vehicle_capacity"),
        base=F.coalesce(F.col("stored"), F.lit(0)).cast("decimal(20,2)"),
        inclusive=True,
    )
    return judged.select("seq", "collection_id", "collector_id", "date_collected", "weight", "accepted")


def should_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each proposed insert or update that would push its collector-day over the active limit."""
    t = Tables(spark, data_dir)
    cands = C.feed(t.collection_change).where(F.col("op").isin("INSERT", "UPDATE"))
    return RU.should_alert(current_loads(t.collection), cands, RU.active_limit(t.business_limit))


LIMIT_SQL = (
    "(SELECT MAX(threshold) FROM business_limit "
    "WHERE rule_key = 'MAX_DAILY_WEIGHT_PER_COLLECTOR' AND active = 'Y')"
)

SHOULD_ALERT_SQL = f"""
WITH cur AS ({CURRENT_LOADS_SQL}),
cand AS (SELECT * FROM ({FEED_SQL}) WHERE op IN ('INSERT', 'UPDATE'))
SELECT c.seq, c.collection_id,
  CAST(CASE WHEN {LIMIT_SQL} IS NULL OR c.collector_id IS NULL OR c.date_collected IS NULL OR c.weight IS NULL THEN 0
       WHEN c.weight + COALESCE((SELECT SUM(x.weight) FROM cur x WHERE x.collector_id = c.collector_id
              AND x.date_collected = c.date_collected AND x.collection_id IS DISTINCT FROM c.collection_id), 0)
            > {LIMIT_SQL} THEN 1 ELSE 0 END AS INTEGER) AS alert
FROM cand c
"""


def _limit_decisions(t: Tables, current: DataFrame) -> DataFrame:
    return RU.enforce_daily_limit(current, C.feed(t.collection_change), RU.active_limit(t.business_limit))


def enforce_daily_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed in order under the daily limit, with each change's decision and reason."""
    t = Tables(spark, data_dir)
    return _limit_decisions(t, current_loads(t.collection))


def replay_daily_limit(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Replay the feed onto the current loads under the daily limit and write every result.

    Returns the paths of: decisions (one per change), rejected_changes (with
    their reason), collection (the resulting loads) and audit (one row per
    statement, see ``limit_audit``).
    """
    t = Tables(spark, data_dir)
    base = new_output_dir(spark, "daily_limit_run")
    feed = C.feed(t.collection_change)
    # Every step below starts from the current loads; finding them moves the whole table, so it is done once.
    current = spark.read.parquet(write_snapshot(current_loads(t.collection), f"{base}/current"))
    paths = {"decisions": write_snapshot(_limit_decisions(t, current), f"{base}/decisions")}
    decisions = spark.read.parquet(paths["decisions"])
    paths["rejected_changes"] = write_snapshot(decisions.where(~F.col("accepted")), f"{base}/rejected_changes")
    judged = feed.join(decisions.select("seq", "accepted"), "seq")
    accepted = judged.where("accepted").drop("accepted")
    paths["collection"] = write_snapshot(C.apply_changes(current, accepted), f"{base}/collection")
    paths["audit"] = write_snapshot(ST.limit_audit(current.select("collection_id"), judged), f"{base}/audit")
    remove_output(spark, f"{base}/current")
    return paths


def daily_limit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed onto the current loads under the daily limit; return the resulting loads.

    Also writes the rejected changes with their reason and one audit row per
    statement (see ``replay_daily_limit``).
    """
    return spark.read.parquet(replay_daily_limit(spark, data_dir)["collection"])


def daily_limit_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load counts before and after each statement of the daily-limit replay, with its rejected rows."""
    return spark.read.parquet(replay_daily_limit(spark, data_dir)["audit"])


def capacity_inputs(t: Tables) -> DataFrame:
    """Disposals with a usable weight and a known plant, with the plant's opening capacity.

    See ``disposal_weights``; disposals without a usable weight, or with a NULL
    or unknown plant, are skipped.
    """
    weights = RU.disposal_weights(t.collection)
    plants = checked_broadcast(t.processing_plant.select("plant_id", "capacity"))
    return (
        t.disposal.select("disposal_id", "collection_id", "plant_id", "status", "recorded_at")
        .join(weights, "collection_id")
        .join(plants, "plant_id")
    )


def _ledger(t: Tables) -> DataFrame:
    judged = greedy_admit(
        capacity_inputs(t),
        ["plant_id"],
        [F.col("recorded_at"), F.col("disposal_id")],
        F.col("weight"),
        F.col("capacity"),
        inclusive=False,
    )
    return judged.select(
        "disposal_id", "plant_id", "weight", "accepted",
        (F.col("capacity") - F.col("_used")).cast("decimal(14,2)").alias("remaining"),
        "capacity", "recorded_at", "collection_id", "status",
    )


def capacity_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each disposal in arrival order: accepted by its plant, and the capacity left after it."""
    return _ledger(Tables(spark, data_dir)).select("disposal_id", "plant_id", "weight", "accepted", "remaining")


def plant_capacity_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply stored disposals to plant capacities; write remaining capacities and rejected disposals."""
    t = Tables(spark, data_dir)
    base = new_output_dir(spark, "plant_capacity_run")
    l_path = write_snapshot(_ledger(t), f"{base}/ledger")
    ledger = spark.read.parquet(l_path)
    write_snapshot(ledger.where(~F.col("accepted")), f"{base}/rejected_disposals")
    per_plant = ledger.groupBy("plant_id").agg(
        F.sum(F.when(F.col("accepted"), F.col("weight")).otherwise(0)).alias("_used"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    result = t.processing_plant.join(per_plant, "plant_id", "left").select(
        "plant_id",
        F.col("capacity").cast("decimal(14,2)").alias("opening_capacity"),
        (F.col("capacity") - F.coalesce(F.col("_used"), F.lit(0))).cast("decimal(14,2)").alias("final_capacity"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        "location",
        "supervisor",
    )
    r_path = write_snapshot(result, f"{base}/processing_plant")
    return spark.read.parquet(r_path).select("plant_id", "opening_capacity", "final_capacity", "accepted", "rejected")


def refunded_disposals(disposals: DataFrame, changes: DataFrame) -> DataFrame:
    """``disposals`` with ``deleted_at``: the first time, from ``recorded_at`` on, that the feed deletes their load."""
    deletes = changes.where((F.upper("op") == "DELETE") & F.col("collection_id").isNotNull()).select("collection_id", F.col("changed_at").alias("_at")).distinct()
    times = disposals.withColumn("_at", F.col("recorded_at")).unionByName(deletes.withColumn("_deleted", F.col("_at")), allowMissingColumns=True)
    # Backwards in time, the last deletion met is the first one after the row.
    backwards = Window.partitionBy("collection_id").orderBy(F.desc("_at"), F.desc_nulls_last("_deleted")).rowsBetween(Window.unboundedPreceding, 0)
    met = times.withColumn("deleted_at", F.last("_deleted", ignorenulls=True).over(backwards))
    return met.where("_deleted is null").drop("_at", "_deleted")


def plant_capacity_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge disposals against plant capacities, giving capacity back when a disposal's load is deleted.

    An accepted disposal returns its weight when the feed deletes its load, after
    the disposals recorded at that instant. Also writes the plants with the
    capacity that is left at the end.
    """
    t = Tables(spark, data_dir)
    base = new_output_dir(spark, "plant_capacity_refunds")
    judged = greedy_admit(
        refunded_disposals(capacity_inputs(t), t.collection_change), ["plant_id"], [F.col("recorded_at"), F.col("disposal_id")],
        F.col("weight"), F.col("capacity"), inclusive=False, undone_at=F.col("deleted_at"),
    )
    ledger = judged.select(
        "disposal_id", "plant_id", "weight", "accepted", (F.col("capacity") - F.col("_used")).cast("decimal(14,2)").alias("remaining"),
        F.when(F.col("accepted"), F.col("deleted_at")).alias("refunded_at"),
    )
    ledger = spark.read.parquet(write_snapshot(ledger, f"{base}/ledger"))
    used = ledger.where("accepted and refunded_at is null").groupBy("plant_id").agg(F.sum("weight").alias("_used"))
    left = (F.col("capacity") - F.coalesce("_used", F.lit(0))).cast("decimal(14,2)")
    write_snapshot(t.processing_plant.join(used, "plant_id", "left").withColumn("capacity", left).drop("_used"), f"{base}/processing_plant")
    return ledger


def load_rules() -> dict[str, Column]:
    """What a change must meet to be stored as a load, by constraint name."""
    filled = ("collection_id", "collector_id", "client_id", "type_id", "date_collected", "weight")
    return {
        **{f"nn_{c}": F.col(c).isNotNull() for c in filled},
        "weight_positive": F.col("weight") > 0,
        "status_allowed": F.col("status").isNull() | F.col("status").isin("SCHEDULED", "PENDING", "COMPLETED", "CANCELLED"),
        **{f"fk_{c}": F.col(f"{c}_known") for c in ("collector_id", "client_id", "type_id")},
    }


def replay_statements(spark: SparkSession, data_dir: str, strict: bool = False) -> dict[str, str]:
    """Replay the feed so that a change that breaks a constraint undoes its whole statement, and write every result.

    Returns the paths of: statements (one row each), collection (the resulting
    loads) and aborted_changes (all rows of aborted statements, with the ``rule``
    that a row breaks). With ``strict`` the first violation raises
    ``StatementError`` instead, and nothing is written.
    """
    t = Tables(spark, data_dir)
    current = current_loads(t.collection)
    start = current.select("collection_id")
    feed = ST.known_in(C.feed(t.collection_change), collector_id=t.collector, client_id=t.client, type_id=t.waste_type)
    replayed = ST.strict_replay(start, feed, load_rules())
    if strict:
        ST.raise_first(replayed)
    base = new_output_dir(spark, "strict_statement_replay")
    changes = replayed.select(*t.collection_change.columns, "rule", "applied", "effective")
    return {
        "statements": write_snapshot(ST.statement_results(start, replayed), f"{base}/statements"),
        "collection": write_snapshot(C.apply_changes(current, changes.where("effective")), f"{base}/collection"),
        "aborted_changes": write_snapshot(changes.where("not applied").drop("applied", "effective"), f"{base}/aborted_changes"),
    }


def strict_statement_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which statements of the feed apply when each is undone as a whole by a row that breaks a constraint."""
    return spark.read.parquet(replay_statements(spark, data_dir)["statements"])


def audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per statement of the change feed with load counts before and after."""
    t = Tables(spark, data_dir)
    start = t.collection.where(F.col("collection_id").isNotNull()).select("collection_id").distinct()
    return RU.audit_totals(start, C.feed(t.collection_change))


def guarded_collection_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit stored loads in arrival order: invalid, rejected (vehicle overfilled that day) or accepted.

    Writes the accepted loads as the new collection table and the others
    with their decision; returns one decision per load id.
    """
    t = Tables(spark, data_dir)
    cols = [c for c in t.collection.columns if c != "collection_id"]
    # Arrival order: recorded_at (NULL last), then site; the other columns only
    # break ties between rows that share both.
    ties = ["collector_id", "client_id", "type_id", "date_collected", "weight", "status"]
    arrival = F.struct(F.col("recorded_at").isNull(), "recorded_at", "site", *ties)
    first = (
        t.collection.groupBy("collection_id")
        .agg(F.min_by(F.struct(*cols), arrival).alias("r"))
        .select("collection_id", "r.*")
    )
    known = (
        first.join(t.collector.select("collector_id", "vehicle_capacity", F.lit(True).alias("_k1")), "collector_id", "left")
        .join(t.client.select("client_id", F.lit(True).alias("_k2")), "client_id", "left")
        .join(checked_broadcast(t.waste_type.select("type_id", F.lit(True).alias("_k3"))), "type_id", "left")
    )
    valid = (
        F.col("collector_id").isNotNull() & F.col("client_id").isNotNull() & F.col("type_id").isNotNull()
        & F.col("date_collected").isNotNull() & F.coalesce(F.col("weight") > 0, F.lit(False))
        & F.col("_k1").isNotNull() & F.col("_k2").isNotNull() & F.col("_k3").isNotNull()
    )
    tagged = known.withColumn("_valid", valid)
    invalid = tagged.where(~F.col("_valid")).withColumn("decision", F.lit("invalid"))
    judged = greedy_admit(
        tagged.where(F.col("_valid")),
        ["collector_id", "date_collected"],
        [F.col("recorded_at").isNull(), F.col("recorded_at"), F.col("collection_id")],
        F.col("weight"),
        F.col("vehicle_capacity"),
        inclusive=True,
    ).withColumn("decision", F.when(F.col("accepted"), "accepted").otherwise("rejected")).drop("accepted", "_used")
    out_cols = ["collection_id", *cols, "decision"]
    decided = invalid.select(*out_cols).unionByName(judged.select(*out_cols))
    base = new_output_dir(spark, "guarded_collection_ingest")
    path = write_snapshot(decided, f"{base}/decisions")
    written = spark.read.parquet(path)
    write_snapshot(written.where(F.col("decision") == "accepted").drop("decision"), f"{base}/collection")
    write_snapshot(written.where(F.col("decision") != "accepted"), f"{base}/refused")
    return written.select("collection_id", "site", "weight", "decision")


# Reference SQL (DuckDB). The greedy rules are written as recursive walks
# that visit each group's rows one at a time, carrying the capacity used.

_DISPOSAL_WEIGHT_SQL = """
SELECT collection_id, MAX(weight) AS weight FROM collection
GROUP BY collection_id HAVING COUNT(DISTINCT weight) = 1 AND MAX(weight) > 0
"""

CAPACITY_LEDGER_SQL = f"""
WITH RECURSIVE w AS ({_DISPOSAL_WEIGHT_SQL}),
d AS (
  SELECT d.disposal_id, d.plant_id, w.weight, p.capacity,
         ROW_NUMBER() OVER (PARTITION BY d.plant_id ORDER BY d.recorded_at, d.disposal_id) AS rn
  FROM disposal d JOIN w ON w.collection_id = d.collection_id JOIN processing_plant p ON p.plant_id = d.plant_id),
walk(plant_id, rn, disposal_id, accepted, remaining) AS (
  SELECT plant_id, 0, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(capacity AS DECIMAL(38,2))
  FROM processing_plant
  UNION ALL
  SELECT d.plant_id, d.rn, d.disposal_id, w.remaining - d.weight > 0,
         CAST(CASE WHEN w.remaining - d.weight > 0 THEN w.remaining - d.weight ELSE w.remaining END AS DECIMAL(38,2))
  FROM walk w JOIN d ON d.plant_id = w.plant_id AND d.rn = w.rn + 1)
SELECT d.disposal_id, d.plant_id, d.weight, walk.accepted, CAST(walk.remaining AS DECIMAL(14,2)) AS remaining
FROM walk JOIN d ON d.disposal_id = walk.disposal_id
"""

PLANT_CAPACITY_RUN_SQL = f"""
WITH ledger AS ({CAPACITY_LEDGER_SQL})
SELECT p.plant_id, CAST(p.capacity AS DECIMAL(14,2)) AS opening_capacity,
       CAST(p.capacity - COALESCE(SUM(l.weight) FILTER (WHERE l.accepted), 0) AS DECIMAL(14,2)) AS final_capacity,
       COUNT(l.disposal_id) FILTER (WHERE l.accepted) AS accepted,
       COUNT(l.disposal_id) FILTER (WHERE NOT l.accepted) AS rejected
FROM processing_plant p LEFT JOIN ledger l ON l.plant_id = p.plant_id
GROUP BY p.plant_id, p.capacity
"""

STREAM_PLANT_CAPACITY_SQL = f"SELECT disposal_id, plant_id, accepted, remaining FROM ({CAPACITY_LEDGER_SQL})"


def _greedy_walk_sql(inputs: str) -> str:
    """Greedy admission over ``inputs`` (grp_a, grp_b, rn, row_id, weight, cap, base); accept when used + weight <= cap."""
    return f"""
walk(grp_a, grp_b, rn, row_id, used, accepted) AS (
  SELECT grp_a, grp_b, 0, CAST(NULL AS BIGINT), CAST(MIN(base) AS DECIMAL(38,2)), CAST(NULL AS BOOLEAN)
  FROM ({inputs}) GROUP BY grp_a, grp_b
  UNION ALL
  SELECT i.grp_a, i.grp_b, i.rn, i.row_id,
         CAST(CASE WHEN i.cap IS NULL OR w.used + i.weight <= i.cap THEN w.used + i.weight ELSE w.used END AS DECIMAL(38,2)),
         i.cap IS NULL OR w.used + i.weight <= i.cap
  FROM walk w JOIN ({inputs}) i ON i.grp_a = w.grp_a AND i.grp_b = w.grp_b AND i.rn = w.rn + 1)
"""


_ADMIT_INPUTS_SQL = f"""
SELECT f.collector_id AS grp_a, f.date_collected AS grp_b, f.seq AS row_id, f.weight, c.vehicle_capacity AS cap,
       COALESCE(st.s, 0) AS base,
       ROW_NUMBER() OVER (PARTITION BY f.collector_id, f.date_collected ORDER BY f.seq) AS rn
FROM ({FEED_SQL}) f
LEFT JOIN collector c ON c.collector_id = f.collector_id
LEFT JOIN (SELECT collector_id, date_collected, SUM(weight) AS s FROM ({CURRENT_LOADS_SQL}) cur
           GROUP BY collector_id, date_collected) st
  ON st.collector_id = f.collector_id AND st.date_collected = f.date_collected
WHERE f.op = 'INSERT' AND f.collector_id IS NOT NULL AND f.date_collected IS NOT NULL AND f.weight > 0
"""

ADMIT_BY_VEHICLE_CAPACITY_SQL = f"""
WITH RECURSIVE {_greedy_walk_sql(_ADMIT_INPUTS_SQL)}
SELECT f.seq, f.collection_id, f.collector_id, f.date_collected, f.weight, walk.accepted
FROM walk JOIN ({FEED_SQL}) f ON f.seq = walk.row_id
WHERE walk.rn > 0
"""

_TAIL_SQL = ", ".join(
    f"{c} NULLS FIRST" for c in ["weight", "status", "collector_id", "client_id", "type_id", "date_collected"]
)

_INGEST_FIRST_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY recorded_at NULLS LAST, site, collector_id NULLS FIRST, client_id NULLS FIRST,
                               type_id NULLS FIRST, date_collected NULLS FIRST, weight NULLS FIRST, status NULLS FIRST) AS k
  FROM collection) WHERE k = 1
"""

_INGEST_VALID_SQL = f"""
SELECT f.*, co.vehicle_capacity AS cap FROM ({_INGEST_FIRST_SQL}) f
JOIN collector co ON co.collector_id = f.collector_id
WHERE f.client_id IN (SELECT client_id FROM client) AND f.type_id IN (SELECT type_id FROM waste_type)
  AND f.date_collected IS NOT NULL AND f.weight > 0
"""

_INGEST_INPUTS_SQL = f"""
SELECT collector_id AS grp_a, date_collected AS grp_b, collection_id AS row_id, weight, cap, 0 AS base,
       ROW_NUMBER() OVER (PARTITION BY collector_id, date_collected
                          ORDER BY recorded_at NULLS LAST, collection_id) AS rn
FROM ({_INGEST_VALID_SQL})
"""

GUARDED_COLLECTION_INGEST_SQL = f"""
WITH RECURSIVE {_greedy_walk_sql(_INGEST_INPUTS_SQL)}
SELECT f.collection_id, f.site, f.weight,
       CASE WHEN walk.row_id IS NULL THEN 'invalid' WHEN walk.accepted THEN 'accepted' ELSE 'rejected' END AS decision
FROM ({_INGEST_FIRST_SQL}) f LEFT JOIN (SELECT * FROM walk WHERE rn > 0) walk ON walk.row_id = f.collection_id
"""

_STREAM_FIRST_SQL = f"""
SELECT * EXCLUDE (k) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY collection_id ORDER BY recorded_at, site, {_TAIL_SQL}) AS k
  FROM collection
  WHERE recorded_at IS NOT NULL AND collector_id IS NOT NULL AND date_collected IS NOT NULL AND weight > 0)
WHERE k = 1
"""

_STREAM_INPUTS_SQL = f"""
SELECT f.collector_id AS grp_a, f.date_collected AS grp_b, f.collection_id AS row_id, f.weight,
       co.vehicle_capacity AS cap, 0 AS base,
       ROW_NUMBER() OVER (PARTITION BY f.collector_id, f.date_collected ORDER BY f.recorded_at, f.collection_id) AS rn
FROM ({_STREAM_FIRST_SQL}) f LEFT JOIN collector co ON co.collector_id = f.collector_id
"""

STREAM_VEHICLE_ADMISSION_SQL = f"""
WITH RECURSIVE {_greedy_walk_sql(_STREAM_INPUTS_SQL)}
SELECT f.collection_id, f.collector_id, f.date_collected, f.weight, walk.accepted
FROM walk JOIN ({_STREAM_FIRST_SQL}) f ON f.collection_id = walk.row_id
WHERE walk.rn > 0
"""

AUDIT_TOTALS_SQL = f"""
WITH f AS ({FEED_SQL}),
st AS (SELECT statement_id, MIN(seq) AS stmt_seq, arg_min(op, seq) AS operation FROM f GROUP BY statement_id),
start AS (SELECT DISTINCT collection_id FROM collection WHERE collection_id IS NOT NULL),
r AS (SELECT f.*, st.stmt_seq, s.collection_id IS NOT NULL AS in_start
      FROM f JOIN st USING (statement_id) LEFT JOIN start s ON s.collection_id = f.collection_id
      WHERE f.collection_id IS NOT NULL),
p AS (SELECT *, COALESCE(last_value(CASE WHEN op IN ('INSERT', 'DELETE') THEN op = 'INSERT' END IGNORE NULLS)
                  OVER (PARTITION BY collection_id ORDER BY stmt_seq, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), in_start) AS present
      FROM r),
e AS (SELECT statement_id,
             SUM(CASE WHEN (op = 'INSERT' AND NOT present) OR (op IN ('UPDATE', 'DELETE') AND present) THEN 1 ELSE 0 END) AS affected,
             SUM(CASE WHEN op = 'INSERT' AND NOT present THEN 1 WHEN op = 'DELETE' AND present THEN -1 ELSE 0 END) AS delta
      FROM p GROUP BY statement_id),
c AS (SELECT st.statement_id, st.operation, st.stmt_seq, COALESCE(e.affected, 0) AS affected,
             COALESCE(e.delta, 0) AS delta,
             (SELECT COUNT(*) FROM start) + SUM(COALESCE(e.delta, 0)) OVER (ORDER BY st.stmt_seq ROWS UNBOUNDED PRECEDING) AS after
      FROM st LEFT JOIN e USING (statement_id))
SELECT statement_id, operation, CAST(affected AS BIGINT) AS rows_affected,
       CAST(CASE WHEN stmt_seq = (SELECT MIN(stmt_seq) FROM st) THEN NULL ELSE after - delta END AS BIGINT) AS count_before,
       CAST(after AS BIGINT) AS count_after
FROM c
"""

STREAM_CHANGE_AUDIT_SQL = AUDIT_TOTALS_SQL
