"""Hierarchy and inference jobs over hier_edge and triple."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.functions.columns import checked_broadcast
from wasteflow.operators import graph as G
from wasteflow.session import new_output_dir
from wasteflow.sources.snapshots import write_snapshot
from wasteflow.sources.tables import Tables


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node reached from a root of each hierarchy, with its root, depth and path."""
    t = Tables(spark, data_dir)
    return G.hierarchy_paths(t.hier_edge)


# Paths from the roots of each tree (reference SQL; depth guard only stops a runaway cycle).
PATHS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT tree, parent_id, child_id FROM hier_edge),
walk(tree, node, root, depth, path) AS (
  SELECT DISTINCT tree, child_id, child_id, 0, [child_id] FROM e WHERE parent_id IS NULL
  UNION ALL
  SELECT w.tree, e.child_id, w.root, w.depth + 1, list_append(w.path, e.child_id)
  FROM walk w JOIN e ON e.tree = w.tree AND e.parent_id = w.node
  WHERE w.depth < 1000)
SELECT tree, node, root, CAST(depth AS INTEGER) AS depth, path FROM walk
"""

HIERARCHY_PATHS_SQL = PATHS_SQL


def hierarchy_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hierarchy: reachable path rows, maximum depth and distinct roots."""
    t = Tables(spark, data_dir)
    return G.hierarchy_stats(G.hierarchy_paths(t.hier_edge))


HIERARCHY_STATS_SQL = f"""
SELECT tree, COUNT(*) AS path_rows, CAST(MAX(depth) AS INTEGER) AS max_depth, COUNT(DISTINCT root) AS roots
FROM ({PATHS_SQL}) GROUP BY tree
"""


def _type_facts(t: Tables) -> DataFrame:
    """Direct facts per waste type name: loads and summed weight (loads aggregated per type first)."""
    per_type = t.collection.groupBy("type_id").agg(F.count("*").alias("loads"), F.sum("weight").alias("weight"))
    return (
        per_type.join(checked_broadcast(t.waste_type.select("type_id", "type_name")), "type_id")
        .groupBy(F.col("type_name").alias("node"))
        .agg(F.sum("loads").alias("loads"), F.sum("weight").alias("weight"))
    )


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category path: loads and weight of the waste type named by the node itself."""
    t = Tables(spark, data_dir)
    paths = G.hierarchy_paths(t.hier_edge, trees=["category"])
    return paths.join(_type_facts(t), "node", "left").select(
        "node",
        G.path_text().alias("path"),
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
        F.coalesce("weight", F.lit(0)).cast("decimal(20,2)").alias("weight"),
    )


TYPE_FACTS_SQL = """
SELECT w.type_name AS node, COUNT(*) AS loads, SUM(c.weight) AS weight
FROM collection c JOIN waste_type w ON c.type_id = w.type_id GROUP BY w.type_name
"""

HIERARCHY_TOTALS_SQL = f"""
SELECT p.node, array_to_string(p.path, ' -> ') AS path, COALESCE(f.loads, 0) AS loads,
       CAST(COALESCE(f.weight, 0) AS DECIMAL(20,2)) AS weight
FROM ({PATHS_SQL}) p LEFT JOIN ({TYPE_FACTS_SQL}) f ON f.node = p.node
WHERE p.tree = 'category'
"""


def category_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category path: loads and weight of the node's whole subtree (each node once)."""
    t = Tables(spark, data_dir)
    paths = G.hierarchy_paths(t.hier_edge, trees=["category"])
    rolled = G.node_totals_rollup(paths, _type_facts(t))
    return rolled.select(
        "node", "root", "depth", G.path_text().alias("path"),
        F.col("team_loads").alias("loads"), F.col("team_weight").alias("weight"),
    )


def _rollup_sql(tree: str, facts_sql: str) -> str:
    return f"""
WITH p AS (SELECT * FROM ({PATHS_SQL}) WHERE tree = '{tree}'),
f AS ({facts_sql}),
pairs AS (SELECT DISTINCT UNNEST(path) AS ancestor, node AS descendant FROM p),
sub AS (SELECT ancestor AS node, SUM(f.loads) AS loads, SUM(f.weight) AS weight
        FROM pairs JOIN f ON f.node = pairs.descendant GROUP BY ancestor)
SELECT p.node, p.root, p.depth, array_to_string(p.path, ' -> ') AS path,
       COALESCE(f.loads, 0) AS direct_loads, CAST(COALESCE(f.weight, 0) AS DECIMAL(20,2)) AS direct_weight,
       COALESCE(sub.loads, 0) AS team_loads, CAST(COALESCE(sub.weight, 0) AS DECIMAL(20,2)) AS team_weight
FROM p LEFT JOIN f ON f.node = p.node LEFT JOIN sub ON sub.node = p.node
"""


CATEGORY_ROLLUP_REPORT_SQL = f"""
SELECT node, root, depth, path, team_loads AS loads, team_weight AS weight
FROM ({_rollup_sql('category', TYPE_FACTS_SQL)})
"""


def team_rollup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team member path: direct and whole-team loads and weight (each collector once)."""
    t = Tables(spark, data_dir)
    paths = G.hierarchy_paths(t.hier_edge, trees=["team"])
    facts = (
        t.collection.where(F.col("collector_id").isNotNull())
        .groupBy("collector_id")
        .agg(F.count("*").alias("loads"), F.sum("weight").alias("weight"))
        .select(F.col("collector_id").cast("string").alias("node"), "loads", "weight")
    )
    rolled = G.node_totals_rollup(paths, facts)
    return rolled.select(
        "node", "root", "depth", G.path_text().alias("path"),
        "direct_loads", "direct_weight", "team_loads", "team_weight",
    )


TEAM_ROLLUP_REPORT_SQL = _rollup_sql(
    "team",
    "SELECT CAST(collector_id AS VARCHAR) AS node, COUNT(*) AS loads, SUM(weight) AS weight "
    "FROM collection WHERE collector_id IS NOT NULL GROUP BY collector_id",
)


def infer_chains(spark: SparkSession, data_dir: str, max_len: int = 5) -> DataFrame:
    """Every isA chain of 1 to 5 edges with the loads of its subject type."""
    t = Tables(spark, data_dir)
    chains = G.infer_chains(G.isa_edges(t.triple), max_len)
    loads = _type_facts(t).select(F.col("node").alias("subject"), "loads")
    return chains.join(loads, "subject", "left").select(
        "subject", "first_object", "last_object", "length", "chain",
        F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"),
    )


ISA_EDGES_SQL = "SELECT DISTINCT s, o FROM triple WHERE p = 'isA' AND s IS NOT NULL AND o IS NOT NULL"

INFER_CHAINS_SQL = f"""
WITH RECURSIVE e AS ({ISA_EDGES_SQL}),
walk(subject, first_object, last_object, length, nodes) AS (
  SELECT s, o, o, 1, [s, o] FROM e
  UNION ALL
  SELECT w.subject, w.first_object, e.o, w.length + 1, list_append(w.nodes, e.o)
  FROM walk w JOIN e ON e.s = w.last_object WHERE w.length < 5)
SELECT w.subject, w.first_object, w.last_object, CAST(w.length AS INTEGER) AS length,
       array_to_string(w.nodes, ' → ') AS chain, COALESCE(f.loads, 0) AS loads
FROM walk w LEFT JOIN ({TYPE_FACTS_SQL}) f ON f.node = w.subject
"""


def inference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects and inferred types, longest chain and chain count, with no depth cap."""
    t = Tables(spark, data_dir)
    return G.inference_stats(G.isa_edges(t.triple))


INFERENCE_STATS_SQL = f"""
WITH RECURSIVE e AS ({ISA_EDGES_SQL}),
walk(subject, last_object, length) AS (
  SELECT s, o, 1 FROM e
  UNION ALL
  SELECT w.subject, e.o, w.length + 1 FROM walk w JOIN e ON e.s = w.last_object WHERE w.length < 1000)
SELECT COUNT(DISTINCT subject) AS subjects, COUNT(DISTINCT last_object) AS inferred_types,
       CAST(MAX(length) AS INTEGER) AS max_length, COUNT(*) AS chains
FROM walk
"""


def _labels(t: Tables, max_len: int = 5) -> DataFrame:
    types = t.waste_type.select("type_id", "type_name")
    reach = G.reachable_within(
        G.isa_edges(t.triple), types.select(F.col("type_name").alias("start")), max_len
    )
    return types.join(reach.withColumnRenamed("start", "type_name"), "type_name").select(
        "type_id", "type_name", F.col("node").alias("category"), "min_length"
    )


def type_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each waste type with every category reachable by 1 to 5 isA edges and the fewest edges."""
    return _labels(Tables(spark, data_dir))


TYPE_CATEGORY_LABELS_SQL = f"""
WITH RECURSIVE e AS ({ISA_EDGES_SQL}),
walk(start, node, length) AS (
  SELECT s, o, 1 FROM e
  UNION ALL
  SELECT w.start, e.o, w.length + 1 FROM walk w JOIN e ON e.s = w.node WHERE w.length < 5)
SELECT w.type_id, w.type_name, walk.node AS category, CAST(MIN(walk.length) AS INTEGER) AS min_length
FROM waste_type w JOIN walk ON walk.start = w.type_name
GROUP BY w.type_id, w.type_name, walk.node
"""


def type_inference_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach every inferred category to each stored load of a known type; write the labelled loads.

    Categories are gathered per waste type (a table bounded by the fixed
    type list, broadcast after a size check) and joined to the loads.
    """
    t = Tables(spark, data_dir)
    per_type = _labels(t).groupBy("type_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    types = t.waste_type.select("type_id", "type_name").join(per_type, "type_id", "left").select(
        "type_id", "type_name", F.coalesce("categories", F.array().cast("array<string>")).alias("categories")
    )
    labelled = t.collection.join(checked_broadcast(types), "type_id").select(
        "collection_id", "site", "type_name", "categories"
    )
    path = write_snapshot(labelled, new_output_dir(spark, "type_inference_run"))
    return spark.read.parquet(path)


TYPE_INFERENCE_RUN_SQL = f"""
WITH lab AS (
  SELECT type_id, list_sort(list(category)) AS categories FROM ({TYPE_CATEGORY_LABELS_SQL}) GROUP BY type_id)
SELECT c.collection_id, c.site, w.type_name, COALESCE(lab.categories, []::VARCHAR[]) AS categories
FROM collection c JOIN waste_type w ON c.type_id = w.type_id LEFT JOIN lab ON lab.type_id = w.type_id
"""
