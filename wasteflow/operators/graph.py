"""Hierarchy walks, roll-ups and transitive isA inference.

Walks are frontier loops: each round is one distributed join of the current
frontier with the edge list, checkpointed under ``spark.checkpoint.dir`` so
the lineage stays one round long. Only the size of the new frontier (a
number) reaches the driver. This has no depth or row limit of its own, and it
checks each round for a cycle, which a recursive CTE would follow until it
hits the session's limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.session import ensure_checkpoint_dir


class CycleError(RuntimeError):
    """A walk that must be finite reached a cycle."""


def _materialize(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def hierarchy_edges(hier_edge: DataFrame) -> DataFrame:
    """Distinct (tree, parent_id, child_id) edges; repeated rows count once."""
    return hier_edge.select("tree", "parent_id", "child_id").distinct()


def hierarchy_paths(hier_edge: DataFrame, trees: list[str] | None = None) -> DataFrame:
    """Every path from a root (child of a NULL-parent row) down the edges of each tree.

    Columns: tree, node, root, depth (root 0), path (array of names). A node
    reached along several routes appears once per route; nodes no root reaches
    are absent. Raises ``CycleError`` if a cycle is reachable from a root.
    """
    edges = hierarchy_edges(hier_edge)
    if trees is not None:
        edges = edges.where(F.col("tree").isin(trees))
    edges = edges.persist()
    links = edges.where(F.col("parent_id").isNotNull()).select(
        "tree", F.col("parent_id").alias("node"), F.col("child_id").alias("next")
    )
    level = _materialize(
        edges.where(F.col("parent_id").isNull())
        .select("tree", F.col("child_id").alias("node"))
        .distinct()
        .select(
            "tree",
            "node",
            F.col("node").alias("root"),
            F.lit(0).alias("depth"),
            F.array(F.col("node")).alias("path"),
        )
    )
    levels = [level]
    while True:
        step = level.join(links, ["tree", "node"]).select(
            "tree",
            F.col("next").alias("node"),
            "root",
            (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("path"), F.array(F.col("next"))).alias("path"),
            F.array_contains(F.col("path"), F.col("next")).alias("closes_cycle"),
        )
        step = _materialize(step)
        stats = step.agg(F.count("*").alias("n"), F.count_if("closes_cycle").alias("c")).first()
        if stats["c"]:
            edges.unpersist()
            raise CycleError("a cycle is reachable from a root of the hierarchy")
        if stats["n"] == 0:
            break
        level = step.drop("closes_cycle")
        levels.append(level)
    edges.unpersist()
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select("tree", "node", "root", F.col("depth").cast("int").alias("depth"), "path")


def hierarchy_stats(paths: DataFrame) -> DataFrame:
    """Per tree: number of path rows, maximum depth and number of distinct roots."""
    return paths.groupBy("tree").agg(
        F.count("*").alias("path_rows"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_distinct("root").alias("roots"),
    )


def node_totals_rollup(paths: DataFrame, node_facts: DataFrame) -> DataFrame:
    """Attach direct and whole-subtree totals to each path row.

    ``node_facts`` has one row per node: node, loads, weight (direct facts).
    Subtree totals count each descendant node once, however many routes lead
    to it: (ancestor, descendant) pairs are taken from the paths, made
    distinct, and joined to the direct totals.
    """
    pairs = paths.select(
        F.explode(F.col("path")).alias("ancestor"), F.col("node").alias("descendant"), "tree"
    ).distinct()
    sub = (
        pairs.join(node_facts.withColumnRenamed("node", "descendant"), "descendant")
        .groupBy("tree", "ancestor")
        .agg(F.sum("loads").alias("sub_loads"), F.sum("weight").alias("sub_weight"))
        .withColumnRenamed("ancestor", "node")
    )
    return (
        paths.join(node_facts, "node", "left")
        .join(sub, ["tree", "node"], "left")
        .select(
            "tree",
            "node",
            "root",
            "depth",
            "path",
            F.coalesce("loads", F.lit(0)).cast("bigint").alias("direct_loads"),
            F.coalesce("weight", F.lit(0)).cast("decimal(20,2)").alias("direct_weight"),
            F.coalesce("sub_loads", F.lit(0)).cast("bigint").alias("team_loads"),
            F.coalesce("sub_weight", F.lit(0)).cast("decimal(20,2)").alias("team_weight"),
        )
    )


def path_text(col: str = "path", sep: str = " -> "):
    return F.array_join(F.col(col), sep)


def isa_edges(triple: DataFrame, predicate: str = "isA") -> DataFrame:
    """Distinct (s, o) pairs of triples whose predicate is exactly ``predicate``."""
    return (
        triple.where((F.col("p") == predicate) & F.col("s").isNotNull() & F.col("o").isNotNull())
        .select("s", "o")
        .distinct()
    )


def infer_chains(edges: DataFrame, max_len: int = 5) -> DataFrame:
    """Every walk of 1 to ``max_len`` edges: subject, first_object, last_object, length, chain.

    Walks may revisit nodes; the length cap ends them.
    """
    edges = edges.persist()
    level = _materialize(
        edges.select(
            F.col("s").alias("subject"),
            F.col("o").alias("first_object"),
            F.col("o").alias("last_object"),
            F.lit(1).alias("length"),
            F.array(F.col("s"), F.col("o")).alias("nodes"),
        )
    )
    levels = [level]
    for k in range(2, max_len + 1):
        step = level.join(edges.withColumnRenamed("s", "last_object"), "last_object").select(
            "subject",
            "first_object",
            F.col("o").alias("last_object"),
            F.lit(k).alias("length"),
            F.concat(F.col("nodes"), F.array(F.col("o"))).alias("nodes"),
        )
        level = _materialize(step)
        if level.isEmpty():
            break
        levels.append(level)
    edges.unpersist()
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(
        "subject",
        "first_object",
        "last_object",
        F.col("length").cast("int").alias("length"),
        F.array_join("nodes", " → ").alias("chain"),
    )


def inference_stats(edges: DataFrame) -> DataFrame:
    """Distinct subjects, distinct inferred types, longest chain and chain count, with no cap.

    Chains are counted, not built: ``walks[k](v)`` (walks of exactly k edges
    from v) is the sum of ``walks[k-1](w)`` over the edges v -> w. Each round
    is one join and one aggregate over the edges; the rounds stop when no walk
    is longer. The nodes from which a walk of k edges starts become fewer with
    every k unless they all lead to a cycle, which raises ``CycleError``.
    """
    spark = edges.sparkSession
    edges = edges.persist()
    basics = edges.agg(
        F.count_distinct("s").alias("subjects"),
        F.count_distinct("o").alias("inferred_types"),
    ).first()
    walks = _materialize(edges.groupBy(F.col("s").alias("v")).agg(F.count("*").cast("decimal(38,0)").alias("w")))
    starts, total = walks.agg(F.count("*"), F.coalesce(F.sum("w"), F.lit(0))).first()
    length = 1 if total else 0
    while True:
        nxt = (
            edges.join(walks.withColumnRenamed("v", "o"), "o")
            .groupBy(F.col("s").alias("v"))
            .agg(F.sum("w").alias("w"))
        )
        nxt = _materialize(nxt)
        left, added = nxt.agg(F.count("*"), F.sum("w")).first()
        if not left:
            break
        length += 1
        if left == starts:
            edges.unpersist()
            raise CycleError("the isA edges contain a cycle: chains would be infinite")
        total += added
        walks, starts = nxt, left
    edges.unpersist()
    return spark.createDataFrame(
        [(int(basics["subjects"]), int(basics["inferred_types"]), length, int(total))],
        "subjects bigint, inferred_types bigint, max_length int, chains bigint",
    )


def reachable_within(edges: DataFrame, starts: DataFrame, max_len: int = 5) -> DataFrame:
    """Distinct (start, node) pairs reachable by 1 to ``max_len`` edges, with the fewest edges.

    Breadth-first over distinct pairs: a pair first reached at level k is
    never expanded again, so the work is bounded by the number of pairs, not
    the number of walks. ``starts`` has one column ``start``.
    """
    edges = edges.persist()
    frontier = _materialize(
        starts.distinct().join(edges.withColumnRenamed("s", "start"), "start").select(
            "start", F.col("o").alias("node"), F.lit(1).alias("min_length")
        ).distinct()
    )
    seen = frontier
    for k in range(2, max_len + 1):
        step = (
            frontier.join(edges.withColumnRenamed("s", "node"), "node")
            .select("start", F.col("o").alias("node"))
            .distinct()
            .join(seen.select("start", "node"), ["start", "node"], "left_anti")
            .withColumn("min_length", F.lit(k))
        )
        frontier = _materialize(step)
        if frontier.isEmpty():
            break
        seen = _materialize(seen.unionByName(frontier))
    edges.unpersist()
    return seen.select("start", "node", F.col("min_length").cast("int").alias("min_length"))
