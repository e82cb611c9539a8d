"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.session import ensure_checkpoint_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the smallest v of their u.

    The minimum is summed up before it is shuffled, and the join is one that
    Spark can split, so a node with very many neighbours is no bottleneck.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``).

    The component is its smallest node. Each round first links a node's larger
    neighbours to its smallest one, then its smaller neighbours; the number of
    rounds grows with the logarithm of the longest path.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        both = current.union(current.select(F.col("v"), F.col("u")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).where("u != v").distinct()
        small = _with_least(large)
        current = (
            small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .distinct().checkpoint()
        )
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            break
        seen = state
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
