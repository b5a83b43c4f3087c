"""Connected components of a link table, computed by Spark aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.session import work_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Group the ends of ``links`` that are reachable from each other.

    Returns one row ``(node, component)`` for each node of a link between two
    different nodes; ``component`` is the smallest node of its group. Links with
    a null end and links of a node to itself are ignored.

    Alternates the large-star and small-star steps, which hang every node below
    the smallest node it sees, until the links stop changing. The number of
    rounds grows with the logarithm of the longest path, and no node's
    neighbours are gathered in one row. Each round is checkpointed to the shared
    folder, so a lost executor costs one round at most.
    """
    work_root(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("low"))).distinct().checkpoint()
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        edges = _small_star(_large_star(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash sum of the links: equal only if nothing moved."""
    h = F.xxhash64("node", "low")
    row = edges.agg(F.count(F.lit(1)), F.sum(F.shiftright(h, 20)), F.sum(h.bitwiseAND(F.lit((1 << 20) - 1)))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    moved = edges.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct()
