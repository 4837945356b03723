"""Connected components of a link table, by alternating star contractions.

Every round replaces links by links to the smallest neighbour, first for the larger and then for
the smaller neighbours of each node.  Both steps are an aggregate plus a join on the node, so a node
with very many links is only ever a skewed join key, which adaptive execution splits; no node's
neighbours are gathered in one row or task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; component is its smallest node.

    Links may repeat, point either way or join a node to itself; links with a null end are dropped.
    An empty table gives an empty result.  The rounds needed grow with the logarithm of the number
    of nodes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    nodes = links.where("a is not null and b is not null")
    edges = (nodes.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = _digest(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of links and an order-free hash of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
