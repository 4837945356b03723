"""Graph operators on edge tables ``(src, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def pagerank(edges: DataFrame, iterations: int, checkpoint_every: int = 3) -> DataFrame:
    """Undamped PageRank: ``node, rank`` after ``iterations`` rounds.

    Edges are made distinct; ``outdeg(u)`` counts distinct edges leaving ``u``.
    Round 0 gives rank 1.0 to every node with an out-edge.  Each round,
    ``rank(v) = sum(rank(u) / outdeg(u))`` over edges ``u -> v`` whose source
    was ranked in the round before; a node that receives nothing drops out,
    and rank sent into a dead end is lost the round after.  There is no
    damping factor.

    The weighted edge list is computed once and checkpointed to the shared
    checkpoint folder, as is the rank table every few rounds, so the plan stays
    short and a lost executor never recomputes the edges or earlier rounds.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    distinct_edges = edges.select("src", "dst").distinct()
    outdeg = distinct_edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = (distinct_edges.join(outdeg, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("share"))
                .checkpoint(eager=True))
    ranks = outdeg.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    for step in range(1, iterations + 1):
        sent = weighted.join(ranks.withColumnRenamed("node", "src"), "src")
        ranks = (sent.groupBy(F.col("dst").alias("node"))
                 .agg(F.sum(F.col("rank") * F.col("share")).alias("rank")))
        if step % checkpoint_every == 0 and step != iterations:
            ranks = ranks.checkpoint(eager=True)
    return ranks
