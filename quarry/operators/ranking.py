"""Ordering helpers: global positions and per-group winners without single-task windows.

A window with no ``PARTITION BY`` runs in one task.  ``global_position``
instead range-partitions on the full sort key, numbers rows inside each range
and adds the number of rows in all earlier ranges.  The partitioned data is
checkpointed to the shared checkpoint folder first, so the sampled range
bounds and per-range counts are fixed and survive the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's place in the total order ``order``, counting from ``start``.

    ``order`` must be a total order (end it with a key), otherwise tied rows
    get an arbitrary but gap-free numbering.  Work is spread over
    ``partitions`` ranges (default: the session's shuffle partition count).
    The per-range counts table has one row per range, so broadcasting it is
    safe whatever the data size.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition above its lower 33 bits and the row's place in the partition in them.
    place = F.monotonically_increasing_id()
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint()
    ranged = ranged.withColumn("_range", F.shiftright("_place", 33))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    local = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ranged.join(F.broadcast(offsets), "_range")
    return (numbered.withColumn(name, (F.coalesce(F.col("_before"), F.lit(0)) + local + F.lit(start)).cast("bigint"))
            .drop("_range", "_before", "_place"))


def best_per_group(df: DataFrame, group: Sequence[str], rank_by: Sequence[Column],
                   keep: Sequence[str]) -> DataFrame:
    """One row per group: the row that sorts first by ``rank_by`` (ascending).

    Implemented as ``min`` over a struct of the ranking values and the kept
    columns, an ordinary aggregate that combines map-side.  Pass descending
    numeric keys negated.
    """
    fields = [c.alias(f"_k{i}") for i, c in enumerate(rank_by)] + [F.col(k).alias(k) for k in keep]
    best = df.groupBy(*group).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*group, *[F.col(f"_best.{k}").alias(k) for k in keep])
