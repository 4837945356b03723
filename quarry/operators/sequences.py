"""Order checks over long sequences without putting a whole group in one task.

A window partitioned only by a group key sends the whole group to one task.
Here the sequence is cut into buckets of the order key: each (group, bucket)
is checked with a window on its own, then only the first and last reading of
each bucket meet in a second, tiny window that checks the joins between
consecutive buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_checks(df: DataFrame, group: str, order: str, tie: str, value: str,
                 bucket_width: int = 1 << 20) -> DataFrame:
    """Per group: ``ascending`` (every value strictly above the one before) and
    ``descending`` (every value at most the one before).

    Rows are ordered by ``order`` then ``tie``; ``order`` must be numeric so it
    can be bucketed.  A group with a single row is both.
    """
    rows = df.select(F.col(group), F.col(order).alias("_o"), F.col(tie).alias("_t"),
                     F.col(value).alias("_v"),
                     F.floor(F.col(order) / F.lit(bucket_width)).alias("_bucket"))
    inner = Window.partitionBy(group, "_bucket").orderBy("_o", "_t")
    steps = rows.withColumn("_prev", F.lag("_v").over(inner))
    per_bucket = steps.groupBy(group, "_bucket").agg(
        F.bool_and(F.col("_prev").isNull() | (F.col("_v") > F.col("_prev"))).alias("_asc"),
        F.bool_and(F.col("_prev").isNull() | (F.col("_v") <= F.col("_prev"))).alias("_desc"),
        F.min(F.struct("_o", "_t", "_v")).alias("_first"),
        F.max(F.struct("_o", "_t", "_v")).alias("_last"))
    across = Window.partitionBy(group).orderBy("_bucket")
    before = F.lag(F.col("_last")["_v"]).over(across)
    first = F.col("_first")["_v"]
    joined = per_bucket.select(
        group,
        (F.col("_asc") & (before.isNull() | (first > before))).alias("_asc"),
        (F.col("_desc") & (before.isNull() | (first <= before))).alias("_desc"))
    return joined.groupBy(group).agg(F.bool_and("_asc").alias("ascending"),
                                     F.bool_and("_desc").alias("descending"))
