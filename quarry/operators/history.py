"""Values that change over time: which one was in force at a given moment, and from when until when.

Both operators split the time line of a key by day.  What one day hands on to the next is worked out from
one row per key and day, so a key with very many rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(rows: DataFrame, at: str, changes: DataFrame, changed_at: str, key: str, value: str,
             tie: str) -> DataFrame:
    """Add to each row the ``value`` that the last change of its ``key`` at or before ``at`` set.

    Of changes at the same time, the one with the greatest ``tie`` comes last.  Rows before the first change
    get null, as do those after a change to null.
    """
    sets = changes.select(key, F.col(changed_at).alias("_at"), F.struct(F.col(tie), F.col(value)).alias("_set"))
    asks = rows.select(key, F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    line = sets.unionByName(asks, allowMissingColumns=True).withColumn("_day", F.col("_at").cast("date"))
    days = line.groupBy(key, "_day").agg(F.max(F.when(F.col("_set").isNotNull(), F.struct("_at", "_set"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier)["_set"].alias("_before"))
    so_far = (Window.partitionBy(key, "_day").orderBy("_at", F.col("_row").isNotNull(), F.col(f"_set.{tie}"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    now = F.coalesce(F.last("_set", ignorenulls=True).over(so_far), "_before")
    return (line.join(days, [key, "_day"]).withColumn("_now", now).where(F.col("_row").isNotNull())
            .select("_row.*", F.col(f"_now.{value}").alias(value)))


def held_until(changes: DataFrame, changed_at: str, key: str, tie: str) -> DataFrame:
    """Add ``until``: when the next change of the same ``key`` came, null for its last one."""
    dated = changes.withColumn("_day", F.col(changed_at).cast("date"))
    days = dated.groupBy(key, "_day").agg(F.min(changed_at).alias("_first"))
    next_day = days.select(key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_next"))
    same_day = F.lead(changed_at).over(Window.partitionBy(key, "_day").orderBy(changed_at, tie))
    return (dated.join(next_day, [key, "_day"]).withColumn("until", F.coalesce(same_day, "_next"))
            .select(*changes.columns, "until"))
