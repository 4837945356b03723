"""Statistics jobs: unit-circle ratio, weighted mean and ordered-reading checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.events import circle_counts, points, readings
from quarry.operators.sequences import order_checks
from quarry.sources.tables import read_table


def unit_circle_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four times the share of points inside the unit circle, over all event points."""
    return circle_counts(points(read_table(spark, data_dir, "events"))).select("points", "inside", "ratio")


def weighted_mean(df: DataFrame, value: str, weight: str, *group: str) -> DataFrame:
    """``sum(value * weight) / sum(weight)``, null when the weights sum to 0 or nothing is left."""
    rows = df.where(F.col(value).isNotNull() & F.col(weight).isNotNull())
    return rows.groupBy(*group).agg(
        F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(weight)).alias("weighted_avg"))


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line prices weighted by quantity."""
    return weighted_mean(read_table(spark, data_dir, "lineitem"), "l_extendedprice", "l_quantity")


def is_sorted(spark: SparkSession, data_dir: str, bucket_width: int = 1 << 20) -> DataFrame:
    """Per place, whether its readings (by event id, then temperature) ascend or descend."""
    reads = readings(read_table(spark, data_dir, "events"))
    return order_checks(reads, "place", "event_id", "temperature", "temperature", bucket_width)


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

_POINTS_SQL = """(SELECT CAST(((event_id * 7919) % 2048 + 2048) % 2048 AS DOUBLE) / 1024 - 1 AS x,
        CAST(((TRY_CAST(regexp_extract(props, '[0-9]+', 0) AS BIGINT) * 331 + user_id * 577) % 2048 + 2048)
             % 2048 AS DOUBLE) / 1024 - 1 AS y
   FROM events)"""

UNIT_CIRCLE_RATIO_SQL = f"""
SELECT count(*) AS points, count(*) FILTER (WHERE x * x + y * y < 1) AS inside,
       4.0 * count(*) FILTER (WHERE x * x + y * y < 1) / count(*) AS ratio
FROM {_POINTS_SQL} WHERE x IS NOT NULL AND y IS NOT NULL
"""

WEIGHTED_AVERAGE_SQL = """
SELECT CASE WHEN sum(l_quantity) = 0 THEN NULL
            ELSE sum(l_extendedprice * l_quantity) / sum(l_quantity) END AS weighted_avg
FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_quantity IS NOT NULL
"""

IS_SORTED_SQL = """
WITH r AS (SELECT 'place' || CAST(((user_id % 30) + 30) % 30 AS VARCHAR) AS place, event_id,
                  CAST(value AS DOUBLE) AS t
           FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL),
s AS (SELECT place, t, lag(t) OVER (PARTITION BY place ORDER BY event_id, t) AS p FROM r)
SELECT place, bool_and(p IS NULL OR t > p) AS ascending, bool_and(p IS NULL OR t <= p) AS descending
FROM s GROUP BY place
"""
