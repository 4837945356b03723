"""Derived views of the ``events`` table: random points and temperature readings.

Events carry an integer ``event_id``, a ``user_id``, a numeric ``value`` and a
``props`` text whose first digit run is a small integer ``k``.  From them:

* points in ``[-1, 1)^2``, for estimating pi by counting points inside the
  unit circle, stamped 50 ms apart from 2024-01-01 by ``event_id``;
* readings of a place (``'place' + user_id mod 30``) with ``value`` as
  temperature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Point coordinates: x = (event_id * 7919 mod 2048) / 1024 - 1 and
# y = ((k * 331 + user_id * 577) mod 2048) / 1024 - 1, mod non-negative.
X_MULTIPLIER = 7919
K_MULTIPLIER = 331
USER_MULTIPLIER = 577
GRID = 2048
POINT_EPOCH = "2024-01-01 00:00:00"
POINT_STEP_MS = 50
PLACES = 30


def first_number(text: Column) -> Column:
    """The first run of digits in ``text`` as a 64-bit integer; null when there is none."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("bigint")


def _mod_grid(c: Column) -> Column:
    return F.pmod(c, F.lit(GRID))


def _coordinate(steps: Column) -> Column:
    return steps.cast("double") / (GRID // 2) - 1


def points(events: DataFrame) -> DataFrame:
    """``(ts, x, y)`` per event with both coordinates defined; repeated events each count.

    Products are reduced modulo the grid before multiplying, which gives the
    same remainder without 64-bit overflow.
    """
    k = first_number(F.col("props"))
    x = _coordinate(_mod_grid(_mod_grid(F.col("event_id")) * X_MULTIPLIER))
    y = _coordinate(_mod_grid(_mod_grid(k) * K_MULTIPLIER + _mod_grid(F.col("user_id")) * USER_MULTIPLIER))
    ts = F.expr(f"timestampadd(MILLISECOND, event_id * {POINT_STEP_MS}, TIMESTAMP_NTZ'{POINT_EPOCH}')")
    return (events.select(ts.alias("ts"), x.alias("x"), y.alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def inside_unit_circle() -> Column:
    return (F.col("x") * F.col("x") + F.col("y") * F.col("y")) < 1


def circle_counts(pts: DataFrame, *group: Column) -> DataFrame:
    """Points, points strictly inside the unit circle, and ``4 * inside / points``."""
    return (pts.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("points"), F.count_if(inside_unit_circle()).alias("inside"))
            .withColumn("ratio", F.lit(4.0) * F.col("inside") / F.col("points")))


def readings(events: DataFrame) -> DataFrame:
    """``(event_id, ts, place, temperature)`` for events with a user and a value."""
    place = F.concat(F.lit("place"), F.pmod(F.col("user_id"), F.lit(PLACES)).cast("string"))
    return (events.where(F.col("user_id").isNotNull() & F.col("value").isNotNull())
            .select("event_id", "ts", place.alias("place"), F.col("value").cast("double").alias("temperature")))
