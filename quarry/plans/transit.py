"""Metro jobs over gate entries: station/hour counts, fare mix and station PageRank.

Every ``badge_taps`` row is one entry.  A badge id made only of digits (after
trimming surrounding white space) is a season card, any other id a ticket.
The busiest station takes a large share of the rows; every count here is an
aggregate that combines map-side, so it never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.rules import badge_key, is_card
from quarry.operators.graph import pagerank
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, write_parquet


def _taps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "badge_taps")


def entries_by_station_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entries per station and hour of day, written with one folder per station."""
    counts = (_taps(spark, data_dir)
              .groupBy("station", F.hour("tapped_at").cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("entries")))
    run = new_run_dir(spark, "entries_by_station_hour", out_dir)
    # At most 24 rows per station remain.  Gathering each station in one task
    # writes one file per station folder instead of one per task and station;
    # the explicit partition count keeps the folders spread over all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Folder names lose the type of a name such as 007, so the files keep it too.
    named = counts.repartition(tasks, "station").withColumn("station_folder", F.col("station"))
    return write_parquet(named, f"{run}/by_station", partition_by=["station_folder"]).drop("station_folder")


def fare_counts(taps: DataFrame) -> DataFrame:
    """Per station: counted taps and how many of them were season cards."""
    return (taps.where(F.col("badge_id").isNotNull())
            .groupBy("station")
            .agg(F.count(F.lit(1)).alias("taps"),
                 F.count_if(is_card(F.col("badge_id"))).alias("cards")))


def fare_shares(counts: DataFrame) -> DataFrame:
    """Ticket and card percentages from per-station tap and card counts."""
    return counts.select(
        "station", F.col("taps").cast("bigint").alias("taps"),
        (F.lit(100.0) * (F.col("taps") - F.col("cards")) / F.col("taps")).alias("ticket_pct"),
        (F.lit(100.0) * F.col("cards") / F.col("taps")).alias("card_pct"))


def fare_mix_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of ticket and of season-card entries at each station."""
    return fare_shares(fare_counts(_taps(spark, data_dir)))


def station_max_fare_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station whose ticket and card shares differ most (ties to the first name).

    A top-1 over the per-station rows: each task keeps its best row and only
    those are compared.
    """
    mix = fare_mix_by_station(spark, data_dir)
    gap = mix.select("station", "ticket_pct", "card_pct",
                     F.abs(F.col("card_pct") - F.col("ticket_pct")).alias("gap"))
    return gap.orderBy(F.col("gap").desc(), F.col("station").asc()).limit(1)


def approx_riders_by_station(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated number of distinct badges per station, from mergeable HLL sketches."""
    taps = _taps(spark, data_dir).where(F.col("badge_id").isNotNull())
    return (taps.groupBy("station")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(badge_key(F.col("badge_id")), lg_k))
                 .cast("double").alias("riders_estimate")))


def card_trips(taps: DataFrame) -> DataFrame:
    """Station-to-station moves of season cards: each consecutive pair of a card's taps.

    A card is its badge id with surrounding white space removed; identical
    taps count once.  Taps are ordered per card by time, then station; the
    window is partitioned by card, so the work spreads over all cards.
    """
    cards = (taps.where(is_card(F.col("badge_id")))
             .select("tapped_at", badge_key(F.col("badge_id")).alias("card"), "station").distinct())
    order = Window.partitionBy("card").orderBy("tapped_at", "station")
    moves = cards.select(F.col("station").alias("src"), F.lead("station").over(order).alias("dst"))
    return moves.where(F.col("dst").isNotNull())


def station_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10,
                     out_dir: str | None = None) -> DataFrame:
    """Undamped PageRank of stations over season-card trips, written to a fresh folder."""
    edges = card_trips(_taps(spark, data_dir))
    ranks = pagerank(edges, iterations).withColumnRenamed("node", "station")
    run = new_run_dir(spark, "station_pagerank", out_dir)
    return write_parquet(ranks, f"{run}/ranks")


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

_CARD_SQL = "regexp_full_match(badge_id, '\\s*[0-9]+\\s*')"

ENTRIES_BY_STATION_HOUR_SQL = """
SELECT station, CAST(hour(tapped_at) AS INTEGER) AS hour, count(*) AS entries
FROM badge_taps GROUP BY ALL
"""

FARE_MIX_BY_STATION_SQL = f"""
SELECT station, count(*) AS taps,
       100.0 * count(*) FILTER (WHERE NOT {_CARD_SQL}) / count(*) AS ticket_pct,
       100.0 * count(*) FILTER (WHERE {_CARD_SQL}) / count(*) AS card_pct
FROM badge_taps WHERE badge_id IS NOT NULL GROUP BY station
"""

STATION_MAX_FARE_GAP_SQL = f"""
SELECT station, ticket_pct, card_pct, abs(card_pct - ticket_pct) AS gap
FROM ({FARE_MIX_BY_STATION_SQL})
ORDER BY gap DESC, station LIMIT 1
"""


def _pagerank_sql(iterations: int) -> str:
    rounds = [
        f"r{k} AS (SELECT w.dst AS node, sum(r.rank * w.share) AS rank "
        f"FROM w JOIN r{k - 1} r ON w.src = r.node GROUP BY w.dst)"
        for k in range(1, iterations + 1)]
    return f"""
WITH cards AS (
  SELECT DISTINCT tapped_at, regexp_replace(badge_id, '^\\s+|\\s+$', '', 'g') AS card, station
  FROM badge_taps WHERE badge_id IS NOT NULL AND {_CARD_SQL}),
moves AS (SELECT station AS src, lead(station) OVER (PARTITION BY card ORDER BY tapped_at, station) AS dst
          FROM cards),
e AS (SELECT DISTINCT src, dst FROM moves WHERE dst IS NOT NULL),
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS share FROM e),
r0 AS (SELECT DISTINCT src AS node, 1.0 AS rank FROM e),
{",\n".join(rounds)}
SELECT node AS station, rank FROM r{iterations}
"""


STATION_PAGERANK_SQL = _pagerank_sql(10)
