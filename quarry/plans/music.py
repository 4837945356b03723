"""Music jobs over the listening log, the session stream and the reference tables.

``listens`` lines carry a user's local, radio and skip counts for one track;
a (user, track) pair appears on many lines and every valid line counts.  Per
track statistics are built in two aggregation levels, first per
(user, track), then per track, so a hot track is combined map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.rules import LISTEN_COUNTS, plays, session_seconds, valid_listen, valid_session
from quarry.operators.ranking import global_position
from quarry.session import new_run_dir
from quarry.sources.catalog import point_to
from quarry.sources.delimited import write_delimited
from quarry.sources.tables import read_table, write_parquet

LISTEN_SCHEMA = ("user_id string, track_id string, local_plays bigint, radio_plays bigint, "
                 "skips bigint, source_file string")


def _listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listens")


def pair_totals(listens: DataFrame) -> DataFrame:
    """Valid lines merged per (user, track): summed counts and the number of lines."""
    return (listens.where(valid_listen())
            .groupBy("user_id", "track_id")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in LISTEN_COUNTS],
                 F.count(F.lit(1)).alias("lines")))


def track_totals(listens: DataFrame) -> DataFrame:
    """Per track: listeners (users with a play), lines, plays, skips and net score."""
    pairs = pair_totals(listens)
    pair_plays = F.col("local_plays") + F.col("radio_plays")
    return pairs.groupBy("track_id").agg(
        F.count_if(pair_plays > 0).cast("bigint").alias("listeners"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum(pair_plays).cast("bigint").alias("plays"),
        F.sum("skips").cast("bigint").alias("skips"),
        F.sum(pair_plays - F.col("skips")).cast("bigint").alias("score"))


def listens_ingest(spark: SparkSession, data_dir: str, log_dir: str | None = None,
                   out_dir: str | None = None) -> DataFrame:
    """Load listening log files into a typed table, quarantining malformed lines.

    ``log_dir`` is a folder of log files in Parquet; by default the data
    folder's ``listens`` table.  The files are read with an explicit schema, so
    nothing is inferred.  Writes ``listens`` (every valid line, repeats kept)
    and ``quarantine`` (the other lines with their values and source file) to
    a fresh folder and returns the typed table read back.
    """
    source = log_dir or f"{data_dir.rstrip('/')}/listens.parquet"
    raw = spark.read.schema(LISTEN_SCHEMA).parquet(source)
    run = new_run_dir(spark, "listens_ingest", out_dir)
    ok = valid_listen()
    write_parquet(raw.where(~ok | ok.isNull()), f"{run}/quarantine")
    return write_parquet(raw.where(ok), f"{run}/listens")


def merge_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (user, track) lines merged into one line of summed counts."""
    return pair_totals(_listens(spark, data_dir)).drop("lines")


def listeners_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people who played each track, and its number of valid lines."""
    return track_totals(_listens(spark, data_dir)).select("track_id", "listeners", "lines")


def listens_skips_by_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays and skips per track."""
    lines = _listens(spark, data_dir).where(valid_listen())
    return lines.groupBy("track_id").agg(
        F.sum(F.col("local_plays") + F.col("radio_plays")).cast("bigint").alias("plays"),
        F.sum("skips").cast("bigint").alias("skips"))


def hit_parade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart: listeners descending, then net plays descending, then track id."""
    totals = track_totals(_listens(spark, data_dir)).where(F.col("listeners") > 0)
    order = [F.col("listeners").desc(), F.col("score").desc(), F.col("track_id").asc()]
    return global_position(totals.select("track_id", "listeners", "score"), order).select(
        "position", "track_id", "listeners", "score")


def listener_top_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each listener's own chart: the ``k`` tracks with the best net plays, with titles.

    Equal scores go by the number in ``track<number>``, compared by length and
    digits so that it may have any size; other ids come after them.
    """
    pairs = pair_totals(_listens(spark, data_dir)).withColumn("plays", F.col("local_plays") + F.col("radio_plays"))
    scored = pairs.where(F.col("plays") > 0).withColumn("score", F.col("plays") - F.col("skips"))
    number = F.regexp_extract("track_id", r"\Atrack0*([0-9]+)\z", 1)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), number == "", F.length(number), number, "track_id")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = read_table(spark, data_dir, "tracks").select("track_id", "title")
    return top.join(titles, "track_id", "left").select("user_id", "rank", "track_id", "title", "plays", "score")


def tracks_liked_together(spark: SparkSession, data_dir: str, k: int = 10, stretch: int = 200) -> DataFrame:
    """For each track, the ``k`` other tracks that most of its fans also favour.

    Each pair of tracks in a listener's favourites is counted once and summed before the shuffle; only
    the counts are then turned both ways and ranked.  Favourites are cut into stretches of ``stretch``
    tracks, which pair with all that follow them and are spread over the tasks, so that a listener with
    very many favourites keeps no single task busy.
    """
    tracks = read_table(spark, data_dir, "tracks").select("track_id", "title")
    liked = F.array_sort(F.array_distinct(F.filter("favorites", lambda t: t.isNotNull())))
    lists = read_table(spark, data_dir, "listeners").select("user_id", liked.alias("liked")).where(F.size("liked") > 1)
    starts = F.sequence(F.lit(1), F.size("liked"), F.lit(stretch))
    spread = lists.select("user_id", F.explode(starts).alias("start"), "liked").repartition("user_id", "start")
    one = spread.select(F.posexplode(F.slice("liked", F.col("start"), F.lit(stretch))).alias("place", "one"),
                        "start", "liked")
    later = F.slice("liked", F.col("start") + F.col("place") + 1, F.size("liked"))
    pairs = (one.select("one", F.explode(later).alias("other"))
             .groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared_fans")))
    for side in ("one", "other"):
        pairs = pairs.join(tracks.select(F.col("track_id").alias(side)), side, "left_semi")
    ways = F.array(F.struct(F.col("one").alias("track_id"), F.col("other").alias("liked_track_id")),
                   F.struct(F.col("other").alias("track_id"), F.col("one").alias("liked_track_id")))
    order = Window.partitionBy("track_id").orderBy(F.desc("shared_fans"), "liked_track_id")
    best = (pairs.select(F.explode(ways).alias("way"), "shared_fans").select("way.*", "shared_fans")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    titles = tracks.select(F.col("track_id").alias("liked_track_id"), F.col("title").alias("liked_title"))
    return best.join(titles, "liked_track_id").select("track_id", "rank", "liked_track_id", "liked_title",
                                                      "shared_fans")


def track_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-track listeners, plays and skips, also written as tab-separated lines."""
    report = track_totals(_listens(spark, data_dir)).select("track_id", "listeners", "plays", "skips")
    run = new_run_dir(spark, "track_report", out_dir)
    stored = write_parquet(report, f"{run}/table")
    write_delimited(stored, f"{run}/text", sep="\t")
    point_to(spark, "track_report_lines", f"{run}/text", "text")
    return stored


def avg_fan_age_by_artist(spark: SparkSession, data_dir: str, as_of_year: int = 2024) -> DataFrame:
    """Mean age of the users who favour each artist's tracks, per artist name.

    A favourite is a distinct (user, track) pair; a user counts once per
    favourite track.  Ages come from plausible birth years only.
    """
    listeners = read_table(spark, data_dir, "listeners")
    tracks = read_table(spark, data_dir, "tracks")
    fans = (listeners.where(F.col("birth_year").between(1900, as_of_year))
            .select("user_id", "birth_year", F.explode(F.array_distinct("favorites")).alias("track_id")))
    named = tracks.where(F.col("artist_name").isNotNull()).select("track_id", "artist_name")
    return (fans.join(named, "track_id")
            .groupBy("artist_name")
            .agg(F.count(F.lit(1)).alias("fans"),
                 F.avg(F.lit(as_of_year) - F.col("birth_year")).alias("avg_age")))


def session_totals(plays_df: DataFrame) -> DataFrame:
    """Valid sessions summed per (track, user) into listening seconds."""
    return (plays_df.where(valid_session())
            .groupBy("track_id", "user_id")
            .agg(F.sum(session_seconds()).cast("bigint").alias("seconds")))


def track_ranking_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known tracks ranked by total listening time, with their titles."""
    plays_df = read_table(spark, data_dir, "plays")
    tracks = read_table(spark, data_dir, "tracks").select("track_id", "title")
    per_track = (plays_df.where(valid_session()).groupBy("track_id")
                 .agg(F.sum(session_seconds()).cast("bigint").alias("seconds")))
    ranked = per_track.join(tracks, "track_id")
    order = [F.col("seconds").desc(), F.col("track_id").asc()]
    return global_position(ranked, order).select("position", "track_id", "title", "seconds")


def approx_listeners_by_track(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct listeners per track from mergeable HyperLogLog sketches.

    Each task keeps one sketch per track and only sketches are shuffled, so
    the cost does not grow with the number of distinct listeners.  The
    sketches keep exact coupon lists while a track is small, and with
    ``2**lg_k`` registers (relative standard error about 0.8% at the default)
    a large track is more than five standard errors inside a 5% band.
    """
    valid = _listens(spark, data_dir).where(valid_listen() & (plays() > 0))
    return (valid.groupBy("track_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double")
                 .alias("listeners_estimate")))


def track_listener_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per track: a map user -> listening seconds and the total.

    The map holds one entry per listener of the track after the per-(track,
    user) sums, which combine map-side; it is the stored shape of the table.
    """
    totals = session_totals(read_table(spark, data_dir, "plays"))
    wide = (totals.groupBy("track_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("user_id", "seconds"))).alias("seconds_by_user"),
                 F.sum("seconds").cast("bigint").alias("total_seconds")))
    run = new_run_dir(spark, "track_listener_map", out_dir)
    return write_parquet(wide, f"{run}/tracks")


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

_VALID_LISTENS_SQL = """(SELECT * FROM listens WHERE track_id IS NOT NULL
   AND local_plays >= 0 AND radio_plays >= 0 AND skips >= 0)"""

_TRACK_TOTALS_SQL = f"""(SELECT track_id,
       count(DISTINCT CASE WHEN local_plays + radio_plays > 0 THEN user_id END) AS listeners,
       count(*) AS lines, sum(local_plays + radio_plays) AS plays, sum(skips) AS skips,
       sum(local_plays + radio_plays - skips) AS score
FROM {_VALID_LISTENS_SQL} GROUP BY track_id)"""

_VALID_PLAYS_SQL = "(SELECT * FROM plays WHERE end_s IS NOT NULL AND end_s >= start_s)"

LISTENS_INGEST_SQL = f"SELECT * FROM {_VALID_LISTENS_SQL}"

MERGE_LISTENS_SQL = f"""
SELECT user_id, track_id, sum(local_plays) AS local_plays, sum(radio_plays) AS radio_plays,
       sum(skips) AS skips
FROM {_VALID_LISTENS_SQL} GROUP BY user_id, track_id
"""

LISTENERS_BY_TRACK_SQL = f"SELECT track_id, listeners, lines FROM {_TRACK_TOTALS_SQL}"

LISTENS_SKIPS_BY_TRACK_SQL = f"SELECT track_id, plays, skips FROM {_TRACK_TOTALS_SQL}"

TRACK_REPORT_SQL = f"SELECT track_id, listeners, plays, skips FROM {_TRACK_TOTALS_SQL}"

HIT_PARADE_SQL = f"""
SELECT row_number() OVER (ORDER BY listeners DESC, score DESC, track_id) AS position,
       track_id, listeners, score
FROM {_TRACK_TOTALS_SQL} WHERE listeners > 0
"""

AVG_FAN_AGE_BY_ARTIST_SQL = """
WITH fav AS (SELECT DISTINCT user_id, track_id, birth_year
             FROM (SELECT user_id, birth_year, unnest(favorites) AS track_id FROM listeners)
             WHERE birth_year BETWEEN 1900 AND 2024)
SELECT t.artist_name, count(*) AS fans, avg(2024 - f.birth_year) AS avg_age
FROM fav f JOIN tracks t ON f.track_id = t.track_id
WHERE t.artist_name IS NOT NULL
GROUP BY t.artist_name
"""

TRACK_RANKING_BY_TIME_SQL = f"""
SELECT row_number() OVER (ORDER BY seconds DESC, track_id) AS position, track_id, title, seconds
FROM (SELECT p.track_id, t.title, sum(p.end_s - p.start_s) AS seconds
      FROM {_VALID_PLAYS_SQL} p JOIN tracks t ON p.track_id = t.track_id
      GROUP BY p.track_id, t.title)
"""

TRACK_LISTENER_MAP_SQL = f"""
SELECT track_id, map(list(user_id), list(seconds)) AS seconds_by_user, sum(seconds) AS total_seconds
FROM (SELECT track_id, user_id, sum(end_s - start_s) AS seconds FROM {_VALID_PLAYS_SQL}
      GROUP BY track_id, user_id)
GROUP BY track_id
"""

LISTENER_TOP_TRACKS_SQL = f"""
SELECT p.user_id, p.rank, p.track_id, t.title, p.plays, p.score
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC,
             try_cast(nullif(regexp_extract(track_id, '^track([0-9]+)$', 1), '') AS HUGEINT) NULLS LAST, track_id) AS rank
      FROM (SELECT user_id, track_id, sum(local_plays + radio_plays) AS plays,
                   sum(local_plays + radio_plays - skips) AS score
            FROM {_VALID_LISTENS_SQL} GROUP BY user_id, track_id)
      WHERE plays > 0) p
LEFT JOIN tracks t ON t.track_id = p.track_id
WHERE p.rank <= 10
"""

TRACKS_LIKED_TOGETHER_SQL = """
WITH fans AS (SELECT DISTINCT user_id, track_id
              FROM (SELECT user_id, unnest(favorites) AS track_id FROM listeners) SEMI JOIN tracks USING (track_id)),
pairs AS (SELECT a.track_id, b.track_id AS liked_track_id, count(*) AS shared_fans
          FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY shared_fans DESC, liked_track_id) AS rank
           FROM pairs)
SELECT r.track_id, CAST(rank AS INTEGER) AS rank, liked_track_id, t.title AS liked_title, shared_fans
FROM ranked r JOIN tracks t ON t.track_id = liked_track_id WHERE rank <= 10
"""
