"""Streaming jobs: ingest, running totals, windowed counts and top hashtags.

Every job comes in two forms:

* ``start_<job>(spark, source, state_dir, trigger)`` starts the streaming
  query (or queries) on a source folder and returns them; with a processing
  time trigger they keep running, reporting every trigger.
* ``<job>(spark, data_dir, ...)`` replays the table of a data folder as a
  stream (``availableNow``) into a fresh state folder and returns the final
  result read from the sink.  Restarting on the same ``state_dir`` resumes
  from the checkpoint: rows already processed are neither lost nor repeated.

No job keeps streaming state: each trigger appends the sums, counts or maxima of its
own rows and readers merge them, so a late row always counts in its own window and
nothing is dropped.  What is published from these counts is worked out anew, each
trigger, for the stretch of time that new rows reach.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.events import inside_unit_circle, points, readings
from quarry.functions.rules import LISTEN_COUNTS, is_card, session_seconds, valid_listen, valid_session
from quarry.functions.text import HASHTAG_PATTERN, tag_tokens
from quarry.functions.time import parse_second_stamp
from quarry.plans.music import LISTEN_SCHEMA
from quarry.plans.transit import fare_shares
from quarry.session import new_run_dir
from quarry.sources.tables import read_or_empty
from quarry.streaming.harness import (add_batch, delimited_stream, file_stream, monday, newest_batch, read_batches,
                                      run, sum_batches)

PLAYS_SCHEMA = "user_id string, track_id string, start_s bigint, end_s bigint, arrived_at timestamp_ntz"
TAPS_SCHEMA = "tapped_at timestamp_ntz, badge_id string, station string"
POSTS_SCHEMA = "posted_at timestamp_ntz, text string"
EVENTS_SCHEMA = ("event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
                 "props string")


def _source(data_dir: str, table: str, source: str | None) -> str:
    """The stream source: ``source``, or the data folder's table file.

    The file stream source lists folders or globs, not single files, so the
    table file is named through a one-file glob.
    """
    return source or f"{data_dir.rstrip('/')}/{table}.[p]arquet"


def _state(spark: SparkSession, name: str, state_dir: str | None) -> str:
    return state_dir.rstrip("/") if state_dir else new_run_dir(spark, name)


def _collect(stream: DataFrame, state_dir: str, name: str, trigger: str | None,
             partial: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Store what each trigger's rows come to in the table ``name``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        add_batch(partial(batch), f"{state_dir}/{name}", batch_id)

    return run(stream, f"{state_dir}/_checkpoints/{name}", output_mode="append", batch=store, trigger=trigger)


def _collected(spark: SparkSession, state_dir: str, name: str, schema: str) -> DataFrame:
    return read_or_empty(spark, f"{state_dir}/{name}", f"{schema}, batch_id bigint")


# -- Listening sessions ---------------------------------------------------------

def start_plays_ingest(spark: SparkSession, source: str, state_dir: str, trigger: str | None = None,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Validate the session stream into an append-only typed table and a quarantine.

    Both outputs are file sinks, which commit each micro-batch exactly once
    through their own log, so a restart neither loses nor repeats rows.
    """
    plays = file_stream(spark, source, PLAYS_SCHEMA, max_files_per_trigger)
    ok = valid_session() & F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
    good = plays.where(ok).select("user_id", "track_id", "start_s", "end_s",
                                  session_seconds().alias("duration_s"), "arrived_at")
    bad = plays.where(~F.coalesce(ok, F.lit(False)))
    return [run(good, f"{state_dir}/_checkpoints/plays", output_mode="append",
                sink_path=f"{state_dir}/plays", trigger=trigger),
            run(bad, f"{state_dir}/_checkpoints/quarantine", output_mode="append",
                sink_path=f"{state_dir}/quarantine", trigger=trigger)]


def plays_stream_ingest(spark: SparkSession, data_dir: str, source: str | None = None,
                        state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the session stream into the typed plays table; returns the table."""
    state = _state(spark, "plays_stream_ingest", state_dir)
    start_plays_ingest(spark, _source(data_dir, "plays", source), state,
                       max_files_per_trigger=max_files_per_trigger)
    return spark.read.parquet(f"{state}/plays")


LISTENING_TIME = "track_id string, user_id string, seconds bigint"


def start_listening_time(spark: SparkSession, source: str, state_dir: str, trigger: str | None = "5 minutes",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count listening seconds per (track, user); every trigger adds its sessions to the counters."""
    plays = file_stream(spark, source, PLAYS_SCHEMA, max_files_per_trigger)
    return _collect(plays, state_dir, "counters", trigger, lambda batch: (
        batch.where(valid_session()).groupBy("track_id", "user_id")
        .agg(F.sum(session_seconds()).cast("bigint").alias("seconds"))))


def listening_time(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counter table so far, one row per track and user."""
    return sum_batches(_collected(spark, state_dir, "counters", LISTENING_TIME), ["track_id", "user_id"])


def stream_listening_time(spark: SparkSession, data_dir: str, source: str | None = None,
                          state_dir: str | None = None, trigger: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the session stream; returns the counter table (one row per track and user)."""
    state = _state(spark, "stream_listening_time", state_dir)
    start_listening_time(spark, _source(data_dir, "plays", source), state, trigger, max_files_per_trigger)
    return listening_time(spark, state)


# -- Listening log ------------------------------------------------------------------

PAIR = ["user_id", "track_id"]
COUNTERS = "user_id string, track_id string, " + ", ".join(f"{c} bigint" for c in LISTEN_COUNTS)


def start_counters(spark: SparkSession, log_dir: str, state_dir: str, trigger: str | None = "5 minutes",
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow a folder of listening logs and add each new file's valid lines to the counters.

    The stream's checkpoint records which files are loaded.  A trigger may take many files; what each of
    them adds is stored apart.
    """
    lines = file_stream(spark, log_dir, LISTEN_SCHEMA, max_files_per_trigger)
    return _collect(lines, state_dir, "pairs", trigger, lambda batch: (
        batch.where(valid_listen()).groupBy(*PAIR, "source_file")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in LISTEN_COUNTS])))


def counters(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counter table so far, one row per user and track."""
    return sum_batches(_collected(spark, state_dir, "pairs", f"{COUNTERS}, source_file string"), PAIR, ["source_file"])


def increment_counters(spark: SparkSession, log_dir: str, state_dir: str | None = None,
                       files_per_batch: int = 1000) -> DataFrame:
    """Load the log files that the counter table lacks, oldest first, and return the table.

    A job that stops resumes with the next files, and no file is ever added twice.  Every trigger has a fixed
    cost, so waiting files are taken many at a time.
    """
    state = _state(spark, "increment_counters", state_dir)
    start_counters(spark, log_dir, state, None, files_per_batch)
    return counters(spark, state)


# -- Readings and points from events ----------------------------------------------

RUNNING_MAX = "place string, max_temperature double"


def start_running_max(spark: SparkSession, source: str, state_dir: str, trigger: str | None = "10 seconds",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Highest temperature of each place that a trigger brings."""
    events = file_stream(spark, source, EVENTS_SCHEMA, max_files_per_trigger)
    return _collect(events, state_dir, "maxima", trigger, lambda batch: (
        readings(batch).groupBy("place").agg(F.max("temperature").alias("max_temperature"))))


def running_max(spark: SparkSession, state_dir: str) -> DataFrame:
    """The highest temperature per place so far; a place that falls silent keeps its maximum."""
    maxima = _collected(spark, state_dir, "maxima", RUNNING_MAX)
    return maxima.groupBy("place").agg(F.max("max_temperature").alias("max_temperature"))


def stream_running_max(spark: SparkSession, data_dir: str, source: str | None = None,
                       state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the readings; returns the maximum per place."""
    state = _state(spark, "stream_running_max", state_dir)
    start_running_max(spark, _source(data_dir, "events", source), state, None, max_files_per_trigger)
    return running_max(spark, state)


RATIO = "points bigint, inside bigint"
RATIO_WINDOWS = "window_start timestamp_ntz, points bigint, inside bigint"


def _inside(grouped: GroupedData) -> DataFrame:
    return grouped.agg(F.count(F.lit(1)).alias("points"), F.count_if(inside_unit_circle()).alias("inside"))


def _with_ratio(df: DataFrame) -> DataFrame:
    return df.where("points > 0").withColumn("ratio", F.lit(4.0) * F.col("inside") / F.col("points"))


def start_ratio_cumulative(spark: SparkSession, source: str, state_dir: str, trigger: str | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Points and points inside the unit circle over the whole stream so far."""
    events = file_stream(spark, source, EVENTS_SCHEMA, max_files_per_trigger)
    return _collect(events, state_dir, "totals", trigger, lambda batch: _inside(points(batch).groupBy()))


def stream_ratio_cumulative(spark: SparkSession, data_dir: str, source: str | None = None,
                            state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the points; returns ``points, inside, ratio`` over all of them."""
    state = _state(spark, "stream_ratio_cumulative", state_dir)
    start_ratio_cumulative(spark, _source(data_dir, "events", source), state, None, max_files_per_trigger)
    return _with_ratio(sum_batches(_collected(spark, state, "totals", RATIO), []))


def start_ratio_tumbling(spark: SparkSession, source: str, state_dir: str, trigger: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Points and points inside per ten-second window of the points' time stamps."""
    events = file_stream(spark, source, EVENTS_SCHEMA, max_files_per_trigger)
    return _collect(events, state_dir, "windows", trigger, lambda batch: (
        _inside(points(batch).groupBy(F.window("ts", "10 seconds").alias("w")))
        .select(F.col("w.start").alias("window_start"), "points", "inside")))


def stream_ratio_tumbling(spark: SparkSession, data_dir: str, source: str | None = None,
                          state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the points; returns ``window_start, points, inside, ratio`` per window."""
    state = _state(spark, "stream_ratio_tumbling", state_dir)
    start_ratio_tumbling(spark, _source(data_dir, "events", source), state, None, max_files_per_trigger)
    return _with_ratio(sum_batches(_collected(spark, state, "windows", RATIO_WINDOWS), ["window_start"]))


# -- Gate entries -------------------------------------------------------------------

FARE_COUNTS = "station string, taps bigint, cards bigint"


def start_fare_mix(spark: SparkSession, source: str, state_dir: str, trigger: str | None = None,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Tap and card counts per station since the stream started."""
    taps = file_stream(spark, source, TAPS_SCHEMA, max_files_per_trigger)
    return _collect(taps, state_dir, "stations", trigger, lambda batch: (
        batch.where(F.col("badge_id").isNotNull()).groupBy("station")
        .agg(F.count(F.lit(1)).alias("taps"), F.count_if(is_card(F.col("badge_id"))).alias("cards"))))


def stream_fare_mix(spark: SparkSession, data_dir: str, source: str | None = None,
                    state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the gate entries; returns ticket and card percentages per station."""
    state = _state(spark, "stream_fare_mix", state_dir)
    start_fare_mix(spark, _source(data_dir, "badge_taps", source), state, None, max_files_per_trigger)
    return fare_shares(sum_batches(_collected(spark, state, "stations", FARE_COUNTS), ["station"]))


RIDERS = "window_end timestamp_ntz, riders bigint"
BOARD = RIDERS + ", busiest_station string, station_riders bigint"
PANES = "pane_start timestamp_ntz, entries bigint"
STATION_PANES = PANES + ", station string"


def start_occupancy(spark: SparkSession, source: str, state_dir: str, trigger: str | None = "30 seconds",
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish the riders in the network every 30 seconds, correcting earlier figures for late entries."""
    taps = file_stream(spark, source, TAPS_SCHEMA, max_files_per_trigger)
    return _publish_panes(taps, state_dir, trigger, [], PANES, occupancy_from_panes)


def _publish_panes(taps: DataFrame, state_dir: str, trigger: str | None, by: list[str], schema: str,
                   figures: Callable[[DataFrame, DataFrame], DataFrame]) -> StreamingQuery:
    """Count entries per 30-second pane and publish ``figures`` for the instants that new entries reach.

    An entry reaches the 45 minutes after it, which may go on into the next day.  So the figures of a day
    need all panes of this day and of the day before, whichever batch brought them.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        added = (batch.groupBy(F.window("tapped_at", "30 seconds").alias("w"), *by)
                 .agg(F.count(F.lit(1)).alias("entries"))
                 .select(F.col("w.start").alias("pane_start"), "entries", *by)).persist()
        add_batch(added, f"{state_dir}/panes", batch_id, "pane_start")
        reached = [r.day for r in _reach(added).select(F.col("day").cast("date")).distinct().collect()]
        needed = {monday(day - timedelta(days=back)) for day in reached for back in (0, 1)}
        panes = read_batches(batch.sparkSession, f"{state_dir}/panes", schema).where(F.col("week").isin(needed))
        known = sum_batches(panes, ["pane_start", *by])
        add_batch(figures(known, added), f"{state_dir}/riders", batch_id, "window_end")
        added.unpersist()

    return run(taps, f"{state_dir}/_checkpoints/panes", output_mode="append", batch=publish, trigger=trigger)


def _seconds(n: int) -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(n))


def _reach(panes: DataFrame, span_seconds: int = 45 * 60, step_seconds: int = 30) -> DataFrame:
    """The panes with the ``first`` and ``last`` instant that they count for, on each ``day`` of these."""
    first = F.col("pane_start") + _seconds(step_seconds)
    last = F.col("pane_start") + _seconds(span_seconds)
    days = F.array_distinct(F.array(*[at.cast("date").cast("timestamp_ntz") for at in (first, last)]))
    return panes.select("*", first.alias("first"), last.alias("last"), F.explode(days).alias("day"))


def occupancy_from_panes(panes: DataFrame, added: DataFrame | None = None, by: Sequence[str] = (),
                         span_seconds: int = 45 * 60, step_seconds: int = 30) -> DataFrame:
    """Riders at each step boundary ``t``: entries with ``t - span <= time < t``, for each of ``by``.

    A sweep instead of copying every pane into ``span / step`` windows: a
    pane starting at ``s`` counts for ``t`` in ``[s + step, s + span]``, so it
    adds its entries at ``s + step`` and removes them one step after
    ``s + span``.  The running level is a window sum per calendar day (each
    pane also joins the next day when its reach crosses midnight), so a
    window never holds more than a day of panes whatever the data volume.
    Only the instants where the level is positive are generated.  With ``added``
    panes, these are, for each day, the instants from the first to the last that
    they reach; ``panes`` must hold all panes that count for them.
    """
    step, one_day = _seconds(step_seconds), F.make_dt_interval(F.lit(1))
    reach = _reach(panes, span_seconds, step_seconds)
    low, high = F.col("day"), F.col("day") + one_day
    if added is not None:
        wanted = _reach(added, span_seconds, step_seconds).groupBy("day").agg(
            F.min("first").alias("low"), (F.max("last") + step).alias("high"))
        reach = reach.join(wanted, "day")
        low, high = F.greatest(low, "low"), F.least(high, "high")
    reach = reach.withColumns({"low": low, "high": high})
    span = ["day", "low", "high"]
    events = (reach.select(*span, *by, F.col("first").alias("at"), F.col("entries").alias("delta"))
              .unionByName(reach.select(*span, *by, (F.col("last") + step).alias("at"),
                                        (-F.col("entries")).alias("delta")))
              .groupBy(*span, *by, "at").agg(F.sum("delta").alias("delta")))
    order = Window.partitionBy("day", *by).orderBy("at")
    levels = events.select(
        "low", "high", *by, "at",
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("riders"),
        F.lead("at").over(order).alias("next_at"))
    lo = F.greatest("at", "low")
    hi = F.least(F.coalesce("next_at", "high"), F.col("high"))
    return (levels.where((F.col("riders") > 0) & (lo < hi))
            .select(F.explode(F.sequence(lo, hi - step, step)).alias("window_end"), *by,
                    F.col("riders").cast("bigint").alias("riders")))


def stream_occupancy(spark: SparkSession, data_dir: str, source: str | None = None,
                     state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the gate entries; returns riders in the network every 30 seconds."""
    state = _state(spark, "stream_occupancy", state_dir)
    start_occupancy(spark, _source(data_dir, "badge_taps", source), state, None, max_files_per_trigger)
    return newest_batch(read_batches(spark, f"{state}/riders", RIDERS), ["window_end"])


def start_metro_board(spark: SparkSession, source: str, state_dir: str, trigger: str | None = "30 seconds",
                      max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Follow a folder of gate log lines and publish riders and busiest station every 30 seconds.

    A line holds the second of the entry (``dd_MM_yyyy_HH_mm_ss``), the badge and the station, one space
    between them.  Any other line goes to the quarantine.
    """
    lines = delimited_stream(spark, source, "stamp string, badge_id string, station string", keep_malformed=True,
                             max_files_per_trigger=max_files_per_trigger, trim_trailing=False)
    at = parse_second_stamp(F.col("stamp"))
    valid = F.coalesce(~F.col("_malformed") & at.isNotNull() & (F.col("badge_id") != "") & (F.col("station") != ""),
                       F.lit(False))
    taps = lines.where(valid).select(at.alias("tapped_at"), "station")
    return [_publish_panes(taps, state_dir, trigger, ["station"], STATION_PANES, _board),
            run(lines.where(~valid).select("_line"), f"{state_dir}/_checkpoints/quarantine", output_mode="append",
                sink_path=f"{state_dir}/quarantine", trigger=trigger)]


def _board(panes: DataFrame, added: DataFrame) -> DataFrame:
    """Riders and busiest station at the instants, from the first to the last of each day, that ``added`` reaches.

    A task takes a day at a time, which has no more rows than stations times panes however many people enter.
    """
    wanted = _reach(added).groupBy("day").agg(F.min("first").alias("low"), F.max("last").alias("high"))
    near = _reach(panes).join(F.broadcast(wanted), "day").where(
        (F.col("last") >= F.col("low")) & (F.col("first") <= F.col("high")))
    # With a number given, days stay spread over tasks, however small their panes are when stored.
    tasks = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (near.select("day", "low", "high", "first", "station", "entries").repartition(tasks, "day")
            .groupBy("day").applyInPandas(_board_of_day, BOARD))


def _board_of_day(panes: pd.DataFrame) -> pd.DataFrame:
    """The board of one day, from the panes that count on it with the ``first`` instant of each."""
    step, instants, stay = pd.Timedelta(seconds=30), 24 * 120, 45 * 2
    day, low, high = panes[["day", "low", "high"]].iloc[0]
    first = ((panes["first"] - day) // step).to_numpy()
    begin, end = np.maximum(first, 0), np.minimum(first + stay, instants)
    entries = panes["entries"].to_numpy()
    codes, names = pd.factorize(panes["station"], sort=True)
    riders, most, busiest = (np.zeros(instants, np.int64) for _ in range(3))
    by_station = np.argsort(codes, kind="stable")
    for code, rows in enumerate(np.split(by_station, np.cumsum(np.bincount(codes))[:-1])):
        change = np.zeros(instants + 1, np.int64)
        np.add.at(change, begin[rows], entries[rows])
        np.subtract.at(change, end[rows], entries[rows])
        level = np.cumsum(change[:-1])
        riders += level
        more = level > most  # a tie stays with the first name
        most[more], busiest[more] = level[more], code
    shown = np.flatnonzero(riders)
    shown = shown[(shown >= (low - day) // step) & (shown <= (high - day) // step)]
    return pd.DataFrame({"window_end": day + shown * step, "riders": riders[shown],
                         "busiest_station": np.asarray(names, object)[busiest[shown]], "station_riders": most[shown]})


def metro_board(spark: SparkSession, state_dir: str) -> DataFrame:
    """The board as published so far.

    Instants up to 45 minutes after the last entry are there too, with the riders known by now.
    """
    return newest_batch(read_batches(spark, f"{state_dir}/riders", BOARD), ["window_end"])


def live_metro_board(spark: SparkSession, source: str, state_dir: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a folder of gate log lines; returns the board of every 30 seconds with riders."""
    state = _state(spark, "live_metro_board", state_dir)
    start_metro_board(spark, source, state, None, max_files_per_trigger)
    return metro_board(spark, state)


# -- Posts ------------------------------------------------------------------------------

TAG_WINDOWS = "window_start timestamp_ntz, window_end timestamp_ntz, tag string, count bigint"
CHARTS = "window_start timestamp_ntz, window_end timestamp_ntz, rank int, tag string, count bigint"
TAG_KEY = ["window_start", "window_end", "tag"]
TOP = 10


def start_tag_windows(spark: SparkSession, source: str, state_dir: str, length: str, slide: str | None = None,
                      trigger: str | None = None, pattern: str = HASHTAG_PATTERN,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count tags per event-time window (tumbling, or sliding by ``slide``) and publish each window's top ten.

    A window is published once it is over: when a tag of a window that begins at its end or later has come
    in.  Late tags correct the charts that they belong to.
    """
    window = F.window("posted_at", length, slide) if slide else F.window("posted_at", length)
    latest: list[datetime | None] = []  # start of the latest window so far, read back after a restart

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tags = batch.select("posted_at", F.explode(tag_tokens(F.col("text"), pattern)).alias("tag"))
        added = (tags.groupBy(window.alias("w"), "tag").agg(F.count(F.lit(1)).alias("count"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "tag", "count")).persist()
        add_batch(added, f"{state_dir}/tag_counts", batch_id, "window_start")
        counts = _tag_counts(spark, state_dir)
        if not latest:
            latest.append(counts.where(F.col("batch_id") < batch_id).agg(F.max("window_start")).first()[0])
        before, newest = latest[0], added.agg(F.max("window_start")).first()[0]
        if newest is not None:
            latest[0] = newest = max(newest, before or newest)
            days = [r.day for r in added.select(F.col("window_start").cast("date").alias("day")).distinct().collect()]
            # A window that was open before began a day earlier at most.
            near, due = F.col("week").isin({monday(day) for day in days}), F.col("touched")
            if before is not None:
                near |= F.col("week") >= monday(before.date() - timedelta(days=1))
                due |= F.col("window_end") > F.lit(before)
            closed = sum_batches(counts.where(near & (F.col("window_end") <= F.lit(newest))), TAG_KEY)
            touched = added.select("window_start", F.lit(True).alias("touched")).distinct()
            charts = rank_tags(closed.join(touched, "window_start", "left").where(due).drop("touched"))
            add_batch(charts, f"{state_dir}/charts", batch_id, "window_start")
        added.unpersist()

    posts = file_stream(spark, source, POSTS_SCHEMA, max_files_per_trigger)
    return run(posts, f"{state_dir}/_checkpoints/tag_counts", output_mode="append", batch=publish, trigger=trigger)


def _tag_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_batches(spark, f"{state_dir}/tag_counts", TAG_WINDOWS)


def rank_tags(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` tags of every window: count descending, then tag ascending by code point."""
    order = Window.partitionBy("window_start", "window_end").orderBy(F.col("count").desc(), F.col("tag").asc())
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_tags_so_far(spark: SparkSession, state_dir: str) -> DataFrame:
    """The charts that ``start_tag_windows`` has published: those of all windows that are over."""
    return newest_batch(read_batches(spark, f"{state_dir}/charts", CHARTS), ["window_start", "window_end", "rank"])


def all_top_tags(spark: SparkSession, state_dir: str) -> DataFrame:
    """The published charts and those of the windows still open, for a stream that has ended."""
    counts = _tag_counts(spark, state_dir)
    still_open = counts.where(F.col("window_end") > counts.agg(F.max("window_start")).scalar())
    return top_tags_so_far(spark, state_dir).unionByName(rank_tags(sum_batches(still_open, TAG_KEY)))


def with_previous_rank(charts: DataFrame, slide_seconds: int = 10) -> DataFrame:
    """Adds each tag's rank in the chart ``slide_seconds`` before, null if it was not in it."""
    before = charts.select((F.col("window_end") + _seconds(slide_seconds)).alias("window_end"), "tag",
                           F.col("rank").alias("previous_rank"))
    return charts.join(before, ["window_end", "tag"], "left")


def _tag_windows(spark: SparkSession, data_dir: str, name: str, length: str, slide: str | None,
                 source: str | None, state_dir: str | None, max_files_per_trigger: int | None,
                 pattern: str = HASHTAG_PATTERN) -> DataFrame:
    state = _state(spark, name, state_dir)
    start_tag_windows(spark, _source(data_dir, "posts", source), state, length, slide, None, pattern,
                      max_files_per_trigger)
    return all_top_tags(spark, state)


def live_hashtag_chart(spark: SparkSession, data_dir: str, source: str | None = None,
                       state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the posts; every ten seconds the top ten tags of the last 30, with their ranks before.

    While ``start_tag_windows`` runs, ``with_previous_rank(top_tags_so_far(...))`` reads the same charts.
    """
    charts = _tag_windows(spark, data_dir, "live_hashtag_chart", "30 seconds", "10 seconds", source, state_dir,
                          max_files_per_trigger)
    return with_previous_rank(charts).select("window_end", "rank", "tag", "count", "previous_rank")


def stream_top_hashtags_tumbling(spark: SparkSession, data_dir: str, source: str | None = None,
                                 state_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the posts; the top ten tags of every one-second window."""
    ranked = _tag_windows(spark, data_dir, "stream_top_hashtags_tumbling", "1 second", None, source,
                          state_dir, max_files_per_trigger)
    return ranked.select("window_start", "rank", "tag", "count")


def stream_top_hashtags_sliding(spark: SparkSession, data_dir: str, source: str | None = None,
                                state_dir: str | None = None, max_files_per_trigger: int | None = None,
                                pattern: str = HASHTAG_PATTERN) -> DataFrame:
    """Replay the posts; the top ten tags of every 30-second window, one every 10 seconds."""
    ranked = _tag_windows(spark, data_dir, "stream_top_hashtags_sliding", "30 seconds", "10 seconds",
                          source, state_dir, max_files_per_trigger, pattern)
    return ranked.select("window_start", "window_end", "rank", "tag", "count")


# Items that a frequency sketch tracks.  Counts are off by 3.5 / 2**19 of all tokens at most, which is below
# a hundredth of the count of any tag with a thousandth of the tokens.
TRACKED_TAGS = 390_000
TAG_SKETCH = ("tokens bigint, sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: string,"
              " itemDataTypeDDL: string>")


def start_tag_sketch(spark: SparkSession, source: str, state_dir: str, trigger: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Sketch how often each tag occurs; a sketch has a bounded size however many tags there are."""
    def sketch(batch: DataFrame) -> DataFrame:
        tags = batch.select(F.explode(tag_tokens(F.col("text"))).alias("tag"))
        return tags.agg(F.count(F.lit(1)).alias("tokens"),
                        F.expr(f"approx_top_k_accumulate(tag, {TRACKED_TAGS})").alias("sketch"))

    posts = file_stream(spark, source, POSTS_SCHEMA, max_files_per_trigger)
    return _collect(posts, state_dir, "tag_sketch", trigger, sketch)


def frequent_tags(spark: SparkSession, state_dir: str, support: float = 0.001) -> DataFrame:
    """Tags with at least ``support`` of all tag tokens so far, with their estimated counts."""
    most = min(TRACKED_TAGS, int(2 / support))
    once = _collected(spark, state_dir, "tag_sketch", TAG_SKETCH).groupBy("batch_id").agg(
        F.any_value("tokens").alias("tokens"), F.any_value("sketch").alias("sketch"))
    merged = once.groupBy().agg(F.sum("tokens").alias("tokens"),
                                F.expr(f"approx_top_k_combine(sketch, {TRACKED_TAGS})").alias("sketch"))
    return (merged.where("tokens > 0").select("tokens", F.expr(f"inline(approx_top_k_estimate(sketch, {most}))"))
            .where(F.col("count") >= F.lit(support) * F.col("tokens"))
            .select(F.col("item").alias("tag"), F.col("count").cast("double").alias("est_count")))


def approx_top_hashtags(spark: SparkSession, data_dir: str, source: str | None = None,
                        state_dir: str | None = None, support: float = 0.001,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the posts; the tags with at least ``support`` of all tag tokens, estimated in bounded memory."""
    state = _state(spark, "approx_top_hashtags", state_dir)
    start_tag_sketch(spark, _source(data_dir, "posts", source), state, None, max_files_per_trigger)
    return frequent_tags(spark, state, support)


# -- Final results stated in SQL (DuckDB dialect) over the raw tables. ----------------

_POINTS_SQL = """(SELECT TIMESTAMP '2024-01-01 00:00:00' + event_id * INTERVAL 50 MILLISECOND AS ts,
        CAST(((event_id * 7919) % 2048 + 2048) % 2048 AS DOUBLE) / 1024 - 1 AS x,
        CAST(((TRY_CAST(regexp_extract(props, '[0-9]+', 0) AS BIGINT) * 331 + user_id * 577) % 2048 + 2048)
             % 2048 AS DOUBLE) / 1024 - 1 AS y
   FROM events)"""

_TAGS_SQL = r"""(SELECT posted_at, tag FROM (
    SELECT posted_at, unnest(list_filter(regexp_split_to_array(coalesce(text, ''), '[ \t\r\n\f]+'),
                                         lambda w: w <> '')) AS tag FROM posts)
  WHERE regexp_matches(tag, '#tag[0-9]+'))"""

_CARD_SQL = "regexp_full_match(badge_id, '\\s*[0-9]+\\s*')"

PLAYS_STREAM_INGEST_SQL = """
SELECT user_id, track_id, start_s, end_s, end_s - start_s AS duration_s, arrived_at FROM plays
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND start_s IS NOT NULL AND end_s IS NOT NULL
  AND end_s >= start_s
"""

STREAM_LISTENING_TIME_SQL = """
SELECT track_id, user_id, sum(end_s - start_s) AS seconds FROM plays
WHERE end_s IS NOT NULL AND end_s >= start_s GROUP BY track_id, user_id
"""

STREAM_RUNNING_MAX_SQL = """
SELECT 'place' || CAST(((user_id % 30) + 30) % 30 AS VARCHAR) AS place, max(value) AS max_temperature
FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL GROUP BY 1
"""

STREAM_RATIO_CUMULATIVE_SQL = f"""
SELECT count(*) AS points, count(*) FILTER (WHERE x * x + y * y < 1) AS inside,
       4.0 * count(*) FILTER (WHERE x * x + y * y < 1) / count(*) AS ratio
FROM {_POINTS_SQL} WHERE x IS NOT NULL AND y IS NOT NULL
"""

STREAM_RATIO_TUMBLING_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, ts) AS window_start, count(*) AS points,
       count(*) FILTER (WHERE x * x + y * y < 1) AS inside,
       4.0 * count(*) FILTER (WHERE x * x + y * y < 1) / count(*) AS ratio
FROM {_POINTS_SQL} WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1
"""

STREAM_FARE_MIX_SQL = f"""
SELECT station, count(*) AS taps,
       100.0 * count(*) FILTER (WHERE NOT {_CARD_SQL}) / count(*) AS ticket_pct,
       100.0 * count(*) FILTER (WHERE {_CARD_SQL}) / count(*) AS card_pct
FROM badge_taps WHERE badge_id IS NOT NULL GROUP BY station
"""

STREAM_OCCUPANCY_SQL = """
WITH panes AS (SELECT time_bucket(INTERVAL 30 SECOND, tapped_at) AS pane_start, count(*) AS n
               FROM badge_taps GROUP BY 1)
SELECT pane_start + k * INTERVAL 30 SECOND AS window_end, sum(n) AS riders
FROM panes, range(1, 91) AS r(k) GROUP BY 1
"""

STREAM_TOP_HASHTAGS_TUMBLING_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, tag, count FROM (
  SELECT window_start, tag, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, tag) AS rank
  FROM (SELECT time_bucket(INTERVAL 1 SECOND, posted_at) AS window_start, tag, count(*) AS count
        FROM {_TAGS_SQL} GROUP BY ALL))
WHERE rank <= 10
"""

STREAM_TOP_HASHTAGS_SLIDING_SQL = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, CAST(rank AS INTEGER) AS rank,
       tag, count FROM (
  SELECT window_start, tag, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, tag) AS rank
  FROM (SELECT time_bucket(INTERVAL 10 SECOND, posted_at) - k * INTERVAL 10 SECOND AS window_start,
               tag, count(*) AS count
        FROM {_TAGS_SQL}, range(0, 3) AS r(k) GROUP BY ALL))
WHERE rank <= 10
"""

APPROX_TOP_HASHTAGS_SQL = f"""
WITH c AS (SELECT tag, count(*) AS n FROM {_TAGS_SQL} GROUP BY tag)
SELECT tag, CAST(n AS DOUBLE) AS est_count FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
"""

LIVE_HASHTAG_CHART_SQL = f"""
WITH charts AS ({STREAM_TOP_HASHTAGS_SLIDING_SQL})
SELECT c.window_end, c.rank, c.tag, c.count, b.rank AS previous_rank
FROM charts c LEFT JOIN charts b ON b.tag = c.tag AND b.window_end = c.window_end - INTERVAL 10 SECOND
"""
