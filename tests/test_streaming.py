"""Streaming jobs: final results against SQL, and restarts from a checkpoint."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.plans import music, stats, transit
from quarry.streaming import jobs
from quarry.streaming.harness import add_batch, newest_batch, sum_batches
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (jobs.plays_stream_ingest, jobs.PLAYS_STREAM_INGEST_SQL),
    (jobs.stream_listening_time, jobs.STREAM_LISTENING_TIME_SQL),
    (jobs.stream_running_max, jobs.STREAM_RUNNING_MAX_SQL),
    (jobs.stream_ratio_cumulative, jobs.STREAM_RATIO_CUMULATIVE_SQL),
    (jobs.stream_ratio_tumbling, jobs.STREAM_RATIO_TUMBLING_SQL),
    (jobs.stream_fare_mix, jobs.STREAM_FARE_MIX_SQL),
    (jobs.stream_occupancy, jobs.STREAM_OCCUPANCY_SQL),
    (jobs.stream_top_hashtags_tumbling, jobs.STREAM_TOP_HASHTAGS_TUMBLING_SQL),
    (jobs.stream_top_hashtags_sliding, jobs.STREAM_TOP_HASHTAGS_SLIDING_SQL),
    (jobs.approx_top_hashtags, jobs.APPROX_TOP_HASHTAGS_SQL),
    (jobs.live_hashtag_chart, jobs.LIVE_HASHTAG_CHART_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_result_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def _split(table: str, folder: str, target, parts: int) -> list:
    """Cut a table into ``parts`` files in arrival (file) order."""
    rows = pq.read_table(f"{folder}/{table}.parquet")
    size = -(-rows.num_rows // parts)
    paths = []
    for k in range(parts):
        path = target / f"part-{k:03d}.parquet"
        pq.write_table(rows.slice(k * size, size), path)
        paths.append(path)
    return paths


def _stage(files, staging, source, upto):
    for f in files[:upto]:
        dest = source / f.name
        if not dest.exists():
            dest.write_bytes(f.read_bytes())


@pytest.mark.parametrize("job,table,sql", [
    (jobs.stream_listening_time, "plays", jobs.STREAM_LISTENING_TIME_SQL),
    (jobs.plays_stream_ingest, "plays", jobs.PLAYS_STREAM_INGEST_SQL),
    (jobs.stream_top_hashtags_tumbling, "posts", jobs.STREAM_TOP_HASHTAGS_TUMBLING_SQL),
    (jobs.stream_occupancy, "badge_taps", jobs.STREAM_OCCUPANCY_SQL),
    (jobs.stream_running_max, "events", jobs.STREAM_RUNNING_MAX_SQL),
    (jobs.stream_ratio_cumulative, "events", jobs.STREAM_RATIO_CUMULATIVE_SQL),
    (jobs.live_hashtag_chart, "posts", jobs.LIVE_HASHTAG_CHART_SQL),
    (jobs.approx_top_hashtags, "posts", jobs.APPROX_TOP_HASHTAGS_SQL),
])
def test_restart_neither_loses_nor_repeats(spark, tmp_path, job, table, sql):
    folder = data_dir("odd")
    staging, source, state = tmp_path / "staging", tmp_path / "source", tmp_path / "state"
    staging.mkdir()
    source.mkdir()
    files = _split(table, folder, staging, 4)
    _stage(files, staging, source, 2)
    job(spark, folder, source=str(source), state_dir=str(state), max_files_per_trigger=1)
    # The job stops; more files arrive; it restarts from its checkpoint.
    _stage(files, staging, source, 4)
    result = job(spark, folder, source=str(source), state_dir=str(state), max_files_per_trigger=1)
    assert_same_rows(result, sql, folder)


def test_stream_equals_batch(spark):
    folder = data_dir("sf0.001")
    assert sorted(jobs.stream_fare_mix(spark, folder).collect()) == sorted(
        transit.fare_mix_by_station(spark, folder).collect())
    streamed = jobs.stream_ratio_cumulative(spark, folder).first()
    batch = stats.unit_circle_ratio(spark, folder).first()
    assert (streamed.points, streamed.inside) == (batch.points, batch.inside)


def test_delimited_stream_equals_batch_scan(spark, tmp_path):
    from quarry.sources.delimited import scan_delimited
    from quarry.streaming.harness import delimited_stream, run

    source = tmp_path / "lines"
    source.mkdir()
    # Small made-up log lines: trailing separators, a short line, a bad number.
    (source / "a.txt").write_text("1 alpha 2.5 \n2 beta 3.0\n3 gamma\n")
    (source / "b.txt").write_text("4 delta x \n5 epsilon 0.25  \n")
    schema = "id int, name string, score double"
    streamed = delimited_stream(spark, str(source), schema, keep_malformed=True,
                                max_files_per_trigger=1)
    out = tmp_path / "out"
    run(streamed, str(tmp_path / "state"), output_mode="append", sink_path=str(out))
    got = sorted(tuple(r) for r in spark.read.parquet(str(out)).collect())
    want = sorted(tuple(r) for r in scan_delimited(spark, str(source), schema,
                                                   keep_malformed=True).collect())
    assert got == want
    assert sorted(r[0] for r in got if not r[3]) == [1, 2, 5]


def test_a_batch_stored_again_counts_once(spark, tmp_path):
    for batch, rows in [(0, [("a", 5), ("b", 1)]), (1, [("a", 2)]), (1, [("a", 2)]), (2, [("a", 4), ("c", 9)])]:
        add_batch(spark.createDataFrame(rows, "k string, n bigint"), str(tmp_path / "table"), batch)
    stored = spark.read.parquet(str(tmp_path / "table"))
    assert dict(sum_batches(stored, ["k"]).collect()) == {"a": 11, "b": 1, "c": 9}
    assert dict(newest_batch(stored, ["k"]).collect()) == {"a": 4, "b": 1, "c": 9}


@pytest.mark.parametrize("files_per_batch", [1, 2, 1000])
def test_log_files_are_added_once_however_often_the_job_runs(spark, tmp_path, files_per_batch):
    folder, source, staging = data_dir("odd"), tmp_path / "source", tmp_path / "staging"
    source.mkdir()
    staging.mkdir()
    files = _split("listens", folder, staging, 5)
    for upto in (2, 5, 5):
        _stage(files, staging, source, upto)
        counted = jobs.increment_counters(spark, str(source), str(tmp_path / "state"), files_per_batch)
    assert_same_rows(counted, music.MERGE_LISTENS_SQL, folder)


def test_waiting_log_files_are_taken_together_and_counted_apart(spark, tmp_path):
    # Made-up listening log: one line in each of twelve files.
    lines = [("user", "track", 1, 2, n, f"{n:02d}.log") for n in range(12)]
    logs = spark.createDataFrame(lines, jobs.LISTEN_SCHEMA)
    logs.repartition("source_file").write.partitionBy("source_file").parquet(str(tmp_path / "logs"))
    counted = jobs.increment_counters(spark, str(tmp_path / "logs"), str(tmp_path / "state"))
    assert [tuple(r) for r in counted.collect()] == [("user", "track", 12, 24, 66)]
    stored = spark.read.parquet(str(tmp_path / "state" / "pairs"))
    assert {r.batch_id for r in stored.collect()} == {0}
    assert sorted((r.source_file, r.skips) for r in stored.collect()) == [(f"{n:02d}.log", n) for n in range(12)]


def test_open_windows_are_not_in_the_running_chart(spark, tmp_path):
    # Made-up posts.
    posts = [("2024-01-01 00:00:01", "#tag1"), ("2024-01-01 00:00:31", "#tag2")]
    spark.createDataFrame(posts, "posted_at string, text string").select(
        F.col("posted_at").cast("timestamp_ntz"), "text").write.parquet(str(tmp_path / "posts"))
    jobs.start_tag_windows(spark, str(tmp_path / "posts"), str(tmp_path / "state"), "30 seconds", "10 seconds")
    chart = jobs.with_previous_rank(jobs.top_tags_so_far(spark, str(tmp_path / "state")))
    got = sorted((str(r.window_end)[-8:], r["rank"], r.tag, r.previous_rank) for r in chart.collect())
    assert got == [("00:00:10", 1, "#tag1", None), ("00:00:20", 1, "#tag1", 1), ("00:00:30", 1, "#tag1", 1)]


def test_late_tags_correct_closed_windows(spark, tmp_path):
    # Made-up posts, one file and trigger for each; the third closes windows in which it has no tag.
    source, state = tmp_path / "posts", str(tmp_path / "state")
    published = []
    for at, tag in [("2024-01-01 00:00:01", "#tag1"), ("2024-01-01 00:00:12", "#tag2"),
                    ("2024-01-02 00:00:31", "#tag3"), ("2024-01-01 00:00:02", "#tag2"), ("2023-12-31 23:59:59", "#tag4")]:
        post = spark.createDataFrame([(at, tag)], "posted_at string, text string")
        post.select(F.col("posted_at").cast("timestamp_ntz"), "text").write.mode("append").parquet(str(source))
        jobs.start_tag_windows(spark, str(source), state, "10 seconds")
        charts = jobs.top_tags_so_far(spark, state).orderBy("window_end", "rank").collect()
        published.append([(str(r.window_end)[8:], r["rank"], r.tag, r["count"]) for r in charts])
    first, second = ("01 00:00:10", 1, "#tag1", 1), ("01 00:00:20", 1, "#tag2", 1)
    corrected = [first, ("01 00:00:10", 2, "#tag2", 1), second]
    assert published == [[], [first], [first, second], corrected, [("01 00:00:00", 1, "#tag4", 1), *corrected]]


def test_a_day_old_entry_lowers_no_later_figure(spark, tmp_path):
    # Made-up gate entries around midnight; the last one arrives a day late.
    source, state = tmp_path / "taps", str(tmp_path / "state")
    times = [["2024-03-02 23:50:10"] * 5 + ["2024-03-02 23:52:10", "2024-03-01 23:49:00"], ["2024-03-01 23:50:00"]]
    figures = []
    for some in times:
        taps = spark.createDataFrame([(t, "1", "north") for t in some], "tapped_at string, badge_id string, station string")
        taps.withColumn("tapped_at", F.col("tapped_at").cast("timestamp_ntz")).write.mode("append").parquet(str(source))
        riders = jobs.stream_occupancy(spark, "", source=str(source), state_dir=state)
        figures.append({str(r.window_end): r.riders for r in riders.collect()})
    before, after = figures
    assert before["2024-03-02 23:52:30"] == after["2024-03-02 23:52:30"] == 6
    assert before["2024-03-02 00:30:00"] == 1 and after["2024-03-02 00:30:00"] == 2
    assert all(after[t] - n in (0, 1) for t, n in before.items()) and "2024-03-02 00:35:00" in after


def test_late_line_corrects_the_board_and_bad_lines_are_set_aside(spark, tmp_path):
    # Made-up gate log: the second file is late, and has a short line and one that names no real second.
    log, state = tmp_path / "log", str(tmp_path / "state")
    log.mkdir()
    (log / "1.txt").write_text("01_03_2024_23_50_10 1 north\n01_03_2024_23_50_11 2 south\n")
    jobs.live_metro_board(spark, str(log), state)
    (log / "2.txt").write_text("01_03_2024_23_40_00 3 south\n01_03_2024_23_40_00 south\n01_03_2024_23_40_60 4 south\n")
    board = {str(r.window_end): tuple(r)[1:] for r in jobs.live_metro_board(spark, str(log), state).collect()}
    assert board["2024-03-01 23:40:30"] == (1, "south", 1)
    assert board["2024-03-01 23:50:30"] == (3, "south", 2)
    assert board["2024-03-02 00:25:30"] == (2, "north", 1)  # a tie goes to the first name
    assert max(board) == "2024-03-02 00:35:00" and len(board) == 110
    assert spark.read.parquet(f"{state}/quarantine").count() == 2


def test_board_of_a_day_has_one_row_an_instant(spark):
    # Made-up panes: one from the evening before, and two stations that tie.
    day = pd.Timestamp("2024-03-02")
    panes = pd.DataFrame([("2024-03-01 23:16:00", "west", 5), ("2024-03-02 00:00:30", "south", 2),
                          ("2024-03-02 00:00:30", "north", 2)], columns=["first", "station", "entries"])
    panes = panes.assign(first=pd.to_datetime(panes["first"]), day=day, low=day, high=day + pd.Timedelta(minutes=1))
    board = jobs._board_of_day(panes)
    assert [(str(r.window_end)[11:], *r[1:]) for r in board.itertuples(index=False)] == [
        ("00:00:00", 5, "west", 5), ("00:00:30", 9, "west", 5), ("00:01:00", 4, "north", 2)]
