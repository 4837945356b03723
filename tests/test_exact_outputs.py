"""Types, order and names of outputs on small made-up rows that once came out changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.time import parse_minute_stamp
from quarry.operators.keyed import read_value
from quarry.plans import documents, matrix, search, transit
from quarry.sources.sequence import read_sequence_file, write_sequence_file
from quarry.streaming import jobs as streams
from tests.conftest import data_dir


def taps(spark, folder, rows):
    spark.createDataFrame(rows, "tapped_at timestamp_ntz, badge_id string, station string").write.parquet(
        f"{folder}/badge_taps.parquet")
    return str(folder)


def test_stamps_and_numbers_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("01_02_2023_10_20\n", "01_02_2023_10_20", "12\n", "12")], "a string, b string, c string, d string")
    got = row.select(parse_minute_stamp(F.col("a")), parse_minute_stamp(F.col("b")),
                     read_value(F.col("c"), "bigint"), read_value(F.col("d"), "bigint")).first()
    assert tuple(got) == (None, dt.datetime(2023, 2, 1, 10, 20), None, 12)


def test_returned_index_is_in_word_order(spark):
    words = [r.word for r in documents.inverted_index(spark, data_dir("sf0.1")).select("word").collect()]
    assert words == sorted(words) and len(words) > 1000


def test_sequence_file_takes_keys_of_any_size(spark, tmp_path):
    rows = [(1, "a"), (3_000_000_000, "b"), (-5, None)]
    write_sequence_file(spark.createDataFrame(rows, "key bigint, value string").coalesce(1), "key", "value", f"{tmp_path}/s")
    back = read_sequence_file(spark, f"{tmp_path}/s")
    assert back.dtypes == [("key", "bigint"), ("value", "string")]
    assert {tuple(r) for r in back.collect()} == set(rows)


def test_station_names_stay_as_stored(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, 8)
    folder = taps(spark, tmp_path, [(at, "1", "007"), (at, "2", "12"), (at, "3", ""), (at, "4", "A/b c")])
    rows = transit.entries_by_station_hour(spark, folder)
    assert rows.dtypes == [("station", "string"), ("hour", "int"), ("entries", "bigint")]
    assert {r.station for r in rows.collect()} == {"007", "12", "", "A/b c"}


def test_occupancy_has_no_time_zone(spark, tmp_path):
    folder = taps(spark, tmp_path, [(dt.datetime(2024, 3, 31, 2, 10), "1", "x"), (dt.datetime(2024, 3, 30, 23, 50), "2", "x")])
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = streams.stream_occupancy(spark, folder, state_dir=f"{tmp_path}/state")
        ends = [r.window_end for r in rows.orderBy("window_end").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert dict(rows.dtypes)["window_end"] == "timestamp_ntz"
    step = dt.timedelta(seconds=30)
    assert ends == [start + step * i for start in (dt.datetime(2024, 3, 30, 23, 50), dt.datetime(2024, 3, 31, 2, 10))
                    for i in range(1, 91)]


def test_counters_resume_in_a_folder_with_a_space(spark, tmp_path):
    state = f"{tmp_path}/my state"
    logs = f"{data_dir('sf0.001')}/listens.[p]arquet"
    first = streams.increment_counters(spark, logs, state_dir=state)
    again = streams.increment_counters(spark, logs, state_dir=state)
    assert sorted(first.collect()) == sorted(again.collect()) and first.count() > 0


def test_open_windows_are_not_ranked(spark, tmp_path):
    posts = [(dt.datetime(2024, 1, 1, 0, 0, s), f"#tag{s}") for s in (1, 1, 2, 5)]
    spark.createDataFrame(posts, "posted_at timestamp_ntz, text string").write.parquet(f"{tmp_path}/posts.parquet")
    streams.start_tag_windows(spark, f"{tmp_path}/posts.parquet", f"{tmp_path}/state", "1 second").awaitTermination()
    ranked = streams.top_tags_so_far(spark, f"{tmp_path}/state").collect()
    assert {(r.tag, r["count"]) for r in ranked} == {("#tag1", 2), ("#tag2", 1)}


def test_search_log_lines_are_typed_or_set_aside(spark, tmp_path):
    good = ["01_02_2023_10_20 10.0.0.1 a++B+a ", "01_02_2023_10_20 x +"]
    bad = ["01_02_2023_10_20  x a", "31_02_2023_10_20 x a", "01_02_2023_10_20 x a b", "", "01_02_2023_10_20 x"]
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "one.txt").write_text("\n".join(good + bad) + "\n")
    rows = search.search_log_ingest(spark, f"{tmp_path}/log", f"{tmp_path}/out")
    at = dt.datetime(2023, 2, 1, 10, 20)
    assert sorted(map(tuple, rows.collect())) == [(at, "10.0.0.1", ["a", "B", "a"]), (at, "x", [])]
    aside = spark.read.parquet(f"{tmp_path}/out/*/quarantine")
    assert sorted(r.line for r in aside.collect()) == sorted(bad)


def test_matrix_rows_are_numbered_in_line_order(spark, tmp_path):
    lines = [f"{n} {-n} 7" for n in range(3000)]
    (tmp_path / "m").mkdir()
    for part in range(3):
        (tmp_path / "m" / f"part-{part}").write_text("\n".join(lines[part * 1000:part * 1000 + 1000]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # several blocks a file
    try:
        rows = matrix.matrix_from_text(spark, f"{tmp_path}/m").orderBy("i").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in rows] == [(n, [n, -n, 7], 3) for n in range(3000)]
