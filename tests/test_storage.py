"""Storage jobs: cell round trips, table copies, migration and sequence files."""

from __future__ import annotations

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.plans import documents, storage
from quarry.sources import cells
from quarry.sources.catalog import copy_table, point_to
from quarry.sources.delimited import (parse_delimited, read_delimited_lines, scan_delimited,
                                     write_delimited)
from tests.conftest import assert_same_rows, data_dir

SCALES = ["sf0.001", "odd"]

CASES = [
    (storage.scan_cells, storage.SCAN_CELLS_SQL),
    (storage.cells_to_table, storage.CELLS_TO_TABLE_SQL),
    (storage.copy_table, storage.COPY_TABLE_SQL),
    (storage.migrate_table, storage.MIGRATE_TABLE_SQL),
    (storage.export_sequence_file, storage.EXPORT_SEQUENCE_FILE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_binary_encodings_round_trip(spark):
    rows = [(1, -1, -5700.23), (2, 2**62, float("inf")), (3, None, None), (4, 0, -0.0)]
    df = spark.createDataFrame(rows, "k long, l long, d double")
    back = df.select("k", cells.decode(cells.encode(df.l, cells.LONG_BE), cells.LONG_BE, "bigint").alias("l"),
                     cells.decode(cells.encode(df.d, cells.DOUBLE_BE), cells.DOUBLE_BE, "double").alias("d"))
    assert sorted(back.collect()) == sorted(df.collect())
    big_endian = df.where("k = 1").select(cells.encode(df.l, cells.LONG_BE).alias("b")).first().b
    assert bytes(big_endian) == b"\xff" * 8
    bits = {bytes(r.b) for r in df.where("d is not null").select(cells.encode(df.d, cells.DOUBLE_BE).alias("b")).collect()}
    assert bits == {struct.pack(">d", d) for _, _, d in rows if d is not None}


def test_values_of_another_size_are_no_doubles(spark):
    values = [b"", b"\x40", bytes(9), None, struct.pack(">d", 5e-324), struct.pack(">d", 1 / 3)]
    df = spark.createDataFrame(list(enumerate(values)), "k int, b binary").coalesce(1)
    got = df.select("k", cells.decode(df.b, cells.DOUBLE_BE, "double").alias("d")).where("k > 0").collect()
    assert [r.d for r in got] == [None, None, None, 5e-324, 1 / 3]


def test_cells_pick_by_name_not_position(spark):
    # Qualifiers arrive in alphabetical order; decoding must not swap them.
    c = spark.createDataFrame([("7", "cf", "name", b"Gal"), ("7", "cf", "id", b"\x00" * 7 + b"\x05")],
                              "row_key string, family string, qualifier string, value binary")
    got = cells.cells_to_table(c, "cf", "k", "bigint",
                               {"id": (cells.LONG_BE, "bigint"), "name": (cells.TEXT, "string")})
    assert [tuple(r) for r in got.collect()] == [(7, 5, "Gal")]


def test_a_name_shows_the_newest_output_and_earlier_ones_stay(spark, tmp_path):
    for run in ("first run", "it's the second"):
        write_delimited(spark.createDataFrame([(run, 1)], "k string, n int"), str(tmp_path / run))
        point_to(spark, "newest_probe", str(tmp_path / run), "text")
        assert [r.value for r in spark.table("newest_probe").collect()] == [f"{run}\t1"]
    assert spark.read.text(str(tmp_path / "first run")).count() == 1


def test_two_runs_leave_one_set_of_lines(spark):
    runs = [documents.word_count(spark, data_dir(scale)).count() for scale in ("sf0.001", "odd")]
    assert runs[0] != runs[1] == spark.table("word_count_lines").count()


def test_copy_is_create_if_absent_unless_replaced(spark, tmp_path):
    first = spark.createDataFrame([(1, "a")], "k long, v string")
    second = spark.createDataFrame([(2, "b")], "k long, v string")
    copy_table(first, "copy_probe", str(tmp_path / "one"))
    kept = copy_table(second, "copy_probe", str(tmp_path / "two"))
    assert [tuple(r) for r in kept.collect()] == [(1, "a")]
    replaced = copy_table(second, "copy_probe", str(tmp_path / "three"), replace=True)
    assert [tuple(r) for r in replaced.collect()] == [(2, "b")]
    assert (tmp_path / "one").exists()


def test_delimited_round_trip_with_trailing_space(spark, tmp_path):
    path = tmp_path / "log.txt"
    # Made-up sales log lines; generated lines end with a space.
    path.write_text("05_03_2019_14_30 shop7 249 p12 c3 \n01_01_2020_00_00 shop1 5 p1 c1 \nbad line \n")
    schema = "stamp string, store string, price bigint, product string, category string"
    got = scan_delimited(spark, str(path), schema)
    assert [tuple(r) for r in got.collect()] == [
        ("05_03_2019_14_30", "shop7", 249, "p12", "c3"), ("01_01_2020_00_00", "shop1", 5, "p1", "c1")]
    kept = scan_delimited(spark, str(path), schema, keep_malformed=True)
    assert kept.where("_malformed").count() == 1
    write_delimited(got, str(tmp_path / "out"))
    back = read_delimited_lines(spark, str(tmp_path / "out"), schema)
    assert sorted(back.collect()) == sorted(got.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.text("abcxyz_", min_size=1, max_size=6),
                          st.integers(0, 3)), min_size=1, max_size=40),
       st.lists(st.integers(1, 5).filter(lambda n: n != 3), max_size=5))
def test_parsed_lines_round_trip_and_wrong_widths_are_flagged(spark, rows, bad_widths):
    # Generated log lines: each record ends with 0-3 trailing separators, as the logs do.
    good = [f"{a} {b} {a % 7}" + " " * pad for a, b, pad in rows]
    bad = [" ".join(["1"] * n) for n in bad_widths]
    lines = spark.createDataFrame([(v,) for v in good + bad], "value string")
    parsed = parse_delimited(lines, "a bigint, b string, c int", keep_malformed=True).collect()
    assert sorted((r.a, r.b, r.c) for r in parsed if not r._malformed) == sorted(
        (a, b, a % 7) for a, b, _ in rows)
    assert sum(r._malformed for r in parsed) == len(bad)
