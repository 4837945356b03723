"""Recommendations: taste groups that are told apart, and plays that were held back."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quarry.plans.music import LISTEN_SCHEMA
from quarry.plans.recommendations import recommend
from quarry.sources.tables import read_table
from tests.conftest import data_dir


def _tracks(spark, names):
    return spark.createDataFrame([(n, n.upper()) for n in names], "track_id string, title string")


def test_listeners_get_tracks_of_their_own_group(spark):
    draw = random.Random(5)
    # Made-up listeners: each plays a third of the 60 tracks of their group.
    lines = [(f"{group}{user}", f"{group}-{track}", 1, 0, 0, "log") for group in "ab" for user in range(100)
             for track in draw.sample(range(60), 20)]
    tracks = _tracks(spark, [f"{group}-{track}" for group in "ab" for track in range(60)])
    rows = recommend(spark.createDataFrame(lines, LISTEN_SCHEMA), tracks).collect()
    assert len(rows) == 200 * 10
    assert sum(r.user_id[0] == r.track_id[0] for r in rows) >= 0.9 * len(rows)
    assert not {(r.user_id, r.track_id) for r in rows} & {line[:2] for line in lines}


def test_held_back_plays_are_found(spark):
    folder = data_dir("sf0.1")
    listens, tracks = read_table(spark, folder, "listens"), read_table(spark, folder, "tracks")
    newest = listens.agg(F.max("source_file")).scalar()
    plays = listens.where("track_id IS NOT NULL AND local_plays >= 0 AND radio_plays >= 0 AND skips >= 0 "
                          "AND local_plays + radio_plays > 0")
    old = plays.where(F.col("source_file") != newest).select("user_id", "track_id").distinct()
    new = plays.where(F.col("source_file") == newest).select("user_id", "track_id").distinct()
    fresh = {tuple(r) for r in new.join(old, ["user_id", "track_id"], "left_anti").collect()}
    heard: dict[str, set[str]] = {}
    for user, track in old.collect():
        heard.setdefault(user, set()).add(track)
    chart = [r.track_id for r in old.join(tracks, "track_id").groupBy("track_id").count()
             .orderBy(F.desc("count"), "track_id").limit(500).collect()]
    popular = sum((user, track) in fresh for user, seen in heard.items()
                  for track in [t for t in chart if t not in seen][:10])
    rows = recommend(listens.where(F.col("source_file") != newest), tracks).collect()
    hits = sum((r.user_id, r.track_id) in fresh for r in rows)
    print("hits", hits, "most popular", popular)
    assert hits >= popular / 3


def test_candidates_run_out_and_unknown_tracks_stay_away(spark):
    # Made-up lines: "x" is in no catalogue, "d" was only skipped, the last line is cut.
    lines = [("u", "a", 1, 0, 0, "log"), ("u", "b", 0, 2, 0, "log"), ("v", "a", 3, 0, 1, "log"), ("v", "c", 1, 0, 0, "log"),
             ("v", "x", 9, 0, 0, "log"), ("w", "d", 0, 0, 4, "log"), ("w", None, 1, 0, 0, "log")]
    rows = recommend(spark.createDataFrame(lines, LISTEN_SCHEMA), _tracks(spark, "abcde")).collect()
    assert {(r.user_id, r["rank"], r.track_id, r.title) for r in rows} == {("u", 1, "c", "C"), ("v", 1, "b", "B")}
    nobody = recommend(spark.createDataFrame(lines[5:], LISTEN_SCHEMA), _tracks(spark, "abcde"))
    assert nobody.columns == ["user_id", "rank", "track_id", "title", "score"] and nobody.isEmpty()
