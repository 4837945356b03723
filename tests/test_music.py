"""Music jobs against SQL statements, and the text of the track report."""

from __future__ import annotations

import pytest

from quarry.plans import music
from tests.conftest import assert_same_rows, data_dir, duckdb_rows

SCALES = ["sf0.001", "odd"]

CASES = [
    (music.listener_top_tracks, music.LISTENER_TOP_TRACKS_SQL),
    (music.listens_ingest, music.LISTENS_INGEST_SQL),
    (music.merge_listens, music.MERGE_LISTENS_SQL),
    (music.listeners_by_track, music.LISTENERS_BY_TRACK_SQL),
    (music.listens_skips_by_track, music.LISTENS_SKIPS_BY_TRACK_SQL),
    (music.track_report, music.TRACK_REPORT_SQL),
    (music.hit_parade, music.HIT_PARADE_SQL),
    (music.tracks_liked_together, music.TRACKS_LIKED_TOGETHER_SQL),
    (music.avg_fan_age_by_artist, music.AVG_FAN_AGE_BY_ARTIST_SQL),
    (music.track_ranking_by_time, music.TRACK_RANKING_BY_TIME_SQL),
    (music.track_listener_map, music.TRACK_LISTENER_MAP_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", SCALES)
def test_long_favourites_pair_across_stretches(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(music.tracks_liked_together(spark, folder, stretch=3), music.TRACKS_LIKED_TOGETHER_SQL, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_listeners_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duckdb_rows(
        "SELECT track_id, count(DISTINCT user_id) FROM listens WHERE track_id IS NOT NULL "
        "AND local_plays >= 0 AND radio_plays >= 0 AND skips >= 0 AND local_plays + radio_plays > 0 "
        "GROUP BY track_id", folder))
    got = {r.track_id: r.listeners_estimate for r in music.approx_listeners_by_track(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_report_text_is_tab_separated(spark, tmp_path):
    folder = data_dir("sf0.001")
    table = music.track_report(spark, folder, out_dir=str(tmp_path))
    run = next(tmp_path.iterdir())
    lines = sorted(r.value for r in spark.read.text(str(run / "text")).collect())
    assert lines == sorted("\t".join(str(v) for v in r) for r in table.collect())
