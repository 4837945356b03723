"""Bank, transit and search jobs against their SQL statements, plus their laws."""

from __future__ import annotations

import pytest

from quarry.plans import search, transit
from tests.conftest import data_dir, duckdb_rows

SCALES = ["sf0.001", "odd"]


def test_fare_shares_sum_to_100(spark):
    for r in transit.fare_mix_by_station(spark, data_dir("odd")).collect():
        assert r.ticket_pct + r.card_pct == pytest.approx(100.0)


def test_station_folders(spark, tmp_path):
    folder = data_dir("sf0.001")
    transit.entries_by_station_hour(spark, folder, out_dir=str(tmp_path))
    run = next(tmp_path.iterdir())
    parts = {p.name for p in (run / "by_station").iterdir() if p.name.startswith("station_folder=")}
    stations = {r[0] for r in duckdb_rows("SELECT DISTINCT station FROM badge_taps", folder)}
    assert len(parts) == len(stations)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_riders_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = dict(duckdb_rows(
        "SELECT station, count(DISTINCT regexp_replace(badge_id, '^\\s+|\\s+$', '', 'g')) FROM badge_taps "
        "WHERE badge_id IS NOT NULL GROUP BY station", folder))
    got = {r.station: r.riders_estimate for r in transit.approx_riders_by_station(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_pagerank_small_graph(spark):
    from quarry.operators.graph import pagerank

    # a -> b, a -> c, b -> c, c -> a, plus a repeated edge and a dead end d.
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("a", "b"), ("c", "d")],
                                  "src string, dst string")
    got = {r.node: r.rank for r in pagerank(edges, 1).collect()}
    assert got == pytest.approx({"a": 0.5, "b": 0.5, "c": 1.5, "d": 0.5})
    two = {r.node: r.rank for r in pagerank(edges, 2).collect()}
    # d received rank but has no out-edge, so its rank is lost in round 2.
    assert two == pytest.approx({"a": 0.75, "b": 0.25, "c": 0.75, "d": 0.75})
