"""Source targets, exact balance of the cube method, and reruns."""

from __future__ import annotations

import random

import pytest

from quarry.llm import mixing
from tests.llm.odd_rows import odd_documents, prose


def test_targets_share_by_weight_up_to_three_times_a_source(spark):
    rows = [("a", 100), ("b", 10), ("c", 20), ("d", 500), (None, 0), ("e", 70)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size bigint")).collect()}
    # b and c stop at 30 and 60; a, d and e share the rest by 1, 1 and 2, where e stops at 210.
    assert got[None] == 0 and got["b"] == 30 and got["c"] == 60
    assert got["a"] == got["d"] == pytest.approx(200) and got["e"] == pytest.approx(210)
    assert sum(got.values()) == pytest.approx(700)


def test_flight_keeps_both_totals():
    rng = random.Random(1)
    for n in (0, 1, 2, 3, 50, 400):
        sizes = sorted((rng.randrange(0, 900) for _ in range(n)), reverse=True)
        shares = [rng.random() for _ in range(n)]
        moved = mixing.cube_flight(shares, sizes, rng.random)
        assert sum(0 < s < 1 for s in moved) <= 2
        assert sum(moved) == pytest.approx(sum(shares), abs=1e-5)
        assert sum(m * s for m, s in zip(moved, sizes)) == pytest.approx(sum(a * s for a, s in zip(shares, sizes)), abs=0.01)


def test_sources_meet_their_targets_in_any_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 64)  # several levels of blocks
    rows = [(i, prose(i, 5 + i % 90), f"s{i % 4 and i % 7 % 3}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    first = mixing.mix_sources(docs).toPandas().sort_values("doc_id")
    again = mixing.mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id")
    assert len(first) == 1500 and first["taken"].tolist() == again["taken"].tolist()
    for _, source in first.groupby("source"):
        assert source["taken"].sum() == pytest.approx(source["target"].iloc[0], rel=0.02)
    assert (first["taken"] <= 3 * first["size"]).all()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r.taken == r.copies * r.size for r in rows)
    assert {r.size for r in rows if r.doc_id in (3, 4, 5)} == {0}
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
