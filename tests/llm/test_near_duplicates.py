"""SimHash fingerprints, bit-sliced links and connected components against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components
from tests.llm.odd_rows import odd_documents, prose


def slow_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    width = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), 42)
              for i in range(len(words) - width + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(pairs: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in (None, "", "one", "One TWO three", "ÀB àb ÀB àb c", "a b " * 700, prose(4)):
        assert simhash.simhash(text) == slow_simhash(text)


def test_links_connect_what_is_within_the_radius(spark):
    rng = np.random.default_rng(5)
    values = []
    for base in rng.integers(0, 2**63, 12):
        for _ in range(12):
            value = int(base)
            for bit in rng.integers(0, 64, rng.integers(0, 7)):
                value ^= 1 << int(bit)
            values.append(value - (1 << 64) if value >> 63 else value)
    values = sorted(set(values))
    near = [(a, b) for a, b in combinations(values, 2) if (a ^ b) % (1 << 64) and
            ((a ^ b) % (1 << 64)).bit_count() <= 4]
    want = slow_components(near, values)
    for blocks, chunk in ((6, 4096), (5, 4096), (6, 3)):
        before, simhash.CHUNK = simhash.CHUNK, chunk  # a small chunk splits every file
        try:
            found = simhash.links(spark.createDataFrame([(v,) for v in values], "bits bigint"), 4, blocks)
            got = dict(connected_components(found).collect())
        finally:
            simhash.CHUNK = before
        assert {v: got.get(v, v) for v in values} == want


def test_components_of_a_long_path_a_star_and_loops(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 3), (3, 9)]
    got = dict(connected_components(spark.createDataFrame([*pairs, (None, 3)], "a bigint, b bigint")).collect())
    want = slow_components(pairs, sorted({n for p in pairs for n in p}))
    want.pop(5)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_odd_rows_each_get_a_component(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 11
    by_id = {r.doc_id: r for r in rows if r.doc_id}
    assert by_id[2].component_id == 1
    assert {by_id[i].component_id for i in (3, 4, 5)} == {3}
    assert by_id[3].fingerprint == "0" * 16
    assert simhash.near_duplicates(odd_documents(spark).limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 3, 6, 7, 8]
    assert kept.where("doc_id is null").count() == 2
