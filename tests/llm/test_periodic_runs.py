"""Periodic runs against a search over every period and start."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm.periodic_runs import find_runs, periodic_runs, run_report
from tests.llm.odd_rows import odd_documents


def slow_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    best: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start >= q and end + q - start >= shortest:
                best.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in best.items())


def fibonacci(n: int) -> list[str]:
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def thue_morse(n: int) -> list[str]:
    return [str(i.bit_count() % 2) for i in range(n)]


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_are_those_of_a_search_over_all_periods(shortest):
    draw = random.Random(3)
    texts = [[], ["a"], ["a"] * 2, ["a"] * 500, list("ab") * 90, fibonacci(600), thue_morse(600)]
    for letters in (1, 2, 3, 5):
        texts += [[draw.choice("abcde"[:letters]) for _ in range(draw.randrange(200))] for _ in range(60)]
    for _ in range(60):
        period = [draw.choice("abc") for _ in range(draw.randrange(1, 60))]
        texts.append(list("xyz")[:draw.randrange(4)] + (period * 9)[:draw.randrange(1, 9 * len(period))] + ["q"])
    for words in texts:
        marks = np.array([hash(w) for w in words], np.int64).view(np.uint64)
        assert [tuple(r) for r in find_runs(marks, shortest).tolist()] == slow_runs(words, shortest), words


def test_texts_keep_their_own_runs_and_lose_what_repeats(spark):
    line = "all work and no play makes a dull day"
    texts = {1: f"{line} {line}\n{line} again", 2: line, 3: "no " * 12 + "end", 4: "no " * 11, 5: "é ü " * 7}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert {i: [tuple(x) for x in r.runs] for i, r in got.items()} == {
        1: [(0, 27, 9)], 2: [], 3: [(0, 12, 1)], 4: [], 5: [(0, 14, 2)]}
    assert {i: r.collapsed for i, r in got.items()} == {
        1: line + " again", 2: line, 3: "no end", 4: ("no " * 11).strip(), 5: "é ü"}
    report = {r.doc_id: tuple(r)[1:6] for r in run_report(docs).collect()}
    assert report[1] == (1, 0, 27, 9, 3000) and report[2] == (0, None, None, None, None)


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    rows = periodic_runs(docs).collect()
    want = {r.doc_id: (r.text or "") for r in docs.collect() if r.doc_id}
    assert len(rows) == 11
    assert all(r.collapsed == " ".join(want[r.doc_id].split()) for r in rows if r.doc_id and not r.runs)
    assert run_report(docs.limit(0)).count() == 0
