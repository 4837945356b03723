"""Benchmark passages planted in documents, whole, in part and edited."""

from __future__ import annotations

import random

from quarry.llm import decontaminate
from tests.llm.odd_rows import odd_documents, prose


def benchmark(spark):
    rows = [(i, prose(900 + i, 30)) for i in range(6)] + [(50, "short item of text"), (51, None), (52, ""), (None, "?")]
    return spark.createDataFrame(rows, "item_id bigint, text string")


def edited(text: str, share: float, seed: int) -> str:
    rng, out = random.Random(seed), list(text)
    for at in rng.sample(range(len(out)), int(len(out) * share)):
        out[at] = rng.choice(["", "q", out[at] + "z"])
    return "".join(out)


def test_finds_planted_passages_and_nothing_else(spark):
    item = prose(902, 30)
    docs = [(1, prose(1) + " " + item + " " + prose(2)), (2, prose(3) + item.upper().replace(" ", ",\n ")),
            (3, prose(4) + " " + item[20:180] + " " + prose(5)), (4, prose(6) + " " + edited(item, 0.06, 1)),
            (5, prose(7, 3000)), (6, edited(item, 0.5, 2)), (7, "... Short ITEM of text!")]
    found = decontaminate.benchmark_matches(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                            benchmark(spark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 2), (2, 2), (3, 2), (4, 2), (7, 50)]
    exact = next(r for r in found if r.doc_id == 1)
    reduced = decontaminate.reduce_text(docs[0][1])
    assert reduced[exact.first_char:exact.last_char] == decontaminate.reduce_text(item)
    assert exact.fewest_edits == 0


def test_every_passage_within_the_budget_is_found():
    texts = [decontaminate.reduce_text(prose(s, 14))[:100] for s in range(40)]
    passages = decontaminate._Passages(list(range(40)), texts, 10)
    for seed in range(60):
        copy = edited(texts[seed % 40], 0.09, seed)  # at most nine edits
        found = decontaminate.find_passages([seed], [prose(99) + " " + copy + " " + prose(98)], passages)
        assert seed % 40 in set(found["item_id"])


def test_quotes_are_found_wherever_they_start():
    items = [decontaminate.reduce_text(prose(s, 40)) for s in range(900, 904)]
    passages = decontaminate._Passages(list(range(4)), items, 10)
    for item, text in enumerate(items):
        words = text.split()
        docs = [f"{prose(k)} {' '.join(words[k:k + 13])} {prose(50 + k)}" for k in range(len(words) - 12)]
        found = decontaminate.find_passages(list(range(len(docs))), docs, passages)
        assert list(found["doc_id"]) == list(range(len(docs))) and set(found["item_id"]) == {item}


def test_short_items_are_found_within_their_budget():
    text = "abcdefghijklmnopqrstuvwxyz0123456789"
    for size in range(8, 36):
        passages = decontaminate._Passages([1], [text[:size]], 10)
        copy = list(text[:size])
        for k in range(size // 10):  # spread so that few characters in a row stay the same
            copy[(k + 1) * size // (size // 10 + 1)] = "é"
        assert len(decontaminate.find_passages([5], [f"{prose(1)} {''.join(copy)} {prose(2)}"], passages)) == 1
    passages = decontaminate._Passages([1, 2, 3], ["yes", "to be", "be"], 10)
    found = decontaminate.find_passages([5, 6, 7], ["yesterday", "yesterday yes", "or to be it"], passages)
    assert list(zip(found["doc_id"], found["item_id"])) == [(6, 1), (7, 2), (7, 3)]


def test_slices_of_a_large_benchmark_give_the_same_rows(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i) + " " + prose(900 + i, 30)) for i in range(6)],
                                 "doc_id bigint, text string")
    whole = sorted(decontaminate.benchmark_matches(docs, benchmark(spark)).collect())
    monkeypatch.setattr(decontaminate, "SLICE_CHARS", 300)
    assert sorted(decontaminate.benchmark_matches(docs, benchmark(spark)).collect()) == whole
    assert len(whole) == 6


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    assert decontaminate.benchmark_matches(docs, benchmark(spark)).count() == 0
    assert decontaminate.benchmark_matches(docs, benchmark(spark).limit(0)).count() == 0
    assert decontaminate.drop_contaminated(docs, benchmark(spark)).count() == docs.count()
    copies = spark.createDataFrame([(1, prose(1))], "item_id bigint, text string")
    clean = decontaminate.drop_contaminated(docs, copies)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 3
