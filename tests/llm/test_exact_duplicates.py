"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm.exact_duplicates import exact_duplicates, sha256
from tests.llm.odd_rows import odd_documents


def slow_duplicates(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=repr)


def found(docs, **options) -> list[tuple]:
    return sorted((tuple(r) for r in exact_duplicates(docs, **options).collect()), key=repr)


@pytest.mark.parametrize("digest", [sha256, lambda t: F.left(t, F.lit(1)), F.length], ids=["sha256", "letter", "length"])
def test_groups_are_those_of_equal_texts_whatever_the_digest(spark, digest):
    texts = ["ab", "ba", "ab ", "Ab", "", None, "é", "é", "ab"]
    rows = [(i, texts[i * i % len(texts)]) for i in range(300)] + [(1000 + i, f"single {i}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert found(docs, salts=7, digest=digest) == slow_duplicates(rows)


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    assert found(docs) == slow_duplicates([(r.doc_id, r.text) for r in docs.collect()])
    assert found(docs.limit(0)) == []


def test_frequent_texts_are_split_over_tasks(spark):
    rows = [(i, "copy" if i % 3 else f"text {i}") for i in range(6000)]
    result = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    per_task = result.where("group_size > 1").groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 3000
