"""All stages on a small corpus with planted toxic texts, copies, benchmark items and personal data."""

from __future__ import annotations

import pytest

from tests.llm.odd_rows import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = "doc_id bigint, text string, source string"
ITEM = "which planet of the solar system has the longest day and by how many hours does it exceed the shortest one"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and a benchmark, all made up for the test."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(i, 80), f"s{i % 3}") for i in range(300)]
    rows += [(1000 + i, prose(500 + i, 30) + " vilescum grotbag " * 8 + prose(900 + i, 30), "s0") for i in range(100)]
    rows += [(2000 + i, prose(7, 80), "s1") for i in range(5)]
    rows += [(3000, f"{prose(3000, 40)} {ITEM} {prose(3001, 40)}", "s2")]
    rows += [(4000, f"{prose(4000, 40)} write to jane.roe@example.org today {prose(4001, 40)}", "s2")]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(1000 <= i < 2000)) for i, _, _ in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_clean_documents_stay(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(300))
    assert {i for i in kept["toxicity"] if 1000 <= i < 2000} == set() and clean <= kept["toxicity"].keys()
    assert kept["near_duplicates"].keys() == clean | {3000, 4000}
    assert kept["benchmark_passages"].keys() == clean | {4000}
    masked = kept["personal_data"]
    assert masked.keys() == clean | {4000} and "jane.roe" not in masked[4000]
    assert all(masked[i] == prose(i, 80) for i in clean)


def test_the_mix_holds_only_documents_that_every_stage_kept(spark, corpus):
    mix = corpus_pipeline.run(spark, corpus).collect()
    assert mix and {r.doc_id for r in mix} <= set(range(300)) | {4000}
