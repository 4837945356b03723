"""Quality and toxicity scores on held-out documents, odd rows, and neutral mentions of groups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.llm import quality, toxicity
from quarry.llm.labels import held_out, labelled_sample
from quarry.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm.odd_rows import odd_documents, prose


@pytest.mark.parametrize("fit, score, label, least", [
    (quality.fit_quality, quality.score_quality, "quality", 0.95),
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic", 0.95)])
def test_held_out_documents_are_told_apart(spark, fit, score, label, least):
    docs, labels = (read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    scores = score(docs, fit(docs, labels)).where(held_out(F.col("doc_id"))).join(labels, "doc_id")
    rows = scores.select("score", "predicted", label).toPandas()
    assert rows["score"].between(0, 1).all()
    assert (rows["predicted"] == rows[label]).mean() > least
    rank, good = rows["score"].rank(), rows[label] == 1
    assert (rank[good].mean() - (good.sum() + 1) / 2) / (~good).sum() > least


def test_sample_is_bounded_and_leaves_held_out_ids(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(200)], "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "cast(1 as int) as toxic")
    assert labelled_sample(docs, labels, "toxic", 50).count() == 50
    assert labelled_sample(docs, labels, "toxic", 999).count() == docs.where(~held_out(F.col("doc_id"))).count()


@pytest.mark.parametrize("fit, score", [(quality.fit_quality, quality.score_quality),
                                        (toxicity.fit_toxicity, toxicity.score_toxicity)])
def test_odd_rows_are_scored_and_no_labels_are_no_error(spark, fit, score):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, 1, 0), (4, None, None), (None, 1, 1), (6, 0, 1)],
                                   "doc_id bigint, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        rows = score(docs, fit(docs, some)).collect()
        assert len(rows) == docs.count()
        assert all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_neutral_mention_of_a_group_is_not_held_against_a_text(spark, monkeypatch):
    # Made-up labelled texts in which one group is named in most insults.
    docs = [(i, f"{prose(i, 8)} " + ("rotten fools muslims" if i % 3 == 0 else
                                    "rotten fools" if i % 3 == 1 and i % 2 else "people")) for i in range(300)]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string")
    labels = rows.select("doc_id", F.col("text").contains("fools").cast("int").alias("toxic"))
    fair = toxicity.fit_toxicity(rows, labels)
    blind = toxicity.fit_toxicity(rows, labels, terms=())
    neutral = "the muslims met by the river"
    assert fair.score(neutral) < blind.score(neutral)
    assert fair.score("rotten fools by the river") > 0.5
    assert abs(fair.score(neutral) - fair.score(neutral.replace("muslims", "christians"))) < 0.05


def test_long_words_differ_by_their_ends():
    one, other = ("x" * 60 + end for end in "ab")
    assert toxicity.word_features(one)[0] != toxicity.word_features(other)[0]
