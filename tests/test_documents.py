"""Text jobs against SQL statements and the small cases with known answers."""

from __future__ import annotations

from collections import Counter

import pytest

from quarry.operators import text
from quarry.plans import documents
from tests.conftest import assert_same_rows, data_dir

SCALES = ["sf0.001", "odd"]

CASES = [
    (documents.word_count, documents.WORD_COUNT_SQL),
    (documents.inverted_index, documents.INVERTED_INDEX_SQL),
    (documents.dictionary_overlap, documents.DICTIONARY_OVERLAP_SQL),
    (documents.guess_language, documents.GUESS_LANGUAGE_SQL),
    (documents.multiset_intersection, documents.MULTISET_INTERSECTION_SQL),
    (documents.document_keywords, documents.DOCUMENT_KEYWORDS_SQL),
    (documents.letter_count, documents.LETTER_COUNT_SQL),
    (documents.replicate_to_size, documents.REPLICATE_TO_SIZE_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def _docs(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def test_bag_intersection_case(spark):
    got = text.multiset_intersection(_docs(spark, "a b b c c c c"), _docs(spark, "a a b c c"))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 1), ("c", 2)]


def test_tokens_split_only_on_ascii_whitespace(spark):
    docs = _docs(spark, "x\ty\r\nz\fw  x", "no break\u000bvt", None, "")
    got = {r.word: r["count"] for r in text.word_count(docs).collect()}
    assert got == {"x": 2, "y": 1, "z": 1, "w": 1, "no break\u000bvt": 1}


def test_letter_count_keeps_tabs_and_accents(spark):
    docs = _docs(spark, "Un été à Paris", "a\tb c", None)
    got = {r.doc_id: r.letters for r in text.letter_count(docs).collect()}
    assert got == {0: 11, 1: 4, 2: 0}


def test_index_lists_are_sorted_and_unique(spark):
    docs = spark.createDataFrame([(3, "abc abc de"), (1, "abc xyz"), (2, "xyz")], "doc_id long, text string")
    got = {r.word: r.doc_ids for r in text.inverted_index(docs).collect()}
    assert got == {"abc": [1, 3], "xyz": [1, 2]}


def test_replicate_counts_copies(spark):
    docs = _docs(spark, "abcd", None, "ef")
    assert text.replicate_to_size(docs, target_bytes=13).count() == 3 * 3
    empty = _docs(spark, None, "")
    assert text.replicate_to_size(empty).count() == 2


def test_words_of_all_documents_are_no_keywords(spark):
    docs = _docs(spark, "the cat the cat", "the dog", "the dog ran", " ", None)
    got = [tuple(r)[:5] for r in text.document_keywords(docs, 2).orderBy("doc_id", "rank").collect()]
    assert got == [(0, 1, "cat", 2, 1), (0, 2, "the", 2, 3), (1, 1, "dog", 1, 2), (1, 2, "the", 1, 3),
                   (2, 1, "ran", 1, 1), (2, 2, "dog", 1, 2)]
    scores = {r.score for r in text.document_keywords(docs).where("word = 'the'").collect()}
    assert scores == {0.0}


def test_only_possible_keywords_leave_a_document():
    counts = Counter({f"common{n}": 1 for n in range(1000)} | {"often": 9, "rare1": 1, "rare2": 1})
    known = {w: 500 for w in counts if not w.startswith("rare")}
    assert sorted(text._contenders(counts, known, 2, 1000, 2)) == [("often", 9), ("rare1", 1), ("rare2", 1)]


@pytest.mark.parametrize("known_words", [1, 50])
def test_keywords_do_not_depend_on_the_words_that_tasks_know(spark, known_words):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert_same_rows(text.document_keywords(docs, known_words=known_words), documents.DOCUMENT_KEYWORDS_SQL, folder)


def test_rows_of_one_document_are_counted_together(spark):
    docs = spark.createDataFrame([(1, "a a b"), (2, "b"), (1, "c a"), (3, "b c")], "doc_id long, text string")
    got = [tuple(r)[:5] for r in text.document_keywords(docs, 2).orderBy("doc_id", "rank").collect()]
    assert got == [(1, 1, "a", 3, 1), (1, 2, "c", 1, 2), (2, 1, "b", 1, 3), (3, 1, "c", 1, 2), (3, 2, "b", 1, 3)]
