"""Text operators over ``(doc_id, text)`` collections.

Words are the whitespace-separated tokens of ``quarry.functions.text.tokens``:
case-sensitive, punctuation and accents kept.  Every operator explodes words
inside the scan stage and aggregates with map-side combining, so a very
common word costs one partial count per task, not one shuffled row per use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import nlargest
from itertools import groupby, islice
from math import log
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import non_space_length, tokens
from quarry.session import ensure_checkpoint_dir

# A word as ``tokens`` finds it.
WORD = re.compile(r"[^ \t\r\n\f]+")


def words(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence, with the requested document columns."""
    return docs.select(*keep, F.explode(tokens(F.col("text"))).alias("word"))


def word_count(docs: DataFrame) -> DataFrame:
    """Occurrences of every distinct word over all documents (copies each count)."""
    return words(docs).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_documents(docs: DataFrame, min_length: int = 3) -> DataFrame:
    """Distinct ``(word, doc_id)`` pairs for words of at least ``min_length`` code points.

    This flat form is the scalable inverted index: it has no row whose size
    grows with the number of documents.
    """
    return (words(docs, "doc_id").where(F.char_length("word") >= min_length)
            .select("word", "doc_id").distinct())


def inverted_index(docs: DataFrame, min_length: int = 3) -> DataFrame:
    """Every kept word with the ascending list of documents that contain it.

    Document ids are collected into sets, which drop repeats inside each task
    before the shuffle, so a word used many times in a document costs one entry.
    """
    kept = words(docs, "doc_id").where(F.char_length("word") >= min_length)
    return kept.groupBy("word").agg(F.array_sort(F.collect_set("doc_id")).alias("doc_ids"))


def language_dictionaries(docs: DataFrame, size: int = 200) -> DataFrame:
    """``(lang, words)``: per language, its ``size`` most frequent words (ties to the first by code point).

    ``(lang, word)`` totals combine map-side; the per-language top-``size``
    is a ranked window that Spark limits per task before the shuffle, so
    each task sends at most ``size`` words per language.
    """
    totals = (words(docs.where(F.col("lang").isNotNull()), "lang")
              .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), F.col("word")))
    top = totals.withColumn("_r", rank).where(F.col("_r") <= size)
    return top.groupBy("lang").agg(F.collect_list("word").alias("words"))


def with_overlaps(docs: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """``(doc_id, overlaps)``: for each dictionary, the number of the document's distinct words in it.

    Dictionaries are short, so each document is scored where it is read: they
    come as one value from a scalar subquery, and no word is shuffled.  A text is
    looked through once, for the words of all dictionaries together; only the few
    found are then counted by language.
    """
    known = dictionaries.agg(F.array_sort(F.collect_list(F.struct("lang", "words")))).scalar()
    listed = dictionaries.agg(F.array_distinct(F.flatten(F.collect_list("words")))).scalar()

    def overlaps(said: Column) -> Column:
        return F.transform("known", lambda d: F.struct(
            d["lang"].alias("lang"), F.size(F.array_intersect(said, d["words"])).cast("bigint").alias("overlap")))

    # As the element of an array, the words are found once and not again for every dictionary.
    found = F.array_intersect(tokens(F.col("text")), "listed")
    return docs.select("doc_id", "text", known.alias("known"), listed.alias("listed")).select(
        "doc_id", F.transform(F.array(found), overlaps)[0].alias("overlaps"))


def dictionary_overlap(docs: DataFrame, size: int = 200) -> DataFrame:
    """Overlap of every document with every dictionary built from the same documents."""
    scored = with_overlaps(docs, language_dictionaries(docs, size))
    return scored.select("doc_id", F.explode("overlaps").alias("o")).select("doc_id", "o.*")


def guess_language(docs: DataFrame, size: int = 200) -> DataFrame:
    """Per document, the language with the highest overlap (ties to the first code)."""
    scored = with_overlaps(docs, language_dictionaries(docs, size))
    ranked = F.array_sort(F.transform("overlaps", lambda o: F.struct(
        (-o["overlap"]).alias("neg"), o["lang"].alias("lang"))))
    return (scored.select("doc_id", F.explode(F.slice(ranked, 1, 1)).alias("b"))
            .select("doc_id", F.col("b.lang").alias("guessed_lang"), (-F.col("b.neg")).alias("overlap")))


def multiset_intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag intersection of two word collections: each word ``min(left, right)`` times.

    Counted per side first, then joined on the word, instead of replicating
    rows as ``INTERSECT ALL`` does.
    """
    lc = words(left).groupBy("word").agg(F.count(F.lit(1)).alias("l"))
    rc = words(right).groupBy("word").agg(F.count(F.lit(1)).alias("r"))
    return lc.join(rc, "word").select("word", F.least("l", "r").cast("bigint").alias("count"))


def letter_count(docs: DataFrame) -> DataFrame:
    """Per document, the number of code points other than the plain space."""
    return docs.select("doc_id", non_space_length(F.col("text")).alias("letters"))


def replicate_to_size(docs: DataFrame, factor: float = 5.0, target_bytes: int | None = None) -> DataFrame:
    """Whole copies of ``docs`` until their text reaches the target size.

    ``S`` is the total UTF-8 size of the text; the target is ``target_bytes``
    or ``factor * S``.  ``k = ceil(target / S)`` copies are made (one when
    ``S`` is 0), numbered from 1.  ``k`` comes from a scalar subquery and each
    row is repeated in place with ``explode``, so nothing passes through the
    driver and the copies keep the input's partitioning.
    """
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    target = F.lit(float(target_bytes)) if target_bytes is not None else F.lit(float(factor)) * size
    copies = docs.agg(F.when(size == 0, F.lit(1))
                      .otherwise(F.ceil(target / size)).cast("bigint")).scalar()
    return docs.select(F.explode(F.sequence(F.lit(1).cast("bigint"), copies)).alias("copy"), "*")


def _texts_by_document(docs: DataFrame) -> DataFrame:
    """Texts with all rows of a document next to each other, so that its words are counted where they lie.

    Texts are moved only if some document has several rows.
    """
    texts = docs.select("doc_id", "text")
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return texts
    return texts.repartition("doc_id").sortWithinPartitions("doc_id")


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Counter[str]]]:
    """Each document of ``_texts_by_document`` with the occurrences of its words."""
    rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
    for doc_id, texts in groupby(rows, key=itemgetter(0)):
        counts: Counter[str] = Counter()
        for _, text in texts:
            counts.update(WORD.findall(text or ""))
        yield doc_id, counts


def document_frequencies(texts: DataFrame, flush_at: int = 500_000) -> DataFrame:
    """``(word, documents)``: the number of documents that have each word, from ``_texts_by_document``.

    Tasks add up their own documents first and pass on what they have whenever they hold ``flush_at`` words.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for _, counts in _counted(batches):
            found.update(counts.keys())
            if len(found) >= flush_at:
                yield from _batches(["word", "documents"], [pa.string(), pa.int64()], found.items())
                found.clear()
        yield from _batches(["word", "documents"], [pa.string(), pa.int64()], found.items())

    partial = texts.mapInArrow(count, "word string, documents bigint")
    return partial.groupBy("word").agg(F.sum("documents").alias("documents"))


def _batches(names: list[str], types: list[pa.DataType], rows: Iterable[tuple],
             size: int = 50_000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)


def _contenders(counts: Counter[str], known: dict[str, int], rarer: int, total: int, k: int) -> list[tuple[str, int]]:
    """The words of a document that may be among its ``k`` best, with their occurrences.

    ``known`` has the documents of frequent words; any other word is in 1 to ``rarer`` documents, which bounds
    its score.  A word goes only if ``k`` others are certain to score more.
    """
    most, least = log(total), log(total / rarer)
    bounds = []
    for word, n in counts.items():
        documents = known.get(word)
        if documents is None:
            bounds.append((n * least, n * most, word, n))
        else:
            score = n * log(total / documents)
            bounds.append((score, score, word, n))
    if len(bounds) <= k:
        return list(counts.items())
    # Scores are rounded to six decimals later; nearly equal ones stay.
    bar = nlargest(k, [b[0] for b in bounds])[-1] - 1e-5
    return [(word, n) for _, high, word, n in bounds if high >= bar]


def document_keywords(docs: DataFrame, k: int = 10, known_words: int = 200_000) -> DataFrame:
    """The ``k`` words that best tell each document from the others, best first.

    A word scores its occurrences in the document times the logarithm of how rare documents with it are;
    equal scores go by code point.  Every task knows the ``known_words`` most widespread words, and passes on
    only those words of a document that may be among its best.  These are then scored and ranked exactly.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = _texts_by_document(docs)
    spread = document_frequencies(texts).checkpoint(eager=True)
    total = docs.where(F.col("text").rlike("[^ \\t\\r\\n\\f]")).count()
    frequent = spread.orderBy(F.desc("documents")).limit(known_words).collect()
    known = spark.sparkContext.broadcast({r.word: r.documents for r in frequent})
    rarer = frequent[-1].documents if frequent else 1
    id_type = docs.select("doc_id").limit(0).toArrow().schema.field(0).type

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = ((doc_id, word, n) for doc_id, counts in _counted(batches) if counts
                  for word, n in _contenders(counts, known.value, rarer, total, k))
        yield from _batches(["doc_id", "word", "occurrences"], [id_type, pa.string(), pa.int64()], chosen)

    chosen_schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, occurrences bigint"
    used = texts.mapInArrow(choose, chosen_schema)
    score = F.round(F.col("occurrences") * F.log(F.lit(total) / F.col("documents")), 6)
    best = Window.partitionBy("doc_id").orderBy(F.desc("score"), "word")
    return (used.join(spread, "word").withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("doc_id", "rank", "word", "occurrences", "documents", "score"))
