"""Text jobs over the ``documents`` table: counts, index, dictionaries and language guess."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text
from quarry.session import new_run_dir
from quarry.sources.catalog import point_to
from quarry.sources.delimited import write_delimited
from quarry.sources.tables import read_table, write_parquet


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Occurrences of every word, also written as ``word<TAB>count`` lines.

    The table ``word_count_lines`` shows the lines of the newest run.
    """
    counts = text.word_count(_docs(spark, data_dir).select("text"))
    run = new_run_dir(spark, "word_count", out_dir)
    stored = write_parquet(counts, f"{run}/table")
    write_delimited(stored, f"{run}/text", sep="\t")
    point_to(spark, "word_count_lines", f"{run}/text", "text")
    return stored


def inverted_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Words of three or more code points mapped to the sorted ids of their documents.

    The index is written sorted by word (a distributed range sort), so files
    and rows within them follow word order.  Reading files back does not keep
    their order, so the returned table is sorted as well.
    """
    index = text.inverted_index(_docs(spark, data_dir).select("doc_id", "text"))
    run = new_run_dir(spark, "inverted_index", out_dir)
    index.orderBy("word").write.mode("errorifexists").parquet(f"{run}/index")
    return spark.read.parquet(f"{run}/index").orderBy("word")


def dictionary_overlap(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Distinct words each document shares with each language dictionary."""
    return text.dictionary_overlap(_docs(spark, data_dir).select("doc_id", "lang", "text"), size)


def guess_language(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Each document's language guess: the dictionary sharing the most distinct words."""
    return text.guess_language(_docs(spark, data_dir).select("doc_id", "lang", "text"), size)


def multiset_intersection(spark: SparkSession, data_dir: str, left_lang: str = "en",
                          right_lang: str = "fr") -> DataFrame:
    """Words both languages' documents use, each as often as the rarer side uses it."""
    docs = _docs(spark, data_dir)
    return text.multiset_intersection(docs.where(F.col("lang") == left_lang).select("text"),
                                      docs.where(F.col("lang") == right_lang).select("text"))


def document_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that best characterise each document: frequent in it, rare in the others."""
    return text.document_keywords(_docs(spark, data_dir).select("doc_id", "text"), k)


def letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters other than the space in each document."""
    return text.letter_count(_docs(spark, data_dir).select("doc_id", "text"))


def replicate_to_size(spark: SparkSession, data_dir: str, factor: float = 5.0,
                      target_bytes: int | None = None) -> DataFrame:
    """The documents copied whole until their text reaches the target size."""
    docs = _docs(spark, data_dir).select("doc_id", "text")
    return text.replicate_to_size(docs, factor, target_bytes)


# -- Results stated in SQL (DuckDB dialect) over the raw tables. --------------

_WORDS_SQL = r"""(SELECT doc_id, lang, unnest(list_filter(regexp_split_to_array(coalesce(text, ''),
                  '[ \t\r\n\f]+'), lambda w: w <> '')) AS word FROM documents)"""

_DICTIONARIES_SQL = f"""(SELECT lang, word FROM (
    SELECT lang, word, row_number() OVER (PARTITION BY lang ORDER BY n DESC, word) AS r
    FROM (SELECT lang, word, count(*) AS n FROM {_WORDS_SQL} WHERE lang IS NOT NULL GROUP BY ALL))
  WHERE r <= 200)"""

_OVERLAP_SQL = f"""(SELECT d.doc_id, l.lang, count(DISTINCT w.word) AS overlap
  FROM documents d CROSS JOIN (SELECT DISTINCT lang FROM {_DICTIONARIES_SQL}) l
  LEFT JOIN (SELECT DISTINCT doc_id, word FROM {_WORDS_SQL}) dw ON dw.doc_id = d.doc_id
  LEFT JOIN {_DICTIONARIES_SQL} w ON w.word = dw.word AND w.lang = l.lang
  GROUP BY d.doc_id, l.lang)"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM {_WORDS_SQL} GROUP BY word"

INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT doc_id)) AS doc_ids FROM {_WORDS_SQL}
WHERE length(word) > 2 GROUP BY word
"""

DICTIONARY_OVERLAP_SQL = f"SELECT doc_id, lang, overlap FROM {_OVERLAP_SQL}"

GUESS_LANGUAGE_SQL = f"""
SELECT doc_id, lang AS guessed_lang, overlap FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY overlap DESC, lang) AS r FROM {_OVERLAP_SQL})
WHERE r = 1
"""

MULTISET_INTERSECTION_SQL = f"""
SELECT l.word, least(l.n, r.n) AS count
FROM (SELECT word, count(*) AS n FROM {_WORDS_SQL} WHERE lang = 'en' GROUP BY word) l
JOIN (SELECT word, count(*) AS n FROM {_WORDS_SQL} WHERE lang = 'fr' GROUP BY word) r ON l.word = r.word
"""

DOCUMENT_KEYWORDS_SQL = f"""
WITH used AS (SELECT doc_id, word, count(*) AS occurrences FROM {_WORDS_SQL} GROUP BY ALL),
scored AS (
  SELECT doc_id, word, occurrences, documents,
         round(occurrences * ln((SELECT count(DISTINCT doc_id) FROM used) / documents), 6) AS score
  FROM used JOIN (SELECT word, count(*) AS documents FROM used GROUP BY word) USING (word))
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank, word, occurrences,
       documents, score
FROM scored QUALIFY rank <= 10
"""

LETTER_COUNT_SQL = """
SELECT doc_id, coalesce(length(replace(text, ' ', '')), 0) AS letters FROM documents
"""

REPLICATE_TO_SIZE_SQL = """
WITH s AS (SELECT coalesce(sum(octet_length(encode(text))), 0) AS bytes FROM documents),
k AS (SELECT CASE WHEN bytes = 0 THEN 1 ELSE CAST(ceil(5.0 * bytes / bytes) AS BIGINT) END AS k FROM s)
SELECT unnest(range(1, k.k + 1)) AS copy, d.doc_id, d.text FROM documents d, k
"""
