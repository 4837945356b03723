"""Small made-up documents that every text operator has to cope with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone lamp window garden paper music winter bridge copper forest signal".split()


def prose(seed: int, words: int = 60) -> str:
    """Repeatable text of common words."""
    out, state = [], seed * 7919 + 17
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[state // 65536 % len(WORDS)] + str(state // 4096 % 50))
    return " ".join(out)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in any column, empty, blank and very long texts, repeated rows, clashing column names."""
    rows = [
        (1, prose(1), "a"), (1, prose(1), "a"), (2, prose(1), "b"), (3, "", "a"), (4, None, None),
        (5, " \t\n ", "a"), (None, prose(2), "a"), (6, prose(3, 60_000), "c"), (7, "é€\U0001f600 x", "b"),
        (None, None, None), (8, "x" * 200_000, "b"),
    ]
    rows = [(*r, 5, "s", 1.0, "k", 9) for r in rows]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint,"
                                       " component_id string, score double, key string, size int")
