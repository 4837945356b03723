"""Labelled documents for fitting classifiers: a bounded sample that leaves a fifth of the ids out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: the CRC-32 of its id's decimal text is divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``(text, label)`` of at most ``size`` labelled documents, none of them held out.

    Those with the smallest hashes are taken, the same at every run.  A bound on the hash leaves few more
    than ``size`` labels to sort, however many there are.  The sample of labels is small by its bound and is
    broadcast, so texts are not shuffled.  Rows without an id or a label are not used.
    """
    ids = labels.select(F.col("doc_id").cast("bigint").alias("labelled_id"),
                        F.col(label).cast("int").alias("label")).dropna()
    usable = ids.where(~held_out(F.col("labelled_id")))
    place = F.shiftrightunsigned(F.xxhash64("labelled_id"), 1)
    share = min(1.0, (size + 10 * size ** 0.5 + 10) / max(1, usable.count()))
    chosen = (usable.where(place <= int(share * ((1 << 63) - 1024)))
              .orderBy(place, "labelled_id", "label").limit(size))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("labelled_id"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "label")
