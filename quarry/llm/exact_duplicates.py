"""Exact duplicates, found by content and safe against very frequent texts.

A text is known by its SHA-256 digest, but two texts count as equal only if they are identical: every
merge groups by the text as well.  Each task first merges the equal texts of its own rows.  The few digests
that hold more than a thousandth of all rows are then dealt over ``salts`` groups, merged there, and the
winners of these groups are merged once more.  So no text ever meets in one task as often as it occurs, and
each text is shuffled once at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir
from quarry.sources.tables import write_parquet

SALTS = 256
# A digest with more than one in so many rows is salted; there are fewer such digests than this number.
FREQUENT = 1000


def sha256(text: Column) -> Column:
    """The 32 bytes of a text's SHA-256 digest."""
    return F.unhex(F.sha2(text.cast("binary"), 256))


def exact_duplicates(docs: DataFrame, salts: int = SALTS,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per row of ``docs (doc_id, text)``.

    Rows belong together when their texts are identical; a null text counts as an empty one.  ``keep_id`` is
    the largest doc_id of the group and ``group_size`` the number of its rows.  A row without a doc_id goes
    if its text has one elsewhere; if no row with this text has a doc_id, ``keep_id`` is null and all stay.
    Rows that repeat a kept row with its doc_id say ``kept`` too.

    ``digest`` only has to be equal for equal texts.  Should different texts ever share one, the texts
    themselves take its place.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = texts.select("doc_id", "text", digest(F.col("text")).alias("digest"))
    marks = write_parquet(keyed.select("doc_id", "digest", sha256(F.col("text")).alias("sha256")),
                          new_run_dir(spark, "exact_duplicates/marks"))
    frequent = (marks.groupBy("digest").count().where(F.col("count") * FREQUENT > marks.count())
                .select("digest", F.lit(True).alias("frequent")))

    def dealt(rows: DataFrame) -> DataFrame:
        salt = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(salts))).otherwise(-1)
        return rows.join(F.broadcast(frequent), "digest", "left").withColumn("salt", salt.cast("int"))

    merged = dealt(keyed).groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = write_parquet(merged.withColumn("text", F.when(F.col("salt") >= 0, F.col("text"))),
                            new_run_dir(spark, "exact_duplicates/winners"))
    combined = (winners.where("salt >= 0").groupBy("digest", "text")
                .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                     F.collect_list("salt").alias("salts"))
                .select("digest", F.explode("salts").alias("salt"), "keep_id", "group_size"))
    groups = winners.where("salt < 0").select(*combined.columns).unionByName(combined)
    if not groups.groupBy("digest", "salt").count().where("count > 1").isEmpty():
        return exact_duplicates(docs, salts, lambda text: text)
    return (dealt(marks).join(groups, ["digest", "salt"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("sha256")).alias("text_sha256")))


