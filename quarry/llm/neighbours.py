"""Each document beside the next one in order of ids, so that two texts can be compared in one row."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEAST = -(1 << 63)


def with_next_text(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """``(doc_id, text, next)``: ``next`` is the text that follows in descending order of ids.

    The last row is followed by the first.  Rows without an id come last; among rows that share an id any
    order may result.  Texts are shuffled once: ids are cut into ``ranges`` (four for each shuffle
    partition of the session unless given), every range is sorted on its own, and its largest id goes to
    the range above as well, where it comes last.
    """
    spark = docs.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)] or [1.0]
    edges = np.unique(np.array(docs.agg(F.percentile_approx("doc_id", steps, 100_000)).first()[0] or [], np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), "left"))

    placed = docs.select("doc_id", "text", range_of(F.coalesce("doc_id", F.lit(_LEAST))).alias("range"))
    tops = placed.groupBy("range").agg(F.max("doc_id")).orderBy("range").collect()
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    tops = spark.createDataFrame(above, "top_id bigint, above int")
    both = (placed.join(F.broadcast(tops), F.col("doc_id").eqNullSafe(F.col("top_id")), "left")
            .withColumn("at", F.explode(F.filter(F.array(
                F.struct(F.lit(False).alias("extra"), F.col("range").alias("range")),
                F.struct(F.lit(True).alias("extra"), F.col("above").alias("range"))),
                lambda x: x["range"].isNotNull())))
            .select("doc_id", "text", "at.*"))
    order = Window.partitionBy("range").orderBy("extra", F.desc("doc_id"))
    return (both.withColumn("next", F.lead("text").over(order)).where("not extra")
            .select("doc_id", "text", "next"))
