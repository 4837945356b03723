"""Tracks for each listener to discover, learned from what all listeners play.

Alternating least squares gives every listener and track a short vector.  All listeners are then scored
against all tracks, a block of each at a time, and only the best few of a block are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import global_position
from quarry.plans.music import pair_totals
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, write_parquet

LISTENERS_IN_BLOCK, TRACKS_IN_BLOCK = 512, 4096


def track_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each listener, ``k`` tracks they have never played, best first."""
    return recommend(read_table(spark, data_dir, "listens"), read_table(spark, data_dir, "tracks"), k)


def recommend(listens: DataFrame, tracks: DataFrame, k: int = 10, rank: int = 8, seed: int = 7) -> DataFrame:
    """The ``k`` tracks with the highest predicted preference among those that a listener has not played.

    Only tracks that somebody has played and that ``tracks`` names are recommended.  A listener who has
    played all but a few of them gets fewer.  Up to 2^31 listeners and as many tracks can be numbered.
    """
    spark = listens.sparkSession
    played = (pair_totals(listens).where(F.col("local_plays") + F.col("radio_plays") > 0)
              .select("user_id", "track_id"))
    run = new_run_dir(spark, "track_recommendations")
    users, known = (write_parquet(
        global_position(played.select(name).distinct(), [F.col(name)], number, start=0)
        .withColumn(number, F.col(number).cast("int")), f"{run}/{number}s")
        for name, number in (("user_id", "user"), ("track_id", "track")))
    pairs = write_parquet(played.join(users, "user_id").join(known, "track_id").select("user", "track"), f"{run}/plays")
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, track_id string, title string, score double")
    als = ALS(rank=rank, maxIter=8, regParam=0.05, alpha=40.0, implicitPrefs=True, userCol="user", itemCol="track",
              ratingCol="played", seed=seed)
    model = als.fit(pairs.withColumn("played", F.lit(1.0)))

    titles = known.join(tracks.select("track_id", "title"), "track_id")
    histories = pairs.groupBy(F.col("user").alias("id")).agg(F.collect_list("track").alias("heard"))
    listeners = _blocks(model.userFactors.join(histories, "id"), LISTENERS_IN_BLOCK, "users", "user_vectors", "heard")
    candidates = model.itemFactors.join(titles.select(F.col("track").alias("id")), "id")
    scored = (listeners.crossJoin(_blocks(candidates, TRACKS_IN_BLOCK, "tracks", "track_vectors"))
              .mapInPandas(lambda blocks: _best_of_blocks(blocks, k), "user int, track int, score double"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "track")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(titles, "track").join(users, "user").select("user_id", "rank", "track_id", "title", "score")


def _blocks(vectors: DataFrame, size: int, ids: str, features: str, *more: str) -> DataFrame:
    """Rows of ``size`` vectors each: their ids in ascending order, and all their features in one array."""
    block = F.array_sort(F.collect_list(F.struct("id", "features", *more)))
    packed = vectors.groupBy(F.floor(F.col("id") / size).alias("block")).agg(block.alias("rows"))
    return packed.select(F.col("rows.id").alias(ids), F.flatten("rows.features").alias(features),
                         *[F.col(f"rows.{name}").alias(name) for name in more])


def _best_of_blocks(blocks: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """For each listener of a block, the ``k`` best tracks of the other block that they have not heard."""
    for batch in blocks:
        for row in batch.itertuples(index=False):
            users, tracks = np.asarray(row.users), np.asarray(row.tracks)
            scores = (np.asarray(row.user_vectors).reshape(len(users), -1)
                      @ np.asarray(row.track_vectors).reshape(len(tracks), -1).T)
            heard = np.concatenate(list(row.heard))
            listener = np.repeat(np.arange(len(users)), [len(h) for h in row.heard])
            place = np.minimum(np.searchsorted(tracks, heard), len(tracks) - 1)
            here = tracks[place] == heard
            scores[listener[here], place[here]] = -np.inf
            top = np.argpartition(-scores, min(k, len(tracks)) - 1, axis=1)[:, :k]
            best = np.take_along_axis(scores, top, axis=1)
            found = pd.DataFrame({"user": np.repeat(users, top.shape[1]), "track": tracks[top].ravel(),
                                  "score": best.ravel().astype("float64")})
            yield found[np.isfinite(found["score"])]
