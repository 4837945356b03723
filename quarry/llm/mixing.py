"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target number of words.  A document is taken the same number of times on average as
its source's target asks: the whole part for certain, the rest with a probability.  The cube method
moves these probabilities to 0 or 1 along directions that change neither the number of documents taken
nor the number of words taken.  Blocks of a source move on their own; each leaves at most two documents
open, which meet in further blocks until one is left for each source.  There, documents that hold a
noticeable part of the words are landed by chance first and the others make up for the difference.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import global_position
from quarry.session import ensure_checkpoint_dir

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
BLOCK = 4096


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``(source, documents, source_size, target)`` from rows ``(source, size)``.

    Sources in order of code points, null last, have the weights ``WEIGHTS``, repeating.  They share the
    words of all sources in proportion, but none gets more than ``most`` times its own size; what is
    cut off goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"),
                                         F.sum("size").alias("source_size"))
    placed = global_position(totals, [F.col("source").isNull(), F.col("source")], "place", start=0)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("place") % len(WEIGHTS) + 1).cast("int"))
    placed = placed.withColumn("weight", weight).checkpoint()
    limit, level, before = F.col("source_size") * float(most), 0.0, -1.0
    while level != before:
        full = limit < F.lit(level) * F.col("weight")
        total, fixed, weights = placed.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, ((total or 0) - fixed) / weights if weights else level
    return placed.select("source", "documents", "source_size",
                         F.least(limit, F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs (doc_id, text, source)``.

    Returns ``doc_id, source, size, source_size, target, copies, taken``: ``taken`` is ``copies`` times
    ``size``, the number of words.  Empty texts have size 0; null sources are a source of their own.
    Repeated rows are drawn one by one.  The draw depends on the rows and ``seed`` alone, not on how
    they are partitioned.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"),
                        word_count(F.col("text").cast("string")).alias("size")).checkpoint()
    targets = source_targets(sizes, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.withColumn("ratio", F.least(ratio, F.lit(float(most)))).withColumnRenamed("source", "s")
    rows = (sizes.join(shares, sizes.source.eqNullSafe(shares.s)).drop("s")
            .withColumn("copies", F.floor("ratio").cast("bigint"))
            .withColumn("share", F.col("ratio") - F.col("copies")).drop("ratio"))
    most_rows = targets.agg(F.max("documents")).first()[0] or 0
    settled, level = [], 0
    while True:
        last = most_rows <= BLOCK
        blocks = F.lit(1) if last else F.greatest(F.lit(1), F.ceil(F.col("documents") / BLOCK))
        draw = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), blocks))
        moved = draw.groupBy("source", "block").applyInPandas(_flight(seed, level, last), draw.schema)
        moved = moved.drop("block").checkpoint()
        settled.append(moved.where("share = 0"))
        if last:
            break
        # Every block leaves two open documents at most.
        rows = moved.where("share > 0").withColumn("documents", 2 * F.ceil(F.col("documents") / BLOCK))
        most_rows, level = 2 * -(-most_rows // BLOCK), level + 1
    drawn = settled[0]
    for more in settled[1:]:
        drawn = drawn.union(more)
    return drawn.select("doc_id", "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def _flight(seed: int, level: int, land: bool):
    """A function over one block that settles all documents but two, or all if ``land``."""
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        shares, sizes = block["share"].tolist(), block["size"].tolist()
        first = block.iloc[0]
        chance = random.Random(f"{seed} {level} {first['source']} {first['block']}").random
        taken = cube_flight(land_large(shares, sizes, chance) if land else shares, sizes, chance)
        if land:
            taken = [float(chance() < s) for s in taken]
        block["copies"] += [int(s == 1.0) for s in taken]
        block["share"] = [s if 0.0 < s < 1.0 else 0.0 for s in taken]
        return block

    return settle


def land_large(shares: list[float], sizes: list[int], chance) -> list[float]:
    """Take or leave documents with over a hundredth of the expected words, largest first.

    What one takes too much or too little is spread over the shares of all later ones.
    """
    ahead = sum(p * s for p, s in zip(shares, sizes))
    least, factor, landed = ahead / 100, 1.0, []
    for share, size in zip(shares, sizes):
        share = min(1.0, share * factor)
        if size > least and ahead > 0:
            taken = float(chance() < share)
            later = ahead - share * size
            ahead -= taken * size
            factor *= max(0.0, ahead) / later if later > 0 else 1.0
            share = taken
        landed.append(share)
    return landed


def cube_flight(shares: list[float], sizes: list[int], chance) -> list[float]:
    """Move ``shares`` to 0 or 1, keeping their sum and their sum weighted by ``sizes``.

    Three open shares can always move along a line that keeps both sums; at most two stay open.  Each
    share keeps its value on average.
    """
    shares, open_ = list(shares), []
    for k, share in enumerate(shares):
        if not 1e-9 < share < 1 - 1e-9:
            shares[k] = float(round(share))
            continue
        open_.append(k)
        if len(open_) < 3:
            continue
        a, b, c = (sizes[i] for i in open_)
        line = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - shares[i]) / d if d > 0 else -shares[i] / d for i, d in zip(open_, line) if d)
        down = min(shares[i] / d if d > 0 else (shares[i] - 1) / d for i, d in zip(open_, line) if d)
        step = up if chance() * (up + down) < down else -down
        for i, d in zip(open_, line):
            moved = shares[i] + step * d
            shares[i] = moved if 1e-9 < moved < 1 - 1e-9 else float(round(moved))
        open_ = [i for i in open_ if 0.0 < shares[i] < 1.0]
    return shares


def mixed_documents(docs: DataFrame, most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken.

    Rows that share a doc_id, or have none, are taken equally often: as often as the one taken most.
    """
    copies = (mix_sources(docs, most, seed).groupBy("doc_id").agg(F.max("copies").alias("copies"))
              .where("copies > 0").select(F.col("doc_id").alias("mixed_id"), "copies").alias("mix"))
    rows = docs.alias("docs").join(copies, F.col("docs.doc_id").eqNullSafe(F.col("mix.mixed_id")))
    times = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return rows.select("docs.*", times.alias("_time")).select(*[f"`{c}`" for c in docs.columns])
