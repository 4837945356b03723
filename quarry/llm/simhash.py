"""Near-duplicate documents by SimHash, compared bit-sliced.

A document's fingerprint holds, per bit, the majority over the hashes of its word shingles.
Fingerprints within ``radius`` bits must agree on all but ``radius`` of ``blocks`` bit blocks, so
each distinct fingerprint is filed under every choice of agreeing blocks and only fingerprints of
one file are compared.  Inside a file they lie as vertical bit planes: one machine word holds one bit
of 64 fingerprints, carry-save counters add the differing bits of all 64 at once, and a word is given
up as soon as all its 64 distances exceed the radius.

More blocks make more but smaller files: the default gives 15 files of about 21 bits, which suits up
to some hundred million distinct fingerprints; 8 blocks give 70 files of 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
RADIUS = 4
BLOCKS = 6
HASH_SEED = 42
# Fingerprints of one file that are compared in one piece; larger files are split.
CHUNK = 4096
# Small files are compared together, up to so many fingerprints at a time.
TILE = 512
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Eight counters of one byte in a word: each of the eight shifts counts every eighth bit.
_LANES, _SHIFTS = np.uint64(0x0101010101010101), np.arange(8, dtype=np.uint64)[:, None]


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a whole text; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and each shingle counts
    as often as it occurs.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(islice(words, i, None) for i in range(width)))
    digest, join, counts = xxhash.xxh64_digest, b" ".join, np.zeros(64, np.int64)
    while piece := b"".join([digest(join(s), HASH_SEED) for s in islice(shingles, 1 << 16)]):
        lanes = (np.frombuffer(piece, ">u8").astype(np.uint64) >> _SHIFTS) & _LANES
        sums = np.add.reduceat(lanes, np.arange(0, lanes.shape[1], 255), axis=1)
        counts += sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.ravel()
    majority = counts * 2 > len(words) - width + 1
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every row's text as a signed 64-bit integer."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([simhash(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(hashed, "doc_id bigint, bits bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
                    blocks: int = BLOCKS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per row of ``docs (doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest doc_id that links lead to.  A null or empty text has fingerprint
    zero and is linked like any other.  Repeated rows each get a row.  A row with a null doc_id gets
    the component of its fingerprint, which is null if no document with an id belongs to it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, shingle_words).checkpoint()
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(links(distinct.select("bits"), radius, blocks))
    rooted = (distinct.join(linked, distinct.bits == linked.node, "left")
              .select("bits", "first_id", F.coalesce("component", "bits").alias("root")).checkpoint())
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_bits = rooted.join(named, "root").select("bits", "component_id")
    return (marks.join(of_bits, "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def links(distinct: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints ``distinct (bits)`` within ``radius`` bits.

    The links span each group of near fingerprints; they are not all its pairs.  A file of more than
    ``CHUNK`` fingerprints is cut into chunks, and each pair of chunks is compared on its own, so no
    task holds more than two chunks of a file.
    """
    filed = distinct.select("bits", F.explode(F.array(*[
        F.struct(F.lit(i).alias("file"), F.col("bits").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(_masks(radius, blocks))])).alias("at")).select("bits", "at.*")
    large = (filed.groupBy("file", "key").count().where(F.col("count") > CHUNK)
             .select("file", "key", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int")
    placed = (filed.join(large, ["file", "key"], "left")
              .withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("own", chunk)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("file", "key", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "bits"))
    cell = ["file", "key", "low", "high"]
    return (placed.repartition(*cell).sortWithinPartitions(*cell)
            .mapInPandas(_compare_cells(radius), "a bigint, b bigint"))


def _masks(radius: int, blocks: int) -> list[int]:
    """Signed 64-bit masks, one for each choice of ``blocks - radius`` blocks that must agree."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _compare_cells(radius: int):
    """A function over sorted batches that links near fingerprints of each cell.

    Whole cells are packed into tiles of ``TILE`` rows.  Rows of different cells in a tile are
    compared too; a link found that way is as true as any other.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, kept = np.empty(0, np.int64), np.empty((0, 4), np.int64)
        for batch in batches:
            held = np.concatenate([held, batch["bits"].to_numpy(np.int64)])
            kept = np.concatenate([kept, batch[["file", "key", "low", "high"]].to_numpy(np.int64)])
            cuts = np.flatnonzero((kept[1:] != kept[:-1]).any(axis=1)) + 1
            if len(cuts):
                yield from tiles(held, cuts)
                held, kept = held[cuts[-1]:], kept[cuts[-1]:]
        if len(held):
            yield from tiles(held, np.array([len(held)]))

    def tiles(bits: np.ndarray, cuts: np.ndarray) -> Iterator[pd.DataFrame]:
        start = 0
        while start < cuts[-1]:
            fits = np.searchsorted(cuts, start + TILE, "right")
            end = int(cuts[max(fits - 1, np.searchsorted(cuts, start, "right"))])
            if end - start > 1:
                a, b = spanning_links(np.unique(bits[start:end].view(np.uint64)), radius)
                if len(a):
                    yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})
            start = end

    return compare


def spanning_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to the first one of its group, groups by links within ``radius``."""
    near = _adjacency(values, radius)
    own = np.zeros_like(near)
    rows = np.arange(len(values))
    own[rows, rows // 64] = np.uint64(1) << (rows % 64).astype(np.uint64)
    open_rows = np.flatnonzero((near & ~own).any(axis=1))
    waiting = np.zeros(len(values), bool)
    waiting[open_rows] = True
    roots, members = [], []
    for root in open_rows:
        if not waiting[root]:
            continue
        waiting[root], front = False, np.array([root])
        while len(front):
            reached = np.bitwise_or.reduce(near[front], axis=0)
            seen = np.unpackbits(reached.view(np.uint8), bitorder="little")[: len(values)].astype(bool)
            front = np.flatnonzero(seen & waiting)
            waiting[front] = False
            roots.append(np.full(len(front), root))
            members.append(front)
    if not roots:
        return values[:0], values[:0]
    return values[np.concatenate(roots)], values[np.concatenate(members)]


def _adjacency(values: np.ndarray, radius: int) -> np.ndarray:
    """Bit matrix: bit j of row i is set if fingerprints i and j differ in at most ``radius`` bits."""
    n, words = len(values), -(-len(values) // 64)
    bits = np.zeros((words * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(values.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    flips = np.where(bits[:n].T.astype(bool), _ALL, np.uint64(0))
    beyond = np.full((n, words), _ALL)
    for at in range(0, n, TILE):
        rows, cols = np.divmod(np.arange(min(TILE, n - at) * words), words)
        beyond[at:at + TILE] = _exceeding(planes, flips, rows + at, cols, radius).reshape(-1, words)
    near = ~beyond
    if n % 64:
        near[:, -1] &= (np.uint64(1) << np.uint64(n % 64)) - np.uint64(1)
    return near


def _exceeding(planes: np.ndarray, flips: np.ndarray, rows: np.ndarray, cols: np.ndarray,
               radius: int) -> np.ndarray:
    """Per (row, block of 64): the bits of those fingerprints that differ in over ``radius`` bits.

    The counters start so that they overflow just when the distance passes ``radius``.  Two planes
    at a time go through a full adder; after every eight, blocks in which all 64 exceed are dropped.
    """
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    out, live = np.full(len(rows), _ALL), np.arange(len(rows))
    count = [np.full(len(rows), _ALL if start >> d & 1 else np.uint64(0)) for d in range(digits)]
    over = np.zeros(len(rows), np.uint64)
    for p in range(0, 64, 2):
        x, y = planes[p][cols] ^ flips[p][rows], planes[p + 1][cols] ^ flips[p + 1][rows]
        if digits:
            mixed = count[0] ^ x
            carry = (count[0] & x) | (mixed & y)
            count[0] = mixed ^ y
            for d in range(1, digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            over |= carry
        else:
            over |= x | y
        if p % 8 == 6:
            stay = over != _ALL
            if not stay.all():
                live, rows, cols, over = live[stay], rows[stay], cols[stay], over[stay]
                count = [c[stay] for c in count]
                if not len(live):
                    return out
    out[live] = over
    return out


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest doc_id.

    All columns stay.  Of rows that share a doc_id, one stays.  Rows without a doc_id cannot be told
    apart from others and all stay.
    """
    groups = near_duplicates(docs, shingle_words, radius).checkpoint()
    other = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    kept = docs.join(other, F.col("doc_id") == F.col("dropped_id"), "left_anti")
    again = (groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
             .select(F.col("doc_id").alias("repeated_id")).checkpoint())
    if not again.isEmpty():
        repeated = F.col("doc_id") == F.col("repeated_id")
        kept = (kept.join(again, repeated, "left_anti")
                .union(kept.join(again, repeated, "left_semi").dropDuplicates(["doc_id"])))
    return kept
