"""Stretches of a text that repeat themselves, word for word, found by online dyadic square catching.

A run is a stretch of words with a smallest period q (words q apart are identical) that is at least twice
as long and cannot be extended.  While words are appended, every completed block whose size is a power of
two gets a catcher.  Each appended word advances it by one comparison: do the last words, as many as the
block holds, equal the block?  If so, the words between repeat with that distance as their period, and the
match is a square as soon as it covers a whole period.  A catcher of b words watches the distances from
2b - 1 to 4b - 2, so every square holds a block whose catcher sees it.  Squares of one period that overlap
merge into a run.

All catchers of one size are rows of a matrix and advance together; its columns are the appended words.
Work and memory grow with n log n for n words, whatever they repeat.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that a run has at least.
SHORTEST = 12
# Texts are searched together until they have so many words.
WORDS_AT_ONCE = 1 << 17
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """``(start, length, period)`` rows of all runs in an array of word hashes, by start and then period."""
    n, size, names = len(words), 1, [words.astype(np.uint64)]
    found = [np.empty((0, 3), np.int64)]
    while 2 * size - 1 <= n // 2:
        if size > 1:
            names.append(_mix(names[-1][:-(size // 2)], names[-1][size // 2:]))
        first, last, period = _caught(names[-1], size)
        for name, step in zip(names[-2::-1], (size >> k for k in range(1, size.bit_length()))):
            back = first - step
            first = np.where((back >= 0) & (name[back] == name[back + period]), back, first)
            ahead = last + period
            fits = ahead + step <= n
            at = np.where(fits, last, 0)
            last = np.where(fits & (name[at] == name[np.where(fits, ahead, 0)]), last + step, last)
        square = last - first >= np.maximum(period, shortest - period)
        found.append(np.stack([first, last + period - first, period], axis=1)[square])
        size *= 2
    runs = np.concatenate(found)
    # A stretch with period q also has the periods 2q, 3q and so on; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = np.zeros(len(runs), bool)
    again[1:] = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[~again]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _caught(name: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches ``(first, last, period)`` of blocks that come again ``period`` words later.

    ``name[i]`` stands for the ``size`` words from i on.
    """
    blocks, nearest = name[::size], 2 * size - 1
    padded = np.concatenate([name, np.zeros(4 * size, np.uint64)])
    appended = np.lib.stride_tricks.sliding_window_view(padded, 2 * size)[nearest::size][:len(blocks)]
    period, block = np.nonzero((appended == blocks[:, None]).T)
    opens = np.ones(len(block), bool)
    opens[1:] = (period[1:] != period[:-1]) | (block[1:] != block[:-1] + 1)
    closes = np.roll(opens, -1)
    return block[opens] * size, (block[closes] + 1) * size, period[opens] + nearest


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of pairs of hashes."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(29)


def repeated_words(n: int, runs: np.ndarray) -> np.ndarray:
    """For each of ``n`` words, whether a run holds it after that run's first period."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return change[:-1].cumsum() > 0


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs (doc_id, text)``.

    ``runs`` lists ``(start, length, period)`` in words, counted from 0, by start and then period; runs have
    at least ``shortest`` words.  ``collapsed`` is the text with each run cut to its first period, its words
    joined by one space.  Words are runs of anything but ASCII white space.  A null text counts as empty and
    has no runs; null ids and repeated rows are kept as they are.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").split()
                ids.append(doc_id)
                held.append(words)
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield _searched(ids, held, shortest)
                    ids, held, size = [], [], 0
            if ids:
                yield _searched(ids, held, shortest)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary"))
            .mapInArrow(search, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,"
                                " collapsed string"))


def _searched(ids: list[int | None], texts: list[list[bytes]], shortest: int) -> pa.RecordBatch:
    """The rows of ``periodic_runs`` for some texts, searched as one with a mark of its own after each."""
    ends = np.cumsum([len(words) + 1 for words in texts])
    marks = _mix(ends.astype(np.uint64), ends.astype(np.uint64))
    hashes = np.concatenate([part for words, mark in zip(texts, marks) for part in (
        np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), [mark])])
    runs = find_runs(hashes, shortest)
    text_of = np.searchsorted(ends, runs[:, 0], "right")
    runs[:, 0] -= np.concatenate([[0], ends[:-1]])[text_of]
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1))
    collapsed = []
    for words, at, end in zip(texts, offsets, offsets[1:]):
        if end > at:
            again = repeated_words(len(words), runs[at:end])
            words = [w for w, gone in zip(words, again.tolist()) if not gone]
        collapsed.append(b" ".join(words))
    spans = pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(runs.T)], fields=list(_SPAN))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
         pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def run_report(docs: DataFrame) -> DataFrame:
    """How often each text of ``docs`` repeats itself, its longest run, and digests of all runs and of the rest.

    Of equally long runs, the first counts, then the one with the smaller period.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[
        r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    start, length, period = -longest["back"], longest["length"], -longest["short"]
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
