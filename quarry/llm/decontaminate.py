"""Documents that contain benchmark passages, found by q-gram counting and banded alignment.

Texts are reduced to lower-case letters and digits with single spaces between words.  A quote of
``WORDS`` words counts wherever it starts, so a passage of that many words, ``PASSAGE`` characters at
most, begins at every word of a benchmark item; passages of ``PASSAGE`` characters cover the item as
well.  By the q-gram lemma, a stretch of a document within ``edits`` edits of a passage shares at least
``length - q + 1 - edits * q`` of its q-grams with it, all within ``edits`` diagonals of each other.
Shared q-grams are therefore counted in overlapping bands of diagonals, stretches that reach the bound
are kept, and a banded alignment decides.  Short passages have shorter q-grams, so that the bound is
never below one and no passage within the edit budget is missed.

Benchmark items are sent to the tasks in slices of at most ``SLICE_CHARS`` characters, one pass over
the documents each, so what a task holds does not grow with the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters of a q-gram, a power of two, in passages of 32 characters or more and in shorter ones.
Q, SHORT_Q = 8, 4
# Words of the shortest quote from a longer item that counts.
WORDS = 13
PASSAGE = 100
# Edits allowed in ``PASSAGE`` characters; shorter passages have their share.
EDITS = 10
SLICE_CHARS = 4_000_000
# Characters of documents that are compared at a time.
_BLOCK_CHARS = 400_000
_WORD = re.compile(r"[^\W_]+")
# Long words, and scripts without spaces, may be quoted from within.
_START = re.compile(r"\S{1,10}")
_GAP = 0xFFFFFFFF
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 29], np.uint64)
_FOUND = ("doc_id bigint, item_id bigint, matched_passages bigint, first_char bigint,"
          " last_char bigint, fewest_edits bigint")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, edits: int = EDITS) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage.

    Columns: ``doc_id, item_id, matched_passages``, the span ``first_char`` to ``last_char`` (end
    exclusive) in the reduced text, and ``fewest_edits``.  Passages overlap, so a whole item counts as
    many.  Those shorter than ``PASSAGE`` characters have an edit budget in proportion, and items under
    ``Q`` characters must occur as whole words.  Null or empty texts and items never
    match; repeated documents are reported once per row and a null doc_id is kept.  Without
    benchmark items the result is empty.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = [texts.mapInPandas(_matcher(texts.sparkSession.sparkContext.broadcast(part), edits), _FOUND)
             for part in _slices(benchmark)]
    if not found:
        return texts.sparkSession.createDataFrame([], _FOUND)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _slices(benchmark: DataFrame) -> Iterator[tuple[list, list]]:
    """Reduced benchmark items in slices of bounded size, fetched one partition at a time."""
    ids, texts, held = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string"))
    for row in rows.where("text is not null").toLocalIterator():
        text = reduce_text(row[1])
        if not text:
            continue
        if ids and held + len(text) > SLICE_CHARS:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row[0])
        texts.append(text)
        held += len(text)
    if ids:
        yield ids, texts


def reduce_text(text: str | None) -> str:
    """Lower-case letters and digits, with one space for everything between them."""
    if not text:
        return ""
    return " ".join(_WORD.findall(text.lower()))


class _Passages:
    """The passages of one slice and indexes of their q-grams."""

    def __init__(self, ids: list, texts: list, edits: int):
        self.words: dict[str, list] = {}  # items under Q characters
        spans: tuple[list, list] = ([], [])
        items: tuple[list, list] = ([], [])
        at = 0
        for item, text in zip(ids, texts):
            if len(text) < Q:
                self.words.setdefault(text, []).append(item)
            else:
                for kind, found in enumerate((_even_spans(text), _quote_spans(text))):
                    spans[kind].extend((at + b, at + e) for b, e in found)
                    items[kind].extend([item] * len(found))
            at += len(text) + 1
        self.item = items[0] + items[1]
        self.codes = _codes("\n".join(texts))
        self.start, end = np.array(spans[0] + spans[1], np.int64).reshape(-1, 2).T
        self.length = end - self.start
        self.edits = edits * self.length // PASSAGE
        q = np.where(self.length < 4 * Q, SHORT_Q, Q)
        self.least = np.maximum(1, self.length - q + 1 - self.edits * q)
        quotes = np.arange(len(q)) >= len(spans[0])
        self.indexes = [_Index(self, size, [np.flatnonzero((q == size) & (quotes == kind)) for kind in (False, True)])
                        for size in (Q, SHORT_Q) if (q == size).any()]


def _even_spans(text: str) -> list[tuple[int, int]]:
    """Stretches of ``PASSAGE`` characters that overlap by half and reach the end, or the whole text."""
    last = max(0, len(text) - PASSAGE)
    return [(b, min(b + PASSAGE, len(text))) for b in sorted({*range(0, last + 1, PASSAGE // 2), last})]


def _quote_spans(text: str) -> list[tuple[int, int]]:
    """Stretches of ``WORDS`` words, or ``PASSAGE`` characters if that is less, from every start."""
    ends = [m.end() for m in _WORD.finditer(text)]
    spans, word = [], 0
    for start in (m.start() for m in _START.finditer(text)):
        while ends[word] <= start:
            word += 1
        end = min(start + PASSAGE, ends[word + WORDS - 1] if word + WORDS <= len(ends) else start + PASSAGE)
        if end <= len(text):
            spans.append((start, end))
    return spans


class _Index:
    """Where q-grams of one size stand in the items, and which passages cover each place.

    ``groups`` are passage numbers in whose order neither starts nor ends go back.
    """

    def __init__(self, p: _Passages, q: int, groups: list[np.ndarray]):
        self.q = q
        grams = _grams(p.codes, q)
        place = np.arange(len(grams))
        self.cover, least = [], np.full(len(grams), PASSAGE)
        for group in groups:
            low = np.searchsorted(p.start[group] + p.length[group], place + q)
            high = np.searchsorted(p.start[group], place, "right")
            self.cover.append((group, low, np.maximum(0, high - low)))
            for step in range(int((high - low).max(initial=0))):
                some = np.flatnonzero(high - low > step)
                least[some] = np.minimum(least[some], p.least[group[low[some] + step]])
        self.least = least
        place = np.flatnonzero(sum(times for _, _, times in self.cover))
        self.place = place[np.argsort(grams[place], kind="stable")]
        self.grams, self.first, self.count = np.unique(grams[self.place], return_index=True, return_counts=True)
        self.fewest = np.minimum.reduceat(least[self.place], self.first)
        self.known = np.zeros(1 << 22, bool)
        self.known[self.grams >> np.uint64(42)] = True


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position, from hashes of its halves, quarters and so on."""
    out, width = codes.astype(np.uint64), 1
    while width < q:
        out = (out[:max(0, len(out) - width)] * _MIX[0]) ^ (out[width:] * _MIX[1])
        out ^= out >> _MIX[2]
        width *= 2
    return out * _MIX[0]


def _matcher(shared, edits: int):
    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages = _Passages(*shared.value, edits)
        for batch in batches:
            for ids, texts in _blocks(batch["doc_id"], batch["text"]):
                yield find_passages(ids, texts, passages)

    return match


def _blocks(ids, texts) -> Iterator[tuple[list, list]]:
    """Reduced texts with their ids, in blocks of about ``_BLOCK_CHARS`` characters."""
    some_ids, some, held = [], [], 0
    for one, text in zip(ids, texts):
        some_ids.append(one)
        some.append(reduce_text(text))
        held += len(some[-1])
        if held > _BLOCK_CHARS:
            yield some_ids, some
            some_ids, some, held = [], [], 0
    if some:
        yield some_ids, some


def find_passages(ids: list, texts: list[str], passages: _Passages) -> pd.DataFrame:
    """Matches of all passages in a block of reduced texts."""
    codes = _codes("\n".join(texts))
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    none = np.empty(0, np.int64)
    parts = [(none, none)] + [_candidates(codes, passages, index) for index in passages.indexes]
    spot, passage = (np.concatenate(part) for part in zip(*parts))
    keep, low, high, cost = _align(codes, spot, passage, passages) if len(spot) else (none,) * 4
    doc = np.searchsorted(begins, low, "right") - 1
    found = pd.DataFrame({
        "doc": doc, "item_id": [passages.item[p] for p in passage[keep]], "passage": passage[keep],
        "first_char": low - begins[doc], "last_char": high - begins[doc], "fewest_edits": cost})
    if passages.words:
        found = pd.concat([found, pd.DataFrame(_whole_words(texts, passages.words), columns=found.columns)])
    found = found.groupby(["doc", "item_id"], dropna=False, as_index=False).agg(
        matched_passages=("passage", "nunique"), first_char=("first_char", "min"),
        last_char=("last_char", "max"), fewest_edits=("fewest_edits", "min"))
    found.insert(0, "doc_id", pd.array([ids[d] for d in found.pop("doc")], "Int64"))
    found["item_id"] = found["item_id"].astype("Int64")
    return found


def _whole_words(texts: list[str], items: dict[str, list]) -> Iterator[tuple]:
    """Where items of a few characters stand as whole words."""
    for doc, text in enumerate(texts):
        spans = [m.span() for m in _WORD.finditer(text)]
        for k, (first, _) in enumerate(spans):
            for _, last in spans[k:k + Q // 2]:
                for item in items.get(text[first:last], ()):
                    yield doc, item, -1, first, last, 0


def _candidates(codes: np.ndarray, p: _Passages, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """Places and passages whose shared q-grams in one band of diagonals reach the lemma's bound."""
    none = np.empty(0, np.int64)
    grams = _grams(codes, index.q)
    at = np.flatnonzero(index.known[grams >> np.uint64(42)]) if len(grams) else none
    if len(at):
        slot = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
        hit = index.grams[slot] == grams[at]
        at, slot = at[hit], slot[hit]
        # A stretch must hold enough shared q-grams of any kind before passages are looked at.
        span = PASSAGE + int(p.edits.max())
        near = np.searchsorted(at, at + span) - np.searchsorted(at, at - span)
        enough = near >= index.fewest[slot]
        at, slot = at[enough], slot[enough]
    if not len(at):
        return none, none
    times = index.count[slot]
    place = index.place[np.repeat(index.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())]
    diagonal = np.repeat(at, times) - place + len(p.codes)
    width = int(p.edits.max()) + 1
    spots, passages = [], []
    for shift in (0, width):  # bands twice as wide as needed, overlapping by half
        keys = np.sort(((diagonal + shift) // (2 * width) << 32) + place)
        # The same for one band and the reach of a passage.
        near = np.searchsorted(keys, keys + PASSAGE, "right") - np.searchsorted(keys, keys - PASSAGE)
        keys = keys[near >= index.least[keys & 0xFFFFFFFF]]
        band, spot = keys >> 32, keys & 0xFFFFFFFF
        for group, low, cover in index.cover:
            times = cover[spot]
            own = group[np.repeat(low[spot] - np.cumsum(times) + times, times) + np.arange(times.sum())]
            pairs, counts = np.unique((own << 32) + np.repeat(band, times), return_counts=True)
            own = pairs >> 32
            good = counts >= p.least[own]
            own = own[good]
            spots.append((pairs[good] & 0xFFFFFFFF) * 2 * width - shift - len(p.codes) + p.start[own])
            passages.append(own)
    return np.concatenate(spots), np.concatenate(passages)


def _align(codes: np.ndarray, spot: np.ndarray, passage: np.ndarray, p: _Passages):
    """Edit distance of each passage to the best stretch that starts in its band of diagonals.

    All candidates advance together, one passage character a step; a row of the table covers only the
    diagonals that the budget allows.
    """
    budget = int(p.edits.max())
    width = 4 * budget + 2
    margin = np.full(2 * PASSAGE + width, _GAP, np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([margin, codes, margin]), width)
    lane = np.arange(width, dtype=np.int32)
    live, found = np.arange(len(spot)), np.zeros((len(spot), 3), np.int64)
    found[:, 0] = PASSAGE
    # A cell plus its slant is 1024 * edits + the lane that the match starts in; it may start anywhere.
    # Extra text characters cost one edit a lane, so with the slant they are a running minimum along the row.
    slant = 1024 * lane
    cells = np.tile(lane - slant, (len(spot), 1))
    for i in range(int(p.length[passage].max(initial=0))):
        want = p.codes[np.minimum(p.start[passage[live]] + i, len(p.codes) - 1)]
        text = windows[spot[live] - budget + len(margin) + i]
        after = (text != want[:, None]).astype(np.int32)
        after *= 1024
        after += cells
        np.minimum(after[:, :-1], cells[:, 1:] + 2048, out=after[:, :-1])  # a passage character left out
        cells = np.minimum.accumulate(after, axis=1)
        done = p.length[passage[live]] == i + 1
        if done.any():
            ended = cells[done] + slant
            best = ended.argmin(axis=1)
            value = ended[np.arange(len(best)), best]
            found[live[done]] = np.stack([value >> 10, value & 1023, best + i + 1], axis=1)
        if done.any() or i % 8 == 7:
            stay = ~done & ((cells + slant).min(axis=1) >> 10 <= p.edits[passage[live]])
            live, cells = live[stay], cells[stay]
            if not len(live):
                break
    keep = np.flatnonzero(found[:, 0] <= p.edits[passage])
    origin = spot[keep] - budget
    return keep, np.maximum(0, origin + found[keep, 1]), origin + found[keep, 2], found[keep, 0]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: int = EDITS) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no passage of any benchmark item."""
    clean = docs
    for part in _slices(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(part)
        clean = clean.where(~_contains(shared, edits)(F.col("text").cast("string")))
    return clean


def _contains(shared, edits: int):
    @F.pandas_udf("boolean")
    def contains(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = _Passages(*shared.value, edits)
        for batch in batches:
            found = np.zeros(len(batch), bool)
            for ids, texts in _blocks(range(len(batch)), batch):
                found[find_passages(ids, texts, passages)["doc_id"].to_numpy(np.int64)] = True
            yield pd.Series(found)

    return contains
