"""Which tokens of two tokenizers cover the same text, aligned by merge-path partitioning.

Each tokenizer cuts the bytes of a text at the ends of its tokens.  Merging the two sorted lists of ends
gives every pair of tokens that overlap, and an end that both lists hold closes a group of tokens with the
same bytes.  The merge is a path over both lists.  Its diagonals, searched in halves, divide it into pieces
of equal length, which are then walked side by side.  A piece emits the overlaps on its stretch of the path.
Groups that go on from one piece to the next are put together by counting the shared ends before them.

Texts are aligned in chunks of a bounded number of tokens.  What is counted over the whole corpus, how often
two tokens overlap, comes back to a chunk only for the pairs that occur in it.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir

# Steps of the merge in one piece.
PIECE = 256
# Texts are aligned together until they have so many tokens of the first tokenizer.
TOKENS_AT_ONCE = 1 << 18
# Letters of the words whose tokens a process remembers.
_REMEMBERED = 4_000_000
# How a byte-level vocabulary splits a text before it merges bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space (without the separators U+001C to U+001F) before a space, and the places before all other spaces.
_SPACES = re.compile(r"[^\S\x1c-\x1f] ")
_BEFORE_WORD = re.compile(r"(?<=[\S\x1c-\x1f])(?= )")


class Vocabulary:
    """The bytes of every token, and ``encode`` for a word with the space before it.

    ``apart`` says that the tokens of a word do not depend on the words around it.
    """

    def __init__(self, token_bytes: list[bytes], encode: Callable[[str], list[int]], apart: bool = True):
        self.token_bytes, self.encode, self.apart = token_bytes, encode, apart
        self.widths = np.array([len(b) for b in token_bytes], np.int64)


class _Words(dict):
    """The token ids, as bytes, that two vocabularies give to a word and the space before it."""

    def __init__(self, vocabularies: tuple[Vocabulary, Vocabulary]):
        super().__init__()
        self.vocabularies, self._letters = vocabularies, 0
        self._apart = all(v.apart for v in vocabularies)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text in both vocabularies; none if one of them does not give back its bytes."""
        words = self._split(text) if text else []
        if self._letters > _REMEMBERED:
            self.clear()
            self._letters = 0
        new = list(dict.fromkeys([w for w in words if w not in self]))
        if new and not self._learn(new):
            words = []
        found = list(map(self.__getitem__, words))
        return tuple(np.frombuffer(b"".join([f[side] for f in found]), np.int32) for side in (0, 1))

    def _learn(self, words: list[str]) -> bool:
        """Encode words as one text and cut its tokens between them; False if the bytes do not come back."""
        text = f" {' '.join(words)}".encode("utf-8", "surrogatepass")
        ends = np.fromiter((len(w.encode("utf-8", "surrogatepass")) + 1 for w in words), np.int64, len(words)).cumsum()
        found = []
        for vocabulary in self.vocabularies:
            ids = vocabulary.encode(f" {' '.join(words)}")
            if b"".join([vocabulary.token_bytes[i] for i in ids]) != text:
                return False
            ids = np.array(ids, np.int32)
            cuts = (4 * np.searchsorted(vocabulary.widths[ids].cumsum(), ends) + 4).tolist()
            held = ids.tobytes()
            found.append([held[at:end] for at, end in zip([0, *cuts], cuts)])
        self.update(zip(words, zip(*found)))
        self._letters += len(text)
        return True

    def _split(self, text: str) -> list[str]:
        """The words of a text, each after a space that itself does not follow white space."""
        if not self._apart:
            return [text]
        if _SPACES.search(f" {text}"):
            return [part[1:] for part in _BEFORE_WORD.split(f" {text}")]
        return text.split(" ")


@lru_cache(maxsize=1)
def _known_words(first: bytes, second: bytes) -> _Words:
    """Kept for the next task of the same process."""
    return _Words((byte_level_vocabulary(first), piece_vocabulary(second)))


def byte_level_vocabulary(definition: bytes) -> Vocabulary:
    """A byte-level BPE tokenizer from its JSON definition; special tokens in a text are plain text."""
    parsed = json.loads(definition)
    special = {t["content"] for t in parsed["added_tokens"]}
    # Printable bytes stand for themselves, the others for the code points from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in parsed["model"]["vocab"].items() if token not in special}
    merged = [parsed["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
              for m in parsed["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("tokens must be numbered in the order of their merges")
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    coder = tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(token_bytes, coder.encode_ordinary)


def piece_vocabulary(definition: bytes) -> Vocabulary:
    """A SentencePiece tokenizer from its model file, for texts that begin with the space it puts before them."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    token_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(pieces)]
    space = [model.piece_to_id("▁")]
    # Pieces that held a space after a word would tie the word to the next one.
    apart = not any("▁" in p.lstrip("▁") for p in pieces)
    return Vocabulary(token_bytes, lambda word: space if word == " " else model.encode(word[1:]), apart)


def merge_path(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """All overlaps ``(a, b)`` of two lists of tokens with the given ends, in order of their place.

    Both lists are strictly ascending and have the same last end.
    """
    n, m = len(a_ends), len(b_ends)
    diagonals = np.arange(0, n + m, piece)
    low, high = np.maximum(0, diagonals - m), np.minimum(diagonals, n)
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        before = a_ends[np.minimum(middle, n - 1)] <= b_ends[np.clip(diagonals - 1 - middle, 0, m - 1)]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    a, b = low, diagonals - low
    a_next, b_next = np.append(a_ends, np.iinfo(np.int64).max), np.append(b_ends, np.iinfo(np.int64).max)
    before_a = np.concatenate([[-1], a_ends])
    at = np.empty((2, len(diagonals), piece), np.int64)
    new = np.empty((len(diagonals), piece), bool)
    for step in range(piece):
        of_a, of_b = a_next[np.minimum(a, n)], b_next[np.minimum(b, m)]
        first = of_a <= of_b
        at[0, :, step], at[1, :, step] = a, b
        # A shared end is met twice; by the second time its overlap is known.
        new[:, step] = first | (of_b != before_a[np.minimum(a, n)])
        a, b = a + first, b + ~first
    new.ravel()[n + m:] = False
    return at[0][new], at[1][new]


def align_tokens(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """How the tokens of two tokenizers overlap in every text of ``docs (doc_id, text)``.

    ``first`` is the definition of a byte-level tokenizer and ``second`` a SentencePiece model; both get the
    text with a space before it.  Returns, for every row, ``doc_id``, the tokens ``n_a`` and ``n_b``, the
    groups ``n_groups`` of tokens between shared ends, the overlaps ``n_links``, ``groups_sha256`` (of
    ``a1,a2|b1;a3|b2``, the ids of each group), ``count_sum`` (for each overlap, how often its two ids
    overlap in all texts, added up) and ``n_best`` (overlaps of a second id with the first id that it
    overlaps most often, ties included).

    A null or empty text has no tokens, nor has one that a tokenizer does not give back byte for byte: its
    numbers are 0 and its digest is empty.  Null ids and repeated rows are kept as they are.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((first, second))
    ids_b = len(piece_vocabulary(second).token_bytes)
    path = new_run_dir(spark, "token_alignment")
    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    texts.mapInPandas(_aligner(shared), _ALIGNED).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(_ALIGNED)
    seen = (aligned.parquet(path).where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "overlaps")))
            .select("chunk", F.col("pos").alias("place"), "col.pairs", "col.overlaps"))
    totals = seen.groupBy("pairs").agg(F.sum("overlaps").alias("total"))
    id_b = F.col("pairs") % ids_b
    # One row for each id of the second vocabulary.
    most = totals.groupBy(id_b.alias("id_b")).agg(F.max("total").alias("most"))
    rated = totals.join(F.broadcast(most), id_b == F.col("id_b")).select(
        "pairs", "total", (F.col("total") == F.col("most")).alias("best"))
    looked_up = seen.join(rated, "pairs").select("chunk", "place", "total", "best")
    return (aligned.parquet(path).drop("pairs", "overlaps").groupBy("chunk").cogroup(looked_up.groupBy("chunk"))
            .applyInPandas(_count_links, _FIGURES + ", count_sum bigint, n_best bigint")
            .withColumn("doc_id", F.col("doc_id").cast("bigint")))


# Ids are text here, since pandas turns integers with nulls among them into inexact numbers.
_FIGURES = "doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
# ``links`` holds, for every overlap, the place of its pair in ``pairs``, which is in one row of a chunk.
_ALIGNED = _FIGURES + ", chunk string, links binary, pairs array<bigint>, overlaps array<bigint>"


def _aligner(shared) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _known_words(*shared.value)
        ids, tokens, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                tokens.append(words.tokens(text))
                size += len(tokens[-1][0])
                if size >= TOKENS_AT_ONCE:
                    yield _aligned_chunk(ids, tokens, *words.vocabularies)
                    ids, tokens, size = [], [], 0
        if ids:
            yield _aligned_chunk(ids, tokens, *words.vocabularies)

    return align


def _aligned_chunk(doc_ids: list, tokens: list[tuple[np.ndarray, np.ndarray]], a: Vocabulary,
                   b: Vocabulary) -> pd.DataFrame:
    """The rows of some texts, aligned as if they were one: each text ends with a shared end."""
    in_a, in_b = (np.concatenate([t[side] for t in tokens]).astype(np.int64) for side in (0, 1))
    sizes = np.array([[len(x), len(y)] for x, y in tokens])
    a_ends, b_ends = a.widths[in_a].cumsum(), b.widths[in_b].cumsum()
    link_a, link_b = merge_path(a_ends, b_ends) if len(in_a) else (in_a, in_b)
    closes_a = np.zeros(len(in_a), bool)
    closes_b = np.zeros(len(in_b), bool)
    closing = a_ends[link_a] == b_ends[link_b]
    closes_a[link_a[closing]] = closes_b[link_b[closing]] = True
    pairs, links, overlaps = np.unique(in_a[link_a] * len(b.token_bytes) + in_b[link_b], return_inverse=True,
                                       return_counts=True)
    links = links.astype(np.min_scalar_type(len(pairs)))
    text_ends = sizes.cumsum(axis=0)
    n_links = np.diff(np.searchsorted(link_a, text_ends[:, 0]), prepend=0)
    n_groups = np.diff(np.append(0, closes_a.cumsum())[text_ends[:, 0]], prepend=0)
    written, pieces = _written_groups(in_a, in_b, closes_a, closes_b), np.split(links, n_links.cumsum()[:-1])
    ends = text_ends.sum(axis=1).tolist()
    digests = [hashlib.sha256("".join(written[at:end])[:-1].encode()).hexdigest() if end > at else ""
               for at, end in zip([0, *ends], ends)]
    others = [None] * (len(doc_ids) - 1)
    return pd.DataFrame({"doc_id": doc_ids, "n_a": sizes[:, 0], "n_b": sizes[:, 1], "n_groups": n_groups,
                         "n_links": n_links, "groups_sha256": digests, "chunk": uuid.uuid4().hex,
                         "links": [p.tobytes() for p in pieces], "pairs": [pairs, *others],
                         "overlaps": [overlaps, *others]})


def _written_groups(in_a: np.ndarray, in_b: np.ndarray, closes_a: np.ndarray, closes_b: np.ndarray) -> list[str]:
    """The ids of both lists, group after group, each with the sign that follows it."""
    group_a, group_b = (np.append(0, c.cumsum()[:-1]) if len(c) else c.astype(int) for c in (closes_a, closes_b))
    first_b, last_a = np.append(0, np.flatnonzero(closes_b) + 1), np.flatnonzero(closes_a) + 1
    out = np.empty(len(in_a) + len(in_b), object)
    out[np.arange(len(in_a)) + first_b[group_a]] = _signed(in_a, closes_a, "|")
    out[np.arange(len(in_b)) + last_a[group_b]] = _signed(in_b, closes_b, ";")
    return out.tolist()


def _signed(ids: np.ndarray, closes: np.ndarray, sign: str) -> np.ndarray:
    kinds, places = np.unique(ids * 2 + closes, return_inverse=True)
    return np.array([f"{k >> 1}{sign if k & 1 else ','}" for k in kinds.tolist()], object)[places]


def _count_links(texts: pd.DataFrame, looked_up: pd.DataFrame) -> pd.DataFrame:
    """Add up the corpus-wide counts of each text's overlaps."""
    total = np.zeros(len(looked_up), np.int64)
    best = np.zeros(len(looked_up), np.int64)
    total[looked_up["place"]], best[looked_up["place"]] = looked_up["total"], looked_up["best"]
    kind = np.min_scalar_type(len(looked_up))
    links = [np.frombuffer(piece, kind) for piece in texts["links"]]
    return texts.drop(columns=["chunk", "links"]).assign(count_sum=[int(total[at].sum()) for at in links],
                                                         n_best=[int(best[at].sum()) for at in links])
