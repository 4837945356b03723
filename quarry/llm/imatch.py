"""I-Match document fingerprints over several randomised lexicons.

Terms that occur in too many or too few documents are left out.  The distinct terms that stay are
hashed once for each of many random subsets of the lexicon: two texts share a hash if they have the same
terms of that subset.  Subsets come in several sizes, so that short and long texts both have subsets in
which an edit goes unnoticed.

How many documents a term is in is counted over all documents, in a table of fixed size: terms share a
slot by hash.  A slot gathers no more than about a ten-thousandth of all documents from rare terms,
however many there are, and the lexicon that tasks hold is one bit a slot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
# Inverse document frequency, ln(documents / documents with the term), of the terms that are kept.
IDF_BAND = (2.3, 7.6)
# Sizes of the random subsets, as parts of the lexicon, and how many there are of each.
SUBSET_RATES = (1 / 4, 1 / 16, 1 / 64, 1 / 256, 1 / 1024)
SUBSETS = 16
_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_SEEDS = (np.random.default_rng(20).integers(1, 2**63, (2, len(SUBSET_RATES) * SUBSETS), np.uint64)
          | np.uint64(1))
_LIMITS = np.repeat([int(r * 2**32) for r in SUBSET_RATES], SUBSETS).astype(np.uint64)


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct lower-case words of a whole text.

    Words are set apart by white space and ASCII punctuation.
    """
    words = set((text or "").lower().encode("utf-8", "surrogatepass").translate(_SPACED).split())
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)))


def fit_lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> bytes:
    """The slots whose inverse document frequency lies in ``band``, one bit each.

    A table without documents gives an empty lexicon.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, documents = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            documents += len(batch)
            for text in batch["text"]:
                seen[np.unique(term_hashes(text) % SLOTS)] += 1
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": np.append(slots, -1), "documents": np.append(seen[slots], documents)})

    counts = (docs.select(F.col("text").cast("string")).mapInPandas(counted, "slot int, documents bigint")
              .groupBy("slot").agg(F.sum("documents").alias("documents")))
    total = docs.count()
    low, high = total * math.exp(-band[1]), total * math.exp(-band[0])
    kept = counts.where((F.col("slot") >= 0) & F.col("documents").between(low, high)).select("slot")
    bits = np.zeros(SLOTS, bool)
    bits[kept.toPandas()["slot"].to_numpy(np.int64)] = True
    return np.packbits(bits).tobytes()


def fingerprint(text: str | None, lexicon: np.ndarray) -> str:
    """Four hexadecimal digits for each random subset of the lexicon; 0000 where the text has no term.

    A text without a term in any subset is marked by all its terms instead, so that only texts with the
    same terms agree with it.
    """
    found = term_hashes(text)
    mixed = _mixed(found[lexicon[found % SLOTS]])
    chosen = mixed >> np.uint64(32) < _LIMITS
    if not chosen.any():
        mixed = _mixed(found)
        chosen = np.ones(mixed.shape, bool)
    sums = np.where(chosen, mixed * mixed | np.uint64(1), np.uint64(0)).sum(axis=0, dtype=np.uint64)
    marks = np.where(chosen.any(axis=0), (sums >> np.uint64(24)) % np.uint64(65535) + np.uint64(1), 0)
    return marks.astype(">u2").tobytes().hex()


def _mixed(terms: np.ndarray) -> np.ndarray:
    """One random number for each term (row) and subset (column)."""
    mixed = (terms.astype(np.uint64)[:, None] + _SEEDS[0]) * _SEEDS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def likeness(one: str, other: str) -> float:
    """Likeness of two fingerprints, 0 to 1: their share of equal hashes, at the best subset size.

    Subsets in which neither text has a term do not count.  Fingerprints without any term are alike.
    """
    a, b = (np.frombuffer(bytes.fromhex(x), ">u2").reshape(-1, SUBSETS) for x in (one, other))
    if one == other:
        return 1.0
    equal, either = ((a == b) & (a > 0)).sum(axis=1), ((a > 0) | (b > 0)).sum(axis=1)
    return float((equal / (either + 2)).max())


def compare_texts(texts: DataFrame, lexicon: bytes) -> DataFrame:
    """Fingerprints of two versions of a text, and their likeness to each other and to another text.

    Adds ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` to the rows of
    ``texts (text, edited, next, ...)`` and drops these three.  Null texts count as empty.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def compared(text: pd.Series, edited: pd.Series, following: pd.Series) -> pd.DataFrame:
        known = np.unpackbits(np.frombuffer(shared.value, np.uint8)).astype(bool)
        marks: dict[str, str] = {}  # most texts come again as the next one of another row
        rows = []
        for versions in zip(text, edited, following):
            for version in versions:
                if version not in marks:
                    marks[version] = fingerprint(version, known)
            own, changed, other = (marks[v] for v in versions)
            rows.append((own, changed, likeness(own, changed), likeness(own, other)))
        return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    kept = [c for c in texts.columns if c not in ("text", "edited", "next")]
    return texts.select(*kept, compared("text", "edited", "next").alias("_found")).select(*kept, "_found.*")


def fingerprint_documents(docs: DataFrame, lexicon: bytes) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; equal texts have equal fingerprints, null ones count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def marked(texts: pd.Series) -> pd.Series:
        known = np.unpackbits(np.frombuffer(shared.value, np.uint8)).astype(bool)
        return texts.map(lambda t: fingerprint(t, known), na_action=None)

    return docs.select(F.col("doc_id").cast("bigint"), marked(F.col("text").cast("string")).alias("fingerprint"))
