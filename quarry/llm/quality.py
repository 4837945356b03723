"""Document quality by nearest-neighbour voting among labelled latent-semantic vectors.

A text becomes a bag of terms that describe how it is written: short sequences of character runs
(letters by case, digits, spaces, each punctuation mark) and how often words come back.  Terms are
weighted by rarity and projected onto the main axes of the labelled texts.  Every document is compared
with every labelled vector, block by block, and the labels of the most similar ones vote with their
similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labels import labelled_sample

# Labelled documents that the model is fitted on and compares with, at most.
SAMPLE = 6_000
TERMS = 2048
# Terms that all count words said twice in a row, which gives that sign more weight.
REPEATS = 6
AXES = 48
NEIGHBOURS = 25
# Scores from this on count as good quality.
THRESHOLD = 0.3
_BLOCK = 256


def _character_classes() -> np.ndarray:
    """Class of each code point below 1024: own classes for ASCII punctuation, else by kind."""
    kinds = np.full(1024, 3, np.int64)
    for code in range(1024):
        c = chr(code)
        kinds[code] = (0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else
                       4 if c == "\n" else 5 if c.isspace() else 6 + code if code < 128 else 3)
    return kinds


_CLASSES = _character_classes()


def term_counts(text: str | None) -> np.ndarray:
    """How often each of the ``TERMS`` hashed terms occurs in a whole text."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.where(codes < 1024, _CLASSES[np.minimum(codes, 1023)], 3)
    starts = np.concatenate([[0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1]) if len(kinds) else kinds
    lengths = np.diff(np.append(starts, len(kinds)))
    runs = kinds[starts] * 4 + np.minimum(3, lengths // 3)
    counts = np.bincount(_bucket(runs), minlength=TERMS)
    pairs = runs[:-1] * 1009 + runs[1:]
    counts += np.bincount(_bucket(pairs), minlength=TERMS)
    counts += np.bincount(_bucket(pairs[:-1] * 1009 + runs[2:]), minlength=TERMS)
    words = (text or "").split()
    counts[-REPEATS:] = sum(map(str.__eq__, words, words[1:]))
    return counts.astype(np.float32)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return ((keys + 1) * 0x9E3779B1 >> 7) % (TERMS - REPEATS)


class NeighbourVote:
    """Latent axes, labelled vectors and their labels."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        present = (counts > 0).sum(axis=0)
        self.rarity = np.log((1 + len(counts)) / (1 + present)).astype(np.float32)
        weighted = self._weighted(counts)
        axes = np.linalg.eigh(weighted.T @ weighted)[1] if len(counts) else np.eye(TERMS)
        self.axes = np.ascontiguousarray(axes[:, ::-1][:, :AXES], dtype=np.float32)
        self.vectors, self.labels = _unit(weighted @ self.axes), labels.astype(np.float32)
        # Each label has the same say, however common it is.
        share = np.clip(self.labels.mean() if len(labels) else 0.5, 0.01, 0.99)
        self.say = np.where(self.labels > 0, 1 / share, 1 / (1 - share)).astype(np.float32)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.rarity)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        close = _unit(self._weighted(counts) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(close, nearest, axis=1), 1e-3) ** 4 * self.say[nearest]
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourVote:
    """A model fitted on at most ``sample`` labelled documents, whose term counts fit on the driver."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [term_counts(t) for t in batch["text"]]
            terms = [np.flatnonzero(c) for c in rows]
            yield pd.DataFrame({"label": batch["label"], "terms": terms,
                                "counts": [c[at] for c, at in zip(rows, terms)]})

    rows = (labelled_sample(docs, labels, "quality", sample)
            .mapInPandas(counted, "label int, terms array<int>, counts array<float>").toPandas())
    counts = np.zeros((len(rows), TERMS), np.float32)
    for at, (terms, values) in enumerate(zip(rows["terms"], rows["counts"])):
        counts[at, terms] = values
    return NeighbourVote(counts, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row: likeness to good documents, 0 to 1.

    Null and empty texts are scored like any other, as texts without terms; so are repeated rows.
    Without labelled documents every score is one half.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK):
                block = batch.iloc[at:at + _BLOCK]
                scores = shared.value.scores(np.array([term_counts(t) for t in block["text"]]))
                yield pd.DataFrame({"doc_id": block["doc_id"], "score": scores,
                                    "predicted": (scores >= THRESHOLD).astype(np.int32)})

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInPandas(score, "doc_id bigint, score double, predicted int"))
