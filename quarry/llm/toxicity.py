"""Toxicity classifier that is regularised by counterfactual identity terms.

A text is the set of its words; a word counts as itself and as its longer beginnings, so inflected and
compound forms share weights.  The weights are fitted on labelled documents.  Wherever such a document
names a group of people, a copy that names another group must score alike: the change is penalised.  So
the mention of a group does not pass for an insult because both met in the labelled texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.labels import labelled_sample

# Labelled documents that the model is fitted on, at most, and features it weighs.
SAMPLE = 12_000
FEATURES = 1_000
THRESHOLD = 0.5
# How much a score change between counterfactual copies costs, and large weights.
SWAP_PENALTY, WEIGHT_PENALTY = 10.0, 1e-5
# Names of groups of people; a term is swapped with the others of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives", "refugees"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
_WORDS = re.compile(r"\w+")
_BUCKETS = 1 << 22
_MOST_CACHED = 300_000


def distinct_words(text: str | None) -> set[str]:
    return set(_WORDS.findall((text or "").lower()))


def word_features(word: str) -> list[int]:
    """Hashed features of a word: the word, and each beginning of 3 to 7 letters that goes on."""
    forms = [word, *[word[:k] + "+" for k in range(3, min(8, len(word)))]]
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % _BUCKETS for f in forms]


def swapped(words: set[str], terms: tuple = IDENTITY_TERMS) -> set[str] | None:
    """The words with every identity term replaced by the next of its row; None if there is none."""
    following = {t: row[(i + 1) % len(row)] for row in terms for i, t in enumerate(row)}
    named = words & following.keys()
    return (words - named) | {following[t] for t in named} if named else None


class ToxicityModel:
    """A weight for each chosen feature, and a bias."""

    def __init__(self, features: list[int], weights: np.ndarray, bias: float):
        self.weights, self.bias = dict(zip(features, map(float, weights))), float(bias)
        self._known: dict[str, float] = {}

    def score(self, text: str | None) -> float:
        """Probability that a whole text is toxic."""
        total, known = self.bias, self._known
        for word in distinct_words(text):
            weight = known.get(word)
            if weight is None:
                if len(known) >= _MOST_CACHED:
                    known.clear()
                known[word] = weight = sum(self.weights.get(f, 0.0) for f in word_features(word))
            total += weight
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(rows: np.ndarray, labels: np.ndarray, swaps: np.ndarray,
                steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic weights and bias by accelerated gradient descent; both labels count alike in total.

    ``swaps`` holds, for each counterfactual pair, the difference of their features.
    """
    rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
    swaps = np.concatenate([swaps, np.zeros((len(swaps), 1), np.float32)], axis=1)
    n, pairs = max(1, len(rows)), max(1, len(swaps))
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    say = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    steepest = (0.25 * _norm(rows * np.sqrt(say)[:, None]) / n + 2 * SWAP_PENALTY * _norm(swaps) / pairs + WEIGHT_PENALTY)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30)))
        slope = (rows.T @ ((chance - labels) * say) / n + WEIGHT_PENALTY * ahead
                 + 2 * SWAP_PENALTY * (swaps.T @ (swaps @ ahead)) / pairs)
        before, weights = weights, (ahead - slope / steepest).astype(np.float32)
        ahead = weights + step / (step + 3) * (weights - before)
    return weights[:-1], weights[-1]


def _norm(rows: np.ndarray) -> float:
    """Largest squared singular value, by power iteration, with a margin."""
    v = np.ones(rows.shape[1], np.float32)
    for _ in range(20):
        v = rows.T @ (rows @ v)
        v /= max(float(np.linalg.norm(v)), 1e-12)
    return 1.1 * float(np.linalg.norm(rows @ v)) ** 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                 terms: tuple = IDENTITY_TERMS) -> ToxicityModel:
    """A model fitted on at most ``sample`` labelled documents.

    Spark counts in how many toxic and clean ones each feature occurs; the ``FEATURES`` that tell most
    are weighed on the driver, which gets only these for each sampled document.
    """
    texts = labelled_sample(docs, labels, "toxic", sample)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, _BUCKETS), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found = {f for w in distinct_words(text) for f in word_features(w)}
                seen[int(label > 0), np.fromiter(found, np.int64, len(found))] += 1
        at = np.flatnonzero(seen.any(axis=0))
        yield pd.DataFrame({"feature": at, "clean": seen[0, at], "toxic": seen[1, at]})

    totals = {r["label"]: r["count"] for r in texts.groupBy((F.col("label") > 0).cast("int").alias("label"))
              .count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    told = F.col("toxic") * F.log((F.col("toxic") + 0.5) / (toxic + 1) * (clean + 1) / (F.col("clean") + 0.5))
    chosen = (texts.mapInPandas(counted, "feature int, clean int, toxic int").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic > 1")
              .orderBy(told.desc(), "feature").limit(FEATURES).collect())
    features = [r["feature"] for r in chosen]
    place = {f: i for i, f in enumerate(features)}

    def placed(words: set[str]) -> np.ndarray:
        found = [place[f] for w in words for f in word_features(w) if f in place]
        return np.bincount(found, minlength=len(place)) if found else np.zeros(len(place), np.int64)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"], batch["label"]):
                words = distinct_words(text)
                row, other = placed(words), swapped(words, terms)
                change = placed(other) - row if other else np.zeros_like(row)
                at, moved = np.flatnonzero(row), np.flatnonzero(change)
                out.append((int(label > 0), at, row[at], moved, change[moved]))
            yield pd.DataFrame(out, columns=["label", "at", "n", "moved", "change"])

    fitted = texts.mapInPandas(weighed, "label int, at array<int>, n array<int>, moved array<int>,"
                                        " change array<int>").toPandas()
    rows = np.zeros((len(fitted), len(features)), np.float32)
    for i, (at, n) in enumerate(zip(fitted["at"], fitted["n"])):
        rows[i, at] = n
    pairs = fitted[fitted["moved"].map(len) > 0]
    swaps = np.zeros((len(pairs), len(features)), np.float32)
    for i, (at, n) in enumerate(zip(pairs["moved"], pairs["change"])):
        swaps[i, at] = n
    return ToxicityModel(features, *fit_weights(rows, fitted["label"].to_numpy(np.float32), swaps))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row: the probability that its whole text is toxic.

    Null and empty texts get the score of a text without words; repeated rows and null ids are kept.
    """
    probability = _scorer(docs, model)
    scored = docs.select(F.col("doc_id").cast("bigint"), probability.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text the model does not call toxic."""
    return docs.where(_scorer(docs, model) < THRESHOLD)


def _scorer(docs: DataFrame, model: ToxicityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None)

    return probability(F.col("text").cast("string"))
