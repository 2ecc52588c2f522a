"""Document quality by logistic regression on hashed word n-grams.

Training follows the regularised leader: each example moves the sums of past
gradients, and weights are solved from them, so n-grams seen rarely or with
both labels stay exactly zero.  A score is a sparse dot product over the
n-grams of the whole text.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.labelled import STARTING_DOCS, held_out, learn_in_tasks, scored, starting_rows, training_labels
from shopkeep.llm.texts import documents, keep_columns

BUCKETS = 1 << 20
EPOCHS = 6
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01

#: Words, and runs of other marks as words of their own.
_TOKEN = re.compile(rb"[0-9A-Za-z_\x80-\xff]+|[^\s0-9A-Za-z_\x80-\xff]+")
_AGAIN = np.uint64(1)


def hashed_ngrams(text: bytes) -> np.ndarray:
    """Buckets of a text's words and word pairs, repeats included.

    A word that follows itself makes one and the same pair, whatever the
    word.  Bucket 0 is in every text and serves as the offset.
    """
    words = _TOKEN.findall(text)
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ words[1:]
    pairs[words[:-1] == words[1:]] = _AGAIN
    mixed = np.concatenate((words, pairs)) * np.uint64(0xBF58476D1CE4E5B9)
    return np.concatenate(([0], (mixed >> np.uint64(32)) % np.uint64(BUCKETS - 1) + np.uint64(1))).astype(np.int32)


def _sparse(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and their values: square roots of frequencies, scaled to length 1, and 1 for the offset."""
    buckets, counts = np.unique(ngrams, return_counts=True)
    values = np.sqrt(counts / max(1, len(ngrams) - 1))
    values[buckets == 0] = 1.0
    return buckets, values


class LeaderRegression:
    """Logistic regression trained by follow-the-regularised-leader updates."""

    def __init__(self):
        self.leaning = np.zeros(BUCKETS)
        self.squares = np.zeros(BUCKETS)
        self.weights = np.zeros(BUCKETS, np.float32)

    def _solve(self, buckets) -> np.ndarray:
        leaning = self.leaning[buckets]
        room = (BETA + np.sqrt(self.squares[buckets])) / ALPHA + L2
        return np.where(np.abs(leaning) <= L1, 0.0, (np.sign(leaning) * L1 - leaning) / room)

    def fit(self, docs: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> LeaderRegression:
        """Learn from documents in random order; both labels weigh the same in total."""
        self._learn(docs, labels, labels.mean() if len(labels) else 0.5, EPOCHS, seed)
        self.weights = self._solve(slice(None)).astype(np.float32)
        return self

    def _learn(self, docs: list[np.ndarray], labels: np.ndarray, share: float, epochs: int, seed: int = 7) -> None:
        """Move the sums by each document; ``share`` is that of label 1 among all documents."""
        rng, rows, share = np.random.default_rng(seed), [_sparse(doc) for doc in docs], np.clip(share, 1e-3, 1 - 1e-3)
        weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                buckets, values = rows[i]
                weights = self._solve(buckets)
                slope = weight[i] * (_logistic(weights @ values) - labels[i]) * values
                rate = (np.sqrt(self.squares[buckets] + slope ** 2) - np.sqrt(self.squares[buckets])) / ALPHA
                self.leaning[buckets] += slope - rate * weights
                self.squares[buckets] += slope ** 2

    def fit_more(self, docs: DataFrame, chosen: DataFrame, share: float) -> LeaderRegression:
        """Go on learning inside Spark tasks, from all documents that ``chosen`` labels."""
        def learn(state: np.ndarray, batch: list[bytes], labels: np.ndarray) -> None:
            model = LeaderRegression.__new__(LeaderRegression)
            model.leaning, model.squares = state[:, 0], state[:, 1]
            model._learn([hashed_ngrams(text) for text in batch], labels, share, 1)

        state = np.stack((self.leaning, self.squares), 1, dtype=np.float32)
        # One round, after which only n-grams with a weight matter.
        self.leaning, self.squares = learn_in_tasks(docs, chosen, state, learn, 1, F.abs("c0") > L1).T
        self.weights = self._solve(slice(None)).astype(np.float32)
        return self

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The chance from 0 to 1 that each text is of good quality."""
        return _logistic(np.array([self._dot(hashed_ngrams(text)) for text in texts], np.float64))

    def _dot(self, ngrams: np.ndarray) -> float:
        used = ngrams[self.weights[ngrams] != 0]
        buckets, counts = np.unique(used[used > 0], return_counts=True)
        return float(self.weights[0] + self.weights[buckets] @ np.sqrt(counts / max(1, len(ngrams) - 1)))


class Scorer:
    """The weights that a trained model needs for scoring: the buckets that are not zero."""

    def __init__(self, model: LeaderRegression):
        self.buckets = np.flatnonzero(model.weights)
        self.values = model.weights[self.buckets]

    def score(self, texts: list[bytes]) -> np.ndarray:
        model = LeaderRegression.__new__(LeaderRegression)
        model.weights = np.zeros(BUCKETS, np.float32)
        model.weights[self.buckets] = self.values
        return model.score(texts)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train_quality(docs: DataFrame, labels: DataFrame, start: int = STARTING_DOCS) -> LeaderRegression:
    """Learn ``labels.quality`` from all documents that are not held out, up to ``start`` of them on the driver."""
    first, others = training_labels(labels, "quality", start, 2)
    rows = starting_rows(docs, first, hashed_ngrams)
    model = LeaderRegression().fit(list(rows["features"]), rows["label"].to_numpy())
    del rows  # its memory is needed
    share = others.agg(F.avg("label")).first()[0]
    return model if share is None else model.fit_more(docs, others, share)


def score_quality(docs: DataFrame, model: LeaderRegression, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1, from the text alone.

    A null text scores as an empty one.  An input column ``quality_score`` is
    replaced.
    """
    kept = keep_columns(docs, ["quality_score"])
    return docs.select(*[F.col(f"`{c}`") for c in kept], scored(Scorer(model).score)(F.col(text)).alias("quality_score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    docs = documents(spark, data_dir)
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))
