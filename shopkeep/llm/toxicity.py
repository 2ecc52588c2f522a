"""Toxic documents by a small convolutional text classifier.

Words are hashed to embeddings.  Filters of several widths slide over them,
and the strongest response of each filter anywhere in the text goes into a
logistic output, so one insult in a long text counts as much as in a short
one.  The model starts from a bounded number of labelled documents, learns
from all others inside Spark tasks, and scores all texts there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.labelled import STARTING_DOCS, held_out, labelled_texts, learn_in_tasks, scored, starting_rows, training_labels
from shopkeep.llm.texts import documents, keep_columns
from shopkeep.session import brief_shuffles

BUCKETS = 1 << 16
DIMENSIONS = 16
#: Bytes of a word's beginning that have an embedding too, up to 7.
STEMS = (4, 6)
PARTS = 1 + len(STEMS)
#: Filter widths in words, ascending.
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 12
#: Times that a task goes through its documents in the round they belong to.
PASSES = 2
#: Size of the embeddings of words that the first documents lack, next to those of the others.
NEW = 0.1
BATCH = 32
RATE = 0.02
#: Training documents that must hold a word for the model to know it.
KNOWN_IN = 4
#: Words scored at a time.
BLOCK = 1 << 13
#: Labelled documents that a language needs for a threshold of its own.
ENOUGH = 50

_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)


def hashed_words(text: bytes) -> np.ndarray:
    """Buckets of each lower-cased word and of its first bytes, one row after another.

    Beginnings let the model know a word by its stem.  Buckets count from 1;
    0 stands for the space after a text.
    """
    words = text.lower().translate(_PUNCTUATION).split()
    if not words:
        return np.zeros(0, np.uint16)
    lengths = np.fromiter(map(len, words), np.uint64, len(words))
    joined = b" ".join(words) + bytes(8)
    starts = (np.cumsum(lengths + np.uint64(1)) - lengths - np.uint64(1)).astype(np.int64)
    heads = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[starts]
    hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))]
    for size in STEMS:
        bits = np.minimum(lengths, np.uint64(size)) * np.uint64(8)
        hashes.append((heads & ((np.uint64(1) << bits) - np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15 - 2 * size) >> np.uint64(20))
    return (np.stack(hashes, 1).ravel() % np.uint64(BUCKETS - 1) + np.uint64(1)).astype(np.uint16)


def _joined(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another with room for the widest filter behind each, and where they start."""
    gap = np.zeros((max(WIDTHS), PARTS), np.int32)
    starts = np.cumsum([0, *(len(doc) + len(gap) for doc in docs)])[:-1]
    return np.concatenate([part for doc in docs for part in (doc, gap)]), starts


@dataclass
class ConvolutionalClassifier:
    """Embeddings, filters per width, output weights, and a threshold per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    output: np.ndarray
    offset: np.ndarray
    thresholds: dict[str | None, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls, seed: int = 7) -> ConvolutionalClassifier:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        embeddings[0] = 0
        filters = [rng.normal(0, 0.3, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
        return cls(embeddings, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
                   rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32), np.zeros(1, np.float32))

    def fit(self, docs: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> ConvolutionalClassifier:
        """Train with AdaGrad on the log loss; both labels weigh the same in total.

        Words of few documents tell nothing about others: they all look like
        the space after a text, in training and in scoring.
        """
        seen = np.bincount(np.concatenate([np.unique(doc) for doc in docs] or [np.zeros(0, int)]), minlength=BUCKETS)
        self.embeddings[seen < KNOWN_IN] = 0
        self.sums = [np.full_like(p, 1e-6) for p in self._parameters()]
        if len(set(labels.tolist())) < 2:  # nothing to tell apart
            self.output[:] = 0
            self.offset[:] = 4.0 * (2 * labels.mean() - 1) if len(labels) else 0.0
            return self
        self._learn([np.where(seen[doc] < KNOWN_IN, 0, doc) for doc in docs], labels, labels.mean(), EPOCHS, seed)
        return self

    def _learn(self, docs: list[np.ndarray], labels: np.ndarray, share: float, epochs: int, seed: int = 7) -> None:
        """Take steps over batches of documents; ``share`` is that of toxic ones among all."""
        docs, rng = [doc.reshape(-1, PARTS) for doc in docs], np.random.default_rng(seed)
        weight = np.where(labels == 1, 0.5 / share if share else 0, 0.5 / (1 - share) if share < 1 else 0)
        for _ in range(epochs):
            order = rng.permutation(len(docs))
            for at in range(0, len(order), BATCH):
                batch = order[at:at + BATCH]
                steps = self._gradients([docs[i] for i in batch], labels[batch], weight[batch])
                for parameter, total, (rows, step) in zip(self._parameters(), self.sums, steps):
                    total[rows] += step * step
                    parameter[rows] -= RATE * step / np.sqrt(total[rows])

    def fit_more(self, docs: DataFrame, chosen: DataFrame, share: float) -> ConvolutionalClassifier:
        """Go on learning inside Spark tasks, from all documents that ``chosen`` labels."""
        def learn(state: np.ndarray, batch: list[bytes], labels: np.ndarray) -> None:
            model = ConvolutionalClassifier.untrained()
            model._set_state(state)
            known = model.embeddings.any(1)
            model._learn([np.where(known[doc], doc, 0) for doc in map(hashed_words, batch)], labels, share, PASSES)
            state[:] = model._state()

        new = (_documents_per_bucket(docs) >= KNOWN_IN) & ~self.embeddings.any(1)
        self.embeddings[new] = self.untrained().embeddings[new] * NEW
        self._set_state(learn_in_tasks(docs, chosen, self._state(), learn))
        return self

    def _state(self) -> np.ndarray:
        """All parameters and their sums of squared steps, one embedding's length of each to a row."""
        def rows(arrays: list[np.ndarray]) -> np.ndarray:
            flat = np.concatenate([array.ravel() for array in arrays])
            return np.pad(flat, (0, -len(flat) % DIMENSIONS)).reshape(-1, DIMENSIONS)

        return np.hstack((rows(self._parameters()), rows(self.sums)))

    def _set_state(self, state: np.ndarray) -> None:
        self.sums = [np.empty_like(p) for p in self._parameters()]
        for arrays, flat in ((self._parameters(), state[:, :DIMENSIONS].ravel()), (self.sums, state[:, DIMENSIONS:].ravel())):
            at = 0
            for array in arrays:
                array[...] = flat[at:at + array.size].reshape(array.shape)
                at += array.size

    def _parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, *self.biases, self.output, self.offset]

    def _pooled(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response per text and filter, and where it was."""
        vectors, pooled, places = self.embeddings[words[:, 0]], [], []
        for part in range(1, PARTS):
            vectors += self.embeddings[words[:, part]]
        for filters, bias in zip(self.filters, self.biases):
            response = vectors @ filters[0]
            for step in range(1, len(filters)):
                response[:-step] += vectors[step:] @ filters[step]
            for behind in range(1, max(WIDTHS)):  # there a filter would reach into the next text
                response[np.r_[starts[1:], len(words)] - behind] = -np.inf
            best = np.maximum.reduceat(response, starts)
            lengths = np.diff(np.r_[starts, len(words)])
            at, which = np.nonzero(response == np.repeat(best, lengths, axis=0))
            place = np.zeros(best.shape, np.int64)
            place[(np.searchsorted(starts, at, "right") - 1)[::-1], which[::-1]] = at[::-1]
            pooled.append(np.maximum(best + bias, 0))
            places.append(place)
        return np.hstack(pooled), places

    def _gradients(self, docs: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> list[tuple]:
        words, starts = _joined(docs)
        pooled, places = self._pooled(words, starts)
        error = weight * (_logistic(pooled @ self.output + self.offset[0]) - labels) / len(docs)
        back = np.where(pooled > 0, np.outer(error, self.output), 0).astype(np.float32)
        touched, of_filters, of_biases = {}, [], []
        rows, slopes = [], []
        for k, (filters, place) in enumerate(zip(self.filters, places)):
            own = back[:, k * FILTERS:(k + 1) * FILTERS]
            change = np.zeros_like(filters)
            for step in range(len(filters)):
                ids = words[np.minimum(place + step, len(words) - 1)]
                change[step] = np.einsum("df,dfe->ef", own, self.embeddings[ids].sum(2))
                rows.append(ids.ravel())
                slopes.append(np.repeat((own[:, :, None] * filters[step].T[None]).reshape(-1, DIMENSIONS), PARTS, axis=0))
            of_filters.append((slice(None), change))
            of_biases.append((slice(None), own.sum(0)))
        rows, inverse = np.unique(np.concatenate(rows), return_inverse=True)
        slope = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(slope, inverse, np.concatenate(slopes))
        slope[rows == 0] = 0
        return [(rows, slope), *of_filters, *of_biases, (slice(None), (error @ pooled).astype(np.float32)),
                (slice(None), np.array([error.sum()], np.float32))]

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The chance from 0 to 1 that each text is toxic, over its whole length."""
        return self.score_words(map(hashed_words, texts))

    def score_words(self, docs) -> np.ndarray:
        # What each word adds to the filters that see it at their first, second ... place.
        added = [self.embeddings @ np.hstack([filters[step] for filters in self.filters if step < len(filters)])
                 for step in range(max(WIDTHS))]
        bias, scores = np.concatenate(self.biases), []
        for words in docs:
            best = np.full(len(bias), -np.inf, np.float32)
            padded = np.concatenate((words.reshape(-1, PARTS), np.zeros((max(WIDTHS), PARTS), np.int32)))
            for at in range(0, len(padded) - max(WIDTHS) + 1, BLOCK):
                block = padded[at:at + BLOCK + max(WIDTHS) - 1]
                room = len(block) - max(WIDTHS) + 1
                found = added[0][block[:room]].sum(1)
                for step in range(1, max(WIDTHS)):
                    found[:, -added[step].shape[1]:] += added[step][block[step:step + room]].sum(1)
                np.maximum(best, found.max(0), out=best)
            scores.append(np.maximum(best + bias, 0) @ self.output + self.offset[0])
        return _logistic(np.array(scores, np.float64))

    def calibrate(self, scores: np.ndarray, counts: np.ndarray, languages: list) -> None:
        """Choose each language's threshold where it makes the fewest errors.

        ``counts`` has the number of harmless and of toxic documents for each score.
        """
        def best(of: np.ndarray) -> float:
            order = np.argsort(scores[of], kind="stable")
            ranked, (harmless, toxic) = scores[of][order], counts[of][order].T
            missed, false = np.r_[0, np.cumsum(toxic)], np.r_[harmless[::-1].cumsum()[::-1], 0]
            cut = int((missed + false).argmin())
            return float(np.r_[0.0, ranked, 1.0][cut:cut + 2].mean())

        everything = np.arange(len(scores))
        self.thresholds = {None: best(everything) if counts.sum(0).all() else 0.5}
        for language in sorted({value for value in languages if value is not None}):
            of = np.array([i for i in everything if languages[i] == language])
            if counts[of].sum() >= ENOUGH and counts[of].sum(0).all():
                self.thresholds[language] = best(of)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _documents_per_bucket(docs: DataFrame) -> np.ndarray:
    """In how many of all documents each bucket occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen[hashed_words(text)] += 1  # once, however often the text repeats it
        yield pd.DataFrame({"bucket": np.flatnonzero(seen), "documents": seen[seen > 0]})

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInPandas(count, "bucket long, documents long")
    with brief_shuffles(docs.sparkSession):
        found = counts.groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas()
    return np.bincount(found["bucket"], found["documents"], BUCKETS).astype(np.int64)


def train_toxicity(docs: DataFrame, labels: DataFrame, start: int = STARTING_DOCS) -> ConvolutionalClassifier:
    """Learn ``labels.toxic`` from all documents that are not held out, a tenth of them for the thresholds only.

    The first ``start`` documents teach the model on the driver, all others in tasks.
    """
    first, others = training_labels(labels, "toxic", start)
    tenth = F.pmod(F.xxhash64(F.lit(4), "__id"), F.lit(10)) == 0
    share = others.where(~tenth).agg(F.avg("label")).first()[0]
    rows = starting_rows(docs, first, hashed_words, ("lang",))
    words, marks = list(rows["features"]), rows["label"].to_numpy()
    languages = [None if value is None or value != value else value for value in rows["lang"]]
    check = np.random.default_rng(1).random(len(words)) < 0.1
    model = ConvolutionalClassifier.untrained().fit([w for w, c in zip(words, check) if not c], marks[~check])
    if share is not None:
        model.fit_more(docs, others.where(~tenth), share)
    model.sums = []  # only training needs them
    scores, counts = model.score_words([w for w, c in zip(words, check) if c]), np.stack((marks == 0, marks == 1), 1)[check].astype(int)
    languages = [x for x, c in zip(languages, check) if c]
    more = (labelled_texts(docs, others.where(tenth), ("lang",))
            .select("lang", "label", F.round(scored(model.score)(F.col("text")), 3).alias("score")).groupBy("lang", "score")
            .agg(F.count_if(F.col("label") == 0).alias("harmless"), F.count_if(F.col("label") == 1).alias("toxic"))
            .orderBy("lang", "score").collect())
    if more:
        scores = np.r_[scores, [r.score for r in more]]
        counts = np.concatenate((counts, [(r.harmless, r.toxic) for r in more]))
        languages += [r.lang for r in more]
    model.calibrate(scores, counts, languages)
    return model


def score_toxicity(docs: DataFrame, model: ConvolutionalClassifier, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1 and ``toxic``, that score held against the language's threshold.

    The score follows from the text alone.  A null text scores as an empty
    one, and a null or rare language has the common threshold.  Input columns
    with these two names are replaced.
    """
    kept = keep_columns(docs, ["toxicity", "toxic"])
    own = F.create_map(*[F.lit(x) for language, at in model.thresholds.items() if language is not None for x in (language, at)])
    at = F.coalesce(F.try_element_at(own.cast("map<string,double>"), F.col(lang)), F.lit(model.thresholds[None]))
    return (docs.select(*[F.col(f"`{c}`") for c in kept], scored(model.score)(F.col(text)).alias("toxicity"), at.alias("__at"))
            .select(*[F.col(f"`{c}`") for c in kept], "toxicity", (F.col("toxicity") >= F.col("__at")).alias("toxic")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels that are not held out."""
    docs = documents(spark, data_dir)
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.col("toxic").alias("above_language_threshold"))
