"""Labelled documents for the classifiers: how to learn from all of them, and how to score.

A model starts on the driver from a bounded number of documents.  All others
teach it inside Spark tasks: in each round the tasks go on from the same model
with documents of their own, and what they changed is averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.session import brief_shuffles, ship_library

#: Labelled documents that teach a model on the driver at most.
STARTING_DOCS = 3500
#: Rounds in which the tasks learn from all other documents, each document once.
ROUNDS = 2
#: Labels that are sent to all tasks at most; more are joined by shuffling.
SENT_LABELS = 2_000_000
#: Learnt values are rounded to this part of 1, so that their sums do not depend on their order.
STEP = 2.0 ** -30


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels no model may learn."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str, limit: int = STARTING_DOCS, part: int = 1) -> tuple[DataFrame, DataFrame]:
    """``__id, label`` of all documents to learn from: those to start from, and all others.

    Up to ``limit`` documents are all to start from, of more only ``limit / part``.
    They are parted by a hash of the id.  Rows without an id or label are
    passed over, and so are those held out.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("__id"), F.col(label).cast("int").alias("label")))
    place = F.xxhash64(F.lit(3), "__id")
    start = limit if usable.count() <= limit else max(1, limit // part)
    last = usable.select(place.alias("place")).orderBy("place").limit(start).agg(F.max("place")).first()[0]
    last = F.lit(last).cast("long")
    return usable.where(place <= last), usable.where(place > last)


def starting_rows(docs: DataFrame, chosen: DataFrame, tokens: Callable[[bytes], np.ndarray],
                  extra: tuple[str, ...] = ()) -> pd.DataFrame:
    """``features, label`` of the documents to start from, with hashed tokens as arrays."""
    ship_library(docs.sparkSession)

    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: tokens(text).tobytes())

    found = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
    rows = found.select("__id", F.pandas_udf(packed, "binary")(_bytes("text")).alias("features"), "label", *extra).toPandas()
    rows["features"] = [np.frombuffer(features, tokens(b"").dtype) for features in rows["features"]]
    return rows.sort_values(["__id", "label"])


def labelled_texts(docs: DataFrame, chosen: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``text, label`` of the documents that ``chosen`` labels, with texts as bytes."""
    ship_library(docs.sparkSession)
    if chosen.count() <= SENT_LABELS:  # the texts stay where they are
        chosen = F.broadcast(chosen)
    return docs.join(chosen, F.col("doc_id") == F.col("__id")).select(_bytes("text").alias("text"), "label", *extra)


def learn_in_tasks(docs: DataFrame, chosen: DataFrame, state: np.ndarray,
                   learn: Callable[[np.ndarray, list[bytes], np.ndarray], None], rounds: int = ROUNDS,
                   needed: Column | None = None) -> np.ndarray:
    """The model ``state`` after all documents that ``chosen`` labels have taught it.

    ``learn`` changes a copy of the state by a batch of texts and labels.  A
    row of the state moves by the mean change of the tasks that changed it, so
    a word that only one task has seen counts in full.  Rows that were zero stay
    so unless they are ``needed``, a condition on the new values ``c0``, ``c1`` ...
    """
    names = [f"c{i}" for i in range(state.shape[1])]
    for turn in range(rounds):
        known = np.flatnonzero(state.any(1)).astype(np.int32)

        def run(batches: Iterator[pd.DataFrame], known: np.ndarray = known, values: np.ndarray = state[known],
                size: int = len(state)) -> Iterator[pd.DataFrame]:
            before = np.zeros((size, values.shape[1]), values.dtype)
            before[known] = values
            after = before.copy()
            for batch in batches:
                learn(after, batch["text"].tolist(), batch["label"].to_numpy())
            places = np.flatnonzero((after != before).any(1))
            rounded = np.round(after[places].astype(np.float64) / STEP) * STEP
            yield pd.DataFrame(rounded, columns=names).assign(place=places, known=before[places].any(1))

        own = labelled_texts(docs, chosen.where(F.pmod(F.xxhash64(F.lit(5), "__id"), F.lit(rounds)) == turn))
        found = own.mapInPandas(run, ", ".join(f"{name} double" for name in names) + ", place int, known boolean")
        means = found.groupBy("place", "known").agg(*[F.avg(name).cast("float").alias(name) for name in names])
        if needed is not None:
            means = means.where(F.col("known") | needed)
        with brief_shuffles(docs.sparkSession):
            merged = means.drop("known").toPandas()
        state = state.copy()
        for i, name in enumerate(names):
            state[merged["place"].to_numpy(), i] = merged[name].to_numpy()
    return state


def _bytes(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def scored(score: Callable[[list[bytes]], np.ndarray]) -> Callable[[Column], Column]:
    """A column function that scores texts in batches; a null text is an empty one."""
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(score(texts.tolist()), dtype="float64")

    return lambda text: F.pandas_udf(run, "double")(F.coalesce(text, F.lit("")).cast("binary"))
