"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``2 * r`` bits of each other have a value in common
that is within ``r`` bits of both.  So every fingerprint is varied in up to
``r`` bits, variants meet by value, and all that meet are near each other: no
pair is missed, and no list of candidates has to be tried.

Variants are many but follow from their fingerprint, so what is shuffled is
the fingerprint, once for each bucket in which it has variants.  Buckets are
chosen by a linear hash, which tells from a fingerprint and a bucket which
bits to flip; the variants themselves exist only inside the task that
compares them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.texts import documents
from shopkeep.operators.components import linked_components
from shopkeep.session import cut_lineage, ship_library

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BUCKET_BITS = 7
#: Fingerprints that one bucket receives at most; more buckets are made beyond it.
BUCKET_ROWS = 1 << 24
#: Variants that a task compares at a time.
SLICE_VARIANTS = 1 << 22
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words are runs without ASCII whitespace.  A bit is
    set if more than half of the shingles' hashes have it.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - span + 1], ends[span - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        cuts = map(slice, starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as BIGINT."""
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: fingerprint(value, shingle_words)).astype("int64")

    return F.pandas_udf(hashed, "long")(F.coalesce(text, F.lit("")).cast("binary"))


@cache
def _labels() -> np.ndarray:
    """A random label for each of the 64 bits; a value's label is the XOR over its set bits."""
    return np.random.default_rng(5).integers(0, 1 << 40, 64, dtype=np.int64)


def _label(values: np.ndarray) -> np.ndarray:
    found = np.zeros(len(values), np.int64)
    for bit, label in enumerate(_labels()):
        found ^= ((values >> bit) & 1) * label
    return found


@cache
def _flips(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All masks of up to ``radius`` bits, and their labels."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    masks = np.array(masks, np.uint64).view(np.int64)
    return masks, _label(masks)


def _to_buckets(radius: int, bits: int):
    """Send each batch of fingerprints to every bucket in which it has variants."""
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reached = np.zeros(1 << bits, bool)
        reached[_flips(radius)[1] & ((1 << bits) - 1)] = True
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64)
            own = _label(values) & ((1 << bits) - 1)
            blobs = [values[reached[own ^ bucket]].tobytes() for bucket in range(1 << bits)]
            yield pd.DataFrame({"bucket": np.arange(1 << bits), "fps": blobs})

    return send


def _variants(values: np.ndarray, labels: np.ndarray, radius: int, bits: int, bucket: int):
    """Variants whose label ends in ``bucket``, with the fingerprints they come from."""
    masks, flip_labels = _flips(radius)
    low = (1 << bits) - 1
    order = np.argsort(labels & low, kind="stable")
    values, own = values[order], (labels & low)[order]
    wanted = (flip_labels & low) ^ bucket
    first, last = np.searchsorted(own, wanted), np.searchsorted(own, wanted, "right")
    some = np.flatnonzero(last > first)
    sources = [values[first[i]:last[i]] for i in some]
    if not sources:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([source ^ masks[i] for source, i in zip(sources, some)]), np.concatenate(sources)


def _meeting(variants: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of an owner and the smallest owner of the same variant."""
    ranked = np.sort(variants)
    shared = ranked[1:][ranked[1:] == ranked[:-1]]
    seen = np.zeros(1 << 22, bool)
    place = lambda found: ((found.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
    seen[place(shared)] = True
    maybe = np.flatnonzero(seen[place(variants)])
    variants, owners = variants[maybe], owners[maybe]
    order = np.lexsort((owners, variants))
    variants, owners = variants[order], owners[order]
    start = np.flatnonzero(np.r_[True, variants[1:] != variants[:-1]]) if len(variants) else np.empty(0, np.int64)
    lowest = np.repeat(owners[start], np.diff(np.r_[start, len(variants)]))
    apart = owners != lowest
    return owners[apart], lowest[apart]


def _forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same groups with one edge per member, to the smallest of its group."""
    nodes, ends = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = ends[:len(left)], ends[len(left):]
    lowest = np.arange(len(nodes))
    while True:
        low = np.minimum(lowest[a], lowest[b])
        new = lowest.copy()
        np.minimum.at(new, lowest[a], low)
        np.minimum.at(new, lowest[b], low)
        new = new[new]
        if (new == lowest).all():
            apart = np.flatnonzero(lowest != np.arange(len(nodes)))
            return nodes[apart], nodes[lowest[apart]]
        lowest = new


def _near_in_bucket(radius: int, bits: int):
    def near(key: tuple, blobs: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(blobs["fps"]), np.int64)
        labels, more = _label(values), 0
        while (len(values) * len(_flips(radius)[0]) >> (bits + more)) > SLICE_VARIANTS:
            more += 1
        left = right = np.empty(0, np.int64)
        for part in range(1 << more):
            a, b = _meeting(*_variants(values, labels, radius, bits + more, int(key[0]) | part << bits))
            distance = np.bitwise_count((a ^ b).view(np.uint64))
            a, b = a[distance <= 2 * radius], b[distance <= 2 * radius]
            left, right = _forest(np.concatenate((left, a)), np.concatenate((right, b)))
        return pd.DataFrame({"a": left, "b": right})

    return near


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one BIGINT column ``fp`` without repeats.  Links join
    the same groups as all near pairs do, but a dense group of thousands is
    linked through its smallest members, not pair by pair.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: variants reach half of it from either side")
    ship_library(fingerprints.sparkSession)
    radius, bits, rows = max_bits // 2, BUCKET_BITS, fingerprints.count()
    while rows > BUCKET_ROWS << (bits - BUCKET_BITS):
        bits += 1
    return (fingerprints.mapInPandas(_to_buckets(radius, bits), "bucket long, fps binary")
             .groupBy("bucket").applyInPandas(_near_in_bucket(radius, bits), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable through
    fingerprints that differ in at most ``max_bits`` bits, the document
    itself included.  Texts without words (null, empty, blank) all have
    fingerprint 0 and are linked like any others.  Null ids take part but name
    a group only if it has no other id.
    """
    ship_library(docs.sparkSession)
    marked = cut_lineage(docs.select(F.col(doc_id).alias("doc_id"), simhash(F.col(text), shingle_words).alias("fp")))
    values = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = linked_components(near_fingerprints(values.select("fp"), max_bits), "a", "b")
    named = values.join(groups, values.fp == groups.node, "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    first = cut_lineage(named.groupBy("component").agg(F.min("first_id").alias("component_id")))  # so that the join can split
    named = cut_lineage(named.join(first, "component").select("fp", "component_id"))
    return marked.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group of near duplicates."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits, doc_id, text)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("component_id").alias("__first"))
    return docs.join(first.distinct(), F.col(doc_id).eqNullSafe(F.col("__first")), "left_semi")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return (near_duplicate_groups(documents(spark, data_dir))
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))
