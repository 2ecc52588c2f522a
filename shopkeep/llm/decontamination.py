"""Find benchmark passages in training documents, changed words included.

Tokens are hashed through fixed masks that leave some positions out, so a
changed word spoils only the masks that look at it.  Where a document and a
benchmark item share such a hash, the two are laid over each other and the
words compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.texts import documents, keep_columns
from shopkeep.session import ship_library

#: Token offsets that each mask compares.  However a fifth of the words in a
#: window of 11 to 20 words are changed, one of these masks still fits somewhere.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 2, 3, 4), (0, 1, 3, 5, 6))
WINDOW = 20
SIMILARITY = 0.8
#: Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 32 << 20

_PUNCTUATION = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
_FILTER_BITS = 24


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of a text's lower-cased words, without ASCII punctuation."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _masked(tokens: np.ndarray, mask: tuple[int, ...], at: np.ndarray) -> np.ndarray:
    """The hashes of ``tokens`` through ``mask``, laid at positions ``at``."""
    found = np.full(len(at), len(mask), np.uint64)
    for offset in mask:
        found = (found ^ tokens[at + offset]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


@cache
def _own_masks(length: int) -> list[tuple[int, ...]]:
    """Masks over a whole item of up to 10 words, for the changed words between which ``MASKS`` do not fit."""
    changes = max(n for n in range(length) if (length - n) / length >= SIMILARITY)
    return [tuple(i for i in range(length) if i not in changed) for changed in combinations(range(length), changes)
            if not any(all(start + offset not in changed for offset in mask) for mask in MASKS for start in range(length - mask[-1]))]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """A small hash of each two neighbouring tokens, of which every mask has some."""
    return (tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]) >> np.uint64(64 - _FILTER_BITS)


class Passages:
    """Benchmark items indexed by their masked hashes."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        self.ids = [item for item, _ in items]
        self.tokens = [tokens_of(text) for _, text in items]
        own = {(mask, n) for n in {len(t) for t in self.tokens} if 1 < n <= WINDOW // 2 for mask in _own_masks(n)}
        self.masks = [*MASKS, *sorted({mask for mask, _ in own} - set(MASKS))]
        found = [(_masked(t, mask, np.arange(max(0, len(t) - mask[-1]) if mask in MASKS else 1)), item)
                 for mask in self.masks for item, t in enumerate(self.tokens) if mask in MASKS or (mask, len(t)) in own]
        hashes = np.concatenate([h for h, _ in found] or [np.empty(0, np.uint64)])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.concatenate([np.full(len(h), item) for h, item in found] or [np.empty(0, int)])[order]
        self.starts = np.concatenate([np.arange(len(h)) for h, _ in found] or [np.empty(0, int)])[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        for tokens in self.tokens:
            self.maybe[_pairs(tokens)] = True

    def leaks(self, text: str | None) -> list[dict]:
        """Items that ``text`` repeats: id, first word, words compared and share of equal words."""
        tokens = tokens_of(text)
        laid, likely = set(), np.flatnonzero(self.maybe[_pairs(tokens)])
        for mask in self.masks:
            at = likely - next(offset for offset in mask if offset + 1 in mask)
            at = at[(at >= 0) & (at < len(tokens) - mask[-1])]
            hashes = _masked(tokens, mask, at)
            first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
            for i in np.flatnonzero(last > first):
                hit = slice(first[i], last[i])
                laid.update(zip(self.items[hit].tolist(), (at[i] - self.starts[hit]).tolist()))
        best: dict[int, tuple] = {}
        for item, shift in laid:
            found = self._overlap(tokens, self.tokens[item], shift)
            if found and found > best.get(item, (0,)):
                best[item] = found
        return [{"item_id": self.ids[item], "first_word": first, "n_words": n, "similarity": share}
                for item, (share, n, first) in sorted(best.items())]

    @staticmethod
    def _overlap(tokens: np.ndarray, item: np.ndarray, shift: int) -> tuple | None:
        """The best window of the item at this shift, if enough of its words are equal."""
        low, high = max(0, -shift), min(len(item), len(tokens) - shift)
        window = min(WINDOW, len(item))
        if high - low < window:
            return None
        equal = np.concatenate(([0], np.cumsum(tokens[low + shift:high + shift] == item[low:high])))
        within = equal[window:] - equal[:-window]
        start = int(within.argmax())
        share = float(within[start]) / window
        return (share, window, low + shift + start) if share >= SIMILARITY else None


def _searcher(items: Broadcast):
    def leaks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = Passages(items.value)
        for texts in batches:
            yield texts.map(passages.leaks)

    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``, one entry per benchmark item that the text repeats.

    A document repeats an item if, in some window of ``WINDOW`` words of the
    item (or the whole of a shorter one), at least ``SIMILARITY`` of the words
    equal those of the document at one shift.  An entry holds ``item_id``,
    ``first_word`` and ``n_words`` of the best window in the document and its
    ``similarity``.  Null and empty texts repeat nothing, and an item of
    fewer than two words is repeated by nothing.  An input column ``leaks`` is replaced.

    The documents are never shuffled.  The benchmark goes to the tasks in
    blocks of bounded size, each of which adds its findings in the same scan.
    """
    ship_library(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("words"))
    chars = items.agg(F.coalesce(F.sum(F.char_length("words")), F.lit(0)).alias("n")).first().n
    blocks = 1 + chars // BLOCK_CHARS
    out = docs.select(*[F.col(f"`{c}`") for c in keep_columns(docs, ["leaks"])])
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).sort("item", "words").collect()
        shared = docs.sparkSession.sparkContext.broadcast([(row.item, row.words) for row in part])
        look = F.pandas_udf(_searcher(shared), "array<struct<item_id: long, first_word: int, n_words: int, similarity: double>>")
        found.append(look(F.coalesce(F.col(text), F.lit(""))))
    return out.withColumn("leaks", F.concat(*found))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it repeats."""
    found = find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("leaks"))
