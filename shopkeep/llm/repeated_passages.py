"""Remove long passages that occur more than once anywhere in a corpus.

Equal passages must meet to be compared.  Each window of the wanted length
has a lowest seed, the part of it with the smallest hash, and equal windows
have the same one.  So texts are cut into runs of windows with one lowest
seed, and only runs that share a seed can repeat each other.  Runs that are
equal are settled by counting.  Different runs around the same seed go to one
shard, whose suffixes are put in order by external induced sorting; there,
repeated windows are neighbours with a long enough common prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.induced_sorting import sorted_suffixes
from shopkeep.llm.texts import documents
from shopkeep.session import cut_lineage, ship_library

WINDOW = 200
SEED_BYTES = 64
#: Bytes of a text that are cut into runs at a time.
BLOCK = 1 << 20
#: Different runs around one seed that a shard compares at most; the windows
#: of more frequent seeds are counted one by one, spread over all tasks.
SHARD_RUNS = 20_000
#: Bytes of runs that are sorted together; a shard holds whole seeds.
SHARD_BYTES = 8 << 20


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED_BYTES`` bytes at each position, doubled up from single bytes."""
    found, length, factor = data.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while length < SEED_BYTES:
        found = (found[:-length] * np.uint64(factor)) ^ (found[length:] + (found[length:] >> np.uint64(29)))
        length, factor = length * 2, (factor * 0xBF58476D1CE4E5B9 | 1) % (1 << 64)
    found ^= found >> np.uint64(32)
    return found * np.uint64(0x94D049BB133111EB)


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:done - width], values[width - done:]) if done < width else values


def _seen_twice(hashes: np.ndarray, seeds: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a run's seed stands at more than one place from ``first`` to ``last``."""
    likely = np.zeros(1 << 16, bool)
    likely[seeds >> np.uint64(48)] = True
    places = np.flatnonzero(likely[hashes >> np.uint64(48)])
    known, number = np.unique(seeds, return_inverse=True)
    name = np.minimum(np.searchsorted(known, hashes[places]), len(known) - 1)
    keep = known[name] == hashes[places]
    keys = np.sort(name[keep] * len(hashes) + places[keep])
    return np.searchsorted(keys, number * len(hashes) + last, "right") - np.searchsorted(keys, number * len(hashes) + first) > 1


def window_runs(data: bytes, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Runs of windows with one lowest seed.

    Gives the seed's hash, the first and last window's start, and whether the
    run holds its seed twice, as texts do that repeat a short pattern.  A run
    is no longer than the windows around one place.
    """
    found, reach = [], window - SEED_BYTES + 1
    for at in range(0, len(data) - window + 1, BLOCK):
        hashes = _seed_hashes(np.frombuffer(data, np.uint8, min(len(data) - at, BLOCK + window - 1), at))
        lowest = _lowest_ahead(hashes, reach)
        first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        if np.diff(np.append(first, len(lowest))).max() > reach:
            first = np.concatenate([np.arange(start, end, reach) for start, end in zip(first, np.append(first[1:], len(lowest)))])
        last = np.append(first[1:], len(lowest)) - 1
        found.append((lowest[first].view(np.int64), first + at, last + at, _seen_twice(hashes, lowest[first], first, last + reach - 1)))
    return tuple(np.concatenate(parts) for parts in zip(*found)) if found else tuple(np.zeros((4, 0), np.int64))


def _runs_of(window: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns = [], []
            for row, data in enumerate(batch.column("data").to_pylist()):
                seeds, first, last, twice = window_runs(data, window)
                cuts = map(slice, first.tolist(), (last + window).tolist())
                digests = np.fromiter(map(xxhash.xxh3_64_intdigest, map(data.__getitem__, cuts)), np.uint64, len(seeds))
                rows.append(np.full(len(seeds), row))
                columns.append((seeds, digests.view(np.int64), first, last, twice.astype(bool)))
            if rows:
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("text_hash").take(row), *(pa.array(np.concatenate(c)) for c in zip(*columns))],
                    names=["id", "text_hash", "seed", "run", "first", "last", "twice"])

    return runs


def repeated_windows(segments: list[bytes], window: int = WINDOW) -> list[np.ndarray]:
    """For each segment, the starts of windows that also start elsewhere in ``segments``."""
    lengths = np.array([len(segment) + 1 for segment in segments])
    ends = np.cumsum(lengths)
    text = np.frombuffer(b"\0".join(segments) + b"\0\0", np.uint8).astype(np.uint16) + np.uint16(2)
    text[ends - 1], text[-1] = 1, 0
    repeated, before = np.zeros(len(text), bool), np.zeros(0, np.int64)
    for places, common in sorted_suffixes(text, window):
        alike = np.flatnonzero(common >= window)
        repeated[places[alike]] = True
        repeated[np.concatenate((before, places))[alike - 1 + len(before)]] = True
        before = places[-1:]
    starts = np.flatnonzero(repeated)
    owner = np.searchsorted(ends, starts, "right")
    whole = starts + window < ends[owner]  # a window that ends with its segment may reach into the next
    whole |= starts + window == ends[owner] - 1
    starts, owner = starts[whole], owner[whole]
    return np.split(starts - (ends - lengths)[owner], np.searchsorted(owner, np.arange(1, len(segments))))


def _ranges(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of consecutive numbers."""
    cut = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]


def _in_shards(window: int, most_bytes: int):
    """Compare runs that arrive in order of their seeds, in shards of whole seeds."""
    def repeats(shard: pd.DataFrame) -> pd.DataFrame:
        found = [(seed, run, *ends) for seed, run, starts in zip(shard["seed"], shard["run"], repeated_windows(list(shard["segment"]), window))
                 if len(starts) for ends in zip(*_ranges(starts))]
        return pd.DataFrame(found, columns=["seed", "run", "low", "high"], dtype="int64")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            held = (batch if held is None else pd.concat([held, batch])).drop_duplicates(["seed", "run"])  # cut from each of several equal rows
            ends = held["segment"].map(len).cumsum().to_numpy()
            while len(held) and ends[-1] > most_bytes:
                seeds = held["seed"].to_numpy()
                starts = np.flatnonzero(seeds[1:] != seeds[:-1]) + 1  # of all seeds but the first; the last may go on
                if not len(starts):
                    break
                cut = starts[max(0, np.searchsorted(ends[starts - 1], most_bytes, "right") - 1)]
                yield repeats(held[:cut])
                held, ends = held[cut:], ends[cut:] - ends[cut - 1]
        if held is not None and len(held):
            yield repeats(held)

    return compare


def _windows_of(window: int):
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed, run, segment in zip(batch["seed"], batch["run"], batch["segment"]):
                digests = [hashlib.blake2b(segment[at:at + window], digest_size=16).digest() for at in range(len(segment) - window + 1)]
                yield pd.DataFrame({"seed": seed, "run": run, "low": np.arange(len(digests)), "digest": digests})

    return windows


def _cut(window: int):
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for data, first, last in zip(texts, firsts, lasts):
            kept, at, removed, spans = [], 0, 0, 0
            for start, end in sorted(zip(first, last)) if first is not None else ():
                start, end = int(start), int(end) + window
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans, removed, at = spans + 1, removed + end - start, end
                elif end > at:
                    removed, at = removed + end - at, end
            rows.append((b"".join([*kept, data[at:]]), removed, spans))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return cut


def repeated_runs(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``id, text_hash, first, last``: stretches of window starts that repeat, for rows ``id, text_hash, data``."""
    runs = docs.mapInArrow(_runs_of(window), "id long, text_hash long, seed long, run long, first long, last long, twice boolean")
    seeds = cut_lineage(runs.groupBy("seed").agg(F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high"),
                                                 F.max("twice").alias("twice"))
                        .where("n > 1 or twice").select("seed", (F.col("twice") | (F.col("low") != F.col("high"))).alias("mixed")))
    hits = cut_lineage(runs.drop("twice").join(seeds, "seed"))
    same = hits.groupBy("seed", "run").agg(F.count("*").alias("n"), F.first("mixed").alias("mixed"),
                                           F.min(F.struct("id", "text_hash", "first", "last")).alias("sample"))
    same = cut_lineage(same)

    # One of each kind of run, cut out of the text it was found in.
    wanted = (same.where("mixed").select("sample.id", "sample.text_hash", F.struct(
        "seed", "run", F.col("sample.first").alias("first"), F.col("sample.last").alias("last")).alias("run"))
        .groupBy(F.col("id").alias("of"), F.col("text_hash").alias("hash")).agg(F.collect_list("run").alias("runs")))
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")))
    segments = (texts.select("data", F.inline("runs"))
                .select("seed", "run", F.expr(f"substring(data, cast(first + 1 as int), cast(last - first + {window} as int))").alias("segment")))
    crowded = same.where("mixed").groupBy("seed").count().where(F.col("count") > SHARD_RUNS).select("seed")
    segments, crowded = cut_lineage(segments), cut_lineage(crowded)
    in_shards = (segments.join(crowded, "seed", "left_anti").repartition("seed").sortWithinPartitions("seed")
                 .mapInPandas(_in_shards(window, SHARD_BYTES), "seed long, run long, low long, high long"))
    single = segments.join(crowded, "seed", "left_semi").dropDuplicates(["seed", "run"]).mapInPandas(_windows_of(window), "seed long, run long, low long, digest binary")
    often = single.groupBy("digest").count().where("count > 1").select("digest")
    counted = single.join(often, "digest", "left_semi").select("seed", "run", "low", F.col("low").alias("high"))

    part = (hits.join(same.where("n = 1").select("seed", "run"), ["seed", "run"], "left_semi")
            .join(in_shards.union(counted), ["seed", "run"])
            .select("id", "text_hash", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high")).alias("last")))
    whole = hits.join(same.where("n > 1").select("seed", "run"), ["seed", "run"], "left_semi")
    return whole.select("id", "text_hash", "first", "last").union(part)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Texts are UTF-8 bytes, a null none at all.  Every byte goes that lies in a
    string of ``window`` bytes which starts at another place too, in the same
    document or any other; what repeats is judged on the input.  ``kept`` is
    what remains, as bytes, since a cut may fall inside a character;
    ``n_spans`` counts the unbroken stretches removed.  Shorter texts stay as
    they are.  Rows that repeat an id and text repeat each other.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("data"))
    rows = rows.select("id", F.xxhash64("data").alias("text_hash"), "data")
    found = (repeated_runs(rows, window).groupBy(F.col("id").alias("of"), F.col("text_hash").alias("hash"))
             .agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")), "left")
    cut = F.pandas_udf(_cut(window), "kept binary, n_removed long, n_spans long")
    return (joined.select("id", F.length("data").cast("long").alias("n_bytes"), cut("data", "runs.first", "runs.last").alias("cut"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and stretches removed as repeated passages, digest of what stays."""
    return (drop_repeated_passages(documents(spark, data_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
