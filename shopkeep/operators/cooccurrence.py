"""Counting item pairs that share a basket, without listing pairs as rows.

Only items present in at least ``min_count`` baskets can form a pair that
reaches ``min_count``, so items are first filtered by their own support and
numbered 0..F-1 in byte order.  Each basket becomes a short array of item
numbers.  Every task then adds its baskets into dense co-occurrence tiles
(numpy, ``TILE`` x ``TILE`` items per tile, allocated only when touched) and
emits the non-zero cells, so what crosses the shuffle is bounded by tasks x
cells touched, not by the pairs inside large baskets.  A final aggregate sums
the cells across tasks and keeps those reaching ``min_count``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.operators.serials import assign_serials
from shopkeep.session import ship_library

TILE = 2048
#: Tiles a task holds (16 MB each) before it emits them and starts afresh.
TILES_HELD = 32
PAIR_SCHEMA = "a INT, b INT, count BIGINT"


def _cells(tiles: dict[tuple[int, int], np.ndarray]) -> Iterator[pd.DataFrame]:
    for (ti, tj), m in tiles.items():
        if ti == tj:
            m = np.triu(m, k=1)
        ia, ib = np.nonzero(m)
        if ia.size:
            yield pd.DataFrame({"a": (ia + ti * TILE).astype(np.int32),
                                "b": (ib + tj * TILE).astype(np.int32),
                                "count": m[ia, ib].astype(np.int64)})


def _tile_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tiles: dict[tuple[int, int], np.ndarray] = {}
    for pdf in batches:
        for items in pdf["items"]:
            idx = np.unique(np.asarray(items, dtype=np.int64))
            if idx.size < 2:
                continue
            tile_of = idx // TILE
            for ti in np.unique(tile_of):
                a = idx[tile_of == ti] - ti * TILE
                for tj in np.unique(tile_of[tile_of >= ti]):
                    b = idx[tile_of == tj] - tj * TILE
                    key = (int(ti), int(tj))
                    m = tiles.get(key)
                    if m is None:
                        if len(tiles) == TILES_HELD:
                            yield from _cells(tiles)
                            tiles.clear()
                        m = tiles[key] = np.zeros((TILE, TILE), dtype=np.int32)
                    m[np.ix_(a, b)] += 1
    yield from _cells(tiles)


def pair_counts(baskets: DataFrame, basket: str, item: str, min_count: int) -> DataFrame:
    """``item_a < item_b`` (byte order) and the number of baskets holding both,
    for pairs held by at least ``min_count`` baskets.  ``baskets`` has one
    row per distinct (basket, item)."""
    ship_library(baskets.sparkSession)
    pairs_in = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
    frequent = (pairs_in.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_count))
    numbered = assign_serials(frequent.select("item").orderBy("item"), -1).select(
        "item", F.col("serial_id").cast("int").alias("idx"))
    items = (pairs_in.join(numbered, "item")
             .groupBy("basket").agg(F.collect_list("idx").alias("items"))
             .where(F.size("items") >= 2))
    cells = items.select("items").mapInPandas(_tile_counts, PAIR_SCHEMA)
    summed = (cells.groupBy("a", "b").agg(F.sum("count").alias("count"))
              .where(F.col("count") >= min_count))
    names_a = numbered.select(F.col("idx").alias("a"), F.col("item").alias("item_a"))
    names_b = numbered.select(F.col("idx").alias("b"), F.col("item").alias("item_b"))
    return summed.join(names_a, "a").join(names_b, "b").select("item_a", "item_b", "count")
